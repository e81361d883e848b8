"""Quality classifier: regularised quadratic discriminant analysis of text statistics.

Each text is described by a few statistics, such as the shares of capitals,
symbols and repeated words, transformed to be closer to a normal
distribution.  For each label the labelled documents give a mean and a
covariance matrix, shrunk towards the
covariance that both have in common.  A document's score is the
difference of its log-densities under the two labels, from Mahalanobis
distances by the inverted Cholesky factors, as a probability.

Only sums over the labelled documents reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm.frames import stored
from affinity.llm.text import NOT_WHITE, TextSlice, slices

SHRINKAGE = 0.6
"""Share of the common covariance in that of each label."""

KINDS = ("letters", "capitals", "digits", "stops", "symbols")
_KIND = np.zeros((256, len(KINDS)))
"""Which kind of character a byte begins; white space and the further bytes of a character are none."""
_KIND[[*range(ord("a"), ord("z") + 1), *range(192, 256)], 0] = 1
_KIND[ord("A"):ord("Z") + 1, 1] = 1
_KIND[ord("0"):ord("9") + 1, 2] = 1
_KIND[list(b".,;:?'\"()-"), 3] = 1
_KIND[33:128, 4] = 1 - _KIND[33:128, :4].sum(axis=1)

STATISTICS = ("length", "word_length", "capitals", "digits", "stops", "symbols", "distinct_words")


def statistics(part: TextSlice) -> np.ndarray:
    """The transformed :data:`STATISTICS` of each text of a slice, all finite also for an empty text."""
    bytes_of = np.stack([np.bincount(part.data[a:b], minlength=256) for a, b in zip(part.offsets, part.offsets[1:])])
    kinds = bytes_of @ _KIND
    characters = kinds.sum(axis=1)
    words = part.words(NOT_WHITE)
    counts = words.counts
    distinct = np.array([len(np.unique(words.hashes[a:b])) for a, b in zip(words.offsets, words.offsets[1:])])
    shares = np.log((kinds[:, 1:] + 0.5) / (characters[:, None] - kinds[:, 1:] + 0.5) + 0.01)
    return np.column_stack([np.log1p(counts), np.log1p(characters / np.maximum(counts, 1)), shares,
                            distinct / np.maximum(counts, 1) ** 0.9])


@dataclass(frozen=True)
class Discriminant:
    """Per label 0 and 1: mean, inverted Cholesky factor of the covariance, and log prior minus half its log determinant."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, n: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float = SHRINKAGE) -> Discriminant:
        """From each label's number of documents, sums of statistics, and sums of their products."""
        means = sums / n[:, None]
        covariances = products / n[:, None, None] - means[:, :, None] * means[:, None, :]
        common = np.tensordot(n / n.sum(), covariances, 1) + 1e-3 * np.eye(sums.shape[1])
        factors = np.linalg.inv(np.linalg.cholesky((1 - shrinkage) * covariances + shrinkage * common))
        offsets = np.log(n / n.sum()) + np.log(np.einsum("kii->ki", factors)).sum(axis=1)
        return cls(means, factors, offsets)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        apart = np.einsum("kij,knj->kni", self.factors, x[None] - self.means[:, None])
        zero, one = self.offsets[:, None] - 0.5 * (apart ** 2).sum(axis=2)
        return 1 / (1 + np.exp(np.clip(zero - one, -500, 500)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, x): the statistics of each row of ``docs`` (doc_id, text)."""

    def measure(batches):
        for batch in batches:
            for part in slices(batch.column(1)):
                x = statistics(part)
                flat = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, len(x)), flat], names=["doc_id", "x"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(measure, "doc_id bigint, x array<double>")


def fit(measured: DataFrame, labels: DataFrame) -> Discriminant | None:
    """Learn from rows of ``measured`` (doc_id, x) that ``labels`` (doc_id, label) marks 0 or 1; None unless both occur."""
    d = len(STATISTICS)

    def moments(batches):
        for batch in batches:
            label = batch.column(0).to_numpy(zero_copy_only=False)
            x = np.concatenate([np.ones((len(label), 1)), batch.column(1).flatten().to_numpy().reshape(-1, d)], axis=1)
            for k in (0, 1):
                products = x[label == k].T @ x[label == k]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k] * products.size, pa.int32()), pa.array(np.arange(products.size), pa.int32()),
                     pa.array(products.ravel())], names=["label", "place", "total"])

    labelled = measured.join(labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int")), "doc_id")
    sums = np.zeros((2, d + 1, d + 1))
    for label, place, total in (labelled.select("label", "x").mapInArrow(moments, "label int, place int, total double")
                                .groupBy("label", "place").agg(F.sum("total")).collect()):
        sums[label].flat[place] = total
    n = sums[:, 0, 0]
    return Discriminant.fit(n, sums[:, 0, 1:], sums[:, 1:, 1:]) if n.all() else None


def scored(measured: DataFrame, model: Discriminant | None) -> DataFrame:
    """(doc_id, score) of each row of ``measured``: the probability of label 1, or 0.5 without a model."""

    def score(batches):
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            scores = model.score(x) if model and len(x) else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id bigint, score double")


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) for each row of ``docs`` (doc_id, text), learned from ``labels`` (doc_id, label).

    ``score`` is the probability of label 1.  Null and empty texts are scored
    as texts without words.  Labels other than 0 and 1, and labels of unknown
    documents, are ignored; unless both labels occur, every score is 0.5.
    Rows that repeat a doc_id are scored one by one, and each of them is
    learned from.
    """
    measured = stored(text_statistics(docs), "text-statistics")
    return scored(measured, fit(measured, labels))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """``docs`` without the rows whose text scores below ``least``, see :func:`quality_scores`."""
    model = fit(text_statistics(docs), labels)
    place = docs.columns.index("text")

    def keep(batches):
        for batch in batches:
            scores = [model.score(statistics(part)) for part in slices(batch.column(place))]
            yield batch.filter(pa.array(np.concatenate(scores) >= least)) if scores else batch

    return docs.mapInArrow(keep, docs.schema) if model else docs
