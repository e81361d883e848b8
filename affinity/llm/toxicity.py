"""Toxicity classifier: averaged subword embeddings under a linear softmax.

A text is a bag of subwords: the runs of three to five bytes of its words,
with the words' borders, and the whole words.  Each subword has an embedding;
their average goes through a linear layer with a softmax over the two labels.
Embeddings and layer are learned together, so a misspelt or unknown word gets
its meaning from the parts it shares with known ones.

Most subwords say nothing about the label, and there are enough of them to
learn every labelled text by heart.  So each counts by how clearly its share of
the texts differs between the labels, and not at all if chance explains the
difference.  What is left also shows in languages with few labelled texts.

The model is fitted on a bounded sample of labelled documents.  To score, the
layer is applied to every embedding beforehand, which leaves one number for
each subword to average.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm.frames import stored
from affinity.llm.text import ALPHANUMERIC, TextSlice, mix, slices

BUCKETS = 1 << 18
"""Embeddings; subwords share them by hash."""

SUBWORD_BYTES = (3, 4, 5)

PRIOR_WEIGHT = 200
"""Weight of neutral subwords in every average, so that a few odd words do not decide a short text."""

CHANCE = 4
"""Standard errors by which a subword's mean shares under the two labels may differ by chance."""

_FOLDED = np.where(ALPHANUMERIC, np.arange(256), 0).astype(np.uint8)
"""Bytes of words, A-Z as a-z; all others are the border 0."""
_FOLDED[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def subwords(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The subwords of each distinct word of each text: text, bucket and weight.

    A word that a text repeats weighs as much as the logarithm of its count,
    so that repetition does not drown the rest of the text.
    """
    words = part.words(ALPHANUMERIC)
    texts = np.repeat(np.arange(len(words.counts)), words.counts)
    _, first, counts = np.unique(words.hashes ^ mix(texts.astype(np.uint64)), return_index=True, return_counts=True)
    order = np.argsort(first)
    first, weight = first[order], np.log1p(counts[order])
    text, length = texts[first], words.ends[first] - words.starts[first]

    ends = np.cumsum(length + 2)  # each word stands between two borders
    word = np.repeat(np.arange(len(first)), length)
    letters = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    letter = np.arange(len(word)) - np.repeat(np.cumsum(length) - length, length)
    letters[(ends - length - 1)[word] + letter] = _FOLDED[part.data[words.starts[first][word] + letter]]
    word = np.repeat(np.arange(len(first)), length + 2)

    found, buckets = [np.arange(len(first))], [(words.hashes[first] >> np.uint64(46)).astype(np.int64)]
    for n in SUBWORD_BYTES:
        total = max(len(letters) - n + 1, 0)
        code, whole = np.zeros(total, np.uint64), np.ones(total, bool)
        for j in range(n):
            code = (code << np.uint64(8)) | letters[j:total + j]
            if 0 < j < n - 1:
                whole &= letters[j:total + j] != 0
        found.append(word[:total][whole])
        buckets.append((mix(code[whole]) >> np.uint64(46)).astype(np.int64))
    found = np.concatenate(found)
    return text[found], np.concatenate(buckets), weight[found]


def bags(part: TextSlice) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per text of a slice its distinct buckets and their shares of the average."""
    n = len(part.offsets) - 1
    text, bucket, weight = subwords(part)
    pairs, where = np.unique(text * BUCKETS + bucket, return_inverse=True)
    weights, borders = np.bincount(where, weight, len(pairs)), np.searchsorted(pairs, np.arange(n + 1) * BUCKETS)
    return [(pairs[a:b] % BUCKETS, weights[a:b] / (weights[a:b].sum() + PRIOR_WEIGHT)) for a, b in zip(borders, borders[1:])]


@dataclass(frozen=True)
class SubwordModel:
    """What each subword adds to the log odds of label 1, and the log odds without any."""

    weights: np.ndarray
    bias: float

    def score(self, part: TextSlice) -> np.ndarray:
        """Probability of label 1 for each text of a slice."""
        text, bucket, weight = subwords(part)
        n = len(part.offsets) - 1
        mean = np.bincount(text, weight * self.weights[bucket], n) / (np.bincount(text, weight, n) + PRIOR_WEIGHT)
        return 1 / (1 + np.exp(np.clip(-mean - self.bias, -500, 500)))


def telling(sums: np.ndarray, squares: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How far each subword's mean shares under the two labels are apart beyond :data:`CHANCE`, in standard errors.

    ``sums`` has the shares of each subword added up under each label, ``squares`` their squares under both,
    ``counts`` the texts of each label.  Few texts cannot show so large a difference; the limit is then half of
    the largest one.
    """
    variance = squares / counts.sum() - (sums.sum(axis=0) / counts.sum()) ** 2
    apart = np.abs(sums[1] / counts[1] - sums[0] / counts[0]) / np.sqrt(np.maximum(variance, 1e-14) * (1 / counts).sum())
    return np.maximum(apart - min(CHANCE, apart.max() / 2), 0)


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, scale: np.ndarray, size: int = 4,
        rounds: int = 10, batch: int = 32, step: float = 0.5) -> SubwordModel:
    """Learn embeddings of length ``size`` and the layer above them by adaptive gradient steps.

    Each text has its :func:`telling` subwords and their shares; ``scale`` is how much each subword tells.
    """
    texts = [(buckets, shares * scale[buckets]) for buckets, shares in texts]
    random = np.random.default_rng(3)
    embeddings = random.normal(0, 0.1, (BUCKETS, size))
    layer, bias = random.normal(0, 0.1, (size, 2)), np.zeros(2)
    seen_rows, seen_layer = np.full(BUCKETS, 1e-8), np.full(layer.shape, 1e-8)
    for turn in range(rounds):
        order, pace = random.permutation(len(texts)), step * (1 - turn / rounds)
        for i in range(0, len(order), batch):
            chosen = order[i:i + batch]
            buckets = np.concatenate([texts[j][0] for j in chosen])
            shares = np.concatenate([texts[j][1] for j in chosen])
            text = np.repeat(np.arange(len(chosen)), [len(texts[j][0]) for j in chosen])
            mean = np.stack([shares[text == j] @ embeddings[buckets[text == j]] for j in range(len(chosen))])
            odds = mean @ layer + bias
            error = np.exp(odds - odds.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            push = shares[:, None] * (error @ layer.T)[text]
            used, where = np.unique(buckets, return_inverse=True)
            push = np.stack([np.bincount(where, push[:, k], len(used)) for k in range(size)], axis=1)
            seen_layer += (mean.T @ error) ** 2
            layer = layer - pace * (mean.T @ error) / np.sqrt(seen_layer)
            bias = bias - 0.05 * error.mean(axis=0)
            seen_rows[used] += (push ** 2).mean(axis=1)
            embeddings[used] -= pace * push / np.sqrt(seen_rows[used])[:, None]
    return SubwordModel(scale * (embeddings @ (layer[:, 1] - layer[:, 0])), float(bias[1] - bias[0]))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """(text, label) of up to about ``most`` documents of each label, chosen by a hash of their doc_id."""
    labels = labels.where("label in (0, 1) and doc_id is not null").select("doc_id", F.col("label").cast("int").alias("label"))
    counts = dict(labels.groupBy("label").count().collect())
    share = F.when(F.col("label") == 1, F.lit(most / max(counts.get(1, 1), most))).otherwise(
        F.lit(most / max(counts.get(0, 1), most)))
    chosen = stored(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000), "labelled-sample")
    return stored(docs.select("doc_id", "text").join(chosen, "doc_id").orderBy("doc_id", "label", F.xxhash64("text"))
                  .select("text", "label"), "labelled-texts")


def learned(sample: DataFrame) -> SubwordModel:
    """The model of a bounded ``sample`` (text, label), neutral unless both labels occur.

    Tasks add up the shares of all subwords first.  Then only the telling ones of each text are collected, so
    the driver holds little however long the texts are.
    """
    counts = dict(sample.groupBy("label").count().collect())
    if len(counts) < 2:
        return SubwordModel(np.zeros(BUCKETS), 0.0)

    def add_up(batches):
        sums = np.zeros((3, BUCKETS))
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for part in slices(batch.column(0)):
                for (buckets, shares), label in zip(bags(part), labels[part.first:]):
                    sums[label, buckets] += shares
                    sums[2, buckets] += shares ** 2
        used = np.flatnonzero(sums[2])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, sums[:, used])], names=["bucket", "clean", "toxic", "squares"])

    table = (sample.mapInArrow(add_up, "bucket bigint, clean double, toxic double, squares double").groupBy("bucket")
             .agg(*[F.sum(name).alias(name) for name in ("clean", "toxic", "squares")]).toArrow())
    sums = np.zeros((3, BUCKETS))
    sums[:, table["bucket"].to_numpy()] = [table[name].to_numpy() for name in ("clean", "toxic", "squares")]
    scale = telling(sums[:2], sums[2], np.array([counts[0], counts[1]]))

    def collect_bags(batches):
        for batch in batches:
            found = [(buckets[scale[buckets] > 0], shares[scale[buckets] > 0])
                     for part in slices(batch.column(0)) for buckets, shares in bags(part)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([b.astype(np.int32) for b, _ in found], pa.list_(pa.int32())),
                 pa.array([w.astype(np.float32) for _, w in found], pa.list_(pa.float32())), batch.column(1)],
                names=["buckets", "shares", "label"])

    found = sample.mapInArrow(collect_bags, "buckets array<int>, shares array<float>, label int").toArrow()
    texts = [(b.values.to_numpy(), w.values.to_numpy()) for b, w in zip(found["buckets"], found["shares"])]
    return fit(texts, found["label"].to_numpy().astype(int), scale)


def toxicity_scores(docs: DataFrame, labels: DataFrame, most_per_label: int = 2000) -> DataFrame:
    """(doc_id, score) for each row of ``docs`` (doc_id, text), learned from ``labels`` (doc_id, label).

    ``score`` is the probability of label 1 if both labels were as frequent.
    The model is fitted on about ``most_per_label`` documents of each label;
    all documents are scored.

    Null and empty texts are scored as texts without words.  Labels other than
    0 and 1, and labels of unknown documents, are ignored; unless both labels
    occur, every score is 0.5.  Rows that repeat a doc_id are scored one by one.
    """
    model = learned(labelled_sample(docs, labels, most_per_label))

    def score(batches):
        for batch in batches:
            for part in slices(batch.column(1)):
                scores = model.score(part)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, len(scores)), pa.array(scores)],
                                                 names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, "doc_id bigint, score double")
