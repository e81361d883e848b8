"""Character n-gram language model with modified Kneser-Ney smoothing, which grows with the corpus.

Every character counts as itself, in any script.  A word is predicted
character by character from the four before it, its start and its end included.
So a text's surprise is the sum of its words' surprises, and each distinct word
of the corpus needs to be looked at only once.

Spark counts the words over all texts and the n-grams over all words, and
derives the probabilities level by level with joins.  Nothing of the model has
a fixed size; tasks get the most frequent n-grams and words as sorted arrays of
hashes, and join the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm.frames import stored
from affinity.llm.sums import summed
from affinity.llm.text import NOT_WHITE, TextSlice, mix, slices

ORDER = 5
START, END = 2, 3
"""Code points that stand for the start and the end of a word."""

UNIT = 1_000_000
"""Surprises are whole numbers of this part of a nat, so that sums do not depend on their order."""

_FACTORS = np.random.default_rng(11).integers(1, 2**63, ORDER, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word, delimited by ASCII white space, stands in ``docs`` (text)."""

    def count(batches):
        for batch in batches:
            for part in slices(batch.column(0), 1 << 21):
                words = part.words(NOT_WHITE, fold_case=False)
                _, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
                data = part.data.tobytes()
                found = [data[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()).cast(pa.string()), pa.array(n)], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _grams(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each run of :data:`ORDER` characters that ends in a word of the slice or at its end, its hash, and the words' offsets."""
    begins = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])[part.offsets]
    characters = np.frombuffer(part.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    n, sizes = len(begins) - 1, np.diff(begins)
    codes = np.full(len(characters) + n * ORDER, START, np.uint32)
    word = np.repeat(np.arange(n), sizes)
    codes[np.arange(len(characters)) + word * ORDER + ORDER - 1] = characters
    codes[begins[1:] + np.arange(1, n + 1) * ORDER - 1] = END
    offsets = begins + np.arange(n + 1)
    first = np.arange(offsets[-1]) + np.repeat(np.arange(n), sizes + 1) * (ORDER - 1)
    runs = codes[first[:, None] + np.arange(ORDER)]
    return runs, mix((runs * _FACTORS).sum(axis=1, dtype=np.uint64)), offsets


def gram_counts(words: DataFrame) -> DataFrame:
    """(gram, part, n): the n-grams of ``words`` (word, n), their hashes, and how often they stand in the corpus."""

    def count(batches):
        for batch in batches:
            times = batch.column(1).to_numpy()
            for part in slices(batch.column(0)):
                runs, hashes, offsets = _grams(part)
                parts, first, where = np.unique(hashes, return_index=True, return_inverse=True)
                n = np.zeros(len(parts), np.int64)
                np.add.at(n, where, np.repeat(times[part.first:part.first + len(offsets) - 1], np.diff(offsets)))
                text = runs[first].astype("<u4").tobytes().decode("utf-32-le")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([text[i:i + ORDER] for i in range(0, len(text), ORDER)], pa.string()),
                     pa.array(parts.view(np.int64)), pa.array(n)], names=["gram", "part", "n"])

    return (words.select("word", "n").mapInArrow(count, "gram string, part bigint, n bigint")
            .groupBy("gram", "part").agg(F.sum("n").alias("n")))


def _discounts(level: DataFrame) -> list[float]:
    """What is taken off counts of 1, 2 and 3 or more, from how many n-grams have each of the lowest counts."""
    seen = dict(level.where("n <= 4").groupBy("n").count().collect())
    ones, twos, threes, fours = (max(seen.get(k, 0), 1) for k in (1, 2, 3, 4))
    y = ones / (ones + 2 * twos)
    cuts = 1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes
    return [min(max(cut, 0.0), most) for cut, most in zip(cuts, (0.95, 1.9, 2.85))]


def smoothed(grams: DataFrame) -> DataFrame:
    """(part, n, value): the surprise of each n-gram's last character after the others, in :data:`UNIT` parts of a nat.

    Shorter n-grams count by how many different characters come before them.
    """
    levels = [grams]
    for order in range(ORDER - 1, 0, -1):
        levels.append(stored(levels[-1].groupBy(F.right("gram", F.lit(order)).alias("gram")).agg(F.count("gram").alias("n")), "shorter-grams"))
    characters = max(levels[-1].count(), 1)  # below single characters, all are alike
    for order, level in enumerate(reversed(levels), 1):
        one, two, more = _discounts(level)
        cut = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        level = level.withColumn("context", F.left("gram", F.lit(order - 1))).withColumn("cut", cut)
        whole = level.groupBy("context").agg(F.sum("n").alias("whole"), F.sum("cut").alias("left"))
        level = level.join(whole, "context")
        if order == 1:
            level = level.withColumn("lower", F.lit(1 / characters))
        else:
            level = level.withColumn("suffix", F.right("gram", F.lit(order - 1))).join(probabilities, "suffix")
        level = level.withColumn("p", (F.col("n") - F.col("cut") + F.col("left") * F.col("lower")) / F.col("whole"))
        probabilities = level.select(F.col("gram").alias("suffix"), F.col("p").alias("lower"))
    return level.select("part", "n", F.round(-F.ln("p") * UNIT).cast("bigint").alias("value"))


def word_surprises(docs: DataFrame) -> DataFrame:
    """(part, n, value) of each word in ``docs`` (text): its hash, how often it occurs, and its surprise in :data:`UNIT` parts of a nat."""
    words = stored(word_counts(docs), "corpus-words")
    grams = stored(smoothed(stored(gram_counts(words), "corpus-grams")), "gram-surprises")

    def read(part: TextSlice):
        _, hashes, offsets = _grams(part)
        return hashes, offsets, [part.words(NOT_WHITE, fold_case=False).hashes.view(np.int64)]

    found = summed(words.withColumnRenamed("word", "text"), {"n": "bigint"}, ("hash",), grams, read)
    return stored(found.select(F.col("hash").alias("part"), "n", F.col("total").alias("value")), "word-surprises")
