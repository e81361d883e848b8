"""Quality rules: length, repetition, and a band of perplexities for each language.

The language model is fitted on the corpus itself, so ordinary text has
ordinary perplexity.  Boilerplate and repetition are too easy for the model,
random characters and words with symbols attached too hard.  What is ordinary is read from the quartiles of
each language; short texts vary more, so their band is wider.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm import perplexity
from affinity.llm.frames import stored
from affinity.llm.sums import summed
from affinity.llm.text import NOT_WHITE, TextSlice, Words, mix, runs_of, slices

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
REPEATED_RUN = 8

FENCE = 3
"""Distance of a band's ends from the quartiles, in interquartile ranges."""

TOLERANCE = 0.2
"""Log perplexity by which a text of any length may leave its band."""

SYMBOLS = b"#*$%&|<>"

_LINE = np.arange(256) != ord("\n")
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_WORD_CHARACTER = NOT_WHITE & ((np.arange(256) < 128) | (np.arange(256) >= 192))
"""Bytes that begin a character of a word."""


def _per_text(marked: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many entries are marked in each text."""
    return np.diff(np.concatenate([[0], np.cumsum(marked)])[offsets])


def _repeated_lines(part: TextSlice) -> np.ndarray:
    """Lines with a word that equal an earlier line of the text."""
    lines = part.words(_LINE, fold_case=False)
    filled = np.concatenate([[0], np.cumsum(NOT_WHITE[part.data])])
    worded = filled[lines.ends] > filled[lines.starts]
    text = np.repeat(np.arange(len(lines.counts)), lines.counts)
    again = np.ones(len(text), bool)
    again[np.unique(lines.hashes ^ mix(text.astype(np.uint64)), return_index=True)[1]] = False
    return _per_text(again & worded, lines.offsets)


def _repeated_words(words: Words, k: int) -> np.ndarray:
    """Words inside runs of ``k`` words that occur twice or more in their text."""
    hashes, first, offsets = runs_of(words, k)
    text = np.repeat(np.arange(len(words.counts)), np.diff(offsets))
    _, where, counts = np.unique(hashes ^ mix(text.astype(np.uint64)), return_inverse=True, return_counts=True)
    change = np.zeros(len(words.hashes) + 1, np.int64)
    repeated = first[counts[where] > 1]
    np.add.at(change, repeated, 1)
    np.add.at(change, repeated + k, -1)
    return _per_text(np.cumsum(change)[:-1] > 0, words.offsets)


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measured(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, lang, text): doc_id, lang, the :data:`COUNTS`, and the log perplexity per word."""

    def read(part: TextSlice):
        words = part.words(NOT_WHITE, fold_case=False)
        return words.hashes, words.offsets, [
            words.counts, _per_text(_WORD_CHARACTER[part.data], part.offsets), _per_text(_SYMBOL[part.data], part.offsets),
            _repeated_lines(part), _repeated_words(words, REPEATED_RUN)]

    texts = summed(docs, {"doc_id": "bigint", "lang": "string"}, COUNTS, perplexity.word_surprises(docs), read)
    surprise = F.when(F.col("n_words") > 0, F.col("total") / perplexity.UNIT / F.col("n_words")).otherwise(F.lit(0.0))
    return texts.select("doc_id", "lang", *COUNTS, surprise.alias("surprise"))


def bands(texts: DataFrame) -> DataFrame:
    """Per language of ``texts`` (lang, surprise, n_words): the middle, and how far a text of one word may be from it."""
    middle = texts.groupBy("lang").agg(F.percentile_approx("surprise", 0.5).alias("middle")).withColumnRenamed("lang", "of")
    apart = (F.col("surprise") - F.col("middle")) * F.sqrt("n_words")
    quartiles = (texts.join(F.broadcast(middle), F.expr("lang <=> of"))
                 .groupBy("of", "middle").agg(F.percentile_approx(apart, [0.25, 0.75]).alias("q")))
    reach = FENCE * (F.col("q")[1] - F.col("q")[0])
    return quartiles.select("of", "middle", (F.col("q")[0] - reach).alias("below"), (F.col("q")[1] + reach).alias("above"))


def judged(docs: DataFrame) -> DataFrame:
    """Apply the rules to each row of ``docs`` (doc_id, lang, text).

    Returns doc_id, lang, the :data:`COUNTS`, surprise (log perplexity per
    word), base_failed and kept.
    A text fails the base rules with fewer than 20 words, or with more than 30
    percent of its words in repeated runs of 8; it is kept if it passes them
    and its perplexity lies in the band of its language.

    Null and empty texts have no words and fail.  Rows without a language
    share a band.  Rows that repeat a doc_id are judged one by one.
    """
    texts = stored(measured(docs), "text-rules")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    texts = texts.withColumn("base_failed", failed)
    ordinary = stored(bands(texts.where("not base_failed")), "perplexity-bands")
    apart = F.col("surprise") - F.col("middle")
    inside = apart.between(F.col("below") / F.sqrt("n_words") - TOLERANCE, F.col("above") / F.sqrt("n_words") + TOLERANCE)
    return (texts.join(ordinary, F.expr("lang <=> of"), "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
            .drop("of", "middle", "below", "above"))
