"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  A run of three letters
is bound into one vector by shifting the letters' vectors by their place and
multiplying them, so different runs have almost orthogonal vectors.  The
vectors of all runs of a text are bundled, that is summed with the logarithm
of their frequency, into its profile.
A language's prototype is the sum of the profiles of its documents at equal
length, and a text gets the language whose prototype has the largest cosine.

Profiles have a fixed length, so the texts are read once and a language costs
the same however many documents teach it.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm.frames import stored

DIMENSIONS = 512
UNDETERMINED = "und"

LETTER_VECTORS = 1024
"""Random vectors; letters whose code points are equal modulo this number share one.  0 stands for a word's border."""


def _letter_table() -> np.ndarray:
    """The vector number of each code point up to U+FFFF: upper case as lower case, 0 for anything but letters."""
    table = np.zeros(1 << 16, np.int64)
    for code in range(1 << 16):
        c = chr(code)
        if c.isalpha():
            table[code] = _vector_of(c)
    return table


def _vector_of(letter: str) -> int:
    return 1 + ord(unicodedata.normalize("NFC", letter.lower())[0]) % (LETTER_VECTORS - 1)


def _letters(text: str, table: np.ndarray) -> np.ndarray:
    """Vector numbers of a text's letters, a single 0 before, between and after words; empty without letters."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    letters = table[np.minimum(codes, 0xFFFF)]
    for i in np.flatnonzero(codes > 0xFFFF):
        letters[i] = _vector_of(chr(codes[i])) if chr(codes[i]).isalpha() else 0
    if not letters.any():
        return letters[:0]
    letters = np.concatenate([[0], letters, [0]])
    return letters[np.concatenate([[True], (letters[1:] != 0) | (letters[:-1] != 0)])]


def _profiler():
    """Function from a text to its profile, scaled to bytes; None for a text without letters."""
    table = _letter_table()
    third = np.random.default_rng(11).choice(np.array([-1, 1], np.int8), (LETTER_VECTORS, DIMENSIONS))
    second, first = np.roll(third, 1, axis=1), np.roll(third, 2, axis=1)

    def profile(text: str) -> bytes | None:
        letters = _letters(text, table)
        if not len(letters):
            return None
        runs, counts = np.unique((letters[:-2] * LETTER_VECTORS + letters[1:-1]) * LETTER_VECTORS + letters[2:],
                                 return_counts=True)
        total = np.zeros(DIMENSIONS, np.float32)
        for i in range(0, len(runs), 4096):
            part = runs[i:i + 4096]
            bound = first[part >> 20] * second[(part >> 10) & 1023] * third[part & 1023]
            total += np.log1p(counts[i:i + 4096]).astype(np.float32) @ bound.astype(np.float32)
        return np.round(total * (127 / np.abs(total).max())).astype(np.int8).tobytes() if total.any() else bytes(DIMENSIONS)

    return profile


def profiles(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, profile) of each row of ``docs`` (doc_id, lang, text); the profile is null without letters."""

    def measure(batches):
        profile = _profiler()
        for batch in batches:
            rows = [profile(text.as_py() or "") for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rows, pa.binary())],
                                             names=["doc_id", "lang", "profile"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("lang").cast("string"), "text").mapInArrow(
        measure, "doc_id bigint, lang string, profile binary")


def _unit_rows(column: pa.Array) -> np.ndarray:
    """Profiles as rows of length 1."""
    rows = np.frombuffer(b"".join(column.to_pylist()), np.int8).reshape(-1, DIMENSIONS).astype(np.float32)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def prototypes(taught: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in order, and their prototypes as rows, from ``taught`` (lang, profile)."""

    def sums(batches):
        for batch in batches:
            rows, langs = _unit_rows(batch.column(1)), np.array(batch.column(0).to_pylist(), dtype=object)
            for lang in set(langs):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * DIMENSIONS), pa.array(np.arange(DIMENSIONS, dtype=np.int32)),
                     pa.array(rows[langs == lang].sum(axis=0).astype(float))], names=["lang", "place", "total"])

    total = (taught.where("lang is not null and profile is not null").select("lang", "profile")
             .mapInArrow(sums, "lang string, place int, total double").groupBy("lang", "place").agg(F.sum("total").alias("total")))
    total = total.toPandas()
    langs = sorted(set(total["lang"]))
    rows = np.zeros((len(langs), DIMENSIONS))
    rows[[langs.index(x) for x in total["lang"]], total["place"]] = total["total"]
    return langs, rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def predict_languages(docs: DataFrame) -> DataFrame:
    """(doc_id, lang_pred, score) for each row of ``docs`` (doc_id, lang, text).

    Languages are learned from the rows whose ``lang`` is not null; set it to
    null to hold a row out.  ``score`` is the cosine of the text's profile and
    the prototype of its language, 0 if negative.

    Texts that are null or have no letter get ``und`` and 0, and so does every
    text if nothing was learned.  Between equal cosines the first language by
    name wins.  Rows that repeat a doc_id are predicted one by one.
    """
    measured = stored(profiles(docs), "language-profiles")
    langs, known = prototypes(measured)

    def predict(batches):
        for batch in batches:
            usable = batch.column(1).is_valid().to_numpy(zero_copy_only=False) & bool(langs)
            names, scores = np.full(batch.num_rows, UNDETERMINED, object), np.zeros(batch.num_rows)
            if usable.any():
                near = _unit_rows(batch.column(1).filter(pa.array(usable))) @ known.T
                names[usable] = np.array(langs, object)[near.argmax(axis=1)]
                scores[usable] = np.clip(near.max(axis=1), 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)],
                                             names=["doc_id", "lang_pred", "score"])

    return measured.select("doc_id", "profile").mapInArrow(predict, "doc_id bigint, lang_pred string, score double")
