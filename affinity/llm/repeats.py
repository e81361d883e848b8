"""Passages that were written before: find and remove repeated windows of words.

Listing every window of a corpus would shuffle several times its size.  So
windows are doubled level by level: only where a run of half the window's
length repeats can the whole window repeat, and only there is it looked at.

Half runs are sampled, too.  Of those inside a window, the one with the lowest
hash is its anchor.  Equal windows have equal anchors, so no repeat is lost,
but only about one half run in six is anybody's anchor.  Neighbouring windows
with the same anchor travel as one block: equal blocks need no look at their
windows, which saves most of the work where whole documents are copied.  What
a task can decide among its own texts, it does not send to others, so a passage
in very many documents gives each task one row to compare.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm.frames import KeyFilter, key_filter, stored
from affinity.llm.text import NOT_WHITE, TextSlice, mix, runs_of, slices

WINDOW = 20


def _lowest_at(values: np.ndarray, span: int) -> np.ndarray:
    """Place of the lowest of each ``span`` values in a row, the first of equal ones."""
    at, width = np.arange(len(values)), 1
    while width < span:
        step = min(width, span - width)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        width += step
    return at


def _blocks(part: TextSlice, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The windows of a slice in blocks that share an anchor.

    Returns the hashes of all windows, the place of each window's first word,
    where each block begins among the windows (and the end), and its anchor.
    """
    words = part.words(NOT_WHITE, fold_case=False)
    half = window // 2
    halves, _, half_offsets = runs_of(words, half)
    windows, first, offsets = runs_of(words, window)
    if not len(windows):
        return windows, first, np.zeros(1, np.int64), windows
    shift = np.repeat(half_offsets[:-1] - words.offsets[:-1], np.diff(offsets))
    anchors = _lowest_at(halves, window - half + 1)[first + shift]
    begins = np.flatnonzero(np.concatenate([[True], np.diff(anchors) != 0]))
    return windows, first, np.append(begins, len(windows)), halves[anchors[begins]]


def repeated_anchors(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(anchor): hashes of the anchors that stand in more than one place of ``docs`` (text)."""

    def count(batches):
        for batch in batches:
            anchors = [_blocks(part, window)[3] for part in slices(batch.column(0))]
            if anchors:
                anchors, n = np.unique(np.concatenate(anchors), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(n)], names=["anchor", "n"])

    return (docs.select("text").mapInArrow(count, "anchor bigint, n bigint")
            .groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor"))


@dataclass
class _Blocks:
    """Blocks of one batch of texts, in their order."""

    row: np.ndarray
    """The text in the batch."""
    start: np.ndarray
    """Number of the first word in its text."""
    n: np.ndarray
    """How many windows it has."""
    anchor: np.ndarray
    block: np.ndarray
    """Hash of all its words."""
    windows: np.ndarray
    """Hashes of the windows, block after block."""

    @classmethod
    def of(cls, part: TextSlice, wanted: KeyFilter, window: int) -> _Blocks:
        """The blocks of a slice whose anchor may be ``wanted``."""
        windows, first, borders, anchors = _blocks(part, window)
        keep = np.flatnonzero(wanted.may_hold(anchors))
        begins, ends = borders[:-1][keep], borders[1:][keep]
        offsets = part.words(NOT_WHITE, fold_case=False).offsets
        text = np.searchsorted(offsets, first[begins], "right") - 1
        # The first and the last window of a block overlap, so they tell all of its words.
        n = ends - begins
        blocks = mix(mix(windows[begins] + np.uint64(1)) + windows[ends - 1] + n.astype(np.uint64))
        return cls(text + part.first, first[begins] - offsets[text], n, anchors[keep], blocks,
                   windows[np.repeat(begins - np.cumsum(n) + n, n) + np.arange(n.sum())])

    def repeated(self, order: np.ndarray) -> np.ndarray:
        """Which blocks equal one that stands earlier, where ``order`` ranks the texts."""
        place = np.lexsort((self.start, order[self.row], self.block))
        text, start, block = order[self.row][place], self.start[place], self.block[place]
        lead = np.ones(len(place), bool)
        lead[1:] = block[1:] != block[:-1]
        lead = np.flatnonzero(lead)[np.cumsum(lead) - 1]
        result = np.zeros(len(place), bool)
        result[place] = (text != text[lead]) | (start != start[lead])
        return result


def _blocks_to_compare(docs: DataFrame, wanted: KeyFilter, window: int) -> DataFrame:
    """What ``docs`` (doc_id, version, text) have in blocks whose anchor may repeat.

    A row is either a block with its hash and its windows, or words from
    ``start`` to ``end`` that stand earlier in the same task.
    """
    schema = pa.schema({"doc_id": pa.int64(), "version": pa.int64(), "start": pa.int64(), "end": pa.int64(),
                        "anchor": pa.int64(), "block": pa.int64(), "windows": pa.list_(pa.int64())})

    def find(batches):
        for batch in batches:
            parts = [_Blocks.of(part, wanted, window) for part in slices(batch.column(2))]
            if not parts:
                continue
            found = _Blocks(*[np.concatenate([getattr(part, field.name) for part in parts]) for field in fields(_Blocks)])
            ids = batch.column(0).is_valid().to_numpy(zero_copy_only=False), batch.column(0).fill_null(0).to_numpy(), batch.column(1).to_numpy()
            _, order = np.unique(np.stack([x.astype(np.int64) for x in ids], 1), axis=0, return_inverse=True)
            again = found.repeated(order)

            known = np.flatnonzero(again)
            row, start, end = found.row[known], found.start[known], found.start[known] + found.n[known] + window - 1
            begins = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (start[1:] > end[:-1])])[:len(row)])
            lasts = np.append(begins[1:], len(row))[:len(begins)] - 1
            rows = pa.array(row[begins])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(start[begins]), pa.array(end[lasts]),
                 pa.array(found.anchor[known][begins].view(np.int64)), pa.nulls(len(rows), pa.int64()),
                 pa.nulls(len(rows), schema.field("windows").type)], schema=schema)

            new, rows = ~again, pa.array(found.row[~again])
            offsets = np.concatenate([[0], np.cumsum(found.n[new])])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(found.start[new]), pa.nulls(len(rows), pa.int64()),
                 pa.array(found.anchor[new].view(np.int64)), pa.array(found.block[new].view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                          pa.array(found.windows[np.repeat(new, found.n)].view(np.int64)))], schema=schema)

    return docs.select("doc_id", "version", "text").mapInArrow(
        find, "doc_id bigint, version bigint, start bigint, end bigint, anchor bigint, block bigint, windows array<bigint>")


def _versions(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``version``, which tells rows of one doc_id apart by their texts."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("version"), "text")


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, version, start, end): words of ``docs`` in windows that also start earlier; spans may overlap."""
    docs = _versions(docs)
    anchors = stored(repeated_anchors(docs, window), "repeated-anchors")
    rows = stored(_blocks_to_compare(docs, key_filter(anchors), window).join(anchors, "anchor", "left_semi").drop("anchor"),
                  "repeated-blocks")
    place = F.struct("doc_id", "version", "start")

    def with_first(rows: DataFrame, key: str) -> DataFrame:
        """``rows`` with the first place where their ``key`` occurs, null if it occurs once."""
        first = rows.groupBy(key).agg(F.min(place).alias("first"), F.count(key).alias("n")).where("n > 1").drop("n")
        return rows.join(first, key, "left").withColumn("later", F.coalesce(F.col("first") != place, F.lit(False)))

    blocks = stored(with_first(rows.where("block is not null"), "block").select(
        "doc_id", "version", "start", F.when(F.col("later"), F.col("start") + F.size("windows") + window - 1).alias("end"),
        F.when(~F.col("later"), F.col("windows")).alias("windows")), "compared-blocks")
    windows = (blocks.select("doc_id", "version", F.col("start").alias("from"), F.posexplode("windows").alias("i", "window"))
               .select("doc_id", "version", (F.col("from") + F.col("i")).alias("start"), "window"))
    windows = with_first(windows, "window").where("later").withColumn("end", F.col("start") + window)
    span = ["doc_id", "version", "start", "end"]
    return (rows.where("block is null").select(span).unionByName(blocks.where("end is not null").select(span))
            .unionByName(windows.select(span)))


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove from each row of ``docs`` (doc_id, text) the passages that were written before.

    Words are delimited by ASCII white space and compared as they are.  A word
    goes if it lies in a window of ``window`` words that also starts earlier:
    in a document with a smaller doc_id, or further ahead in the same one.  All
    windows are judged on the text as it came.

    Returns doc_id, n_words, n_removed and text, the words left, joined by one space.

    A null or empty text has no words.  Rows that share a doc_id are ordered
    by a hash of their texts; those that share the text as well count as one
    document.  A row without a doc_id comes before all others.  Other columns
    do not matter.  Windows are compared by 64-bit hashes.
    """
    spans = repeated_spans(docs, window).groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    spans = stored(spans.select(F.col("doc_id").alias("of"), F.col("version").alias("of_version"), "spans"), "repeated-spans")
    schema = pa.schema({"doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "text": pa.string()})

    def remove(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                n_words, n_removed, texts = [], [], []
                for text, spans in zip(part.column(1).cast(pa.binary()), part.column(2)):
                    words = (text.as_py() or b"").split()
                    n_words.append(len(words))
                    if spans.is_valid:
                        change = np.zeros(len(words) + 1, np.int64)
                        np.add.at(change, spans.values.field("start").to_numpy(), 1)
                        np.add.at(change, spans.values.field("end").to_numpy(), -1)
                        words = list(compress(words, np.cumsum(change)[:-1] == 0))
                    n_removed.append(n_words[-1] - len(words))
                    texts.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, (n_words, n_removed)), pa.array(texts, pa.string())],
                                                 schema=schema)

    return (_versions(docs).join(spans, F.expr("doc_id <=> of and version = of_version"), "left")
            .select("doc_id", "text", "spans").mapInArrow(remove, "doc_id bigint, n_words bigint, n_removed bigint, text string"))
