"""Benchmark decontamination: documents that hold windows of benchmark items.

A window is a run of ten consecutive words of an item, or the whole of a
shorter item.  This is a containment join of windows and documents.  A
document that contains a window contains each of its three-word shingles, so
it is enough to look for one of them, and the rarest is the best choice:

1. count in the corpus every shingle that the windows hold,
2. keep of each window its rarest shingle and where it stands in the window,
3. join the documents' shingles with these, and compare word by word only
   where the window fits into the document at that place.

Both passes over the texts first drop shingles by a bitmap of fixed size, so
next to nothing but true candidates is shuffled, however large the benchmark.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.llm.frames import KeyFilter, key_filter, stored, without
from affinity.llm.text import ALPHANUMERIC, Words, runs_of, slices

WINDOW_WORDS = 10
SHINGLE_WORDS = 3


def _words(data: np.ndarray, words: Words, first: int, last: int) -> list[str]:
    """The words ``first:last`` of a slice as text, A-Z lower-cased."""
    return [data[words.starts[i]:words.ends[i]].tobytes().lower().decode("utf-8", "replace") for i in range(first, last)]


def item_windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, window, n_words, n_shingle, shingles) of every window of ``items`` (item_id, text).

    ``window`` is its words joined by spaces, ``shingles`` the hashes of its
    shingles of ``n_shingle`` words in order.
    """

    def windows(batches):
        for batch in batches:
            rows = []
            for part in slices(batch.column(1)):
                words = part.words(ALPHANUMERIC)
                runs = {k: runs_of(words, k) for k in range(1, SHINGLE_WORDS + 1)}
                for i, n in enumerate(words.counts.tolist()):
                    size = min(n, window_words)
                    if not n:
                        continue
                    item, k = batch.column(0)[part.first + i].as_py(), min(size, SHINGLE_WORDS)
                    hashes, _, offsets = runs[k]
                    own = hashes[offsets[i]:offsets[i + 1]].view(np.int64).tolist()
                    text = _words(part.data, words, words.offsets[i], words.offsets[i + 1])
                    rows += [{"item_id": item, "window": " ".join(text[j:j + size]), "n_words": size, "n_shingle": k,
                              "shingles": own[j:j + size - k + 1]} for j in range(n - size + 1)]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(
                {"item_id": pa.string(), "window": pa.string(), "n_words": pa.int32(), "n_shingle": pa.int32(),
                 "shingles": pa.list_(pa.int64())}))

    return items.select(F.col("item_id").cast("string"), "text").mapInArrow(
        windows, "item_id string, window string, n_words int, n_shingle int, shingles array<bigint>")


def _shingle_counts(docs: DataFrame, wanted: KeyFilter, lengths: list[int]) -> DataFrame:
    """(shingle, n): occurrences in ``docs`` of shingles that ``wanted`` may hold."""

    def counts(batches):
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for part in slices(batch.column(0)):
                words = part.words(ALPHANUMERIC)
                for k in lengths:
                    hashes = runs_of(words, k)[0]
                    found.append(hashes[wanted.may_hold(hashes)])
            shingles, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(n)], names=["shingle", "n"])

    return docs.select("text").mapInArrow(counts, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))


def _candidates(docs: DataFrame, wanted: KeyFilter, lengths: list[int], window_words: int) -> DataFrame:
    """A row for each document, and one for each place where a shingle stands that ``wanted`` may hold.

    ``row`` numbers the documents.  At a place, ``at`` is the shingle's first
    word, and ``near`` has the words around it from word ``near_at`` on, as
    far as a window there can reach.
    """
    schema = pa.schema({"row": pa.int64(), "doc_id": pa.int64(), "n_words": pa.int64(), "shingle": pa.int64(),
                        "at": pa.int64(), "near_at": pa.int64(), "near": pa.list_(pa.string())})

    def places(batches):
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch.column(1)):
                words = part.words(ALPHANUMERIC)
                n = len(words.offsets) - 1
                nothing = [pa.nulls(n, field.type) for field in schema][3:]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + n)), batch.column(0).slice(part.first, n), pa.array(words.counts),
                     *nothing], schema=schema)
                rows = []
                for k in lengths:
                    hashes, first, _ = runs_of(words, k)
                    reach = window_words - k if k == SHINGLE_WORDS else 0
                    hits = np.flatnonzero(wanted.may_hold(hashes))
                    texts = np.searchsorted(words.offsets, first[hits], "right") - 1
                    for shingle, at, i in zip(hashes[hits].view(np.int64).tolist(), first[hits].tolist(), texts.tolist()):
                        start, end = words.offsets[i], words.offsets[i + 1]
                        low, high = max(start, at - reach), min(end, at + k + reach)
                        rows.append({"row": row + i, "shingle": shingle, "at": at - start, "near_at": low - start,
                                     "near": _words(part.data, words, low, high)})
                    if len(rows) > 20_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)
                row += n

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        places, "row bigint, doc_id bigint, n_words bigint, shingle bigint, at bigint, near_at bigint, near array<string>")


def benchmark_hits(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Find in ``docs`` (doc_id, text) the windows of benchmark ``items`` (item_id, text).

    Words are runs of ASCII letters, digits and characters beyond ASCII, with
    A-Z lower-cased.  Returns a row for each row of ``docs``: doc_id, n_words,
    n_hit (words inside an occurrence of a window) and item_ids (the items
    with such windows, as sorted strings).

    Null and empty texts have no words and no hits.  Items without words match
    nothing; an item without item_id marks words but is not listed; rows that
    repeat an item_id are one item.  Rows that repeat a doc_id are judged one
    by one.
    """
    windows = stored(item_windows(items, window_words), "benchmark-windows")
    lengths = [r[0] for r in windows.select("n_shingle").distinct().collect()]  # at most SHINGLE_WORDS values
    inside = (windows.dropDuplicates(["window"])
              .select("window", "n_words", F.posexplode("shingles").alias("offset", "shingle")))
    counts = _shingle_counts(docs, key_filter(inside.select("shingle")), lengths)
    rarest = Window.partitionBy("window").orderBy("n", "shingle", "offset")
    anchors = stored(inside.join(counts, "shingle").withColumn("place", F.row_number().over(rarest)).where("place = 1")
                     .select("shingle", "offset", "window", F.col("n_words").alias("size")), "benchmark-anchors")

    found = stored(_candidates(docs, key_filter(anchors.select("shingle")), lengths, window_words), "benchmark-places")
    start = F.col("at") - F.col("offset")
    fits = (start >= F.col("near_at")) & (start + F.col("size") <= F.col("near_at") + F.size("near"))
    same = F.array_join(F.slice("near", (F.when(fits, start - F.col("near_at")).otherwise(0) + 1).cast("int"),
                                F.col("size")), " ") == F.col("window")
    hits = stored(found.where("shingle is not null").join(anchors, "shingle").where(fits & same)
                  .select("row", "window", start.alias("start"), (start + F.col("size")).alias("end")), "benchmark-hits")

    marked = hits.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    n_hit = F.expr("""aggregate(spans, struct(0L as n, 0L as upto), (a, s) -> struct(
        a.n + greatest(0L, s.end - greatest(s.start, a.upto)) as n, greatest(a.upto, s.end) as upto), a -> a.n)""")
    named = (hits.select("row", "window").distinct().join(windows.select("window", "item_id").distinct(), "window")
             .groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    return (found.where("shingle is null").select("row", "doc_id", "n_words")
            .join(marked.select("row", n_hit.alias("n_hit")).join(named, "row"), "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a window of a benchmark item."""
    return without(docs, stored(benchmark_hits(docs, items).where("n_hit > 0").select("doc_id"), "contaminated"))
