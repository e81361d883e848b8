"""Sums over the parts of texts: each part has a value, and a text gets the sum of its parts' values.

Parts are very unevenly frequent.  The most frequent ones, a bounded number, go
to every task as a sorted array of hashes with their values.  All others, each
in few texts, are shuffled to a join with theirs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.llm.text import TextSlice, mix, slices

MOST_COMMON = 1 << 19


def most_common(parts: DataFrame, most: int) -> tuple[int, DataFrame]:
    """The ``most`` rows of ``parts`` (n, ...) with the highest n, and the n of the last one.

    There are few different values of n, so they are ranked instead of the
    rows.  Which rows with the last n belong to the result is left open.
    """
    levels = parts.groupBy("n").agg(F.count("n").alias("rows"))
    before = F.coalesce(F.sum("rows").over(Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = levels.withColumn("before", before).where(F.col("before") < most).orderBy("n").first()
    if last is None:
        return 2**62, parts.limit(0)
    return last["n"], parts.where(F.col("n") > last["n"]).unionByName(parts.where(F.col("n") == last["n"]).limit(most - last["before"]))


def summed(rows: DataFrame, keep: dict[str, str], measures: tuple[str, ...], parts: DataFrame,
           read: Callable[[TextSlice], tuple[np.ndarray, np.ndarray, list[np.ndarray]]], most: int = MOST_COMMON) -> DataFrame:
    """The columns ``keep`` of ``rows`` (..., text), whole numbers measured on the text, and ``total``.

    ``read`` gives for a slice of texts the hashes of all parts, the offsets of
    each text's parts, and the ``measures``.  ``parts`` (part, n, value) has the
    value of each hash and how often it occurs.  A part without a value counts 0.
    No column may be called row, part, times, value or total.
    """
    least, common = most_common(parts, most)
    common = common.select("part", "value").toArrow().sort_by("part")
    known, values = (np.append(common[name].to_numpy(), 0) for name in ("part", "value"))
    unknown = len(known) - 1  # place of a part that is not in the table
    own = [*(f"{name} {kind}" for name, kind in keep.items()), *(f"{name} bigint" for name in measures), "total bigint"]

    def split(batches):
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch.column(len(keep))):
                hashes, offsets, measured = read(part)
                hashes, n = hashes.view(np.int64), len(offsets) - 1
                at = np.searchsorted(known[:unknown], hashes)
                at[known[at] != hashes] = unknown
                running = np.concatenate([[0], np.cumsum(values[at])])
                other = np.flatnonzero(at == unknown)
                text = np.searchsorted(offsets, other, "right") - 1
                mine = np.arange(row, row + n)
                row += n
                # A text's own row has a random part that it holds 0 times, which spreads these rows over the join.
                columns = [np.concatenate([mine, mine[text]]), np.concatenate([mix(mine.astype(np.uint64)).view(np.int64), hashes[other]]),
                           np.repeat([0, 1], [n, len(other)])]
                blank = lambda values: pa.concat_arrays([values, pa.nulls(len(other), values.type)])
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, columns), *[blank(batch.column(i).slice(part.first, n)) for i in range(len(keep))],
                     *[blank(pa.array(m.astype(np.int64))) for m in [*measured, np.diff(running[offsets])]]],
                    names=["row", "part", "times", *keep, *measures, "total"])

    split_rows = rows.select(*[F.col(name).cast(kind).alias(name) for name, kind in keep.items()], "text").mapInArrow(
        split, ", ".join(["row bigint", "part bigint", "times bigint", *own]))
    rest = parts.where(F.col("n") <= least).select("part", "value")
    total = F.sum(F.coalesce("total", F.lit(0)) + F.col("times") * F.coalesce("value", F.lit(0)))
    return (split_rows.join(rest, "part", "left").groupBy("row")
            .agg(*[F.max(name).alias(name) for name in (*keep, *measures)], total.alias("total")).drop("row"))
