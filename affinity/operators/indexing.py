"""Dense, reproducible row numbers without a single-task window.

``row_number()`` over an unpartitioned window sorts everything in one
task.  Here the rows are range-partitioned and sorted by the order
columns, each partition numbers its rows locally, and a per-partition
offset (one row per partition, so tiny) turns the local numbers into
global ones.  The sorted rows are checkpointed first so that the counts and
the numbering see the same partitioning even when a task is re-run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.session import checkpoint_dir


def number_rows(df: DataFrame, order: list[Column | str], name: str = "pos",
                start: int = 1) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order`` (which must be a total order)."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    fixed = ranged.checkpoint(eager=True)
    counts = fixed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                    F.lit(0))).alias("_offset"))
    return (fixed.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_local") + F.lit(start)))
            .drop("_pid", "_local", "_offset"))


def dense_id_map(keys: DataFrame, key: str, name: str = "dense_id") -> DataFrame:
    """Map each distinct ``key`` to an INT 0..n-1 by key order; the same input gives the same map."""
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    numbered = number_rows(distinct, [F.col(key)], name="_dense", start=0)
    guarded = F.when(F.col("_dense") <= F.lit(2**31 - 1), F.col("_dense").cast("int")) \
        .otherwise(F.raise_error(F.lit("more distinct ids than fit a 32-bit integer")).cast("int"))
    return numbered.select(key, guarded.alias(name))
