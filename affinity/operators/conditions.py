"""Operators on member condition data.

The wide matrix has one row per member (eci) and one TINYINT column hccN
per condition N = 1..254: 1 = recorded, 0 = not, null = unknown.  The
wide form is kept only at the edge: every row is turned into the short
list of its recorded condition ids right where it is read, so all later
work runs on long (eci, hcc_id) rows with no member x condition product.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.functions.hashing import split_digit
from affinity.sources.tables import CONDITION_IDS, NUM_CONDITIONS, condition_columns


def condition_ids(spark) -> DataFrame:
    """The condition universe 1..254 as (hcc_id INT); its size is fixed by the matrix layout."""
    return spark.range(1, NUM_CONDITIONS + 1, numPartitions=1).select(F.col("id").cast("int").alias("hcc_id"))


def recorded_ids(wide: DataFrame) -> Column:
    """ARRAY<INT> of the condition ids whose cell equals 1 (0 and null give nothing)."""
    ids = F.array(*[F.when(F.col(c) == 1, F.lit(i)).otherwise(F.lit(0)) for i, c in zip(CONDITION_IDS, condition_columns())])
    return F.array_remove(ids, 0)


def held_out_flag(eci: Column, hcc_id: Column) -> Column:
    """A recorded cell is held out for evaluation when its split digit is 0 (about ten percent)."""
    return split_digit(eci, hcc_id) == 0


def wide_to_long(wide: DataFrame) -> DataFrame:
    """(eci, hcc_id) for every recorded cell; side columns are dropped."""
    return wide.select("eci", F.explode(recorded_ids(wide)).alias("hcc_id"))


def recorded_cells(wide: DataFrame) -> DataFrame:
    """(eci, hcc_id, held_out) for every recorded cell."""
    return wide_to_long(wide).withColumn("held_out", held_out_flag(F.col("eci"), F.col("hcc_id")))


def prevalence(wide: DataFrame, labels: DataFrame) -> DataFrame:
    """Per condition: members with it, members with an unknown cell, share of all members, title.

    One pass: a single aggregate of 2 x 254 counters (partially aggregated
    per task), unpivoted into 254 rows.
    """
    aggs = [F.count(F.lit(1)).alias("n_all")]
    for i, c in zip(CONDITION_IDS, condition_columns()):
        aggs.append(F.count_if(F.col(c) == 1).alias(f"m{i}"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"u{i}"))
    row = wide.agg(*aggs)
    stacked = row.select("n_all", F.inline(F.array(*[
        F.struct(F.lit(i).alias("hcc_id"), F.col(f"m{i}").alias("n_members"), F.col(f"u{i}").alias("n_unknown"))
        for i in CONDITION_IDS])))
    titles = labels.select(F.col("hcc_id").cast("int").alias("hcc_id"), F.col("hcc_title").alias("title"))
    return (stacked.join(F.broadcast(titles), "hcc_id", "left")
            .select("hcc_id", "title", "n_members", "n_unknown",
                    F.try_divide(F.col("n_members"), F.col("n_all")).alias("share")))


def count_check(wide: DataFrame) -> DataFrame:
    """Members whose supplied hcc_count differs from their flags, or who have unknown cells."""
    n_flags = reduce(add, [F.when(F.col(c) == 1, 1).otherwise(0) for c in condition_columns()])
    n_unknown = reduce(add, [F.when(F.col(c).isNull(), 1).otherwise(0) for c in condition_columns()])
    checked = wide.select("eci", "hcc_count", n_flags.cast("int").alias("n_flags"),
                          n_unknown.cast("int").alias("n_unknown"))
    return checked.where((F.col("hcc_count") != F.col("n_flags")) | (F.col("n_unknown") > 0))


def cooccurrence(wide: DataFrame) -> DataFrame:
    """Ordered pairs of different conditions held together by at least one member.

    Pairs are formed inside each member's own list (at most 254 x 253 per
    member, fixed by the layout) and counted with a partial aggregate, so
    the shuffle carries at most one row per condition pair and task.
    """
    lists = wide.select(recorded_ids(wide).alias("ids")).where(F.size("ids") > 1)
    a = lists.select("ids", F.explode("ids").alias("hcc_a"))
    pairs = a.select("hcc_a", F.explode("ids").alias("hcc_b")).where(F.col("hcc_a") != F.col("hcc_b"))
    both = pairs.groupBy("hcc_a", "hcc_b").agg(F.count(F.lit(1)).alias("n_both"))
    singles = wide_to_long(wide).groupBy("hcc_id").agg(F.count(F.lit(1)).alias("n"))
    sa = F.broadcast(singles.select(F.col("hcc_id").alias("hcc_a"), F.col("n").alias("n_a")))
    sb = F.broadcast(singles.select(F.col("hcc_id").alias("hcc_b"), F.col("n").alias("n_b")))
    return (both.join(sa, "hcc_a").join(sb, "hcc_b")
            .select("hcc_a", "hcc_b", "n_both",
                    (F.col("n_both") / F.sqrt(F.col("n_a").cast("double") * F.col("n_b"))).alias("cosine")))


def flag_problems(flags: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs of the long flags that cannot be used as they are.

    reason 'unknown_condition' when hcc_id has no label; else
    'conflicting_flags' when the pair holds both 0 and 1; else 'repeated'
    when it occurs more than once with one value.
    """
    known = F.broadcast(labels.select("hcc_id").distinct().withColumn("known", F.lit(True)))
    per_pair = flags.groupBy("eci", "hcc_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("flag").alias("n_values"))
    tagged = per_pair.join(known, "hcc_id", "left")
    reason = (F.when(F.col("known").isNull(), F.lit("unknown_condition"))
              .when(F.col("n_values") > 1, F.lit("conflicting_flags"))
              .when(F.col("n_rows") > 1, F.lit("repeated")))
    return (tagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("eci", "hcc_id", "reason", "n_rows"))


def known_condition_flags(flags: DataFrame, labels: DataFrame) -> DataFrame:
    """Flags whose condition has a label (a broadcast semi join on the fixed label table)."""
    return flags.join(F.broadcast(labels.select("hcc_id").distinct()), "hcc_id", "left_semi") \
        .select("eci", "hcc_id", "flag")
