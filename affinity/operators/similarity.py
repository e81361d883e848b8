"""Inverse-frequency weights, member norms and member-member cosine similarity.

With T(u, h) = 1 for a train cell, c(h) = train members of condition h and
N = all members (also those without any condition):

    idf(h)      = ln(N / c(h)), 0 when c(h) = 0
    sq_norm(u)  = sum_h idf(h)^2 T(u, h)
    inv_norm(u) = 1 / sqrt(sq_norm(u)), 0 when sq_norm(u) = 0
    sim(u, v)   = sum_h idf(h)^2 T(u, h) T(v, h) inv_norm(u) inv_norm(v)

The weight table has one row per condition (254, fixed by the matrix
layout), so it is always broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.operators.conditions import condition_ids
from affinity.operators.indexing import number_rows


def condition_weights(cells: DataFrame, n_members: int) -> DataFrame:
    """Per condition 1..254: train_count, all_count, base_rate = c/N, idf = ln(N/c) (0 when c = 0).

    ``cells`` is (eci, hcc_id, held_out) of recorded cells; ``n_members`` is N.
    """
    spark = cells.sparkSession
    counts = cells.groupBy("hcc_id").agg(
        F.count_if(~F.col("held_out")).alias("train_count"),
        F.count(F.lit(1)).alias("all_count"))
    n = F.lit(float(n_members))
    base = condition_ids(spark).join(counts, "hcc_id", "left")
    c = F.coalesce(F.col("train_count"), F.lit(0))
    return base.select(
        "hcc_id",
        c.alias("train_count"),
        F.coalesce(F.col("all_count"), F.lit(0)).alias("all_count"),
        F.try_divide(c.cast("double"), n).alias("base_rate"),
        F.when(c > 0, F.ln(n / c)).otherwise(F.lit(0.0)).alias("idf"),
    )


def train_cells(cells: DataFrame) -> DataFrame:
    return cells.where(~F.col("held_out")).select("eci", "hcc_id")


def member_norms(members: DataFrame, cells: DataFrame, weights: DataFrame) -> DataFrame:
    """(eci, sq_norm, inv_norm) for every member of ``members`` (0 / 0 when no weighted train cell)."""
    w = F.broadcast(weights.select("hcc_id", "idf"))
    sums = train_cells(cells).join(w, "hcc_id").groupBy("eci").agg(
        F.sum(F.col("idf") * F.col("idf")).alias("sq"))
    sq = F.coalesce(F.col("sq"), F.lit(0.0))
    return members.select("eci").join(sums, "eci", "left").select(
        "eci", sq.alias("sq_norm"),
        F.when(sq > 0, F.lit(1.0) / F.sqrt(sq)).otherwise(F.lit(0.0)).alias("inv_norm"))


def next_member_pairs(members: DataFrame) -> DataFrame:
    """(u1, u2): each member with the member of the next larger eci (numbered without a global window)."""
    numbered = number_rows(members.select("eci").distinct(), [F.col("eci")], name="pos")
    a = numbered.select(F.col("eci").alias("u1"), F.col("pos"))
    b = numbered.select(F.col("eci").alias("u2"), (F.col("pos") - 1).alias("pos"))
    return a.join(b, "pos").select("u1", "u2")


def similarity_for_pairs(pairs: DataFrame, cells: DataFrame, weights: DataFrame,
                         norms: DataFrame) -> DataFrame:
    """Similarity of the requested (u1, u2) pairs; null when either member has sq_norm 0."""
    w = F.broadcast(weights.select("hcc_id", (F.col("idf") * F.col("idf")).alias("w2")))
    tc = train_cells(cells)
    c1 = tc.select(F.col("eci").alias("u1"), "hcc_id")
    c2 = tc.select(F.col("eci").alias("u2"), "hcc_id")
    shared = (pairs.join(c1, "u1").join(c2, ["u2", "hcc_id"]).join(w, "hcc_id")
              .groupBy("u1", "u2").agg(F.sum("w2").alias("dot")))
    n1 = norms.select(F.col("eci").alias("u1"), F.col("sq_norm").alias("s1"))
    n2 = norms.select(F.col("eci").alias("u2"), F.col("sq_norm").alias("s2"))
    full = pairs.join(shared, ["u1", "u2"], "left").join(n1, "u1", "left").join(n2, "u2", "left")
    defined = (F.col("s1") > 0) & (F.col("s2") > 0)
    return full.select("u1", "u2", F.when(defined, F.coalesce(F.col("dot"), F.lit(0.0))
                                          / F.sqrt(F.col("s1") * F.col("s2"))).alias("sim"))
