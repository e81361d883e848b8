"""Neighbourhood propensity scores without forming member pairs.

For member u and a condition h that u does not hold in train:

    s(u, h)   = sum_{v != u} sim(u, v) T(v, h) / sum_{v != u} sim(u, v)
    score     = base(h) + (1 - base(h)) s(u, h), null when the divisor is 0
    train cells score 0

Writing sim(u, v) = inv(u) inv(v) sum_k idf(k)^2 T(u, k) T(v, k) and
M[k, h] = sum_v inv(v) T(v, k) T(v, h) (a condition x condition table,
at most 254 x 254 rows) gives

    numerator(u, h)   = inv(u) sum_{k in T(u)} idf(k)^2 M[k, h]
    denominator(u)    = inv(u) sum_{k in T(u)} idf(k)^2 (M[k, k] - inv(u))

(the self term of the numerator is 0 because T(u, h) = 0 in every scored
cell; the denominator removes it explicitly).  M is built from pairs
inside each member's own train list, so the cost is sum_u |T(u)|^2 plus
one row per member and condition, linear in members, where the pairwise
form costs members squared.  Scores are rounded to ``SCORE_DECIMALS``.  Whether the divisor is 0 is decided exactly:
it is positive if and only if u has a train condition with idf > 0 that
another member also holds in train.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.sources.tables import NUM_CONDITIONS

CELLS_PER_TASK = 2_000_000
"""Expanded (member, condition) rows one scoring task produces."""

SCORE_DECIMALS = 12
"""Scores are rounded to 12 decimals: far below any threshold step, far above the
rounding noise of the two summation orders, so a score that is 1 (or a threshold)
in exact arithmetic compares as such."""


def _denoise(x):
    scale = F.lit(10.0 ** SCORE_DECIMALS)
    return F.rint(x * scale) / scale


def member_profiles(members: DataFrame, cells: DataFrame, weights: DataFrame,
                    norms: DataFrame | None = None) -> DataFrame:
    """One row per member: inv_norm, train and held-out id lists, and whether any neighbour exists.

    Without ``norms`` they are summed up together with the lists, which reads the cells once.
    """
    w = F.broadcast(weights.select("hcc_id", "idf", "train_count"))
    lists = (cells.join(w, "hcc_id").groupBy("eci").agg(
        F.collect_list(F.when(~F.col("held_out"), F.col("hcc_id"))).alias("train_ids"),
        F.collect_list(F.when(F.col("held_out"), F.col("hcc_id"))).alias("held_ids"),
        F.count_if(~F.col("held_out") & (F.col("idf") > 0) & (F.col("train_count") > 1)).alias("shared"),
        F.sum(F.when(~F.col("held_out"), F.col("idf") * F.col("idf"))).alias("squares")))
    if norms is None:
        lists = lists.withColumn("inv_norm", F.when(F.col("squares") > 0, F.lit(1.0) / F.sqrt("squares")))
    else:
        lists = norms.join(lists, "eci", "left")
    empty = F.array().cast("array<int>")
    return (members.select("eci").join(lists, "eci", "left")
            .select("eci",
                    F.coalesce("inv_norm", F.lit(0.0)).alias("inv_norm"),
                    F.coalesce("train_ids", empty).alias("train_ids"),
                    F.coalesce("held_ids", empty).alias("held_ids"),
                    F.coalesce("shared", F.lit(0)).alias("shared")))


def cooccurrence_weights(profiles: DataFrame, weights: DataFrame) -> DataFrame:
    """(k, h, w, dk) for every train condition k and every condition h = 1..254.

    w = idf(k)^2 M[k, h] (0 where no member holds both) and
    dk = idf(k)^2 M[k, k], the k-th term of a member's similarity total
    before its own share is removed.  At most 254 x 254 rows, fixed by
    the matrix layout, so the table is always broadcast.
    """
    weighted = profiles.where(F.col("inv_norm") > 0).select("inv_norm", "train_ids")
    k = weighted.select("inv_norm", "train_ids", F.explode("train_ids").alias("k"))
    kh = k.select("inv_norm", "k", F.explode("train_ids").alias("h"))
    m = kh.groupBy("k", "h").agg(F.sum("inv_norm").alias("m"))
    idf2 = F.broadcast(weights.select(F.col("hcc_id").alias("k"), (F.col("idf") * F.col("idf")).alias("idf2")))
    diag = m.where(F.col("k") == F.col("h")).select("k", F.col("m").alias("mkk"))
    full = (diag.join(idf2, "k")
            .select("k", "idf2", (F.col("idf2") * F.col("mkk")).alias("dk"),
                    F.explode(F.sequence(F.lit(1), F.lit(NUM_CONDITIONS))).alias("h")))
    return (full.join(m, ["k", "h"], "left")
            .select("k", "h", (F.col("idf2") * F.coalesce(F.col("m"), F.lit(0.0))).alias("w"), "dk", "idf2"))


def held_matrix(lists: pa.ListArray) -> np.ndarray:
    """A row for each list of condition ids, with 1 in the column of each of its conditions."""
    held = np.zeros((len(lists), NUM_CONDITIONS + 1))
    held[np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False)),
         lists.flatten().to_numpy(zero_copy_only=False)] = 1
    return held


def neighborhood_scores(profiles: DataFrame, weights: DataFrame,
                        score_members: DataFrame | None = None) -> DataFrame:
    """(eci, hcc_id, is_train, held_out, score) for every member and condition 1..254.

    Neighbours always come from all ``profiles``; ``score_members`` (eci)
    restricts which members' cells are produced.  A member stays one row
    until all conditions are scored: a batch of members is multiplied with
    the condition x condition table, and only the result becomes cells.
    """
    # At most 254 x 254 terms and 254 base rates, fixed by the matrix layout.
    terms = cooccurrence_weights(profiles, weights).toPandas()
    size = NUM_CONDITIONS + 1
    table, total, own = np.zeros((size, size)), np.zeros(size), np.zeros(size)
    table[terms["k"], terms["h"]] = terms["w"]
    total[terms["k"]], own[terms["k"]] = terms["dk"], terms["idf2"]
    base = np.zeros(size)
    for row in weights.select("hcc_id", "base_rate").collect():
        base[row.hcc_id] = row.base_rate or 0.0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = held_matrix(batch.column("train_ids"))
            norms, shared = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("inv_norm", "shared"))
            similar = np.where(shared > 0, held @ total - norms * (held @ own), 1.0)
            scores = np.rint((base + (1 - base) * (held @ table / similar[:, None])) * 10.0**SCORE_DECIMALS) / 10.0**SCORE_DECIMALS
            scores[held > 0] = 0.0
            unknown = (shared <= 0)[:, None] & (held == 0)
            cells = pa.array(scores[:, 1:].ravel(), mask=unknown[:, 1:].ravel())
            lists = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * NUM_CONDITIONS, cells)
            yield pa.RecordBatch.from_arrays([batch.column("eci"), batch.column("train_ids"), batch.column("held_ids"), lists],
                                             names=["eci", "train_ids", "held_ids", "scores"])

    if score_members is not None:
        profiles = profiles.join(score_members.select("eci"), "eci", "left_semi")
    # A small row gives 254 cells: size the tasks by these, not by the bytes that partition coalescing would go by.
    n_tasks = max(profiles.sparkSession.sparkContext.defaultParallelism, -(-profiles.select("eci").count() * NUM_CONDITIONS // CELLS_PER_TASK))
    scored = profiles.repartition(n_tasks, "eci").mapInArrow(
        score, "eci bigint, train_ids array<int>, held_ids array<int>, scores array<double>")
    return (scored.select("eci", "train_ids", "held_ids", F.posexplode("scores").alias("at", "score"))
            .withColumn("hcc_id", F.col("at") + 1)
            .select("eci", "hcc_id", F.array_contains("train_ids", F.col("hcc_id")).alias("is_train"),
                    F.array_contains("held_ids", F.col("hcc_id")).alias("held_out"), "score"))


def population_model(profiles: DataFrame, weights: DataFrame) -> DataFrame:
    """(k, h, w, dk, idf2, holders): all that scoring members from outside needs to know of the population.

    The terms of :func:`cooccurrence_weights` and how many members hold k.
    One more condition, 0, that nobody holds and that adds nothing: listed with
    every new member, it gives also those with unknown conditions only a row
    for each h.  At most 255 x 254 rows.
    """
    holders = F.broadcast(weights.select(F.col("hcc_id").alias("k"), F.col("train_count").alias("holders")))
    known = cooccurrence_weights(profiles, weights).join(holders, "k").select("k", "h", "w", "dk", "idf2", "holders")
    nothing = weights.select(F.lit(0).alias("k"), F.col("hcc_id").alias("h"), *[F.lit(0.0).alias(c) for c in ("w", "dk", "idf2")],
                             F.lit(0).cast("bigint").alias("holders"))
    return known.unionByName(nothing)


def score_new_members(members: DataFrame, profiles: DataFrame, model: DataFrame, weights: DataFrame) -> DataFrame:
    """(eci, hcc_id, score) for each of ``members`` (eci, conditions) and each condition they lack.

    Neighbours are the population of ``profiles``, known by its ``model`` and
    ``weights`` only.  A member who is in the population is not their own
    neighbour: their share, as it stands there, is taken out again.  The score
    is null without a neighbour.  A member's scores depend on no other new member.
    """
    own = profiles.select("eci", F.col("train_ids").alias("own_ids"), F.col("inv_norm").alias("own_norm"))
    members = members.join(own, "eci", "left")
    n_out = members.agg(F.sum(F.size("conditions") + 1)).first()[0] or 0
    n_tasks = max(members.sparkSession.sparkContext.defaultParallelism, -(-n_out * NUM_CONDITIONS // CELLS_PER_TASK))
    held = members.repartition(n_tasks, "eci").select(
        "eci", "conditions", "own_ids", "own_norm", F.explode(F.concat(F.array(F.lit(0)), "conditions")).alias("k"))
    rows = held.join(F.broadcast(model), "k").where(~F.array_contains("conditions", F.col("h")))
    holds = lambda c: F.coalesce(F.array_contains("own_ids", F.col(c)), F.lit(False)).cast("int")
    share = F.when(holds("k") == 1, F.col("idf2") * F.col("own_norm")).otherwise(F.lit(0.0))
    sums = rows.groupBy("eci", "h").agg(
        F.sum(F.col("w") - share * holds("h")).alias("wsum"), F.sum(F.col("dk") - share).alias("dsum"),
        F.max((F.col("idf2") > 0) & (F.col("holders") > holds("k"))).alias("shared"))
    base = F.broadcast(weights.select(F.col("hcc_id").alias("h"), "base_rate"))
    s = F.when(F.col("shared"), F.col("wsum") / F.col("dsum"))
    return sums.join(base, "h").select(
        "eci", F.col("h").cast("int").alias("hcc_id"),
        _denoise(F.col("base_rate") + (F.lit(1.0) - F.col("base_rate")) * s).alias("score"))


def reasons(chosen: DataFrame, profiles: DataFrame, weights: DataFrame, k: int) -> DataFrame:
    """The ``k`` recorded conditions that speak most for each of ``chosen`` (eci, hcc_id, ...), as (..., reason_rank, reason_id, weight).

    ``chosen`` are conditions that the members lack, at most a few for each.
    The weight of a recorded condition is its share of the similarity-weighted
    neighbour average, so the weights of all of them add up to that average.
    Weights are compared to 6 decimals, ties go to the smaller id; weights of 0 are no reasons.
    """
    model = F.broadcast(cooccurrence_weights(profiles, weights).withColumnRenamed("k", "reason_id"))
    held = profiles.where(F.col("inv_norm") > 0).select("eci", "inv_norm", F.explode("train_ids").alias("reason_id"))
    terms = chosen.join(held, "eci").join(model.withColumnRenamed("h", "hcc_id"), ["reason_id", "hcc_id"])
    cell = Window.partitionBy("eci", "hcc_id")
    similarity = F.sum(F.col("dk") - F.col("idf2") * F.col("inv_norm")).over(cell)
    ranked = F.row_number().over(cell.orderBy(F.round("weight", 6).desc(), "reason_id"))
    # A positive term comes from another member, so the similarity behind it is not 0.
    return (terms.withColumn("similarity", similarity).where("w > 0").withColumn("weight", F.col("w") / F.col("similarity"))
            .withColumn("reason_rank", ranked)
            .where(F.col("reason_rank") <= k).select(*chosen.columns, "reason_rank", "reason_id", "weight"))
