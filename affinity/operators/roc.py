"""Per-condition classification rates, ROC curves and AUC of held-out scores.

Cells are (hcc_id, score, positive, negative): positive = a held-out
recorded cell, negative = a cell not recorded at all (flag 0 or unknown).
Train cells are neither (they score 0 and are never predicted at a
threshold > 0).  A null score is never predicted positive but still counts
in the denominators.

The curve uses thresholds t_k = k / K for k = 1..K.  Instead of K passes,
each cell is put in the bucket of the largest k with t_k <= score (0 when
none, or null), the buckets are counted per condition, and a running sum
from k = K down gives the number of cells predicted at every threshold.
The work is one aggregate over the cells plus K rows per condition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.operators.conditions import condition_ids
from affinity.sources.tables import NUM_CONDITIONS

THRESHOLDS = 10_000
"""Number of evenly spaced thresholds k / K, k = 1..K."""


def threshold_bucket(score: Column, k_max: int = THRESHOLDS) -> Column:
    """Largest k in 0..K with k / K <= score, computed with the same double division as the threshold."""
    k0 = F.floor(score * F.lit(k_max)).cast("bigint")
    up = F.when((k0 + 1).cast("double") / F.lit(float(k_max)) <= score, k0 + 1).otherwise(k0)
    k1 = F.when(up.cast("double") / F.lit(float(k_max)) > score, up - 1).otherwise(up)
    return F.when(score.isNull(), F.lit(0)).otherwise(
        F.least(F.greatest(k1, F.lit(0)), F.lit(k_max))).cast("int")


def evaluation_cells(scores: DataFrame) -> DataFrame:
    """(hcc_id, score, positive, negative) from a score table with is_train / held_out."""
    return scores.select(
        "hcc_id", "score",
        F.col("held_out").alias("positive"),
        (~F.col("is_train") & ~F.col("held_out")).alias("negative"))


def rates_at(cells: DataFrame, threshold: float) -> DataFrame:
    """Per condition 1..254: positives, negatives, tp, fp, tpr, fpr at one threshold (score >= p)."""
    pred = F.coalesce(F.col("score") >= F.lit(threshold), F.lit(False))
    counts = cells.groupBy("hcc_id").agg(
        F.count_if(F.col("positive")).alias("positives"),
        F.count_if(F.col("negative")).alias("negatives"),
        F.count_if(F.col("positive") & pred).alias("tp"),
        F.count_if(F.col("negative") & pred).alias("fp"))
    ids = cells.sparkSession.range(1, NUM_CONDITIONS + 1, numPartitions=1) \
        .select(F.col("id").cast("int").alias("hcc_id"))
    full = ids.join(counts, "hcc_id", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return full.select("hcc_id", z("positives"), z("negatives"), z("tp"), z("fp")).select(
        "*",
        F.try_divide(F.col("tp").cast("double"), F.nullif(F.col("positives"), F.lit(0))).alias("tpr"),
        F.try_divide(F.col("fp").cast("double"), F.nullif(F.col("negatives"), F.lit(0))).alias("fpr"))


def roc_curve(cells: DataFrame, k_max: int = THRESHOLDS) -> DataFrame:
    """(hcc_id, k, threshold, tpr, fpr) for every condition 1..254 and k = 1..K.

    One aggregate gives the (positive, negative) count of every (condition,
    bucket), bucket 0 holding cells no threshold predicts; one window over
    the K + 1 rows of each condition then gives both the running count from
    k = K down and the condition's totals.
    """
    spark = cells.sparkSession
    hist = (cells.select("hcc_id", "positive", "negative", threshold_bucket(F.col("score"), k_max).alias("k"))
            .groupBy("hcc_id", "k")
            .agg(F.count_if(F.col("positive")).alias("tp_k"), F.count_if(F.col("negative")).alias("fp_k")))
    # 254 x (K + 1) rows from 254 seeds: spread the seeds so the expansion runs in parallel.
    seeds = min(NUM_CONDITIONS, spark.sparkContext.defaultParallelism * 2)
    grid = (spark.range(1, NUM_CONDITIONS + 1, numPartitions=seeds)
            .select(F.col("id").cast("int").alias("hcc_id"))
            .select("hcc_id", F.explode(F.sequence(F.lit(0), F.lit(k_max))).alias("k")))
    per_hcc = Window.partitionBy("hcc_id")
    down = per_hcc.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    tp_k = F.coalesce(F.col("tp_k"), F.lit(0))
    fp_k = F.coalesce(F.col("fp_k"), F.lit(0))
    joined = (grid.join(hist, ["hcc_id", "k"], "left")
              .select("hcc_id", "k",
                      F.sum(tp_k).over(down).alias("tp"), F.sum(fp_k).over(down).alias("fp"),
                      F.sum(tp_k).over(per_hcc).alias("positives"), F.sum(fp_k).over(per_hcc).alias("negatives"))
              .where(F.col("k") > 0))
    return joined.select(
        "hcc_id", F.col("k").cast("int"),
        (F.col("k").cast("double") / F.lit(float(k_max))).alias("threshold"),
        F.try_divide(F.col("tp").cast("double"), F.nullif(F.col("positives"), F.lit(0))).alias("tpr"),
        F.try_divide(F.col("fp").cast("double"), F.nullif(F.col("negatives"), F.lit(0))).alias("fpr"))


def auc(curve: DataFrame) -> DataFrame:
    """(hcc_id, auc): minus the trapezoid sum over consecutive k, half-even to 3 decimals, -0 as 0.

    No end points are added, so a curve that never reaches fpr 1 has a
    smaller area; null when the condition has no positive or no negative.
    """
    w = Window.partitionBy("hcc_id").orderBy("k")
    steps = curve.select(
        "hcc_id", "k", "tpr", "fpr",
        F.lag("tpr").over(w).alias("tpr_prev"), F.lag("fpr").over(w).alias("fpr_prev"))
    area = steps.groupBy("hcc_id").agg(
        F.sum(F.when(F.col("k") > 1, (F.col("fpr") - F.col("fpr_prev"))
                     * (F.col("tpr") + F.col("tpr_prev")) / 2)).alias("trapz"),
        F.max(F.col("tpr").isNull() | F.col("fpr").isNull()).alias("undefined"))
    rounded = F.bround(-F.col("trapz"), 3)
    value = F.when(F.col("undefined"), F.lit(None).cast("double")) \
        .when(rounded == 0, F.lit(0.0)).otherwise(rounded)
    return area.select("hcc_id", value.alias("auc"))


# Lower edges of the prevalence bands (share of all members holding a condition);
# the last band runs to 1.
PREVALENCE_BAND_EDGES = (0.0, 0.005, 0.01, 0.02, 0.05, 0.10)


def auc_by_band(share: DataFrame, aucs: DataFrame, edges: tuple[float, ...] = PREVALENCE_BAND_EDGES) -> DataFrame:
    """Summary of per-condition AUC over bands of condition prevalence.

    ``share`` is (hcc_id, share) for every condition, ``aucs`` (hcc_id, auc)
    with a null AUC where it is undefined.  A condition belongs to the band
    of the largest lower edge its share reaches.  Returns one row per band
    (also an empty one): band, share_from, share_to, n_conditions,
    n_with_auc, mean_auc, min_auc, max_auc, n_below_half.  Both inputs are
    one row per condition, so the per-band summary is a few rows.
    """
    band = sum(F.when(F.col("share") >= F.lit(e), 1).otherwise(0) for e in edges[1:]) + 1
    per = share.join(aucs, "hcc_id", "left").withColumn("band", band.cast("int"))
    summary = per.groupBy("band").agg(
        F.count(F.lit(1)).alias("n_conditions"), F.count("auc").alias("n_with_auc"),
        F.avg("auc").alias("mean_auc"), F.min("auc").alias("min_auc"), F.max("auc").alias("max_auc"),
        F.count_if(F.col("auc") < 0.5).alias("n_below_half"))
    tops = (*edges[1:], 1.0)
    bands = share.sparkSession.createDataFrame(
        [(i + 1, float(lo), float(hi)) for i, (lo, hi) in enumerate(zip(edges, tops))],
        "band int, share_from double, share_to double")
    return (bands.join(F.broadcast(summary), "band", "left")
            .select("band", "share_from", "share_to",
                    F.coalesce("n_conditions", F.lit(0)).alias("n_conditions"),
                    F.coalesce("n_with_auc", F.lit(0)).alias("n_with_auc"),
                    "mean_auc", "min_auc", "max_auc",
                    F.coalesce("n_below_half", F.lit(0)).alias("n_below_half")))


SEPARATION_DECIMALS = 6


def separation(cells: DataFrame) -> DataFrame:
    """(hcc_id, positives, negatives, auc) for each condition 1..254: the untruncated area, from ranks instead of thresholds.

    The area is the share of all pairs of a positive and a negative cell in
    which the positive one scores higher, equal scores counting half.  Scores
    are compared to 6 decimals, which also bounds the rows that one condition
    brings to its task; a null is below every number.  It is null
    for a condition without positive or without negative cells.
    """
    counts = (cells.where("positive or negative").groupBy("hcc_id", F.round("score", SEPARATION_DECIMALS).alias("score"))
              .agg(F.count_if("positive").alias("p"), F.count_if("negative").alias("n")))
    lower = Window.partitionBy("hcc_id").orderBy(F.col("score").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("n").over(lower), F.lit(0))
    won = F.col("p").cast("double") * (below + F.col("n") / 2)
    sums = (counts.withColumn("won", won).groupBy("hcc_id")
            .agg(F.sum("p").alias("positives"), F.sum("n").alias("negatives"), F.sum("won").alias("won")))
    pairs = F.nullif(F.col("positives").cast("double") * F.col("negatives"), F.lit(0.0))
    return condition_ids(cells.sparkSession).join(sums, "hcc_id", "left").select(
        "hcc_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("positives", "negatives")],
        (F.col("won") / pairs).alias("auc"))
