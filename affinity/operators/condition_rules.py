"""Association rules between conditions: which conditions make another one likely.

Frequent sets are found by FP-growth (``pyspark.ml``): members are condensed
into prefix trees, one group of conditions per task, and a frequent set grows
by one condition at a time within the tree of those who have the rest.  So sets
of any size are found in one pass, and no candidate set is ever tried in vain.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_sets(held: DataFrame, least_support: float) -> DataFrame:
    """(conditions, n, n_all): sets that at least this share of the rows of ``held`` (conditions) have in common.

    Each row is the array of one member's different conditions; rows without
    any count in the share, and ``n_all`` is the number of all rows.  Sets are
    in ascending order.
    """
    n_all = F.lit(held.count())
    # A hair less, so that a share equal to the bound is not lost to rounding; the exact test follows.
    grown = FPGrowth(itemsCol="conditions", minSupport=least_support * (1 - 1e-9),
                     numPartitions=held.sparkSession.sparkContext.defaultParallelism)
    return (grown.fit(held.select("conditions")).freqItemsets
            .select(F.array_sort("items").alias("conditions"), F.col("freq").alias("n"), n_all.alias("n_all"))
            .where(F.col("n") / F.col("n_all") >= least_support))


def condition_rules(sets: DataFrame, least_confidence: float) -> DataFrame:
    """Rules (antecedent, consequent, n_both, support, confidence, lift) from all :func:`frequent_sets`.

    ``antecedent`` is a non-empty set of conditions, ``consequent`` a further
    one.  Support is the share of all members who have both, confidence the
    share of those with the antecedent who have the consequent, and lift is
    confidence relative to the consequent's share of all members.
    """
    both = (sets.where(F.size("conditions") > 1)
            .select("conditions", "n_all", F.col("n").alias("n_both"), F.explode("conditions").alias("consequent"))
            .withColumn("antecedent", F.array_remove("conditions", F.col("consequent"))))
    # Parts of a frequent set are frequent themselves, so both counts are in the same table.
    given = sets.select(F.col("conditions").alias("antecedent"), F.col("n").alias("n_if"))
    alone = sets.where(F.size("conditions") == 1).select(F.col("conditions")[0].alias("consequent"), F.col("n").alias("n_then"))
    confidence = F.col("n_both") / F.col("n_if")
    return (both.join(given, "antecedent").where(confidence >= least_confidence)
            .join(F.broadcast(alone), "consequent")  # one row per condition
            .select("antecedent", "consequent", "n_both", (F.col("n_both") / F.col("n_all")).alias("support"),
                    confidence.alias("confidence"), (confidence / (F.col("n_then") / F.col("n_all"))).alias("lift")))
