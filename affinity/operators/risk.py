"""What each condition adds to the members' risk score: a least-squares fit with a small penalty on the weights.

The fit needs only sums: how many members hold each pair of conditions, and
the scores of each condition's members.  Their number is fixed by the matrix
layout (at most 254 x 254), so the equations are solved in one place whatever
the number of members.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.sources.tables import NUM_CONDITIONS


def finite(score: Column) -> Column:
    """Whether ``score`` is a number to learn from: not null, NaN or infinite."""
    return score.isNotNull() & ~F.isnan(score) & (F.abs(score) < F.lit(float("inf")))


def fit_weights(members: DataFrame) -> tuple[float | None, list[float]]:
    """(base value, weight of each condition 1..254) that explain the scores of ``members`` (conditions, score) best.

    Minimises the squared error plus the sum of the squared weights.  Members
    without a finite score are left out; the base value is None if that leaves nobody.
    """
    known = members.where(finite(F.col("score")))
    n, mean = known.agg(F.count("score"), F.avg("score")).first()
    if not n:
        return None, [0.0] * NUM_CONDITIONS
    held = known.select("conditions", (F.col("score") - F.lit(mean)).alias("score"), F.explode("conditions").alias("a"))
    pairs = (held.select("a", F.explode("conditions").alias("b"), "score").where("a <= b").groupBy("a", "b")
             .agg(F.count("a").alias("n"), F.sum("score").alias("score")).collect())
    together, scores = np.zeros((NUM_CONDITIONS, NUM_CONDITIONS)), np.zeros(NUM_CONDITIONS)
    for a, b, both, score in pairs:
        together[a - 1, b - 1] = together[b - 1, a - 1] = both
        if a == b:
            scores[a - 1] = score
    share = together.diagonal() / n
    weights = np.linalg.solve(together - n * np.outer(share, share) + np.eye(NUM_CONDITIONS), scores)
    return float(mean - weights @ share), weights.tolist()


def explained(conditions: Column, base: float | None, weights: list[float]) -> Column:
    """The score that a list of condition ids explains."""
    by_id = F.array(*[F.lit(w) for w in weights])
    return F.aggregate(conditions, F.lit(base).cast("double"), lambda total, c: total + F.element_at(by_id, c))
