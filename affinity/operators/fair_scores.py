"""Route scores corrected for how strict or generous each rater is.

Every rating is taken as mean + rater's part + route's part + rest.  The parts
minimise the squared rest plus ``PULL`` times their own squares, which keeps
routes and raters with few ratings near the average.

Eliminating the raters' parts leaves one equation per route:

    (n(c) + PULL) b(c) - sum over raters u of c: sum of b over u's routes / (n(u) + PULL) = right side(c)

They are solved by conjugate gradients: each step passes the ratings once to
the raters and once back.  In every equation the diagonal exceeds the sum of
the other factors by at least ``PULL``, so no part is further from the exact
solution than the largest remaining error divided by ``PULL``; the steps end
when that is below ``TOLERANCE``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.plans.outputs import write_table

PULL = 5.0

TOLERANCE = 1e-5


def fair_scores(pairs: DataFrame, folder: str, tolerance: float = TOLERANCE) -> DataFrame:
    """(climb_id, n_ratings, mean_rating, score) for the routes of ``pairs`` (user_id, climb_id, rating; each pair once).

    Every step writes its table of routes under ``folder``, so that a lost
    executor costs one step.
    """
    mean = pairs.agg(F.avg("rating")).first()[0]
    pairs = pairs.withColumn("rest", F.col("rating") - F.lit(mean))

    def through_raters(values: DataFrame, value: str) -> DataFrame:
        """(climb_id, passed): each rater's sum of ``value``, shrunk, summed up over the raters of a route."""
        raters = values.groupBy("user_id").agg((F.sum(value) / (F.count("user_id") + F.lit(PULL))).alias("part"))
        return pairs.select("user_id", "climb_id").join(raters, "user_id").groupBy("climb_id").agg(F.sum("part").alias("passed"))

    routes = pairs.groupBy("climb_id").agg(F.count("rating").alias("n_ratings"), F.avg("rating").alias("mean_rating"),
                                           F.sum("rest").alias("rest"))
    diagonal = F.col("n_ratings") + F.lit(PULL)
    error = F.col("rest") - F.col("passed")
    state = write_table(
        routes.join(through_raters(pairs, "rest"), "climb_id")
        .select("climb_id", "n_ratings", "mean_rating", F.lit(0.0).alias("part"), error.alias("error"), (error / diagonal).alias("step")),
        f"{folder}/step-0")
    size, largest = _size(state, diagonal)
    done = 0
    while largest is not None and largest > PULL * tolerance:
        done += 1
        steps = pairs.select("user_id", "climb_id").join(state.select("climb_id", "step"), "climb_id")
        turned = write_table(
            state.join(through_raters(steps, "step"), "climb_id").withColumn("turned", diagonal * F.col("step") - F.col("passed")).drop("passed"),
            f"{folder}/turned-{done}")
        length = size / turned.agg(F.sum(F.col("step") * F.col("turned"))).first()[0]
        moved = turned.withColumns({"part": F.col("part") + F.lit(length) * F.col("step"),
                                    "error": F.col("error") - F.lit(length) * F.col("turned")}).drop("turned")
        before, (size, largest) = size, _size(moved, diagonal)
        state = write_table(moved.withColumn("step", F.col("error") / diagonal + F.lit(size / before) * F.col("step")),
                            f"{folder}/step-{done}")
    return state.select("climb_id", "n_ratings", "mean_rating", (F.lit(mean) + F.col("part")).alias("score"))


def _size(state: DataFrame, diagonal: Column) -> tuple[float, float]:
    """The weighted square of the remaining errors, and the largest of them."""
    return tuple(state.agg(F.sum(F.col("error") * F.col("error") / diagonal), F.max(F.abs("error"))).first())
