"""Operators on the long ratings feed (user_id, climb_id, rating).

Three conventions for missing values are kept apart: a null rating is an
absent value; a pair without a row is unobserved; and, after averaging, a
pair whose mean rating is at most 0.5 is treated as unobserved for
factor-model training while still counting as a non-zero cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.functions.hashing import SPLITS, split_digit, three_way_split

OBSERVED_ABOVE = 0.5
"""A cell is observed when its (mean) rating exceeds this value."""


PAIR_TASK_ROWS = 500_000
"""Ratings of one task that compares repeated ratings."""


class EmptyRatings(ValueError):
    """Raised when a training input holds no usable rating."""


def rated(ratings: DataFrame) -> DataFrame:
    """Rows with a non-null rating."""
    return ratings.where(F.col("rating").isNotNull())


def summary(ratings: DataFrame) -> DataFrame:
    """One row: rated rows, distinct climbers and routes among them, rows with a null rating."""
    has = F.col("rating").isNotNull()
    return ratings.agg(
        F.count_if(has).alias("n_ratings"),
        F.count_distinct(F.when(has, F.col("user_id"))).alias("n_users"),
        F.count_distinct(F.when(has, F.col("climb_id"))).alias("n_climbs"),
        F.count_if(~has).alias("n_null"),
    )


def raters(ratings: DataFrame) -> DataFrame:
    """Every climber with at least one rating and their number of rated rows."""
    return rated(ratings).groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))


def mean_per_pair(ratings: DataFrame) -> DataFrame:
    """One row per (user_id, climb_id): mean of its non-null ratings and their count."""
    return rated(ratings).groupBy("user_id", "climb_id").agg(
        F.avg("rating").alias("rating"), F.count(F.lit(1)).alias("n"))


def observed_counts(ratings: DataFrame) -> DataFrame:
    """Observed (mean > 0.5) pairs per climber (side 'user') and per route (side 'climb').

    Every climber and route with a rating appears, also with 0.  The pair
    means are computed once and aggregated both ways.
    """
    pairs = mean_per_pair(ratings).select(
        "user_id", "climb_id", (F.col("rating") > OBSERVED_ABOVE).cast("bigint").alias("obs"))
    users = pairs.groupBy(F.col("user_id").alias("id")).agg(F.sum("obs").alias("n_observed"))
    climbs = pairs.groupBy(F.col("climb_id").alias("id")).agg(F.sum("obs").alias("n_observed"))
    return (users.select(F.lit("user").alias("side"), "id", "n_observed")
            .unionByName(climbs.select(F.lit("climb").alias("side"), "id", "n_observed")))


def repeated_pairs(ratings: DataFrame) -> DataFrame:
    """Pairs rated more than once, with how far their ratings disagree.

    Most pairs occur once, so adding them up where they are read would fill
    a task's memory without making the rows fewer.  They are dealt by pair
    first, to tasks of limited size.
    """
    rows = rated(ratings)
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // PAIR_TASK_ROWS))
    return (rows.repartition(tasks, "user_id", "climb_id").groupBy("user_id", "climb_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_distinct("rating").alias("n_distinct"),
                 F.min("rating").alias("min_rating"),
                 F.max("rating").alias("max_rating"),
                 F.avg("rating").alias("mean_rating"))
            .where(F.col("n") > 1))


def orphans(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rated routes missing from the catalogue, with their rows (null ratings too) and climbers."""
    known = catalog.select("climb_id")
    return (ratings.join(known, "climb_id", "left_anti")
            .groupBy("climb_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users")))


def unrated_routes(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue routes without any non-null rating."""
    return catalog.join(rated(ratings).select("climb_id"), "climb_id", "left_anti") \
        .select("climb_id", "climb_name", "climb_grade")


def positive_guarded(ratings: DataFrame) -> DataFrame:
    """Rows with rating > 0 (a bag); raises :class:`EmptyRatings` when none is left.

    The guard is one ``isEmpty`` probe, which stops at the first positive row.
    """
    positive = ratings.where(F.col("rating") > 0).select("user_id", "climb_id", "rating")
    if positive.isEmpty():
        raise EmptyRatings("ratings are empty: no row with a positive rating")
    return positive


def with_split(ratings: DataFrame) -> DataFrame:
    """Add digit and split ('train' 0-5, 'validation' 6-7, 'test' 8-9) from the pair hash."""
    digit = split_digit("user_id", "climb_id")
    return ratings.withColumn("digit", digit).withColumn("split", three_way_split(F.col("digit")))


def three_way(ratings: DataFrame) -> DataFrame:
    """Every rated row with its digit and split."""
    return with_split(rated(ratings)).select("user_id", "climb_id", "rating", "digit", "split")


def split_sizes(split_rows: DataFrame) -> DataFrame:
    """Rows per split name, always all three names (0 allowed), in one pass."""
    names = split_rows.sparkSession.createDataFrame([(s,) for s in SPLITS], "split string")
    counts = split_rows.groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    return names.join(counts, "split", "left").select("split", F.coalesce("n", F.lit(0)).alias("n"))


def holdout_cells(ratings: DataFrame, test_digits: int = 2) -> DataFrame:
    """Averaged pairs with test = (digit < test_digits): a reproducible 10*test_digits percent hold-out."""
    pairs = mean_per_pair(ratings)
    return pairs.select("user_id", "climb_id", "rating",
                        (split_digit("user_id", "climb_id") < test_digits).alias("test"))


def route_mean_predictor(train: DataFrame) -> DataFrame:
    """Baseline predictor: mean rating of each route over the given rows (climb_id, prediction)."""
    return train.groupBy("climb_id").agg(F.avg("rating").alias("prediction"))


def predicted_vs_actual(test: DataFrame, predictor: DataFrame) -> DataFrame:
    """Each test row with the prediction of its route; rows without one are absent."""
    return test.join(predictor, "climb_id").select("user_id", "climb_id", "rating", "prediction")


def rmse_declared(test: DataFrame, predictor: DataFrame) -> DataFrame:
    """Error where the divisor is the whole evaluation set (cold rows add to the divisor only)."""
    joined = test.join(predictor, "climb_id", "left")
    err = F.pow(F.col("prediction") - F.col("rating"), 2)
    agg = joined.agg(
        F.count(F.lit(1)).alias("n_declared"),
        F.count("prediction").alias("n_joined"),
        F.coalesce(F.sum(err), F.lit(0.0)).alias("sse"))
    return agg.select(
        "n_declared", "n_joined", "sse",
        F.sqrt(F.try_divide(F.col("sse"), F.col("n_declared"))).alias("rmse"),
        F.sqrt(F.try_divide(F.col("sse"), F.col("n_joined"))).alias("rmse_joined"))


def rmse_cross(test: DataFrame, predictions: DataFrame) -> DataFrame:
    """Error when predictions and test rows are matched on the pair: k repeats give k x k matches.

    The k x k combinations are counted, not materialised: per pair the test
    side is reduced to (count, sum r, sum r^2) and the prediction side to
    (count, sum p, sum p^2), and sum over matches of (p - r)^2 follows as
    n_r sum p^2 - 2 sum p sum r + n_p sum r^2.  A climber who rated one
    route many times therefore costs nothing extra.
    """
    t = test.groupBy("user_id", "climb_id").agg(
        F.count(F.lit(1)).alias("nr"), F.sum("rating").alias("sr"),
        F.sum(F.col("rating") * F.col("rating")).alias("sr2"))
    p = predictions.groupBy("user_id", "climb_id").agg(
        F.count(F.lit(1)).alias("np"), F.sum("prediction").alias("sp"),
        F.sum(F.col("prediction") * F.col("prediction")).alias("sp2"))
    m = t.join(p, ["user_id", "climb_id"], "left")
    sse = F.col("nr") * F.col("sp2") - 2 * F.col("sp") * F.col("sr") + F.col("np") * F.col("sr2")
    agg = m.agg(F.sum("nr").alias("n_declared"),
                F.coalesce(F.sum(F.col("nr") * F.col("np")), F.lit(0)).alias("n_matches"),
                F.sum(sse).alias("sse"))
    return agg.select(
        F.coalesce("n_declared", F.lit(0)).cast("bigint").alias("n_declared"),
        F.col("n_matches").cast("bigint").alias("n_matches"),
        F.sqrt(F.try_divide(F.greatest(F.col("sse"), F.lit(0.0)), F.col("n_declared"))).alias("rmse"))


def rmse_masked(test_cells: DataFrame, predictor: DataFrame) -> DataFrame:
    """Masked error: squared error over observed (> 0.5) test cells with a prediction,
    divided by the number of non-zero test cells."""
    joined = test_cells.join(predictor, "climb_id", "left")
    observed = F.col("rating") > OBSERVED_ABOVE
    err = F.when(observed, F.pow(F.col("rating") - F.col("prediction"), 2))
    agg = joined.agg(
        F.count_if(F.col("rating") != 0).alias("n_nonzero"),
        F.count_if(observed).alias("n_observed"),
        F.coalesce(F.sum(err), F.lit(0.0)).alias("sse"))
    return agg.select("n_nonzero", "n_observed", "sse",
                      F.sqrt(F.try_divide(F.col("sse"), F.col("n_nonzero"))).alias("rmse"))


def cold_share(split_rows: DataFrame) -> DataFrame:
    """Per evaluation split: rows, and rows whose climber / route / either has no train row."""
    train = split_rows.where(F.col("split") == "train")
    users = train.select("user_id").distinct().withColumn("u_known", F.lit(True))
    climbs = train.select("climb_id").distinct().withColumn("c_known", F.lit(True))
    evals = split_rows.where(F.col("split") != "train") \
        .join(users, "user_id", "left").join(climbs, "climb_id", "left")
    cu = F.col("u_known").isNull()
    cc = F.col("c_known").isNull()
    names = split_rows.sparkSession.createDataFrame([("validation",), ("test",)], "split string")
    counts = evals.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(cu).alias("cold_user"),
        F.count_if(cc).alias("cold_climb"), F.count_if(cu | cc).alias("cold_any"))
    return names.join(counts, "split", "left").select(
        "split", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n", "cold_user", "cold_climb", "cold_any")])
