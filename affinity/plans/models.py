"""Factor-model jobs: explicit ALS on climb ratings (grid search, predictions,
factor export, recommendations), implicit ALS on member condition flags
(propensity), and weighted-lambda ALS on averaged ratings (masked error).

Training inputs are persisted for the length of a job because every grid
point reads them again; they are released before the job returns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.functions.hashing import split_digit, three_way_split
from affinity.functions.text import ascii_only, display_title
from affinity.operators import factors as FX
from affinity.operators import few_items
from affinity.operators import ratings as R
from affinity.operators.few_items import FactorTables
from affinity.operators.indexing import dense_id_map
from affinity.operators.logs import entry_slots, split_userless
from affinity.operators.recommend import top_n_for_one
from affinity.plans.climbs import FOCUS_USER, TOP_N
from affinity.plans.outputs import run_folder, write_table
from affinity.session import checkpoint_dir
from affinity.sources.tables import NUM_CONDITIONS, read_table

EXPLICIT_GRID = dict(ranks=(4, 40), iterations=(10,), regs=(0.01, 0.10))
"""Explicit grid: ranks x iterations x regularization, searched in this order."""

EXPLICIT_CHOSEN = dict(rank=4, max_iter=10, reg=0.10)
"""Explicit model used for predictions, factor export and all-climber recommendations."""

IMPLICIT_CHOSEN = dict(rank=100, max_iter=10, reg=0.01, alpha=100.0)
"""Implicit model of member condition flags."""

WEIGHTED_CHOSEN = dict(rank=20, max_iter=10, reg=0.30)
"""Weighted-lambda model of averaged ratings."""

PROPENSITY_TOP = 5


def _rated(spark, d):
    return R.rated(read_table(spark, d, "climb_ratings", ["user_id", "climb_id", "rating"]))


def rating_splits(spark, d):
    """Train, validation and test ratings as ALS input."""
    rows = R.three_way(_rated(spark, d))
    return (FX.als_input(rows.where(F.col("split") == s), "user_id", "climb_id", "rating") for s in
            ("train", "validation", "test"))


def _back(df: DataFrame) -> DataFrame:
    return df.select(F.col("user").cast("bigint").alias("user_id"), F.col("item").cast("bigint").alias("climb_id"),
                     *[c for c in df.columns if c not in ("user", "item")])


# ---------------------------------------------------------------- explicit ALS

def _explicit_grid(spark, tables_dir):
    checkpoint_dir(spark)
    train, validation, test = rating_splits(spark, tables_dir)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    points = FX.grid(EXPLICIT_GRID["ranks"], EXPLICIT_GRID["iterations"], EXPLICIT_GRID["regs"])
    results, best, model = FX.grid_search(train, validation, points)
    return train, validation, test, points, results, best, model


def explicit_als_training_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              user_id: int = FOCUS_USER) -> DataFrame:
    """Grid search of explicit ALS on the train split; validation error per point, test error of the best.

    Also writes the split sizes, the best model's factors and the top-20
    unseen catalogue routes with titles of one climber under the run folder.
    """
    train, validation, test, points, results, best, model = _explicit_grid(spark, tables_dir)
    folder = run_folder(spark, "explicit_als_training_job", out_dir)
    write_table(R.split_sizes(R.three_way(_rated(spark, tables_dir))), f"{folder}/split_sizes")
    write_table(FX.factor_table(model, "user"), f"{folder}/user_factors")
    write_table(FX.factor_table(model, "item"), f"{folder}/climb_factors")
    write_table(_top_for_user(spark, tables_dir, model, user_id), f"{folder}/top_for_user")
    test_rmse = FX.rmse_over_all_rows(model, test)
    rows = [(p.rank, p.iterations, float(p.reg_param), err, i == best, test_rmse if i == best else None)
            for i, (p, err) in enumerate(results)]
    train.unpersist()
    return spark.createDataFrame(rows, "rank int, iterations int, reg_param double, validation_rmse double, "
                                       "is_best boolean, test_rmse double")


def _top_for_user(spark, tables_dir, model, user_id, n=TOP_N):
    catalog = read_table(spark, tables_dir, "route_catalog")
    rated = _rated(spark, tables_dir).where(F.col("user_id") == F.lit(user_id)).select("climb_id")
    cands = (catalog.select("climb_id").join(rated, "climb_id", "left_anti")
             .select(F.lit(user_id).alias("user_id"), "climb_id"))
    scored = FX.predict(model, FX.als_input(cands.withColumn("r", F.lit(0.0)), "user_id", "climb_id", "r"))
    top = _back(scored).select("climb_id", "prediction")
    ranked = top_n_for_one(top, rated, n, score_col="prediction")
    titles = catalog.select("climb_id", ascii_only(display_title("climb_name", "climb_grade")).alias("ascii_title"))
    return ranked.join(titles, "climb_id").select("rank", "climb_id", "prediction", "ascii_title")


def als_top20_for_user(spark: SparkSession, tables_dir: str, user_id: int = FOCUS_USER) -> DataFrame:
    """Twenty unrated catalogue routes for one climber from the best grid model, with ASCII titles."""
    train, _, _, _, _, _, model = _explicit_grid(spark, tables_dir)
    out = _top_for_user(spark, tables_dir, model, user_id).persist()
    out.count()
    train.unpersist()
    return out


def als_explicit_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explicit ALS (rank 4, 10 iterations, reg 0.10) on train; predictions for test rows of known climbers and routes."""
    train, _, test = rating_splits(spark, tables_dir)
    checkpoint_dir(spark)
    model = FX.fit(train, EXPLICIT_CHOSEN["rank"], EXPLICIT_CHOSEN["max_iter"], EXPLICIT_CHOSEN["reg"])
    return _back(FX.predict(model, test)).select("user_id", "climb_id", "rating", "prediction")


def _all_ratings_model(spark, tables_dir):
    checkpoint_dir(spark)
    rows = FX.als_input(_rated(spark, tables_dir), "user_id", "climb_id", "rating")
    return FX.fit(rows, EXPLICIT_CHOSEN["rank"], EXPLICIT_CHOSEN["max_iter"], EXPLICIT_CHOSEN["reg"])


def als_factor_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the chosen explicit model on all ratings and write the climber and route factor tables."""
    model = _all_ratings_model(spark, tables_dir)
    folder = run_folder(spark, "als_factor_export", out_dir)
    users = write_table(FX.factor_table(model, "user"), f"{folder}/user_factors")
    climbs = write_table(FX.factor_table(model, "item"), f"{folder}/climb_factors")
    return (users.select(F.lit("user").alias("side"), "id", "features")
            .unionByName(climbs.select(F.lit("climb").alias("side"), "id", "features")))


def predict_pairs_from_factors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predictions for the (climber, route) pairs that hold a null rating, from stored factor tables."""
    factors = als_factor_export(spark, tables_dir, out_dir)
    users = factors.where(F.col("side") == "user").select("id", "features")
    climbs = factors.where(F.col("side") == "climb").select("id", "features")
    pairs = (read_table(spark, tables_dir, "climb_ratings", ["user_id", "climb_id", "rating"])
             .where(F.col("rating").isNull()).select("user_id", "climb_id").distinct())
    return FX.predict_from_factors(pairs, users, climbs, "user_id", "climb_id")


def explicit_als_recommend_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               n: int = TOP_N) -> DataFrame:
    """Chosen explicit model on all ratings; every climber's top-n unrated catalogue routes with titles."""
    model = _all_ratings_model(spark, tables_dir)
    rated = FX.als_input(_rated(spark, tables_dir), "user_id", "climb_id", "rating").select("user", "item")
    # Read by every list-length group and by the final exclusion: kept for the length of the job.
    seen = rated.distinct().persist(StorageLevel.MEMORY_AND_DISK)
    catalog = read_table(spark, tables_dir, "route_catalog")
    allowed = catalog.select(FX.int_id("climb_id").alias("item"))
    recs = FX.recommend_unseen(model, seen.select("user").distinct(), seen, allowed, n)
    titles = catalog.select(F.col("climb_id"), display_title("climb_name", "climb_grade").alias("title"))
    out = (_back(recs).join(titles, "climb_id")
           .select("user_id", "rank", "climb_id", "prediction", "title"))
    folder = run_folder(spark, "explicit_als_recommend_job", out_dir)
    written = write_table(out, f"{folder}/recommendations")
    seen.unpersist()
    return written


def recommendation_refresh_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, n: int = TOP_N) -> DataFrame:
    """Top-n route lists of the climbers with newly logged ratings, fitted to stored route factors without a new training.

    The model is trained on the ratings feed; the log brings the new ratings.
    Each climber's factors come from all of their ratings, old and new.  Writes
    ``climb_factors``, ``user_factors`` and ``recommendations``.
    """
    folder = run_folder(spark, "recommendation_refresh_job", out_dir)
    model = _all_ratings_model(spark, tables_dir)
    climbs = write_table(FX.factor_table(model, "item", "climb_id"), f"{folder}/climb_factors")

    log = read_table(spark, tables_dir, "route_log", ["entry_id", "climb_id", "user_id1", "user_stars1", "user_id2", "user_stars2"])
    fresh, _ = split_userless(entry_slots(log))
    both = _rated(spark, tables_dir).unionByName(fresh.select("user_id", "climb_id", "rating"))
    ratings = FX.als_input(both.join(fresh.select("user_id").distinct(), "user_id", "left_semi"), "user_id", "climb_id", "rating")
    ratings = write_table(ratings, f"{folder}/ratings")
    users = write_table(FX.fitted_users(ratings, climbs.withColumnRenamed("climb_id", "item"), EXPLICIT_CHOSEN["reg"]),
                        f"{folder}/user_factors")

    catalog = read_table(spark, tables_dir, "route_catalog")
    seen = ratings.select("user", "item").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    refreshed = FactorTables(model.rank, users.select(F.col("user").alias("id"), F.col("features").cast("array<float>").alias("features")),
                             model.itemFactors)
    recs = FX.recommend_unseen(refreshed, users.select("user"), seen, catalog.select(FX.int_id("climb_id").alias("item")), n)
    titles = catalog.select("climb_id", display_title("climb_name", "climb_grade").alias("title"))
    out = _back(recs).join(titles, "climb_id").select("user_id", "rank", "climb_id", "prediction", "title")
    written = write_table(out, f"{folder}/recommendations")
    seen.unpersist()
    return written


# ---------------------------------------------------------------- implicit ALS on member flags

def _with_ids(flags: DataFrame) -> DataFrame:
    """Number the members that have a positive flag.

    Members with zero flags only get no number: they are not in the model,
    and numbering them would change the others' random start.
    """
    return flags.join(dense_id_map(flags.where("flag > 0"), "eci", "dense_id"), "eci", "left")


def flags_with_ids(spark, tables_dir):
    """Member flags with dense member ids and their split."""
    flags = read_table(spark, tables_dir, "member_flags")
    return _with_ids(flags).withColumn("split", three_way_split(split_digit("eci", "hcc_id")))


def positive_flags(rows: DataFrame) -> DataFrame:
    """ALS input of the positive rows only: a zero flag adds no preference, so leaving
    zero rows out keeps the model (and its random start) independent of them."""
    return FX.als_input(rows.where(F.col("flag") > 0), "dense_id", "hcc_id", "flag")


def _implicit_model(train_rows: DataFrame):
    return FX.fit(positive_flags(train_rows), IMPLICIT_CHOSEN["rank"], IMPLICIT_CHOSEN["max_iter"], IMPLICIT_CHOSEN["reg"],
                  implicit=True, alpha=IMPLICIT_CHOSEN["alpha"])


def implicit_predictions(model, train_rows: DataFrame, rows: DataFrame) -> DataFrame:
    """Predictions for rows whose member and condition occur in train (any flag).

    A member or condition that occurs in train with zero flags only has a
    zero factor in the implicit model, so its prediction is 0.
    """
    known_m = train_rows.select("eci").distinct()
    known_h = train_rows.select("hcc_id").distinct()
    rows = rows.join(known_m, "eci", "left_semi").join(known_h, "hcc_id", "left_semi")
    if isinstance(model, FactorTables):
        rows = rows.withColumns({"user": F.col("dense_id").cast("int"), "item": F.col("hcc_id")})
        return few_items.predicted(model, positive_flags(train_rows), rows).drop("user", "item")
    return _scored(model, rows)


def _scored(model, rows: DataFrame) -> DataFrame:
    """``rows`` (dense_id, hcc_id) with the model's preference, 0 where a side has no factors."""
    uf = model.userFactors.select(F.col("id").alias("dense_id"), F.col("features").alias("uf"))
    itf = model.itemFactors.select(F.col("id").cast("bigint").alias("hcc_id"), F.col("features").alias("if_"))
    scored = rows.join(uf, "dense_id", "left").join(F.broadcast(itf), "hcc_id", "left")
    pred = F.when(F.col("uf").isNull() | F.col("if_").isNull(), F.lit(0.0)) \
        .otherwise(FX.dot(F.col("uf"), F.col("if_")).cast("float").cast("double"))
    return scored.withColumn("prediction", pred)


def implicit_rmse(preds: DataFrame, n_rows: int) -> float | None:
    sse = preds.agg(F.sum(F.pow(F.col("prediction") - F.col("flag"), 2))).first()[0]
    return None if not n_rows else float(((sse or 0.0) / n_rows) ** 0.5)


def implicit_als_training_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Implicit ALS on member flags (dense member ids); validation and test error, split sizes, factors."""
    checkpoint_dir(spark)
    rows = flags_with_ids(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    train = rows.where(F.col("split") == "train")
    model = _implicit_model(train)
    folder = run_folder(spark, "implicit_als_training_job", out_dir)
    sizes = rows.groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    write_table(sizes, f"{folder}/split_sizes")
    write_table(FX.factor_table(model, "user", "dense_id"), f"{folder}/member_factors")
    write_table(FX.factor_table(model, "item", "hcc_id"), f"{folder}/condition_factors")
    errs = []
    for s in ("validation", "test"):
        part = rows.where(F.col("split") == s)
        errs.append(implicit_rmse(implicit_predictions(model, train, part), part.count()))
    rows.unpersist()
    p = IMPLICIT_CHOSEN
    return spark.createDataFrame([(p["rank"], p["max_iter"], p["alpha"], p["reg"], errs[0], True, errs[1])],
                                 "rank int, iterations int, alpha double, reg_param double, "
                                 "validation_rmse double, is_best boolean, test_rmse double")


def als_implicit_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Implicit ALS on train flags; predicted preference of test rows whose member and condition occur in train."""
    checkpoint_dir(spark)
    rows = flags_with_ids(spark, tables_dir)
    train = rows.where(F.col("split") == "train")
    model = _implicit_model(train)
    test = rows.where(F.col("split") == "test")
    return implicit_predictions(model, train, test).select("eci", "hcc_id", "flag", "prediction")


def implicit_condition_propensity(spark: SparkSession, tables_dir: str, n: int = PROPENSITY_TOP) -> DataFrame:
    """Per member the n unrecorded conditions with the highest implicit-model preference (ties by id).

    Candidates per member are the conditions 1..254 present in the flags
    minus those recorded with flag 1.  A member is one row, scored for all
    conditions at once, so no table of members times conditions is made.
    """
    checkpoint_dir(spark)
    flags = read_table(spark, tables_dir, "member_flags")
    rows = _with_ids(flags.where(F.col("hcc_id").between(1, NUM_CONDITIONS)))
    model = _implicit_model(rows)
    # The conditions present are at most 254 (bounded by the filter above), and so are their factors.
    conditions = np.array(sorted(r.hcc_id for r in rows.select("hcc_id").distinct().collect()), np.int64)
    factors = {r.id: r.features for r in model.itemFactors.collect()}
    preferences = np.array([factors.get(c, [0.0] * model.rank) for c in conditions.tolist()]).reshape(-1, model.rank)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, recorded = batch.column("features"), batch.column("recorded")
            known = vectors.is_valid().to_numpy(zero_copy_only=False)
            scores = np.zeros((len(batch), len(conditions)), np.float32)
            scores[known] = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, preferences.shape[1]).astype(float) @ preferences.T
            owners = np.repeat(np.arange(len(batch)), recorded.value_lengths().to_numpy(zero_copy_only=False))
            scores[owners, np.searchsorted(conditions, recorded.flatten().to_numpy(zero_copy_only=False))] = -np.inf
            first = np.argsort(-scores, axis=1, kind="stable")[:, :n]
            member, place = np.nonzero(np.take_along_axis(scores, first, axis=1) > -np.inf)
            condition = first[member, place]
            yield pa.RecordBatch.from_arrays(
                [batch.column("eci").take(pa.array(member)), pa.array(place + 1, pa.int32()), pa.array(conditions[condition]),
                 pa.array(scores[member, condition].astype(float))], names=["eci", "rank", "hcc_id", "propensity"])

    # Members whose conditions are all unknown have no factors, but a list like the others.
    recorded = F.when((F.col("flag") == 1) & F.col("eci").isNotNull(), F.col("hcc_id"))
    members = (flags.select("eci").distinct().withColumn("dense_id", F.lit(None).cast("int")).withColumn("hcc_id", F.lit(None).cast("bigint"))
               .unionByName(rows.select("eci", F.col("dense_id").cast("int"), recorded.alias("hcc_id")))
               .groupBy("eci").agg(F.max("dense_id").alias("id"), F.collect_set("hcc_id").alias("recorded")))
    return (members.join(model.userFactors, "id", "left").select("eci", "recorded", "features")
            .mapInArrow(best, "eci bigint, rank int, hcc_id bigint, propensity double"))


# ---------------------------------------------------------------- weighted-lambda ALS

def _weighted(spark, tables_dir):
    checkpoint_dir(spark)
    cells = R.holdout_cells(_rated(spark, tables_dir), test_digits=2)
    train = cells.where(~F.col("test") & (F.col("rating") > R.OBSERVED_ABOVE))
    test = cells.where(F.col("test"))
    p = WEIGHTED_CHOSEN
    model = FX.fit(FX.als_input(train, "user_id", "climb_id", "rating"), p["rank"], p["max_iter"], p["reg"])
    return model, train, test


def als_wr_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted-lambda ALS on observed train cells; reconstruction of observed test cells of known climbers and routes."""
    model, _, test = _weighted(spark, tables_dir)
    observed = FX.als_input(test.where(F.col("rating") > R.OBSERVED_ABOVE), "user_id", "climb_id", "rating")
    return _back(FX.predict(model, observed)).select("user_id", "climb_id", "rating", "prediction")


def als_wr_training_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted-lambda ALS with masked test error: squared error over observed test cells / non-zero test cells.

    An observed test cell of a climber or route without observed train
    cells is reconstructed as 0: with no observed cell its weighted-lambda
    factor solves to the zero vector.
    """
    model, _, test = _weighted(spark, tables_dir)
    cells = FX.als_input(test, "user_id", "climb_id", "rating")
    scored = model.setColdStartStrategy("nan").transform(cells)
    pred = F.when(F.isnan("prediction"), F.lit(0.0)).otherwise(F.col("prediction").cast("double"))
    observed = F.col("rating") > R.OBSERVED_ABOVE
    agg = scored.agg(F.count(F.lit(1)).alias("test_cells"),
                     F.count_if(F.col("rating") != 0).alias("n_nonzero"),
                     F.sum(F.when(observed, F.pow(F.col("rating") - pred, 2))).alias("sse"))
    p = WEIGHTED_CHOSEN
    return agg.select(F.lit(p["rank"]).cast("int").alias("factors"),
                      F.lit(p["max_iter"]).cast("int").alias("iterations"),
                      F.lit(p["reg"]).cast("double").alias("reg_param"),
                      F.col("test_cells").cast("bigint"),
                      F.sqrt(F.try_divide(F.coalesce("sse", F.lit(0.0)), F.col("n_nonzero"))).alias("test_rmse"))
