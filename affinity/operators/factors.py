"""Matrix-factorization models with ``pyspark.ml`` ALS, and their evaluation.

ALS needs 32-bit integer ids.  Climber and route ids fit; a guard fails the
job, naming the value, if one does not.  Member ids do not fit and go
through a dense id map first (:func:`affinity.operators.indexing.dense_id_map`).

Explicit ALS in Spark scales the regularization of every user and item by
its number of ratings, which is the weighted-lambda (ALS-WR) scheme, so the
same estimator serves the plain and the weighted-lambda jobs.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from affinity.operators import best_items, few_items

SEED = 123123
"""Seed of the factor initialisation; the same seed and input give the same model."""

INT_MAX = 2**31 - 1

ALS_BLOCKS_CONF = "spark.affinity.als.blocks"


def int_id(col: str) -> Column:
    """``col`` as INT, failing the job on an id outside the 32-bit range instead of wrapping it."""
    c = F.col(col)
    return F.when(c.between(-INT_MAX - 1, INT_MAX), c.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{col} does not fit a 32-bit id: "), c.cast("string"))).cast("int"))


def als_input(df: DataFrame, user: str, item: str, rating: str) -> DataFrame:
    """(user INT, item INT, rating FLOAT-compatible DOUBLE) as the estimator expects."""
    return df.select(int_id(user).alias("user"), int_id(item).alias("item"),
                     F.col(rating).cast("double").alias("rating"))


def configured_blocks(spark: SparkSession | None) -> int | None:
    """The ALS block count set by ``spark.affinity.als.blocks`` on ``spark``, if any."""
    configured = spark.conf.get(ALS_BLOCKS_CONF, None) if spark is not None else None
    return int(configured) if configured else None


def estimator(rank: int, max_iter: int, reg: float, implicit: bool = False, alpha: float = 1.0,
              seed: int = SEED, blocks: int | None = None) -> ALS:
    """ALS on (user, item, rating).  ``blocks`` (or the session setting ``spark.affinity.als.blocks``) sets the
    user and item block counts, which bound the tasks of every ALS stage; Spark's default is 10.

    Each iteration shuffles all factors.  Spark deletes these files at a checkpoint only, so there is one in every
    iteration; it holds the item factors and replaces the one before."""
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, implicitPrefs=implicit, alpha=alpha,
              userCol="user", itemCol="item", ratingCol="rating", seed=seed,
              coldStartStrategy="drop", nonnegative=False, checkpointInterval=1)
    if blocks is None:
        blocks = configured_blocks(SparkSession.getActiveSession())
    if blocks:
        als = als.setNumUserBlocks(blocks).setNumItemBlocks(blocks)
    return als


def fit(train: DataFrame, rank: int, max_iter: int, reg: float, **kw) -> ALSModel | few_items.FactorTables:
    """Fit ALS on (user, item, rating) rows; the block count comes from the rows' session unless given.

    Implicit models take ratings above 0.  Where these name few items, they are
    fitted by :mod:`affinity.operators.few_items`, to the same factors.
    """
    if kw.get("blocks") is None:
        kw["blocks"] = configured_blocks(train.sparkSession)
    if not kw.get("implicit") or not max_iter:
        return estimator(rank, max_iter, reg, **kw).fit(train)
    kept = train.select("user", "item", "rating").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not 0 < kept.select("item").distinct().count() * rank**2 <= few_items.MOST_NUMBERS:
            return estimator(rank, max_iter, reg, **kw).fit(kept)
        start = estimator(rank, 0, reg, **kw).fit(kept).userFactors
        return few_items.fit(kept, start, rank, max_iter, reg, kw.get("alpha", 1.0))
    finally:
        kept.unpersist()


def predict(model: ALSModel, rows: DataFrame) -> DataFrame:
    """``rows`` with a DOUBLE ``prediction``; rows whose user or item the model does not know are dropped."""
    return model.transform(rows).withColumn("prediction", F.col("prediction").cast("double")) \
        .where(~F.isnan("prediction"))


def rmse_over_all_rows(model: ALSModel, rows: DataFrame) -> float | None:
    """sqrt(sum of squared error over predictable rows / all rows); None for an empty set."""
    agg = (model.setColdStartStrategy("nan").transform(rows)
           .agg(F.count(F.lit(1)).alias("n"),
                F.sum(F.when(~F.isnan("prediction"), F.pow(F.col("prediction") - F.col("rating"), 2)))
                .alias("sse"))
           .first())
    model.setColdStartStrategy("drop")
    if not agg["n"]:
        return None
    return float(((agg["sse"] or 0.0) / agg["n"]) ** 0.5)


@dataclass(frozen=True)
class GridPoint:
    rank: int
    iterations: int
    reg_param: float
    alpha: float | None = None


def grid(ranks, iterations, regs, alphas=(None,)) -> list[GridPoint]:
    """Distinct grid points in listed order (rank, then iterations, then regularization, then alpha)."""
    lists = dict(ranks=ranks, iterations=iterations, regs=regs, alphas=alphas)
    if empty := [name for name, values in lists.items() if not values]:
        raise ValueError(f"no values to search for: {', '.join(empty)}")
    return list(dict.fromkeys(GridPoint(*values) for values in itertools.product(*lists.values())))


GRID_PARALLELISM = 4
"""Grid points fitted at the same time.  One fit is a chain of small stages
that leaves cores idle between them; concurrent fits fill those gaps."""


def grid_search(train: DataFrame, validation: DataFrame, points: list[GridPoint], implicit: bool = False,
                parallelism: int = GRID_PARALLELISM, error: Callable = rmse_over_all_rows) -> tuple[list[tuple[GridPoint, float | None]], int, ALSModel]:
    """Fit every point (each fit is a distributed job), score it on validation, return results,
    the index of the best point (lowest error, first in grid order on ties) and its model.
    ``error`` takes a model and rows.

    Up to ``parallelism`` points are fitted concurrently from driver threads,
    each submitting its own jobs under the caller's job group and scheduler
    pool; every fit is seeded, so the models do not depend on the order in
    which they finish.
    """
    @inheritable_thread_target(train.sparkSession)
    def fit_and_score(p: GridPoint) -> tuple[ALSModel, float | None]:
        model = fit(train, p.rank, p.iterations, p.reg_param, implicit=implicit,
                    alpha=p.alpha if p.alpha is not None else 1.0)
        return model, error(model, validation)

    results, best, best_model, first_model = [], None, None, None
    with ThreadPool(max(1, min(parallelism, len(points)))) as pool:
        # In grid order; a model that is not the best so far is released as soon as it is passed.
        for idx, (model, err) in enumerate(pool.imap(fit_and_score, points)):
            results.append((points[idx], err))
            if idx == 0:
                first_model = model
            if err is not None and (best is None or err < results[best][1]):
                best, best_model = idx, model
            if best is not None:
                first_model = None
    if best is None:
        return results, 0, first_model
    return results, best, best_model


def factor_table(model: ALSModel, side: str, id_name: str = "id") -> DataFrame:
    """(side, id BIGINT, features ARRAY<FLOAT>) of the user or item factors."""
    f = model.userFactors if side == "user" else model.itemFactors
    return f.select(F.col("id").cast("bigint").alias(id_name), F.col("features").cast("array<float>"))


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length numeric arrays, summed in DOUBLE."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda s, v: s + v)


def predict_from_factors(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                         user: str, item: str) -> DataFrame:
    """Dot products of stored factor vectors for requested pairs; pairs with an unknown side are dropped."""
    u = user_factors.select(F.col("id").alias(user), F.col("features").alias("uf"))
    i = item_factors.select(F.col("id").alias(item), F.col("features").alias("if_"))
    return (pairs.join(u, user).join(i, item)
            .select(user, item, dot(F.col("uf"), F.col("if_")).alias("prediction")))


def fitted_users(ratings: DataFrame, item_factors: DataFrame, reg: float) -> DataFrame:
    """(user, features) that explain each user's ``ratings`` (user, item, rating) best, the items' factors being given.

    The same equations as one user step of explicit ALS: the squared error plus
    ``reg`` times the number of ratings times the squared length.  Ratings of
    items without factors are left out, and users with no others.  Each user
    depends on their own ratings only.
    """
    first = item_factors.select(F.size("features")).first()
    rank = first[0] if first else 0
    y = [F.col("features")[i].cast("double") for i in range(rank)]
    sums = (ratings.join(item_factors, "item").groupBy("user").agg(
        F.count("item").alias("n"), F.array(*[F.sum(F.col("rating") * a) for a in y]).cast("array<double>").alias("right"),
        F.array(*[F.sum(a * b) for a in y for b in y]).cast("array<double>").alias("left")))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                left = np.stack(batch["left"]).reshape(-1, rank, rank) + reg * batch["n"].to_numpy()[:, None, None] * np.eye(rank)
                solved = np.linalg.solve(left, np.stack(batch["right"])[:, :, None])[:, :, 0]
                yield pd.DataFrame({"user": batch["user"], "features": list(solved)})

    return sums.mapInPandas(solve, "user int, features array<double>")


def recommend_unseen(model: ALSModel | few_items.FactorTables, users: DataFrame, seen: DataFrame, allowed: DataFrame, n: int) -> DataFrame:
    """Per user the n highest predictions among allowed items they have not seen (ties by smaller item).

    ``users`` (user INT) are the users to serve, ``seen`` (user, item) what
    each has seen, once per pair, ``allowed`` (item) the items that may be recommended.
    """
    vectors = model.userFactors.withColumnRenamed("id", "user").join(users, "user", "left_semi")
    items = model.itemFactors.withColumnRenamed("id", "item").join(allowed, "item", "left_semi")
    return best_items.top_unseen(vectors, items, seen.join(users, "user", "left_semi"), model.rank, n)
