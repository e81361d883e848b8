"""Implicit factor models of many users and few items, such as members and their conditions.

Alternating least squares as in ``pyspark.ml``, from the same random start and
to the same factors, but dealt differently.  There, every user's factors travel
to every block of items in each iteration.  With few items it is cheaper to let
the users stay where they are: a task gets all item factors, solves its users
and adds up what they say about each item, so that only these sums travel.
Their size depends on the number of items, not of users.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.plans.outputs import write_table
from affinity.session import new_run_dir

MOST_NUMBERS = 2**23
"""Items times squared rank, up to which a task can hold the sums of all items (64 MB)."""

SLICE_NUMBERS = 2**20
"""Numbers in the largest array that is made for users solved together."""


@dataclass(frozen=True)
class FactorTables:
    """Factors of a model as tables (id, features), named as those of ``ALSModel``."""

    rank: int
    userFactors: DataFrame
    itemFactors: DataFrame
    reg: float | None = None
    """Regularization of the fit, with ``alpha`` what :func:`predicted` needs."""
    alpha: float | None = None


@dataclass(frozen=True)
class Histories:
    """Users with their items: the cells of user ``i`` are those from ``ends[i - 1]`` to ``ends[i]``."""

    counts: np.ndarray
    """Cells of each user."""
    items: np.ndarray
    """Places of the cells' items in the list of all items."""
    trust: np.ndarray
    """What each cell adds to the confidence of 1 that every pair has."""
    ratings: np.ndarray
    """Ratings behind each cell."""

    @classmethod
    def of(cls, batch: pa.RecordBatch, item_ids: np.ndarray, alpha: float) -> Histories:
        cells = batch.column("cells")
        flat = cells.flatten()
        numbers = lambda name: flat.field(name).to_numpy(zero_copy_only=False)
        return cls(cells.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64),
                   np.searchsorted(item_ids, numbers("item")), alpha * numbers("total"), numbers("n").astype(float))


def solved_users(h: Histories, items: np.ndarray, reg: float) -> np.ndarray:
    """Factors of each user that explain their cells best, ``items`` being given.

    In the axes of the items' own spread the part that all users share is
    diagonal, so a user with few cells takes a system of that size only.
    """
    spread, axes = np.linalg.eigh(items.T @ items)
    turned, rank = items @ axes, items.shape[1]
    starts = np.cumsum(h.counts) - h.counts
    out = np.zeros((len(h.counts), rank))
    for n in np.unique(h.counts[h.counts > 0]):
        same = np.flatnonzero(h.counts == n)
        for users in np.array_split(same, -(-len(same) * int(n + rank) * rank // SLICE_NUMBERS)):
            cells = starts[users][:, None] + np.arange(n)
            y, c, k = turned[h.items[cells]], h.trust[cells], h.ratings[cells]
            shared = np.maximum(spread, 0) + reg * k.sum(axis=1)[:, None]
            if n < rank and (shared > 0).all():
                small = (y / shared[:, None, :]) @ y.transpose(0, 2, 1)
                small[:, np.arange(n), np.arange(n)] += 1 / c
                weights = np.linalg.solve(small, ((k + c) / c)[:, :, None])
                out[users] = (y * weights).sum(axis=1) / shared
            else:
                full = (y * c[:, :, None]).transpose(0, 2, 1) @ y
                full[:, np.arange(rank), np.arange(rank)] += shared
                out[users] = np.linalg.solve(full, (y * (k + c)[:, :, None]).sum(axis=1)[:, :, None])[:, :, 0]
    return (out @ axes.T).astype(np.float32)


class ItemSums:
    """The equations of every item, added up over users."""

    def __init__(self, n_items: int, rank: int):
        self.left, self.right, self.ratings = np.zeros((n_items, rank, rank)), np.zeros((n_items, rank)), np.zeros(n_items)
        self.all_users = np.zeros((rank, rank))

    def add(self, h: Histories, users: np.ndarray) -> None:
        users = users.astype(float)
        self.all_users += users.T @ users
        owners = np.repeat(np.arange(len(h.counts)), h.counts)
        order = np.argsort(h.items, kind="stable")
        places, firsts = np.unique(h.items[order], return_index=True)
        for item, cells in zip(places, np.split(order, firsts[1:])):
            x, c, k = users[owners[cells]], h.trust[cells], h.ratings[cells]
            self.left[item] += (x * c[:, None]).T @ x
            self.right[item] += (k + c) @ x
            self.ratings[item] += k.sum()

    def rows(self, item_ids: np.ndarray) -> pa.RecordBatch:
        upper = np.triu_indices(self.all_users.shape[0])
        left = (self.left + self.all_users)[:, upper[0], upper[1]]
        listed = lambda table: pa.array(list(table), pa.list_(pa.float64()))
        return pa.RecordBatch.from_arrays([pa.array(item_ids, pa.int32()), pa.array(self.ratings), listed(self.right), listed(left)],
                                          names=["item", "n", "right", "left"])


def _cell_lists(cells: DataFrame) -> DataFrame:
    """(user, cells): the items of each user with the sum and number of their ratings."""
    tasks = cells.sparkSession.sparkContext.defaultParallelism
    return (cells.groupBy("user", "item").agg(F.sum("rating").alias("total"), F.count("rating").alias("n"))
            .repartition(tasks, "user").groupBy("user").agg(F.collect_list(F.struct("item", "total", "n")).alias("cells")))


def predicted(model: FactorTables, cells: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` (user, item, ...) with the model's ``prediction``, 0 where a side is not in the model.

    ``cells`` are those that the model was fitted to.  A user's factors are solved again from
    them, next to the user's rows, as they are many times larger than both.
    """
    found = model.itemFactors.orderBy("id").toPandas()
    item_ids, items = found["id"].to_numpy(np.int32), np.stack(found["features"]).astype(float)
    reg, alpha = model.reg, model.alpha

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            users = solved_users(Histories.of(batch, item_ids, alpha), items, reg).astype(float)
            asked = batch.column("asked")
            owners, flat = np.repeat(np.arange(len(batch)), asked.value_lengths().to_numpy(zero_copy_only=False)), asked.flatten()
            wanted = flat.field("item").to_numpy(zero_copy_only=False)
            places = np.minimum(np.searchsorted(item_ids, wanted), len(item_ids) - 1)
            scores = np.zeros(len(flat), np.float32)
            for i in range(0, len(flat), SLICE_NUMBERS // model_rank):
                part = slice(i, i + SLICE_NUMBERS // model_rank)
                scores[part] = np.einsum("ij,ij->i", users[owners[part]], items[places[part]])
            scores[item_ids[places] != wanted] = 0
            yield pa.RecordBatch.from_arrays([*(flat.field(c) for c in columns), pa.array(scores.astype(float))], names=[*columns, "prediction"])

    columns, model_rank = rows.columns, model.rank
    schema = rows.withColumn("prediction", F.lit(0.0)).schema
    # Rows without a user would all be one user's.
    asked = rows.where("user is not null").groupBy("user").agg(F.collect_list(F.struct(*columns)).alias("asked"))
    lists = asked.join(_cell_lists(cells), "user", "left").withColumn("cells", F.coalesce("cells", F.array()))
    return lists.mapInArrow(score, schema).unionByName(rows.where("user is null").withColumn("prediction", F.lit(0.0)))


def fit(cells: DataFrame, start: DataFrame, rank: int, max_iter: int, reg: float, alpha: float) -> FactorTables:
    """The implicit model of ``cells`` (user, item, rating above 0) after ``max_iter`` iterations from the users' ``start`` (id, features)."""
    spark = cells.sparkSession
    lists = _cell_lists(cells).persist(StorageLevel.MEMORY_AND_DISK)
    item_ids = np.array(sorted(row.item for row in cells.select("item").distinct().collect()), np.int32)

    def item_step(rows: DataFrame, items: np.ndarray | None) -> np.ndarray:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = ItemSums(len(item_ids), rank)
            for batch in batches:
                h = Histories.of(batch, item_ids, alpha)
                if items is None:
                    users = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(-1, rank)
                else:
                    users = solved_users(h, items, reg)
                sums.add(h, users)
            yield sums.rows(item_ids)

        def solve(parts: pd.DataFrame) -> pd.DataFrame:
            left, upper = np.zeros((rank, rank)), np.triu_indices(rank)
            left[upper] = parts["left"].sum()
            left = left + np.triu(left, 1).T + reg * parts["n"].sum() * np.eye(rank)
            return pd.DataFrame({"item": parts["item"][:1], "features": [np.linalg.solve(left, parts["right"].sum()).astype(np.float32)]})

        sums = rows.mapInArrow(add_up, "item int, n double, right array<double>, left array<double>")
        found = sums.groupBy("item").applyInPandas(solve, "item int, features array<float>").toPandas().sort_values("item")
        return np.stack(found["features"]).astype(float)

    items = item_step(lists.join(start.select(F.col("id").alias("user"), "features"), "user"), None)
    for _ in range(max_iter - 1):
        items = item_step(lists, items)

    def last_users(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            users = solved_users(Histories.of(batch, item_ids, alpha), items, reg)
            yield pa.RecordBatch.from_arrays([batch.column("user"), pa.array(list(users), pa.list_(pa.float32()))], names=["id", "features"])

    users = write_table(lists.mapInArrow(last_users, "id int, features array<float>"), f"{new_run_dir(spark, 'few-item-factors')}/users")
    lists.unpersist()
    table = spark.createDataFrame(list(zip(item_ids.tolist(), items.tolist())), "id int, features array<float>")
    return FactorTables(rank, users, table, reg, alpha)
