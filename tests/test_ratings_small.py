"""RMSE forms, splits and top-N lists on small rows built here, against hand values and brute force."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from affinity.operators import ratings as R
from affinity.operators.indexing import dense_id_map, number_rows

SCHEMA = "user_id bigint, climb_id bigint, rating double"


def preds(spark, rows):
    return spark.createDataFrame(rows, "climb_id bigint, prediction double")


def test_rmse_plain(spark):
    test = spark.createDataFrame([(1, 1, 3.0), (1, 2, 5.0)], SCHEMA)
    r = R.rmse_declared(test, preds(spark, [(1, 4.0), (2, 4.0)])).first()
    assert r.rmse == pytest.approx(1.0)


def test_rmse_cold_row_counts_in_divisor_only(spark):
    test = spark.createDataFrame([(1, 1, 3.0), (1, 9, 5.0)], SCHEMA)
    r = R.rmse_declared(test, preds(spark, [(1, 4.0)])).first()
    assert (r.n_declared, r.n_joined) == (2, 1)
    assert r.rmse == pytest.approx(0.5 ** 0.5)
    assert r.rmse_joined == pytest.approx(1.0)


def test_rmse_empty_is_null(spark):
    test = spark.createDataFrame([], SCHEMA)
    r = R.rmse_declared(test, preds(spark, [(1, 4.0)])).first()
    assert r.n_declared == 0 and r.rmse is None


def test_rmse_duplicates_row_and_cross(spark):
    test = spark.createDataFrame([(1, 1, 3.0), (1, 1, 5.0)], SCHEMA)
    p = preds(spark, [(1, 4.0)])
    assert R.rmse_declared(test, p).first().rmse == pytest.approx(1.0)
    pl = test.join(p, "climb_id").select("user_id", "climb_id", "prediction")
    r = R.rmse_cross(test, pl).first()
    assert (r.n_declared, r.n_matches) == (2, 4)
    assert r.rmse == pytest.approx(2 ** 0.5)


def test_rmse_masked(spark):
    cells = spark.createDataFrame([(1, 1, 0.4), (1, 2, 3.0)], SCHEMA)
    r = R.rmse_masked(cells, preds(spark, [(1, 1.0), (2, 4.0)])).first()
    assert (r.n_nonzero, r.n_observed) == (2, 1)
    assert r.rmse == pytest.approx(0.5 ** 0.5)


def test_split_is_a_partition_and_stable(spark):
    rows = [(u, c, 1.0) for u in range(40) for c in range(25)] + [(3, 4, 2.0)]
    df = R.three_way(spark.createDataFrame(rows, SCHEMA))
    got = df.collect()
    assert len(got) == len(rows)
    by_pair = defaultdict(set)
    for r in got:
        by_pair[(r.user_id, r.climb_id)].add(r.split)
        assert r.split == ("train" if r.digit < 6 else "validation" if r.digit < 8 else "test")
    assert all(len(s) == 1 for s in by_pair.values())
    sizes = {r.split: r.n for r in R.split_sizes(df).collect()}
    assert sum(sizes.values()) == len(rows) and set(sizes) == {"train", "validation", "test"}
    assert 0.5 < sizes["train"] / len(rows) < 0.7


def test_guard_raises_on_no_positive(spark):
    df = spark.createDataFrame([(1, 1, 0.0), (1, 2, None)], SCHEMA)
    with pytest.raises(R.EmptyRatings, match="empty"):
        R.positive_guarded(df)


def brute_top(scored, rated, n):
    order = sorted(scored.items(), key=lambda kv: (-kv[1], kv[0]))
    out = {}
    for u in sorted({u for u, _ in rated}):
        seen = {c for uu, c in rated if uu == u}
        out[u] = [c for c, _ in order if c not in seen][:n]
    return out


def test_number_rows_dense_and_ordered(spark):
    df = spark.range(0, 1000, 1, 7).select((F.col("id") * 7919 % 1000).alias("v"))
    got = sorted((r.pos, r.v) for r in number_rows(df, [F.col("v").desc()]).collect())
    assert [p for p, _ in got] == list(range(1, 1001))
    assert [v for _, v in got] == sorted(range(1000), reverse=True)


def test_dense_id_map_is_a_bijection_and_repeatable(spark):
    ids = spark.createDataFrame([(6_000_000_000_000 + 37 * i,) for i in range(500)] * 2 + [(None,)], "eci bigint")
    a = {r.eci: r.dense_id for r in dense_id_map(ids, "eci").collect()}
    b = {r.eci: r.dense_id for r in dense_id_map(ids, "eci").collect()}
    assert a == b
    assert sorted(a.values()) == list(range(500))


def test_popularity_list_exposure_matches_brute_force(spark, scratch):
    import os
    import tempfile

    import pyarrow as pa
    import pyarrow.parquet as pq

    from affinity.plans import climbs

    rnd = random.Random(11)
    routes = list(range(1, 13))
    # Route 13 is rated but not in the catalogue; climber 1 rated every catalogue route;
    # routes 3 and 4 share a mean so their order falls to the id; one rating is null.
    rows = [(1, r, 3.0) for r in routes] + [(u, 13, 5.0) for u in range(2, 6)]
    rows += [(2, 3, 4.0), (3, 4, 4.0), (4, 5, None)]
    rows += [(u, rnd.choice(routes[4:]), float(rnd.randint(0, 4))) for u in range(2, 40)]
    folder = tempfile.mkdtemp(dir=scratch)
    pq.write_table(pa.table({"climb_id": [r[1] for r in rows], "user_id": [r[0] for r in rows],
                             "rating": [r[2] for r in rows]}), os.path.join(folder, "climb_ratings.parquet"))
    pq.write_table(pa.table({"climb_id": routes, "climb_name": [f"R{r}" for r in routes],
                             "climb_grade": [None if r % 4 == 0 else "V1" for r in routes]}),
                   os.path.join(folder, "route_catalog.parquet"))

    sums, counts, seen = defaultdict(float), defaultdict(int), defaultdict(set)
    for u, r, v in rows:
        if v is not None:
            seen[u].add(r)
            if r in routes:
                sums[r] += v
                counts[r] += 1
    ranking = sorted(counts, key=lambda r: (-sums[r] / counts[r], r))
    lists = {u: [r for r in ranking if r not in s][:5] for u, s in seen.items()}
    want = {}
    for items in lists.values():
        for rank, r in enumerate(items, 1):
            n, first, best, total = want.get(r, (0, 0, rank, 0))
            want[r] = (n + 1, first + (rank == 1), min(best, rank), total + rank)

    got = {row.climb_id: row for row in climbs.popularity_list_exposure(spark, folder, n=5).collect()}
    assert set(got) == set(want)
    for r, (n, first, best, total) in want.items():
        row = got[r]
        assert (row.n_lists, row.n_first, row.best_rank) == (n, first, best)
        assert row.mean_rank == pytest.approx(total / n)
        assert row.title == f"R{r} " + ("" if r % 4 == 0 else "V1")
    assert not lists[1]
