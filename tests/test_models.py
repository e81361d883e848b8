"""Factor-model jobs: reproducibility, factor tables, exclusion rules and the weighted-lambda optimality condition."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from affinity.operators import factors as FX
from affinity.plans import models as M


def test_explicit_predictions_reproducible(spark, sf001):
    a = sorted(M.als_explicit_predictions(spark, sf001).collect())
    b = sorted(M.als_explicit_predictions(spark, sf001).collect())
    assert a and len(a) == len(b)
    assert np.allclose([r.prediction for r in a], [r.prediction for r in b], atol=1e-6)
    assert all(np.isfinite(r.prediction) for r in a)


def test_factor_tables_reproduce_model_predictions(spark, sf001, scratch):
    model = M._all_ratings_model(spark, sf001)
    users = FX.factor_table(model, "user")
    items = FX.factor_table(model, "item")
    assert {len(r.features) for r in users.collect()} == {4}
    pairs = FX.als_input(M._rated(spark, sf001).limit(200), "user_id", "climb_id", "rating")
    via_model = {(r.user, r.item): r.prediction for r in FX.predict(model, pairs).collect()}
    via_tables = FX.predict_from_factors(pairs.select("user", "item"), users, items, "user", "item").collect()
    assert via_tables
    for r in via_tables:
        assert r.prediction == pytest.approx(via_model[(r.user, r.item)], rel=1e-5, abs=1e-5)


def test_recommendations_exclude_rated_and_unknown(spark, sf001):
    recs = M.explicit_als_recommend_job(spark, sf001)
    rated = M._rated(spark, sf001).select("user_id", "climb_id")
    assert recs.join(rated, ["user_id", "climb_id"]).count() == 0
    catalog = spark.read.parquet(f"{sf001}/route_catalog.parquet").select("climb_id")
    assert recs.join(catalog, "climb_id", "left_anti").count() == 0
    bad_ranks = (recs.groupBy("user_id").agg(F.max("rank").alias("m"), F.count(F.lit(1)).alias("n"))
                 .where((F.col("m") != F.col("n")) | (F.col("n") > 20)))
    assert bad_ranks.count() == 0


def test_top20_for_user_excludes_rated(spark, sf001):
    top = M.als_top20_for_user(spark, sf001).collect()
    rated = {r.climb_id for r in M._rated(spark, sf001).where("user_id = 200000003").collect()}
    assert [r.rank for r in sorted(top, key=lambda r: r.rank)] == list(range(1, len(top) + 1))
    assert not rated & {r.climb_id for r in top}
    preds = [r.prediction for r in sorted(top, key=lambda r: r.rank)]
    assert preds == sorted(preds, reverse=True)


def _flags_dir(spark, root, rows):
    d = tempfile.mkdtemp(dir=root)
    spark.createDataFrame(rows, "eci bigint, hcc_id bigint, flag double").write.parquet(
        os.path.join(d, "member_flags.parquet"))
    return d


def test_implicit_predictions_ignore_zero_flags(spark, scratch):
    rng = np.random.default_rng(5)
    base = 6_000_000_000_000
    positives = [(base + m, int(h), 1.0) for m in range(60) for h in rng.choice(np.arange(1, 30), 4, replace=False)]
    zeros = [(base + m, int(h), 0.0) for m in range(0, 60, 3) for h in (31, 32)]
    with_zeros = M.als_implicit_predictions(spark, _flags_dir(spark, scratch, positives + zeros))
    without = M.als_implicit_predictions(spark, _flags_dir(spark, scratch, positives))
    a = {(r.eci, r.hcc_id, r.flag): r.prediction for r in with_zeros.collect()}
    b = {(r.eci, r.hcc_id, r.flag): r.prediction for r in without.collect()}
    common = set(a) & set(b)
    assert common
    for k in common:
        assert a[k] == pytest.approx(b[k], abs=1e-6)


def test_weighted_lambda_user_factors_solve_normal_equations(spark, sf001):
    model, train, _ = M._weighted(spark, sf001)
    reg = M.WEIGHTED_CHOSEN["reg"]
    items = {r.id: np.array(r.features, dtype=float) for r in model.itemFactors.collect()}
    users = {r.id: np.array(r.features, dtype=float) for r in model.userFactors.collect()}
    rows = FX.als_input(train, "user_id", "climb_id", "rating").collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user, []).append((r.item, r.rating))
    checked = 0
    for u, obs in list(by_user.items())[:40]:
        Y = np.array([items[i] for i, _ in obs])
        r = np.array([v for _, v in obs])
        x = np.linalg.solve(Y.T @ Y + reg * len(obs) * np.eye(Y.shape[1]), Y.T @ r)
        assert np.allclose(x, users[u], atol=1e-3, rtol=1e-3)
        checked += 1
    assert checked > 10


def test_all_climber_recommendations_equal_brute_force(spark, sf001):
    """The tiered top-n equals scoring every unrated catalogue route of every climber with the model."""
    model = M._all_ratings_model(spark, sf001)
    rated = FX.als_input(M._rated(spark, sf001), "user_id", "climb_id", "rating").select("user", "item").distinct()
    catalog = spark.read.parquet(f"{sf001}/route_catalog.parquet").select(F.col("climb_id").cast("int").alias("item"))
    allowed = model.itemFactors.select(F.col("id").alias("item")).join(catalog, "item", "left_semi")
    users = rated.select("user").distinct()
    got = {(r.user, r.rank): r.item for r in FX.recommend_unseen(model, users, rated, allowed, 20).collect()}
    uf = {r.id: np.array(r.features, dtype=np.float32) for r in model.userFactors.collect()}
    itf = {r.item: None for r in allowed.collect()}
    vecs = {r.id: np.array(r.features, dtype=np.float32) for r in model.itemFactors.collect() if r.id in itf}
    seen = {}
    for r in rated.collect():
        seen.setdefault(r.user, set()).add(r.item)
    mismatches = 0
    for u, x in uf.items():
        scores = sorted(((-float(np.dot(x, v)), i) for i, v in vecs.items() if i not in seen.get(u, ())))
        want = [i for _, i in scores[:20]]
        have = [got.get((u, k)) for k in range(1, len(want) + 1)]
        if have != want:
            # float32 dot products may order near-equal scores differently; allow only such swaps
            pred = {i: -s for s, i in scores}
            assert sorted(pred[i] for i in have if i is not None) == pytest.approx(sorted(pred[i] for i in want), abs=1e-5)
            mismatches += 1
    assert mismatches <= len(uf) // 50


def test_propensity_never_lists_recorded_conditions(spark, sf001):
    out = M.implicit_condition_propensity(spark, sf001)
    flags = spark.read.parquet(f"{sf001}/member_flags.parquet")
    recorded = flags.where("flag = 1").select("eci", "hcc_id")
    assert out.join(recorded, ["eci", "hcc_id"]).count() == 0
    assert out.where("hcc_id < 1 or hcc_id > 254").count() == 0
    ranks = out.groupBy("eci").agg(F.max("rank").alias("m"), F.count(F.lit(1)).alias("n"))
    assert ranks.where("m <> n or n > 5").count() == 0


def test_propensity_keeps_a_member_in_one_row(spark, scratch):
    """Made-up flags: member 3 has an unknown condition only, member 4 has recorded all known ones."""
    rows = [(1, 5, 1.0), (1, 9, 0.0), (2, 7, 1.0), (2, 5, 1.0), (3, 999, 1.0), (4, 5, 1.0), (4, 7, 1.0), (4, 9, 1.0)]
    out = M.implicit_condition_propensity(spark, _flags_dir(spark, scratch, rows), 2)
    # The lists are made without a row for each member and condition.
    assert "Generate" not in out._jdf.queryExecution().optimizedPlan().toString()
    listed = {(r.eci, r.rank): r.hcc_id for r in out.collect()}
    assert listed.keys() == {(1, 1), (1, 2), (2, 1), (3, 1), (3, 2)}
    assert {listed[1, 1], listed[1, 2]} == {7, 9}
    assert (listed[2, 1], listed[3, 1], listed[3, 2]) == (9, 5, 7)


def test_concurrent_grid_equals_sequential_grid(spark, sf001):
    train, validation, _ = M.rating_splits(spark, sf001)
    train = train.persist()
    points = FX.grid((2, 3), (3,), (0.05, 0.5))
    seq, seq_best, _ = FX.grid_search(train, validation, points, parallelism=1)
    par, par_best, par_model = FX.grid_search(train, validation, points, parallelism=4)
    train.unpersist()
    assert [p for p, _ in seq] == points == [p for p, _ in par]
    assert [e for _, e in par] == pytest.approx([e for _, e in seq], rel=1e-9)
    assert par_best == seq_best
    assert par_model.rank == points[par_best].rank
