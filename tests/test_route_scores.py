"""Fair route scores, rating features, refreshed lists and the comparison of condition models."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from affinity.operators import factors, fair_scores, roc
from affinity.plans import climbs, models
from affinity.plans.climbs import read_table
from tests.conftest import assert_same_rows

PAIRS = "user_id bigint, climb_id bigint, rating double"


def test_fair_scores_equal_a_dense_solution(spark, scratch):
    """Made-up ratings: one climber rated every route, one route was rated by nearly all, and one pair stands alone."""
    pick = random.Random(3)
    pairs = {(u, c): 1 + pick.random() * 3 for u in range(60) for c in range(25) if u == 0 or c == 0 or pick.random() < 0.1}
    pairs[100, 100] = 4.0
    users, routes = ([*dict.fromkeys(k[i] for k in pairs)] for i in (0, 1))
    rows = np.zeros((len(pairs), len(users) + len(routes)))
    for i, (u, c) in enumerate(pairs):
        rows[i, users.index(u)] = rows[i, len(users) + routes.index(c)] = 1
    ratings = np.array([*pairs.values()])
    parts = np.linalg.solve(rows.T @ rows + 5 * np.eye(rows.shape[1]), rows.T @ (ratings - ratings.mean()))
    want = dict(zip(routes, ratings.mean() + parts[len(users):]))

    def scores(added: float, folder: str) -> dict[int, float]:
        table = spark.createDataFrame([(*k, r + added) for k, r in pairs.items()], PAIRS)
        return {r.climb_id: r.score for r in fair_scores.fair_scores(table, f"{scratch}/{folder}").collect()}

    got = scores(0, "fair")
    assert got == pytest.approx(want, abs=2e-5)
    assert scores(10, "fair-moved") == pytest.approx({c: s + 10 for c, s in got.items()}, abs=4e-5)


def test_rating_features_equal_sql(spark, sf001):
    assert_same_rows(climbs.rating_features_job(spark, sf001), climbs.RATING_FEATURES_JOB_SQL, sf001)


def test_users_are_fitted_to_given_factors(spark):
    pick = np.random.default_rng(5)
    items = {i: pick.normal(size=3) for i in range(12)}
    ratings = [(u, int(i), float(pick.integers(0, 5))) for u in range(8) for i in pick.integers(0, 14, size=u + 1)]  # 12 and 13 are unknown
    ratings += [(50, 13, 2.0), (51, 3, 4.0), (51, 3, 4.0)]
    table = spark.createDataFrame(ratings, "user int, item int, rating double")
    vectors = spark.createDataFrame([(i, y.tolist()) for i, y in items.items()], "item int, features array<double>")
    got = {r.user: r.features for r in factors.fitted_users(table, vectors, 0.1).collect()}
    for user in {u for u, *_ in ratings}:
        known = [(items[i], r) for u, i, r in ratings if u == user and i in items]
        assert (user in got) == bool(known)
        if known:
            y, r = np.array([y for y, _ in known]), np.array([r for _, r in known])
            assert got[user] == pytest.approx(np.linalg.solve(y.T @ y + 0.1 * len(r) * np.eye(3), y.T @ r).tolist(), abs=1e-9)


def test_refreshed_lists_equal_a_full_search(spark, sf001, scratch):
    got = {}
    for r in models.recommendation_refresh_job(spark, sf001, f"{scratch}/refresh").collect():
        got.setdefault(r.user_id, []).append((r.rank, r.climb_id, r.prediction))
    assert not os.path.exists(f"{scratch}/refresh/model")  # the vectors are stored once, not in a second model
    routes = {r.climb_id: np.array(r.features) for r in spark.read.parquet(f"{scratch}/refresh/climb_factors").collect()}
    users = {r.user: np.array(r.features) for r in spark.read.parquet(f"{scratch}/refresh/user_factors").collect()}
    seen = {(r.user, r.item) for r in spark.read.parquet(f"{scratch}/refresh/ratings").collect()}
    catalog = {r.climb_id for r in read_table(spark, sf001, "route_catalog", ["climb_id"]).collect()} & routes.keys()
    assert got.keys() == {u for u in users if any((u, c) not in seen for c in catalog)}
    for user, listed in got.items():
        scores = {c: float(users[user] @ routes[c]) for c in catalog if (user, c) not in seen}
        assert [rank for rank, *_ in sorted(listed)] == [*range(1, min(20, len(scores)) + 1)]
        assert [s for *_, s in sorted(listed)] == pytest.approx(sorted(scores.values(), reverse=True)[:20], abs=1e-5)
        assert all(scores[c] == pytest.approx(s, abs=1e-5) for _, c, s in listed)


def test_separation_counts_pairs(spark):
    pick = random.Random(6)
    cells = [(c, pick.choice([None, 0.1, 0.2, 0.2000001, 0.7, -0.3]), kind) for c in (1, 2) for kind in "pnnn0" for _ in range(9)]
    cells += [(3, 0.5, "p"), (4, 0.5, "n")]
    table = spark.createDataFrame([(c, s, k == "p", k == "n") for c, s, k in cells], "hcc_id int, score double, positive boolean, negative boolean")
    got = {r.hcc_id: tuple(r)[1:] for r in roc.separation(table).collect()}
    value = lambda s: -9 if s is None else round(s, 6)
    for c in (1, 2):
        p, n = ([value(s) for d, s, k in cells if d == c and k == kind] for kind in "pn")
        won = sum((x > y) + (x == y) / 2 for x in p for y in n)
        assert got[c] == (len(p), len(n), pytest.approx(won / len(p) / len(n)))
    assert (got[3], got[4], got[5], len(got)) == ((1, 0, None), (0, 1, None), (0, 0, None), 254)
