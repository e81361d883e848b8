"""Implicit models of many users and few items."""

from __future__ import annotations

import numpy as np

from affinity.operators import factors as FX
from affinity.operators import few_items
from affinity.operators.few_items import FactorTables


def test_few_item_factors_equal_those_of_the_general_estimator(spark):
    rng = np.random.default_rng(3)
    # Made up: some users hold more items than the model has factors, some pairs repeat.
    rows = [(u, int(i), float(rng.choice([1.0, 2.5]))) for u in range(80) for i in rng.integers(0, 12, 1 + u % 9)]
    train = spark.createDataFrame(rows, "user int, item int, rating double")
    model = FX.fit(train, 5, 4, 0.05, implicit=True, alpha=20.0)
    assert isinstance(model, FactorTables)
    general = FX.estimator(5, 4, 0.05, implicit=True, alpha=20.0).fit(train)
    for side in ("userFactors", "itemFactors"):
        got, want = ({r.id: r.features for r in getattr(m, side).collect()} for m in (model, general))
        assert got.keys() == want.keys()
        assert all(np.allclose(got[k], want[k], atol=1e-4) for k in want)


def test_predictions_move_no_user_factors(spark):
    rows = [(u, i, 1.0) for u in range(30) for i in range(6) if (u * i + u) % 3]
    train = spark.createDataFrame(rows, "user int, item int, rating double")
    model = FX.fit(train, 4, 3, 0.05, implicit=True, alpha=20.0)
    asked = spark.createDataFrame([(u, i, f"{u}-{i}") for u in (*range(30), 77, None) for i in (0, 5, 9)], "user int, item int, note string")
    users, items = ({r.id: np.array(r.features) for r in f.collect()} for f in (model.userFactors, model.itemFactors))
    # The factors are solved where the rows are: without the stored ones, the predictions are the same.
    model = FactorTables(model.rank, None, model.itemFactors, model.reg, model.alpha)
    got = few_items.predicted(model, train, asked).collect()
    assert sorted(r.note for r in got) == sorted(r.note for r in asked.collect())
    for r in got:
        want = users[r.user] @ items[r.item] if r.user in users and r.item in items else 0.0
        assert abs(r.prediction - want) < 1e-5
