"""Neighbourhood scoring, ROC and AUC on a 5 member x 4 condition example worked out by hand,
and the ROC sweep against a brute-force threshold loop."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from affinity.operators import neighborhood as NB
from affinity.operators import roc as ROC
from affinity.operators import similarity as SIM

# member -> {condition: held_out}; conditions a..d are ids 1..4.
EXAMPLE = {
    0: {1: False, 2: True},
    1: {1: False, 2: False, 3: True},
    2: {2: False, 3: False},
    3: {4: True},
    4: {1: False},
}


@pytest.fixture(scope="module")
def example(spark):
    cells = spark.createDataFrame([(u, h, held) for u, d in EXAMPLE.items() for h, held in d.items()],
                                  "eci bigint, hcc_id int, held_out boolean")
    members = spark.createDataFrame([(u,) for u in EXAMPLE], "eci bigint")
    weights = SIM.condition_weights(cells, 5)
    norms = SIM.member_norms(members, cells, weights)
    profiles = NB.member_profiles(members, cells, weights, norms)
    scores = NB.neighborhood_scores(profiles, weights)
    return cells, members, weights, norms, scores


def test_idf(example):
    _, _, weights, _, _ = example
    idf = {r.hcc_id: r.idf for r in weights.where("hcc_id <= 4").collect()}
    assert idf == pytest.approx({1: 0.510826, 2: 0.916291, 3: 1.609438, 4: 0.0}, abs=1e-6)


def test_scores(example):
    *_, scores = example
    got = {(r.eci, r.hcc_id): r.score for r in scores.where("hcc_id <= 4").collect()}
    expected = {
        (0, 1): 0, (0, 2): 0.596486, (0, 3): 0.2, (0, 4): 0,
        (1, 1): 0, (1, 2): 0, (1, 3): 0.445882, (1, 4): 0,
        (2, 1): 1, (2, 2): 0, (2, 3): 0, (2, 4): 0,
        (4, 1): 0, (4, 2): 0.596486, (4, 3): 0.2, (4, 4): 0,
    }
    for key, value in expected.items():
        assert got[key] == pytest.approx(value, abs=1e-6), key
    assert all(got[(3, h)] is None for h in range(1, 5))


def test_auc(example):
    *_, scores = example
    cells = ROC.evaluation_cells(scores.where("hcc_id <= 4"))
    aucs = {r.hcc_id: r.auc for r in ROC.auc(ROC.roc_curve(cells)).collect()}
    assert aucs[1] is None
    assert aucs[2] == 0.25
    assert aucs[3] == 0.667
    assert aucs[4] == 0.0


def brute_force_roc(rows, k_max):
    out = {}
    for h in sorted({r[0] for r in rows}):
        mine = [r for r in rows if r[0] == h]
        pos = sum(1 for r in mine if r[2])
        neg = sum(1 for r in mine if r[3])
        for k in range(1, k_max + 1):
            t = k / float(k_max)
            tp = sum(1 for r in mine if r[2] and r[1] is not None and r[1] >= t)
            fp = sum(1 for r in mine if r[3] and r[1] is not None and r[1] >= t)
            out[(h, k)] = (tp / pos if pos else None, fp / neg if neg else None)
    return out


def test_roc_matches_threshold_loop(spark):
    rnd = random.Random(7)
    rows = []
    for h in (1, 2, 3):
        for _ in range(60):
            kind = rnd.choice(["pos", "neg", "train"])
            score = 0.0 if kind == "train" else rnd.choice([None, round(rnd.random(), 2), 1.0, 0.5, 0.25])
            rows.append((h, score, kind == "pos", kind == "neg"))
    rows.append((4, 0.3, False, True))  # a condition without positives
    cells = spark.createDataFrame(rows, "hcc_id int, score double, positive boolean, negative boolean")
    k_max = 40
    got = {(r.hcc_id, r.k): (r.tpr, r.fpr) for r in ROC.roc_curve(cells, k_max).collect()}
    want = brute_force_roc(rows, k_max)
    for key, (tpr, fpr) in want.items():
        g = got[key]
        assert (g[0] is None) == (tpr is None) and (g[1] is None) == (fpr is None), key
        if tpr is not None:
            assert g[0] == pytest.approx(tpr)
        if fpr is not None:
            assert g[1] == pytest.approx(fpr)
    assert all(got[(h, k)] == (None, None) for h in range(5, 255) for k in (1, k_max))


def test_rates_at_threshold(spark):
    rows = [(1, 0.6, True, False), (1, 0.4, True, False), (1, None, False, True), (1, 0.5, False, True),
            (2, 0.0, False, False)]
    cells = spark.createDataFrame(rows, "hcc_id int, score double, positive boolean, negative boolean")
    r = {x.hcc_id: x for x in ROC.rates_at(cells, 0.5).collect()}
    assert (r[1].positives, r[1].negatives, r[1].tp, r[1].fp) == (2, 2, 1, 1)
    assert (r[1].tpr, r[1].fpr) == (0.5, 0.5)
    assert r[2].tpr is None and r[2].fpr is None


def test_bucket_edges(spark):
    df = spark.createDataFrame([(0.0,), (0.0001,), (0.00009999,), (0.3,), (1.0,), (None,), (0.99995,)], "s double")
    got = [r.k for r in df.select(ROC.threshold_bucket(F.col("s")).alias("k")).collect()]
    want = [0, 1, 0, max(k for k in range(10001) if k / 10000.0 <= 0.3), 10000, 0, 9999]
    assert got == want


def test_auc_bands_on_edges_nulls_and_empty_bands(spark):
    # Shares sit exactly on band edges; condition 3 has no AUC; condition 7 is absent from the AUC table.
    share = spark.createDataFrame(
        [(1, 0.0), (2, 0.004999), (3, 0.005), (4, 0.01), (5, 0.05), (6, 0.5), (7, 1.0)],
        "hcc_id int, share double")
    aucs = spark.createDataFrame([(1, 0.8), (2, 0.4), (3, None), (4, 0.6), (5, 0.3), (6, 0.9)],
                                 "hcc_id int, auc double")
    rows = {r.band: r for r in ROC.auc_by_band(share, aucs).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6]
    assert (rows[1].n_conditions, rows[1].n_with_auc, rows[1].n_below_half) == (2, 2, 1)
    assert rows[1].mean_auc == pytest.approx(0.6)
    assert (rows[2].n_conditions, rows[2].n_with_auc, rows[2].mean_auc) == (1, 0, None)
    assert (rows[3].n_conditions, rows[3].min_auc, rows[3].max_auc) == (1, 0.6, 0.6)
    assert (rows[4].n_conditions, rows[4].n_below_half, rows[4].mean_auc) == (0, 0, None)
    assert (rows[5].n_conditions, rows[5].n_below_half) == (1, 1)
    assert (rows[6].n_conditions, rows[6].n_with_auc, rows[6].max_auc) == (2, 1, 0.9)
    assert (rows[6].share_from, rows[6].share_to) == (0.10, 1.0)
