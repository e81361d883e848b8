"""Comorbidity rules, scores of new members and worklists."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pytest

from affinity.operators import condition_rules, neighborhood, risk
from affinity.operators.neighborhood import member_profiles
from affinity.operators.similarity import condition_weights, member_norms
from affinity.plans import screening
from tests.conftest import assert_same_rows


def test_rules_of_every_size_equal_a_search_of_all_sets(spark):
    pick = random.Random(2)
    members = [sorted({c for c in range(1, 8) if pick.random() < 0.3} | ({2, 3, 5, 7} if i % 4 == 0 else set())) for i in range(60)]
    members += [[]] * 40  # members without a condition count in the support
    held = spark.createDataFrame([(m,) for m in members], "conditions array<int>")
    rules = condition_rules.condition_rules(condition_rules.frequent_sets(held, 0.05), 0.4)
    got = {(tuple(r.antecedent), r.consequent): (r.n_both, round(r.support, 9), round(r.confidence, 9), round(r.lift, 9))
           for r in rules.collect()}
    share = lambda s: sum(set(s) <= set(m) for m in members)
    want = {}
    for size in range(2, 8):
        for whole in combinations(range(1, 8), size):
            for b in whole:
                rest = tuple(c for c in whole if c != b)
                if share(whole) / 100 >= 0.05 and share(whole) / share(rest) >= 0.4:
                    confidence = share(whole) / share(rest)
                    want[rest, b] = (share(whole), share(whole) / 100, round(confidence, 9), round(confidence / (share([b]) / 100), 9))
    assert got == want
    assert max(len(rest) for rest, _ in want) >= 3


def test_new_members_are_scored_by_all_others(spark):
    pick = random.Random(5)
    population = {i: {c for c in range(1, 9) if pick.random() < 0.35} for i in range(30)}
    population |= {30: set(), 31: {9}, 32: {1, 2, 3}}
    arrived = {100: {1, 2}, 101: set(), 102: {200}, 103: {3, 200}, 0: population[0], 1: {2, 5}, 31: {9}, 32: {9}, 104: {1, 2}}
    members = spark.createDataFrame([(i,) for i in population], "eci bigint")
    cells = spark.createDataFrame([(i, c, False) for i, cs in population.items() for c in cs], "eci bigint, hcc_id int, held_out boolean")
    weights = condition_weights(cells, len(population))
    profiles = member_profiles(members, cells, weights, member_norms(members, cells, weights))
    new = spark.createDataFrame([(i, sorted(cs)) for i, cs in arrived.items()], "eci bigint, conditions array<int>")
    model = neighborhood.population_model(profiles, weights)
    got = {(r.eci, r.hcc_id): r.score for r in neighborhood.score_new_members(new, profiles, model, weights).collect()}

    n = len(population)
    count = {c: sum(c in cs for cs in population.values()) for c in range(1, 255)}
    weight = {c: math.log(n / count[c]) if count[c] else 0.0 for c in count}
    norm = lambda cs: math.sqrt(sum(weight[c] ** 2 for c in cs))
    want = {}
    for u, own in arrived.items():
        near = {v: sum(weight[c] ** 2 for c in own & cs) / norm(own) / norm(cs)
                for v, cs in population.items() if v != u and norm(own) * norm(cs) > 0}
        for h in set(count) - own:
            s = sum(x for v, x in near.items() if h in population[v]) / sum(near.values()) if sum(near.values()) else None
            want[u, h] = None if s is None else count[h] / n + (1 - count[h] / n) * s
    assert got.keys() == want.keys()
    for key, score in want.items():
        assert got[key] == (score if score is None else pytest.approx(score, abs=1e-9)), key
    assert got[31, 1] is None and got[32, 1] is not None


def test_likeliest_members_equal_a_full_sort(spark):
    pick = random.Random(6)
    rows = [(c, i, pick.randrange(50) / 49 + pick.random() * 1e-8) for c in (1, 2, 3) for i in range(500 if c < 3 else 5)]
    scores = spark.createDataFrame(rows, "hcc_id int, eci bigint, score double").repartition(7)
    lists = screening.likeliest_members(scores, 20, merge_tasks=3)
    want = [(c, rank, eci) for c in (1, 2, 3)
            for rank, (_, eci) in enumerate(sorted((-round(s, 6), i) for d, i, s in rows if d == c)[:20], 1)]
    assert sorted((r.hcc_id, r.rank, r.eci) for r in lists.collect()) == want
    # Both steps cut the lists before they are shuffled.
    assert lists._jdf.queryExecution().executedPlan().toString().count("Partial") >= 2


@pytest.mark.parametrize("name", ["new_member_scoring_job", "condition_worklist_job", "propensity_reasons_job"])
def test_jobs_equal_the_pairwise_formulas(spark, sf001, name):
    assert_same_rows(getattr(screening, name)(spark, sf001), getattr(screening, f"{name.upper()}_SQL"), sf001)


def test_reasons_add_up_to_the_neighbours_average(spark):
    pick = random.Random(9)
    held = {i: {c for c in range(1, 8) if pick.random() < 0.4} for i in range(40)} | {40: set(), 41: {9}}
    members = spark.createDataFrame([(i,) for i in held], "eci bigint")
    cells = spark.createDataFrame([(i, c, False) for i, cs in held.items() for c in cs], "eci bigint, hcc_id int, held_out boolean")
    weights = condition_weights(cells, len(held))
    profiles = member_profiles(members, cells, weights, member_norms(members, cells, weights))
    chosen = spark.createDataFrame([(i, c) for i, cs in held.items() for c in range(1, 10) if c not in cs], "eci bigint, hcc_id int")
    got = {}
    for r in neighborhood.reasons(chosen, profiles, weights, 254).collect():
        got.setdefault((r.eci, r.hcc_id), []).append((r.reason_rank, r.reason_id, r.weight))

    w2 = {c: math.log(len(held) / n) ** 2 for c in range(1, 10) if (n := sum(c in cs for cs in held.values()))}
    length = lambda cs: math.sqrt(sum(w2[c] for c in cs))
    for (u, h) in ((i, c) for i, cs in held.items() for c in range(1, 10) if c not in cs):
        others = [cs for v, cs in held.items() if v != u and cs & held[u]]
        total = sum(w2[c] / length(held[u]) / length(cs) for cs in others for c in cs & held[u])
        want = {k: sum(w2[k] / length(held[u]) / length(cs) for cs in others if {k, h} <= cs) / total for k in held[u]} if others else {}
        want = sorted((-round(x, 6), k) for k, x in want.items() if x > 0)
        found = sorted(got.get((u, h), []))
        assert [k for _, k, _ in found] == [k for _, k in want]
        assert [x for *_, x in found] == pytest.approx([-x for x, _ in want], abs=1e-6)


def test_risk_weights_equal_a_dense_solution(spark):
    """Made-up scores, some of them unusable."""
    pick = random.Random(10)
    held = [sorted(c for c in (1, 2, 3, 100, 254) if pick.random() < 0.4) for _ in range(60)]
    scores = [1.5 + len(h) * 0.3 + pick.random() for h in held]
    unusable = [([1, 7], None), ([2], math.nan), ([3], math.inf), ([], -math.inf)]
    members = spark.createDataFrame([*zip(held, scores), *unusable], "conditions array<int>, score double")
    base, weights = risk.fit_weights(members)

    x = np.array([[1.0, *(c in h for c in range(1, 255))] for h in held])
    penalty = np.eye(255)[1:]
    want = np.linalg.lstsq(np.vstack([x, penalty]), np.array([*scores, *[0.0] * 254]), rcond=None)[0]
    assert [base, *weights] == pytest.approx(want.tolist(), abs=1e-9)
    assert weights[6] == 0
    gaps = members.where(risk.finite(members.score)).select(members.score - risk.explained(members.conditions, base, weights))
    assert sum(g for g, in gaps.collect()) == pytest.approx(0, abs=1e-9)


def test_risk_audit_keeps_every_member(spark, scratch):
    columns = ", ".join(f"hcc{i} int" for i in range(1, 255))
    rows = [(1, None, 0, 1, *[None] * 253), (2, math.nan, 0, *[0] * 254)]
    spark.createDataFrame(rows, f"eci bigint, hcc_raf double, hcc_count int, {columns}").write.parquet(f"{scratch}/unscored/member_conditions.parquet")
    got = screening.risk_score_audit_job(spark, f"{scratch}/unscored").collect()
    assert sorted((r.eci, r.expected, r.gap) for r in got) == [(1, None, None), (2, None, None)]
