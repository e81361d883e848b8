"""Physical plans keep filters and column pruning at the Parquet scan and broadcast only bounded tables."""

from __future__ import annotations

from affinity.operators import ratings
from affinity.plans import climbs, members


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_user_filter_reaches_the_scan(spark, sf001):
    plan = _plan(climbs.user_history(spark, sf001))
    assert "EqualTo(user_id,200000003)" in plan
    assert "ReadSchema: struct<climb_id:bigint,user_id:bigint,rating:double>" in plan


def test_catalog_scan_is_pruned(spark, sf001):
    plan = _plan(climbs.catalog_from_log(spark, sf001))
    assert "ReadSchema: struct<entry_id:bigint,climb_id:bigint,climb_name:string,climb_grade:string>" in plan


def test_scoring_forms_no_member_pairs(spark, sf001):
    plan = _plan(members.neighborhood_scores(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    df = members.member_neighbours_top_k(spark, sf001)
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_members_stay_one_row_until_they_are_scored(spark, sf001):
    plan = _plan(members.neighborhood_scores(spark, sf001))
    assert "MapInArrow" in plan and "keys=[eci#" in plan
    assert not [line for line in plan.splitlines() if "keys=[eci#" in line and "hcc_id#" in line.split("]")[0]]


def test_lists_need_no_row_for_each_rated_route(spark, sf001):
    assert "LeftAnti" not in _plan(climbs.popularity_top_n_unseen(spark, sf001))


def test_repeated_pairs_are_dealt_to_tasks_of_limited_size(spark, monkeypatch):
    monkeypatch.setattr(ratings, "PAIR_TASK_ROWS", 10)
    rows = spark.range(200).selectExpr("id % 90 as user_id", "id % 9 as climb_id", "cast(id as double) as rating")
    report = ratings.repeated_pairs(rows)
    assert "hashpartitioning(user_id" in _plan(report) and ", 20), REPARTITION_BY_NUM" in _plan(report)
    assert {(r.user_id, r.n, r.n_distinct) for r in report.collect()} == {(i, 3 if i < 20 else 2, 3 if i < 20 else 2) for i in range(90)}
