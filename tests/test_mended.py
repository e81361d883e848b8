"""Results that must not depend on how tables are stored, when they changed, or where a job stopped."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from affinity.operators import ratings as R
from affinity.plans import members, models
from affinity.streaming import routes


def _in_parts(tables: str, folder, name: str) -> str:
    """The table as a folder of part files, the way Spark writes it."""
    table = pq.read_table(f"{tables}/{name}.parquet")
    os.makedirs(f"{folder}/{name}.parquet")
    for i in range(3):
        n = -(-len(table) // 3)
        pq.write_table(table.slice(i * n, n), f"{folder}/{name}.parquet/part-{i}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", [routes.route_log_incremental_ingest, routes.daily_log_counts_stream])
def test_streams_read_a_table_of_parts(spark, sf001, tmp_path, job):
    parts = _in_parts(sf001, tmp_path, "route_log")
    round_ = lambda rows: sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)
    one, many = round_(job(spark, sf001).collect()), round_(job(spark, parts).collect())
    assert one and one == many


def test_weights_follow_a_rewritten_table(spark, sf001, tmp_path):
    table = pq.read_table(f"{sf001}/member_conditions.parquet")
    pq.write_table(table.slice(0, 50), tmp_path / "member_conditions.parquet")
    members.condition_inverse_frequency(spark, str(tmp_path)).collect()
    pq.write_table(table, tmp_path / "new.parquet")
    shutil.move(tmp_path / "new.parquet", tmp_path / "member_conditions.parquet")
    rows = members.condition_inverse_frequency(spark, str(tmp_path)).collect()
    assert all(r.base_rate == pytest.approx(r.train_count / len(table)) for r in rows)


def test_members_with_zero_flags_only_change_no_prediction(spark, tmp_path):
    flags = [(10 * m, 1 + (m * k) % 20, 1.0) for m in range(1, 60) for k in (1, 2, 3)] + [(999, 300, 1.0)]
    more = [(m, 3, 0.0) for m in (5, 15, 305)]
    results = []
    for name, rows in (("a", flags), ("b", flags + more)):
        spark.createDataFrame(rows, "eci bigint, hcc_id bigint, flag double").coalesce(1).write.parquet(
            str(tmp_path / name / "member_flags.parquet"))
        results.append({(r.eci, r.hcc_id): r.prediction for r in models.als_implicit_predictions(
            spark, str(tmp_path / name)).collect() if r.flag > 0})
    assert results[0] and results[0] == results[1]
    listed = models.implicit_condition_propensity(spark, str(tmp_path / "b")).select("eci").distinct().count()
    assert listed == len({r[0] for r in flags + more})


def test_declared_error_without_any_prediction(spark):
    test = spark.createDataFrame([(1, 2, 3.0)], "user_id bigint, climb_id bigint, rating double")
    predictor = spark.createDataFrame([], "climb_id bigint, prediction double")
    row = R.rmse_declared(test, predictor).first()
    assert (row.n_declared, row.n_joined, row.sse, row.rmse, row.rmse_joined) == (1, 0, 0.0, 0.0, None)
