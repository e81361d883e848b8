"""CSV round trips with awkward text, log guards, and the streaming jobs across stops and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from affinity.plans import climbs
from affinity.streaming import routes
from tests.conftest import assert_same_rows

# Made-up catalogue rows with the text shapes a route catalogue holds.
AWKWARD = [
    (1, "Unnamed", None),
    (2, "Crack, the \"Big\" One", "5.10a"),
    (3, "Überhang ", "V4"),
    (4, "trailing blank ", ""),
    (5, "x" * 600, "5.11+"),
    (6, "line\nbreak", "5.9"),
    (7, "  leading", None),
]


def test_auc_report_layout(spark, scratch, sf001):
    from affinity.plans import members
    out = tempfile.mkdtemp(dir=scratch)
    rows = members.auc_report_csv(spark, sf001, out).collect()
    files = [f for f in os.listdir(f"{out}/auc_csv") if f.endswith(".csv")]
    assert len(files) == 1
    lines = open(f"{out}/auc_csv/{files[0]}", encoding="utf-8").read().splitlines()
    assert lines[0] == ",AUC"
    assert [ln.split(",")[0] for ln in lines[1:]] == [f"HCC{i}" for i in range(1, 255)]
    assert len(rows) == 254
    assert any(ln.endswith(",") for ln in lines[1:]), "null AUC written as an empty field"


def test_log_slots_quarantine_userless_slots(spark, scratch):
    tables, out = tempfile.mkdtemp(dir=scratch), tempfile.mkdtemp(dir=scratch)
    spark.createDataFrame(
        [(10, 5, 7, 3.0, None, None), (10, 5, 7, 3.0, None, None), (11, 5, None, 2.0, 9, 0.0),
         (11, 5, None, 2.0, 9, 0.0), (12, 6, None, None, 8, 1.0), (13, 6, 4, None, None, None)],
        "entry_id bigint, climb_id bigint, user_id1 bigint, user_stars1 double, user_id2 bigint, user_stars2 double",
    ).write.parquet(f"{tables}/route_log.parquet")
    want = [(5, 7, 3.0), (5, 7, 3.0), (5, 9, 0.0), (5, 9, 0.0), (6, 8, 1.0)]
    assert sorted(map(tuple, climbs.log_slots_to_ratings(spark, tables, f"{out}/a").collect())) == want
    assert sorted(map(tuple, climbs.ratings_csv_export(spark, tables, f"{out}/b").collect())) == want
    for run in "ab":
        assert [tuple(r) for r in spark.read.parquet(f"{out}/{run}/quarantine").collect()] == [(11, 1), (11, 1)]


def test_log_slots_match_sql(spark, sf001):
    assert_same_rows(climbs.log_slots_to_ratings(spark, sf001), climbs.LOG_SLOTS_TO_RATINGS_SQL, sf001)


def _split_log(src: str, dest: str) -> list[str]:
    """Write the log as three arrival-ordered files, re-sending some entries of the first in the last."""
    t = pq.read_table(f"{src}/route_log.parquet")
    ids = t.column("entry_id")
    hi = pc.max(ids).as_py()
    cuts = [0, hi // 3, 2 * hi // 3, hi + 1]
    parts = [t.filter(pc.and_(pc.greater_equal(ids, cuts[i]), pc.less(ids, cuts[i + 1]))) for i in range(3)]
    parts[2] = pa.concat_tables([parts[2], parts[0].slice(0, 25)])
    names = []
    for i, p in enumerate(parts):
        name = f"{dest}/route_log_{i}.parquet"
        pq.write_table(p, name + ".tmp")
        names.append(name)
    return names


def _publish(name):
    os.rename(name + ".tmp", name)


def test_incremental_ingest_survives_restart(spark, scratch, sf001):
    src = tempfile.mkdtemp(dir=scratch)
    out = tempfile.mkdtemp(dir=scratch)
    files = _split_log(sf001, src)
    _publish(files[0])
    _publish(files[1])
    routes.ingest_ratings(spark, src, out, max_files_per_trigger=1)
    _publish(files[2])
    final = routes.ingest_ratings(spark, src, out, max_files_per_trigger=1)
    again = routes.ingest_ratings(spark, src, out, max_files_per_trigger=1)
    assert again.count() == final.count()
    assert final.select("entry_id", "slot").distinct().count() == final.count()
    assert_same_rows(final, climbs.ROUTE_LOG_TO_RATINGS_SQL, sf001)


def test_daily_counts_survive_restart(spark, scratch, sf001):
    src = tempfile.mkdtemp(dir=scratch)
    out = tempfile.mkdtemp(dir=scratch)
    files = _split_log(sf001, src)
    _publish(files[0])
    routes.daily_counts(spark, src, out, max_files_per_trigger=1)
    _publish(files[1])
    _publish(files[2])
    final = routes.daily_counts(spark, src, out, max_files_per_trigger=1)
    assert_same_rows(final, climbs.DAILY_LOG_COUNTS_SQL, sf001)


def test_daily_counts_know_entries_of_earlier_runs(spark, scratch):
    # Made-up log: entries 1 and null are sent again in a later file, entry 2 is new and late.
    src, out = tempfile.mkdtemp(dir=scratch), tempfile.mkdtemp(dir=scratch)
    day = dt.datetime(2024, 1, 2, 12, tzinfo=dt.timezone.utc)
    row = lambda entry, at: (entry, at, 5, "a", None, 7, 3.0, None, 1.0)
    for rows in ([row(1, day), row(None, day)], [row(1, day), row(None, day), row(2, day - dt.timedelta(days=400))], [row(1, day)]):
        spark.createDataFrame(rows, routes.LOG_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        got = routes.daily_counts(spark, src, out).collect()
    assert sorted((str(r.day), r.n_entries, r.n_ratings, r.mean_stars) for r in got) == [
        ("2022-11-28", 1, 1, 3.0), ("2024-01-02", 2, 2, 3.0)]


def test_hourly_stream_closes_hours(spark, scratch, sf001):
    src = tempfile.mkdtemp(dir=scratch)
    out = tempfile.mkdtemp(dir=scratch)
    for f in _split_log(sf001, src):
        _publish(f)
    hourly = routes.hourly_ratings(spark, src, out, lateness="2 hours", max_files_per_trigger=1).collect()
    assert hourly and all(r.n_ratings > 0 for r in hourly)
    keys = [r.hour for r in hourly]
    assert len(keys) == len(set(keys)), "a closed hour is written once"


def test_hourly_stream_drops_rows_behind_the_watermark(spark, scratch):
    src = tempfile.mkdtemp(dir=scratch)
    out = tempfile.mkdtemp(dir=scratch)
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

    def rows(entries):
        return pa.table({
            "entry_id": pa.array([e for e, _ in entries], pa.int64()),
            "logged_at": pa.array([t0 + dt.timedelta(hours=h) for _, h in entries], pa.timestamp("us", tz="UTC")),
            "climb_id": pa.array([1] * len(entries), pa.int64()),
            "climb_name": pa.array(["r"] * len(entries)),
            "climb_grade": pa.array([None] * len(entries), pa.string()),
            "user_id1": pa.array([7] * len(entries), pa.int64()),
            "user_stars1": pa.array([3.0] * len(entries)),
            "user_id2": pa.array([None] * len(entries), pa.int64()),
            "user_stars2": pa.array([None] * len(entries), pa.float64()),
        })

    # Made-up arrivals: hours 0..9, a quiet batch, then a row for hour 1 (far behind the
    # watermark) with one for hour 8 (within the two-hour allowance), then hour 20.
    # Spark judges lateness by the watermark the previous batch ended with.
    batches = [rows([(i, i + 0.5) for i in range(10)]), rows([(99, 9.7)]),
               rows([(100, 1.5), (101, 8.5)]), rows([(102, 20.5)])]
    for i, b in enumerate(batches):
        pq.write_table(b, f"{src}/route_log_{i}.parquet")
        os.utime(f"{src}/route_log_{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    got = {r.hour.hour: r.n_ratings
           for r in routes.hourly_ratings(spark, src, out, lateness="2 hours", max_files_per_trigger=1).collect()}
    assert got[1] == 1, "the late row for hour 1 arrived after its hour closed and is dropped"
    assert got[8] == 2, "the row for hour 8 arrived within the allowance and counts"
    assert 20 not in got, "the newest hour is still open"
