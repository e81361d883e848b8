"""Delivered CSV lines: parsing, first arrivals, and hours closed delivery by delivery."""

from __future__ import annotations

import datetime as dt
import tempfile

from affinity.operators import deliveries
from affinity.plans import climbs
from affinity.streaming import routes
from tests.conftest import assert_same_rows

SCHEMA = "line_id bigint, delivery_id bigint, line string"


def _line(entry, at, users=("7", "3.0", "", "")):
    return ",".join([str(entry), at.strftime("%Y-%m-%dT%H:%M:%SZ"), "5", "Wall", "5.9", *users])


def test_lines_are_parsed_or_refused(spark):
    good = ['1,2021-05-03T14:22:05Z,5,"The ""Big"" One, left ",V4,7.0,3,,', '2,2021-05-03T14:22:05Z,5, 6" crack,"",,2.5,8,',
            "3,2021-05-03T14:22:05Z,5," + "x" * 100_000 + ",,,,,"]
    # Made-up faults: missing and extra fields, open quotes, wrong types, impossible dates and numbers.
    bad = ["", ",,,,,,,,", "4,2021-05-03T14:22:05Z,5,a,b,7,3,8", "4,2021-05-03T14:22:05Z,5,a,b,7,3,8,1,",
           '4,2021-05-03T14:22:05Z,5,"a,b,7,3,8,1,2', '4,2021-05-03T14:22:05Z,5,"a"b,,7,3,8,1',
           "4,2021-05-03 14:22:05,5,a,b,,,,", "4,2021-02-30T14:22:05Z,5,a,b,,,,", "4.0,2021-05-03T14:22:05Z,5,a,b,,,,",
           '4,2021-05-03T14:22:05Z,5,"",b,,,,', "4,2021-05-03T14:22:05Z,5,a,b,7.5,3,,", "4,2021-05-03T14:22:05Z,5,a,b,7,3d,,",
           "99999999999999999999,2021-05-03T14:22:05Z,5,a,b,,,,"]
    rows = [(i, 1, line) for i, line in enumerate([deliveries.HEADER, *good, *bad])]
    lines = deliveries.parse_lines(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r.line for r in deliveries.unusable_lines(lines).collect()) == sorted(bad)
    one, two, three = sorted(deliveries.first_arrivals(lines).collect())
    assert tuple(one)[2:] == (5, 'The "Big" One, left ', "V4", 7, 3.0, None, None)
    assert tuple(two)[2:] == (5, ' 6" crack', None, None, 2.5, 8, None)
    assert len(three.climb_name) == 100_000


def test_first_usable_line_wins(spark):
    at = dt.datetime(2021, 1, 1)
    rows = [(9, 1, "1,broken"), (1, 2, _line(1, at, ("8", "1.0", "", ""))), (5, 1, _line(1, at, ("7", "2.0", "", ""))),
            (6, 1, _line(1, at, ("9", "3.0", "", "")))]
    only, = deliveries.first_arrivals(deliveries.parse_lines(spark.createDataFrame(rows, SCHEMA))).collect()
    assert only.user_id1 == 7


def test_import_matches_sql(spark, sf001):
    assert_same_rows(climbs.log_csv_import_job(spark, sf001), climbs.LOG_CSV_IMPORT_SQL, sf001)


def test_hours_close_delivery_by_delivery(spark, scratch):
    start = dt.datetime(2024, 1, 1)

    def lines(delivery, entries):
        return [(1000 * delivery + i, delivery, _line(entry, start + dt.timedelta(hours=hour)))
                for i, (entry, hour) in enumerate(entries)]

    # Made-up arrivals: entry 1 twice; then, a month on, one within the allowance and one far behind it.
    first = lines(1, [(1, 0), (2, 0.5), (1, 0)]) + lines(2, [(3, 720), (1, 0)])
    later = lines(3, [(4, 700), (5, 1)]) + lines(4, [(6, 1500), (7, 3)])
    out = tempfile.mkdtemp(dir=scratch)
    routes.hourly_ratings_by_delivery(spark, spark.createDataFrame(first, SCHEMA).repartition(3), out)
    rows = routes.hourly_ratings_by_delivery(spark, spark.createDataFrame(first + later, SCHEMA).repartition(3), out).collect()
    got = {(r.hour.replace(tzinfo=None) - start) // dt.timedelta(hours=1): r.n_ratings for r in rows}
    assert len(rows) == len(got) and got == {0: 2, 700: 1, 720: 1}


def test_an_entry_counts_at_its_first_line_only(spark, scratch):
    start = dt.datetime(2024, 1, 1)
    unrated = ("", "", "", "")

    def lines(delivery, entries):
        return [(100 * delivery + i, delivery, _line(entry, start + dt.timedelta(hours=hour), users))
                for i, (entry, hour, users) in enumerate(entries)]

    # Made-up arrivals: entry 1 is sent again with other hours, in its delivery and long after; the copy in
    # delivery 2 also moves time on, so entry 3 arrives too late in delivery 4.
    rated = ("7", "3.0", "8", "1.0")
    rows = (lines(1, [(1, 5, rated), (1, 6, rated), (2, 7, unrated)]) + lines(2, [(1, 2000, rated)])
            + lines(3, [(1, 1999, rated), (4, 1990, rated)]) + lines(4, [(3, 8, rated), (5, 3000, unrated)]))
    out = tempfile.mkdtemp(dir=scratch)
    for last in (1, 4):
        log = spark.createDataFrame([r for r in rows if r[1] <= last], SCHEMA)
        got = routes.hourly_ratings_by_delivery(spark, log, out).collect()
    assert {(r.hour.replace(tzinfo=None) - start) // dt.timedelta(hours=1): r.n_ratings for r in got} == {5: 2, 1990: 2}
