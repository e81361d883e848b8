"""The SQL-checked jobs on the small copy of the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from affinity.plans import climbs as C
from affinity.plans import members as M
from tests.conftest import assert_same_rows, data_root
from tests.test_climbs_sql import CASES as CLIMB_CASES
from tests.test_members_sql import CASES as MEMBER_SQL_CASES

MEMBER_CASES = MEMBER_SQL_CASES + [(M.member_neighbours_top_k, M.MEMBER_NEIGHBOURS_TOP_K_SQL)]

CASES = CLIMB_CASES + MEMBER_CASES + [(C.approx_distinct_counts, None)]


@pytest.fixture(scope="module")
def odd():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd(spark, odd, job, sql):
    df = job(spark, odd)
    if sql is None:
        import duckdb
        t = f"'{odd}/route_log.parquet'"
        exact = duckdb.sql(f"""
            with y as (select year(logged_at at time zone 'UTC') as y, * from {t}),
            u as (select y, user_id1 as u from y union all select y, user_id2 from y),
            a as (select y, count(*) as n, count(distinct climb_id) as climbs from y group by y),
            b as (select y, count(distinct u) as users from u group by y)
            select a.y, a.n, b.users, a.climbs from a join b using (y)""").fetchall()
        got = {r.year: r for r in df.collect()}
        for y, n, users, climbs in exact:
            assert got[y].n_rows == n
            assert abs(got[y].users_est - users) <= 0.05 * users
            assert abs(got[y].climbs_est - climbs) <= 0.05 * climbs
        return
    assert_same_rows(df, sql, odd)
