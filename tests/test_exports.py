"""Catalogue merge over several log batches, and the wide score export against the long scores."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from affinity.plans import climbs, members
from affinity.sources.tables import read_table


def test_upsert_in_batches_equals_one_merge(spark, scratch, sf001):
    catalog = read_table(spark, sf001, "route_catalog")
    log = read_table(spark, sf001, "route_log", ["entry_id", "climb_id", "climb_name", "climb_grade"])
    once = tempfile.mkdtemp(dir=scratch) + "/cat"
    batched = tempfile.mkdtemp(dir=scratch) + "/cat"
    full = sorted(climbs.upsert_catalog(spark, once, catalog, log).collect())
    # Later entries first, so an earlier entry of a climb added in the first batch arrives afterwards.
    climbs.upsert_catalog(spark, batched, catalog, log.where(F.col("entry_id") % 2 == 0))
    climbs.upsert_catalog(spark, batched, catalog, log.where(F.col("entry_id") % 2 == 1))
    assert sorted(climbs.upsert_catalog(spark, batched, catalog, log).collect()) == full
    kept = {r.climb_id: r for r in catalog.collect()}
    for r in full:
        if r.source == "catalog":
            assert (r.climb_name, r.climb_grade) == (kept[r.climb_id].climb_name, kept[r.climb_id].climb_grade)
        else:
            assert r.climb_id not in kept


def test_wide_scores_round_trip_to_long(spark, scratch, sf001):
    wide = members.score_matrix_wide(spark, sf001, tempfile.mkdtemp(dir=scratch))
    long = wide.select("ECI", F.stack(F.lit(254), *[x for i in range(1, 255) for x in (F.lit(i), F.col(f"HCC{i}"))])
                       .alias("hcc_id", "score"))
    back = {(r.ECI, r.hcc_id): r.score for r in long.collect()}
    want = {(r.eci, r.hcc_id): r.score for r in members.neighborhood_scores(spark, sf001).collect()}
    assert back.keys() == want.keys()
    for k, v in want.items():
        assert (v is None and back[k] is None) or abs(back[k] - v) < 1e-9, k
