"""Climbing jobs against equivalent DuckDB SQL on the sample tables."""

from __future__ import annotations

import pytest

from affinity.plans import climbs as C
from tests.conftest import assert_same_rows

CASES = [
    (C.catalog_from_log, C.CATALOG_FROM_LOG_SQL),
    (C.catalog_name_conflicts, C.CATALOG_NAME_CONFLICTS_SQL),
    (C.late_entry_report, C.LATE_ENTRY_REPORT_SQL),
    (C.climb_titles, C.CLIMB_TITLES_SQL),
    (C.ascii_titles, C.ASCII_TITLES_SQL),
    (C.unrated_catalog_climbs, C.UNRATED_CATALOG_CLIMBS_SQL),
    (C.orphan_ratings, C.ORPHAN_RATINGS_SQL),
    (C.positive_ratings_guarded, C.POSITIVE_RATINGS_GUARDED_SQL),
    (C.ratings_summary, C.RATINGS_SUMMARY_SQL),
    (C.distinct_raters, C.DISTINCT_RATERS_SQL),
    (C.user_history, C.USER_HISTORY_SQL),
    (C.ratings_mean_dedup, C.RATINGS_MEAN_DEDUP_SQL),
    (C.observed_counts, C.OBSERVED_COUNTS_SQL),
    (C.duplicate_pair_report, C.DUPLICATE_PAIR_REPORT_SQL),
    (C.split_ratings_three_way, C.SPLIT_RATINGS_THREE_WAY_SQL),
    (C.split_counts, C.SPLIT_COUNTS_SQL),
    (C.ratings_holdout_20, C.RATINGS_HOLDOUT_20_SQL),
    (C.cold_pair_share, C.COLD_PAIR_SHARE_SQL),
    (C.predicted_vs_actual, C.PREDICTED_VS_ACTUAL_SQL),
    (C.rmse_declared_n, C.RMSE_DECLARED_N_SQL),
    (C.rmse_cross_duplicates, C.RMSE_CROSS_DUPLICATES_SQL),
    (C.rmse_masked, C.RMSE_MASKED_SQL),
    (C.unseen_candidates, C.UNSEEN_CANDIDATES_SQL),
    (C.popularity_top_n_unseen, C.POPULARITY_TOP_N_UNSEEN_SQL),
    (C.popularity_list_exposure, C.POPULARITY_LIST_EXPOSURE_SQL),
    (C.top_n_for_user_titles, C.TOP_N_FOR_USER_TITLES_SQL),
    (C.catalog_upsert_from_log, C.CATALOG_UPSERT_FROM_LOG_SQL),
    (C.route_log_to_ratings, C.ROUTE_LOG_TO_RATINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sql, sf01)


def test_rating_drift(spark, sf01):
    assert_same_rows(C.rating_drift_by_year(spark, sf01), C.RATING_DRIFT_BY_YEAR_SQL, sf01)
