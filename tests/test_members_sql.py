"""Member condition jobs against equivalent DuckDB SQL (pairwise similarity form) on the sample tables."""

from __future__ import annotations

import pytest

from affinity.plans import members as M
from tests.conftest import assert_same_rows

CASES = [
    (M.member_conditions_to_long, M.MEMBER_CONDITIONS_TO_LONG_SQL),
    (M.member_flag_holdout, M.MEMBER_FLAG_HOLDOUT_SQL),
    (M.condition_titles, M.CONDITION_TITLES_SQL),
    (M.condition_prevalence, M.CONDITION_PREVALENCE_SQL),
    (M.condition_cooccurrence, M.CONDITION_COOCCURRENCE_SQL),
    (M.member_count_check, M.MEMBER_COUNT_CHECK_SQL),
    (M.member_flags_validation, M.MEMBER_FLAGS_VALIDATION_SQL),
    (M.implicit_flag_split, M.IMPLICIT_FLAG_SPLIT_SQL),
    (M.id_map_dense, M.ID_MAP_DENSE_SQL),
    (M.condition_inverse_frequency, M.CONDITION_INVERSE_FREQUENCY_SQL),
    (M.member_norms, M.MEMBER_NORMS_SQL),
    (M.member_similarity, M.MEMBER_SIMILARITY_SQL),
    (M.similarity_for_pairs, M.SIMILARITY_FOR_PAIRS_SQL),
    (M.neighborhood_scores, M.NEIGHBORHOOD_SCORES_SQL),
    (M.member_condition_scores_one, M.MEMBER_CONDITION_SCORES_ONE_SQL),
    (M.neighborhood_scoring_job, M.NEIGHBORHOOD_SCORING_JOB_SQL),
    (M.classify_at_threshold, M.CLASSIFY_AT_THRESHOLD_SQL),
    (M.roc_curve, M.ROC_CURVE_SQL),
    (M.auc_by_condition, M.AUC_BY_CONDITION_SQL),
    (M.auc_report_csv, M.AUC_REPORT_CSV_SQL),
    (M.cf_auc_job, M.CF_AUC_JOB_SQL),
    (M.auc_by_prevalence_band, M.AUC_BY_PREVALENCE_BAND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


def test_neighbours_top_k(spark, sf001):
    assert_same_rows(M.member_neighbours_top_k(spark, sf001), M.MEMBER_NEIGHBOURS_TOP_K_SQL, sf001)
