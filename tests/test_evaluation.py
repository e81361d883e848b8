"""Backtests by year, ranking measures and route similarity."""

from __future__ import annotations

import math
import random
from datetime import datetime

import pytest
from affinity.plans import climbs
from tests.conftest import assert_same_rows


def test_similar_routes_job_equals_sql(spark, sf001):
    assert_same_rows(climbs.similar_routes_top_10(spark, sf001), climbs.SIMILAR_ROUTES_TOP_10_SQL, sf001)
