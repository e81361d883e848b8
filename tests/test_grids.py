"""Parameter search over a caller's grid."""

from __future__ import annotations

import tempfile

import pytest

from affinity.operators import factors as FX


def test_grid_refuses_empty_lists_and_counts_repeats_once():
    with pytest.raises(ValueError, match="alphas"):
        FX.grid((2,), (3,), (0.1,), ())
    assert [p.rank for p in FX.grid((3, 2, 3), (1,), (0.1,))] == [3, 2]
