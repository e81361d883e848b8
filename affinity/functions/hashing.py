"""Reproducible split digits.

A row's digit is a pure function of its key: the first 8 hex characters of
the lower-case MD5 of ``'<seed>:<a>:<b>'`` (keys in decimal) read as an
unsigned integer, mod 10.  Because it depends on the key only, repeated
pairs share a digit, the split is the same on every run and on every
engine, and no random state has to travel with the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_SEED = "123123"
"""Seed text placed before the key in the hashed string."""

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
SPLITS = (TRAIN, VALIDATION, TEST)


def split_digit(*keys: Column | str, seed: str = SPLIT_SEED) -> Column:
    """Digit 0..9 of the key columns (INT)."""
    parts = [F.lit(seed)] + [(F.col(k) if isinstance(k, str) else k).cast("string") for k in keys]
    hex8 = F.substring(F.md5(F.concat_ws(":", *parts)), 1, 8)
    return F.pmod(F.conv(hex8, 16, 10).cast("bigint"), F.lit(10)).cast("int")


def three_way_split(digit: Column) -> Column:
    """'train' for digits 0-5, 'validation' for 6-7, 'test' for 8-9."""
    return (F.when(digit < 6, F.lit(TRAIN))
            .when(digit < 8, F.lit(VALIDATION))
            .otherwise(F.lit(TEST)))
