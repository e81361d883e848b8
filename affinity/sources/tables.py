"""Readers for the input tables.

Each table is a Parquet dataset named ``<name>.parquet`` under a tables
folder.  ``read_table`` checks the columns a job relies on before any data
is read (the Parquet footer only), so a wrongly shaped input fails at once
with a message instead of deep inside a job.  Only the required columns are
selected, which lets Catalyst prune the scan to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NUM_CONDITIONS = 254
"""Condition ids run 1..254; the wide matrix has one column hccN per id."""

CONDITION_IDS = range(1, NUM_CONDITIONS + 1)

_INTEGRAL = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)
_FRACTIONAL = (T.DoubleType, T.FloatType)

# Expected column kinds per table: "int" any integral type, "double" any
# floating type, "string", "timestamp".
TABLE_COLUMNS: dict[str, dict[str, str]] = {
    "route_log": {
        "entry_id": "int", "logged_at": "timestamp", "climb_id": "int",
        "climb_name": "string", "climb_grade": "string",
        "user_id1": "int", "user_stars1": "double",
        "user_id2": "int", "user_stars2": "double",
    },
    "route_catalog": {"climb_id": "int", "climb_name": "string", "climb_grade": "string"},
    "climb_ratings": {"climb_id": "int", "user_id": "int", "rating": "double"},
    "member_conditions": {
        "eci": "int", "hcc_raf": "double", "hcc_count": "int",
        **{f"hcc{i}": "int" for i in CONDITION_IDS},
    },
    "member_flags": {"eci": "int", "hcc_id": "int", "flag": "double"},
    "condition_labels": {"hcc_id": "int", "hcc_title": "string"},
}


ID_COLUMNS = {"entry_id", "climb_id", "user_id", "user_id1", "user_id2", "eci", "hcc_id"}


class SchemaMismatch(ValueError):
    """Raised when an input table lacks a column or holds it in another type."""


def _kind_ok(kind: str, dtype: T.DataType) -> bool:
    if kind == "int":
        return isinstance(dtype, _INTEGRAL)
    if kind == "double":
        return isinstance(dtype, _FRACTIONAL + _INTEGRAL)
    if kind == "string":
        return isinstance(dtype, T.StringType)
    if kind == "timestamp":
        return isinstance(dtype, (T.TimestampType, T.TimestampNTZType))
    raise ValueError(kind)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, name: str, columns: list[str] | None = None) -> None:
    """Raise :class:`SchemaMismatch` unless ``df`` has the expected columns of table ``name``."""
    expected = TABLE_COLUMNS[name]
    wanted = columns if columns is not None else list(expected)
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for col in wanted:
        if col not in fields:
            problems.append(f"missing column {col}")
        elif not _kind_ok(expected[col], fields[col]):
            problems.append(f"column {col} is {fields[col].simpleString()}, expected {expected[col]}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``tables_dir``, check it and select ``columns`` (all known ones by default).

    Integral ids are widened to BIGINT and ratings to DOUBLE so downstream
    joins and oracles see one type per key.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    expected = TABLE_COLUMNS[name]
    wanted = columns if columns is not None else list(expected)
    check_schema(df, name, wanted)
    out = []
    for col in wanted:
        kind = expected[col]
        if col in ID_COLUMNS:
            out.append(df[col].cast("bigint").alias(col))
        elif col == "hcc_count":
            out.append(df[col].cast("int").alias(col))
        elif kind == "double":
            out.append(df[col].cast("double").alias(col))
        else:
            out.append(df[col])
    return df.select(*out)


def condition_columns() -> list[str]:
    """Names of the 254 flag columns of the wide member matrix, in id order."""
    return [f"hcc{i}" for i in CONDITION_IDS]
