"""Loading the CSV feeds that all models start from into typed tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from affinity.plans.outputs import run_folder, write_table
from affinity.sources.csv import read_csv, read_csv_by_name
from affinity.sources.tables import CONDITION_IDS


@dataclass(frozen=True)
class Feed:
    """A CSV feed: the table it becomes, its columns in order as {column: type}, and the column whose sum is reported."""

    table: str
    columns: dict[str, str]
    value: str | None = None
    header: dict[str, str] | None = None
    """Name of each column in the header line; without it the files have none."""

    @property
    def has_text(self) -> bool:
        return "string" in self.columns.values()


MEMBER_HEADER = {"eci": "ECI", "hcc_raf": "HCC_RAF", "hcc_count": "HCCCount", **{f"hcc{i}": f"HCC{i}" for i in CONDITION_IDS}}

FEEDS = {
    "ratings": Feed("climb_ratings", {"climb_id": "bigint", "user_id": "bigint", "rating": "double"}, "rating"),
    "catalogue": Feed("route_catalog", {"climb_id": "bigint", "climb_name": "string", "climb_grade": "string"}),
    "flags": Feed("member_flags", {"eci": "bigint", "hcc_id": "bigint", "flag": "double"}, "flag"),
    "labels": Feed("condition_labels", {"hcc_id": "bigint", "hcc_title": "string"}),
    "members": Feed("member_conditions", {"eci": "bigint", "hcc_raf": "double", "hcc_count": "int",
                                          **{f"hcc{i}": "tinyint" for i in CONDITION_IDS}}, "hcc_raf", MEMBER_HEADER),
}
"""The feeds by the name of their folder."""


def read_feed(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """The rows of a feed as typed columns; an empty field is null, a quoted empty one an empty text."""
    if feed.header:
        return read_csv_by_name(spark, path, {c: (feed.header[c], kind) for c, kind in feed.columns.items()}, feed.has_text)
    return read_csv(spark, path, ", ".join(f"{c} {kind}" for c, kind in feed.columns.items()), multi_line=feed.has_text)


def loaded(name: str, table: DataFrame, value: str | None) -> DataFrame:
    """One row on a loaded feed: rows, null fields, characters of all texts, and the sum of ``value``."""
    texts = [f.name for f in table.schema if isinstance(f.dataType, StringType)]
    nulls = F.size(F.filter(F.array(*[F.col(c).isNull() for c in table.columns]), lambda is_null: is_null))
    total = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("bigint")
    return table.agg(
        F.lit(name).alias("feed"), F.count(F.lit(1)).alias("n_rows"), total(nulls).alias("n_null"),
        total(F.length(F.concat_ws("", *texts))).alias("n_chars"),
        (F.sum(value) if value else F.lit(None)).cast("double").alias("value_sum"))


def csv_feeds_load_job(spark: SparkSession, feeds_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the CSV feeds in the folders :data:`FEEDS` of ``feeds_dir`` into typed tables, and report what was loaded.

    The tables are written under the run folder by the names that all other
    jobs read, so it can be given to them as their folder of tables.
    """
    folder = run_folder(spark, "csv_feeds_load_job", out_dir)
    report = None
    for name, feed in FEEDS.items():
        table = write_table(read_feed(spark, f"{feeds_dir.rstrip('/')}/{name}", feed), f"{folder}/{feed.table}.parquet")
        row = loaded(name, table, feed.value)
        report = row if report is None else report.unionByName(row)
    return report


CSV_FEEDS_LOAD_JOB_SQL = """
select 'ratings' as feed, count(*) as n_rows, count(*) filter (where rating is null) as n_null, 0 as n_chars, sum(rating) as value_sum from climb_ratings
union all select 'catalogue', count(*), count(*) filter (where climb_grade is null), sum(length(climb_name) + coalesce(length(climb_grade), 0)), null from route_catalog
union all select 'flags', count(*), 0, 0, sum(flag) from member_flags
union all select 'labels', count(*), 0, sum(length(hcc_title)), null from condition_labels
union all select 'members', count(*), 254 * count(*) - (select count(*) from (unpivot (select columns('^hcc[0-9]+$') from member_conditions) on columns(*)))
  + count(*) filter (where hcc_raf is null), 0, sum(hcc_raf) from member_conditions
"""
