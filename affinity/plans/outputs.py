"""Writing job results as tables in the session's shared output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from affinity.session import new_run_dir


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back (lineage cut at the file)."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def run_folder(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """``out_dir`` when given, else a fresh folder for this run under the shared output folder."""
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, job)
