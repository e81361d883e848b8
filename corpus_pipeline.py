"""From raw documents to a training mix, in stages that a scheduler can run one by one.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which the
caller writes as Parquet and reads again as the next stage's ``docs``.  All
but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.llm import decontaminate, mixing, near_duplicates, quality, secret_scan
from affinity.llm.frames import stored
from affinity.llm.queries import table
from affinity.session import new_run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, learned from the table ``labels``, rejects."""
    return quality.keep_good(docs, table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the table ``benchmark``."""
    return decontaminate.drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace passwords, access keys and tokens in the texts."""
    return secret_scan.redact(docs, f"{new_run_dir(spark, 'secret-ledger')}/ledger")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mix the sources to their target weights: a row for each time a document is used, numbered by ``pass_no``."""
    return mixing.mixed(docs)


STAGES = [
    ("keep_good_texts", keep_good_texts),
    ("keep_one_of_each_group", keep_one_of_each_group),
    ("drop_benchmark_passages", drop_benchmark_passages),
    ("redact_secrets", redact_secrets),
    ("mix_sources", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the training mix."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace('_', '-')}")
    return docs
