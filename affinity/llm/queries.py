"""The corpus operators applied to the tables of one folder, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.llm import (decontaminate, language, mixing, near_duplicates, personal_data as pii, quality, repeats, rules, secret_scan,
                          token_counts as tokens, toxicity)
from affinity.session import new_run_dir
from affinity.sources.tables import table_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the folder as it is stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose sets of two-word shingles are at least 80 percent alike, to keep one of each group."""
    return near_duplicates.near_duplicate_groups(
        table(spark, tables_dir, "documents"), near_duplicates.Settings(shingle_words=2))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a training mix of 150 percent of all words takes of each document, sources weighing 5, 2, 1 in turn."""
    return mixing.taken_words(table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold ten-word windows of benchmark items, to keep test questions out of training."""
    hits = decontaminate.benchmark_hits(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                       F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def digest_of_spans(spans: Column) -> Column:
    """Lowercase SHA-256 digest of an array of kind:start:end texts, comma-joined."""
    return F.sha2(F.array_join(spans, ","), 256)


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold passwords, access keys and hexadecimal tokens, from a ledger of this run's own."""
    kinds = F.array(*[F.lit(rule.kind) for rule in secret_scan.RULES])
    base = ["assign", "access", "hex"]
    found = secret_scan.secrets_in(table(spark, tables_dir, "documents"), f"{new_run_dir(spark, 'secret-ledger')}/ledger")
    named = found.select("doc_id", F.transform("spans", lambda s: F.struct(
        kinds[s.rule.cast("int")].alias("kind"), F.concat_ws(":", kinds[s.rule.cast("int")], s.start, s.end).alias("name"))
    ).alias("spans"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
    return named.select("doc_id", *[count(kind) for kind in base],
                        digest_of_spans(F.filter("spans", lambda s: s.kind.isin(base)).getField("name")).alias("base_sha256"),
                        F.array_join("spans.name", ",").alias("spans"))


def token_counts(spark: SparkSession, tables_dir: str, most_tokens: int = 2048) -> DataFrame:
    """How many tokens each document costs a model with a lower-case word vocabulary, and which exceed its context.

    The environment variable TOKENIZER_DIR names the folder of the tokenizer.
    """
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return (tokens.token_counts(table(spark, tables_dir, "documents"), file)
            .withColumn("over_limit", F.col("n_tokens") > most_tokens))


def fold(folds: int) -> Column:
    """Number 0..folds-1 of a doc_id by the CRC-32 of its decimal text, to hold out labelled rows; -1 for null."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(-1))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality; a fifth of the labels is held out of training."""
    labels = table(spark, tables_dir, "labels").where(fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    return (quality.quality_scores(table(spark, tables_dir, "documents"), labels)
            .select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language each document is written in; a quarter of the documents is held out of training."""
    docs = table(spark, tables_dir, "documents")
    found = language.predict_languages(docs.withColumn("lang", F.when(fold(4) != 2, F.col("lang"))))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic; a fifth of the labels is held out of training."""
    labels = table(spark, tables_dir, "labels").where(fold(5) != 0).select("doc_id", F.col("toxic").alias("label"))
    return (toxicity.toxicity_scores(table(spark, tables_dir, "documents"), labels)
            .select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based counts of each document, and whether length, repetition and perplexity let it into training."""
    return rules.judged(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold e-mail and IP addresses, card and phone numbers, also those only their context shows."""
    names = F.array(*[F.lit(kind.name) for kind in pii.KINDS])
    found = pii.personal_data(table(spark, tables_dir, "documents"))
    named = lambda spans: F.transform(spans, lambda s: F.concat_ws(":", names[s.kind], s.start, s.end))
    count = lambda i: F.size(F.filter("seeds", lambda s: s.kind == i)).cast("bigint")
    counts = [count(i).alias(f"n_{kind.name}") for i, kind in enumerate(pii.KINDS)]
    return found.select("doc_id", *counts, digest_of_spans(named("seeds")).alias("base_sha256"),
                        F.array_join(named("spans"), ",").alias("spans"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in passages of 20 words or more that were written before, and a digest of the rest."""
    return repeats.without_repeats(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
