"""Operators on columns with clashing names, on very many matches in one text, and on very common words."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from affinity.llm import mixing, personal_data, secret_scan, sums

CLASHING = ["size", "taken", "pass_no", "key", "doc", "digest", "spans", "masked", "first_words", "a.b", "row"]


def documents(spark, texts):
    docs = spark.createDataFrame([(i, t, len(t), "s") for i, t in enumerate(texts)], "doc_id bigint, text string, n_chars int, source string")
    return docs.select("*", *[F.lit(f"own {name}").alias(name) for name in CLASHING])


def test_other_columns_pass_through_the_mix(spark):
    docs = documents(spark, [" ".join(f"w{i}" for i in range(n)) for n in (5, 7, 30, 11)])
    rows = mixing.mixed(docs, share=0.5).collect()
    assert rows and set(rows[0].asDict()) == set(docs.columns)
    assert all(r["size"] == "own size" and r["a.b"] == "own a.b" and r.n_chars == len(r.text) for r in rows)
    assert sum(len(r.text.split()) for r in rows) == 53 // 2


def test_many_secrets_are_masked_in_linear_time(spark, scratch):
    # Made-up credentials.
    texts = ["nothing here", "password=abcdef12 " * 100_000, "token: " + "0a" * 20 + " end"]
    docs = documents(spark, texts)
    began = time.monotonic()
    rows = {r.doc_id: r for r in secret_scan.redact(docs, os.path.join(scratch, "many-secrets")).collect()}
    assert time.monotonic() - began < 60
    assert [rows[i].text for i in range(3)] == [texts[0], "[secret] " * 100_000, "[secret] end"]
    assert all(r.n_chars == len(r.text) and r.spans == "own spans" and r["a.b"] == "own a.b" for r in rows.values())


def test_a_text_of_numbers_takes_seconds(spark):
    docs = spark.createDataFrame([(1, " ".join(str(10_000_000 + i) for i in range(200_000)))], "doc_id bigint, text string")
    began = time.monotonic()
    assert personal_data.occurrences(docs).count() == 200_000
    assert time.monotonic() - began < 60


@pytest.mark.parametrize("most, chosen", [(0, []), (3, [9, 9, 9]), (6, [9] * 5 + [4]), (100, [9] * 5 + [4, 4, 1])])
def test_the_most_common_stay_common_when_many_are_equal(spark, most, chosen):
    parts = spark.createDataFrame([(i, n) for i, n in enumerate([9] * 5 + [4, 4, 1])], "part int, n bigint")
    least, common = sums.most_common(parts, most)
    common = common.collect()
    assert sorted((r.n for r in common), reverse=True) == chosen
    left = {r.part for r in parts.collect()} - {r.part for r in common}
    assert all(r.n <= least for r in parts.collect() if r.part in left)
