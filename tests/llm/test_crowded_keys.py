"""Near-duplicates among many pages built from one template (made up)."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from affinity.llm import near_duplicates
from affinity.llm.near_duplicates import Settings
from tests.llm.test_corpus_operators import by_id, frame, near_texts


def template_pages(n):
    """Pages of 120 words, the first 60 the same on all; every tenth page is a near copy of the one before."""
    pick = random.Random(2)
    template = [f"t{i}" for i in range(60)]
    pages = []
    for i in range(n):
        own = pages[-1][60:-1] + ["end"] if i % 10 == 9 else [f"w{pick.randrange(10**6)}" for _ in range(60)]
        pages.append(template + own)
    return [" ".join(words) for words in pages]


@pytest.mark.parametrize("texts", [near_texts(), template_pages(200)], ids=["variants", "template"])
def test_splitting_every_key_changes_no_group(spark, texts):
    docs = frame(spark, texts)
    plain, split = (by_id(near_duplicates.near_duplicate_groups(docs, Settings(shingle_words=2, crowd=crowd)))
                    for crowd in (10**9, 0))
    assert plain == split
    assert any(not row["kept"] for row in plain.values())


def test_rare_shingles_pair_few_pages_of_a_template(spark):
    docs = frame(spark, template_pages(600))

    def pairs(members):
        n = F.col("count")
        return members.groupBy("key").count().agg(F.coalesce(F.sum(n * (n - 1) / 2), F.lit(0))).first()[0]

    settings = Settings(shingle_words=2)
    bands = near_duplicates.signatures(docs, settings).select(F.explode("keys").alias("key"))
    rare = near_duplicates.rare_shingles(docs, docs.select("doc_id"), settings)
    assert pairs(bands) > 600 * 20
    assert pairs(rare) < 600 * 5


def test_rare_shingles_do_not_pair_variants_that_differ_too_much(spark):
    pick = random.Random(4)
    text = [f"t{i}" for i in range(200)]
    variants = []
    for i in range(300):
        changed = set(pick.sample(range(200), 15))
        variants.append(" ".join(f"v{i}x{j}" if j in changed else word for j, word in enumerate(text)))
    docs = frame(spark, variants)
    rare = near_duplicates.rare_shingles(docs, docs.select("doc_id"), Settings(shingle_words=2))
    # Each has some 30 shingles of its own, so two have too few in common, though every other shingle is in most of them.
    n = F.col("count")
    assert (rare.groupBy("key").count().agg(F.coalesce(F.sum(n * (n - 1) / 2), F.lit(0))).first()[0]) < 300
