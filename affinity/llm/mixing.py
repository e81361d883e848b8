"""Mixing sources to target weights.

Each document gets a hash-random key, which puts the documents of a source in
a random but repeatable order.  Walking a source in that order, the mix takes
whole passes while they fit its budget and then documents until the budget is
spent, to the word: the last document gives only its first words.

The order is never sorted in one place.  The key space of every source is cut
into equal ranges; word counts are summed per range, then over the ranges,
and only the range in which a source's budget ends is walked document by
document.  What is left is one row per source, the point of the cut, so the
decision for a document needs no join with other documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.llm.frames import stored
from affinity.operators.indexing import number_rows

WORD = r"[^\x20\x09-\x0D]+"

KEY_RANGE_BITS = 12
"""The key space of a source is cut into 2**12 ranges of about as many documents each."""


def words_in(text: Column) -> Column:
    """Number of words delimited by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``size`` of each text in words and a ``key``, a 63-bit hash of doc_id and text."""
    return (docs.withColumn("size", words_in(F.col("text")))
            .withColumn("key", F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)))


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``sources`` (source, ...) with a weight each: sources by code point, null last, take ``weights`` in turn."""
    ranked = number_rows(sources, [F.col("source").isNull(), F.col("source")], name="rank", start=0)
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return ranked.withColumn("weight", turn[(F.col("rank") % len(weights)).cast("int")]).drop("rank")


def with_targets(sources: DataFrame, share: float, most_repeats: float) -> DataFrame:
    """Add the ``target`` words of each source (source, source_size, weight).

    The targets sum to ``share`` times all words, split by weight.  No target
    exceeds ``most_repeats`` times its source; what is cut off goes to the
    other sources by weight, again and again until none is above.
    """
    room = F.col("source_size") * F.lit(float(most_repeats))
    budget = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        at_most = room <= F.col("weight") * F.lit(level)
        now, taken, weight = sources.agg(
            F.count(F.when(at_most, 1)), F.coalesce(F.sum(F.when(at_most, room)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~at_most, F.col("weight"))), F.lit(0.0))).first()
        if now == full or not weight:
            return sources.withColumn("target", F.least(room, F.col("weight") * F.lit(level)) if weight else room)
        full, level = now, max(0.0, share * budget - taken) / weight


def cut_points(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Add to each source (source, source_size, target) how far its budget reaches into ``sized`` (source, size, key).

    ``passes`` whole passes over the source, then the documents of a key below
    ``cut_key``, then ``cut_words`` words of the document with that key.
    """
    goal = F.floor("target")
    sources = (sources.withColumn("passes", F.coalesce(F.expr("floor(target) div nullif(source_size, 0)"), F.lit(0)))
               .withColumn("rest", goal - F.col("passes") * F.col("source_size")))
    ranges = sized.withColumn("range", F.shiftright("key", 63 - KEY_RANGE_BITS))
    until = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
    last = (ranges.groupBy("source", "range").agg(F.sum("size").alias("words")).withColumn("until", until)
            .join(_renamed(sources, "rest"), F.expr("source <=> of_source"))
            .where("until - words <= rest and rest < until")
            .select("of_source", "rest", F.col("range").alias("last"), (F.col("until") - F.col("words")).alias("before")))
    until = F.col("before") + F.sum("words").over(Window.partitionBy("of_source").orderBy("key"))
    cuts = (ranges.join(last, F.expr("source <=> of_source and range = last"))
            .groupBy("of_source", "before", "rest", "key").agg(F.sum("size").alias("words")).withColumn("until", until)
            .where("until - words <= rest and rest < until")
            .select("of_source", F.col("key").alias("cut_key"), F.expr("rest - (until - words)").alias("cut_words")))
    return sources.join(cuts, F.expr("source <=> of_source"), "left").drop("of_source", "rest")


def _renamed(sources: DataFrame, *columns: str) -> DataFrame:
    return sources.select(F.col("source").alias("of_source"), *columns)


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
             most_repeats: float = 2) -> tuple[DataFrame, DataFrame]:
    """Size every row of ``docs`` (doc_id, text, source) and settle what the mix takes of each source.

    Returns the sized rows (doc_id, source, size, key) and one row per source
    with its size, target and cut (see :func:`cut_points`).
    """
    sized = stored(keyed(docs.select("doc_id", "source", "text")).drop("text"), "mix-sizes")
    sources = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-sources")
    sources = stored(cycled_weights(sources, weights), "mix-weights")
    return sized, stored(cut_points(sized, with_targets(sources, share, most_repeats)), "mix-cuts")


def with_taken(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add to rows with (source, size, key) their source's size and target, and ``taken``: the words the mix takes."""
    plan = _renamed(plan, "source_size", "target", "passes", "cut_key", "cut_words")
    last_pass = (F.when(F.col("key") < F.col("cut_key"), F.col("size"))
                 .when(F.col("key") == F.col("cut_key"), F.least("size", "cut_words")).otherwise(F.lit(0)))
    return (sized.join(plan, F.expr("source <=> of_source"))
            .withColumn("taken", F.col("passes") * F.col("size") + last_pass)
            .drop("of_source", "passes", "cut_key", "cut_words", "key"))


def taken_words(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                most_repeats: float = 2) -> DataFrame:
    """How many words a mix of weighted sources takes of each row of ``docs`` (doc_id, text, source).

    Sources by code point, null last, take ``weights`` in turn.  The mix has
    ``share`` times the words of all texts; no source is used more than
    ``most_repeats`` times.  Returns (doc_id, source, size, source_size,
    target, taken).

    A null or empty text has size 0 and gives nothing; a null source is a
    source of its own.  Rows equal in doc_id and text are cut at the same
    place, so a source may pass its target by one document's copies.  No rows
    give no rows.
    """
    return with_taken(*mix_plan(docs, weights, share, most_repeats))


def mixed(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
          most_repeats: float = 2) -> DataFrame:
    """The mixed corpus itself: the columns of ``docs`` and ``pass_no``, a row for each time a document is used.

    The document at which a source's budget ends gives its first words only,
    and ``n_chars``, if there, counts those.  A column ``pass_no`` of ``docs`` is replaced.
    """
    _, plan = mix_plan(docs, weights, share, most_repeats)
    # The document travels as one column, so its other columns may have any name.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "doc_id", "source", "text")
    rows = with_taken(keyed(rows).drop("doc_id", "text"), plan).where("taken > 0")
    rows = rows.select("doc", "size", "taken", F.explode(F.expr("sequence(1, ceil(taken / size))")).alias("pass_no"))
    words, text = F.least(F.col("size"), F.expr("taken - (pass_no - 1) * size")), F.col("doc.text")
    cut = F.regexp_extract(text, r"^[\x20\x09-\x0D]*", 0), F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    first_words = F.array_join(F.slice(cut[1], 1, (words + (F.length(cut[0]) > 0).cast("int")).cast("int")), "")
    rows = rows.withColumn("first_words", F.when(words < F.col("size"), first_words))
    new = {"text": F.coalesce("first_words", text), "n_chars": F.coalesce(F.length("first_words"), F.col("doc.n_chars"))
           if "n_chars" in docs.columns else None}
    return rows.select(*[new.get(c, F.col(f"doc.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns if c != "pass_no"],
                       "pass_no")
