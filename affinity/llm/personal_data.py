"""Personal data by bootstrapped contextual extraction, in DataFrame operations only.

Fixed patterns find e-mail and IP addresses, card and phone numbers.  These
are the seeds.  The two words before a seed are a lexical pattern: "call me"
or "card number".  Patterns and the identifier-like tokens after them form a
graph.  A pattern is trusted as far as the tokens it introduces are known to
be of one kind, a token as far as the patterns before it are trusted; both are
scored in turn.  Tokens that look like the kind but are not known yet count
neither for nor against a pattern.  Tokens that trusted patterns introduce are reported as well,
such as a phone number without its country code.

Positions need no code outside Spark either: a text is split at the matches,
and the lengths of the pieces add up to where each match stands.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.llm.frames import stored


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``pattern`` finds candidates from left to right, ``valid`` tells which of
    them count, and ``alike`` is what a token must look like to be of this
    kind by its context alone.  Patterns start where a run of their characters
    starts and never give back what they took, so that they stay linear.
    """

    name: str
    pattern: str
    hint: str
    valid: str
    alike: str


_LUHN = """aggregate(sequence(1, length(digits)), 0, (sum, i) -> sum +
    case when i % 2 = 1 then cast(substring(digits, -i, 1) as int)
         when substring(digits, -i, 1) > '4' then 2 * cast(substring(digits, -i, 1) as int) - 9
         else 2 * cast(substring(digits, -i, 1) as int) end) % 10 = 0"""

KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", "true",
         r"^[^@]+@[^@]+$"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", ".",
         r"found rlike '^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])([.]|$)){4}$'",
         r"^[0-9a-fA-F]*([.:]+[0-9a-fA-F]+){3,7}$"),
    Kind("card", r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++", "", f"length(digits) between 16 and 19 and {_LUHN}",
         r"^([0-9]-?){12,19}$"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", "length(digits) between 8 and 15", r"^\(?([0-9][().-]{0,2}){6,15}$"),
)

TOKEN = r"(?<!\S)\S*[0-9@]\S*"
"""Tokens that may be identifiers."""

LEAST_SEEDS = 5
"""Different seeds that must follow a pattern before it is trusted at all."""

LEAST_TRUST = 0.8
ROUNDS = 3


def _places(pattern: str, kind: int, applies: Column) -> Column:
    """Array of (kind, n, gap, before, found): each match in ``text``, the length of the gap before it and the gap's end."""
    matches = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    gaps = F.split("text", pattern, -1)
    places = F.zip_with(F.slice(gaps, 1, F.size(matches)), matches, lambda gap, found: F.struct(
        F.lit(kind).alias("kind"), F.length(gap).alias("gap"), F.right(gap, F.lit(80)).alias("before"), found.alias("found")))
    numbered = F.transform(places, lambda place, n: place.withField("n", n))
    return F.when(applies, numbered).otherwise(F.array().cast(
        "array<struct<kind:int,gap:int,before:string,found:string,n:int>>"))


def occurrences(docs: DataFrame) -> DataFrame:
    """Seeds and identifier-like tokens in ``docs`` (doc_id, text), at least one row for each document.

    ``row`` numbers the documents; ``kind`` is the position in :data:`KINDS`,
    or their number for a token that no seed overlaps, or null for a document
    without either.  ``context`` is the two words before, lower-cased.
    """
    digits = F.col("text").rlike("[0-9]")
    per_kind = [_places(kind.pattern, i, F.contains("text", F.lit(kind.hint)) & (F.lit(kind.name == "email") | digits))
                for i, kind in enumerate(KINDS)]
    places = F.concat(*per_kind, _places(TOKEN, len(KINDS), digits | F.contains("text", F.lit("@"))))
    rows = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .select("row", "doc_id", F.inline_outer(places)))
    upto = Window.partitionBy("row", "kind").orderBy("n")
    rows = (rows.withColumn("end", F.sum(F.col("gap") + F.length("found")).over(upto))
            .withColumn("start", F.col("end") - F.length("found"))
            .withColumn("digits", F.regexp_replace("found", "[^0-9]", "")))
    valid = F.coalesce(*[F.when(F.col("kind") == i, F.expr(kind.valid)) for i, kind in enumerate(KINDS)], F.lit(True))

    # A token counts without the punctuation around it, if it has some length and digits.
    token = F.col("kind") == len(KINDS)
    core = F.regexp_extract("found", r"^[^0-9A-Za-z+(]*(.*?)[^0-9A-Za-z]*$", 1)
    begin = F.length(F.regexp_extract("found", r"^[^0-9A-Za-z+(]*", 0))
    usable = (F.length("found") >= 6) & ((F.length("digits") >= 4) | F.contains("found", F.lit("@")))
    rows = (rows.where(F.col("kind").isNull() | F.when(token, F.lit(True)).otherwise(valid))
            .withColumn("start", F.when(token, F.col("start") + begin).otherwise(F.col("start")))
            .withColumn("found", F.when(token, core).otherwise(F.col("found")))
            .withColumn("end", F.col("start") + F.length("found")))
    # Both windows grow from their start, so each row costs one step however many a text has.
    ahead, back = (Window.partitionBy("row").orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
                   for order in (["start", "end"], [F.desc("start"), F.desc("end")]))
    before, after = F.max(F.when(~token, F.col("end"))).over(ahead), F.min(F.when(~token, F.col("start"))).over(back)
    free = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    context = F.lower(F.regexp_extract("before", r"(\S+\s+\S+)\s+$", 1))
    return rows.withColumn("free", free & usable).select(
        "row", "doc_id", F.when(~token | F.col("free"), F.col("kind")).alias("kind"), "start", "end", "found",
        F.regexp_replace(context, r"\s+", " ").alias("context"))


def discovered(places: DataFrame) -> DataFrame:
    """(found, context, kind): tokens of ``places`` that trusted patterns show to be of a kind."""
    links = stored(places.where("kind is not null and context != ''").select("context", "found", "kind").distinct(),
                   "identifier-contexts")
    names = range(len(KINDS))
    alike = F.array_compact(F.array(*[F.when(F.col("found").rlike(k.alike), F.lit(i)) for i, k in zip(names, KINDS)]))
    tokens = links.where(F.col("kind") == len(KINDS)).select("context", "found", F.explode(alike).alias("kind"))
    seeds = links.where(F.col("kind") < len(KINDS)).withColumn("trust", F.lit(1.0))
    followers = links.groupBy("context").agg(F.count_distinct("found").alias("followers"))
    known = seeds
    for _ in range(ROUNDS):
        patterns = stored(known.groupBy("context", "kind").agg(F.sum("trust").alias("trust"), F.count("found").alias("n"))
                          .where(F.col("n") >= LEAST_SEEDS).join(followers, "context"), "identifier-patterns")
        undecided = (tokens.join(patterns.select("context", "kind"), ["context", "kind"])
                     .join(known.select("context", "found"), ["context", "found"], "left_anti")
                     .groupBy("context", "kind").agg(F.count("found").alias("undecided")))
        decided = F.col("followers") - F.coalesce("undecided", F.lit(0))
        patterns = patterns.join(undecided, ["context", "kind"], "left").select(
            "context", "kind", (F.col("trust") / decided).alias("pattern_trust"))
        # A token is wrong only if all its patterns are.
        trusted = (tokens.join(patterns, ["context", "kind"]).groupBy("found", "kind")
                   .agg((1 - F.exp(F.sum(F.log(F.greatest(1 - F.col("pattern_trust"), F.lit(1e-9)))))).alias("trust"))
                   .where(F.col("trust") >= LEAST_TRUST))
        trusted = stored(tokens.join(trusted, ["found", "kind"]).select("context", "found", "kind", "trust"), "identifiers")
        known = seeds.unionByName(trusted)
    return trusted.groupBy("context", "found").agg(F.max_by("kind", F.struct("trust", -F.col("kind"))).alias("shown"))


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, seeds, spans) for each row of ``docs`` (doc_id, text).

    ``seeds`` are what the fixed patterns find, ``spans`` those and what was
    discovered by context, both as arrays of (kind, start, end) in this order;
    ``kind`` is the position in :data:`KINDS`, positions count characters and
    the end is exclusive.

    A null text counts as empty.  Rows without doc_id or with a repeated one
    are searched one by one.
    """
    places = stored(occurrences(docs), "identifier-places")
    found = places.join(discovered(places), ["context", "found"], "left")
    seed = F.col("kind") < len(KINDS)
    span = lambda kind: F.struct(kind.cast("int").alias("kind"), F.col("start").cast("bigint").alias("start"),
                                  F.col("end").cast("bigint").alias("end"))
    return (found.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.array_sort(F.collect_set(F.when(seed, span(F.col("kind"))))).alias("seeds"),
        F.array_sort(F.collect_set(F.when(seed, span(F.col("kind"))).when(F.col("shown").isNotNull(), span(F.col("shown")))))
        .alias("spans")).drop("row"))
