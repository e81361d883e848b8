"""Secret scanning with an incremental ledger of text versions.

Every version of a text is named by its SHA-256 digest.  A ledger table in a
shared folder records which rules have scanned which version and what they
found.  A run scans only pairs of version and rule that the ledger lacks,
each distinct text once, and then joins the findings back to every document
that holds the text.  Running again over grown data, or with one changed
rule, costs only what is new.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.llm.frames import stored

LEDGER = "digest binary, rules array<string>, spans array<struct<start:bigint,end:bigint,rule:string>>"
"""Columns of the ledger: a text version, the versions of the rules that scanned it, and what they found."""


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    ``hints``, if given, are texts of which a match holds at least one.
    Matches are leftmost and do not overlap; one that is too short is dropped
    with all it covers.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    hints: tuple[str, ...] = ()

    @property
    def version(self) -> str:
        """Names the rule as it stands: any change gives another version."""
        rule = repr((self.pattern, self.group, self.least))
        return f"{self.kind}-{hashlib.sha256(rule.encode()).hexdigest()[:12]}"

    def finder(self) -> Callable[[str], list[tuple[int, int]]]:
        pattern = re.compile(self.pattern, re.ASCII)

        def find(text: str) -> list[tuple[int, int]]:
            if self.hints and not any(hint in text for hint in self.hints):
                return []
            return [m.span() for m in pattern.finditer(text) if m.end(self.group) - m.start(self.group) >= self.least]

        return find


_BREAK = r"(?:\s|\\[nr])"
"""White space, or a line break written as an escape, as in JSON."""

_PRIVATE_KEY = (
    r"-----BEGIN (?P<label>[A-Z ]{0,40}PRIVATE KEY)-----(?:"
    r"[^-]*+(?:-(?!----)[^-]*+)*+-----END (?P=label)-----"
    rf"|(?:{_BREAK}++(?:Proc-Type|DEK-Info):(?:(?!\\[nr])[^\n])*+)*+"
    rf"(?:{_BREAK}++(?:[A-Za-z0-9+/]{{20,}}+=*+|(?<=[\nnr])[A-Za-z0-9+/]++=*+(?=\s*?(?:\n|\Z)|\\[nr]|[\"'])))*+)")
"""A key from its first line to its last; if that is missing, to the end of the Base64 text."""

RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
         group=2, least=6, hints=("=", ":")),
    Rule("access", r"AKIA[A-Z0-9]+", least=20, hints=("AKIA",)),
    # Runs of hexadecimal digits are maximal, so asking for 24 at once finds the same ones.
    Rule("hex", r"[0-9a-f]{24,}", least=24),
    Rule("private_key", _PRIVATE_KEY, hints=("PRIVATE KEY-----",)),
)


def digest_of(text: Column) -> Column:
    """Name of a text version: the first 128 bits of its SHA-256 digest; a null text counts as empty."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32))


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the ledger in ``folder``; none if it does not exist yet."""
    try:
        return spark.read.schema(LEDGER).parquet(folder)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def _scanned(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``texts`` (digest, rules, text), each searched by its own ``rules``, as ledger rows."""
    schema = pa.schema({"digest": pa.binary(), "rules": pa.list_(pa.string()), "spans": pa.list_(pa.struct(
        {"start": pa.int64(), "end": pa.int64(), "rule": pa.string()}))})

    def scan(batches):
        finders = {rule.version: rule.finder() for rule in rules}
        for batch in batches:
            versions = batch.column(1).to_pylist()
            spans = [[{"start": a, "end": b, "rule": v} for v in own for a, b in finders[v](text.as_py())]
                     for own, text in zip(versions, batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(spans, schema.field(2).type)],
                                             schema=schema)

    return texts.select("digest", "rules", "text").mapInArrow(scan, LEDGER)


def scan_unseen(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan the texts of ``docs`` (doc_id, text) by the rules that have not scanned them, and add to ``ledger``."""
    texts = docs.select("doc_id", digest_of(F.col("text")).alias("digest"), F.coalesce("text", F.lit("")).alias("text"))
    seen = read_ledger(docs.sparkSession, ledger).groupBy("digest").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    wanted = F.array(*[F.lit(rule.version) for rule in rules])
    unseen = (texts.groupBy("digest").agg(F.min("doc_id").alias("holder")).join(seen, "digest", "left")
              .select("digest", "holder", F.array_except(
                  wanted, F.coalesce("seen", F.array().cast("array<string>"))).alias("rules"))
              .where("size(rules) > 0"))
    unseen = stored(unseen, "unseen-texts")
    _scanned(texts.join(unseen, "digest").where("doc_id <=> holder"), rules).write.mode("append").parquet(ledger)


def findings(spark: SparkSession, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(digest, spans) of each text version in which ``rules`` found something.

    Spans are (start, rule, end) in that order: characters, the end exclusive,
    and the position in ``rules``.
    """
    wanted = F.array(*[F.lit(rule.version) for rule in rules])
    return (read_ledger(spark, ledger).select("digest", F.explode("spans").alias("span"))
            .select("digest", F.struct("span.start", (F.array_position(wanted, F.col("span.rule")) - 1).alias("rule"),
                                       "span.end").alias("span"))
            .where("span.rule >= 0").groupBy("digest").agg(F.array_sort(F.collect_set("span")).alias("spans")))


def secrets_in(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, spans) for each row of ``docs`` (doc_id, text), scanning only what ``ledger`` lacks.

    ``docs`` may hold any number of versions of a document, as rows; see
    :func:`findings` for the spans, an empty array where there are none.

    A null text counts as empty.  Rows without doc_id are scanned like others.
    A scan that is stopped leaves no or whole rows in the ledger, and a version
    that was scanned twice is reported once.
    """
    scan_unseen(docs, ledger, rules)
    found = findings(docs.sparkSession, ledger, rules)
    none = F.array().cast(found.schema["spans"].dataType)
    return (docs.select("doc_id", digest_of(F.col("text")).alias("digest")).join(found, "digest", "left")
            .select("doc_id", F.coalesce("spans", none).alias("spans")))


def _masked(mask: str) -> Callable[..., Column]:
    """Function of a text and its spans' starts and ends, by start: the text with ``mask`` in their places."""

    def replace(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        result = []
        for text, own_starts, own_ends in zip(texts, starts, ends):
            if text is None:
                result.append(None)
                continue
            pieces, upto = [], 0
            for start, end in zip(own_starts.tolist(), own_ends.tolist()):
                if start >= upto:
                    pieces += text[upto:start], mask
                upto = max(upto, end)
            result.append("".join([*pieces, text[upto:]]))
        return pd.Series(result, dtype=object)

    return F.pandas_udf(replace, "string")


def redact(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; ``n_chars``, if there, counts the new text."""
    scan_unseen(docs, ledger, rules)
    found = stored(findings(docs.sparkSession, ledger, rules), "secrets-found")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), digest_of(F.col("text")).alias("digest"))
    # Only texts with a secret leave the JVM.
    hit = F.when(F.col("spans").isNotNull(), F.coalesce("doc.text", F.lit("")))
    rows = rows.join(found, "digest", "left").withColumn("masked", _masked(mask)(hit, F.col("spans.start"), F.col("spans.end")))
    new = {"text": F.coalesce("masked", "doc.text"),
           "n_chars": F.coalesce(F.length("masked"), F.col("doc.n_chars")) if "n_chars" in docs.columns else None}
    return rows.select(*[new.get(c, F.col(f"doc.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])
