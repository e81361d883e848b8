"""Merkle manifest of a document table: prove that any row is what the manifest was made of.

Every row is a leaf, the documents of a language form a tree, and the roots
of these trees form one more.  A parent is the SHA-256 digest of its children's
digests as text.  While a parent is hashed, the hash state before each of its
children is kept.  To fold a changed leaf into the root, each parent resumes
the state before the changed child, so only the replacement and the siblings to
its right are hashed again.

A tree may have any number of leaves.  It is cut into chunks of 4096 nodes,
hashed up in one task each, and the chunks' roots are chunked again until one
is left.  The siblings above a chunk are the same for all its leaves and come
down to it in one row.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.llm.frames import stored
from affinity.operators.indexing import number_rows

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
"""Columns of a document that its leaf covers, in this order."""

CHUNK_LEVELS = 12
"""A chunk has at most 2**12 nodes."""

SIBLINGS = "array<struct<left:string,right:string>>"
"""What stands beside a node on each level up to the root, as text: one of the two, or neither for a lone child."""


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 digest of a row: `-` for each null, else the value's length in UTF-8 bytes, a colon and the value."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _hashed_up(nodes: list[bytes], whole_tree: bool) -> tuple[bytes, list[tuple[list[bytes], list]]]:
    """Hash a chunk up to one node, or through all its levels if it is a part of a tree.

    Returns the node, and per level the nodes and the hash state before each of them.
    """
    levels = []
    while len(nodes) > 1 or not whole_tree and len(levels) < CHUNK_LEVELS:
        states, parents = [], []
        for at in range(0, len(nodes), 2):
            state = hashlib.sha256()
            for child in nodes[at:at + 2]:
                states.append(state.copy())
                state.update(child)
            parents.append(state.hexdigest().encode())
        levels.append((nodes, states))
        nodes = parents
    return nodes[0], levels


def _beside(levels: list[tuple[list[bytes], list]], i: int) -> list[tuple[bytes, bytes]]:
    """Siblings to the left and to the right of node ``i`` on each level of a chunk."""
    result = []
    for nodes, _ in levels:
        result.append((nodes[i - 1], b"") if i & 1 else (b"", nodes[i + 1] if i + 1 < len(nodes) else b""))
        i >>= 1
    return result


def _chunk(nodes: pa.Table) -> tuple[pa.Table, bytes, list[tuple[list[bytes], list]]]:
    nodes = nodes.sort_by("pos")
    digests = [digest.encode() for digest in nodes["digest"].to_pylist()]
    return nodes, *_hashed_up(digests, nodes["n"][0].as_py() <= 1 << CHUNK_LEVELS)


def _parents(nodes: DataFrame) -> DataFrame:
    """The chunks' roots of ``nodes`` (tree, n, pos, digest), numbered and counted like nodes."""

    def root(chunk: pa.Table) -> pa.Table:
        nodes, digest, _ = _chunk(chunk)
        n = -(-nodes["n"][0].as_py() // (1 << CHUNK_LEVELS))
        return pa.table({"tree": nodes["tree"][:1], "n": pa.array([n], pa.int64()),
                         "pos": pa.array([nodes["pos"][0].as_py() >> CHUNK_LEVELS], pa.int64()),
                         "digest": [digest.decode()]})

    return _chunked(nodes.select("tree", "n", "pos", "digest")).applyInArrow(root, "tree bigint, n bigint, pos bigint, digest string")


def _chunked(nodes: DataFrame):
    return nodes.groupBy("tree", F.shiftright("pos", CHUNK_LEVELS).alias("chunk"))


def _siblings_below(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The siblings of each of ``nodes`` up to the root, from those ``above`` its chunk (tree, pos, siblings)."""

    def extend(chunk: pa.Table, above: pa.Table) -> pa.Table:
        nodes, _, levels = _chunk(chunk)
        rest = above["siblings"][0].as_py()
        own = [[{"left": a.decode(), "right": b.decode()} for a, b in _beside(levels, i)] + rest for i in range(len(nodes))]
        return pa.table({"tree": nodes["tree"], "pos": nodes["pos"],
                         "siblings": pa.array(own, above.schema.field("siblings").type)})

    return (_chunked(nodes.select("tree", "n", "pos", "digest")).cogroup(above.groupBy("tree", "pos"))
            .applyInArrow(extend, f"tree bigint, pos bigint, siblings {SIBLINGS}"))


def _tops(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Hash all trees of ``nodes`` to their roots; returns the nodes of each round, leaves first, and the roots."""
    rounds = [nodes]
    while True:
        nodes = stored(_parents(nodes), "merkle-nodes")
        if not nodes.where("n > 1").head(1):
            return rounds, nodes
        rounds.append(nodes)


def _folded(leaves: DataFrame, above: DataFrame) -> DataFrame:
    """For each of ``leaves``: its tree, the digest of its siblings, and the root with its ``found`` digest in place."""

    def fold(chunk: pa.Table, above: pa.Table) -> pa.Table:
        nodes, _, levels = _chunk(chunk)
        rest = [(step["left"].encode(), step["right"].encode()) for step in above["siblings"][0].as_py()]
        resumed = [(hashlib.sha256(left), right) for left, right in rest]
        beyond = b"".join(left + right for left, right in rest)
        proofs, roots = [], []
        for i, digest in enumerate(nodes["found"].to_pylist()):
            proofs.append(hashlib.sha256(b"".join([a + b for a, b in _beside(levels, i)]) + beyond).hexdigest())
            for level, states in levels:
                state = states[i].copy()
                state.update(digest.encode())
                if not i & 1 and i + 1 < len(level):
                    state.update(level[i + 1])
                digest = state.hexdigest()
                i >>= 1
            for before, right in resumed:
                state = before.copy()
                state.update(digest.encode() + right)
                digest = state.hexdigest()
            roots.append(digest)
        return pa.table({"tree": nodes["tree"], "doc_id": nodes["doc_id"], "leaf": nodes["digest"],
                         "proof": pa.array(proofs, pa.string()), "folded_root": pa.array(roots, pa.string())})

    return _chunked(leaves).cogroup(above.groupBy("tree", "pos")).applyInArrow(
        fold, "tree bigint, doc_id bigint, leaf string, proof string, folded_root string")


def manifest(docs: DataFrame, found: dict[str, Column] | None = None) -> DataFrame:
    """Prove each row of ``docs`` (:data:`FIELDS`) against the manifest of all.

    ``found`` gives, for some columns, what a later reading found in place of
    the recorded values; without it, the recorded ones are folded.

    Returns doc_id, leaf, subroot (the root of the document's language), root
    (of all languages), proof (the digest of the siblings on the way up, level
    by level and left to right), folded_root (the root with the document as
    found and all else as recorded) and verified (whether that is the root).

    Documents of a language are ordered by doc_id, languages by UTF-8 bytes,
    null first; rows without a doc_id come first, and rows that repeat one are
    ordered by their leaves.  A null and an empty value differ.  Other columns
    do not count.  No rows give no rows.
    """
    found = found or {}
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
        leaf_digest([F.col(c) for c in FIELDS]).alias("digest"),
        leaf_digest([found.get(c, F.col(c)) for c in FIELDS]).alias("found"))
    numbered = number_rows(rows, ["lang", "doc_id", "digest", "found"], name="place", start=0)
    trees = stored(numbered.groupBy("lang").agg(F.min("place").alias("tree"), F.count("place").alias("n")), "merkle-trees")
    leaves = stored(numbered.join(trees.withColumnRenamed("lang", "of"), F.expr("lang <=> of"))
                    .select("doc_id", "digest", "found", "tree", "n", (F.col("place") - F.col("tree")).alias("pos")), "merkle-leaves")

    rounds, subroots = _tops(leaves)
    # A tree is named by the place of its first leaf, so the languages are in order by these names.
    languages = number_rows(subroots.select(F.col("tree").alias("language"), "digest"), ["language"], start=0)
    languages = stored(languages.select(F.lit(0).cast("bigint").alias("tree"), F.lit(trees.count()).cast("bigint").alias("n"),
                                        "pos", "digest", "language"), "merkle-languages")
    upper, roots = _tops(languages)
    root = roots.first()
    above = roots.select("tree", "pos", F.array().cast(SIBLINGS).alias("siblings"))
    for nodes in reversed(upper):
        above = stored(_siblings_below(nodes, above), "merkle-siblings")
    above = above.drop("tree").join(languages.select("pos", F.col("language").alias("tree")), "pos").select(
        "tree", F.lit(0).cast("bigint").alias("pos"), "siblings")
    for nodes in reversed(rounds[1:]):
        above = stored(_siblings_below(nodes, above), "merkle-siblings")

    subroots = subroots.select("tree", F.col("digest").alias("subroot"))
    return (_folded(leaves, above).join(subroots, "tree")
            .select("doc_id", "leaf", "subroot", F.lit(root and root["digest"]).cast("string").alias("root"), "proof", "folded_root")
            .withColumn("verified", F.col("folded_root") == F.col("root")))
