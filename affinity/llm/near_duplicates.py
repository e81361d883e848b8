"""Near-duplicate documents by MinHash bands and odd sketches, confirmed on full shingle sets.

One pass over the texts gives each document its MinHash samples, kept in two
forms: banded keys, which bring similar documents together, and an odd
sketch, a short bitmap in which each sample flips one bit.  The number of
bits in which two sketches differ estimates how many samples differ, so most
accidental band matches are dropped without looking at a text.  A second
bitmap has a bit flipped by each shingle of the whole set.  Two sets differ in
at least as many shingles as their bitmaps in bits, which rules out, without
losing a link, most pairs just below the threshold.  What is left is confirmed
on the full shingle sets.

A group of copies may hold a large share of all documents, so pairs are
never listed per group.  Documents with equal sets are taken together first.
Then each band key links its documents to their smallest one only; after the
components of these links are known, the pairs that remain are those of one
band key, in different components, of which neither was the smallest.

Pages built from one template share band keys without being similar.  Where
many documents of one key lie in different components, they are not paired by
that key but by their rarest shingles: of those, two sets at the threshold
always share one, and pages of one template share hardly any.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.llm.components import connected_components
from affinity.llm.frames import key_filter, stored, without
from affinity.llm.text import NOT_WHITE, Words, mix, runs_of, slices


@dataclass(frozen=True)
class Settings:
    """How documents are compared.

    With 36 bands of 5 samples, two documents at the similarity threshold
    share no band with probability 6e-7.  ``slack`` is how far a sketch's
    estimate may fall below the threshold before a pair is dropped; 0.2 is
    about five standard errors.
    """

    shingle_words: int = 5
    percent: int = 80
    """Jaccard similarity, in percent, from which documents are linked."""
    bands: int = 36
    band_samples: int = 5
    sketch_bits: int = 512
    set_bits: int = 1024
    slack: float = 0.2
    crowd: int = 256
    """Documents outside a band key's largest component, above which the key is split by rare shingles."""

    @property
    def samples(self) -> int:
        return self.bands * self.band_samples

    def least_shingles(self) -> int:
        """Size from which a set can be linked with a different one; smaller sets are linked with equal ones only."""
        return -(-self.percent // (100 - self.percent)) if self.percent < 100 else 2**62

    def most_different_bits(self) -> int:
        """Sketch bits that differ at most, for a pair to be confirmed on full sets."""
        different = self.samples * (1 - self.percent / 100 + self.slack)
        return int(self.sketch_bits / 2 * (1 - (1 - 2 / self.sketch_bits) ** (2 * different)))


def shingle_sets(words: Words, k: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``k``-word shingles; fewer words count as one shingle."""
    hashes, _, offsets = runs_of(words, k)
    sets = []
    for i, n in enumerate(words.counts.tolist()):
        if n >= k:
            sets.append(np.unique(hashes[offsets[i]:offsets[i + 1]]))
        elif n:
            whole = words.hashes[words.offsets[i]:words.offsets[i + 1]]
            sets.append(mix(np.array([int.from_bytes(hashlib.blake2b(whole.tobytes(), digest_size=8).digest())],
                                     np.uint64)))
        else:
            sets.append(hashes[:0])
    return sets


def _signer(settings: Settings):
    """Function from a shingle set to its band keys and its two bitmaps, one after the other."""
    random = np.random.default_rng(5)
    factors = (random.integers(0, 2**31, settings.samples, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
    sample_no = np.arange(settings.samples, dtype=np.uint64) << np.uint64(32)
    band_no = np.arange(settings.bands, dtype=np.uint64)

    def flipped(places: np.ndarray, bits: int) -> np.ndarray:
        flips = np.bincount((places & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
        return np.packbits(flips.astype(np.uint8)).view(np.int64)

    def sign(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        lowest = np.full(settings.samples, 2**32 - 1, np.uint32)
        for i in range(0, len(short), 4096):
            np.minimum(lowest, (short[None, i:i + 4096] * factors).min(axis=1), out=lowest)
        marks = mix(lowest.astype(np.uint64) | sample_no)
        keys = band_no.copy()
        for column in marks.reshape(settings.bands, settings.band_samples).T:
            keys = mix(keys * np.uint64(31) + column)
        return keys.view(np.int64), np.concatenate([flipped(marks, settings.sketch_bits), flipped(shingles, settings.set_bits)])

    return sign


def signatures(docs: DataFrame, settings: Settings) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, digest of the set, band keys and bitmaps (null for an empty set)."""

    def sign_batches(batches):
        sign = _signer(settings)
        for batch in batches:
            for part in slices(batch.column(1)):
                sizes, digests, keys, sketches = [], [], [], []
                for shingles in shingle_sets(part.words(NOT_WHITE), settings.shingle_words):
                    sizes.append(len(shingles))
                    if len(shingles):
                        digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                        key, sketch = sign(shingles)
                        keys.append(key)
                        sketches.append(sketch)
                    else:
                        digests.append(None)
                        keys.append(None)
                        sketches.append(None)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, len(sizes)), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                     pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "digest", "keys", "sketch"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        sign_batches, "doc_id bigint, n_shingles bigint, digest binary, keys array<bigint>, sketch array<bigint>")


def _may_be_similar(settings: Settings) -> Column:
    """Condition on a pair (n_a, sketch_a, n_b, sketch_b): neither the sizes nor the bitmaps rule out a link."""

    def apart(first: int, bits: int) -> Column:
        return sum((F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i]))
                    for i in range(first // 64, (first + bits) // 64)), F.lit(0))

    return ((100 * F.least("n_a", "n_b") >= settings.percent * F.greatest("n_a", "n_b"))
            & ((100 + settings.percent) * apart(settings.sketch_bits, settings.set_bits)
               <= (100 - settings.percent) * (F.col("n_a") + F.col("n_b")))
            & (apart(0, settings.sketch_bits) <= settings.most_different_bits()))


def _sets_of(docs: DataFrame, ids: DataFrame, settings: Settings, summary, schema: str) -> DataFrame:
    """What ``summary`` makes of the shingle sets of the documents ``ids`` and of a few others.

    ``summary`` turns an iterator of (doc_ids, sets) into record batches of ``schema``.
    """
    wanted = key_filter(ids)

    def wanted_sets(batches):
        for batch in batches:
            batch = batch.filter(pa.array(wanted.may_hold(batch.column(0).to_numpy().view(np.uint64))))
            for part in slices(batch.column(1)):
                sets = shingle_sets(part.words(NOT_WHITE), settings.shingle_words)
                yield batch.column(0).slice(part.first, len(sets)), sets

    return (docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id is not null")
            .mapInArrow(lambda batches: summary(wanted_sets(batches)), schema))


def _listed(sets) -> pa.Array:
    return pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))


def _confirmed(pairs: DataFrame, docs: DataFrame, settings: Settings) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold."""
    pairs = stored(pairs, "near-duplicate-pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()

    def whole(found):
        for doc_ids, sets in found:
            yield pa.RecordBatch.from_arrays([doc_ids, _listed(sets)], names=["doc_id", "shingles"])

    sets = _sets_of(docs, ids, settings, whole, "doc_id bigint, shingles array<bigint>")
    sets = stored(sets.join(ids, "doc_id", "left_semi"), "near-duplicate-sets")
    side = lambda x: sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(100 * common >= settings.percent * (F.size("set_a") + F.size("set_b") - common))
            .select("a", "b").distinct())


def _with_signs(pairs: DataFrame, signs: DataFrame) -> DataFrame:
    for x in ("a", "b"):
        pairs = pairs.join(signs.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"),
                                        F.col("sketch").alias(f"sketch_{x}")), x)
    return pairs


RARITY_BITS = 20
"""Shingles are counted in 2 ** RARITY_BITS groups of hashes, so that every task can hold the counts."""


def rarest(shingles: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of a set of which any set at least ``percent`` similar has one among its own rarest.

    Both sets share ``percent`` of this one, so all but that many and one more are enough.  Any order of
    shingles will do if all sets use the same; here it is their group's count, then their hash.  Shingles
    whose group was counted once are in no other set and left out.

    The second array tells how many shingles of the set are left from each of these on.  Two sets have no
    more than that in common if it is the first one they share.
    """
    n = len(shingles)
    seen = counts[(shingles >> np.uint64(64 - RARITY_BITS)).astype(np.int64)]
    first = np.lexsort((shingles, seen))[:n + (-percent * n // 100) + 1]
    places = np.flatnonzero(seen[first] > 1)
    return shingles[first[places]], n - places


def rare_shingles(docs: DataFrame, ids: DataFrame, settings: Settings) -> DataFrame:
    """(key, id, n, left): the :func:`rarest` shingles of each document in ``ids``, counted among these documents.

    ``n`` is the size of the document's set, ``left`` what it has from this shingle on.  Shingles from which on
    too little is left for a link with any set of their key are not listed.
    """

    def count(found):
        counts = np.zeros(2**RARITY_BITS, np.int64)
        for _, sets in found:
            for shingles in sets:
                np.add.at(counts, (shingles >> np.uint64(64 - RARITY_BITS)).astype(np.int64), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["place", "n"])

    table = _sets_of(docs, ids, settings, count, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(2**RARITY_BITS, np.int64)
    counts[table["place"].to_numpy(np.int64)] = table["n"].to_numpy(np.int64)

    def choose(found):
        for doc_ids, sets in found:
            chosen = [rarest(s, counts, settings.percent) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array([len(s) for s in sets], pa.int64()), _listed(s for s, _ in chosen), _listed(left for _, left in chosen)],
                names=["doc_id", "n", "shingles", "left"])

    chosen = _sets_of(docs, ids, settings, choose, "doc_id bigint, n bigint, shingles array<bigint>, left array<bigint>")
    rare = (chosen.join(ids, "doc_id", "left_semi")
            .select(F.col("doc_id").alias("id"), "n", F.explode(F.arrays_zip("shingles", "left")).alias("shingle"))
            .select(F.col("shingle.shingles").alias("key"), "id", "n", F.col("shingle.left").alias("left")))
    rare = stored(rare, "near-duplicate-rare")
    smallest = rare.groupBy("key").agg(F.min("n").alias("smallest"))
    p = settings.percent
    return rare.join(smallest, "key").where(
        (100 + p) * F.col("left") >= p * (F.col("n") + F.greatest("smallest", F.ceil(p * F.col("n") / 100)))).drop("smallest")


def _with_parts(members: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``members`` (key, id, ...) with the component of each id as ``part``, and the keys whose documents lie in several.

    Of these keys, ``main`` is the largest component and ``others`` the number of documents outside it.
    """
    members = (members.join(found.withColumnRenamed("node", "id"), "id", "left")
               .select(*members.columns, F.coalesce("component", "id").alias("part")))
    keys = (members.groupBy("key", "part").agg(F.count("id").alias("n")).groupBy("key")
            .agg(F.max_by("part", F.struct("n", "part")).alias("main"), (F.sum("n") - F.max("n")).alias("others"))
            .where("others > 0"))
    return members, keys


def _pairs_apart(rows: DataFrame, similar: Column) -> DataFrame:
    """Pairs of ``rows`` (key, id, part, main, and what ``similar`` reads) of one key and different components.

    Each pair has at least one document outside the key's largest component,
    so a large group of copies is not joined with itself.
    """
    rows = rows.withColumn("main", F.col("part") == F.col("main"))
    side = lambda x: rows.select("key", *(F.col(c).alias(f"{c}_{x}") for c in rows.columns if c != "key"))
    return (side("a").where("not main_a").join(side("b"), "key")
            .where((F.col("part_a") != F.col("part_b")) & (F.col("main_b") | (F.col("id_a") < F.col("id_b"))) & similar)
            .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct())


def _remaining_pairs(members: DataFrame, found: DataFrame, signs: DataFrame, docs: DataFrame, settings: Settings) -> DataFrame:
    """Pairs that share a band key, lie in different components and may be similar.

    Up to ``settings.crowd`` documents outside the largest component are
    compared with all of their key.  The documents of more crowded keys are
    paired by their rarest shingles instead, which loses no link.
    """
    members, keys = _with_parts(members, found)
    rows = stored(members.join(keys, "key"), "near-duplicate-members")
    near = _pairs_apart(rows.where(F.col("others") <= settings.crowd).drop("others").join(
        signs.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "sketch"), "id"), _may_be_similar(settings))

    crowded = stored(rows.where(F.col("others") > settings.crowd).select(F.col("id").alias("doc_id")).distinct(),
                     "near-duplicate-crowds")
    if crowded.isEmpty():
        return near
    rare, keys = _with_parts(rare_shingles(docs, crowded, settings), found)
    rare = rare.join(keys.drop("others"), "key").join(signs.select(F.col("doc_id").alias("id"), "sketch"), "id")
    enough = (100 + settings.percent) * F.least("left_a", "left_b") >= settings.percent * (F.col("n_a") + F.col("n_b"))
    return near.unionByName(_pairs_apart(rare, enough & _may_be_similar(settings))).distinct()


def near_duplicate_groups(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) that chains of near-duplicate links connect.

    Words are delimited by ASCII white space, A-Z count as a-z.  Two
    documents are linked when the Jaccard similarity of their shingle sets is
    at least ``settings.percent`` percent.

    Returns (doc_id, n_shingles, component_id, kept): the size of the set,
    the smallest doc_id of the group, and whether the row has that doc_id.

    A null or empty text has no shingles and is its own group.  A row without
    doc_id cannot be named in a link: its component is null and it is kept,
    unless documents with the same set exist, whose group it then joins.
    Rows that repeat a doc_id are kept or not kept together when their texts
    are equal.  Other columns of ``docs`` are ignored.
    """
    signed = stored(signatures(docs, settings), "near-duplicate-signatures")
    same_set = signed.where("digest is not null and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"))
    signs = stored(signed.join(same_set.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
                   .select("doc_id", "n_shingles", "keys", "sketch"), "near-duplicate-signs")

    banded = signs.where(F.col("n_shingles") >= settings.least_shingles()).select(
        F.col("doc_id").alias("id"), F.explode("keys").alias("key"))
    shared = (banded.groupBy("key").agg(F.min("id").alias("smallest"), F.max("id").alias("largest"))
              .where("smallest < largest").select("key", "smallest"))
    members = stored(banded.join(shared, "key").where("id != smallest"), "near-duplicate-bands")
    nearest = members.select(F.col("smallest").alias("a"), F.col("id").alias("b")).distinct()
    links = _confirmed(_with_signs(nearest, signs).where(_may_be_similar(settings)).select("a", "b"), docs, settings)
    found = connected_components(links)

    more = _confirmed(_remaining_pairs(members.select("key", "id"), found, signs, docs, settings), docs, settings)
    found = connected_components(found.toDF("a", "b").unionByName(more))

    groups = (same_set.join(found.withColumnRenamed("node", "first_id"), "first_id", "left")
              .select("digest", F.coalesce("component", "first_id").alias("component")))
    return (signed.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id."""
    dropped = stored(near_duplicate_groups(docs, settings).where("not kept").select("doc_id"), "near-duplicate-dropped")
    return without(docs, dropped)
