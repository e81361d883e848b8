"""Manifest, repeated passages and periodic runs against brute-force versions on made-up texts."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from affinity.llm import merkle, periodic, repeats


def frame(spark, rows, more=""):
    return spark.createDataFrame(rows, "doc_id bigint, text string" + more)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_repeated_windows_equal_a_search_of_all_windows(spark):
    pick = random.Random(3)
    words = lambda n, of=400: [f"w{pick.randrange(of)}" for _ in range(n)]
    passage, text = words(33), words(90)
    rows = [(9, " ".join(words(30) + passage + words(30))), (3, " ".join(passage)), (5, " ".join(text)), (6, " ".join(text)),
            (7, "\n".join(text[:40] + ["Other"] + text[40:])), (8, "a " * 60), (1, None), (2, ""), (4, "b " * 19 + "c"),
            (10, " ".join(words(200, 2))), (11, "b " * 19 + "c"), (12, " ".join(passage[:19])), (13, "é " * 21),
            (14, " ".join(words(25) + text[10:35] + passage[5:30])), (15, "x" * 300_000 + " y"), (16, "A " * 30)]
    rows += [(i, " ".join(text[i % 7:])) for i in range(20, 60)]
    seen, want = set(), {}
    for doc_id, text in sorted(rows):
        text = (text or "").split()
        removed = set()
        for at in range(len(text) - 19):
            window = tuple(text[at:at + 20])
            if window in seen:
                removed |= set(range(at, at + 20))
            seen.add(window)
        want[doc_id] = (len(text), len(removed), " ".join(w for i, w in enumerate(text) if i not in removed))
    docs = frame(spark, rows).withColumn("spans", F.lit("clash")).withColumn("version", F.lit(1)).repartition(5)
    assert {r[0]: tuple(r[1:]) for r in repeats.without_repeats(docs).collect()} == want


def test_repeats_in_rows_with_equal_or_missing_ids(spark):
    passage = " ".join(f"p{i}" for i in range(25))
    rows = [(1, passage), (1, passage), (None, passage), (2, "start " + passage), (1, "other")]
    got = sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in repeats.without_repeats(frame(spark, rows)).collect())
    assert got == [(0, 25, 0), (1, 1, 0), (1, 25, 25), (1, 25, 25), (2, 26, 25)]
    assert repeats.without_repeats(frame(spark, [])).collect() == []


def all_runs(words):
    """Every period and every stretch, shortest periods first."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_periodic_runs_equal_a_scan_of_every_period(spark):
    pick = random.Random(4)
    texts = [None, "", "one", "a a a a a", "a a a a a a", "a b a b a b a b", "a b a b a b a", "x " * 3000, "A a " * 5, "é ü " * 9 + "é"]
    for of in (2, 3, 50):
        texts += [" ".join(f"v{pick.randrange(of)}" for _ in range(pick.randrange(300))) for _ in range(40)]
    for _ in range(60):
        unit = [f"u{pick.randrange(6)}" for _ in range(pick.randrange(1, 30))]
        text = [f"v{pick.randrange(9)}" for _ in range(20)] + unit * pick.randrange(3, 9) + unit[:pick.randrange(len(unit))]
        texts.append("  ".join(text + [f"v{pick.randrange(9)}" for _ in range(20)] + ["z"] * pick.randrange(9)))
    docs = frame(spark, list(enumerate(texts))).withColumn("runs", F.lit("clash"))
    got = {r["doc_id"]: r for r in periodic.periodic_runs(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        want = all_runs(words)
        assert [tuple(r) for r in got[i]["runs"]] == want, text
        dropped = {j for start, length, period in want for j in range(start + period, start + length)}
        assert got[i]["collapsed"] == " ".join(w for j, w in enumerate(words) if j not in dropped)
    assert periodic.periodic_runs(frame(spark, [])).collect() == []


def level_up(nodes):
    return [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]


def proof_and_root(nodes, i):
    """The siblings of node i from below to the root, and the root."""
    beside = []
    while len(nodes) > 1:
        pair = nodes[i - i % 2:i - i % 2 + 2]
        beside += [node for j, node in enumerate(pair) if j != i % 2]
        nodes, i = level_up(nodes), i // 2
    return beside, nodes[0]


def test_manifest_equals_hashing_all_nodes(spark, monkeypatch):
    monkeypatch.setattr(merkle, "CHUNK_LEVELS", 2)  # several rounds of chunks
    rows = [(i, None if i % 7 == 0 else f"text {i}" * (i % 3), ["en", None, "de", "é", "en", "en", "en"][i % 7 if i else 6],
             i if i % 5 else None, "s" if i % 2 else None) for i in range(90)]
    docs = frame(spark, rows, ", lang string, n_chars int, source string").withColumn("digest", F.lit("clash")).repartition(4)
    got = {r["doc_id"]: r for r in merkle.manifest(docs, {"n_chars": F.when(F.col("doc_id") % 4 == 0, F.col("n_chars") + 1)
                                                          .otherwise(F.col("n_chars"))}).collect()}

    def leaf(doc_id, text, lang, n_chars, source):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])

    languages = [None, "de", "en", "é"]
    trees = [[row for row in rows if row[2] == lang] for lang in languages]
    subroots = [proof_and_root([leaf(*row) for row in tree], 0)[1] for tree in trees]
    for k, tree in enumerate(trees):
        for i, row in enumerate(tree):
            found = leaf(*row[:3], row[3] + 1 if row[3] is not None and row[0] % 4 == 0 else row[3], row[4])
            leaves = [leaf(*r) for r in tree]
            below, subroot = proof_and_root(leaves, i)
            above, root = proof_and_root(subroots, k)
            changed = proof_and_root(leaves[:i] + [found] + leaves[i + 1:], i)[1]
            folded = proof_and_root(subroots[:k] + [changed] + subroots[k + 1:], k)[1]
            assert tuple(got[row[0]]) == (row[0], leaves[i], subroot, root, digest(*below, *above), folded, folded == root)
    assert sum(not r["verified"] for r in got.values()) == sum(r[3] is not None and r[0] % 4 == 0 for r in rows)


def test_manifest_of_one_row_and_of_none(spark):
    more = ", lang string, n_chars int, source string"
    row, = merkle.manifest(frame(spark, [(None, None, None, None, None)], more)).collect()
    assert tuple(row) == (None, digest("-----"), digest("-----"), digest("-----"), digest(), digest("-----"), True)
    assert merkle.manifest(frame(spark, [], more)).collect() == []
