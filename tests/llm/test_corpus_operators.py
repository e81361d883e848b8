"""Corpus operators against brute-force versions on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest

from affinity.llm import (decontaminate, language, mixing, near_duplicates, perplexity, personal_data, quality, rules,
                          secret_scan, token_counts, toxicity)
from affinity.llm.components import connected_components

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def frame(spark, texts, **columns):
    """Documents numbered from 0, with a column whose name also occurs inside the operators."""
    rows = [(i, t, "clash", *(c[i] for c in columns.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id bigint, text string, row string", *(f"{c} string" for c in columns)]))


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def near_texts():
    """A group of variants of one text, exact copies, short and empty texts (made up)."""
    pick = random.Random(1)
    base = [f"w{pick.randrange(500)}" for _ in range(60)]
    texts = [None, "", "one", "ONE", "one two", "a a a a a a", "a a a", "\n\t "]
    for i in range(60):
        words = list(base)
        for _ in range(i % 7):
            words[pick.randrange(60)] = f"new{pick.randrange(10**6)}"
        texts.append(" ".join(words))
    return texts + [" ".join(f"x{pick.randrange(50)}" for _ in range(300)) for _ in range(5)] + ["y" * 200_000 + " z y"]


def test_near_duplicates_equal_all_pairs(spark):
    texts = near_texts()
    got = by_id(near_duplicates.near_duplicate_groups(frame(spark, texts), near_duplicates.Settings(shingle_words=2)))
    sets = []
    for text in texts:
        words = (text or "").translate(LOWER).split()
        sets.append(set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} if words else set())
    group = list(range(len(texts)))
    for _ in texts:  # the smallest label spreads along links
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == \
        {i: (len(sets[i]), g, g == i) for i, g in enumerate(group)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 100), (None, 3), (60, 50)], "a bigint, b bigint")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(1, 41)} | {(60, 50)}


def test_benchmark_hits_equal_a_word_by_word_search(spark):
    texts = ["the Cat sat", None, "", "on the mat the the, THE", "a b c d e f g h i j k l", "x a b c d e f g h i j", "é mat"]
    items = [("1", "the"), ("2", "cat sat"), (None, "mat"), ("4", "A b c d e f g h i j k"), ("5", ""), ("6", None), ("8", "é")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    got = by_id(decontaminate.benchmark_hits(frame(spark, texts), spark.createDataFrame(items, "item_id string, text string")))
    for i, text in enumerate(texts):
        words, hit, found = split(text), set(), set()
        for item, passage in items:
            window = split(passage)
            n = min(10, len(window))
            for k in range(len(window) - n + 1 if n else 0):
                for at in range(len(words) - n + 1):
                    if words[at:at + n] == window[k:k + n]:
                        hit |= set(range(at, at + n))
                        found.add(item)
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["item_ids"]) == (len(words), len(hit), sorted(found - {None}))


def test_secrets_are_scanned_once_and_reported_everywhere(spark, tmp_path):
    # All credentials here are made up.
    texts = ["é token = 'abc123' x", "token:token:abcdef", "AKIA" + "Z" * 16, "0" * 24, "é token = 'abc123' x", None, "AKIAZ"]
    ledger = str(tmp_path / "ledger")
    first = by_id(secret_scan.secrets_in(frame(spark, texts[:3]), ledger))
    got = by_id(secret_scan.secrets_in(frame(spark, texts), ledger))
    assert {i: [tuple(s) for s in r["spans"]] for i, r in got.items()} == {
        0: [(2, 0, 17)], 1: [], 2: [(0, 1, 20)], 3: [(0, 2, 24)], 4: [(2, 0, 17)], 5: [], 6: []}
    assert first[0]["spans"] == got[0]["spans"]
    scans = secret_scan.read_ledger(spark, ledger)
    assert scans.count() == scans.select("digest").distinct().count() == 6
    changed = (*secret_scan.RULES[:1], secret_scan.Rule("hex", "[0-9a-f]{20,}", least=20))
    secret_scan.scan_unseen(frame(spark, texts), ledger, changed)
    assert {len(r["rules"]) for r in secret_scan.read_ledger(spark, ledger).collect()} == {4, 1}
    redacted = by_id(secret_scan.redact(frame(spark, texts), ledger))
    assert redacted[0]["text"] == "é [secret]' x" and redacted[5]["text"] is None and redacted[0]["row"] == "clash"


def test_private_keys_are_masked_whole(spark, tmp_path):
    # All keys here are made up.
    begin, end, line = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", "MIIEowIB+/" * 6 + "AKCA"
    head = "\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n"
    texts = [f"see {begin}\n{line}\n{line}\nab==\n{end} there", f"see {begin}{head}\n{line}\n{end} there",
             f"see {begin}\n{line}\n{line}\nQb1x\nand so on", f"see {begin}{head}\n{line}\nab==\nand so on",
             f'see {begin}\\n{line}\\n{line}\\nab==\\n" there', f"see {begin} {line} {line} and so on",
             f"see {begin} there", f"see {begin}\r\n{line}\r\nab==\r\n-----END CERTIFICATE-----", begin * 20_000]
    got = by_id(secret_scan.redact(frame(spark, texts), str(tmp_path / "ledger")))
    assert [got[i]["text"] for i in range(8)] == [
        "see [secret] there", "see [secret] there", "see [secret]\nand so on", "see [secret]\nand so on",
        'see [secret]\\n" there', "see [secret] and so on", "see [secret] there", "see [secret]\r\n-----END CERTIFICATE-----"]
    assert got[8]["text"] == "[secret]" * 20_000


def test_mix_meets_every_target_to_the_word(spark):
    pick = random.Random(2)
    texts = [" ".join(["w"] * pick.randrange(30)) for _ in range(200)] + [None, "w " * 5000]
    sources = [pick.choice(["a", "b", "c", "é"]) for _ in range(200)] + [None, "z"]
    docs = frame(spark, texts, source=sources)
    rows = [r.asDict() for r in mixing.taken_words(docs).collect()]
    assert len(rows) == len(texts) and all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    for source in set(sources):
        own = [r for r in rows if r["source"] == source]
        assert sum(r["taken"] for r in own) == int(own[0]["target"] + 1e-6)
    taken = Counter()
    for r in mixing.mixed(docs).collect():
        taken[r["source"]] += len(r["text"].split())
    assert taken == Counter({s: n for s in set(sources) if (n := sum(r["taken"] for r in rows if r["source"] == s))})


def test_personal_data_positions_and_context(spark):
    # All names and numbers here are made up.
    texts = ["a@b.c_d@e.f x@y@z.com a@b", "1.2.3.4.5.6.7.8 300.1.1.1", "4111 1111 1111 1111 x 4111-1111-1111-1112", None, "",
             "é😀 a@b.co +49 30 1234567", "a@b" + ".c" * 5000, "1 " * 3000]
    texts += [f"please call me at +1 ({i:03d}) 555-77{i:02d} now" for i in range(8)] + ["call me at 555-7713 now", "we saw 555-7713x9 now"]
    got = by_id(personal_data.personal_data(frame(spark, texts)))
    seeds = {i: [tuple(s) for s in r["seeds"]] for i, r in got.items()}
    assert seeds[0] == [(0, 0, 5), (0, 5, 11), (0, 14, 21)] and seeds[1] == [(1, 0, 7), (1, 8, 15)]
    assert seeds[2] == [(2, 0, 19)] and seeds[3] == seeds[4] == seeds[7] == [] and seeds[5] == [(0, 3, 9), (3, 10, 24)]
    assert seeds[6] == [(0, 0, 10003)] and seeds[16] == seeds[17] == []
    assert [tuple(s) for s in got[16]["spans"]] == [(3, 11, 19)] and got[17]["spans"] == []


def test_contexts_show_identifiers_that_are_mostly_unseen(spark):
    # All numbers here are made up.
    seeds = [f"+1 ({i:03d}) 555-77{i:02d}" for i in range(8)]
    unseen = [f"555-88{i:02d}" for i in range(12)]
    others = [f"x{i}77q{i}88z" for i in range(10, 18)]
    texts = [f"call me at {n} now" for n in seeds + unseen] + [f"part no {n} now" for n in seeds + others + unseen[:1]]
    texts[-1] = "part no 555-9901 now"
    got = by_id(personal_data.personal_data(frame(spark, texts)))
    assert [[tuple(s) for s in got[i]["spans"]] for i in range(8, 20)] == [[(3, 11, 19)]] * 12
    assert all(got[i]["spans"] == [] for i in range(28, 37))


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["a\x1cb", "<|endoftext|>x y", "ΑΣ ΑΣ b", "it's don't 'sa", " x\u0085y z", None, "", "  ", "ﬁ ｱｶﾞ", "ab " * 3000]
    got = by_id(token_counts.token_counts(frame(spark, texts), file, common_words=2))
    library = Tokenizer.from_file(file)
    assert {i: (r["n_bytes"], r["n_tokens"]) for i, r in got.items()} == {
        i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t in enumerate(texts)}


def test_rule_counts_and_bands(spark):
    pick = random.Random(4)
    plain = [" ".join("".join(pick.choice(["ka", "lo", "mi", "tu"]) for _ in range(3)) for _ in range(60)) for _ in range(80)]
    odd = [" \n\n a b\na b\n a b\na b \n", None, "", "a " * 30, " ".join("".join(pick.choices("qxzjvw#", k=6)) for _ in range(60))]
    got = by_id(rules.judged(frame(spark, plain + odd, lang=["x"] * 80 + ["x", None, None, "x", "x"])))
    first, long = got[80], got[83]
    assert [first[c] for c in rules.COUNTS] == [8, 8, 0, 1, 0] and (long["n_repeat_words"], long["base_failed"]) == (30, True)
    assert [got[81][c] for c in rules.COUNTS] == [0] * 5 and not got[81]["kept"]
    assert not got[84]["base_failed"] and not got[84]["kept"] and sum(got[i]["kept"] for i in range(80)) >= 78


def kneser_ney(words, order=5):
    """Probability of each run of characters in ``words`` by the textbook formula, one run at a time."""
    runs = Counter()
    for word in words:
        padded = "\2" * (order - 1) + word + "\3"
        runs.update(padded[i:i + order] for i in range(len(word) + 1))
    levels = [runs]
    while len(next(iter(levels[0]))) > 1:
        levels.insert(0, Counter(run[1:] for run in levels[0]))

    def discount(level, n):
        seen = Counter(level.values())
        of = lambda k: max(seen[k], 1)
        y = of(1) / (of(1) + 2 * of(2))
        k = min(n, 3)
        return min(max(k - (k + 1) * y * of(k + 1) / of(k), 0), (0.95, 1.9, 2.85)[k - 1])

    def probability(run):
        if not run:
            return 1 / len(levels[0])
        level = levels[len(run) - 1]
        alike = [n for other, n in level.items() if other[:-1] == run[:-1]]
        rest = sum(discount(level, n) for n in alike)
        return (level[run] - discount(level, level[run]) + rest * probability(run[1:])) / sum(alike)

    return {run: probability(run) for run in runs}


@pytest.mark.parametrize("most", [3, 1000])
def test_surprises_equal_the_textbook_formula(spark, monkeypatch, most):
    import math
    texts = ["the cat sat on the mat. " * 3, "a dog ran", None, "", "тот кот и тут", "the 🧗 a\u00a0b a"]
    monkeypatch.setattr(perplexity.summed, "__defaults__", (most,))  # with 3, most n-grams and words are joined
    words = [word for text in texts for word in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    of_run = kneser_ney(words)
    surprise = lambda word: sum(-math.log(of_run[("\2\2\2\2" + word + "\3")[i:i + 5]]) for i in range(len(word) + 1))
    docs = frame(spark, texts, lang=["x"] * len(texts))
    found = sorted((r["value"], r["n"]) for r in perplexity.word_surprises(docs).collect())
    want = sorted((surprise(word) * 1e6, n) for word, n in Counter(words).items())
    assert [value for value, _ in found] == pytest.approx([value for value, _ in want], abs=20)
    assert sum(value * n for value, n in found) == pytest.approx(sum(value * n for value, n in want), abs=1000)
    for i, r in by_id(rules.measured(docs)).items():
        own = re.findall(r"[^\x20\x09-\x0D]+", texts[i] or "")
        assert r["surprise"] * len(own) == pytest.approx(sum(map(surprise, own)), abs=1e-3)


def test_noise_is_told_from_text_in_any_script(spark):
    # Made-up words of a few syllables; the noise has the same letters in random order.
    pick = random.Random(9)
    syllables = {"ru": ["ка", "ло", "ми", "ту"], "el": ["κα", "λο", "μι", "του"]}
    word = lambda lang: "".join(pick.choices(syllables[lang], k=3))
    langs = [("ru", "el")[i % 2] for i in range(200)]
    texts = [" ".join(word(lang) for _ in range(60)) for lang in langs]
    noise = [" ".join("".join(pick.sample(word(lang) * 2, 6)) for _ in range(60)) for lang in syllables]
    got = by_id(rules.judged(frame(spark, texts + noise, lang=[*langs, *syllables])))
    assert not got[200]["kept"] and not got[201]["kept"] and sum(got[i]["kept"] for i in range(200)) >= 196


@pytest.mark.parametrize("scores, bad", [(quality.quality_scores, "$$$ &&& ### !!!"), (toxicity.toxicity_scores, "blorgo vexnit")])
def test_classifiers_learn_on_some_and_hold_on_others(spark, scores, bad):
    pick = random.Random(5)
    label = [i % 2 for i in range(120)]
    texts = [" ".join(pick.choice(["kalo", "mitu", "tulo", "kami"]) for _ in range(40)) + (f" {bad}" * 4 if y else "") for y in label]
    docs = frame(spark, texts + [None, ""])
    labels = spark.createDataFrame([(i, label[i]) for i in range(80)] + [(5000, 1), (81, None)], "doc_id bigint, label int")
    got = by_id(scores(docs, labels))
    assert len(got) == 122 and all(0 <= r["score"] <= 1 for r in got.values())
    assert sum((got[i]["score"] >= 0.5) == label[i] for i in range(80, 120)) >= 38
    assert {r["score"] for r in scores(docs, labels.limit(0)).collect()} == {0.5}


def test_toxic_stems_are_learned_in_a_rare_language(spark):
    # All words here are made up.
    pick = random.Random(7)
    parts = {"common": ["ka", "lo", "mi", "tu", "ra", "en", "so"], "rare": ["eau", "oi", "ch", "ou", "re", "pa", "ux"]}
    stem = {"common": "blorgo", "rare": "reeux"}
    word = lambda x: "".join(pick.choices(parts[x], k=pick.randrange(1, 5)))
    langs, toxic = ["rare" if i % 5 == 0 else "common" for i in range(1000)], [int(i % 8 < 2) for i in range(1000)]
    texts = [" ".join([word(x) for _ in range(150)] + [stem[x] + word(x) for _ in range(4 * y)]) for x, y in zip(langs, toxic)]
    labels = spark.createDataFrame(list(enumerate(toxic[:700])), "doc_id bigint, label int")
    got = by_id(toxicity.toxicity_scores(frame(spark, texts), labels))
    for lang in parts:
        held_out = [i for i in range(700, 1000) if langs[i] == lang]
        found = [toxic[i] for i in held_out if got[i]["score"] >= 0.5]
        assert sum(found) >= 0.9 * sum(toxic[i] for i in held_out) and len(found) - sum(found) <= 0.03 * len(held_out)


def test_languages_of_held_out_texts(spark):
    pick, parts = random.Random(6), {"en": ["the", "ing", "wh", "ed"], "de": ["sch", "ung", "ü", "ei"]}
    langs = ["en", "de"] * 30
    texts = [" ".join("".join(pick.choices(parts[x], k=3)) for _ in range(30)) for x in langs] + [None, "12 3", "𝐀"]
    got = by_id(language.predict_languages(frame(spark, texts, lang=langs[:40] + [None] * 23)))
    assert [got[i]["lang_pred"] for i in range(40, 60)] == langs[40:]
    assert [got[i]["lang_pred"] for i in (60, 61)] == ["und"] * 2 and got[62]["lang_pred"] in parts


def test_empty_tables(spark):
    docs = frame(spark, ["x"], lang=["x"], source=["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id bigint, label int")
    items = spark.createDataFrame([], "item_id string, text string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (near_duplicates.near_duplicate_groups(docs), decontaminate.benchmark_hits(docs, items),
                   mixing.taken_words(docs), personal_data.personal_data(docs), rules.judged(docs),
                   token_counts.token_counts(docs, file), language.predict_languages(docs),
                   quality.quality_scores(docs, labels), toxicity.toxicity_scores(docs, labels)):
        assert result.count() == 0
    assert by_id(decontaminate.benchmark_hits(frame(spark, ["a b"]), items))[0]["n_hit"] == 0
