"""Source audit, toxicity and target resampling on small tables made up for these tests, against plain readings of the same rules."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketlens.llm import importance, source_audit, toxicity

SMALL_LETTERS = {i: i + 32 for i in range(65, 91)}
SCHEMA = "doc_id long, text string, lang string, source string, term string, rank int"


def table(spark, rows):
    return spark.createDataFrame([(*row, "clash", 1) for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    """Made-up documents of skewed words, with odd rows: null, empty and blank texts, repeated rows, null names, a long word."""
    rng = random.Random(7)
    words = ["the", "Of", "Ñandú", "漢字かな", "x" * 30, "x" * 30 + "y", "abcdefgh", "abcdefghi", "idée", "a"] + [f"w{c}{d}" for c in "abcdefgh" for d in "klmnop"]
    texts = [" ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randrange(60))).replace("a ", "A-1") for _ in range(300)]
    found = [(i, t, rng.choice(["en", "de", None]), rng.choice(["one", "one", "two", "three", None])) for i, t in enumerate(texts)]
    return found + [(900, None, "en", "empty"), (901, "", "xx", "only"), (902, " 12 \n", "xx", None), (903, "x" * 100_000 + " the", "en", "one"), found[5], found[5]]


def expected_audit(rows, least, top):
    counts, documents, groups = {}, {}, set()
    for _, text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(SMALL_LETTERS))
        counts.setdefault((lang or "", source or ""), Counter()).update(words)
        documents.setdefault(lang or "", Counter()).update(set(words))
        groups.add((lang or "", source or ""))
    out = set()
    for lang in documents:
        kept = [w for w, n in documents[lang].items() if n >= least]
        mine = {s: {w: counts[lang, s][w] for w in kept} for l, s in groups if l == lang}
        usual = {w: sum(c[w] for c in mine.values()) for w in kept}
        share = lambda c: {w: 1 + 10**9 * (c[w] + 5) // (sum(c.values()) + 5 * len(kept)) for w in kept}
        for source, count in mine.items():
            p, q = share(count), share(usual)
            apart = {other: sum(abs(p[w] - share(c)[w]) for w in kept) for other, c in mine.items() if other != source}
            typical = {w: p[w] - q[w] for w in kept if count[w] and p[w] > q[w]}
            for part, values, limit in (("pair", apart, None), ("term", typical, top)):
                order = sorted(values, key=lambda x: (-values[x], x.encode()))[:limit]
                out |= {(lang, source, part, item, values[item], rank) for rank, item in enumerate(order, 1)}
    return out


def test_audit_equals_plain_counts(spark, rows, monkeypatch):
    monkeypatch.setattr(source_audit, "SMALL", 50)
    found = source_audit.audit_sources(table(spark, rows).repartition(5), least_documents=10, top=7)
    assert {tuple(r) for r in found.collect()} == expected_audit(rows, 10, 7)
    assert {r.value for r in found.filter("lang = 'xx'").collect()} == {0}
    assert source_audit.audit_sources(table(spark, []).limit(0)).count() == 0


@pytest.mark.parametrize("small", [1, 3, 10_000])
def test_pointer_sort_orders_words_by_bytes_and_keeps_equal_ones_in_place(monkeypatch, small):
    monkeypatch.setattr(source_audit, "SMALL", small)
    rng = random.Random(small)
    words = ["".join(rng.choices("abÿ", k=rng.choice([1, 2, 7, 8, 9, 16, 17, 40]))) for _ in range(400)] * 3
    pointers = source_audit.WordPointers(pa.array([" ".join(words[:500]), None, ".".join(words[500:])]))
    order = np.arange(len(words))
    fresh = pointers.sort(order)
    assert order.tolist() == sorted(range(len(words)), key=lambda i: (words[i].encode(), i))
    assert fresh.sum() == len(set(words))


def test_radix_rank_equals_a_sort(spark, monkeypatch):
    monkeypatch.setattr(importance, "BLOCK_ROWS", 40)
    rng = random.Random(3)
    rows = [(rng.choice([-5, 0, 3, 2**40, -(2**62), 2**63 - 1, -(2**63)]), i) for i in range(-500, 500)]
    frame = spark.createDataFrame(rows, "a long, b long").repartition(6)
    ranked = {(r.a, r.b): r["rank"] for r in importance.radix_rank(frame, [F.col("a"), F.col("b")]).collect()}
    assert [ranked[row] for row in sorted(rows)] == list(range(1, 1001))
    alike = importance.radix_rank(frame, [F.lit(4).cast("long")])
    assert sorted(r["rank"] for r in alike.collect()) == list(range(1, 1001))


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_plain_arithmetic(spark, rows, longest, monkeypatch):
    monkeypatch.setattr(importance, "PIECE", 50)
    target = ["the idée of", "THE ñandú " * 9, None]
    drawn = importance.draw_like_target(
        table(spark, rows), spark.createDataFrame([(t,) for t in target], "text string"), percent=25, least_words=9, longest=longest, buckets=50
    )

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(SMALL_LETTERS))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return [crc32(r.encode()) % 50 for r in runs], len(words)

    s, t = (Counter(b for text in texts for b in features(text)[0]) for texts in ([r[1] for r in rows], target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    wanted, able = [], []
    for id_, text, _, _ in rows:
        found, words = features(text)
        chance = (int(hashlib.sha256(f"2024:{id_}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gain[b] for b in found)
        wanted.append((id_, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(chance)))))
        able += [(-wanted[-1][3], id_)] * (words >= 9)
    got = drawn.collect()
    assert sorted((r.id, r.n_features, r.weight, r.score) for r in got) == sorted(wanted)
    ranks = sorted((r["rank"], (-r.score, r.id)) for r in got if r["rank"])
    assert ranks == list(enumerate(sorted(able)[: len(able) * 25 // 100], 1))


def test_resampling_of_empty_tables(spark, rows):
    none = table(spark, []).limit(0)
    assert importance.draw_like_target(none, none).count() == 0
    assert importance.draw_like_target(table(spark, rows), none).count() == len(rows)


# The insults below are mild, and all documents are made up for these tests.
def toxic_corpus():
    rng = random.Random(5)
    plain = [f"{a}{b}" for a in "bcdfgklm" for b in ("ato", "emi", "ulo", "ine")]
    docs, labels = [], []
    for i in range(600):
        words = rng.choices(plain, k=rng.randrange(20, 80))
        toxic = i % 6 == 0
        for _ in range(3 if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["nitwit", "N1twit", "dunce", "dunces", "nіtwit"]))
        if i % 60 == 1:
            words.insert(3, "dunce cap")
        docs.append((i, " ".join(words), "en", "a"))
        labels.append((i, int(toxic)))
    return docs, labels


def test_toxicity_learns_words_and_exceptions(spark):
    docs, labels = toxic_corpus()
    known = spark.createDataFrame([x for x in labels if x[0] % 4], "doc_id long, toxic int")
    lexicon = toxicity.train(table(spark, docs), known)
    assert any(e.startswith(" nitwit") for e in lexicon.entries) and "dunce cap" in lexicon.exceptions
    scores = {r.id: r.score for r in toxicity.score_toxicity(table(spark, docs), lexicon).collect()}
    assert all((scores[i] >= 0.3) == bool(label) for i, label in labels if i % 4 == 0)


def test_toxicity_of_odd_rows(spark, rows):
    lexicon = toxicity.Lexicon({" dunce ": 4.0}, ("dunce cap",), slope=3.0, base=-2.0)
    scores = toxicity.score_toxicity(table(spark, rows), lexicon).collect()
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    unlearned = toxicity.train(table(spark, rows), none)
    assert {r.score < 0.001 for r in toxicity.score_toxicity(table(spark, rows), unlearned).collect()} == {True}


def test_folding_and_exceptions():
    assert toxicity.fold("A Dµnce, dурe—TR4SH!! 1d10t $$$") == " a d nce dype trash idiot "
    lexicon = toxicity.Lexicon({" dunce": 4.0}, ("dunce cap", "no dunce"))
    found = toxicity.matches(lexicon.automaton(), toxicity.fold("dunce cap, dunces; no dunce. dunce"))
    assert [m[0] for m in found] == [10, 26]
