"""Benchmark passages, source divergence and hard negatives against plain Python. All rows are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import contamination, divergence, hard_negatives

DOCS = "doc_id long, text string, lang string, source string, items string, digest string, words string"
ITEMS = "item_id long, text string, run string"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def same(found, wanted) -> None:
    assert sorted(map(tuple, found), key=repr) == sorted(wanted, key=repr)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Random texts over few words, so that much is shared; null, empty and repeated rows among them."""
    chance = random.Random(5)
    names = "Gull gull NET net çay İz ΟΔΟΣ tide 7 boat rope ab".split()
    made = [(i, chance.choice([" ", ", ", "-\n"]).join(chance.choices(names, k=chance.randrange(60))),
             chance.choice(["en", "de", None]), chance.choice(["web", "news", "", None])) for i in range(80)]
    return [*made, made[3], (None, made[4][1], "en", "web"), (81, None, "en", "web"), (82, "", "fr", "x"), (83, "...", "fr", "y"),
            (84, made[7][1] + " " + " ".join(f"word{i}" for i in range(4000)), "en", "long")]


def table(spark, rows):
    return spark.createDataFrame([(*r, "i", "d", "w") for r in rows], DOCS)


def items(rows) -> list[tuple]:
    return [(1, lower(rows[7][1]), "r"), (1, rows[9][1], "r"), (2, rows[9][1], "r"), (3, "GULL tide", "r"), (4, None, "r"), (5, "!", "r"),
            (None, rows[11][1], "r"), (6, "ΟΔΟΣ", "r"), (7, "nowhere to be found", "r")]


def brute_leaks(rows, items):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    runs = defaultdict(set)
    for item, text, _ in items:
        words = pattern.findall(lower(text))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            runs[tuple(words[i:i + size])] |= set() if item is None else {str(item)}
    for doc, text, *_ in rows:
        words, hit, found = pattern.findall(lower(text)), set(), set()
        for size in {len(r) for r in runs}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in runs:
                    hit |= set(range(i, i + size))
                    found |= runs[tuple(words[i:i + size])]
        yield doc, len(words), len(hit), sorted(found)


@pytest.mark.parametrize("most_bytes", [contamination.MOST_BROADCAST_BYTES, -1])
def test_benchmark_passages(spark, rows, monkeypatch, most_bytes):
    monkeypatch.setattr(contamination, "MOST_BROADCAST_BYTES", most_bytes)
    docs, benchmark = table(spark, rows), spark.createDataFrame(items(rows), ITEMS)
    found = contamination.find_contamination(docs, benchmark)
    same(found.drop("hits").collect(), brute_leaks(rows, items(rows)))
    assert contamination.find_contamination(docs.limit(0), benchmark).count() == 0
    assert contamination.find_contamination(docs, benchmark.limit(0)).where("n_hit > 0 or size(items) > 0").count() == 0


def test_removing_benchmark_passages(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = table(spark, [(1, f"- Keep, this! {passage.upper()}; and (that).", "en", "a"), (2, "Clean text.", "en", "a"), (3, None, "en", "a")])
    benchmark = spark.createDataFrame([(1, passage, "r")], ITEMS)
    left = contamination.remove_contamination(docs, benchmark)
    assert left.columns == docs.columns
    same(left.select("doc_id", "text").collect(), [(1, "- Keep, this! and (that)."), (2, "Clean text."), (3, None)])
    whole = contamination.remove_contamination(docs, benchmark, whole_documents=True)
    same(whole.select("doc_id").collect(), [(2,), (3,)])


def brute_divergence(rows):
    pattern = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    documents, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        terms = pattern.findall(lower(text))
        sources[lang or ""].add(source or "")
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
        counts[lang or "", None].update(terms)
    for lang, names in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]
        share = {}
        for name in (*names, None):
            total = sum(counts[lang, name][t] for t in kept) + len(kept)
            share[name] = {t: 1 + 10 ** 9 * (counts[lang, name][t] + 1) // total for t in kept}
        gap = lambda p, q: (p - q) ** 2 // q
        for name in names:
            pairs = [(-sum(gap(share[name][t], share[o][t]) for t in kept), o.encode()) for o in names - {name}]
            terms = [(-gap(share[name][t], share[None][t]), t.encode()) for t in kept
                     if counts[lang, name][t] and share[name][t] > share[None][t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                yield from ((lang, name, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(ranked))


def test_source_divergence(spark, rows, monkeypatch):
    monkeypatch.setattr(divergence, "TEXTS_AT_ONCE", 4)
    monkeypatch.setattr(divergence, "COUNTS_HELD", 20)
    docs = table(spark, rows)
    same(divergence.audit_sources(docs).collect(), brute_divergence(rows))
    assert divergence.audit_sources(docs.limit(0)).count() == 0


def brute_negatives(rows):
    usable = [(i, [math.floor(256 * x) for x in v] + [0] * (70 - len(v)), n) for i, v, n in rows
              if None not in (i, v, n) and all(x is not None and math.isfinite(x) for x in v)]
    for anchor, vector, label in usable:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i, n) for i, v, n in usable if i != anchor)
        for score, positive, _ in [x for x in scored if x[2] == label][:5]:
            fit = [x for x in scored if x[2] != label and 80 * -score <= 100 * -x[0] <= 100 * -score][:5]
            yield from ((anchor, positive, rank + 1, i, -score, -s) for rank, (s, i, _) in enumerate(fit))


@pytest.mark.parametrize("anchor_bytes", [1 << 20, 2000])
def test_hard_negatives(spark, monkeypatch, anchor_bytes):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BYTES", anchor_bytes)
    chance = random.Random(3)
    centres = [[chance.gauss(0, 1) for _ in range(70)] for _ in range(6)]
    rows = [(i, [c + chance.gauss(0, 0.6) for c in chance.choice(centres)], chance.randrange(3)) for i in range(200)]
    rows += [(i, rows[20][1], i % 2) for i in range(200, 230)]  # ties
    rows += [(300, None, 1), (310, [1.0] * 70, None), (None, [1.0] * 70, 1), (320, [math.inf] * 70, 1), (330, [None, 1.0], 1), (340, [2.5], 1), (350, [], 1)]
    vectors = spark.createDataFrame([(*r, "c", 1.0) for r in rows], "vec_id long, embedding array<double>, label int, code string, score double")
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    same(found.collect(), brute_negatives(rows))
    assert hard_negatives.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
