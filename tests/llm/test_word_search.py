"""Test-item passages, ranked search and source divergence against brute force on small, odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerloom.llm import contamination, ranked_search, source_divergence

LOWER_ASCII = {ord(c): ord(c.lower()) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
WORD = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def split(text, pattern=TERM):
    return pattern.findall((text or "").translate(LOWER_ASCII))


@pytest.fixture(scope="module")
def items():
    """Made-up test items: long, short, repeated words, mixed case, empty."""
    rng = random.Random(3)
    vocabulary = ["the", "of", "Été", "ÖL", "x1", "Rare", "word", "a"] + [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 4, 10, 14, 40])))) for i in range(12)]
    return [*rows, (90, "the the the the the the the the the the the"), (91, None), (92, "..."), (93, "absent words only"), rows[0]]


@pytest.fixture(scope="module")
def documents(items):
    """Made-up documents that hold whole items, parts of them, items out of order, and odd texts."""
    rng = random.Random(4)
    filler = ["the", "of", "été", "Été", "ÖL", "öl", "x1", "rare", "tail"] + [f"w{i}" for i in range(60)]
    texts = []
    for _ in range(80):
        words = rng.choices(filler, k=rng.randrange(0, 60))
        if rng.random() < 0.6:
            held = (rng.choice(items)[1] or "").split()
            start = rng.randrange(0, 3)
            words[rng.randrange(0, len(words) + 1) : 0] = held[start : start + rng.randrange(1, 45)]
        texts.append(rng.choice([" ", ", ", "\n"]).join(words))
    texts += [None, "", "!?", "  The. ", " ".join(filler * 400), texts[0], texts[0], "the " * 30]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def tables(spark, documents, items):
    # The extra columns bear names that the operators use themselves.
    docs = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "1 as item", "2 as term", "'x' as doc", "3 as positions")
    asked = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 as n", "2 as words", "0 as doc")
    return docs, asked


def test_contaminated_equals_brute_force(tables, documents, items):
    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        size = min(10, len(words))
        for start in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[start : start + size])].add(str(item))
    expected = {}
    for doc, text in documents:
        words, hit, ids = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for start in range(len(words) - size + 1):
                if found := windows.get(tuple(words[start : start + size])):
                    hit.update(range(start, start + size))
                    ids |= found
        expected[doc] = (len(words), len(hit), sorted(ids), bool(hit))
    rows = contamination.contaminated(*tables).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == expected
    assert len(rows) == len(documents) and any(e[3] for e in expected.values())


def test_near_matches_find_terms_close_together_in_any_order(spark):
    docs = spark.createDataFrame(
        [(1, "c b a"), (2, "a x x x b c"), (3, "a b"), (4, "c x b x a a b c"), (5, None)], "doc long, text string"
    )
    asked = contamination.numbered_items(spark.createDataFrame([(7, "a b c"), (8, "a zebra")], "item_id long, text string"), "item_id", "text")
    found = contamination.near_matches(docs, asked, within=2)
    # "c" is in three documents, the fewest; it anchors each match.
    assert sorted(map(tuple, found.collect())) == [(1, 7, 0), (4, 7, 7)]


def test_contaminated_handles_empty_tables(tables):
    docs, asked = tables
    assert contamination.contaminated(docs.limit(0), asked).count() == 0
    none = contamination.contaminated(docs, asked.limit(0))
    assert none.where("contaminated").count() == 0 and none.count() == docs.count()


def best_documents(documents, items, best=10):
    counts = {doc: Counter(split(text)) for doc, text in documents}
    lengths = {doc: sum(c.values()) for doc, c in counts.items()}
    n, total = sum(1 for c in counts.values() if c), sum(lengths.values())
    found_in = Counter(term for c in counts.values() for term in c)
    for item, text in set(items):
        scores = []
        for doc, held in counts.items():
            m = 25 + 75 * lengths[doc] * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * found_in[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 8 * m))
                for t in split(text)
                if t in held
            )
            scores.append((-score, doc))
        yield from ((item, rank + 1, doc, -s) for rank, (s, doc) in enumerate(sorted(x for x in scores if x[0] < 0)[:best]))


@pytest.mark.parametrize("block, passes", [(8192, False), (7, False), (7, True)])
def test_search_equals_brute_force(tables, documents, items, monkeypatch, block, passes):
    monkeypatch.setattr(ranked_search, "PASS_ITEMS", 5 if passes else 4096)
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", block)
    rows = ranked_search.search(*tables).collect()
    assert sorted(map(tuple, rows)) == sorted(best_documents(documents, items))


def test_search_handles_empty_tables(tables):
    docs, asked = tables
    assert ranked_search.search(docs.limit(0), asked).count() == 0
    assert ranked_search.search(docs, asked.limit(0)).count() == 0


def expected_divergence(rows, least, telling):
    found_in, counts, out = defaultdict(Counter), defaultdict(Counter), []
    for lang, source, text in rows:
        words = Counter(split(text, WORD))
        counts[lang or "", source or ""].update(words)
        found_in[lang or ""].update(words.keys())
    for lang in found_in:
        kept = [w for w, n in found_in[lang].items() if n >= least]
        held = {source: c for (own, source), c in counts.items() if own == lang}

        def shares(c):
            total = sum(c[w] for w in kept)
            return {w: 1 + 10**9 * (c[w] + 5) // (total + 5 * len(kept)) for w in kept}

        whole = shares(sum(held.values(), Counter()))
        own = {source: shares(c) for source, c in held.items()}
        for source in held:
            pairs = [(-sum(abs(own[source][w] - own[o][w]) for w in kept), o) for o in held if o != source]
            terms = [(whole[w] - own[source][w], w) for w in kept if held[source][w] and own[source][w] > whole[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:telling])):
                out += [(lang, source, part, item, -value, rank + 1) for rank, (value, item) in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize("least, segment, tile", [(3, 8192, 32), (3, 10, 2), (1000, 8192, 32)])
def test_divergence_equals_brute_force(spark, monkeypatch, least, segment, tile):
    monkeypatch.setattr(source_divergence, "SEGMENT_WORDS", segment)
    monkeypatch.setattr(source_divergence, "TILE_SOURCES", tile)
    rng = random.Random(5)
    words = [f"w{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}" for i in range(100)] + ["The", "ÉTÉ", "été"]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = [
        (rng.choice(["en", "fr", None, ""]), rng.choice(["s1", "s2", "s3", "é", None]), " 1".join(rng.choices(words, weights, k=rng.randrange(40))))
        for _ in range(150)
    ]
    rows += [("en", "silent", None), ("en", "silent2", "12 !"), ("xx", "alone", "once"), rows[0]]
    # The extra columns bear names that the operator uses itself.
    docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 as word", "2 as p", "3 as segment")
    got = sorted(map(tuple, source_divergence.divergence(docs, least).collect()))
    assert got == expected_divergence(rows, least, 50)


def test_divergence_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert source_divergence.divergence(docs).count() == 0
