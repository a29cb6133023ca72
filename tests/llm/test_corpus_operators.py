"""Corpus operators against plain Python on small tables with odd rows. All texts are made up for the tests."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import boilerplate, byte_pairs, languages, licences, minhash, near_vectors, neighbours, packing
from ledgerloom.llm import token_counts, toxicity
from ledgerloom.llm.token_pieces import load_tokenizer

DOCS = "doc_id long, text string, lang string, source string, length int, id int"


def sentence(seed: int, words: int, letters: str = "abcdefgh") -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(letters, k=pick.randint(2, 6))) for _ in range(words))


def odd_texts() -> list[str | None]:
    long_text = sentence(1, 9000)
    return [
        None, "", " \n\t ", "One", "two  words", "café  déjà, vu.", "x\x1c y —. z", "<|endoftext|> <|ENDOFTEXT|>",
        "it's, we'll!?... (ok). 123,456", "\U0001f600\n\n  end ", "q" * 3000, long_text, long_text, sentence(2, 40) + "\r\n",
    ]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with a repeated row and columns whose names the operators use inside."""
    rows = [(n, text, "en", f"s{n % 3}", 1, 2) for n, text in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, None, None, None)], DOCS)


def texts_of(docs) -> list[tuple]:
    return [(row.doc_id, row.text or "") for row in docs.collect()]


def by_id(rows) -> list[tuple]:
    return sorted((tuple(row) for row in rows), key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))


def test_token_counts_equal_the_tokenizer(docs):
    tokenizer = load_tokenizer("byte_bpe_50k.json")
    expected = [(i, len(t.encode()), len(tokenizer.encode(t, add_special_tokens=False))) for i, t in texts_of(docs)]
    assert by_id(token_counts.count_tokens(docs, "byte_bpe_50k.json").collect()) == by_id(expected)


def test_packing_places_every_token_once(docs):
    tokenizer = load_tokenizer("word_bpe_49k.json")
    packed = packing.pack(packing.token_pieces(docs, "word_bpe_49k.json")).persist()
    rows = packed.collect()
    joined: dict = {}
    for row in sorted(rows, key=lambda row: (row.doc_id or -1, row.start)):
        joined.setdefault(row.doc_id, []).append(bytes(row.token_ids))
    for doc_id, text in texts_of(docs):
        if doc_id != 3:  # there twice
            ids = tokenizer.encode(text, add_special_tokens=False).ids + [1]
            assert b"".join(joined[doc_id]) == np.array(ids, "<u4").tobytes()
    ends: dict = {}
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 4096
    assert {row.sequence_id: len(row.token_ids) // 4 for row in packing.sequences(packed).collect()} == ends
    again = packing.pack(packed)
    assert again.columns == packed.columns and again.count() == len(rows)


def test_packing_plan_fills_gaps_exactly():
    counts = np.zeros(101, np.int64)
    for length, times in {100: 3, 60: 4, 40: 4, 50: 2, 70: 2, 20: 2, 10: 2, 55: 1, 25: 1, 15: 1, 5: 1, 33: 5}.items():
        counts[length] = times
    plan = packing.packing_plan(counts)
    used = np.zeros(101, np.int64)
    for times, kind in plan:
        assert sum(length * each for length, each in kind.items()) <= 100
        for length, each in kind.items():
            used[length] += times * each
    assert (used == counts).all()
    assert sum(times for times, _ in plan) == -(-int((counts * np.arange(101)).sum()) // 100)


def test_byte_pairs_round_trip(docs):
    ranks = "byte_bpe_multi_50k.tiktoken"
    encoder = byte_pairs.word_encoder(ranks)
    rows = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect()
    found = by_id((row.doc_id, row.token_ids, bytes(row.decoded)) for row in rows)
    assert found == by_id((i, encoder.encode_ordinary(t), t.encode()) for i, t in texts_of(docs))


def test_near_duplicates_equal_brute_force(spark):
    base = sentence(5, 60).split()
    texts = [" ".join(base[:k] + [f"new{k}"] + base[k + 1 :]) for k in range(0, 60, 4)]
    texts += [" ".join(base), " ".join(base).upper(), sentence(6, 60), "a b", "A  b", *odd_texts()]
    shingles = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        shingles.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(shingles):
            for b, other in enumerate(shingles):
                if one and 100 * len(one & other) >= 80 * len(one | other):
                    group[a] = min(group[a], group[b])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(minhash.near_duplicates(docs).collect())
    assert found == [(n, len(s), g, g == n) for n, (s, g) in enumerate(zip(shingles, group, strict=True))]


def vectors(spark):
    points = np.random.default_rng(3).normal(size=(300, 16))
    points[200:240] = points[0] + np.random.default_rng(4).normal(size=(40, 16)) * 0.15
    points[240:250] = points[7]
    rows = [(n, x.tolist(), n % 2 if n < 200 else 0) for n, x in enumerate(points)]
    odd = [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 0), (303, [None] * 16, 0), (304, [1.0], 0)]
    odd += [(305, points[7].tolist(), None)]
    return points, spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int")


def test_near_vectors_equal_brute_force(spark):
    points, table = vectors(spark)
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    label = np.array([n % 2 if n < 200 else 0 for n in range(300)])
    linked = (units @ units.T >= 0.93) & (label[:, None] == label)
    reach = np.arange(300)
    for _ in range(50):
        reach = np.where(linked, reach, 999).min(axis=1)
    expected = [(n, int(linked[n].sum()) - 1, int(reach[n]), reach[n] == n) for n in range(300)]
    expected += [(n, 0, n, True) for n in range(300, 306)]
    assert by_id(near_vectors.near_duplicate_vectors(table, least=0.93).collect()) == expected


def test_nearest_neighbours_reach_recall(spark):
    points, table = vectors(spark)
    found = neighbours.nearest(table.where("vec_id % 10 = 0"), table, k=10).collect()
    near: dict = {}
    for row in found:
        assert row.score == pytest.approx(float(points[row.query_id] @ points[row.vec_id]))
        near.setdefault(row.query_id, set()).add(row.vec_id)
    assert sorted(near) == list(range(0, 300, 10))
    hits = 0
    for query, got in near.items():
        scores = points @ points[query]
        scores[query] = -np.inf
        hits += len(got & set(np.lexsort((np.arange(300), -scores))[:10].tolist()))
    assert hits / (10 * len(near)) >= 0.9


def test_widespread_lines_go_but_one(spark):
    rows = [(n, f"own {n}\n  Terms of use \n\nend {n}", f"s{n}") for n in range(6)]
    rows += [(10, "Terms of use", "s0"), (11, None, "s1"), (12, "", None), (13, "shared\nshared", "s1"), (14, "shared", "s2")]
    found = boilerplate.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    texts = {row.doc_id: (row.text, row.removed_lines) for row in found.collect()}
    assert texts[0] == (rows[0][1], None)
    assert all(texts[n] == (f"own {n}\n\nend {n}", [1]) for n in range(1, 6))
    assert texts[10] == ("", [0]) and texts[11] == (None, None) and texts[12] == ("", None)
    assert texts[13] == ("shared\nshared", None) and texts[14] == ("shared", None)
    again = boilerplate.remove_boilerplate(found)
    assert again.columns == found.columns and again.where("removed_lines is not null").count() == 0


def test_languages_of_mixed_texts(spark):
    rows = [(n, sentence(n, 50, "abcdefgh" if n % 2 else "stuvwxyz"), "one" if n % 2 else "two") for n in range(60)]
    model = languages.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [sentence(900, 30), sentence(901, 30, "stuvwxyz"), sentence(902, 40) + " " + sentence(903, 20, "stuvwxyz"), None, "12 !"]
    table = spark.createDataFrame(list(enumerate(tests)), "id long, text string")
    rows = table.select("id", languages.languages_of(model, F.col("text")).alias("x")).orderBy("id").collect()
    assert [row.x.language for row in rows] == ["one", "two", "one", "und", "und"]
    assert rows[2].x.score == pytest.approx(2 / 3, abs=0.05) and set(rows[2].x.shares) == {"one", "two"}


def test_texts_in_many_languages(spark):
    letters = ["abcde", "fghij", "klmno", "pqrst", "uvwxy"]
    rows = [(n, sentence(n, 50, letters[n % 5]), f"l{n % 5}") for n in range(60)]
    model = languages.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = [(n, " ".join(sentence(900 + k, 40, letters[k]) for k in range(n))) for n in (1, 3, 4, 5)]
    table = spark.createDataFrame(mixed, "id long, text string")
    for row in table.select("id", languages.languages_of(model, F.col("text")).alias("x")).collect():
        assert len(row.x.shares) == row.id and row.x.score == pytest.approx(1 / row.id, abs=0.02)


def test_toxicity_of_unseen_texts(spark):
    rows = [(n, sentence(n, 40) + (" vile" if n % 5 == 0 else "") + (" rude" if n % 10 == 0 else "")) for n in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 5 = 0) as toxic", "int(doc_id % 10 = 0) as insult")
    chain = toxicity.learn_toxicity(docs, labels, ["toxic", "insult"])
    tests = spark.createDataFrame([(1, "so VILE, " + sentence(999, 400)), (2, sentence(998, 4000)), (3, None)], "id long, text string")
    found = tests.select("id", toxicity.toxicity(chain, F.col("text")).alias("x")).orderBy("id").collect()
    assert [row.x.toxic >= 0.5 for row in found] == [True, False, False]


def test_toxicity_of_rare_words_and_unseen_forms(spark):
    # Made-up insults: no whole word is in more than four labelled texts.
    insults = [f"{stem}{ending}" for stem in ("zworgel", "knurfti", "plimpox") for ending in ("", "en", "os", "ait", "ung")]
    texts = [sentence(n, 30) + (f" {insults[n // 10 % 15]} " if n % 10 == 0 else " ") + sentence(-n, 9) for n in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    chain = toxicity.learn_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id % 10 = 0) as toxic"), ["toxic"])
    unseen = ["plimpox", "knurftien", "zworgelisch", "abcdef"]
    tests = spark.createDataFrame([(n, f"{sentence(9000 + n, 30)} {w}") for n, w in enumerate(unseen)], "id int, text string")
    found = tests.select("id", toxicity.toxicity(chain, F.col("text")).alias("x")).orderBy("id").collect()
    assert [row.x.toxic >= 0.5 for row in found] == [True, True, True, False]


def test_licence_notices(spark):
    texts = [f"{sentence(n, 30)}\n{sentence(n + 500, 20)}" for n in range(300)]
    texts[7] += "\n \nThis work is licensed under the GNU General Public License, version 3."
    texts[8] = "Released under the MIT License. " + texts[8]
    texts[9] = f"{sentence(1, 4000)}\nLicensed under CC BY-SA 4.0.\n{sentence(2, 4000)}"
    texts[10] = "Use it under the MIT License or\nlicensed under the Apache License, Version 2.0."
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id long, text string")
    found = licences.licence_notices(docs, licences.learn_licences(docs)).collect()
    places = sorted((row.doc_id, row.paragraph, row.licence) for row in found if row.doc_id != 10)
    assert places == [(7, 1, "GPL"), (8, 0, "MIT"), (9, 0, "CC-BY-SA")]
    assert [row.notice for row in found if row.doc_id == 9] == ["Licensed under CC BY-SA 4.0."]
    assert "Apache-2.0" in {row.licence for row in found if row.doc_id == 10}


# Public wordings as they stand in source files, wrapped and behind comment marks.
WRAPPED = {
    "GPL": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.""",
    "LGPL": """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.""",
    "Apache-2.0": """// Licensed under the Apache License, Version 2.0 (the "License");
// you may not use this file except in compliance with the License.
// You may obtain a copy of the License at""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction""",
    "BSD": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
}

# Public licences that the library does not list.
UNLISTED = [
    """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    """This program and the accompanying materials are made available under the
terms of the Eclipse Public License 2.0 which is available at""",
]

PROSE = """The committee met in the public library and was free to use any of the rooms.
A copy of the report, in its second version, is available to any person who asks for it,
and the members may distribute it to the following schools without charge."""


def test_wrapped_and_unlisted_licences(spark):
    notices = [*WRAPPED.values(), *UNLISTED, PROSE]
    corpus = [(n, f"{sentence(n, 40)} the of and to in a is {PROSE if n % 9 == 0 else ''}") for n in range(200)]
    model = licences.learn_licences(spark.createDataFrame(corpus, "doc_id long, text string"))
    texts = [(n, f"{sentence(n, 30)}\n\n{notice}\n\n{sentence(-n, 30)}") for n, notice in enumerate(notices)]
    # A column named like one that the search uses inside.
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 as id", "2 as picked")
    found = sorted((row.doc_id, row.paragraph, row.licence) for row in licences.licence_notices(docs, model).collect())
    assert found == [(n, 1, name) for n, name in enumerate([*WRAPPED, *["unknown"] * len(UNLISTED)])]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert token_counts.count_tokens(none, "byte_bpe_50k.json").count() == 0
    assert packing.pack_documents(none).count() == 0
    assert byte_pairs.encode(none, "byte_bpe_multi_50k.tiktoken").count() == 0
    assert minhash.near_duplicates(none).count() == 0
    assert boilerplate.remove_boilerplate(none).count() == 0
    assert none.select(languages.languages_of(languages.learn_languages(none), F.col("text"))).count() == 0
    assert licences.licence_notices(none, licences.learn_licences(none)).count() == 0
    labels = none.selectExpr("doc_id", "1 as toxic")
    chain = toxicity.learn_toxicity(none, labels, ["toxic"])
    assert none.select(toxicity.toxicity(chain, F.col("text"))).count() == 0
    vectors = none.selectExpr("doc_id as vec_id", "array(1.0D) as embedding", "1 as label")
    assert near_vectors.near_duplicate_vectors(vectors).count() == 0
    assert neighbours.nearest(vectors, vectors).count() == 0


def test_few_vectors_are_all_neighbours(spark):
    _, table = vectors(spark)
    few = table.where("vec_id < 16")
    found = neighbours.nearest(few, few).groupBy("query_id").count().collect()
    assert [row["count"] for row in found] == [15] * 16
