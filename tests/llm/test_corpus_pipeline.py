"""The stages from raw documents to packed sequences, on made-up texts and odd rows."""

import random

import pytest

import corpus_pipeline
from tests.helpers import write_tables

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id int, removed_lines int"


def sentence(seed: int, words: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Clean texts, a fifth of them with a made-up insult, and odd rows behind them."""
    texts = {n: sentence(n) + (" zworgel" if n % 5 == 0 else "") for n in range(200)}
    texts |= {300: None, 301: "", 302: "12 !", 303: texts[1], 304: texts[1] + " more", 305: sentence(305, 9_000)}
    texts |= {310 + n: f"{sentence(310 + n)}\nTerms of use" for n in range(6)}
    rows = [(n, text, "en", f"s{n % 7}", len(text or ""), 1, 2) for n, text in texts.items()]
    docs = spark.createDataFrame([*rows, rows[2], (None, "no id " + sentence(400), None, None, None, None, None)], DOCS)
    labels = docs.where("doc_id < 200").selectExpr("doc_id", "1 as quality", "int(doc_id % 5 = 0) as toxic")
    return write_tables(spark, str(tmp_path_factory.mktemp("corpus")), documents=docs, labels=labels), docs


def ids(docs) -> list:
    return sorted((row.doc_id for row in docs.select("doc_id").collect()), key=lambda n: (n is None, n or 0))


def test_stages_keep_clean_documents(spark, tables):
    folder, docs = tables
    clean = [n for n in range(200) if n % 5]

    kept = corpus_pipeline.without_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    assert [n for n in ids(kept) if n is not None and n < 200] == sorted([*clean, 2])
    assert {300, 301, 302, 305, None} <= set(ids(kept))

    kept = corpus_pipeline.in_known_language(spark, docs, folder)
    assert kept.columns == docs.columns
    assert set(ids(docs)) - set(ids(kept)) == {300, 301, 302}

    kept = corpus_pipeline.without_boilerplate(spark, docs, folder)
    assert kept.columns == docs.columns and ids(kept) == ids(docs)
    assert kept.where("text like '%Terms of use'").count() == 1

    kept = corpus_pipeline.without_near_copies(spark, docs, folder)
    assert kept.columns == docs.columns
    assert ids(kept) == sorted([n for n in {*ids(docs)} - {303, 304} if n is not None]) + [None]


def test_all_stages(spark, tables):
    folder, _ = tables
    packed = corpus_pipeline.run(spark, folder)
    expected = {n for n in range(200) if n % 5} | {305, None} | {310 + n for n in range(6)}
    assert set(ids(packed)) == expected


def test_stages_on_an_empty_table(spark, tables):
    folder, docs = tables
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
