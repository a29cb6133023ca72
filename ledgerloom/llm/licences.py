"""Licence notices in texts, by a trained paragraph classifier and known wordings.

A passage is described by which word pairs and triples of known notices it holds.
It spans all lines of a paragraph on which known triples follow closely, so a notice
may be wrapped, and common wording elsewhere in a long text adds nothing. Two kinds of
logistic regression read that: one says whether it states a licence at all, and one for
each licence family says which. They are trained on known notices, cut and set in
paragraphs of the corpus, against paragraphs of the corpus alone.

How far the first one can be trusted is fitted on families that it was not
trained on, so it also answers for licences that nobody listed. A family is
reported when the passage holds most of one of its wordings. What reads like
a licence but matches no wording is reported as ``unknown``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.linear import fit_logistic, logistic
from ledgerloom.llm.sparse_linear import TermTable, Texts, fit_terms, sums
from ledgerloom.llm.word_hashes import PUNCTUATION, mix, slices_by_bytes, span_hashes, text_bytes, word_hashes, word_spans
from ledgerloom.sources.tables import read_table

UNKNOWN = "unknown"

# Wordings of common public licences: short references, standard headers, and passages of the licence texts.
NOTICES = {
    "AGPL": [
        "licensed under the GNU Affero General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
        "as published by the Free Software Foundation",
        "GNU Affero General Public License Version 3, 19 November 2007",
    ],
    "Apache-2.0": [
        "licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004",
    ],
    "BSD": [
        "released under the BSD License",
        "redistribution and use in source and binary forms, with or without modification, are permitted",
        "redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer",
        "this software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties",
    ],
    "CC-BY": ["licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC": [
        "licensed under CC BY-NC 4.0",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-SA": [
        "licensed under CC BY-SA 4.0",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0": ["released under CC0 1.0", "dedicated to the public domain under CC0 1.0 Universal"],
    "GPL": [
        "licensed under the GNU General Public License, version 2",
        "licensed under the GNU General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation",
        "GNU General Public License Version 2, June 1991",
        "GNU General Public License Version 3, 29 June 2007",
    ],
    "LGPL": [
        "licensed under the GNU Lesser General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
        "as published by the Free Software Foundation",
        "GNU Lesser General Public License Version 3, 29 June 2007",
    ],
    "MIT": [
        "released under the MIT License",
        "licensed under the MIT License",
        "permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software",
        "the software is provided \"as is\", without warranty of any kind, express or implied",
    ],
    "MPL-2.0": [
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "licensed under the Mozilla Public License, version 2.0",
        "Mozilla Public License Version 2.0",
    ],
}

# Documents whose paragraphs serve as counterexamples, and how many of these paragraphs, at most.
TRAINING_DOCUMENTS = 1_000
TRAINING_PARAGRAPHS = 6_000

VARIANTS = 40
MIN_SIMILARITY = 0.6
SLICE_BYTES = 1 << 19

# Known triples that begin at most so many words apart belong to one passage.
MOST_BETWEEN = 20

# Bits for the number of a known term next to the number of its part of the text.
TERM_BITS = 20


class LicenceModel(NamedTuple):
    families: list[str]
    any_licence: np.ndarray  # a weight for each known term; the last one is the intercept
    weights: np.ndarray  # the same for each family, one column each
    trust: np.ndarray  # slope and intercept that turn the first score into a chance


class Wordings(NamedTuple):
    terms: np.ndarray  # every word pair and triple of the known notices, sorted
    notices: list[tuple[str, np.ndarray]]  # family and word hashes
    triples: list[np.ndarray]  # for each notice, which terms are its triples


def runs_of_words(words: np.ndarray, paragraph: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs and triples of words that lie inside one paragraph, each with the place of its first word."""
    places, run = np.arange(len(words)), words
    for size in (1, 2):
        run = mix(run[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[size:])
        inside = paragraph[size:] == paragraph[: len(run)]
        yield run[inside], places[: len(run)][inside]


def known_wordings() -> Wordings:
    """The notices and their terms."""
    notices = [(family, notice) for family, all_notices in sorted(NOTICES.items()) for notice in all_notices]
    words, bounds = word_hashes(pa.array([notice for _, notice in notices]), PUNCTUATION)
    parts = [words[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    runs = [[run for run, _ in runs_of_words(part, np.zeros(len(part)))] for part in parts]
    terms = np.unique(np.concatenate([run for each in runs for run in each]))
    triples = [np.unique(np.searchsorted(terms, each[1])) for each in runs]
    return Wordings(terms, [(family, part) for (family, _), part in zip(notices, parts, strict=True)], triples)


def found_in_known(run: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are known terms, and the number of each term found."""
    at = np.minimum(np.searchsorted(known, run), len(known) - 1)
    hit = known[at] == run
    return hit, at[hit]


def known_terms(words: np.ndarray, part: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Part and number of each known term that a part of the words holds, in order."""
    found = []
    for run, places in runs_of_words(words, part):
        hit, numbers = found_in_known(run, known)
        found.append(part[places[hit]].astype(np.int64) << TERM_BITS | numbers)
    both = np.unique(np.concatenate(found))
    return both >> TERM_BITS, both & ((1 << TERM_BITS) - 1)


def known_passages(words: np.ndarray, paragraph: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of each run of words in which known triples follow closely."""
    *_, (run, places) = runs_of_words(words, paragraph)
    begins = places[found_in_known(run, known)[0]]
    parted = (np.diff(begins) > MOST_BETWEEN) | (np.diff(paragraph[begins]) > 0)
    return begins[np.append(True, parted)[: len(begins)]], begins[np.append(parted, True)[: len(begins)]] + 3


def paragraphs_of(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and paragraph of each word; lines without a word, and ends of texts, part paragraphs."""
    doc = np.searchsorted(offsets, starts, "right") - 1
    line = np.searchsorted(np.flatnonzero(data == 0x0A), starts)
    parted = (np.diff(line) > 1) | (np.diff(doc) > 0)
    return doc, np.append(np.zeros(min(1, len(starts)), np.int64), np.cumsum(parted))


def similarity(held: np.ndarray, family: str, known: Wordings) -> float:
    """The largest share of a notice's triples among the terms that a text holds."""
    own = [triples for (name, _), triples in zip(known.notices, known.triples, strict=True) if name == family]
    return max(float(np.isin(triples, held).mean()) for triples in own)


def fit_licences(corpus: list[np.ndarray]) -> LicenceModel:
    """Train on the known notices against corpus paragraphs, each given by the known terms it holds."""
    known = known_wordings()
    families = sorted(NOTICES)
    random = np.random.default_rng(11)
    corpus = [held for held in corpus if max(similarity(held, f, known) for f in families) < MIN_SIMILARITY]
    around = corpus or [np.zeros(0, np.int64)]
    # A small corpus is repeated, so that notices never outnumber the counterexamples.
    repeated = max(0, VARIANTS * len(known.notices) - len(corpus))
    texts = corpus + [around[n] for n in random.integers(len(around), size=repeated)]
    label = [-1] * len(texts)
    for family, notice in known.notices:
        for variant in range(VARIANTS):
            words = notice[random.random(len(notice)) > 0.08 * (variant % 3)]
            _, held = known_terms(words, np.zeros(len(words), np.int64), known.terms)
            texts.append(np.union1d(held, around[random.integers(len(around))]))
            label.append(families.index(family))
    label = np.array(label)
    bounds = np.append(0, np.cumsum([len(held) for held in texts]))
    table = TermTable(Texts(np.concatenate(texts).astype(np.int32), bounds))
    nothing_else = np.zeros((len(texts), 0))

    def fit(positive: np.ndarray, used: np.ndarray) -> np.ndarray:
        fitted = fit_terms(table, nothing_else, positive, used)
        return np.append(fitted.terms[: len(known.terms)], fitted.others).astype(np.float64)

    every = np.ones(len(texts), bool)
    # Each family is scored by a model that never saw it, and so is a share of the corpus.
    left_out = np.where(label >= 0, label, random.integers(len(families), size=len(texts)))
    scores = np.zeros(len(texts))
    for number in range(len(families)):
        weights = fit(label >= 0, left_out != number)
        own = table.by_text(weights[table.terms]) + weights[-1]
        scores[left_out == number] = own[left_out == number]
    trust = fit_logistic(scores[:, None], label >= 0, ridge=0.05)
    each = np.column_stack([fit(label == number, every) for number in range(len(families))])
    return LicenceModel(families, fit(label >= 0, every), each, trust)


def learn_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> LicenceModel:
    """Train with counterexamples from a bounded number of documents, picked by a hash of their id.

    Only the numbers of known terms leave the tasks, so long texts take no more
    of the driver than short ones.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    order = F.xxhash64("id")
    picked = rows.where("id is not null").select("id").orderBy(order, "id").limit(TRAINING_DOCUMENTS).distinct()
    terms = known_wordings().terms

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "text", SLICE_BYTES):
                data, offsets = text_bytes(part.column("text"))
                starts, ends = word_spans(data, offsets, PUNCTUATION)
                doc, paragraph = paragraphs_of(data, offsets, starts)
                places, numbers = known_terms(span_hashes(data, starts, ends), paragraph, terms)
                every, first = np.unique(paragraph, return_index=True)
                bounds = np.append(np.searchsorted(places, every), len(places)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(numbers, pa.int64()))
                ids = part.column("id").take(pa.array(doc[first]))
                yield pa.RecordBatch.from_arrays([ids, pa.array(every, pa.int64()), lists], ["id", "paragraph", "held"])

    schema = T.StructType([rows.schema["id"]]).add("paragraph", T.LongType()).add("held", T.ArrayType(T.LongType()))
    sample = rows.join(F.broadcast(picked), "id", "left_semi").mapInArrow(held, schema)
    sample = sample.orderBy(F.xxhash64("held", "id"), "held").limit(TRAINING_PARAGRAPHS).select("held")
    return fit_licences([np.array(row.held, np.int64) for row in sample.collect()])


def licence_notices(
    docs: DataFrame, model: LicenceModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """A row for each licence that a passage of ``docs`` states.

    Lines without a letter or digit part paragraphs, so a notice may be wrapped.
    Gives (id, paragraph, licence, chance, similarity, notice): the position of
    the paragraph from 0, the licence family or ``unknown``, the chance that
    the passage states a licence, the share of the known wording found, and the
    lines that the passage lies on. Null and empty
    texts give no rows, repeated rows each give theirs, other columns are left
    out, and an empty table gives an empty result.
    """
    known = known_wordings()
    schema = T.StructType(
        [
            docs.select(F.col(id_column).alias("id")).schema["id"],
            T.StructField("paragraph", T.IntegerType()),
            T.StructField("licence", T.StringType()),
            T.StructField("chance", T.DoubleType()),
            T.StructField("similarity", T.DoubleType()),
            T.StructField("notice", T.StringType()),
        ]
    )

    def licences_of(held: np.ndarray) -> list[tuple[str, float]]:
        """The likely families whose wording the passage holds, or ``unknown``.

        A family counts only for wording that no closer match explains: the
        lesser licence's header also holds most of the general one's.
        """
        scores = model.weights[held].sum(axis=0) + model.weights[-1]
        likely = [model.families[n] for n in np.flatnonzero((scores >= 0) | (scores == scores.max()))]
        alike = sorted(((similarity(held, name, known), name) for name in likely), reverse=True)
        found, explained = [], np.zeros(0, np.int64)
        for share, name in alike:
            own = [triples for (family, _), triples in zip(known.notices, known.triples, strict=True) if family == name]
            own = np.intersect1d(np.concatenate(own), held)
            if share >= MIN_SIMILARITY and not np.isin(own, explained).all():
                found.append((name, share))
                explained = np.union1d(explained, own)
        return found or [(UNKNOWN, alike[0][0])]

    def found_in(texts: pa.Array) -> Iterator[tuple]:
        data, offsets = text_bytes(texts)
        starts, ends = word_spans(data, offsets, PUNCTUATION)
        doc, paragraph = paragraphs_of(data, offsets, starts)
        words = span_hashes(data, starts, ends)
        firsts, lasts = known_passages(words, paragraph, known.terms)
        sizes = lasts - firsts
        passage = np.repeat(np.arange(len(firsts)), sizes)
        inside = np.arange(len(passage)) + np.repeat(firsts - np.cumsum(sizes) + sizes, sizes)
        places, numbers = known_terms(words[inside], passage, known.terms)
        bounds = np.searchsorted(places, np.arange(len(firsts) + 1))
        scores = sums(model.any_licence[numbers], bounds) + model.any_licence[-1]
        chance = logistic(scores * model.trust[0] + model.trust[1])
        breaks = np.flatnonzero(data == 0x0A)
        for at in np.flatnonzero(chance >= 0.5).tolist():
            row = int(doc[firsts[at]])
            position = int(paragraph[firsts[at]] - paragraph[np.searchsorted(starts, offsets[row])])
            before, after = np.searchsorted(breaks, [starts[firsts[at]], ends[lasts[at] - 1]])
            left = max(offsets[row], breaks[before - 1] + 1 if before else 0)
            right = min(offsets[row + 1], breaks[after] if after < len(breaks) else len(data))
            notice = data[left:right].tobytes().decode()
            for name, alike in licences_of(numbers[bounds[at] : bounds[at + 1]]):
                yield row, position, name, float(chance[at]), alike, notice

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "text", SLICE_BYTES):
                columns = list(zip(*found_in(part.column("text")), strict=True)) or [()] * 6
                kinds = [pa.int32(), pa.string(), pa.float64(), pa.float64(), pa.string()]
                ids = part.column("id").take(pa.array(columns[0], pa.int64()))
                rest = [pa.array(values, kind) for values, kind in zip(columns[1:], kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([ids, *rest], schema.names)

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(find, schema).withColumnRenamed("id", id_column)


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every licence that the documents state."""
    docs = read_table(spark, sf_dir, "documents")
    return licence_notices(docs, learn_licences(docs))
