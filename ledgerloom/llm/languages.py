"""Language identification for texts that may mix languages.

Spark counts letter sequences by language over all labelled texts. A text is
then explained as a mixture: each word comes from one of its languages, and
expectation-maximisation estimates the share of each. A text gets the set of
languages whose likelihood, less a penalty for every language, is highest, so a
few unusual words do not add a language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.word_hashes import slices_by_bytes, text_bytes
from ledgerloom.sources.tables import read_table

UNKNOWN = "und"
GRAM_BITS = 15
SMOOTHING = 0.5
ROUNDS = 10

# What another language must add to the log-likelihood, times the log of the number of words.
PENALTY = 3.0

SLICE_BYTES = 1 << 18

# A-Z in lower case; every other ASCII byte but a-z as a space.
_FOLDED = np.full(256, 0x20, np.uint32)
_FOLDED[0x61:0x7B] = _FOLDED[0x41:0x5B] = np.arange(0x61, 0x7B)
_FOLDED[0x80:] = np.arange(0x80, 0x100)


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # log-probability of each letter sequence, a column for each language


def letter_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Three-byte sequences of all words, where each word begins, and each text's first word.

    A sequence may start or end with the space around the word.
    """
    end, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    spaced = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), end, space)
    data, offsets = text_bytes(spaced)
    data = np.concatenate([[np.uint32(0x20)], _FOLDED[data], [np.uint32(0x20)]])
    inside = data != 0x20
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])  # of the space before each word
    ends = np.flatnonzero(inside[:-1] & ~inside[1:])
    grams = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    grams = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    places = np.arange(lengths.sum()) + np.repeat(starts - first, lengths)
    return grams[places], first, np.searchsorted(starts, offsets)


def learn_languages(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Count the letter sequences of each language over all rows with a language.

    Rows without a language or text are passed over. Without any labelled row
    the model knows no language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices_by_bytes(batch, "text", SLICE_BYTES):
                for language in part.column("language").unique().to_pylist():
                    some = part.filter(pc.equal(part.column("language"), language))
                    grams, _, _ = letter_grams(some.column("text"))
                    found = np.bincount(grams, minlength=1 << GRAM_BITS)
                    totals[language] = totals.get(language, 0) + found
        for language, found in totals.items():
            grams = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(grams), pa.string()), pa.array(grams), pa.array(found[grams])],
                ["language", "gram", "count"],
            )

    labelled = docs.select(F.col(text_column).alias("text"), F.col(language_column).cast("string").alias("language"))
    counts = labelled.where("text is not null and language is not null").mapInArrow(
        count, "language string, gram long, count long"
    )
    # A row for each language and letter sequence at most.
    table = counts.groupBy("language", "gram").agg(F.sum("count").alias("count")).toArrow()
    languages = sorted(pc.unique(table.column("language")).to_pylist())
    totals = np.full((1 << GRAM_BITS, len(languages)), SMOOTHING)
    column = pc.index_in(table.column("language"), pa.array(languages, pa.string())).to_numpy()
    totals[table.column("gram").to_numpy(), column] += table.column("count").to_numpy()
    return LanguageModel(languages, np.log(totals / totals.sum(axis=0)).astype(np.float32))


def mixture(likelihood: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Share of each allowed language in each text, and the log-likelihood of the text.

    ``likelihood`` has a row for each word; ``first`` is each text's first word.
    """
    words = np.diff(first, append=len(likelihood))
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        joint = likelihood * np.repeat(shares, words, axis=0)
        joint /= joint.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(joint, first) / words[:, None]
    joint = (likelihood * np.repeat(shares, words, axis=0)).sum(axis=1)
    return shares, np.add.reduceat(np.log(joint), first)


def language_shares(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Share of each language in each text; zero for languages outside the text's set."""
    grams, starts, bounds = letter_grams(texts)
    chosen = np.zeros((len(texts), len(model.languages)))
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled) == 0 or not model.languages:
        return chosen
    first, words = bounds[filled], np.diff(bounds)[filled]
    logs = np.add.reduceat(model.weights[grams], starts).astype(np.float64)
    # No word counts as less likely than e^-30 times its best language, so that no logarithm is of zero.
    likelihood = np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), -30))
    shares, _ = mixture(likelihood, first, np.ones((len(filled), len(model.languages))))
    place = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
    best = np.full(len(filled), -np.inf)
    for size in range(1, len(model.languages) + 1):
        penalty = PENALTY * size * np.log(words + 1)
        # No log-likelihood exceeds 0, so where the penalty alone is too much, no larger set can win.
        still = np.flatnonzero(-penalty > best)
        if len(still) == 0:
            break
        inside = np.repeat(-penalty > best, words)
        starts = np.cumsum(words[still]) - words[still]
        part, value = mixture(likelihood[inside], starts, (place[still] < size).astype(float))
        value -= penalty[still]
        better = value > best[still]
        best[still[better]] = value[better]
        chosen[filled[still[better]]] = part[better]
    return chosen


def languages_of(model: LanguageModel, text: Column) -> Column:
    """The languages of a text, as a struct of (language, score, shares).

    ``language`` is the one with the largest share of the text's words and
    ``score`` that share; ``shares`` maps each language of the text to its
    share. A text that is null or has no letter gives ``und``, a score of 0 and
    an empty map, as does every text if the model knows no language. Equal
    texts get equal results.
    """
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    @F.arrow_udf("struct<language: string, score: double, shares: map<string, double>>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([batch], ["text"])
            found = [language_shares(part.column("text"), model) for part in slices_by_bytes(texts, "text", SLICE_BYTES)]
            found = np.concatenate([np.zeros((0, len(model.languages))), *found])
            score = found.max(axis=1, initial=0)
            top = np.where(score > 0, found.argmax(axis=1) if model.languages else 0, len(model.languages))
            shares = [[(names[k], row[k]) for k in np.flatnonzero(row)] for row in found]
            yield pa.StructArray.from_arrays(
                [pa.array(names[top], pa.string()), pa.array(score), pa.array(shares, pa.map_(pa.string(), pa.float64()))],
                ["language", "score", "shares"],
            )

    text = text.cast("string")
    return identify(F.when(text.rlike(r"\p{L}"), text))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled documents."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = languages_of(learn_languages(docs.where(~held_out)), F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.shares"
    )
