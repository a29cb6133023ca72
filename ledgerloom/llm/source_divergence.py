"""How far the sources of a language differ in their choice of words.

Every source gives each word a share that depends only on how often the source
uses it. So two sources need not be compared word by word. For each source and
count, the words with that count are kept as a set of bits. The intersection of
two such sets, by AND and a count of bits, says how many words have this count
in one source and that count in the other, and all of them add the same
difference. Words that a source lacks are the complement of its sets.

Words of a language are numbered within segments, so that no task holds a whole
vocabulary, and many sources are compared in tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.word_hashes import slices_by_bytes, span_hashes, text_bytes, word_spans
from ledgerloom.sources.storage import saved
from ledgerloom.sources.tables import read_table

# A language keeps the words found in so many of its documents.
LEAST_DOCUMENTS = 30

# Added to every count, so that absent words have a share too.
SMOOTHING = 5

TELLING_WORDS = 50

SEGMENT_WORDS = 8192
TILE_SOURCES = 32
SLICE_BYTES = 8 << 20

# ASCII bytes other than letters separate words.
_NOT_LETTERS = np.zeros(256, bool)
_NOT_LETTERS[:128] = [not chr(b).isalpha() for b in range(128)]

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _spelled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words at these places, A-Z lower-cased."""
    lengths = ends - starts
    offsets = np.append(0, np.cumsum(lengths))
    chosen = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(_LOWER[data[chosen]]))


def _count_slice(part: pa.RecordBatch) -> pa.RecordBatch:
    """(lang, source, word, n, documents) for the texts of one slice."""
    data, offsets = text_bytes(part.column("text"))
    starts, ends = word_spans(data, offsets, _NOT_LETTERS)
    _, first, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    size = max(1, len(first))
    doc = np.repeat(np.arange(part.num_rows), np.diff(np.searchsorted(starts, offsets)))
    in_doc, repeats = np.unique(doc * size + word, return_counts=True)
    labels = [part.column(c).dictionary_encode() for c in ("lang", "source")]
    codes = [label.indices.to_numpy().astype(np.int64) for label in labels]
    group = codes[0] * len(labels[1].dictionary) + codes[1]
    found, place = np.unique(group[in_doc // size] * size + in_doc % size, return_inverse=True)
    group = found // size
    return pa.RecordBatch.from_arrays(
        [
            labels[0].dictionary.take(pa.array(group // max(1, len(labels[1].dictionary)))),
            labels[1].dictionary.take(pa.array(group % max(1, len(labels[1].dictionary)))),
            _spelled(data, starts[first], ends[first]).take(pa.array(found % size)),
            pa.array(np.bincount(place, repeats, len(found)).astype(np.int64)),
            pa.array(np.bincount(place, minlength=len(found)).astype(np.int64)),
        ],
        ["lang", "source", "word", "n", "documents"],
    )


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, word, n, documents): how often each source uses a word, and in how many documents.

    ``docs`` has columns lang, source and text, none null.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "text", SLICE_BYTES):
                yield _count_slice(part)

    rows = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, word string, n long, documents long")
    return rows.groupBy("lang", "source", "word").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def share(count: Column, total: Column, words: Column) -> Column:
    """1 + floor(10^9 (count + 5) / (total + 5 words)), in two steps so that no product overflows."""
    scaled = F.lit(31_250) * (count + SMOOTHING)
    whole = total + SMOOTHING * words
    return F.lit(1) + F.lit(32_000) * _div(scaled, whole) + _div(F.lit(32_000) * (scaled % whole), whole)


def level_sets(counts: DataFrame) -> DataFrame:
    """The words of each source by their count, as sets of bits.

    ``counts`` has lang, segment, number (of the word in its segment), source
    and p. Words with the same count have the same share p. A set is cut into
    runs of 64 words, and empty runs are left out: (lang, segment, source, p, run, bits).
    """
    run = F.floor(F.col("number") / 64).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("number") % 64).cast("int"))
    return counts.groupBy("lang", "segment", "source", "p", run.alias("run")).agg(F.bit_or(bit).alias("bits"))


def _joint(a: dict[str, np.ndarray], b: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shares in both sources, and the number of words, of every pair of sets in the same run."""
    first, last = np.searchsorted(b["run"], a["run"]), np.searchsorted(b["run"], a["run"], "right")
    sizes = last - first
    left = np.repeat(np.arange(len(sizes)), sizes)
    right = np.arange(sizes.sum()) + np.repeat(first - np.append(0, np.cumsum(sizes))[:-1], sizes)
    words = np.bitwise_count(a["bits"][left] & b["bits"][right]).astype(np.int64)
    return a["p"][left], b["p"][right], words


def _difference(a: dict[str, np.ndarray], b: dict[str, np.ndarray], words: int) -> int:
    """The summed difference of shares over the ``words`` words of a segment."""
    p, q, both = _joint(a, b)
    # Words that only one source has, and words that neither has, follow from the sizes of the sets.
    only_a, only_b, neither = abs(a["p"] - b["absent"]), abs(b["p"] - a["absent"]), abs(a["absent"] - b["absent"])
    joint = both * (abs(p - q) - abs(p - b["absent"]) - abs(q - a["absent"]) + neither)
    left = words - a["size"].sum() - b["size"].sum()
    return int(joint.sum() + (a["size"] * only_a).sum() + (b["size"] * only_b).sum() + left * neither)


def source_distances(sets: DataFrame, groups: DataFrame, segments: DataFrame) -> DataFrame:
    """(lang, source, item, value): the summed difference of shares of every two sources of a language.

    ``groups`` has every lang and source with absent, the share of a word that
    the source lacks; ``segments`` the number of words of each (lang, segment).
    """
    tiles = groups.groupBy("lang").agg((1 + F.floor(F.count(F.lit(1)) / TILE_SOURCES)).cast("int").alias("_tiles"))
    own = F.pmod(F.xxhash64("source"), F.col("_tiles")).cast("int")
    placed = groups.join(tiles, "lang").withColumn("tile", own).join(segments, "lang")
    # A source without words in a segment still has a row there, with an empty set.
    rows = placed.join(sets, ["lang", "segment", "source"], "left")
    others = F.transform(F.sequence(F.lit(0), F.col("_tiles") - 1), lambda t: F.struct(F.least("tile", t).alias("a"), F.greatest("tile", t).alias("b")))
    tiled = rows.select("lang", "segment", "words", "source", "tile", "absent", "p", "run", "bits", F.explode(others).alias("pair"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("source", "ascending"), ("run", "ascending")])
        lang, words, pair = (table.column(c)[0].as_py() for c in ("lang", "words", "pair"))
        names = table.column("source").combine_chunks().dictionary_encode()
        code = names.indices.to_numpy()
        held = []
        for k, name in enumerate(names.dictionary.to_pylist()):
            start, end = np.searchsorted(code, [k, k + 1])
            part = table.slice(start, end - start)
            filled = part.filter(part.column("bits").is_valid())
            own = {c: filled.column(c).to_numpy() for c in ("run", "bits", "p")}
            own["size"] = np.bitwise_count(own["bits"].astype(np.int64).view(np.uint64)).astype(np.int64)
            own["bits"] = own["bits"].astype(np.int64).view(np.uint64)
            own["absent"] = part.column("absent")[0].as_py()
            held.append((name, part.column("tile")[0].as_py(), own))
        out = []
        for k, (name, tile, a) in enumerate(held):
            for other, other_tile, b in held[k + 1 :]:
                if {tile, other_tile} == {pair["a"], pair["b"]}:
                    value = _difference(a, b, words)
                    out += [(lang, name, other, value), (lang, other, name, value)]
        columns = list(zip(*out)) or [()] * 4
        kinds = (pa.string(), pa.string(), pa.string(), pa.int64())
        return pa.Table.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["lang", "source", "item", "value"])

    parts = tiled.groupBy("lang", "segment", "pair").applyInArrow(compare, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def divergence(
    docs: DataFrame,
    least_documents: int = LEAST_DOCUMENTS,
    telling: int = TELLING_WORDS,
    lang_column: str = "lang",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """How the sources of each language differ: (lang, source, part, item, value, rank).

    Part ``pair`` compares a source with every other source of its language:
    the difference of their shares, summed over the language's words. Part
    ``term`` lists the ``telling`` words that a source uses most above its
    language's share. A language's words are those in at least
    ``least_documents`` of its documents; without any, all pairs have value 0.
    Null in a column counts as an empty string. Repeated rows count each time,
    an empty table gives no rows, and other columns do not matter.
    """
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang_column, "lang"), (source_column, "source"), (text_column, "text"))]
    rows = docs.select(*filled)

    counts = saved(word_counts(rows), "word-counts")
    by_word = counts.groupBy("lang", "word").agg(F.sum("n").alias("all_n"), F.sum("documents").alias("_documents"))
    by_word = saved(by_word.where(F.col("_documents") >= least_documents).drop("_documents"), "kept-words")
    sizes = by_word.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("all_n").alias("all_total"))
    segment = F.pmod(F.xxhash64("word"), F.lit(1 + by_word.count() // SEGMENT_WORDS)).cast("int")
    # Words of similar frequency stand side by side, so their counts repeat and fill few sets.
    in_segment = Window.partitionBy("lang", "segment").orderBy(F.desc("all_n"), "word")
    words = by_word.withColumn("segment", segment).withColumn("number", F.row_number().over(in_segment) - 1)
    used = counts.drop("documents").join(words, ["lang", "word"])
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    total, kept = F.coalesce("total", F.lit(0)), F.coalesce("kept", F.lit(0))
    absent = F.when(kept > 0, share(F.lit(0), total, F.greatest(kept, F.lit(1))))
    groups = saved(groups.select("lang", "source", total.alias("total"), absent.alias("absent")), "divergence-groups")
    used = used.join(groups, ["lang", "source"]).join(sizes, "lang")
    used = saved(used.withColumn("p", share(F.col("n"), F.col("total"), F.col("kept"))), "divergence-shares")

    segments = words.groupBy("lang", "segment").agg(F.count(F.lit(1)).alias("words"))
    distances = source_distances(level_sets(used), groups.drop("total"), segments)
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source != item")
    pairs = pairs.join(distances, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0)))
    above = F.col("p") - share(F.col("all_n"), F.col("all_total"), F.col("kept"))
    terms = used.select("lang", "source", F.col("word").alias("item"), above.alias("value")).where("value > 0")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = [part.withColumn("rank", rank).withColumn("part", F.lit(name)) for part, name in ((pairs, "pair"), (terms, "term"))]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= telling)).select("lang", "source", "part", "item", "value", "rank")


def document_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the sources of the documents differ in their words, within each language."""
    return divergence(read_table(spark, sf_dir, "documents"))
