"""Ranked lexical search by a term-partitioned index that items pass through in stages.

The lists of a term (which documents hold it, how often) belong to one owner.
Owners are ordered from the rarest terms to the commonest. Items travel from
owner to owner, and each adds its terms' contributions to the scores of the
documents that an item has gathered so far. Only documents that can still reach
an item's best ones travel on, so what moves stays small while the common terms,
which hardly matter, come last. Scores are whole numbers, so the order of
additions does not change them.

All documents are split into blocks, and a list into a part for each block.
So a common term is shared out over all tasks, and no task sees more than one
block's documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.word_hashes import PUNCTUATION, slices_by_bytes, word_hashes
from ledgerloom.sources.storage import saved
from ledgerloom.sources.tables import read_table

BEST = 10

# An owner has the terms found in up to this share of the documents, and no earlier owner's.
OWNERS = (1 / 256, 1 / 16, 1.0)

BLOCK_DOCUMENTS = 8192
SLICE_BYTES = 1 << 20

# Items searched at once, and their text. More are searched in several passes over the documents.
PASS_ITEMS = 4096
PASS_BYTES = 16 << 20

# In place of a term: the row that lists a block's documents and their lengths.
DOCUMENTS = -1

# No occurrence count adds this much, times a term's weight, to a score.
MOST_ADDED = 1_000_000

LISTS = "block long, term int, documents long, occurrences long, docs binary, counts binary"
SCORES = "block long, item int, docs binary, scores binary"
RESULTS = "item int, doc long, score long"


class Query(NamedTuple):
    """The terms of an item with one owner, each with its weight times its repeats, and what later owners can add."""

    terms: list[tuple[int, int]]
    later: int


def _row(block: int, term: int, docs: np.ndarray, counts: np.ndarray) -> tuple:
    return block, term, int(np.count_nonzero(counts)), int(counts.sum()), docs.tobytes(), counts.astype(np.uint32).tobytes()


def term_lists(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """For every block and term: its documents, as places in the block, and its occurrences in each.

    ``docs`` has columns doc (long) and text. A term is a place in ``vocabulary``, the sorted hashes.
    """

    def rows(block: int, ids: list[np.ndarray], lengths: list[np.ndarray], found: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        terms = keys // BLOCK_DOCUMENTS
        starts = np.flatnonzero(np.diff(terms, prepend=-1))
        places = (keys % BLOCK_DOCUMENTS).astype(np.uint16)
        out = [_row(block, DOCUMENTS, np.concatenate(ids), np.concatenate(lengths))]
        out += [_row(block, int(terms[a]), places[a:b], counts[a:b]) for a, b in zip(starts, [*starts[1:], len(keys)])]
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
            ["block", "term", "documents", "occurrences", "docs", "counts"],
        )

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = TaskContext.get().partitionId() << 32, 0
        ids, lengths, found = [], [], []
        for batch in batches:
            for part in slices_by_bytes(batch, "text", SLICE_BYTES):
                for start in range(0, part.num_rows, BLOCK_DOCUMENTS):
                    rest = part.slice(start, BLOCK_DOCUMENTS)
                    if held + rest.num_rows > BLOCK_DOCUMENTS:
                        yield rows(block, ids, lengths, found)
                        block, held, ids, lengths, found = block + 1, 0, [], [], []
                    words, bounds = word_hashes(rest.column("text"), PUNCTUATION)
                    sizes = np.diff(bounds)
                    term = np.minimum(np.searchsorted(vocabulary, words), max(len(vocabulary) - 1, 0))
                    known = vocabulary[term] == words if len(vocabulary) else np.zeros(len(words), bool)
                    doc = np.repeat(np.arange(held, held + rest.num_rows), sizes)
                    found.append(np.unique(term[known] * BLOCK_DOCUMENTS + doc[known], return_counts=True))
                    ids.append(rest.column("doc").to_numpy(zero_copy_only=False).astype(np.int64))
                    lengths.append(sizes)
                    held += rest.num_rows
        if held:
            yield rows(block, ids, lengths, found)

    return docs.mapInArrow(index, LISTS)


def queries_by_owner(items: Sequence[np.ndarray], vocabulary: np.ndarray, found_in: np.ndarray, documents: int) -> tuple[np.ndarray, list[list[Query]]]:
    """The owner of each term, and for each owner the part of every item that it scores."""
    owner = np.searchsorted(np.array(OWNERS[:-1]) * documents, found_in)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in found_in]
    stages: list[list[Query]] = [[] for _ in OWNERS]
    for words in items:
        terms, repeats = np.unique(np.searchsorted(vocabulary, words), return_counts=True)
        weighted = [(int(t), int(r) * weights[t]) for t, r in zip(terms, repeats) if found_in[t]]
        later = 0
        for stage in reversed(range(len(OWNERS))):
            own = [(t, w) for t, w in weighted if owner[t] == stage]
            stages[stage].append(Query(own, later))
            later += MOST_ADDED * sum(w for _, w in own)
    return owner, stages


def add_scores(scores: DataFrame, lists: DataFrame, queries: list[Query], documents: int, words: int, best: int, last: bool) -> DataFrame:
    """Let one owner add its terms' contributions to the scores that the items carry, block by block.

    Gives the scores that travel on, or after the last owner each block's best documents of every item.
    """

    def add(carried: pa.Table, owned: pa.Table) -> pa.Table:
        held = {t: (d, c) for t, d, c in zip(*(owned.column(c).to_pylist() for c in ("term", "docs", "counts")))}
        ids, lengths = held.pop(DOCUMENTS)
        ids = np.frombuffer(ids, np.int64)
        length = 25 + 75 * np.frombuffer(lengths, np.uint32).astype(np.int64) * documents // words
        added = {}
        for term, (docs, counts) in held.items():
            docs, counts = np.frombuffer(docs, np.uint16), np.frombuffer(counts, np.uint32).astype(np.int64)
            added[term] = docs, 1_000_000_000 * counts // (1000 * counts + 8 * length[docs])
        before = {i: (d, s) for i, d, s in zip(*(carried.column(c).to_pylist() for c in ("item", "docs", "scores")))}
        block = owned.column("block")[0].as_py()
        out = []
        for item, query in enumerate(queries):
            score = np.zeros(len(ids), np.int64)
            if item in before:
                docs, scores = before[item]
                score[np.frombuffer(docs, np.uint16)] = np.frombuffer(scores, np.int64)
            for term, weight in query.terms:
                if term in added:
                    docs, share = added[term]
                    score[docs] += weight * share
            # A document that cannot reach this block's best ones cannot be among the best of all.
            least = np.partition(score, -best)[-best] if len(score) > best else 0
            docs = np.flatnonzero((score > 0) & (score + query.later >= least))
            if last:
                docs = docs[np.lexsort((ids[docs], -score[docs]))][:best]
                out += [(item, int(i), int(s)) for i, s in zip(ids[docs], score[docs])]
            elif len(docs):
                out.append((block, item, docs.astype(np.uint16).tobytes(), score[docs].tobytes()))
        kinds = (pa.int32(), pa.int64(), pa.int64()) if last else (pa.int64(), pa.int32(), pa.binary(), pa.binary())
        names = ["item", "doc", "score"] if last else ["block", "item", "docs", "scores"]
        columns = list(zip(*out)) or [()] * len(kinds)
        return pa.Table.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)

    return scores.groupBy("block").cogroup(lists.groupBy("block")).applyInArrow(add, RESULTS if last else SCORES)


def _search(docs: DataFrame, items: DataFrame, best: int) -> DataFrame:
    """Search with items (item_id, text) that fit one pass; see ``search``."""
    spark = docs.sparkSession
    queries = items.toArrow()
    words, bounds = word_hashes(queries.column("text").combine_chunks(), PUNCTUATION)
    vocabulary = np.unique(words)
    lists = saved(term_lists(docs, vocabulary), "term-lists")
    totals = {r["term"]: r for r in lists.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences")).collect()}
    all_documents = totals.pop(DOCUMENTS, {"documents": 0, "occurrences": 0})
    documents, occurrences = all_documents["documents"], max(1, all_documents["occurrences"])
    found_in = np.array([totals[t]["documents"] if t in totals else 0 for t in range(len(vocabulary))], np.int64)
    owner, stages = queries_by_owner([words[a:b] for a, b in zip(bounds, bounds[1:])], vocabulary, found_in, documents)
    owners = spark.createDataFrame([(t, int(o)) for t, o in enumerate(owner)], "term int, owner int")
    owned = lists.join(F.broadcast(owners), "term", "left")  # bounded by the words of one pass
    scores = spark.createDataFrame([], SCORES)
    for stage, part in enumerate(stages):
        mine = owned.where((F.col("owner") == stage) | (F.col("term") == DOCUMENTS))
        scores = add_scores(scores, mine, part, documents, occurrences, best, last=stage == len(stages) - 1)
    ranked = scores.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc")))
    names = spark.createDataFrame(pa.table({"item": pa.array(range(queries.num_rows), pa.int32()), "item_id": queries.column("item_id")}))
    return ranked.where(F.col("rank") <= best).join(F.broadcast(names), "item").select("item_id", "rank", "doc", "score")


def search(
    docs: DataFrame,
    items: DataFrame,
    best: int = BEST,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """The ``best`` documents for each item: (item_id, rank, doc, score), highest first, ties to the smaller id.

    Only documents that share a term with the item are listed. Terms are runs of
    ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased, and
    are compared by a 64-bit hash. Ids of documents are whole numbers; rows
    without one take no part, and rows that share one are ranked each by its own
    text. A null or empty text has no terms. A repeated item is searched once.
    Other columns of both tables are left out, so their names do not matter.
    """
    corpus = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).cast("string").alias("text")).where("doc is not null")
    asked = items.select(F.col(item_id_column).alias("item_id"), F.col(item_text_column).cast("string").alias("text"))
    asked = asked.where("text is not null").distinct()
    size = asked.agg(F.count(F.lit(1)).alias("items"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    passes = 1 + 2 * max(size["items"] // PASS_ITEMS, size["bytes"] // PASS_BYTES)
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    found = [_search(corpus, asked.where(number == k), best) for k in range(passes)]
    for more in found[1:]:
        found[0] = found[0].unionByName(more)
    return found[0]


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item by their words."""
    found = search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select("item_id", F.col("rank").cast("int").alias("rank"), F.col("doc").alias("doc_id"), "score")
