"""Packing tokenised documents into training sequences of a fixed length.

Where a piece can go depends only on its length, and there are no more lengths
than tokens in a sequence. So Spark counts the pieces of each length, a plan is
made from those counts alone (``packing_plan``), and every piece finds its
place in the plan by its rank among the pieces of its length. The plan stays
small however many documents there are.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.token_pieces import load_tokenizer
from ledgerloom.llm.word_hashes import slices_by_bytes
from ledgerloom.plans.common import materialize
from ledgerloom.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

# Pieces of one length are numbered in this many independent groups.
RANK_GROUPS = 256

# Words a worker remembers before it starts afresh; about 200 bytes each.
REMEMBERED_WORDS = 1_200_000

SLICE_BYTES = 1 << 20


class WordIds(dict):
    """Token ids, as little-endian unsigned 32-bit bytes, of lower-case words without white space.

    For tokenizers that lower-case the text and drop white space.
    """

    ends_in_mark = re.compile(rb"[a-z0-9][.,;:!?]$").search

    def __init__(self, tokenizer: str):
        self.tokenizer = load_tokenizer(tokenizer)
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        if self.ends_in_mark(word):
            ids = self[word[:-1]] + self[word[-1:]]
        elif word.isalpha():  # plain ASCII letters: nothing to normalise or to split
            ids = array("I", [token.id for token in self.model.tokenize(word.decode())]).tobytes()
        else:
            ids = self.of_text(word)
        self[word] = ids
        return ids

    def of_text(self, text: bytes) -> bytes:
        return array("I", self.tokenizer.encode(text.decode(), add_special_tokens=False).ids).tobytes()

    def of_document(self, text: bytes) -> bytes:
        if b"<|" in text:  # special strings are case-sensitive
            return b"".join(map(self.of_text, text.split()))
        return b"".join(map(self.__getitem__, text.lower().split()))


def token_pieces(
    docs: DataFrame,
    tokenizer: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise whole documents and cut those longer than a sequence.

    Gives (id, piece, start, length, token_ids) with ``token_ids`` as
    little-endian unsigned 32-bit integers. Each document ends with the token
    1, so an empty or null text is one piece of length 1. ``tokenizer`` must
    be one that lower-cases and drops white space.
    """
    size = 4 * sequence_tokens
    end = array("I", [END_OF_DOCUMENT]).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer)
        for batch in batches:
            for part in slices_by_bytes(batch, "text", SLICE_BYTES):
                rows, numbers, ids = [], [], []
                for row, text in enumerate(part.column("text").cast(pa.binary()).to_pylist()):
                    tokens = words.of_document(text or b"") + end
                    for number, at in enumerate(range(0, len(tokens), size)):
                        rows.append(row)
                        numbers.append(number)
                        ids.append(tokens[at : at + size])
                if len(words) > REMEMBERED_WORDS:
                    words.clear()
                piece = np.array(numbers, np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id").take(pa.array(rows)),
                        pa.array(piece),
                        pa.array(piece.astype(np.int64) * sequence_tokens),
                        pa.array(np.array([len(x) // 4 for x in ids], np.int64)),
                        pa.array(ids, pa.binary()),
                    ],
                    ["id", "piece", "start", "length", "token_ids"],
                )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = T.StructType(
        [
            rows.schema["id"],
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("token_ids", T.BinaryType()),
        ]
    )
    return rows.mapInArrow(cut, schema).withColumnRenamed("id", id_column)


class SumIndex:
    """Which available lengths add up to a given sum.

    ``first[s]`` is one length of a pair with the sum s. Pairs go stale as
    lengths run out; the index is rebuilt after a number of them did.
    """

    REBUILD_AFTER = 64

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.build()

    def build(self) -> None:
        size = len(self.counts)
        self.first = np.zeros(size, np.int64)
        lengths = np.flatnonzero(self.counts)
        for length in lengths:
            sums = length + lengths[lengths <= length]
            self.first[sums[sums < size]] = length
        self.left = len(lengths)

    def filling(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three available lengths with exactly this sum, the longest first."""
        counts = self.counts
        if counts[gap]:
            return (gap,)
        other = np.arange(gap // 2, gap)
        found = other[(counts[other] > 0) & (counts[gap - other] > 0)]
        if len(found):
            return int(found[-1]), gap - int(found[-1])
        if self.left - np.count_nonzero(counts) >= self.REBUILD_AFTER:
            self.build()
        longest = np.arange(1, gap)
        second = self.first[gap - longest]
        third = gap - longest - second
        found = longest[(counts[longest] > 0) & (second > 0) & (counts[second] > 0) & (counts[third] > 0)]
        if len(found):
            second = int(self.first[gap - found[-1]])
            return int(found[-1]), second, gap - int(found[-1]) - second
        return None


def packing_plan(counts: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """Kinds of sequences: (how many sequences, {length: pieces of it in each}).

    ``counts[n]`` is the number of pieces of length n, up to the sequence
    length. From the longest length down, the gap that a piece leaves is filled
    exactly by one, two or three others while such lengths are available. What
    cannot be filled exactly goes, longest first, where it leaves the smallest
    gap.
    """
    counts = counts.copy()
    room = len(counts) - 1
    plan: list[tuple[int, dict[int, int]]] = []
    residual = np.zeros_like(counts)
    index = SumIndex(counts)
    if counts[room]:
        plan.append((int(counts[room]), {room: 1}))
        counts[room] = 0
    for length in range(room - 1, 0, -1):
        while counts[length]:
            counts[length] -= 1  # this piece itself is not available to fill its own gap
            others = index.filling(room - length)
            counts[length] += 1
            if others is None:
                residual[length], counts[length] = counts[length], 0
                break
            kind = Counter((length, *others))
            times = min(int(counts[n]) // k for n, k in kind.items())
            if times == 0:  # the pair index promised a length twice that is there once
                residual[length] += 1
                counts[length] -= 1
                continue
            for n, k in kind.items():
                counts[n] -= times * k
            plan.append((times, dict(kind)))

    gaps: list[int] = []  # sorted; bins[gap] holds the open sequences with that gap
    bins: dict[int, list[tuple[int, dict[int, int]]]] = {}

    def put(gap: int, times: int, kind: dict[int, int]) -> None:
        if gap not in bins:
            bins[gap] = []
            insort(gaps, gap)
        bins[gap].append((times, kind))

    for length in range(room, 0, -1):
        left = int(residual[length])
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                each = min(left, room // length)
                times = left // each
                put(room - each * length, times, {length: each})
                left -= times * each
                continue
            gap = gaps[at]
            times, kind = bins[gap].pop()
            if not bins[gap]:
                del bins[gap], gaps[at]
            each = min(left, gap // length)
            used = min(times, left // each)
            if used < times:
                put(gap, times - used, kind)
            put(gap - each * length, used, {**kind, length: each})
            left -= used * each
    return plan + [one for same in bins.values() for one in same]


def places(plan: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """The plan by length and rank.

    Columns: length, first rank, pieces in each sequence, first sequence,
    offset. Sorted by length and rank.
    """
    rows, ranks, sequence = [], Counter(), 0
    for times, kind in plan:
        offset = 0
        for length, each in sorted(kind.items(), reverse=True):
            rows.append((length, ranks[length], each, sequence, offset))
            ranks[length] += times * each
            offset += length * each
        sequence += times
    table = np.array(rows, np.int64).reshape(-1, 5)
    return table[np.lexsort((table[:, 1], table[:, 0]))]


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, keys: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Place pieces into as few sequences as possible: adds ``sequence_id`` and ``offset``.

    ``pieces`` has a ``length`` from 1 to ``sequence_tokens`` in every row; all
    its other columns are kept, but places from an earlier packing are replaced. The pieces of a sequence lie next to each other from
    offset 0 on. Rows are told apart by ``keys``; rows that repeat them are
    each placed. An empty table gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    kept = pieces.columns
    rows = materialize(pieces.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(RANK_GROUPS)).cast("int")))
    groups = rows.groupBy("length", "_group").agg(F.count("*").alias("_count"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("length", "_group", "_count", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_before"))

    counts = np.zeros(sequence_tokens + 1, np.int64)
    for length, count in groups.groupBy("length").agg(F.sum("_count")).collect():  # a row for each length at most
        counts[length] = count
    table = places(packing_plan(counts))

    within = Window.partitionBy("length", "_group").orderBy(*[c for c in kept if c != "length"])
    ranked = rows.join(groups.drop("_count"), ["length", "_group"]).withColumn(
        "_rank", F.col("_before") + F.row_number().over(within) - 1
    )
    schema = T.StructType(
        [
            *[rows.schema[c] for c in kept],
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
        ]
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = 1 << 48  # above any rank
        order = table[:, 0] * reach + table[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_rank"))
            _, first, each, sequence, offset = table[np.searchsorted(order, length * reach + rank, "right") - 1].T
            nth, slot = np.divmod(rank - first, each)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array(sequence + nth), pa.array(offset + slot * length)],
                [*kept, "sequence_id", "offset"],
            )

    return ranked.select(*kept, "_rank").mapInArrow(place, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, token_ids): the joined tokens of each sequence, for packed rows that carry ``token_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda all_, part: F.concat(all_, part["token_ids"])).alias("token_ids")
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = token_pieces(docs, "word_bpe_49k.json")
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"))
