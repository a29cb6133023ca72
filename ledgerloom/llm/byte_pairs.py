"""Byte-pair encoding of a corpus that encodes every distinct word once, and its inverse.

1. A task replaces the words of its texts by their numbers in a word list of
   its own, a block. So a word's positions are kept as compact numbers, and
   each block lists each of its words once.
2. The lists are shuffled by a hash of the word, so that all blocks send a word
   to the same task. It encodes each distinct word once and returns its ids to
   the blocks that hold it.
3. Each block joins its texts with the ids of its words and puts them back in
   the order of their positions.

Decoding looks up the bytes of every id in the token table, whose size is fixed
by the vocabulary.

A text must read the same whenever a task is run again, as it does from a
written table: the numbers of words depend on the order of the rows.
"""

from __future__ import annotations

import base64
import functools
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.token_pieces import PIECE, tokenizer_path
from ledgerloom.llm.word_hashes import slices_by_bytes
from ledgerloom.sources.tables import read_table

# Where a text is split into words before encoding.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# A block ends after this much text, so that one task can hold its words and ids.
BLOCK_BYTES = 24 << 20
SLICE_BYTES = 1 << 20

# Words that an encoding task remembers before it starts afresh; about 200 bytes each.
REMEMBERED_WORDS = 1_000_000


@functools.lru_cache(maxsize=2)
def token_ranks(name: str) -> dict[bytes, int]:
    """Bytes of each token and its id, from a rank file."""
    with open(tokenizer_path(name), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@functools.lru_cache(maxsize=2)
def word_encoder(name: str):
    import tiktoken

    return tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=token_ranks(name), special_tokens={})


class WordTable(dict):
    """Token ids of UTF-8 words, as unsigned 32-bit integers; each word is encoded when first asked for."""

    def __init__(self, encoder):
        self.encode = encoder.encode_ordinary

    def __missing__(self, word: bytes) -> bytes:
        ids = self[word] = array("I", self.encode(word.decode())).tobytes()
        return ids


class Block:
    """The distinct words of some texts, numbered in the order of their first use."""

    def __init__(self, name: int):
        import regex

        self.name = name
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.words: dict[str, int] = {}
        self.pieces: dict[str, bytes] = {}
        self.size = 0

    def numbers(self, text: str) -> bytes:
        """The number of each word of the text, in order, as unsigned 32-bit integers."""
        pieces = PIECE.findall(text)
        self.size += len(text)
        try:
            return b"".join(map(self.pieces.__getitem__, pieces))
        except KeyError:
            for piece in set(pieces).difference(self.pieces):
                found = [self.words.setdefault(word, len(self.words)) for word in self.split(piece)]
                self.pieces[piece] = np.array(found, np.uint32).tobytes()
            return b"".join(map(self.pieces.__getitem__, pieces))


def packed_numbers(numbers: np.ndarray) -> bytes:
    """Compress unsigned 32-bit integers, the low bytes of all first."""
    return zlib.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpacked_numbers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view(np.uint32).ravel()


def packed_strings(strings: list[bytes]) -> bytes:
    """Compress byte strings of any content into one."""
    lengths = packed_numbers(np.array([len(s) for s in strings], np.uint32))
    return len(lengths).to_bytes(4, "little") + lengths + zlib.compress(b"".join(strings), 1)


def unpacked_strings(packed: bytes) -> tuple[bytes, np.ndarray]:
    """The joined strings and the length of each."""
    start = 4 + int.from_bytes(packed[:4], "little")
    return zlib.decompress(packed[start:]), unpacked_numbers(packed[4:start]).astype(np.int64)


def ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + length]``, one after the other."""
    ends = np.cumsum(lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


def encode(docs: DataFrame, ranks: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, token_ids) of every row of ``docs``, as array<int>; other columns are left out.

    ``ranks`` is a rank file, or its name in the folder TOKENIZER_DIR. There
    are no special tokens: their strings are ordinary text. A null or empty
    text gives an empty array. Repeated rows each give a row, and an empty
    table gives an empty result.
    """

    groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, blocks, block = TaskContext.get().partitionId(), 0, None
        for batch in batches:
            for part in slices_by_bytes(batch, "text", SLICE_BYTES):
                if block is None or block.size > BLOCK_BYTES:
                    if block is not None:
                        yield from word_lists(block, part.column("id").type)
                    block = Block(task << 32 | blocks)
                    blocks += 1
                texts = (np.frombuffer(block.numbers(text or ""), np.uint32) for text in part.column("text").to_pylist())
                packed = pa.array([packed_numbers(numbers) for numbers in texts], pa.binary())
                yield part_of_block(block, part.column("id"), pa.nulls(len(part), pa.int32()), packed, packed=None)
        if block is not None:
            yield from word_lists(block, batch.schema.field("id").type)

    def part_of_block(block: Block, ids: pa.Array, group: pa.Array, numbers: pa.Array, packed) -> pa.RecordBatch:
        words = pa.nulls(len(ids), pa.binary()) if packed is None else packed
        name = pa.array(np.full(len(ids), block.name))
        return pa.RecordBatch.from_arrays([name, ids, group, numbers, words], ["block", "id", "group", "numbers", "words"])

    def word_lists(block: Block, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
        """The words of a block in lists, by the group that will encode them."""
        words = [word.encode() for word in block.words]
        group = np.array([zlib.crc32(word) % groups for word in words], np.int32)
        for one in np.unique(group):
            numbers = np.flatnonzero(group == one)
            packed = pa.array([packed_strings([words[n] for n in numbers])], pa.binary())
            numbers = pa.array([packed_numbers(numbers.astype(np.uint32))], pa.binary())
            yield part_of_block(block, pa.nulls(1, kind), pa.array([one]), numbers, packed)

    def lists_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.filter(pc.is_valid(batch.column("group")))
            yield found.select(["block", "group", "numbers", "words"])

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(word_encoder(ranks))
        for batch in batches:
            if len(table) > REMEMBERED_WORDS:
                table.clear()
            found = []
            for packed in batch.column("words").to_pylist():
                joined, lengths = unpacked_strings(packed)
                ends = np.cumsum(lengths)
                words = [joined[a:b] for a, b in zip((ends - lengths).tolist(), ends.tolist(), strict=True)]
                found.append(packed_strings([table[word] for word in words]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), batch.column("numbers"), pa.array(found, pa.binary())],
                ["block", "numbers", "token_ids"],
            )

    def put_back(parts: pa.Table, lists: pa.Table) -> pa.Table:
        texts = parts.filter(pc.is_null(parts.column("group")))
        numbers, ids, lengths = [np.zeros(0, np.uint32)], [b""], [np.zeros(0, np.int64)]
        for some, packed in zip(lists.column("numbers").to_pylist(), lists.column("token_ids").to_pylist(), strict=True):
            numbers.append(unpacked_numbers(some))
            joined, sizes = unpacked_strings(packed)
            ids.append(joined)
            lengths.append(sizes // 4)
        tokens = np.frombuffer(b"".join(ids), np.int32)
        lengths = np.concatenate(lengths)
        starts = np.cumsum(lengths) - lengths
        place = np.empty(len(lengths), np.int64)
        place[np.concatenate(numbers)] = np.arange(len(lengths))
        offsets, values = [0], [np.zeros(0, np.int32)]
        for packed in texts.column("numbers").to_pylist():
            at = place[unpacked_numbers(packed)]
            values.append(ragged(tokens, starts[at], lengths[at]))
            offsets.append(offsets[-1] + len(values[-1]))
        found = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(values), pa.int32()))
        return pa.table({"id": texts.column("id"), "token_ids": found})

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    key = rows.schema["id"]
    schema = T.StructType(
        [
            T.StructField("block", T.LongType()),
            key,
            T.StructField("group", T.IntegerType()),
            T.StructField("numbers", T.BinaryType()),
            T.StructField("words", T.BinaryType()),
        ]
    )
    # Both readers below take this shuffle as it is, so that Spark makes it once.
    blocks = rows.mapInArrow(number_words, schema).repartition("block")
    lists = blocks.mapInArrow(lists_only, "block long, group int, numbers binary, words binary").repartition("group")
    encoded = lists.mapInArrow(encode_words, "block long, numbers binary, token_ids binary")
    result = T.StructType([key, T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    return (
        blocks.groupBy("block")
        .cogroup(encoded.groupBy("block"))
        .applyInArrow(put_back, result)
        .withColumnRenamed("id", id_column)
    )


def decode(tokens: DataFrame, ranks: str, ids_column: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the bytes of each row's ids as a binary column; a null array gives null.

    An id that the vocabulary lacks fails the run. The lookup runs inside the
    engine, row by row, so no batch of texts is ever held as tokens.
    """
    table = token_ranks(ranks)
    # The vocabulary as one constant: the bytes of every id in hexadecimal, "-" where an id is missing.
    tokens_by_id = ["-"] * (1 + max(table.values()))
    for token, rank in table.items():
        tokens_by_id[rank] = token.hex()
    vocabulary = F.split(F.lit(" ".join(tokens_by_id)), " ")
    found = F.array_join(F.transform(ids_column, lambda token: F.element_at(vocabulary, token + 1)), "")
    unknown = F.raise_error(F.lit("token id that the vocabulary lacks"))
    return tokens.withColumn(out, F.when(F.col(ids_column).isNotNull(), F.coalesce(F.unhex(found), unknown.cast("binary"))))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count, checksum of the ids and checksum of the decoded bytes of every document."""
    ranks = "byte_bpe_multi_50k.tiktoken"
    tokens = decode(encode(read_table(spark, sf_dir, "documents"), ranks), ranks)
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
