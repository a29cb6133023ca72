"""Token counts of whole texts, without keeping the tokens.

Texts are cut at boundaries where no token can span (see ``token_pieces``), so
a very long text never becomes one huge encoding call. Each Arrow batch is
worked on in slices of about equal size in bytes, and the distinct pieces of a
slice are encoded in batches balanced by size. Only the lengths leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.token_pieces import PIECE, PieceTable, load_tokenizer
from ledgerloom.llm.word_hashes import slices_by_bytes
from ledgerloom.sources.tables import read_table

SLICE_BYTES = 2 << 20


def count_tokens(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) of every row of ``docs``; other columns are left out.

    ``tokenizer`` is a tokenizer file, or its name in the folder TOKENIZER_DIR.
    No begin, end or other special tokens are added; special strings inside a
    text are read as the tokenizer reads them. A null text counts as empty,
    with 0 bytes and 0 tokens. Repeated rows each give a row, and an empty
    table gives an empty result.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = load_tokenizer(tokenizer)
        table = PieceTable(lambda pieces: map(len, library.encode_batch_fast(pieces, add_special_tokens=False)))
        for batch in batches:
            counts = []
            for part in slices_by_bytes(batch, "text", SLICE_BYTES):
                texts = [PIECE.findall(text or "") for text in part.column("text").to_pylist()]
                table.learn(texts)
                counts += [sum(map(table.__getitem__, pieces)) for pieces in texts]
            size = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), size, pa.array(np.array(counts, np.int64))], ["id", "n_bytes", "n_tokens"]
            )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = T.StructType(
        [rows.schema["id"], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]
    )
    return rows.mapInArrow(lengths, schema).withColumnRenamed("id", id_column)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    counts = count_tokens(read_table(spark, sf_dir, "documents"), "byte_bpe_50k.json")
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)
