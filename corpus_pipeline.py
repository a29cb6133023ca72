"""From raw documents to packed training sequences, stage by stage.

Every stage takes what the one before it kept. Its result is written to the
shared folder before the next stage reads it, so a lost executor costs no more
than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.boilerplate import remove_boilerplate
from ledgerloom.llm.languages import UNKNOWN, languages_of, learn_languages
from ledgerloom.llm.minhash import near_duplicates
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.toxicity import document_toxicity
from ledgerloom.sources.storage import fresh_path
from ledgerloom.sources.tables import read_table

# Share of a document's words that its main language must have.
MIN_LANGUAGE_SHARE = 0.5

# Text that Spark hands to a Python worker at once. Executor and worker each hold
# a few copies of a batch, so Spark's own limit of 64 MB takes much of a small executor.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Keep the memory of Python work on texts small for the rest of the session."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    bound_batches(spark)
    chance = document_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(chance["toxic"] < 0.5)


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those of which no language has half of the words."""
    bound_batches(spark)
    found = docs.withColumn("_found", languages_of(learn_languages(docs), F.col("text")))
    known = (F.col("_found.language") != UNKNOWN) & (F.col("_found.score") >= MIN_LANGUAGE_SHARE)
    return found.where(known).drop("_found")


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that many sources share; a document that held nothing else is dropped."""
    bound_batches(spark)
    cleaned = remove_boilerplate(docs)
    left = F.col("removed_lines").isNull() | F.col("text").rlike(r"\S")
    return cleaned.where(left).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    bound_batches(spark)
    rows = docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    kept = near_duplicates(rows, id_column="_row").where("kept").select("_row")
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place them in sequences of 4096 tokens."""
    bound_batches(spark)
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("language", in_known_language),
    ("boilerplate", without_boilerplate),
    ("near copies", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; gives the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
