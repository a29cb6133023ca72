"""Toxicity by a classifier chain.

The categories are predicted one after the other. Each model is a logistic
regression on all words and their letters, and also sees the chances that the models before it gave.
It is trained on chances from models that did not see the document
(out-of-fold), so it learns how far they can be trusted.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.llm.sparse_linear import TermTable, Texts, Weights, chance_of, fit_terms, terms_of_texts
from ledgerloom.llm.word_hashes import slices_by_bytes
from ledgerloom.sources.tables import read_table

# Labelled documents that the chain is fitted on, at most.
TRAINING_DOCUMENTS = 20_000

FOLDS = 3
SLICE_BYTES = 1 << 19


class Link(NamedTuple):
    """One category of the chain, and the weights of terms and of earlier categories."""

    category: str
    weights: Weights


def fit_chain(table: TermTable, labels: dict[str, np.ndarray]) -> list[Link]:
    """Fit a model for each category, in the order given, on the terms of labelled texts."""
    size = len(table.bounds) - 1
    fold = np.arange(size) % FOLDS
    earlier = np.zeros((size, 0))
    chain: list[Link] = []
    for category, positive in labels.items():
        chain.append(Link(category, fit_terms(table, earlier, positive, np.ones(size, bool))))
        if len(chain) == len(labels):
            break  # no later category looks at this one
        unseen = np.zeros(size)
        for part in range(FOLDS):
            weights = fit_terms(table, earlier, positive, fold != part)
            unseen[fold == part] = chance_of(table, earlier, weights)[fold == part]
        earlier = np.column_stack([earlier, unseen])
    return chain


def chances(chain: Sequence[Link], texts: Texts) -> np.ndarray:
    """The chance of every category for each text."""
    found = np.zeros((len(texts.bounds) - 1, 0))
    for link in chain:
        found = np.column_stack([found, chance_of(texts, found, link.weights)])
    return found


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    id_column: str = "doc_id",
    text_column: str = "text",
    most: int = TRAINING_DOCUMENTS,
) -> list[Link]:
    """Fit a chain on at most ``most`` labelled documents, picked by a hash of their id.

    ``labels`` has the id and a 0/1 column for each category. Rows with a null
    label or text are passed over. A category that all or none of the documents
    have gets a constant chance.
    """
    known = labels.select(F.col(id_column).alias("label_id"), *[F.col(c).cast("int").alias(c) for c in categories])
    known = known.dropna().orderBy(F.xxhash64("label_id"), "label_id").limit(most)
    texts = docs.select(F.col(id_column).alias("label_id"), F.col(text_column).alias("text")).where("text is not null")
    rows = texts.join(F.broadcast(known), "label_id")  # bounded by ``most``

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "text", SLICE_BYTES):
                terms, bounds = terms_of_texts(part.column("text"))
                found = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(terms))
                yield pa.RecordBatch.from_arrays(
                    [part.column("label_id"), found, *[part.column(c) for c in categories]],
                    ["label_id", "words", *categories],
                )

    schema = T.StructType([rows.schema["label_id"], T.StructField("words", T.ArrayType(T.IntegerType()))])
    for category in categories:
        schema = schema.add(category, T.IntegerType())

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = pa.Table.from_batches(list(batches) or [empty]).sort_by("label_id")
        held = sample.column("words").combine_chunks()
        known_labels = {c: sample.column(c).to_numpy() == 1 for c in categories}
        del sample
        bounds = np.append(0, np.cumsum(held.value_lengths().to_numpy(zero_copy_only=False))).astype(np.int64)
        chain = fit_chain(TermTable(Texts(held.flatten().to_numpy(), bounds)), known_labels)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(chain)], pa.binary())], ["chain"])

    empty = pa.RecordBatch.from_pylist([], to_arrow_schema(schema))
    # One task fits the chain, on a sample of bounded size; the driver receives the weights alone.
    return pickle.loads(rows.mapInArrow(words, schema).repartition(1).mapInArrow(fit, "chain binary").first()["chain"])


def toxicity(chain: Sequence[Link], text: Column) -> Column:
    """The chance, from 0 to 1, of every category of the chain for a text, as a struct.

    A null or empty text has no words and gets the chances of a text without
    words. Equal texts get equal chances.
    """
    names = [link.category for link in chain]

    @F.arrow_udf(T.StructType([T.StructField(name, T.DoubleType()) for name in names]))
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([batch], ["text"])
            found = [chances(chain, terms_of_texts(part.column("text"))) for part in slices_by_bytes(texts, "text", SLICE_BYTES)]
            columns = np.concatenate([np.zeros((0, len(names))), *found]).T
            yield pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names)

    return score(text.cast("string"))


def document_toxicity(docs: DataFrame, labels: DataFrame) -> Column:
    """Chances of ``quality`` and ``toxic`` for the texts of ``docs``, learned from its labelled documents."""
    return toxicity(learn_toxicity(docs, labels, ["quality", "toxic"]), F.col("text"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each document is toxic, learned from the labelled documents."""
    docs = read_table(spark, sf_dir, "documents")
    chance = document_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.select("doc_id", chance.alias("chance")).select(
        "doc_id",
        (F.col("chance.toxic") >= 0.5).alias("toxic"),
        F.col("chance.toxic").alias("toxic_chance"),
        F.col("chance.quality").alias("quality_chance"),
    )
