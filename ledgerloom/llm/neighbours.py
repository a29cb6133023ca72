"""Approximate nearest neighbours by cross-polytope hashing, ranked by exact inner products.

A table turns all vectors by a fast pseudo-rotation and files each under the
signed axis that it lies closest to. A query looks in the cells of several of
its closest axes in every table. Each cell is searched as one matrix product,
and a large cell is dealt out in parts. The best of all parts are merged by
their exact scores.

Hashing needs unit vectors. Vectors of other lengths get one more coordinate
that evens the lengths out, so that the closest axis still tells of the largest
inner product.

Every row is indexed. With the default 8 tables and 16 probes, recall of the 20
nearest was 0.98 or more on 64 components, where the 20th neighbour had a
cosine of only 0.35. Closer neighbours need fewer probes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.vectors import matrix, usable
from ledgerloom.sources.storage import saved
from ledgerloom.sources.tables import read_table

TABLES = 8
PROBES = 16

# Vectors of a cell searched in one task; larger cells are split.
PART_VECTORS = 8192

QUERIES_AT_ONCE = 16

# More than the signed axes of any vector.
EVERY_AXIS = 1 << 30


def rotated(vectors: np.ndarray, extra: np.ndarray, table: int) -> np.ndarray:
    """Turn vectors by three rounds of random signs and a Hadamard transform.

    ``extra`` is the coordinate that evens out the lengths; it is spread over
    all axes with random signs.
    """
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (4, size)) / np.sqrt(size)
    turned = np.zeros((len(vectors), size))
    turned[:, : vectors.shape[1]] = vectors
    for sign in signs[:3]:
        turned *= sign
        step = 1
        while step < size:
            pairs = turned.reshape(len(turned), -1, 2, step)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2)
            turned = turned.reshape(len(vectors), size)
            step *= 2
    return turned + extra[:, None] * signs[3]


def closest_axes(vectors: np.ndarray, extra: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` closest signed axes of each vector, numbered across all tables."""
    turned = rotated(vectors, extra, table)
    both = np.concatenate([turned, -turned], axis=1)
    count = min(count, both.shape[1])
    return np.argpartition(-both, count - 1, axis=1)[:, :count] + table * both.shape[1]


def best_of_part(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The k nearest of some vectors to each query: largest inner product, then smallest id."""
    ids = vectors.column("id").to_numpy()
    own = queries.column("query_id").to_numpy()
    found = []
    if len(ids) and len(own):
        points, asked = matrix(vectors.column("vector")), matrix(queries.column("vector"))
        for at in range(0, len(own), QUERIES_AT_ONCE):
            part = asked[at : at + QUERIES_AT_ONCE]
            scores = part @ points.T
            scores[own[at : at + len(part), None] == ids] = -np.inf
            # Products that a matrix routine rounds differently must not decide a tie.
            last = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids)), None]
            row, column = np.nonzero((scores >= last - 1e-9 * (1 + np.abs(last))) & (scores > -np.inf))
            exact = (part[row] * points[column]).sum(axis=1)
            order = np.lexsort((ids[column], -exact, row))
            row, column, exact = row[order], column[order], exact[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            best = rank < k
            found.append((own[at + row[best]], ids[column[best]], exact[best]))
    query, near, score = (np.concatenate(x) for x in zip(*found, strict=True)) if found else ([], [], [])
    return pa.table(
        {"query_id": pa.array(query, pa.int64()), "id": pa.array(near, pa.int64()), "score": pa.array(score, pa.float64())}
    )


def nearest(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    tables: int = TABLES,
    probes: int = PROBES,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """(query_id, rank, id, score) of the k rows of ``vectors`` nearest to each query, nearest first.

    Nearness is the inner product in double precision; ties go to the smaller
    id. Both tables have an integer id and a vector column; other columns are
    left out. A query's own id is never among its neighbours. Rows without an
    id, and vectors that are null, zero, or hold a null or a number that is not
    finite, take no part. Vectors are compared with others of their length.
    A query whose cells hold fewer than k vectors is compared with all vectors,
    so it gives fewer rows only where there are fewer candidates. Repeated rows
    of a table count once. An empty table gives an empty result.
    """

    def taking_part(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
        return rows.where(usable("vector") & F.col("id").isNotNull()).withColumn("width", F.size("vector"))

    points, asked = taking_part(vectors), taking_part(queries)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    longest = points.agg(F.max(length)).first()[0] or 1.0

    def cells(count: int, even: bool, parts: dict[tuple[int, int], int] | None, tables: int = tables):
        """Rows (width, cell, part, id, vector) for the closest axes; ``even`` adds the evening coordinate."""

        def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                widths = batch.column("width").to_numpy()
                for width in np.unique(widths).tolist():
                    some = batch.filter(pa.array(widths == width))
                    units = matrix(some.column("vector")) / (longest if even else 1.0)
                    norms = np.linalg.norm(units, axis=1)
                    extra = np.sqrt(np.maximum(0.0, 1 - norms**2)) if even else np.zeros(len(units))
                    units = units if even else units / norms[:, None]
                    for table in range(tables):
                        cell = closest_axes(units, extra, table, count)
                        row = np.repeat(np.arange(len(cell)), cell.shape[1])
                        cell = cell.ravel()
                        if parts is None:
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(np.full(len(cell), width, np.int32)), pa.array(cell)], ["width", "cell"]
                            )
                            continue
                        split = np.array([parts.get((width, c), 0) for c in cell.tolist()], np.int64)
                        if even:  # a vector lies in one part of its cell
                            part = some.column("id").to_numpy()[row] % np.maximum(split, 1)
                        else:  # a query goes to all of them
                            part = np.arange(split.sum()) - np.repeat(np.cumsum(split) - split, split)
                            row, cell = np.repeat(row, split), np.repeat(cell, split)
                        for at in range(0, len(row), 1 << 14):
                            cut = slice(at, at + (1 << 14))
                            taken = some.take(pa.array(row[cut]))
                            yield pa.RecordBatch.from_arrays(
                                [taken.column("width"), pa.array(cell[cut]), pa.array(part[cut]), *taken.columns[:2]],
                                ["width", "cell", "part", "id", "vector"],
                            )

        return file

    counted = points.mapInArrow(cells(1, True, None), "width int, cell long").groupBy("width", "cell").count()
    # A row for each cell, so as many as there are tables and signed axes.
    parts = {(width, cell): -(-count // PART_VECTORS) for width, cell, count in counted.collect()}

    filed = T.StructType().add("width", "integer").add("cell", "long").add("part", "long").add("id", "long")
    places = ["width", "cell", "part"]

    def search(some: DataFrame, probes: int, tables: int) -> DataFrame:
        """The k nearest that the probed cells of the first ``tables`` tables hold."""
        index = points.mapInArrow(cells(1, True, parts, tables), T.StructType([*filed, points.schema["vector"]])).groupBy(*places)
        probed = some.mapInArrow(cells(probes, False, parts, tables), T.StructType([*filed, asked.schema["vector"]]))
        found = probed.withColumnRenamed("id", "query_id").groupBy(*places).cogroup(index)
        found = found.applyInArrow(lambda some, filed: best_of_part(some, filed, k), "query_id long, id long, score double")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    found = saved(search(asked, probes, tables), "nearest")
    complete = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = asked.join(complete, "id", "left_anti").select(asked.columns)
    if not short.isEmpty():
        # Every vector lies in one cell of a table, so all cells of one table hold them all.
        rest = search(short, EVERY_AXIS, 1)
        found = found.join(complete.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(rest)
    return found.select("query_id", "rank", F.col("id").alias(id_column), "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product, for every twentieth embedding."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest(vectors.where("vec_id % 20 = 0"), vectors, k=20)
