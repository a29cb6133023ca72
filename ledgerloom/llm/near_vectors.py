"""Near-duplicate embeddings within a label, by products of 8-bit vectors with exact error bounds.

Equal vectors form a class with a count. The classes of a label are dealt out
in blocks, and each pair of blocks is a tile. In a tile, unit vectors are
rounded to 8-bit integers, whose products are exact. The rounding error of each
vector is known, which bounds the error of each product. Only pairs whose
bounds leave the answer open are computed again in double precision. A tile
returns a row per class at most: its number of links and one class of its group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.vectors import matrix, usable
from ledgerloom.operators.graphs import connected_components
from ledgerloom.plans.common import materialize
from ledgerloom.sources.tables import read_table

TILE_CLASSES = 1024

# Above what summing a few thousand products in double precision can lose.
ROUNDING = 1e-9


def quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, their scale, and the length of what rounding took from each vector."""
    scale = np.abs(units).max(axis=1) / 127
    whole = np.rint(units / scale[:, None]).astype(np.int8)
    return whole, scale, np.linalg.norm(units - whole * scale[:, None], axis=1)


def linked_pairs(one: np.ndarray, other: np.ndarray, least: float) -> np.ndarray:
    """Which unit vectors of two blocks have a cosine of ``least`` or more, as a matrix of booleans."""
    (a, scale_a, lost_a), (b, scale_b, lost_b) = quantised(one), quantised(other)
    # Products and sums of 8-bit integers stay exact in single precision up to about 1,000 components.
    kind = np.float32 if a.shape[1] <= 1000 else np.float64
    product = (a.astype(kind) @ b.astype(kind).T) * scale_a[:, None] * scale_b
    bound = lost_a[:, None] + (1 + lost_a)[:, None] * lost_b + ROUNDING
    linked = product - bound >= least
    rows, columns = np.nonzero((product + bound >= least) & ~linked)
    for at in range(0, len(rows), 1 << 16):
        r, c = rows[at : at + (1 << 16)], columns[at : at + (1 << 16)]
        linked[r, c] = (one[r] * other[c]).sum(axis=1) >= least
    return linked


def smallest_reachable(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the smallest row that links lead to."""
    label = np.arange(len(links))
    while True:
        near = np.where(links, label, len(links)).min(axis=1, initial=len(links))
        lower = np.minimum(label, near)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def tile_links(tile: pa.Table, least: float) -> pa.Table:
    """(class, links, hub) of the classes with links in this pair of blocks."""
    side = tile.column("block").to_numpy()
    vectors = matrix(tile.column("vector"))
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    copies = tile.column("copies").to_numpy()
    size = len(side)
    links = np.zeros((size, size), bool)
    one, other = np.flatnonzero(side == side.min()), np.flatnonzero(side == side.max())
    links[np.ix_(one, other)] = linked_pairs(vectors[one], vectors[other], least)
    links |= links.T
    np.fill_diagonal(links, False)
    rows = np.flatnonzero(links.any(axis=1))
    links = links[np.ix_(rows, rows)]
    classes = tile.column("class").take(rows)
    return pa.table(
        {
            "class": classes,
            "links": pa.array((links * copies[rows]).sum(axis=1), pa.int64()),
            "hub": classes.take(smallest_reachable(links)),
        }
    )


def near_duplicate_vectors(
    vectors: DataFrame,
    least: float = 0.9,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """(id, n_links, component_id, kept) of every row of ``vectors``; other columns are left out.

    Rows are linked when their labels are equal and the cosine of their vectors
    is at least ``least``. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks
    the rows that have it. Rows without a label, and vectors that are null,
    zero, or hold a null or a number that is not finite, have no links. Vectors
    of different lengths are never linked. An empty table gives an empty result.
    """
    rows = vectors.select(
        F.col(id_column).alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
        F.col(label_column).alias("label"),
    )
    known = F.when(
        usable("vector") & F.col("label").isNotNull(),
        F.md5(F.concat_ws(",", F.col("label").cast("string"), F.col("vector").cast("array<string>")).cast("binary")),
    )
    rows = rows.withColumn("class", known)
    classes = materialize(
        rows.where("class is not null")
        .groupBy("class", "label", F.size("vector").alias("width"))
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    )
    sizes = classes.groupBy("label", "width").agg(F.ceil(F.count("*") / TILE_CLASSES).cast("int").alias("blocks"))
    tiles = (
        classes.join(sizes, ["label", "width"])
        .withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .select("label", "width", "low", "high", "block", "class", "copies", "vector")
    )
    found = materialize(
        tiles.groupBy("label", "width", "low", "high").applyInArrow(
            lambda tile: tile_links(tile, least), "class string, links long, hub string"
        )
    )
    groups = connected_components(found.where("class != hub").select("class", "hub"), "class", "hub", hashed_ids=True)
    groups = groups.withColumnRenamed("vertex", "class")
    members = classes.select("class", "first_id").join(groups, "class")
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = members.join(smallest, "component").select("class", "component_id")
    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    of_class = (
        classes.join(links, "class", "left")
        .join(members, "class", "left")
        .select(
            "class",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "first_id").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "id")
    return rows.join(of_class, "class", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embeddings of the same label with a cosine of 0.93 or more."""
    return near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"), least=0.93)
