"""Connected components of an undirected graph held as a DataFrame of edges.

Every round, each vertex moves to the first vertex among itself and its
neighbours, and the edges follow. What remains is a smaller graph; rounds stop
when it has no edge left. A star, the commonest shape, takes one round. The
order of vertices is that of a hash, so that a long chain has many vertices that
come before both neighbours, and shrinks by a constant factor each round
whatever its ids. Going back through the rounds gives every vertex its component.

Each round is written to the shared folder, so plans stay short and a lost
executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.storage import saved

# A round has few rows beside the data that it stems from; so many of them make a task.
ROWS_PER_TASK = 100_000

# Going back, labels are saved after so many rounds, so that no plan joins them all.
SAVED_ROUNDS = 6


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", hashed_ids: bool = False) -> DataFrame:
    """(vertex, component): component is the smallest vertex id in the vertex's component.

    Ids can be of any type that has an order. Edges from a vertex to itself are
    ignored, and a vertex without other edges is left out. ``hashed_ids`` says
    that the ids are hashes already, whose own order will do.
    """
    if hashed_ids:
        return _contract(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")))
    ends = [F.struct(F.xxhash64(c).alias("hash"), F.col(c).alias("id")).alias(name) for c, name in ((src, "a"), (dst, "b"))]
    found = saved(_contract(edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull()).select(*ends)), "components")
    smallest = found.groupBy("component").agg(F.min("vertex.id").alias("smallest"))
    return found.join(smallest, "component").select(F.col("vertex.id").alias("vertex"), F.col("smallest").alias("component"))


def _contract(edges: DataFrame) -> DataFrame:
    """(vertex, component) for edges (a, b), the component named by its first vertex."""
    links = saved(edges.where("a != b").distinct(), "links")
    rounds = []
    while rows := links.count():
        tasks = 1 + rows // ROWS_PER_TASK
        links = links.coalesce(tasks)
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = F.least("a", F.min("b")).alias("parent")
        parents = saved(both.groupBy("a").agg(nearest).coalesce(tasks), "parents")
        rounds.append(parents.withColumnRenamed("a", "vertex"))
        moved = links.join(parents, "a").select("b", F.col("parent").alias("start")).coalesce(tasks)
        moved = moved.join(parents.withColumnRenamed("a", "b"), "b").select(
            F.least("start", "parent").alias("a"), F.greatest("start", "parent").alias("b")
        )
        links = saved(moved.where("a != b").coalesce(tasks).distinct().coalesce(tasks), "links")
    if not rounds:
        return links.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    labels = rounds.pop()
    for number, parents in enumerate(reversed(rounds), 1):
        later = labels.select(F.col("vertex").alias("parent"), F.col("parent").alias("later"))
        labels = parents.join(later, "parent", "left").select("vertex", F.coalesce("later", "parent").alias("parent"))
        if number % SAVED_ROUNDS == 0:
            labels = saved(labels, "labels")
    return labels.withColumnRenamed("parent", "component")
