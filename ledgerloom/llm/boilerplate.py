"""Removal of lines that many sites share, such as menus, notices and stock passages.

How far a line spreads is the number of distinct sites that carry it. Each
line's sites are gathered in a HyperLogLog sketch, which merges by aggregation
and stays small however often the line occurs. Only lines whose estimate is
near the threshold are counted exactly. One occurrence of each such line stays,
so a document that others copied keeps its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.common import materialize
from ledgerloom.sources.tables import read_table

MIN_SITES = 5

# An estimate further than this share from the threshold is trusted; about ten standard errors.
NEAR = 0.2


def without_lines(text: Column, positions: Column) -> Column:
    """The text without the lines at the given positions; unchanged where there are none."""
    lines = F.split(text, "\n", -1)
    kept = F.filter(lines, lambda line, at: ~F.array_contains(positions, at))
    return F.when(positions.isNull(), text).otherwise(F.array_join(kept, "\n"))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """(line, first) of the line hashes found on ``min_sites`` sites or more, with their first place.

    ``lines`` holds (line, site, place), a row for each occurrence.
    """
    spread = materialize(
        lines.groupBy("line")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site")).alias("sites"),
            F.min("place").alias("first"),
        )
        .where(F.col("sites") >= min_sites * (1 - NEAR))
    )
    near = spread.where(F.col("sites") <= min_sites * (1 + NEAR))
    exact = (
        lines.join(near.select("line"), "line", "left_semi")
        .groupBy("line")
        .agg(F.countDistinct("site").alias("exact"))
        .where(F.col("exact") >= min_sites)
    )
    sure = spread.where(F.col("sites") > min_sites * (1 + NEAR))
    return sure.select("line", "first").unionByName(near.join(exact, "line").select("line", "first"))


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
) -> DataFrame:
    """``docs`` with lines removed that occur on ``min_sites`` distinct sites or more.

    Adds ``removed_lines``, the positions (from 0) of the lines taken from each
    text, null where there are none; a column of that name is replaced. All other columns and all rows stay, also
    rows whose text becomes empty. Lines are compared without the white space
    around them; blank lines always stay. The first occurrence of a line, by id
    and position, stays. Rows without a site count for no site. Null texts stay
    null, equal rows are treated alike, and an empty table gives an empty
    result.
    """
    text = F.col(text_column).cast("string")
    rows = docs.drop("removed_lines").withColumn("_text_hash", F.xxhash64(text))
    line = F.trim(F.regexp_replace("piece", r"\s+$", ""))
    lines = materialize(
        rows.select(
            F.col(id_column).alias("id"),
            "_text_hash",
            F.col(site_column).alias("site"),
            F.posexplode(F.split(text, "\n")).alias("at", "piece"),
        )
        .where(line != "")
        .select(F.xxhash64(line).alias("line"), "site", F.struct("id", "_text_hash", "at").alias("place"))
    )
    repeats = lines.join(widespread_lines(lines, min_sites), "line").where(~F.col("place").eqNullSafe(F.col("first")))
    drop = repeats.groupBy(F.col("place.id").alias("_id"), F.col("place._text_hash").alias("_hash")).agg(
        F.collect_set("place.at").alias("removed_lines")
    )
    same = rows[id_column].eqNullSafe(F.col("_id")) & (rows["_text_hash"] == F.col("_hash"))
    return (
        rows.join(drop, same, "left")
        .withColumn(text_column, without_lines(text, F.col("removed_lines")))
        .withColumn("removed_lines", F.array_sort("removed_lines"))
        .drop("_id", "_hash", "_text_hash")
    )


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the lines that five or more sources share."""
    docs = remove_boilerplate(read_table(spark, sf_dir, "documents"))
    return docs.select("doc_id", "source", "text", "removed_lines")
