"""Statements that arrive more than once: near copies under any name, and what a newer delivery changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators.similar_sets import similar_sets
from ledgerloom.plans.accounts import SIGNATURE
from ledgerloom.plans.common import materialize, transactions, transactions_of
from ledgerloom.plans.deliveries import STATEMENT_KEY
from ledgerloom.sources.tables import statement_exports

# Files that share this part of their transactions count as near copies.
SIMILARITY = 0.8


def near_duplicate_statements(spark: SparkSession, tables_dir: str, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs of files that hold nearly the same transactions, whatever their names, accounts or periods.

    A file is taken as the set of its transactions, each by a 64-bit hash, so line order, repeats,
    padding, value dates and balances do not matter. One row per pair with a
    similarity (shared transactions by all transactions of the two) of
    ``similarity`` or more; ``same_statement`` marks deliveries of one statement.
    """
    signature = F.xxhash64(*SIGNATURE)
    sets = transactions(spark, tables_dir).groupBy("export_id").agg(F.collect_set(signature).alias("items"))
    pairs = similar_sets(sets, similarity, "export_id")

    def statement_of(id_column: str, name: str) -> DataFrame:
        exports = statement_exports(spark, tables_dir)
        return exports.select(F.col("export_id").alias(id_column), F.struct(*STATEMENT_KEY).alias(name))

    named = pairs.join(statement_of("id", "_statement"), "id").join(statement_of("other_id", "_other"), "other_id")
    return named.select(
        F.col("id").alias("export_id"),
        F.col("other_id").alias("other_export_id"),
        F.col("shared").cast("int").alias("shared"),
        "similarity",
        F.col("_statement").eqNullSafe(F.col("_other")).alias("same_statement"),
    )


def statement_redelivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each newer delivery of a statement adds, drops or changes against the delivery before it.

    Transactions are counted per delivery; a row tells that a later delivery has
    another number of copies of a transaction than the one before. A changed
    amount is one transaction dropped and one added. Only files of statements
    with several deliveries are parsed.
    """
    exports = statement_exports(spark, tables_dir)
    chain = Window.partitionBy(*STATEMENT_KEY).orderBy("delivered_at", "export_id")

    def beside(step: int) -> Column:
        return F.lag("export_id", step).over(chain)

    links = exports.select("export_id", "account_id", beside(1).alias("_previous"), beside(-1).alias("_next"))
    links = materialize(links.where("_previous is not null or _next is not null"))
    rows = transactions_of(exports.select("export_id", "content").join(links.select("export_id"), "export_id"))
    counts = rows.groupBy("export_id", *SIGNATURE).agg(F.count(F.lit(1)).alias("n")).join(links, "export_id")
    # Each count speaks for its own delivery, and as the earlier state for the next one.
    own = F.struct(F.col("export_id").alias("later"), F.col("_previous").alias("earlier"), F.col("n").alias("now"), F.lit(0).alias("before"))
    following = F.struct(F.col("_next").alias("later"), F.col("export_id").alias("earlier"), F.lit(0).alias("now"), F.col("n").alias("before"))
    sides = counts.select("account_id", *SIGNATURE, F.explode(F.array(own, following)).alias("s"))
    sides = sides.where("s.later is not null and s.earlier is not null")
    compared = sides.groupBy(F.col("s.later").alias("export_id"), F.col("s.earlier").alias("previous_export_id"), "account_id", *SIGNATURE).agg(
        F.sum("s.before").cast("int").alias("previous_copies"), F.sum("s.now").cast("int").alias("copies")
    )
    return compared.where("previous_copies != copies").select(
        "export_id", *SIGNATURE, "previous_export_id", "account_id", "previous_copies", "copies"
    )
