"""Passages of test items inside a training corpus, found by a positional inverted index.

The index lists, for a term and a document, the positions at which the term
occurs. A run of item words can only occur in a document where its rarest words
do, at the right distance. So each run looks up the list of its rarest term,
moves it back by the term's place in the item, and keeps what the list of its
second rarest term confirms. Only the few places left are compared word by word.

Terms are runs of ASCII letters, digits and characters beyond ASCII, with A-Z
lower-cased. All work is done by built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.sources.storage import saved, shared_root
from ledgerloom.sources.tables import read_table

WINDOW_WORDS = 10

# Every ASCII character that is neither a letter nor a digit.
_BETWEEN_TERMS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Term lists up to this many rows are sent to every task (under 100 MB); longer ones are joined by a shuffle.
SENT_TERMS = 1_000_000


def terms(text: Column) -> Column:
    """The terms of a text in order, A-Z lower-cased; null has none."""
    text = text.cast("string")
    ascii_only = F.octet_length(text) == F.char_length(text)  # then ``lower`` does the same, and faster
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), _BETWEEN_TERMS), "")


def term_places(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc, term, position) of every occurrence in ``docs`` (doc, text) of a term of ``wanted`` (term, no repeats)."""
    found = docs.select("doc", F.posexplode_outer(terms(F.col("text"))).alias("position", "term"))
    few = wanted.count() <= SENT_TERMS
    return found.join(F.broadcast(wanted) if few else wanted, "term", "left_semi")


def postings(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The positional index of the terms of ``wanted``: (term, doc, positions), saved in the shared folder.

    ``docs`` has columns doc and text. No list holds more than one document's positions.
    """
    lists = term_places(docs, wanted).groupBy("term", "doc").agg(F.sort_array(F.collect_list("position")).alias("positions"))
    return saved(lists, "postings")


def numbered_items(items: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(item, item_id, words) of the different items that have words, with a number for each."""
    rows = items.select(F.col(id_column).alias("item_id"), terms(F.col(text_column)).alias("words"))
    rows = rows.where(F.size("words") > 0).distinct()
    shared_root(items.sparkSession)
    return rows.select(F.monotonically_increasing_id().alias("item"), "*").checkpoint(eager=True)


def with_counts(items: DataFrame, docs: DataFrame) -> DataFrame:
    """Add to each item its places: an array of (corpus count, offset, term), null where the corpus lacks the term."""
    places = items.select("item", F.posexplode("words").alias("offset", "term"))
    counts = term_places(docs, places.select("term").distinct()).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    counted = places.join(counts, "term", "left")
    place = F.when(F.col("n").isNotNull(), F.struct("n", "offset", "term"))
    listed = counted.groupBy("item").agg(F.array_sort(F.collect_list(F.struct("offset", place.alias("place")))).alias("_places"))
    return items.join(listed.select("item", F.col("_places.place").alias("places")), "item")


def window_size(words: int, count: Column) -> Column:
    """Words of a window: ``words``, or all of an item that has fewer."""
    return F.least(F.lit(words), count)


def rarest_pairs(items: DataFrame, words: int) -> DataFrame:
    """(item, first, second): the places of the two rarest terms of every window that the corpus can hold.

    Windows that share both places are looked up once. ``second`` is null for a window of one word.
    """
    size = window_size(words, F.size("places"))
    windows = items.select(
        "item", "places", size.alias("_size"), F.explode(F.sequence(F.lit(1), F.size("places") - size + 1)).alias("_start")
    ).select("item", F.slice("places", F.col("_start"), F.col("_size")).alias("_window"))
    ranked = windows.where(~F.exists("_window", lambda p: p.isNull())).select("item", F.array_sort("_window").alias("_window"))
    return ranked.select("item", F.get("_window", 0).alias("first"), F.get("_window", 1).alias("second")).distinct()


def candidate_places(pairs: DataFrame, index: DataFrame) -> DataFrame:
    """(item, doc, shift): where a document may hold a window, as its position less the item's.

    The list of the rarest term, moved back by its offset, is intersected with
    that of the second rarest.
    """
    lists = index.select("doc", F.col("term").alias("_term"), "positions")
    first = pairs.join(lists, F.col("first.term") == F.col("_term")).select(
        "item", "second", "doc", F.explode(F.transform("positions", lambda p: p - F.col("first.offset"))).alias("shift")
    )
    confirming = lists.withColumnRenamed("doc", "_doc")
    same = (F.col("second.term") == F.col("_term")) & (F.col("doc") == F.col("_doc"))
    confirmed = first.where("second is not null").distinct().join(confirming, same)
    confirmed = confirmed.where(F.array_contains("positions", F.col("shift") + F.col("second.offset")))
    single = first.where("second is null")
    return confirmed.select("item", "doc", "shift").unionByName(single.select("item", "doc", "shift")).distinct()


def phrase_matches(docs: DataFrame, items: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """(doc, item_id, start, end): every occurrence in ``docs`` (doc, text) of ``words`` consecutive item words.

    ``items`` comes from ``numbered_items``. An item with fewer words must occur
    whole. Positions count a document's terms from 0; ``end`` is exclusive.
    """
    counted = with_counts(items, docs).select("item", "places").checkpoint(eager=True)
    pairs = rarest_pairs(counted, words).checkpoint(eager=True)
    needed = pairs.select(F.explode(F.array("first.term", "second.term")).alias("term")).where("term is not null")
    places = candidate_places(pairs, postings(docs, needed.distinct()))
    places = places.join(items.select("item", F.size("words").alias("_count")), "item")
    by_doc = places.groupBy("doc").agg(F.collect_list(F.struct("item", "shift", "_count")).alias("_places"))
    held = docs.join(by_doc, "doc").select("doc", terms(F.col("text")).alias("_words"), "_places")
    begin = F.greatest(F.col("p.shift"), F.lit(0))
    passage = (
        held.select("doc", "_words", F.explode("_places").alias("p"))
        .select("doc", "p.item", begin.alias("_begin"), (begin - F.col("p.shift")).alias("_skipped"), "_words", "p._count")
        .select("doc", "item", "_begin", "_skipped", F.slice("_words", F.col("_begin") + 1, F.col("_count") - F.col("_skipped")).alias("_part"))
        .join(items, "item")
    )
    size = window_size(words, F.size("words"))
    last = F.size("_part") - size

    def equal(start: Column) -> Column:
        return F.slice("_part", start + 1, size) == F.slice("words", F.col("_skipped") + start + 1, size)

    starts = F.when(last >= 0, F.filter(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), equal))
    found = passage.select("doc", "item_id", size.alias("_size"), "_begin", F.explode(starts).alias("_start"))
    start = F.col("_begin") + F.col("_start")
    return found.select("doc", "item_id", start.alias("start"), (start + F.col("_size")).alias("end"))


def near_matches(docs: DataFrame, items: DataFrame, within: int) -> DataFrame:
    """(doc, item_id, position): documents of ``docs`` (doc, text) that hold all terms of an item close together.

    ``items`` comes from ``numbered_items``. Each term must occur at most
    ``within`` positions from the item's rarest term (ties: the one that comes
    first in the item), which stands at ``position``. Order and repeats in the
    item do not matter.
    """
    counted = with_counts(items, docs).where(~F.exists("places", lambda p: p.isNull()))
    wanted = counted.select(
        "item", "item_id", F.array_distinct("words").alias("words"), F.array_min("places").alias("rarest")
    ).checkpoint(eager=True)
    index = postings(docs, wanted.select(F.explode("words").alias("term")).distinct())
    anchors = wanted.join(index, F.col("rarest.term") == F.col("term")).select(
        "item", "item_id", "words", "doc", F.explode(F.array_distinct("positions")).alias("position")
    )
    others = anchors.select("item", "item_id", "doc", "position", F.size("words").alias("_all"), F.explode("words").alias("term"))
    near = others.join(index, ["term", "doc"]).where(F.exists("positions", lambda p: F.abs(p - F.col("position")) <= within))
    found = near.groupBy("item", "item_id", "doc", "position", "_all").agg(F.count(F.lit(1)).alias("_found"))
    return found.where("_found = _all").select("doc", "item_id", "position").distinct()


def covered_words(spans: DataFrame) -> DataFrame:
    """(doc, n_hit): how many positions the spans (doc, start, end) of each document cover; overlaps count once."""
    in_order = Window.partitionBy("doc").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("end").over(in_order), F.lit(0))
    fresh = F.greatest(F.col("end") - F.greatest("start", reached), F.lit(0))
    return spans.select("doc", "start", "end").distinct().select("doc", fresh.alias("_fresh")).groupBy("doc").agg(F.sum("_fresh").alias("n_hit"))


def contaminated(
    docs: DataFrame,
    items: DataFrame,
    words: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """How much of each document stems from test items.

    Gives one row per row of ``docs``: its id, n_words, n_hit (words inside any
    occurrence of ``words`` consecutive item words, or of a whole shorter item),
    item_ids (the ids found, sorted as strings) and contaminated. A null or
    empty text has no words. Items without words match nothing, and an item
    without an id marks words but is not listed. Rows with the same id are judged
    each by its own text. Other columns of both tables are left out, so their
    names do not matter.
    """
    key = F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text"))
    rows = docs.select(key.alias("doc"), F.col(text_column).cast("string").alias("text"))
    found = phrase_matches(rows, numbered_items(items, item_id_column, item_text_column), words).checkpoint(eager=True)
    ids = found.groupBy("doc").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    counted = rows.select("doc", F.size(terms(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return counted.join(ids.join(covered_words(found), "doc"), "doc", "left").select(
        F.col("doc.id").alias(id_column),
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        (n_hit > 0).alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, how many words that covers, and which items."""
    found = contaminated(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )
