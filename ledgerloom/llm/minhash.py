"""Near-duplicate documents by b-bit MinHash, confirmed on whole sets of shingles.

1. Each text becomes the set of its five-word shingles. Texts with equal sets
   form a class, and one set stands for all of its texts from here on.
2. Classes that agree in a band of minima are candidates. Chains of candidates
   form clusters, which Spark finds from one link per class and band, so a
   large bucket costs no more than its rows.
3. Inside a cluster, packed two-bit signatures give an estimate for every pair
   by counting bits. The estimate is corrected for chance agreement. Pairs that
   may reach the threshold are confirmed on their whole sets, most similar
   first, until the cluster's groups are known. A cluster is dealt out in tiles
   of bounded size, and a tile returns at most one link per class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.word_hashes import mix, shingle_hashes, slices_by_bytes, word_hashes
from ledgerloom.operators.graphs import connected_components
from ledgerloom.plans.common import materialize
from ledgerloom.sources.tables import read_table

SHINGLE_WORDS = 5

# Two sets with similarity 0.85 miss each other in all bands 4 times in a million, with 0.8 once in 1,800.
BANDS = 32
BAND_ROWS = 7
MINIMA = BANDS * BAND_ROWS

# Half-width of the estimate's error, five standard deviations at similarity 0.8.
ESTIMATE_MARGIN = 0.16

TILE_CLASSES = 1024
SLICE_BYTES = 1 << 19
SHINGLES_AT_ONCE = 1 << 12

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 1 << 32, (MINIMA, 1), np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, (MINIMA, 1), np.uint32)
_BAND_FACTORS = _random.integers(0, 1 << 63, (BANDS, BAND_ROWS), np.uint64) | np.uint64(1)
_EVEN_BITS = np.uint64(0x5555555555555555)


def minima_of(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the hash functions."""
    low = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), SHINGLES_AT_ONCE):
        hashed = _FACTORS * values[at : at + SHINGLES_AT_ONCE]
        hashed += _SHIFTS
        np.minimum(low, hashed.min(axis=1), out=low)
    return low


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of minima."""
    rows = minima.astype(np.uint64).reshape(BANDS, BAND_ROWS) + np.uint64(1)
    return mix((rows * _BAND_FACTORS).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def signature_of(minima: np.ndarray) -> bytes:
    """The two low bits of each minimum, packed."""
    bits = ((minima[:, None] >> np.array([1, 0], np.uint32)) & np.uint32(1)).astype(np.uint8)
    return np.packbits(bits.ravel()).tobytes()


def set_key(shingles: np.ndarray) -> bytes:
    """128 bits that tell sets of shingles apart."""
    return np.array([mix(shingles).sum(), mix(shingles ^ _EVEN_BITS).sum()], np.uint64).tobytes()


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one signature to others, corrected for minima that agree by chance in two bits."""
    differ = one ^ others
    differ = (differ | differ >> np.uint64(1)) & _EVEN_BITS
    agree = 1 - np.bitwise_count(differ).sum(axis=-1, dtype=np.int64) / MINIMA
    return (agree - 0.25) / 0.75


def shingle_sets(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of a batch with the sorted distinct shingle hashes of each text."""
    for part in slices_by_bytes(batch, "text", SLICE_BYTES):
        words, bounds = word_hashes(part.column("text"))
        yield part, [
            np.unique(shingle_hashes(words[a:b], SHINGLE_WORDS)) for a, b in zip(bounds[:-1], bounds[1:], strict=True)
        ]


def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, sets in shingle_sets(batch):
            keys, bands, signatures = [], [], []
            for shingles in sets:
                if len(shingles):
                    minima = minima_of(shingles)
                    keys.append(set_key(shingles))
                    bands.append(band_keys(minima))
                    signatures.append(signature_of(minima))
                else:
                    keys.append(None)
                    bands.append(None)
                    signatures.append(None)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                    pa.array(signatures, pa.binary()),
                ],
                ["id", "n_shingles", "set_key", "bands", "signature"],
            )


def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle set of each text that stands for a class."""
    for batch in batches:
        for part, sets in shingle_sets(batch):
            mine = [set_key(s) == key for s, key in zip(sets, part.column("set_key").to_pylist(), strict=True)]
            kept = part.filter(pa.array(mine, pa.bool_()))
            shingles = pa.array([s.tobytes() for s, own in zip(sets, mine, strict=True) if own], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*[kept.column(c) for c in ("set_key", "cluster", "blocks", "signature")], shingles],
                ["set_key", "cluster", "blocks", "signature", "shingles"],
            )


def confirmed_links(tile: pa.Table, percent: int) -> pa.Table:
    """Links that join the classes of a tile into its groups; each is confirmed on whole sets."""
    keys = tile.column("set_key").to_pylist()
    first = {key: row for row, key in reversed(list(enumerate(keys)))}  # a text that occurs twice counts once
    rows = np.array(sorted(first.values()))
    signatures = np.frombuffer(b"".join(tile.column("signature").take(rows).to_pylist()), np.uint8)
    signatures = signatures.reshape(len(rows), -1)
    signatures = np.pad(signatures, ((0, 0), (0, -signatures.shape[1] % 8))).view(np.uint64)
    shingles = [np.frombuffer(s, np.uint64) for s in tile.column("shingles").take(rows).to_pylist()]
    sizes = np.array([len(s) for s in shingles])
    side = tile.column("block").take(rows).to_numpy()
    across = side.min() != side.max()

    pairs, estimates = [], []
    for row in range(len(rows) - 1):
        later = slice(row + 1, None)
        near = estimated_similarity(signatures[row], signatures[later])
        small, large = np.minimum(sizes[later], sizes[row]), np.maximum(sizes[later], sizes[row])
        found = (near >= percent / 100 - ESTIMATE_MARGIN) & (100 * small >= percent * large)
        if across:  # pairs inside a block are seen in the block's own tile
            found &= side[later] != side[row]
        found = np.flatnonzero(found)
        pairs.append(np.column_stack([np.full(len(found), row), found + row + 1]))
        estimates.append(near[found])
    links: list[tuple[bytes, bytes]] = []
    group = list(range(len(rows)))

    def top(row: int) -> int:
        while group[row] != row:
            group[row] = row = group[group[row]]
        return row

    if pairs:
        sets: dict[int, frozenset] = {}
        for a, b in np.concatenate(pairs)[np.argsort(-np.concatenate(estimates), kind="stable")].tolist():
            if (x := top(a)) == (y := top(b)):
                continue
            for row in (a, b):
                if row not in sets:
                    sets[row] = frozenset(shingles[row].tolist())
            shared = len(sets[a] & sets[b])
            if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                group[y] = x
                links.append((keys[rows[a]], keys[rows[b]]))
    return pa.table(
        {"src": pa.array([a for a, _ in links], pa.binary()), "dst": pa.array([b for _, b in links], pa.binary())}
    )


def near_duplicates(
    docs: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, n_shingles, component_id, kept) of every row of ``docs``; other columns are left out.

    Words are runs without white space, with A-Z lower-cased. Texts are linked
    when their sets of five-word shingles share at least ``percent`` in a
    hundred of their union; a text of fewer words is one shingle.
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks
    the rows that have it. Null, empty and blank texts have 0 shingles and are
    linked with nothing. Repeated rows belong together; if they share the id,
    each is kept. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = T.StructType(
        [
            rows.schema["id"],
            T.StructField("n_shingles", T.LongType()),
            T.StructField("set_key", T.BinaryType()),
            T.StructField("bands", T.ArrayType(T.LongType())),
            T.StructField("signature", T.BinaryType()),
        ]
    )
    prints = materialize(rows.mapInArrow(fingerprints, schema))
    classes = (
        prints.where("n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min("id").alias("first_id"), F.first("bands").alias("bands"), F.first("signature").alias("signature"))
    )
    classes = materialize(classes)

    in_bands = classes.select("set_key", F.explode("bands").alias("band"))
    hubs = in_bands.groupBy("band").agg(F.min("set_key").alias("hub"), F.count("*").alias("n")).where("n > 1")
    candidates = in_bands.join(hubs, "band").where("set_key != hub").select("set_key", "hub").distinct()
    clusters = connected_components(candidates, "set_key", "hub", hashed_ids=True).withColumnsRenamed(
        {"vertex": "set_key", "component": "cluster"}
    )

    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / TILE_CLASSES).cast("int").alias("blocks"))
    members = classes.join(clusters.join(sizes, "cluster"), "set_key").select(
        F.col("first_id").alias("id"), "set_key", "cluster", "blocks", "signature"
    )
    sets = (
        rows.join(members, "id")
        .select("text", "set_key", "cluster", "blocks", "signature")
        .mapInArrow(
            whole_sets, "set_key binary, cluster binary, blocks int, signature binary, shingles binary"
        )
    )
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    tiles = sets.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    links = tiles.groupBy(
        "cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    ).applyInArrow(lambda tile: confirmed_links(tile, percent), "src binary, dst binary")

    groups = connected_components(links, "src", "dst", hashed_ids=True).withColumnRenamed("vertex", "set_key")
    linked = classes.select("set_key", "first_id").join(groups, "set_key")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(smallest, "component").select("set_key", "component_id")
    of_class = classes.join(linked, "set_key", "left").select(
        "set_key", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return (
        prints.select("id", "n_shingles", "set_key")
        .join(of_class, "set_key", "left")
        .select(
            F.col("id").alias(id_column),
            "n_shingles",
            F.coalesce("component_id", "id").alias("component_id"),
            F.coalesce("component_id", "id").eqNullSafe(F.col("id")).alias("kept"),
        )
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), percent=85)
