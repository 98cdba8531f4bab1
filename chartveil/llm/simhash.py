"""Group near-duplicate documents by SimHash fingerprint.

Fingerprints are deduplicated before comparison. The 64 bits are then split into more blocks than
the maximum Hamming distance, so any two near-duplicates match on some combination of blocks and
share that combination's bucket. Buckets are compared in bounded tiles using bit slicing. Each task
emits a spanning forest instead of all matching pairs, and connected components merges the forests.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartveil.errors import ConfigurationError
from chartveil.llm.batches import map_each_text, slice_by_size
from chartveil.llm.bit_slices import unpack_bits, find_near_pairs
from chartveil.llm.frames import broadcast_if_small
from chartveil.operators.components import connected_components
from chartveil.operators.joins import join_derived
from chartveil.operators.ranking import first_per_group
from chartveil.sources.locations import ScratchSpace

SEED = 42
N_BITS = 64
VALUES_PER_BATCH = 2**18
# Bucket keys are sized so that at most about this many unrelated fingerprints collide.
MAX_COLLISIONS_PER_BUCKET = 1024
MAX_BUCKET_BLOCKS = 4


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Return the SimHash of a text's word shingles as a signed 64-bit integer.

    Words are split on ASCII whitespace, and A-Z is lowercased. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles, including duplicates. A text shorter than one
    shingle is treated as a single shingle, and null or blank text has fingerprint 0.
    """
    return map_each_text(
        text, partial(_fingerprint, shingle_words=shingle_words), "long"
    )


def _fingerprint(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(N_BITS, np.uint32)
    for start in range(0, len(hashes), VALUES_PER_BATCH):
        bit_counts += unpack_bits(hashes[start : start + VALUES_PER_BATCH]).sum(
            axis=0, dtype=np.uint32
        )
    return (
        np.packbits(bit_counts > len(hashes) // 2, bitorder="little").view("<i8").item()
    )


def group_near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return the ``key``, ``fingerprint`` and ``component_id`` of each row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is
    the smallest key in the connected component.

    Null and blank texts share fingerprint 0. Duplicate rows are preserved. Rows with null keys are
    grouped as usual, and a group with only null keys has a null id. Other columns are ignored.
    """
    scratch = ScratchSpace(documents.sparkSession)
    fingerprints = scratch.keep(
        documents.select(
            F.col(key).alias("key"), fingerprint(text, shingle_words).alias("node")
        )
    )
    with ScratchSpace(documents.sparkSession) as staging:
        nodes = staging.keep(
            fingerprints.groupBy("node").agg(F.min("key").alias("key"))
        )
        edges = link_fingerprints(
            nodes, max_distance, choose_bucket_blocks(nodes.count(), max_distance)
        )
        roots = connected_components(edges, "left", "right", staging.keep)
        node_roots = nodes.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        component_ids = node_roots.groupBy("root").agg(
            F.min("key").alias("component_id")
        )
        components = scratch.keep(
            join_derived(node_roots, component_ids, "root").drop("root", "key")
        )
    return fingerprints.join(components, "node").select(
        F.col("key").alias(key), F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", **options: int
) -> DataFrame:
    """Deduplicate to exactly one full row per near-duplicate group, keeping the smallest key.

    Null keys sort last, and identical rows collapse to one. ``options`` are passed to
    ``group_near_duplicates``.
    """
    # Include the text hash to distinguish rows with null or duplicate keys.
    identity = F.struct(
        F.isnull(key).alias("lacks_key"),
        F.col(key).alias("key"),
        F.xxhash64(text).alias("content"),
    )
    keyed = documents.select(identity.alias("identity"), F.col(text).alias("text"))
    groups = group_near_duplicates(keyed, "identity", "text", **options)
    is_first = F.col("identity") == F.col("component_id")
    counts = groups.groupBy("identity", is_first.alias("is_first")).count()
    # Most rows are unique or first in their group, so join against the duplicates only.
    duplicates = ScratchSpace(documents.sparkSession).keep(
        counts.filter("count > 1 OR NOT is_first")
    )
    rows = documents.select(identity.alias("identity"), F.struct("*").alias("row"))
    row_bytes = F.octet_length(F.to_json("identity"))
    deduplicated = rows.join(
        broadcast_if_small(duplicates, row_bytes), "identity", "left_anti"
    )
    if not (tied_keys := duplicates.filter("is_first")).isEmpty():
        tied_rows = rows.join(
            broadcast_if_small(tied_keys, row_bytes), "identity", "left_semi"
        )
        tiebreaker = F.to_json(F.col("row").dropFields(text))
        deduplicated = deduplicated.union(
            first_per_group(tied_rows, ["identity"], [tiebreaker])
        )
    return deduplicated.select("row.*")


def choose_bucket_blocks(n_fingerprints: int, max_distance: int) -> int:
    """Return the number of blocks per bucket key. This affects performance only, not results.

    More blocks give smaller buckets, but replicate each fingerprint to more of them. At distance 4,
    two blocks give 15 keys of 21 bits, three give 35 of 27 bits, and four give 70 of 32 bits.
    """
    for blocks in range(2, MAX_BUCKET_BLOCKS):
        key_bits = N_BITS * blocks // max(max_distance + blocks, 1)
        if n_fingerprints <= MAX_COLLISIONS_PER_BUCKET * 2**key_bits:
            return blocks
    return MAX_BUCKET_BLOCKS


def link_fingerprints(
    nodes: DataFrame, max_distance: int, bucket_blocks: int = 2, tile_size: int = 4096
) -> DataFrame:
    """Return edges (``left``, ``right``) connecting the near-duplicate fingerprints in ``node``.

    The edges form the same connected components as all pairs within ``max_distance`` would.
    Fingerprints in a bucket match on ``bucket_blocks`` blocks, and a tile holds up to about
    ``tile_size`` fingerprints.
    """
    if max_distance < 0 or bucket_blocks < 1 or max_distance + bucket_blocks > N_BITS:
        raise ConfigurationError("The distance and the blocks must fit into 64 bits.")
    masks = F.array(
        *(
            F.lit(mask).cast("long")
            for mask in _build_bucket_masks(max_distance, bucket_blocks)
        )
    )
    bucketed = nodes.select("node", F.explode(masks).alias("mask")).select(
        "node",
        F.xxhash64("mask", F.col("node").bitwiseAND(F.col("mask"))).alias("bucket"),
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["nodes"].value_lengths().to_numpy()
            for tiles in slice_by_size(sizes, VALUES_PER_BATCH):
                values = batch["nodes"][tiles].flatten().to_numpy()
                yield _spanning_forest(values, sizes[tiles], max_distance)

    return _build_tiles(bucketed, tile_size).mapInArrow(
        find_edges, "left long, right long"
    )


def _build_bucket_masks(max_distance: int, bucket_blocks: int) -> list[int]:
    n_blocks = max_distance + bucket_blocks
    boundaries = [N_BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [2**high - 2**low for low, high in pairwise(boundaries)]
    masks = [sum(subset) for subset in combinations(block_masks, bucket_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_tiles(bucketed: DataFrame, tile_size: int) -> DataFrame:
    """Collect buckets into ``nodes`` arrays, one per tile.

    An oversized bucket is hash-partitioned, and each pair of partitions forms a tile.
    """
    sizes = bucketed.groupBy("bucket").count().filter(F.col("count") > 1)
    size = F.col("count")
    n_parts = F.when(size > tile_size, F.ceil(2 * size / tile_size)).otherwise(1)
    candidates = join_derived(
        bucketed, sizes.select("bucket", n_parts.alias("n_parts")), "bucket"
    )
    part = F.pmod(F.xxhash64("node"), F.col("n_parts"))
    other_part = F.col("other")
    return (
        candidates.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
        )
        .filter((part != other_part) | (F.col("n_parts") == 1))
        .groupBy("bucket", F.least(part, other_part), F.greatest(part, other_part))
        .agg(F.collect_list("node").alias("nodes"))
        .select("nodes")
    )


def _spanning_forest(
    values: np.ndarray, sizes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Run union-find on near pairs within tiles, linking each value to its component's minimum."""
    nodes, node_indices = np.unique(values, return_inverse=True)
    root = np.arange(len(nodes))
    for left, right in find_near_pairs(values.view(np.uint64), sizes, max_distance):
        edges = node_indices[np.stack([left, right])]
        while (edges := root[edges][:, root[edges[0]] != root[edges[1]]]).size:
            np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
    is_child = nodes != nodes[root]
    return pa.record_batch({"left": nodes[is_child], "right": nodes[root][is_child]})
