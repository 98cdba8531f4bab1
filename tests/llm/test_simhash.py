"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from chartveil.llm.bit_slices import find_near_pairs
from chartveil.llm.queries import simhash_groups
from chartveil.llm.simhash import (
    choose_bucket_blocks,
    drop_near_duplicates,
    link_fingerprints,
)
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, table, write_corpus
from tests.support.extracts import read_table


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + 4]).encode(), 42)
        for n in shingle_starts
    ]
    return sum(
        2**bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_near_pairs(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= radius
    ]


def make_clustered_fingerprints(n_fingerprints, n_centres, max_bit_flips):
    rng = random.Random(n_fingerprints)
    centres = [rng.getrandbits(64) for _ in range(n_centres)]
    bit_flips = (
        rng.sample(range(64), rng.randint(0, max_bit_flips))
        for _ in range(n_fingerprints)
    )
    return [rng.choice(centres) ^ sum(2**bit for bit in bits) for bits in bit_flips]


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8])
def test_bit_sliced_near_pairs_match_brute_force_within_groups(radius):
    sizes = np.array([1, 2, 61, 64, 3, 200, 1, 130])
    fingerprints = make_clustered_fingerprints(sizes.sum().item(), 3, 6)
    group_ids = np.repeat(range(len(sizes)), sizes)
    batches = find_near_pairs(np.array(fingerprints, np.uint64), sizes, radius)
    assert sorted(pair for batch in batches for pair in zip(*batch, strict=True)) == [
        (a, b)
        for a in range(len(fingerprints))
        for b in range(a + 1, len(fingerprints))
        if group_ids[a] == group_ids[b]
        and (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


@pytest.mark.parametrize(("bucket_blocks", "tile_size"), [(1, 4096), (2, 16), (3, 50)])
def test_connected_components_match_brute_force_for_any_bucketing(
    spark, bucket_blocks, tile_size
):
    fingerprints = {
        *make_clustered_fingerprints(600, 2, 7),
        *make_clustered_fingerprints(300, 60, 4),
    }
    signed_fingerprints = np.array(list(fingerprints), np.uint64).view(np.int64)
    nodes_df = spark.createDataFrame(
        [(value,) for value in signed_fingerprints.tolist()], "node long"
    )
    edge_rows = link_fingerprints(nodes_df, 4, bucket_blocks, tile_size).collect()
    edges = [(left % 2**64, right % 2**64) for left, right in edge_rows]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, brute_force_near_pairs(fingerprints, 4)
    )
    assert len(edges) < len(brute_force_near_pairs(fingerprints, 4)) / 4


def test_bucket_key_width_grows_with_corpus_size():
    assert [
        choose_bucket_blocks(n_fingerprints, 4)
        for n_fingerprints in (0, 10**10, 10**12)
    ] == [2, 3, 4]


def test_document_groups_match_brute_force(spark, sample, tmp_path):
    texts = [row["text"] for row in read_table(sample / "documents.parquet")]
    texts += [
        *EDGE_CASE_TEXTS,
        "A B",
        "a\x0bb",
        "É b",
        "é b",
        "a\x1cb",
        generate_text(0, 30_000),
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, texts[7]), (None, "all alone")]
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {value for _, value in doc_fingerprints}
    components = reference_components(
        fingerprints, brute_force_near_pairs(fingerprints, 4)
    )
    min_doc_ids = {}
    for doc_id, value in sorted(row for row in doc_fingerprints if row[0] is not None):
        min_doc_ids.setdefault(components[value], doc_id)
    expected = [
        (doc_id, f"{value:016x}", min_doc_ids.get(components[value]))
        for doc_id, value in doc_fingerprints
    ]
    actual = simhash_groups(spark, write_corpus(tmp_path, documents=rows)).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert max(map(len, components.values())) > 1


def test_deduplication_keeps_one_row_per_group(spark):
    first, second, third = (generate_text(seed, 2000) for seed in range(3))
    rows = [(4, first), (2, f"{first} more"), (None, first), (7, second), (7, second)]
    rows += [(None, third), (8, None), (9, ""), (7, "another text under a used id")]
    documents_df = table(spark, "documents", rows).selectExpr(
        "*", "1 AS row", "2 AS `iden.tity`"
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        (rows[n] for n in (1, 3, 5, 6, 8)), key=str
    )
