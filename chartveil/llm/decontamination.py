"""Detect benchmark contamination in documents, using only native Spark expressions.

A document contains a benchmark item if it has a given fraction of the item's word shingles. The
item's bottom-k MinHash sketch is a random sample of its shingles, so the fraction of the sketch
found in a document estimates containment. Items are partitioned by size, and each partition uses
the shortest sketch with a negligible false negative rate. A document's sketch is every hash up to
the largest indexed one. It therefore grows with the document, whereas a fixed-length sketch would
miss a short item in a long text. Candidates are then verified against the exact shingle sets.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartveil.errors import ConfigurationError
from chartveil.llm.frames import left_join_columns, broadcast_if_small
from chartveil.operators.ranking import first_per_group
from chartveil.sources.locations import ScratchSpace

# Min-hash matches required for a candidate, so that one common phrase is not enough.
MIN_HITS = 3
# False negative probability for an item right at the containment threshold.
MISS_PROBABILITY = 1e-9
# Partition p holds the items with a shingle count in (2^(p-1), 2^p].
N_PARTITIONS = 32
ROW_BYTES = 128


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Flag the documents that contain items from ``benchmark`` (``item_id``, ``text``).

    Adds ``contaminated``, ``n_items``, and the ``item_id`` and ``containment`` of the item with
    the highest containment, breaking ties by smallest id. The last two are null for clean rows.

    Words are lowercased runs of letters and digits. A text shorter than a shingle is treated as
    one shingle, so such an item only matches a document with exactly those words. A text that is
    null or has no words matches nothing. Items are deduplicated by text, keeping the smallest id.
    Duplicate documents are preserved, and existing columns with the output names are replaced.
    """
    if not 0 < min_containment <= 1 or shingle_words < 1:
        raise ConfigurationError(
            "Containment must be in (0, 1], and a shingle needs a word."
        )
    texts = documents.select(
        _content_hash(F.col(text)).alias("digest"), F.col(text).alias("text")
    )
    with ScratchSpace(documents.sparkSession) as scratch:
        distinct_items = benchmark.groupBy("text").agg(
            F.min("item_id").alias("item_id")
        )
        hashed_items = distinct_items.withColumn("item", _content_hash(F.col("text")))
        items = scratch.keep(_with_shingle_set(hashed_items, shingle_words))
        sketches = scratch.keep(_build_sketches(items, min_containment))
        candidates = scratch.keep(_find_candidates(texts, sketches, shingle_words))
        scored = _compute_containment(texts, items, candidates, shingle_words)
        matches = ScratchSpace(documents.sparkSession).keep(
            _select_best_match(scored.filter(F.col("containment") >= min_containment))
        )
    flagged = left_join_columns(
        documents,
        _content_hash(documents[text]),
        broadcast_if_small(matches, ROW_BYTES),
        "digest",
    )
    return flagged.withColumns(
        {
            "contaminated": F.isnotnull("n_items"),
            "n_items": F.coalesce("n_items", F.lit(0)),
        }
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", **options: float
) -> DataFrame:
    """Drop the rows flagged by ``flag_contamination``, preserving the input columns."""
    nested = documents.select(F.col(text).alias("text"), F.struct("*").alias("row"))
    return (
        flag_contamination(nested, benchmark, **options)
        .filter("NOT contaminated")
        .select("row.*")
    )


def sketch_length(n_shingles: int, min_containment: float) -> int:
    """Return the number of min-hashes needed per item, given a partition's max shingle count."""
    n_shared = math.floor(min_containment * n_shingles)
    for length in count(MIN_HITS):
        misses = sum(
            math.comb(n_shared, hits) * math.comb(n_shingles - n_shared, length - hits)
            for hits in range(MIN_HITS)
        )
        if (
            length >= n_shingles
            or misses / math.comb(n_shingles, length) <= MISS_PROBABILITY
        ):
            return length


def _content_hash(text: Column) -> Column:
    """Hash a text into a join key, so duplicates are verified once regardless of their ids."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _with_words(texts: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return texts.withColumn("words", words).drop("text")


def _shingles(width: int) -> Column:
    """Build shingles by zipping shifted ``words`` slices, since lambdas don't support codegen."""
    n_shingles = F.greatest(F.size("words") - width + 1, F.lit(1))
    shifted = (F.slice("words", i + 1, n_shingles).alias(f"w{i}") for i in range(width))
    return F.arrays_zip(*shifted)


def _spelled(shingle: Column, width: int) -> Column:
    return F.concat_ws(" ", *(shingle[f"w{i}"] for i in range(width)))


def _with_shingle_set(texts: DataFrame, width: int) -> DataFrame:
    shingles = F.transform(_shingles(width), lambda shingle: _spelled(shingle, width))
    return (
        _with_words(texts)
        .withColumn("shingles", F.array_distinct(shingles))
        .drop("words")
    )


def _build_sketches(items: DataFrame, min_containment: float) -> DataFrame:
    """Return one row per item and min-hash, with the item's candidate threshold ``min_hits``."""
    lengths = F.lit([sketch_length(2**p, min_containment) for p in range(N_PARTITIONS)])
    n_shingles = F.size("shingles")
    partition = F.length(F.bin(n_shingles - 1))
    hashes = F.array_sort(F.transform("shingles", lambda shingle: F.xxhash64(shingle)))
    return items.filter(n_shingles > 0).select(
        "item",
        F.least(F.floor(n_shingles * min_containment), F.lit(MIN_HITS)).alias(
            "min_hits"
        ),
        F.explode(F.slice(hashes, 1, lengths[partition])).alias("min_hash"),
    )


def _find_candidates(texts: DataFrame, sketches: DataFrame, width: int) -> DataFrame:
    [max_hash] = sketches.agg(F.max("min_hash")).first()
    return (
        _with_words(texts)
        .select("digest", F.explode(_shingles(width)).alias("shingle"))
        .select(
            "digest", F.xxhash64(_spelled(F.col("shingle"), width)).alias("min_hash")
        )
        .filter(F.col("min_hash") <= F.lit(max_hash))
        .join(broadcast_if_small(sketches, ROW_BYTES), "min_hash")
        .groupBy("digest", "item", "min_hits")
        .agg(F.size(F.collect_set("min_hash")).alias("hits"))
        .filter("hits >= min_hits")
        .select("digest", "item")
    )


def _compute_containment(
    texts: DataFrame, items: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Return the exact containment of each candidate pair. Only candidate texts are reshingled."""
    matched = texts.join(
        broadcast_if_small(candidates, ROW_BYTES), "digest", "left_semi"
    )
    doc_shingles = _with_shingle_set(
        first_per_group(matched, ["digest"], ["digest"]), width
    )
    item_bytes = ROW_BYTES + 2 * F.octet_length(F.array_join("wanted", " "))
    item_shingles = broadcast_if_small(
        items.withColumnRenamed("shingles", "wanted"), item_bytes
    )
    containment = F.size(F.array_intersect("shingles", "wanted")) / F.size("wanted")
    # The documents are already partitioned by digest, so their shingles are never shuffled.
    pairs = candidates.join(item_shingles, "item").join(doc_shingles, "digest")
    return pairs.select("digest", "item_id", containment.alias("containment"))


def _select_best_match(matches: DataFrame) -> DataFrame:
    sort_key = F.struct(-F.col("containment"), F.isnull("item_id"), "item_id")
    return matches.groupBy("digest").agg(
        F.count("*").alias("n_items"),
        F.min(sort_key)["item_id"].alias("item_id"),
        F.max("containment").alias("containment"),
    )
