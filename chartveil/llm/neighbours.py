"""Approximate maximum inner product search with a permutation index.

Each vector is stored with an ordered list of its nearest pivots, the first of which defines its
cell. Cells are packed into equal-sized shards, and a large cell spans several. A query probes the
shards of its nearest cells, where an inverted file selects candidates by footrule distance for
reranking by exact inner product. Each task processes one shard and one block of queries at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartveil.errors import ConfigurationError
from chartveil.llm.frames import broadcast_if_small, sample_rows
from chartveil.llm.permutations import (
    ROWS_PER_BATCH,
    InvertedFile,
    Pivots,
    top_n_columns,
    inner_products,
    split_norms,
)
from chartveil.operators.ranking import first_per_group, top_n_per_group
from chartveil.sources.locations import ScratchSpace
from chartveil.sources.schemas import to_ddl, create_empty_df

SAMPLE_PER_PIVOT = 4
QUERIES_PER_BLOCK = 8192
QUERIES_PER_BATCH = 256
DEMAND_ROW_BYTES = 32
# Minimum number of candidates to rerank per requested neighbour, even for small shards.
CANDIDATES_PER_NEIGHBOUR = 8

RESULT_COLUMN_TYPES = {
    "effort": "bigint",
    "query_id": "bigint",
    "vec_id": "bigint",
    "score": "double",
}


class SearchEffort(NamedTuple):
    """The fraction of cells to probe and the fraction of each shard's vectors to rerank."""

    cells: float
    reranked: float


EXHAUSTIVE = SearchEffort(1.0, 1.0)
EFFORT_LEVELS = (
    SearchEffort(1 / 32, 1 / 32),
    SearchEffort(1 / 4, 1 / 16),
    SearchEffort(2 / 3, 1 / 8),
    SearchEffort(1.0, 1 / 3),
)


@dataclass(frozen=True)
class PermutationIndex:
    """Sharded index whose ``entries`` hold ``shard``, ``vec_id``, ``vector`` and ``permutation``.

    ``cell_shards`` holds the first and last shard of each cell. An empty index has no pivots.
    """

    entries: DataFrame
    pivots: Pivots | None = None
    cell_shards: np.ndarray | None = None


def select_valid_vectors(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for valid rows, deduplicated by key.

    Drops rows with a null key and vectors that are null, empty, all zero or contain a null or
    non-finite component. For duplicate keys, the first vector in sort order is kept.
    """
    vectors_df = df.select(
        F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector")
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("vector", lambda component: component != 0)
    valid_df = vectors_df.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)
    return first_per_group(valid_df, ["vec_id"], ["vector"])


def build_index(
    vectors: DataFrame, n_pivots: int = 1024, depth: int = 64, shard_size: int = 8192
) -> PermutationIndex:
    """Index each vector from ``select_valid_vectors`` by its ``depth`` nearest pivots.

    Pivots are chosen from a sample of four times ``n_pivots`` vectors. Vectors whose dimension
    differs from the most common one are not comparable and are dropped.
    """
    if not (1 <= n_pivots < 2**15 and 1 <= depth < 2**8 and shard_size >= 1):
        raise ConfigurationError(
            "An index takes up to 32,767 pivots and a depth of up to 255."
        )
    with ScratchSpace(vectors.sparkSession) as scratch:
        vectors = scratch.keep(vectors)
        dim_counts_df = vectors.groupBy(F.size("vector").alias("length")).count()
        modal_dim = dim_counts_df.orderBy(F.desc("count"), "length").first()
        if modal_dim is None:
            return PermutationIndex(ScratchSpace(vectors.sparkSession).keep(vectors))
        vectors = vectors.filter(F.size("vector") == modal_dim["length"])
        sample_df = sample_rows(
            vectors, "vec_id", modal_dim["count"], SAMPLE_PER_PIVOT * n_pivots
        )
        pivots = Pivots(_to_matrix(sample_df.toArrow()["vector"]), n_pivots, depth)
        permutations_df = scratch.keep(
            vectors.withColumn("permutation", _nearest_pivots(pivots, pivots.depth))
        )

        cell = F.col("permutation")[0].cast("int")
        sizes = np.zeros(len(pivots), int)
        for position, size in permutations_df.groupBy(cell).count().collect():
            sizes[position] = size
        starts = np.cumsum(sizes) - sizes
        shard_size = math.ceil(
            modal_dim["count"] / math.ceil(modal_dim["count"] / shard_size)
        )
        position = F.lit(starts)[cell] + F.pmod(
            F.xxhash64("vec_id"), F.lit(sizes)[cell]
        )
        entries = permutations_df.withColumn("shard", F.floor(position / shard_size))
        cell_shards = (
            np.stack([starts, np.maximum(starts + sizes - 1, starts)]) // shard_size
        )
        return PermutationIndex(
            ScratchSpace(vectors.sparkSession).keep(entries), pivots, cell_shards
        )


def search(
    index: PermutationIndex, queries: DataFrame, k: int, effort: SearchEffort
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Queries come from ``select_valid_vectors``, and self-matches are excluded by key. The score is
    the exact inner product in double precision, with ties broken by ascending key. A query returns
    all other vectors if there are fewer than ``k``, and none if its dimension is not the index's.
    """
    return _search(index, queries, k, [effort]).select(
        "query_id", "rank", "vec_id", "score"
    )


def choose_effort(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    n_trials: int = 128,
) -> tuple[SearchEffort, float]:
    """Return the lowest effort level that reaches ``recall``, along with its measured recall.

    Runs up to ``n_trials`` sampled queries at every effort level in a single pass over the index.
    The last level is an exhaustive search, which provides the ground truth.
    """
    efforts = (*EFFORT_LEVELS, EXHAUSTIVE)
    with ScratchSpace(queries.sparkSession) as scratch:
        sample_df = scratch.keep(
            sample_rows(queries, "vec_id", queries.count(), n_trials)
        )
        rows = _search(index, sample_df, k, efforts).collect()
    matches = [
        {(r.query_id, r.vec_id) for r in rows if r.effort == n}
        for n in range(len(efforts))
    ]
    recalls = [
        len(pairs & matches[-1]) / len(matches[-1]) if rows else 1.0
        for pairs in matches
    ]
    return next(
        pair
        for pair in zip(efforts, recalls, strict=True)
        if pair[1] >= min(recall, 1.0)
    )


def _search(
    index: PermutationIndex, queries: DataFrame, k: int, efforts: Sequence[SearchEffort]
) -> DataFrame:
    """Search at each level in ``efforts``, recording the level's index in the ``effort`` column."""
    pivots = index.pivots
    if pivots is None:
        return create_empty_df(
            queries.sparkSession, {**RESULT_COLUMN_TYPES, "rank": "int"}
        )
    queries = queries.filter(F.size("vector") == pivots.directions.shape[1])
    visits, shards = _assign_query_blocks(
        _visits(index, queries, efforts), index.entries
    )

    def search_cogroup(block: pa.Table, shard: pa.Table) -> pa.Table:
        batches = [
            pa.record_batch(
                [*[np.empty(0, int)] * 3, np.empty(0)], list(RESULT_COLUMN_TYPES)
            )
        ]
        for effort_idx, effort in enumerate(efforts):
            if shard and (
                effort_queries := block.filter(pc.field("effort") == effort_idx)
            ):
                for columns in _search_shard(pivots, effort_queries, shard, k, effort):
                    effort_col = np.full(len(columns[0]), effort_idx)
                    batches.append(
                        pa.record_batch(
                            [effort_col, *columns], list(RESULT_COLUMN_TYPES)
                        )
                    )
        return pa.Table.from_batches(batches)

    cogrouped = visits.groupBy("shard", "block").cogroup(
        shards.groupBy("shard", "block")
    )
    matches_df = cogrouped.applyInArrow(search_cogroup, to_ddl(RESULT_COLUMN_TYPES))
    return top_n_per_group(
        matches_df, ["effort", "query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )


def _to_matrix(
    lists: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    values = pa.chunked_array(lists).combine_chunks().flatten().to_numpy()
    return values.astype(dtype).reshape(len(lists), -1)


def _nearest_pivots(pivots: Pivots, n_nearest: int) -> Column:
    def rank_pivots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BATCH):
                nearest = pivots.order(
                    _to_matrix(batch[start : start + ROWS_PER_BATCH]), n_nearest
                )
                offsets = np.arange(0, nearest.size + 1, n_nearest)
                yield pa.ListArray.from_arrays(offsets, nearest.ravel())

    return F.arrow_udf(rank_pivots, "array<short>")("vector")


def _visits(
    index: PermutationIndex, queries: DataFrame, efforts: Sequence[SearchEffort]
) -> DataFrame:
    """Explode each query into one row per effort level and shard overlapping its nearest cells."""
    n_cells = [math.ceil(effort.cells * len(index.pivots)) for effort in efforts]
    first, last = map(F.lit, index.cell_shards)
    cells = F.slice("nearest", 1, F.col("n_cells")).cast("array<int>")
    shards = F.flatten(
        F.transform(cells, lambda cell: F.sequence(first[cell], last[cell]))
    )
    routes_df = (
        queries.withColumn(
            "nearest", _nearest_pivots(index.pivots, max(*n_cells, index.pivots.depth))
        )
        .select("*", F.posexplode(F.lit(n_cells)).alias("effort", "n_cells"))
        .select(
            "effort",
            F.col("vec_id").alias("query_id"),
            F.col("vector").alias("query"),
            F.slice("nearest", 1, index.pivots.depth).alias("permutation"),
            F.array_distinct(shards).alias("shard"),
        )
    )
    return (
        ScratchSpace(queries.sparkSession)
        .keep(routes_df)
        .withColumn("shard", F.explode("shard"))
    )


def _assign_query_blocks(
    visits: DataFrame, entries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Hash each shard's queries into blocks and replicate the shard's entries per ``block``.

    A shard is replicated only as often as its query count requires, and dropped if it has none.
    """
    n_blocks = F.ceil(F.count("*") / QUERIES_PER_BLOCK).alias("n_blocks")
    block_counts_df = ScratchSpace(visits.sparkSession).keep(
        visits.groupBy("shard").agg(n_blocks)
    )
    lookup_df = broadcast_if_small(block_counts_df, DEMAND_ROW_BYTES)
    query_block = F.pmod(F.xxhash64("query_id"), F.col("n_blocks"))
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    return (
        visits.join(lookup_df, "shard")
        .withColumn("block", query_block)
        .drop("n_blocks"),
        entries.join(lookup_df, "shard")
        .withColumn("block", all_blocks)
        .drop("n_blocks"),
    )


def _search_shard(
    pivots: Pivots, block: pa.Table, shard: pa.Table, k: int, effort: SearchEffort
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the query ids, vector ids and scores of each query's top matches in the shard."""
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    vectors = _to_matrix(shard["vector"])
    components, (_, norms) = np.ascontiguousarray(vectors.T), split_norms(vectors)
    # Round to float16 so that vectors with nominally equal norms rank by footrule distance alone.
    weights = (norms / norms.max()).astype(np.float16).astype(np.float32)
    shard_index = InvertedFile(_to_matrix(shard["permutation"], np.int16), len(pivots))
    n_candidates = max(
        math.ceil(effort.reranked * len(ids)), CANDIDATES_PER_NEIGHBOUR * k
    )
    for start in range(0, len(block), QUERIES_PER_BATCH):
        queries = block[start : start + QUERIES_PER_BATCH]
        query_ids = queries["query_id"].to_numpy()
        if n_candidates < len(ids):
            query_index = InvertedFile(
                _to_matrix(queries["permutation"], np.int16), len(pivots)
            )
            candidates = top_n_columns(
                pivots.cosine_at[shard_index.footrule(query_index)] * weights,
                n_candidates,
            )
        else:
            candidates = np.tile(np.arange(len(ids)), (len(queries), 1))
        scores = inner_products(_to_matrix(queries["query"]), components, candidates)
        # Take k + 1 results, since one of them may be a self-match.
        top_cols = top_n_columns(np.nan_to_num(scores), min(k + 1, candidates.shape[1]))
        match_ids, scores = (
            np.take_along_axis(arr, top_cols, 1) for arr in (ids[candidates], scores)
        )
        row, col = np.nonzero(match_ids != query_ids[:, None])
        yield query_ids[row], match_ids[row, col], scores[row, col]
