"""Count item co-occurrences without enumerating the pairs in each basket.

The counts are the product of the item-by-basket matrix and its transpose. Baskets are partitioned
into blocks and items into tiles, and each task multiplies two tiles of one block. Both are bounded
in size, so a basket containing every item costs a task no more than any other basket.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartveil.session import send_with_tasks

# Baskets per matrix multiplication. Counts of this size are exact in float32.
BASKETS_PER_PRODUCT = 4096

MIN_BLOCKS = 8


def count_shared_baskets(
    memberships: DataFrame,
    basket_col: str,
    item_col: str,
    rows_per_block: int = 500_000,
    items_per_tile: int = 2048,
) -> DataFrame:
    """Return each co-occurring pair ``item_a`` < ``item_b`` with its basket count ``n_both``.

    ``memberships`` must be materialized, with one row per basket and item. Items must be strings.
    """
    n_rows, n_items = memberships.agg(
        F.count("*"), F.approx_count_distinct(item_col)
    ).first()
    n_blocks = max(math.ceil(n_rows / rows_per_block), MIN_BLOCKS)
    n_tiles = max(math.ceil(n_items / items_per_tile), 1)
    tiled_df = memberships.select(
        F.col(basket_col).alias("basket"),
        F.col(item_col).alias("item"),
        F.pmod(F.xxhash64(basket_col), F.lit(n_blocks)).alias("block"),
        F.pmod(F.xxhash64(item_col), F.lit(n_tiles)).alias("tile"),
        F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1))).alias("other_tile"),
    ).withColumns(
        {
            "left_tile": F.least("tile", "other_tile"),
            "right_tile": F.greatest("tile", "other_tile"),
        }
    )
    partial_counts = tiled_df.groupBy("block", "left_tile", "right_tile").applyInArrow(
        _multiply_tiles, "left string, right string, n_both bigint"
    )
    return partial_counts.groupBy(
        F.least("left", "right").alias("item_a"),
        F.greatest("left", "right").alias("item_b"),
    ).agg(F.sum("n_both").alias("n_both"))


@send_with_tasks
def _multiply_tiles(rows: pa.Table) -> pa.Table:
    basket_indices, basket_names = _numbered(rows["basket"])
    item_indices, item_names = _numbered(rows["item"])
    left_items, right_items = (
        np.unique(item_indices[rows["tile"].to_numpy() == rows[tile_col].to_numpy()])
        for tile_col in ("left_tile", "right_tile")
    )

    counts = np.zeros((len(left_items), len(right_items)), dtype=np.int64)
    for offset in range(0, len(basket_names), BASKETS_PER_PRODUCT):
        batch_size = min(BASKETS_PER_PRODUCT, len(basket_names) - offset)
        batch_mask = (basket_indices >= offset) & (basket_indices < offset + batch_size)
        matrix = np.zeros((len(item_names), batch_size), dtype=np.float32)
        matrix[item_indices[batch_mask], basket_indices[batch_mask] - offset] = 1
        counts += (matrix[left_items] @ matrix[right_items].T).astype(np.int64)
    if np.array_equal(left_items, right_items):
        counts = np.triu(counts, 1)

    row_indices, col_indices = np.nonzero(counts)
    return pa.table(
        {
            "left": item_names.take(left_items[row_indices]),
            "right": item_names.take(right_items[col_indices]),
            "n_both": counts[row_indices, col_indices],
        }
    )


def _numbered(values: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values`` and return the indices and the dictionary."""
    encoded = values.combine_chunks().dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary
