"""Top-N rows per group.

Spark applies a rank limit of up to ``MAX_TOP`` to each input partition before the shuffle, so only
a few rows per group and partition are shuffled, regardless of group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartveil.errors import ConfigurationError
from chartveil.functions.values import ColumnOrName

# The default of spark.sql.optimizer.windowGroupLimitThreshold.
MAX_TOP = 1000


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``rank_col``."""
    if not 1 <= n <= MAX_TOP:
        raise ConfigurationError(f"Can keep 1 to {MAX_TOP} rows per group, not {n}.")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, keys, order_by, 1, "rank_in_group").drop("rank_in_group")
