"""Dictionary-encode frequently repeated values to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartveil.operators.salting import SAMPLE_ROWS


class DictionaryEncoder:
    """Assign integer ids to combinations of text and code ``columns`` repeated in a bounded sample.

    Other combinations stay unencoded, so the sample affects only row size, not correctness.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str], n_rows: int) -> None:
        self._columns = columns
        fraction = min(SAMPLE_ROWS / max(n_rows, 1), 1.0)
        sample = df.select(F.struct(*columns).alias("common")).sample(fraction, seed=0)
        repeated_values = sample.groupBy("common").count().filter("count > 1")
        sorted_values = repeated_values.agg(
            F.sort_array(F.collect_list("common")).alias("all")
        )
        dictionary_df = sorted_values.select(
            F.posexplode("all").alias("shorthand", "common")
        )
        self._numbered = F.broadcast(
            df.sparkSession.createDataFrame(dictionary_df.toArrow())
        )

    def shorten(self, df: DataFrame) -> DataFrame:
        """Encode the columns as an id in ``shorthand``, or a struct in ``longhand`` if unmatched."""
        values = F.struct(*self._columns)
        return (
            df.join(self._numbered, values == F.col("common"), "left")
            .withColumn("longhand", F.when(F.isnull("shorthand"), values))
            .drop("common", *self._columns)
        )

    def spell_out(self, df: DataFrame) -> DataFrame:
        """Decode the columns encoded by ``shorten``, preserving the partitioning."""
        values = F.coalesce("common", "longhand")
        return (
            df.join(self._numbered, "shorthand", "left")
            .withColumns({name: values[name] for name in self._columns})
            .drop("shorthand", "common", "longhand")
        )
