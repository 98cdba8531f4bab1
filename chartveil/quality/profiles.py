"""Column profiles: missing values, distinct values and skew."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.functions.values import total
from chartveil.operators.joins import union_all
from chartveil.sources.extract import Source, open_extract
from chartveil.sources.schemas import CLINICAL_TABLES, create_literal_df

COLUMN_LIST_SCHEMA = {
    "table_name": "string",
    "column_no": "int",
    "column_name": "string",
}


def extract_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile an extract's clinical tables to detect missing values and hot keys before a run.

    Counts are exact. ``top_count`` is the row count of a column's most frequent value.
    """
    extract = open_extract(spark, source)
    return profile_columns(
        spark, {name: extract.stored(name) for name in CLINICAL_TABLES}
    )


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile all non-array columns with one scan per table. Empty strings count as missing."""
    scalar_tables = {
        name: df.select(
            *(column for column, dtype in df.dtypes if not dtype.startswith("array"))
        )
        for name, df in tables.items()
    }
    columns = (
        (name, index, column)
        for name, df in scalar_tables.items()
        for index, column in enumerate(df.columns)
    )
    profiles = union_all(
        _profile_table(df).withColumn("table_name", F.lit(name))
        for name, df in scalar_tables.items()
    )
    return (
        create_literal_df(spark, COLUMN_LIST_SCHEMA, columns)
        .join(profiles, ["table_name", "column_no"], "left")
        .drop("column_no")
        .fillna(0, ["n_rows", "n_missing", "n_distinct", "top_count"])
    )


def _profile_table(df: DataFrame) -> DataFrame:
    """Unpivot into one value column per data type, then derive column stats from value counts."""
    dtypes = dict.fromkeys(["string", *(dtype for _, dtype in df.dtypes)])
    value_columns = {dtype: f"value_{index}" for index, dtype in enumerate(dtypes)}
    stack_args = []
    for index, (column, dtype) in enumerate(df.dtypes):
        value = f"NULLIF({column}, '')" if dtype == "string" else column
        stack_args.append(str(index))
        stack_args.extend(
            value if value_type == dtype else f"CAST(NULL AS {value_type})"
            for value_type in value_columns
        )
    stack_columns = ["column_no", *value_columns.values()]
    stack_expr = f"stack({len(df.columns)}, {', '.join(stack_args)}) AS ({', '.join(stack_columns)})"

    has_value = F.expr(
        " OR ".join(f"{value_col} IS NOT NULL" for value_col in value_columns.values())
    )
    return (
        df.selectExpr(stack_expr)
        .groupBy(*stack_columns)
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("n_rows"),
            total(F.when(~has_value, F.col("count"))).alias("n_missing"),
            F.count_if(has_value).alias("n_distinct"),
            F.max(F.when(has_value, F.col("count"))).alias("top_count"),
            F.max(F.length(value_columns["string"])).alias("max_length"),
        )
    )
