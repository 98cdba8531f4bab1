"""Reports for maintaining the code mappings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.operators.joins import union_all
from chartveil.plans.lookups import CODE_SET_SOURCE_COLUMNS, get_category_lookup
from chartveil.sources.extract import Extract, Source, open_extract

CODE_KEY = ["code_set", "source_code"]


def unmapped_codes(spark: SparkSession, source: Source) -> DataFrame:
    """List the local codes in use that map to no standard code, with affected row counts.

    ``reason`` is ``no_row`` if the code has no mapping row, or ``no_target`` if all of its mapping
    rows have a null target.
    """
    extract = open_extract(spark, source)
    encounter_types = get_category_lookup(extract, "enc_type").select(
        F.lit("enc_type").alias("code_set"),
        F.col("enc_type_c").cast("string").alias("source_code"),
        "target_code",
    )
    target_counts = (
        union_all([encounter_types, _get_mapping_rows(extract)])
        .groupBy(*CODE_KEY)
        .agg(F.count("target_code").alias("n_targets"))
    )
    return (
        _count_code_usage(
            extract, {"enc_type": ("pat_enc", "enc_type_c"), **CODE_SET_SOURCE_COLUMNS}
        )
        .join(target_counts, CODE_KEY, "left")
        .filter(F.isnull("n_targets") | (F.col("n_targets") == 0))
        .select(
            "code_set",
            F.col("source_code").alias("code"),
            F.when(F.isnull("n_targets"), "no_row")
            .otherwise("no_target")
            .alias("reason"),
            F.col("n_uses").alias("n_rows"),
        )
    )


def mapping_fanout(spark: SparkSession, source: Source) -> DataFrame:
    """Find local codes with multiple mapping rows and count the extra rows from join fan-out."""
    extract = open_extract(spark, source)
    return (
        _get_mapping_rows(extract)
        .groupBy(*CODE_KEY)
        .agg(
            F.count("*").alias("n_mappings"),
            F.count_distinct("target_code").alias("n_targets"),
        )
        .filter(F.col("n_mappings") > 1)
        .join(_count_code_usage(extract, CODE_SET_SOURCE_COLUMNS), CODE_KEY, "left")
        .fillna({"n_uses": 0})
        .withColumn("n_extra_rows", F.col("n_uses") * (F.col("n_mappings") - 1))
    )


def _get_mapping_rows(extract: Extract) -> DataFrame:
    mappings = extract.table("code_mapping", having=["source_code"])
    return mappings.filter(F.col("code_set").isin(*CODE_SET_SOURCE_COLUMNS)).select(
        *CODE_KEY, "target_code"
    )


def _count_code_usage(
    extract: Extract, source_columns: Mapping[str, tuple[str, str]]
) -> DataFrame:
    return union_all(
        extract.table(table, having=[column])
        .groupBy(column)
        .count()
        .select(
            F.lit(code_set).alias("code_set"),
            F.col(column).cast("string").alias("source_code"),
            F.col("count").alias("n_uses"),
        )
        for code_set, (table, column) in source_columns.items()
    )
