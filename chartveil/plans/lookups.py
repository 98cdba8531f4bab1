"""Read and join the manually maintained category lookups and code mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartveil.errors import ExtractError
from chartveil.functions.demographics import sex_code
from chartveil.operators.joins import join_null_safe
from chartveil.sources.extract import Extract

# Maps each code set to the source table and column that hold its local codes.
CODE_SET_SOURCE_COLUMNS = {
    "frequency": ("order_med", "hv_discr_freq_id"),
    "rxnorm": ("order_med", "medication_id"),
    "loinc": ("order_results", "component_id"),
}


def get_category_lookup(extract: Extract, name: str) -> DataFrame:
    """Return a category's lookup table, with its codes in ``<name>_c`` to match the source."""
    entries = extract.table("zc_category").filter(F.col("category") == name)
    return entries.select(
        F.col("code_c").alias(f"{name}_c"), "code_name", "target_code"
    )


def with_label(
    rows: DataFrame, extract: Extract, name: str, how: str = "left"
) -> DataFrame:
    """Add ``<name>_label`` for the code in ``<name>_c``. An inner join drops unmatched codes."""
    labels = get_category_lookup(extract, name).select(
        f"{name}_c", F.col("code_name").alias(f"{name}_label")
    )
    return rows.join(
        extract.broadcast_if_small("zc_category", labels), f"{name}_c", how
    )


def with_sex(patients: DataFrame, extract: Extract) -> DataFrame:
    """Add the research code ``sex`` for ``sex_c``."""
    return with_label(patients, extract, "sex").withColumn("sex", sex_code("sex_label"))


def with_encounter_type(
    rows: DataFrame, extract: Extract, default: str | None = None
) -> DataFrame:
    """Add the research ``enc_type`` for ``enc_type_c``. A null code has its own mapping row."""
    type_lookup = get_category_lookup(extract, "enc_type").select(
        "enc_type_c", "target_code"
    )
    type_lookup = extract.broadcast_if_small("zc_category", type_lookup)
    return (
        join_null_safe(rows, type_lookup, ["enc_type_c"], "left")
        .withColumn("enc_type", F.coalesce("target_code", F.lit(default)))
        .drop("target_code")
    )


def check_encounter_types(extract: Extract) -> None:
    """Raise if a type code has multiple mapping rows, which would duplicate its encounters."""
    rows_per_code = (
        get_category_lookup(extract, "enc_type").groupBy("enc_type_c").count()
    )
    if duplicate := rows_per_code.filter("count > 1").first():
        raise ExtractError(
            f"Encounter type {duplicate[0]} is mapped {duplicate[1]} times."
        )


def code_set(extract: Extract, name: str) -> DataFrame:
    """Return the mapping for one code set. A local code may have multiple rows."""
    return extract.table("code_mapping", having=["source_code"]).filter(
        F.col("code_set") == name
    )


def with_standard_code(
    rows: DataFrame, extract: Extract, name: str, how: str
) -> DataFrame:
    """Add ``<name>_code`` and ``<name>_name``, producing one row per mapping of the local code.

    After a left join, ``<name>_mapped`` is null for unmatched rows.
    """
    _, local_code_col = CODE_SET_SOURCE_COLUMNS[name]
    code_mapping = code_set(extract, name).select(
        "source_code",
        F.col("target_code").alias(f"{name}_code"),
        F.col("source_name").alias(f"{name}_name"),
        F.lit(True).alias(f"{name}_mapped"),
    )
    code_mapping = extract.broadcast_if_small("code_mapping", code_mapping)
    join_condition = F.col(local_code_col).cast("string") == F.col("source_code")
    return rows.join(code_mapping, join_condition, how).drop("source_code")
