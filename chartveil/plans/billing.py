"""Build the procedures table from facility and professional billing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartveil.functions.clinical import is_procedure_code, procedure_type
from chartveil.functions.pseudonyms import SecretKey
from chartveil.functions.values import count_distinct_with_null
from chartveil.operators.joins import join_derived, union_all
from chartveil.operators.salting import ParentTable, join_dealt
from chartveil.plans.selections import get_professional_charges
from chartveil.sources.extract import Extract

# Deduplication key: facility charges that match on these columns belong to the same procedure.
PROCEDURE_KEY = ("pat_enc_csn_id", "cpt_code", "orig_service_date")


def ambiguous_slips(extract: Extract) -> DataFrame:
    """Return charge slips billed to multiple patients, counting null as a distinct patient id."""
    return _find_slips_with_multiple(extract, "int_pat_id", "n_patients")


def _find_slips_with_multiple(
    extract: Extract, column: str, count_alias: str
) -> DataFrame:
    return (
        extract.table("tdl_tran", having=["charge_slip_number"])
        .groupBy("charge_slip_number")
        .agg(count_distinct_with_null(column).alias(count_alias))
        .filter(F.col(count_alias) > 1)
    )


def get_complete_charges(extract: Extract) -> DataFrame:
    """Return the facility charges that have an encounter id, a slip and a well-formed code."""
    charges = extract.table(
        "tdl_tran", having=["pat_enc_csn_id", "charge_slip_number", "cpt_code"]
    )
    return charges.filter(is_procedure_code("cpt_code"))


def get_charged_procedures(extract: Extract, strict_slips: bool = False) -> DataFrame:
    """Return the distinct ``PROCEDURE_KEY`` values of complete charges on unambiguous slips.

    With ``strict_slips``, also exclude slips that span multiple encounters.
    """
    excluded_slips = ambiguous_slips(extract)
    if strict_slips:
        multi_encounter_slips = _find_slips_with_multiple(
            extract, "pat_enc_csn_id", "n_encounters"
        )
        excluded_slips = union_all([excluded_slips, multi_encounter_slips])
    valid_charges = join_derived(
        get_complete_charges(extract), excluded_slips, "charge_slip_number", "left_anti"
    )
    return valid_charges.select(*PROCEDURE_KEY).distinct()


def facility_procedures(
    extract: Extract,
    visits: ParentTable,
    strict_slips: bool = False,
    key: SecretKey | None = None,
) -> DataFrame:
    """Return one row per procedure that facility billing charged to a released encounter.

    If ``key`` is given, the final join partitions the rows by a keyed hash.
    """
    charges = get_charged_procedures(extract, strict_slips)
    if key is None:
        joined_df = charges.join(visits, "pat_enc_csn_id")
    else:
        join_key = extract.join_key("tdl_tran", "pat_enc_csn_id")
        joined_df = join_dealt(charges, [visits], join_key, key, are_distinct=True)
    return _procedures(joined_df, "facility", "pat_enc_csn_id", "orig_service_date")


def professional_procedures(
    extract: Extract, visits: ParentTable, key: SecretKey | None = None
) -> DataFrame:
    """Return one row per well-formed professional charge of a released encounter, keeping duplicates."""
    charges = get_professional_charges(extract, ["cpt_code"]).filter(
        is_procedure_code("cpt_code")
    )
    join_key = extract.join_key("arpb_transactions", "pat_enc_csn_id")
    joined_df = join_dealt(charges, [visits], join_key, key)
    return _procedures(joined_df, "professional", "tx_id", "pat_enc_csn_id")


def _procedures(joined_df: DataFrame, feed: str, *source_key_columns: str) -> DataFrame:
    return joined_df.select(
        F.lit(feed).alias("feed"),
        *source_key_columns,
        "date_shift",
        "patid",
        "encounterid",
        "enc_type",
        "admit_date",
        "providerid",
        F.col("admit_date").alias("px_date"),
        F.col("cpt_code").alias("px"),
        procedure_type("cpt_code").alias("px_type"),
    )
