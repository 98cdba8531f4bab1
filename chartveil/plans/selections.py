"""Source row filters shared by the release pipeline and all of its reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartveil.functions import labs
from chartveil.functions.clinical import CHARGE_TRANSACTION
from chartveil.functions.dates import day_of
from chartveil.sources.extract import Extract


def get_attended_encounters(extract: Extract, having: Sequence[str] = ()) -> DataFrame:
    """Return encounters with non-null patient and provider IDs, adding ``contact_day``."""
    encounters = extract.table(
        "pat_enc", having=["pat_id", "visit_provider_id", *having]
    )
    return encounters.withColumn("contact_day", day_of("contact_date"))


def of_registered_patients(rows: DataFrame, extract: Extract) -> DataFrame:
    return rows.join(extract.table("patient").select("pat_id"), "pat_id", "left_semi")


def get_releasable_encounters(
    extract: Extract, having: Sequence[str] = ()
) -> DataFrame:
    """Return the encounters included in a release: attended encounters of registered patients.

    Jobs that aggregate by patient apply the two filters separately and check registration last,
    which avoids shuffling all encounters.
    """
    return of_registered_patients(get_attended_encounters(extract, having), extract)


def get_coded_diagnoses(extract: Extract) -> DataFrame:
    return extract.table("pat_enc_dx", having=["icd9_code"])


def get_professional_charges(extract: Extract, having: Sequence[str] = ()) -> DataFrame:
    """Return professional billing charges, excluding payments and adjustments."""
    transactions = extract.table("arpb_transactions", having)
    return transactions.filter(F.col("tx_type_c") == CHARGE_TRANSACTION)


def get_lab_orders(extract: Extract) -> DataFrame:
    return extract.table("order_proc").filter(labs.is_lab_order())


def get_final_reports(extract: Extract, having: Sequence[str] = ()) -> DataFrame:
    return extract.table("order_results", having).filter(labs.is_final())


def get_final_numeric_reports(extract: Extract) -> DataFrame:
    """Return final lab reports with a numeric result and a non-null component ID."""
    return get_final_reports(extract, having=["component_id"]).filter(labs.is_numeric())
