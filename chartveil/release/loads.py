"""Jobs that each load a single research table.

Each job creates any required crosswalks and the encounter table if they are missing from the
workspace, then writes its own table to ``<workspace>/release``. It returns the table's audit trail:
the released rows, with leading source ID and offset columns that the published table omits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartveil.plans.recipes import Policy
from chartveil.release.pipeline import open_release
from chartveil.sources.extract import Source
from chartveil.sources.locations import PathLike


def load_demographics(
    spark: SparkSession, source: Source, workspace: PathLike | None = None
) -> DataFrame:
    """Load demographics: shifted birth dates and standard sex, ethnicity and race codes.

    Produces one row per patient and recorded race, dropping rows with a missing or unmapped code.
    """
    return open_release(spark, source, workspace).load("demographics")


def load_encounter(
    spark: SparkSession, source: Source, workspace: PathLike | None = None
) -> DataFrame:
    """Load the release's central table: encounters with a provider and a registered patient."""
    return open_release(spark, source, workspace).load("encounter")


def load_enrollment(
    spark: SparkSession, source: Source, workspace: PathLike | None = None
) -> DataFrame:
    """Load each patient's enrollment period (first to last encounter) if it exceeds 30 days."""
    return open_release(spark, source, workspace).load("enrollment")


def load_diagnosis(
    spark: SparkSession, source: Source, workspace: PathLike | None = None
) -> DataFrame:
    """Load the diagnoses of released encounters, preserving their codes as entered."""
    return open_release(spark, source, workspace).load("diagnosis")


def load_vital(
    spark: SparkSession, source: Source, workspace: PathLike | None = None
) -> DataFrame:
    """Load vitals: height in inches, weight in pounds, blood pressure and tobacco codes."""
    return open_release(spark, source, workspace).load("vital")


def load_death(
    spark: SparkSession, source: Source, workspace: PathLike | None = None
) -> DataFrame:
    """Load the shifted date of death of every patient who has one."""
    return open_release(spark, source, workspace).load("death")


def load_condition(
    spark: SparkSession, source: Source, workspace: PathLike | None = None
) -> DataFrame:
    """Load conditions from the problem lists, excluding deleted entries."""
    return open_release(spark, source, workspace).load("condition")


def load_procedures(
    spark: SparkSession, source: Source, workspace: PathLike | None = None
) -> DataFrame:
    """Load procedures from both billing feeds using a single ID sequence, facility rows first."""
    audit_df = open_release(spark, source, workspace).load("procedures")
    return audit_df.drop("orig_service_date", "tx_id")


def load_procedures_facility(
    spark: SparkSession, source: Source, workspace: PathLike | None = None
) -> DataFrame:
    """Load procedures from facility billing only.

    Excludes malformed codes and charges on slips with multiple patients. Charges are deduplicated
    by encounter, code and service date.
    """
    release = open_release(
        spark, source, workspace, Policy(billing_feeds=("facility",))
    )
    return release.load("procedures").drop("feed")


def load_procedures_professional(
    spark: SparkSession, source: Source, workspace: PathLike | None = None
) -> DataFrame:
    """Load procedures from professional billing only: every charge with a well-formed code."""
    release = open_release(
        spark, source, workspace, Policy(billing_feeds=("professional",))
    )
    return release.load("procedures").drop("feed")


def load_prescribing(
    spark: SparkSession, source: Source, workspace: PathLike | None = None
) -> DataFrame:
    """Load the medication orders of released encounters, with standard drug and dosing codes."""
    return open_release(spark, source, workspace).load("prescribing")


def load_lab_result(
    spark: SparkSession, source: Source, workspace: PathLike | None = None
) -> DataFrame:
    """Load final, interpretable results of mapped tests, with standard units, ranges and flags."""
    return open_release(spark, source, workspace).load("lab_result")
