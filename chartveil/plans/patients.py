"""Build the patient-level research tables: demographics, death and condition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartveil.functions.clinical import DELETED_PROBLEM, condition_status
from chartveil.functions.dates import shift_day, shift_timestamp, time_of_day
from chartveil.functions.demographics import hispanic_code, race_code, sex_code
from chartveil.plans.identities import Pseudonyms
from chartveil.plans.lookups import with_label
from chartveil.sources.extract import Extract


def demographics(extract: Extract, ids: Pseudonyms) -> DataFrame:
    """Return one row per patient and race, where sex, ethnic group and race all match a lookup."""
    return (
        extract.table("patient")
        .join(ids.patients, "pat_id")
        .withColumn("patient_race_c", F.explode("patient_race_c"))
        .transform(with_label, extract, "sex", "inner")
        .transform(with_label, extract, "ethnic_group", "inner")
        .transform(with_label, extract, "patient_race", "inner")
        .select(
            "pat_id",
            "date_shift",
            "patid",
            shift_day("birth_date").alias("birth_date"),
            time_of_day("birth_date").alias("birth_time"),
            sex_code("sex_label").alias("sex"),
            hispanic_code("ethnic_group_label").alias("hispanic"),
            race_code("patient_race_label").alias("race"),
        )
    )


def death(extract: Extract, ids: Pseudonyms) -> DataFrame:
    """Return one row per patient with a date of death."""
    return (
        extract.table("patient", having=["death_date"])
        .join(ids.patients, "pat_id")
        .select(
            "pat_id",
            "date_shift",
            "patid",
            shift_timestamp("death_date").alias("death_date"),
        )
    )


def condition(extract: Extract, ids: Pseudonyms) -> DataFrame:
    """Return one row per problem list entry that has a status and is not deleted.

    The entry's encounter must exist, but does not have to be included in the release.
    """
    return (
        extract.table("problem_list")
        .filter(F.col("problem_status_c") != DELETED_PROBLEM)
        .withColumnRenamed("problem_ept_csn", "pat_enc_csn_id")
        .join(ids.encounters, "pat_enc_csn_id")
        .join(ids.patients, "pat_id")
        .select(
            "problem_list_id",
            "pat_id",
            "date_shift",
            "patid",
            "encounterid",
            shift_timestamp("noted_date").alias("report_date"),
            shift_timestamp("resolved_date").alias("resolve_date"),
            condition_status("problem_status_c").alias("condition_status"),
            F.col("icd9_code").alias("condition"),
        )
    )
