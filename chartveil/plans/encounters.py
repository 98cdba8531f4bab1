"""Build the encounter table and the enrollment, diagnosis and vital tables that depend on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartveil.functions.dates import shift_day, time_of_day
from chartveil.functions.pseudonyms import SecretKey
from chartveil.functions.vitals import height_inches, tobacco_codes, weight_pounds
from chartveil.operators.salting import ParentTable, join_dealt
from chartveil.plans.identities import Pseudonyms
from chartveil.plans.lookups import with_encounter_type, with_label
from chartveil.plans.selections import get_attended_encounters
from chartveil.sources.extract import Extract

# A patient is enrolled if their first and last contact are more than this many days apart.
ENROLLMENT_DAYS = 30

# Default admission time for encounters without a check-in.
NO_CHECKIN_TIME = "00:00"


def encounter(
    extract: Extract, ids: Pseudonyms, site: str, key: SecretKey | None = None
) -> DataFrame:
    """Return one row per attended encounter of a registered patient.

    The source has no discharge date, so admission and discharge both use the shifted contact date.
    If ``key`` is given, the final join partitions the rows by a keyed hash.
    """

    def with_encounterid(df: DataFrame) -> DataFrame:
        if key is None:
            return df.join(ids.encounters, "pat_enc_csn_id")
        join_key = extract.join_key("pat_enc", "pat_enc_csn_id")
        return join_dealt(df, [ids.encounters], join_key, key)

    source_id_columns = ("pat_enc_csn_id", "pat_id", "visit_provider_id")
    return (
        get_attended_encounters(extract)
        .select(*source_id_columns, "enc_type_c", "contact_date", "checkin_time")
        .join(ids.providers, "visit_provider_id")
        .join(ids.patients, "pat_id")
        .transform(with_encounter_type, extract)
        .transform(with_encounterid)
        .select(
            "pat_enc_csn_id",
            "pat_id",
            "visit_provider_id",
            "date_shift",
            "encounterid",
            "patid",
            shift_day("contact_date").alias("admit_date"),
            F.coalesce(time_of_day("checkin_time"), F.lit(NO_CHECKIN_TIME)).alias(
                "admit_time"
            ),
            shift_day("contact_date").alias("discharge_date"),
            time_of_day("contact_date").alias("discharge_time"),
            "providerid",
            F.lit(site).alias("facilityid"),
            "enc_type",
        )
    )


def is_enrolled(start_col: str = "first_day", end_col: str = "last_day") -> Column:
    return F.datediff(end_col, start_col) > ENROLLMENT_DAYS


def get_contact_periods(extract: Extract) -> DataFrame:
    """Return the first date, last date and count of attended encounters for each patient id."""
    return (
        get_attended_encounters(extract, having=["contact_date"])
        .groupBy("pat_id")
        .agg(
            F.min("contact_day").alias("first_day"),
            F.max("contact_day").alias("last_day"),
            F.count("*").alias("n_encounters"),
        )
    )


def enrollment(encounter_table: DataFrame, ids: Pseudonyms) -> DataFrame:
    """Return one row per patient whose released encounters span more than ``ENROLLMENT_DAYS``."""
    start_col = "enr_start_date"
    end_col = "enr_end_date"
    return (
        encounter_table.groupBy("patid")
        .agg(
            F.min("admit_date").alias(start_col), F.max("discharge_date").alias(end_col)
        )
        .filter(is_enrolled(start_col, end_col))
        .join(ids.patients, "patid")
        .withColumn("span_days", F.datediff(end_col, start_col))
        .select("pat_id", "date_shift", "span_days", "patid", start_col, end_col)
    )


def diagnosis(
    extract: Extract, visits: ParentTable, key: SecretKey | None = None
) -> DataFrame:
    """Return one row per diagnosis recorded at a released encounter, with its code unmodified."""
    return (
        extract.table("pat_enc_dx")
        .transform(
            join_dealt, [visits], extract.join_key("pat_enc_dx", "pat_enc_csn_id"), key
        )
        .select(
            "pat_enc_csn_id",
            "pat_id",
            "date_shift",
            "patid",
            "encounterid",
            "enc_type",
            "admit_date",
            "providerid",
            F.col("icd9_code").alias("dx"),
        )
    )


def vital(
    extract: Extract, visits: ParentTable, key: SecretKey | None = None
) -> DataFrame:
    """Return one row per released encounter and tobacco history record, or one if it has none."""
    history_join_key = extract.join_key("social_hx", "pat_enc_csn_id")
    n_encounters = extract.join_key("pat_enc", "pat_enc_csn_id").n_rows
    join_key = history_join_key._replace(n_rows=history_join_key.n_rows + n_encounters)
    measurements = extract.table("pat_enc").drop("pat_id")
    return (
        extract.table("social_hx")
        .transform(with_label, extract, "tobacco_user")
        .transform(join_dealt, [measurements, visits], join_key, key, "right")
        .select(
            "pat_enc_csn_id",
            "date_shift",
            "patid",
            "encounterid",
            F.col("admit_date").alias("measure_date"),
            F.col("admit_time").alias("measure_time"),
            height_inches("height").alias("ht"),
            weight_pounds("weight").alias("wt"),
            F.col("bp_diastolic").alias("diastolic"),
            F.col("bp_systolic").alias("systolic"),
            F.col("bmi").alias("original_bmi"),
            *tobacco_codes("tobacco_user_label"),
        )
    )
