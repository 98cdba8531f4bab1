"""Select and release a study cohort with study-specific pseudonymous IDs."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.functions.dates import shift_day
from chartveil.functions.labs import LAB_VALUE_TYPE
from chartveil.operators.joins import union_all
from chartveil.plans.selections import (
    get_attended_encounters,
    get_final_numeric_reports,
    get_lab_orders,
    of_registered_patients,
)
from chartveil.release.crosswalks import Vault
from chartveil.sources.extract import Extract, Source, open_extract
from chartveil.sources.locations import PathLike, ScratchSpace, open_workspace
from chartveil.sources.tables import Table, ensure_manifest

COHORT_SCHEMA = {
    "study_id": "bigint",
    "index_day": "date",
    "n_dx_days": "bigint",
    "n_lab_days": "bigint",
}


@dataclass(frozen=True)
class Phenotype:
    """Disease criteria: a diagnosis code family and a lab value at or above a threshold."""

    diagnosis_family: str
    component_id: int
    threshold: float


DIABETES = Phenotype(diagnosis_family="250", component_id=1001, threshold=140.0)


def select_cohort(extract: Extract, phenotype: Phenotype) -> DataFrame:
    """Return patients diagnosed on at least two days, or diagnosed with a qualifying lab value.

    Diagnoses and lab results are dated by their encounter. ``index_day`` is the earliest such date.
    """
    diagnoses_df = (
        extract.stored("pat_enc_dx")
        .filter(F.col("icd9_code").startswith(phenotype.diagnosis_family))
        .select("pat_enc_csn_id", F.lit(True).alias("diagnosed"))
    )
    elevated_labs_df = (
        get_final_numeric_reports(extract)
        .filter(F.col("component_id") == phenotype.component_id)
        .filter(
            F.col("ord_num_value") >= F.lit(phenotype.threshold).cast(LAB_VALUE_TYPE)
        )
        .select("order_proc_id")
        .distinct()
        .join(get_lab_orders(extract), "order_proc_id")
        .select("pat_enc_csn_id", F.lit(True).alias("tested_high"))
    )
    evidence_aggs = [
        F.bool_or(flag).alias(flag) for flag in ("diagnosed", "tested_high")
    ]
    n_dx_days = F.col("n_dx_days")
    n_lab_days = F.col("n_lab_days")
    return (
        union_all([diagnoses_df, elevated_labs_df])
        .groupBy("pat_enc_csn_id")
        .agg(*evidence_aggs)
        .join(
            get_attended_encounters(extract, having=["contact_date"]), "pat_enc_csn_id"
        )
        .groupBy("pat_id", "contact_day")
        .agg(*evidence_aggs)
        .groupBy("pat_id")
        .agg(
            F.min("contact_day").alias("index_day"),
            F.count_if("diagnosed").alias("n_dx_days"),
            F.count_if("tested_high").alias("n_lab_days"),
        )
        .filter((n_dx_days >= 2) | ((n_dx_days >= 1) & (n_lab_days >= 1)))
        .transform(of_registered_patients, extract)
    )


def study_cohort_release(
    spark: SparkSession,
    source: Source,
    workspace: PathLike | None = None,
    diagnosis_family: str = DIABETES.diagnosis_family,
    component_id: int = DIABETES.component_id,
    threshold: float = DIABETES.threshold,
) -> DataFrame:
    """Select a study cohort and release it with IDs that cannot be linked to other releases.

    Patients qualify with the diagnosis on at least two days, or with one diagnosis and a lab value
    at or above the threshold. The default phenotype is diabetes. Study IDs and shifted index dates
    are written to ``<workspace>/cohort``. The crosswalk, generated with a study-specific key, is
    written to ``<workspace>/study_vault``. Returns the cohort re-identified with source IDs and
    unshifted dates.
    """
    phenotype = Phenotype(diagnosis_family, component_id, threshold)
    extract = open_extract(spark, source)
    workspace_dir = open_workspace(spark, workspace, "study")
    vault = Vault(workspace_dir / "study_vault")
    ensure_manifest(
        vault.folder, {"extract": extract.identity(), "phenotype": asdict(phenotype)}
    )
    cohort_table = Table(workspace_dir / "cohort", COHORT_SCHEMA)

    def read_crosswalk() -> DataFrame:
        return vault.patients.read().withColumnRenamed("patid", "study_id")

    if not cohort_table.exists():
        with ScratchSpace(spark) as scratch:
            cohort_df = scratch.keep(select_cohort(extract, phenotype))
            vault.patients.extend(cohort_df)
            with_study_ids_df = cohort_df.join(read_crosswalk(), "pat_id")
            cohort_table.publish(
                with_study_ids_df.withColumn("index_day", shift_day("index_day"))
            )
    return (
        cohort_table.read()
        .join(read_crosswalk(), "study_id")
        .withColumn("index_day", shift_day("index_day", -F.col("date_shift")))
        .select("pat_id", *COHORT_SCHEMA)
    )
