"""Attrition reports for source rows that are excluded from a release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.functions import labs
from chartveil.functions.clinical import is_procedure_code
from chartveil.functions.values import first_match, is_true
from chartveil.operators.joins import join_derived, union_all
from chartveil.operators.salting import join_salted
from chartveil.plans.billing import PROCEDURE_KEY, ambiguous_slips
from chartveil.plans.lookups import get_category_lookup, code_set
from chartveil.plans.selections import get_releasable_encounters
from chartveil.sources.extract import Extract, Source, open_extract
from chartveil.sources.locations import PathLike, ScratchSpace, open_workspace
from chartveil.sources.schemas import SOURCE_TABLES
from chartveil.sources.tables import Table, ensure_manifest

# Source tables whose rows are included in a release by joining to their encounter.
ENCOUNTER_CHILD_TABLES = (
    "pat_enc_dx",
    "social_hx",
    "tdl_tran",
    "arpb_transactions",
    "order_med",
    "order_proc",
)

QUARANTINE_SCHEMA = {**SOURCE_TABLES["tdl_tran"], "reason": "string"}


def encounter_link_attrition(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows per source table that link to a released encounter or are dropped, by reason.

    The outcomes are no_encounter_id, unknown_encounter, unknown_patient, no_provider and linked.
    """
    extract = open_extract(spark, source)
    tables = ("pat_enc", *ENCOUNTER_CHILD_TABLES)
    patients = extract.table("patient").select(
        "pat_id", F.lit(True).alias("registered")
    )
    encounters = (
        extract.table("pat_enc")
        .select(
            "pat_enc_csn_id",
            "pat_id",
            F.isnotnull("visit_provider_id").alias("attended"),
        )
        .join(patients, "pat_id", "left")
        .drop("pat_id")
    )
    child_dfs = (
        extract.table(name).select("pat_enc_csn_id") for name in ENCOUNTER_CHILD_TABLES
    )
    # Union all tables and aggregate once to avoid joining each table to the encounters.
    per_encounter = (
        union_all(
            df.withColumn("table_no", F.lit(table_no))
            for table_no, df in enumerate([encounters, *child_dfs])
        )
        .groupBy("pat_enc_csn_id")
        .agg(
            F.bool_or("registered").alias("registered"),
            F.bool_or("attended").alias("attended"),
            *(
                F.count_if(F.col("table_no") == i).alias(name)
                for i, name in enumerate(tables)
            ),
        )
    )
    drop_reasons = [
        (F.isnull("pat_enc_csn_id"), "no_encounter_id"),
        (F.col("pat_enc") == 0, "unknown_encounter"),
        (F.isnull("registered"), "unknown_patient"),
        (~F.col("attended"), "no_provider"),
    ]
    return (
        per_encounter.groupBy(first_match(drop_reasons, "linked").alias("outcome"))
        .agg(*(F.sum(name).alias(name) for name in tables))
        .unpivot("outcome", list(tables), "table_name", "n_rows")
        .filter(F.col("n_rows") > 0)
        .select("table_name", "outcome", "n_rows")
        .withColumn(
            "share", F.expr("n_rows / sum(n_rows) OVER (PARTITION BY table_name)")
        )
    )


def demographics_exclusions(spark: SparkSession, source: Source) -> DataFrame:
    """List patients excluded from demographics and which of their codes are missing or unknown."""
    extract = open_extract(spark, source)
    problem_columns = {
        "sex": "sex_problem",
        "ethnic_group": "ethnic_problem",
        "patient_race": "race_problem",
    }
    patients = extract.table("patient").withColumn(
        "patient_race_c", F.explode_outer("patient_race_c")
    )
    for name in problem_columns:
        lookup = get_category_lookup(extract, name).select(
            f"{name}_c", F.lit(True).alias(f"{name}_known")
        )
        patients = patients.join(
            extract.broadcast_if_small("zc_category", lookup), f"{name}_c", "left"
        )

    def classify_problem(name: str) -> Column:
        n_codes = F.count(f"{name}_c")
        n_known = F.count(f"{name}_known")
        return first_match([(n_codes == 0, "missing"), (n_known == 0, "unknown")])

    return (
        patients.groupBy("pat_id")
        .agg(
            *(
                classify_problem(name).alias(column)
                for name, column in problem_columns.items()
            )
        )
        .dropna(how="all", subset=list(problem_columns.values()))
    )


def facility_charge_attrition(
    spark: SparkSession, source: Source, workspace: PathLike | None = None
) -> DataFrame:
    """Return each facility charge's outcome: loaded as a procedure, or its quarantine reason.

    The reasons are no_code, no_slip, ambiguous_slip, no_encounter, bad_code and duplicate. Rejected
    rows are written in full to ``<workspace>/quarantined_charges`` for billing staff to correct.
    """
    extract = open_extract(spark, source)
    folder = open_workspace(spark, workspace, "quarantine")
    ensure_manifest(folder, {"extract": extract.identity()})
    quarantine = Table(folder / "quarantined_charges", QUARANTINE_SCHEMA)
    if not quarantine.exists():
        with ScratchSpace(spark) as scratch:
            validated = scratch.keep(_validate_charges(extract))
            loaded = (
                validated.filter(F.isnull("reason"))
                .groupBy(*PROCEDURE_KEY)
                .agg(F.min("tdl_id").alias("tdl_id"))
            )
            rejected = validated.join(loaded.select("tdl_id"), "tdl_id", "left_anti")
            quarantine.publish(rejected.fillna({"reason": "duplicate"}))
    return (
        extract.table("tdl_tran")
        .join(quarantine.read(), "tdl_id", "left")
        .select("tdl_id", F.coalesce("reason", F.lit("loaded")).alias("outcome"))
    )


def _validate_charges(extract: Extract) -> DataFrame:
    """Return all facility charges with their rejection ``reason``, if any, before deduplication."""
    encounters = get_releasable_encounters(extract).select(
        "pat_enc_csn_id", F.lit(True).alias("kept")
    )
    drop_reasons = [
        (F.isnull("cpt_code"), "no_code"),
        (F.isnull("charge_slip_number"), "no_slip"),
        (F.isnotnull("n_patients"), "ambiguous_slip"),
        (F.isnull("kept"), "no_encounter"),
        (~is_procedure_code("cpt_code"), "bad_code"),
    ]
    charges = extract.table("tdl_tran")
    return (
        join_derived(charges, ambiguous_slips(extract), "charge_slip_number", "left")
        .join(encounters, "pat_enc_csn_id", "left")
        .select(*charges.columns, first_match(drop_reasons).alias("reason"))
    )


def lab_result_attrition(spark: SparkSession, source: Source) -> DataFrame:
    """Count reports per lab component that are loaded into a release or dropped, by reason.

    The outcomes are not_final, no_order, not_lab, no_encounter, unmapped, no_value,
    uninterpretable and loaded. Each report is assigned the first matching outcome.
    """
    extract = open_extract(spark, source)
    encounters = get_releasable_encounters(extract).select(
        "pat_enc_csn_id", F.lit(True).alias("kept")
    )
    orders = (
        extract.table("order_proc")
        .join(encounters, "pat_enc_csn_id", "left")
        .select("order_proc_id", is_true(labs.is_lab_order()).alias("is_lab"), "kept")
    )
    reports = extract.table("order_results").select(
        "order_proc_id",
        "component_id",
        is_true(labs.is_final()).alias("is_final"),
        F.isnotnull("ord_num_value").alias("has_value"),
        is_true(labs.is_interpretable()).alias("is_interpretable"),
    )
    mapped_codes = code_set(extract, "loinc").select("source_code").distinct()
    drop_reasons = [
        (~F.col("is_final"), "not_final"),
        (F.isnull("is_lab"), "no_order"),
        (~F.col("is_lab"), "not_lab"),
        (F.isnull("kept"), "no_encounter"),
        (F.isnull("source_code"), "unmapped"),
        (~F.col("has_value"), "no_value"),
        (~F.col("is_interpretable"), "uninterpretable"),
    ]
    return (
        join_salted(
            reports, orders, extract.join_key("order_results", "order_proc_id"), "left"
        )
        .groupBy(
            "component_id",
            "is_final",
            "is_lab",
            "kept",
            "has_value",
            "is_interpretable",
        )
        .count()
        .join(
            mapped_codes,
            F.col("component_id").cast("string") == F.col("source_code"),
            "left",
        )
        .groupBy("component_id", first_match(drop_reasons, "loaded").alias("outcome"))
        .agg(F.sum("count").alias("n_rows"))
    )
