"""Tests for the jobs' physical plans when tables are too large to broadcast."""

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chartveil.jobs import JOBS
from chartveil.plans import billing, encounters, orders
from chartveil.plans.lookups import with_encounter_type
from chartveil.sources import stores
from chartveil.sources.extract import Extract
from tests.support.extracts import (
    make_category_rows,
    make_mapping_rows,
    make_encounter,
    write_extract,
    write_table,
)

N_ROWS, N_FILES, N_PARENTS = 24_000, 8, 2000

# Jobs that build a single query plan without materializing intermediate tables.
LAZY_JOBS = """
    ambiguous_charge_slips approx_lab_quantiles approx_patients_per_diagnosis chart_review_sample
    comorbidity_index cross_feed_procedures date_plausibility demographics_exclusions
    diagnosis_code_repairs duplicate_charges encounter_completeness encounter_link_attrition
    encounter_monthly_trend enrollment_spells feed_latency generalized_demographics
    lab_flag_agreement lab_result_attrition latest_vitals mapping_fanout
    medication_eras multi_encounter_charge_slips patient_mismatches patient_race_resolution
    patient_summary readmissions_30_day survival_curve tobacco_status top_diagnoses unmapped_codes
""".split()


@pytest.fixture(autouse=True)
def as_if_large(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """Return an extract where one encounter, slip and order each have a third of the child rows."""
    extract_dir = tmp_path_factory.mktemp("skewed")
    parent_ids = [0 if i % 3 == 0 else i % N_PARENTS for i in range(N_ROWS)]
    row_factories = {
        "pat_enc_dx": lambda n, parent_id: {
            "pat_enc_csn_id": parent_id,
            "icd9_code": str(n * n),
        },
        "social_hx": lambda n, parent_id: {
            "pat_enc_csn_id": parent_id,
            "tobacco_user_c": n * n,
        },
        "tdl_tran": lambda n, parent_id: {
            "charge_slip_number": str(parent_id),
            "pat_enc_csn_id": parent_ids[n - 1],
            "cpt_code": f"{n:05}",
        },
        "order_results": lambda n, parent_id: {
            "order_proc_id": parent_id,
            "line_no": n,
            "component_id": 1001,
            "ord_num_value": Decimal(n * n),
            "result_status_c": 3,
        },
    }
    for name, make_row in row_factories.items():
        for file_index in range(N_FILES):
            rows = (
                make_row(i, parent_ids[i]) for i in range(file_index, N_ROWS, N_FILES)
            )
            write_table(extract_dir / name / f"{file_index}.parquet", name, rows)
    ambiguous_charges = [
        {"charge_slip_number": "mixed up", "int_pat_id": pat_id} for pat_id in "ab"
    ]
    write_table(
        extract_dir / "tdl_tran/mixed-up.parquet", "tdl_tran", ambiguous_charges
    )
    write_extract(
        extract_dir,
        pat_enc=(make_encounter(csn, "a", None) for csn in range(N_PARENTS)),
        order_proc=(
            {"order_proc_id": n, "pat_enc_csn_id": n, "order_type_c": 7}
            for n in range(N_PARENTS)
        ),
        zc_category=make_category_rows(),
        code_mapping=make_mapping_rows(),
    )
    child_dfs = {
        name: spark.read.parquet(str(extract_dir / name)) for name in row_factories
    }
    return Extract(spark, extract_dir).replacing(**child_dfs)


@pytest.fixture(scope="module")
def visits(spark):
    id_cols = (
        f"id AS {name}"
        for name in ("pat_enc_csn_id", "encounterid", "patid", "providerid")
    )
    null_cols = (
        f"NULL AS {name}" for name in ("pat_id", "enc_type", "admit_date", "admit_time")
    )
    return spark.range(N_PARENTS).selectExpr(*id_cols, *null_cols, "-1 AS date_shift")


def test_both_charge_joins_use_aqe_skew_handling(skewed, visits, plan_of):
    df = billing.facility_procedures(skewed, visits)
    assert df.toArrow().num_rows == N_ROWS
    assert plan_of(df).count("Join(skew=true)") == 2


@pytest.mark.parametrize(
    "plan", [encounters.diagnosis, encounters.vital, orders.lab_reports]
)
def test_hot_key_is_spread_across_partitions_without_aqe(
    skewed, visits, settings, plan
):
    settings({"spark.sql.adaptive.enabled": "false"})
    partition_counts = (
        plan(skewed, visits).groupBy(F.spark_partition_id()).count().collect()
    )
    sizes = [size for _, size in partition_counts]
    assert sum(sizes) == N_ROWS and max(sizes) < N_ROWS / 5


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_job_avoids_nested_loop_join_single_partition_and_python_udf(
    spark, awkward, plan_of, name
):
    plan = plan_of(JOBS[name](spark, awkward))
    assert not re.findall(
        "CartesianProduct|NestedLoop|SinglePartition|EvalPython", plan
    )


def test_lab_scans_use_predicate_pushdown_and_column_pruning(
    spark, awkward, visits, plan_of
):
    plan = plan_of(orders.lab_reports(Extract(spark, awkward), visits), "formatted")
    assert "EqualTo(result_status_c,3)" in plan and "In(order_type_c, [61,7])" in plan
    assert "loaded_at" not in plan


def test_top_n_limit_is_applied_before_shuffle(spark, awkward, plan_of):
    plan = plan_of(JOBS["chart_review_sample"](spark, awkward))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_mapping_table_is_broadcast_only_below_size_threshold(
    spark, awkward, plan_of, monkeypatch
):
    extract = Extract(spark, awkward)
    assert "Broadcast" in plan_of(
        with_encounter_type(extract.table("pat_enc"), extract)
    )
    monkeypatch.setattr(stores, "SMALL_BYTES", 100)
    assert "Broadcast" not in plan_of(
        with_encounter_type(extract.table("pat_enc"), extract)
    )
