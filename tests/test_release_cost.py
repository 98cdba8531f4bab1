"""Tests that tables are written after their last join with no extra shuffle or materialization."""

import pytest
from pyspark.sql import functions as F

from chartveil.functions.pseudonyms import SecretKey
from chartveil.jobs import JOBS
from chartveil.operators.numbering import number_partitioned_rows
from chartveil.operators.salting import find_hot_keys, join_dealt
from chartveil.operators.scrambling import randomize_within_partitions
from chartveil.release import pipeline
from chartveil.sources.locations import ScratchSpace
from tests.support.extracts import make_encounter, write_extract
from tests.support.results import (
    assert_consecutive,
    assert_same_rows,
    column,
    collect_rows,
    drop_columns,
)

# Each column appears in exactly one of the tables that have row IDs.
DISTINGUISHING_COLUMNS = {"dx", "ht", "px", "rxnorm_cui", "loinc_code", "condition"}


@pytest.fixture
def one_visit(tmp_path):
    tables = {
        "patient": [{"pat_id": "a"}],
        "pat_enc": [make_encounter(1, "a", "2020-01-01")],
    }
    return write_extract(
        tmp_path / "extract", pat_enc_dx=[{"pat_enc_csn_id": 1}], **tables
    )


@pytest.fixture
def copied(monkeypatch):
    """Record which ``DISTINGUISHING_COLUMNS`` are materialized in any scratch table."""
    columns, original_keep = set(), ScratchSpace.keep

    def record_columns(scratch, df):
        columns.update(DISTINGUISHING_COLUMNS.intersection(df.columns))
        return original_keep(scratch, df)

    monkeypatch.setattr(ScratchSpace, "keep", record_columns)
    return columns


def build_bucketed_and_plain_joins(spark, secret_key):
    facts_df = spark.range(20_000).selectExpr(
        "if(id % 3 = 0, 7, id % 1000) AS parent", "id AS fact"
    )
    parents_df = spark.range(900).selectExpr("id AS parent", "-id AS label")
    joined_df = join_dealt(
        facts_df, [parents_df], find_hot_keys(facts_df, "parent"), secret_key
    )
    return joined_df, facts_df.join(parents_df, "parent")


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_join_randomization_and_numbering_share_one_shuffle(
    spark, settings, capsys, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    secret_key = SecretKey(spark, "made up for the test")
    joined_df, expected_df = build_bucketed_and_plain_joins(spark, secret_key)
    (numbered_df,) = number_partitioned_rows(
        [joined_df],
        "n",
        5,
        lambda df: randomize_within_partitions(df, secret_key, df.columns),
    )
    rows = numbered_df.toArrow().to_pylist()
    assert_consecutive(column(rows, "n"), 5)
    assert_same_rows(drop_columns(rows, "n"), collect_rows(expected_df))
    numbered_df.explain()
    final_plan = capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]
    assert final_plan.count("- Exchange hashpartitioning(parent") == 2
    assert abs(numbered_df.corr("n", "fact")) < 0.05


def test_partition_assignment_depends_on_secret_key(spark):
    secret_keys = (
        SecretKey(spark, f"made up for the test, {number}") for number in range(2)
    )
    first_df, second_df = (
        build_bucketed_and_plain_joins(spark, key)[0].select(
            "fact", F.spark_partition_id()
        )
        for key in secret_keys
    )
    assert (
        len(set(first_df.collect()) & set(second_df.collect())) < first_df.count() / 4
    )


def test_release_does_not_copy_numbered_tables(spark, one_visit, copied):
    assert pipeline.full_release(spark, one_visit).count() == 10 and not copied


def test_comparison_does_not_copy_numbered_tables(spark, one_visit, copied):
    assert JOBS["release_comparison"](spark, one_visit).count() == 10 and not copied


def test_offset_audit_does_not_copy_numbered_tables(spark, one_visit, copied):
    assert JOBS["offset_recovery_audit"](spark, one_visit).count() == 3 and not copied


def test_resumed_release_does_not_copy_numbered_tables(
    spark, one_visit, copied, tmp_path
):
    pipeline.open_release(spark, one_visit, tmp_path).run(["encounter"])
    report = pipeline.resume_release(spark, one_visit, tmp_path).collect()
    assert ("diagnosis", 1, False, 0) in report and not copied


def test_conformance_check_does_not_copy_numbered_tables(spark, one_visit, copied):
    assert JOBS["release_conformance_check"](spark, one_visit).columns and not copied


def test_procedures_are_not_reshuffled_after_last_join(
    spark, one_visit, tmp_path, monkeypatch, capsys
):
    original_publish = pipeline.Release._publish

    def explain_and_publish(release, name, df):
        if name == "procedures":
            df.explain()
        original_publish(release, name, df)

    monkeypatch.setattr(pipeline.Release, "_publish", explain_and_publish)
    pipeline.open_release(spark, one_visit, tmp_path).run(["procedures"])
    plan = capsys.readouterr().out
    assert (
        "hashpartitioning(pat_enc_csn_id" in plan
        and "hashpartitioning(patid" not in plan
    )
