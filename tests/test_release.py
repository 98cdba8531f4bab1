"""Tests for research table contents, cross-table invariants and resuming a release."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chartveil.errors import ConfigurationError, ExtractError, TargetError
from chartveil.jobs import JOBS
from chartveil.plans.model import RESEARCH_TABLES
from chartveil.plans.recipes import Policy
from chartveil.release import loads
from chartveil.release.pipeline import (
    Release,
    full_release,
    open_release,
    resume_release,
)
from chartveil.sources import stores
from chartveil.sources.extract import Extract
from tests.support.extracts import (
    parse_timestamp,
    read_table,
    make_encounter,
    write_extract,
)
from tests.support.releases import assert_table_matches_sql, read_with_source_ids
from tests.support.results import (
    assert_consecutive,
    assert_same_rows,
    column,
    get_file_mtimes,
    select_columns,
    query_extract,
    collect_rows,
    run_statement,
)

ONE_VISIT = {
    "patient": [{"pat_id": "a"}],
    "pat_enc": [make_encounter(1, "a", "2020-01-01")],
}


@pytest.fixture(scope="module")
def workspace(tmp_path_factory):
    return tmp_path_factory.mktemp("loads")


@pytest.mark.parametrize("name", RESEARCH_TABLES)
def test_table_matches_reference_sql(source, released, name):
    assert_table_matches_sql(source, released(source), name)


@pytest.mark.parametrize("name", RESEARCH_TABLES)
def test_table_matches_declared_schema(spark, awkward, released, name):
    written_df = spark.read.parquet(str(released(awkward) / "release" / name))
    assert written_df.dtypes == list(RESEARCH_TABLES[name].schema.items())
    private_columns = {"pat_id", "pat_enc_csn_id", "visit_provider_id", "date_shift"}
    assert private_columns.isdisjoint(written_df.columns)


@pytest.mark.parametrize("name", RESEARCH_TABLES)
def test_load_returns_written_rows_with_source_ids(spark, awkward, workspace, name):
    audit_trail = collect_rows(JOBS[f"load_{name}"](spark, awkward, workspace))
    assert_table_matches_sql(awkward, workspace, name)
    written_rows = read_with_source_ids(workspace, name)
    common_columns = audit_trail[0].keys() & written_rows[0].keys()
    assert common_columns > RESEARCH_TABLES[name].fields.keys()
    assert_same_rows(
        select_columns(audit_trail, *common_columns),
        select_columns(written_rows, *common_columns),
    )


def test_large_extract_code_path_produces_same_tables(
    spark, awkward, tmp_path, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(stores, "SMALL_BYTES", 0)
    assert (
        0
        in Extract(spark, awkward).join_key("order_results", "order_proc_id").hot_values
    )
    full_release(spark, awkward, tmp_path)
    for name in RESEARCH_TABLES:
        assert_table_matches_sql(awkward, tmp_path, name)
    attrition_df = JOBS["lab_result_attrition"](spark, awkward)
    assert_same_rows(attrition_df, run_statement(awkward, "lab_result_attrition"))


def test_reload_returns_same_audit_trail_without_writing(spark, awkward, workspace):
    audit_trail = collect_rows(loads.load_diagnosis(spark, awkward, workspace))
    mtimes_before = get_file_mtimes(workspace)
    assert_same_rows(loads.load_diagnosis(spark, awkward, workspace), audit_trail)
    assert get_file_mtimes(workspace) == mtimes_before


def test_new_release_at_same_path_does_not_reuse_stale_audit_trail(spark, tmp_path):
    for pat_id in ("a", "b"):
        patient = {"pat_id": pat_id, "death_date": parse_timestamp("2020-01-01")}
        extract = write_extract(tmp_path / pat_id, patient=[patient])
        assert column(
            collect_rows(loads.load_death(spark, extract, tmp_path)), "pat_id"
        ) == [pat_id]
        assert_table_matches_sql(extract, tmp_path, "death")
        (tmp_path / "release").rename(tmp_path / f"archived-{pat_id}")


@pytest.mark.parametrize(
    "feeds", [(), ("facility", "facility"), ("facility", "dental")]
)
def test_policy_rejects_empty_duplicate_or_unknown_billing_feeds(feeds):
    with pytest.raises(ConfigurationError, match="facility, professional"):
        Policy(billing_feeds=feeds)


def test_individual_billing_feed_loads_match_combined_load(spark, awkward, workspace):
    combined_rows = collect_rows(loads.load_procedures(spark, awkward, workspace))
    next_id = 10_000_000
    fact_columns = ("pat_enc_csn_id", "enc_type", "px", "px_type")
    for feed in ("facility", "professional"):
        standalone_rows = collect_rows(JOBS[f"load_procedures_{feed}"](spark, awkward))
        feed_rows = [row for row in combined_rows if row["feed"] == feed]
        assert_same_rows(
            select_columns(standalone_rows, *fact_columns),
            select_columns(feed_rows, *fact_columns),
        )
        assert_consecutive(column(standalone_rows, "proceduresid"), 10_000_000)
        assert_consecutive(column(feed_rows, "proceduresid"), next_id)
        next_id += len(feed_rows)


@pytest.mark.parametrize(
    ("strict", "codes"), [(False, ["11111", "22222"]), (True, ["22222"])]
)
def test_multi_encounter_slips_are_excluded_only_in_strict_mode(
    spark, tmp_path, strict, codes
):
    charge_lines = [
        ("course", 1, "11111"),
        ("course", 2, "11111"),
        ("single", 1, "22222"),
    ]
    charges = [
        {
            "charge_slip_number": slip,
            "int_pat_id": "a",
            "pat_enc_csn_id": csn,
            "cpt_code": code,
        }
        for slip, csn, code in charge_lines
    ]
    extract = write_extract(tmp_path / "extract", tdl_tran=charges, **ONE_VISIT)
    policy = Policy(billing_feeds=("facility",), strict_slips=strict)
    procedures_df = open_release(spark, extract, tmp_path, policy).load("procedures")
    assert sorted(column(collect_rows(procedures_df), "px")) == codes


def test_enrollment_requires_more_than_thirty_calendar_days(spark, tmp_path):
    encounters = [
        make_encounter(1, "thirty", "2020-01-01"),
        make_encounter(2, "thirty", "2020-01-31 23:59"),
        make_encounter(3, "thirty-one", "2020-01-01 23:59"),
        make_encounter(4, "thirty-one", "2020-02-01"),
    ]
    patients = [{"pat_id": "thirty"}, {"pat_id": "thirty-one"}]
    extract = write_extract(tmp_path, patient=patients, pat_enc=encounters)
    enrollment_df = loads.load_enrollment(spark, extract).select("pat_id", "span_days")
    assert enrollment_df.collect() == [("thirty-one", 31)]


def test_release_cleans_up_scratch_tables(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*/*"))
    full_release(
        spark, write_extract(tmp_path / "extract", **ONE_VISIT), tmp_path, site="NORTH"
    )
    assert set(checkpoint_dir.glob("*/*")) == paths_before
    assert not list(tmp_path.rglob("_pending*"))
    assert pq.read_table(tmp_path / "release/encounter")["facilityid"].to_pylist() == [
        "NORTH"
    ]


def test_pseudonyms_are_stable_across_releases_with_same_vault(
    spark, awkward, tmp_path
):
    full_extract = Extract(spark, awkward)
    earlier_extract, _ = full_extract.split_at("2021-01-01", "patient", "pat_enc")
    for name, extract in (("first", earlier_extract), ("release", full_extract)):
        Release(extract, tmp_path / name, tmp_path / "vault").run(["encounter"])
    first, second = (
        read_table(tmp_path / name / "encounter") for name in ("first", "release")
    )
    assert 0 < len(first) < len(second) and all(row in second for row in first)
    assert_table_matches_sql(awkward, tmp_path, "encounter")
    issued_ids = column(
        read_table(tmp_path / "vault/encounter_crosswalk"), "encounterid"
    )
    assert len(issued_ids) == len(query_extract(awkward, "FROM pat_enc"))
    assert_consecutive(issued_ids, 9_999_999)


def test_existing_target_rejects_different_inputs(
    spark, awkward, empty, released, tmp_path
):
    with pytest.raises(TargetError, match="other inputs: extract"):
        full_release(spark, empty, released(awkward))
    for vault in (released(empty) / "vault", tmp_path / "mistyped"):
        with pytest.raises(TargetError, match="not the vault"):
            Release(Extract(spark, awkward), released(awkward) / "release", vault)
    assert not (tmp_path / "mistyped").exists()


def test_register_creates_queryable_tables_without_overwriting(
    spark, awkward, empty, released
):
    open_release(spark, awkward, released(awkward)).register("research")
    conditions = read_table(released(awkward) / "release/condition")
    assert_same_rows(spark.sql("SELECT * FROM research.condition"), conditions)
    with pytest.raises(TargetError, match="already"):
        open_release(spark, empty, released(empty)).register("research")


def test_load_fails_for_table_written_without_audit_trail(spark, awkward, released):
    with pytest.raises(TargetError, match="without an audit trail"):
        loads.load_diagnosis(spark, awkward, released(awkward))


def test_vault_must_be_outside_target(spark, empty, tmp_path):
    with pytest.raises(ConfigurationError, match="apart"):
        Release(Extract(spark, empty), tmp_path, f"file://{tmp_path}/inner/../vault")


@pytest.mark.parametrize("code", [1, None])
def test_duplicate_encounter_type_mapping_fails_load(spark, tmp_path, code):
    mappings = [
        {"category": "enc_type", "code_c": code, "target_code": target}
        for target in ("AV", "IP")
    ]
    with pytest.raises(ExtractError, match="mapped 2 times"):
        loads.load_encounter(
            spark, write_extract(tmp_path, zc_category=mappings, **ONE_VISIT)
        )


def test_duplicate_encounter_fails_release_before_writing(spark, tmp_path):
    extract = write_extract(tmp_path / "extract", pat_enc=ONE_VISIT["pat_enc"] * 2)
    with pytest.raises(ExtractError, match="repeats"):
        full_release(spark, extract, tmp_path)
    assert not (tmp_path / "release").exists()
