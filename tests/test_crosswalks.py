"""Test that pseudonyms are one-to-one, uniformly distributed, secret and stable."""

import re
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartveil.errors import CrosswalkError
from chartveil.functions.pseudonyms import (
    SecretKey,
    date_offset,
    generate_secret,
    hashed_sort_key,
    with_patid,
)
from chartveil.release import crosswalks
from chartveil.release.crosswalks import RECORDS_FILE, Vault
from chartveil.release.studies import study_cohort_release
from chartveil.sources.extract import Extract
from chartveil.sources.locations import SUCCESS_MARKER, Location
from tests.support.extracts import read_table, make_encounter, write_extract
from tests.support.results import (
    assert_consecutive,
    assert_one_to_one,
    assert_same_rows,
    column,
    select_columns,
    query_extract,
    collect_rows,
    run_statement,
    unshift_dates,
    drop_columns,
)

PATIDS = range(999_999, 9_999_999_999)
SHIFTS = range(-364, 0)
N_PATIENTS = 25_000


@pytest.fixture(scope="module")
def crowd(tmp_path_factory):
    patients = ({"pat_id": f"P{i:06}"} for i in range(N_PATIENTS))
    encounters = (make_encounter(csn, None, None) for csn in range(N_PATIENTS))
    return write_extract(
        tmp_path_factory.mktemp("crowd"), patient=patients, pat_enc=encounters
    )


def assert_uniform(values, value_range):
    assert all(value in value_range for value in values)
    counts, _ = np.histogram(
        values, bins=7, range=(value_range.start, value_range.stop)
    )
    assert counts == pytest.approx(len(values) / 7, rel=0.1)


def assert_uncorrelated(*series):
    assert np.corrcoef(series) == pytest.approx(np.eye(len(series)), abs=0.04)


def test_patient_crosswalk_assigns_one_stable_id_per_patient(spark, source):
    crosswalk = crosswalks.patient_crosswalk(spark, source)
    rows = collect_rows(crosswalk)
    assert_same_rows(
        select_columns(rows, "pat_id"),
        query_extract(source, "SELECT pat_id FROM patient"),
    )
    assert_one_to_one(rows, "pat_id", "patid")
    assert_same_rows(crosswalk, rows)


def test_ids_and_offsets_are_uniform_and_uncorrelated_across_keys(spark, crowd):
    rows, other_key_rows = (
        collect_rows(crosswalks.patient_crosswalk(spark, crowd).orderBy("pat_id"))
        for _ in range(2)
    )
    patids = column(rows, "patid")
    shifts = column(rows, "date_shift")
    assert len(set(patids)) == N_PATIENTS and set(shifts) == set(SHIFTS)
    assert_uniform(patids, PATIDS)
    assert_uniform(shifts, SHIFTS)
    other_key_series = column(other_key_rows, "patid"), column(
        other_key_rows, "date_shift"
    )
    assert_uncorrelated(range(N_PATIENTS), patids, shifts, *other_key_series)


def test_pseudonym_pool_has_unique_id_per_patient(spark, crowd, empty):
    pool = crosswalks.pseudonym_pool(spark, crowd)
    rows = collect_rows(pool)
    assert_consecutive(column(rows, "seq"), 1)
    assert len(set(column(rows, "patid"))) == N_PATIENTS
    assert_uniform(column(rows, "patid"), PATIDS)
    assert_uncorrelated(column(rows, "seq"), column(rows, "patid"))
    assert collect_rows(pool) == rows
    assert crosswalks.pseudonym_pool(spark, empty).isEmpty()


@pytest.mark.job("encounter_crosswalk")
def test_assigns_consecutive_encounter_ids(source, run):
    encounters = query_extract(source, "SELECT pat_enc_csn_id FROM pat_enc")
    assert_same_rows(drop_columns(run.rows, "encounterid"), encounters)
    assert_consecutive(column(run.rows, "encounterid"), 9_999_999)


def test_encounter_ids_are_uncorrelated_with_source_ids(spark, crowd):
    rows = collect_rows(crosswalks.encounter_crosswalk(spark, crowd))
    assert_uncorrelated(column(rows, "pat_enc_csn_id"), column(rows, "encounterid"))


@pytest.mark.job("provider_crosswalk")
def test_assigns_consecutive_provider_ids_including_null_provider(source, run):
    sql = "SELECT DISTINCT nullif(visit_provider_id, '') AS visit_provider_id FROM pat_enc"
    assert_same_rows(drop_columns(run.rows, "providerid"), query_extract(source, sql))
    assert_consecutive(column(run.rows, "providerid"), 10_000)


@pytest.mark.parametrize(
    "issued",
    [[("a", 1), ("b", 1)], [("a", 1)], [("a", 1), ("a", 2), ("b", 3)]],
    ids=str,
)
def test_rejects_crosswalk_that_is_not_one_to_one(spark, issued):
    patients = spark.createDataFrame([("a",), ("b",)], "pat_id string")
    with pytest.raises(CrosswalkError):
        crosswalks.check_one_to_one(
            spark.createDataFrame(issued, ["pat_id", "patid"]), patients
        )


def test_raises_when_patient_count_exceeds_id_space(spark, awkward, monkeypatch):
    monkeypatch.setattr(crosswalks, "PATID_COUNT", 10)
    with pytest.raises(CrosswalkError, match="only 10 ids"):
        crosswalks.patient_crosswalk(spark, awkward)


def test_query_plan_does_not_contain_secret_key(spark, capsys):
    key = SecretKey(spark, generate_secret())
    id_col = F.col("id")
    result_df = with_patid(spark.range(1), id_col, key).withColumns(
        {"date_shift": date_offset(id_col, key), "place": hashed_sort_key(id_col, key)}
    )
    result_df.collect()
    result_df.explain("extended")
    plan = capsys.readouterr().out
    assert (
        "sha2" in plan
        and "xxhash64" in plan
        and not re.search("[0-9a-f]{16}|redacted", plan)
    )


@pytest.mark.job("study_cohort_release")
def test_study_cohort_uses_study_ids_and_shifted_dates(source, run):
    reidentified_rows = run.rows
    assert_same_rows(
        drop_columns(reidentified_rows, "study_id"),
        run_statement(source, "study_cohort"),
    )
    assert_one_to_one(reidentified_rows, "pat_id", "study_id")

    crosswalk = read_table(run.workspace / "study_vault/patient_crosswalk")
    shifts = {row["patid"]: row["date_shift"] for row in crosswalk}
    released_rows = read_table(run.workspace / "cohort")
    cohort = [{**row, "date_shift": shifts[row["study_id"]]} for row in released_rows]
    assert_same_rows(
        drop_columns(unshift_dates(cohort), "date_shift"),
        drop_columns(reidentified_rows, "pat_id"),
    )


def test_ids_are_disjoint_across_studies(spark, awkward):
    first, second = (
        collect_rows(study_cohort_release(spark, awkward)) for _ in range(2)
    )
    assert first and set(column(first, "study_id")).isdisjoint(
        column(second, "study_id")
    )


def test_legacy_vault_without_commit_markers_preserves_pseudonyms(
    spark, awkward, tmp_path
):
    initial_extract, _ = Extract(spark, awkward).split_at("2021-01-01", "pat_enc")
    original = Vault(Location(spark, tmp_path / "new")).encounters
    original.extend(initial_extract.table("pat_enc"))
    ignore_markers = shutil.ignore_patterns(f"*{SUCCESS_MARKER}*", f"*{RECORDS_FILE}*")
    shutil.copytree(tmp_path / "new", tmp_path / "old", ignore=ignore_markers)

    extended = Vault(Location(spark, tmp_path / "old")).encounters
    extended.extend(Extract(spark, awkward).table("pat_enc"))
    assert set(original.read().collect()) < set(extended.read().collect())
    assert_consecutive(
        [row.encounterid for row in extended.read().collect()], 9_999_999
    )
