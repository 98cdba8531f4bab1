"""Tests that release quality checks detect injected faults without false positives."""

import re
import shutil
from collections import Counter
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chartveil.cli import DONE, FAULTS_FOUND, main
from chartveil.errors import ConfigurationError, TargetError
from chartveil.plans.model import RESEARCH_TABLES
from chartveil.quality.comparison import compare_releases
from chartveil.quality.conformance import (
    ORDERED_DATE_PAIRS,
    check_conformance,
    release_conformance_check,
)
from chartveil.quality.date_audit import audit_release, release_date_audit
from chartveil.sources.extract import Extract
from chartveil.sources.locations import SUCCESS_MARKER, Location
from tests.support.extracts import read_table
from tests.support.results import assert_same_rows, column, collect_rows


def copy_release_with_changes(workspace, output_dir, **transforms):
    """Copy a release, applying per-table row transforms. A transform of None omits the table."""
    shutil.copytree(
        workspace / "release", output_dir, ignore=shutil.ignore_patterns(*transforms)
    )
    for name, transform in transforms.items():
        if transform:
            table = pq.read_table(workspace / "release" / name)
            rows = transform(table.to_pylist())
            added_fields = [
                (col_name, pa.string())
                for col_name in rows[0].keys() - table.column_names
            ]
            (output_dir / name).mkdir()
            modified_table = pa.Table.from_pylist(
                rows, pa.schema([*table.schema, *added_fields])
            )
            pq.write_table(modified_table, output_dir / name / "rows.parquet")
            (output_dir / name / SUCCESS_MARKER).touch()
    return output_dir


def day(timestamp):
    return date(timestamp.year, timestamp.month, timestamp.day)


def count_violations_row_by_row(target):
    """Count violations of the conformance rules that dirty source data can break."""
    tables = {name: read_table(target / name) for name in RESEARCH_TABLES}
    patient_ids = set(column(tables["demographics"], "patid"))
    encounters = {row["encounterid"]: row for row in tables["encounter"]}
    violations = Counter()
    for name, model in RESEARCH_TABLES.items():
        keys = column(tables[name], model.key)
        violations[name, model.key, "unique_key"] = len(keys) - len(set(keys))
        for row in tables[name]:
            for field_name, field in model.fields.items():
                value = row[field_name]
                if value is None:
                    violations[name, field_name, "required"] += field.required
                elif field.codes:
                    violations[name, field_name, "value_set"] += (
                        value not in field.codes
                    )
                elif field.pattern:
                    violations[name, field_name, "format"] += not re.fullmatch(
                        field.pattern, value
                    )
            start_col, end_col = ORDERED_DATE_PAIRS.get(name, (None, None))
            if row.get(start_col) and row.get(end_col):
                violations[name, end_col, "date_order"] += day(row[end_col]) < day(
                    row[start_col]
                )
            violations[name, "patid", "known_patient"] += (
                row["patid"] not in patient_ids
            )
            if "encounterid" in row:
                encounter = encounters.get(row["encounterid"])
                violations[name, "encounterid", "known_encounter"] += encounter is None
                for shared_col in row.keys() & {
                    "patid",
                    "enc_type",
                    "admit_date",
                    "providerid",
                }:
                    differs = (
                        encounter is not None
                        and encounter[shared_col] != row[shared_col]
                    )
                    violations[name, shared_col, "same_as_encounter"] += differs
    return +violations


def get_violations_by_status(findings, status):
    return {
        (row["table_name"], row["column_name"], row["rule"]): row["n_violations"]
        for row in findings
        if row["status"] == status
    }


def test_conformance_matches_row_by_row_check(spark, source, released):
    findings = collect_rows(release_conformance_check(spark, source, released(source)))
    target = released(source) / "release"
    assert get_violations_by_status(findings, "warning") == count_violations_row_by_row(
        target
    )
    assert get_violations_by_status(findings, "error") == {}
    assert set(get_violations_by_status(findings, "passed").values()) == {0}
    row_counts = {(name, len(read_table(target / name))) for name in RESEARCH_TABLES}
    assert {(row["table_name"], row["n_rows"]) for row in findings} == row_counts


def test_corrupted_tables_are_reported_as_errors(spark, awkward, released, tmp_path):
    target = copy_release_with_changes(
        released(awkward),
        tmp_path / "damaged",
        death=None,
        enrollment=lambda rows: [{**row, "pat_id": "P1"} for row in rows],
        demographics=lambda rows: [{**rows[0], "raw_sex": "Female"}, *rows[1:]],
        vital=lambda rows: [
            row for row in rows if row["vitalid"] not in (100_000, 100_064)
        ],
        diagnosis=lambda rows: [*rows, rows[0]],
    )
    assert get_violations_by_status(
        collect_rows(check_conformance(Location(spark, target))), "error"
    ) == {
        ("death", "*", "present"): 1,
        ("enrollment", "pat_id", "undeclared_column"): 1,
        ("demographics", "raw_sex", "unfilled"): 1,
        ("vital", "vitalid", "consecutive_ids"): 2,
        ("diagnosis", "diagnosisid", "consecutive_ids"): 1,
        ("diagnosis", "diagnosisid", "unique_key"): 1,
    }


def override_first_row(**overrides):
    return lambda rows: [rows[0] | overrides, *rows[1:]]


@pytest.mark.parametrize(
    ("name", "change", "rule"),
    [
        ("encounter", lambda rows: [*rows, rows[0]], "unique_key"),
        ("diagnosis", override_first_row(encounterid=1), "known_encounter"),
        ("procedures", override_first_row(providerid=1), "same_as_encounter"),
        ("death", override_first_row(patid=None), "required"),
        ("enrollment", override_first_row(chart="N"), "value_set"),
    ],
)
def test_check_command_fails_on_invalid_key_or_constant(
    awkward, released, tmp_path, capsys, name, change, rule
):
    target = copy_release_with_changes(
        released(awkward), tmp_path / "damaged", **{name: change}
    )
    assert main(["check", "--target", str(target)]) == FAULTS_FOUND
    (error,) = (
        line for line in capsys.readouterr().out.splitlines() if "error" in line
    )
    assert name in error and rule in error


def test_check_command_passes_on_unmodified_release(awkward, released):
    assert main(["check", "--target", str(released(awkward) / "release")]) == DONE


def test_audit_confirms_all_released_dates_are_shifted(spark, source, released):
    expected = []
    for name, model in RESEARCH_TABLES.items():
        rows = read_table(released(source) / "release" / name)
        for field in model.content:
            if model.schema[field] in ("date", "timestamp_ntz"):
                n_dates = sum(value is not None for value in column(rows, field))
                expected.append((name, field, n_dates, n_dates, 0, 0, 0, 0))
    assert sorted(
        release_date_audit(spark, source, released(source)).collect()
    ) == sorted(expected)


def test_audit_distinguishes_unshifted_from_wrongly_shifted_dates(
    spark, awkward, released, tmp_path
):
    vault = released(awkward) / "vault"
    shifts = {
        row["patid"]: row["date_shift"]
        for row in read_table(vault / "patient_crosswalk")
    }

    def inject_date_errors(rows):
        offsets = [-shifts[rows[0]["patid"]], -400, 400]
        for row, days in zip(rows, offsets, strict=False):
            row["death_date"] += timedelta(days)
        return rows

    omitted_tables = dict.fromkeys(RESEARCH_TABLES.keys() - {"death"})
    target = copy_release_with_changes(
        released(awkward),
        tmp_path / "leaky",
        death=inject_date_errors,
        **omitted_tables,
    )
    n_deaths = len(read_table(target / "death"))
    findings = audit_release(Extract(spark, awkward), target, vault).collect()
    assert findings == [("death", "death_date", n_deaths, n_deaths - 3, 1, 2, 3, 0)]


@pytest.mark.parametrize("only_busiest", [False, True])
def test_audit_counts_all_unshifted_and_missing_dates(
    spark, sample, released, tmp_path, only_busiest
):
    vault = released(sample) / "vault"
    shifts = {
        row["patid"]: row["date_shift"]
        for row in read_table(vault / "patient_crosswalk")
    }
    unshifted_counts = Counter()

    def make_unshift_transform(field):
        def transform(rows):
            ((top_encounter_id, _),) = Counter(column(rows, "encounterid")).most_common(
                1
            )
            for row in rows:
                if row[field] and (
                    row["encounterid"] == top_encounter_id or not only_busiest
                ):
                    row[field] -= timedelta(shifts[row["patid"]])
                    unshifted_counts[field] += 1
            return rows

        return transform

    transforms = {
        "lab_result": make_unshift_transform("result_date"),
        "prescribing": make_unshift_transform("start_date"),
        "death": lambda rows: override_first_row(death_date=None)(rows[1:]),
    }
    target = copy_release_with_changes(
        released(sample),
        tmp_path / "leaky",
        **dict.fromkeys(RESEARCH_TABLES) | transforms,
    )
    for row in audit_release(Extract(spark, sample), target, vault).collect():
        n_missing = 2 if row.table_name == "death" else 0
        assert (row.n_unshifted, row.n_missing) == (
            unshifted_counts[row.column_name],
            n_missing,
        )
        assert row.n_correct == row.n_values - row.n_unshifted


def test_audit_rejects_invalid_paths_without_creating_vault(spark, awkward, tmp_path):
    with pytest.raises(ConfigurationError, match="no research table"):
        audit_release(Extract(spark, awkward), tmp_path / "release", tmp_path / "vault")
    assert not (tmp_path / "vault").exists()


def test_audit_rejects_mismatched_extract(spark, awkward, empty, released):
    workspace = released(awkward)
    with pytest.raises(TargetError, match="another extract"):
        audit_release(Extract(spark, empty), workspace / "release", workspace / "vault")


def test_comparison_uses_content_and_ignores_row_ids(
    spark, awkward, released, tmp_path
):
    transforms = {
        "vital": lambda rows: [{**row, "vitalid": row["vitalid"] + 1} for row in rows],
        "diagnosis": lambda rows: [{**rows[0], "dx": "799.9"}, *rows[1:], rows[1]],
        "death": lambda rows: [{**rows[0], "patid": 1}, *rows[2:]],
    }
    earlier = released(awkward) / "release"
    later = copy_release_with_changes(
        released(awkward),
        tmp_path / "later",
        **dict.fromkeys(RESEARCH_TABLES) | transforms,
    )

    def make_diff_row(name, rows_lost, rows_gained, patients_lost, patients_gained):
        return {
            "table_name": name,
            "n_rows_kept": len(read_table(earlier / name)) - rows_lost,
            "n_rows_lost": rows_lost,
            "n_rows_gained": rows_gained,
            "n_patients_kept": len(set(column(read_table(earlier / name), "patid")))
            - patients_lost,
            "n_patients_lost": patients_lost,
            "n_patients_gained": patients_gained,
        }

    assert_same_rows(
        compare_releases(Location(spark, earlier), Location(spark, later)),
        [
            make_diff_row("vital", 0, 0, 0, 0),
            make_diff_row("diagnosis", 1, 2, 0, 0),
            make_diff_row("death", 2, 1, 2, 1),
        ],
    )


def test_comparison_rejects_releases_from_different_vaults(
    spark, awkward, empty, released
):
    targets = (
        Location(spark, released(extract) / "release") for extract in (awkward, empty)
    )
    with pytest.raises(ConfigurationError, match="different vaults"):
        compare_releases(*targets)
