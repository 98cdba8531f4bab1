"""Helpers for reading a release and joining it to its vault crosswalks without Spark."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from chartveil.plans.model import RESEARCH_TABLES
from tests.support.extracts import read_table
from tests.support.results import (
    assert_consecutive,
    assert_same_rows,
    column,
    select_columns,
    run_statement,
    unshift_dates,
    drop_columns,
)

CROSSWALKS = {"patid": "patient", "encounterid": "encounter", "providerid": "provider"}

# The first surrogate key value of each table.
FIRST_IDS = {
    "diagnosis": 39_712_445,
    "vital": 100_000,
    "procedures": 10_000_000,
    "prescribing": 25_376_761,
    "lab_result": 10_000_000,
    "condition": 10_000,
}


def read_with_source_ids(workspace: Path, name: str) -> list[dict]:
    """Read a research table, adding source IDs and date offsets from the crosswalks."""
    rows = read_table(workspace / "release" / name)
    for join_key in CROSSWALKS.keys() & RESEARCH_TABLES[name].fields.keys():
        crosswalk = read_table(
            workspace / "vault" / f"{CROSSWALKS[join_key]}_crosswalk"
        )
        by_pseudonym = {entry[join_key]: entry for entry in crosswalk}
        rows = [row | by_pseudonym[row[join_key]] for row in rows]
    return drop_columns(rows, "batch")


def count_by_content(name: str, rows: list[dict]) -> Counter:
    """Count rows by their content columns, treating NaN as equal to NaN and -0.0 to 0.0."""
    fields = RESEARCH_TABLES[name].content
    return Counter(
        tuple(repr(row[field] or row[field] == 0) for field in fields) for row in rows
    )


def assert_table_matches_sql(source: Path, workspace: Path, name: str) -> None:
    """Assert that a table matches its SQL statement. Columns the statement omits must be null."""
    rows = unshift_dates(read_with_source_ids(workspace, name))
    model = RESEARCH_TABLES[name]
    expected = drop_columns(run_statement(source, f"{name}_rows"), "span_days")
    if name == "lab_result":
        expected = _with_coded_units_and_ranges(source, expected)
    if name in FIRST_IDS:
        assert_consecutive(column(rows, model.key), FIRST_IDS[name])
    null_defaults = dict.fromkeys(model.fields.keys() - {model.key, *CROSSWALKS})
    expected = [null_defaults | row for row in expected]
    assert_same_rows(select_columns(rows, *expected[0]) if expected else rows, expected)


def _with_coded_units_and_ranges(source: Path, results: list[dict]) -> list[dict]:
    join_keys = {
        "lab_unit_standardization": ("component_id", "reference_unit"),
        "lab_reference_ranges": ("component_id", "reference_low", "reference_high"),
    }
    for name, keys in join_keys.items():
        lookup = {tuple(map(row.get, keys)): row for row in run_statement(source, name)}
        results = [row | lookup[tuple(map(row.get, keys))] for row in results]
    return drop_columns(results, "n_results", *set().union(*join_keys.values()))
