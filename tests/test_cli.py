"""Test the CLI in-process using the shared Spark session."""

import shutil

import pytest

from chartveil.cli import DONE, FAULTS_FOUND, REFUSED, main
from chartveil.jobs import JOBS, STREAMS
from chartveil.sources.extract import Extract
from tests.support.extracts import read_table, make_encounter, write_extract
from tests.support.results import (
    assert_same_rows,
    column,
    collect_rows,
    run_statement,
    drop_columns,
)

pytestmark = pytest.mark.usefixtures("spark")


def chartveil(*args, **options):
    flags = (
        part for name, value in options.items() for part in (f"--{name}", str(value))
    )
    return main([*args, *flags])


def test_lists_all_jobs_with_descriptions(capsys):
    assert chartveil("jobs") == DONE
    lines = (line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines())
    assert JOBS.keys() <= {parts[0] for parts in lines if len(parts) == 2}


def test_run_accepts_options_and_does_not_overwrite_output(awkward, tmp_path, capsys):
    options = {"source": awkward, "output": tmp_path / "top", "top": 2}
    assert chartveil("run", "top_diagnoses", **options) == DONE
    top_two = [
        row for row in run_statement(awkward, "top_diagnoses") if row["dx_rank"] <= 2
    ]
    assert_same_rows(read_table(tmp_path / "top"), top_two)
    assert chartveil("run", "top_diagnoses", **options) == REFUSED
    assert "exists already" in capsys.readouterr().err


def test_partial_release_passes_audit_but_fails_check(awkward, tmp_path):
    paths = {
        "source": awkward,
        "target": tmp_path / "shared",
        "vault": tmp_path / "private",
    }
    assert chartveil("release", tables="enrollment", site="NORTH", **paths) == DONE
    assert {path.name for path in paths["target"].glob("[a-z]*")} == {
        "encounter",
        "enrollment",
    }
    assert set(column(read_table(paths["target"] / "encounter"), "facilityid")) == {
        "NORTH"
    }
    assert chartveil("audit", **paths) == DONE
    assert chartveil("compare", earlier=paths["target"], later=paths["target"]) == DONE
    assert chartveil("check", target=paths["target"]) == FAULTS_FOUND


def test_rejects_missing_extract_with_error_message(tmp_path, capsys):
    paths = {name: tmp_path / name for name in ("source", "target", "vault")}
    assert chartveil("release", **paths) == REFUSED
    assert "table patient is missing" in capsys.readouterr().err


def test_merge_validates_extract_before_writing(tmp_path, capsys):
    extract = write_extract(
        tmp_path / "extract", pat_enc=[make_encounter(1, "a", None)] * 2
    )
    paths = {"source": extract, "workspace": tmp_path / "work"}
    assert chartveil("merge", "encounter", batch=1, **paths) == REFUSED
    assert "repeats" in capsys.readouterr().err and not paths["workspace"].exists()


def test_merge_and_stream_write_same_periods(spark, awkward, tmp_path):
    (tmp_path / "landing/pat_enc").mkdir(parents=True)
    shutil.copy(awkward / "pat_enc.parquet", tmp_path / "landing/pat_enc")
    paths = {"source": awkward, "workspace": tmp_path}
    assert (
        chartveil("stream", "enrollment", landing=tmp_path / "landing", **paths) == DONE
    )
    assert chartveil("merge", "enrollment", batch=0, **paths) == DONE
    job = STREAMS["enrollment"](Extract(spark, awkward), tmp_path / "landing", tmp_path)
    streamed = drop_columns(collect_rows(job.result()), "n_encounters")
    merged = drop_columns(
        read_table(tmp_path / "contact_periods/changes"), "batch", "deleted"
    )
    assert streamed and all(period in merged for period in streamed)
