"""Tests for reading, validating and staging an extract."""

import csv

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chartveil.errors import ExtractError, TargetError
from chartveil.release.pipeline import open_release
from chartveil.session import restoring_settings
from chartveil.sources.extract import Extract
from chartveil.sources.schemas import CLINICAL_TABLES, MAPPING_TABLES, SOURCE_TABLES
from chartveil.sources.staging import stage_extract
from tests.support.extracts import (
    read_table,
    make_encounter,
    write_extract,
    write_table,
)
from tests.support.results import (
    assert_same_rows,
    column,
    get_file_mtimes,
    collect_rows,
)


def test_staging_only_converts_empty_strings_to_null_and_is_idempotent(
    spark, awkward, tmp_path
):
    counts = collect_rows(stage_extract(spark, awkward, tmp_path))
    for name in SOURCE_TABLES:
        source_rows = read_table(awkward / f"{name}.parquet")
        expected = [
            {key: None if v == "" else v for key, v in row.items()}
            for row in source_rows
        ]
        assert_same_rows(read_table(tmp_path / f"{name}.parquet"), expected)

    mtimes_before = get_file_mtimes(tmp_path)
    assert_same_rows(stage_extract(spark, awkward, tmp_path), counts)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_all_schema_errors_are_reported_before_staging(spark, tmp_path):
    for name in CLINICAL_TABLES.keys() - {"pat_enc_dx"}:
        write_table(tmp_path / f"{name}.parquet", name, [])
    pq.write_table(pa.table({"pat_enc_csn_id": ["7"]}), tmp_path / "pat_enc_dx.parquet")
    with pytest.raises(ExtractError) as exc_info:
        stage_extract(spark, tmp_path, tmp_path / "staged")
    assert exc_info.match("table code_mapping is missing")
    assert exc_info.match("column pat_enc_dx.icd9_code is missing")
    assert exc_info.match("column pat_enc_dx.pat_enc_csn_id is string, not bigint")
    assert not (tmp_path / "staged").exists()


def test_missing_column_raises_instead_of_reading_nulls(spark, tmp_path):
    pq.write_table(pa.table({"pat_enc_csn_id": [7]}), tmp_path / "pat_enc_dx.parquet")
    with pytest.raises(ExtractError, match="icd9_code is missing"):
        Extract(spark, tmp_path).table("pat_enc_dx")


@pytest.mark.parametrize(
    ("tables", "message"),
    [
        ({"patient": [{"pat_id": "a"}, {"pat_id": "a"}]}, "patient.pat_id repeats"),
        ({"patient": [{"pat_id": ""}]}, "patient.pat_id is missing"),
        (
            {"pat_enc": [make_encounter(1, "a", None), make_encounter(1, "b", None)]},
            "pat_enc_csn_id repeats",
        ),
        ({"pat_enc": [{"pat_id": "a"}]}, "pat_enc_csn_id is missing"),
    ],
)
def test_staging_rejects_missing_or_duplicate_ids(spark, tmp_path, tables, message):
    with pytest.raises(ExtractError, match=message):
        stage_extract(spark, write_extract(tmp_path, **tables))


def test_rows_missing_a_required_value_are_filtered_out(spark, tmp_path):
    diagnoses = [
        {"pat_enc_csn_id": 1, "icd9_code": code} for code in ("250", " ", "", None)
    ]
    extract = Extract(spark, write_extract(tmp_path, pat_enc_dx=diagnoses))
    filtered_rows = collect_rows(extract.table("pat_enc_dx", having=["icd9_code"]))
    assert column(filtered_rows, "icd9_code") == ["250", " "]


def test_reads_mapping_tables_from_separate_csv_directory(
    spark, awkward, empty, tmp_path
):
    for name, schema in MAPPING_TABLES.items():
        with open(tmp_path / f"{name}.csv", "w", newline="") as file:
            writer = csv.DictWriter(
                file, ["remark", *reversed(schema)], restval='a "b",\nc'
            )
            writer.writeheader()
            writer.writerows(read_table(awkward / f"{name}.parquet"))
    extract = Extract(spark, empty, mappings=f"csv:{tmp_path}")
    extract.check_schemas()
    for name in MAPPING_TABLES:
        assert_same_rows(
            extract.table(name), collect_rows(Extract(spark, awkward).table(name))
        )


def test_release_rejects_catalog_table_refreshed_since_first_run(
    spark, awkward, tmp_path
):
    patients_df = Extract(spark, awkward).table("patient")

    def run_release(df):
        df.createOrReplaceGlobalTempView("patient")
        return open_release(spark, "catalog:global_temp", tmp_path).run(["death"])

    assert (run_release(patients_df), run_release(patients_df)) == (["death"], [])
    reloaded_df = patients_df.withColumn(
        "loaded_at", F.expr("loaded_at + INTERVAL 1 DAY")
    )
    for refreshed_df in (reloaded_df, patients_df.filter("pat_id <> 'P7'")):
        with pytest.raises(TargetError, match="other inputs: extract"):
            run_release(refreshed_df)


def test_opening_extract_does_not_set_advisory_partition_size(spark, empty):
    config_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    with restoring_settings(spark, [config_key]):
        spark.conf.unset(config_key)
        Extract(spark, empty)
        assert spark.conf.get(config_key, None) is None


def test_reads_catalog_tables_with_uppercase_column_names(spark, awkward):
    patients_df = Extract(spark, awkward).table("patient")
    patients_df.toDF(
        *map(str.upper, patients_df.columns)
    ).createOrReplaceGlobalTempView("patient")
    extract = Extract(spark, "catalog:global_temp")
    extract.check_schemas(["patient"])
    assert_same_rows(extract.table("patient"), collect_rows(patients_df))
    with pytest.raises(ExtractError, match="table pat_enc is missing"):
        extract.check_schemas(["pat_enc"])
