"""Tests that a release's row ids and storage order do not leak patient date offsets."""

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chartveil.functions.pseudonyms import SecretKey
from chartveil.operators.salting import SALT
from chartveil.operators.scrambling import randomize_row_order
from chartveil.plans.model import RESEARCH_TABLES
from chartveil.quality import offset_recovery
from chartveil.quality.offset_recovery import (
    AUDITED_DATES,
    estimate_offsets,
    compute_recovery_rates,
)
from chartveil.release.pipeline import Release, full_release, open_release
from chartveil.sources.extract import Extract
from chartveil.sources.locations import SUCCESS_MARKER
from tests.support.extracts import read_table
from tests.support.results import assert_same_rows

# Fraction of possible offsets (-364 to -1) that fall within 14 days of a given estimate.
CHANCE_RECOVERY_RATE = 29 / 364


def read_encounter_points(workspace, table_name):
    """Return a table's dated encounters in storage order, joined to their source ids."""
    files = sorted((workspace / "release" / table_name).glob("*.parquet"))
    release_table = pa.concat_tables(map(pq.read_table, files))
    day = (
        release_table[AUDITED_DATES[table_name]]
        .cast(pa.date32(), safe=False)
        .cast(pa.int32())
    )
    columns = {"id": release_table[RESEARCH_TABLES[table_name].key], "day": day}
    points_table = pa.table(
        columns | {key: release_table[key] for key in ("patid", "encounterid")}
    ).drop_null()
    points_pdf = (
        points_table.to_pandas()
        .groupby(["patid", "encounterid"], sort=False, as_index=False)
        .min()
    )
    for entity, join_key in (("patient", "patid"), ("encounter", "encounterid")):
        crosswalk_pdf = pd.read_parquet(workspace / f"vault/{entity}_crosswalk").drop(
            columns="batch"
        )
        points_pdf = points_pdf.merge(crosswalk_pdf, "left", join_key)
    return points_pdf.assign(true_day=points_pdf.day - points_pdf.date_shift)


def guesses(points_pdf):
    rolling_mean = points_pdf.day.rolling(401, center=True, min_periods=1).mean()
    return (points_pdf.day - 182.5 - rolling_mean).groupby(points_pdf.pat_id).median()


def compute_recovery_rate(points_pdf):
    return (
        (guesses(points_pdf) - points_pdf.groupby("pat_id").date_shift.first()).abs()
        <= 14
    ).mean()


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_offset_recovery_from_neighbouring_rows_is_no_better_than_chance(
    spark, test_data, tmp_path, settings, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    full_release(spark, test_data / "sf0.1", tmp_path)
    for name in AUDITED_DATES:
        points_pdf = read_encounter_points(tmp_path, name)
        assert compute_recovery_rate(points_pdf.sort_values("true_day")) > 0.7, name
        for ordered_pdf in (
            points_pdf,
            points_pdf.sort_values("id"),
            points_pdf.sort_values("encounterid"),
        ):
            assert compute_recovery_rate(ordered_pdf) < CHANCE_RECOVERY_RATE, name


def test_row_ids_are_deterministic_across_rebuilds(spark, sample, tmp_path, settings):
    tables = ["diagnosis", "procedures", "lab_result"]
    for target, min_partition_size in (("first", "8m"), ("second", "1k")):
        settings(
            {
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": min_partition_size
            }
        )
        Release(Extract(spark, sample), tmp_path / target, tmp_path / "vault").run(
            tables
        )
    for name in tables:
        assert_same_rows(
            *(read_table(tmp_path / subdir / name) for subdir in ("first", "second"))
        )


def test_randomize_row_order_spreads_salted_duplicates_across_partitions(
    spark, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    duplicates_df = spark.range(8000).selectExpr(
        "'same' AS code", f"id % 1024 AS {SALT}"
    )
    result_df = randomize_row_order(
        duplicates_df, SecretKey(spark, "made up for the test")
    )
    assert result_df.columns == ["code"]
    assert (
        max(
            size
            for _, size in result_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1600
    )


def test_audit_estimates_match_rolling_mean_reference(
    spark, sample, released, monkeypatch
):
    monkeypatch.setattr(offset_recovery, "POINTS_PER_BLOCK", 512)
    audit_pdf = offset_recovery.offset_recovery_audit(
        spark, sample, released(sample)
    ).toPandas()
    for name in AUDITED_DATES:
        actual = audit_pdf[audit_pdf.table_name == name].set_index("pat_id").to_dict()
        points_pdf = read_encounter_points(released(sample), name)
        orderings = {
            "guess_by_id": points_pdf.sort_values("id"),
            "guess_by_storage": points_pdf,
            "guess_control": points_pdf.sort_values(
                ["true_day", "pat_enc_csn_id", "pat_id"]
            ),
        }
        assert actual["n_points"] == points_pdf.groupby("pat_id").size().to_dict()
        for estimate_col, ordered_pdf in orderings.items():
            assert actual[estimate_col] == pytest.approx(
                guesses(ordered_pdf).to_dict(), abs=1e-6
            )


def test_audit_flags_table_sorted_by_unshifted_date(spark, sample, released, tmp_path):
    release = open_release(spark, sample, released(sample))
    joined_df = (
        release.table("encounter").read().join(release.vault.patients.read(), "patid")
    )
    sorted_df = joined_df.orderBy(F.date_sub("admit_date", "date_shift")).drop(
        "pat_id", "date_shift"
    )
    for name, df in (
        ("encounter", sorted_df),
        ("vital", release.table("vital").read()),
    ):
        df.write.parquet(str(tmp_path / name))
        (tmp_path / name / SUCCESS_MARKER).touch()
    estimates_df = estimate_offsets(
        Release(release.extract, tmp_path, release.vault.folder)
    )
    leaks = dict(
        compute_recovery_rates(estimates_df).select("table_name", "leaks").collect()
    )
    assert leaks == {"encounter": True, "vital": False}
