"""Test sketches, samples and trimmed ranges against exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from chartveil.analytics.diagnoses import approx_patients_per_diagnosis
from chartveil.analytics.encounters import chart_review_sample
from tests.support.extracts import make_encounter, write_extract
from tests.support.results import (
    assert_consecutive,
    assert_same_rows,
    column,
    query_extract,
    collect_rows,
    run_statement,
    drop_columns,
)


def lab_values_by(source, *keys):
    sql = f"""
        SELECT {", ".join(keys)}, list(ord_num_value ORDER BY ord_num_value) AS numbers
        FROM (SELECT * REPLACE (nullif(reference_unit, '') AS reference_unit) FROM order_results)
        WHERE result_status_c = 3 AND component_id IS NOT NULL AND ord_num_value <> 9999999
        GROUP BY ALL
    """
    return {
        tuple(map(row.get, keys)): row["numbers"] for row in query_extract(source, sql)
    }


def assert_patient_estimates_are_close(rows, source):
    exact = run_statement(source, "patients_per_diagnosis")
    assert_same_rows(
        drop_columns(rows, "approx_patients"), drop_columns(exact, "n_patients")
    )
    n_patients = {
        (row["dx_family"], row["contact_year"]): row["n_patients"] for row in exact
    }
    for row in rows:
        exact_count = n_patients[row["dx_family"], row["contact_year"]]
        assert row["approx_patients"] == pytest.approx(exact_count, rel=0.05, abs=2)


@pytest.mark.job("approx_patients_per_diagnosis")
def test_patients_per_diagnosis_are_estimated_within_five_percent(source, run):
    assert_patient_estimates_are_close(run.rows, source)


def test_patient_estimates_are_accurate_when_cardinality_exceeds_sketch_size(
    spark, tmp_path
):
    csns = range(90_000)
    extract = write_extract(
        tmp_path,
        patient=({"pat_id": str(i)} for i in range(50_000)),
        pat_enc=(
            make_encounter(csn, str(csn % 50_000), f"{2020 + csn % 3}-01-01")
            for csn in csns
        ),
        pat_enc_dx=({"pat_enc_csn_id": csn, "icd9_code": "250.00"} for csn in csns),
    )
    estimates = collect_rows(approx_patients_per_diagnosis(spark, extract))
    assert_patient_estimates_are_close(estimates, extract)


@pytest.mark.job("approx_lab_quantiles")
def test_lab_quantile_rank_error_is_within_half_a_percent(source, run):
    groups = lab_values_by(source, "component_id", "reference_unit")
    for row in run.rows:
        values = groups.pop((row["component_id"], row["reference_unit"]))
        n = len(values)
        assert (row["n_values"], row["min_value"], row["max_value"]) == (
            n,
            values[0],
            values[-1],
        )
        assert (
            row["min_value"]
            <= row["p025"]
            <= row["p50"]
            <= row["p975"]
            <= row["max_value"]
        )
        for name, quantile in {"p025": 0.025, "p50": 0.5, "p975": 0.975}.items():
            assert bisect_left(values, row[name]) <= (quantile + 0.005) * n + 1
            assert bisect_right(values, row[name]) >= (quantile - 0.005) * n - 1
    assert not groups


@pytest.mark.job("lab_trimmed_ranges")
def test_trimmed_ranges_match_in_memory_sigma_clipping(source, run):
    expected = []
    for (component_id,), values in lab_values_by(source, "component_id").items():
        inliers, sizes = np.array(values), []
        while len(inliers) not in sizes:
            sizes.append(len(inliers))
            if len(inliers) > 1:
                inliers = inliers[
                    abs(inliers - inliers.mean()) <= 3 * inliers.std(ddof=1)
                ]
        expected.append(
            {
                "component_id": component_id,
                "n_values": len(values),
                "n_kept": len(inliers),
                "n_rounds": len(sizes) - 1,
                "kept_mean": float(inliers.mean()),
                "kept_stddev": float(inliers.std(ddof=1)) if len(inliers) > 1 else None,
                "kept_min": inliers.min(),
                "kept_max": inliers.max(),
            }
        )
    assert_same_rows(run.rows, expected)


@pytest.mark.job("chart_review_sample")
def test_samples_up_to_fifty_eligible_encounters_per_type(source, run):
    eligible = {
        (row["enc_type"] or "NI", row["pat_enc_csn_id"], row["pat_id"])
        for row in run_statement(source, "encounter_rows")
    }
    sampled = {
        (row["enc_type"], row["pat_enc_csn_id"], row["pat_id"]) for row in run.rows
    }
    assert len(sampled) == len(run.rows) and sampled <= eligible
    for enc_type, stratum_size in Counter(
        enc_type for enc_type, _, _ in eligible
    ).items():
        stratum_sample = [row for row in run.rows if row["enc_type"] == enc_type]
        assert len(stratum_sample) == min(stratum_size, 50)
        assert_consecutive(column(stratum_sample, "sample_no"), 1)
        weights = {
            (row["n_encounters"], row["sampling_weight"]) for row in stratum_sample
        }
        assert weights == {(stratum_size, stratum_size / len(stratum_sample))}


def test_sample_is_uniform_and_independent_of_row_order(spark, tmp_path):
    encounters = [make_encounter(csn, "a", None) for csn in range(10_000)]
    shuffled = random.Random(0).sample(encounters, len(encounters))
    samples = []
    for name, rows in (("sorted", encounters), ("shuffled", shuffled)):
        extract = write_extract(
            tmp_path / name, patient=[{"pat_id": "a"}], pat_enc=rows
        )
        samples.append(collect_rows(chart_review_sample(spark, extract, per_type=1000)))
    assert_same_rows(*samples)
    quartile_counts = np.bincount(
        np.array(column(samples[0], "pat_enc_csn_id")) // 2500
    )
    assert quartile_counts == pytest.approx(250, rel=0.2)
