"""Tests that the offset audit reshuffles only sorted points whose window spans Arrow batches."""

import pytest

from chartveil.quality import offset_recovery


@pytest.mark.parametrize(
    ("batch_rows", "most_shuffled"), [(10_000, 12_000), (150, 30_000)]
)
def test_offset_estimates_are_independent_of_arrow_batch_size(
    spark, scratch, settings, monkeypatch, batch_rows, most_shuffled
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    points_df = spark.range(30_000).selectExpr(
        "CASE WHEN id < 14000 THEN 'a' WHEN id < 14050 THEN 'b' ELSE 'c' END AS table_name",
        "id AS patid",
        "int(id * id % 3001) AS day",
    )
    original_means_across_runs = offset_recovery._means_across_runs
    shuffled_counts = []

    def spy_means_across_runs(df):
        shuffled_counts.append(df.count())
        return original_means_across_runs(df)

    monkeypatch.setattr(offset_recovery, "_means_across_runs", spy_means_across_runs)
    actual_pdf = offset_recovery._estimate_from_neighbours(
        points_df, ["patid"], scratch.keep
    ).toPandas()
    points_pdf = points_df.toPandas()
    rolling_mean = (
        points_pdf.groupby("table_name")
        .day.rolling(401, center=True, min_periods=1)
        .mean()
    )
    expected = points_pdf.day.to_numpy() - 182.5 - rolling_mean.to_numpy()
    assert list(actual_pdf.sort_values("patid").guess) == pytest.approx(
        list(expected), abs=1e-6
    )
    assert 0 < sum(shuffled_counts) <= most_shuffled
