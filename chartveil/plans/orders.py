"""Build the prescribing and lab result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartveil.functions import labs
from chartveil.functions.clinical import medication_start
from chartveil.functions.dates import shift_day, shift_timestamp, time_of_day
from chartveil.functions.pseudonyms import SecretKey
from chartveil.functions.values import decimal_text
from chartveil.operators.salting import BucketedTable, ParentTable, join_dealt
from chartveil.operators.shorthand import DictionaryEncoder
from chartveil.plans.lookups import with_standard_code
from chartveil.plans.selections import get_final_reports, get_lab_orders
from chartveil.sources.extract import Extract

# The columns of ``lab_reports`` from which ``lab_result`` derives its fields.
RAW_REPORT_COLUMNS = (
    *(
        "date_shift",
        "loinc_name",
        "loinc_code",
        "ordering_date",
        "comp_obs_inst_tm",
        "result_date",
    ),
    *("result_qual", "ord_num_value", "result_flag_c"),
    *("reference_unit", "reference_low", "reference_high"),
)

# Columns that mostly repeat across reports of the same lab test. Dictionary encoding them pays
# off once there are at least ``MANY_REPORTS`` rows.
SHARED_REPORT_COLUMNS = (
    *("component_id", "result_flag_c"),
    *("reference_unit", "reference_low", "reference_high"),
)
MANY_REPORTS = 1_000_000


def prescribing(
    extract: Extract, visits: ParentTable, key: SecretKey | None = None
) -> DataFrame:
    """Return one row per medication order, link line and code mapping, for released encounters."""
    return (
        extract.table("order_med")
        .filter(F.size("med_link_lines") > 0)
        .withColumn("start_at", medication_start())
        .transform(with_standard_code, extract, "frequency", "left")
        .transform(with_standard_code, extract, "rxnorm", "left")
        .transform(
            join_dealt, [visits], extract.join_key("order_med", "pat_enc_csn_id"), key
        )
        .withColumn("link_line", F.explode("med_link_lines"))
        .select(
            "order_med_id",
            "date_shift",
            "patid",
            "encounterid",
            "providerid",
            shift_day("ordering_date").alias("order_date"),
            time_of_day("ordering_date").alias("order_time"),
            shift_timestamp("start_at").alias("start_date"),
            shift_timestamp("order_end_time").alias("end_date"),
            F.col("med_dis_disp_qty").alias("rx_quantity"),
            F.col("refills").alias("rx_refills"),
            F.coalesce("frequency_code", F.lit("NI")).alias("rx_frequency"),
            F.col("rxnorm_code").alias("rxnorm_cui"),
        )
    )


def get_interpretable_reports(extract: Extract) -> DataFrame:
    """Return final reports with a numeric or known qualitative result, adding ``result_qual``."""
    reports = get_final_reports(extract, having=["component_id"]).filter(
        labs.is_interpretable()
    )
    return reports.withColumn("result_qual", labs.qualitative_result())


def lab_reports(
    extract: Extract, visits: ParentTable, key: SecretKey | None = None
) -> DataFrame:
    """Return one row per interpretable report and LOINC code, for lab orders of released encounters.

    Reports are the largest table, so they are joined, shuffled and assigned row ids with a narrow
    schema. ``lab_result`` derives the output fields only at write time.
    """
    orders = get_lab_orders(extract).select(
        "order_proc_id", "pat_enc_csn_id", "ordering_date"
    )
    if isinstance(visits, BucketedTable):
        orders = join_dealt(
            orders, [visits], extract.join_key("order_proc", "pat_enc_csn_id"), key
        )
    else:
        orders = orders.join(visits, "pat_enc_csn_id")
    join_key = extract.join_key("order_results", "order_proc_id")

    def join_orders(reports: DataFrame, *lab_test_columns: str) -> DataFrame:
        # Keep order-level columns adjacent, and likewise test-level columns, for better compression.
        projected_df = reports.select(
            *(
                "line_no",
                "ord_num_value",
                "order_proc_id",
                "comp_obs_inst_tm",
                "result_date",
            ),
            *("result_flag_c", "result_qual", *lab_test_columns),
            *("reference_unit", "reference_low", "reference_high"),
        )
        if join_key.n_rows < MANY_REPORTS:
            return join_dealt(projected_df, [orders], join_key, key)
        shared_columns = [
            name for name in SHARED_REPORT_COLUMNS if name in projected_df.columns
        ]
        encoder = DictionaryEncoder(
            extract.table("order_results"), shared_columns, join_key.n_rows
        )
        return encoder.spell_out(
            join_dealt(encoder.shorten(projected_df), [orders], join_key, key)
        )

    reports = get_interpretable_reports(extract)
    # A broadcast join preserves partitioning, so codes and names can be added after the shuffle.
    if extract.is_small("code_mapping"):
        matched_reports = with_standard_code(reports, extract, "loinc", "left_semi")
        joined_df = with_standard_code(
            join_orders(matched_reports, "component_id"), extract, "loinc", "inner"
        )
    else:
        coded_reports = with_standard_code(reports, extract, "loinc", "inner")
        joined_df = join_orders(coded_reports, "loinc_name", "loinc_code")
    return joined_df.select(
        "order_proc_id", "line_no", "patid", "encounterid", *RAW_REPORT_COLUMNS
    )


def lab_result(reports: DataFrame) -> DataFrame:
    """Derive the lab result table from ``lab_reports`` rows that have been assigned row ids."""
    collected_at = F.coalesce("comp_obs_inst_tm", "result_date")
    return reports.select(
        *(name for name in ("order_proc_id", "line_no") if name in reports.columns),
        "date_shift",
        "lab_result_id",
        "patid",
        "encounterid",
        F.col("loinc_name").alias("lab_name"),
        F.col("loinc_code").alias("lab_loinc"),
        shift_timestamp("ordering_date").alias("lab_order_date"),
        shift_day(collected_at).alias("specimen_date"),
        time_of_day(collected_at).alias("specimen_time"),
        shift_day("result_date").alias("result_date"),
        time_of_day("result_date").alias("result_time"),
        "result_qual",
        decimal_text(labs.numeric_result()).alias("result_num"),
        labs.standard_unit("reference_unit").alias("result_unit"),
        *labs.parse_normal_range("reference_low", "reference_high"),
        labs.abnormal_code("result_flag_c").alias("abn_ind"),
    )
