"""Test that rows read by a small batch of recent keys stay roughly constant as history grows."""

import pytest

from chartveil.jobs import STREAMS
from chartveil.sources.extract import Extract
from chartveil.sources.schemas import SOURCE_TABLES
from tests.support.extracts import make_category_rows, make_mapping_rows, write_table

SHORT_HISTORY, BATCH = 20_000, 100

LOADED_AT = "TIMESTAMP_NTZ '2020-01-01' + make_dt_interval(0, 0, int(id))"
# Column expressions for synthetic rows whose IDs increase with load time.
COLUMNS = {
    "pat_enc": {
        "pat_enc_csn_id": "id",
        "pat_id": "id % 50",
        "visit_provider_id": "id % 7",
    },
    "order_proc": {"order_proc_id": "id", "pat_enc_csn_id": "id", "order_type_c": "7"},
    "order_results": {
        "order_proc_id": "id",
        "line_no": "1",
        "component_id": "1001",
        "ord_num_value": "1",
        "result_status_c": "3",
    },
    "tdl_tran": {"charge_slip_number": "id", "int_pat_id": "id % 50"},
}


def write_rows(ids_df, name, path):
    exprs = {"loaded_at": LOADED_AT, **COLUMNS[name]}
    columns = SOURCE_TABLES[name].items()
    casts = (
        f"CAST({exprs.get(field, 'NULL')} AS {dtype}) AS {field}"
        for field, dtype in columns
    )
    ids_df.selectExpr(*casts).write.parquet(str(path))


def count_rows_read(spark, action):
    """Return the total input record count of the Spark stages triggered by ``action``."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm

    def iter_stages_newest_first():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
        return (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )

    baseline_stage_id = iter_stages_newest_first().next().stageId()
    n_rows = 0
    action()
    stages = iter_stages_newest_first()
    while (stage := stages.next()).stageId() > baseline_stage_id:
        n_rows += stage.inputRecords()
    return n_rows


def measure_batch_cost(spark, name, workspace, n_history):
    extract = workspace / "extract"
    write_table(
        extract / "patient.parquet", "patient", ({"pat_id": str(n)} for n in range(50))
    )
    write_table(extract / "zc_category.parquet", "zc_category", make_category_rows())
    write_table(extract / "code_mapping.parquet", "code_mapping", make_mapping_rows())
    if name == "lab_results":
        for table in ("pat_enc", "order_proc"):
            write_rows(
                spark.range(n_history + BATCH), table, extract / f"{table}.parquet"
            )

    def write_to_landing(ids_df, label):
        for table in STREAMS[name].feeds:
            write_rows(ids_df, table, workspace / "landing" / table / label)

    job = STREAMS[name](Extract(spark, extract), workspace / "landing", workspace)
    write_to_landing(spark.range(1, n_history), "history")
    job.catch_up(state_partitions=2)
    # Include one late-arriving row with the oldest ID and timestamp.
    write_to_landing(
        spark.range(n_history, n_history + BATCH).union(spark.range(1)), "batch"
    )
    restarted_job = STREAMS[name](
        Extract(spark, extract), workspace / "landing", workspace
    )
    return count_rows_read(spark, restarted_job.catch_up)


@pytest.mark.parametrize(
    "name", ["encounter_load", "lab_results", "ambiguous_slips", "order_result_match"]
)
def test_batch_cost_does_not_scale_with_history_size(spark, tmp_path, name):
    short_history_cost = measure_batch_cost(
        spark, name, tmp_path / "short", SHORT_HISTORY
    )
    long_history_cost = measure_batch_cost(
        spark, name, tmp_path / "long", 10 * SHORT_HISTORY
    )
    assert BATCH < long_history_cost < 2 * short_history_cost
