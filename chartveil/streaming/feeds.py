"""Base class for streaming jobs over landing folders, and helpers to replay an extract into them.

A feed is a ``<landing>/<table>`` folder that Parquet files, or folders of them, are moved into.
Rows can arrive years late and must not be dropped, so the jobs set no watermark. State therefore
grows with the number of keys, and is stored on disk in RocksDB.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chartveil.errors import TargetError
from chartveil.functions.dates import clock_seconds
from chartveil.operators.joins import union_all
from chartveil.session import SHUFFLE_PARTITIONS, apply_defaults, restoring_settings
from chartveil.sources.extract import Extract, Source, open_extract
from chartveil.sources.locations import Location, PathLike, open_workspace
from chartveil.sources.schemas import SOURCE_TABLES, to_ddl
from chartveil.sources.tables import ensure_manifest

STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On local disk, Spark's default checkpoint file manager spawns several processes per file.
LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

# Maximum micro-batch size when processing a backlog.
MAX_BATCH_BYTES = 256 * 2**30

# Maps each source table to the columns required in its landing files.
Feeds = Mapping[str, Sequence[str]]


class StreamJob(ABC):
    """A job that streams the ``feeds`` tables from ``landing`` and reads the rest from ``extract``.

    Output tables and the checkpoint are stored in ``workspace``. Restarting on the same workspace
    resumes from the checkpoint, and an interrupted batch is applied exactly once.
    """

    feeds: ClassVar[Feeds]

    def __init__(
        self, extract: Extract, landing: PathLike, workspace: PathLike
    ) -> None:
        self.spark = extract.spark
        self.extract = extract
        self.landing = Location(self.spark, landing)
        self.workspace = Location(self.spark, workspace)

    def start(
        self, every: str | None = None, state_partitions: int = 0
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. "10 minutes"), or else run once.

        The first run permanently fixes the number of ``state_partitions``, so size it for the
        stream's eventual volume. It defaults to the session's shuffle partition count.
        """
        checkpoint = self._claim_checkpoint()
        streams = {
            name: self._read_feed(name, self.landing / name) for name in self.feeds
        }
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(self.extract.replacing(**streams)).trigger(**trigger)
        disk_conf = (
            LOCAL_DISK_DEFAULTS if self.workspace.uri.startswith("file:") else {}
        )
        # A streaming query copies the session config on start, so it can be restored afterwards.
        with restoring_settings(
            self.spark, [*STREAM_DEFAULTS, *disk_conf, SHUFFLE_PARTITIONS]
        ):
            apply_defaults(self.spark, STREAM_DEFAULTS | disk_conf)
            if state_partitions:
                self.spark.conf.set(SHUFFLE_PARTITIONS, state_partitions)
            return writer.option("checkpointLocation", checkpoint.path).start()

    def catch_up(self, state_partitions: int = 0) -> None:
        """Process all available files, then stop."""
        self.start(state_partitions=state_partitions).awaitTermination()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    @abstractmethod
    def _writer(self, stream_extract: Extract) -> DataStreamWriter:
        """Build the stream writer from an extract whose feed tables are streaming DataFrames."""

    def _claim_checkpoint(self) -> Location:
        """Return the checkpoint location, raising if it was deleted or belongs to another job.

        Otherwise batch IDs would restart, and new batches would be skipped as already committed.
        """
        owner_file = self.workspace / "_stream"
        checkpoint = self.workspace / "checkpoint"
        if not owner_file.exists():
            checkpoint.make_folder()
            owner_file.write_text(type(self).__name__)
        if owner_file.read_text() != type(self).__name__:
            raise TargetError(
                f"{self.workspace} belongs to the stream {owner_file.read_text()}."
            )
        if not checkpoint.exists():
            raise TargetError(
                f"{self.workspace} has lost its checkpoint. Begin a new workspace."
            )
        return checkpoint

    def _read_feed(self, name: str, folder: Location) -> DataFrame:
        folder.make_folder()
        return (
            self.spark.readStream.schema(to_ddl(SOURCE_TABLES[name]))
            .options(recursiveFileLookup=True, maxBytesPerTrigger=MAX_BATCH_BYTES)
            # Moved files keep their original modification time and must not be skipped as too old.
            .option("maxFileAge", "36500d")
            .parquet(folder.path)
        )


def write_changes(
    agg_df: DataFrame, sink: Callable[[int, DataFrame], bool]
) -> DataStreamWriter:
    """Pass the updated rows of a streaming aggregation to ``sink`` in each micro-batch.

    ``sink`` returns False if it committed the batch before a restart and so did not read the rows.
    A no-op write then forces evaluation, which Spark needs in order to update the state store.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not sink(batch_id, batch_df):
            batch_df.write.format("noop").mode("append").save()

    return agg_df.writeStream.outputMode("update").foreachBatch(write_batch)


def replay(
    job_class: type[StreamJob],
    spark: SparkSession,
    source: Source,
    workspace: PathLike | None = None,
    state_partitions: int = 0,
    n_slices: int = 3,
    **job_options: str,
) -> DataFrame:
    """Backfill a streaming job from an extract, and return its result.

    The feed tables are split into ``n_slices`` time slices by ``loaded_at`` and delivered to
    ``<workspace>/landing``. After each slice the job resumes from its checkpoint, processes the
    available files and stops, as in a scheduled run.
    """
    extract = open_extract(spark, source)
    folder = open_workspace(spark, workspace, "stream")
    ensure_manifest(folder, {"extract": extract.identity(), "job": job_class.__name__})
    job = job_class(extract, folder / "landing", folder, **job_options)
    for _ in _deliver_time_slices(
        extract, job.feeds, folder / "_undelivered", job.landing, n_slices
    ):
        job.catch_up(state_partitions)
    return job.result()


def _deliver_time_slices(
    extract: Extract,
    feeds: Feeds,
    pending_folder: Location,
    landing: Location,
    n_slices: int,
) -> Iterator[None]:
    """Move all feeds into ``landing`` one time slice at a time, yielding after each slice."""
    if not pending_folder.is_finished():
        _write_time_slices(extract, feeds, pending_folder, n_slices)
    for slice_id in range(n_slices):
        for name in feeds:
            (landing / name).make_folder()
            partition = pending_folder / f"{name}/span={slice_id}"
            if partition.exists():
                partition.move_to(landing / f"{name}/delivery-{slice_id}")
        yield


def _write_time_slices(
    extract: Extract, feeds: Feeds, folder: Location, n_slices: int
) -> None:
    load_times = union_all(extract.stored(name).select("loaded_at") for name in feeds)
    bounds = (
        F.coalesce(clock_seconds(agg_fn("loaded_at")), F.lit(0))
        for agg_fn in (F.min, F.max)
    )
    min_ts, max_ts = load_times.agg(*bounds).first()
    slice_id = F.floor(
        (clock_seconds("loaded_at") - min_ts) * n_slices / (max_ts - min_ts + 1)
    )
    with folder.publishing() as staging:
        for name, columns in feeds.items():
            sliced_df = extract.stored(name).select(*columns, slice_id.alias("span"))
            sliced_df.write.partitionBy("span").parquet(f"{staging}/{name}")
