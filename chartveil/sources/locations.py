"""File and directory operations on any Hadoop-compatible file system.

This is the only module that deletes files, and it only deletes the uniquely named directories
that it created.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from chartveil.errors import TargetError
from chartveil.session import get_shared_folder

PathLike = str | os.PathLike

# Marker file written last to indicate that a directory is complete.
SUCCESS_MARKER = "_finished"

# Parquet v2 delta encodings store consecutive row IDs very compactly.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


class Location:
    """A Hadoop path wrapper with the file operations that the jobs need."""

    def __init__(self, spark: SparkSession, path: PathLike) -> None:
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __fspath__(self) -> str:
        return self.path

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def parent(self) -> Location:
        return Location(self.spark, self._qualified().getParent().toString())

    @property
    def uri(self) -> str:
        """The normalized, fully qualified URI."""
        return self._qualified().toString()

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._hadoop_path)
        ]

    def folder_names(self) -> list[str]:
        entries = self._files.listStatus(self._hadoop_path) if self.exists() else ()
        return [entry.getPath().getName() for entry in entries if entry.isDirectory()]

    def size(self) -> int:
        """Return the total size of this file or directory in bytes."""
        return self._files.getContentSummary(self._hadoop_path).getLength()

    def changed_at(self) -> int:
        return self._files.getFileStatus(self._hadoop_path).getModificationTime()

    def is_finished(self) -> bool:
        return (self / SUCCESS_MARKER).exists()

    def finished_names(self) -> list[str]:
        """Return the names of non-hidden subdirectories that have a success marker."""
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)
        pattern = Location(
            self.spark, f"{escaped_path}/[^_.]*/{SUCCESS_MARKER}"
        )._hadoop_path
        markers = self._files.globStatus(pattern) or ()
        return [marker.getPath().getParent().getName() for marker in markers]

    def note(self) -> str:
        """Return the text stored in the directory's success marker."""
        return (self / SUCCESS_MARKER).read_text()

    def overlaps(self, other: Location) -> bool:
        """Return whether the two paths are equal or one contains the other."""
        self_prefix = f"{self.uri}/"
        other_prefix = f"{other.uri}/"
        return self_prefix.startswith(other_prefix) or other_prefix.startswith(
            self_prefix
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._hadoop_path)

    def read_text(self) -> str:
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file atomically."""
        with self.pending() as staging:
            stream = self._files.create(staging._hadoop_path, False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not exist yet."""
        if target.exists() or not self._files.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise TargetError(
                f"Cannot publish {target}: it exists already or can't be written."
            )

    @contextmanager
    def pending(self) -> Iterator[Location]:
        """Yield a hidden staging path and rename it to this location if the block succeeds.

        Readers skip names that start with an underscore, so partial output from a killed job is
        never read as data.
        """
        temp_dir = self.parent / f"_pending-{uuid.uuid4().hex}"
        try:
            staging = temp_dir / self._hadoop_path.getName()
            yield staging
            staging.move_to(self)
        finally:
            self._files.delete(temp_dir._hadoop_path, True)

    @contextmanager
    def publishing(self, marker_text: str = "") -> Iterator[Location]:
        """Stage a directory as in ``pending``, then commit it by writing a success marker.

        On file systems that implement rename as a copy, a killed job may leave partial output.
        That output has no marker, so the next attempt moves it to a hidden directory.
        """
        with self.pending() as staging:
            yield staging
            if self.exists() and not self.is_finished():
                self.move_to(self.parent / f"_unfinished-{uuid.uuid4().hex}")
        if marker_text:
            (self / SUCCESS_MARKER).write_text(marker_text)
        else:
            self._files.create((self / SUCCESS_MARKER)._hadoop_path, False).close()

    @contextmanager
    def until_done(self) -> Iterator[Location]:
        """Yield a path, prefixed with this one, for an intermediate table that survives a restart.

        A new table is deleted once the block succeeds. A completed table left by an interrupted
        job is reused and is not deleted.
        """
        prefix = f"{self._hadoop_path.getName()}-"
        if existing := [
            name for name in self.parent.finished_names() if name.startswith(prefix)
        ]:
            yield self.parent / min(existing)
        else:
            work_dir = self.parent / f"{prefix}{uuid.uuid4().hex}"
            yield work_dir
            self._files.delete(work_dir._hadoop_path, True)

    def _qualified(self):
        return self._files.makeQualified(self._hadoop_path)


def open_workspace(
    spark: SparkSession, workspace: PathLike | None, job_name: str
) -> Location:
    """Return ``workspace``, defaulting to a new temporary directory deleted on application exit."""
    return (
        _create_temp_folder(spark, job_name)
        if workspace is None
        else Location(spark, workspace)
    )


def _create_temp_folder(spark: SparkSession, prefix: str) -> Location:
    temp_dir = Location(
        spark, f"{get_shared_folder(spark)}/chartveil/{prefix}-{uuid.uuid4().hex}"
    )
    temp_dir.make_folder()
    temp_dir._files.deleteOnExit(temp_dir._hadoop_path)
    return temp_dir


class ScratchSpace:
    """Intermediate tables in shared storage that truncate lineage and survive executor loss.

    When used as a context manager, it deletes the tables on exit. Otherwise they remain until the
    application exits, so a returned DataFrame can still read them.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._folder = _create_temp_folder(spark, "work")

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder._files.cancelDeleteOnExit(self._folder._hadoop_path)
        self._folder._files.delete(self._folder._hadoop_path, True)

    def keep(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.options(**COMPACT_PARQUET_OPTIONS).partitionBy(*partition_by).parquet(
            path
        )
        return self._folder.spark.read.schema(df.schema).parquet(path)
