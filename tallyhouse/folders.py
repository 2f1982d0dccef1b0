"""Hadoop file system utilities and scratch storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import run_concurrently

# Delta encoding (Parquet v2) with Zstandard compresses sorted IDs and dates very well.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}
# Spark sizes input partitions by bytes and file count, so cap the rows in highly compressed files.
_ROWS_PER_COMPACT_FILE = 250_000

# Scratch directories created in the innermost ``temporary_scratch`` block, or None outside one.
_SCRATCH_FOLDERS: ContextVar[list[Folder] | None] = ContextVar(
    "temporary_folders", default=None
)


class Folder:
    """A path on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._location.getFileSystem(hadoop_conf)

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        statuses = self._system.listStatus(self._location) if self.exists() else []
        if not statuses:
            return []
        # Format the listing as "{path,path}" in the JVM to avoid several Py4J calls per entry.
        apache = self.spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = apache.commons.lang3.ArrayUtils.toString(paths)
        return [entry[:-1] for entry in listing.split(f"{paths[0].getParent()}/")[1:]]

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._system.getContentSummary(self._location).getLength()

    def create_marker(self, name: str) -> None:
        """Create an empty marker file in the directory. Fails if the file already exists."""
        self._system.create(self._location.suffix(f"/{name}"), False).close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to the directory. Fails if the file already exists."""
        stream = self._system.create(self._location.suffix(f"/{name}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file from the directory, returning an empty string if it is missing."""
        file_path = self._location.suffix(f"/{name}")
        if not self._system.exists(file_path):
            return ""
        stream = self._system.open(file_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Folder:
        """Create a uniquely named scratch directory.

        It is deleted when the enclosing ``temporary_scratch`` block exits, or on application exit
        if there is no such block.
        """
        folder = cls(
            spark, f"{get_scratch_root(spark)}/tallyhouse-{purpose}-{uuid.uuid4().hex}"
        )
        folder._system.mkdirs(folder._location)
        if (scratch_folders := _SCRATCH_FOLDERS.get()) is None:
            folder._system.deleteOnExit(folder._location)
        else:
            scratch_folders.append(folder)
        return folder


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """Delete the scratch directories created by the block or decorated job when it exits.

    Any DataFrame used afterwards must therefore read from the job's published output.
    """
    scratch_folders: list[Folder] = []
    token = _SCRATCH_FOLDERS.set(scratch_folders)
    try:
        yield
    finally:
        _SCRATCH_FOLDERS.reset(token)
        for folder in scratch_folders:
            folder._system.delete(folder._location, True)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder of this machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Create a shared scratch directory for intermediate results and return its path."""
    return Folder.scratch(spark, purpose).path


def materialize(frame: DataFrame, purpose: str, compact: bool = False) -> DataFrame:
    """Write a DataFrame to shared scratch storage as Parquet and read it back.

    Unlike a cache, the result survives executor loss. Unlike a checkpoint, it is columnar and has
    a known size, which enables column pruning, row group skipping and better join planning.
    ``compact`` trades a little write time for smaller files, which helps with large, sorted tables.
    """
    spark = frame.sparkSession
    path = f"{new_scratch_path(spark, purpose)}/rows"
    options = (
        {**COMPACT_PARQUET_OPTIONS, "maxRecordsPerFile": _ROWS_PER_COMPACT_FILE}
        if compact
        else {}
    )
    frame.write.options(**options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_all(**dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames concurrently, using each keyword as the ``purpose``."""
    spark = next(iter(dfs.values())).sparkSession
    return run_concurrently(
        spark, [partial(materialize, df, name) for name, df in dfs.items()]
    )
