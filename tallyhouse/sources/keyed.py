"""Parquet tables with a primary key and upsert semantics."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    broadcast,
    col,
    isnotnull,
    lit,
    substring_index,
    when,
)

from tallyhouse.folders import COMPACT_PARQUET_OPTIONS, Folder
from tallyhouse.operators.conform import conform_to_schema
from tallyhouse.operators.keys import last_per_key, upsert
from tallyhouse.operators.skew import row_bytes
from tallyhouse.schemas import Table
from tallyhouse.session import (
    get_broadcast_threshold,
    bind_to_session,
    create_local_df,
    clone_session,
)
from tallyhouse.sources.versions import VersionedFolder

# Versions below this size are compacted into the next one to avoid accumulating small files.
SMALL_VERSION_BYTES = 2**24

_CARRIED = "_carried"
# A very high file open cost makes Spark assign at most one file to each task.
_FILE_BY_FILE = {"spark.sql.files.openCostInBytes": 2**40}


def _min_max_bounds(name: str) -> Column:
    """Return ``[min, max]`` as strings to avoid time zone shifts, or null if any value is null."""
    bounds = array(F.min(name), F.max(name)).cast("array<string>")
    return when(bool_and(isnotnull(name)), bounds)


def _file() -> Column:
    return substring_index("_metadata.file_path", "/", -2).alias("_file")


def _write_parquet(df: DataFrame, path: str, mode: str = "error") -> None:
    df.write.options(**COMPACT_PARQUET_OPTIONS).parquet(path, mode)


class KeyedTable:
    """A copy-on-write keyed table at ``<store>/<table name>``, created on first write.

    Rows are merged on write, so reads are always plain scans. An upsert rewrites only the files
    that contain matching keys. The new version lists the files carried over from earlier versions
    in a manifest and is committed atomically.

    Files are written in sorted runs, range-partitioned and sorted by the full key. A filter on the
    first key column prunes all other row groups, and a heavily skewed value spans several files.
    """

    def __init__(self, spark: SparkSession, store: str, table: Table) -> None:
        self.spark = spark
        self.table = table
        self.path = f"{store.rstrip('/')}/{table.name}"
        self._versions = VersionedFolder(spark, self.path)

    def exists(self) -> bool:
        return bool(self._versions.committed())

    def labels(self) -> list[str]:
        """Return the labels of all committed writes."""
        return [
            label for version in self._versions.committed() for label in version.tags
        ]

    def read(self, missing_ok: bool = False) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        if not missing_ok and not self.exists():
            raise FileNotFoundError(f"No table has been loaded at {self.path}")
        return self._scan(self._files())

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Replace the table's contents with ``df``, which must have unique keys."""
        self._write(
            conform_to_schema(df, self.table.schema).repartitionByRange(
                *self.table.key
            ),
            [],
            label,
        )

    def upsert(
        self,
        df: DataFrame,
        order_by: str | None = None,
        label: str | None = None,
        cluster: bool = True,
    ) -> None:
        """Insert the rows of ``df``, replacing existing rows that have the same key.

        Input is deduplicated by key, keeping the row with the highest ``order_by``, or an arbitrary
        row if there is no ordering. ``label`` is committed atomically with the data. Pass
        ``cluster=False`` to skip a shuffle if ``df`` is already partitioned by key. ``df`` is
        evaluated more than once, so cache or materialize it if it is expensive to compute.
        """
        key = self.table.key
        newest_by = self.table.newest_by
        files = self._files()
        files_to_rewrite = self._too_small(files)
        files_to_rewrite.update(self._holding(df, files - files_to_rewrite))
        if order_by := order_by or newest_by:
            df = last_per_key(df, key, order_by)
        df = conform_to_schema(df, self.table.schema)
        if files_to_rewrite and newest_by is None:
            df = upsert(self._scan(files_to_rewrite), df, key, in_key_order=True)
        else:
            df = (
                df.unionByName(self._scan(files_to_rewrite)) if files_to_rewrite else df
            )
            df = df.repartitionByRange(*key) if cluster or files_to_rewrite else df
            df = last_per_key(df, key, newest_by or key[0])
        self._write(df, files - files_to_rewrite, label)

    def upsert_sorted(self, df: DataFrame) -> None:
        """Upsert rows that are already range-partitioned, sorted and deduplicated by key.

        ``df`` is evaluated once and written as is. Only its keys are compared with existing rows,
        and only key columns are read from files whose rows are all replaced.
        """
        key = self.table.key
        schema = self.table.schema
        files = self._files()
        with self._versions.new_version() as path:
            _write_parquet(conform_to_schema(df, schema), path)
            written_df = self.spark.read.schema(schema).parquet(path)
            match_counts = self._holding(written_df, files, unique=True)
            files_to_rewrite = self._too_small(files).union(match_counts)
            if files_to_merge := files_to_rewrite - self._exhausted(match_counts):
                existing_df = self._scan(files_to_merge).withColumn("_kept", lit(True))
                keys_df = written_df.select(*key).unionByName(
                    existing_df.limit(0), allowMissingColumns=True
                )
                retained_df = (
                    upsert(existing_df, keys_df, key, in_key_order=True)
                    .where("_kept")
                    .drop("_kept")
                )
                _write_parquet(retained_df.sortWithinPartitions(*key), path, "append")
            self._carry(files - files_to_rewrite, path)

    def update(
        self, match_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to files with a row matching ``match_df``, without a shuffle.

        ``match_df`` must have a subset of the table's columns and be small enough to broadcast.
        ``transform`` must return every row, preserving row order and keys.
        """
        if not (files := self._files()):
            return
        existing_df = self._scan(files).select(*match_df.columns, _file())
        affected_df = existing_df.join(
            broadcast(match_df), match_df.columns, "left_semi"
        )
        if files_to_rewrite := {
            file for (file,) in affected_df.select("_file").distinct().collect()
        }:
            updated_df = conform_to_schema(
                transform(self._scan(files_to_rewrite)), self.table.schema
            )
            with self._versions.new_version() as path:
                _write_parquet(
                    bind_to_session(
                        updated_df, clone_session(self.spark, _FILE_BY_FILE)
                    ),
                    path,
                )
                self._carry(files - files_to_rewrite, path)

    def compact(self) -> None:
        """Rewrite all files as a single sorted run with non-overlapping key ranges."""
        self.replace(self.read())

    def superseded(self) -> list[str]:
        """Return version paths the current snapshot does not use. Cleanup is up to the caller."""
        referenced_paths = set(map(self._version_of, self._files()))
        return [
            version.path
            for version in self._versions.committed()[:-1]
            if version.path not in referenced_paths
        ]

    def _files(self) -> set[str]:
        """Return the current snapshot's data files as ``<version>/<name>``."""
        versions = self._versions.committed()
        if not versions:
            return set()
        latest_dir = Folder(self.spark, versions[-1].path)
        version = latest_dir.path.rpartition("/")[2]
        version_files = {
            f"{version}/{name}"
            for name in latest_dir.names()
            if name.endswith(".parquet")
        }
        return version_files | set(latest_dir.read_text(_CARRIED).split())

    def _version_of(self, file: str) -> str:
        return f"{self.path}/{file.partition('/')[0]}"

    def _scan(self, files: Collection[str]) -> DataFrame:
        if not files:
            return create_local_df(self.spark, [], self.table.schema)
        paths = (f"{self.path}/{file}" for file in sorted(files))
        return self.spark.read.schema(self.table.schema).parquet(*paths)

    def _holding(
        self, df: DataFrame, files: Collection[str], unique: bool = False
    ) -> dict[str, int]:
        """Map each file that contains keys from ``df`` to its number of matching rows.

        Only key columns are read, and the scan is pruned to the min/max key bounds of ``df``.
        """
        if not files:
            return {}
        key = self.table.key
        keys_df = conform_to_schema(df, self.table.schema).select(*key)
        size_bytes, *key_bounds = keys_df.agg(
            F.sum(row_bytes(keys_df)), *map(_min_max_bounds, key)
        ).first()
        if size_bytes is None:
            return {}
        existing_df = self._scan(files)
        for field, bounds in zip(keys_df.schema, key_bounds):
            if bounds:
                lower, upper = (lit(bound).cast(field.dataType) for bound in bounds)
                existing_df = existing_df.where(col(field.name).between(lower, upper))
        new_keys_df = keys_df.toDF(*(f"_new_{name}" for name in key))
        can_broadcast = size_bytes <= get_broadcast_threshold(self.spark)
        new_keys_df = (
            broadcast(new_keys_df)
            if can_broadcast
            else (new_keys_df if unique else new_keys_df.distinct()).hint("merge")
        )
        join_condition = [col(name).eqNullSafe(col(f"_new_{name}")) for name in key]
        matched_df = existing_df.select(*key, _file()).join(
            new_keys_df, join_condition, "left_semi"
        )
        return dict(matched_df.groupBy("_file").count().collect())

    def _exhausted(self, match_counts: dict[str, int]) -> set[str]:
        """Return the fully replaced files: those whose row count equals their match count."""
        row_counts = (
            self._scan(match_counts).groupBy(_file()).count().collect()
            if match_counts
            else []
        )
        return {
            file for file, row_count in row_counts if row_count == match_counts[file]
        }

    def _too_small(self, files: Collection[str]) -> set[str]:
        """Return the files written by the latest version if it is small enough to compact.

        Older small versions have already been compacted.
        """
        latest_path = self._versions.latest() if files else None
        if (
            latest_path is None
            or Folder(self.spark, latest_path).size() >= SMALL_VERSION_BYTES
        ):
            return set()
        return {file for file in files if self._version_of(file) == latest_path}

    def _write(
        self, df: DataFrame, retained_files: Collection[str], label: str | None
    ) -> None:
        with self._versions.new_version(*filter(None, [label])) as path:
            _write_parquet(df.sortWithinPartitions(*self.table.key), path)
            self._carry(retained_files, path)

    def _carry(self, files: Collection[str], path: str) -> None:
        if files:
            Folder(self.spark, path).write_text(_CARRIED, "\n".join(sorted(files)))
