"""Versioned outputs with atomic commits. Existing data is never overwritten or deleted.

Each write goes to a new numbered directory and becomes visible only once an empty commit marker of
the same name exists in ``_commits``::

    root/000001/part-...
    root/000002/part-...      uncommitted write from an interrupted run; invisible to readers
    root/000003/part-...
    root/_commits/000001
    root/_commits/000003

No directory is renamed, so commits are also atomic on object stores. Each root supports only one
writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.folders import Folder

_VERSION_NAME_PATTERN = re.compile(r"([0-9]{6,})((?:-\w+)*)")


class Version(NamedTuple):
    number: int
    tags: tuple[str, ...]
    path: str


class VersionedFolder:
    """Manages the numbered versions of a single output."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = Folder(spark, root)
        self._commits = Folder(spark, f"{self._root.path}/_commits")

    def committed(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return self._versions_named_in(self._commits)

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.committed()
        if not versions:
            raise FileNotFoundError(f"Nothing has been published at {self._root.path}")
        return versions[-1].path

    @contextmanager
    def new_version(self, *tags: str) -> Iterator[str]:
        """Yield the path for a new version and commit it if the context exits without an error."""
        all_versions = self._versions_named_in(self._root)
        name = "-".join(
            [f"{all_versions[-1].number + 1 if all_versions else 1:06d}", *tags]
        )
        if not _VERSION_NAME_PATTERN.fullmatch(name) or name.count("-") != len(tags):
            raise ValueError(
                f"Tags may hold only letters, digits and underscores: {tags}"
            )
        yield f"{self._root.path}/{name}"
        self._commits.create_marker(name)

    def _versions_named_in(self, folder: Folder) -> list[Version]:
        matches = filter(None, map(_VERSION_NAME_PATTERN.fullmatch, folder.names()))
        return sorted(
            Version(
                int(match[1]),
                tuple(match[2].split("-")[1:]),
                f"{self._root.path}/{match[0]}",
            )
            for match in matches
        )


def publish_version(
    df: DataFrame, root: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a new Parquet version under ``root`` and read it back."""
    spark = df.sparkSession
    with VersionedFolder(spark, root).new_version() as path:
        df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(df.columns)


def read_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest committed Parquet version under ``root``."""
    return spark.read.parquet(VersionedFolder(spark, root).latest())


def append_version_once(df: DataFrame, root: str, label: str) -> None:
    """Append ``df`` as a Parquet version under ``root``, unless ``label`` is already committed."""
    versions = VersionedFolder(df.sparkSession, root)
    if not any(label in version.tags for version in versions.committed()):
        with versions.new_version(label) as path:
            df.write.parquet(path)


def read_all_versions(spark: SparkSession, root: str) -> DataFrame:
    """Read the union of all committed Parquet versions under ``root``."""
    versions = VersionedFolder(spark, root).committed()
    if not versions:
        raise FileNotFoundError(f"Nothing has been appended at {root}")
    return spark.read.parquet(*(version.path for version in versions))
