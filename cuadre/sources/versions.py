"""Versioned output directories that make writes atomic and safe to retry.

Each write goes to a new directory and is committed once that directory contains ``_SUCCESS``::

    00000001.full.raise-2024-03/     supersedes all earlier versions
    00000002.part.batch-7/           appends rows
    00000003.swap/                   replaces the partitions it contains

The rest of the name holds change labels, so a job can check whether a change is already committed.
From version 1000 on, versions are grouped into subdirectories of 1000, so finding the current ones
stays fast as the history grows. Failed writes are never visible, active readers keep their files,
and no file is overwritten. Only one job may write to a table at a time.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from cuadre.sources.folders import Folder

FULL, PART, SWAP = "full", "part", "swap"
VERSIONS_PER_FOLDER = 1000

SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_LABEL_PATTERN = re.compile(r"[a-z0-9_-]+")
_BATCH_PATTERN = re.compile(r"batch-(\d+)")
_VERSION_PATTERN = re.compile(
    rf"(\d{{8,}})\.(full|part|swap)((?:\.{_LABEL_PATTERN.pattern})*)"
)
_SUBFOLDER_PATTERN = re.compile(r"from-(\d+)")


def create_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates ``_SUCCESS`` even on clusters that disable the marker."""
    return df.write.option(SUCCESS_MARKER_OPTION, "true")


def create_uncommitted_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer whose output stays uncommitted until ``VersionStore.finish`` is called."""
    return df.write.option(SUCCESS_MARKER_OPTION, "false")


def format_batch_label(batch_id: int) -> str:
    """Return a micro-batch's label. Batches are ordered, so the latest is a high-water mark."""
    return f"batch-{batch_id}"


class TableVersion(NamedTuple):
    """Metadata for a single version directory."""

    path: str
    number: int
    kind: str
    changes: list[str]


class VersionStore:
    """Manages the version directories of a table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)

    def next_path(self, *, kind: str = FULL, changes: Sequence[str] = ()) -> str:
        """Return the output path for the next version."""
        for change in changes:
            if not _LABEL_PATTERN.fullmatch(change):
                raise ValueError(
                    f"a change label must match {_LABEL_PATTERN.pattern}: {change!r}"
                )
        number = next((version.number for version in self._newest_first()), 0) + 1
        start = number - number % VERSIONS_PER_FOLDER
        folder = f"{self.path}/from-{start}" if start else self.path
        return f"{folder}/" + ".".join([f"{number:08d}", kind, *changes])

    @staticmethod
    def number_of(path: str) -> int:
        return int(_VERSION_PATTERN.fullmatch(path.rpartition("/")[2])[1])

    def finish(self, path: str) -> None:
        """Commit the version at ``path`` by creating its ``_SUCCESS`` marker."""
        Folder(self.spark, path).mark("_SUCCESS")

    def latest(self) -> TableVersion | None:
        return next(filter(self._finished, self._newest_first()), None)

    def current(self, *, after: int = 0) -> list[TableVersion]:
        """Return the committed versions numbered above ``after``, newest first.

        Versions older than the latest ``FULL`` version are excluded.
        """
        committed = []
        newer_versions = takewhile(
            lambda version: version.number > after, self._newest_first()
        )
        for version in filter(self._finished, newer_versions):
            committed.append(version)
            if version.kind == FULL:
                break
        return committed

    def current_paths(self) -> list[str]:
        return [version.path for version in self.current()]

    def history(self) -> list[TableVersion]:
        """Return all committed versions, oldest first."""
        return list(filter(self._finished, self._newest_first()))[::-1]

    def include(self, change: str) -> bool:
        """Return whether a committed version has this label or that of a later micro-batch."""
        batch = _BATCH_PATTERN.fullmatch(change)
        for version in self._newest_first():
            batch_ids = [
                int(m[1])
                for m in map(_BATCH_PATTERN.fullmatch, version.changes)
                if m and batch
            ]
            if (batch_ids or change in version.changes) and self._finished(version):
                return not batch or int(batch[1]) <= max(batch_ids)
        return False

    def _newest_first(self) -> Iterator[TableVersion]:
        """Yield all versions, newest first, listing subdirectories lazily."""
        names = self._folder.names()
        starts = [
            int(match[1]) for match in map(_SUBFOLDER_PATTERN.fullmatch, names) if match
        ]
        for start in sorted([0, *starts], reverse=True):
            folder = f"{self.path}/from-{start}" if start else self.path
            entries = Folder(self.spark, folder).names() if start else names
            for match in filter(
                None, map(_VERSION_PATTERN.fullmatch, reversed(entries))
            ):
                changes = match[3].split(".")[1:]
                yield TableVersion(
                    f"{folder}/{match[0]}", int(match[1]), match[2], changes
                )

    def _finished(self, version: TableVersion) -> bool:
        return self._folder.contains(
            f"{version.path.removeprefix(self.path + '/')}/_SUCCESS"
        )
