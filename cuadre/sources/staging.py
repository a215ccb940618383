"""Truncate lineage by materialising DataFrames to storage that survives executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from cuadre.sources.folders import TempFolder, get_checkpoint_dir, make_temp_path


def stage(rows: DataFrame, *, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to the shared checkpoint directory as Parquet and read them back.

    This allows downstream column pruning and gives Spark an accurate size for join planning.
    """
    return _store(rows, make_temp_path(rows.sparkSession, "stage"), partition_by)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` for the duration of a ``with`` block and delete the files on exit."""
    folder = TempFolder(rows.sparkSession)
    try:
        yield _store(rows, folder.path)
    finally:
        folder.remove()


class IterationStager:
    """Stages the result of each loop iteration, keeping only the latest on disk."""

    def __init__(self) -> None:
        self._latest: TempFolder | None = None

    def stage(self, rows: DataFrame) -> DataFrame:
        """Stage ``rows`` and delete the previous iteration's files.

        ``rows`` may derive from the previous result, which is unreadable after this call.
        """
        folder = TempFolder(rows.sparkSession)
        staged_df = _store(rows, folder.path)
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return staged_df


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` so that partitioning and row order stay stable across actions."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def _store(rows: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    rows.write.parquet(path, partitionBy=partition_by)
    staged_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return staged_df.select(rows.columns) if partition_by else staged_df
