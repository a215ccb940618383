"""Count id pairs across a corpus with an external merge, and aggregate the counts per document.

Tasks spill their (pair, document) records as sorted, zstd-compressed runs, one per radix partition
of the B id. A k-way heap merge with bounded fan-in combines them until one run remains per radix.
Pairs sort by B id first, so each B id's maximum count is found while streaming the final run.

The totals are then propagated back down the merge tree, each run receiving only those for its own
pairs. No task holds all records of a frequent token, and the full pair table is never broadcast.
"""

import heapq
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, xxhash64

ID_BITS = 19
ROW_BITS = 63 - 2 * ID_BITS
RADIXES = 16
FAN_IN = 64

# ``counts`` holds a run's (pair, link count) entries. Its records are columnar: ``holders`` is the
# number of documents per pair, and ``place`` and ``links`` are each document's row offset in the
# spill and its link count.
RUN_COLUMNS = (
    "radix int, run bigint, counts binary, holders binary, place binary, links binary"
)

_ENTRY_BATCH_SIZE = 1024
_MERGED_SCHEMA = "radix int, run bigint, counts binary"
_TOTALS_SCHEMA = "radix int, run bigint, totals binary"


def pair_keys(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    """Pack each id pair into an integer key that sorts by B id, then by A id."""
    return b_ids << ID_BITS | a_ids


def build_spill_runs(
    first_row: int, pairs: np.ndarray, row_offsets: np.ndarray
) -> list[dict]:
    """Build one sorted run per radix from ``pairs`` in the documents ``first_row + row_offsets``."""
    records, links = np.unique(pairs << ROW_BITS | row_offsets, return_counts=True)
    radixes = (records >> ROW_BITS + ID_BITS) % RADIXES

    def build_run(radix: int) -> dict:
        indices = np.flatnonzero(radixes == radix)
        pairs, row_offsets = np.divmod(records[indices], 1 << ROW_BITS)
        starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        counts = np.column_stack(
            [pairs[starts], np.add.reduceat(links[indices], starts)]
        )
        return {
            "radix": radix,
            "run": first_row,
            "counts": _compress_array(counts, np.int64),
            "holders": _compress_array(np.diff(starts, append=len(pairs)), np.int32),
            "place": _compress_array(row_offsets, np.int32),
            "links": _compress_array(links[indices], np.int32),
        }

    return [build_run(radix) for radix in np.flatnonzero(np.bincount(radixes)).tolist()]


def document_link_stats(runs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Return ``(row, n_best, count_sum)`` for each document with a link in the stored ``runs``.

    ``count_sum`` sums the corpus-wide pair counts over the document's links. ``n_best`` counts the
    links whose pair is the most frequent for its B id, including ties.
    """
    bundles, totals = _bundles_and_totals(runs, _levels(runs, fan_in))
    return (
        bundles.cogroup(totals)
        .applyInArrow(
            _compute_link_stats, "row bigint, n_best bigint, count_sum bigint"
        )
        .groupBy("row")
        .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    )


def pair_counts(runs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Return ``(b_id, a_id, links, is_best)`` for each pair in the stored ``runs``."""
    for n_bundles in _levels(runs, fan_in)[:-1]:
        runs = _group_counts_by_bundle(_assign_bundles(runs, n_bundles)).applyInArrow(
            _merge, _MERGED_SCHEMA
        )
    schema = "b_id bigint, a_id bigint, links bigint, is_best boolean"
    return _group_counts_by_bundle(_assign_bundles(runs, 1)).applyInArrow(
        _list_pairs, schema
    )


def merge_counts(runs: Iterable[bytes]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs, yielding each distinct pair in order with its total count."""
    for pair, entries in groupby(heapq.merge(*map(_read_counts, runs)), itemgetter(0)):
        yield pair, sum(map(itemgetter(1), entries))


def flag_max_counts(
    counts: Iterable[tuple[int, int]],
) -> Iterator[tuple[int, int, bool]]:
    """Flag whether each count is the maximum for its B id, buffering one B id at a time."""
    for _, entries in groupby(counts, lambda entry: entry[0] >> ID_BITS):
        group = list(entries)
        max_count = max(count for _, count in group)
        yield from ((pair, count, count == max_count) for pair, count in group)


def _levels(runs: DataFrame, fan_in: int) -> list[int]:
    """Return the number of bundles per radix at each merge level, ending with 1.

    A bundle is a group of about ``fan_in`` runs that are merged together.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    levels = [ceil(runs.select("run").distinct().count() / fan_in) or 1]
    while levels[-1] > 1:
        levels.append(ceil(levels[-1] / fan_in))
    return levels


def _assign_bundles(runs: DataFrame, n_bundles: int) -> DataFrame:
    return runs.withColumn("bundle", pmod(xxhash64("run"), n_bundles))


def _group_counts_by_bundle(bundled: DataFrame) -> GroupedData:
    return bundled.select("radix", "bundle", "counts").groupBy("radix", "bundle")


def _bundles_and_totals(
    runs: DataFrame, levels: list[int]
) -> tuple[GroupedData, GroupedData]:
    """Return the runs grouped into ``levels[0]`` bundles per radix, and each bundle's totals."""
    bundled = _assign_bundles(runs, levels[0])
    if len(levels) == 1:
        totals = _group_counts_by_bundle(bundled).applyInArrow(
            _merge_final_level, _TOTALS_SCHEMA
        )
    else:
        merged_runs = _group_counts_by_bundle(bundled).applyInArrow(
            _merge, _MERGED_SCHEMA
        )
        parents, parent_totals = _bundles_and_totals(merged_runs, levels[1:])
        totals = parents.cogroup(parent_totals).applyInArrow(
            _propagate_totals, _TOTALS_SCHEMA
        )
    return bundled.groupBy("radix", "bundle"), totals.groupBy("radix", "run")


def _merge(bundle: pa.Table) -> pa.Table:
    return _as_run(
        bundle, counts=_compress_entries(merge_counts(bundle["counts"].to_pylist()))
    )


def _merge_final_level(bundle: pa.Table) -> pa.Table:
    return _as_run(
        bundle,
        totals=_compress_entries(
            flag_max_counts(merge_counts(bundle["counts"].to_pylist()))
        ),
    )


def _list_pairs(bundle: pa.Table) -> pa.Table:
    entries = flag_max_counts(merge_counts(bundle["counts"].to_pylist()))
    pairs, links, is_best = (
        np.fromiter(chain.from_iterable(entries), np.int64).reshape(-1, 3).T
    )
    b_id, a_id = np.divmod(pairs, 1 << ID_BITS)
    return pa.table(
        {"b_id": b_id, "a_id": a_id, "links": links, "is_best": is_best == 1}
    )


def _as_run(bundle: pa.Table, **payload: bytes) -> pa.Table:
    key_columns = {"radix": bundle["radix"][:1], "run": bundle["bundle"][:1]}
    return pa.table(key_columns | {column: [data] for column, data in payload.items()})


def _propagate_totals(bundle: pa.Table, above: pa.Table) -> pa.Table:
    totals = [
        _compress_array(entries, np.int64) for entries in _totals_per_run(bundle, above)
    ]
    return bundle.select(["radix", "run"]).append_column("totals", [totals])


def _compute_link_stats(bundle: pa.Table, above: pa.Table) -> pa.Table:
    def aggregate_run(run: dict, totals: np.ndarray) -> pa.Table:
        n_docs, offsets, links = (
            _decompress_array(run[c], np.int32) for c in ("holders", "place", "links")
        )
        count_sum, n_best = np.zeros((2, offsets.max() + 1), np.int64)
        np.add.at(count_sum, offsets, totals[:, 1].repeat(n_docs) * links)
        np.add.at(n_best, offsets, totals[:, 2].repeat(n_docs) * links)
        linked_offsets = np.flatnonzero(count_sum)
        sums = {
            "n_best": n_best[linked_offsets],
            "count_sum": count_sum[linked_offsets],
        }
        return pa.table({"row": run["run"] + linked_offsets, **sums})

    return pa.concat_tables(
        map(aggregate_run, bundle.to_pylist(), _totals_per_run(bundle, above))
    )


def _totals_per_run(bundle: pa.Table, above: pa.Table) -> Iterator[np.ndarray]:
    """Yield each run's ``(pair, corpus count, is_best)`` rows from the parent totals ``above``."""
    totals = _decompress_array(above["totals"][0].as_py(), np.int64).reshape(-1, 3)
    pairs = totals[:, 0].copy()
    for counts in bundle["counts"]:
        yield totals[
            np.searchsorted(pairs, _decompress_array(counts.as_py(), np.int64)[::2])
        ]


def _compress_array(values: np.ndarray, dtype: type) -> bytes:
    return zstandard.compress(values.astype(dtype).tobytes(), level=1)


def _decompress_array(data: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(
        zstandard.ZstdDecompressor().stream_reader(data).readall(), dtype
    )


def _read_counts(run: bytes) -> Iterator[tuple[int, int]]:
    with zstandard.ZstdDecompressor().stream_reader(run) as stream:
        while block := stream.read(16 * _ENTRY_BATCH_SIZE):
            yield from zip(*np.frombuffer(block, np.int64).reshape(-1, 2).T.tolist())


def _compress_entries(entries: Iterable[tuple]) -> bytes:
    values = chain.from_iterable(entries)
    stream = zstandard.ZstdCompressor(level=1).compressobj()
    blocks = iter(
        lambda: np.fromiter(islice(values, _ENTRY_BATCH_SIZE), np.int64).tobytes(), b""
    )
    return b"".join(map(stream.compress, blocks)) + stream.flush()
