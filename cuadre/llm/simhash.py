"""Near-duplicate detection by Hamming distance between SimHash fingerprints.

Each fingerprint is embedded as a grid point whose coordinates are the popcounts of its segments.
Flipping one bit moves the point one step along one axis, so the Manhattan distance between two
points never exceeds the Hamming distance between their fingerprints. A range join on the grid
therefore has no false negatives.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    bit_count,
    call_function,
    coalesce,
    col,
    explode_outer,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    shiftleft,
    struct,
    transform,
    xxhash64,
)

from cuadre.llm import batches
from cuadre.llm.components import connected_components
from cuadre.operators.skew import KeySet, join_dimension
from cuadre.sources.staging import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# With 32 axes, about one pair of unrelated fingerprints in 10**11 becomes a candidate.
SEGMENT_BITS = 2


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Group near-duplicates, returning ``(doc_id, fingerprint, component_id)`` per input row.

    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
    Rows with duplicate or null ids are preserved. Null texts and texts with no words get
    fingerprint 0 and are matched like any other.

    Fingerprints are deduplicated before the search, so exact duplicates add no search cost. Texts
    are never truncated, and empty input returns no rows.
    """
    fingerprints, points, roots = _build_components(docs, shingle_words, max_distance)
    groups = join_dimension(points, roots, "node", "left").select(
        "fingerprint", coalesce("root", "node")["doc_id"].alias("component_id")
    )
    rows = fingerprints.select("node.doc_id", "fingerprint")
    return join_dimension(rows, groups, "fingerprint").select(
        *rows.columns, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows are matched on text only, so unrelated rows that share an id are all kept. Within a group,
    ties on id are broken by text hash, and a row with a null id is kept only if all ids are null.

    Duplicates are identified from the fingerprints. This avoids a full shuffle of the texts unless
    there are too many duplicate keys to broadcast.
    """
    fingerprints, points, roots = _build_components(docs, shingle_words, max_distance)
    heads = join_dimension(points, roots, "node", "left_anti").selectExpr(
        "node", "true AS is_head"
    )
    nodes = fingerprints.groupBy("node").count().join(heads, "node", "left")
    duplicate_nodes = stage(nodes.filter("is_head IS NULL OR count > 1"))
    rows = docs.select(_node_key(), struct("*").alias("row"))
    unique = (
        KeySet(duplicate_nodes.select("node"))
        .mark(rows, "marked")
        .filter(isnull("marked"))
    )
    marked = KeySet(duplicate_nodes.filter("is_head").select("node")).mark(
        rows, "marked"
    )
    # Spark limits each task's output to one row per node before the shuffle for this window.
    row_number = F.row_number().over(Window.partitionBy("node").orderBy("marked"))
    deduplicated = (
        marked.filter("marked").withColumn("place", row_number).filter("place = 1")
    )
    return unique.select("row.*").union(deduplicated.select("row.*"))


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of ``text``: the bits set in over half of its shingle hashes.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than ``shingle_words``
    forms a single shingle.
    """
    return batches.text_column(
        partial(_fingerprints, shingle_words=shingle_words), "bigint"
    )


def find_close_pairs(
    points: DataFrame, max_distance: int, segment_bits: int = SEGMENT_BITS
) -> DataFrame:
    """Return ``(node, other)`` pairs whose distinct fingerprints are within ``max_distance`` bits.

    Each point is replicated to the grid cells within half that distance, rounded up. Points within
    Manhattan range always share a cell, and the Hamming distance is computed only for points that
    share one. The result may contain duplicate pairs.
    """
    if segment_bits not in (2, 4, 8, 16):
        raise ValueError("segment_bits must be 2, 4, 8 or 16")
    cells = points.withColumn(
        "cells", array(_grid_cell(col("fingerprint"), segment_bits))
    )
    for _ in range((max_distance + 1) // 2):
        neighbours = transform(
            "cells", lambda cell: _neighbour_cells(cell, segment_bits)
        )
        cells = cells.withColumn("cells", array_distinct(flatten(neighbours)))
    entries = cells.select("node", "fingerprint", explode_outer("cells").alias("cell"))
    distance = bit_count(col("a.fingerprint").bitwiseXOR(col("b.fingerprint")))
    return (
        entries.alias("a")
        .join(entries.alias("b").hint("merge"), "cell")
        .filter(
            (col("a.fingerprint") < col("b.fingerprint")) & (distance <= max_distance)
        )
        .select(col("a.node").alias("node"), col("b.node").alias("other"))
    )


def _node_key() -> Column:
    """Build a composite key that distinguishes texts sharing an id. It sorts by id, nulls last."""
    is_null_id = isnull("doc_id").alias("unnamed")
    text_hash = xxhash64("text").alias("text_hash")
    return struct(is_null_id, "doc_id", text_hash).alias("node")


def _build_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the row fingerprints, the minimum node per fingerprint, and the component roots."""
    fingerprints = stage(
        docs.select(_node_key(), fingerprint(shingle_words).alias("fingerprint"))
    )
    points = stage(fingerprints.groupBy("fingerprint").agg(F.min("node").alias("node")))
    return (
        fingerprints,
        points,
        connected_components(find_close_pairs(points, max_distance)),
    )


def _grid_cell(bits: Column, segment_bits: int) -> Column:
    """Pack the grid coordinates into one integer by replacing each segment with its popcount."""
    counts = [
        shiftleft(bit_count(_segment(bits, shift, segment_bits)).cast("bigint"), shift)
        for shift in range(0, 64, segment_bits)
    ]
    return reduce(Column.bitwiseOR, counts)


def _neighbour_cells(cell: Column, segment_bits: int) -> Column:
    """Return the cell and its immediate neighbours on each axis, clamped to the grid bounds."""

    def step_along_axis(shift: Column) -> Column:
        count = _segment(cell, shift, segment_bits)
        coords = (greatest(count - 1, lit(0)), least(count + 1, lit(segment_bits)))
        masks = [
            call_function("shiftleft", count.bitwiseXOR(coord), shift)
            for coord in coords
        ]
        return array(*[cell.bitwiseXOR(mask) for mask in masks])

    shifts = sequence(lit(0), lit(63), lit(segment_bits))
    return array_append(flatten(transform(shifts, step_along_axis)), cell)


def _segment(bits: Column, shift: Column | int, segment_bits: int) -> Column:
    shifted = call_function("shiftrightunsigned", bits, lit(shift))
    return shifted.bitwiseAND((1 << segment_bits) - 1)


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, offsets = batches.split_words(pc.ascii_lower(texts).cast(pa.string()))
    data, starts = batches.utf8_bytes(pc.binary_join_element_wise(words, "", " "))
    shingles = batches.Windows.over(offsets, shingle_words, stride=1)
    spans = zip(
        starts[shingles.start].tolist(),
        (starts[shingles.start + shingles.length] - 1).tolist(),
    )
    data = data.tobytes()
    hashes = np.array(
        [xxhash.xxh64_intdigest(data[a:b], HASH_SEED) for a, b in spans], np.uint64
    )

    text_idx, first_idx, counts = np.unique(
        shingles.owner, return_index=True, return_counts=True
    )
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        votes = np.add.reduceat((hashes >> bit) & 1, first_idx)
        fingerprints[text_idx] |= (2 * votes > counts).astype(np.uint64) << bit
    return pa.array(fingerprints.view(np.int64))
