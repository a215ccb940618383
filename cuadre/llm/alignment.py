"""Aligning two tokenizers over a corpus, to carry a model or its outputs from one to the other.

Where tokens of both sides end at the same byte, the text is cut into *groups*. Two tokens whose
bytes overlap are *linked*. How often each pair of ids is linked in the whole corpus tells which A
token best stands for a B token, and how much of a document such a mapping would get right.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    split,
    struct,
    substring_index,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cuadre.llm import spills
from cuadre.llm.batches import (
    select_segments,
    sizes_to_offsets,
    segment_ids,
    slice_by_bytes,
)
from cuadre.llm.expressions import valid_utf8_text
from cuadre.llm.token_pairs import (
    Aligner,
    TokenizerPair,
    split_at_spaces,
    join_segments,
)
from cuadre.sources.staging import stage

# A task spills after so much text. Over the larger amount, it encodes no chunk twice.
SPILL_BYTES = 2 << 20
_SHARED_CHUNK_BYTES = 32 << 20

_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_DOCUMENT_COLUMNS = """
    row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint,
    groups string
"""


def align_corpus(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    *,
    keep_groups: Callable[[Column], Column] = lambda groups: groups,
    spill_bytes: int = SPILL_BYTES,
    fan_in: int = spills.FAN_IN,
) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` for each row.

    Both sides encode a space and then the text, without special tokens. ``groups`` lists the ids as
    ``a1,a2|b1;a3|b2,b3``. That is several times the size of the text, so ``keep_groups`` may reduce
    it before it is stored. ``count_sum`` adds the corpus counts of the links' id pairs, and
    ``n_best`` counts the links whose pair has the highest count of its B id, ties included.

    A text that is null or empty, or that the tokens do not spell byte for byte, has no tokens: its
    counts are 0 and its groups empty. Repeated rows, and rows without an id, are each counted and
    returned. A text of any length is encoded whole, and an empty table gives no rows.
    """
    aligned, runs = _align_and_spill(docs, tokenizers, keep_groups, spill_bytes)
    return (
        aligned.join(spills.document_link_stats(runs, fan_in), "row", "left")
        .fillna(0, ["n_best", "count_sum"])
        .select("doc_id", *_COUNT_COLUMNS, "n_best", "count_sum", "groups")
    )


def build_token_mapping(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    *,
    spill_bytes: int = SPILL_BYTES,
    fan_in: int = spills.FAN_IN,
) -> DataFrame:
    """``(b_id, a_id, links, is_best, share)`` for each pair of ids that the corpus links.

    ``share`` is the pair's part of all links of its B id: the weight with which to mix A's
    embeddings into one for that B token. ``is_best`` marks the largest share, ties included. Texts
    count as in ``align_corpus``, so a corpus without tokens gives no rows.
    """
    _, runs = _align_and_spill(docs, tokenizers, lambda groups: lit(""), spill_bytes)
    # However frequent a B id is, it has no more rows here than A has tokens.
    share = col("links") / F.sum("links").over(Window.partitionBy("b_id"))
    return spills.pair_counts(runs, fan_in).withColumn("share", share)


def group_ids(groups: Column) -> Column:
    """The ``groups`` of ``align_corpus`` as an array of ``(a, b)``, each an array of token ids."""

    def sides(group: Column) -> Column:
        a, b = (
            split(substring_index(group, "|", n), ",").cast("array<int>")
            for n in (1, -1)
        )
        return struct(a.alias("a"), b.alias("b"))

    return transform(array_remove(split(groups, ";"), ""), sides)


def _align_and_spill(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    keep_groups: Callable[[Column], Column],
    spill_bytes: int,
) -> tuple[DataFrame, DataFrame]:
    """Each document's own counts and groups, and the runs of its links, from one pass."""
    columns = StructType.fromDDL(f"{_DOCUMENT_COLUMNS}, {spills.RUN_COLUMNS}")
    schema = to_arrow_schema(columns)
    # A broadcast carries no code, and executors may not have this package, so it is a plain tuple.
    shared = docs.sparkSession.sparkContext.broadcast(tuple(tokenizers))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(TokenizerPair(*shared.value))
        for batch in batches:
            for part in slice_by_bytes(batch["text"], _SHARED_CHUNK_BYTES):
                yield from _align_batch(batch[part], aligner, spill_bytes, schema)

    # Documents and runs are stored by one write, so both keep the row numbers of the same attempt.
    row = monotonically_increasing_id().alias("row")
    texts = docs.select(row, col("doc_id").cast("bigint"), valid_utf8_text())
    found = texts.mapInArrow(align, columns)
    stored = stage(found.withColumn("groups", keep_groups(col("groups"))))
    runs = stored.where(isnotnull("run")).select(
        StructType.fromDDL(spills.RUN_COLUMNS).names
    )
    return stored.where(isnotnull("row")), runs


def _align_batch(
    batch: pa.RecordBatch, aligner: Aligner, spill_bytes: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    chunks = split_at_spaces(batch["text"])
    known = aligner.align(chunks.distinct)
    first_link = sizes_to_offsets(known.n_links)
    unfaithful = ~known.faithful
    for part in slice_by_bytes(batch["text"], spill_bytes):
        ids = chunks.ids[chunks.offsets[part.start] : chunks.offsets[part.stop]]
        sizes = chunks.counts[part]
        spelled = _segment_sums(unfaithful[ids], sizes) == 0
        ids, sizes = ids[spelled.repeat(sizes)], sizes * spelled

        found = {name: batch[name][part] for name in ("row", "doc_id")}
        found |= {
            name: _segment_sums(getattr(known, name)[ids], sizes)
            for name in _COUNT_COLUMNS
        }
        found["groups"] = join_segments(
            known.groups.take(ids), sizes_to_offsets(sizes), ";"
        )
        filled = [
            found.get(field.name, pa.nulls(len(sizes), field.type)) for field in schema
        ]
        yield pa.record_batch(filled, schema=schema)

        pairs = known.links[select_segments(first_link, ids)[0]]
        runs = spills.build_spill_runs(
            found["row"][0].as_py(), pairs, segment_ids(found["n_links"])
        )
        yield pa.RecordBatch.from_pylist(runs, schema)


def _segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.diff(sizes_to_offsets(values)[sizes_to_offsets(sizes)])
