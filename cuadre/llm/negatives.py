"""Mining hard negatives for contrastive training, exactly.

A hard negative has another label than the anchor, yet scores almost as high as one of the anchor's
positives. Rows that score higher still are left out, since they are likely to be mislabelled.

The vectors are cut into shards of bounded size, and the queries into blocks. A task searches one
shard's R-tree for one block, and passes on only each query's few best rows. Nothing is broadcast,
and neither a frequent label nor a much-copied vector makes a shard larger.

Shards are searched in ever larger waves. A query's k-th row so far is the bar for the next wave,
so what the shards pass on grows with the logarithm of their number, and their trees prune sooner.
"""

import io
from decimal import Decimal
from functools import cached_property
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    forall,
    get,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
)

from cuadre.llm.batches import segment_ids, segment_positions
from cuadre.llm.rtree import Queries, RTree
from cuadre.operators.numbering import add_sequence_column
from cuadre.operators.skew import join_dimension
from cuadre.sources.sizing import get_shuffle_partitions
from cuadre.sources.staging import stage

SCALE = 256
# About so many vectors and queries meet in one task. Lower both for vectors of over 1,000 axes.
SHARD_ROWS = 16_384
BLOCK_ROWS = 8_192
# Each wave multiplies the number of searched shards by this. The first has at most so many.
WAVE_GROWTH = 8

_ANY_SCORE, _ANY_ID = 2**62, 2**63 - 1
# A search for positives has no positive yet, and leaves the last two at zero.
_QUERY_COLUMNS = ("anchor_id", "positive_id", "positive_score")
_RESULT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in (*_QUERY_COLUMNS, "vec_id", "score")]
)


def quantise(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``(vec_id, label, vector)`` from ``(vec_id, label, embedding)``, as ``floor(scale * x)``.

    A row with a null id, label or embedding, or a null or non-finite component, is left out. Of the
    rows that share an id, the least by label and vector stands for them all.
    """
    finite = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    row = struct(col("label").cast("bigint").alias("label"), vector.alias("vector"))
    return (
        embeddings.filter(isnotnull("vec_id") & isnotnull("label") & finite)
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(row).alias("row"))
        .select("vec_id", "row.*")
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 3,
    percent_window: tuple[int, int] = (50, 95),
    scale: int = SCALE,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
    wave_growth: int = WAVE_GROWTH,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``is_anchor`` is a condition on ``vec_id`` and the integer ``label``. Scores are inner products
    of the vectors of ``quantise``, which also says what becomes of nulls and repeated ids. An
    anchor's positives are its best other rows of the same label. Each gets the best rows of other
    labels that score within ``percent_window`` of it, both ends included; so a positive that scores
    below zero gets none. Ties go to the smaller id, a short or empty vector counts as padded with
    zeros, and an empty table gives no rows.
    """
    if min(positives, negatives, shard_rows, block_rows) < 1:
        raise ValueError(
            "positives, negatives, shard_rows and block_rows must be at least 1"
        )
    if wave_growth < 2:
        raise ValueError("wave_growth must be at least 2")
    vectors = stage(quantise(embeddings, scale))
    index = _Shards(vectors, shard_rows, block_rows, wave_growth)
    anchors = stage(vectors.filter(is_anchor).withColumnRenamed("vec_id", "anchor_id"))
    anchor_count = anchors.count()

    unknown = dict.fromkeys(_QUERY_COLUMNS[1:], lit(0).cast("bigint"))
    anything = {"lowest": lit(-_ANY_SCORE), "highest": lit(_ANY_SCORE)}
    questions = anchors.select("anchor_id").withColumns(unknown | anything)
    found = index.search(anchors, questions, anchor_count, positives, True)
    pairs = stage(found.select("anchor_id", "vec_id", "score").toDF(*_QUERY_COLUMNS))

    lowest, highest = (
        col("positive_score") * (Decimal(p) / 100) for p in percent_window
    )
    window = {
        "lowest": F.ceil(lowest).cast("bigint"),
        "highest": floor(highest).cast("bigint"),
    }
    questions = pairs.withColumns(window).filter("lowest <= highest")
    return index.search(
        anchors, questions, anchor_count * positives, negatives, False
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        col("vec_id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


class _Shards:
    """The top tiles of the tree: ranges of label and first axis, stored as compact matrices."""

    def __init__(
        self, vectors: DataFrame, shard_rows: int, block_rows: int, growth: int
    ) -> None:
        numbered = add_sequence_column(
            vectors, "shard", ["label", get("vector", 0), "vec_id"], start=0
        )
        packed = (
            numbered.withColumn("shard", expr(f"int(shard div {shard_rows})"))
            .groupBy("shard")
            .applyInArrow(
                _pack_shard, "shard int, labels array<bigint>, matrices binary"
            )
        )
        self._stored = stage(packed)
        self._block_rows = block_rows
        self._last_shard = max(self._stored.count() - 1, 0)
        self._waves = _waves(self._last_shard + 1, growth)

    def search(
        self,
        anchors: DataFrame,
        questions: DataFrame,
        at_most: int,
        k: int,
        same_label: bool,
    ) -> DataFrame:
        """The ``k`` best ``vec_id``, with ``score`` and ``rank``, for ``at_most`` questions."""
        blocks = ceil(at_most / self._block_rows) or 1
        held = self._stored.select(
            "shard", _explode_range(blocks - 1).alias("block"), "matrices"
        )
        # A task's work is far greater than its bytes suggest, so its partitions must not be merged.
        tasks = get_shuffle_partitions(questions.sparkSession)
        cell = ("shard", "block")
        in_turn = Window.partitionBy(*_QUERY_COLUMNS).orderBy(desc("score"), "vec_id")

        def answers(open_questions: DataFrame, wave: Column) -> DataFrame:
            # An anchor's vector goes to a shard once, with the questions of all its positives.
            own = collect_list(struct(*open_questions.columns)).alias("questions")
            asking = anchors.join(
                open_questions.groupBy("anchor_id").agg(own), "anchor_id"
            )
            in_blocks = asking.withColumn("block", pmod(F.hash("anchor_id"), blocks))
            shards, asked = (
                side.filter(wave).repartition(tasks, *cell).groupBy(*cell)
                for side in (held, self._routed(in_blocks, same_label))
            )
            return shards.cogroup(asked).applyInArrow(
                lambda shard, block: _search_shard(shard, block, k, same_label),
                ", ".join(f"{name} bigint" for name in _RESULT_SCHEMA.names),
            )

        def best_of(found: DataFrame) -> DataFrame:
            return found.withColumn("rank", row_number().over(in_turn)).filter(
                col("rank") <= k
            )

        best = best_of(
            answers(questions.withColumn("last_id", lit(_ANY_ID)), self._waves[0])
        )
        for wave in self._waves[1:]:
            so_far = stage(best)
            harder = _tighten_score_bounds(questions, so_far.filter(col("rank") == k))
            best = best_of(answers(harder, wave).union(so_far.drop("rank")))
        return best

    def _routed(self, anchors: DataFrame, same_label: bool) -> DataFrame:
        """Each anchor once for every ``shard`` that can hold an answer."""
        if not same_label:
            return anchors.withColumn("shard", _explode_range(self._last_shard))
        placed = join_dimension(anchors, self._homes, "label")
        return placed.select(
            *anchors.columns, expr("explode(sequence(first, last)) AS shard")
        )

    @cached_property
    def _homes(self) -> DataFrame:
        """The ``first`` and the ``last`` shard of each label."""
        return stage(
            self._stored.select("shard", explode("labels").alias("label"))
            .groupBy("label")
            .agg(F.min("shard").alias("first"), F.max("shard").alias("last"))
        )


def _waves(shards: int, growth: int) -> list[Column]:
    """Conditions that take in every ``shard`` once. Each wave is spread evenly over all of them."""
    shard, stride, later = col("shard"), 1, []
    while stride * growth < shards:
        later.append((shard % stride == 0) & (shard % (stride * growth) != 0))
        stride *= growth
    return [shard % stride == 0, *reversed(later)]


def _tighten_score_bounds(questions: DataFrame, kth: DataFrame) -> DataFrame:
    """Ask only for rows that beat the ``kth``: by their score, or by an id up to ``last_id``."""
    bar = {
        "lowest": coalesce("score", "lowest"),
        "last_id": coalesce("vec_id", lit(_ANY_ID)),
    }
    joined = questions.join(kth, list(_QUERY_COLUMNS), "left")
    return joined.withColumns(bar).select(*questions.columns, "last_id")


def _explode_range(last: int) -> Column:
    return explode(sequence(lit(0), lit(last)))


def _pack_shard(shard: pa.Table) -> pa.Table:
    """A shard as one row, with its vectors in the narrowest type that holds them."""
    labels = shard["label"].to_numpy()
    vectors = _to_matrix(shard["vector"])
    narrow = np.min_scalar_type(min(vectors.min(initial=0), ~vectors.max(initial=0)))
    stream = io.BytesIO()
    np.savez(stream, shard["vec_id"].to_numpy(), labels, vectors.astype(narrow))
    content = {"labels": [np.unique(labels)], "matrices": [stream.getvalue()]}
    return pa.table({"shard": shard["shard"][:1], **content})


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, same_label: bool
) -> pa.Table:
    if not len(shard) or not len(block):
        return _RESULT_SCHEMA.empty_table()
    tree = RTree(*np.load(io.BytesIO(shard["matrices"][0].as_py())).values())
    questions = block["questions"].combine_chunks()
    anchor = segment_ids(questions.value_lengths().to_numpy())
    asked = pa.Table.from_struct_array(questions.flatten())
    own_id, lowest, highest, last_id = (
        asked[name].to_numpy() for name in ("anchor_id", "lowest", "highest", "last_id")
    )
    labels = block["label"].to_numpy()[anchor]
    vectors = _to_matrix(block["vector"])[anchor]
    found = tree.search(
        Queries(own_id, labels, lowest, highest, vectors), k, same_label=same_label
    )
    answered = asked.select(_QUERY_COLUMNS).take(found.query)
    beats_bar = (found.scores > lowest[found.query]) | (
        found.ids <= last_id[found.query]
    )
    return pa.table(
        [*answered.columns, found.ids, found.scores], schema=_RESULT_SCHEMA
    ).filter(beats_bar)


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    vectors = column.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max()), np.int64)
    matrix[segment_ids(sizes), segment_positions(sizes)] = vectors.flatten().to_numpy()
    return matrix
