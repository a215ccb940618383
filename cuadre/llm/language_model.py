"""Score texts with an n-gram language model stored in a log-frequency Bloom filter.

Texts are split on ASCII whitespace, with A-Z lower-cased and an end-of-text token appended.
Every training n-gram is counted, with no frequency cutoff. The filter is sharded by n-gram hash, so
it scales with the corpus while task size stays bounded. It is broadcast if its measured size
allows; otherwise the lookups are shuffled to the shards, with the same result.
The high 32 bits of an n-gram's 64-bit key select its shard, so only the low 32 bits are shuffled.

An exact unigram score with add-one smoothing is also computed, as a baseline for comparison.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
)

from cuadre.llm import batches, bloom
from cuadre.llm.expressions import valid_utf8_text
from cuadre.operators.skew import join_dimension
from cuadre.sources.sizing import get_shuffle_partitions
from cuadre.sources.staging import stage

ORDER = 2
# A context seen c times has interpolation weight CONTEXT_WEIGHT * c / (c + CONTEXT_PRIOR).
# The remaining probability mass goes to the next lower order.
CONTEXT_WEIGHT = 0.6
CONTEXT_PRIOR = 20.0

# Keeps the 32-bit key collision rate within a shard well below the filter's false positive rate.
TOKENS_PER_SHARD = 1 << 20
MAX_BROADCAST_BYTES = 256 << 20
# The baseline broadcasts counts for up to this many frequent short words, and joins the rest.
COMMON_WORDS = 1 << 18
COMMON_WORD_BYTES = 32

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = ""
_SCORED_SCHEMA = "n_tokens bigint, score double, n_common bigint, log_common double, rare array<string>"

# Maps sorted, distinct keys to their Bloom filter levels (quantised counts).
Lookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class BloomLanguageModel:
    """Bloom filter ``shards(shard, words)`` and the baseline's ``vocabulary(word, count)``."""

    order: int
    shards: DataFrame
    shard_count: int
    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int

    @property
    def unigram_mass(self) -> int:
        """The add-one smoothing denominator, with one count for all out-of-vocabulary words."""
        return self.train_tokens + self.distinct_tokens + 1


def train_language_model(
    docs: DataFrame, *, order: int = ORDER, tokens_per_shard: int = TOKENS_PER_SHARD
) -> BloomLanguageModel:
    """Train a model by counting all n-grams of up to ``order`` tokens, including duplicate rows.

    Tasks pre-aggregate their counts, so a frequent n-gram is shuffled once per few megabytes.
    """
    texts = docs.select(valid_utf8_text())
    partial_counts = texts.mapInArrow(_count_words, "word string, count bigint")
    vocabulary = stage(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_tokens, n_distinct = vocabulary.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()

    shard_count = 1 + n_tokens * max(order - 1, 1) // tokens_per_shard
    count_ngrams = partial(_count_ngrams, order=order, shard_count=shard_count)
    shards = (
        texts.mapInArrow(count_ngrams, "shard int, keys binary, counts binary")
        .repartitionById(
            min(shard_count, get_shuffle_partitions(docs.sparkSession)), "shard"
        )
        .groupBy("shard")
        .applyInArrow(_build_shard, "shard int, words binary")
    )
    return BloomLanguageModel(
        order, stage(shards), shard_count, vocabulary, n_tokens, n_distinct
    )


def score_texts(
    docs: DataFrame,
    model: BloomLanguageModel,
    *,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    common_words: int = COMMON_WORDS,
) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score, score)`` for each input row.

    Both scores are log10 probabilities of the whole text; ``n_known`` counts the tokens seen in
    training. Duplicate rows and null ids are preserved. A null or empty text is one end token. A
    model trained on no texts scores every text 0. Texts are never truncated, and empty input
    returns no rows.
    """
    common_counts = docs.sparkSession.sparkContext.broadcast(
        _common_word_counts(model, common_words)
    )
    order = model.order
    unigram_mass = model.unigram_mass

    def score_batch(texts: pa.Array, lookup: Lookup) -> dict[str, pa.Array]:
        tokens = _tokenize(texts)
        keys, inverse = np.unique(_ngram_keys(tokens, order), return_inverse=True)
        counts = bloom.expected_counts(lookup(keys))[inverse].reshape(order, -1)
        return {
            "n_tokens": pa.array(tokens.counts),
            "score": _sum_per_text(
                _log_probabilities(tokens, counts, unigram_mass), tokens
            ),
            **_partial_baseline(tokens, common_counts.value),
        }

    filter_bytes = model.shards.agg(F.sum(octet_length("words"))).first()[0] or 0
    strategy = (
        _score_with_broadcast
        if filter_bytes <= max_broadcast_bytes
        else _score_with_shards
    )
    scored = strategy(docs, model, score_batch).withColumn(
        "row", monotonically_increasing_id()
    )
    return _complete_baseline(stage(scored), model)


def _score_with_broadcast(
    docs: DataFrame, model: BloomLanguageModel, score: Callable
) -> DataFrame:
    sizes = np.zeros(model.shard_count, np.int64)
    for shard, size_bytes in model.shards.select(
        "shard", octet_length("words")
    ).collect():
        sizes[shard] = size_bytes // 8
    offsets = batches.sizes_to_offsets(sizes)
    filter_words = np.empty(offsets[-1], np.uint64)
    for shard, packed in model.shards.toLocalIterator(prefetchPartitions=True):
        filter_words[offsets[shard] : offsets[shard + 1]] = np.frombuffer(
            packed, np.uint64
        )
    filter_bc = docs.sparkSession.sparkContext.broadcast(filter_words)

    def lookup(keys: np.ndarray) -> np.ndarray:
        shards = _shard_of(keys, len(sizes))
        return bloom.read_levels(
            filter_bc.value, _shard_local_keys(keys), offsets[shards], sizes[shards]
        )

    return batches.map_texts(docs, lambda texts: score(texts, lookup), _SCORED_SCHEMA)


def _score_with_shards(
    docs: DataFrame, model: BloomLanguageModel, score: Callable
) -> DataFrame:
    """Score blocks of texts by shuffling their n-gram lookups to the filter shards."""
    order = model.order
    shard_count = model.shard_count

    def pack_blocks(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for row_slice in batches.slice_by_bytes(batch["text"]):
                block = pa.ListArray.from_arrays(
                    [0, len(batch[row_slice])], batch[row_slice].to_struct_array()
                )
                yield pa.record_batch({"rows": block})

    def build_requests(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks:
            for block_id, rows in zip(batch["block"], batch["rows"]):
                ngrams = _ngram_keys(_tokenize(rows.values.field("text")), order)
                keys, _ = np.unique(ngrams, return_counts=True)
                request = _pack_by_shard(shard_count, keys)
                yield request.append_column("block", pa.repeat(block_id, len(request)))

    def look_up_levels(requests: pa.Table, shard: pa.Table) -> pa.Table:
        words = _unpack(shard["words"], np.uint64)
        keys = _unpack(requests["keys"], np.uint32)
        sizes = pc.binary_length(requests["keys"]).to_numpy() // keys.itemsize
        levels = _pack(
            bloom.read_levels(words, keys, 0, len(words)),
            batches.sizes_to_offsets(sizes),
        )
        return requests.select(["block", "shard"]).append_column("levels", levels)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        doc_ids, texts = block["rows"][0].values.flatten()
        # Keys are range-partitioned, so responses in shard order match the block's sorted keys.
        levels = _unpack(responses.sort_by("shard")["levels"], np.uint8)
        return pa.table({"doc_id": doc_ids, **score(texts, lambda _: levels)})

    texts = docs.select(col("doc_id").cast("bigint"), valid_utf8_text())
    blocks = texts.mapInArrow(
        pack_blocks, "rows array<struct<doc_id: bigint, text: string>>"
    )
    blocks = stage(blocks.withColumn("block", monotonically_increasing_id()))
    # Replicate each shard once per training corpus' worth of input to bound requests per replica.
    replicas = 1 + blocks.count() * batches.SLICE_BYTES // (
        8 * TOKENS_PER_SHARD * shard_count
    )
    requests = blocks.mapInArrow(build_requests, "shard int, keys binary, block bigint")
    requests = requests.withColumn("copy", pmod(F.hash("block"), replicas))
    shards = model.shards.withColumn(
        "copy", explode(sequence(lit(0), lit(replicas - 1)))
    )
    responses = (
        requests.groupBy("shard", "copy")
        .cogroup(shards.groupBy("shard", "copy"))
        .applyInArrow(look_up_levels, "block bigint, shard int, levels binary")
    )
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(score_block, f"doc_id bigint, {_SCORED_SCHEMA}")


def _tokenize(texts: pa.Array) -> batches.Words:
    words = batches.Words.of(pc.ascii_lower(texts).cast(pa.string()))
    return batches.Words(
        pa.concat_arrays([words.distinct, pa.array([_END_TOKEN])]),
        np.insert(words.ids, words.offsets[1:], len(words.distinct)),
        words.offsets + np.arange(len(words.offsets)),
    )


def _ngram_keys(tokens: batches.Words, order: int) -> np.ndarray:
    """Return the hash key of the n-gram ending at each token, indexed by ``[n - 1, token]``.

    Each text is left-padded with end tokens.
    """
    hashes = batches.hash_strings(tokens.distinct)
    keys, padding = [hashes[tokens.ids]], hashes[-1:]
    for _ in range(1, order):
        context = np.roll(keys[-1], 1)
        context[tokens.offsets[:-1]] = padding
        keys.append(batches.splitmix64(context) + keys[0])
        padding = batches.splitmix64(padding) + hashes[-1:]
    return np.stack(keys)


def _log_probabilities(
    tokens: batches.Words, counts: np.ndarray, unigram_mass: int
) -> np.ndarray:
    """Return each token's log10 probability, interpolating from add-one unigrams upwards.

    ``counts`` is indexed like the result of ``_ngram_keys``.
    """
    probability = np.minimum((counts[0] + 1) / unigram_mass, 1)
    for lower_order, higher_order in pairwise(counts):
        context_counts = np.roll(lower_order, 1)
        # Each text has one start and one end, so the start context uses the end token's count.
        context_counts[tokens.offsets[:-1]] = counts[0, -1]
        # An n-gram's count cannot exceed its sub-n-grams'; capping it removes many false positives.
        higher_order[:] = np.minimum(
            higher_order, np.minimum(context_counts, lower_order)
        )
        weight = CONTEXT_WEIGHT / (context_counts + CONTEXT_PRIOR)
        probability = (
            weight * higher_order + (1 - weight * context_counts) * probability
        )
    return np.log10(probability)


def _count_words(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tokens in _token_slices(rows):
        yield pa.record_batch(
            {"word": tokens.distinct, "count": np.bincount(tokens.ids)}
        )


def _count_ngrams(
    rows: Iterator[pa.RecordBatch], order: int, shard_count: int
) -> Iterator[pa.RecordBatch]:
    for tokens in _token_slices(rows):
        keys, counts = np.unique(_ngram_keys(tokens, order), return_counts=True)
        yield _pack_by_shard(shard_count, keys, counts=counts.astype(np.uint32))


def _token_slices(rows: Iterator[pa.RecordBatch]) -> Iterator[batches.Words]:
    for batch in rows:
        for row_slice in batches.slice_by_bytes(batch["text"], 2 * batches.SLICE_BYTES):
            yield _tokenize(batch["text"][row_slice])


def _build_shard(
    key: tuple, parts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one filter shard from partial counts.

    Counts are aggregated incrementally, since a frequent n-gram appears in every slice.
    """
    keys, counts = [], []
    for part in parts:
        keys.append(_unpack(part["keys"], np.uint32))
        counts.append(_unpack(part["counts"], np.uint32))
        if sum(map(len, keys[1:])) > TOKENS_PER_SHARD:
            keys, counts = ([column] for column in _sum_by_key(keys, counts))
    filter_words = bloom.build_filter(*_sum_by_key(keys, counts))
    yield pa.record_batch(
        {"shard": pa.repeat(key[0], 1), "words": [filter_words.tobytes()]}
    )


def _sum_by_key(
    keys: list[np.ndarray], counts: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    distinct_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct_keys, np.bincount(inverse, np.concatenate(counts))


def _shard_of(keys: np.ndarray, shard_count: int) -> np.ndarray:
    return ((keys >> 32) * np.uint64(shard_count) >> 32).astype(np.int32)


def _shard_local_keys(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.uint32)


def _pack_by_shard(
    shard_count: int, keys: np.ndarray, **values: np.ndarray
) -> pa.RecordBatch:
    """Pack sorted keys and their values into one row per shard."""
    shards, sizes = np.unique(_shard_of(keys, shard_count), return_counts=True)
    columns = {"keys": _shard_local_keys(keys), **values}
    packed = {
        name: _pack(column, batches.sizes_to_offsets(sizes))
        for name, column in columns.items()
    }
    return pa.record_batch({"shard": shards, **packed})


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack(packed: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def _sum_per_text(values: np.ndarray, tokens: batches.Words) -> pa.Array:
    return pa.array(np.add.reduceat(values, tokens.offsets[:-1]))


def _common_word_counts(model: BloomLanguageModel, max_words: int) -> dict[str, int]:
    """Return the counts of the most frequent short words.

    The count threshold is the lowest power of two that selects at most ``max_words`` words.
    """
    short_words = model.vocabulary.filter(octet_length("word") <= COMMON_WORD_BYTES)
    bit_length = length(F.bin("count"))
    histogram = sorted(short_words.groupBy(bit_length).count().collect(), reverse=True)
    totals = accumulate(n_words for _, n_words in histogram)
    selected_buckets = [
        bits for (bits, _), total in zip(histogram, totals) if total <= max_words
    ]
    common = short_words.filter(bit_length.isin(selected_buckets)).toArrow()
    return dict(zip(common["word"].to_pylist(), common["count"].to_pylist()))


def _partial_baseline(
    tokens: batches.Words, common_counts: dict[str, int]
) -> dict[str, pa.Array]:
    """Return each text's baseline terms for common words, and its rare words for a later join."""
    words = tokens.distinct.to_numpy(zero_copy_only=False)
    counts = np.fromiter(map(common_counts.get, words, repeat(0)), np.int64)[tokens.ids]
    is_rare = counts == 0
    rare_offsets = batches.sizes_to_offsets(is_rare)[tokens.offsets].astype(np.int32)
    return {
        "n_common": _sum_per_text((~is_rare).astype(np.int64), tokens),
        "log_common": _sum_per_text(np.log10(counts + 1), tokens),
        "rare": pa.ListArray.from_arrays(
            rare_offsets, tokens.distinct.take(tokens.ids[is_rare])
        ),
    }


def _complete_baseline(scored: DataFrame, model: BloomLanguageModel) -> DataFrame:
    rare_words = scored.select("row", explode("rare").alias("word"))
    rare_totals = (
        join_dimension(rare_words, model.vocabulary, "word")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("log_rare")
        )
    )
    log_counts = col("log_common") + coalesce("log_rare", lit(0.0))
    return scored.join(rare_totals, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_common") + coalesce("n_rare", lit(0))).alias("n_known"),
        (log_counts - col("n_tokens") * math.log10(model.unigram_mass)).alias(
            "base_score"
        ),
        "score",
    )
