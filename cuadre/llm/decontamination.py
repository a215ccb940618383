"""Detect benchmark items that have leaked into documents, using only DataFrame functions.

Every document window with the same length as a benchmark item is a candidate leak. Windows are
matched to items by SimHash: a multi-index over fingerprint blocks finds all pairs within a given
Hamming radius. Each pair is then verified by the exact weighted Jaccard similarity of its shingles.

A window can only reach similarity ``t`` if at least a fraction ``t`` of its shingles occurs in the
benchmark. Windows below that bound are pruned before fingerprinting, without affecting the results.
The rest are processed in overlapping chunks, so a document that quotes an entire benchmark is
distributed across many tasks.

An item shorter than one shingle could be a common phrase, so it only counts as a leak when it
matches an entire line or text.
"""

from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log1p,
    lower,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cuadre.llm.expressions import (
    inclusive_range,
    let,
    alphanumeric_words,
    running_sums,
    shingle_hash_at,
    shingle_hashes,
    shingle_starts,
    valid_utf8_text,
)
from cuadre.operators.skew import KeySet
from cuadre.sources.sizing import get_shuffle_partitions
from cuadre.sources.staging import stage

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# At similarity 0.8, the Hamming distance is about 10 +/- 3 of the 64 bits.
RADIUS = 20
BLOCKS = 7
# Window start positions per chunk. Raised to the longest item's size if that is larger.
CHUNK_STARTS = 256
# Tables derived from the benchmark are broadcast up to this row count and shuffled above it.
MAX_BROADCAST_ROWS = 2_000_000


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    radius: int = RADIUS,
) -> DataFrame:
    """Return the best-matching window for each document and leaked benchmark item.

    The output columns are ``(doc_id, item_id, similarity, first_word, words)``. ``benchmark`` must
    have ``item_id`` and ``text``. Case, punctuation and whitespace are ignored, and ties go to the
    earliest window. Texts and items that are null or have no words never match, and empty input
    yields no rows. Rows with the same id, including null, are treated as one document or item.
    Texts are searched in full, regardless of length.

    Every window whose SimHash is within ``radius`` bits of the item's is checked. The default finds
    all exact matches and has about 99.9% recall at similarity 0.8.
    """
    windows = _find_leaked_windows(
        docs, benchmark, shingle_words, min_similarity, radius
    )
    best_match = F.min(
        struct((-col("similarity")).alias("rank"), "first_word", "words", "similarity")
    )
    return (
        windows.groupBy("doc.doc_id", "item_id")
        .agg(best_match.alias("best"))
        .select("doc_id", "item_id", "best.similarity", "best.first_word", "best.words")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    radius: int = RADIUS,
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Clean rows with the same id are kept."""
    windows = _find_leaked_windows(
        docs, benchmark, shingle_words, min_similarity, radius
    )
    contaminated_keys = KeySet(windows.select("doc").distinct())
    keyed_docs = docs.select(
        _text_join_key("doc_id").alias("doc"), struct("*").alias("row")
    )
    return (
        contaminated_keys.mark(keyed_docs, "leaks")
        .filter(isnull("leaks"))
        .select("row.*")
    )


def simhash(shingle: Column, max_rows: int) -> Column:
    """Aggregate a group of at most ``max_rows`` hashes into a SimHash fingerprint.

    A bit is set if it is set in more than half of the hashes. Each sum counts several bit positions
    at once, in lanes wide enough to prevent carries between them.
    """
    width = next(bits for bits in (8, 16, 32) if max_rows < 1 << (bits - 2))
    ones = sum(1 << shift for shift in range(0, 64, width))
    # Adding this bias sets a lane's second-highest bit when its count is a strict majority.
    bias = ((1 << (width - 2)) - 1 - shiftright(F.count("*"), 1)) * ones

    def majority_bits(bit: int) -> Column:
        counts = F.sum(shiftrightunsigned(shingle, bit).bitwiseAND(ones))
        return shiftleft(
            shiftrightunsigned(counts + bias, width - 2).bitwiseAND(ones), bit
        )

    return reduce(
        lambda acc, bits: acc.bitwiseOR(bits), map(majority_bits, range(width))
    )


def _find_leaked_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int,
    min_similarity: float,
    radius: int,
) -> DataFrame:
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    words = alphanumeric_words(lower(valid_utf8_text())).alias("words")
    shingles = shingle_hashes(words, shingle_words).alias("shingles")
    phrase = when(F.size(words).between(1, shingle_words - 1), words).alias("phrase")
    items = _BenchmarkIndex(
        benchmark.select(_text_join_key("item_id").alias("item"), shingles, phrase)
    )
    texts = docs.select(_text_join_key("doc_id").alias("doc"), "text")

    hits = stage(
        _find_shingle_matches(
            texts.select("doc", words), items, shingle_words, min_similarity
        )
    )
    matched_docs = (
        KeySet(hits.select("doc").distinct())
        .mark(texts, "suspected")
        .filter("suspected")
    )
    chunk = F.slice(
        "shingles", col("offset") + 1, items.chunk_starts + items.sizes[-1] - 1
    )
    chunks = stage(
        matched_docs.select("doc", shingles)
        .join(hits, "doc")
        .withColumns({"shingles": chunk, "suspect": monotonically_increasing_id()})
    )
    # Chunks are small but compute-heavy, so pin the partition count to prevent AQE coalescing.
    shuffled = chunks.repartition(get_shuffle_partitions(docs.sparkSession), "suspect")
    pairs = _match_within_radius(
        _candidate_windows(shuffled, items, min_similarity), items, radius
    )
    candidates = pairs.join(chunks, "suspect").withColumn(
        "shingles", F.slice("shingles", col("start") + 1, col("size"))
    )
    leaks = (
        _weighted_jaccard(candidates, items)
        .filter(col("similarity") >= min_similarity)
        .select(
            "doc",
            "item.item_id",
            "similarity",
            (col("offset") + col("start")).alias("first_word"),
            (col("length") + shingle_words - 1).cast("int").alias("words"),
        )
    )
    if not items.phrase_count:
        return leaks
    return leaks.unionByName(_match_phrases(texts, items))


class _BenchmarkIndex:
    """Shingled benchmark items, with counts that bound the size of each derived table."""

    def __init__(self, shingled: DataFrame) -> None:
        distinct_items = shingled.distinct().withColumn("size", F.size("shingles"))
        staged = stage(distinct_items)
        self.rows = staged.filter("size > 0").drop("phrase")
        # Safe to collect: n distinct item sizes require at least n^2 / 2 words.
        counts_by_size = dict(self.rows.groupBy("size").count().collect())
        self.sizes = sorted(counts_by_size) or [1]
        self.chunk_starts = max(CHUNK_STARTS, self.sizes[-1])
        self.count = sum(counts_by_size.values())
        self.shingle_count = sum(size * count for size, count in counts_by_size.items())
        # Phrases are items shorter than one shingle.
        self.phrases = staged.filter(isnotnull("phrase")).select(
            "item.item_id", "phrase"
        )
        self.phrase_count = self.phrases.count()

    def occurrences(self) -> DataFrame:
        """Return per-item shingle counts as ``(item, shingle, in_item)``."""
        exploded = self.rows.select("item", explode("shingles").alias("shingle"))
        return exploded.groupBy("item", "shingle").agg(F.count("*").alias("in_item"))

    def weights(self) -> DataFrame:
        """Return ``(shingle, weight)``, down-weighting boilerplate such as shared instructions."""
        return (
            self.occurrences()
            .groupBy("shingle")
            .agg(self.weight(F.count("*")).alias("weight"))
        )

    def weight(self, item_frequency: Column) -> Column:
        """Return the IDF weight in integer millionths, so that sums are order-independent."""
        return ceil(log1p(self.count / item_frequency) * 1e6)


def _text_join_key(id_column: str) -> Column:
    """Build a null-safe join key that distinguishes different texts with the same id."""
    return struct(id_column, xxhash64("text").alias("text_hash"))


def _broadcast_if_small(rows: DataFrame, row_count_bound: int) -> DataFrame:
    return broadcast(rows) if row_count_bound <= MAX_BROADCAST_ROWS else rows


def _min_matching_shingles(length: Column, min_similarity: float) -> Column:
    """Return the minimum number of a window's shingles that must occur in the benchmark.

    The bound holds for weighted similarity because unmatched shingles get the maximum weight.
    """
    return ceil(length * min_similarity - 1e-9).cast("int")


def _match_phrases(texts: DataFrame, items: _BenchmarkIndex) -> DataFrame:
    """Return ``(doc, item_id, similarity, first_word, words)`` per whole-line or text match."""

    def make_passage(words: Column, end: Column) -> Column:
        return struct(words.alias("phrase"), (end - F.size(words)).alias("first_word"))

    def get_short_passages(lines: Column) -> Column:
        line_ends = running_sums(transform(lines, lambda line: F.size(line)))
        full_text = let(
            flatten(lines), lambda words: make_passage(words, F.size(words))
        )
        passages = array_append(zip_with(lines, line_ends, make_passage), full_text)
        return F.filter(
            passages, lambda passage: F.size(passage["phrase"]).between(1, max_words)
        )

    max_words = items.phrases.agg(F.max(F.size("phrase"))).first()[0]
    lines = transform(
        split(lower(valid_utf8_text()), "\n"), lambda line: alphanumeric_words(line)
    )
    return (
        texts.select("doc", inline(let(lines, get_short_passages)))
        .join(_broadcast_if_small(items.phrases, items.phrase_count), "phrase")
        .selectExpr(
            "doc", "item_id", "1D AS similarity", "first_word", "size(phrase) AS words"
        )
    )


def _find_shingle_matches(
    tokenized_docs: DataFrame,
    items: _BenchmarkIndex,
    shingle_words: int,
    min_similarity: float,
) -> DataFrame:
    """Return each chunk's benchmark shingle positions as ``(doc, doc_length, offset, known)``.

    Positions are relative to the chunk's ``offset``. Chunks with too few matches for any window to
    reach ``min_similarity`` are dropped.
    """
    words = col("words")
    pos = col("at")
    stride = items.chunk_starts
    item_shingles = _broadcast_if_small(
        items.weights().select("shingle"), items.shingle_count
    )
    min_hits = _min_matching_shingles(
        least("doc_length", lit(items.sizes[0])), min_similarity
    )
    starts = greatest(pos - items.sizes[-1] + 1, lit(0)), pos
    return (
        tokenized_docs.withColumn("at", explode(shingle_starts(words, shingle_words)))
        .withColumn("shingle", shingle_hash_at(words, pos, shingle_words))
        .select(
            "doc",
            (F.size(words) - shingle_words + 1).alias("doc_length"),
            pos,
            "shingle",
        )
        .join(item_shingles, "shingle", "left_semi")
        .withColumn(
            "offset", explode(array(*[start - start % stride for start in starts]))
        )
        .groupBy("doc", "doc_length", "offset")
        .agg(sort_array(collect_set(pos - col("offset"))).alias("known"))
        .filter(F.size("known") >= min_hits)
    )


def _candidate_windows(
    chunks: DataFrame, items: _BenchmarkIndex, min_similarity: float
) -> DataFrame:
    """Return ``(suspect, size, start, shingles)`` for windows with enough matching shingles.

    Each window is emitted once, from its first matching position. A document shorter than an item
    is treated as a single window.
    """
    hits = col("known")
    hit_index = col("nth")
    length = col("length")
    last_required = get(
        hits, hit_index + _min_matching_shingles(length, min_similarity) - 1
    )
    min_start = greatest(
        get(hits, hit_index - 1) + 1, last_required - length + 1, lit(0)
    )
    max_start = least(
        col("at"), F.size("shingles") - length, lit(items.chunk_starts - 1)
    )
    return (
        chunks.select("*", explode(lit(items.sizes)).alias("size"))
        .withColumn("length", least("size", "doc_length"))
        .select("*", posexplode_outer(hits).alias("nth", "at"))
        .filter(last_required.isNotNull())
        .withColumn("start", explode(inclusive_range(min_start, max_start)))
        .withColumn("shingles", F.slice("shingles", col("start") + 1, length))
        .select("suspect", "size", "start", "shingles")
    )


def _match_within_radius(
    windows: DataFrame, items: _BenchmarkIndex, radius: int
) -> DataFrame:
    """Return ``(suspect, size, start, item)`` for same-size window-item pairs within ``radius``.

    Fingerprints within that Hamming distance differ by at most ``radius // BLOCKS`` bits in some
    block, so each item is indexed under every value within that many bits of each of its blocks.
    """
    block_radius = radius // BLOCKS
    spans = list(pairwise(64 * block // BLOCKS for block in range(BLOCKS + 1)))
    masks = [(1 << end - start) - 1 for start, end in spans]
    flips = [
        [
            sum(bits)
            for n in range(block_radius + 1)
            for bits in combinations(_single_bit_masks(mask), n)
        ]
        for mask in masks
    ]

    def to_blocks(bits: Column) -> list[Column]:
        return [
            shiftrightunsigned(bits, s[0]).bitwiseAND(m) for s, m in zip(spans, masks)
        ]

    def explode_simhash_blocks(rows: DataFrame, name: str) -> DataFrame:
        return (
            rows.withColumn("shingle", explode_outer("shingles"))
            .groupBy(rows.drop("shingles").columns)
            .agg(simhash(col("shingle"), items.sizes[-1]).alias(name))
            .select(
                "*", posexplode(array(*to_blocks(col(name)))).alias("block", "value")
            )
        )

    flips_by_block = from_json(lit(str(flips)), "array<array<int>>")
    index = (
        explode_simhash_blocks(items.rows, "item_print")
        .withColumn("flip", explode(flips_by_block[col("block")]))
        .withColumn("value", col("value").bitwiseXOR(col("flip")))
        .select("item", "item_print", "size", "block", "value")
    )
    diff_bits = col("print").bitwiseXOR(col("item_print"))
    # A pair can match on several blocks; deduplicate by keeping only the first.
    matches = [bit_count(bits) <= block_radius for bits in to_blocks(diff_bits)]
    first_match = coalesce(
        *[when(is_match, block) for block, is_match in enumerate(matches)]
    )
    return (
        explode_simhash_blocks(windows, "print")
        .join(
            _broadcast_if_small(index, items.count * sum(map(len, flips))),
            ["size", "block", "value"],
        )
        .filter((bit_count(diff_bits) <= radius) & (col("block") == first_match))
        .select("suspect", "size", "start", "item")
    )


def _single_bit_masks(mask: int) -> list[int]:
    return [1 << bit for bit in range(mask.bit_length())]


def _weighted_jaccard(candidates: DataFrame, items: _BenchmarkIndex) -> DataFrame:
    """Compute weighted Jaccard similarity (intersection over union) for each window-item pair."""
    occurrences = _broadcast_if_small(items.occurrences(), items.shingle_count)
    weights = _broadcast_if_small(items.weights(), items.shingle_count)
    item_totals = (
        items.occurrences()
        .join(weights, "shingle")
        .groupBy("item")
        .agg(F.sum(col("in_item") * col("weight")).alias("of_item"))
    )
    pair_keys = ("suspect", "doc", "offset", "start", "item")
    weight = coalesce("weight", items.weight(lit(1)))
    shared_count = least("in_window", coalesce("in_item", lit(0)))
    return (
        candidates.select(*pair_keys, explode_outer("shingles").alias("shingle"))
        .groupBy(*pair_keys, "shingle")
        .agg(F.count("*").alias("in_window"))
        .join(weights, "shingle", "left")
        .join(occurrences, ["item", "shingle"], "left")
        .groupBy(*pair_keys)
        .agg(
            F.sum("in_window").alias("length"),
            F.sum(col("in_window") * weight).alias("of_window"),
            F.sum(shared_count * weight).alias("shared"),
        )
        .join(_broadcast_if_small(item_totals, items.count), "item")
        .withColumn("similarity", expr("shared / (of_window + of_item - shared)"))
    )
