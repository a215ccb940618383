"""Detect licences in documents by template similarity, using only DataFrame functions.

A licence may be a whole file, a paragraph, a line or a sentence, so texts are compared at all four
levels. Similarity is the Dice coefficient of two bags of word bigrams, 2|A ∩ B| / (|A| + |B|).
It cannot reach ``t`` unless the sizes are within a factor of (2 - t) / t. This length filter prunes
most templates for a passage, and most long passages entirely, before any bigram is compared.

A licence may also span paragraphs or comment lines of a longer text, so each template is also
compared with a sliding window of the same word count at every offset.

The scan keeps only bigrams that occur in a template, and overlaps are computed by joining and
summing their counts. The cost is therefore linear, not quadratic, in the matched licences' length.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    create_map,
    explode,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from cuadre.llm.expressions import (
    let,
    alphanumeric_words,
    shingle_hash_at,
    shingle_hashes,
    shingle_starts,
    valid_utf8_text,
)
from cuadre.llm.licence_templates import TEMPLATES
from cuadre.sources.staging import stage

MIN_DICE = 0.8
# Template bigrams are broadcast, so the total length of the templates is capped.
MAX_TEMPLATE_CHARACTERS = 16 << 20

# Paragraph, line and sentence delimiters.
_PASSAGE_DELIMITERS = (r"\n\s*\n", r"\n", r"[.!?]\s|\n")
# Tolerance applied to bounds so that floating-point error cannot prune a true match.
_EPSILON = 1e-9
_TEMPLATE_COLUMNS = ("template", "licence", "template_size", "name_size")


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    *,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return each document's best match and all matches as ``(doc_id, licence, dice, licences)``.

    ``templates`` are ``(licence, text)`` pairs. A passage matches its most similar template, with
    ties broken by licence sort order. An overlapping window is kept if it is the best match over
    more than half its length. With no match, as for a null or empty text, ``licence`` is null,
    ``dice`` is 0 and ``licences`` is empty. Rows with the same id, including null, form one
    document. Texts are never truncated, and empty input returns no rows.

    Short notices are mostly generic boilerplate, so a template may mark its licence name with
    ``[[double brackets]]``. It then matches only passages or texts with every bigram of that name.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    template_bigrams = stage(_count_template_bigrams(docs.sparkSession, templates))
    max_size = template_bigrams.agg(F.max("template_size")).first()[0] or 0
    windows = _best_windows(
        _find_dice_peaks(_shared_bigrams(docs, template_bigrams, min_dice), min_dice),
        max_size,
    )
    matches = _best_matches(docs, template_bigrams, min_dice, max_size).unionByName(
        windows
    )
    best_match = F.min("match")
    return (
        matches.unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            best_match["licence"].alias("licence"),
            coalesce(best_match["dice"], lit(0.0)).alias("dice"),
            sort_array(collect_set("match.licence")).alias("licences"),
        )
    )


def _known_bigrams(
    tokenized: DataFrame, template_bigrams: DataFrame, *keys: str
) -> DataFrame:
    """Return each passage's or text's ``size`` and its ``known`` bigrams, found in any template."""
    words = col("words")
    return (
        tokenized.withColumn("at", explode(shingle_starts(words, 2)))
        .withColumn("bigram", shingle_hash_at(words, col("at"), 2))
        .join(
            broadcast(template_bigrams.select("bigram").distinct()),
            "bigram",
            "left_semi",
        )
        .groupBy(*keys, (F.size(words) - 1).alias("size"))
        .agg(collect_set(struct("bigram", "at")).alias("known"))
    )


def _best_matches(
    docs: DataFrame, template_bigrams: DataFrame, min_dice: float, max_size: int
) -> DataFrame:
    """Return the best ``(doc_id, match)`` for each passage that matches a template."""
    size = col("size")
    template_size = col("template_size")
    max_ratio = (2 - min_dice) / min_dice + _EPSILON
    length_filter = (
        greatest(size, template_size) <= least(size, template_size) * max_ratio
    )

    def null_if_too_long(words: Column) -> Column:
        return when(F.size(words) - 1 <= max_size * max_ratio, words)

    passage_keys = ("doc_id", "passage", "size")
    passages = docs.select(
        "doc_id", explode(_split_passages(lower(valid_utf8_text()))).alias("text")
    )
    tokenized = passages.select(
        "doc_id",
        xxhash64("text").alias("passage"),
        let(alphanumeric_words(col("text")), null_if_too_long).alias("words"),
    )
    return (
        _known_bigrams(tokenized, template_bigrams, "doc_id", "passage")
        .filter(F.size("known") * max_ratio >= size)
        .select(*passage_keys, inline("known"))
        .groupBy(*passage_keys, "bigram")
        .count()
        .join(broadcast(template_bigrams), "bigram")
        .filter(length_filter)
        .groupBy(*passage_keys, *_TEMPLATE_COLUMNS)
        .agg(
            F.sum(least("count", "times")).alias("shared"),
            count_if("names").alias("named"),
        )
        .withColumn("dice", 2 * col("shared") / (size + template_size))
        .filter((col("dice") >= min_dice) & (col("named") == col("name_size")))
        .groupBy(*passage_keys)
        .agg(F.min(_match_struct()).alias("match"))
        .select("doc_id", "match")
    )


def _match_struct() -> Column:
    return struct((-col("dice")).alias("rank"), "licence", "dice")


def _shared_bigrams(
    docs: DataFrame, template_bigrams: DataFrame, min_dice: float
) -> DataFrame:
    """Return each shared bigram's ``positions`` in a text and its count (``times``) in a template.

    A matching window must contain one of the template's rarest bigrams, so candidate pairs are
    generated from those (prefix filtering), then pruned if their total overlap is too small.
    """
    size = col("template_size")
    text_keys = ("doc_id", "text_hash", "size")
    tokenized = docs.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        alphanumeric_words(lower(valid_utf8_text())).alias("words"),
    )
    text_bigrams = stage(
        _known_bigrams(tokenized, template_bigrams, "doc_id", "text_hash")
        .select(*text_keys, inline("known"))
        .groupBy(*text_keys, "bigram")
        .agg(sort_array(collect_list("at")).alias("positions"))
        .select(struct(*text_keys).alias("text"), "bigram", "positions")
    )
    rare_bigrams = template_bigrams.filter(
        col("rarer_bigrams") <= size * (1 - min_dice) + _EPSILON
    )
    candidates = (
        text_bigrams.join(broadcast(rare_bigrams), "bigram")
        .select("text", "template")
        .distinct()
    )
    by_pair = Window.partitionBy("doc_id", "text_hash", "template")
    has_min_overlap = (
        F.sum(least(F.size("positions"), "times")).over(by_pair)
        >= size * min_dice - _EPSILON
    )
    return (
        text_bigrams.join(candidates, "text")
        .join(broadcast(template_bigrams), ["template", "bigram"])
        .select("text.*", *_TEMPLATE_COLUMNS, "times", "names", "positions")
        .withColumn(
            "possible",
            has_min_overlap & (count_if("names").over(by_pair) == col("name_size")),
        )
        .filter("possible")
        .withColumn("last_start", col("size") - size)
    )


def _find_dice_peaks(shared_bigrams: DataFrame, min_dice: float) -> DataFrame:
    """Return ``start`` and ``dice`` for each matching window whose similarity is a local maximum.

    A bigram contributes to windows that contain it and fewer than ``times`` earlier occurrences.
    Their starts form an interval, so one running sum over interval endpoints scores all windows.
    """
    position = col("at")
    size = col("template_size")
    delta = col("change")
    lagged_position = get("positions", col("nth") - col("times"))
    min_start = greatest(position - size + 1, lagged_position + 1, lit(0))
    max_start = least(position, "last_start")
    endpoints = explode(create_map(min_start, lit(1), max_start + 1, lit(-1)))
    by_start = Window.partitionBy("doc_id", "text_hash", "template").orderBy("start")
    return (
        shared_bigrams.select("*", posexplode("positions").alias("nth", "at"))
        .filter(min_start <= max_start)
        .select("*", endpoints.alias("start", "change"))
        .groupBy("doc_id", "text_hash", "template", "licence", "template_size", "start")
        .agg(F.sum(delta).alias("change"))
        .filter(delta != 0)
        .withColumns(
            {
                "dice": F.sum(delta).over(by_start) / size,
                "next": lead(delta).over(by_start),
            }
        )
        .filter((col("dice") >= min_dice) & (delta > 0) & (col("next") < 0))
    )


def _best_windows(peaks: DataFrame, max_size: int) -> DataFrame:
    """Return ``(doc_id, match)`` for each window that ranks first over more than half its length.

    This stops a BSD-3-Clause text from also matching BSD-2-Clause, but keeps adjacent licences.
    The best match changes only at window boundaries, so it is found once per interval between them.
    """
    start = col("start")
    size = col("template_size")
    position = col("at")
    candidate = struct(_match_struct().alias("match"), start, size)
    lookahead = (
        Window.partitionBy("doc_id", "text_hash")
        .orderBy("edge")
        .rangeBetween(0, max_size)
    )
    return (
        peaks.withColumn("edge", explode(array(start, start + size)))
        .withColumn("edges", sort_array(collect_set("edge").over(lookahead)))
        .filter(col("edge") == start)
        .select("*", posexplode("edges").alias("nth", "at"))
        .filter(position < start + size)
        .groupBy(
            "doc_id",
            "text_hash",
            position,
            (get("edges", col("nth") + 1) - position).alias("length"),
        )
        .agg(F.min(candidate).alias("best"))
        .groupBy("doc_id", "text_hash", "best")
        .agg(F.sum("length").alias("won"))
        .filter(2 * col("won") > col("best.template_size"))
        .select("doc_id", "best.match")
    )


def _count_template_bigrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Count each bigram per template (``times``) and flag those in the licence name (``names``).

    ``rarer_bigrams`` counts the template's preceding bigrams in order of document frequency across
    templates, rarest first.
    """
    if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"templates must hold 1 to {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    licences, texts = zip(*templates)
    table = pa.table(
        {"template": range(len(texts)), "licence": licences, "text": texts}
    )
    bigrams, name_bigrams = (
        shingle_hashes(alphanumeric_words(lower(text)), 2)
        for text in (col("text"), regexp_extract("text", r"(?s)\[\[(.*?)]]", 1))
    )
    rarest_first = Window.partitionBy("template").orderBy("templates", "bigram")
    return (
        spark.createDataFrame(table)
        .withColumns({"bigrams": bigrams, "naming": array_distinct(name_bigrams)})
        .withColumns(
            {"template_size": F.size("bigrams"), "name_size": F.size("naming")}
        )
        .withColumn("bigram", explode("bigrams"))
        .groupBy(
            *_TEMPLATE_COLUMNS,
            "bigram",
            array_contains("naming", col("bigram")).alias("names"),
        )
        .agg(count("*").alias("times"))
        .withColumn("templates", count("*").over(Window.partitionBy("bigram")))
        .withColumn("rarer_bigrams", F.sum("times").over(rarest_first) - col("times"))
        .drop("templates")
    )


def _split_passages(text: Column) -> Column:
    def split_at_all_levels(full_text: Column) -> Column:
        return concat(
            array(full_text),
            *[split(full_text, pattern) for pattern in _PASSAGE_DELIMITERS],
        )

    return array_distinct(let(text, split_at_all_levels))
