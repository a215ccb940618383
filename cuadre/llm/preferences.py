"""Format preference pairs for training, using only DataFrame functions.

The chosen and rejected conversations usually share a prefix. The shared turns are rendered once as
the prompt, and the remaining turns of each side become a completion in which only the assistant's
text contributes to the loss.

Conversations stored as one row per turn are split into parts, so that a very long one is
distributed across tasks. A typical conversation is a single part.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    coalesce,
    collect_set,
    concat,
    expr,
    greatest,
    isnull,
    least,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cuadre.llm.expressions import running_sums
from cuadre.operators.running import with_running_totals
from cuadre.operators.skew import KeySet, join_dimension
from cuadre.sources.staging import stage

SIDES = ("chosen", "rejected")
TURNS_PER_PART = 1024
# Multi-part pairs are filtered by id hash bucket, which bounds the list collected to the driver.
_ID_BUCKETS = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening + role + separator + text + closing``."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"


def group_turns(turns: DataFrame, *, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Group ``(conv_id, turn, role, text)`` rows into ``(conv_id, part, turns)``.

    A conversation has only part 0 unless it has more than ``turns_per_part`` turns, regardless of
    how they are numbered. Rows are deduplicated. Turns are sorted by number (nulls first), then by
    role and text. Rows with a null conversation id are dropped.
    """
    sort_cols = ["turn", "role", "text"]
    sorted_turns = sort_array(collect_set(struct(*sort_cols)))
    turns_agg = transform(sorted_turns, lambda turn: turn.dropFields("turn")).alias(
        "turns"
    )
    valid_turns = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", *sort_cols
    )
    long_ids = (
        valid_turns.groupBy("conv_id").count().filter(F.col("count") > turns_per_part)
    )
    flagged = KeySet(long_ids.select("conv_id")).mark(valid_turns, "long")

    single_part = (
        flagged.filter(isnull("long"))
        .groupBy("conv_id")
        .agg(lit(0).alias("part"), turns_agg)
    )
    long_conv_turns = flagged.filter("long").distinct().withColumn("one", lit(1))
    multi_part = (
        with_running_totals(long_conv_turns, ["conv_id"], sort_cols, {"place": "one"})
        .groupBy("conv_id", expr(f"(place - 1) div {turns_per_part}").alias("part"))
        .agg(turns_agg)
    )
    return single_part.unionByName(stage(multi_part))


def format_preferences(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Build one training example per ``(pair_id, chosen, rejected)`` row.

    Both sides are arrays of ``(role, text)``. Returns ``pair_id``, ``prompt_turns``, ``prompt``,
    and each side's completion and ``_mask``: the ``[start, end)`` code point spans to train on,
    which cover the assistant's texts and their closing markers. ``usable`` is true when both masks
    are non-empty.

    Null conversations and texts are treated as empty, and a null role as ``unknown``. Identical
    conversations go entirely into the prompt. Rows are not deduplicated.
    """
    return _build_examples(
        pairs.select("pair_id", *_normalise_sides(template)),
        _common_prefix_length(),
        template,
    )


def format_preference_parts(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format ``(pair_id, part, chosen, rejected)`` rows like ``format_preferences``.

    Both sides must be split at the same boundaries. Returns one row per part, with the pair's part
    count in ``parts``. Concatenating in ``part`` order gives the prompt and completions of the full
    pair: the prompt ends at the first difference, even if later parts match again. Mask offsets are
    relative to their own row, and only single-part pairs can be ``usable``. A null or negative part
    is treated as part 0, and a row with a null id as a separate pair.
    """
    part = F.col("part")
    normalised = parts.select(
        "pair_id", greatest(part, lit(0)).alias("part"), *_normalise_sides(template)
    )
    joined = join_dimension(
        normalised, stage(_find_divergence_points(normalised)), "pair_id", "left"
    )
    prompt_turns = when(part > F.col("fork"), 0).otherwise(_common_prefix_length())
    is_single_part = isnull("last")
    return (
        _build_examples(joined, prompt_turns, template)
        .withColumn("usable", F.col("usable") & is_single_part)
        .withColumn("parts", when(is_single_part, 1).otherwise(F.col("last") + 1))
        .drop("fork", "last")
    )


def _find_divergence_points(parts: DataFrame) -> DataFrame:
    """Return each multi-part pair's first differing part (``fork``) and its ``last`` part."""
    part = F.col("part")
    bucket = pmod(xxhash64("pair_id"), _ID_BUCKETS)
    multi_part_buckets = [
        row[0] for row in parts.filter(part > 0).select(bucket).distinct().collect()
    ]
    first_diff_part = F.min(when(F.col("chosen") != F.col("rejected"), part))
    # Unlike a semi join, this filter is pushed down to the scan, so other pairs aggregate once.
    return (
        parts.filter(bucket.isin(multi_part_buckets))
        .groupBy("pair_id")
        .agg(first_diff_part.alias("fork"), F.max(part).alias("last"))
        .filter("last > 0")
    )


def _common_prefix_length() -> Column:
    turns_equal = zip_with(*SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected))
    return array_position(array_append(turns_equal, False), False) - 1


def _build_examples(
    pairs: DataFrame, prompt_turns: Column, template: ChatTemplate
) -> DataFrame:
    df = pairs.withColumn("prompt_turns", prompt_turns.cast("int"))
    columns = {
        "prompt": _render_turns(F.slice("chosen", 1, F.col("prompt_turns")), template)
    }
    for side in SIDES:
        completion = F.slice(side, F.col("prompt_turns") + 1, size(side))
        columns |= {
            side: _render_turns(completion, template),
            f"{side}_mask": _mask(completion, template),
        }
    examples = df.select(
        *df.drop(*SIDES).columns, *[col.alias(name) for name, col in columns.items()]
    )
    return examples.withColumn(
        "usable", least(*[size(f"{side}_mask") for side in SIDES]) > 0
    )


def _normalise_sides(template: ChatTemplate) -> list[Column]:
    return [_normalise_turns(F.col(side), template).alias(side) for side in SIDES]


def _normalise_turns(turns: Column, template: ChatTemplate) -> Column:
    return transform(
        coalesce(turns, array()),
        lambda turn: struct(
            coalesce(turn["role"], lit(template.unknown_role)).alias("role"),
            coalesce(turn["text"], lit("")).alias("text"),
        ),
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    header = concat(lit(template.opening), turn["role"], lit(template.separator))
    return concat(header, turn["text"], lit(template.closing))


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    return array_join(transform(turns, lambda turn: _render_turn(turn, template)), "")


def _mask(turns: Column, template: ChatTemplate) -> Column:
    """Compute loss spans from turn lengths, so template markers in a text cannot shift them."""

    def build_span(turn: Column, end: Column) -> Column:
        start = end - length(turn["text"]) - len(template.closing)
        is_trained_role = turn["role"] == template.trained_role
        return when(is_trained_role, struct(start.alias("start"), end.alias("end")))

    ends = running_sums(
        transform(turns, lambda turn: length(_render_turn(turn, template)))
    )
    return array_compact(zip_with(turns, ends, build_span))
