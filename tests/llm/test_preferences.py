"""All chat turns in this module are synthetic test data."""

import random
from itertools import takewhile

import pytest
from pyspark.sql.functions import lit

from cuadre.llm.preferences import (
    SIDES,
    ChatTemplate,
    format_preference_parts,
    format_preferences,
    group_turns,
)
from cuadre.operators.rows import create_local_df
from tests.support.plans import get_formatted_plan
from tests.support.session import NO_BROADCAST_CONF, configured

TURNS_TYPE = "array<struct<role: string, text: string>>"
PARTS_SCHEMA = f"pair_id int, part int, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}"
TURN_SCHEMA = "conv_id int, turn int, role string, text string"
BRACKET_TEMPLATE = ChatTemplate(opening="[", separator="]", closing=";")
ASK = ("user", "2+2? 🙂")
MORE = ("user", "Sure?")


def make_assistant_turn(text):
    return ("assistant", text)


def format_pairs(spark, *pairs):
    pairs_df = spark.createDataFrame(
        [(7, *pair) for pair in pairs],
        f"pair_id int, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}",
    ).coalesce(1)
    return format_preferences(
        pairs_df.withColumn("prompt_turns", lit("extra")), BRACKET_TEMPLATE
    )


def extract_loss_spans(example, side):
    return [example[side][start:end] for start, end in example[f"{side}_mask"]]


def test_common_prefix_becomes_prompt_and_loss_mask_covers_only_responses(spark):
    prefix = [("system", "Be brief."), ASK, make_assistant_turn("Hm."), MORE]
    examples_df = format_pairs(
        spark,
        (
            [*prefix, make_assistant_turn("4 🙂"), MORE, make_assistant_turn("Yes.")],
            [*prefix, make_assistant_turn("5")],
        ),
    )
    (example,) = examples_df.collect()
    assert (
        example.prompt == "[system]Be brief.;[user]2+2? 🙂;[assistant]Hm.;[user]Sure?;"
    )
    assert example.chosen == "[assistant]4 🙂;[user]Sure?;[assistant]Yes.;"
    assert (
        extract_loss_spans(example, "chosen"),
        extract_loss_spans(example, "rejected"),
    ) == (["4 🙂;", "Yes.;"], ["5;"])
    assert (example.prompt_turns, example.usable) == (4, True)
    assert "EvalPython" not in get_formatted_plan(examples_df)


def test_prompt_ends_at_first_role_or_text_mismatch(spark):
    examples = format_pairs(
        spark,
        ([ASK, make_assistant_turn("4"), MORE], [ASK, make_assistant_turn("44"), MORE]),
        ([ASK, make_assistant_turn("4")], [ASK, ("user", "4")]),
        ([MORE, make_assistant_turn("4")], [ASK, make_assistant_turn("4")]),
        ([ASK, make_assistant_turn("4")], [ASK]),
        ([ASK, make_assistant_turn("4")], [ASK, make_assistant_turn("4")]),
    ).collect()
    assert [example.prompt_turns for example in examples] == [1, 1, 0, 1, 2]
    assert [example.usable for example in examples] == [True, False, True, False, False]


def test_template_delimiters_in_text_do_not_shift_loss_mask(spark):
    long_text = "x" * 200_000
    chosen = [("user", ";[assistant]no;"), make_assistant_turn(long_text)]
    (example,) = format_pairs(spark, (chosen, [make_assistant_turn("")])).collect()
    assert (
        extract_loss_spans(example, "chosen"),
        extract_loss_spans(example, "rejected"),
    ) == ([f"{long_text};"], [";"])


def test_loss_mask_covers_every_response_in_long_conversation(spark):
    chosen = [
        turn for n in range(20_000) for turn in (MORE, make_assistant_turn(str(n)))
    ]
    (example,) = format_pairs(spark, (chosen, chosen[:3])).collect()
    assert extract_loss_spans(example, "chosen") == [f"{n};" for n in range(1, 20_000)]


def test_formatting_handles_nulls_and_empty_input(spark):
    examples_df = format_pairs(
        spark,
        (None, []),
        ([(None, None), None], [("unknown", ""), make_assistant_turn(None)]),
    )
    assert [
        (e.prompt, e.chosen, e.rejected, e.usable) for e in examples_df.collect()
    ] == [
        ("", "", "", False),
        ("[unknown];", "[unknown];", "[assistant];", False),
    ]
    assert format_pairs(spark).collect() == []


def test_group_turns_sorts_and_deduplicates(spark):
    rows = [
        (1, 2, "user", "c"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, None, None, None),
    ]
    turns_df = create_local_df(
        spark, [*rows, *rows, (None, 0, "user", "lost")], TURN_SCHEMA
    )
    (conversation,) = group_turns(turns_df).collect()
    assert [turn.text for turn in conversation.turns] == [None, "a", "b", "c"]


def test_group_turns_splits_long_conversation_into_bounded_parts(spark):
    turns_df = create_local_df(
        spark, [(1, n, "user", str(n)) for n in range(-1, 10)], TURN_SCHEMA
    )
    conflicting_df = turns_df.withColumn("part", lit("extra"))
    parts = sorted(group_turns(conflicting_df, turns_per_part=4).collect())
    assert [[int(turn.text) for turn in part.turns] for part in parts] == [
        [-1, 0, 1, 2],
        [3, 4, 5, 6],
        [7, 8, 9],
    ]


def test_parts_are_split_by_turn_count_not_turn_number(spark):
    turn_numbers = [(0, 1), (1023, 1024), (0, 2000)]
    rows = [
        (n, t, *turn)
        for n, ts in enumerate(turn_numbers)
        for t, turn in zip(ts, (ASK, MORE))
    ]
    null_turn_rows = [(9, None, "user", str(n)) for n in range(7)]
    result_df = group_turns(
        create_local_df(spark, rows * 3 + null_turn_rows, TURN_SCHEMA), turns_per_part=4
    )
    assert sorted(
        (row.conv_id, row.part, len(row.turns)) for row in result_df.collect()
    ) == [
        *[(n, 0, 2) for n in range(3)],
        (9, 0, 4),
        (9, 1, 3),
    ]


def test_formatting_matches_reference_on_random_pairs(spark):
    rng = random.Random(0)
    turns = [ASK, make_assistant_turn("4"), make_assistant_turn("")]
    pairs = [
        [rng.choices(turns, k=rng.randrange(5)) for _ in SIDES] for _ in range(300)
    ]
    for pair, example in zip(pairs, format_pairs(spark, *pairs).collect(), strict=True):
        prefix_len = len(
            list(takewhile(lambda turn_pair: turn_pair[0] == turn_pair[1], zip(*pair)))
        )
        for side, side_turns in zip(SIDES, pair):
            rendered = [f"[{role}]{text};" for role, text in side_turns]
            assert example.prompt == "".join(rendered[:prefix_len])
            assert example[side] == "".join(rendered[prefix_len:])
            responses = [
                f"{text};"
                for role, text in side_turns[prefix_len:]
                if role == "assistant"
            ]
            assert extract_loss_spans(example, side) == responses


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_concatenated_parts_match_unsplit_example(spark, settings):
    chosen = [turn for n in range(5) for turn in (MORE, make_assistant_turn(str(n)))]
    variants = [
        [*chosen[:n], make_assistant_turn("other"), *chosen[n + 1 :]] for n in range(10)
    ]
    pairs = [
        (chosen, rejected) for rejected in (*variants, *(chosen[:n] for n in range(11)))
    ]
    rows = [
        (pair_id, part, *[side[3 * part : 3 * part + 3] for side in pair])
        for pair_id, pair in enumerate(pairs)
        for part in range(4)
    ]
    with configured(spark, settings):
        results = sorted(
            format_preference_parts(
                spark.createDataFrame(rows, PARTS_SCHEMA), BRACKET_TEMPLATE
            ).collect()
        )
    for pair_id, expected in enumerate(format_pairs(spark, *pairs).collect()):
        parts = [part for part in results if part.pair_id == pair_id]
        assert sum(part.prompt_turns for part in parts) == expected.prompt_turns
        assert [(part.parts, part.usable) for part in parts] == [(4, False)] * 4
        for column in ("prompt", *SIDES):
            assert "".join(part[column] for part in parts) == expected[column]
        for side in SIDES:
            assert [
                text for part in parts for text in extract_loss_spans(part, side)
            ] == extract_loss_spans(expected, side)


def test_part_formatting_handles_nulls_duplicates_and_empty_input(spark):
    matching = ([MORE], [MORE])
    mismatched = ([MORE], None)
    rows = [(1, None, *mismatched), (1, 1, *matching), (1, 1, *matching)]
    parts_df = spark.createDataFrame(
        [*rows, (None, 0, *mismatched), (None, 1, *matching)], PARTS_SCHEMA
    ).coalesce(1)
    results = format_preference_parts(
        parts_df.withColumn("fork", lit("extra"))
    ).collect()
    expected = [(1, 0, 0), (1, 1, 0), (1, 1, 0), (None, 0, 0), (None, 1, 1)]
    assert sorted((row[:3] for row in results), key=str) == expected
    assert format_preference_parts(parts_df.limit(0)).collect() == []
