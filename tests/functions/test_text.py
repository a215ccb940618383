import pytest
from pyspark.sql.functions import lit

from cuadre.functions.columns import clamp, decode
from cuadre.functions.text import empty_as_null, joined, text_after, title_case
from tests.support.session import configured


@pytest.mark.parametrize("icu", ["true", "false"])
def test_title_case_treats_non_alphanumerics_as_word_boundaries(
    spark, assert_maps, icu
):
    # Synthetic names; the replacement character represents an accented letter corrupted on import.
    cases = {
        "o'HIGGINS": "O'Higgins",
        "díaz-ñÚÑEZ": "Díaz-Ñúñez",
        "av.sur 3RA/b": "Av.Sur 3ra/B",
        "  ana   maría ": "  Ana   María ",
        "a - b-- c": "A - B-- C",
        "mu�oz": "Mu�Oz",
        "uno\ndos\n": "Uno\nDos\n",
        "$1 \\x": "$1 \\X",
        "": "",
        None: None,
    }
    with configured(spark, {"spark.sql.icu.caseMappings.enabled": icu}):
        assert_maps(title_case, "string", cases)


def test_joined_keeps_separator_for_missing_part(assert_maps):
    cases = {"b": "a b c", "": "a  c", None: "a  c"}
    assert_maps(lambda middle: joined(lit("a"), middle, lit("c")), "string", cases)


def test_only_empty_string_becomes_null(assert_maps):
    assert_maps(empty_as_null, "string", {"": None, " ": " ", None: None})


def test_text_after_splits_on_first_delimiter(assert_maps):
    cases = {"a@b@c": "b@c", "@b": "b", "a@": "", "a": None, None: None}
    assert_maps(lambda text: text_after(text, "@"), "string", cases)


def test_decode_returns_default_for_unknown_codes(assert_maps):
    assert_maps(
        lambda code: decode(code, {1: "one"}, "?"), "int", {1: "one", 2: "?", None: "?"}
    )


def test_clamp_limits_values_to_range(assert_maps):
    assert_maps(lambda day: clamp(day, 1, 30), "int", {-4: 1, 7: 7, 31: 30, None: 1})
