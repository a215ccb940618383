"""Regex-based PII detection and span replacement, using only column expressions.

Offsets are in code points, and end offsets are exclusive. The patterns never backtrack into a run
of characters or start inside one, so matching takes linear time and cannot overflow the stack.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    forall,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from cuadre.llm.expressions import let, running_maxima, running_sums

WORD_CHARACTER = r"[\p{LD}\p{M}]"

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Detector:
    """Detects one kind of PII entity as the leftmost, non-overlapping matches of a Java regex.

    A match rejected by ``accepts`` is dropped and not retried. Matches with equal ``normal_form``
    are the same entity. Texts that do not contain the ``clue`` substring are skipped.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda match: lit(True)
    normal_form: Callable[[Column], Column] = lower
    clue: str = ""

    def mentions(self, text: Column, map_match: Callable[[Column], Column]) -> Column:
        """Apply ``map_match`` to each accepted ``locate_matches`` result and return the array."""
        matches = when(
            text.contains(self.clue), locate_matches(text, self.pattern)
        ).otherwise(array())
        return transform(
            F.filter(matches, lambda match: self.accepts(match["value"])), map_match
        )


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]+", "")


def _is_ip_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(match: Column) -> Column:
    """Check that the match has 13 to 19 digits and a valid Luhn checksum."""

    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        value = digit.cast("int") * (1 + index_from_right % 2)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(split(reverse(_extract_digits(match)), ""), weight_digit)
    passes_luhn = (
        aggregate(values, lit(0), lambda total, value: total + value) % 10 == 0
    )
    return when(length(_extract_digits(match)).between(13, 19), passes_luhn)


def _is_phone_number(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


# Patterns for email and IPv4 addresses, card numbers and international phone numbers.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP_ADDRESS = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9]){12,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

DETECTORS = (
    Detector("email", EMAIL, clue="@"),
    Detector("ip", IP_ADDRESS, _is_ip_address),
    Detector("card", CARD, _is_card_number, _extract_digits),
    Detector("phone", PHONE, _is_phone_number, _extract_digits, clue="+"),
)


def phrases(kind: str, terms: Sequence[str]) -> Detector:
    """Build a case-insensitive detector for whole words or phrases, such as names or diagnoses."""
    if not terms or not all(terms):
        raise ValueError("give at least one wording, and no empty one")
    longest_first = sorted(terms, key=len, reverse=True)
    quoted = "|".join(
        r"\Q" + term.replace(r"\E", r"\E\\E\Q") + r"\E" for term in longest_first
    )
    return Detector(
        kind, rf"(?iu)(?<!{WORD_CHARACTER})(?:{quoted})(?!{WORD_CHARACTER})"
    )


def locate_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``value``, ``start``, ``end`` and the gaps ``before`` and ``after`` it.

    Offsets are running sums of lengths, so each occurrence of a repeated value gets its own offset.
    """

    def add_offsets(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return struct(
                values[i].alias("value"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            )

        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(running_sums(lengths), build_match)

    def locate_if_matched(values: Column) -> Column:
        matches = let(split(text, pattern), lambda gaps: add_offsets(values, gaps))
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_if_matched)


def span(kind: str, match: Column, replacement: Column) -> Column:
    bounds = match["start"].alias("start"), match["end"].alias("end")
    return struct(lit(kind).alias("kind"), *bounds, replacement.alias("replacement"))


def drop_nested_spans(spans: Column) -> Column:
    """Sort spans by offset and drop those contained in another. On equal bounds, keep the first."""

    def filter_nested(sorted_spans: Column) -> Column:
        return let(
            array_prepend(running_maxima(sorted_spans["end"]), 0),
            lambda max_ends: F.filter(
                sorted_spans, lambda s, i: s["end"] > max_ends[i]
            ),
        )

    def add_sort_keys(s: Column, i: Column) -> Column:
        keys = s["start"].alias("start"), (-s["end"]).alias("longest"), i.alias("first")
        return struct(*keys, s.alias("span"))

    return let(sort_array(transform(spans, add_sort_keys))["span"], filter_nested)


def rewrite(text: Column, spans: Column) -> Column:
    """Replace each span of the text with its ``replacement``.

    ``spans`` must be sorted and not nested, as returned by ``drop_nested_spans``. The text is
    sliced as fixed-width UTF-32 to avoid rescanning from the start for every offset.
    """

    def replace_spans(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = substring(
                utf32_bytes, 4 * start + 1, 4 * greatest(end - start, lit(0))
            )
            return decode(concat(lit(_BYTE_ORDER_MARK), chunk), "UTF-32")

        def render_segment(s: Column, i: Column) -> Column:
            prev_end = coalesce(get(spans, i - 1)["end"], lit(0))
            return concat(slice_text(prev_end, s["start"]), s["replacement"])

        suffix = slice_text(element_at(spans, -1)["end"], length(text))
        return concat(array_join(transform(spans, render_segment), ""), suffix)

    return when(size(spans) > 0, let(encode(text, "UTF-32"), replace_spans)).otherwise(
        text
    )
