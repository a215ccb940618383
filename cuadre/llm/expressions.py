"""Column expressions for text and arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    array_repeat,
    call_function,
    coalesce,
    concat,
    greatest,
    lit,
    make_valid_utf8,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)


def valid_utf8_text() -> Column:
    """Return the ``text`` column with malformed UTF-8 replaced and nulls as empty strings."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def inclusive_range(first: Column, last: Column) -> Column:
    """Return the integers from ``first`` through ``last``, or an empty array if ``last < first``."""
    return when(first <= last, sequence(first, last)).otherwise(array())


def running_sums(numbers: Column) -> Column:
    """Return the cumulative sum of an array."""
    return _prefix_scan(numbers, lambda current, previous: current + previous)


def running_maxima(numbers: Column) -> Column:
    """Return the cumulative maximum of an array, with a lower bound of 0."""
    return _prefix_scan(numbers, lambda current, previous: greatest(current, previous))


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute a prefix scan in O(log n) steps, each combining the array with a shifted copy."""

    def scan_step(acc: Column, step: Column) -> Column:
        zeros = array_repeat(lit(0), call_function("shiftleft", lit(1), step))
        return zip_with(acc, F.slice(concat(zeros, acc), 1, size(acc)), combine)

    def scan(values: Column) -> Column:
        return aggregate(
            inclusive_range(lit(0), F.length(F.bin(size(values))) - 1),
            values,
            scan_step,
        )

    return let(numbers.cast("array<int>"), scan)


def alphanumeric_words(lowercase_text: Column) -> Column:
    """Split text into runs of letters and digits, dropping punctuation, markup and whitespace."""
    return array_remove(split(lowercase_text, r"\P{LD}+"), "")


def shingle_starts(words: Column, length: int) -> Column:
    """Return the start index of each ``length``-word shingle; empty if there are too few words."""
    return inclusive_range(lit(0), size(words) - length)


def shingle_hash_at(words: Column, start: Column, length: int) -> Column:
    """Return a 64-bit hash of the ``length``-word shingle at ``start``.

    On exploded start indices this uses codegen and is several times faster than inside a lambda.
    """
    return xxhash64(
        words[start], *[words[start + offset] for offset in range(1, length)]
    )


def shingle_hashes(words: Column, length: int) -> Column:
    """Return the hash of each ``length``-word shingle, in order."""
    return let(
        words,
        lambda tokens: transform(
            shingle_starts(tokens, length),
            lambda start: shingle_hash_at(tokens, start, length),
        ),
    )
