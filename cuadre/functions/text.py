"""String helpers for manually entered names and addresses. Input is never trimmed."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    initcap,
    instr,
    lit,
    nullif,
    regexp_replace,
    substr,
    when,
)

from cuadre.functions.columns import ColumnOrName, as_column

_PLAIN_WORDS_PATTERN = r"\A[\p{L}\p{N} ]*+\z"
_WORD_BREAK_PATTERN = r"([^\p{L}\p{N} ])"


def empty_as_null(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def joined(*parts: ColumnOrName, separator: str = " ") -> Column:
    """Concatenate the parts, treating nulls as empty strings so their separators are kept."""
    return array_join(array(*parts), separator, "")


def title_case(text: ColumnOrName) -> Column:
    """Convert to title case, treating each alphanumeric sequence as a word.

    Spark's ``initcap`` only treats spaces as word boundaries, so a space is temporarily inserted
    after each non-space delimiter: ``o'higgins`` becomes ``O'Higgins``.
    """
    spaced_text = regexp_replace(text, _WORD_BREAK_PATTERN, "$1 ")
    title_cased = regexp_replace(initcap(spaced_text), _WORD_BREAK_PATTERN + " ", "$1")
    return when(as_column(text).rlike(_PLAIN_WORDS_PATTERN), initcap(text)).otherwise(
        title_cased
    )


def full_name(*parts: ColumnOrName) -> Column:
    """Join name parts with spaces and convert to title case."""
    return title_case(joined(*parts))


def text_after(text: ColumnOrName, delimiter: str) -> Column:
    """Return the substring after the first ``delimiter``, or null if it is not found."""
    text = as_column(text)
    position = instr(text, delimiter)
    return when(position > 0, substr(text, position + len(delimiter)))
