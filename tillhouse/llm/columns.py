"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(name), lit(""))


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def text_digest() -> Column:
    """Hash `text` to distinguish rows with a null or duplicate `doc_id`."""
    return xxhash64(text_or_empty())


def tokenize_words(text: Column) -> Column:
    """Split text into an array of words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def pack_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark re-evaluates an expression for each element when an array function's lambda references it.
    """
    return transform(array(value), lambda x: body(x))[0]
