"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    min_by,
    shiftrightunsigned,
    struct,
    transform,
    translate,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that identifies a corpus row even with null or duplicate ids. See ``document_key``.
DOCUMENT_KEY = ("doc_order", "text_hash")
_NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def doc_order() -> Column:
    """Return ``doc_id`` as a non-null numeric sort key. Null ids sort last."""
    return coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL)).alias(
        "doc_order"
    )


def text_hash() -> Column:
    """Hash ``text`` to 64 bits. Fewer bits would risk collisions when many texts share an id."""
    return xxhash64(text_or_empty()).alias("text_hash")


def document_key() -> list[Column]:
    """Return the join key that matches a result to the exact text it was computed from."""
    return [doc_order(), text_hash()]


def packed() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unpack_columns(names: Iterable[str]) -> list[Column]:
    """Extract the named columns from the :func:`packed` struct."""
    return [col("row")[name].alias(name) for name in names]


def pick_packed_row() -> Column:
    """Aggregate :func:`packed` rows with the same text by picking one deterministically."""
    return min_by("row", col("row").dropFields("text").cast("string")).alias("row")


def null_safe_key(name: str) -> Column:
    """Wrap a column in a struct for use as a null-safe join key."""
    return struct(name)


def uniform(*keys: Column) -> Column:
    """Hash ``keys`` to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    Spark does not eliminate common subexpressions inside the lambdas of array functions.
    """
    return transform(array(value), lambda x: body(x))[0]
