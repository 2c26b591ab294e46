"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each n-gram of ``gram`` tokens gets a rolling hash, and the minimum of every ``window`` consecutive
hashes is added to the fingerprint, taking the rightmost on a tie. Two texts that share
``gram + window - 1`` consecutive tokens therefore share a hash, whose positions locate the match.
Everything here is a per-row column expression, so fingerprinting needs no shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat_ws,
    greatest,
    least,
    lit,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from varve.llm.columns import let

NGRAM_SIZE = 5
WINDOW_SIZE = 8

# A word, or one character of the East Asian scripts that are written without spaces.
_TOKEN_PATTERN = r"[^\x09-\x0D\x20\u2E80-\u9FFF]+|[\u2E80-\u9FFF]"
_LOW_32_BITS_MASK = 2**32 - 1


def fingerprint_documents(
    docs: DataFrame, gram: int = NGRAM_SIZE, window: int = WINDOW_SIZE
) -> DataFrame:
    """Add or replace the ``fingerprint`` column by applying :func:`winnow` to each ``text``."""
    return docs.withColumn("fingerprint", winnow(col("text"), gram, window))


def winnow(text: Column, gram: int = NGRAM_SIZE, window: int = WINDOW_SIZE) -> Column:
    """Compute a text's fingerprint: an array of ``hash`` and token ``position``, in text order.

    Whitespace differences are ignored. A text shorter than an n-gram or a window has one entry,
    and a null or blank text has none.
    """
    if gram < 1 or window < 1:
        raise ValueError("a gram and a window must each hold at least one item")
    tokens = regexp_extract_all(coalesce(text, lit("")), lit(_TOKEN_PATTERN), 0)
    hashes = _reduce_sliding_windows(
        transform(tokens, lambda token: xxhash64(token)), gram, _extend_rolling_hash
    )
    return let(hashes, lambda bound_hashes: _window_minima(bound_hashes, window))


def likeness(first: Column, second: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    first_hashes = first["hash"]
    second_hashes = second["hash"]
    intersection_size = F.size(array_intersect(first_hashes, second_hashes))
    union_size = F.size(array_union(first_hashes, second_hashes))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def matches(first: Column, second: Column) -> Column:
    """Return the entries of ``first`` whose hash is also in ``second``, locating the shared text."""
    return let(
        array_intersect(first["hash"], second["hash"]),
        lambda shared_hashes: F.filter(
            first, lambda entry: array_contains(shared_hashes, entry["hash"])
        ),
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``HASH@position`` entries, with hashes in hex."""
    entries = transform(
        fingerprint,
        lambda entry: concat_ws("@", F.hex(entry["hash"]), entry["position"]),
    )
    return array_join(entries, " ")


def _extend_rolling_hash(earlier: Column, later: Column, later_tokens: int) -> Column:
    """Extend a cyclic polynomial hash: rotate it one bit per added token, then XOR in their hash."""
    shift = later_tokens % 64
    rotated = shiftleft(earlier, shift).bitwiseOR(
        shiftrightunsigned(earlier, 64 - shift)
    )
    return rotated.bitwiseXOR(coalesce(later, lit(0)))


def _window_minima(hashes: Column, window: int) -> Column:
    """Select each window's minimum hash by its upper 32 bits, taking the rightmost on a tie."""
    sort_keys = transform(
        hashes, lambda value, position: value.bitwiseOR(_LOW_32_BITS_MASK) - position
    )
    minima = array_distinct(
        _reduce_sliding_windows(
            sort_keys, window, lambda left, right, _: least(left, right)
        )
    )
    positions = transform(
        minima,
        lambda key: (_LOW_32_BITS_MASK - key.bitwiseAND(_LOW_32_BITS_MASK)).cast("int"),
    )
    return transform(
        positions,
        lambda position: struct(
            hashes[position].alias("hash"), position.alias("position")
        ),
    )


def _reduce_sliding_windows(
    values: Column, width: int, combine: Callable[[Column, Column, int], Column]
) -> Column:
    """Reduce each sliding window of ``width`` values, or the whole array if it is shorter.

    Spark has no linear-time scan over an array, so each window is combined from two windows of
    half its width, which takes about ``log2(width)`` passes. ``combine`` receives the two partial
    results and the second one's width; past the end of the array the second result is null.
    """

    def extend_windows(
        left_windows: Column, left_width: int, right_windows: Column, right_width: int
    ) -> Column:
        shifted = F.slice(right_windows, left_width + 1, F.size(right_windows))
        return zip_with(
            left_windows, shifted, lambda left, right: combine(left, right, right_width)
        )

    def reduce_windows(items: Column, size: int) -> Column:
        if size == 1:
            return items
        if size % 2:
            return extend_windows(reduce_windows(items, size - 1), size - 1, items, 1)
        half = size // 2
        return let(
            reduce_windows(items, half),
            lambda halves: extend_windows(halves, half, halves, half),
        )

    def reduce_full_windows(items: Column) -> Column:
        return F.slice(
            reduce_windows(items, width), 1, greatest(F.size(items) - width + 1, lit(1))
        )

    return let(values, reduce_full_windows)
