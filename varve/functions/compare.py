"""Row comparison and ordering expressions.

History tables sort nulls as the largest values, the reverse of Spark's default, and break all
ties so that reruns are deterministic.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    inline,
    isnull,
    lit,
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def expand_struct_once(struct: Column | str) -> Column:
    """Expand an expensive struct expression into columns, evaluating it only once.

    The generator blocks predicate pushdown, which would re-evaluate the struct for each filter.
    """
    return inline(array(struct))


def any_null(columns: Sequence[str]) -> Column:
    """Return whether any of the columns is null."""
    return reduce(operator.or_, map(isnull, columns))


def any_changed(
    new: Column | DataFrame,
    old: Column | DataFrame,
    columns: Sequence[str],
    null_safe: bool = True,
) -> Column:
    """Return whether two rows, given as structs or join sides, differ in any of ``columns``.

    With ``null_safe=False`` this uses SQL's ``<>``, so changes to or from null are not detected.
    """
    if null_safe:
        differences = [~new[name].eqNullSafe(old[name]) for name in columns]
    else:
        differences = [new[name] != old[name] for name in columns]
    return coalesce(reduce(operator.or_, differences), lit(False))


def total_order(
    order_by: Sequence[str], columns: Sequence[str], keys: Sequence[str]
) -> list[str]:
    """Return ``order_by`` plus the remaining non-key ``columns``, in order, as tiebreakers."""
    return [*order_by, *(name for name in columns if name not in (*order_by, *keys))]


def nulls_last(columns: Sequence[Column | str]) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [asc_nulls_last(column) for column in columns]


def sort_key(columns: Sequence[str]) -> Column:
    """Build a struct that sorts like :func:`nulls_last` and exposes each column by name."""
    fields = (f"`{name}` IS NULL AS `_no_{name}`, `{name}`" for name in columns)
    return expr(f"struct({', '.join(fields)})")
