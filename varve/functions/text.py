"""String matching, parsing and formatting helpers."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, trim, when

from varve.functions.compare import as_column

_WILDCARDS = {"*": "(?s:.*)", "?": "(?s:.)"}
_INTEGER = " *[+-]?[0-9]+ *"
_SHORT_INTEGER = " *[+-]?0*[0-9]{1,19} *"


def full_match(text: Column | str, regex: str) -> Column:
    """Return whether the entire string matches a regular expression."""
    return as_column(text).rlike(rf"\A(?:{regex})\z")


def glob_match(name: Column | str, pattern: str) -> Column:
    """Return whether a name matches a case-sensitive glob with ``*`` and ``?`` wildcards."""
    return full_match(
        name, "".join(_WILDCARDS.get(char) or re.escape(char) for char in pattern)
    )


def prefix_match(name: Column | str, pattern: str) -> Column:
    """Return whether a name starts with the pattern up to its first ``*``, ignoring case."""
    return lower(name).startswith(pattern.partition("*")[0].lower())


def is_integer_text(text: Column | str) -> Column:
    """Return whether the text is ASCII digits with an optional sign and surrounding spaces."""
    return full_match(text, _INTEGER)


def integer_value(text: Column | str) -> Column:
    """Cast text to ``bigint``; null if it fails :func:`is_integer_text` or overflows 64 bits."""
    # Failed casts throw costly exceptions inside Spark, so only cast values that fit.
    number = when(full_match(text, _SHORT_INTEGER), trim(text).cast("decimal(19,0)"))
    return when(number.between(-(2**63), 2**63 - 1), number.cast("bigint"))


def parse_integer(value: int | str) -> int:
    """Parse a parameter in the :func:`is_integer_text` format, or raise ``ValueError``."""
    if not re.fullmatch(_INTEGER, str(value)):
        raise ValueError(f"not an integer: {value!r}")
    return int(value)


def format_line(template: str, *values: Column | str) -> Column:
    """Fill a template's ``{}`` placeholders with values. Returns null if any value is null."""
    prefix, *literals = template.split("{}")
    parts = [lit(prefix)]
    for value, literal in zip(values, literals, strict=True):
        parts += [as_column(value).cast("string"), lit(literal)]
    return concat(*parts)
