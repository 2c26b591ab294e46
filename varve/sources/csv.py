"""Parsing of CSV deliveries, with fields mapped to a declared schema by position.

Files are read as text lines, and only the required fields are extracted. Spark's built-in CSV
reader is not used because it treats the first non-blank line as the header, does not preserve the
raw line for the quarantine, and fails on lines with too many fields.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    substring,
    transform,
    trim,
    when,
)

from varve.functions.text import full_match
from varve.sources.deliveries import read_matching_files, mark_headers


@dataclass(frozen=True)
class CsvFormat:
    """CSV dialect options. If ``quote`` is None, quotes are treated as literal data."""

    separator: str = ","
    quote: str | None = None
    header_lines: int = 1

    def __post_init__(self) -> None:
        special_chars = (
            [self.separator] if self.quote is None else [self.separator, self.quote]
        )
        if (
            any(len(char) != 1 for char in special_chars)
            or self.separator == self.quote
        ):
            raise ValueError(
                "the separator and the quote must be two different single characters"
            )

    def is_well_formed(self, line: Column | str) -> Column:
        """Return whether every field either has no quotes or is quoted with inner quotes doubled."""
        if self.quote is None:
            return lit(True)
        separator = re.escape(self.separator)
        field_pattern = (
            f"(?:{self._enclosed()}|[^{re.escape(self.quote)}{separator}]*+)"
        )
        return full_match(line, f"{field_pattern}(?:{separator}{field_pattern})*+\r?")

    def split(self, record: Column, num_fields: int) -> Column:
        """Split a record into an array that starts with its first ``num_fields`` fields, unquoted."""
        separator = re.escape(self.separator)
        if self.quote is None:
            return F.split(record, separator, num_fields + 1)

        def unquote(field: Column) -> Column:
            inner = substring(field, 2, length(field) - 2)
            unescaped = replace(inner, lit(2 * self.quote), lit(self.quote))
            return when(full_match(field, self._enclosed()), unescaped).otherwise(field)

        field_pattern = f"({self._enclosed()}|[^{separator}]*+){separator}"
        terminated_record = concat(record, lit(self.separator))
        leading_fields = regexp_extract(
            terminated_record, rf"\A(?:{field_pattern}){{0,{num_fields}}}", 0
        )
        return transform(
            regexp_extract_all(leading_fields, lit(field_pattern), 1), unquote
        )

    def _enclosed(self) -> str:
        quote = re.escape(self.quote)
        return f"{quote}(?:[^{quote}]++|{quote}{quote})*+{quote}"


UNQUOTED = CsvFormat()


def _strip_carriage_return() -> Column:
    """Strip the trailing carriage return that a CRLF line ending leaves in ``line_text``."""
    return rtrim("line_text", lit("\r"))


def is_blank() -> Column:
    """Return whether ``line_text`` is empty or contains only spaces."""
    return trim(_strip_carriage_return()) == ""


def parse_csv_fields(
    lines_df: DataFrame, columns: Sequence[str], csv_format: CsvFormat = UNQUOTED
) -> DataFrame:
    """Add the fields of ``line_text`` as untrimmed string ``columns``.

    Empty and missing fields become null, and extra fields are ignored.
    """
    # A generator blocks predicate pushdown, which would make each later filter split the line again.
    split_once = explode(
        array(csv_format.split(_strip_carriage_return(), len(columns)))
    )
    fields = (
        expr(f"nullif(get(_fields, {index}), '')") for index in range(len(columns))
    )
    aliased_fields = (field.alias(name) for field, name in zip(fields, columns))
    return lines_df.withColumn("_fields", split_once).select(
        *lines_df.columns, *aliased_fields
    )


def mark_data_lines(lines_df: DataFrame, csv_format: CsvFormat = UNQUOTED) -> DataFrame:
    """Add ``is_data``, true for non-blank lines after the header, which is identified by position."""
    flagged_df = mark_headers(lines_df, csv_format.header_lines)
    return flagged_df.withColumn("is_data", ~col("is_header") & ~is_blank()).drop(
        "is_header"
    )


def parse_csv_rows(
    lines_df: DataFrame, columns: Sequence[str], csv_format: CsvFormat = UNQUOTED
) -> DataFrame:
    """Drop header and blank lines, and parse the rest into string columns."""
    data_df = mark_data_lines(lines_df, csv_format).where("is_data").drop("is_data")
    return parse_csv_fields(data_df, columns, csv_format)


def read_csv(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    csv_format: CsvFormat = UNQUOTED,
    glob: str = "*",
    regex: str | None = None,
) -> DataFrame:
    """Read the data lines of a folder's plain and compressed CSV files into string columns."""
    return parse_csv_rows(
        read_matching_files(spark, folder, glob, regex), columns, csv_format
    )
