"""Validate string columns and cast them to the types declared in a table's schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    char_length,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    isnotnull,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import DateType, StringType, StructField, StructType, VarcharType

from varve.functions.dates import parse_iso_date


def storage_schema(schema: StructType) -> StructType:
    """Replace varchar fields with strings, since DataFrames do not support length limits."""
    return StructType(
        [
            (
                StructField(field.name, StringType())
                if isinstance(field.dataType, VarcharType)
                else field
            )
            for field in schema
        ]
    )


def _try_cast_field(field: StructField) -> Column:
    raw = col(field.name)
    if isinstance(field.dataType, (VarcharType, StringType)):
        return raw
    if isinstance(field.dataType, DateType):
        return parse_iso_date(raw)
    return raw.try_cast(field.dataType)


def _validation_error(field: StructField) -> Column:
    """Return an error code if the value is invalid for its type, else null. Nulls are valid."""
    raw = col(field.name)
    if isinstance(field.dataType, VarcharType):
        return when(char_length(raw) > field.dataType.length, "too_long")
    return when(
        raw.isNotNull() & _try_cast_field(field).isNull(),
        f"bad_{field.dataType.typeName()}",
    )


def first_validation_error(schema: StructType) -> Column:
    """A row's leftmost fault, such as ``travel_date: bad_date``, or null if the row is sound."""
    return coalesce(
        *(concat(lit(f"{field.name}: "), _validation_error(field)) for field in schema)
    )


def field_faults(df: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per invalid field, adding ``column_name``, ``reason`` and ``field_text``."""
    checks = [
        struct(
            lit(field.name).alias("column_name"),
            _validation_error(field).alias("reason"),
            col(field.name).alias("field_text"),
        )
        for field in schema
    ]
    invalid_rows = df.where(first_validation_error(schema).isNotNull())
    return invalid_rows.select("*", inline(array(*checks))).where(isnotnull("reason"))


def try_coerce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to ``schema`` unvalidated. Check :func:`first_validation_error` first."""
    return df.withColumns({field.name: _try_cast_field(field) for field in schema})


def coerce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to their types in ``schema``. An invalid value fails the job."""

    def cast_or_raise(field: StructField) -> Column:
        error = _validation_error(field)
        message = concat_ws(": ", lit(field.name), error, field.name)
        return when(error.isNull(), _try_cast_field(field)).otherwise(
            raise_error(message)
        )

    return df.withColumns({field.name: cast_or_raise(field) for field in schema})
