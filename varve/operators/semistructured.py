"""Flatten JSON documents into rows and columns, with schema inference and evolution."""

import re
from collections.abc import Iterator
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_append,
    col,
    collect_set,
    explode,
    lit,
    schema_of_variant,
    sha1,
    try_element_at,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from varve.functions.payloads import is_object, object_fields
from varve.session import checkpoint

# Column metadata key that stores the path to the column's source JSON field.
FIELD_PATH = "json_field"

_SCALAR_TYPES = {
    "BOOLEAN": BooleanType(),
    "BIGINT": LongType(),
    "DOUBLE": DoubleType(),
    "STRING": StringType(),
}
# Column type for fractional values. It also fits any 64-bit integer.
_FRACTIONAL_TYPE = DecimalType(38, 18)
# Variant types of null, [] and {}, which carry no information for type inference.
_UNTYPED = ["VOID", "ARRAY<VOID>", "OBJECT<>"]


def lateral_flatten(df: DataFrame, variant_col: str) -> DataFrame:
    """Explode ``variant_col`` into one row per array element or object field.

    Adds ``position``, ``field_name`` (null for arrays) and ``element``. Other values yield no rows.
    """
    exploded = df.sparkSession.tvf.variant_explode(col(variant_col).outer())
    return df.lateralJoin(exploded).toDF(
        *df.columns, "position", "field_name", "element"
    )


def _infer_leaf_types(df: DataFrame, variant_col: str) -> Iterator[Row]:
    """Yield the ``path``, variant ``types`` and ``uses`` of each non-object field, at any depth.

    Objects with the same schema give the same result, so only one per schema is exploded. The
    driver collects one row per field, i.e. one per column of the inferred schema.
    """
    objects = df.select(
        array().cast("array<string>").alias("path"), col(variant_col).alias("value")
    ).withColumn("uses", lit(1))
    while True:
        by_schema = objects.groupBy("path", sha1(schema_of_variant("value")))
        exploded = (
            by_schema.agg(
                any_value("value").alias("value"), F.sum("uses").alias("uses")
            )
            .select(
                "path", "uses", explode(object_fields("value")).alias("name", "value")
            )
            .withColumn("path", array_append("path", col("name")))
        )
        # Use a checkpoint because Parquet would coerce the numbers of all fields to one type.
        fields = checkpoint(exploded)
        leaf_type = when(~is_object("value"), schema_of_variant("value"))
        typed = fields.withColumn("type", leaf_type).where(~col("type").isin(_UNTYPED))
        aggregates = collect_set("type").alias("types"), F.sum("uses").alias("uses")
        yield from typed.groupBy("path").agg(*aggregates).collect()
        objects = fields.where(is_object("value"))
        if objects.isEmpty():
            return


def _infer_column_type(variant_type: str) -> DataType:
    """Map a variant type to a lossless column type, falling back to a JSON string."""
    if array_match := re.fullmatch("ARRAY<(.*)>", variant_type):
        # An array of doubles may contain integers that would lose precision as doubles.
        is_supported = re.fullmatch(r"BOOLEAN|BIGINT|STRING|DECIMAL\S*", array_match[1])
        return (
            ArrayType(_infer_column_type(array_match[1]))
            if is_supported
            else StringType()
        )
    if decimal_match := re.fullmatch(r"DECIMAL\((\d+),(\d+)\)", variant_type):
        precision, scale = map(int, decimal_match.groups())
        max_int_digits = _FRACTIONAL_TYPE.precision - _FRACTIONAL_TYPE.scale
        return (
            _FRACTIONAL_TYPE
            if scale <= _FRACTIONAL_TYPE.scale and precision - scale <= max_int_digits
            else StringType()
        )
    return _SCALAR_TYPES.get(variant_type, StringType())


def wider_type(first: DataType, second: DataType) -> DataType:
    """Return the narrowest lossless common type of the two, falling back to string."""
    if first == second:
        return first
    if isinstance(first, ArrayType) and isinstance(second, ArrayType):
        return ArrayType(wider_type(first.elementType, second.elementType))
    return (
        _FRACTIONAL_TYPE
        if {first, second} == {LongType(), _FRACTIONAL_TYPE}
        else StringType()
    )


def _unique_column_name(path: list[str], used_names: set[str]) -> str:
    """Return an unused snake_case name. JSON fields can differ by case alone; columns cannot."""
    words = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", "_".join(path))
    name = re.sub(r"[^a-z0-9]+", "_", words.lower()).strip("_") or "field"
    candidates = (f"{name}_{suffix}" for suffix in count(2))
    return (
        next(c for c in candidates if c not in used_names)
        if name in used_names
        else name
    )


def widen_schema(schema: StructType, df: DataFrame, variant_col: str) -> StructType:
    """Evolve ``schema`` by adding or widening columns to fit every field in ``variant_col``.

    Existing columns keep their names and positions. New fields are appended most frequent first.
    """
    leaves = sorted(
        _infer_leaf_types(df, variant_col), key=lambda leaf: (-leaf.uses, leaf.path)
    )
    static_fields = [field for field in schema if FIELD_PATH not in field.metadata]
    json_fields = {
        tuple(f.metadata[FIELD_PATH]): f for f in schema if FIELD_PATH in f.metadata
    }
    used_names = set(schema.names)
    for path, types, _ in leaves:
        data_type = reduce(wider_type, map(_infer_column_type, types))
        if existing := json_fields.get(tuple(path)):
            name = existing.name
            data_type = wider_type(existing.dataType, data_type)
        else:
            used_names.add(name := _unique_column_name(path, used_names))
        json_fields[tuple(path)] = StructField(
            name, data_type, metadata={FIELD_PATH: path}
        )
    return StructType([*static_fields, *json_fields.values()])


def extract_fields(df: DataFrame, variant_col: str, schema: StructType) -> DataFrame:
    """Extract JSON fields into a :func:`widen_schema` schema, taking other columns from ``df``."""

    def build_column(field: StructField) -> Column:
        if FIELD_PATH not in field.metadata:
            return col(field.name)
        top_level, *nested = field.metadata[FIELD_PATH]
        value = try_element_at("_fields", lit(top_level))
        for name in nested:
            value = try_element_at(object_fields(value), lit(name))
        typed = try_variant_get(value, "$", field.dataType.simpleString())
        return typed.alias(field.name, metadata=field.metadata)

    return df.withColumn("_fields", object_fields(variant_col)).select(
        *map(build_column, schema)
    )
