"""Read and write text logs and JSON Lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, struct
from pyspark.sql.types import StructField, StructType

from varve.functions.payloads import serialize_payload


def append_text(lines_df: DataFrame, path: str) -> None:
    """Append a column of lines to a log directory as UTF-8 with CRLF line endings."""
    lines_df.write.mode("append").text(path, lineSep="\r\n")


def read_text(spark: SparkSession, path: str, whole: bool = False) -> DataFrame:
    """Read text into ``line_text``: one row per line (CRLF, LF or CR), or per file if ``whole``."""
    return spark.read.text(path, wholetext=whole, recursiveFileLookup=True).toDF(
        "line_text"
    )


def to_json_records(df: DataFrame) -> DataFrame:
    """Serialize each row to a ``json_record`` keyed by uppercase column name, including nulls."""
    fields = [col(name).alias(name.upper()) for name in df.columns]
    return df.select(serialize_payload(struct(*fields)).alias("json_record"))


def read_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read :func:`to_json_records` output into the ``schema`` columns and the raw ``json_record``."""
    json_schema = StructType(
        [StructField(field.name.upper(), field.dataType) for field in schema]
    )
    lines_df = spark.read.text(path, lineSep="\n")
    parsed_df = lines_df.select(
        from_json("value", json_schema).alias("record"), "value"
    )
    return parsed_df.select("record.*", "value").toDF(*schema.names, "json_record")
