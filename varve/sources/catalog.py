"""Session catalog helpers that expose tables by name to SQL users and tools."""

import re
import uuid
from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from varve.filesystem import Location
from varve.schemas import LONG, TEXT, build_schema
from varve.sources.keyed import KeyedTable
from varve.sources.tables import AppendTable


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def derive_namespace(folder: str) -> str:
    """Derive a valid namespace name from the folder's base name."""
    return re.sub(r"[^A-Za-z0-9]", "_", folder.rpartition("/")[2])


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    partition_by: Sequence[str] = (),
    replace: bool = False,
) -> None:
    """Create the Parquet table ``namespace.table`` at ``location``, and its namespace, if missing.

    Inserts enforce the schema's ``VARCHAR`` lengths. ``replace`` recreates an existing table in a
    new, empty sibling folder of ``location`` and leaves the old table's files in place.
    """
    namespace, table_name = name.split(".")
    if spark.catalog.tableExists(name):
        if not replace:
            return
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"replacing the managed table {name} would delete its files"
            )
        spark.sql(f"DROP TABLE {_quote_identifier(namespace, table_name)}")
        location = f"{location}-{uuid.uuid4().hex}"
    column_defs = ", ".join(
        f"{_quote_identifier(f.name)} {f.dataType.simpleString()}" for f in schema
    )
    partition_columns = ", ".join(map(_quote_identifier, partition_by))
    parent = location.rpartition("/")[0]
    Location(spark, location).make_folder()
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(namespace)} LOCATION {_quote_literal(parent)}"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote_identifier(namespace, table_name)} ({column_defs}) USING parquet "
        + (f"PARTITIONED BY ({partition_columns}) " if partition_columns else "")
        + f"LOCATION {_quote_literal(location)}"
    )


def register_table(table: AppendTable, name: str) -> None:
    """Register the batches committed so far as a catalog table, with their ID in column ``batch``."""
    schema = build_schema(*table.schema, batch=LONG)
    ensure_table(table.spark, name, schema, table.path, partition_by=["batch"])
    table.spark.catalog.recoverPartitions(name)


def publish_table(table: KeyedTable, name: str, columns: Sequence[str]) -> None:
    """Publish ``columns`` of the table's last committed state as ``namespace.table``.

    This is a catalog view over an external table in the same namespace. Any session can query it
    in plain SQL, and replacing the view switches readers to a new batch atomically.
    """
    namespace, view_name = name.split(".")
    backing_table = f"{view_name}_files_{sha256(table.path.encode()).hexdigest()[:8]}"
    schema = build_schema(*table.schema, batch=LONG, part=TEXT)
    ensure_table(
        table.spark,
        f"{namespace}.{backing_table}",
        schema,
        table.path,
        ["batch", "part"],
    )
    source = _quote_identifier(namespace, backing_table)
    partitions = table.stored_parts()
    if partitions:
        partition_specs = " ".join(
            f"PARTITION (batch = {batch}, part = '{part}')"
            for batch, part in partitions
        )
        table.spark.sql(f"ALTER TABLE {source} ADD IF NOT EXISTS {partition_specs}")

    sealed_ids = [batch for batch, part in partitions if part == "sealed"]
    unsealed_ids = sorted({batch for batch, part in partitions if part != "sealed"})
    sealed_filter, unsealed_filter, newer_filter = (
        f"batch IN ({', '.join(map(str, batch_ids))})" if batch_ids else "false"
        for batch_ids in (sealed_ids, unsealed_ids, unsealed_ids[1:])
    )
    select_list = ", ".join(map(_quote_identifier, columns))
    join_keys = [_quote_identifier(key) for key in table.keys]
    table.spark.sql(f"""
        {"ALTER" if table.spark.catalog.tableExists(name) else "CREATE"} VIEW
        {_quote_identifier(namespace, view_name)} AS
        SELECT {select_list} FROM {source} WHERE {sealed_filter} AND part = 'sealed'
        UNION ALL
        SELECT {select_list} FROM (SELECT * FROM {source} WHERE {unsealed_filter} AND part = 'live') stored
        LEFT ANTI JOIN (
            SELECT {", ".join(join_keys)}, max(batch) AS batch FROM {source}
            WHERE {newer_filter} AND part IN ('live', 'cleared') GROUP BY ALL
        ) newer ON {" AND ".join(f"stored.{key} <=> newer.{key}" for key in join_keys)}
            AND stored.batch < newer.batch
        """)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table, refreshing it first to pick up files added by other sessions."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def insert_select(
    df: DataFrame, name: str, columns: Sequence[str] | None = None
) -> None:
    """Insert ``df`` by position into ``columns`` (default: all). Omitted columns are set to null."""
    schema = df.sparkSession.table(name).schema
    renamed_df = df.toDF(*(columns or schema.names))
    if unknown_columns := set(renamed_df.columns) - set(schema.names):
        raise ValueError(f"{name} has no columns {sorted(unknown_columns)}")
    null_columns = {
        f.name: lit(None).cast(f.dataType)
        for f in schema
        if f.name not in renamed_df.columns
    }
    renamed_df.withColumns(null_columns).select(*schema.names).write.insertInto(name)
