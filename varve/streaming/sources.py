"""Streaming sources for incoming files and append-only tables."""

import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from varve.filesystem import Location
from varve.functions.text import glob_match
from varve.sources.deliveries import (
    DELIVERY_KEY,
    LINE_SCHEMA,
    TEXT_OPTIONS,
    can_be_opened,
    with_file_lineage,
    with_delivery_metadata,
    is_directly_in_folder,
    list_pending_files,
    with_file_metadata,
)
from varve.sources.replay import split_by_time
from varve.sources.tables import AppendTable

# By default Spark silently ignores a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_file_stream(
    spark: SparkSession, source_dir: str, glob: str = "*", max_files: int | None = None
) -> DataFrame:
    """Stream the lines of each file directly under ``source_dir`` once. See :func:`get_batch_lines`.

    Files must appear atomically, so producers should write under a name that ``glob`` does not
    match and then rename. Files with a colon in their name cannot be opened and are skipped.

    ``max_files`` limits the number of files per trigger, oldest first. A micro-batch may then
    contain only some parts of a delivery; see :func:`list_delivery_parts`.
    """
    Location(spark, source_dir).make_folder()
    reader = spark.readStream.schema(LINE_SCHEMA).options(
        **TEXT_OPTIONS, **_MAX_FILE_AGE_OPTIONS
    )
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    escaped_glob = re.sub(r"[\\{}\[\],]", r"\\\g<0>", glob)
    lines_df = reader.text(source_dir, pathGlobFilter=f"{{{escaped_glob},part-*}}")
    uri_col = "_metadata.file_path"
    is_eligible = is_directly_in_folder(spark, source_dir, uri_col) & can_be_opened(
        uri_col
    )
    return with_file_metadata(lines_df.where(is_eligible))


def get_batch_lines(
    batch_df: DataFrame,
    glob: str = "*",
    file_filter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return a micro-batch's lines in ``read_lines`` format, for deliveries matching ``glob``.

    ``file_filter`` optionally applies a further filter to the batch's file listing.
    """
    files_df = with_delivery_metadata(
        batch_df.select("file_uri", "modified").distinct()
    )
    matched_df = files_df.where(glob_match("file_name", glob))
    return with_file_lineage(
        batch_df, (file_filter(matched_df) if file_filter else matched_df).toArrow()
    )


def list_delivery_parts(
    batch_df: DataFrame, source_dir: str, glob: str = "*"
) -> DataFrame:
    """List all parts of each matching delivery that has at least one part in the micro-batch."""
    delivery_keys_df = with_delivery_metadata(
        batch_df.select("file_uri", "modified").distinct()
    ).select(*DELIVERY_KEY)
    return list_pending_files(batch_df.sparkSession, source_dir, glob).join(
        delivery_keys_df, DELIVERY_KEY, "left_semi"
    )


def read_append_stream(table: AppendTable) -> DataFrame:
    """Stream the rows appended to ``table`` since the consumer's checkpoint."""
    table.create_if_missing()
    reader = table.spark.readStream.schema(table.schema).options(
        **_MAX_FILE_AGE_OPTIONS
    )
    return reader.parquet(table.path, recursiveFileLookup=True)


def replay_as_stream(
    df: DataFrame, ts_col: str, path: str, num_batches: int = 2
) -> Iterator[DataFrame]:
    """Append recorded rows to a new table in time-ordered batches, yielding its stream after each."""
    table = AppendTable(df.sparkSession, path, df.schema)
    for batch_df in split_by_time(df, ts_col, num_batches):
        table.append(batch_df)
        yield read_append_stream(table)
