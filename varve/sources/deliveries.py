"""Listing, reading, staging and archiving of delivered text files.

A *delivery* is identified by a file name and an arrival time. It is stored in one of two layouts,
and every reader in this module supports both:

* a single file, optionally compressed, whose arrival time is its modification time (UTC);
* numbered parts in folders named ``delivery=<name>@<arrival>@<part>``. Spark writes this layout so
  that a large file can be compressed, and later read, in parallel. A file name that is too long
  for one folder name overflows into parent folders named ``more<n>=-<rest>``.

Filters are applied to the file listing, so excluded files are never opened.
"""

import logging
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substring,
    substring_index,
    translate,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from varve.filesystem import Location
from varve.functions.dates import to_utc_ntz
from varve.functions.text import full_match, glob_match
from varve.operators.skew import broadcast_if_small, salted_join
from varve.schemas import LONG, TEXT, TIME, build_schema
from varve.session import materialize
from varve.sources.tables import BatchFolder

logger = logging.getLogger(__name__)

DELIVERY_KEY = ["file_name", "arrived_at"]
LINE_SCHEMA = "line_text string"
# Lines end at a line feed only, so that a stray carriage return cannot split a record.
TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}

_LISTING_SCHEMA = build_schema(
    file_uri=TEXT, file_name=TEXT, arrived_at=TIME, part=TEXT
)
_PART_FOLDER_PATTERN = r"((?:/more\d+=-[^/]*)*)/delivery=([^/@]*)@([^/@]*)@([^/@]*)"
_PART_FILE_PATTERN = f"{_PART_FOLDER_PATTERN}/[^/]*$"
# Maximum encoded name length per 255-byte folder name, with and without the arrival/part suffix.
_NAME_IN_PART_FOLDER, _NAME_PER_FOLDER = 150, 240
_PARALLEL_RENAMES = 8


def encode_delivery_label() -> Column:
    """Encode a delivery's ``name`` and ``arrival`` as a struct of path-safe and URI-safe strings."""
    name = translate(replace(url_encode("file_name"), lit("*"), lit("%2A")), "%", "~")
    arrival = translate(col("arrived_at").cast("string"), " :", "T_")
    return struct(name.alias("name"), arrival.alias("arrival"))


def format_part_number(offset: Column | str) -> Column:
    """Format a delivery offset as sortable, zero-padded hex. The first part is all zeros."""
    return lpad(F.hex(offset), 12, "0")


def with_file_metadata(scan_df: DataFrame) -> DataFrame:
    """Add ``file_uri``, ``modified`` and ``block_start`` to the rows of a file scan."""
    return scan_df.select(
        "*",
        col("_metadata.file_path").alias("file_uri"),
        col("_metadata.file_modification_time").alias("modified"),
        col("_metadata.file_block_start").alias("block_start"),
    )


def _decode_uri(uri: Column | str) -> Column:
    # A plus sign is literal in a URI, but url_decode follows form encoding and reads it as a space.
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def with_delivery_metadata(files_df: DataFrame) -> DataFrame:
    """Derive the delivery key, ``part`` and ``location`` from ``file_uri`` and ``modified``."""
    path = _decode_uri("file_uri")
    is_part = path.rlike(_PART_FILE_PATTERN)
    overflow, name, arrival, part = (
        regexp_extract(path, _PART_FILE_PATTERN, i) for i in (1, 2, 3, 4)
    )
    encoded_name = concat(name, regexp_replace(overflow, r"/more\d+=-", ""))
    name = url_decode(translate(encoded_name, "~", "%"))
    arrival = translate(arrival, "_", ":").try_cast("timestamp_ntz")
    return files_df.withColumns(
        {
            "file_name": when(is_part, name).otherwise(substring_index(path, "/", -1)),
            "arrived_at": when(is_part, arrival).otherwise(to_utc_ntz("modified")),
            "part": part,
            "location": when(is_part, regexp_replace(path, "/[^/]*$", "")).otherwise(
                path
            ),
        }
    )


def is_directly_in_folder(
    spark: SparkSession, folder: str, uri_column: str = "file_uri"
) -> Column:
    """Return whether a file belongs to a delivery directly in ``folder``, not in a nested archive."""
    folder_pattern = re.escape(Location(spark, folder).absolute_path())
    part_pattern = rf"(?:/batch=\d+)?{_PART_FOLDER_PATTERN}"
    return full_match(
        _decode_uri(uri_column),
        f"[^/]*(?://[^/]*)?{folder_pattern}(?:{part_pattern})?/[^/]*",
    )


def can_be_opened(uri_column: str = "file_uri") -> Column:
    """Return whether a file name has no colon. Hadoop can list names with colons but not open them."""
    return ~substring_index(_decode_uri(uri_column), "/", -1).contains(":")


def list_staged_files(
    spark: SparkSession,
    folders: str | list[str],
    glob: str = "*",
    regex: str | None = None,
) -> DataFrame:
    """List each stored file or part whose delivered file name matches, with its ``stored_bytes``.

    No content is read, and empty files are not listed.
    """
    files_df = spark.read.format("binaryFile").load(folders, recursiveFileLookup=True)
    metadata_df = with_file_metadata(files_df).withColumnRenamed(
        "length", "stored_bytes"
    )
    listing_df = with_delivery_metadata(
        metadata_df.select("file_uri", "modified", "stored_bytes")
    )
    matched_df = listing_df.where(glob_match("file_name", glob))
    return matched_df.where(full_match("file_name", regex)) if regex else matched_df


def list_pending_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Like :func:`list_staged_files`, but limited to the deliveries directly in ``folder``."""
    return list_staged_files(spark, folder, glob).where(
        is_directly_in_folder(spark, folder)
    )


def collect_readable_files(files_df: DataFrame) -> pa.Table:
    """Collect a listing to the driver for scan planning. Unreadable files are logged and skipped.

    The result has one row per file, which Spark itself holds on the driver to plan any scan.
    """
    listing = files_df.withColumn("can_be_opened", can_be_opened()).toArrow()
    for location in listing.filter(~pc.field("can_be_opened"))["location"].to_pylist():
        logger.warning("%s is left unread, because of the colon in its name", location)
    return listing.filter(pc.field("can_be_opened"))


def get_earliest_new_deliveries(
    files_df: DataFrame, known_files_df: DataFrame | None = None
) -> DataFrame:
    """Return the earliest delivery of each file name that is not in ``known_files_df``."""
    earliest_arrival = F.min("arrived_at").over(Window.partitionBy("file_name"))
    earliest_df = files_df.withColumn("_earliest", earliest_arrival).where(
        "arrived_at = _earliest"
    )
    if known_files_df is not None:
        earliest_df = earliest_df.join(
            known_files_df.select("file_name"), "file_name", "left_anti"
        )
    return earliest_df.select(*files_df.columns)


def _line_number_in_block() -> Column:
    """Return each scanned line's 1-based line number within its file split.

    Spark's text source provides no line numbers, and a window function would shuffle every line.
    The scan task counts them instead, exchanging only one number per line with the Python worker.
    """

    def assign_line_numbers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_block_id, last_line_number = None, 0
        for batch in batches:
            block_ids = batch.to_numpy()
            indices = np.arange(len(batch))
            is_block_start = np.append(
                block_ids[0] != last_block_id, block_ids[1:] != block_ids[:-1]
            )
            line_numbers = (
                indices
                + 1
                - np.maximum.accumulate(
                    np.where(is_block_start, indices, -last_line_number)
                )
            )
            last_block_id = block_ids[-1]
            last_line_number = line_numbers[-1]
            yield pa.array(line_numbers)

    line_number_udf = arrow_udf(assign_line_numbers, LONG).asNondeterministic()
    return line_number_udf(xxhash64("file_uri", "block_start"))


def with_file_lineage(lines_df: DataFrame, listing: pa.Table) -> DataFrame:
    """Join scanned lines to the file ``listing`` to add their delivery key and ``part``.

    Also adds the delivery's ``label``, a ``line_order`` that increases within a part, and the
    1-based ``line_in_part``, so ``lines_df`` must not have been shuffled. Names are computed once
    per file, because computing them per line would cost far more than the scan itself.
    """
    listing_df = lines_df.sparkSession.createDataFrame(
        listing.select(_LISTING_SCHEMA.names), _LISTING_SCHEMA
    )
    labels_df = listing_df.withColumn("label", encode_delivery_label())
    position_columns = {
        "line_order": monotonically_increasing_id(),
        "line_in_part": _line_number_in_block(),
    }
    joined_df = lines_df.withColumns(position_columns).join(
        broadcast_if_small(labels_df, len(listing)), "file_uri"
    )
    part = concat("part", format_part_number("block_start")).alias("part")
    return joined_df.select(
        *DELIVERY_KEY, "label", part, *position_columns, "line_text"
    )


def read_lines(files_df: DataFrame) -> DataFrame:
    """Read every line of the listed files, with the columns added by :func:`with_file_lineage`."""
    return _read_listed_files(files_df.sparkSession, collect_readable_files(files_df))


def _read_listed_files(spark: SparkSession, listing: pa.Table) -> DataFrame:
    paths = [_escape_glob(location) for location in listing["location"].to_pylist()]
    scan_df = (
        spark.read.schema(LINE_SCHEMA)
        .options(**TEXT_OPTIONS)
        .format("text")
        .load(paths)
    )
    return with_file_lineage(with_file_metadata(scan_df), listing)


def _escape_glob(path: str) -> str:
    return "".join(f"\\{char}" if char in "\\{}[]*?" else char for char in path)


def read_matching_files(
    spark: SparkSession, folder: str, glob: str = "*", regex: str | None = None
) -> DataFrame:
    """Call :func:`read_lines` on deliveries whose file name fully matches ``glob`` and ``regex``."""
    return read_lines(list_staged_files(spark, folder, glob, regex))


def mark_headers(lines_df: DataFrame, header_lines: int) -> DataFrame:
    """Flag the first ``header_lines`` lines of each delivery with ``is_header``."""
    is_header = (col("line_in_part") <= header_lines) & full_match("part", "0+")
    return lines_df.select(*DELIVERY_KEY, "line_text", is_header.alias("is_header"))


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Assign each scanned line a 1-based ``line_no`` across all parts of its delivery."""
    materialized_df = materialize(lines_df.drop("label", "line_order"), "lines")
    delivery_window = Window.partitionBy(*DELIVERY_KEY).orderBy("part")
    line_counts_df = materialized_df.groupBy(*DELIVERY_KEY, "part").count()
    offsets_df = line_counts_df.withColumn(
        "_offset", F.sum("count").over(delivery_window) - col("count")
    )
    line_no = (col("_offset") + col("line_in_part")).alias("line_no")
    return salted_join(materialized_df, offsets_df, [*DELIVERY_KEY, "part"]).select(
        *DELIVERY_KEY, line_no, "line_text"
    )


def build_part_writer(
    lines_df: DataFrame, max_name_bytes: int, compression: str = "none"
) -> DataFrameWriter:
    """Build a writer for multipart deliveries. All lines of a part must be in one partition.

    ``max_name_bytes`` is the length of the longest file name; encoding can at most triple it.
    """
    overflow_offsets = range(_NAME_IN_PART_FOLDER, 3 * max_name_bytes, _NAME_PER_FOLDER)
    partition_columns = {
        f"more{level}": concat(
            lit("-"), substring("label.name", offset + 1, _NAME_PER_FOLDER)
        )
        for level, offset in enumerate(overflow_offsets, start=1)
    }
    name_prefix = substring("label.name", 1, _NAME_IN_PART_FOLDER)
    partition_columns["delivery"] = concat_ws("@", name_prefix, "label.arrival", "part")
    sorted_df = lines_df.withColumns(partition_columns).sortWithinPartitions(
        *partition_columns, "line_order"
    )
    # Parts are read only once, so favor compression speed over compression ratio.
    options = {"compression": compression, "zlib.compress.level": "BEST_SPEED"}
    writer = sorted_df.select(*partition_columns, "line_text").write.partitionBy(
        *partition_columns
    )
    return writer.format("text").options(**options)


def compress_to_stage(
    files_df: DataFrame,
    stage: BatchFolder,
    batch_id: int | None = None,
    known_files_df: DataFrame | None = None,
) -> None:
    """Copy the earliest listed delivery of each file name into the stage as one gzipped batch.

    Staged file names are never overwritten, and no batch is written if there are no new names. Each
    task compresses the file split it read. Pass ``known_files_df`` if a table already tracks the
    staged names, to avoid listing a stage that grows with every run.
    """
    spark = stage.spark
    stage.create_if_missing()
    if known_files_df is None and stage.batch_ids():
        known_files_df = list_staged_files(spark, stage.path)
    new_files = collect_readable_files(
        get_earliest_new_deliveries(files_df, known_files_df)
    )
    logger.info("staging %d files", len(new_files))
    if len(new_files) > 0:
        max_name_bytes = pc.max(pc.binary_length(new_files["file_name"])).as_py()
        writer = build_part_writer(
            _read_listed_files(spark, new_files), max_name_bytes, "gzip"
        )
        stage.save_batch(batch_id or stage.next_batch_id(), writer)


def archive_ingested(
    drop_folder: str, loaded_files_df: DataFrame, archive_folder: str
) -> None:
    """Move the deliveries listed in ``loaded_files_df`` from the drop folder to the archive.

    The archive may be a subfolder of the drop folder. All other files stay in place, including
    redeliveries of a loaded file name. Files are moved by renaming, so no data is read or copied.
    """
    spark = loaded_files_df.sparkSession
    Location(spark, archive_folder).make_folder()

    def move_to_archive(location: str) -> None:
        target = Location(
            spark,
            archive_folder
            + re.search(f"(?:{_PART_FOLDER_PATTERN}|/[^/]*)$", location)[0],
        )
        try:
            Location(spark, location).move_to(target)
        except FileExistsError:
            logger.warning(
                "%s stays in place, because %s exists", location, target.path
            )

    ingested_df = list_pending_files(spark, drop_folder).join(
        loaded_files_df.select(*DELIVERY_KEY), DELIVERY_KEY, "left_semi"
    )
    locations = ingested_df.select("location").toArrow()["location"].to_pylist()
    logger.info("archiving %d files in %s", len(locations), archive_folder)
    with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
        list(pool.map(move_to_archive, locations))
