"""Replay recorded feeds so that historical deliveries and loads run through the production jobs."""

from pyspark.sql import DataFrame, DataFrameWriter, Window
from pyspark.sql.functions import (
    col,
    first,
    floor,
    lit,
    percentile_approx,
    row_number,
    struct,
    when,
)

from varve.functions.dates import timestamp_ntz_literal
from varve.session import get_shuffle_partitions
from varve.sources.deliveries import (
    DELIVERY_KEY,
    encode_delivery_label,
    format_part_number,
    build_part_writer,
)

MIN_LINES_PER_PART = 2_500
MAX_LINES_PER_PART = 2_000_000


def build_delivery_writer(
    recorded_lines: DataFrame,
    compression: str = "none",
    lines_per_part: int | None = None,
) -> DataFrameWriter:
    """Build a writer that reconstructs the original deliveries from a table of numbered lines.

    The part size defaults to the average delivery's line count, which avoids skew in later scans.
    """
    line_count, delivery_count, max_name_bytes = recorded_lines.selectExpr(
        "count(*)", "count_if(line_no = 1)", "coalesce(max(octet_length(file_name)), 0)"
    ).first()
    if lines_per_part is None:
        avg_lines = line_count // max(delivery_count, 1)
        lines_per_part = min(max(avg_lines, MIN_LINES_PER_PART), MAX_LINES_PER_PART)
    part_keys = [*DELIVERY_KEY, "_stretch"]
    line_no = col("line_no")
    part_window = Window.partitionBy(*part_keys).orderBy(line_no)
    part_name = struct(
        encode_delivery_label().alias("label"),
        format_part_number(line_no - 1).alias("part"),
    )
    lines_df = (
        recorded_lines.withColumn("_stretch", floor((line_no - 1) / lines_per_part))
        .repartition(get_shuffle_partitions(recorded_lines.sparkSession), *part_keys)
        .withColumn("line_order", row_number().over(part_window))
        # Compute each part's name only once, from its first line.
        .withColumn(
            "_names", first(when(col("line_order") == 1, part_name)).over(part_window)
        )
    )
    return build_part_writer(
        lines_df.select("_names.*", "line_order", "line_text"),
        max_name_bytes,
        compression,
    )


def split_by_time(df: DataFrame, ts_col: str, num_splits: int = 2) -> list[DataFrame]:
    """Split rows into consecutive time ranges of similar row count. Tied timestamps stay together."""
    percentages = lit([i / num_splits for i in range(num_splits)]).cast("array<double>")
    quantiles = df.agg(percentile_approx(ts_col, percentages, 100)).first()[0] or []
    splits = []
    for boundary in sorted(set(quantiles[1:])):
        splits.append(df.where(col(ts_col) <= timestamp_ntz_literal(boundary)))
        df = df.where(col(ts_col) > timestamp_ntz_literal(boundary))
    return [*splits, df]
