"""Column profiling for detecting data quality problems in incoming data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import char_length, col, count, when


def profile_columns(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute exact statistics for each column, cast to string, grouped by ``group_cols``.

    Values are pre-aggregated to counts, so all columns share one scan and frequent values are cheap.
    """
    value, frequency = col("value"), col("count")
    as_strings = df.select(*group_cols, *(col(name).cast("string") for name in columns))
    unpivoted = as_strings.unpivot(
        list(group_cols), list(columns), "column_name", "value"
    )
    is_padded = value.startswith(" ") | value.endswith(" ")
    return (
        unpivoted.groupBy(*group_cols, "column_name", "value")
        .count()
        .groupBy(*group_cols, "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
            count(value).alias("distinct_count"),
            F.sum(when(is_padded, frequency).otherwise(0)).alias("padded_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.max(char_length(value)).alias("max_length"),
        )
    )
