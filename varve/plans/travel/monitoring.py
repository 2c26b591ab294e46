"""Pre-load and post-load monitoring reports for the travel feed."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    percentile_approx,
    row_number,
    substring_index,
    trunc,
    when,
    xxhash64,
)

from varve.functions.dates import load_date, timestamp_ntz_literal
from varve.operators.profile import profile_columns
from varve.plans.datasets import (
    TRAVEL_CSV_LINES,
    TRAVEL_HISTORY,
    TRAVEL_LATEST,
    TRAVEL_RAW,
    TRIP_FIELDS,
)
from varve.plans.travel.dimensions import PERSON_KEY, HISTORY_SPEC
from varve.plans.travel.files import data_lines
from varve.session import new_scratch_path, write_table

LOAD_KEY = ["source_filename", "insert_ts"]

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14
# Approximate quantiles have a relative rank error of at most 1/10,000.
QUANTILE_ACCURACY = 10_000
LIFETIME_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def _with_load_day(raw: DataFrame) -> DataFrame:
    return raw.withColumn("load_day", load_date("insert_ts"))


def compare_layers(
    csv_lines: DataFrame, raw: DataFrame, history: DataFrame, latest: DataFrame
) -> DataFrame:
    """Count rows, files and people per load day in the file, raw, history and latest-state layers."""

    def project_layer(
        name: str, df: DataFrame, ts_col: str, is_open: Column | None = None
    ) -> DataFrame:
        load_day = load_date(ts_col)
        open_flag = lit(is_open).cast("int")
        projected = df.select(
            lit(name), load_day, "source_filename", "person_id", open_flag
        )
        return projected.toDF("layer", "load_day", "file", "person_id", "open_row")

    first_field = nullif(substring_index("line_text", ",", 1), lit(""))
    lines = data_lines(csv_lines).withColumn("person_id", first_field)
    layers = [
        project_layer(
            "files",
            lines.withColumnRenamed("file_name", "source_filename"),
            "arrived_at",
        ),
        project_layer("raw", raw, "insert_ts"),
        project_layer("history", history, "vendor_ts", HISTORY_SPEC.is_open()),
        project_layer("latest", latest, "vendor_ts"),
    ]
    return (
        reduce(DataFrame.union, layers)
        .groupBy("layer", "load_day")
        .agg(
            count("*").alias("row_count"),
            count_distinct("file").alias("file_count"),
            count_distinct("person_id").alias("people"),
            count_if(isnull("person_id")).alias("null_ids"),
            F.sum("open_row").alias("open_rows"),
        )
    )


def find_unconsumed_loads(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Return raw loads not in the history: ``pending`` if after its high-water mark, else ``missed``."""
    max_vendor_ts = history.agg(F.max("vendor_ts")).first()[0]
    is_missed = (
        col("insert_ts") <= timestamp_ntz_literal(max_vendor_ts)
        if max_vendor_ts
        else lit(False)
    )
    loads = raw.groupBy(*LOAD_KEY).agg(
        when(is_missed, "missed").otherwise("pending").alias("load_status"),
        count("*").alias("row_count"),
        count_distinct("person_id").alias("people"),
    )
    consumed_loads = (
        history.select("source_filename", "vendor_ts").toDF(*LOAD_KEY).distinct()
    )
    return loads.join(consumed_loads, LOAD_KEY, "left_anti")


def summarize_batches(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Count known and new people, and their rows, per load day.

    A person is known if they appear in the history or on an earlier load day.
    """
    # People already in the history get a null load day, which sorts first.
    incoming = _with_load_day(raw).select(*PERSON_KEY, "load_day")
    existing = history.select(*PERSON_KEY)
    by_person_day = incoming.unionByName(existing, allowMissingColumns=True).groupBy(
        *PERSON_KEY, "load_day"
    )
    is_first = (
        row_number().over(Window.partitionBy(*PERSON_KEY).orderBy("load_day")) == 1
    )
    person_kind = (
        when(isnull("person_id"), "null_id").when(is_first, "new").otherwise("known")
    )

    def count_people(kind: str) -> Column:
        return count_if(col("kind") == kind).alias(f"{kind}_people")

    def count_rows(kind: str) -> Column:
        row_count = when(col("kind") == kind, col("count")).otherwise(0)
        return F.sum(row_count).alias(f"{kind}_rows")

    return (
        by_person_day.count()
        .withColumn("kind", person_kind)
        .where(isnotnull("load_day"))
        .groupBy("load_day")
        .agg(
            count_people("known"),
            count_people("new"),
            count_rows("known"),
            count_rows("new"),
            count_rows("null_id"),
        )
    )


def build_daily_people_sketches(raw: DataFrame) -> DataFrame:
    """Return the row count and a mergeable HyperLogLog sketch of person IDs per load day."""
    # Hash the IDs first because the sketch ignores empty strings.
    person_hash = when(isnotnull("person_id"), xxhash64("person_id"))
    sketch = hll_sketch_agg(person_hash, SKETCH_PRECISION).alias("people")
    return (
        _with_load_day(raw)
        .groupBy("load_day")
        .agg(count("*").alias("row_count"), sketch)
    )


def estimate_distinct_people(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct people from one sketch row per day."""
    cumulative_sketch = hll_union_agg("people").over(Window.orderBy("load_day"))
    return daily_sketches.select(
        "load_day",
        "row_count",
        hll_sketch_estimate("people").alias("people_estimate"),
        hll_sketch_estimate(cumulative_sketch).alias("people_so_far_estimate"),
    )


def find_hot_keys(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all IDs with at least ``min_share`` of a load day's rows, and none below half that share.

    Uses a frequent-items sketch to avoid counting every ID. Its error is under a tenth of
    ``min_share``, and the filter threshold is midway between the two guaranteed bounds.
    """
    k = int(2 / min_share)
    max_items_tracked = int(40 / min_share)
    top_keys = expr(f"approx_top_k(person_id, {k}, {max_items_tracked})").alias(
        "heaviest"
    )
    by_day = _with_load_day(raw.dropna(subset=PERSON_KEY)).groupBy("load_day")
    return (
        by_day.agg(count("*").alias("day_rows"), top_keys)
        .select(
            "load_day",
            "day_rows",
            inline("heaviest").alias("person_id", "rows_estimate"),
        )
        .where(col("rows_estimate") >= 0.75 * min_share * col("day_rows"))
        .select("load_day", "person_id", "day_rows", "rows_estimate")
    )


def estimate_version_lifetimes(history: DataFrame) -> DataFrame:
    """Estimate lifetime quantiles, in days, of closed versions by start month."""
    closed_versions = history.where(HISTORY_SPEC.has_length() & ~HISTORY_SPEC.is_open())
    lifetime_days = datediff("end_dt", HISTORY_SPEC.start())
    probabilities = list(LIFETIME_QUANTILES.values())
    monthly_stats = closed_versions.groupBy(
        trunc(HISTORY_SPEC.start(), "month").alias("start_month")
    ).agg(
        count("*").alias("versions"),
        F.max(lifetime_days).alias("max_days"),
        percentile_approx(lifetime_days, probabilities, QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_columns = {
        name: col("quantiles")[i] for i, name in enumerate(LIFETIME_QUANTILES)
    }
    return monthly_stats.withColumns(quantile_columns).drop("quantiles")


def travel_load_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare counts across the file, raw, history and latest-state layers per load day."""
    layers = (TRAVEL_CSV_LINES, TRAVEL_RAW, TRAVEL_HISTORY, TRAVEL_LATEST)
    return compare_layers(*(layer.read(spark, data_dir) for layer in layers))


def travel_stream_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw loads not yet applied to the history, without consuming them."""
    return find_unconsumed_loads(
        TRAVEL_RAW.read(spark, data_dir), TRAVEL_HISTORY.read(spark, data_dir)
    )


def travel_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count known and new people in each pending daily batch."""
    return summarize_batches(
        TRAVEL_RAW.read(spark, data_dir), TRAVEL_HISTORY.read(spark, data_dir)
    )


def travel_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed column per load day to detect malformed deliveries early."""
    raw = _with_load_day(TRAVEL_RAW.read(spark, data_dir))
    return profile_columns(raw, ["load_day"], TRIP_FIELDS.names)


def travel_distinct_people_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track dimension cardinality from daily sketches, without rescanning earlier loads."""
    sketches = build_daily_people_sketches(TRAVEL_RAW.read(spark, data_dir))
    return estimate_distinct_people(
        write_table(sketches, new_scratch_path(spark, "people-sketches"))
    )


def travel_hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hot keys in each daily load, such as shared accounts."""
    return find_hot_keys(TRAVEL_RAW.read(spark, data_dir))


def travel_version_lifetime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long versions stay current, to plan refresh and retention."""
    return estimate_version_lifetimes(TRAVEL_HISTORY.read(spark, data_dir))
