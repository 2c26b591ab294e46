"""Jobs for repeatedly fetched time series of closing prices and share counts per symbol."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from varve.operators.relational import filter_series_range
from varve.operators.sequence import scan_ordered
from varve.operators.skew import find_hot_keys, filter_by_keys, lookup_join
from varve.operators.temporal import as_of_join
from varve.plans.datasets import MARKET_SERIES
from varve.schemas import DATE, DOUBLE, LONG, TEXT, TIME, build_schema
from varve.session import materialize, new_scratch_path, temporary_tables
from varve.sources.keyed import KeyedTable
from varve.sources.tables import AppendTable

POINT_KEYS = ["symbol", "metric", "series_date"]
CLOSE, SHARES = "close", "shares"

# Date ranges for the standard extract. End dates are exclusive.
CLOSE_PERIOD = (date(2024, 3, 1), date(2024, 3, 30))
SHARES_PERIOD = (date(2020, 12, 1), date(2020, 12, 31))

STORED_POINTS_SCHEMA = build_schema(
    symbol=TEXT,
    metric=TEXT,
    series_date=DATE,
    amount=DOUBLE,
    inserted_at=TIME,
    changed_at=TIME,
    update_count=LONG,
    last_fetched_at=TIME,
)


def get_latest_points(series: DataFrame) -> DataFrame:
    """Return the most recently fetched row per data point, breaking ties by the largest amount."""
    latest = series.groupBy(*POINT_KEYS).agg(
        F.max(struct("fetched_at", "amount")).alias("newest")
    )
    return latest.select(*POINT_KEYS, "newest.amount", "newest.fetched_at")


def extract_series(
    series: DataFrame,
    metric: str,
    start: date,
    end: date,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Return a metric's latest points in ``[start, end)``, optionally filtered to ``symbols``."""
    metric_df = series.where(col("metric") == metric)
    return get_latest_points(
        filter_series_range(metric_df, "symbol", symbols, "series_date", start, end)
    )


def compute_market_values(series: DataFrame) -> DataFrame:
    """Compute market value as each closing price times the share count as of that date."""
    valid = series.dropna(subset="amount")

    def get_metric_points(metric: str, value_col: str) -> DataFrame:
        latest = get_latest_points(valid.where(col("metric") == metric))
        return latest.select("symbol", "series_date", col("amount").alias(value_col))

    prices = get_metric_points(CLOSE, "close_price")
    shares = get_metric_points(SHARES, "share_count")
    return as_of_join(prices, shares, ["symbol"], "series_date").select(
        *prices.columns,
        col("fact.series_date").alias("shares_date"),
        "fact.share_count",
        (col("close_price") * col("fact.share_count")).alias("market_value"),
    )


class SeriesStore:
    """Stores one row per data point, plus the fetched rows rejected as ambiguous."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.points = KeyedTable(
            spark, f"{base_dir}/points", STORED_POINTS_SCHEMA, POINT_KEYS
        )
        self.ambiguous = AppendTable(
            spark, f"{base_dir}/ambiguous_rows", MARKET_SERIES.schema
        )

    def read(self) -> DataFrame:
        """Return the stored data points."""
        return self.points.read().drop("last_fetched_at")

    def upsert(self, fetches: DataFrame, batch_id: int) -> None:
        """Upsert fetches in one pass, oldest first. Unchanged amounts do not count as updates.

        A fetch is ignored for a point if it has conflicting amounts for it or is no newer than the
        point's last fetch. Replaying a fetch is idempotent, regardless of the batch ID.
        """
        if self.points.has_batch(batch_id):
            return
        # Wrap in a struct for null-safe comparison.
        amount = struct("amount")
        per_fetch = fetches.groupBy(*POINT_KEYS, "fetched_at").agg(
            F.max("amount").alias("amount"),
            (F.min(amount) != F.max(amount)).alias("is_ambiguous"),
        )
        with temporary_tables(fetches.sparkSession):
            incoming = materialize(per_fetch, "offers")
            rejected_keys = incoming.where("is_ambiguous").select(
                *POINT_KEYS, "fetched_at"
            )
            self.ambiguous.commit(batch_id, filter_by_keys(fetches, rejected_keys))
            accepted = incoming.where("NOT is_ambiguous").drop("is_ambiguous")
            self.points.commit(
                batch_id,
                _merge_fetched_points(self.points.read_for(accepted), accepted),
            )


def _merge_fetched_points(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    joined = lookup_join(
        incoming, stored.select(*POINT_KEYS, "last_fetched_at"), POINT_KEYS, "left"
    )
    incoming = joined.where("(fetched_at <= last_fetched_at) IS NOT TRUE").select(
        *incoming.columns
    )
    # A stored row has a null ``fetched_at``, so it sorts first in its point's timeline.
    amount = struct("amount")
    timeline = scan_ordered(
        stored.unionByName(incoming, allowMissingColumns=True),
        POINT_KEYS,
        ["fetched_at"],
        previous={"before": amount},
        hot=find_hot_keys(incoming, POINT_KEYS),
    )
    is_change = ~amount.eqNullSafe(col("before"))
    changed_at = when(is_change, coalesce("fetched_at", "changed_at"))
    stored_update_count = coalesce(F.max("update_count"), lit(0))
    return timeline.groupBy(*POINT_KEYS).agg(
        F.max(struct(changed_at, "amount"))["amount"].alias("amount"),
        F.min(coalesce("inserted_at", "fetched_at")).alias("inserted_at"),
        F.max(changed_at).alias("changed_at"),
        (stored_update_count + count_if(is_change) - 1).alias("update_count"),
        F.max(coalesce("fetched_at", "last_fetched_at")).alias("last_fetched_at"),
    )


def market_series_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract closing prices and share counts for all symbols over the standard date ranges."""
    series = MARKET_SERIES.read(spark, data_dir)
    prices = extract_series(series, CLOSE, *CLOSE_PERIOD)
    return prices.unionByName(extract_series(series, SHARES, *SHARES_PERIOD))


def market_series_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all fetches into a new table with one row per data point."""
    store = SeriesStore(spark, new_scratch_path(spark, "market"))
    store.upsert(MARKET_SERIES.read(spark, data_dir), batch_id=1)
    return store.read()


def market_value_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily market value."""
    return compute_market_values(MARKET_SERIES.read(spark, data_dir))
