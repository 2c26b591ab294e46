"""Pipeline steps for the activity, market and model score feeds."""

from pyspark.sql import DataFrame, SparkSession

from varve.operators.relational import filter_series_range
from varve.operators.scores import best_score, threshold_verdict
from varve.plans.datasets import ACTIVITY_RESPONSES, MARKET_SERIES, MODEL_SCORES
from varve.plans.feeds.activity import with_sentences
from varve.plans.feeds.market import CLOSE_PERIOD


def activity_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each response's activity as a sentence for the log."""
    responses_df = ACTIVITY_RESPONSES.read(spark, data_dir)
    return with_sentences(responses_df).select("response_id", "sentence")


def fetched_points_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fetched rows in the default price period, including restatements."""
    series_df = MARKET_SERIES.read(spark, data_dir)
    return filter_series_range(series_df, "symbol", None, "series_date", *CLOSE_PERIOD)


def best_run_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's best score, and the first run that reached it."""
    best_scores_df = best_score(
        MODEL_SCORES.read(spark, data_dir), ["model"], "run_id", "accuracy"
    )
    return best_scores_df.withColumnRenamed("models_scored", "runs_scored")


def verdict_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each model in each run as accurate or inaccurate."""
    return threshold_verdict(
        MODEL_SCORES.read(spark, data_dir), ["run_id", "model"], "accuracy"
    )
