"""Jobs that evaluate the scores of candidate models per run."""

from pyspark.sql import DataFrame, SparkSession

from varve.operators.scores import best_score, threshold_verdict
from varve.plans.datasets import MODEL_SCORES


def best_model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick the best model of each run."""
    return best_score(
        MODEL_SCORES.read(spark, data_dir), ["run_id"], "model", "accuracy"
    )


def model_accuracy_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each run as accurate or inaccurate based on its best score."""
    return threshold_verdict(MODEL_SCORES.read(spark, data_dir), ["run_id"], "accuracy")
