"""Reports on task run logs, from either a scheduler or a streaming query's ``RunLog``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from varve.operators.sequence import scan_ordered
from varve.plans.datasets import TASK_RUNS
from varve.streaming.run_log import FAILED, SUCCEEDED, get_run_history


def find_outages(runs: DataFrame) -> DataFrame:
    """Return each streak of failed runs, with the completion time of the next successful run.

    Consecutive failures and the success that ends them have the same number of preceding
    successes, so that count serves as the grouping key.
    """
    is_success = col("run_state") == SUCCEEDED
    order_by = ["scheduled_at", "run_id"]
    finished_runs = runs.where(col("run_state").isin(FAILED, SUCCEEDED))
    success_flag = is_success.cast("int")
    with_counts = scan_ordered(
        finished_runs, ["task_name"], order_by, running={"successes": success_flag}
    )
    streaks = with_counts.groupBy("task_name", col("successes") - success_flag).agg(
        F.min(struct(*order_by, "error_message")).alias("first"),
        count_if(~is_success).alias("failed_runs"),
        F.max(when(is_success, col("completed_at"))).alias("recovered_at"),
    )
    return streaks.where("failed_runs > 0").select(
        col("first.run_id").alias("first_run_id"),
        "task_name",
        col("first.scheduled_at").alias("started_at"),
        col("first.error_message").alias("first_error"),
        "failed_runs",
        "recovered_at",
    )


def task_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the runs of every task, newest first, with state and duration."""
    return get_run_history(TASK_RUNS.read(spark, data_dir))


def task_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each task's streaks of consecutive failures and their recovery times."""
    return find_outages(TASK_RUNS.read(spark, data_dir))
