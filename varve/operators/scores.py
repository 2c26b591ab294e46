"""Model selection by score. Null and NaN scores are treated as missing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnan, isnotnull, struct, when

ACCURACY_THRESHOLD = 8


def _nan_to_null(score: str) -> Column:
    return when(~isnan(score), col(score))


def best_score(
    scores: DataFrame, group_cols: Sequence[str], model: str, score: str
) -> DataFrame:
    """Return ``best_<score>``, ``best_<model>`` and ``models_scored`` for each group.

    Ties go to the model name that sorts first. Groups without scores still produce a row.
    """
    per_model = scores.groupBy(*group_cols, model).agg(
        F.max(_nan_to_null(score)).alias(score)
    )
    sort_key = when(isnotnull(score), struct(-col(score), model))
    return per_model.groupBy(*group_cols).agg(
        F.max(score).alias(f"best_{score}"),
        F.min(sort_key)[model].alias(f"best_{model}"),
        count(score).alias("models_scored"),
    )


def threshold_verdict(
    scores: DataFrame,
    group_cols: Sequence[str],
    score: str,
    threshold: float = ACCURACY_THRESHOLD,
) -> DataFrame:
    """Return a ``verdict`` per group on whether its best score is strictly above ``threshold``."""
    verdict = when(F.max(_nan_to_null(score)) > threshold, "accurate").otherwise(
        "inaccurate"
    )
    return scores.groupBy(*group_cols).agg(verdict.alias("verdict"))
