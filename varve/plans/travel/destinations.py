"""Predict trip destinations using the most accurate of three candidate models.

A model is a table of rules, each giving the most frequent destination for one group in a context
(a subset of the features). Training is an aggregation and inference is a join, so the model scales
with the number of people.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from varve.functions.dates import timestamp_ntz_literal
from varve.operators.scores import best_score
from varve.operators.skew import NO_HOT_KEYS, find_hot_keys, salted_join
from varve.plans.datasets import TRAVEL_HISTORY, TRAVEL_RAW
from varve.session import materialize, new_scratch_path, write_table

FEATURES = ["person_id", "source"]
CONTEXT_COLUMNS = {
    "pair": FEATURES,
    "person": ["person_id"],
    "source": ["source"],
    "anywhere": [],
}
# Each candidate's contexts in fallback order; the first one with a matching rule is used.
CANDIDATE_MODELS = {
    "by_airport": ["source", "anywhere"],
    "by_person": ["person", "source", "anywhere"],
    "by_person_and_airport": ["pair", "source", "anywhere"],
}
DEFAULT_MODEL = "by_airport"


def _count_trips(history: DataFrame, holdout_fraction: float) -> DataFrame:
    """Count trips by person, source and destination, flagging the latest loads ``is_held_out``."""
    trips = history.dropna(subset=[*FEATURES, "destination"])
    cutoff_ts = trips.agg(percentile_approx("vendor_ts", 1 - holdout_fraction)).first()[
        0
    ]
    is_held_out = (
        col("vendor_ts") > timestamp_ntz_literal(cutoff_ts) if cutoff_ts else lit(False)
    )
    counts = trips.groupBy(
        *FEATURES, "destination", is_held_out.alias("is_held_out")
    ).count()
    return materialize(counts, "trip-counts")


def _fit_rules(counts: DataFrame, contexts: Sequence[str]) -> DataFrame:
    """Fit rules for the given contexts, breaking ties by destination in ascending order."""

    def build_grouping_key(context: str) -> Column:
        masked_features = [
            when(lit(name in CONTEXT_COLUMNS[context]), col(name)) for name in FEATURES
        ]
        return struct(lit(context), *masked_features)

    grouping_keys = inline(array(*map(build_grouping_key, contexts))).alias(
        "context", *FEATURES
    )
    return (
        counts.select(grouping_keys, "destination", "count")
        .groupBy("context", *FEATURES, "destination")
        .agg(F.sum("count").alias("trips"))
        .groupBy("context", *FEATURES)
        .agg(
            F.min(struct(-col("trips"), "destination"))["destination"].alias(
                "suggestion"
            )
        )
    )


def _add_context_predictions(
    df: DataFrame, rules: DataFrame, contexts: Sequence[str]
) -> DataFrame:
    """Add a ``by_<context>`` prediction column for each context, null where no rule matches."""
    input_df = df
    for context in contexts:
        join_keys = CONTEXT_COLUMNS[context]
        prediction_col = f"by_{context}"
        context_rules = rules.where(col("context") == context).select(
            *join_keys, "suggestion"
        )
        if join_keys:
            # The input is already grouped by all features, so only joins on a subset can be skewed.
            hot_keys = (
                NO_HOT_KEYS
                if join_keys == FEATURES
                else find_hot_keys(input_df, join_keys)
            )
            df = salted_join(
                df,
                context_rules.toDF(*join_keys, prediction_col),
                join_keys,
                "left",
                hot_keys,
            )
        else:
            df = df.withColumn(prediction_col, context_rules.scalar())
    return df


def _coalesce_predictions(contexts: Sequence[str]) -> Column:
    return coalesce(*(f"by_{context}" for context in contexts))


def train_destination_model(
    history: DataFrame, model_dir: str, holdout_fraction: float = 0.2
) -> str:
    """Evaluate the candidates on a holdout of the latest loads, then refit the best on all loads.

    Writes ``scores`` and ``rules`` to ``model_dir`` and returns the name of the best model.
    """
    counts = _count_trips(history, holdout_fraction)
    candidate_rules = materialize(
        _fit_rules(counts.where("NOT is_held_out"), list(CONTEXT_COLUMNS)), "rules"
    )
    holdout_predictions = _add_context_predictions(
        counts.where("is_held_out"), candidate_rules, list(CONTEXT_COLUMNS)
    )

    def compute_accuracy(contexts: Sequence[str]) -> Column:
        correct_count = when(
            _coalesce_predictions(contexts) == col("destination"), col("count")
        ).otherwise(0)
        return F.sum(correct_count) / F.sum("count")

    accuracies = holdout_predictions.agg(
        *(
            compute_accuracy(contexts).alias(name)
            for name, contexts in CANDIDATE_MODELS.items()
        )
    )
    scores = write_table(
        accuracies.unpivot([], None, "model", "accuracy"), f"{model_dir}/scores"
    )
    best_model = (
        best_score(scores, [], "model", "accuracy").first().best_model or DEFAULT_MODEL
    )
    write_table(_fit_rules(counts, CANDIDATE_MODELS[best_model]), f"{model_dir}/rules")
    return best_model


def predict_destinations(trips: DataFrame, model_dir: str) -> DataFrame:
    """Return the saved model's ``predicted_destination`` per person and source in ``trips``."""
    rules = trips.sparkSession.read.parquet(f"{model_dir}/rules")
    saved_contexts = rules.agg(collect_set("context")).first()[0]
    contexts = [
        context for context in CONTEXT_COLUMNS if context in saved_contexts
    ] or ["anywhere"]
    feature_pairs = materialize(trips.select(*FEATURES).dropna().distinct(), "pairs")
    predictions = _add_context_predictions(feature_pairs, rules, contexts)
    return predictions.select(
        *FEATURES, _coalesce_predictions(contexts).alias("predicted_destination")
    )


def travel_destination_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the history table and predict destinations for the incoming raw rows."""
    model_dir = new_scratch_path(spark, "destination-model")
    train_destination_model(TRAVEL_HISTORY.read(spark, data_dir), model_dir)
    return predict_destinations(TRAVEL_RAW.read(spark, data_dir), model_dir)
