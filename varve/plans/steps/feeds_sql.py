"""DuckDB reference queries for the activity, market and model score feed steps."""

from varve.plans.feeds.activity_sql import SENTENCES_SQL

ACTIVITY_SENTENCES_SQL = SENTENCES_SQL

FETCHED_POINTS_IN_PERIOD_SQL = """
SELECT * FROM market_series WHERE series_date >= '2024-03-01' AND series_date < '2024-03-30'
"""

BEST_RUN_PER_MODEL_SQL = """
SELECT model, max(accuracy) FILTER (NOT isnan(accuracy)) AS best_accuracy,
       first(run_id ORDER BY accuracy DESC, run_id) FILTER (NOT isnan(accuracy)) AS best_run_id,
       count(DISTINCT run_id) FILTER (NOT isnan(accuracy)) AS runs_scored
FROM model_scores GROUP BY model
"""

VERDICT_PER_MODEL_SQL = """
SELECT run_id, model,
       if(bool_or(accuracy > 8 AND NOT isnan(accuracy)), 'accurate', 'inaccurate') AS verdict
FROM model_scores GROUP BY run_id, model
"""
