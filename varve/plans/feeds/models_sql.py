"""DuckDB SQL for the best model scores and accuracy verdicts."""

BEST_MODEL_SCORE_SQL = """
SELECT run_id, max(accuracy) FILTER (NOT isnan(accuracy)) AS best_accuracy,
       first(model ORDER BY accuracy DESC, model) FILTER (NOT isnan(accuracy)) AS best_model,
       count(DISTINCT model) FILTER (NOT isnan(accuracy)) AS models_scored
FROM model_scores GROUP BY run_id
"""

MODEL_ACCURACY_VERDICT_SQL = """
SELECT run_id,
       if(bool_or(accuracy > 8 AND NOT isnan(accuracy)), 'accurate', 'inaccurate') AS verdict
FROM model_scores GROUP BY run_id
"""
