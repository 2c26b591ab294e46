"""DuckDB SQL for the task run reports."""

TASK_RUN_HISTORY_SQL = """
SELECT run_id, task_name, scheduled_at, run_state, error_message,
       row_number() OVER (PARTITION BY task_name ORDER BY scheduled_at DESC, run_id DESC)
       AS recency,
       (epoch_us(completed_at) - epoch_us(scheduled_at)) // 1000 AS elapsed_ms
FROM task_runs
"""

TASK_OUTAGES_SQL = """
WITH finished AS (
    SELECT *, row_number() OVER task AS place, lead(completed_at) OVER task AS next_completed_at,
           row_number() OVER task
           - row_number() OVER (PARTITION BY task_name, run_state ORDER BY scheduled_at, run_id)
           AS stretch
    FROM task_runs WHERE run_state IN ('FAILED', 'SUCCEEDED')
    WINDOW task AS (PARTITION BY task_name ORDER BY scheduled_at, run_id)
)
SELECT first(run_id ORDER BY place) AS first_run_id, task_name, min(scheduled_at) AS started_at,
       first(error_message ORDER BY place) AS first_error, count(*) AS failed_runs,
       last(next_completed_at ORDER BY place) AS recovered_at
FROM finished WHERE run_state = 'FAILED' GROUP BY task_name, stretch
"""
