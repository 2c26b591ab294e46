"""DuckDB reference queries for the per-post history and the change feed."""

from varve.plans.posts.shared_sql import posts

POSTS_VERSION_HISTORY_SQL = f"""
WITH sightings AS (
    FROM ({posts()}) QUALIFY row_number()
        OVER (PARTITION BY user_id, post_id, unique_number ORDER BY position DESC) = 1
), versions AS (
    FROM sightings
    WINDOW seen AS (PARTITION BY user_id, post_id ORDER BY insert_ts, unique_number)
    QUALIFY row_number() OVER seen = 1 OR post_message IS DISTINCT FROM lag(post_message) OVER seen
)
SELECT user_id, post_id, row_number() OVER post AS version_no, post_message,
       insert_ts AS valid_from, lead(insert_ts) OVER post AS valid_to,
       lead('N', 1, 'Y') OVER post AS current_flag
FROM versions
WINDOW post AS (PARTITION BY user_id, post_id ORDER BY insert_ts, unique_number)
"""

POSTS_CHANGE_FEED_SQL = f"""
WITH snapshots AS (
    SELECT user_id, post_id, window_start, post_message FROM ({posts()})
    QUALIFY row_number() OVER (
        PARTITION BY user_id, post_id, window_start ORDER BY unique_number DESC, position DESC
    ) = 1
), earlier AS (
    SELECT user_id, post_id, post_message, (
        SELECT min(later.window_start) FROM snapshots later
        WHERE later.user_id = s.user_id AND later.window_start > s.window_start
    ) AS window_start
    FROM snapshots s
)
SELECT user_id, post_id, window_start,
       CASE WHEN o.post_id IS NULL THEN 'insert' WHEN n.post_id IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       o.post_message AS old_message, n.post_message AS new_message
FROM earlier o FULL JOIN snapshots n USING (user_id, post_id, window_start)
WHERE window_start IS NOT NULL
  AND (change_type <> 'update' OR old_message IS DISTINCT FROM new_message)
"""
