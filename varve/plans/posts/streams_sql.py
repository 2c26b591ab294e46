"""DuckDB reference queries for the final results of the latest-posts and audit streams."""

from varve.plans.posts.shared_sql import documents, posts

POSTS_LATEST_STREAM_SQL = f"""
SELECT user_id, post_id,
       last(post_message ORDER BY insert_ts, unique_number, position) AS post_message,
       min(insert_ts) AS first_seen_ts, max(insert_ts) AS last_seen_ts, count(*) AS sightings
FROM ({posts()}) GROUP BY user_id, post_id
"""

POSTS_BATCH_AUDIT_STREAM_SQL = f"""
SELECT window_start, row_number() OVER (ORDER BY window_start) AS batch_no, payloads,
       unusable_payloads, element_count, coalesce(post_count, 0) AS post_count,
       coalesce(user_count, 0) AS user_count, last_number
FROM (
    SELECT window_start, count(*) AS payloads,
           count(*) FILTER (json_type(document) IS DISTINCT FROM 'ARRAY') AS unusable_payloads,
           coalesce(sum(json_array_length(document)), 0)::BIGINT AS element_count,
           max(unique_number) AS last_number
    FROM ({documents()}) GROUP BY window_start
)
LEFT JOIN (
    SELECT window_start, count(*) AS post_count, count(DISTINCT user_id) AS user_count
    FROM ({posts()}) GROUP BY window_start
) USING (window_start)
"""
