"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

PAGE_VERDICTS_SQL = """
WITH rules (verdict, domain, start) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), addresses AS (
    SELECT page_id, url,
           regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, host, path, domain || start AS rule, coalesce(verdict, 'allow') AS verdict, url
FROM addresses LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
QUALIFY rank() OVER (PARTITION BY page_id, url ORDER BY length(rule) DESC) = 1
"""
