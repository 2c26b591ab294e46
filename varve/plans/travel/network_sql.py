"""DuckDB reference queries for graph analysis of travel data."""

TRAVEL_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE bookings AS (
    SELECT DISTINCT person_id, person_name, flight_id, travel_date
    FROM travel_raw WHERE person_id IS NOT NULL
), links AS MATERIALIZED (
    SELECT DISTINCT a.person_id AS one, b.person_id AS other
    FROM bookings a JOIN bookings b USING (person_name, flight_id, travel_date)
), reached AS (
    SELECT person_id, person_id AS member FROM bookings
    UNION
    SELECT person_id, other FROM reached JOIN links ON member = one
)
SELECT person_id, min(member) AS master_id, count(*) AS group_size FROM reached GROUP BY person_id
"""

TRAVEL_ROUTE_HOPS_SQL = """
WITH RECURSIVE routes AS MATERIALIZED (
    SELECT DISTINCT source, destination FROM travel_raw WHERE source <> destination
), paths (source, destination, hops) USING KEY (source, destination) AS (
    SELECT *, 1 FROM routes
    UNION ALL
    SELECT DISTINCT p.source, r.destination, p.hops + 1
    FROM paths p JOIN routes r ON r.source = p.destination
    WHERE p.source <> r.destination AND NOT EXISTS (
        FROM recurring.paths k WHERE k.source = p.source AND k.destination = r.destination
    )
)
SELECT * FROM paths
"""
