"""DuckDB SQL reference queries for the network jobs."""

from farecraft.plans import shared_sql as sql

_LEGS = f"""(
    FROM {sql.explode_legs("itineraries")}
    WHERE departure_airport <> '' AND arrival_airport <> '' AND departure_airport <> arrival_airport
)"""


def _shortest_paths_cte(edges_query: str) -> str:
    """Build the CTEs ``edge``, from ``edges_query``, and ``path`` (a, b, cost), its shortest paths."""
    return f"""
    WITH RECURSIVE edge(a, b, cost) AS MATERIALIZED ({edges_query}),
    path(a, b, cost) USING KEY (a, b) AS (
        FROM edge
        UNION ALL
        SELECT path.a, edge.b, min(path.cost + edge.cost)
        FROM path JOIN edge ON edge.a = path.b
        LEFT JOIN recurring.path known ON known.a = path.a AND known.b = edge.b
        WHERE known.cost IS NULL OR path.cost + edge.cost < known.cost
        GROUP BY path.a, edge.b
    )"""


FEWEST_LEGS = f"""
{_shortest_paths_cte(f"SELECT DISTINCT departure_airport, arrival_airport, 1 FROM {_LEGS}")}
SELECT a AS from_airport, b AS to_airport, cost AS legs FROM path WHERE a <> b
"""

TICKET_CHAINS = f"""
{_shortest_paths_cte(f"SELECT {sql.ROUTE}, min(fare) FROM {sql.DAILY_FARES} GROUP BY ALL")}
SELECT a AS from_airport, b AS to_airport, path.cost AS chain_fare, edge.cost AS direct_fare
FROM path LEFT JOIN edge USING (a, b) WHERE a <> b
"""

AIRLINE_COMPONENTS = f"""
WITH RECURSIVE edge AS MATERIALIZED (
    SELECT DISTINCT airline_code, unnest([departure_airport, arrival_airport]) AS a,
           unnest([arrival_airport, departure_airport]) AS b
    FROM {_LEGS} WHERE airline_code <> ''
), linked AS (
    FROM edge
    UNION
    SELECT edge.airline_code, linked.a, edge.b
    FROM linked JOIN edge ON edge.airline_code = linked.airline_code AND edge.a = linked.b
)
SELECT airline_code, a AS airport_code, min(b) AS component, count(*) AS airports
FROM linked GROUP BY ALL
"""

BUSIEST_LINKS = f"""
SELECT departure_airport, arrival_airport, count(*) AS legs FROM {_LEGS}
GROUP BY departure_airport, arrival_airport QUALIFY legs >= 0.0015 * sum(legs) OVER ()
"""
