"""Analysts' own SQL over the match store.

Every store table is registered as a temporary view under its own name, with
repeated export rows counted once, so a statement sees the same rows the
reports do. Statements run through Spark SQL and are optimized like any
other query: filters and column choices reach the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.sources.store import STORE_TABLES, Store

# An example statement over all tables: what was played at each venue.
EXAMPLE_STATEMENT = """
WITH balls AS (
  SELECT i.matches_id, count(*) AS balls, count(DISTINCT o.id) AS overs, count(DISTINCT p.name) AS batters,
         sum(d.runs_batter + d.runs_extras) AS runs, sum(w.wickets) AS wickets, sum(x.extras) AS extras
  FROM db_deliveries d
  JOIN db_overs o ON o.id = d.over_id
  JOIN db_innings i ON i.id = o.inning_id
  LEFT JOIN db_players p ON p.id = d.batter_id
  LEFT JOIN (SELECT delivery_id, count(*) AS wickets FROM db_wickets GROUP BY delivery_id) w ON w.delivery_id = d.id
  LEFT JOIN (SELECT delivery_id, sum(count) AS extras FROM db_extras GROUP BY delivery_id) x ON x.delivery_id = d.id
  GROUP BY i.matches_id
)
SELECT m.venue, count(*) AS matches, min(m.match_date) AS first_date, max(m.match_date) AS last_date,
       count(t.name) AS decided, count(r.matches_id) AS by_method,
       sum(b.balls) AS balls, sum(b.overs) AS overs, max(b.batters) AS most_batters,
       sum(b.runs) AS runs, sum(b.wickets) AS wickets, sum(b.extras) AS extras
FROM db_matches m
LEFT JOIN db_teams t ON t.id = m.winner_id
LEFT JOIN (SELECT DISTINCT matches_id FROM db_outcomes WHERE method IS NOT NULL) r ON r.matches_id = m.id
LEFT JOIN balls b ON b.matches_id = m.id
GROUP BY m.venue
"""


def register_views(store: Store) -> list[str]:
    """Register every store table as a temporary view; returns the view names."""
    for name in STORE_TABLES:
        store.table(name).createOrReplaceTempView(name)
    return list(STORE_TABLES)


def run_sql(spark: SparkSession, store: Store, statement: str) -> DataFrame:
    """Run one SQL statement against the store's views."""
    register_views(store)
    return spark.sql(statement)
