"""Helpers to compare a Spark result with reference SQL run on DuckDB."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

STORE_TABLES = ("db_matches", "db_teams", "db_outcomes", "db_players", "db_innings",
                "db_overs", "db_deliveries", "db_wickets", "db_extras")


def duckdb_rows(data_dir: str, sql: str, tables=STORE_TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, cols, rows):
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = as_multiset(tuple(r) for r in spark_df.collect())
    want = as_multiset(rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
