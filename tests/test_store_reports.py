"""Store reports against their reference SQL, on the given tables and on the odd copy."""

from pathlib import Path

import pytest

from compare import assert_same_rows, duckdb_rows
from crease import jobs, reference_sql

SQL = reference_sql.reference_sql()


def _dirs(root: Path):
    dirs = [root / "sf0.01"]
    odd = root.parent / "odd"
    if (root / "odd").is_dir():
        odd = root / "odd"
    if odd.is_dir():
        dirs.append(odd)
    return dirs


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_reference_sql(spark, data_root, name):
    for folder in _dirs(data_root):
        cols, rows = duckdb_rows(str(folder), SQL[name])
        assert_same_rows(getattr(jobs, name)(spark, str(folder)), cols, rows)


def test_adhoc_sql_sees_deduplicated_tables(spark, sf_small):
    from crease.plans import adhoc
    from crease.sources.store import Store

    store = Store(spark, sf_small)
    got = jobs.adhoc_sql(spark, sf_small, "SELECT count(*) AS n, count(DISTINCT id) AS d FROM db_deliveries")
    row = got.first()
    assert row.n == row.d
    assert jobs.adhoc_sql(spark, sf_small).count() == store.table("db_matches").select("venue").distinct().count()
    assert "db_matches" in adhoc.register_views(store)
