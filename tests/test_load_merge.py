"""Full loads, restarts, merges of re-delivered files and the continuous load, on invented input.

Every result is compared with a fresh uninterrupted load of the newest
versions, table by table, as multisets of rows.
"""

import datetime as dt
import json

import pytest

from crease.plans import load as loader
from crease.plans import merge
from crease.plans.batches import Batches
from crease.sources import landing as landing_source
from crease.streaming import landing
from docs import LISTING_SCHEMA, listing_rows, match


def _docs(spark, rows):
    listing = spark.createDataFrame(rows, LISTING_SCHEMA)
    return landing_source.current_documents(listing).select("source", "modified", "text")


def _digests(spark, target):
    return {name: loader.multiset_digest(loader.read_table(spark, target, name))
            for name in loader.ALL_TABLES}


@pytest.fixture(scope="module")
def fresh(spark, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("fresh") / "store")
    status = loader.load(spark, _docs(spark, listing_rows()), target)
    return target, {r.source: r for r in status.collect()}


def test_load_status_and_counts(spark, fresh):
    target, status = fresh
    accepted = [r for r in status.values() if r.status == "accepted"]
    assert all(r.reasons == [] for r in accepted)
    for name in ("innings", "overs", "deliveries", "wickets", "extras"):
        assert loader.read_table(spark, target, name).count() == sum(r[name] for r in accepted)
    rejected = {r.source for r in status.values() if r.status == "rejected"}
    stored = {r.source for r in loader.read_table(spark, target, "rejects").collect()}
    assert stored == rejected
    assert loader.read_table(spark, target, "matches").count() == len(accepted)


def test_ids_unique_and_parents_present(spark, fresh):
    target, _ = fresh
    for row in loader.id_report(spark, target).collect():
        assert row.rows == row.distinct_ids, row.table_name
        assert row.dangling_parents == 0, row.table_name


def test_restart_after_stop_gives_the_same_tables(spark, fresh, tmp_path, monkeypatch):
    target, _ = fresh
    docs = _docs(spark, listing_rows())
    restarted = str(tmp_path / "store")
    write = Batches.write

    def stop(store, batch, table, rows):
        if table == "overs":
            raise KeyboardInterrupt
        return write(store, batch, table, rows)

    with monkeypatch.context() as stopped:
        stopped.setattr(Batches, "write", stop)
        with pytest.raises(KeyboardInterrupt):
            loader.load(spark, docs, restarted, digest=loader.fingerprint(docs))
    with pytest.raises(RuntimeError):
        loader.read_tables(spark, restarted)
    loader.load(spark, docs, restarted, digest=loader.fingerprint(docs))
    assert _digests(spark, restarted) == _digests(spark, target)
    commits = loader.stored(spark, restarted).commits
    loader.load(spark, docs, restarted, digest=loader.fingerprint(docs))
    assert loader.stored(spark, restarted).commits == commits


def _redelivered_rows():
    """Versions of three paths landing over time (invented)."""
    base = dt.datetime(2020, 1, 1)
    p1, p2, p3 = (f"s3://landing.example/raw/feed=f0/2020/m{k}.json" for k in (1, 2, 3))
    return [
        (p1, "f0", base, json.dumps(match(teams=("Alpha", "Beta"), winner="Alpha"))),
        (p2, "f0", base, json.dumps(match(teams=("Gamma", "Delta"), winner="Gamma"))),
        (p1, "f0", base + dt.timedelta(days=1), json.dumps(match(teams=("Alpha", "Beta"), winner="Beta"))),
        (p2, "f0", base + dt.timedelta(days=2), "not json"),
        (p3, "f0", base + dt.timedelta(days=2), json.dumps(match(teams=("Alpha", "Gamma"), winner="Gamma"))),
        (p2, "f0", base + dt.timedelta(days=5),
         json.dumps(match(teams=("Gamma", "Delta"), winner="Delta", balls=4))),
        (p1, "f0", base + dt.timedelta(days=1), json.dumps(match(teams=("Alpha", "Beta"), winner="Beta"))),
    ]


def _brute_force_wins(rows):
    newest = {}
    for path, _, modified, body in rows:
        if path not in newest or modified > newest[path][0]:
            newest[path] = (modified, body)
    totals = {}
    for _, body in newest.values():
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        info = doc["info"]
        if info["outcome"].get("method") == "D/L":
            continue
        for team in info["teams"]:
            key = (team, int(info["dates"][0][:4]), info["gender"])
            games, wins = totals.get(key, (0, 0))
            totals[key] = (games + 1, wins + (team == info["outcome"].get("winner")))
    return {k: v for k, v in totals.items() if v[1] > 0}


def test_many_small_files_are_merged_together(spark, tmp_path):
    rows = _redelivered_rows()
    folder, target = str(tmp_path / "landing"), str(tmp_path / "streamed")
    spark.createDataFrame(rows, LISTING_SCHEMA).repartition(len(rows)).write.parquet(folder)
    landing.stream_load(spark, landing.landing_stream(spark, folder, bytes_per_batch=1 << 30), target, str(tmp_path / "ckpt"))
    assert len(loader.stored(spark, target).of("documents")) == 2   # the empty start and one merge
    loader.load(spark, _docs(spark, rows), str(tmp_path / "fresh"))
    assert _digests(spark, target) == _digests(spark, str(tmp_path / "fresh"))


def test_stored_tables_read_back_exactly(spark, fresh):
    target, _ = fresh
    written = loader.tables_from(loader.read_documents(spark, target))
    report = loader.roundtrip_report(spark, target, written).collect()
    assert {r.table_name for r in report} == set(loader.ALL_TABLES)
    assert all(r.identical and r.rows_written == r.rows_read for r in report)


def test_tables_without_balls_do_not_read_them(spark, fresh, capsys):
    target, _ = fresh
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    tables = loader.tables_from(loader.read_documents(spark, target))
    read = {}
    for name in ("matches", "teams", "outcomes", "players", "innings", "deliveries"):
        tables[name].explain()
        read[name] = "non_striker:" in capsys.readouterr().out
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert [name for name in read if read[name]] == ["deliveries"]


def test_texts_of_files_that_landed_once_are_not_sorted(spark, capsys):
    day = dt.datetime(2019, 6, 1)
    rows = [("once", day, "a"), ("again", day, "b"), ("again", day + dt.timedelta(1), "c"), ("copied", day, "d"), ("copied", day, "d")]
    newest = merge.newest_versions(spark.createDataFrame(rows, landing.DOCS_SCHEMA))
    assert sorted((r.source, r.text) for r in newest.collect()) == [("again", "c"), ("copied", "d"), ("once", "a")]
    newest.explain()
    assert "LeftAnti, BuildRight" in capsys.readouterr().out
