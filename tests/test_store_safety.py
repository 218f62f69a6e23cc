"""Stored tables survive stops at awkward moments. All matches are made up for the tests."""

import datetime as dt
import json
from pathlib import Path

import pytest

from crease.plans import load as loader
from crease.plans import merge
from crease.plans.batches import Batches
from crease.streaming import landing
from docs import match

DAY = dt.datetime(2020, 1, 1)


def docs(spark, *rows):
    return spark.createDataFrame([(source, DAY + dt.timedelta(days=day), body if isinstance(body, str) else json.dumps(body))
                                  for source, day, body in rows], landing.DOCS_SCHEMA)


def winners(spark, target):
    return sorted((r["source"], r["match_date"].isoformat()) for r in loader.read_table(spark, target, "matches").collect())


@pytest.fixture
def store(spark, tmp_path):
    target = str(tmp_path / "store")
    loader.load(spark, docs(spark, ("a", 0, match(date="2019-01-01"))), target, digest="first")
    return target


def stop_before_commit(monkeypatch, job):
    def stop(*args, **options):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(Batches, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            job()


def test_stream_keeps_the_load_before_an_unfinished_one(spark, store, monkeypatch):
    stop_before_commit(monkeypatch, lambda: loader.load(spark, docs(spark, ("b", 0, match())), store))
    landing.ensure_store(spark, store)
    assert winners(spark, store) == [("a", "2019-01-01")]


def test_refresh_after_a_merge_writes_again(spark, store):
    merge.merge(spark, store, docs(spark, ("a", 1, match(date="2019-02-02"))))
    assert winners(spark, store) == [("a", "2019-02-02")]
    loader.load(spark, docs(spark, ("a", 0, match(date="2019-01-01"))), store, digest="first")
    assert winners(spark, store) == [("a", "2019-01-01")]


def test_stopped_merge_does_not_undo_a_later_refresh(spark, store, monkeypatch):
    stop_before_commit(monkeypatch, lambda: merge.merge(spark, store, docs(spark, ("a", 1, match(date="2019-02-02")))))
    loader.load(spark, docs(spark, ("a", 2, match(date="2019-03-03"))), store, digest="second")
    merge.merge(spark, store, docs(spark, ("b", 2, match(date="2019-04-04"))))
    assert winners(spark, store) == [("a", "2019-03-03"), ("b", "2019-04-04")]


def test_a_merge_writes_only_the_rows_it_brings(spark, tmp_path):
    target = str(tmp_path / "store")
    loader.load(spark, docs(spark, *[(f"m{k}", 0, match()) for k in range(20)]), target)
    reader = loader.read_tables(spark, target)
    before = {path for path in Path(target).rglob("*.parquet")}
    merge.merge(spark, target, docs(spark, ("m3", 1, match(balls=4)), ("m4", 1, "{")))
    assert before <= set(Path(target).rglob("*.parquet"))
    batch = loader.stored(spark, target).commits[-1].batch
    written = spark.read.parquet(f"{target}/deliveries/batch={batch}")
    assert {r["source"] for r in written.select("source").collect()} == {"m3"}
    assert loader.read_table(spark, target, "matches").count() == 19
    assert reader.raw("db_matches").count() == 20, "a reader that began earlier keeps what it saw"


def test_digest_sees_where_a_null_stands(spark):
    left, right = (spark.createDataFrame([row], "a string, b string") for row in (("x", None), (None, "x")))
    assert loader.multiset_digest(left) != loader.multiset_digest(right)


def test_digest_counts_repeated_rows_in_any_order(spark):
    first, second, third = (spark.createDataFrame([(x,) for x in rows], "a string") for rows in ("xxy", "yxx", "xyy"))
    assert loader.multiset_digest(first) == loader.multiset_digest(second) != loader.multiset_digest(third)


def test_versions_are_shuffled_once(spark):
    versions = docs(spark, ("a", 1, "{"), ("a", 1, "{"), ("a", 2, "{"), ("b", 2, "{"))
    found = merge.in_rounds(versions)
    assert sorted(found.groupBy("source", "round").count().collect()) == [("a", 1, 1), ("a", 2, 1), ("b", 1, 1)]
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_a_reader_opened_before_compaction_finishes(spark, tmp_path):
    store = str(tmp_path / "open")
    loader.load(spark, docs(spark, ("a", 0, match()), ("b", 0, match())), store)
    merge.merge(spark, store, docs(spark, ("a", 1, "{")))
    reader = loader.read_table(spark, store, "deliveries")
    merge.compact(spark, store)
    assert reader.count() == loader.read_table(spark, store, "deliveries").count() == 12
    merge.remove_replaced(spark, store)
    assert loader.read_table(spark, store, "deliveries").count() == 12
    assert len(list((tmp_path / "open" / "deliveries").glob("batch=*"))) == 1
