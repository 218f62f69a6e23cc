"""Scorecards, score checks, yearly tables and the status history. All matches are made up for the tests."""

import datetime as dt
import json

from crease.operators import batting, normalize, scorecards
from crease.operators.documents import parse_documents, validate
from crease.plans import history
from crease.plans import load as loader
from crease.streaming.landing import DOCS_SCHEMA
from docs import match

DAY = dt.datetime(2020, 1, 1)


def docs(spark, *rows):
    return spark.createDataFrame([(source, DAY + dt.timedelta(days=day), body if isinstance(body, str) else json.dumps(body))
                                  for source, day, body in rows], DOCS_SCHEMA)


def prepared(spark, *rows):
    return normalize.prepare(validate(parse_documents(docs(spark, *rows))))


def ball(batter, non_striker, runs, *wickets, bowler="Zed", extras=0):
    return {"batter": batter, "bowler": bowler, "non_striker": non_striker, "runs": {"batter": runs, "extras": extras},
            "wickets": [{"player_out": name, "kind": kind} for name, kind in wickets]}


def scored(first, second, winner=None, by=None, teams=("Alpha", "Beta"), **outcome):
    """A match in which each side has one ball that gives all of its runs."""
    body = match(teams=teams)
    body["innings"] = [{"team": team, "overs": [{"over": 0, "deliveries": [ball("Ann", "Bob", runs - 1, extras=1)]}]}
                       for team, runs in zip(teams, (first, second))]
    body["info"]["outcome"] = outcome | ({"winner": winner} if winner else {}) | ({"by": {"runs": by}} if by else {})
    return body


def test_batting_scorecard(spark):
    body = match()
    body["innings"] = [{"team": "Alpha", "overs": [
        {"over": 0, "deliveries": [ball("Ann", "Bob", 4), ball("Ann", "Bob", 6, ("Bob", "run out"))]},
        {"over": 1, "deliveries": [ball("Cat", "Ann", 0, ("Cat", "retired hurt")), ball("Ann", "Cat", 1, ("Dan", "timed out"), ("Cat", "bowled"))]},
    ]}, {"team": "Beta", "overs": []}]
    found = scorecards.batting_scorecards(prepared(spark, ("a", 0, body))).orderBy("place").collect()
    assert [tuple(r)[1:] for r in found] == [
        (0, "Ann", "Alpha", 1, 11, 3, 1, 1, None, None),
        (0, "Bob", "Alpha", 2, 0, 0, 0, 0, "run out", None),
        (0, "Cat", "Alpha", 3, 0, 1, 0, 0, "bowled", "Zed"),
        (0, "Dan", "Alpha", 4, 0, 0, 0, 0, "timed out", "Zed")]


def test_results_that_contradict_the_score(spark):
    long_match = scored(9, 5, "Beta")
    del long_match["info"]["overs"]
    rows = prepared(
        spark, ("right", 0, scored(9, 5, "Alpha", 4)), ("loser", 0, scored(9, 5, "Beta")), ("margin", 0, scored(9, 5, "Alpha", 3)),
        ("tie", 0, scored(5, 5, result="tie")), ("no winner", 0, scored(9, 5, result="draw")), ("won tie", 0, scored(5, 5, "Beta")),
        ("method", 0, scored(9, 5, "Beta", method="D/L")), ("abandoned", 0, scored(9, 5, result="no result")), ("long", 0, long_match))
    found = {r["source"]: tuple(r)[1:] for r in scorecards.result_mismatch(rows).collect()}
    assert found == {"loser": (9, 5, "Beta", "Alpha", None), "margin": (9, 5, "Alpha", "Alpha", 3),
                     "no winner": (9, 5, None, "Alpha", None), "won tie": (5, 5, "Beta", None, None)}


def test_a_corrected_date_leaves_nothing_in_the_old_year(spark, tmp_path):
    target = str(tmp_path)
    other = ("b", 0, match(date="2018-05-05"))
    loader.load(spark, docs(spark, ("a", 0, match(date="2018-12-31")), other), target)
    before = loader.read_tables(spark, target)
    loader.load(spark, docs(spark, ("a", 1, match(date="2019-01-01")), other), target)
    rows = {(r["table_name"], r["match_year"]): r["row_count"] for r in loader.rows_by_year(loader.read_tables(spark, target)).collect()}
    assert rows["matches", 2018] == rows["matches", 2019] == 1
    assert rows["deliveries", 2018] == rows["deliveries", 2019] == 12
    # a reader that began with the earlier load keeps it whole
    assert before.raw("db_deliveries").where("match_year = 2018").count() == 24


def test_a_report_on_one_year_reads_only_its_files(spark, tmp_path):
    target = str(tmp_path)
    loader.load(spark, docs(spark, ("a", 0, match(date="2018-05-05")), ("b", 0, match(date="2019-05-05"))), target)
    one = loader.read_tables(spark, target, 2019)
    assert all("match_year=2019" in path for path in {r[0] for r in one.raw("db_deliveries").select("_metadata.file_path").collect()})
    report = batting.strike_rates(one, 2019)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PartitionFilters: [isnotnull(match_year") == plan.count("FileScan")
    assert report.collect() == batting.strike_rates(loader.read_tables(spark, target), 2019).collect()


def test_history_holds_each_version_once(spark, tmp_path):
    path = str(tmp_path / "history")
    first, second = ("a", 0, scored(9, 5)), ("a", 3, "{")
    history.add_versions(spark, docs(spark, first, first, ("b", 0, scored(2, 1))), path)
    history.add_versions(spark, docs(spark, first, second), path)
    found = [(r["source"], r["version"], r["replaced_at"], r["status"], r["deliveries"], r["runs"])
             for r in history.read_history(spark, path).orderBy("source", "version").collect()]
    assert found == [("a", 1, DAY + dt.timedelta(days=3), "accepted", 2, 14), ("a", 2, None, "rejected", 0, 0),
                     ("b", 1, None, "accepted", 2, 3)]
