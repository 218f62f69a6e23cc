"""Best teams and strike rates on a small store written out by hand. Teams, players and matches are made up."""

import datetime as dt

import pytest

from crease import jobs
from crease.operators import batting

COLUMNS = {
    "matches": "id long, city string, event_name string, match_date date, gender string, match_type string, team_type string, "
               "winner_id long, venue string",
    "teams": "id long, name string, matches_id long, team_type string",
    "outcomes": "id long, matches_id long, method string, result string, winner_id long",
    "players": "id long, name string, team_id long",
    "innings": "id long, matches_id long, team_id long",
    "overs": "id long, inning_id long, over_number int",
    "deliveries": "id long, over_id long, batter_id long, bowler_id long, non_striker_id long, runs_batter int, runs_extras int, "
                  "total_runs int",
}


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("store"))
    # eight men's matches with one win for each side, one decided by D/L, one women's match
    winners = {1: 11, 2: 22, 9: 91, 10: 102}
    sides = {9: ("Gamma", "Delta")}
    day = dt.date(2019, 5, 1)
    rows = {
        "matches": [(m, None, None, day, "female" if m == 9 else "male", "T20", None, winners.get(m), None) for m in range(1, 11)],
        "teams": [(m * 10 + k + 1, sides.get(m, ("Alpha", "Beta"))[k], m, None) for m in range(1, 11) for k in (0, 1)],
        "outcomes": [(m, m, "D/L" if m == 10 else None, None, None) for m in range(1, 11)],
        "players": [(1, "Ann", 11), (2, "Bob", 11), (3, "Cat", 11), (4, "Dan", 11)],
        "innings": [(1, 1, 11)],
        "overs": [(1, 1, 0)],
        "deliveries": [(k, 1, batter, 4, 1, runs, 0, None) for k, (batter, runs) in enumerate(
            [(1, 4), (1, 6), (2, 5), (2, 5), (3, 1), (4, None)])],
    }
    for name, columns in COLUMNS.items():
        spark.createDataFrame(rows[name], columns).write.parquet(f"{folder}/db_{name}.parquet")
    return folder


def test_half_a_percent_rounds_to_even(spark, store):
    assert [tuple(r) for r in jobs.win_records(spark, store).collect()] == [
        ("Alpha", 2019, "male", 8, 1, 12.0), ("Beta", 2019, "male", 8, 1, 12.0), ("Gamma", 2019, "female", 1, 1, 100.0)]


def test_best_team_of_each_gender(spark, store):
    found = [(r["name"], r["gender"], r["rank"]) for r in jobs.best_teams(spark, store).collect()]
    assert found == [("Gamma", "female", 1), ("Alpha", "male", 1)]


def test_strike_rates_put_unknown_first_and_share_ranks(spark, store):
    want = [("Dan", 1), ("Ann", 2), ("Bob", 2), ("Cat", 4)]
    for report in (jobs.strike_rates, jobs.strike_rate_ranks, jobs.strike_rates_by_year):
        assert sorted((r["rank"], r["name"]) for r in report(spark, store).collect()) == [(rank, name) for name, rank in want]


def test_yearly_strike_rates_keep_the_best_before_the_shuffle(spark, store):
    plan = batting.strike_rates_by_year(jobs._store(spark, store), k=2)
    assert "WindowGroupLimit" in plan._jdf.queryExecution().executedPlan().toString()
    assert [(r["name"], r["rank"]) for r in plan.orderBy("rank", "name").collect()] == [("Dan", 1), ("Ann", 2)]
