"""Ratings against the equations that define them, form and identities against plain versions. All matches are made up."""

import calendar
import datetime as dt

import numpy as np
import pytest

from crease.operators import batting, identities
from stores import made_up_rows, write_store


@pytest.fixture(scope="module")
def rows():
    return {name: [tuple(r) for r in dict.fromkeys(table)] for name, table in made_up_rows().items()}


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return write_store(spark, tmp_path_factory.mktemp("store"), made_up_rows())


def results_store(spark, folder, results):
    """A store of matches given as gender, winner and loser."""
    return write_store(spark, folder, {
        "db_matches": [(m, None, gender, 2 * m) for m, (gender, _, _) in enumerate(results)],
        "db_teams": [(2 * m + k, name, m) for m, (_, *names) in enumerate(results) for k, name in enumerate(names)]})


def months_before(day, months):
    """The same day some months earlier, or the last day of that month."""
    month = day.year * 12 + day.month - 1 - months
    last = calendar.monthrange(month // 12, month % 12 + 1)[1]
    return dt.date(month // 12, month % 12 + 1, min(day.day, last))


def test_form_counts_only_the_months_before_a_match(store, rows):
    names, days = {i: name for i, name, _ in rows["db_players"]}, {m: day for m, day, *_ in rows["db_matches"]}
    teams, overs, innings = {i: m for i, _, m in rows["db_teams"]}, dict(rows["db_overs"]), {i: m for i, m, _ in rows["db_innings"]}
    batted = [(names[a], innings[overs[over]], runs or 0) for _, over, a, _, _, runs in rows["db_deliveries"] if over in overs and names.get(a)]
    want = {}
    for match, name in {(teams[team], name) for _, name, team in rows["db_players"] if name and teams[team] is not None}:
        if days[match]:
            met = [(m, runs) for other, m, runs in batted if other == name and days[m] and months_before(days[match], 6) <= days[m] < days[match]]
            want[match, name] = (len({m for m, _ in met}), sum(runs for _, runs in met), len(met))
    found = {(r["match_id"], r["name"]): (r["matches"], r["runs"], r["balls"]) for r in batting.batting_form(store, months=6).collect()}
    assert found == want and any(balls for _, _, balls in want.values())


def test_spellings_are_joined_and_namesakes_on_one_day_kept_apart(spark, tmp_path):
    day = [dt.date(2020, 1, k + 1) for k in range(3)]
    store = write_store(spark, tmp_path, {
        "db_matches": [(1, day[0], "male", None), (2, day[1], "male", None), (3, day[0], "male", None), (4, None, "male", None), (5, day[2], None, None)],
        "db_teams": [(1, "Alpha", 1), (2, "ALPHA ", 2), (3, "Beta", 3), (4, "Gamma", 4), (5, "Alpha", 5), (6, None, 1)],
        "db_players": [(10, "José  Lee", 1), (11, "jose lee ", 2), (12, "José Lee", 3), (13, "JOSE LEE", 4), (14, "Jose Lee", 5), (15, None, 1),
                       (16, "Jose Lee", 6), (17, "Jose Lee", 99), (10, "José  Lee", 1)]})
    found = dict(map(tuple, identities.player_identities(store).collect()))
    # 12 plays for Beta on a day when 10 plays for Alpha; 13 has no date, so it fits the first person
    assert found == {10: "10", 11: "10", 12: "12", 13: "10", 14: "14", 15: "15", 16: "16", 17: "17"}
