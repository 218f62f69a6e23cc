"""Repair of store references, and restated win records, against plain versions. All rows are made up."""

import datetime as dt
import json

from crease.plans import repair, restatements
from crease.sources.store import Store
from docs import match
from stores import made_up_rows, write_store


def plain_repair(rows):
    """Every changed reference, worked out row by row."""
    tables = {name: {r[0]: r for r in table} for name, table in rows.items()}
    match_of = {"db_matches": {m: m for m in tables["db_matches"]}}
    places = {"db_teams": 2, "db_outcomes": 1, "db_innings": 1, "db_players": 2, "db_overs": 1, "db_deliveries": 1, "db_wickets": 1, "db_extras": 1}
    for name, place in places.items():
        match_of[name] = {i: match_of[repair.PARENTS[name][1]].get(r[place]) for i, r in tables[name].items()}
    changes = {}
    for name, held in {"db_matches": [("winner_id", 3)], "db_outcomes": [("bowl_out_id", 3), ("eliminator_id", 4)], "db_innings": [("team_id", 2)],
                       "db_deliveries": [("batter_id", 2), ("bowler_id", 3), ("non_striker_id", 4)], "db_wickets": [("player_out_id", 2)]}.items():
        for i, row in tables[name].items():
            own = match_of[name][i]
            for column, place in held:
                old, kind = row[place], "db_teams" if column in ("winner_id", "bowl_out_id", "eliminator_id", "team_id") else "db_players"
                if own is None or old is None:
                    continue
                target = tables[kind].get(old)
                alike = [k for k, r in tables[kind].items() if target and target[1] is not None and r[1] == target[1] and match_of[kind][k] == own]
                if target and match_of[kind][old] == own:
                    same_team = [k for k in alike if tables[kind][k][2] == target[2]] if kind == "db_players" else []
                    new = min(same_team, default=old)
                else:
                    new = min(alike, default=None)
                if new != old:
                    changes[name, column, i] = (old, new)
    return changes, match_of


def test_references_are_led_back_to_their_own_match(spark, tmp_path):
    rows = made_up_rows(7)
    target = str(tmp_path / "repaired")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in repair.repair(write_store(spark, tmp_path / "store", rows), target).collect()}
    want, match_of = plain_repair(rows)
    assert found == want and len(want) > 100
    repaired = Store(spark, target)
    for name, matches in match_of.items():
        kept = [r["id"] for r in repaired.raw(name).collect()]
        lost = [r["id"] for r in spark.read.parquet(f"{target}/quarantine/{name}").collect()]
        assert len(set(kept)) == len(kept) and set(lost) == {i for i, m in matches.items() if m is None}
        assert set(kept) == set(matches) - set(lost) if name != "db_players" else set(kept) < set(matches) - set(lost)
    players = repaired.raw("db_players").where("name is not null")
    assert players.count() == players.select("team_id", "name").distinct().count()
    assert repair.repair(repaired, str(tmp_path / "again")).count() == 0


def test_records_as_known_at_the_end_of_their_year(spark):
    def version(path, landed, winner="Alpha", date="2019-03-04", **more):
        return path, dt.datetime.fromisoformat(landed), json.dumps(match(winner=winner, date=date, **more))

    rows = [version("on time", "2019-03-05"), version("on time", "2019-03-05"), version("late", "2020-01-01T00:00:00"),
            version("corrected", "2019-12-31T23:59:59"), version("corrected", "2020-06-01", "Beta"),
            version("moved", "2019-05-01", teams=("Gamma", "Delta"), winner="Gamma"), version("moved", "2019-06-01", date="2018-12-31", teams=("Gamma", "Delta"), winner="Gamma"),
            version("rejected", "2019-05-01", teams=("Eps", "Zeta"), winner="Eps"), ("rejected", dt.datetime(2021, 1, 1), "{"),
            version("method", "2020-05-01", teams=("Eta", "Theta"), winner="Eta", method="D/L")]
    found = restatements.win_record_restatements(spark.createDataFrame(rows, "source string, modified timestamp_ntz, text string")).collect()
    assert {tuple(r) for r in found} == {
        ("Alpha", 2019, "male", 2, 2, 100.0, 3, 2, 67.0),     # a late win, and a win that a correction took away
        ("Beta", 2019, "male", 2, 0, 0.0, 3, 1, 33.0),
        ("Gamma", 2018, "male", 0, 0, None, 1, 1, 100.0),     # its right date was only known in the year after
        ("Eps", 2019, "male", 1, 1, 100.0, 0, 0, None)}
