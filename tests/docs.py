"""Small invented match documents for tests, with the odd shapes the loader must handle.

All teams, players, venues and matches here are made up for the tests.
"""

from __future__ import annotations

import copy
import datetime as dt
import json


def match(teams=("Alpha", "Beta"), date="2019-03-04", winner="Alpha", method=None, innings=2,
          overs=2, balls=3, gender="male", match_type="T20", event=True):
    rosters = {t: [f"{t} P{k}" for k in range(3)] for t in teams if isinstance(t, str)}
    names = [t for t in teams if isinstance(t, str)]
    inns = []
    for i in range(innings):
        bat, bowl = names[i % 2], names[(i + 1) % 2]
        ovs = []
        for o in range(overs):
            ds = []
            for b in range(balls):
                d = {"batter": rosters[bat][b % 3], "bowler": rosters[bowl][0],
                     "non_striker": rosters[bat][(b + 1) % 3],
                     "runs": {"batter": b, "extras": 1 if b == 1 else 0, "total": b + (1 if b == 1 else 0)}}
                if b == 1:
                    d["extras"] = {"wides": 1}
                if b == 2 and o == 0:
                    d["wickets"] = [{"player_out": rosters[bat][b % 3], "kind": "bowled"}]
                ds.append(d)
            ovs.append({"over": o, "deliveries": ds})
        inns.append({"team": bat, "overs": ovs})
    outcome = {"winner": winner, "by": {"runs": 5}} if winner else {"result": "no result"}
    if method:
        outcome["method"] = method
    info = {"balls_per_over": 6, "city": "Town", "dates": [date], "gender": gender,
            "match_type": match_type, "overs": 20, "outcome": outcome, "players": rosters,
            "season": date[:4], "team_type": "club", "teams": list(teams), "venue": "Ground"}
    if event:
        info["event"] = {"name": "Cup", "match_number": 1}
    return {"meta": {"data_version": "1.0", "created": date, "revision": 1}, "info": info,
            "innings": inns}


def variants():
    """(path suffix, body, expected status) covering accepted and rejected shapes."""
    good = match()
    quoted_overs = copy.deepcopy(good)
    quoted_overs["info"]["overs"] = "20"
    numeric_team = match(teams=("Alpha", 7, "Beta"))
    abandoned = match(innings=0, winner=None)
    spaced = copy.deepcopy(good)
    spaced["innings"][0]["overs"][0]["deliveries"][0]["batter"] = "Alpha P0 "
    bad_int = copy.deepcopy(good)
    bad_int["innings"][0]["overs"][0]["deliveries"][0]["runs"]["batter"] = 1.5
    big_int = copy.deepcopy(good)
    big_int["info"]["outcome"]["by"]["runs"] = 2 ** 33
    word_int = copy.deepcopy(good)
    word_int["info"]["overs"] = "twenty"
    bad_date = match(date="2019-02-30")
    long_venue = copy.deepcopy(good)
    long_venue["info"]["venue"] = "V" * 101
    no_info = copy.deepcopy(good)
    del no_info["info"]
    no_kind = copy.deepcopy(good)
    del no_kind["innings"][0]["overs"][0]["deliveries"][2]["wickets"][0]["kind"]
    null_players = copy.deepcopy(good)
    null_players["info"]["players"] = None
    text = json.dumps(good)
    return [
        ("good", text, "accepted"),
        ("pretty", json.dumps(good, indent=2, ensure_ascii=True), "accepted"),
        ("quoted_overs", json.dumps(quoted_overs), "accepted"),
        ("numeric_team", json.dumps(numeric_team), "accepted"),
        ("abandoned", json.dumps(abandoned), "accepted"),
        ("spaced", json.dumps(spaced), "accepted"),
        ("no_event", json.dumps(match(event=False)), "accepted"),
        ("dl", json.dumps(match(method="D/L", date="2019-05-01")), "accepted"),
        ("bad_int", json.dumps(bad_int), "rejected"),
        ("big_int", json.dumps(big_int), "rejected"),
        ("word_int", json.dumps(word_int), "rejected"),
        ("bad_date", json.dumps(bad_date), "rejected"),
        ("long_venue", json.dumps(long_venue), "rejected"),
        ("no_info", json.dumps(no_info), "rejected"),
        ("no_kind", json.dumps(no_kind), "rejected"),
        ("null_players", json.dumps(null_players), "rejected"),
        ("truncated", text[: len(text) // 2], "rejected"),
        ("empty", "", "rejected"),
        ("blank", "   \n", "rejected"),
        ("array", "[" + text + "]", "rejected"),
        ("trailing", text + " extra", "rejected"),
        ("single_quotes", text.replace('"', "'"), "rejected"),
    ]


def listing_rows(base=dt.datetime(2019, 6, 1)):
    """Landing listing rows: every variant once, plus an exact repeat, a copy under a second
    path, and a re-delivered path whose newer version is rejected."""
    rows = []
    for k, (name, body, _) in enumerate(variants()):
        rows.append((f"s3://landing.example/raw/feed=f{k % 2}/2019/{name}.json", f"f{k % 2}",
                     base + dt.timedelta(hours=k), body))
    rows.append(rows[0])
    rows.append((rows[0][0].replace(".json", "_copy.json"), "f0", base, rows[0][3]))
    redelivered = "s3://landing.example/raw/feed=f1/2019/redo.json"
    rows.append((redelivered, "f1", base, json.dumps(match(teams=("Gamma", "Delta"), winner="Gamma"))))
    rows.append((redelivered, "f1", base + dt.timedelta(days=3), "{"))
    return rows


LISTING_SCHEMA = "path string, feed string, modified timestamp_ntz, body string"


def expected_status():
    """Path to expected status for the current version of each path."""
    out = {}
    for path, _, _, body in listing_rows():
        out[path] = None
    status = {name: st for name, _, st in variants()}
    for path in out:
        stem = path.rsplit("/", 1)[1].removesuffix(".json")
        out[path] = "rejected" if stem == "redo" else status.get(stem.removesuffix("_copy"), "accepted")
    return out
