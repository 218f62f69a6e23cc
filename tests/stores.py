"""A small made-up match store with the faults of a real export: references into other matches, repeated players, rows without a match."""

from __future__ import annotations

import datetime as dt
import random

from crease.sources.store import Store

COLUMNS = {
    "db_matches": "id long, match_date date, gender string, winner_id long",
    "db_teams": "id long, name string, matches_id long",
    "db_outcomes": "id long, matches_id long, method string, bowl_out_id long, eliminator_id long",
    "db_players": "id long, name string, team_id long",
    "db_innings": "id long, matches_id long, team_id long",
    "db_overs": "id long, inning_id long",
    "db_deliveries": "id long, over_id long, batter_id long, bowler_id long, non_striker_id long, runs_batter int",
    "db_wickets": "id long, delivery_id long, player_out_id long, kind string",
    "db_extras": "id long, delivery_id long, extra_type string",
}


def made_up_rows(seed: int = 1, matches: int = 40) -> dict[str, list[tuple]]:
    draw = random.Random(seed)
    rows: dict[str, list[tuple]] = {name: [] for name in COLUMNS}
    sides = ["Alpha", "Beta", "Gamma", "alpha ", "Délta"]
    names = ["Ann", "Bob", "Cat", "ann", "Ánn", None]
    every_team = list(range(matches * 2 + 3))
    every_player = list(range(matches * 8 + 5))
    for m in range(matches):
        day = None if draw.random() < 0.1 else dt.date(2018, 1, 1) + dt.timedelta(days=draw.randrange(700))
        pair = draw.sample(sides, 2)
        own = [2 * m, 2 * m + 1]
        rows["db_matches"].append((m, day, draw.choice(["male", "male", "female", None]), draw.choice([*own, *own, None, draw.choice(every_team)])))
        rows["db_outcomes"].append((m, m if draw.random() < 0.9 else 999, draw.choice([None] * 9 + ["D/L"]), draw.choice([None, own[0]]), draw.choice(every_team)))
        for k, team in enumerate(own):
            rows["db_teams"].append((team, pair[k], m if draw.random() < 0.95 else None))
            rows["db_players"] += [(team * 4 + p, draw.choice(names), team) for p in range(4)]
            rows["db_innings"].append((team, m, draw.choice([*own, None, draw.choice(every_team)])))
            if draw.random() < 0.9:
                rows["db_overs"].append((team, team))
            for b in range(6):
                ball = team * 6 + b
                who = [draw.choice([own[k] * 4 + draw.randrange(4), draw.choice(every_player), None]) for _ in range(3)]
                rows["db_deliveries"].append((ball, team, *who, draw.choice([0, 1, 4, None])))
                if b == 5:
                    rows["db_wickets"].append((ball, ball, who[0], "bowled"))
                    rows["db_extras"].append((ball, ball, "wides"))
    for name in ("db_players", "db_deliveries", "db_extras"):
        rows[name] += rows[name][:20]   # an export chunk that was written twice
    return rows


def write_store(spark, folder, rows: dict[str, list[tuple]]) -> Store:
    for name, columns in COLUMNS.items():
        spark.createDataFrame(rows.get(name, []), columns).coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return Store(spark, str(folder))
