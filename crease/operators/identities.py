"""The persons behind stored player rows: spellings of one name joined, namesakes told apart."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.sources.store import Store

# shipped to the Python workers by value, so that executors need not have this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def plain_name(name: str | None) -> str | None:
    """A name without accents, capitals and extra white space."""
    if name is None:
        return None
    letters = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c))
    return re.sub(r"\s+", " ", letters.lower()).strip()


def _plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name, na_action="ignore")


def _persons(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Deal the entries of each name out to persons who never have two matches on one day.

    Entries come sorted by name and smallest player id. Each joins the first
    person of its name whose days are all free.
    """
    current, persons = None, []
    for frame in frames:
        found = []
        for gender, plain, first_id, days in zip(frame["gender"], frame["plain"], frame["first_id"], frame["days"]):
            if (gender, plain) != current:
                current, persons = (gender, plain), []
            days = set(days)
            person = next((p for p in persons if p[1].isdisjoint(days)), None)
            if person is None:
                person = (first_id, set())
                persons.append(person)
            person[1].update(days)
            found.append(person[0])
        yield frame[["gender", "plain", "plain_team"]].assign(person=found)


def player_identities(store: Store) -> DataFrame:
    """Every stored player id with the person it belongs to, named after that person's smallest player id.

    Players of one gender, team name and name are one entry. Entries of one name
    in different teams are one person as long as they never play on the same
    day. A player without a name, team, match or gender is a person alone. A name
    is settled in one task, which reads a row for each team that it played for.
    """
    plain = F.pandas_udf(_plain_names, "string")
    teams = store.table("db_teams", "id", "name", "matches_id").where("name is not null").select(
        F.col("id").alias("team_id"), F.col("name").alias("team"), F.col("matches_id").alias("match_id"))
    matches = store.table("db_matches", "id", "gender", "match_date").where("gender is not null").select(F.col("id").alias("match_id"), "gender", "match_date")
    players = store.table("db_players", "id", "name", "team_id")
    sides = teams.join(matches, "match_id").select("team_id", "gender", "match_date", plain("team").alias("plain_team"))
    placed = (players.where("name is not null").join(sides, "team_id")
              .select(F.col("id").alias("player_id"), plain("name").alias("plain"), "plain_team", "gender", "match_date"))
    # days as numbers: null dates are left out
    entries = placed.groupBy("gender", "plain", "plain_team").agg(
        F.min("player_id").alias("first_id"), F.collect_set(F.unix_date("match_date")).alias("days"))
    persons = (entries.repartition("gender", "plain").sortWithinPartitions("gender", "plain", "first_id")
               .mapInPandas(_persons, "gender string, plain string, plain_team string, person bigint"))
    known = placed.join(persons, ["gender", "plain", "plain_team"]).select("player_id", "person")
    return players.select(F.col("id").alias("player_id")).join(known, "player_id", "left").select(
        "player_id", F.coalesce("person", "player_id").cast("string").alias("person_id"))
