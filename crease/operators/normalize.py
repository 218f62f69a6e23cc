"""Flatten accepted match documents into the nine match tables.

Every level is loaded in full: all innings, all overs, all balls, all
wickets and extras. Names are kept byte for byte.

Ids are strings derived from the document's path and list positions, so they
are stable across reloads whatever the file order or partitioning, and each
child row carries its parent's id:

=========== ===================================
matches     ``<source>``
teams       ``<source>#t<team_pos>``
outcomes    ``<source>#outcome``
players     ``<source>#t<team_pos>p<player_pos>``
innings     ``<source>#i<innings_pos>``
overs       ``<source>#i<innings_pos>.o<over_pos>``
deliveries  ``<source>#i<i>.o<o>.b<ball_pos>``
wickets     ``<source>#i<i>.o<o>.b<b>.w<wicket_pos>``
extras      ``<delivery id>#<url-encoded extra type>``
=========== ===================================

The text after the last ``#`` never contains ``#``, so an id splits back
into its parts unambiguously and ids are unique within each table.

Names are resolved to ids inside the document (a team by its first text
entry in ``info.teams``, a player by the first roster entry with that exact
name), so no join is needed and names never resolve to another match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions import rules
from crease.operators.documents import string_teams


def _empty_if_null(values: Column) -> Column:
    return F.coalesce(values, F.array())


def _team_pos(name: Column) -> Column:
    return F.get(F.filter(F.col("_teams"), lambda t: t["name"] == name), 0)["pos"]


def _team_id(pos: Column) -> Column:
    return F.when(pos.isNotNull(), F.concat(F.col("source"), F.lit("#t"), pos.cast("string")))


def _player_known(name: Column) -> Column:
    return F.coalesce(F.array_position("_names", name) > 0, F.lit(False))


def _player_id(name: Column) -> Column:
    # runs for every name on every ball, so it is a plain search in lists that are made once for each document
    return F.concat(F.col("source"), F.get(F.col("_name_places"), (F.array_position("_names", name) - 1).cast("int")))


def prepare(accepted: DataFrame) -> DataFrame:
    """Per-document columns the tables share: text teams, roster, first date and year."""
    docs = accepted.select(
        "source", "doc", string_teams(F.col("doc")).alias("_teams"),
        rules.real_date(F.get(F.col("doc.info.dates"), 0)).alias("match_date"))
    keyed = F.transform(
        _empty_if_null(F.map_entries(F.col("doc.info.players"))),
        lambda e: F.struct(e["key"].alias("team"), _team_pos(e["key"]).alias("team_pos"),
                           e["value"].alias("names")))
    roster = F.array_sort(F.flatten(F.transform(
        F.filter(keyed, lambda e: e["team_pos"].isNotNull()),
        lambda e: F.transform(_empty_if_null(e["names"]), lambda n, k: F.struct(
            e["team_pos"].alias("team_pos"), k.alias("player_pos"),
            e["team"].alias("team"), n.alias("name"))))))
    places = F.transform("_roster", lambda p: F.concat(
        F.lit("#t"), p["team_pos"].cast("string"), F.lit("p"), p["player_pos"].cast("string")))
    return docs.withColumn("_roster", roster).withColumns({
        "_names": F.col("_roster.name"), "_name_places": places, "match_year": F.year("match_date").cast("int")})


def _winner(name: Column) -> Column:
    return F.when(_team_pos(name).isNotNull(), name)


def matches(docs: DataFrame) -> DataFrame:
    """One row per accepted document."""
    info = F.col("doc.info")
    winner = info["outcome"]["winner"]
    return docs.select(
        F.col("source").alias("id"),
        F.lit(None).cast("int").alias("balls_per_over"),
        info["city"].alias("city"),
        info["event"]["name"].alias("event_name"),
        "match_date",
        rules.as_int(info["event"]["match_number"]).alias("match_number"),
        F.lit(None).cast("string").alias("match_group"),
        info["gender"].alias("gender"),
        info["match_type"].alias("match_type"),
        F.lit(None).cast("int").alias("match_type_number"),
        info["team_type"].alias("team_type"),
        rules.as_int(info["overs"]).alias("overs"),
        _team_id(_team_pos(winner)).alias("winner_id"),
        F.lit(None).cast("string").alias("outcome_id"),
        F.lit(None).cast("string").alias("player_of_match_id"),
        F.lit(None).cast("string").alias("toss_decision"),
        F.lit(None).cast("string").alias("toss_winner_id"),
        info["venue"].alias("venue"),
        "source",
        _winner(winner).alias("winner"),
        "match_year",
    )


def teams(docs: DataFrame) -> DataFrame:
    """One row per text entry of ``info.teams``: a team in a match."""
    return (docs.select("source", "match_year", F.col("doc.info.team_type").alias("team_type"),
                        F.inline("_teams"))
            .select(_team_id(F.col("pos")).alias("id"), "name", F.col("source").alias("matches_id"),
                    "team_type", "source", F.col("pos").alias("team_pos"), "match_year"))


def outcomes(docs: DataFrame) -> DataFrame:
    """One outcome row per accepted document; named teams resolve whether or not a margin is given."""
    outcome = F.col("doc.info.outcome")
    return docs.select(
        F.concat(F.col("source"), F.lit("#outcome")).alias("id"),
        F.col("source").alias("matches_id"),
        rules.as_int(outcome["by"]["innings"]).alias("by_innings"),
        rules.as_int(outcome["by"]["runs"]).alias("by_runs"),
        rules.as_int(outcome["by"]["wickets"]).alias("by_wickets"),
        _team_id(_team_pos(outcome["bowl_out"])).alias("bowl_out_id"),
        _team_id(_team_pos(outcome["eliminator"])).alias("eliminator_id"),
        outcome["method"].alias("method"),
        outcome["result"].alias("result"),
        _team_id(_team_pos(outcome["winner"])).alias("winner_id"),
        "source",
        _winner(outcome["winner"]).alias("winner"),
        _winner(outcome["bowl_out"]).alias("bowl_out"),
        _winner(outcome["eliminator"]).alias("eliminator"),
        "match_year",
    )


def players(docs: DataFrame) -> DataFrame:
    """One row per roster name of a key of ``info.players`` that names a team of the match."""
    return (docs.select("source", "match_year", F.inline("_roster"))
            .select(F.concat(_team_id(F.col("team_pos")), F.lit("p"), F.col("player_pos").cast("string")).alias("id"),
                    "name", _team_id(F.col("team_pos")).alias("team_id"),
                    "source", "team", "player_pos", "match_year"))


def _innings_rows(docs: DataFrame) -> DataFrame:
    return docs.select("source", "match_year", "_teams", "_names", "_name_places",
                       F.posexplode(_empty_if_null(F.col("doc.innings"))).alias("innings_pos", "inn"))


def _innings_id(pos: str = "innings_pos") -> Column:
    return F.concat(F.col("source"), F.lit("#i"), F.col(pos).cast("string"))


def _over_id() -> Column:
    return F.concat(_innings_id(), F.lit(".o"), F.col("over_pos").cast("string"))


def _delivery_id() -> Column:
    return F.concat(_over_id(), F.lit(".b"), F.col("ball_pos").cast("string"))


def innings(docs: DataFrame) -> DataFrame:
    """One row per innings entry, with the batting team resolved inside the match."""
    team = F.col("inn.team")
    return _innings_rows(docs).select(
        _innings_id().alias("id"), F.col("source").alias("matches_id"),
        _team_id(_team_pos(team)).alias("team_id"),
        "source", F.col("innings_pos").cast("int").alias("innings_pos"), team.alias("team"),
        _team_pos(team).isNotNull().alias("team_known"), "match_year")


def _over_rows(docs: DataFrame) -> DataFrame:
    return _innings_rows(docs).select(
        "source", "match_year", "_names", "_name_places", "innings_pos", F.col("inn.team").alias("team"),
        F.posexplode(_empty_if_null(F.col("inn.overs"))).alias("over_pos", "ov"))


def overs(docs: DataFrame) -> DataFrame:
    """One row per over entry, with its over number as recorded."""
    return _over_rows(docs).select(
        _over_id().alias("id"), _innings_id().alias("inning_id"),
        rules.as_int(F.col("ov.over")).alias("over_number"),
        "source", F.col("innings_pos").cast("int").alias("innings_pos"),
        F.col("over_pos").cast("int").alias("over_pos"), "match_year")


def _ball_rows(docs: DataFrame) -> DataFrame:
    return _over_rows(docs).select(
        "source", "match_year", "_names", "_name_places", "innings_pos", "team", "over_pos",
        F.posexplode(_empty_if_null(F.col("ov.deliveries"))).alias("ball_pos", "d"))


def _positions(*names: str) -> list[Column]:
    return [F.col(n).cast("int").alias(n) for n in names]


def deliveries(docs: DataFrame) -> DataFrame:
    """One row per ball, wides and no-balls included; names resolve within the match."""
    d = F.col("d")
    return _ball_rows(docs).select(
        _delivery_id().alias("id"), _over_id().alias("over_id"),
        _player_id(d["batter"]).alias("batter_id"),
        _player_id(d["bowler"]).alias("bowler_id"),
        _player_id(d["non_striker"]).alias("non_striker_id"),
        rules.as_int(d["runs"]["batter"]).alias("runs_batter"),
        rules.as_int(d["runs"]["extras"]).alias("runs_extras"),
        F.lit(None).cast("int").alias("total_runs"),
        "source", *_positions("innings_pos", "over_pos", "ball_pos"),
        d["batter"].alias("batter"), d["bowler"].alias("bowler"), d["non_striker"].alias("non_striker"),
        _player_known(d["batter"]).alias("batter_known"),
        _player_known(d["bowler"]).alias("bowler_known"),
        _player_known(d["non_striker"]).alias("non_striker_known"),
        "match_year")


def wickets(docs: DataFrame) -> DataFrame:
    """One row per dismissal on any ball."""
    rows = _ball_rows(docs).select(
        "source", "match_year", "_names", "_name_places", "innings_pos", "over_pos", "ball_pos",
        F.posexplode(_empty_if_null(F.col("d.wickets"))).alias("wicket_pos", "w"))
    out = F.col("w.player_out")
    return rows.select(
        F.concat(_delivery_id(), F.lit(".w"), F.col("wicket_pos").cast("string")).alias("id"),
        _delivery_id().alias("delivery_id"), _player_id(out).alias("player_out_id"),
        F.col("w.kind").alias("kind"),
        "source", *_positions("innings_pos", "over_pos", "ball_pos", "wicket_pos"),
        out.alias("player_out"), _player_known(out).alias("player_out_known"), "match_year")


def extras(docs: DataFrame) -> DataFrame:
    """One row per key of a ball's extras object (the last value of a repeated key counts)."""
    rows = _ball_rows(docs).select(
        "source", "match_year", "innings_pos", "over_pos", "ball_pos",
        F.explode(F.col("d.extras")).alias("extra_type", "value"))
    return rows.select(
        F.concat(_delivery_id(), F.lit("#"), F.url_encode(F.col("extra_type"))).alias("id"),
        _delivery_id().alias("delivery_id"), "extra_type",
        rules.as_int(F.col("value")).alias("count"),
        "source", *_positions("innings_pos", "over_pos", "ball_pos"), "match_year")


# The nine loaded tables, each with its parent table and reference column.
TABLES = {
    "matches": (matches, None, None),
    "teams": (teams, "matches", "matches_id"),
    "outcomes": (outcomes, "matches", "matches_id"),
    "players": (players, "teams", "team_id"),
    "innings": (innings, "matches", "matches_id"),
    "overs": (overs, "innings", "inning_id"),
    "deliveries": (deliveries, "overs", "over_id"),
    "wickets": (wickets, "deliveries", "delivery_id"),
    "extras": (extras, "deliveries", "delivery_id"),
}


def flatten_all(docs: DataFrame) -> dict[str, DataFrame]:
    """All nine tables from prepared documents."""
    return {name: build(docs) for name, (build, _, _) in TABLES.items()}
