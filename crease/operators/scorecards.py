"""Scorecards and score checks worked out from accepted match documents.

Input are prepared documents (:func:`crease.operators.normalize.prepare`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions import rules
from crease.operators.batting import NOT_BOWLER_WICKETS
from crease.operators.documents import keep_where


def innings_balls(docs: DataFrame) -> DataFrame:
    """Every innings with all its ``balls`` in order: ``source, innings_pos, team, balls``."""
    innings = docs.select("source", F.posexplode(F.coalesce("doc.innings", F.array())).alias("innings_pos", "inn"))
    balls = F.flatten(F.transform(F.coalesce("inn.overs", F.array()), lambda o: F.coalesce(o["deliveries"], F.array())))
    return innings.select("source", F.col("innings_pos").cast("int").alias("innings_pos"), F.col("inn.team").alias("team"), balls.alias("balls"))


def batting_scorecards(docs: DataFrame) -> DataFrame:
    """One row per innings and name that bats, stands at the other end or is dismissed in it.

    Names are placed in the order in which they first occur. The last
    dismissal of a name counts. A wicket that is not the bowler's has no
    bowler. A document holds its innings whole, so a card is made where it is read.
    """
    present = F.flatten(F.transform("balls", lambda d: F.concat(
        F.array(d["batter"], d["non_striker"]), F.coalesce(d["wickets"]["player_out"], F.array()))))
    outs = F.flatten(F.transform("balls", lambda d: F.transform(F.coalesce(d["wickets"], F.array()), lambda w: F.struct(
        w["player_out"].alias("name"), w["kind"].alias("kind"), d["bowler"].alias("bowler")))))
    innings = innings_balls(docs).select(
        "source", "innings_pos", "team", F.col("balls.batter").alias("batters"), outs.alias("outs"),
        F.transform(F.col("balls.runs.batter"), lambda runs: F.coalesce(rules.as_int(runs), F.lit(0))).alias("scored"),
        F.filter(F.array_distinct(present), lambda name: name.isNotNull()).alias("names"))
    cards = F.transform("names", lambda name, k: F.struct(
        name.alias("batter"), (k + 1).alias("place"), F.filter("scored", lambda _, ball: F.get("batters", ball) == name).alias("faced"),
        F.try_element_at(F.filter("outs", lambda out: out["name"] == name), F.lit(-1)).alias("wicket")))
    credited = ~F.coalesce(F.col("wicket.kind").isin(list(NOT_BOWLER_WICKETS)), F.lit(False))

    def hits(runs: int) -> Column:
        return F.size(F.filter("faced", lambda r: r == runs)).cast("bigint")

    return innings.select("source", "innings_pos", "team", F.inline(cards)).select(
        "source", "innings_pos", "batter", "team", "place",
        F.aggregate("faced", F.lit(0).cast("bigint"), lambda total, r: total + r).alias("runs"), F.size("faced").cast("bigint").alias("balls"),
        hits(4).alias("fours"), hits(6).alias("sixes"),
        F.col("wicket.kind").alias("kind"), F.when(credited, F.col("wicket.bowler")).alias("bowler"))


def innings_runs(innings: Column) -> Column:
    """All runs of an innings, extras included."""
    balls = F.flatten(F.transform(F.coalesce(innings["overs"], F.array()), lambda o: F.coalesce(o["deliveries"], F.array())))
    return F.aggregate(balls, F.lit(0).cast("bigint"), lambda total, d: total
                       + F.coalesce(rules.as_int(d["runs"]["batter"]), F.lit(0))
                       + F.coalesce(rules.as_int(d["runs"]["extras"]), F.lit(0)))


def result_mismatch(docs: DataFrame) -> DataFrame:
    """Limited-overs matches whose recorded winner or margin in runs contradicts their balls.

    Only matches of two innings by different teams that were played to an end
    by the usual rules are checked. Each document is checked by itself.
    """
    info = F.col("doc.info")
    first, second = F.get(F.col("doc.innings"), 0), F.get(F.col("doc.innings"), 1)
    outcome = info["outcome"]
    checked = (info["overs"].isNotNull() & outcome["method"].isNull() & (F.size("doc.innings") == 2)
               & (first["team"] != second["team"]) & ~outcome["result"].eqNullSafe("no result"))
    scores = keep_where(docs.select("source", "doc"), checked).select(
        "source", innings_runs(first).alias("first_runs"), innings_runs(second).alias("second_runs"),
        outcome["winner"].alias("winner"), first["team"].alias("first_team"), second["team"].alias("second_team"),
        rules.as_int(outcome["by"]["runs"]).alias("by_runs"))
    lead = F.col("first_runs") - F.col("second_runs")
    scored = scores.withColumn("score_winner", F.when(lead > 0, F.col("first_team")).when(lead < 0, F.col("second_team")))
    wrong = ~F.col("winner").eqNullSafe(F.col("score_winner")) | F.coalesce(F.col("by_runs") != lead, F.lit(False))
    return keep_where(scored, wrong).select("source", "first_runs", "second_runs", "winner", "score_winner", "by_runs")
