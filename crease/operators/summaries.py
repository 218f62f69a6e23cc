"""Summaries of the match store: extras, dismissals, pairings, venues, margins and innings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.sources.store import Store, linked_balls, match_year


def extras_by_type(store: Store) -> DataFrame:
    """Per year and extra type: distinct balls carrying it and the runs it gave."""
    extras = store.table("db_extras", "delivery_id", "extra_type", "count").withColumnRenamed(
        "delivery_id", "id")
    balls = linked_balls(store).select("id", "match_year")
    return (extras.join(balls, "id")
            .groupBy(F.col("match_year").alias("year"), "extra_type")
            .agg(F.countDistinct("id").alias("balls"),
                 F.sum("count").cast("bigint").alias("runs")))


def dismissals_by_kind(store: Store) -> DataFrame:
    """Per year and kind of dismissal: the number of wickets on linked balls."""
    wickets = store.table("db_wickets", "delivery_id", "kind").withColumnRenamed("delivery_id", "id")
    balls = linked_balls(store).select("id", "match_year")
    return (wickets.join(balls, "id")
            .groupBy(F.col("match_year").alias("year"), "kind")
            .agg(F.count(F.lit(1)).alias("wickets")))


def head_to_head(store: Store) -> DataFrame:
    """Games, wins per side and undecided games per pair of teams and gender.

    Only matches with exactly two team rows carrying two distinct, non-null
    names count; ``team_a`` is the smaller name in byte order. A win counts
    for the side whose name the winner's team row carries, wherever that row
    comes from.
    """
    teams = store.table("db_teams", "id", "name", "matches_id")
    pairs = (teams.groupBy(F.col("matches_id").alias("id"))
             .agg(F.count(F.lit(1)).alias("rows"), F.count("name").alias("named"),
                  F.min("name").alias("team_a"), F.max("name").alias("team_b"))
             .where((F.col("rows") == 2) & (F.col("named") == 2)
                    & (F.col("team_a") != F.col("team_b"))))
    winners = teams.select(F.col("id").alias("winner_id"), F.col("name").alias("winner_name"))
    matches = (store.table("db_matches", "id", "gender", "winner_id")
               .join(pairs, "id")
               .join(winners, "winner_id", "left"))
    return (matches.groupBy("team_a", "team_b", "gender")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.count(F.when(F.col("winner_name") == F.col("team_a"), 1)).alias("wins_a"),
                 F.count(F.when(F.col("winner_name") == F.col("team_b"), 1)).alias("wins_b"))
            .withColumn("undecided", F.col("games") - F.col("wins_a") - F.col("wins_b")))


def player_appearances(store: Store) -> DataFrame:
    """Distinct matches per (team name, player name)."""
    players = store.table("db_players", "name", "team_id").withColumnRenamed("name", "player_name")
    teams = store.table("db_teams", "id", "name", "matches_id").select(
        F.col("id").alias("team_id"), F.col("name").alias("team_name"), "matches_id")
    return (players.join(teams, "team_id")
            .where(F.col("team_name").isNotNull() & F.col("player_name").isNotNull())
            .groupBy("team_name", "player_name")
            .agg(F.countDistinct("matches_id").alias("matches")))


def venue_summary(store: Store) -> DataFrame:
    """Matches, first and last date and distinct teams per (venue, city)."""
    matches = store.table("db_matches", "id", "venue", "city", "match_date")
    per_venue = matches.groupBy("venue", "city").agg(
        F.count(F.lit(1)).alias("matches"), F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"))
    teams = (store.table("db_teams", "name", "matches_id").where(F.col("name").isNotNull())
             .join(matches.select(F.col("id").alias("matches_id"), "venue", "city"), "matches_id")
             .groupBy(F.col("venue").alias("t_venue"), F.col("city").alias("t_city"))
             .agg(F.countDistinct("name").alias("teams")))
    joined = per_venue.join(
        teams, F.col("venue").eqNullSafe(F.col("t_venue")) & F.col("city").eqNullSafe(F.col("t_city")),
        "left")
    return joined.select("venue", "city", "matches", "first_date", "last_date",
                         F.coalesce(F.col("teams"), F.lit(0)).cast("bigint").alias("teams"))


def match_margins(store: Store) -> DataFrame:
    """Per year, gender and margin kind: wins, largest and mean margin (D/L included)."""
    outcomes = store.table("db_outcomes", "matches_id", "by_runs", "by_wickets")
    matches = store.table("db_matches", "id", "match_date", "gender").select(
        F.col("id").alias("matches_id"), match_year().alias("year"), "gender")
    margins = outcomes.join(matches, "matches_id").select(
        "year", "gender",
        F.explode(F.array(
            F.struct(F.lit("runs").alias("kind"), F.col("by_runs").alias("margin")),
            F.struct(F.lit("wickets").alias("kind"), F.col("by_wickets").alias("margin")),
        )).alias("m")).select("year", "gender", "m.kind", "m.margin").where(F.col("margin").isNotNull())
    return margins.groupBy("year", "gender", "kind").agg(
        F.count(F.lit(1)).alias("wins"), F.max("margin").cast("int").alias("max_margin"),
        F.avg("margin").alias("mean_margin"))


def innings_totals(store: Store) -> DataFrame:
    """Overs, balls, runs and wickets per innings, with the batting team's name.

    Wickets are reduced per delivery and balls per over before being joined
    to innings, so each join sees one row per delivery or per over.
    """
    wickets = (store.table("db_wickets", "delivery_id")
               .groupBy(F.col("delivery_id").alias("id")).agg(F.count(F.lit(1)).alias("wickets")))
    per_over = (store.table("db_deliveries", "id", "over_id", "runs_batter", "runs_extras")
                .join(wickets, "id", "left")
                .groupBy("over_id")
                .agg(F.count(F.lit(1)).alias("balls"),
                     F.sum(F.coalesce(F.col("runs_batter").cast("bigint"), F.lit(0))
                           + F.coalesce(F.col("runs_extras"), F.lit(0))).alias("runs"),
                     F.sum(F.coalesce(F.col("wickets"), F.lit(0))).alias("wickets")))
    per_innings = (store.table("db_overs", "id", "inning_id")
                   .join(per_over.withColumnRenamed("over_id", "id"), "id", "left")
                   .groupBy(F.col("inning_id").alias("innings_id"))
                   .agg(F.count(F.lit(1)).alias("overs"),
                        F.sum(F.coalesce(F.col("balls"), F.lit(0))).alias("balls"),
                        F.sum(F.coalesce(F.col("runs"), F.lit(0))).alias("runs"),
                        F.sum(F.coalesce(F.col("wickets"), F.lit(0))).alias("wickets")))
    teams = store.table("db_teams", "id", "name").select(
        F.col("id").alias("team_id"), F.col("name").alias("team_name"))
    innings = (store.table("db_innings", "id", "matches_id", "team_id")
               .withColumnRenamed("id", "innings_id")
               .join(teams, "team_id", "left")
               .join(per_innings, "innings_id", "left"))
    return innings.select(
        "innings_id", "matches_id", "team_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("overs", "balls", "runs", "wickets")])
