"""Team win records over the match store.

Match, team and outcome ids are unique in the store export, so these jobs
need no de-duplication step of their own.

A *game* is a pairing of a team row with an outcome row of the same match; a
*win* is a pairing of a match with one of its outcome rows, credited to the
name of the team row its ``winner_id`` points at (which may belong to another
match). Matches with any outcome decided by an excluded method (``D/L`` by
default) count nothing.

Games and wins are gathered as one stream of (name, gender, year, game, win)
events and summed by a single aggregate, instead of two aggregates joined
afterwards: one shuffle, with a map-side partial sum, however skewed a team
name may be.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.operators.bands import rank_in_bands
from crease.sources.store import Store, match_year, year_bounds

DEFAULT_EXCLUDED_METHODS = ("D/L",)


def excluded_match_ids(store: Store, methods: Iterable[str] = DEFAULT_EXCLUDED_METHODS) -> DataFrame:
    """Ids of matches with at least one outcome decided by one of ``methods``."""
    return (store.table("db_outcomes", "matches_id", "method")
            .where(F.col("method").isin(list(methods)))
            .select(F.col("matches_id").alias("id")))


def exclude_methods(store: Store, methods: Iterable[str] = DEFAULT_EXCLUDED_METHODS) -> DataFrame:
    """Distinct match ids that keep no outcome decided by one of ``methods``."""
    return store.table("db_matches", "id").join(excluded_match_ids(store, methods), "id", "left_anti")


def match_outcomes(store: Store, methods: Iterable[str] | None = DEFAULT_EXCLUDED_METHODS,
                   year: int | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per (match, outcome row) of matches not decided by ``methods``.

    Columns ``match_id, outcome_id, winner_id, gender, year`` plus ``extra``
    match columns. ``year`` keeps one calendar year, pushed to the scan.
    """
    matches = store.table("db_matches", "id", "match_date", "gender", "winner_id", *extra)
    if year is not None:
        matches = matches.where(year_bounds(year))
    if methods is not None:
        matches = matches.join(excluded_match_ids(store, methods), "id", "left_anti")
    outcomes = store.table("db_outcomes", "id", "matches_id").select(
        F.col("id").alias("outcome_id"), F.col("matches_id").alias("id"))
    return matches.join(outcomes, "id").select(
        F.col("id").alias("match_id"), "outcome_id", "winner_id", "gender",
        match_year().alias("year"), *extra)


def team_appearances(store: Store, methods: Iterable[str] | None = None) -> DataFrame:
    """Every team row of a match that has an outcome row: the base of the games count."""
    teams = store.table("db_teams", "id", "name", "matches_id").select(
        F.col("id").alias("team_id"), "name", F.col("matches_id").alias("match_id"))
    return teams.join(match_outcomes(store, methods), "match_id").select(
        "team_id", "name", "match_id", "outcome_id", "gender", "year")


def match_winners(store: Store, methods: Iterable[str] | None = None) -> DataFrame:
    """Every (match, outcome row) whose winner id resolves to a team row, with its name."""
    teams = store.table("db_teams", "id", "name").select(
        F.col("id").alias("winner_id"), F.col("name").alias("winner_name"))
    return match_outcomes(store, methods).join(teams, "winner_id").select(
        "match_id", "outcome_id", "winner_id", "winner_name", "gender", "year")


def record_events(store: Store, methods: Iterable[str] | None = DEFAULT_EXCLUDED_METHODS,
                  decided_only: bool = False, year: int | None = None,
                  extra: tuple[str, ...] = ()) -> DataFrame:
    """Game and win events: ``name, gender, year, *extra, game, win``.

    ``decided_only`` counts games only for matches whose ``winner_id`` is set.
    """
    pairs = match_outcomes(store, methods, year, extra)
    keys = ["gender", "year", *extra]
    teams = store.table("db_teams", "id", "name", "matches_id")
    game_pairs = pairs.where(F.col("winner_id").isNotNull()) if decided_only else pairs
    games = (teams.select("name", F.col("matches_id").alias("match_id"))
             .join(game_pairs, "match_id")
             .select("name", *keys, F.lit(1).alias("game"), F.lit(0).alias("win")))
    wins = (pairs.join(teams.select(F.col("id").alias("winner_id"), "name"), "winner_id")
            .select("name", *keys, F.lit(0).alias("game"), F.lit(1).alias("win")))
    return games.unionByName(wins)


def winning_percentage(wins: str = "wins", games: str = "games"):
    """``wins * 100 / games`` rounded half to even to a whole number; NULL for no games."""
    ratio = F.try_divide(F.col(wins) * F.lit(100), F.col(games).cast("double"))
    return F.bround(ratio, 0)


def win_records(store: Store, methods: Iterable[str] = DEFAULT_EXCLUDED_METHODS,
                decided_only: bool = False, year: int | None = None,
                by_match_type: bool = False, ordered: bool = True) -> DataFrame:
    """Games, wins and rounded winning percentage per team name, year and gender.

    Only groups with at least one win (and one game) and non-null name, year
    and gender appear. ``by_match_type`` adds ``match_type`` to the group.
    """
    extra = ("match_type",) if by_match_type else ()
    keys = ["name", "year", "gender", *extra]
    totals = (record_events(store, methods, decided_only, year, extra)
              .groupBy(*keys)
              .agg(F.sum("game").alias("games"), F.sum("win").alias("wins")))
    records = (totals
               .where((F.col("wins") > 0) & (F.col("games") > 0))
               .where(F.col("name").isNotNull() & F.col("year").isNotNull()
                      & F.col("gender").isNotNull())
               .select(*keys, F.col("games").cast("bigint").alias("games"),
                       F.col("wins").cast("bigint").alias("wins"),
                       winning_percentage().alias("winning_percentage")))
    for column in extra:
        records = records.where(F.col(column).isNotNull())
    if ordered:
        records = records.orderBy("name", "year", "winning_percentage", "gender", *extra)
    return records


def games_per_team(store: Store, methods: Iterable[str] = DEFAULT_EXCLUDED_METHODS) -> DataFrame:
    """Games per team name, gender and year, winless teams included; NULL keys form groups."""
    return (record_events(store, methods).where(F.col("game") == 1)
            .groupBy("name", "gender", "year").agg(F.count(F.lit(1)).alias("games")))


def wins_per_team(store: Store, methods: Iterable[str] = DEFAULT_EXCLUDED_METHODS) -> DataFrame:
    """Wins per team name, gender and year; NULL keys form groups."""
    return (record_events(store, methods).where(F.col("win") == 1)
            .groupBy("name", "gender", "year").agg(F.count(F.lit(1)).alias("wins")))


def _ranked(records: DataFrame, partition: list[str]) -> DataFrame:
    window = Window.partitionBy(*partition).orderBy(
        F.desc("winning_percentage"), F.desc("wins"), F.asc("name"))
    return records.withColumn("rank", F.row_number().over(window).cast("bigint"))


def team_rank_by_year(store: Store, methods: Iterable[str] = DEFAULT_EXCLUDED_METHODS) -> DataFrame:
    """Every win record numbered within its year and gender by rounded percentage, then wins."""
    return rank_in_bands(win_records(store, methods, ordered=False), ["year", "gender"], -F.col("winning_percentage"),
                         F.row_number(), [F.desc("wins"), F.asc("name")])


def best_teams(store: Store, year: int = 2019,
               methods: Iterable[str] = DEFAULT_EXCLUDED_METHODS,
               decided_only: bool = False) -> DataFrame:
    """The best team of each gender in one year: highest rounded percentage, then most wins.

    The year filter reaches the ``db_matches`` scan. The rank-1 filter lets
    Spark keep only the best row per gender inside each task before the
    window's shuffle, so no gender's records gather in one task.
    """
    records = win_records(store, methods, decided_only, year=year, ordered=False)
    return (_ranked(records, ["gender"]).where(F.col("rank") == 1)
            .orderBy("rank", "gender"))


def best_teams_by_year(store: Store, methods: Iterable[str] = DEFAULT_EXCLUDED_METHODS) -> DataFrame:
    """The best team of each gender in every year of the store."""
    records = win_records(store, methods, ordered=False)
    return _ranked(records, ["year", "gender"]).where(F.col("rank") == 1)


def dl_matches(store: Store, methods: Iterable[str] = DEFAULT_EXCLUDED_METHODS) -> DataFrame:
    """Matches with an outcome decided by one of ``methods`` (the ones win records leave out)."""
    return (store.table("db_matches", "id", "match_date", "gender", "winner_id")
            .join(excluded_match_ids(store, methods), "id", "left_semi"))


def matches_in_year(store: Store, year: int = 2019) -> DataFrame:
    """Matches played in one calendar year; the date filter is pushed to the scan."""
    return (store.table("db_matches", "id", "match_date").where(year_bounds(year))
            .select("id", "match_date", F.lit(year).cast("int").alias("match_year")))


def decided_matches(store: Store) -> DataFrame:
    """Matches with a recorded winner id, whether or not that team row exists."""
    return (store.table("db_matches", "id", "winner_id", "match_date")
            .where(F.col("winner_id").isNotNull())
            .select("id", "winner_id", match_year().alias("match_year")))


def matches_without_outcome(store: Store) -> DataFrame:
    """Matches with no outcome row, which count neither games nor wins."""
    outcomes = store.table("db_outcomes", "matches_id").select(F.col("matches_id").alias("id"))
    return (store.table("db_matches", "id", "match_date", "event_name", "winner_id")
            .join(outcomes, "id", "left_anti"))
