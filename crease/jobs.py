"""Runnable jobs: each takes a session and the folder holding the tables.

Every job reads the tables it needs from ``data_dir`` (``<name>.parquet``
per table) and returns a DataFrame. Reports stay lazy; loads write their tables
first and bring only small values (an input digest, commits, table row counts)
back to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import (batting, chases, doc_reports, documents, identities, innings, normalize, ratings, records,
                              scorecards, store_checks, summaries)
from crease.session import apply_job_settings
from crease.plans import adhoc, history, repair, restatements
from crease.plans import load as loader
from crease.plans import merge
from crease.session import new_work_dir
from crease.sources import archives, landing
from crease.sources.store import Store


def _store(spark: SparkSession, data_dir: str) -> Store:
    apply_job_settings(spark)
    return Store(spark, data_dir)


# Win records and their building blocks.

def win_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.win_records(_store(spark, data_dir))


def win_records_decided(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.win_records(_store(spark, data_dir), decided_only=True)


def win_records_by_match_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.win_records(_store(spark, data_dir), by_match_type=True).select(
        "name", "year", "gender", "match_type", "games", "wins", "winning_percentage")


def best_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.best_teams(_store(spark, data_dir), year=2019)


def best_teams_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.best_teams_by_year(_store(spark, data_dir))


def team_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.team_rank_by_year(_store(spark, data_dir))


def games_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.games_per_team(_store(spark, data_dir))


def wins_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.wins_per_team(_store(spark, data_dir))


def team_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.team_appearances(_store(spark, data_dir))


def match_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.match_winners(_store(spark, data_dir))


def exclude_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.exclude_methods(_store(spark, data_dir))


def dl_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.dl_matches(_store(spark, data_dir))


def matches_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.matches_in_year(_store(spark, data_dir), year=2019)


def decided_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.decided_matches(_store(spark, data_dir))


def matches_without_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.matches_without_outcome(_store(spark, data_dir))


# Ratings.

def team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.team_ratings(_store(spark, data_dir))


def player_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.player_ratings(_store(spark, data_dir))


# Batting and bowling.

def ball_by_ball(spark: SparkSession, data_dir: str) -> DataFrame:
    return batting.ball_by_ball(_store(spark, data_dir))


def batting_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return batting.batting_totals(_store(spark, data_dir))


def strike_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return batting.strike_rates(_store(spark, data_dir), year=2019, k=20)


def strike_rate_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return batting.strike_rate_ranks(_store(spark, data_dir), year=2019)


def strike_rates_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return batting.strike_rates_by_year(_store(spark, data_dir), k=20)


def approx_distinct_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    return batting.approx_distinct_batters(_store(spark, data_dir))


def approx_strike_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return batting.approx_strike_rate_quantiles(_store(spark, data_dir))


def batting_form(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    return batting.batting_form(_store(spark, data_dir), months)


def bowling_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    return batting.bowling_figures(_store(spark, data_dir))


# Store summaries.

def extras_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.extras_by_type(_store(spark, data_dir))


def dismissals_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.dismissals_by_kind(_store(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.head_to_head(_store(spark, data_dir))


def player_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    return identities.player_identities(_store(spark, data_dir))


def player_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.player_appearances(_store(spark, data_dir))


def venue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.venue_summary(_store(spark, data_dir))


def match_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.match_margins(_store(spark, data_dir))


def innings_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.innings_totals(_store(spark, data_dir))


def adhoc_sql(spark: SparkSession, data_dir: str, statement: str = adhoc.EXAMPLE_STATEMENT) -> DataFrame:
    """Run an analyst's SQL statement over the store tables (an example statement by default)."""
    return adhoc.run_sql(spark, _store(spark, data_dir), statement)


# Store checks.

def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_checks.check_unique(_store(spark, data_dir))


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_checks.check_references(_store(spark, data_dir))


def duplicate_player_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_checks.duplicate_player_rows(_store(spark, data_dir))


def cross_match_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_checks.cross_match_references(_store(spark, data_dir))


def team_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_checks.team_name_variants(_store(spark, data_dir))


def repair_store(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write a repaired copy of the store to ``target`` (a fresh shared folder by default); report every changed reference."""
    return repair.repair(_store(spark, data_dir), target or new_work_dir(spark, "repaired"))


# Landing folder documents.

def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_settings(spark)
    return landing.read_listing(spark, f"{data_dir.rstrip('/')}/match_docs.parquet")


def _validated(spark: SparkSession, data_dir: str) -> DataFrame:
    current = landing.current_documents(_listing(spark, data_dir))
    return documents.validate(documents.parse_documents(current))


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.prepare(doc_reports.accepted(_validated(spark, data_dir)))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.current_documents(_listing(spark, data_dir)).select("source", "modified", "text")


def redelivered_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.redelivered_paths(_listing(spark, data_dir))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.duplicate_documents(_listing(spark, data_dir))


def document_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc_reports.document_rejects(_validated(spark, data_dir))


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc_reports.check_types(_validated(spark, data_dir))


def string_team_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc_reports.string_team_entries(_validated(spark, data_dir))


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc_reports.arrival_lag(_validated(spark, data_dir))


def empty_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc_reports.empty_matches(_validated(spark, data_dir))


def season_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc_reports.season_match_counts(_validated(spark, data_dir))


def rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc_reports.rejects_by_reason(_validated(spark, data_dir))


def runs_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc_reports.runs_mismatch(_prepared(spark, data_dir))


def unresolved_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc_reports.unresolved_names(_prepared(spark, data_dir))


def batting_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecards.batting_scorecards(_prepared(spark, data_dir))


def result_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecards.result_mismatch(_prepared(spark, data_dir))


def partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    return innings.partnerships(_prepared(spark, data_dir))


def scoring_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    return innings.scoring_resources(_prepared(spark, data_dir))


def chase_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return chases.chase_win_probability(_prepared(spark, data_dir), test_year=2023)


def flatten_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.matches(_prepared(spark, data_dir)).select(
        "source", "event_name", "match_number", "match_type", "venue", "city", "match_date",
        "match_year", "gender", "overs", "team_type", "winner")


def flatten_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.teams(_prepared(spark, data_dir)).select(
        "source", "team_pos", "name", "team_type", "match_year")


def flatten_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.outcomes(_prepared(spark, data_dir)).select(
        "source", "method", "result", "winner", "bowl_out", "eliminator", "by_runs", "by_wickets",
        "by_innings", "match_year")


def flatten_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.players(_prepared(spark, data_dir)).select(
        "source", "team", "player_pos", "name", "match_year")


def flatten_innings(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.innings(_prepared(spark, data_dir)).select(
        "source", "innings_pos", "team", "team_known", "match_year")


def flatten_overs(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.overs(_prepared(spark, data_dir)).select(
        "source", "innings_pos", "over_pos", "over_number", "match_year")


def flatten_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.deliveries(_prepared(spark, data_dir)).select(
        "source", "innings_pos", "over_pos", "ball_pos", "batter", "bowler", "non_striker",
        "runs_batter", "runs_extras", "batter_known", "bowler_known", "non_striker_known",
        "match_year")


def flatten_wickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.wickets(_prepared(spark, data_dir)).select(
        "source", "innings_pos", "over_pos", "ball_pos", "wicket_pos", "player_out", "kind",
        "player_out_known", "match_year")


def flatten_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.extras(_prepared(spark, data_dir)).select(
        "source", "innings_pos", "over_pos", "ball_pos", "extra_type", "count", "match_year")


# ZIP archives.

def _expanded(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_settings(spark)
    return archives.expand(archives.read_archives_table(spark, f"{data_dir.rstrip('/')}/match_zips.parquet"))


def read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.members(_expanded(spark, data_dir)).select("archive", "member", "source", "n_bytes", "text")


def archive_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.unreadable(_expanded(spark, data_dir)).select(
        "path", "length", F.lit(loader.UNREADABLE_ARCHIVE).alias("reason"))


# Loading the stored match tables.

def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.newest_versions(_versions(spark, data_dir))


def load_match_docs(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Full load of the landing folder into ``target`` (a fresh shared folder by default)."""
    docs = _current(spark, data_dir)
    target = target or new_work_dir(spark, "store")
    return loader.load(spark, docs, target, digest=loader.fingerprint(docs))


def reload_after_stop(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The folder load, restartable: running it again over a stopped load finishes it."""
    return load_match_docs(spark, data_dir, target)


def _archive_docs(spark: SparkSession, data_dir: str):
    # written once, so that members are parsed in tasks of their own and no archive is opened twice
    folder = new_work_dir(spark, "members")
    _expanded(spark, data_dir).write.parquet(folder)
    expanded = spark.read.parquet(folder)
    docs = archives.members(expanded).select("source", "modified", "text")
    bad = archives.unreadable(expanded).select(F.col("path").alias("source"), "modified")
    return docs, bad


def load_match_zips(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Full load of the ZIP archives into ``target`` (a fresh shared folder by default)."""
    docs, bad = _archive_docs(spark, data_dir)
    return loader.load(spark, docs, target or new_work_dir(spark, "store"), unreadable=bad)


def _loaded_counts(spark: SparkSession, target: str, names) -> DataFrame:
    counts = [(name, loader.read_table(spark, target, name).count()) for name in names]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def write_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    target = new_work_dir(spark, "store")
    load_match_docs(spark, data_dir, target)
    return _loaded_counts(spark, target, loader.ALL_TABLES)


def column_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    target = new_work_dir(spark, "store")
    load_match_docs(spark, data_dir, target)
    return loader.column_fill(spark, target)


def store_by_year(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the landing folder and report the stored rows of each year of play."""
    target = target or new_work_dir(spark, "store")
    load_match_docs(spark, data_dir, target)
    return loader.rows_by_year(loader.read_tables(spark, target))


def load_status_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Add all landed versions to the history of load statuses under ``path`` and read it."""
    path = path or new_work_dir(spark, "history")
    history.add_versions(spark, _versions(spark, data_dir), path)
    return history.read_history(spark, path)


def store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    target = new_work_dir(spark, "store")
    docs = _current(spark, data_dir)
    loader.load(spark, docs, target)
    written = loader.tables_from(loader.read_documents(spark, target))
    return loader.roundtrip_report(spark, target, written)


def row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    target = new_work_dir(spark, "store")
    load_match_docs(spark, data_dir, target)
    return loader.id_report(spark, target)


def nightly_refresh(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Reload the folder and the archives together, then write the three reports."""
    target = target or new_work_dir(spark, "store")
    zip_docs, bad = _archive_docs(spark, data_dir)
    docs = _current(spark, data_dir).unionByName(zip_docs)
    loader.load(spark, docs, target, unreadable=bad)
    store = loader.read_tables(spark, target)
    reports = {
        "win_records": records.win_records(store),
        "best_teams": records.best_teams(store, year=2019),
        "strike_rates": batting.strike_rates(store, year=2019, k=20),
    }
    stored = loader.stored(spark, target)
    batch = stored.new_batch()
    written = {name: stored.write(batch, f"nightly_{name}", df) for name, df in reports.items()}
    stored.commit(batch, [f"nightly_{name}" for name in reports], fresh=True)
    counts = [(name, loader.read_table(spark, target, name).count())
              for name in loader.MATCH_TABLES + ("rejects",)]
    counts += [(name, df.count()) for name, df in written.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _listing(spark, data_dir).select(F.col("path").alias("source"), "modified", F.col("body").alias("text"))


def win_record_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return restatements.win_record_restatements(_versions(spark, data_dir))


def upsert_redelivered_docs(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Replay every landed version in order, merging re-deliveries; report the re-delivered paths."""
    versions = _versions(spark, data_dir)
    target = target or new_work_dir(spark, "store")
    merge.replay_versions(spark, versions, target)
    redelivered = (versions.groupBy("source")
                   .agg(F.count_distinct("modified").cast("int").alias("versions"),
                        F.max("modified").alias("latest"))
                   .where(F.col("versions") > 1))
    return redelivered.join(loader.read_status(spark, target), "source").select(
        "source", "versions", "latest", "status", "reasons", "deliveries")


def compact_tables(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge every landed version, then write the current rows together; report what was seen and what replaced.

    In a ``target`` of the caller, replaced files stay until
    :func:`crease.plans.merge.remove_replaced` is called, since others may still read them.
    """
    own = target is None
    target = target or new_work_dir(spark, "store")
    merge.replay_versions(spark, _versions(spark, data_dir), target)
    counts = loader.replaced_rows(spark, target)
    merge.compact(spark, target)
    if own:
        merge.remove_replaced(spark, target)
    return counts
