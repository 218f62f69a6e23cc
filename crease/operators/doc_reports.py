"""Reports over validated match documents: quarantine, type checks, load status and coverage.

Input is the output of :func:`crease.operators.documents.validate` over the
current documents (``source``, ``text``, ``doc``, ``parsed``, the flattened
levels, ``violations``, ``reasons``, ``status``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions import rules
from crease.operators import normalize
from crease.operators.documents import keep_where, load_counts, string_teams


def accepted(validated: DataFrame) -> DataFrame:
    return keep_where(validated, F.col("status") == "accepted")


def rejected(validated: DataFrame) -> DataFrame:
    return keep_where(validated, F.col("status") == "rejected")


def parsed(validated: DataFrame) -> DataFrame:
    return keep_where(validated, F.col("parsed"))


def document_rejects(validated: DataFrame) -> DataFrame:
    """Every rejected document with its sorted, distinct reasons."""
    return rejected(validated).select("source", "reasons")


def load_status(validated: DataFrame) -> DataFrame:
    """One row per document: status, reasons and the rows it adds to each child table."""
    return validated.select(
        "source", "status",
        F.when(F.col("status") == "accepted", F.array().cast("array<string>"))
        .otherwise(F.col("reasons")).alias("reasons"),
        *load_counts())


def check_types(validated: DataFrame) -> DataFrame:
    """Type and length violations per (document, field, rule) of documents that parse."""
    return (parsed(validated)
            .select("source", F.inline("violations")))


def string_team_entries(validated: DataFrame) -> DataFrame:
    """Text entries of each parsed document's team list, with their original positions."""
    return (parsed(validated).where(F.col("doc.info.teams").isNotNull())
            .select("source", F.inline(string_teams(F.col("doc"))))
            .select("source", F.col("pos").cast("int").alias("pos"), "name"))


def arrival_lag(validated: DataFrame) -> DataFrame:
    """Days from the first match date to the landing date of each parsed document."""
    first_date = rules.real_date(F.get(F.col("doc.info.dates"), 0))
    slim = validated.select("source", "feed", "modified", "doc", "parsed")
    return (parsed(slim)
            .select("source", "feed", first_date.alias("first_date"), "modified")
            .where(F.col("first_date").isNotNull())
            .withColumn("lag_days", F.datediff(F.to_date("modified"), F.col("first_date")).cast("int")))


def empty_matches(validated: DataFrame) -> DataFrame:
    """Accepted documents without a single ball."""
    innings = F.size(F.coalesce(F.col("doc.innings"), F.array()))
    return (accepted(validated).where(F.size("_balls") == 0)
            .select("source", innings.cast("int").alias("innings"),
                    F.col("doc.info.outcome.result").alias("result"),
                    F.when(innings == 0, F.lit("no_innings")).otherwise(F.lit("no_balls")).alias("reason")))


def season_match_counts(validated: DataFrame) -> DataFrame:
    """Matches, distinct team names and balls per year, gender, match type and team type."""
    docs = accepted(validated).select(
        F.year(rules.real_date(F.get(F.col("doc.info.dates"), 0))).cast("int").alias("year"),
        F.col("doc.info.gender").alias("gender"), F.col("doc.info.match_type").alias("match_type"),
        F.col("doc.info.team_type").alias("team_type"),
        F.size("_balls").alias("balls"),
        F.transform(string_teams(F.col("doc")), lambda t: t["name"]).alias("names"))
    # One row per team entry (or one empty row); only the first row of a
    # document carries its match and ball counts.
    rows = docs.select("year", "gender", "match_type", "team_type", "balls",
                       F.posexplode_outer("names").alias("k", "name"))
    first = F.coalesce(F.col("k"), F.lit(0)) == 0
    return rows.groupBy("year", "gender", "match_type", "team_type").agg(
        F.count(F.when(first, 1)).alias("matches"),
        F.countDistinct("name").alias("teams"),
        F.sum(F.when(first, F.col("balls")).otherwise(0)).cast("bigint").alias("balls"))


def runs_mismatch(docs: DataFrame) -> DataFrame:
    """Balls whose extras runs disagree with the extras detail, or whose total disagrees with its parts.

    ``docs`` are prepared accepted documents (:func:`crease.operators.normalize.prepare`).
    """
    balls = normalize._ball_rows(docs)
    extras_sum = F.aggregate(
        F.coalesce(F.map_values(F.col("d.extras")), F.array().cast("array<string>")),
        F.lit(0).cast("bigint"), lambda acc, v: acc + F.coalesce(rules.as_int(v), F.lit(0)))
    total = rules.as_int(F.col("d.runs.total"))
    rows = balls.select(
        "source", *[F.col(c).cast("int").alias(c) for c in ("innings_pos", "over_pos", "ball_pos")],
        rules.as_int(F.col("d.runs.batter")).alias("runs_batter"),
        rules.as_int(F.col("d.runs.extras")).alias("runs_extras"),
        extras_sum.alias("extras_sum"), total.alias("runs_total"))
    wrong = rows.where((F.col("runs_extras") != F.col("extras_sum"))
                       | (F.col("runs_total").isNotNull()
                          & (F.col("runs_total") != F.col("runs_batter").cast("bigint") + F.col("runs_extras"))))
    return wrong.withColumn("extras_sum", F.col("extras_sum").try_cast("int"))


def unresolved_names(docs: DataFrame) -> DataFrame:
    """Names on balls and dismissals that equal no player of the same match."""
    def named(role: str, name: Column) -> Column:
        return F.struct(F.lit(role).alias("role"), name.alias("name"))

    outs = F.transform(F.coalesce("d.wickets", F.array()), lambda w: named("player_out", w["player_out"]))
    names = F.concat(F.array(*[named(role, F.col(f"d.{role}")) for role in ("batter", "bowler", "non_striker")]), outs)
    unknown = F.filter(names, lambda n: ~normalize._player_known(n["name"]))
    return (normalize._ball_rows(docs).select("source", F.inline(unknown))
            .groupBy("source", "role", "name").agg(F.count(F.lit(1)).alias("occurrences")))


def rejects_by_reason(validated: DataFrame) -> DataFrame:
    """Rejected current documents per feed and reason."""
    return (rejected(validated).select("feed", F.explode("reasons").alias("reason"))
            .groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("documents")))
