"""How files that landed late or were corrected changed published win records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.operators import doc_reports, documents, normalize
from crease.operators.records import DEFAULT_EXCLUDED_METHODS, winning_percentage


def version_records(versions: DataFrame) -> DataFrame:
    """Games and wins of every team in every accepted version: ``source, modified, name, year, gender, games, wins``.

    Each version is parsed where it is read, and only its few teams are
    shuffled. Copies of a version count once. Matches decided by a method such
    as D/L count nothing.
    """
    keyed = versions.select(F.struct("source", "modified").alias("source"), "text")
    docs = normalize.prepare(doc_reports.accepted(documents.validate(documents.parse_documents(keyed))))
    info = F.col("doc.info")
    counted = docs.select(
        "source", F.col("match_year").alias("year"), info["gender"].alias("gender"), info["outcome"]["winner"].alias("winner"),
        info["outcome"]["method"].alias("method"), F.transform("_teams", lambda t: t["name"]).alias("names"))
    teams = F.transform(F.array_distinct("names"), lambda name: F.struct(
        name.alias("name"), F.size(F.filter("names", lambda other: other == name)).cast("bigint").alias("games"),
        F.coalesce(name == F.col("winner"), F.lit(False)).cast("bigint").alias("wins")))
    rows = counted.where("gender is not null").where(~F.coalesce(F.col("method").isin(list(DEFAULT_EXCLUDED_METHODS)), F.lit(False)))
    return rows.select("source.*", "year", "gender", F.inline(teams)).dropDuplicates(["source", "modified", "name"])


def win_record_restatements(versions: DataFrame) -> DataFrame:
    """Win records as known when their year ended, against those known now, where they differ.

    ``versions`` are all landed file versions (``source, modified, text``). Then
    and now, only the newest version of a path counts, for the year of its own
    match; if it is rejected, nothing of the path counts.
    """
    order = Window.partitionBy("source").orderBy("modified")
    times = versions.select("source", "modified").distinct().withColumn("replaced_at", F.lead("modified").over(order))
    year_end = F.expr("make_timestamp_ntz(year + 1, 1, 1, 0, 0, 0)")
    known = {
        "now": F.col("replaced_at").isNull(),
        "then": (F.col("modified") < year_end) & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= year_end))}
    sums = [F.coalesce(F.sum(F.when(counts, F.col(what))), F.lit(0)).alias(f"{what}_{when}")
            for when, counts in known.items() for what in ("games", "wins")]
    records = version_records(versions).join(times, ["source", "modified"]).groupBy("name", "year", "gender").agg(*sums)
    changed = records.where("wins_then + wins_now > 0 and (games_then <> games_now or wins_then <> wins_now)")
    return changed.select("name", "year", "gender", *[column for when in ("then", "now") for column in (
        F.col(f"games_{when}"), F.col(f"wins_{when}"), winning_percentage(f"wins_{when}", f"games_{when}").alias(f"pct_{when}"))])
