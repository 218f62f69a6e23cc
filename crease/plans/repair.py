"""Repair of a match store export: references that point at rows of other matches, players stored twice, rows without a match.

The store looked up teams and players by name over all matches, so many
references lead to the right name in the wrong match. Here every reference is
followed and, where it leaves its own match, led back to the row of that name
there. The repaired tables have the form of an export, so all reports read them,
and repairing them again changes nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.plans.load import CONCURRENT_WRITES
from crease.session import new_work_dir
from crease.sources.store import Store

# The row that leads each table's rows to their match. Parents come before their children.
PARENTS = {
    "db_matches": None,
    "db_teams": ("matches_id", "db_matches"),
    "db_outcomes": ("matches_id", "db_matches"),
    "db_innings": ("matches_id", "db_matches"),
    "db_players": ("team_id", "db_teams"),
    "db_overs": ("inning_id", "db_innings"),
    "db_deliveries": ("over_id", "db_overs"),
    "db_wickets": ("delivery_id", "db_deliveries"),
    "db_extras": ("delivery_id", "db_deliveries"),
}
# The references that are repaired, by the table that holds them.
REPAIRED = {
    "db_matches": [("winner_id", "db_teams")],
    "db_outcomes": [("bowl_out_id", "db_teams"), ("eliminator_id", "db_teams")],
    "db_innings": [("team_id", "db_teams")],
    "db_deliveries": [("batter_id", "db_players"), ("bowler_id", "db_players"), ("non_striker_id", "db_players")],
    "db_wickets": [("player_out_id", "db_players")],
}


def _with_match(store: Store, work: str) -> dict[str, DataFrame]:
    """Every table, each id once, with ``own_match``: the match its rows belong to, null for none.

    The tables are written, because every later step reads them.
    """
    found: dict[str, DataFrame] = {}
    for name, parent in PARENTS.items():
        rows = store.table(name)
        if parent is None:
            rows = rows.withColumn("own_match", F.col("id"))
        else:
            column, above = parent
            rows = rows.join(found[above].select(F.col("id").alias(column), "own_match"), column, "left").select(*rows.columns, "own_match")
        rows.write.parquet(f"{work}/{name}")
        found[name] = store.spark.read.schema(rows.schema).parquet(f"{work}/{name}")
    return found


def _targets(tables: dict[str, DataFrame]) -> DataFrame:
    """Every row that references can point at: ``target, ref, target_match, name`` and ``kept``, the id that it is stored under."""
    teams = tables["db_teams"].select(F.lit("db_teams").alias("target"), F.col("id").alias("ref"), F.col("own_match").alias("target_match"),
                                      "name", F.col("id").alias("kept"))
    players = tables["db_players"]
    once = players.groupBy("team_id", "name").agg(F.min("id").alias("kept"))   # null names and teams find no partner in the join
    return teams.unionByName(players.join(once, ["team_id", "name"], "left").select(
        F.lit("db_players").alias("target"), F.col("id").alias("ref"), F.col("own_match").alias("target_match"), "name",
        F.coalesce("kept", "id").alias("kept")))


def changed_references(tables: dict[str, DataFrame]) -> DataFrame:
    """References that need another value: ``table_name, column, id, old_ref, new_ref``.

    A reference inside its own match stays, or moves to the id that its player is
    kept under. Any other one moves to the smallest id in its own match that has
    the same name, or to null.
    """
    held = reduce(DataFrame.unionByName, [
        tables[name].where("own_match is not null").select(
            F.lit(name).alias("table_name"), "id", "own_match", F.inline(F.array(*[
                F.struct(F.lit(column).alias("column"), F.lit(target).alias("target"), F.col(column).alias("ref")) for column, target in columns])))
        for name, columns in REPAIRED.items()]).where("ref is not null")
    targets = _targets(tables)
    named = (targets.where("target_match is not null and name is not null").groupBy("target", F.col("target_match").alias("own_match"), "name")
             .agg(F.min("kept").alias("namesake")))
    # a match names the same few players on all of its balls, so each is looked up once for each match
    asked = held.select("target", "own_match", "ref").distinct()
    answers = (asked.join(targets, ["target", "ref"], "left").join(named, ["target", "own_match", "name"], "left")
               .withColumn("new_ref", F.when(F.col("target_match") == F.col("own_match"), F.col("kept")).otherwise(F.col("namesake")))
               .where(~F.col("new_ref").eqNullSafe(F.col("ref"))).select("target", "own_match", "ref", "new_ref"))
    return held.join(answers, ["target", "own_match", "ref"]).select("table_name", "column", "id", F.col("ref").alias("old_ref"), "new_ref")


def repair(store: Store, target: str) -> DataFrame:
    """Write repaired versions of all nine tables under ``target`` and return the references that changed.

    Players are stored once for each team row and name. Rows that lead to no
    match go to ``quarantine/<table>`` under ``target`` as they are. The list of
    changes is kept in ``changes``.
    """
    spark: SparkSession = store.spark
    tables = _with_match(store, new_work_dir(spark, "repair"))
    found = changed_references(tables)
    found.write.parquet(f"{target}/changes")
    changes = spark.read.schema(found.schema).parquet(f"{target}/changes")

    def write(name: str) -> None:
        rows = tables[name]
        columns = [c for c in rows.columns if c != "own_match"]
        rows.where("own_match is null").select(columns).write.parquet(f"{target}/quarantine/{name}")
        good = rows.where("own_match is not null")
        if name == "db_players":
            spare = _targets(tables).where("target = 'db_players' and kept <> ref").select(F.col("ref").alias("id"))
            good = good.join(spare, "id", "left_anti")
        if name in REPAIRED:
            # one row for each row that changes, with the new value of every column that does
            new = changes.where(F.col("table_name") == name).groupBy("id").agg(
                *[F.max(F.when(F.col("column") == c, F.struct("new_ref"))).alias(f"new_{c}") for c, _ in REPAIRED[name]])
            good = good.join(new, "id", "left").withColumns(
                {c: F.when(F.col(f"new_{c}").isNull(), F.col(c)).otherwise(F.col(f"new_{c}.new_ref")) for c, _ in REPAIRED[name]})
        good.select(columns).write.parquet(f"{target}/{name}.parquet")

    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        list(pool.map(write, tables))
    return changes
