"""Reader for the relational match store export (the ``db_*`` tables).

The export kept no primary keys, and some export chunks were written twice:
``db_players``, ``db_deliveries`` and ``db_extras`` may hold the same row
(same id) more than once. Those three are de-duplicated on ``id`` as they are
read. The de-duplication is an aggregate on ``id`` alone with a map-side
partial step, so even a very large group of copies collapses inside each scan
task before anything is shuffled.

Every reader selects only the columns a job asks for, so the Parquet scan
reads just those columns.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STORE_TABLES = (
    "db_matches", "db_teams", "db_outcomes", "db_players", "db_innings",
    "db_overs", "db_deliveries", "db_wickets", "db_extras",
)

# Tables whose export may repeat a row under the same id.
REPEATED_ROW_TABLES = frozenset({"db_players", "db_deliveries", "db_extras"})


@dataclass(frozen=True)
class Store:
    """The match store: an export with one ``<name>.parquet`` per table under ``root``, or a load.

    The loader writes the same columns as the export, with ids resolved inside
    each match, so every report runs unchanged on both. ``read`` gives the
    tables of a load by their export names.
    """

    spark: SparkSession
    root: str
    read: Callable[[str], DataFrame] | None = None

    def raw(self, name: str) -> DataFrame:
        """The table exactly as stored, copies included."""
        return self.read(name) if self.read else self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    @property
    def repeated(self) -> frozenset[str]:
        """Tables that may repeat a row; the loader's own tables hold every row once."""
        return frozenset() if self.read else REPEATED_ROW_TABLES

    def table(self, name: str, *columns: str) -> DataFrame:
        """The table with repeated rows counted once, restricted to ``columns``."""
        df = self.raw(name)
        if columns:
            wanted = list(dict.fromkeys(("id",) + columns)) if name in self.repeated else list(columns)
            df = df.select(*wanted)
        if name in self.repeated:
            df = df.dropDuplicates(["id"])
            if columns and "id" not in columns:
                df = df.select(*columns)
        return df


def match_year(date_col: str = "match_date"):
    """Calendar year of a match date; NULL for a NULL date."""
    return F.year(F.col(date_col)).cast("int")


def year_bounds(year: int):
    """A date-range predicate for one calendar year on ``match_date``.

    Written as a range rather than ``year(match_date) = n`` so that the filter
    reaches the Parquet scan as a pushed filter.
    """
    return (F.col("match_date") >= F.lit(f"{year:04d}-01-01").cast("date")) & (
        F.col("match_date") < F.lit(f"{year + 1:04d}-01-01").cast("date"))


def over_matches(store: Store, years: int | None = None) -> DataFrame:
    """Map every over to its innings, match, match year and gender.

    ``over_id, inning_id, match_id, match_year, gender``. Overs whose innings
    or match is missing drop out. With ``years`` set, only overs of matches
    played in that calendar year remain, and the date filter is pushed to the
    scan of ``db_matches``.
    """
    matches = store.table("db_matches", "id", "match_date", "gender")
    if years is not None:
        matches = matches.where(year_bounds(years))
    matches = matches.select(
        F.col("id").alias("match_id"), match_year().alias("match_year"), "gender")
    innings = store.table("db_innings", "id", "matches_id").select(
        F.col("id").alias("inning_id"), F.col("matches_id").alias("match_id"))
    overs = store.table("db_overs", "id", "inning_id").select(
        F.col("id").alias("over_id"), "inning_id")
    return overs.join(innings, "inning_id").join(matches, "match_id")


def linked_balls(store: Store, *columns: str, years: int | None = None) -> DataFrame:
    """Balls that link through over, innings and match, with match id and year.

    Returns ``id`` (the delivery id), the requested delivery ``columns``,
    ``match_id``, ``match_year`` and ``gender``; repeated delivery rows count
    once.
    """
    # Copies of a delivery row are equal in every column, so they are dropped
    # after the join: with a year filter only that year's balls are shuffled.
    balls = store.raw("db_deliveries").select(*dict.fromkeys(("id", "over_id", *columns)))
    linked = balls.join(over_matches(store, years), "over_id").drop("inning_id")
    return linked.dropDuplicates(["id"]) if "db_deliveries" in store.repeated else linked
