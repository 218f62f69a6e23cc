"""History of load statuses: what every landed version of a match file gave when it was merged.

The history only grows. A version is known by its path and time, so merging
it again, also after a merge that was stopped, adds nothing. Which version
replaced which is worked out when the history is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.functions import rules
from crease.operators import documents
from crease.session import path_exists

SCHEMA = ("source string, modified timestamp_ntz, status string, reasons array<string>, innings int, overs int, "
          "deliveries int, wickets int, extras int, runs bigint")


def add_versions(spark: SparkSession, versions: DataFrame, path: str) -> None:
    """Add the versions (``source, modified, text``) that the history under ``path`` does not hold yet."""
    if path_exists(spark, path):
        known = spark.read.schema(SCHEMA).parquet(path).select("source", "modified")
        versions = versions.join(known, ["source", "modified"], "left_anti")
    checked = documents.validate(documents.parse_documents(versions))
    runs = F.aggregate("_balls", F.lit(0).cast("bigint"), lambda total, d: total
                       + F.coalesce(rules.as_int(d["runs"]["batter"]), F.lit(0))
                       + F.coalesce(rules.as_int(d["runs"]["extras"]), F.lit(0)))
    # copies of a version are equal, so they are dropped after the parse, when rows are small
    rows = checked.select("source", "modified", "status", "reasons", *documents.load_counts(),
                          F.when(F.col("status") == "accepted", runs).otherwise(F.lit(0)).cast("bigint").alias("runs"))
    rows.dropDuplicates(["source", "modified"]).write.mode("append").parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Every version with its place among those of its path and the time of the next one."""
    order = Window.partitionBy("source").orderBy("modified")
    return spark.read.schema(SCHEMA).parquet(path).select(
        "source", F.row_number().over(order).alias("version"), "modified", F.lead("modified").over(order).alias("replaced_at"),
        "status", "reasons", "innings", "overs", "deliveries", "wickets", "extras", "runs")
