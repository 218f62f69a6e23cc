"""Continuous load of match files as they land in a landing folder.

The landing folder holds Parquet files of listing rows (``path, feed,
modified, body``), added over time. A Structured Streaming query reads new
files in arrival order, and each micro-batch is merged into the stored
tables (:func:`crease.plans.merge.merge`): a newer version of a path
replaces all rows of the older one, rejected files go to the rejects table,
and late files are loaded like any other.

Progress is kept in the streaming checkpoint. A micro-batch replayed after a
restart merges the same files again: if its merge was committed this changes
nothing, because only versions newer than the stored ones are applied, and if
it was not, nothing of it is there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.plans import load as loader
from crease.plans import merge

LISTING_SCHEMA = "path string, feed string, modified timestamp_ntz, body string"
DOCS_SCHEMA = "source string, modified timestamp_ntz, text string"


def landing_stream(spark: SparkSession, folder: str, files_per_batch: int = 1, bytes_per_batch: int | None = None) -> DataFrame:
    """New listing files of ``folder`` as a stream, oldest files first.

    Every micro-batch is merged by itself, which costs some seconds however few
    rows it brings. With ``bytes_per_batch`` a micro-batch
    takes files up to that size, so the number of merges does not depend on how
    many files the same rows came in.
    """
    limit = ("maxBytesPerTrigger", bytes_per_batch) if bytes_per_batch else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(LISTING_SCHEMA).option(*limit).parquet(folder)


def ensure_store(spark: SparkSession, target: str, reports: Sequence[merge.IncrementalReport] = ()) -> None:
    """Create an empty load under ``target`` if nothing was ever loaded there, and start the reports it lacks."""
    if not loader.stored(spark, target).commits:
        loader.load(spark, spark.createDataFrame([], DOCS_SCHEMA), target)
    merge.start_reports(spark, target, reports)


def stream_load(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str,
                reports: Sequence[merge.IncrementalReport] = (), once: bool = True):
    """Merge every micro-batch of the listing ``stream`` into the tables under ``target``.

    With ``once`` the query processes what has landed and stops (an
    available-now trigger); otherwise it keeps running and the query handle
    is returned.
    """
    ensure_store(spark, target, reports)

    def apply(batch: DataFrame, batch_id: int) -> None:
        docs = batch.select(F.col("path").alias("source"), "modified", "feed", F.col("body").alias("text"))
        merge.merge(spark, target, docs, reports)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.start()
