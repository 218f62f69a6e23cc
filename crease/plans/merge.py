"""Merge newer versions of match files into a completed load.

Each path's newest version replaces every row its older version put into the
match tables, the rejects table and the load status, whether the new version
is accepted or rejected. Only versions newer than the stored one are applied,
so applying the same files twice, or an older file after a newer one,
changes nothing.

A merge writes the rows of the files it brings and nothing else; readers skip
what they replace (see :mod:`crease.plans.batches`). A merge that stops part way
has changed nothing and is simply run again. After many merges,
:func:`compact` writes the current rows together.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.plans import load as loader
from crease.plans.batches import Batches
from crease.session import new_work_dir


# Most rows of a list of files that is sent to every task.
LOOKED_UP = 200_000


def _listed(files: DataFrame) -> DataFrame:
    """A list of files, written once, for joins with whole documents; a short one goes to every task.

    Then documents are neither shuffled nor sorted for the join.
    """
    path = new_work_dir(files.sparkSession, "files")
    files.write.parquet(path)
    listed = files.sparkSession.read.schema(files.schema).parquet(path)
    return F.broadcast(listed) if listed.count() <= LOOKED_UP else listed


def newest_versions(docs: DataFrame) -> DataFrame:
    """The newest version of each source among ``docs`` (``source, modified, text`` and, if known, ``feed``).

    Most files land once. Only the texts of those that landed again are sorted
    by source; all are dealt out evenly for the parse.
    """
    again = _listed(docs.groupBy(F.col("source").alias("_source")).agg(F.count(F.lit(1)).alias("_rows"))
                    .where("_rows > 1").select("_source"))
    landed_again = F.col("source").eqNullSafe(F.col("_source"))
    rest = [c for c in docs.columns if c != "source"]
    newest = (docs.join(again, landed_again, "left_semi").groupBy("source")
              .agg(F.max_by(F.struct(*rest), "modified").alias("v")).select("source", "v.*"))
    return docs.join(again, landed_again, "left_anti").select(newest.columns).unionByName(newest).repartition("source")


@dataclass(frozen=True)
class IncrementalReport:
    """A report kept up to date by merges.

    ``contributions`` maps parsed documents to ``source``, the ``keys`` and the
    additive ``measures``. They are stored like any other table, so those of a
    replaced version drop out; ``finish`` turns the sums into the report.
    """

    name: str
    keys: Sequence[str]
    measures: Sequence[str]
    contributions: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]

    @property
    def table(self) -> str:
        return f"report_{self.name}"


def _up_to_date(store: Batches, report: IncrementalReport) -> bool:
    """Whether every batch of documents since the report's start has its contributions."""
    held = store.of(report.table)
    return bool(held) and all(report.table in c.tables for c in store.of("documents") if c.number > held[0].number) \
        and held[0].number >= store.of("documents")[0].number


def start_reports(spark: SparkSession, target: str, reports: Sequence[IncrementalReport]) -> None:
    """Compute the contributions of all current documents for reports that lack some; possible at any time."""
    for report in reports:
        store = loader.stored(spark, target)
        if not _up_to_date(store, report):
            batch = store.new_batch()
            store.write(batch, report.table, report.contributions(store.rows("documents")))
            store.commit(batch, [report.table], fresh=True)


def read_report(spark: SparkSession, target: str, report: IncrementalReport) -> DataFrame:
    """The report over all current documents; raises if merges went by without it."""
    store = loader.stored(spark, target)
    if not _up_to_date(store, report):
        raise RuntimeError(f"{report.name} is not kept under {target}; start it first")
    sums = store.rows(report.table).groupBy(*report.keys).agg(*[F.sum(m).alias(m) for m in report.measures])
    return report.finish(sums)


def merge(spark: SparkSession, target: str, docs: DataFrame,
          reports: Sequence[IncrementalReport] = ()) -> int:
    """Apply the newest version of each source in ``docs`` that is newer than the stored one.

    Returns the number of sources replaced or added.
    """
    start_reports(spark, target, reports)
    store = loader.stored(spark, target)
    newest = newest_versions(docs)
    known = _listed(store.all_rows("status").select("source", "modified").join(docs.select("source").distinct(), "source", "left_semi")
                    .groupBy(F.col("source").alias("_source")).agg(F.max("modified").alias("_stored")))
    not_newer = F.col("_stored").isNotNull() & F.coalesce(F.col("modified") <= F.col("_stored"), F.lit(True))
    updates = newest.join(known, (F.col("source") == F.col("_source")) & not_newer, "left_anti")
    return loader.add_batch(store, loader.checked(updates), fresh=False, more={r.table: r.contributions for r in reports})


def compact(spark: SparkSession, target: str, reports: Sequence[IncrementalReport] = ()) -> None:
    """Write the current rows of all tables, and of ``reports``, together, so that readers have nothing to skip.

    What this replaces stays for the readers that are already open; see
    :func:`remove_replaced`.
    """
    start_reports(spark, target, reports)
    store = loader.stored(spark, target)
    if len(store.of("documents")) > 1:
        store.compact(["documents", "status", *loader.ALL_TABLES, *[r.table for r in reports]])


def remove_replaced(spark: SparkSession, target: str) -> None:
    """Remove what loads and compactions have replaced and what stopped jobs left, as far as this process wrote it.

    Call it once the readers that began before the last load or compaction are done.
    """
    loader.stored(spark, target).remove_replaced()


def in_rounds(versions: DataFrame) -> DataFrame:
    """Each version once, with its ``round``: 1 for the first of its source, 2 for the next.

    Texts are brought together by source in one shuffle, which serves both
    finding copies and counting.
    """
    order = Window.partitionBy("source").orderBy("modified")
    return (versions.repartition("source").dropDuplicates(["source", "modified"])
            .withColumn("round", F.dense_rank().over(order)))


def replay_versions(spark: SparkSession, versions: DataFrame, target: str,
                    reports: Sequence[IncrementalReport] = ()) -> int:
    """Load a history of file versions (``source, modified, text``) in landing order.

    The first version of every source is loaded in full, then each further
    round of versions (every source's second, third, ...) is merged in turn,
    as they would have been had they landed one after another. Returns the
    number of rounds.
    """
    ranked_path = new_work_dir(spark, "versions")
    in_rounds(versions).write.parquet(ranked_path)
    ranked = spark.read.parquet(ranked_path)
    rounds = ranked.agg(F.max("round")).first()[0] or 0
    loader.load(spark, ranked.where(F.col("round") == 1).drop("round"), target)
    start_reports(spark, target, reports)
    for k in range(2, rounds + 1):
        merge(spark, target, ranked.where(F.col("round") == k).drop("round"), reports)
    return rounds
