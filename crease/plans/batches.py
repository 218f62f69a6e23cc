"""Stored tables made of committed batches.

Every load and every merge writes its rows to folders of its own,
``<table>/batch=<id>``, and names the batch in the table ``commits`` as its last
step. Nothing that is stored is ever rewritten:

* A batch that was not committed, because its job stopped, is never read.
* A full load starts its tables afresh; readers follow the newest one.
* A merge adds only the rows of the files it brings. Where readers meet older
  rows of such a file, they skip them.
* A reader keeps the commits it began with, so it never sees a mixture.

One job at a time may write under a folder; any number may read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from crease.session import path_exists, remove_folder

COMMIT_SCHEMA = "number long, batch string, tables array<string>, fresh array<string>, digest string"

# Folders written by this process: the only ones that it may remove.
_written: dict[str, tuple[str, str, str]] = {}


class Batches:
    """The batches under ``target`` that were committed when this object was made.

    ``schemas`` gives the columns of tables that can be without any row and so
    without a file; those of other tables are read from their files.
    """

    def __init__(self, spark: SparkSession, target: str, schemas: dict[str, str]):
        self.spark, self.target, self.schemas = spark, target.rstrip("/"), schemas
        self.commits: list[Row] = []
        if path_exists(spark, f"{self.target}/commits"):
            self.commits = sorted(spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.target}/commits").collect())

    def of(self, table: str) -> list[Row]:
        """The commits that hold the rows of ``table``, from its last fresh start on."""
        begins = [c.number for c in self.commits if table in c.fresh]
        return [c for c in self.commits if begins and c.number >= begins[-1] and table in c.tables]

    def _read(self, table: str, commits: list[Row], schema: str | None) -> DataFrame:
        if not commits:
            raise RuntimeError(f"no complete load of {table} under {self.target}")
        root = f"{self.target}/{table}"
        reader = self.spark.read.option("basePath", root)
        if schema:
            reader = reader.schema(f"{schema}, batch string")
        return reader.parquet(*[f"{root}/batch={c.batch}" for c in commits])

    def all_rows(self, table: str) -> DataFrame:
        """Rows of ``table`` with their ``batch``, those that later merges replaced included."""
        return self._read(table, self.of(table), self.schemas.get(table))

    def rows(self, table: str) -> DataFrame:
        """Current rows of ``table`` with their ``batch``: of every source, those of its newest batch.

        Only the sources that merges brought since the last full load or
        compaction are looked up; without merges the files are read as they are.
        """
        found = self.all_rows(table)
        merges = [c for c in self.of("status") if c.number > self.of(table)[0].number]
        if not merges:
            return found
        newest = (self._read("status", merges, "source string").groupBy(F.col("source").alias("_source"))
                  .agg(F.max("batch").alias("_newest")))
        return found.join(newest, (F.col("source") == F.col("_source")) & (F.col("batch") < F.col("_newest")), "left_anti")

    def new_batch(self) -> str:
        """An id for the next batch; ids sort in the order of their commits."""
        number = self.commits[-1].number + 1 if self.commits else 1
        return f"{number:012d}-{uuid.uuid4().hex[:12]}"

    def write(self, batch: str, table: str, rows: DataFrame) -> DataFrame:
        """Write the rows of one table of a batch and return them as read back.

        A table with a ``match_year`` is divided by it. The rebalance hint gathers
        each year's rows into tasks of the advisory size, so that a year gets a
        few well-sized files and a large year several tasks.
        """
        path = f"{self.target}/{table}/batch={batch}"
        _written[path] = (self.target, table, batch)
        if "match_year" in rows.columns and table in self.schemas:
            rows.hint("rebalance", "match_year").write.partitionBy("match_year").parquet(path)
        else:
            rows.write.parquet(path)
        reader = self.spark.read
        return (reader.schema(self.schemas[table]) if table in self.schemas else reader).parquet(path)

    def commit(self, batch: str, tables: Iterable[str], fresh: bool, digest: str | None = None) -> None:
        """Let readers see a batch. ``fresh``: its tables begin anew with it."""
        row = (int(batch.split("-")[0]), batch, list(tables), list(tables) if fresh else [], digest)
        self.spark.createDataFrame([row], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.target}/commits")

    def compact(self, tables: Iterable[str]) -> None:
        """Write the current rows of ``tables`` to one batch and start the tables afresh with it.

        Readers see the same rows before, during and after. A stop leaves
        everything as it was.
        """
        batch, tables = self.new_batch(), list(tables)
        for table in tables:
            self.write(batch, table, self.rows(table).drop("batch"))
        self.commit(batch, tables, fresh=True)

    def remove_replaced(self) -> None:
        """Remove the folders of batches that no new reader opens: replaced ones and those never committed.

        Only folders that this process wrote go. Call it when no reader is left
        that began before the last full load or compaction.
        """
        for path, (target, table, batch) in list(_written.items()):
            if target == self.target and batch not in {c.batch for c in self.of(table)}:
                remove_folder(self.spark, path)
                del _written[path]
