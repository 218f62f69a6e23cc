"""Intermediate tables and connected groups shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table once to the cluster's shared folder and read it back.

    Later steps then neither repeat the work nor depend on the executors that
    did it, and Spark plans their joins by the table's real size.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, row_bytes: int = 16, limit: int = 64 << 20) -> DataFrame:
    """Ask for a broadcast of a table that was counted to take at most ``limit`` bytes; else leave it to Spark."""
    return F.broadcast(df) if df.count() * row_bytes <= limit else df


def unit_hash(*columns: Column, seed: int = 0) -> Column:
    """A number from 0 up to 1 that depends on the columns and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def _stars(edges: DataFrame) -> DataFrame:
    """Tie every node's larger neighbours to the smallest node it knows, then the rest."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    large = (both.where("b > a").join(least, "a")
             .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct())
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    return (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
            .unionByName(least.select("a", F.col("m").alias("b"))).distinct())


def connected(edges: DataFrame) -> DataFrame:
    """Connected groups of a graph: each linked node with the smallest node of its group.

    ``edges`` has two long columns ``a`` and ``b``. Returns ``node`` and
    ``root``; roots themselves are included. Every step rewires edges to
    smaller nodes with grouped minima and joins, so a node with very many
    neighbours is no problem, and the links never leave the executors.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while True:
        closer = stored(_stars(edges), "links")
        state = [t.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first() for t in (edges, closer)]
        edges = closer
        if state[0] == state[1]:
            break
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))
