"""Near duplicates among embeddings: binary codes by iterative quantisation, searched through many tables.

A rotation is learned that turns vectors into balanced bits with little loss.
The bits of a code are dealt to several tables; vectors that agree in all bits
of one table are compared with their original values. The number of tables
follows from the number of vectors, so that two vectors right at the threshold
share a table with a probability of at least ``RECALL``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.tables import connected, stored, unit_hash

SIMILAR = 0.95
RECALL = 0.97
SAMPLE = 20_000   # vectors that the rotation is learned from, at most
BLOCK = 2048      # most vectors compared with as many others in one go


def learn_rotation(sample: np.ndarray, bits: int, steps: int = 40, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection for ``bits`` balanced bits, by alternating signs and best rotation.

    More bits than dimensions are given by several rotations from other starts.
    """
    random = np.random.default_rng(seed)
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, _, axes = np.linalg.svd(centred.T @ centred)
    found = []
    while sum(part.shape[1] for part in found) < bits:
        turn, _ = np.linalg.qr(random.normal(size=(len(axes), len(axes))))
        reduced = centred @ axes.T
        for _ in range(steps):
            left, _, right = np.linalg.svd(np.sign(reduced @ turn).T @ reduced)
            turn = (left @ right).T
        found.append(axes.T @ turn)
    return mean, np.concatenate(found, axis=1)[:, :bits]


def centred_similarity(sample: np.ndarray, similar: float) -> float:
    """Cosine that two vectors right at the threshold have once the mean is taken off.

    Where vectors share a direction, taking it off widens the angles between
    them. Three quarters of the vectors keep at least the returned cosine.
    Below a half, nearly all vectors are closer to each other than the threshold.
    """
    mean = sample.mean(axis=0)
    square, along = mean @ mean, sample @ mean
    inner = similar - (1 + similar) * along + square
    lengths = np.sqrt(np.maximum((1 - 2 * along + square) * (1 - 2 * similar * along + square), 1e-12))
    return float(np.clip(np.quantile(inner / lengths, 0.25), 0.5, similar))


def table_plan(count: int, similar: float = SIMILAR, recall: float = RECALL) -> tuple[int, int]:
    """Bits of a table and number of tables for so many vectors."""
    bits = max(6, math.ceil(math.log2(max(count, 2))) - 8)
    alike = (1 - math.acos(similar) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - alike))


def _unit(batch: pa.RecordBatch) -> np.ndarray:
    """Vectors of length one, in double precision."""
    rows = np.array(batch.column("embedding").to_pylist(), float)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _coder(mean: np.ndarray, projection: np.ndarray, bits: int):
    weights = 1 << np.arange(bits)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _unit(batch)
                keys = (((rows - mean) @ projection) > 0).reshape(len(rows), -1, bits) @ weights
                yield pa.record_batch({"vec_id": batch.column("vec_id").cast(pa.int64()),
                                       "vector": pa.array([row.tobytes() for row in rows], pa.binary()),
                                       "keys": pa.array(keys.tolist(), pa.list_(pa.int64()))})
    return code


def _compare(similar: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Links of each vector first found here, and a tie to the first vector of its linked group."""
        out = []
        for (table, _, left, right), block in rows.groupby(["table", "key", "left", "right"], sort=False):
            block = block.sort_values("vec_id")
            ids, chunk = block["vec_id"].to_numpy(), block["chunk"].to_numpy()
            vectors = np.frombuffer(b"".join(block["vector"]), float).reshape(len(block), -1)
            keys = np.stack(block["keys"])
            near = vectors @ vectors.T >= similar
            np.fill_diagonal(near, False)
            if left != right:
                near &= chunk[:, None] != chunk[None, :]
            group = np.arange(len(ids))
            while True:
                least = np.minimum(group, np.where(near, group[None, :], len(ids)).min(axis=1, initial=len(ids)))
                if (least == group).all():
                    break
                group = least
            for earlier in range(table):  # an earlier table has counted this pair
                near &= keys[:, None, earlier] != keys[None, :, earlier]
            out.append(pd.DataFrame({"vec_id": ids, "links": near.sum(axis=1), "first": ids[group]}))
        found = pd.concat(out)
        return found[(found["links"] > 0) | (found["first"] != found["vec_id"])]
    return compare


def linked_vectors(vectors: DataFrame, similar: float = SIMILAR, recall: float = RECALL, seed: int = 0) -> DataFrame:
    """Links of every vector with a cosine of at least ``similar`` to others.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id that
    links reach) and ``kept`` (whether it is the vector's own). Vectors that
    are null, zero, or hold null or non-finite values link with nothing. All
    vectors must have one length; those of another than the most common link
    with nothing. Rows without an id link with nothing; of repeated ids one
    vector counts, and every row gets its result.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    clean = (vectors.select("vec_id", numbers.alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)))
    widths = clean.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    every = vectors.select("vec_id")
    if widths is None:
        return every.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    width, count = widths
    clean = clean.where(F.size("embedding") == width).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    rows = clean.where(unit_hash(F.col("vec_id"), seed=seed) < min(1.0, SAMPLE / count)).toPandas()
    sample = np.stack(rows["embedding"]) if len(rows) else np.eye(width)
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    bits, tables = table_plan(count, centred_similarity(sample, similar), recall)
    mean, projection = learn_rotation(sample, bits * tables, seed=seed)
    codes = stored(clean.mapInArrow(_coder(mean, projection, bits), "vec_id long, vector binary, keys array<long>"), "codes")

    # crowded table entries are split into chunks, and every two chunks are compared
    entries = codes.select("vec_id", F.posexplode("keys").alias("table", "key"))
    crowds = stored(entries.groupBy("table", "key").count().where("count > 1")
                    .withColumn("chunks", F.ceil(F.col("count") / BLOCK)), "entries")
    chunk = F.pmod(F.xxhash64("vec_id"), F.col("chunks"))
    placed = (codes.select("*", F.posexplode("keys").alias("table", "key")).join(crowds, ["table", "key"])
              .withColumn("chunk", chunk).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
              .withColumn("left", F.least("chunk", "other")).withColumn("right", F.greatest("chunk", "other"))
              .withColumn("task", F.pmod(F.xxhash64("table", "key", "left", "right"), F.lit(max(16, count // 500)))))
    found = stored(placed.groupBy("task").applyInPandas(_compare(similar), "vec_id long, links long, first long"), "found")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    roots = connected(found.select(F.col("vec_id").alias("a"), F.col("first").alias("b")))
    component = F.coalesce("root", "vec_id")
    return (every.join(links, "vec_id", "left").join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links among all ``embeddings``."""
    return linked_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
