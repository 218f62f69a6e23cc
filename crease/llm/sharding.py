"""Sharding: put records into shards in a random order, in two passes.

The first pass scatters the records evenly into buckets that fit into a task's
memory, by a seeded hash. The second shuffles each bucket (Spark's ``shuffle``
is a Fisher-Yates shuffle) and writes it. The buckets one after another are one
random order of all records, which is cut into shards of equal length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.session import new_work_dir

OVERHEAD = 16


def record_size() -> Column:
    """Bytes a document takes in a shard: its text in UTF-8 and 16 bytes more."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + OVERHEAD).cast("long")


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 0, bucket_bytes: int = 16 << 20) -> None:
    """Write all records to ``shards`` folders ``shard=0``, ``shard=1`` ... under ``path``.

    Shard sizes differ by one record at most. ``slot`` numbers the records of a
    shard from 0 without gaps; the files hold them in that order. All columns
    are kept; ``docs`` needs ``doc_id`` and ``text`` and must not have columns
    ``shard`` or ``slot``. Null ids and texts are records like others; repeated
    rows each get a place. With fewer records than shards, some shards stay
    empty. The same seed, files and partition settings give the same order.
    """
    clash = {"shard", "slot"} & {c.lower() for c in docs.columns}
    if clash:
        raise ValueError(f"documents already have columns {sorted(clash)}")
    rows, total = docs.agg(F.count("*"), F.sum(record_size())).first()
    buckets = max(1, -(-(total or 0) // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(buckets)).alias("bucket")
    sizes = {r["bucket"]: r["count"] for r in docs.select(bucket).groupBy("bucket").count().toLocalIterator()}
    begins, before = [], 0
    for k in range(buckets):
        begins.append(before)
        before += sizes.get(k, 0)
    offsets = docs.sparkSession.createDataFrame(list(enumerate(begins)), "bucket long, begin long")

    whole = F.struct("doc_id", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    shuffled = (docs.select(bucket, whole.alias("record")).groupBy("bucket").agg(F.collect_list("record").alias("records"))
                .select("bucket", F.shuffle(F.array_sort("records"), seed).alias("records")))
    # shard s begins at place s * rows / shards, rounded up
    shard = F.expr(f"(place * {shards}L) div {max(rows, 1)}L")
    (shuffled.join(offsets, "bucket").select("begin", F.posexplode("records").alias("pos", "record"))
     .select("record.row.*", (F.col("begin") + F.col("pos")).alias("place")).withColumn("shard", shard.cast("int"))
     .withColumn("slot", F.expr(f"place - (shard * {rows}L + {shards - 1}L) div {shards}L")).drop("place")
     .sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").option("compression", "zstd").parquet(path))


def read_shards(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The records of all shards with ``shard`` and ``slot``; ``schema`` is that of the records."""
    schema = T.StructType([*schema.fields, T.StructField("slot", T.LongType()), T.StructField("shard", T.IntegerType())])
    return spark.read.schema(schema).parquet(path)


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Where each document lies after all ``documents`` were written to 40 shards of equal row counts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    path = new_work_dir(spark, "shards")
    write_shards(docs, path, shards)
    return read_shards(spark, path, docs.schema).select(
        "doc_id", record_size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
