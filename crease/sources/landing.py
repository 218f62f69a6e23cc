"""The landing folder listing of match files (``match_docs``).

Each row is one landed version of a file: ``path, feed, modified, body``.
A path may land several times; the version with the greatest ``modified`` is
the current one. Rows equal in ``path`` and ``modified`` are copies of each
other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    """The landing listing as stored."""
    return spark.read.parquet(path)


def current_documents(listing: DataFrame) -> DataFrame:
    """One row per path from its newest version: ``source, feed, modified, text``.

    A single aggregate on ``path`` whose map-side step already keeps only the
    newest version per path, so repeated landings and copies collapse before
    the bodies are shuffled.
    """
    newest = F.max_by(F.struct("feed", "body"), "modified")
    return (listing.groupBy("path")
            .agg(F.max("modified").alias("modified"), newest.alias("v"))
            .select(F.col("path").alias("source"), F.col("v.feed").alias("feed"), "modified",
                    F.col("v.body").alias("text")))


def body_digest(column: str = "body"):
    """SHA-256 of a body's UTF-8 bytes, for byte-for-byte comparison without moving bodies."""
    return F.sha2(F.col(column), 256)


def redelivered_paths(listing: DataFrame) -> DataFrame:
    """Paths that landed with more than one ``modified``: versions, first and last landing.

    ``body_changed`` compares the SHA-256 digests (and lengths) of the first
    and last bodies, so bodies are never shuffled.
    """
    versions = (listing.select("path", "modified",
                               F.struct(body_digest(), F.length("body")).alias("digest"))
                .dropDuplicates(["path", "modified"]))
    return (versions.groupBy("path")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min("modified").alias("first_modified"),
                 F.max("modified").alias("last_modified"),
                 F.min_by("digest", "modified").alias("first_digest"),
                 F.max_by("digest", "modified").alias("last_digest"))
            .where(F.col("versions") > 1)
            .select(F.col("path").alias("source"), "versions", "first_modified", "last_modified",
                    (F.col("first_digest") != F.col("last_digest")).alias("body_changed")))


def duplicate_documents(listing: DataFrame) -> DataFrame:
    """Current documents whose text is byte-identical to another current document's.

    Documents are grouped by the SHA-256 digest of their text; a group's key
    is its smallest path. Texts are hashed as they are read, so only digests
    and paths are shuffled.
    """
    keyed = (listing.select("path", "modified", F.struct(body_digest(), F.length("body")).alias("digest"))
             .groupBy(F.col("path").alias("source")).agg(F.max_by("digest", "modified").alias("digest")))
    groups = (keyed.groupBy("digest")
              .agg(F.count(F.lit(1)).alias("copies"), F.min("source").alias("group_key"))
              .where(F.col("copies") > 1))
    return keyed.join(groups, "digest").select("source", "group_key", "copies")


def read_document_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of match files as documents: ``source, modified, text``, one row per whole file.

    Every file counts whatever its extension; ``source`` is the file's path
    and ``modified`` its modification time. The result feeds the loader
    exactly like :func:`current_documents`.
    """
    files = spark.read.text(folder, wholetext=True)
    return files.select(
        F.col("_metadata.file_path").alias("source"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified"),
        F.col("value").alias("text"))
