"""ZIP archives of match files (``match_zips``: ``path, modified, length, content``).

Spark has no ZIP reader, so archives are opened inside tasks with Python's
``zipfile`` through ``mapInPandas``: each task expands the archives of its
own partition into member rows, and nothing passes through the driver. Spark
limits the bytes of the batches it hands over, and members go back in small
frames, one archive after another.

An archive is unreadable when it cannot be opened or when any member fails
to decompress or to match its CRC; it then yields one marker row and no
members.
"""

from __future__ import annotations

import io
import lzma
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The task-side functions below are shipped to the Python workers by value,
# so executors need only the standard library and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXPANDED_SCHEMA = ("archive string, modified timestamp_ntz, length bigint, member string, "
                   "n_bytes bigint, text string, readable boolean")

# Text of members handed back to Spark at a time.
FRAME_BYTES = 8 << 20


def read_archives_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _decode(data: bytes) -> str | None:
    try:
        return data.decode("utf-8")
    except UnicodeDecodeError:
        return None


def expand_one(content: bytes) -> list[tuple[str, int, str | None]] | None:
    """``(member, n_bytes, text)`` for every file member, or None when the archive is unreadable."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            members = []
            for info in archive.infolist():
                if info.is_dir():
                    continue
                data = archive.read(info)  # checks the member's CRC
                members.append((info.filename, len(data), _decode(data)))
            return members
    except (zipfile.BadZipFile, zipfile.LargeZipFile, EOFError, OSError, ValueError,
            NotImplementedError, RuntimeError, KeyError, zlib.error, lzma.LZMAError):
        return None


def _expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["archive", "modified", "length", "member", "n_bytes", "text", "readable"]
    for batch in batches:
        for path, modified, length, content in zip(batch["path"], batch["modified"], batch["length"], batch["content"]):
            members = expand_one(bytes(content)) if content is not None else None
            if members is None:
                yield pd.DataFrame([(path, modified, length, None, None, None, False)], columns=columns)
                continue
            rows, held = [], 0
            for member, n_bytes, text in members:
                rows.append((path, modified, length, member, n_bytes, text, True))
                held += n_bytes
                if held >= FRAME_BYTES:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=columns)


def expand(archives: DataFrame) -> DataFrame:
    """Every archive expanded: one row per member, or one unreadable marker row per archive."""
    return archives.select("path", "modified", "length", "content").mapInPandas(_expand, EXPANDED_SCHEMA)


def members(expanded: DataFrame) -> DataFrame:
    """Members of readable archives: ``archive, member, source, n_bytes, text, modified``."""
    return (expanded.where(F.col("readable"))
            .select("archive", "member", F.concat_ws("/", "archive", "member").alias("source"),
                    "n_bytes", "text", "modified"))


def unreadable(expanded: DataFrame) -> DataFrame:
    """Archives that cannot be opened or fully decompressed: ``path, length, modified``."""
    return expanded.where(~F.col("readable")).select(F.col("archive").alias("path"), "length", "modified")
