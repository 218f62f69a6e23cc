"""Token files: the ids of a corpus in binary form, each document compressed by itself.

Short documents compress badly alone, so all share a Zstandard dictionary that
was trained on the id arrays of a sample. Documents are kept in ascending order
of their id, in segments. A segment is one binary value:

    4 bytes   ``CTF1``
    32 bytes  SHA-256 of the dictionary
    4 bytes   number of documents n
    n x 4     tokens of each document
    (n+1) x 8 offset index: where each document's frame begins, and the end
    frames    the documents' ids, 16 or 32 bits each, little endian

so one document can be read without the others. All numbers are little endian.
Segments are rows of a Parquet table with the ids of their documents beside
them; the dictionary and the width of an id are in a table of their own.
"""

from __future__ import annotations

import hashlib
import os
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crease.llm.pieces import PieceEncoder
from crease.llm.tables import stored, unit_hash
from crease.session import new_work_dir

MAGIC = b"CTF1"
SAMPLE = 2000               # documents the dictionary is trained on, at most
DICTIONARY_BYTES = 64 << 10
SEGMENT_BYTES = 4 << 20
SEGMENT = "part long, number long, tokens long, doc_ids array<long>, content binary"


def ignores_case_and_space(model: Tokenizer) -> bool:
    """Whether a word gives the same pieces in either case and with or without a space before it."""
    def pieces(text: str) -> list[str]:
        text = model.normalizer.normalize_str(text) if model.normalizer else text
        return [piece for piece, _ in model.pre_tokenizer.pre_tokenize_str(text)] if model.pre_tokenizer else [text]

    return pieces(" " + string.ascii_uppercase) == pieces(string.ascii_lowercase)


@lru_cache(maxsize=1)
def text_encoder(tokenizer: str) -> PieceEncoder:
    """Encodes texts with a tokenizer given as JSON; special tokens in a text are ordinary text.

    A Python worker keeps its encoder, so later tasks know the pieces of earlier ones.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    model = Tokenizer.from_str(tokenizer)
    model.encode_special_tokens = True

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [encoding.ids for encoding in model.encode_batch_fast(pieces, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((k for ids in found for k in ids), np.uint32, int(sizes.sum())), sizes

    return PieceEncoder(encode, loose=ignores_case_and_space(model))


def _serialized(tokenizer: str, end: int, width: str, dictionary: bytes | None):
    """Task function that gives each document its ids with the end id, compressed if there is a dictionary."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        pack = zstandard.ZstdCompressor(level=3, dict_data=shared).compress if dictionary is not None else bytes
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                ids = [np.append(x, np.uint32(end)).astype(width) for x in encoder.ids(part.column("text"))]
                yield pa.record_batch({"doc_id": part.column("doc_id").cast(pa.int64()),
                                       "n_tokens": pa.array(map(len, ids), pa.int64()),
                                       "frame": pa.array([pack(x.tobytes()) for x in ids], pa.binary())})
    return encode


def segment(frames: list[bytes], tokens: list[int], dictionary: bytes) -> bytes:
    head = MAGIC + hashlib.sha256(dictionary).digest() + np.array([len(frames), *tokens], "<u4").tobytes()
    begin = len(head) + 8 * (len(frames) + 1)
    index = begin + np.concatenate([[0], np.cumsum([len(frame) for frame in frames])])
    return head + index.astype("<u8").tobytes() + b"".join(frames)


class Segment:
    """Reads documents from a segment."""

    def __init__(self, content: bytes, dictionary: bytes, width: str):
        if content[:4] != MAGIC or content[4:36] != hashlib.sha256(dictionary).digest():
            raise ValueError("not a token segment of this dictionary")
        count = int(np.frombuffer(content, "<u4", 1, 36)[0])
        self.tokens = np.frombuffer(content, "<u4", count, 40)
        self.index = np.frombuffer(content, "<u8", count + 1, 40 + 4 * count)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self.content, self.width, self.unpack = content, width, zstandard.ZstdDecompressor(dict_data=shared)

    def document(self, k: int) -> np.ndarray:
        """Ids of the k-th document."""
        frame = self.content[int(self.index[k]): int(self.index[k + 1])]
        return np.frombuffer(self.unpack.decompress(frame), self.width)


def _segments(dictionary: bytes):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        ids, tokens, frames, size = [], [], [], 0

        def full() -> pa.RecordBatch:
            return pa.record_batch({"part": pa.array([part], pa.int64()), "number": pa.array([number], pa.int64()),
                                    "tokens": pa.array([sum(tokens)], pa.int64()), "doc_ids": pa.array([ids], pa.list_(pa.int64())),
                                    "content": pa.array([segment(frames, tokens, dictionary)], pa.binary())})
        for batch in batches:
            for doc_id, count, frame in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n_tokens", "frame"))):
                if frames and size + len(frame) > SEGMENT_BYTES:
                    yield full()
                    number, ids, tokens, frames, size = number + 1, [], [], [], 0
                ids.append(doc_id)
                tokens.append(count)
                frames.append(frame)
                size += len(frame)
        if frames:
            yield full()
    return pack


def write_token_files(docs: DataFrame, tokenizer_path: str, end: int, path: str, sample: int = SAMPLE) -> None:
    """Encode every text, add the id ``end`` to each, and write token files to the folder ``path``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null
    texts are empty and give the end id alone. Rows without an id come first;
    repeated ids stand side by side in the order of their frames.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    width = "<u2" if Tokenizer.from_str(tokenizer).get_vocab_size() <= 1 << 16 else "<u4"
    docs = docs.select("doc_id", "text")
    schema = "doc_id long, n_tokens long, frame binary"
    count = docs.count()
    some = docs.where(unit_hash(F.col("doc_id")) < min(1.0, sample / max(count, 1)))
    arrays = [r[0] for r in some.mapInArrow(_serialized(tokenizer, end, width, None), schema)
              .select(F.substring("frame", 1, 16 << 10)).limit(2 * sample).toLocalIterator()]
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [bytes(x) for x in arrays]).as_bytes()
    except zstandard.ZstdError:  # too little text to train on
        dictionary = b""
    spark.createDataFrame([(bytearray(dictionary), width)], "dictionary binary, width string").coalesce(1).write.parquet(f"{path}/dictionary")
    frames = stored(docs.mapInArrow(_serialized(tokenizer, end, width, dictionary), schema), "frames")
    (frames.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "frame")
     .mapInArrow(_segments(dictionary), SEGMENT).write.option("compression", "none").parquet(f"{path}/segments"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the token files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian 32-bit integers.
    """
    dictionary, width = spark.read.parquet(f"{path}/dictionary").first()
    segments = spark.read.schema(SEGMENT).parquet(f"{path}/segments")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(segments.select("part", "number", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start")), "starts")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = Segment(batch.column("content")[row].as_py(), bytes(dictionary), width)
                begins = batch.column("start")[row].as_py() + np.cumsum(found.tokens, dtype=np.int64) - found.tokens
                ids = [found.document(k).astype("<u4").tobytes() for k in range(len(found.tokens))]
                yield pa.record_batch({"doc_id": pa.array(batch.column("doc_ids")[row].as_py(), pa.int64()),
                                       "start": begins, "n_tokens": found.tokens.astype(np.int64), "ids": pa.array(ids, pa.binary())})

    return segments.join(starts, ["part", "number"]).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_files_of_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all ``documents`` as token files, read them back and return where each lies and its checksum.

    ``tokenizers`` is the folder with ``word_bpe_49k.json``, by default the one
    that the environment variable TOKENIZER_DIR names.
    """
    path = new_work_dir(spark, "token-files")
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer, 2, path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
