"""Byte-level BPE encoding and decoding with recursive queries.

Every task holds the vocabulary in a DuckDB database of its own. Words are rows
of tokens by position. A recursive query joins neighbours to the merge table
and contracts, in each word, the pair of lowest rank from the left until no
pair is left. Decoding joins ids to their bytes and strings them together in
order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.pieces import PieceEncoder, gather

PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
           r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+""")
WORDS = 100_000  # words contracted by one query
SHORT = 48       # bytes up to which a word is kept in one row
MEMORY = "300MB"

# Each step contracts the leftmost pair of lowest rank in every word.
CONTRACT_SHORT = """
WITH RECURSIVE state(word, ids, open) AS (
    SELECT word, ids, true FROM words
    UNION ALL
    SELECT state.word,
           CASE WHEN best IS NULL THEN ids
                ELSE list_concat(list_append(ids[:(best & 4294967295) - 1], (best >> 32)::INTEGER), ids[(best & 4294967295) + 2:])
           END,
           best IS NOT NULL
    FROM state
    LEFT JOIN (
        SELECT word, min((rank::BIGINT << 32) | place) AS best
        FROM (SELECT word, unnest(ids[:-2]) AS a, unnest(ids[2:]) AS b, unnest(range(1, len(ids))) AS place
              FROM state WHERE open) pairs
        JOIN merges ON merges.a = pairs.a AND merges.b = pairs.b
        GROUP BY word) found ON found.word = state.word
    WHERE state.open
)
SELECT word, unnest(ids) AS id FROM (SELECT word, ids FROM state WHERE NOT open ORDER BY word)
"""

# The same for words of any length: a row for each token, and all places of the lowest pair, from the left, in one step.
CONTRACT_LONG = """
WITH RECURSIVE state(word, place, id, open) AS (
    SELECT word, place, id, true FROM tokens
    UNION ALL
    SELECT word, place, CASE WHEN joined THEN least ELSE id END, least IS NOT NULL
    FROM (
        SELECT *, coalesce(lag(joined) OVER line, false) AS taken
        FROM (
            SELECT *, coalesce(rank = least AND (step - coalesce(max(CASE WHEN rank = least THEN 0 ELSE step END) OVER line, 0)) % 2 = 1,
                               false) AS joined
            FROM (
                SELECT p.*, m.rank, min(m.rank) OVER (PARTITION BY p.word) AS least
                FROM (SELECT word, place, id, lead(id) OVER line AS next, row_number() OVER line AS step
                      FROM state WHERE open WINDOW line AS (PARTITION BY word ORDER BY place)) p
                LEFT JOIN merges m ON m.a = p.id AND m.b = p.next)
            WINDOW line AS (PARTITION BY word ORDER BY place))
        WINDOW line AS (PARTITION BY word ORDER BY place))
    WHERE NOT taken
)
SELECT word, id FROM state WHERE NOT open ORDER BY word, place
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with one base64 token and its rank a line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class BytePairs:
    """A vocabulary in DuckDB that contracts words and decodes ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.single = np.array([ranks[bytes([k])] for k in range(256)], np.int32)
        pairs = [(ranks[token[:k]], ranks[token[k:]], rank) for token, rank in ranks.items()
                 for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks]
        merges = pa.table(dict(zip(("a", "b", "rank"), (pa.array(c, pa.int32()) for c in zip(*pairs)))))
        vocabulary = pa.table({"id": pa.array(ranks.values(), pa.int32()), "digits": pa.array([token.hex() for token in ranks])})
        self.base = duckdb.connect(config={"threads": 1, "memory_limit": MEMORY})
        for name, table in (("merges", merges), ("vocabulary", vocabulary)):
            self.base.register("given", table)
            self.base.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
            self.base.unregister("given")

    def _contract(self, words: list[bytes], short: bool) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ids = self.single[np.frombuffer(b"".join(words), np.uint8)]
        number = np.arange(len(words), dtype=np.int32)
        if short:
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            table = pa.table({"word": number, "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))})
        else:
            table = pa.table({"word": np.repeat(number, sizes), "place": np.arange(len(ids), dtype=np.int32), "id": ids})
        name = "words" if short else "tokens"
        self.base.register(name, table)
        found = self.base.execute(CONTRACT_SHORT if short else CONTRACT_LONG).fetchnumpy()
        self.base.unregister(name)
        return np.asarray(found["id"]), np.bincount(np.asarray(found["word"]), minlength=len(words))

    def contract(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and how many each word has."""
        short = np.fromiter((len(word) <= SHORT for word in words), bool, len(words))
        sizes, begins, flat, upto = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), [], 0
        for kind in (True, False):
            chosen = np.flatnonzero(short == kind)
            for first in range(0, len(chosen), WORDS):
                part = chosen[first: first + WORDS]
                ids, sizes[part] = self._contract([words[k] for k in part], kind)
                begins[part] = upto + np.cumsum(sizes[part]) - sizes[part]
                flat.append(ids)
                upto += len(ids)
        return gather(np.concatenate(flat), begins, sizes), sizes

    def decode(self, texts: list[np.ndarray]) -> list[bytes]:
        """The bytes that the ids of each text stand for."""
        text = np.repeat(np.arange(len(texts), dtype=np.int32), [len(ids) for ids in texts])
        if not len(text):
            return [b""] * len(texts)
        self.base.register("ids", pa.table({"text": text, "place": np.arange(len(text), dtype=np.int32),
                                            "id": np.concatenate(texts).astype(np.int32)}))
        # the one thread adds up the sorted rows in their order, which is much faster than sorting in every group
        rows = self.base.execute("""
            SELECT text, string_agg(digits, '')
            FROM (SELECT text, digits FROM ids JOIN vocabulary USING (id) ORDER BY place)
            GROUP BY text""").fetchall()
        self.base.unregister("ids")
        found = [b""] * len(texts)
        for text, digits in rows:
            found[text] = bytes.fromhex(digits)
        return found


def text_encoder(pairs: BytePairs) -> PieceEncoder:
    """Encodes whole texts: each match of the split pattern is contracted by itself."""
    split = regex.compile(PATTERN)

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words = [split.findall(piece) for piece in pieces]
        ids, sizes = pairs.contract([word.encode("utf-8") for found in words for word in found])
        owner = np.repeat(np.arange(len(pieces)), [len(found) for found in words])
        return ids, np.bincount(owner, sizes, minlength=len(pieces)).astype(np.int64)

    return PieceEncoder(encode)


def _encoder(ranks: dict[bytes, int], decode: bool):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(ranks)
        encoder = text_encoder(pairs)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                ids = list(encoder.ids(part.column("text")))
                columns = {"doc_id": part.column("doc_id").cast(pa.int64()),
                           "ids": pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())}
                if decode:
                    columns["decoded"] = pa.array(pairs.decode(ids), pa.binary())
                yield pa.record_batch(columns)
    return encode


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], decode: bool = False) -> DataFrame:
    """Token ids of every text: ``doc_id`` and ``ids``, little-endian 32-bit integers.

    With ``decode`` also the bytes that the ids stand for. Needs ``doc_id`` and
    ``text``; other columns are ignored. Null and empty texts have no ids;
    repeated rows give repeated rows.
    """
    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(_encoder(ranks, decode), "doc_id long, ids binary" + ", decoded binary" * decode)


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """For every text the number of its tokens and digests of its ids and of the decoded bytes."""
    return encode_texts(docs, ranks, decode=True).select(
        "doc_id", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of the encoded and decoded texts of all ``documents``.

    ``tokenizers`` is the folder with ``byte_bpe_50k.tiktoken``, by default the
    one that the environment variable TOKENIZER_DIR names.
    """
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks)
