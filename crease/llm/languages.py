"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model over runs of four
characters, kept as sorted arrays of 64-bit keys. A text gets the language whose
model has the lowest cross-entropy per character. A text that even this model
finds far stranger than the texts it was calibrated on is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.samples import class_shares, drawn, held_out

ORDER = 4
DISCOUNT = 0.75
SAMPLE = 1500       # documents of each language that the models are fitted to, at most
PIECE = 1 << 20     # characters handled at a time, unless one text is longer
UNKNOWN = "und"
STRANGE = 18.0      # strangeness that names, numbers and markup can give a text of any corpus
SPREADS = 6         # how many times the usual spread a text may lie above the median


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter in 16 bits, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint16)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = (ord(low) if len(low) == 1 else code) & 0xFFFF or 1
    return table


def _pieces(texts: list[str | None]) -> Iterator[list[str]]:
    part, room = [], PIECE
    for text in texts:
        text = text or ""
        if part and len(text) > room:
            yield part
            part, room = [], PIECE
        part.append(text)
        room -= len(text)
    if part:
        yield part


def character_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the character runs of all texts, and the text each belongs to.

    Whatever stands between letters counts as one space; a run does not reach
    back into the text before.
    """
    joined = "".join(text + "\n" for text in texts)
    letters = _letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    owner = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    keep = (letters > 0) | (np.concatenate([[0], letters[:-1]]) > 0)
    letters, owner = letters[keep].astype(np.uint64), owner[keep]
    keys = letters.copy()
    for back in range(1, ORDER):
        same = owner[back:] == owner[:-back]
        keys[back:] |= np.where(same, letters[:-back], 0).astype(np.uint64) << np.uint64(16 * back)
    return keys, owner


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        texts = batch.column("text").to_pylist()
        for lang in set(langs):
            for part in _pieces([texts[k] for k in np.flatnonzero(langs == lang)]):
                keys, times = np.unique(character_runs(part)[0], return_counts=True)
                yield pa.record_batch({"lang": pa.array([lang] * len(keys), pa.string()),
                                       "key": keys.view(np.int64), "times": times.astype(np.int64)})


class CharacterModel:
    """Interpolated Kneser-Ney probabilities of a character after the three before it."""

    def __init__(self, keys: np.ndarray, times: np.ndarray):
        self.levels = []
        for order in range(ORDER, 0, -1):
            mask = np.uint64((1 << 16 * order) - 1)
            # below the highest order a run counts once for each character it was seen after
            keys, at = np.unique(keys & mask, return_inverse=True)
            times = np.bincount(at, times if order == ORDER else None).astype(float)
            before, group = np.unique(keys >> np.uint64(16), return_inverse=True)
            total = np.bincount(group, times)
            spare = np.bincount(group) * DISCOUNT / total
            self.levels.append((keys, (times - DISCOUNT) / total[group], before, spare))
        self.floor = 1 / (len(self.levels[-1][0]) + 100)

    @staticmethod
    def _find(table: np.ndarray, keys: np.ndarray, values: np.ndarray, missing: float) -> np.ndarray:
        at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
        return np.where(table[at] == keys, values[at], missing)

    def log_probability(self, keys: np.ndarray) -> np.ndarray:
        chance = np.full(len(keys), self.floor)
        for order, (runs, own, before, spare) in zip(range(1, ORDER + 1), reversed(self.levels)):
            part = keys & np.uint64((1 << 16 * order) - 1)
            chance = self._find(runs, part, own, 0.0) + self._find(before, part >> np.uint64(16), spare, 1.0) * chance
        return np.log(chance)


def _scores(models: dict[str, CharacterModel], texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Cross-entropy per character of each text under each model, and each text's length in letters and gaps."""
    keys, owner = character_runs(texts)
    code, distinct = pd.factorize(keys)
    length = np.bincount(owner, minlength=len(texts))
    sums = [np.bincount(owner, model.log_probability(distinct)[code], minlength=len(texts)) for model in models.values()]
    return -np.array(sums) / np.maximum(length, 1), length


class LanguageModels:
    """Models of all languages with the strangeness up to which a text is accepted."""

    def __init__(self, models: dict[str, CharacterModel]):
        self.models = models
        self.names = np.array(list(models), object)
        self.usual = dict.fromkeys(models, (0.0, np.inf))

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """Columns ``lang_pred``, ``score`` (0 to 1), ``rejected``, ``entropy`` and ``length``."""
        found = []
        for part in _pieces(texts):
            entropy, length = _scores(self.models, part)
            best = entropy.argmin(axis=0)
            least = entropy.min(axis=0)
            score = 1 / np.exp(np.maximum(-700, (least - entropy) * length)).sum(axis=0)
            middle, limit = np.array([self.usual[name] for name in self.names])[best].T
            strange = (least - middle) * np.sqrt(np.minimum(length, 400))
            none = length == 0
            found.append(pd.DataFrame({
                "lang_pred": np.where(none, UNKNOWN, self.names[best]), "score": np.where(none, 0.0, score),
                "rejected": none | (strange > limit), "entropy": least, "length": length}))
        return pd.concat(found, ignore_index=True)

    def calibrate(self, seen: pd.DataFrame) -> None:
        """Set the limits from the median of these texts and their spread below it.

        Junk and mislabelled texts are stranger than the median, so a few of
        them do not move the limit.
        """
        for name, rows in seen[seen["length"] > 0].groupby("lang_pred"):
            middle = float(rows["entropy"].median())
            strange = (rows["entropy"] - middle) * np.sqrt(np.minimum(rows["length"], 400))
            self.usual[name] = (middle, max(STRANGE, -SPREADS * float(strange.quantile(0.05))))


def _predictor(models: LanguageModels):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = models.predict(batch.column("text").to_pylist())
                ids = batch.column("doc_id").cast(pa.int64())
                yield pa.record_batch({"doc_id": ids, **{c: pa.array(found[c]) for c in found.columns}})
    return predict


PREDICTED = "doc_id long, lang_pred string, score double, rejected boolean, entropy double, length long"


def fit_languages(docs: DataFrame, sample: int = SAMPLE, seed: int = 0) -> LanguageModels:
    """Models learned from ``text`` and ``lang`` of the documents that are not held out.

    At most about ``sample`` documents of each language are read, chosen by a
    seeded hash of their id; a quarter of them only calibrates the rejection.
    Rows without a language or text are not learned from.
    """
    known = docs.where(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    chosen = known.where(drawn("lang", class_shares(known, "lang", sample), seed))
    test = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    runs = (chosen.where(~test).mapInArrow(_count_runs, "lang string, key long, times long")
            .groupBy("lang", "key").agg(F.sum("times").alias("times")).toPandas())
    fitted = LanguageModels({name: CharacterModel(rows["key"].to_numpy().view(np.uint64), rows["times"].to_numpy())
                             for name, rows in runs.groupby("lang")})
    if fitted.models:
        fitted.calibrate(chosen.where(test).select("doc_id", "text").mapInArrow(_predictor(fitted), PREDICTED).toPandas())
    return fitted


def identify(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Predicted language of every document: ``doc_id``, ``lang_pred``, ``score``, ``rejected``.

    Uses ``doc_id`` and ``text`` alone; other columns are ignored, repeated
    rows get equal results. A null text and one without a letter are ``und``
    with score 0 and rejected; so is every text if no language was learned.
    """
    if not models.models:
        return docs.select(F.col("doc_id").cast("long"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(True).alias("rejected"))
    return docs.select("doc_id", "text").mapInArrow(_predictor(models), PREDICTED).drop("entropy", "length")


def keep_identified(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """The documents whose language is known, with all their columns; rejected ones go.

    Without any learned language every document is rejected.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(~models.predict(batch.column("text").to_pylist())["rejected"].to_numpy(bool)))

    return docs.mapInArrow(keep, docs.schema) if models.models else docs.where(F.lit(False))


def identified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of all ``documents``, learned from those that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return identify(docs, fit_languages(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
