"""Toxicity by a weighted lexicon.

Texts are folded first: look-alike letters of other alphabets and digits that
stand for letters become plain letters, anything else a space. An Aho-Corasick
automaton finds the lexicon's word beginnings and words. Hits inside exception
phrases, which clean texts use as well, do not count. The weights of the hits,
also relative to the text's length, give the score. Lexicon, exceptions and
score are learned from a bounded sample of labelled documents.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.samples import class_shares, drawn, held_out
from crease.llm.tables import broadcast_if_small

SAMPLE = 4000   # labelled documents of each class that are learned from, at most
THRESHOLD = 0.3
# letters that look like Latin ones, and digits used in place of letters
ALIKE = str.maketrans("авеёкмнорстухіјѕԁɡαβεικνορτυχω0134578@",
                      "abeekmhopctyxijsdgabeikvoptuxwoieastba")


class Folding(dict):
    """Folded form of each character, worked out when it is first met."""

    def __missing__(self, code: int) -> str | None:
        char = unicodedata.normalize("NFKC", chr(code)).lower().translate(ALIKE)
        kind = unicodedata.category(chr(code))
        self[code] = found = char if char.isalpha() else None if kind in ("Cf", "Mn") else " "
        return found


FOLDING = Folding()


def fold(text: str | None) -> str:
    """The text in plain lower-case letters and spaces, with a space at either end."""
    return f" {(text or '').translate(FOLDING)} "


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often words with each beginning occur in toxic and clean texts; at most five times a text."""
    for batch in batches:
        hits, docs = (Counter(), Counter()), (Counter(), Counter())
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            found = Counter()
            words = fold(text).split()
            for word, times in Counter(words).items():
                for end in range(3, min(len(word), 12) + 1):
                    found[word[:end]] += times
                found[word + " "] += times
            hits[toxic].update({key: min(times, 5) for key, times in found.items()})
            docs[toxic].update(found.keys())
            hits[toxic][""] += len(words)
        keys = list(hits[1].keys() | hits[0].keys())
        yield pa.record_batch({"key": pa.array(keys, pa.string()), **{
            name: pa.array([table[k][key] for key in keys], pa.int64())
            for name, table, k in (("toxic", hits, 1), ("clean", hits, 0), ("toxic_docs", docs, 1))}})


def choose_entries(counts: pd.DataFrame) -> dict[str, float]:
    """Beginnings and words that are far more frequent in toxic texts, with their log ratio."""
    words = counts[counts["key"] == ""].iloc[0]
    rows = counts[(counts["key"] != "") & (counts["toxic_docs"] >= 3)].copy()
    rates = [(rows[c] + 0.5) / (words[c] + 1) for c in ("toxic", "clean")]
    rows["weight"] = np.log(rates[0] / rates[1])
    expected = (rows["toxic"] + rows["clean"]) * words["toxic"] / (words["toxic"] + words["clean"])
    sure = 2 * (rows["toxic"] * np.log(rows["toxic"] / expected) - rows["toxic"] + expected)
    rows = rows[(rows["weight"] > 1.5) & (sure > 15)]
    # of beginnings that the same words share, the longest is the entry
    hits = dict(zip(rows["key"], rows["toxic"]))
    longer = {key[:-1] for key, times in hits.items() if key[-1] != " " and times >= 0.9 * hits.get(key[:-1], np.inf)}
    entries: dict[str, float] = {}
    for key, weight in sorted((k, w) for k, w in zip(rows["key"], rows["weight"]) if k not in longer):
        above = max((entries[key[:end]] for end in range(3, len(key)) if key[:end] in entries), default=-np.inf)
        if weight > above + 1:
            entries[key] = float(weight)
    return entries


class Lexicon:
    """Finds weighted entries in folded texts."""

    def __init__(self, entries: dict[str, float], exceptions: set[str] = frozenset()):
        self.entries, self.exceptions, self.found = entries, set(exceptions), None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"found": None}

    def automaton(self) -> ahocorasick.Automaton:
        if self.found is None:
            self.found = ahocorasick.Automaton()
            for key, weight in self.entries.items():
                self.found.add_word(" " + key, (len(key) + 1, weight))
            for phrase in self.exceptions:
                self.found.add_word(f" {phrase} ", (len(phrase) + 2, None))
            self.found.make_automaton()
        return self.found

    def hits(self, folded: str) -> dict[int, float]:
        """Where a word begins that the lexicon has, with the weight of its longest entry."""
        best: dict[int, tuple[int, float]] = {}
        spared = []
        for end, (length, weight) in self.automaton().iter(folded) if self.entries else ():
            start = end - length + 1
            if weight is None:
                spared.append((start, end))
            elif start not in best or best[start][0] < length:
                best[start] = (length, weight)
        return {start: weight for start, (_, weight) in best.items() if not any(a <= start < b for a, b in spared)}

    def features(self, text: str | None) -> list[float]:
        """Weight of the distinct words hit, of all hits, of all hits in a thousand words; length; two, three words hit."""
        folded = fold(text)
        hits = self.hits(folded)
        length = folded.count(" ")
        total = sum(hits.values())
        distinct = {folded[start + 1: folded.index(" ", start + 1)]: weight for start, weight in hits.items()}
        return [*(float(np.log1p(x)) for x in (sum(distinct.values()), total, 1000 * total / length, length)),
                float(len(distinct) > 1), float(len(distinct) > 2)]


def _phrases(lexicon: Lexicon):
    """Task function that counts the word pairs around hits in toxic and clean texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (Counter(), Counter())
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                folded, seen = fold(text), set()
                for start in lexicon.hits(folded):
                    before, after = folded[max(0, start - 60): start].split()[-1:], folded[start: start + 120].split()[:2]
                    seen |= {" ".join(after), " ".join(before + after[:1])}
                found[toxic].update(phrase for phrase in seen if " " in phrase)
            keys = list(found[0].keys() | found[1].keys())
            yield pa.record_batch({"key": pa.array(keys, pa.string()), "toxic": pa.array([found[1][k] for k in keys], pa.int64()),
                                   "clean": pa.array([found[0][k] for k in keys], pa.int64())})
    return count


def _features(lexicon: Lexicon, *keep: str):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [lexicon.features(text.as_py()) for text in batch.column("text")]
            yield pa.record_batch({**{c: batch.column(c) for c in keep}, "features": pa.array(found, pa.list_(pa.float64()))})
    return measure


def fit_logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Coefficients of a lightly damped logistic regression; the last is the constant."""
    rows = np.column_stack([features, np.ones(len(features))])
    found = np.zeros(rows.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ found, -30, 30)))
        slope = rows.T @ (weights * (labels - chance)) - 0.1 * found
        curve = (rows * (weights * chance * (1 - chance))[:, None]).T @ rows + 0.1 * np.eye(len(found))
        step = np.linalg.solve(curve, slope)
        found += step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
    return found


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, seed: int = 0) -> tuple[Lexicon, np.ndarray]:
    """Lexicon and score learned from labelled documents that are not held out.

    At most about ``sample`` documents of each class are read. Labels that are
    null are not used; of several labels for one document the highest counts.
    """
    known = (labels.where(~held_out() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    shares = class_shares(known, "toxic", sample)
    chosen = known.where(drawn("toxic", shares, seed))
    rows = docs.select("doc_id", "text").join(broadcast_if_small(chosen), "doc_id").select("text", "toxic").repartition(24)
    schema = "key string, toxic long, clean long"
    counts = (rows.mapInArrow(_beginnings, schema + ", toxic_docs long").groupBy("key")
              .agg(*[F.sum(c).alias(c) for c in ("toxic", "clean", "toxic_docs")])
              .where("key = '' or (toxic_docs >= 3 and toxic * 2 > clean)").toPandas())
    if len(shares) < 2 or not (counts["key"] == "").any():
        return Lexicon({}), np.array([0.0] * 6 + [-5.0])
    lexicon = Lexicon(choose_entries(counts))
    fair = shares[1] / shares[0]
    phrases = (rows.mapInArrow(_phrases(lexicon), schema).groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
               .where((F.col("clean") >= 3) & (F.col("toxic") <= F.col("clean") * F.lit(fair))).toPandas())
    lexicon = Lexicon(lexicon.entries, set(phrases["key"]))
    seen = rows.mapInArrow(_features(lexicon, "toxic"), "toxic int, features array<double>").toPandas()
    toxic = seen["toxic"].to_numpy(float)
    return lexicon, fit_logistic(np.stack(seen["features"]), toxic, np.where(toxic == 1, 1 / shares[1], 1 / shares[0]))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, coefficients: np.ndarray) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is likelier toxic) and ``predicted`` for every document.

    Uses ``doc_id`` and ``text`` alone; other columns are ignored, repeated rows
    get equal results, and null texts are scored as empty ones.
    """
    line = sum((F.col("features")[k] * float(c) for k, c in enumerate(coefficients[:-1])), F.lit(float(coefficients[-1])))
    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_features(lexicon, "doc_id"), "doc_id long, features array<double>")
    return (found.select("doc_id", (1 / (1 + F.exp(-line))).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def keep_clean(docs: DataFrame, lexicon: Lexicon, coefficients: np.ndarray) -> DataFrame:
    """The documents that are not predicted toxic, with all their columns."""
    limit = np.log(THRESHOLD / (1 - THRESHOLD))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([[*lexicon.features(text.as_py()), 1.0] for text in batch.column("text")])
            if len(rows):
                yield batch.filter(pa.array(rows @ coefficients < limit))

    return docs.mapInArrow(keep, docs.schema)


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from the labels of those that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    lexicon, coefficients = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs, lexicon, coefficients).select("doc_id", held_out().alias("held_out"), "score", "predicted")
