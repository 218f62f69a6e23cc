"""Quality rules: plain counts of a text's faults, and how much it reads like trusted text.

The second rule compares two multinomials over hashed n-grams (words, and pairs
of neighbouring words), one counted over trusted documents and one over the
whole corpus. A text's score is the mean log-likelihood ratio of its n-grams,
and every text is judged by one threshold.
All work is done with Spark's own functions.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.tables import broadcast_if_small

SPACE = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"
CELLS = 10_000
THRESHOLD = -0.05


def words(text: Column) -> Column:
    """Runs of characters that are not ASCII white space; none for null."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SPACES))


def repeated_words(hashes: str) -> Column:
    """Words that lie in a five-word window found twice or more in the text.

    ``hashes`` names an array column with a hash of each window. The windows
    are sorted only in texts that repeat one.
    """
    order = f"sort_array(transform({hashes}, (h, i) -> named_struct('h', h, 'i', i)))"
    again = """transform(s, (x, k) -> if((k > 0 AND s[k - 1].h = x.h) OR (k < size(s) - 1 AND s[k + 1].h = x.h), x.i, -1))"""
    return F.expr(f"""
        CASE WHEN size(array_distinct({hashes})) = size({hashes}) THEN 0L ELSE
          aggregate(
            flatten(transform(array({order}), s -> sort_array(filter({again}, i -> i >= 0)))),
            named_struct('upto', 0, 'n', 0L),
            (a, i) -> named_struct('upto', i + 5, 'n', a.n + i + 5 - greatest(a.upto, i)),
            a -> a.n) END""")


def faults(docs: DataFrame) -> DataFrame:
    """Counts for each document, in long columns beside its own.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the
    characters ``# * $ % & | < >``; ``n_dup_lines``, the lines with a word that
    equal an earlier line; ``n_repeat_words``. A null or empty text has zeros.
    ``_hashes`` has a hash of each word for scoring.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    counted = (docs.withColumn("_words", words(F.col("text"))).withColumn("_lines", lines)
               .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
               .withColumn("n_words", F.size("_words").cast("long"))
               .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
               .withColumn("n_symbols", F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"))
               .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
               .drop("_words", "_lines"))
    windows = F.expr("""transform(slice(_hashes, 1, greatest(size(_hashes) - 4, 0)), (h, i) ->
        xxhash64(h, _hashes[i + 1], _hashes[i + 2], _hashes[i + 3], _hashes[i + 4]))""")
    return (counted.withColumn("_windows", windows)
            .withColumn("n_repeat_words", repeated_words("_windows")).drop("_windows"))


def ngram_cells(h: str, i: str) -> tuple[str, str]:
    """SQL for the cells of word ``h`` at place ``i`` of ``_hashes`` and of the pair it forms with the next word.

    The last word forms its pair with the end of the text.
    """
    return f"int(pmod({h}, {CELLS}))", f"int(pmod(xxhash64({h}, get(_hashes, {i} + 1), 2), {CELLS}))"


def cell_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log-likelihood ratio of each n-gram cell between trusted documents and the corpus.

    ``trusted`` holds the ``doc_id`` of trusted documents. Both counts cover
    every document. Without trusted text all ratios are 0.
    """
    marked = docs.select("doc_id", "text").join(
        broadcast_if_small(trusted.select("doc_id").distinct().withColumn("good", F.lit(1))), "doc_id", "left")
    word, pair = ngram_cells("h", "i")
    counts = (marked.select("good", F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("_hashes"))
              .select("good", F.explode(F.expr(f"concat(transform(_hashes, h -> {word}), transform(_hashes, (h, i) -> {pair}))")).alias("cell"))
              .groupBy("cell").agg(F.count("*").alias("all"), F.count("good").alias("good")).collect())
    every, good = sum(r["all"] for r in counts), sum(r["good"] for r in counts)
    ratios = [0.0] * CELLS
    if good:
        for r in counts:
            ratios[r["cell"]] = math.log((r["good"] + 1) / (good + CELLS)) - math.log((r["all"] + 1) / (every + CELLS))
    return ratios


def judge(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Documents with their fault counts, ``base_failed``, ``likeness`` and ``kept``.

    A text fails the base rules with fewer than 10 words, or if more than a
    fifth of its words lie in repeated windows. ``likeness`` is the mean
    log-likelihood ratio of its n-grams, null if it has none; from ``threshold``
    on the text reads like trusted text. Every row is judged by itself, so
    repeated rows get equal results; other columns are kept.
    """
    ratios = f"from_json('{json.dumps(cell_ratios(docs, trusted))}', 'array<double>')"
    word, pair = ngram_cells("h", "i")
    total = F.expr(f"""aggregate(transform(_hashes, (h, i) -> get({ratios}, {word}) + get({ratios}, {pair})),
                                 0D, (total, ratio) -> total + ratio)""")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (faults(docs).withColumn("likeness", F.when(F.col("n_words") > 0, total / (2 * F.col("n_words")))).drop("_hashes")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("likeness") >= threshold, F.lit(False))))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict for all ``documents``; those labelled good are the trusted text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    trusted = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1")
    return judge(docs.select("doc_id", "text"), trusted).drop("text")
