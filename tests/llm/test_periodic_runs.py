"""Periodic runs against a plain search for every period. All texts are made up for the test."""

import random

from crease.llm.periodic_runs import periodic_runs, run_digests


def plain_runs(words, least=12):
    """Every run as (start, length, period): equal words are followed for each period in turn."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(least, 2 * q) and j > i:
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted(((s, length, q) for (s, length), q in found.items()), key=lambda r: (r[0], r[2]))


def plain_collapse(words, runs):
    dropped = {k for s, length, q in runs for k in range(s + q, s + length)}
    return " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_runs_equal_a_plain_search(spark):
    draw, texts = random.Random(4), []
    for k in range(1500):
        words = [draw.choice("ab" if k % 3 else "abcdé") for _ in range(draw.randrange(60))]
        if k % 4 == 1 and words:
            period = draw.randrange(1, len(words) // 2 + 2)
            words = [words[i % period] for i in range(len(words))]
        if k % 4 == 2:   # nearly periodic words repeated: many runs with close periods
            words = (["a", "b"] * draw.randrange(1, 9) + ["a"] * draw.randrange(3)) * draw.randrange(1, 5)
        texts.append(words)
    docs = spark.createDataFrame([(k, " \t\n".join(words)) for k, words in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs(docs).collect()}
    runs = [plain_runs(words) for words in texts]
    assert sum(map(len, runs)) > 1000
    assert found == {k: (runs[k], plain_collapse(words, runs[k])) for k, words in enumerate(texts)}


def test_odd_rows_and_long_texts(spark):
    schema = "runs string, doc_id long, text string, n_words int"
    rows = [("x", 1, None, 1), ("x", 2, "", 1), ("x", 3, " \n ", 1), ("x", None, "la " * 200_000, 1), ("x", 4, "a b " * 6, 1),
            ("x", 4, "a b " * 6, 1), ("x", 5, "w" * 3_000_000, 1)]
    found = run_digests(periodic_runs(spark.createDataFrame(rows, schema).coalesce(1))).collect()
    assert sorted((r["doc_id"] or 0, r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"]) for r in found) == [
        (0, 1, 0, 200_000, 1, 200_000_000), (1, 0, None, None, None, None), (2, 0, None, None, None, None),
        (3, 0, None, None, None, None), (4, 1, 0, 12, 2, 6000), (4, 1, 0, 12, 2, 6000), (5, 0, None, None, None, None)]
    assert periodic_runs(spark.createDataFrame([], schema)).count() == 0
