"""Quality rules against a plain version, and that the order of words counts. All texts are made up for the test."""

import random
import re

from crease.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    repeated = {k + j for k, window in enumerate(windows) if windows.count(window) > 1 for j in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))


def test_counts_equal_a_plain_version(spark):
    draw = random.Random(5)
    texts = ["".join(draw.choice("ab") + draw.choice([" ", " ", " ", "\n", "\t", "é#", " ", " \r\n"]) for _ in range(n))
             for n in [*range(12), *range(20, 140, 3)]]
    texts += [None, "", "\n\n \n", "word " * 500, "one two three four five\n" * 3]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: tuple(r[name] for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
             for r in quality.faults(rows).collect()}
    assert found == {k: plain_counts(text) for k, text in enumerate(texts)}


def test_order_of_words_counts(spark):
    draw = random.Random(6)
    words = [f"w{k}" for k in range(30)]
    texts = [" ".join(words[k:] + words[:k]) for k in range(30)]
    texts += [" ".join(draw.sample(words, 30)) for _ in range(30)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    judged = {r["doc_id"]: r["likeness"] for r in quality.judge(rows, rows.where("doc_id < 20").select("doc_id")).collect()}
    assert min(judged[k] for k in range(30)) > max(judged[k] for k in range(30, 60))
