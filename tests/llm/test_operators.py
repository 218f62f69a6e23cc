"""Corpus operators on small texts, odd rows included, against plain versions. All texts are made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crease.llm import (byte_pairs, embeddings, languages, mixing, near_duplicates, quality, replies, sharding, token_files,
                        toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, pos int, word string, rows int"
ODD = [None, "", " \n\t", "one", "a b c d", "a b c d", "A  b c\td", "word " * 3000, "é" * 4000, "!!! ??? 12"]


def frame(spark, texts, **more):
    rows = [(k, text, more.get("lang", "en"), "s", 0, 1, "x", 2) for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows, *more.get("rows", [])], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, a row without an id, a repeated row, and columns named like those the operators add."""
    return frame(spark, ODD, rows=[(None, "no id here at all", None, None, None, None, None, None)] * 2
                 + [(3, "one", "en", "s", 0, 1, "x", 2)]).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def sentences(seed, count, words=60):
    draw = random.Random(seed)
    return [" ".join("".join(draw.choices("abcdefgh", k=3)) for _ in range(words)) for _ in range(count)]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({k: k + 32 for k in range(65, 91)}))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(spark, odd, empty):
    texts, draw = list(ODD), random.Random(5)
    for text in sentences(1, 12, 40) + sentences(2, 8, 9) + sentences(3, 4, 300):
        for edits in (0, 1, 1, 2, 3, 6):
            words = text.split()
            for _ in range(edits):
                words[draw.randrange(len(words))] = "new" + str(draw.random())
            texts.append(" ".join(words))
    sets = [shingles(text) for text in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(frame(spark, texts)).collect()}
    assert found == {k: (len(s), r) for k, (s, r) in enumerate(zip(sets, root))}
    assert near_duplicates.near_duplicates(odd).count() == odd.count()
    assert near_duplicates.one_per_group(empty).count() == 0
    kept = near_duplicates.one_per_group(odd)
    assert kept.columns == odd.columns and sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == [0, 1, 2, 3, 4, 7, 8, 9]


def test_shards_hold_every_row_once(spark, odd, empty, tmp_path):
    for name, docs, shards in (("odd", odd, 4), ("empty", empty, 3)):
        sharding.write_shards(docs, str(tmp_path / name), shards, bucket_bytes=4000)
        if docs.count():
            back = sharding.read_shards(spark, str(tmp_path / name), docs.schema)
            assert Counter(back.select(docs.columns).collect()) == Counter(docs.collect())
            slots = {}
            for r in back.collect():
                slots.setdefault(r["shard"], []).append(r["slot"])
            assert all(sorted(s) == list(range(len(s))) for s in slots.values())
            assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_shortage_goes_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("a", "x", 100), ("a", "y", 1000), ("b", "x", 1000)], "top string, low string, tokens long")
    weights = spark.createDataFrame([("a", None, 1.0)], "top string, low string, weight double")
    found = {(r["top"], r["low"]): r["give"] for r in mixing.leaf_budgets(leaves, ["top", "low"], weights, 1000, 1).collect()}
    assert found == pytest.approx({("a", "x"): 100, ("a", "y"): 400, ("b", "x"): 500})
    found = {(r["top"], r["low"]): r["give"] for r in mixing.leaf_budgets(leaves, ["top", "low"], weights, 2100, 1).collect()}
    assert found == pytest.approx({("a", "x"): 100, ("a", "y"): 1000, ("b", "x"): 1000})


def test_mixing_reaches_its_budget(spark, odd, empty):
    docs = frame(spark, sentences(4, 300)).withColumn("source", F.when(F.col("doc_id") < 30, "small").otherwise("large"))
    weights = spark.createDataFrame([], "kind string, weight double")
    mixed = mixing.mix(docs, {"kind": F.col("source")}, weights, budget=6000)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts == {"small": 50, "large": 50}
    assert mixed.groupBy("doc_id", "epoch").count().where("count > 1").count() == 0
    assert mixing.mix(empty, {"kind": F.col("source")}, weights).count() == 0
    assert mixing.mix(odd, {"kind": F.col("source")}, weights).where("epoch = 0").count() > 0


def test_quality_counts(spark, odd, empty):
    text = "a b c d e\nx a b c d e\n\nx # a b c d e\na b c d e"
    row = quality.faults(frame(spark, [text])).first()
    assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (23, 23, 1, 1, 22)
    judged = quality.judge(odd, odd.select("doc_id"))
    assert judged.count() == odd.count() and judged.where("doc_id in (0, 1, 2) and kept").count() == 0
    assert quality.judge(empty, empty.select("doc_id")).count() == 0


def test_languages_and_toxicity_are_learned(spark, odd, empty):
    draw = random.Random(8)
    rows = []
    for k in range(600):
        lang, letters = (("aa", "abcde"), ("bb", "vwxyz"))[k % 2]
        words = ["".join(draw.choices(letters, k=5)) for _ in range(40)]
        if k % 5 == 0:
            words[3:30:9] = ["badword", "b4dword", "BADWORD"]
        rows.append((k, " ".join(words), lang, "s", 0, 1, "x", 2))
    docs = spark.createDataFrame(rows, SCHEMA)
    models = languages.fit_languages(docs)
    found = languages.identify(docs, models).collect()
    assert all(r["lang_pred"] == ("aa", "bb")[r["doc_id"] % 2] and 0 <= r["score"] <= 1 and not r["rejected"] for r in found)
    none = {r["doc_id"]: r["lang_pred"] for r in languages.identify(odd, models).collect()}
    assert [none[k] for k in (0, 1, 2)] == ["und"] * 3 and languages.keep_identified(odd, models).columns == odd.columns
    assert languages.identify(odd, languages.fit_languages(empty)).where("not rejected").count() == 0
    fitted = toxicity.fit_toxicity(docs, docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic")))
    found = toxicity.score_toxicity(docs, *fitted).collect()
    assert all(r["predicted"] == (r["doc_id"] % 5 == 0) for r in found)
    assert toxicity.score_toxicity(odd, *fitted).where("score between 0 and 1").count() == odd.count()
    assert toxicity.score_toxicity(empty, *fitted).count() == 0


def test_replies_are_linked_and_unquoted(spark, empty):
    mail = [(1, "Shall we meet?\nIn town?"), (2, "> shall we  meet?\n> In town?\n\nYes."),
            (3, ">> Shall we meet?\n>> In town?\n> Yes.\nGood"), (4, None), (5, "> never said\nHello")]
    rows = spark.createDataFrame([(k, "user", text) for k, text in mail], "message_id long, role string, text string")
    found = [(r["thread_id"], r["depth"], r["reply_to"], r["message_id"], r["text"]) for r in replies.link_replies(rows).collect()]
    assert found == [(1, 0, None, 1, mail[0][1]), (1, 1, 1, 2, "Yes."), (1, 2, 2, 3, "Good"), (4, 0, None, 4, ""), (5, 0, None, 5, "Hello")]
    assert replies.link_replies(rows.limit(0)).count() == 0


def test_linked_vectors_equal_all_pairs(spark):
    draw = np.random.default_rng(1)
    rows = draw.normal(size=(400, 16))
    rows[200:300] = rows[:1] + draw.normal(size=(100, 16)) * 0.05
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    bad = [(1000, None), (1001, [0.0] * 16), (1002, [None] * 16), (1003, [float("nan")] * 16)]
    vectors = spark.createDataFrame([*((k, row.tolist()) for k, row in enumerate(rows)), *bad], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["n_links"] for r in embeddings.linked_vectors(vectors).collect()}
    assert all(found[k] == 0 for k, _ in bad) and all(found[k] <= links[k] for k in range(400))
    assert sum(found.values()) >= 0.9 * links.sum()
    assert embeddings.linked_vectors(vectors.limit(0)).count() == 0


def test_token_files_and_byte_pairs_equal_the_libraries(spark, odd, empty, tmp_path):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder with tokenizers")
    draw = random.Random(3)
    parts = [" ", "  ", "\n", " ", "The", "don't", "'s", "'", "!", "$$", "é", "日本", "12", "x", "\r\n", "🙂", "I'LL"]
    texts = ["".join(draw.choices(parts, k=20)) for _ in range(500)] + ["a" * 3000, None, ""]
    ranks = byte_pairs.read_ranks(f"{folder}/byte_bpe_50k.tiktoken")
    pairs = byte_pairs.BytePairs(ranks)
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    ids = list(byte_pairs.text_encoder(pairs).ids(pa.array(texts)))
    assert [x.tolist() for x in ids] == [library.encode_ordinary(text or "") for text in texts]
    assert pairs.decode(ids) == [(text or "").encode() for text in texts]
    assert byte_pairs.token_digests(odd, ranks).count() == odd.count() and byte_pairs.token_digests(empty, ranks).count() == 0

    path = f"{folder}/word_bpe_49k.json"
    token_files.write_token_files(odd, path, 2, str(tmp_path / "tokens"))
    back = sorted((r["doc_id"] is not None, r["doc_id"] or 0, bytes(r["ids"])) for r in token_files.read_token_files(spark, str(tmp_path / "tokens")).collect())
    library = Tokenizer.from_file(path)
    assert back == sorted((r["doc_id"] is not None, r["doc_id"] or 0, np.array(
        [*library.encode(r["text"] or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for r in odd.collect())
    token_files.write_token_files(empty, path, 2, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
