"""Pages of one template are no near duplicates, however many there are. All texts are made up for the test."""

import random

from pyspark.sql import functions as F

from crease.llm import near_duplicates
from crease.llm.tables import connected


def shingles(text):
    words = text.split()
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)}


def pages(draw, count, shared, own):
    template = [f"t{k}" for k in range(shared)]
    return [template + [f"w{draw.randrange(10 ** 6)}" for _ in range(own)] for _ in range(count)]


def test_groups_equal_all_pairs_when_clusters_are_cut(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)  # cut even small clusters
    draw = random.Random(3)
    texts = []
    for shared, own in ((90, 25), (90, 12), (60, 4), (100, 9), (12, 2), (30, 3)):
        for words in pages(draw, 25, shared, own):
            texts.append(" ".join(words))
            for _ in range(draw.randrange(3)):
                place = draw.randrange(len(words))
                texts.append(" ".join(words[:place] + ["new"] * draw.randrange(3) + words[place + 1:]))
    sets = [shingles(text) for text in texts]
    group = list(range(len(texts)))
    for k, mine in enumerate(sets):
        for j in range(k):
            if 100 * len(mine & sets[j]) >= 80 * len(mine | sets[j]):
                low, high = sorted((group[j], group[k]))
                group = [low if g == high else g for g in group]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(rows).collect()}
    assert found == dict(enumerate(group))
    assert len(set(group)) > 50 and len(set(group)) < len(texts) - 50


def test_pages_of_a_template_are_not_compared(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    texts = [" ".join(words) for words in pages(random.Random(4), 300, 85, 25)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = rows.mapInArrow(near_duplicates._measure, "doc_id long, n_shingles long, print long, common long").select("print").dropna()
    least = prints.agg(F.min("print")).first()[0]
    one_cluster = connected(prints.select(F.col("print").alias("a"), F.lit(least).alias("b")))
    assert one_cluster.count() == 300
    assert near_duplicates._finer(rows, one_cluster).count() == 0


def test_chains_of_candidates_are_not_compared_as_a_whole(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    chain = [(k + 1, k) for k in range(200)]
    groups = near_duplicates._groups(spark.createDataFrame(chain, "a long, b long")).collect()
    members = {}
    for row in groups:
        members.setdefault(row["root"], set()).add(row["node"])
    assert all(any({a, b} <= found for found in members.values()) for a, b in chain)
    assert len(groups) <= 2 * len(chain) and max(map(len, members.values())) <= 4
