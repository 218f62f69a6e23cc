"""Merkle manifests against a plain tree. All rows are made up for the test."""

import hashlib

from pyspark.sql import functions as F

from crease.llm.manifest import folded, row_digest, write_manifest

SCHEMA = "doc_id long, lang string, text string, place int, root string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [sha(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0]


def leaves(docs, *carried):
    return docs.select(F.col("lang").alias("tree"), F.col("doc_id").alias("id"), row_digest("doc_id", "lang", "text").alias("leaf"), *carried)


def test_roots_equal_a_plain_tree_and_every_proof_leads_to_them(spark, tmp_path):
    sizes = {None: 1, "": 2, "a": 3, "b": 255, "c": 256, "d": 257, "é": 600}
    rows = [(len(sizes) * k + n, lang, None if k % 9 == 0 else f"té {k}", 1, "x") for n, (lang, size) in enumerate(sizes.items()) for k in range(size)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = write_manifest(leaves(docs, F.sha2("text", 256).alias("other")), str(tmp_path)).select(
        "*", folded(F.col("leaf"), F.col("proof")).alias("reached"), folded(F.coalesce("other", F.lit("-")), F.col("proof")).alias("missed")).collect()

    def encoded(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    subroots = {lang: plain_root([sha(*map(encoded, r[:3])) for r in rows if r[1] == lang]) for lang in sizes}
    root = plain_root(list(subroots.values()))
    assert len(found) == len(rows) and all(r["subroot"] == subroots[r["tree"]] for r in found)
    assert all(r["root"] == r["reached"] == root != r["missed"] for r in found)


def test_repeated_rows_missing_ids_and_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([(None, None, None, 1, "x")] * 3 + [(1, None, "a", 1, "x")] * 2 + [(2, "en", "", 1, "x")], SCHEMA)
    found = write_manifest(leaves(docs), str(tmp_path / "odd")).collect()
    none, one = sha("---"), sha("1:1", "-", "1:a")
    assert {r["subroot"] for r in found} == {plain_root([none] * 3 + [one] * 2), sha("1:2", "2:en", "0:")}
    assert len(found) == 6 and len({r["root"] for r in found}) == 1
    assert write_manifest(leaves(docs.limit(0)), str(tmp_path / "none")).count() == 0
