"""The quarantine list over the given landing listings equals a plain json-module check of every document."""

import pyarrow.parquet as pq

from brute_rules import reasons
from crease import jobs


def _current(folder):
    newest = {}
    for row in pq.read_table(f"{folder}/match_docs.parquet", columns=["path", "modified", "body"]).to_pylist():
        if row["path"] not in newest or row["modified"] > newest[row["path"]]["modified"]:
            newest[row["path"]] = row
    return newest


def test_rejects_equal_brute_force(spark, sf_small):
    want = {p: reasons(r["body"]) for p, r in _current(sf_small).items()}
    want = {p: v for p, v in want.items() if v}
    got = {r.source: list(r.reasons) for r in jobs.document_rejects(spark, sf_small).collect()}
    assert got == want


def test_invented_documents_equal_brute_force(spark, tmp_path):
    from docs import LISTING_SCHEMA, listing_rows

    rows = listing_rows()
    spark.createDataFrame(rows, LISTING_SCHEMA).write.parquet(str(tmp_path / "match_docs.parquet"))
    newest = {}
    for path, _, modified, body in rows:
        if path not in newest or modified > newest[path][0]:
            newest[path] = (modified, body)
    want = {p: reasons(b) for p, (_, b) in newest.items()}
    want = {p: v for p, v in want.items() if v}
    got = {r.source: list(r.reasons) for r in jobs.document_rejects(spark, str(tmp_path)).collect()}
    assert got == want
