"""ZIP archives of match files: whole ones, damaged ones and odd members. All files are made up for the tests."""

import datetime as dt
import io
import json
import zipfile

from crease import jobs
from docs import match


def archive(members):
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w", zipfile.ZIP_DEFLATED) as file:
        for name, text in members.items():
            file.writestr(name, text)
    return held.getvalue()


def test_a_damaged_archive_is_rejected_whole(spark, tmp_path):
    good = archive({"README.txt": "list", "folder/": "", "folder/a.json": json.dumps(match()), "b.json": json.dumps(match()), "bytes.json": b"\xff\xfe"})
    damaged = bytearray(good)
    damaged[good.index(b"b.json") + 40] ^= 255   # inside the packed text of one member
    rows = [("good.zip", good), ("damaged.zip", bytes(damaged)), ("cut.zip", good[: len(good) // 2]), ("empty.zip", archive({}))]
    day = dt.datetime(2020, 1, 1)
    spark.createDataFrame([(path, day, len(content), content) for path, content in rows],
                          "path string, modified timestamp_ntz, length long, content binary").write.parquet(f"{tmp_path}/match_zips.parquet")
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    found = {(r["archive"], r["member"]): r["text"] for r in jobs.read_archives(spark, str(tmp_path)).collect()}
    assert set(found) == {("good.zip", name) for name in ("README.txt", "folder/a.json", "b.json", "bytes.json")}
    assert found["good.zip", "b.json"] == json.dumps(match()) and found["good.zip", "bytes.json"] is None
    assert {tuple(r) for r in jobs.archive_rejects(spark, str(tmp_path)).collect()} == {
        ("damaged.zip", len(damaged), "unreadable_archive"), ("cut.zip", len(good) // 2, "unreadable_archive")}
    status = {r["source"]: r["status"] for r in jobs.load_match_zips(spark, str(tmp_path)).collect()}
    assert {path for path, found in status.items() if found == "accepted"} == {"good.zip/folder/a.json", "good.zip/b.json"}
    assert len(status) == 6 and spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == batch
