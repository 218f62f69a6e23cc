"""Parsing, validation and flattening of landing-folder documents on invented input."""

import json

import pytest

from crease import jobs
from crease.operators import doc_reports, documents, normalize
from docs import LISTING_SCHEMA, expected_status, listing_rows, match


@pytest.fixture(scope="module")
def landing_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("landing")
    spark.createDataFrame(listing_rows(), LISTING_SCHEMA).coalesce(1).write.parquet(
        str(folder / "match_docs.parquet"))
    return str(folder)


def _current_bodies():
    newest = {}
    for path, _, modified, body in listing_rows():
        if path not in newest or modified > newest[path][0]:
            newest[path] = (modified, body)
    return {p: b for p, (_, b) in newest.items()}


def test_read_documents_keeps_newest_version(spark, landing_dir):
    got = {r.source: r.text for r in jobs.read_documents(spark, landing_dir).collect()}
    assert got == _current_bodies()


def test_status_of_every_current_document(spark, landing_dir):
    rejects = {r.source: r.reasons for r in jobs.document_rejects(spark, landing_dir).collect()}
    for path, status in expected_status().items():
        assert (path in rejects) == (status == "rejected"), path
    by_name = {p.rsplit("/", 1)[1]: r for p, r in rejects.items()}
    assert by_name["truncated.json"] == ["unparseable"]
    assert by_name["array.json"] == ["unparseable"]
    assert by_name["single_quotes.json"] == ["unparseable"]
    assert by_name["bad_int.json"] == ["bad_integer"]
    assert by_name["bad_date.json"] == ["bad_date"]
    assert by_name["long_venue.json"] == ["too_long"]
    assert by_name["no_kind.json"] == ["missing_field"]


def _brute_force_counts():
    """Rows each accepted document adds, computed with the json module."""
    counts = {}
    for path, body in _current_bodies().items():
        if expected_status()[path] != "accepted":
            continue
        doc = json.loads(body)
        overs = [o for i in doc["innings"] for o in i["overs"]]
        balls = [d for o in overs for d in o["deliveries"]]
        counts[path] = dict(
            innings=len(doc["innings"]), overs=len(overs), deliveries=len(balls),
            wickets=sum(len(d.get("wickets", [])) for d in balls),
            extras=sum(len(d.get("extras", {})) for d in balls),
            teams=sum(isinstance(t, str) for t in doc["info"]["teams"]))
    return counts


def test_flattened_tables_match_brute_force(spark, landing_dir):
    want = _brute_force_counts()
    tables = {"innings": jobs.flatten_innings, "overs": jobs.flatten_overs,
              "deliveries": jobs.flatten_deliveries, "wickets": jobs.flatten_wickets,
              "extras": jobs.flatten_extras, "teams": jobs.flatten_teams}
    for table, job in tables.items():
        got = {r.source: r["count"] for r in job(spark, landing_dir).groupBy("source").count().collect()}
        expected = {p: c[table] for p, c in want.items() if c[table]}
        assert got == expected, table
    assert jobs.flatten_matches(spark, landing_dir).count() == len(want)


def test_names_kept_byte_for_byte(spark, landing_dir):
    rows = jobs.unresolved_names(spark, landing_dir).collect()
    assert {(r.role, r.name) for r in rows} == {("batter", "Alpha P0 ")}


def test_numeric_team_entry_skipped(spark, landing_dir):
    rows = [r for r in jobs.string_team_entries(spark, landing_dir).collect()
            if r.source.endswith("numeric_team.json")]
    assert sorted((r.pos, r.name) for r in rows) == [(0, "Alpha"), (2, "Beta")]


def test_exact_copies_found(spark, landing_dir):
    groups = jobs.duplicate_documents(spark, landing_dir).collect()
    assert {r.source.rsplit("/", 1)[1] for r in groups} == {"good.json", "good_copy.json"}


def test_redelivered_path_reported(spark, landing_dir):
    rows = jobs.redelivered_paths(spark, landing_dir).collect()
    assert [(r.source.rsplit("/", 1)[1], r.versions, r.body_changed) for r in rows] == [("redo.json", 2, True)]


def test_folder_of_files_reads_whole_documents(spark, tmp_path):
    from crease.operators import doc_reports, documents
    from crease.sources.landing import read_document_folder
    from docs import variants

    folder = tmp_path / "files"
    folder.mkdir()
    chosen = [v for v in variants() if v[0] in ("good", "pretty", "truncated", "array")]
    for name, body, _ in chosen:
        (folder / f"{name}.json").write_text(body)
    docs = read_document_folder(spark, str(folder))
    rejects = doc_reports.document_rejects(documents.validate(documents.parse_documents(docs))).collect()
    assert sorted(r.source.rsplit("/", 1)[1] for r in rejects) == ["array.json", "truncated.json"]
    assert docs.count() == len(chosen)


def test_names_on_balls_are_searched_without_lambda_functions(spark):
    # made-up match in which a name is on the roster twice and one entry is null
    body = match()
    body["info"]["players"]["Alpha"] = [None, "Alpha P0", "Alpha P0", "Alpha P1"]
    docs = spark.createDataFrame([("a.json", json.dumps(body))], "source string, text string")
    balls = normalize.deliveries(normalize.prepare(documents.parse_documents(docs)))
    ids = {(r.batter, r.batter_id, r.batter_known) for r in balls.where("innings_pos = 0").collect()}
    assert ids == {("Alpha P0", "a.json#t0p1", True), ("Alpha P1", "a.json#t0p3", True), ("Alpha P2", None, False)}
    each_ball = balls._jdf.queryExecution().optimizedPlan().toString().split("Generate")[0]
    assert "lambda" not in each_ball


def test_unresolved_names_parse_each_document_once(spark):
    # made-up match with a name on balls and a dismissal that is on no roster
    body = match()
    body["innings"][0]["overs"][0]["deliveries"][0] |= {"batter": "Nobody", "wickets": [{"player_out": "Nobody", "kind": "bowled"}]}
    docs = spark.createDataFrame([("a.json", json.dumps(body))], "source string, text string")
    found = doc_reports.unresolved_names(normalize.prepare(documents.validate(documents.parse_documents(docs))))
    assert {tuple(r) for r in found.collect()} == {("a.json", "batter", "Nobody", 1), ("a.json", "player_out", "Nobody", 1)}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1


def test_texts_are_not_searched_for_wrong_types(spark):
    docs = spark.createDataFrame([("a.json", json.dumps(match()))], "source string, text string")
    plan = documents.parse_documents(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "city|gender" not in plan
