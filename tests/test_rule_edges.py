"""Loading rules at their edges. All documents are deliberately broken or odd and made up for the tests."""

import json

import pytest

from crease.operators import doc_reports, documents, normalize
from docs import match


def checked(spark, body):
    rows = spark.createDataFrame([("a", body)], "source string, text string")
    return documents.validate(documents.parse_documents(rows))


def changed(change):
    body = match()
    change(body)
    return json.dumps(body)


@pytest.mark.parametrize("change, reason", [
    (lambda b: b["info"].update(overs="20\n"), "bad_integer"),
    (lambda b: b["info"].update(event="Cup"), "missing_field"),
    (lambda b: b["info"]["outcome"].update(by=5), "missing_field"),
    (lambda b: b["innings"][0]["overs"][0]["deliveries"][0].update(wickets={"kind": "bowled"}), "missing_field"),
    (lambda b: b["innings"][0]["overs"][0]["deliveries"][0].update(extras=["wides"]), "missing_field"),
])
def test_rejected(spark, change, reason):
    assert checked(spark, changed(change)).first()["reasons"] == [reason]


def text_fields():
    """Every text field of a document, as the path that leads to it."""
    info = [("info", *path) for path in (("city",), ("gender",), ("match_type",), ("team_type",), ("venue",), ("event", "name"), ("players", "Alpha", 0))]
    outcome = [("info", "outcome", name) for name in ("winner", "method", "result", "bowl_out", "eliminator")]
    ball = ("innings", 0, "overs", 0, "deliveries", 2)
    return [*info, *outcome, ("innings", 0, "team"), *[(*ball, name) for name in ("batter", "bowler", "non_striker")],
            *[(*ball, "wickets", 0, name) for name in ("player_out", "kind")]]


def test_only_texts_and_numbers_are_accepted_in_text_fields(spark):
    rows, want = [], {}
    for path in text_fields():
        for value in (True, ["x"], {"x": 1}, 7, "true", "[x]"):
            body = match()
            place = body
            for step in path[:-1]:
                place = place[step]
            place[path[-1]] = value
            key = f"{path} {value!r}"
            rows.append((key, json.dumps(body)))
            want[key] = ["missing_field"] if isinstance(value, (bool, list, dict)) else []
    found = documents.validate(documents.parse_documents(spark.createDataFrame(rows, "source string, text string"))).select("source", "reasons").collect()
    assert {r["source"]: r["reasons"] for r in found} == want


def test_last_value_of_a_repeated_key_counts(spark):
    body = json.dumps(match()).replace('{"wides": 1}', '{"wides": 7, "wides": 1}')
    extras = normalize.extras(normalize.prepare(checked(spark, body))).collect()
    plain = normalize.extras(normalize.prepare(checked(spark, json.dumps(match())))).collect()
    assert len(extras) == len(plain) and {r["count"] for r in extras} == {1}


def test_runs_near_the_limit_do_not_overflow(spark):
    def change(body):
        body["innings"][0]["overs"][0]["deliveries"][1]["runs"] = {"batter": 2147483647, "extras": 1, "total": 5}
    found = doc_reports.runs_mismatch(normalize.prepare(checked(spark, changed(change)))).collect()
    assert [r["runs_batter"] for r in found] == [2147483647]
