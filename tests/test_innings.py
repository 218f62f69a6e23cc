"""Partnerships, runs still to come and chances in chases. All matches are made up for the tests."""

import json
import random

import numpy as np
import pytest

from crease.operators import chases, innings, normalize, scorecards
from crease.operators.doc_reports import accepted
from crease.operators.documents import parse_documents, validate
from docs import match


def prepared(spark, bodies):
    rows = spark.createDataFrame([(k, json.dumps(body)) for k, body in bodies.items()], "source string, text string")
    return normalize.prepare(accepted(validate(parse_documents(rows))))


def ball(batter, other, runs, out=(), extras=None):
    found = {"batter": batter, "bowler": "Zed", "non_striker": other, "runs": {"batter": runs, "extras": sum((extras or {}).values())}}
    return found | ({"extras": extras} if extras else {}) | ({"wickets": [{"player_out": name, "kind": "bowled"} for name in out]} if out else {})


def innings_of(team, balls):
    return {"team": team, "overs": [{"over": k // 6, "deliveries": balls[k:k + 6]} for k in range(0, len(balls), 6)]}


def played(first, second=None, winner="Alpha", date="2019-05-05", **outcome):
    body = match(date=date)
    body["innings"] = [innings_of("Alpha", first)] + ([innings_of("Beta", second)] if second is not None else [])
    body["info"]["outcome"] = ({"winner": winner} if winner else {}) | outcome
    return body


def test_partnerships_hold_all_balls_of_an_innings(spark):
    balls = [ball("A", "B", 4), ball("B", "A", 1, extras={"wides": 2}), ball("A", "B", 0, ["A"]), ball("C", "B", 6, ["B", "C"]), ball("D", "D", 3), ball("E", "D", 1)]
    found = innings.partnerships(prepared(spark, {"m": played(balls, [ball("X", "Y", 1, ["Y"])]), "none": played([])})).orderBy("innings_pos", "number").collect()
    assert [tuple(r) for r in found] == [
        ("m", 0, 1, "Alpha", "A", "B", 7, 3, 4, 1, True), ("m", 0, 2, "Alpha", "C", "B", 6, 1, 6, 0, True),
        ("m", 0, 3, "Alpha", "D", "D", 4, 2, 3, 3, False), ("m", 1, 1, "Beta", "X", "Y", 1, 1, 1, 0, True)]


def test_reports_on_one_innings_keep_its_balls_together(spark):
    docs = prepared(spark, {"m": played([ball("A", "B", 4), ball("B", "A", 0, ["B"])])})
    for report in (innings.partnerships, scorecards.batting_scorecards):
        plan = report(docs)._jdf.queryExecution().optimizedPlan().toString()
        assert "Window" not in plan and "Aggregate" not in plan   # neither sorts nor shuffles balls


def test_monotone_fit_is_the_closest_one():
    draw = np.random.default_rng(2)
    for _ in range(60):
        shape = tuple(draw.integers(1, 6, 2))
        weight, mean = draw.integers(1, 9, shape).astype(float), draw.integers(0, 9, shape).astype(float)
        fitted = innings.monotone_fit(weight, mean)
        assert (np.diff(fitted, axis=0) >= 0).all() and (np.diff(fitted, axis=1) >= 0).all()
        # of all monotone tables the closest: its error is at a right angle to it, and no upper part could be raised
        error = weight * (mean - fitted)
        assert (error * fitted).sum() == pytest.approx(0, abs=1e-6)
        for _ in range(50):
            other = np.maximum.accumulate(np.maximum.accumulate(draw.normal(4, 3, shape), axis=0), axis=1)
            assert (error * other).sum() <= 1e-6


def test_resources_count_what_was_still_to_come(spark):
    balls = [ball("A", "B", 4), ball("A", "B", 0, extras={"noballs": 1}), ball("A", "B", 2, ["A"]), ball("C", "B", 1)]
    docs = prepared(spark, {"a": played(balls), "tie": played([ball("A", "B", 2)], winner=None, result="tie"), "draw": played(balls, winner=None, result="draw"),
                            "method": played(balls, method="D/L")})
    found = {(r["balls_left"], r["wickets_left"]): (r["observations"], r["mean_runs"]) for r in innings.scoring_resources(docs).collect()}
    assert found == {(120, 10): (2, 5.0), (119, 10): (2, 3.5), (118, 9): (1, 1.0)}


def chase(draw, date):
    """A match of ten overs to a side; the second side bats until it has won."""
    first = [ball("A", "B", draw.choice([0, 1, 4])) for _ in range(60)]
    target, second = sum(b["runs"]["batter"] for b in first) + 1, []
    while len(second) < 60 and target > 0:
        second.append(ball("X", "Y", draw.choice([0, 1, 4])))
        target -= second[-1]["runs"]["batter"]
    body = played(first, second, "Beta" if target <= 0 else "Alpha", date)
    body["info"]["overs"] = 10
    return body


def test_chances_are_learned_from_earlier_years_alone(spark):
    draw = random.Random(3)
    learned = {f"l{k}": chase(draw, "2022-01-01") for k in range(150)}
    later = {f"t{k}": chase(draw, "2023-01-01") for k in range(60)}
    rows = chases.chase_win_probability(prepared(spark, learned | later)).collect()
    won = {k: body["info"]["outcome"]["winner"] == "Beta" for k, body in later.items()}
    share = sum(body["info"]["outcome"]["winner"] == "Beta" for body in learned.values()) / len(learned)
    assert {r["source"] for r in rows} == set(later)
    error = sum((r["win_probability"] - won[r["source"]]) ** 2 for r in rows)
    assert error < 0.6 * sum((share - won[r["source"]]) ** 2 for r in rows)

    # what happens after a ball, and who won, must not change the chance before it
    cut = json.loads(json.dumps(later))
    for body in cut.values():
        del body["innings"][1]["overs"][1:]
        body["info"]["outcome"]["winner"] = "Alpha"
    before = {(r["source"], r["ball_pos"]): r["win_probability"] for r in rows if r["over_pos"] == 0}
    again = {(r["source"], r["ball_pos"]): r["win_probability"] for r in chases.chase_win_probability(prepared(spark, learned | cut)).collect()}
    assert again == pytest.approx(before, abs=1e-9)


def test_chances_without_anything_to_learn_from(spark):
    draw = random.Random(5)
    docs = prepared(spark, {"t": chase(draw, "2023-01-01")})
    assert {r["win_probability"] for r in chases.chase_win_probability(docs).collect()} == {0.5}
