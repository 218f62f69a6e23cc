"""What happens within an innings, ball by ball: its state before every ball, partnerships, and the runs that are still to come.

Input are prepared documents (:func:`crease.operators.normalize.prepare`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import rules
from crease.operators.batting import ILLEGAL_BALL_EXTRAS
from crease.operators.documents import keep_where
from crease.operators.scorecards import innings_balls, innings_runs

BALLS_PER_OVER = 6
WICKETS = 10


def balls_with_totals(docs: DataFrame, *columns: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every ball with its runs, and with what its innings had before it.

    ``runs`` are those of the ball, extras included, ``wickets`` its dismissals.
    ``runs_before``, ``legal_before`` (balls that were neither wides nor
    no-balls), ``wickets_before`` and ``parted_before`` (balls with a dismissal)
    count earlier balls of the innings. ``columns`` are expressions over the
    ball ``d`` and ``keep`` names columns of the documents; both are kept as well.
    """
    d = F.col("d")
    none = F.array()
    innings = docs.select("source", *keep, F.posexplode(F.coalesce("doc.innings", none)).alias("innings_pos", "inn"))
    overs = innings.select("source", *keep, "innings_pos", F.col("inn.team").alias("team"),
                           F.posexplode(F.coalesce("inn.overs", none)).alias("over_pos", "ov"))
    balls = overs.select("source", *keep, "innings_pos", "team", "over_pos", F.posexplode(F.coalesce("ov.deliveries", none)).alias("ball_pos", "d"))
    legal = ~F.coalesce(F.exists(F.map_keys(d["extras"]), lambda key: key.isin(list(ILLEGAL_BALL_EXTRAS))), F.lit(False))
    runs = F.coalesce(rules.as_int(d["runs"]["batter"]), F.lit(0)) + F.coalesce(rules.as_int(d["runs"]["extras"]), F.lit(0))
    wickets = F.greatest(F.coalesce(F.size(d["wickets"]), F.lit(0)), F.lit(0))
    balls = balls.select("source", *keep, "innings_pos", "team", "over_pos", "ball_pos", runs.cast("bigint").alias("runs"), legal.cast("int").alias("legal"),
                         wickets.alias("wickets"), F.least(wickets, F.lit(1)).alias("parted"), *columns)
    before = Window.partitionBy("source", "innings_pos").orderBy("over_pos", "ball_pos").rowsBetween(Window.unboundedPreceding, -1)
    return balls.withColumns({f"{c}_before": F.coalesce(F.sum(c).over(before), F.lit(0)).cast("bigint") for c in ("runs", "legal", "wickets", "parted")})


def limited_overs(docs: DataFrame, *conditions: Column) -> DataFrame:
    """Documents of matches with limited overs that no method such as D/L decided."""
    info = F.col("doc.info")
    wanted = info["overs"].isNotNull() & info["outcome"]["method"].isNull()
    for condition in conditions:
        wanted &= condition
    return keep_where(docs, wanted)


def partnerships(docs: DataFrame) -> DataFrame:
    """The partnerships of every innings, in order.

    A partnership ends with a ball that brings any dismissal. It is named after
    the two batters on its first ball; ``runs_1`` and ``runs_2`` are what each of
    them scored. Together, the partnerships of an innings hold all of its balls
    and runs. A document holds its innings whole, so each is cut where it is read.
    """
    innings = innings_balls(docs)
    ends = F.transform(F.col("balls.wickets"), lambda w, k: F.when(F.size(w) > 0, k + 1))
    cuts = F.array_distinct(F.concat(F.array(F.lit(0)), F.filter(ends, lambda end: end.isNotNull()), F.array(F.size("balls"))))
    pieces = F.transform("cuts", lambda cut, k: F.slice("balls", cut + 1, F.coalesce(F.get("cuts", k + 1), cut) - cut))
    found = (innings.withColumn("cuts", cuts).select("source", "innings_pos", "team", F.posexplode(pieces).alias("earlier", "piece"))
             .where(F.size("piece") > 0))
    zero = F.lit(0).cast("bigint")

    def scored(d: Column) -> Column:
        return F.coalesce(rules.as_int(d["runs"]["batter"]), F.lit(0))

    def share(role: str) -> Column:
        name = F.get("piece", 0)[role]
        return F.aggregate("piece", zero, lambda total, d: total + F.when(d["batter"] == name, scored(d)).otherwise(F.lit(0)))

    return found.select(
        "source", "innings_pos", (F.col("earlier") + 1).cast("int").alias("number"), "team",
        F.get("piece", 0)["batter"].alias("batter_1"), F.get("piece", 0)["non_striker"].alias("batter_2"),
        F.aggregate("piece", zero, lambda total, d: total + scored(d) + F.coalesce(rules.as_int(d["runs"]["extras"]), F.lit(0))).alias("runs"),
        F.size("piece").cast("bigint").alias("balls"), share("batter").alias("runs_1"), share("non_striker").alias("runs_2"),
        F.coalesce(F.size(F.get("piece", F.size("piece") - 1)["wickets"]) > 0, F.lit(False)).alias("broken"))


def _best_cut(weight: np.ndarray, excess: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """The upper part of a set of states whose summed excess is greatest.

    States lie in a grid of balls by wickets. An upper part holds with a state
    every state of the set with as many balls and wickets or more, so in every
    column of wickets it begins at some number of balls, which does not grow
    from one column to the next.
    """
    value = np.where(inside, excess, 0.0)
    balls, wickets = value.shape
    above = np.vstack([np.cumsum(value[::-1], axis=0)[::-1], np.zeros(wickets)])   # sum from a number of balls upwards
    best, choice = np.zeros(balls + 1), []
    for column in range(wickets):
        # the columns before begin at this number of balls or later
        tail = np.maximum.accumulate(best[::-1])[::-1]
        at = np.where(best == tail, np.arange(balls + 1), balls + 1)
        choice.append(np.minimum.accumulate(at[::-1])[::-1])
        best = tail + above[:, column]
    begin, upper = int(np.argmax(best)), np.zeros_like(inside)
    for column in range(wickets - 1, -1, -1):
        upper[begin:, column] = True
        begin = int(choice[column][begin])
    return upper & inside


def monotone_fit(weight: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """The least-squares fit to a grid of weighted means that falls in neither direction.

    A set of states is split at its mean into the part that should lie above it
    and the rest, as long as a split brings anything; this gives the exact fit.
    """
    fitted, todo = np.zeros(mean.shape), [np.ones(mean.shape, bool)]
    while todo:
        inside = todo.pop()
        total = weight[inside].sum()
        if not total:
            continue
        middle = (weight * mean)[inside].sum() / total
        excess = weight * (mean - middle)
        upper = _best_cut(weight, excess, inside)
        if excess[upper].sum() > 1e-9 * max(1.0, np.abs(excess[inside]).sum()) and weight[upper].sum() < total:
            todo += [upper, inside & ~upper]
        else:
            fitted[inside] = middle
    return fitted


def _fit_table(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(frames))
    if len(rows):
        balls, at_balls = np.unique(rows["balls_left"], return_inverse=True)
        wickets, at_wickets = np.unique(rows["wickets_left"], return_inverse=True)
        weight, mean = np.zeros((2, len(balls), len(wickets)))
        weight[at_balls, at_wickets], mean[at_balls, at_wickets] = rows["observations"], rows["mean_runs"]
        rows["expected_runs"] = monotone_fit(weight, mean)[at_balls, at_wickets]
        yield rows


def scoring_resources(docs: DataFrame) -> DataFrame:
    """Runs that a first innings still brings, by legal balls and wickets left.

    ``mean_runs`` is what was observed; ``expected_runs`` is the closest table
    that never gives more runs for fewer balls or wickets. Balls are summed up to
    one row for each state before the fit; there are as many states as balls in
    an innings times wickets, however many matches are read.
    """
    result = F.col("doc.info.outcome.result")
    played = limited_overs(docs, F.coalesce(result == "tie", F.lit(True)))
    innings = F.slice("doc.innings", 1, 1)
    first = played.select("source", rules.as_int(F.col("doc.info.overs")).alias("overs"), F.col("doc").withField("innings", innings).alias("doc"),
                          innings_runs(F.get(F.col("doc.innings"), 0)).alias("total"))
    states = balls_with_totals(first, keep=("overs", "total")).select(
        (F.col("overs") * BALLS_PER_OVER - F.col("legal_before")).alias("balls_left"), (WICKETS - F.col("wickets_before")).alias("wickets_left"),
        (F.col("total") - F.col("runs_before")).alias("to_come"))
    means = states.groupBy("balls_left", "wickets_left").agg(F.count("*").alias("observations"), F.avg("to_come").alias("mean_runs"))
    return means.repartition(1).mapInPandas(_fit_table, "balls_left bigint, wickets_left bigint, observations bigint, mean_runs double, expected_runs double")
