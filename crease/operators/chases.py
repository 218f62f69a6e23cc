"""Chances of the side that bats second in limited-overs matches, learned from earlier matches.

Input are prepared documents (:func:`crease.operators.normalize.prepare`).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions import rules
from crease.operators.innings import BALLS_PER_OVER, WICKETS, balls_with_totals, limited_overs
from crease.operators.scorecards import innings_runs
from crease.session import new_work_dir


def chase_states(docs: DataFrame) -> DataFrame:
    """Every ball of second innings, with what is known before it, and whether the side batting won.

    Only matches with two innings of different teams, one of which won, count.
    ``runs_needed`` and ``balls_left`` can be negative in odd records.
    """
    first, second = F.get(F.col("doc.innings"), 0), F.get(F.col("doc.innings"), 1)
    info = F.col("doc.info")
    winner = info["outcome"]["winner"]
    played = limited_overs(docs, F.size("doc.innings") == 2, first["team"] != second["team"], winner.isin(first["team"], second["team"]))
    chases = played.select(
        "source", "match_year", (innings_runs(first) + 1).alias("target"), rules.as_int(info["overs"]).alias("overs"),
        (winner == second["team"]).cast("double").alias("won"), F.col("doc").withField("innings", F.slice("doc.innings", 2, 1)).alias("doc"))
    return balls_with_totals(chases, keep=("match_year", "target", "overs", "won")).select(
        "source", F.col("over_pos").cast("int").alias("over_pos"), F.col("ball_pos").cast("int").alias("ball_pos"), "match_year",
        (F.col("target") - F.col("runs_before")).alias("runs_needed"),
        (F.col("overs") * BALLS_PER_OVER - F.col("legal_before")).cast("bigint").alias("balls_left"),
        F.col("wickets_before").alias("wickets_lost"), "won")


def _measures() -> dict[str, Column]:
    """What the model weighs: runs needed and expected, both against the spread of runs that the balls left allow."""
    balls = F.greatest(F.col("balls_left"), F.lit(0))
    in_hand = F.greatest(F.lit(WICKETS) - F.col("wickets_lost"), F.lit(0)) / WICKETS
    spread = F.sqrt(balls + 4.0)
    needed = F.greatest(F.col("runs_needed"), F.lit(0))
    return {
        "needed": needed / spread, "balls": balls / spread, "wickets": in_hand, "lasting": in_hand * balls / spread,
        "last_wickets": F.pow(1 - in_hand, 3) * balls / spread, "needed_by_wickets": (1 - in_hand) * needed / spread, "done": (needed == 0).cast("double")}


def chase_win_probability(docs: DataFrame, test_year: int = 2023) -> DataFrame:
    """The chance of winning before every ball of the chases from ``test_year`` on.

    A logistic regression is learned from all balls of earlier chases; their
    results are all that it sees of any result. Without an earlier chase every
    chance is a half; if all earlier chases ended alike, it is 0 or 1.
    """
    states = chase_states(docs)
    path = new_work_dir(docs.sparkSession, "chases")
    states.write.parquet(path)
    states = docs.sparkSession.read.schema(states.schema).parquet(path)
    learn = states.where(F.col("match_year") < test_year).withColumns(_measures())
    later = states.where(F.col("match_year") >= test_year).withColumns(_measures())
    keys = ["source", "over_pos", "ball_pos", "runs_needed", "balls_left", "wickets_lost"]
    least, most = learn.agg(F.min("won"), F.max("won")).first()
    if least is None or least == most:
        return later.select(*keys, F.lit(0.5 if least is None else least).alias("win_probability"))
    model = Pipeline(stages=[VectorAssembler(inputCols=list(_measures()), outputCol="features"),
                             LogisticRegression(labelCol="won", maxIter=200, tol=1e-9)]).fit(learn)
    return model.transform(later).select(*keys, vector_to_array("probability")[1].alias("win_probability"))
