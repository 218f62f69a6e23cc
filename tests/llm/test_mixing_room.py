"""Budgets around branches that are not to be used. All sources are made up."""

import pytest
from pyspark.sql import functions as F

from crease.llm import mixing


def test_sources_of_weight_zero_are_no_room_for_their_branch(spark):
    leaves = spark.createDataFrame([("a", "x", 100), ("a", "y", 1000), ("b", "x", 1000), ("c", "x", 1000)], "top string, low string, tokens long")
    weights = spark.createDataFrame([("a", "y", 0.0), ("c", None, 0.0)], "top string, low string, weight double")
    found = {(r["top"], r["low"]): r["give"] for r in mixing.leaf_budgets(leaves, ["top", "low"], weights, 1000, 1).collect()}
    assert found == pytest.approx({("a", "x"): 100, ("a", "y"): 0, ("b", "x"): 900, ("c", "x"): 0})


def test_columns_of_any_name_are_kept(spark):
    docs = spark.createDataFrame([(k, "some words", 7, "x") for k in range(4)], "doc_id long, text string, used int, whole string")
    mixed = mixing.mix(docs, {"kind": F.col("whole")}, spark.createDataFrame([], "kind string, weight double"), budget=16)
    assert mixed.columns == [*docs.columns, "epoch"] and mixed.groupBy("doc_id", "used").count().where("count = 2").count() == 4
