"""Mixing: choose documents so that sources take up their target shares of a token budget.

Sources form a tree, such as domain, language, source. The budget is handed
down from the root by the weights of the siblings. What a branch cannot use,
because all of its documents at the allowed number of epochs are too few, goes
to its siblings; only what they cannot use either is left to their parent's
siblings. Each leaf then takes its documents in a seeded random order, in whole
epochs and a prefix of the next one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.tables import stored

DIGITS = 6  # each step narrows the place where a leaf's prefix ends 2**6 times


def word_count() -> Column:
    """Tokens of a text, taken as its runs of non-space characters; none for null."""
    return F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")


def _same(left: str, right: str, columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns])


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: DataFrame, budget: int, epochs: int) -> DataFrame:
    """Tokens that each leaf is to give.

    ``leaves`` has the level columns and ``tokens``. ``weights`` has the level
    columns, null below the node it is for, and ``weight``; nodes without a row
    weigh 1; a node of weight 0 gives nothing, whatever its siblings leave over.
    """
    def own(depth: int) -> Column:
        """Weights that are for nodes of this depth."""
        return reduce(lambda a, b: a & b, [F.col(c).isNull() for c in levels[depth:]], F.col(levels[depth - 1]).isNotNull())

    nodes = leaves.withColumn("room", F.col("tokens") * float(epochs))
    for depth in range(1, len(levels) + 1):   # what lies at or below a node of weight 0 is no room for the branches above it
        barred = weights.where(own(depth) & (F.col("weight") <= 0)).select(*levels[:depth], F.lit(0.0).alias("none")).distinct()
        nodes = nodes.alias("n").join(barred.alias("w"), _same("n", "w", levels[:depth]), "left").select(
            *[f"n.{c}" for c in levels], F.coalesce("w.none", "n.room").alias("room"))
    given = None
    for depth in range(1, len(levels) + 1):
        path, parent = levels[:depth], levels[: depth - 1]
        level = nodes.groupBy(path).agg(F.sum("room").alias("room")).alias("n").join(
            weights.where(own(depth)).alias("w"), _same("n", "w", path), "left").select(
            "n.*", F.greatest(F.coalesce("w.weight", F.lit(1.0)), F.lit(0.0)).cast("double").alias("weight"))
        if given is None:
            level = level.withColumn("share", F.lit(float(budget)))
        else:
            level = level.alias("n").join(given.alias("p"), _same("n", "p", parent)).select("n.*", F.col("p.give").alias("share"))
        # siblings that fill up first come first; those after them share the rest by weight
        full = F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(F.lit(float("inf")))
        level = level.withColumn("room", F.when(F.col("weight") > 0, F.col("room")).otherwise(0.0)).withColumn("full", full)
        order = Window.partitionBy(parent).orderBy("full", *path)
        earlier = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        weigh = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        line = F.when(weigh > 0, (F.col("share") - earlier) / weigh)
        level = level.withColumn("line", line).withColumn("open", F.col("line") < F.col("full"))
        rest = F.max(F.when(F.col("open"), F.struct(-F.col("full"), "line"))).over(Window.partitionBy(parent))
        given = level.withColumn("rest", rest["line"]).select(
            *path, F.when(F.col("open"), F.col("weight") * F.col("rest")).otherwise(F.col("room")).alias("give"))
    return given


def mix(docs: DataFrame, levels: dict[str, Column], weights: DataFrame, budget: int | None = None,
        epochs: int = 4, seed: int = 0) -> DataFrame:
    """Documents chosen to the target weights, with ``epoch``: 0 for a document's first use.

    ``docs`` needs ``doc_id`` and ``text``. ``levels`` names the levels of the
    tree from the top, each with the expression that gives it. Null is a branch
    like any other. ``budget`` is in tokens (default: all tokens of the table).
    A leaf may give ``epochs`` times its tokens at most. The last document
    taken may exceed the leaf's budget; documents of one id are taken together,
    and those without tokens go with any whole epoch. An empty table gives an
    empty one. Existing columns are kept; a column ``epoch`` is replaced.
    """
    names = [f"_{name}" for name in levels]
    leafed = docs.withColumns({f"_{name}": rule for name, rule in levels.items()})
    rows = stored(leafed.select(*names, "doc_id", word_count().alias("tokens")), "tokens")
    leaves = rows.groupBy(names).agg(F.sum("tokens").alias("tokens"))
    if budget is None:
        budget = rows.agg(F.sum("tokens")).first()[0] or 0
    weights = weights.select(*[F.col(name).alias(f"_{name}") for name in levels], "weight")
    give = leaf_budgets(leaves, names, weights, budget, epochs).alias("g").join(leaves.alias("l"), _same("g", "l", names))
    whole = F.when(F.col("l.tokens") > 0, F.least(F.floor(F.col("give") / F.col("l.tokens") + 1e-9), F.lit(epochs))).otherwise(0)
    cuts = stored(give.select("g.*", whole.cast("int").alias("whole"), "l.tokens")
                  .withColumn("part", F.greatest(F.col("give") - F.col("whole") * F.col("tokens"), F.lit(0.0)))
                  .select(*names, "whole", "part"), "budgets")

    # find where the prefix ends: narrow down the order's hash digit by digit, then document by document
    def order_of(whole: str) -> Column:
        return F.xxhash64(F.lit(seed), F.col(whole), F.col("doc_id"))

    small = rows.alias("r").join(cuts.where("part >= 0.5").alias("c"), _same("r", "c", names)).select(
        "r.*", order_of("whole").alias("at"), "part")
    found = Window.partitionBy(names).orderBy("cell").rowsBetween(Window.unboundedPreceding, 0)
    for step in range(1, 4):
        cell = F.shiftright("at", 64 - DIGITS * step).alias("cell")
        sums = small.groupBy(*names, cell).agg(F.sum("tokens").alias("sum"), F.max("part").alias("part"))
        ends = stored(sums.withColumn("upto", F.sum("sum").over(found)).where("upto >= part and upto - sum < part")
                      .select(*names, "cell", (F.col("part") - F.col("upto") + F.col("sum")).alias("left")), "prefix")
        small = small.alias("r").join(ends.alias("e"), _same("r", "e", names) & (
            F.shiftright("r.at", 64 - DIGITS * step) == F.col("e.cell"))).select(
            *[f"r.{n}" for n in names], "doc_id", "tokens", "at", F.col("left").alias("part"))
    exact = Window.partitionBy(names).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    last = (small.withColumn("before", F.coalesce(F.sum("tokens").over(exact), F.lit(0))).where("before < part")
            .groupBy(names).agg(F.max("at").alias("last")))
    plan = stored(cuts.alias("c").join(last.alias("e"), _same("c", "e", names), "left").select("c.*", "e.last"), "plan")

    used = F.col("p.whole") + F.when(F.xxhash64(F.lit(seed), F.col("p.whole"), F.col("d.doc_id")) <= F.col("p.last"), 1).otherwise(0)
    return (leafed.drop("epoch").alias("d").join(plan.alias("p"), _same("d", "p", names))
            .select(*[F.col(f"d.`{c}`") for c in docs.columns if c != "epoch"],
                    F.explode(F.when(used > 0, F.sequence(F.lit(0), used - 1))).alias("epoch")))


def document_tree() -> dict[str, Column]:
    """Domain, language and source of a document; the one large crawl is a domain of its own."""
    return {"domain": F.when(F.col("source") == "src0", "crawl").otherwise("collected"),
            "language": F.col("lang"), "origin": F.col("source")}


def document_weights(spark: SparkSession) -> DataFrame:
    """Targets of the corpus: a fifth from the crawl, and English half as much again as its siblings."""
    rows = [("crawl", None, None, 1.0), ("collected", None, None, 4.0),
            ("crawl", "en", None, 1.5), ("collected", "en", None, 1.5)]
    return spark.createDataFrame(rows, "domain string, language string, origin string, weight double")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` mixed to the corpus's target weights, as many tokens as the table has."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix(docs, document_tree(), document_weights(spark))
