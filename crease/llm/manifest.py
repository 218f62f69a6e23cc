"""Merkle manifest of a table: digests that prove which rows a dataset held.

Rows are the leaves of one hash tree for each group, such as a language, in
order of their ids. The roots of the groups are the leaves of a last tree, whose
root stands for the whole table. Two nodes next to each other are hashed to the
node above them; a last one without a neighbour is hashed alone.

Only every few levels of a tree are written. A proof, the neighbours on the way
from a leaf to the root, needs the levels between as well: each subtree between
two written levels is computed again from the written nodes below it, gives its
part of the proof, and is dropped. Subtrees are small and of equal size, so no
task holds more than a few hundred nodes at a time, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.tables import stored

STEP = 8        # levels between two written ones: a subtree has up to 256 leaves
PROOF = "array<struct<before: string, after: string>>"


def digest(value: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes in lower-case hexadecimal."""
    return F.sha2(value, 256)


def row_digest(*columns: str | Column) -> Column:
    """Digest of a row: of every value its length in UTF-8 bytes, a colon and the value; ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof."""
    return F.aggregate(proof, leaf, lambda node, step: digest(F.concat(step["before"], node, step["after"])))


def proof_digest(proof: Column) -> Column:
    """Digest of all neighbours in a proof, from the leaf upwards."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""))


def _above(nodes: Column) -> Column:
    """The level above the nodes of a subtree."""
    pairs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / 2).cast("int"))
    return F.transform(pairs, lambda k: digest(F.concat(F.get(nodes, 2 * k), F.coalesce(F.get(nodes, 2 * k + 1), F.lit("")))))


def _subtrees(nodes: DataFrame) -> DataFrame:
    """The written nodes of a level by the subtree above them, in order, and the height of each subtree.

    A tree's only subtree ends at its root; all others are ``STEP`` levels high.
    """
    rest = [c for c in nodes.columns if c not in ("tree", "place")]
    found = (nodes.groupBy("tree", F.shiftright("place", STEP).alias("at"))
             .agg(F.array_sort(F.collect_list(F.struct("place", *rest))).alias("nodes")))
    height = F.when(F.col("at") > 0, F.lit(STEP)).otherwise(F.ceil(F.log2(F.size("nodes"))).cast("int"))
    return found.withColumn("height", height)


def _grow(leaves: DataFrame, path: str) -> list[str]:
    """Write the trees over ``tree, id, leaf`` and further columns of the leaves; returns the folder of each written level."""
    spark = leaves.sparkSession
    # equal rows may trade places, so where they were read decides between them and spreads them over tasks
    order = ["tree", "id", "leaf", "read_at"]
    ordered = (leaves.withColumn("read_at", F.monotonically_increasing_id()).repartitionByRange(*order)
               .sortWithinPartitions(*order).drop("read_at").withColumn("row", F.monotonically_increasing_id()))
    ordered = stored(ordered, "ordered-leaves").withColumn("part", F.shiftright("row", 33))
    parts = ordered.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("row").alias("first"))
    before = F.sum("rows").over(Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    begins = parts.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"))
    placed = ordered.alias("l").join(begins.alias("b"), F.col("l.tree").eqNullSafe(F.col("b.tree")) & (F.col("l.part") == F.col("b.part")))
    rest = [F.col(f"l.{c}") for c in leaves.columns if c not in ("tree", "leaf")]
    nodes = placed.select("l.tree", (F.col("row") + F.col("shift")).alias("place"), F.col("leaf").alias("node"), *rest)
    levels = [f"{path}/level=0"]
    nodes.write.option("compression", "zstd").parquet(levels[0])
    while True:
        below = spark.read.parquet(levels[-1]).select("tree", "place", "node")
        if len(levels) > 1 and not below.where("place > 0").limit(1).count():
            return levels
        root = F.aggregate(F.array_repeat(F.lit(0), F.col("height")), F.col("nodes.node"), lambda nodes, _: _above(nodes))
        levels.append(f"{path}/level={STEP * len(levels)}")
        (_subtrees(below).select("tree", F.col("at").alias("place"), F.get(root, F.lit(0)).alias("node"))
         .write.option("compression", "zstd").parquet(levels[-1]))


def _neighbours(levels: Column, place: Column) -> Column:
    """The steps of a proof from a place in the lowest of the levels of a subtree to its root."""
    def step(nodes: Column, level: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(2), level)).cast("int")
        right = at % 2 == 1
        return F.struct(F.when(right, F.get(nodes, at - 1)).otherwise("").alias("before"),
                        F.when(right, "").otherwise(F.coalesce(F.get(nodes, at + 1), F.lit(""))).alias("after"))

    return F.transform(levels, step)


def _prove(spark: SparkSession, levels: list[str], roots: DataFrame) -> DataFrame:
    """The leaves with their proofs. ``roots`` has ``tree``, ``place`` 0, ``proof`` from there on and columns to hand down."""
    known = roots
    for path in reversed(levels[:-1]):
        below = _subtrees(spark.read.parquet(path))
        passed = [c for c in known.columns if c not in ("tree", "place", "node", "proof")]
        met = below.alias("b").join(known.alias("k"), F.col("b.tree").eqNullSafe(F.col("k.tree")) & (F.col("b.at") == F.col("k.place"))).select(
            "b.*", "k.proof", *[f"k.{c}" for c in passed])
        inner = F.aggregate(F.array_repeat(F.lit(0), F.col("height")), F.array(F.col("nodes.node")),
                            lambda all_levels, _: F.concat(all_levels, F.array(_above(F.element_at(all_levels, -1)))))
        # the levels are handed on as a variable, so that they are computed once for each subtree
        members = F.flatten(F.transform(F.array(F.slice(inner, F.lit(1), F.col("height"))), lambda found: F.transform(
            F.col("nodes"), lambda node, place: F.struct(node.alias("member"), F.concat(_neighbours(found, place), F.col("proof")).alias("proof")))))
        known = met.select("tree", *passed, F.inline(members)).select("tree", "member.*", "proof", *passed)
    return known


def write_manifest(leaves: DataFrame, path: str) -> DataFrame:
    """Write the manifest of a table under ``path`` and return the proof of every row.

    ``leaves`` has a row for each row of the table: ``tree``, the group it
    belongs to, ``id``, which orders the rows of a group, ``leaf``, its digest
    (see :func:`row_digest`), and any further columns, which are kept. Nulls
    come first in both orders; a null group is a group like others. Repeated
    rows are leaves of their own. Returns the columns of ``leaves`` with
    ``subroot``, ``root`` and ``proof``: on each level the digests that stand
    before and after the node, empty where there is none. An empty table gives
    an empty one. The names ``place``, ``node``, ``subroot``, ``root`` and
    ``proof`` are taken.
    """
    spark = leaves.sparkSession
    groups = _grow(leaves, f"{path}/groups")
    subroots = spark.read.parquet(groups[-1]).select(F.lit(0).alias("tree"), F.col("tree").alias("id"), F.col("node").alias("leaf"))
    whole = _grow(subroots, f"{path}/whole")
    top = spark.read.parquet(whole[-1]).select("tree", "place", F.col("node").alias("root"), F.array().cast(PROOF).alias("proof"))
    roots = _prove(spark, whole, top).select(
        F.col("id").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("node").alias("subroot"), "root", "proof")
    return _prove(spark, groups, roots).withColumnRenamed("node", "leaf").select(*leaves.columns, "subroot", "root", "proof")
