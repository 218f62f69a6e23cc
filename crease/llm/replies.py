"""Quotation linking: rebuild conversations from messages that quote what they answer.

Lines that begin with ``>`` are quoted, one level for each mark. Runs of lines
of one level, parted by blank lines, are passages. A passage's own words,
without case and spacing, are hashed and matched with the messages that said
them before. Of several, those count whose own quotations are the deeper levels
of the quoting message, and of these the latest. A message answers the author
of its outermost quotation, who answered the author of the next level, and so on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.tables import stored


def passages(text: Column) -> Column:
    """Passages of a message in order, as structs of quote ``level`` and ``body``."""
    marks = r"^\s*(?:>\s?)*"
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), lambda line: F.struct(
        F.regexp_count(F.regexp_extract(line, marks, 0), F.lit(">")).alias("level"),
        F.regexp_replace(line, marks, "").alias("body")))
    none = F.array().cast("array<struct<level:int,body:string>>")
    start = F.struct(none.alias("done"), F.lit(-1).alias("level"), F.array().cast("array<string>").alias("open"))

    def closed(state: Column) -> Column:
        passage = F.struct(state["level"].alias("level"), F.array_join(state["open"], "\n").alias("body"))
        return F.when(F.size(state["open"]) > 0, F.concat(state["done"], F.array(passage))).otherwise(state["done"])

    def add(state: Column, line: Column) -> Column:
        blank = F.trim(line["body"]) == ""
        same = (state["level"] == line["level"]) & ~blank
        return F.struct(
            F.when(same, state["done"]).otherwise(closed(state)).alias("done"),
            F.when(blank, F.lit(-1)).otherwise(line["level"]).alias("level"),
            F.when(same, F.concat(state["open"], F.array(line["body"])))
            .when(blank, F.array().cast("array<string>")).otherwise(F.array(line["body"])).alias("open"))

    return F.aggregate(lines, start, add, closed)


def passage_hash(body: Column) -> Column:
    """Hash of a passage's letters and digits, without case, spacing and line breaks."""
    return F.xxhash64(F.regexp_replace(F.lower(body), r"[^\p{L}\p{N}]+", " "))


def _keys(parsed: DataFrame) -> DataFrame:
    """Keys by which quotations find their source, with the message, place and level they stand at.

    A level's passages have keys each and, if there are several, all together.
    The key of ``depth`` n also covers the next n levels quoted below.
    """
    def whole(level: Column) -> Column:
        bodies = F.transform(F.filter("parts", lambda p: p["level"] == level), lambda p: p["body"])
        return F.struct(level.alias("level"), F.array_join(bodies, "\n").alias("body"), F.size(bodies).alias("many"))

    levels = F.transform(F.array_sort(F.array_distinct(F.transform("parts", lambda p: p["level"]))), whole)
    hashed = parsed.where("message_id is not null").select("message_id", "parts", levels.alias("levels")).select(
        "message_id",
        F.transform("levels", lambda x: F.struct(x["level"].alias("level"), passage_hash(x["body"]).alias("hash"))).alias("levels"),
        # all passages together weigh more than the sum of them, so their author comes before those of single ones
        F.concat(F.transform("parts", lambda p: F.struct(p["level"].alias("level"), passage_hash(p["body"]).alias("hash"),
                                                         F.length(p["body"]).alias("size"))),
                 F.transform(F.filter("levels", lambda x: x["many"] > 1), lambda x: F.struct(
                     x["level"].alias("level"), passage_hash(x["body"]).alias("hash"), F.length(x["body"]).alias("size")))).alias("units"))
    units = hashed.select("message_id", "levels", F.posexplode("units").alias("place", "unit")).select(
        "message_id", "place", "unit", F.filter("levels", lambda x: x["level"] > F.col("unit.level")).alias("below"))
    keys = F.transform(F.sequence(F.lit(0), F.size("below")), lambda n: F.xxhash64("unit.hash", F.transform(
        F.slice("below", 1, n), lambda x: F.struct(x["level"] - F.col("unit.level"), x["hash"]))))
    return units.select("message_id", "place", "unit.level", "unit.size", F.posexplode(keys).alias("depth", "key"))


def _sources(keys: DataFrame) -> DataFrame:
    """For every quoted passage the latest earlier message that said it, by the deepest key that finds one.

    Keys are put in order over all tasks, so one that very many messages share
    is spread as well; what a task lacks of a key's past is carried over from
    those before it.
    """
    said = F.when(F.col("level") == 0, F.col("message_id"))
    dealt = stored(keys.withColumn("said", said).repartitionByRange("key", "message_id", F.col("said").isNotNull())
                   .withColumn("part", F.spark_partition_id()), "passages")
    parts = dealt.groupBy("key", "part").agg(F.max("said").alias("said"))
    past = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("key", "part", F.max("said").over(past).alias("carried")).where("carried is not null")
    # quotations stand before the own words of the same message
    before = Window.partitionBy("key", "part").orderBy("message_id", F.col("said").isNotNull())
    return (dealt.withColumn("near", F.last("said", ignorenulls=True).over(before)).where("level > 0")
            .join(carried, ["key", "part"], "left").withColumn("author", F.coalesce("near", "carried")).where("author is not null")
            .groupBy("message_id", "place", "level", "size").agg(F.max(F.struct("depth", "author"))["author"].alias("author")))


def link_replies(messages: DataFrame) -> DataFrame:
    """Reply-ordered conversations without quotations.

    ``messages`` needs ``message_id`` (unique, growing with time), ``role`` and
    ``text``; other columns are ignored. Returns ``thread_id`` (the message
    that opened the conversation), ``depth`` (answers before it), ``reply_to``,
    ``message_id``, ``role`` and ``text`` without quotations, ordered by thread
    and time, so an answer never stands before what it answers.

    If several messages said the same words, the source is the latest one before
    the quotation among those that agree with it in most of the deeper levels.
    A message answers only earlier ones; without a known quotation it opens a
    conversation. Repeated rows with an id count once. Null texts are empty messages.
    Rows without an id are messages that nothing can answer; they are left as
    conversations of their own with a null ``thread_id``.
    """
    # rows without an id cannot be told apart, so each is a message
    single = F.when(F.col("message_id").isNull(), F.monotonically_increasing_id()).alias("single")
    parsed = stored(messages.select("message_id", "role", passages(F.col("text")).alias("parts"), single).distinct().drop("single"),
                    "messages")
    quoted = _sources(_keys(parsed))
    # at each level the author of most of the quoted text counts, the latest of equals
    authors = (quoted.groupBy("message_id", "level", "author").agg(F.sum("size").alias("size"))
               .groupBy("message_id", "level").agg(F.max(F.struct("size", "author"))["author"].alias("author")))
    chain = authors.groupBy("message_id").agg(F.array_sort(F.collect_list(F.struct("level", "author"))).alias("chain"))
    own = chain.select("message_id", F.col("chain")[0]["author"].alias("reply_to"), F.lit(0).alias("rank"))
    told = chain.select(F.explode(F.arrays_zip(
        F.transform("chain", lambda x: x["author"]).alias("a"),
        F.slice(F.transform("chain", lambda x: x["author"]), 2, 1 << 20).alias("b"))).alias("p")).select(
        F.col("p.a").alias("message_id"), F.col("p.b").alias("reply_to"), F.lit(1).alias("rank")).where("reply_to < message_id")
    parents = (own.unionByName(told).groupBy("message_id")
               .agg(F.min(F.struct("rank", -F.col("reply_to")))["col2"].alias("up")).select("message_id", (-F.col("up")).alias("reply_to")))

    # every message jumps over its ancestors, twice as far each time, until all stand at their thread's first
    climb = stored(parsed.select("message_id").where("message_id is not null").distinct().join(parents, "message_id", "left").select(
        "message_id", "reply_to", F.coalesce("reply_to", "message_id").alias("top"),
        F.col("reply_to").isNotNull().cast("int").alias("depth")), "threads")
    while True:
        above = climb.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        higher = stored(climb.join(above.where("more > 0"), "top", "left").select(
            "message_id", "reply_to", F.coalesce("next", "top").alias("top"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "threads")
        moved = higher.agg(F.sum("depth")).first() != climb.agg(F.sum("depth")).first()
        climb = higher
        if not moved:
            break
    own_words = F.array_join(F.transform(F.filter("parts", lambda p: p["level"] == 0), lambda p: p["body"]), "\n\n")
    return (parsed.join(climb, "message_id", "left")
            .select(F.col("top").alias("thread_id"), F.coalesce("depth", F.lit(0)).alias("depth"), "reply_to", "message_id", "role",
                    own_words.alias("text"))
            .orderBy("thread_id", "message_id"))
