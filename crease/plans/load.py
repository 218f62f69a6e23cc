"""Load match documents into the stored match tables.

A load parses every document once and writes the parsed documents; all other
tables are written from those, so each table's job reads only the nested fields
it needs and a lost executor reads stored files instead of parsing JSON again.

Every load writes a batch of its own and commits it last (see
:mod:`crease.plans.batches`). Readers see the load before until then, a stopped
load leaves nothing that is read, and running it again starts anew. A load that
is complete for the same input is not written again.

Match tables are divided by ``match_year``, the year of the match's first
listed date, so that a report on one year reads that year's files alone.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import documents, normalize
from crease.plans.batches import Batches
from crease.sources.store import Store

MATCH_TABLES = ("matches", "teams", "outcomes", "players", "innings", "overs", "deliveries",
                "wickets", "extras")
DECLARED_EMPTY = ("meta", "officials", "registry", "outcome")
ALL_TABLES = MATCH_TABLES + ("rejects",) + DECLARED_EMPTY

# Declared columns of every stored table. Ids are text keys derived from the
# document path and list positions (see crease.operators.normalize).
STORED_SCHEMAS = {
    "matches": "id string, balls_per_over int, city string, event_name string, match_date date, "
               "match_number int, match_group string, gender string, match_type string, "
               "match_type_number int, team_type string, overs int, winner_id string, outcome_id string, "
               "player_of_match_id string, toss_decision string, toss_winner_id string, venue string, "
               "source string",
    "teams": "id string, name string, matches_id string, team_type string, source string",
    "outcomes": "id string, matches_id string, by_innings int, by_runs int, by_wickets int, "
                "bowl_out_id string, eliminator_id string, method string, result string, "
                "winner_id string, source string",
    "players": "id string, name string, team_id string, source string",
    "innings": "id string, matches_id string, team_id string, source string",
    "overs": "id string, inning_id string, over_number int, source string",
    "deliveries": "id string, over_id string, batter_id string, bowler_id string, non_striker_id string, "
                  "runs_batter int, runs_extras int, total_runs int, source string",
    "wickets": "id string, delivery_id string, player_out_id string, kind string, source string",
    "extras": "id string, delivery_id string, extra_type string, count int, source string",
    "rejects": "source string, modified timestamp_ntz, reasons array<string>, text string",
    "meta": "data_version string, created date, revision int, source string",
    "officials": "id string, name string, source string",
    "registry": "id string, person_id string, player_id string, source string",
    "outcome": "id string, matches_id string, winner_id string, by_wickets int, source string",
}

STATUS_COLUMNS = ["source", "status", "reasons", "innings", "overs", "deliveries", "wickets", "extras"]
STATUS_SCHEMA = ("source string, status string, reasons array<string>, innings int, overs int, "
                 "deliveries int, wickets int, extras int, modified timestamp_ntz")

UNREADABLE_ARCHIVE = "unreadable_archive"

# Table writes submitted to the cluster at the same time. Each write is its
# own Spark job; running several at once keeps executors busy while small
# tables finish, and large tables share the cluster through the scheduler.
CONCURRENT_WRITES = 4


def stored(spark: SparkSession, target: str) -> Batches:
    """What is committed under ``target`` now."""
    schemas = {name: schema + ", match_year int" * (name in MATCH_TABLES) for name, schema in STORED_SCHEMAS.items()}
    return Batches(spark, target, schemas | {"status": STATUS_SCHEMA})


def fingerprint(docs: DataFrame) -> str:
    """A digest of the input's (source, modified) pairs, independent of row order."""
    row = docs.select(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("source", "modified").cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash("source", "modified").cast("decimal(38,0)")).alias("h2")).first()
    return f"{row['n']}:{row['h1']}:{row['h2']}"


def checked(docs: DataFrame, unreadable: DataFrame | None = None) -> DataFrame:
    """Parse and validate ``docs`` (``source, modified, text`` and, if known, ``feed``).

    Returns ``source, modified, feed, status, reasons``, the five counts, ``doc``
    for accepted and ``text`` for rejected documents. ``unreadable`` rows
    (``source, modified``) are archives that could not be opened; they are
    rejected with reason ``unreadable_archive``.
    """
    if "feed" not in docs.columns:
        docs = docs.withColumn("feed", F.lit(None).cast("string"))
    validated = documents.validate(documents.parse_documents(docs))
    accepted = F.col("status") == "accepted"
    found = validated.select(
        "source", "modified", "feed", "status", "reasons", *documents.load_counts(),
        F.when(accepted, F.col("doc")).alias("doc"),
        F.when(~accepted, F.col("text")).alias("text"))
    if unreadable is not None:
        zero = F.lit(0).cast("int")
        found = found.unionByName(unreadable.select(
            "source", "modified", F.lit(None).cast("string").alias("feed"), F.lit("rejected").alias("status"),
            F.array(F.lit(UNREADABLE_ARCHIVE)).alias("reasons"),
            *[zero.alias(c) for c in ("innings", "overs", "deliveries", "wickets", "extras")],
            F.lit(None).cast(found.schema["doc"].dataType).alias("doc"),
            F.lit(None).cast("string").alias("text")))
    return found


def declared(df: DataFrame, name: str, *more: str) -> DataFrame:
    """The declared columns of the table ``name`` with their declared types, and ``more`` columns."""
    schema = df.sparkSession.createDataFrame([], STORED_SCHEMAS[name]).schema
    cols = [(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields]
    return df.select(*cols, *more)


def accepted_documents(parsed: DataFrame) -> DataFrame:
    """The accepted ones of the stored parsed documents, prepared for flattening."""
    return normalize.prepare(parsed.where(F.col("status") == "accepted"))


def tables_from(parsed: DataFrame) -> dict[str, DataFrame]:
    """Every stored table from parsed documents; match tables also have their ``match_year``.

    Balls are nearly all of a document, so tables without anything from them
    are given documents without balls, and these are not read from the files.
    """
    spark = parsed.sparkSession
    info, innings = F.col("doc.info"), F.arrays_zip(F.col("doc.innings.team").alias("team"))
    needed = dict.fromkeys(("matches", "teams", "outcomes", "players"), F.struct(info)) | {
        "innings": F.struct(info, innings.alias("innings"))}
    out = {name: declared(build(accepted_documents(parsed.withColumn("doc", needed.get(name, F.col("doc"))))), name, "match_year")
           for name, (build, _, _) in normalize.TABLES.items()}
    out["rejects"] = declared(parsed.where(F.col("status") == "rejected"), "rejects")
    return out | {name: spark.createDataFrame([], STORED_SCHEMAS[name]) for name in DECLARED_EMPTY}


def add_batch(store: Batches, docs: DataFrame, fresh: bool, digest: str | None = None,
              more: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> int:
    """Write checked documents and everything derived from them as one batch and commit it.

    ``more`` names further tables, each with the function that makes it from
    the parsed documents. Returns the number of documents; none leave a merge
    without a commit.
    """
    batch = store.new_batch()
    parsed = store.write(batch, "documents", docs)
    count = parsed.count()
    if not count and not fresh:
        return 0
    tables = tables_from(parsed) | {"status": parsed.select(*STATUS_COLUMNS, "modified")}
    tables |= {name: build(parsed) for name, build in (more or {}).items()}
    if not fresh:
        tables = {name: rows for name, rows in tables.items() if name not in DECLARED_EMPTY}
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        list(pool.map(lambda name: store.write(batch, name, tables[name]), tables))
    store.commit(batch, ["documents", *tables], fresh, digest)
    return count


def load(spark: SparkSession, docs: DataFrame, target: str,
         unreadable: DataFrame | None = None, digest: str | None = None) -> DataFrame:
    """Full load of ``docs`` into ``target``; returns the per-document load status.

    ``digest`` identifies the input; when the tables under ``target`` already
    hold just that input, nothing is written again.
    """
    store = stored(spark, target)
    held = store.of("documents")
    if digest is None or len(held) != 1 or held[0].digest != digest:
        add_batch(store, checked(docs, unreadable), fresh=True, digest=digest)
    return read_status(spark, target)


def read_status(spark: SparkSession, target: str) -> DataFrame:
    """The load status of every current document under ``target``."""
    return stored(spark, target).rows("status").select(*STATUS_COLUMNS)


def read_documents(spark: SparkSession, target: str) -> DataFrame:
    """The parsed documents whose rows the stored tables hold now."""
    return stored(spark, target).rows("documents")


def read_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """One stored table with its declared columns."""
    columns = spark.createDataFrame([], STORED_SCHEMAS[name]).columns
    return stored(spark, target).rows(name).select(*columns)


def read_tables(spark: SparkSession, target: str, year: int | None = None) -> Store:
    """The tables under ``target`` as a store for all reports; with ``year``, only that year's files are read."""
    store = stored(spark, target)
    if not store.commits:
        raise RuntimeError(f"no complete load under {target}")

    def read(name: str) -> DataFrame:
        rows = store.rows(name.removeprefix("db_"))
        return rows if year is None else rows.where(F.col("match_year") == year)

    return Store(spark, target, read)


def rows_by_year(store: Store) -> DataFrame:
    """Stored rows of each match table and year."""
    counts = [store.raw(f"db_{name}").groupBy("match_year").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "match_year", "row_count") for name in MATCH_TABLES]
    return reduce(DataFrame.unionByName, counts)


def replaced_rows(spark: SparkSession, target: str) -> DataFrame:
    """Per table: rows that readers see, and rows that merges have replaced since the last full load or compaction."""
    store = stored(spark, target)
    counts = [(name, store.rows(name).count(), store.all_rows(name).count()) for name in MATCH_TABLES + ("rejects",)]
    return spark.createDataFrame([(name, live, every - live) for name, live, every in counts],
                                 "table_name string, live_rows bigint, replaced_rows bigint")


def multiset_digest(df: DataFrame) -> tuple:
    """Row count and order-independent sums of row hashes: equal multisets give equal digests.

    Hashes are added in pieces of 20 to 24 bits, so that the sums are plain
    integers that stay exact for 500 billion rows.
    """
    # hashes skip nulls, so which columns are null is hashed as well
    cols = [F.col(c) for c in df.columns] + [F.col(c).isNull() for c in df.columns]
    hashes = df.select(F.xxhash64(*cols).alias("h1")).select("h1", F.xxhash64("h1").alias("h2"))
    low = F.lit((1 << 20) - 1)
    pieces = [piece for h in ("h1", "h2") for piece in (
        F.shiftright(h, 40), F.shiftright(h, 20).bitwiseAND(low), F.col(h).bitwiseAND(low))]
    row = hashes.agg(F.count(F.lit(1)), *[F.coalesce(F.sum(piece), F.lit(0)) for piece in pieces]).first()
    return tuple(row)


def roundtrip_report(spark: SparkSession, target: str, written: dict[str, DataFrame]) -> DataFrame:
    """Per stored table: rows written, rows read back, and whether both are the same multiset."""
    def compare(name: str) -> tuple:
        declared = spark.createDataFrame([], STORED_SCHEMAS[name]).schema
        want = written[name].select(*declared.fieldNames())
        got = read_table(spark, target, name)
        same_schema = [(f.name, f.dataType) for f in want.schema.fields] == [
            (f.name, f.dataType) for f in got.schema.fields]
        want_digest, got_digest = multiset_digest(want), multiset_digest(got)
        return name, want_digest[0], got_digest[0], same_schema and want_digest == got_digest

    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        rows = list(pool.map(compare, ALL_TABLES))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, rows_read bigint, identical boolean")


def column_fill(spark: SparkSession, target: str) -> DataFrame:
    """Per declared column of every stored table but the rejects: rows, and rows that hold a value."""
    parts = []
    for name in MATCH_TABLES + DECLARED_EMPTY:
        table = read_table(spark, target, name).drop("source")
        counts = table.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in table.columns])
        parts.append(counts.select(F.lit(name).alias("table_name"), F.inline(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col("_rows").alias("row_count"), F.col(c).alias("filled")) for c in table.columns]))))
    return reduce(DataFrame.unionByName, parts)


def id_report(spark: SparkSession, target: str) -> DataFrame:
    """Per match table: rows, distinct ids and rows whose parent id names no parent row."""
    parts = []
    for name, (_, parent, column) in normalize.TABLES.items():
        table = read_table(spark, target, name)
        counts = table.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("distinct_ids"))
        if parent is None:
            dangling = spark.range(1).select(F.lit(0).cast("bigint").alias("dangling_parents"))
        else:
            parents = read_table(spark, target, parent).select(F.col("id").alias(column))
            dangling = (table.select(column).join(parents, column, "left_anti")
                        .agg(F.count(F.lit(1)).alias("dangling_parents")))
        parts.append(counts.crossJoin(dangling).select(
            F.lit(name).alias("table_name"), F.col("rows").cast("bigint"),
            F.col("distinct_ids").cast("bigint"), F.col("dangling_parents").cast("bigint")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
