"""Parsing and validation of JSON match documents.

A document is accepted or rejected as a whole. Every rule is checked on the
nested row produced by one ``from_json`` pass, with array higher-order
functions instead of explodes, so validation costs one pass over each
document and no shuffle.

Text leaves are read as strings (a JSON number in a text field is kept as its
JSON text) and integer leaves are read as strings too, then checked to be
32-bit integer literals, so a quoted whole number such as ``"50"`` is
accepted while ``50.0``, a word or a number beyond 32 bits is not. An object, a
list, true or false in a text field is a wrong type and rejects the document. The team
list is read as variants so that numbers and other non-text entries can be
told apart from names and skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions import rules

# The parsed shape of a match document. Only the fields the loader uses are
# read; every other key is skipped by the parser.
DOCUMENT_SCHEMA = """
info STRUCT<
  city: STRING, dates: ARRAY<STRING>,
  event: STRUCT<name: STRING, match_number: STRING>,
  gender: STRING, match_type: STRING, overs: STRING,
  outcome: STRUCT<winner: STRING, method: STRING, result: STRING, bowl_out: STRING,
                  eliminator: STRING, `by`: STRUCT<runs: STRING, wickets: STRING, innings: STRING>>,
  players: MAP<STRING, ARRAY<STRING>>,
  team_type: STRING, teams: ARRAY<VARIANT>, venue: STRING>,
innings ARRAY<STRUCT<
  team: STRING,
  overs: ARRAY<STRUCT<
    `over`: STRING,
    deliveries: ARRAY<STRUCT<
      batter: STRING, bowler: STRING, non_striker: STRING,
      runs: STRUCT<batter: STRING, extras: STRING, total: STRING>,
      extras: MAP<STRING, STRING>,
      wickets: ARRAY<STRUCT<player_out: STRING, kind: STRING>>>>>>>>,
_corrupt_record STRING
"""

# The same text fields with the JSON type of their values.
TYPED_SCHEMA = """
info STRUCT<
  city: VARIANT, event: STRUCT<name: VARIANT>, gender: VARIANT, match_type: VARIANT,
  outcome: STRUCT<winner: VARIANT, method: VARIANT, result: VARIANT, bowl_out: VARIANT, eliminator: VARIANT>,
  players: MAP<STRING, ARRAY<VARIANT>>, team_type: VARIANT, venue: VARIANT>,
innings ARRAY<STRUCT<
  team: VARIANT,
  overs: ARRAY<STRUCT<
    deliveries: ARRAY<STRUCT<
      batter: VARIANT, bowler: VARIANT, non_striker: VARIANT,
      wickets: ARRAY<STRUCT<player_out: VARIANT, kind: VARIANT>>>>>>>>
"""

PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

# Reasons a document is rejected.
UNPARSEABLE = "unparseable"
MISSING_FIELD = "missing_field"
BAD_INTEGER = "bad_integer"
BAD_DATE = "bad_date"
TOO_LONG = "too_long"

_JSON_SPACE = "[ \\t\\r\\n]*"


def _one_object(text: Column, doc: Column) -> Column:
    """True when ``text`` is exactly one JSON object.

    Three checks: the text starts with ``{`` and ends with ``}`` (JSON white
    space aside); wrapped in brackets it is a JSON array of exactly one value,
    which rejects truncated text and anything after the object; and it parses
    under strict rules (no single quotes or raw control characters). The
    strict syntax probe only runs for documents whose main parse already
    reported a problem, which may also be a mere type mismatch.
    """
    shaped = text.rlike(f"^{_JSON_SPACE}\\{{") & text.rlike(f"\\}}{_JSON_SPACE}$")
    single = F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))
    probe = F.from_json(text, "_corrupt_record STRING", PARSE_OPTIONS)
    syntax_ok = F.when(doc["_corrupt_record"].isNull(), F.lit(True)).otherwise(
        probe["_corrupt_record"].isNull())
    return F.coalesce(shaped & single & syntax_ok, F.lit(False))


def _last_value_counts(doc: Column) -> Column:
    """The document with one entry for each key of its JSON objects that are read as maps.

    The parser keeps every occurrence of a repeated key; as in JSON readers the
    last one counts (``spark.sql.mapKeyDedupPolicy`` is ``LAST_WIN`` here).
    Few documents repeat a key, so the others are passed on as they are.
    """
    def repeats(entries: Column) -> Column:
        return F.size(F.array_distinct(F.map_keys(entries))) < F.size(entries)

    def once(entries: Column) -> Column:
        return F.map_from_entries(F.map_entries(entries))

    def ball(d: Column) -> Column:
        return F.when(d["extras"].isNull(), d).otherwise(d.withField("extras", once(d["extras"])))

    def over(o: Column) -> Column:
        return o.withField("deliveries", F.transform(o["deliveries"], ball))

    innings = F.transform(doc["innings"], lambda i: i.withField("overs", F.transform(i["overs"], over)))
    repeated = F.coalesce(repeats(doc["info"]["players"]), F.lit(False)) | _exists(doc["innings"], lambda i: _exists(
        i["overs"], lambda o: _exists(o["deliveries"], lambda d: repeats(d["extras"]))))
    return F.when(repeated, F.when(doc["info"].isNull(), doc).otherwise(
        doc.withField("info.players", once(doc["info"]["players"]))).withField("innings", innings)).otherwise(doc)


def _any_text(doc: Column, holds: Callable[[Column], Column]) -> Column:
    """Whether ``holds`` is true of any value of the text fields."""
    def any_of(*values: Column) -> Column:
        return reduce(lambda a, b: a | b, [F.coalesce(holds(v), F.lit(False)) for v in values])

    info = doc["info"]
    top = any_of(info["event"]["name"], *[info[c] for c in ("city", "gender", "match_type", "team_type", "venue")],
                 *[info["outcome"][c] for c in ("winner", "method", "result", "bowl_out", "eliminator")])
    names = _exists(F.map_values(info["players"]), lambda team: _exists(team, holds))
    return top | names | _exists(doc["innings"], lambda i: any_of(i["team"]) | _exists(i["overs"], lambda o: _exists(
        o["deliveries"], lambda d: any_of(d["batter"], d["bowler"], d["non_striker"]) | _exists(
            d["wickets"], lambda w: any_of(w["player_out"], w["kind"])))))


def _mistyped(text: Column, doc: Column) -> Column:
    """Whether a text field holds an object, a list, true or false.

    The parser gives these as their JSON text. Only documents with a value that
    reads like one are parsed again to see the types.
    """
    def doubtful(value: Column) -> Column:
        return F.substring(value, 1, 1).isin("{", "[") | value.isin("true", "false")

    info = doc["info"]
    single = F.array(info["event"]["name"], *[info[c] for c in ("city", "gender", "match_type", "team_type", "venue")],
                     *[info["outcome"][c] for c in ("winner", "method", "result", "bowl_out", "eliminator")])
    values = [single, F.flatten(F.transform(_empty_if_null(F.map_values(info["players"])), _empty_if_null)), doc["innings"]["team"],
              *[F.col("_balls")[c] for c in ("batter", "bowler", "non_striker")], *[F.col("_wickets")[c] for c in ("player_out", "kind")]]
    typed = F.from_json(text, TYPED_SCHEMA, PARSE_OPTIONS)
    # bound as a variable, so that the text is parsed once and not for every field
    wrong = F.exists(F.array(typed), lambda found: _any_text(found, lambda v: F.schema_of_variant(v).rlike("^(OBJECT|ARRAY|BOOLEAN)")))
    return F.when(reduce(lambda a, b: a | b, [_any_distinct(v, doubtful) for v in values]), wrong).otherwise(F.lit(False))


def parse_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``doc`` (the parsed document), its flattened levels and ``parsed`` (exactly one JSON object).

    A document with a wrong JSON type anywhere has a ``_corrupt_record``.
    """
    doc = F.from_json(F.col(text_col), DOCUMENT_SCHEMA, PARSE_OPTIONS)
    checked = F.when(_mistyped(F.col(text_col), F.col("doc")), F.col("doc").withField("_corrupt_record", F.col(text_col))).otherwise(F.col("doc"))
    return (with_levels(docs.withColumn("doc", doc).withColumn("doc", _last_value_counts(F.col("doc")))).withColumn("doc", checked)
            .withColumn("parsed", _one_object(F.col(text_col), F.col("doc"))))


def _empty_if_null(values: Column) -> Column:
    return F.coalesce(values, F.array())


def with_levels(parsed: DataFrame) -> DataFrame:
    """Add the flattened nested levels of each document.

    ``_overs`` (every over of every innings), ``_balls`` (every delivery) and
    ``_wickets`` (every dismissal), each in document order.
    """
    innings = _empty_if_null(F.col("doc.innings"))
    return (parsed
            .withColumn("_overs", F.flatten(F.transform(innings, lambda i: _empty_if_null(i["overs"]))))
            .withColumn("_balls", F.flatten(F.transform(
                F.col("_overs"), lambda o: _empty_if_null(o["deliveries"]))))
            .withColumn("_wickets", F.flatten(F.transform(
                F.col("_balls"), lambda d: _empty_if_null(d["wickets"])))))


def string_teams(doc: Column) -> Column:
    """The text entries of ``info.teams`` as ``array<struct<pos, name>>``; ``pos`` is the original position."""
    entries = F.transform(
        doc["info"]["teams"],
        lambda t, i: F.struct(
            i.alias("pos"),
            F.when(F.schema_of_variant(t) == "STRING", F.variant_get(t, "$", "string")).alias("name")))
    return F.filter(entries, lambda e: e["name"].isNotNull())


def _exists(values: Column, predicate) -> Column:
    return F.coalesce(F.exists(values, predicate), F.lit(False))


def _any_distinct(values: Column, predicate) -> Column:
    """Whether ``predicate`` holds for any entry; a match repeats few names and numbers many times, so each is looked at once."""
    return _exists(F.array_distinct(values), predicate)


def _count(values: Column, predicate) -> Column:
    """How many entries ``predicate`` holds for; they are counted only where there is one."""
    return F.when(_any_distinct(values, predicate), F.size(F.filter(values, predicate))).otherwise(F.lit(0)).cast("bigint")


def _missing(doc: Column) -> Column:
    """True when a required field is absent, null or of the wrong JSON type."""
    info = doc["info"]
    top = (doc["_corrupt_record"].isNotNull() | info.isNull() | doc["innings"].isNull() | info["outcome"].isNull()
           | info["teams"].isNull() | info["players"].isNull() | info["dates"].isNull()
           | (F.size(info["dates"]) == 0))
    innings = _exists(doc["innings"], lambda i: i.isNull() | i["team"].isNull() | i["overs"].isNull())
    overs = _exists(F.col("_overs"), lambda o: o.isNull() | o["over"].isNull() | o["deliveries"].isNull())
    balls = _exists(F.col("_balls"), lambda d: d.isNull() | d["batter"].isNull() | d["bowler"].isNull()
                    | d["non_striker"].isNull() | d["runs"]["batter"].isNull()
                    | d["runs"]["extras"].isNull())
    wickets = _exists(F.col("_wickets"), lambda w: w.isNull() | w["player_out"].isNull() | w["kind"].isNull())
    return F.coalesce(top, F.lit(True)) | innings | overs | balls | wickets


def _one(flag: Column) -> Column:
    return F.coalesce(flag, F.lit(False)).cast("bigint")


def _violations(doc: Column) -> Column:
    """Every (field, rule, occurrences) with at least one violation in the document."""
    info = doc["info"]
    outcome = info["outcome"]
    balls = F.col("_balls")
    wickets = F.col("_wickets")

    def count_bad_int(values):
        return _count(values, rules.bad_integer)

    def count_long(values, limit):
        return _count(values, lambda v: rules.too_long(v, limit))

    extras_keys = F.flatten(F.transform(balls["extras"], lambda e: _empty_if_null(F.map_keys(e))))
    extras_values = F.flatten(F.transform(balls["extras"], lambda e: _empty_if_null(F.map_values(e))))
    player_names = F.concat(
        _empty_if_null(F.map_keys(info["players"])),
        F.flatten(_empty_if_null(F.transform(F.map_values(info["players"]), _empty_if_null))))

    checks = [
        ("info.event.match_number", BAD_INTEGER, _one(rules.bad_integer(info["event"]["match_number"]))),
        ("info.overs", BAD_INTEGER, _one(rules.bad_integer(info["overs"]))),
        ("info.outcome.by.runs", BAD_INTEGER, _one(rules.bad_integer(outcome["by"]["runs"]))),
        ("info.outcome.by.innings", BAD_INTEGER, _one(rules.bad_integer(outcome["by"]["innings"]))),
        ("info.outcome.by.wickets", BAD_INTEGER, _one(rules.bad_integer(outcome["by"]["wickets"]))),
        ("innings.overs.over", BAD_INTEGER, count_bad_int(F.col("_overs")["over"])),
        ("innings.overs.deliveries.runs.batter", BAD_INTEGER,
         count_bad_int(balls["runs"]["batter"])),
        ("innings.overs.deliveries.runs.extras", BAD_INTEGER,
         count_bad_int(balls["runs"]["extras"])),
        ("innings.overs.deliveries.extras", BAD_INTEGER, count_bad_int(extras_values)),
        ("info.dates", BAD_DATE, _one(rules.bad_date(F.get(info["dates"], 0)))),
        ("info.venue", TOO_LONG, _one(rules.too_long(info["venue"], rules.VENUE_LIMIT))),
        ("info.event.name", TOO_LONG, _one(rules.too_long(info["event"]["name"], rules.EVENT_NAME_LIMIT))),
        ("info.city", TOO_LONG, _one(rules.too_long(info["city"], rules.NAME_LIMIT))),
        ("info.team_type", TOO_LONG, _one(rules.too_long(info["team_type"], rules.TEAM_TYPE_LIMIT))),
        ("info.gender", TOO_LONG, _one(rules.too_long(info["gender"], rules.GENDER_LIMIT))),
        ("info.match_type", TOO_LONG, _one(rules.too_long(info["match_type"], rules.MATCH_TYPE_LIMIT))),
        ("info.outcome.method", TOO_LONG, _one(rules.too_long(outcome["method"], rules.METHOD_LIMIT))),
        ("info.outcome.result", TOO_LONG, _one(rules.too_long(outcome["result"], rules.RESULT_LIMIT))),
        ("info.outcome.winner", TOO_LONG, _one(rules.too_long(outcome["winner"], rules.NAME_LIMIT))),
        ("info.outcome.bowl_out", TOO_LONG, _one(rules.too_long(outcome["bowl_out"], rules.NAME_LIMIT))),
        ("info.outcome.eliminator", TOO_LONG,
         _one(rules.too_long(outcome["eliminator"], rules.NAME_LIMIT))),
        ("info.teams", TOO_LONG,
         count_long(F.transform(string_teams(doc), lambda t: t["name"]), rules.NAME_LIMIT)),
        ("info.players", TOO_LONG, count_long(player_names, rules.NAME_LIMIT)),
        ("innings.team", TOO_LONG,
         count_long(doc["innings"]["team"], rules.NAME_LIMIT)),
        ("innings.overs.deliveries.batter", TOO_LONG,
         count_long(balls["batter"], rules.NAME_LIMIT)),
        ("innings.overs.deliveries.bowler", TOO_LONG,
         count_long(balls["bowler"], rules.NAME_LIMIT)),
        ("innings.overs.deliveries.non_striker", TOO_LONG,
         count_long(balls["non_striker"], rules.NAME_LIMIT)),
        ("innings.overs.deliveries.wickets.player_out", TOO_LONG,
         count_long(wickets["player_out"], rules.NAME_LIMIT)),
        ("innings.overs.deliveries.wickets.kind", TOO_LONG,
         count_long(wickets["kind"], rules.NAME_LIMIT)),
        ("innings.overs.deliveries.extras", TOO_LONG, count_long(extras_keys, rules.EXTRA_TYPE_LIMIT)),
    ]
    found = F.array(*[
        F.struct(F.lit(field).alias("field"), F.lit(rule).alias("rule"), count.alias("occurrences"))
        for field, rule, count in checks])
    return F.filter(found, lambda v: v["occurrences"] > 0)


def validate(parsed: DataFrame) -> DataFrame:
    """Add ``violations``, ``reasons`` and ``status``.

    ``reasons`` is the sorted set of reasons; ``status`` is ``accepted`` when
    it is empty. A document that is not exactly one JSON object has the
    single reason ``unparseable``.
    """
    violations = F.when(F.col("parsed"), _violations(F.col("doc")))
    rule_names = F.transform(_empty_if_null(F.col("violations")), lambda v: v["rule"])
    found = F.concat(F.when(_missing(F.col("doc")), F.array(F.lit(MISSING_FIELD)))
                     .otherwise(F.array().cast("array<string>")), rule_names)
    reasons = F.when(~F.col("parsed"), F.array(F.lit(UNPARSEABLE))).otherwise(
        F.array_sort(F.array_distinct(found)))
    return (parsed
            .withColumn("violations", violations)
            .withColumn("reasons", reasons)
            .withColumn("status", F.when(F.size("reasons") == 0, F.lit("accepted"))
                        .otherwise(F.lit("rejected"))))


def keep_where(validated: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``validated`` for which ``condition`` holds, with every column kept.

    Written as an inline of a one-element (or empty) array rather than a
    ``where``: the optimizer moves a filter below the projections that define
    its columns by substituting their definitions, and for ``status`` that
    would repeat the JSON parse and every rule once per reference. Through
    the generator, each document is parsed and checked exactly once.
    """
    row = F.struct(*[F.col(c) for c in validated.columns])
    return validated.select(F.inline(F.when(condition, F.array(row)).otherwise(F.array())))


def load_counts() -> list[Column]:
    """Rows each document adds to the innings, overs, deliveries, wickets and extras tables."""
    accepted = F.col("status") == "accepted"

    def counted(value):
        return F.when(accepted, value).otherwise(F.lit(0)).cast("int")

    extras = F.aggregate(
        F.transform(F.col("_balls"), lambda d: F.coalesce(F.size(d["extras"]), F.lit(0))),
        F.lit(0), lambda acc, n: acc + F.greatest(n, F.lit(0)))
    return [
        counted(F.size(F.coalesce(F.col("doc.innings"), F.array()))).alias("innings"),
        counted(F.size("_overs")).alias("overs"),
        counted(F.size("_balls")).alias("deliveries"),
        counted(F.size("_wickets")).alias("wickets"),
        counted(extras).alias("extras"),
    ]
