"""Column expressions for the loading rules of match documents.

All rules are plain Spark SQL expressions, so they run inside whole-stage
code generation next to the JSON parser, with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Storage limits of text columns, in Unicode code points with trailing spaces
# excluded (the store's VARCHAR lengths).
VENUE_LIMIT = 100
EVENT_NAME_LIMIT = 100
NAME_LIMIT = 150  # city, dismissal kind and every team or player name
TEAM_TYPE_LIMIT = 50
GENDER_LIMIT = 10
MATCH_TYPE_LIMIT = 10
METHOD_LIMIT = 20
RESULT_LIMIT = 20
EXTRA_TYPE_LIMIT = 50

# An integer literal: optional minus and digits, nothing else.
INTEGER_LITERAL = r"^-?[0-9]+\z"
# A calendar date written yyyy-MM-dd.
DATE_LITERAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def bad_integer(value: Column) -> Column:
    """True for a non-null value that is not a 32-bit integer literal (bare or quoted)."""
    ok = value.rlike(INTEGER_LITERAL) & value.try_cast("int").isNotNull()
    return value.isNotNull() & ~ok


def as_int(value: Column) -> Column:
    """The value of a valid integer literal (text of a JSON number or a quoted one)."""
    return F.when(value.rlike(INTEGER_LITERAL), value.try_cast("int"))


def real_date(value: Column) -> Column:
    """The date written as yyyy-MM-dd, or NULL when it is not a real calendar date."""
    return F.when(value.rlike(DATE_LITERAL), F.try_to_date(value, "yyyy-MM-dd"))


def bad_date(value: Column) -> Column:
    """True for a non-null value that is not a real date written yyyy-MM-dd."""
    return value.isNotNull() & real_date(value).isNull()


def too_long(value: Column, limit: int) -> Column:
    """True when the text has more than ``limit`` code points, trailing spaces excluded."""
    return F.coalesce(F.length(F.rtrim(value)) > F.lit(limit), F.lit(False))


def count_where(values: Column, predicate) -> Column:
    """Number of entries of an array column for which ``predicate`` holds."""
    return F.size(F.filter(F.coalesce(values, F.array()), predicate))
