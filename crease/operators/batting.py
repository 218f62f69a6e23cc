"""Batting and bowling figures over the match store.

A ball counts when its delivery row links through over, innings and match to
``db_matches``; repeated delivery rows count once. Balls are first reduced to
one row per (player id, year) next to the delivery scan, so the join with
``db_players`` and the final per-name aggregate only see one row per player
and year rather than one per ball.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.operators.bands import rank_in_bands
from crease.sources.store import Store, linked_balls, over_matches

# Dismissal kinds not credited to the bowler.
NOT_BOWLER_WICKETS = ("run out", "retired hurt", "retired out", "obstructing the field")
# Extras that make a ball illegal (it is bowled again).
ILLEGAL_BALL_EXTRAS = ("wides", "noballs")
# Extras not charged to the bowler.
FIELDING_EXTRAS = ("byes", "legbyes")


def players(store: Store) -> DataFrame:
    """Player rows (id, name), repeated rows counted once."""
    return store.table("db_players", "id", "name")


def ball_by_ball(store: Store) -> DataFrame:
    """Every linked ball with its batter's name, match and year."""
    balls = linked_balls(store, "batter_id", "runs_batter", "runs_extras")
    batters = players(store).select(F.col("id").alias("batter_id"), F.col("name").alias("batter_name"))
    return balls.join(batters, "batter_id").select(
        F.col("id").alias("delivery_id"), "batter_id", "batter_name", "runs_batter",
        "runs_extras", "match_id", "match_year")


def batting_totals(store: Store, year: int | None = None) -> DataFrame:
    """Runs and balls faced per batter name and year; NULL years form a group.

    ``runs`` is NULL when every ball's batter runs are NULL; ``atbat`` counts
    every ball, wides and no-balls included.
    """
    per_player = (linked_balls(store, "batter_id", "runs_batter", years=year)
                  .groupBy("batter_id", "match_year")
                  .agg(F.sum("runs_batter").alias("runs"), F.count(F.lit(1)).alias("atbat")))
    batters = players(store).select(F.col("id").alias("batter_id"), "name")
    return (per_player.join(batters, "batter_id")
            .groupBy("name", F.col("match_year").alias("year"))
            .agg(F.sum("runs").cast("bigint").alias("runs"),
                 F.sum("atbat").cast("bigint").alias("atbat")))


def strike_rate(runs: str = "runs", atbat: str = "atbat"):
    """Runs per 100 balls, unrounded: ``runs * 100 / atbat`` in double precision."""
    return F.try_divide(F.col(runs) * F.lit(100), F.col(atbat).cast("double"))


def _rate_order():
    # A NULL rate sorts above every other rate.
    return F.desc_nulls_first("strike_rate")


def strike_rate_ranks(store: Store, year: int = 2019) -> DataFrame:
    """Every batter of one year with runs, balls, strike rate and rank; ties share a rank."""
    totals = batting_totals(store, year).withColumn("strike_rate", strike_rate())
    # unknown rates come before all others
    band = -F.coalesce(F.floor("strike_rate"), F.lit(1 << 40))
    return rank_in_bands(totals, ["year"], band, F.rank(), [_rate_order()]).select(
        "name", "year", "runs", "atbat", "strike_rate", "rank")


def strike_rates(store: Store, year: int = 2019, k: int = 20) -> DataFrame:
    """The ``k`` highest strike rates of one year with their rank among all batters of the year.

    The top ``k`` are taken first (each task keeps only its own best ``k``),
    and ranks are computed on those rows alone: every batter with a higher
    rate than a kept row is itself kept, so the ranks equal the ranks over the
    whole year.
    """
    totals = batting_totals(store, year).withColumn("strike_rate", strike_rate())
    top = totals.orderBy(_rate_order(), F.asc("name")).limit(k)
    window = Window.orderBy(_rate_order())
    return top.withColumn("rank", F.rank().over(window).cast("bigint")).select(
        "name", "year", "runs", "atbat", "strike_rate", "rank")


def strike_rates_by_year(store: Store, k: int = 20) -> DataFrame:
    """The ``k`` highest strike rates of every year, ranked within the year.

    The position filter stands directly above its window, so Spark keeps only
    each year's best ``k`` in every task before the shuffle. Ranks are computed
    on the kept rows: every batter with a higher rate is among them.
    """
    totals = (batting_totals(store).where(F.col("year").isNotNull())
              .withColumn("strike_rate", strike_rate()))
    ordered = Window.partitionBy("year").orderBy(_rate_order(), F.asc("name"))
    ranked = Window.partitionBy("year").orderBy(_rate_order())
    return (totals
            .withColumn("position", F.row_number().over(ordered))
            .where(F.col("position") <= k)
            .withColumn("rank", F.rank().over(ranked).cast("bigint"))
            .select("name", "year", "runs", "atbat", "strike_rate", "rank"))


def approx_distinct_batters(store: Store, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct batter names per year (HyperLogLog++, about 1% standard error).

    Balls are reduced to players and years before names are looked up; repeated
    rows change no distinct count and are not removed. Each task keeps one
    fixed-size sketch per year.
    """
    overs = over_matches(store).where(F.col("match_year").isNotNull()).select("over_id", "match_year")
    batters = (store.raw("db_deliveries").select("over_id", F.col("batter_id").alias("id")).join(overs, "over_id")
               .select("id", F.col("match_year").alias("year")).distinct())
    return batters.join(store.raw("db_players").select("id", "name"), "id").groupBy("year").agg(
        F.approx_count_distinct("name", relative_error).cast("double").alias("distinct_batters"))


def approx_strike_rate_quantiles(store: Store, accuracy: int = 100_000) -> DataFrame:
    """Estimated median and 90th percentile of batters' strike rates per year.

    Uses Spark's mergeable quantile sketch; ``accuracy`` bounds the rank error
    at ``1 / accuracy`` of the year's batters.
    """
    rates = (batting_totals(store).where(F.col("year").isNotNull())
             .withColumn("strike_rate", strike_rate())
             .where(F.col("strike_rate").isNotNull()))
    quantiles = F.percentile_approx("strike_rate", [0.5, 0.9], accuracy)
    return (rates.groupBy("year")
            .agg(F.count(F.lit(1)).alias("batters"), quantiles.alias("q"))
            .select("year", "batters", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def bowling_figures(store: Store) -> DataFrame:
    """Balls, legal balls, runs conceded and wickets per bowler name and year.

    Extras and wickets are first reduced to one row per delivery; those joins
    and the de-duplication of deliveries all key on the delivery id, so they
    share one partitioning of the ball table.
    """
    extras = (store.table("db_extras", "delivery_id", "extra_type", "count")
              .groupBy(F.col("delivery_id").alias("id"))
              .agg(F.max(F.col("extra_type").isin(list(ILLEGAL_BALL_EXTRAS))).alias("illegal"),
                   F.sum(F.when(F.col("extra_type").isin(list(FIELDING_EXTRAS)),
                                F.coalesce(F.col("count"), F.lit(0)))).alias("fielding_runs")))
    wickets = (store.table("db_wickets", "delivery_id", "kind")
               .where(~F.coalesce(F.col("kind").isin(list(NOT_BOWLER_WICKETS)), F.lit(False)))
               .groupBy(F.col("delivery_id").alias("id"))
               .agg(F.count(F.lit(1)).alias("wickets")))
    balls = (store.table("db_deliveries", "id", "over_id", "bowler_id", "runs_batter", "runs_extras")
             .join(extras, "id", "left")
             .join(wickets, "id", "left"))
    per_bowler = (balls.join(over_matches(store), "over_id")
                  .groupBy("bowler_id", "match_year")
                  .agg(F.count(F.lit(1)).alias("balls"),
                       F.sum(F.when(F.coalesce(F.col("illegal"), F.lit(False)), 0).otherwise(1)).alias("legal_balls"),
                       F.sum(F.coalesce(F.col("runs_batter").cast("bigint"), F.lit(0))
                             + F.coalesce(F.col("runs_extras"), F.lit(0))
                             - F.coalesce(F.col("fielding_runs"), F.lit(0))).alias("runs_conceded"),
                       F.sum(F.coalesce(F.col("wickets"), F.lit(0))).alias("wickets")))
    bowlers = players(store).select(F.col("id").alias("bowler_id"), "name")
    return (per_bowler.join(bowlers, "bowler_id")
            .groupBy("name", F.col("match_year").alias("year"))
            .agg(*[F.sum(c).cast("bigint").alias(c)
                   for c in ("balls", "legal_balls", "runs_conceded", "wickets")]))


def batting_form(store: Store, months: int = 12) -> DataFrame:
    """What each player of a match had batted in the ``months`` before it, by name.

    Balls of the match's own day and later ones never count, nor do balls from
    before the same day that many months earlier. A player without earlier balls
    has zeros and no strike rate. Balls are first added up by name and day, and
    a window over these days gives the sums for all matches at once.
    """
    dates = store.table("db_matches", "id", "match_date").where("match_date is not null").select(F.col("id").alias("match_id"), "match_date")
    names = store.table("db_players", "id", "name", "team_id").where("name is not null")
    sides = store.table("db_teams", "id", "matches_id").select(F.col("id").alias("team_id"), F.col("matches_id").alias("match_id"))
    appearances = names.join(sides, "team_id").select("match_id", "name").distinct().join(dates, "match_id")
    batted = (linked_balls(store, "batter_id", "runs_batter").groupBy("batter_id", "match_id")
              .agg(F.count(F.lit(1)).alias("balls"), F.sum("runs_batter").alias("runs"))
              .join(names.select(F.col("id").alias("batter_id"), "name"), "batter_id").join(dates, "match_id")
              .groupBy("name", "match_date", "match_id").agg(F.sum("balls").alias("balls"), F.coalesce(F.sum("runs"), F.lit(0)).alias("runs"))
              .groupBy("name", "match_date").agg(F.count(F.lit(1)).alias("matches"), F.sum("runs").alias("runs"), F.sum("balls").alias("balls")))
    sums = ("matches", "runs", "balls")
    asked = appearances.select("name", "match_date", *[F.lit(0).cast("bigint").alias(c) for c in sums]).distinct()
    days = batted.unionByName(asked).groupBy("name", "match_date").agg(*[F.sum(c).alias(c) for c in sums])
    reach = f"(PARTITION BY name ORDER BY match_date RANGE BETWEEN INTERVAL '{int(months)}' MONTH PRECEDING AND CURRENT ROW)"
    earlier = days.select("name", "match_date", *[F.expr(f"sum({c}) OVER {reach} - {c}").alias(c) for c in sums])
    return appearances.join(earlier, ["name", "match_date"]).select(
        "match_id", "name", "match_date", *sums, strike_rate("runs", "balls").alias("strike_rate"))
