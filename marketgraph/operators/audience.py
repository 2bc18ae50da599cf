"""Audience sizes over rolling periods, from sketches that can be combined, and weekly retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketgraph.functions.calendar import utc_day
from marketgraph.functions.sketches import LG_CONFIG_K

PERIODS = (7, 28)


def daily_sketches(events: DataFrame) -> DataFrame:
    """``event_day, product_cat, users, sellers``: one sketch of the distinct ids per UTC day and category.

    New events can be sketched by themselves and added to the stored rows: rows
    of one day and category are combined when they are read.
    """
    return events.groupBy(utc_day(F.col("event_time")).alias("event_day"), "product_cat").agg(
        F.hll_sketch_agg("user_id", LG_CONFIG_K).alias("users"), F.hll_sketch_agg("seller_id", LG_CONFIG_K).alias("sellers"))


def rolling_audience(daily: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Estimated distinct users and sellers of the days up to each day, for every category and over all of them.

    Every daily sketch is sent to the days whose longest period covers it and
    combined there, so the work depends on days and categories, not on events.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("ahead")
    levels = F.inline(F.array(F.struct(F.lit("category").alias("level"), F.col("product_cat").alias("group")),
                              F.struct(F.lit("all").alias("level"), F.lit(None).cast("string").alias("group"))))
    spread = daily.select("*", ahead).select(
        F.date_add("event_day", F.col("ahead")).alias("event_day"), "ahead", "users", "sellers", levels)
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ahead") < days, F.col(who)))).cast("long").alias(f"{who}_{days}d_approx")
        for who in ("users", "sellers") for days in periods]
    return (
        spread.groupBy("event_day", "level", F.col("group").alias("product_cat"))
        .agg(F.min("ahead").alias("_nearest"), *estimates)
        .where("_nearest = 0").drop("_nearest")  # only days with events of their own
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """``cohort_week, week_number, cohort_users, active_users, retention`` for weeks from Monday, UTC.

    Events shrink to one row per user and week first, so an active user costs
    no more than the number of weeks.
    """
    day = utc_day(F.col("event_time"))
    seen = events.select("user_id", F.date_sub(day, F.weekday(day)).alias("week")).distinct()
    cohorts = seen.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    active = cohorts.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_users"))
    size = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_users", size).select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number"), "cohort_users",
        "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"))
