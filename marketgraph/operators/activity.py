"""Business reports over valid events: sellers, listings, users, cities and time.

Each report is one aggregate over the event table (sometimes two, when a
per-pair result is needed first). Text is grouped exactly as stored. Hot
keys (one listing, its seller and one very active user can carry a large
share of all rows) are absorbed by Spark's partial aggregation before the
shuffle; distinct counts are planned as a two-level aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketgraph import config
from marketgraph.functions.calendar import utc_day, utc_hour_start
from marketgraph.functions.money import exact_price, rounded_mean, rounded_total
from marketgraph.functions.sketches import approx_distinct
from marketgraph.operators.summaries import ranked_top


def _is(action: str) -> Column:
    return F.col("action_type") == F.lit(action)


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def seller_activity(events: DataFrame) -> DataFrame:
    """Per seller: listings shown, actions by type, purchases, turnover and distinct buyers."""
    purchase = _is(config.PURCHASE)
    return events.groupBy("seller_id").agg(
        F.count_distinct("product_id").alias("listings"),
        F.count(F.lit(1)).alias("action_count"),
        _count_if(_is(config.LIKE)).alias("likes"),
        _count_if(_is(config.VOTE)).alias("votes"),
        _count_if(purchase).alias("purchases"),
        rounded_total(F.sum(F.when(purchase, exact_price(F.col("price"))))).alias("turnover"),
        F.count_distinct(F.when(purchase, F.col("user_id"))).alias("buyers"),
    )


def listing_engagement(events: DataFrame) -> DataFrame:
    """Per listing: actions by type, distinct users and sellers, first and last activity."""
    known = F.col("action_type").isin(list(config.ACTIONS))
    return events.groupBy("product_id").agg(
        _count_if(_is(config.LIKE)).alias("likes"),
        _count_if(_is(config.VOTE)).alias("votes"),
        _count_if(_is(config.PURCHASE)).alias("purchases"),
        _count_if(~known).alias("other_actions"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.count_distinct("seller_id").alias("sellers"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def top_listings_by_actions(events: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """The ``k`` listings with most actions (ties by id), with their distinct users."""
    per_listing = events.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("action_count"),
        F.count_distinct("user_id").alias("distinct_users"),
    )
    ranked = ranked_top(per_listing, k, F.col("action_count").desc(), F.col("product_id"))
    return ranked.select("rank", "product_id", "action_count", "distinct_users")


def user_engagement(events: DataFrame) -> DataFrame:
    """Per user: actions, listings touched, purchases, cities seen and active period."""
    return events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("action_count"),
        F.count_distinct("product_id").alias("listings"),
        _count_if(_is(config.PURCHASE)).alias("purchases"),
        F.count_distinct("user_city").alias("cities"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def user_sessions(events: DataFrame, pause_seconds: int = config.SESSION_PAUSE_SECONDS) -> DataFrame:
    """Per visit of a user: first and last action, actions, distinct listings and purchases.

    A pause of more than ``pause_seconds`` starts a new session. Actions
    within one time slice of that length are never further apart, so rows
    are first reduced to slices: however active a user is, only one row per
    slice goes through the window that finds the pauses.
    """
    pause = F.lit(pause_seconds * 1_000_000)
    time = F.unix_micros("event_time")
    touched = events.groupBy("user_id", (time - F.pmod(time, pause)).alias("_slice"), "product_id").agg(
        F.min("event_time").alias("_first"), F.max("event_time").alias("_last"),
        F.count(F.lit(1)).alias("_actions"), F.count_if(_is(config.PURCHASE)).alias("_purchases"))
    in_order = Window.partitionBy("user_id").orderBy("_slice")
    before = F.lag("_end").over(in_order)
    starts = before.isNull() | (F.unix_micros("_begin") - F.unix_micros(before) > pause)
    slices = (
        touched.groupBy("user_id", "_slice").agg(F.min("_first").alias("_begin"), F.max("_last").alias("_end"))
        .withColumn("_start", F.when(starts, F.col("_begin")))
        .select("user_id", "_slice", F.max("_start").over(in_order).alias("session_start"))
    )
    return touched.join(slices, ["user_id", "_slice"]).groupBy("user_id", "session_start").agg(
        F.max("_last").alias("session_end"),
        F.sum("_actions").alias("action_count"),
        F.count_distinct("product_id").alias("listings"),
        F.sum("_purchases").alias("purchases"),
    )


def user_home_city(events: DataFrame) -> DataFrame:
    """Each user's most reported city (ties: smallest in code point order) and number of cities."""
    per_city = (
        events.where(F.col("user_city").isNotNull())
        .groupBy("user_id", "user_city")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_city.groupBy("user_id").agg(
        F.min_by("user_city", F.struct((-F.col("n")).alias("neg_n"), F.col("user_city"))).alias("home_city"),
        F.max("n").alias("home_rows"),
        F.count(F.lit(1)).alias("city_count"),
    )


def city_category_demand(events: DataFrame) -> DataFrame:
    """Per user city and listing category: actions, distinct users and purchases."""
    return events.groupBy("user_city", "product_cat").agg(
        F.count(F.lit(1)).alias("action_count"),
        F.count_distinct("user_id").alias("distinct_users"),
        _count_if(_is(config.PURCHASE)).alias("purchases"),
    )


def hourly_action_mix(events: DataFrame) -> DataFrame:
    """Per UTC hour and action: count and share of that hour's actions."""
    counts = (
        events.groupBy(utc_hour_start(F.col("event_time")).alias("hour_start"), "action_type")
        .agg(F.count(F.lit(1)).alias("action_count"))
    )
    hour_total = F.sum("action_count").over(Window.partitionBy("hour_start"))
    return counts.withColumn("share", F.col("action_count") / hour_total)


def daily_category_turnover(events: DataFrame) -> DataFrame:
    """Per UTC day and category: purchases, priced purchases, exact turnover and mean price."""
    price = exact_price(F.col("price"))
    grouped = (
        events.where(_is(config.PURCHASE))
        .groupBy(utc_day(F.col("event_time")).alias("event_day"), "product_cat")
        .agg(F.count(F.lit(1)).alias("purchases"), F.count(price).alias("priced_purchases"),
             F.sum(price).alias("_price_sum"))
    )
    return grouped.select(
        "event_day", "product_cat", "purchases", "priced_purchases",
        rounded_total(F.col("_price_sum")).alias("turnover"),
        rounded_mean(F.col("_price_sum"), F.col("priced_purchases")).alias("avg_purchase_price"),
    )


def daily_active_users_approx(events: DataFrame) -> DataFrame:
    """Per UTC day: events and sketched distinct users, sellers and listings."""
    return events.groupBy(utc_day(F.col("event_time")).alias("event_day")).agg(
        F.count(F.lit(1)).alias("event_count"),
        approx_distinct("user_id").alias("users_approx"),
        approx_distinct("seller_id").alias("sellers_approx"),
        approx_distinct("product_id").alias("listings_approx"),
    )


def city_unique_users_approx(events: DataFrame) -> DataFrame:
    """Per UTC day and reported city: events and sketched distinct users."""
    return events.groupBy(utc_day(F.col("event_time")).alias("event_day"), "user_city").agg(
        F.count(F.lit(1)).alias("event_count"),
        approx_distinct("user_id").alias("users_approx"),
    )


def seller_reach_approx(events: DataFrame) -> DataFrame:
    """Per seller: actions, exact distinct listings and sketched distinct users reached."""
    return events.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("action_count"),
        F.count_distinct("product_id").alias("listing_count"),
        approx_distinct("user_id").alias("users_approx"),
    )


def like_to_purchase_conversion(events: DataFrame) -> DataFrame:
    """Per day of first like: liked user-listing pairs and those bought at or after the like.

    Likes and purchases are each reduced to one row per pair (earliest like,
    latest purchase) before they meet, so the join is one-to-one per pair
    and repeated or hot rows never multiply.
    """
    liked = (events.where(_is(config.LIKE)).groupBy("user_id", "product_id")
             .agg(F.min("event_time").alias("like_time")))
    bought = (events.where(_is(config.PURCHASE)).groupBy("user_id", "product_id")
              .agg(F.max("event_time").alias("last_purchase")))
    pairs = liked.join(bought, ["user_id", "product_id"], "left")
    converted = F.col("last_purchase").isNotNull() & (F.col("last_purchase") >= F.col("like_time"))
    return (
        pairs.groupBy(utc_day(F.col("like_time")).alias("like_day"))
        .agg(F.count(F.lit(1)).alias("liked_pairs"), _count_if(converted).alias("converted_pairs"))
        .withColumn("conversion_rate", F.col("converted_pairs") / F.col("liked_pairs"))
    )


def listing_price_history(events: DataFrame) -> DataFrame:
    """Per listing: priced events, distinct prices, lowest and highest, first and latest price by event time.

    Ties on event time break on the price (lowest first, highest latest),
    so the result does not depend on row order.
    """
    priced = events.where(F.col("price").isNotNull())
    order = F.struct(F.col("event_time"), F.col("price"))
    return priced.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("priced_events"),
        F.count_distinct("price").alias("distinct_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min_by("price", order).alias("first_price"),
        F.max_by("price", order).alias("latest_price"),
    )
