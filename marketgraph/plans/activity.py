"""Named business reports over a dataset folder's valid events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketgraph import config
from marketgraph.operators import activity as a
from marketgraph.plans.common import VALID_EVENTS_SQL, events_of

# DuckDB expressions: exact rounded sum and mean of a DECIMAL sum ``s`` over ``n`` prices.
_ROUNDED_TOTAL = "CAST(round({s}, 2) AS DOUBLE)"
_ROUNDED_MEAN = ("CASE WHEN {n} > 0 THEN sign({s}) * ((2 * abs(CAST({s} * 1000000 AS HUGEINT)) + {n} * 10000)"
                 " // (2 * {n} * 10000)) / 100.0 END")
_UTC_DAY = "(DATE '1970-01-01' + CAST(epoch_us({t}) // 86400000000 AS INTEGER))"


def seller_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-seller scorecard: listings, actions by type, purchases, turnover, distinct buyers."""
    return a.seller_activity(events_of(spark, tables_dir))


SELLER_ACTIVITY_SQL = f"""WITH {VALID_EVENTS_SQL}
SELECT seller_id, count(DISTINCT product_id) AS listings, count(*) AS action_count,
       count(*) FILTER (WHERE action_type = 'AIME') AS likes,
       count(*) FILTER (WHERE action_type = 'VOUT') AS votes,
       count(*) FILTER (WHERE action_type = 'ACHAT') AS purchases,
       {_ROUNDED_TOTAL.format(s="sum(CAST(price AS DECIMAL(38, 6))) FILTER (WHERE action_type = 'ACHAT')")}
         AS turnover,
       count(DISTINCT user_id) FILTER (WHERE action_type = 'ACHAT') AS buyers
FROM valid GROUP BY seller_id"""


def listing_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-listing engagement: actions by type, distinct users and sellers, first and last activity."""
    return a.listing_engagement(events_of(spark, tables_dir))


LISTING_ENGAGEMENT_SQL = f"""WITH {VALID_EVENTS_SQL}
SELECT product_id,
       count(*) FILTER (WHERE action_type = 'AIME') AS likes,
       count(*) FILTER (WHERE action_type = 'VOUT') AS votes,
       count(*) FILTER (WHERE action_type = 'ACHAT') AS purchases,
       count(*) FILTER (WHERE action_type NOT IN ('AIME', 'VOUT', 'ACHAT')) AS other_actions,
       count(DISTINCT user_id) AS distinct_users, count(DISTINCT seller_id) AS sellers,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM valid GROUP BY product_id"""


def top_listings_by_actions(spark: SparkSession, tables_dir: str, k: int = config.TOP_K) -> DataFrame:
    """The k listings with the most user actions."""
    return a.top_listings_by_actions(events_of(spark, tables_dir), k)


TOP_LISTINGS_BY_ACTIONS_SQL = f"""WITH {VALID_EVENTS_SQL},
p AS (SELECT product_id, count(*) AS action_count, count(DISTINCT user_id) AS distinct_users
      FROM valid GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY action_count DESC, product_id) AS INTEGER) AS rank,
       product_id, action_count, distinct_users
FROM p ORDER BY action_count DESC, product_id LIMIT 10"""


def user_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user profile: actions, listings, purchases, cities seen and active period."""
    return a.user_engagement(events_of(spark, tables_dir))


USER_ENGAGEMENT_SQL = f"""WITH {VALID_EVENTS_SQL}
SELECT user_id, count(*) AS action_count, count(DISTINCT product_id) AS listings,
       count(*) FILTER (WHERE action_type = 'ACHAT') AS purchases,
       count(DISTINCT user_city) AS cities, min(event_time) AS first_event, max(event_time) AS last_event
FROM valid GROUP BY user_id"""


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's visits, split at pauses of over 30 minutes: length, actions, listings and purchases."""
    return a.user_sessions(events_of(spark, tables_dir))


USER_SESSIONS_SQL = f"""WITH {VALID_EVENTS_SQL},
g AS (SELECT *, coalesce(epoch_us(event_time) - epoch_us(lag(event_time) OVER (
               PARTITION BY user_id ORDER BY event_time)) > 1800000000, true) AS starts FROM valid),
s AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY user_id ORDER BY event_time) AS session FROM g)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS action_count,
       count(DISTINCT product_id) AS listings, count(*) FILTER (WHERE action_type = 'ACHAT') AS purchases
FROM s GROUP BY user_id, session"""


def user_home_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's most reported city, its row count and the number of cities."""
    return a.user_home_city(events_of(spark, tables_dir))


USER_HOME_CITY_SQL = f"""WITH {VALID_EVENTS_SQL},
c AS (SELECT user_id, user_city, count(*) AS n FROM valid WHERE user_city IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, user_city) AS rn,
             count(*) OVER (PARTITION BY user_id) AS city_count FROM c)
SELECT user_id, user_city AS home_city, n AS home_rows, city_count FROM r WHERE rn = 1"""


def city_category_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand matrix per user city and listing category."""
    return a.city_category_demand(events_of(spark, tables_dir))


CITY_CATEGORY_DEMAND_SQL = f"""WITH {VALID_EVENTS_SQL}
SELECT user_city, product_cat, count(*) AS action_count, count(DISTINCT user_id) AS distinct_users,
       count(*) FILTER (WHERE action_type = 'ACHAT') AS purchases
FROM valid GROUP BY user_city, product_cat"""


def hourly_action_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour: count and share of each action."""
    return a.hourly_action_mix(events_of(spark, tables_dir))


HOURLY_ACTION_MIX_SQL = f"""WITH {VALID_EVENTS_SQL},
h AS (SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00'
               + to_microseconds(epoch_us(event_time) // 3600000000 * 3600000000) AS hour_start,
             action_type FROM valid)
SELECT hour_start, action_type, count(*) AS action_count,
       count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS share
FROM h GROUP BY hour_start, action_type"""


def daily_category_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and category: purchases, priced purchases, exact turnover and mean price."""
    return a.daily_category_turnover(events_of(spark, tables_dir))


DAILY_CATEGORY_TURNOVER_SQL = f"""WITH {VALID_EVENTS_SQL},
g AS (SELECT {_UTC_DAY.format(t="event_time")} AS event_day, product_cat, count(*) AS purchases,
             count(price) AS priced_purchases, sum(CAST(price AS DECIMAL(38, 6))) AS s
      FROM valid WHERE action_type = 'ACHAT' GROUP BY 1, 2)
SELECT event_day, product_cat, purchases, priced_purchases,
       {_ROUNDED_TOTAL.format(s="s")} AS turnover,
       {_ROUNDED_MEAN.format(s="s", n="priced_purchases")} AS avg_purchase_price
FROM g"""


def daily_active_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: events and sketched distinct users, sellers and listings."""
    return a.daily_active_users_approx(events_of(spark, tables_dir))


def city_unique_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and city: events and sketched distinct users."""
    return a.city_unique_users_approx(events_of(spark, tables_dir))


def seller_reach_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller: actions, listings and sketched distinct users reached."""
    return a.seller_reach_approx(events_of(spark, tables_dir))


def like_to_purchase_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of liked user-listing pairs that the same user bought at or after the like."""
    return a.like_to_purchase_conversion(events_of(spark, tables_dir))


LIKE_TO_PURCHASE_CONVERSION_SQL = f"""WITH {VALID_EVENTS_SQL},
l AS (SELECT user_id, product_id, min(event_time) AS like_time FROM valid
      WHERE action_type = 'AIME' GROUP BY 1, 2),
b AS (SELECT user_id, product_id, max(event_time) AS last_purchase FROM valid
      WHERE action_type = 'ACHAT' GROUP BY 1, 2)
SELECT {_UTC_DAY.format(t="l.like_time")} AS like_day, count(*) AS liked_pairs,
       count(*) FILTER (WHERE b.last_purchase >= l.like_time) AS converted_pairs,
       count(*) FILTER (WHERE b.last_purchase >= l.like_time) / count(*) AS conversion_rate
FROM l LEFT JOIN b ON l.user_id = b.user_id AND l.product_id = b.product_id
GROUP BY 1"""


def listing_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing: how its price moved across its valid events."""
    return a.listing_price_history(events_of(spark, tables_dir))


LISTING_PRICE_HISTORY_SQL = f"""WITH {VALID_EVENTS_SQL},
p AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY event_time, price) AS first_rank,
             row_number() OVER (PARTITION BY product_id ORDER BY event_time DESC, price DESC) AS last_rank
      FROM valid WHERE price IS NOT NULL)
SELECT product_id, count(*) AS priced_events, count(DISTINCT price) AS distinct_prices,
       min(price) AS min_price, max(price) AS max_price,
       max(price) FILTER (WHERE first_rank = 1) AS first_price,
       max(price) FILTER (WHERE last_rank = 1) AS latest_price
FROM p GROUP BY product_id"""
