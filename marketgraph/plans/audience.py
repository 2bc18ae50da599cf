"""Named jobs on how large the audience is and whether it comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketgraph.operators import audience
from marketgraph.plans.common import VALID_EVENTS_SQL, events_of, write_table


def rolling_audience_approx(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Distinct users and sellers of the last 7 and 28 days, per day and category and overall, from stored daily sketches."""
    daily = write_table(audience.daily_sketches(events_of(spark, tables_dir)), "daily_audience", output_dir)
    return audience.rolling_audience(daily)


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users first seen in a week, how many come back in each later week."""
    return audience.weekly_retention(events_of(spark, tables_dir))


USER_RETENTION_SQL = f"""WITH {VALID_EVENTS_SQL},
seen AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_time AT TIME ZONE 'UTC') AS DATE) AS week FROM valid),
first AS (SELECT user_id, min(week) AS cohort_week FROM seen GROUP BY user_id),
size AS (SELECT cohort_week, count(*) AS cohort_users FROM first GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_number, cohort_users, count(*) AS active_users,
       count(*) / cohort_users AS retention
FROM seen JOIN first USING (user_id) JOIN size USING (cohort_week) GROUP BY cohort_week, week, cohort_users"""
