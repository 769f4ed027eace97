"""DuckDB reference queries that give the tests the expected final result of each stream."""

from pointledger.plans.quality_sql import (
    CLEAN_PURCHASES,
    JUDGED_LOYALTY,
    NEWLY_STAGED_LOYALTY,
)
from pointledger.plans.summaries_sql import HOURLY_DAILY_SUMMARY, mean_price
from pointledger.plans.users_sql import SESSIONS

STREAM_SUMMARY = HOURLY_DAILY_SUMMARY

STREAM_EARNING_SESSIONS = SESSIONS

STREAM_DEDUP_PURCHASES = f"SELECT * EXCLUDE (row_id) FROM ({CLEAN_PURCHASES})"

STREAM_CLEAN_LOYALTY = f"""
SELECT row_id, reject_reason, if(reject_reason IS NULL, moment, NULL) AS event_time, user_id,
    country, if(reject_reason IS NULL, amount, NULL) AS total_lp_earned
FROM {JUDGED_LOYALTY}"""

STREAM_HOURLY_REVENUE = f"""
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS purchases,
    count(DISTINCT user_id) AS payers, sum(revenue) AS revenue,
    {mean_price("sum(revenue)", "count(*)")} AS avg_revenue
FROM staged_purchases GROUP BY ALL"""

STREAM_POINTS_WITH_CUTOFF = f"""
SELECT hour_start, country, count(*) FILTER (NOT late) AS loyalty_rows,
    coalesce(sum(total_lp_earned) FILTER (NOT late), 0)::BIGINT AS points,
    count(*) FILTER (late) AS late_rows,
    coalesce(sum(total_lp_earned) FILTER (late), 0)::BIGINT AS late_points
FROM (SELECT *, date_trunc('hour', event_time) AS hour_start,
          landed_at > hour_start + INTERVAL 73 HOUR AS late
      FROM {NEWLY_STAGED_LOYALTY})
GROUP BY ALL"""

STREAM_MATCH_PURCHASES = """
SELECT *, EXISTS (
    FROM staged_loyalty l
    WHERE l.user_id = p.user_id AND l.event_time = date_trunc('hour', p.event_time)) AS matched
FROM (SELECT *, count(*) AS copies FROM staged_purchases GROUP BY ALL) p"""

STREAM_USER_POINTS = """
SELECT user_id, count(*) AS loyalty_rows, coalesce(sum(total_lp_earned), 0)::BIGINT AS points,
    max(event_time) AS last_time, first(country ORDER BY event_time DESC, country) AS country
FROM staged_loyalty GROUP BY user_id"""
