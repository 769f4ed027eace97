"""Reference DuckDB queries for the audits, used in tests to verify the Spark jobs."""

from pointledger.plans.audits import PLACEHOLDER_TRANSACTION
from pointledger.plans.summaries_sql import HOURLY_DAILY_SUMMARY

UNMATCHED_PURCHASES = """
SELECT p.*, CASE
    WHEN EXISTS (FROM staged_loyalty l WHERE l.user_id = p.user_id
        AND date_trunc('hour', l.event_time) = date_trunc('hour', p.event_time)) THEN 'off_hour'
    WHEN p.user_id IN (SELECT user_id FROM staged_loyalty) THEN 'other_hours'
    ELSE 'unknown_user' END AS cause
FROM staged_purchases p ANTI JOIN staged_loyalty l
    ON l.user_id = p.user_id AND l.event_time = date_trunc('hour', p.event_time)"""

JOIN_FANOUT_AUDIT = """
WITH earned AS (
    SELECT event_time AS hour_start, user_id, count(*) AS k,
        coalesce(sum(total_lp_earned), 0) AS points
    FROM staged_loyalty GROUP BY ALL),
bought AS (
    SELECT date_trunc('hour', event_time) AS hour_start, user_id, count(*) AS n,
        sum(revenue) AS revenue
    FROM staged_purchases GROUP BY ALL)
SELECT hour_start, user_id, k AS loyalty_rows, n AS purchases, k * n AS pair_count,
    (points * (n - 1))::BIGINT AS excess_points, revenue * (k - 1) AS excess_revenue
FROM earned JOIN bought USING (hour_start, user_id) WHERE k * n > 1"""

REVENUE_RECONCILIATION = f"""
WITH amounts AS (
    SELECT p.event_time::DATE AS event_day, revenue, 0 AS published,
        (SELECT count(*) FROM staged_loyalty l
         WHERE l.user_id = p.user_id AND l.event_time = date_trunc('hour', p.event_time)) AS k
    FROM staged_purchases p
    UNION ALL SELECT app_date::DATE, 0, user_total_revenue, 1 FROM ({HOURLY_DAILY_SUMMARY}))
SELECT event_day, sum(revenue) AS staged_revenue, sum(if(k = 0, revenue, 0)) AS lost_revenue,
    sum(revenue * greatest(k - 1, 0)) AS repeated_revenue, sum(published) AS summary_revenue
FROM amounts GROUP BY ALL"""

CONFLICTING_TRANSACTIONS = """
SELECT transaction_id, count(*) AS row_count,
    count(DISTINCT (event_time, user_id, revenue)) AS versions, count(DISTINCT user_id) AS users,
    min(event_time) AS first_time, max(event_time) AS last_time,
    min(revenue) AS min_revenue, max(revenue) AS max_revenue
FROM staged_purchases GROUP BY ALL HAVING versions > 1"""

DOUBLE_CHARGES = """
SELECT user_id, revenue, event_time, transaction_id, lag(event_time) OVER w AS previous_time,
    lag(transaction_id) OVER w AS previous_transaction_id
FROM (SELECT DISTINCT * FROM staged_purchases)
WINDOW w AS (PARTITION BY user_id, revenue ORDER BY event_time, transaction_id)
QUALIFY previous_transaction_id <> transaction_id
    AND previous_time + INTERVAL 60 SECOND >= event_time"""

LOYALTY_FEED_GAPS = """
WITH gaps AS (
    SELECT country, h + INTERVAL 1 HOUR AS gap_start,
        lead(h) OVER (PARTITION BY country ORDER BY h) AS gap_end
    FROM (SELECT DISTINCT country, date_trunc('hour', event_time) AS h FROM staged_loyalty)
    QUALIFY gap_end > gap_start)
SELECT country, gap_start, gap_end, date_diff('hour', gap_start, gap_end) AS gap_hours,
    count(revenue) AS purchases, coalesce(sum(revenue), 0) AS revenue
FROM gaps LEFT JOIN staged_purchases ON event_time >= gap_start AND event_time < gap_end
GROUP BY ALL"""

LINKED_ACCOUNTS = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT a.user_id AS source, b.user_id AS target
    FROM staged_purchases a JOIN staged_purchases b USING (transaction_id)
    WHERE a.user_id <> b.user_id AND transaction_id <> '{PLACEHOLDER_TRANSACTION}'),
reach AS (
    FROM links UNION SELECT r.source, l.target FROM reach r JOIN links l ON l.source = r.target)
SELECT source AS user_id, min(target) AS group_id, count(DISTINCT target) AS group_size,
    sum(revenue) AS group_revenue
FROM reach JOIN staged_purchases p ON p.user_id = target GROUP BY source"""
