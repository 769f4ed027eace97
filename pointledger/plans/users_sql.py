"""DuckDB reference queries for the per-user analyses, used in tests to verify the Spark output."""

from pointledger.plans.summaries_sql import EVENTS

USER_LIFETIME_TOTALS = f"""
SELECT user_id, min(event_time) AS first_seen, max(event_time) AS last_seen,
    count(DISTINCT event_time::DATE)::INT AS active_days, sum(points)::BIGINT AS points,
    sum(bought)::BIGINT AS purchases, sum(revenue) AS revenue,
    min(event_time) FILTER (bought = 1) AS first_purchase,
    (first_purchase::DATE - first_seen::DATE)::INT AS days_to_purchase
FROM {EVENTS} GROUP BY user_id"""

USER_RUNNING_TOTALS = f"""
SELECT *, sum(points) OVER w::BIGINT AS points_to_date,
    sum(revenue) OVER (w RANGE INTERVAL 6 DAY PRECEDING) AS revenue_7d
FROM (SELECT user_id, event_time::DATE AS event_day, sum(points)::BIGINT AS points,
          sum(revenue) AS revenue
      FROM {EVENTS} GROUP BY ALL)
WINDOW w AS (PARTITION BY user_id ORDER BY event_day)"""

_COUNTRIES = """(
SELECT user_id, event_time, min(country) AS country FROM staged_loyalty GROUP BY ALL)"""

USER_COUNTRY_HISTORY = f"""
WITH moves AS (
    FROM {_COUNTRIES}
    QUALIFY country IS DISTINCT FROM lag(country) OVER (PARTITION BY user_id ORDER BY event_time))
SELECT user_id, row_number() OVER w::INT AS period_no, country, event_time AS valid_from,
    lead(event_time) OVER w AS valid_to
FROM moves WINDOW w AS (PARTITION BY user_id ORDER BY event_time)"""

PURCHASE_COUNTRY_ASOF = f"""
SELECT p.*, c.event_time AS loyalty_time, c.country
FROM staged_purchases p ASOF LEFT JOIN {_COUNTRIES} c
    ON c.user_id = p.user_id AND c.event_time <= p.event_time"""

SESSIONS = """
WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
        + INTERVAL 1 HOUR AS starts
    FROM staged_loyalty),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY event_time) AS n
    FROM marked)
SELECT user_id, min(event_time) AS session_start, max(event_time) + INTERVAL 1 HOUR AS session_end,
    count(*) AS loyalty_rows, coalesce(sum(total_lp_earned), 0)::BIGINT AS points
FROM numbered GROUP BY user_id, n"""

EARNING_SESSIONS = f"""
SELECT s.*, count(revenue) AS purchases, coalesce(sum(revenue), 0) AS revenue
FROM ({SESSIONS}) s LEFT JOIN staged_purchases p
    ON p.user_id = s.user_id AND event_time >= session_start AND event_time < session_end
GROUP BY ALL"""


def _points_between(start_hour: int, end_hour: int) -> str:
    return f"""(
    SELECT coalesce(sum(total_lp_earned), 0)::BIGINT FROM staged_loyalty l
    WHERE l.user_id = p.user_id
        AND l.event_time >= date_trunc('hour', p.event_time) + INTERVAL ({start_hour}) HOUR
        AND l.event_time < date_trunc('hour', p.event_time) + INTERVAL ({end_hour}) HOUR)"""


POINTS_AROUND_PURCHASES = f"""
SELECT *, {_points_between(-24, 0)} AS points_before, {_points_between(1, 25)} AS points_after
FROM staged_purchases p"""

RFM_SCORES = """
WITH payers AS (
    SELECT user_id,
        (max(max(event_time::DATE)) OVER () - max(event_time::DATE))::INT AS recency_days,
        count(*) AS purchases, sum(revenue) AS revenue, count(*) OVER () AS n
    FROM staged_purchases GROUP BY user_id)
SELECT * EXCLUDE (n),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // n)::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // n)::INT AS money_score
FROM payers"""
