"""Reference DuckDB queries for the business KPIs, used in tests to verify the Spark jobs."""

from pointledger.plans.summaries_sql import EVENTS

COUNTRY_DAILY_KPIS = f"""
WITH homes AS (
    SELECT user_id, event_time::DATE AS event_day, country AS home FROM staged_loyalty
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY user_id, event_day ORDER BY count(*) DESC, home) = 1)
SELECT event_day, coalesce(home, 'unknown') AS country, count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (bought = 1) AS payers, sum(points)::BIGINT AS points,
    sum(bought)::BIGINT AS purchases, sum(revenue) AS revenue,
    sum(revenue)::DOUBLE / active_users AS revenue_per_user,
    sum(revenue)::DOUBLE / nullif(payers, 0) AS revenue_per_payer
FROM (SELECT *, event_time::DATE AS event_day FROM {EVENTS})
LEFT JOIN homes USING (user_id, event_day) GROUP BY 1, 2"""

TOP_DAILY_SPENDERS = """
SELECT event_day,
    row_number() OVER (PARTITION BY event_day ORDER BY revenue DESC, user_id)::INT AS place,
    user_id, revenue, purchases,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY event_day), 0) AS revenue_share
FROM (SELECT event_time::DATE AS event_day, user_id, sum(revenue) AS revenue, count(*) AS purchases
      FROM staged_purchases GROUP BY ALL)
QUALIFY place <= 10"""

ROLLING_ACTIVE_USERS = """
WITH visits AS (SELECT DISTINCT user_id, event_time::DATE AS seen FROM staged_loyalty)
SELECT event_day, count(DISTINCT user_id) FILTER (seen = event_day) AS users_1d,
    count(DISTINCT user_id) FILTER (seen > event_day - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d, users_1d / users_28d AS stickiness
FROM (SELECT DISTINCT seen AS event_day FROM visits)
JOIN visits ON seen BETWEEN event_day - 27 AND event_day GROUP BY event_day"""

COHORT_RETENTION = f"""
WITH events AS (
    SELECT *, date_trunc('week', event_time)::DATE AS monday,
        min(monday) OVER (PARTITION BY user_id) AS cohort_week
    FROM {EVENTS}),
sizes AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM events GROUP BY ALL)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS week_no, cohort_users,
    count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention,
    sum(revenue) AS revenue,
    sum(sum(revenue)) OVER (PARTITION BY cohort_week ORDER BY monday)::DOUBLE / cohort_users
        AS revenue_per_user_to_date
FROM events JOIN sizes USING (cohort_week) GROUP BY cohort_week, monday, cohort_users"""

REVENUE_CONCENTRATION = """
WITH ranked AS (
    SELECT sum(revenue) AS spend, row_number() OVER (ORDER BY sum(revenue) DESC) AS place,
        count(*) OVER () AS n
    FROM staged_purchases GROUP BY user_id)
SELECT p::INT AS top_percent, count(*) AS payers, sum(spend) AS revenue, min(spend) AS lowest_spend,
    sum(spend)::DOUBLE / nullif((SELECT sum(spend) FROM ranked), 0) AS revenue_share
FROM range(1, 101) percents (p) JOIN ranked ON place <= (n * p + 99) // 100 GROUP BY p"""
