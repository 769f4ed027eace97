"""DuckDB SQL reference implementations of the models with exact solutions, used by the tests."""

from pointledger.plans.summaries_sql import EVENTS

FIT_POINTS_ON_REVENUE = """
WITH observed AS (
    SELECT country, date_trunc('week', event_time)::DATE AS week_start, total_lp_earned AS y,
        (SELECT coalesce(sum(revenue), 0) FROM staged_purchases p
         WHERE p.user_id = l.user_id AND date_trunc('hour', p.event_time) = l.event_time) AS x
    FROM staged_loyalty l WHERE total_lp_earned IS NOT NULL)
SELECT country, week_start, count(*) AS observations,
    if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
    if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
    if(min(x) < max(x) AND min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM observed GROUP BY ALL"""

ACTIVITY_STATE_OUTLOOK = f"""
WITH RECURSIVE visits AS (
    SELECT user_id, event_time::DATE AS d, max(bought) AS bought FROM {EVENTS} GROUP BY ALL),
calendar AS (
    SELECT user_id, min(d) + unnest(range((SELECT max(d) FROM visits) - min(d) + 1))::INT AS d
    FROM visits GROUP BY user_id),
days AS (
    SELECT c.user_id, c.d, CASE WHEN c.d = v.d THEN if(bought = 1, 'paying', 'earning')
        WHEN c.d - v.d <= 7 THEN 'idle' ELSE 'lapsed' END AS state
    FROM calendar c ASOF JOIN visits v ON v.user_id = c.user_id AND v.d <= c.d),
moves AS (SELECT state, lead(state) OVER (PARTITION BY user_id ORDER BY d) AS target FROM days),
states AS (SELECT unnest(['paying', 'earning', 'idle', 'lapsed']) AS state),
chances AS (
    SELECT state, coalesce(target, state) AS target,
        count(*) / sum(count(*)) OVER (PARTITION BY state) AS chance
    FROM states LEFT JOIN (FROM moves WHERE target IS NOT NULL) USING (state) GROUP BY 1, 2),
outlook AS (
    SELECT 0 AS days_ahead, state,
        (SELECT count(*) FROM moves m WHERE m.state = s.state AND target IS NULL)::DOUBLE AS users
    FROM states s
    UNION ALL
    SELECT days_ahead + 1, target, sum(users * chance)
    FROM outlook JOIN chances USING (state) WHERE days_ahead < 28 GROUP BY ALL)
SELECT days_ahead::INT AS days_ahead, state, coalesce(users, 0) AS expected_users
FROM (SELECT unnest(range(1, 29)) AS days_ahead, state FROM states)
LEFT JOIN outlook USING (days_ahead, state)"""
