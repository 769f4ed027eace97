"""DuckDB reference queries for the summary jobs, used in tests to verify the Spark output."""


def mean_price(revenue: str, count: str) -> str:
    """Build SQL for the mean price, using integer cents since DuckDB divides decimals as floats."""
    cents = f"sign({revenue}) * (((abs({revenue}) * 200)::HUGEINT + {count}) // (2 * {count}))"
    return f"(CASE WHEN {count} > 0 THEN ({cents})::BIGINT * 0.01 ELSE 0 END)::DECIMAL(10, 2)"


def build_summary_sql(loyalty: str, purchases: str) -> str:
    """Build the reference summary query: join loyalty and purchases at row level, then aggregate."""
    return f"""
    SELECT l.event_time AS app_date, l.user_id, l.country,
        sum(l.total_lp_earned)::BIGINT AS user_total_lp_earned,
        coalesce(sum(p.revenue), 0) AS user_total_revenue,
        count(p.revenue) AS user_total_purchases,
        {mean_price("sum(p.revenue)", "count(p.revenue)")} AS user_avg_revenue_per_purchase,
        coalesce(sum(sum(p.revenue)) OVER (PARTITION BY l.user_id, l.event_time::DATE), 0)
            AS total_daily_revenue
    FROM {loyalty} l LEFT JOIN {purchases} p
        ON p.user_id = l.user_id AND date_trunc('hour', p.event_time) = l.event_time
    GROUP BY l.event_time, l.user_id, l.country"""


EVENTS = """(
SELECT event_time, user_id, country, 1 AS earned, coalesce(total_lp_earned, 0) AS points,
    0 AS bought, 0::DECIMAL(10, 2) AS revenue
FROM staged_loyalty
UNION ALL SELECT event_time, user_id, NULL, 0, 0, 1, revenue FROM staged_purchases)"""

HOURLY_DAILY_SUMMARY = build_summary_sql("staged_loyalty", "staged_purchases")

SUMMARY_POINTS_ONCE = f"""
SELECT s.* REPLACE (l.points AS user_total_lp_earned)
FROM ({HOURLY_DAILY_SUMMARY}) s JOIN (
    SELECT event_time AS app_date, user_id, country, sum(total_lp_earned)::BIGINT AS points
    FROM staged_loyalty GROUP BY ALL) l USING (app_date, user_id, country)"""

EXPORT_SUMMARY_CSV = f"""
SELECT *, row_number() OVER (ORDER BY app_date, user_id, country) AS record_no
FROM ({HOURLY_DAILY_SUMMARY})"""

COMPLETE_HOURLY_SUMMARY = f"""
SELECT *, sum(revenue) OVER (PARTITION BY user_id, hour_start::DATE) AS daily_revenue
FROM (
    SELECT date_trunc('hour', event_time) AS hour_start, user_id,
        list_sort(list_distinct(list(country))) AS countries, sum(earned)::BIGINT AS loyalty_rows,
        sum(points)::BIGINT AS points, sum(bought)::BIGINT AS purchases, sum(revenue) AS revenue
    FROM {EVENTS} GROUP BY ALL)"""

SUMMARY_ROLLUP = f"""
WITH periods AS (
    SELECT *, unnest([app_date::DATE::TEXT, left(app_date::DATE::TEXT, 7), 'all']) AS period
    FROM ({HOURLY_DAILY_SUMMARY})),
places AS (SELECT *, unnest([false, true]) AS all_countries FROM periods)
SELECT period, all_countries, if(all_countries, 'all', country) AS country,
    count(DISTINCT user_id) AS users, coalesce(sum(user_total_lp_earned), 0)::BIGINT AS points,
    sum(user_total_revenue) AS revenue, sum(user_total_purchases)::BIGINT AS purchases,
    {mean_price("sum(user_total_revenue)", "sum(user_total_purchases)")} AS avg_revenue
FROM places GROUP BY 1, 2, 3"""
