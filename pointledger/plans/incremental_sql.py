"""Reference DuckDB queries for the incremental jobs, used in tests to verify their results."""

from pointledger.plans.quality_sql import NEWLY_STAGED_LOYALTY, NEWLY_STAGED_PURCHASES
from pointledger.plans.summaries_sql import HOURLY_DAILY_SUMMARY, build_summary_sql

UPSERT_PURCHASES = f"""
WITH changes AS (
    FROM {NEWLY_STAGED_PURCHASES}
    QUALIFY row_id = max(row_id) OVER (PARTITION BY user_id, transaction_id))
SELECT *, 'kept' AS merge_action
FROM staged_purchases ANTI JOIN changes USING (user_id, transaction_id)
UNION ALL SELECT event_time, user_id, revenue, transaction_id, 'replaced'
FROM changes SEMI JOIN staged_purchases USING (user_id, transaction_id)
UNION ALL SELECT event_time, user_id, revenue, transaction_id, 'inserted'
FROM changes ANTI JOIN staged_purchases USING (user_id, transaction_id)"""

UPSERT_LOYALTY_HOURS = f"""
WITH changes AS (
    FROM {NEWLY_STAGED_LOYALTY}
    QUALIFY run_id = max(run_id) OVER (PARTITION BY event_time, user_id, country))
SELECT event_time, user_id, country, total_lp_earned, run_id FROM changes
UNION ALL
SELECT *, NULL FROM staged_loyalty ANTI JOIN changes USING (event_time, user_id, country)"""

REFRESH_SUMMARY_INCREMENTALLY = build_summary_sql(
    f"(FROM staged_loyalty UNION ALL BY NAME FROM {NEWLY_STAGED_LOYALTY})",
    f"(FROM staged_purchases UNION ALL BY NAME FROM {NEWLY_STAGED_PURCHASES})",
)

SUMMARY_RESTATEMENTS = f"""
SELECT app_date, user_id, country,
    if(o.user_total_purchases IS NULL, 'inserted', 'updated') AS change_kind,
    o.user_total_lp_earned AS old_points, n.user_total_lp_earned AS new_points,
    o.user_total_revenue AS old_revenue, n.user_total_revenue AS new_revenue,
    o.user_total_purchases AS old_purchases, n.user_total_purchases AS new_purchases,
    o.total_daily_revenue AS old_daily_revenue, n.total_daily_revenue AS new_daily_revenue
FROM ({REFRESH_SUMMARY_INCREMENTALLY}) n
LEFT JOIN ({HOURLY_DAILY_SUMMARY}) o USING (app_date, user_id, country)
WHERE app_date::DATE IN (SELECT event_time::DATE FROM staged_loyalty)
    AND (old_points, old_revenue, old_purchases, old_daily_revenue)
        IS DISTINCT FROM (new_points, new_revenue, new_purchases, new_daily_revenue)"""
