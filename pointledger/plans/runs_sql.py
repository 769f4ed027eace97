"""The jobs on single runs as plain DuckDB SQL, for the tests to compare with."""

from pointledger.plans.loading_sql import RAW_ROWS_TO_SUMMARY
from pointledger.plans.quality_sql import NEWLY_STAGED_LOYALTY, NEWLY_STAGED_PURCHASES

_NEWLY_STAGED = f"""(SELECT 'loyalty' AS dataset, * FROM {NEWLY_STAGED_LOYALTY}
    UNION ALL BY NAME SELECT 'purchases' AS dataset, * FROM {NEWLY_STAGED_PURCHASES})"""

LOAD_LARGE_RUN_FILES = f"""
SELECT dataset, run_id, event_time, user_id, country, total_lp_earned, revenue, transaction_id
FROM {_NEWLY_STAGED}"""

ROLL_BACK_RUN = f"""
WITH runs AS (SELECT run_id FROM raw_loyalty UNION SELECT run_id FROM raw_purchases),
middle AS (
    SELECT run_id FROM runs
    QUALIFY row_number() OVER (ORDER BY run_id) = (count(*) OVER () + 1) // 2),
kept_loyalty AS (FROM raw_loyalty ANTI JOIN middle USING (run_id)),
kept_purchases AS (FROM raw_purchases ANTI JOIN middle USING (run_id)),
earlier AS ({RAW_ROWS_TO_SUMMARY}),
later AS ({RAW_ROWS_TO_SUMMARY.replace("FROM raw_", "FROM kept_")})
SELECT later.*, later IS DISTINCT FROM earlier AS restated
FROM later JOIN earlier ON later.app_date = earlier.app_date
    AND later.user_id = earlier.user_id AND later.country = earlier.country"""

RUN_VALUE_DRIFT = f"""
WITH landed AS (
    SELECT dataset, run_id, coalesce(total_lp_earned::DECIMAL(38, 2), revenue) AS x
    FROM {_NEWLY_STAGED} WHERE x IS NOT NULL),
history AS (
    SELECT dataset, x, count(*) AS n FROM (
        SELECT 'loyalty' AS dataset, total_lp_earned::DECIMAL(38, 2) AS x FROM staged_loyalty
        UNION ALL SELECT 'purchases', revenue FROM staged_purchases)
    WHERE x IS NOT NULL GROUP BY ALL),
counts AS (
    SELECT dataset, run_id, x, sum(r) AS r, sum(h) AS h FROM (
        SELECT dataset, run_id, x, 1 AS r, 0 AS h FROM landed
        UNION ALL SELECT dataset, run_id, x, 0, n
        FROM history JOIN (SELECT DISTINCT dataset, run_id FROM landed) USING (dataset))
    GROUP BY ALL),
shares AS (
    SELECT *, sum(r) OVER whole AS all_r, sum(h) OVER whole AS all_h,
        sum(r) OVER so_far AS r_so_far, sum(h) OVER so_far AS h_so_far
    FROM counts
    WINDOW whole AS (PARTITION BY dataset, run_id),
        so_far AS (PARTITION BY dataset, run_id ORDER BY x)),
gaps AS (SELECT *, abs(h_so_far * all_r - r_so_far * all_h) AS gap FROM shares)
SELECT dataset, run_id, all_r::BIGINT AS run_values, all_h::BIGINT AS history_values,
    CASE WHEN all_h > 0 THEN sum(if(h_so_far = 0 OR h_so_far - h = all_h, r, 0))::BIGINT END
        AS out_of_range,
    CASE WHEN all_h > 0 THEN max(gap) / (all_r * all_h) END AS distance,
    CASE WHEN all_h > 0 THEN first(x ORDER BY gap DESC, x) END AS at_value
FROM gaps GROUP BY dataset, run_id, all_r, all_h"""
