"""DuckDB reference queries for the cleaning jobs, used in tests to verify the Spark output."""

from pointledger.functions.parsing import MISSING_TEXTS


def missing(text: str) -> str:
    return f"({text} IS NULL OR {text} IN {MISSING_TEXTS})"


def parse_time_sql(text: str) -> str:
    iso = rf"regexp_replace(trim({text}, ' '), '^(\d\d)/(\d\d)/(\d\d\d\d)', '\3-\1-\2')"
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?"
    return f"""CASE WHEN regexp_full_match({iso}, '{pattern}') AND {iso} NOT LIKE '0000%'
        THEN try_cast({iso} AS TIMESTAMP) END"""


def parse_number_sql(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(trim({text}) AS DECIMAL(38, 18)) END"""


def _any_missing(*columns: str) -> str:
    return " OR ".join(map(missing, columns))


_BAD_USER = r"NOT regexp_full_match(user_id, '[A-Za-z]{2}\p{Nd}{2}[A-Za-z]{3}\n?')"


def validated_loyalty_sql(source: str = "raw_loyalty") -> str:
    return f"""(
    SELECT *, list_filter([
        CASE WHEN {_any_missing("event_time", "user_id", "country", "total_lp_earned")}
            THEN 'missing_value' END,
        CASE WHEN NOT {missing("user_id")} AND {_BAD_USER} THEN 'invalid_user_id' END,
        CASE WHEN NOT {missing("country")} AND country NOT IN ('US', 'CA')
            THEN 'invalid_country' END,
        CASE WHEN amount < 0 THEN 'negative_points' END,
        CASE WHEN NOT {missing("event_time")} AND moment IS NULL THEN 'invalid_date' END
    ], lambda r: r IS NOT NULL) AS failures, failures[1] AS reject_reason,
    coalesce(amount >= 9223372036854775807.5, false) AS unfit, true AS is_first
    FROM (SELECT *, {parse_time_sql("event_time")} AS moment, {parse_number_sql("total_lp_earned")} AS amount
          FROM {source}))"""


JUDGED_LOYALTY = validated_loyalty_sql()

JUDGED_PURCHASES = f"""(
SELECT *, row_id = min(row_id) OVER (PARTITION BY moment, user_id, amount, transaction_id)
    AS is_first
FROM (
    SELECT *, list_filter([
        CASE WHEN {_any_missing("event_time", "user_id", "revenue", "transaction_id")}
            THEN 'missing_value' END,
        CASE WHEN NOT {missing("event_time")} AND moment IS NULL THEN 'invalid_date' END,
        CASE WHEN NOT {missing("user_id")} AND {_BAD_USER} THEN 'invalid_user_id' END,
        CASE WHEN NOT {missing("revenue")} AND coalesce(amount, 0) <= 0 THEN 'invalid_revenue' END
    ], lambda r: r IS NOT NULL) AS failures, failures[1] AS reject_reason,
    amount >= 99999999.995 OR length(transaction_id) > 36 AS unfit
    FROM (SELECT *, date_trunc('second', {parse_time_sql("event_time")}) AS moment,
              {parse_number_sql("replace(revenue, 'PriceInUSD=', '')")} AS amount
          FROM raw_purchases)))"""

_JUDGED = f"""(SELECT 'loyalty' AS dataset, * FROM {JUDGED_LOYALTY}
    UNION ALL BY NAME SELECT 'purchases' AS dataset, * FROM {JUDGED_PURCHASES})"""

NEWLY_STAGED_LOYALTY = f"""(
SELECT row_id, run_id, landed_at, moment AS event_time, user_id, country,
    round(amount)::BIGINT AS total_lp_earned
FROM {JUDGED_LOYALTY} WHERE reject_reason IS NULL AND NOT unfit)"""

NEWLY_STAGED_PURCHASES = f"""(
SELECT row_id, run_id, moment AS event_time, user_id,
    round(amount, 2)::DECIMAL(10, 2) AS revenue, transaction_id
FROM {JUDGED_PURCHASES} WHERE reject_reason IS NULL AND is_first AND NOT unfit)"""

CLEAN_LOYALTY = f"""
SELECT row_id, moment AS event_time, user_id, country, amount AS total_lp_earned
FROM {JUDGED_LOYALTY} WHERE reject_reason IS NULL"""

CLEAN_PURCHASES = f"""
SELECT row_id, moment AS event_time, user_id, amount AS revenue, transaction_id
FROM {JUDGED_PURCHASES} WHERE reject_reason IS NULL AND is_first"""

LOYALTY_REJECTS = f"""
SELECT row_id, run_id, event_time, user_id, country, total_lp_earned, reject_reason
FROM {JUDGED_LOYALTY} WHERE reject_reason IS NOT NULL"""

PURCHASE_REJECTS = f"""
SELECT row_id, run_id, event_time, user_id, revenue, transaction_id, reject_reason
FROM {JUDGED_PURCHASES} WHERE reject_reason IS NOT NULL"""

SET_ASIDE_ROWS = f"""
SELECT dataset, row_id, run_id, event_time, user_id, country, total_lp_earned, revenue,
    transaction_id,
    CASE WHEN dataset = 'loyalty' THEN 'unfit_total_lp_earned'
        WHEN amount >= 99999999.995 THEN 'unfit_revenue'
        ELSE 'unfit_transaction_id' END AS reject_reason
FROM {_JUDGED} WHERE len(failures) = 0 AND is_first AND unfit"""

REJECT_HISTORY = f"""
SELECT dataset, run_id, reject_reason, count(*) AS rejected_rows,
    sum(count(*)) OVER (PARTITION BY dataset, reject_reason ORDER BY run_id)::BIGINT
        AS rejected_to_date
FROM {_JUDGED} WHERE reject_reason IS NOT NULL GROUP BY dataset, run_id, reject_reason"""

_REPAIRED = f"""(
SELECT row_id, reject_reason AS former_reason, event_time, total_lp_earned,
    trim(user_id, ' ' || chr(9) || chr(13) || chr(10)) AS user_id,
    translate(trim(country, ' ' || chr(9) || chr(13) || chr(10)),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS country
FROM ({LOYALTY_REJECTS}))"""

REPLAY_REPAIRED_REJECTS = f"""
SELECT row_id, former_reason, moment AS event_time, user_id, country, amount AS total_lp_earned
FROM {validated_loyalty_sql(_REPAIRED)} WHERE reject_reason IS NULL"""

RUN_ROW_BALANCE = f"""
SELECT dataset, run_id, count(*) AS input_rows,
    count(*) FILTER (reject_reason IS NULL AND is_first) AS clean_rows,
    count(reject_reason) AS rejected_rows,
    count(*) FILTER (reject_reason IS NULL AND NOT is_first) AS duplicate_rows,
    count(*) FILTER (reject_reason IS NULL AND is_first AND unfit) AS unfit_rows,
    count(reject_reason) / count(*) AS reject_rate
FROM {_JUDGED} GROUP BY ALL"""

RUN_QUALITY_ALERTS = f"""
SELECT dataset, run_id, input_rows, median(input_rows) OVER earlier AS usual_rows, reject_rate,
    median(reject_rate) OVER earlier AS usual_reject_rate,
    list_filter([
        if(input_rows < least(usual_rows / 1.5, usual_rows - 3 * sqrt(usual_rows))
            OR input_rows = 0 AND sum(input_rows) OVER (PARTITION BY dataset ORDER BY run_id) > 0,
            'too_few_rows', NULL),
        if(usual_rows < least(input_rows / 1.5, input_rows - 3 * sqrt(input_rows)),
            'too_many_rows', NULL),
        if(input_rows * usual_reject_rate
            < least(rejected_rows / 1.5, rejected_rows - 3 * sqrt(rejected_rows)),
            'many_rejects', NULL)
    ], lambda alert: alert IS NOT NULL) AS alerts
FROM (
    WITH balance AS ({RUN_ROW_BALANCE})
    SELECT dataset, run_id, coalesce(input_rows, 0) AS input_rows, rejected_rows, reject_rate
    FROM (SELECT DISTINCT run_id, unnest(['loyalty', 'purchases']) AS dataset FROM balance)
    LEFT JOIN balance USING (dataset, run_id))
WINDOW earlier AS (PARTITION BY dataset ORDER BY run_id ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
"""

RULE_FAILURE_OVERLAP = f"""
SELECT dataset, if(len(failures) = 0, 'none', array_to_string(failures, ',')) AS failed_rules,
    count(*) AS row_count, min(row_id) AS first_row_id
FROM {_JUDGED} GROUP BY ALL"""

CUSTOM_COLUMN_CHECKS = f"""
WITH loyalty AS {JUDGED_LOYALTY}, checks (run_id, column_name, name, text, passes) AS (
    SELECT run_id, 'event_time', 'is_whole_hour', event_time, moment = date_trunc('hour', moment)
    FROM loyalty UNION ALL
    SELECT run_id, 'user_id', 'is_ascii_alnum', user_id, user_id SIMILAR TO '[A-Za-z0-9]+'
    FROM loyalty UNION ALL
    SELECT run_id, 'country', 'is_two_capitals', country, country SIMILAR TO '[A-Z][A-Z]'
    FROM loyalty UNION ALL
    SELECT run_id, 'total_lp_earned', 'is_whole_number', total_lp_earned, amount % 1 = 0
    FROM loyalty)
SELECT run_id, column_name,
    'Column ''' || column_name || ''' has incorrect data type. Expected ' || name || '.' AS error,
    count(*) AS checked_values, count(*) FILTER (passes IS NOT TRUE) AS failed_values
FROM checks WHERE NOT {missing("text")} GROUP BY ALL HAVING failed_values > 0"""


def _column_profile(dataset: str, column: str) -> str:
    non_missing = (
        f"(SELECT {column} AS v FROM raw_{dataset} WHERE NOT {missing(column)})"
    )
    top_value = f"(SELECT v, count(*) AS n FROM {non_missing} GROUP BY v ORDER BY n DESC, v LIMIT 1)"
    return f"""
    SELECT '{dataset}' AS dataset, '{column}' AS column_name, count(*) AS row_count,
        count(*) FILTER ({column} IS NULL) AS null_values,
        count(*) FILTER {missing(column)} AS missing_values,
        (SELECT count(DISTINCT v) FROM {non_missing}) AS distinct_values,
        (SELECT min(length(v)) FROM {non_missing})::INT AS min_length,
        (SELECT max(length(v)) FROM {non_missing})::INT AS max_length,
        (SELECT v FROM {top_value}) AS top_value, (SELECT n FROM {top_value}) AS top_count
    FROM raw_{dataset}"""


RAW_COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile(dataset, column)
    for dataset, dataset_columns in (
        ("loyalty", ("country", "total_lp_earned")),
        ("purchases", ("revenue", "transaction_id")),
    )
    for column in ("event_time", "user_id", *dataset_columns)
)

ARRIVAL_DELAY = f"""
WITH delays AS (
    SELECT dataset, run_id,
        date_diff('second', date_trunc('second', moment), date_trunc('second', landed_at)) AS delay
    FROM {_JUDGED} WHERE moment IS NOT NULL)
SELECT dataset, run_id, count(*) AS timed_rows, count(*) FILTER (delay < 0) AS future_rows,
    count(*) FILTER (delay > 72 * 3600) AS late_rows,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
    list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_delay,
    max(delay) AS max_delay
FROM delays GROUP BY ALL"""
