"""DuckDB SQL reference implementation of the rebuild from raw rows, used by the tests."""

from pointledger.plans.quality_sql import NEWLY_STAGED_LOYALTY, NEWLY_STAGED_PURCHASES
from pointledger.plans.summaries_sql import build_summary_sql

RAW_ROWS_TO_SUMMARY = build_summary_sql(NEWLY_STAGED_LOYALTY, NEWLY_STAGED_PURCHASES)
