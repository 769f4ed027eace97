"""Erase user data from every store that contains it."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointledger.functions.parsing import is_missing
from pointledger.functions.times import time_literal
from pointledger.operators.frames import create_local_df, union_by_name
from pointledger.plans.summaries import hourly_daily_summary
from pointledger.session import concurrently, materialize
from pointledger.sinks.erasable import ErasableTable
from pointledger.sinks.lake import Lake, OutputRoot
from pointledger.sources.csv_text import data_records, remove_records
from pointledger.sources.tables import read_csv_files, read_staged, read_table

Users = DataFrame | list[str] | str | None

_FILES = "landing_files"
_TABLES = (_FILES, "raw_loyalty", "raw_purchases", "staged_loyalty", "staged_purchases")
_PROOF = """store string, rows_before bigint, rows_erased bigint, rows_after bigint,
    users_found bigint"""


def erase_users(
    spark: SparkSession,
    data_dir: str,
    output_root: OutputRoot = None,
    users: Users = None,
    idle_since: date = date(2024, 2, 26),
) -> DataFrame:
    """Erase users from the landing, raw, staging and summary stores, and return audit counts.

    The stores are under `stores/`. The first call for an output root copies them from `data_dir`,
    which is never modified; later calls erase from the stored copies. `users` is a list of ids, a
    DataFrame with a `user_id` column, or the path to a text file with one id per line. It defaults
    to all users with no staged rows on or after `idle_since`. Whitespace around ids is ignored.

    Any store that contains a listed user is fully rewritten, so batch requests where possible.
    """
    stores_dir = Lake(spark, output_root).path("stores")
    sources = {name: read_table(spark, data_dir, name) for name in _TABLES}
    sources["summary"] = hourly_daily_summary(spark, data_dir)
    listed = _materialize_user_ids(
        spark,
        _find_inactive_users(spark, data_dir, idle_since) if users is None else users,
    )

    def erase_from_store(name: str) -> tuple:
        store = ErasableTable(spark, stores_dir, name, sources[name].schema)
        store.open(sources[name])
        if name == _FILES:
            return _erase_and_audit(
                store, _records, lambda: _erase_csv_records(store, listed)
            )
        return _erase_and_audit(
            store, ErasableTable.read, lambda: _erase_rows(store, listed)
        )

    with concurrently(spark) as submit:
        futures = [submit(erase_from_store, name) for name in sources]
    return create_local_df(spark, [future.result() for future in futures], _PROOF)


def _trim_user_id(user_id: Column | str) -> Column:
    return F.btrim(user_id, F.lit(" \t\r\n"))


def _find_inactive_users(spark: SparkSession, data_dir: str, since: date) -> DataFrame:
    by_user = union_by_name(read_staged(spark, data_dir)).groupBy(
        _trim_user_id("user_id").alias("user_id")
    )
    return by_user.agg(F.max("event_time").alias("last")).filter(
        F.col("last") < time_literal(since)
    )


def _materialize_user_ids(spark: SparkSession, users: Users) -> DataFrame:
    """Materialize distinct `listed_id` values so Spark can pick a join strategy by their size."""
    if isinstance(users, str):
        users = spark.read.text(users).toDF("user_id")
    elif not isinstance(users, DataFrame):
        users = create_local_df(spark, zip(users), "user_id string")
    ids = users.select(_trim_user_id("user_id").alias("listed_id"))
    return materialize(ids.filter(~is_missing(F.col("listed_id"))).distinct())


def _erase_and_audit(
    store: ErasableTable,
    read_rows: Callable[[ErasableTable], DataFrame],
    erase: Callable[[], int],
) -> tuple:
    """Run `erase` and return the store's audit row. Both row counts are read from storage."""
    rows_before = read_rows(store).count()
    users_found = erase()
    rows_after = read_rows(store).count()
    return store.name, rows_before, rows_before - rows_after, rows_after, users_found


def _erase_rows(store: ErasableTable, listed: DataFrame) -> int:
    """Erase the rows of listed users and return the number of distinct users found."""
    df = store.read()
    user_id = _trim_user_id("user_id")
    stored_ids = df.select(user_id.alias("listed_id")).distinct()
    if users_found := stored_ids.join(listed, "listed_id", "left_semi").count():
        store.rewrite(df.join(listed, user_id == F.col("listed_id"), "left_anti"))
    return users_found


def _records(store: ErasableTable) -> DataFrame:
    return data_records(read_csv_files(store.spark, store.folder, store.name))


def _erase_csv_records(store: ErasableTable, listed: DataFrame) -> int:
    """Erase the CSV records of listed users and return the number of distinct users found.

    Ids are matched against every field because headers may be incorrect.
    """
    fields = _records(store).select(
        "file_id", "record_no", F.explode("fields").alias("field")
    )
    matches = materialize(
        fields.join(listed, _trim_user_id("field") == F.col("listed_id")).drop("field")
    )
    if users_found := matches.select("listed_id").distinct().count():
        to_erase = matches.groupBy("file_id").agg(
            F.collect_set("record_no").alias("erased")
        )
        store.rewrite(
            remove_records(store.read().join(to_erase, "file_id", "left"), "erased")
        )
    return users_found
