"""Date and time arithmetic on `timestamp_ntz` columns.

`date_trunc` and `timestampdiff` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These functions avoid that: every day has 24 hours.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_HOUR = timedelta(hours=1)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def time_literal(value: date) -> Column:
    """Create a `timestamp_ntz` literal. A date without a time is treated as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_day(ts: Column | str) -> Column:
    return _to_column(ts).cast("date")


def week_start_date(ts: Column | str) -> Column:
    """Return the Monday of the week containing `ts`."""
    return F.date_sub(to_day(ts), F.weekday(to_day(ts)))


def floor_hour(ts: Column | str) -> Column:
    return to_day(ts).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))


def floor_second(ts: Column | str) -> Column:
    time_of_day = F.make_dt_interval(
        hours=F.hour(ts), mins=F.minute(ts), secs=F.second(ts)
    )
    return to_day(ts).cast("timestamp_ntz") + time_of_day


def hours_since_epoch(ts: Column | str) -> Column:
    """Return whole hours since the Unix epoch, for window frames measured in hours."""
    return F.unix_date(to_day(ts)) * 24 + F.hour(ts)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (_to_column(end) - _to_column(start)).cast("bigint")
