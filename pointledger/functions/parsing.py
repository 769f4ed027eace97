"""Parse raw strings into nulls, timestamps and numbers.

Spark's casts accept values that are invalid in source data (`2024`, zone offsets, non-ASCII
digits), so strings are validated against a regex first. Invalid input yields null, never an error.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Null markers used by spreadsheet and CSV exports.
MISSING_TEXTS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Prefix that the store adds to prices.
PRICE_TAG = "PriceInUSD="

EXACT_NUMBER = DecimalType(38, 18)

_TIME_OF_DAY = r"(?:[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?)?"
# Valid days: 1 to 28 in any month, 29 and 30 except in February, and 31 in 31-day months.
_MONTH_DAY = (
    r"(?:(?:0[1-9]|1[012]){0}(?:0[1-9]|1\d|2[0-8])"
    r"|(?:0[13-9]|1[012]){0}(?:29|30)"
    r"|(?:0[13578]|1[02]){0}31)"
)
_YEAR = r"(?!0000)\d{4}"
_MULTIPLE_OF_FOUR = r"(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = rf"(?:\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)"
_ISO_DATE = f"{_YEAR}-{_MONTH_DAY.format('-')}|{_LEAP_YEAR}-02-29"
_US_DATE = f"{_MONTH_DAY.format('/')}/{_YEAR}|02/29/{_LEAP_YEAR}"
_TIME = rf"^ *(?:{_ISO_DATE}|{_US_DATE}){_TIME_OF_DAY} *\z"

_DIGITS = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_NUMBER = _DIGITS + r" *\z"
_SCIENTIFIC_NUMBER = _DIGITS + r"[eE][+-]?0*\d{1,4} *\z"
# Matches zero with any exponent, or an exponent of -10000 or less, which would take minutes to cast.
_SCIENTIFIC_ZERO = (
    _DIGITS + r"[eE]-0*+\d{5,} *\z|^ *[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?\d+ *\z"
)


def is_missing(text: Column, missing_texts: tuple[str, ...] = MISSING_TEXTS) -> Column:
    """Check whether `text` is null or exactly matches a null marker. A single space is not missing."""
    return text.isNull() | text.isin(*missing_texts)


def null_if_missing(
    text: Column, missing_texts: tuple[str, ...] = MISSING_TEXTS
) -> Column:
    return F.when(~is_missing(text, missing_texts), text)


def parse_time(text: Column, more_formats: Sequence[str] = ()) -> Column:
    """Parse `yyyy-MM-dd` or `MM/dd/yyyy`, with an optional time of day, as `timestamp_ntz`.

    `more_formats` are fallback Spark datetime patterns, tried in order on any other input.
    """
    standard_ts = F.when(is_time(text), cast_time(text))
    return F.coalesce(
        standard_ts, *(_parse_with_format(text, pattern) for pattern in more_formats)
    )


def cast_time(text: Column) -> Column:
    """Cast a string already known to be in a standard `parse_time` format to `timestamp_ntz`."""
    iso_text = F.regexp_replace(text, r"(\d\d)/(\d\d)/(\d{4})", "$3-$1-$2")
    return (
        F.when(text.contains("/"), iso_text).otherwise(text).try_cast("timestamp_ntz")
    )


def is_time(text: Column, more_formats: Sequence[str] = ()) -> Column:
    """Check whether `parse_time` would succeed, at half the cost. Null input yields null."""
    is_valid = text.rlike(_TIME)
    for pattern in more_formats:
        is_valid |= _parse_with_format(text, pattern).isNotNull()
    return is_valid


def parse_number(text: Column) -> Column:
    """Parse plain or scientific notation as a decimal with scale 18 and magnitude below 10^20."""
    numeric_text = (
        F.when(text.rlike(_PLAIN_NUMBER), text)
        .when(text.rlike(_SCIENTIFIC_ZERO), "0")
        .when(text.rlike(_SCIENTIFIC_NUMBER), text)
    )
    return numeric_text.try_cast(EXACT_NUMBER)


def parse_price(text: Column, tag: str = PRICE_TAG) -> Column:
    """Parse a price after removing all occurrences of `tag`. Untagged prices are accepted."""
    return parse_number(F.replace(text, F.lit(tag), F.lit("")))


def _parse_with_format(text: Column, pattern: str) -> Column:
    """Parse as UTC and convert to `timestamp_ntz`, since Spark's lenient parser is timezone-aware."""
    utc_ts = F.try_to_timestamp(
        F.concat(F.trim(text), F.lit(" Z")), F.lit(f"{pattern} X")
    )
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(
        secs=F.unix_micros(utc_ts).cast("decimal(18,0)") / 1_000_000
    )
