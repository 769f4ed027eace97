"""Monetary totals, averages and rounding. Decimals keep results independent of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

PRICE = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(38, 2)

_WIDE_INTEGER = DecimalType(38, 0)
_PARTS_PER_CENT = 10**16


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a group, returning 0 if it has no non-null values."""
    return coalesce_zero(F.sum(value))


def as_money(amount: Column | str) -> Column:
    """Cast an amount to the decimal type of published totals, replacing null with 0."""
    return coalesce_zero(amount).cast(MONEY_TOTAL)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def mean_price(revenue: Column, purchase_count: Column) -> Column:
    """Return revenue per purchase rounded to cents (HALF_UP), or 0 if there are no purchases.

    Dividing a decimal(38,2) would round to six places before rounding to cents. Casting to a lower
    precision gives the quotient a scale of 14, which avoids double-rounding errors.
    """
    quotient = revenue.cast(DecimalType(26, 2)) / purchase_count
    return F.when(purchase_count > 0, F.round(quotient, 2)).otherwise(0).cast(PRICE)


def split_cents(amount: Column) -> tuple[Column, Column]:
    """Split a non-negative decimal of scale 18 into whole cents and a remainder in 10^-16 cents.

    Unlike a decimal(38,18), both parts can be summed and multiplied without precision loss.
    """
    fraction = (amount % 1).cast(DecimalType(18, 18))
    subcents = (fraction * F.lit(10**18).cast(DecimalType(19, 0))).cast("bigint")
    cents = F.floor(amount) * 100 + F.call_function(
        "div", subcents, F.lit(_PARTS_PER_CENT)
    )
    return cents.cast(_WIDE_INTEGER), (subcents % _PARTS_PER_CENT).cast(_WIDE_INTEGER)


def join_cents(cents: Column, subcents: Column, divisor: Column | int = 1) -> Column:
    """Combine summed `split_cents` parts, divide by `divisor` and round once to cents (HALF_EVEN)."""
    divisor = F.lit(divisor).cast(DecimalType(20, 0))
    scaled_divisor = divisor * _PARTS_PER_CENT
    carry_cents = cents % divisor
    total_subcents = carry_cents * _PARTS_PER_CENT + subcents
    remainder = total_subcents % scaled_divisor
    quotient = (
        (cents - carry_cents) / divisor + (total_subcents - remainder) / scaled_divisor
    ).cast(DecimalType(32, 0))
    # Map the remainder to 0.25, 0.5 or 0.75: rounding only depends on how it compares to half a cent.
    fraction = (F.signum(remainder * 2 - scaled_divisor) / 4 + 0.5).cast(
        DecimalType(2, 2)
    )
    rounded = (F.bround(quotient + fraction) / 100).cast("double")
    use_fast_path = (divisor == 1) & (subcents == 0) & (cents < 2**53)
    return F.when(use_fast_path, cents.cast("double") / 100).otherwise(rounded)
