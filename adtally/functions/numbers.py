"""Exact arithmetic. Money and rates are decimals and are rounded once, half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.schemas import AMOUNT, CENTS, PRICE


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide to four decimal places, returning null if ``denominator`` is zero."""
    return F.try_divide(numerator.cast(AMOUNT), denominator.cast(AMOUNT)).cast(AMOUNT)


def mean_price(total: Column, count: Column) -> Column:
    """Compute a mean to four decimal places. Avoids ``avg``, which rounds to eight places first."""
    return F.try_divide(total.cast(AMOUNT), count).cast(PRICE)


def round_to_cents(amount: Column) -> Column:
    """Round an amount to two decimal places."""
    return amount.cast(CENTS)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact for all 64-bit values."""
    return F.call_function("div", dividend, F.lit(divisor))


def single_bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` modulo 64 set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )


def log_scale_bucket(value: Column, per_doubling: int, unit: float = 1.0) -> Column:
    """Return the bucket of a finite ``value`` on a symmetric log scale, scaled by ``unit``.

    Bucket indices are non-decreasing in ``value``, and there are at most a few thousand of them
    for any value range, so they can serve as histogram buckets without scanning the data first.
    """
    doublings = F.log2(F.abs(value.cast("double")) + unit) - F.log2(F.lit(unit))
    return (F.signum(value) * F.ceil(doublings * per_doubling)).cast("int")
