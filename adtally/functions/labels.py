"""Display formatting for KPIs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_count(count: Column) -> Column:
    """Format a count with thousands separators, e.g. ``1,234``."""
    return F.format_number(count, 0)


def format_dollars(amount: Column) -> Column:
    """Format a dollar amount, e.g. ``$1,234.50`` or ``$-3.00``."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def format_percent(percent: Column) -> Column:
    """Format a percentage, e.g. ``33.33%``, preserving nulls."""
    return F.concat(percent.cast("string"), F.lit("%"))


def format_share(part: Column, total: Column) -> Column:
    """Format ``part`` as a percentage of ``total`` to one decimal, or ``0`` if ``total`` is zero.

    The double's exact value is rounded half to even: 1 of 16 is 6.2 and 3 of 2,000 is 0.1.
    Spark's ``round`` gets the first case wrong and ``bround`` the second.
    """
    return F.when(total != 0, F.format_number(part / total * 100, 1)).otherwise("0")
