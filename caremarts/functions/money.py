"""Exact arithmetic on monetary amounts. Sums use decimals, so they do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from caremarts.schemas import DERIVED_AMOUNT, TOTAL

# Maps each claim amount column to its total column in the reports.
CLAIM_TOTALS = {
    "billed_amount": "total_billed",
    "allowed_amount": "total_allowed",
    "paid_amount": "total_paid",
}


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(TOTAL)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with zero and cast to ``TOTAL``."""
    return coalesce(amount, lit(0)).cast(TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning zero if there are none."""
    return coalesce_zero(F.sum(amount))


def apply_rate(amount: Column, rate: Column) -> Column:
    """Multiply ``amount`` by ``rate`` and round to the cent, with ties away from zero."""
    return F.round(amount * rate, 2).cast(DERIVED_AMOUNT)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null if the denominator is zero or null."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
