"""Exact dollar totals and the ratios between them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(38,2)"


def as_total(amount: Column | str) -> Column:
    """Cast a sum to the full-precision decimal type used in reports, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str = "amount_usd", where: Column | None = None) -> Column:
    """Sum the non-null amounts of rows matching ``where``, returning 0 if there are none."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return as_total(F.sum(amount if where is None else F.when(where, amount)))


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two columns as doubles, returning null if the denominator is 0."""
    return F.try_divide(
        F.col(numerator).cast("double"), F.col(denominator).cast("double")
    )
