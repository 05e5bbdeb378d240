"""Business rules shared by several jobs, each defined once as a predicate on a payment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.keys import UNKNOWN_RECIPIENT

# Nature-of-payment values that represent speaking and consulting in the source data.
HIGH_SCRUTINY_NATURES = (
    "Consulting Fee",
    "Honoraria",
    "Compensation for services other than consulting, including serving as faculty or as a speaker at a venue other than a continuing education program",
    "Compensation for serving as faculty or as a speaker for a non-accredited and noncertified continuing education program",
)

ROUND_AMOUNT_USD = 100


def null_as_false(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def is_deletion(change_type: Column | str = "change_type") -> Column:
    """Check whether the record is a delete marker for its id. Ignores case but does not trim whitespace."""
    return F.upper(change_type).eqNullSafe("DELETE")


def is_high_scrutiny(nature_col: str = "nature_of_payment") -> Column:
    """Check whether the payment is for speaking or consulting."""
    return F.col(nature_col).isNotNull() & F.col(nature_col).isin(
        *HIGH_SCRUTINY_NATURES
    )


def has_known_recipient() -> Column:
    """Check whether the payment has an identified recipient."""
    return F.col("recipient_key") != UNKNOWN_RECIPIENT


def has_positive_amount() -> Column:
    """Check whether the amount is positive, which excludes refunds and zero-value records."""
    return F.col("amount_usd") > 0


def is_round_amount() -> Column:
    """Check whether the amount is a positive multiple of $100."""
    return null_as_false(
        has_positive_amount() & (F.col("amount_usd") % ROUND_AMOUNT_USD == 0)
    )


def is_month_end(date_col: str = "payment_date") -> Column:
    """Check whether the date is the last day of its month."""
    return null_as_false(F.last_day(date_col) == F.col(date_col))
