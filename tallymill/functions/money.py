"""Exact decimal arithmetic for monetary amounts.

Floating-point sums depend on row order, which changes with every shuffle and retry. That could
move a spender across a tier boundary or change which app leads a track. Amounts are therefore
summed as decimals and cast back to doubles only for storage or display.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import DecimalType

TOKEN_DECIMAL = DecimalType(38, 5)
# One digit below the maximum precision, so that adding two payouts does not reduce the scale.
PAYOUT_DECIMAL = DecimalType(37, 15)
MAX_PAYOUT = 10.0 ** (PAYOUT_DECIMAL.precision - PAYOUT_DECIMAL.scale)
MILLIONTHS_DECIMAL = DecimalType(38, 6)
CENTS_DECIMAL = DecimalType(38, 2)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls in `value` with 0."""
    return coalesce(value, lit(0))


def tokens(value: Column | str) -> Column:
    """Cast an amount or balance to the ledger's five-place decimal type, preserving nulls."""
    return _to_column(value).cast(TOKEN_DECIMAL)


def token_amount() -> Column:
    """Return a transfer's `amount` as a decimal, treating null as 0."""
    return tokens(zero_if_null("amount"))


def token_sum(condition: Column | None = None) -> Column:
    """Return the exact sum of `amount` over transfers matching `condition`, or 0 if none match."""
    amount = tokens("amount")
    return zero_if_null(F.sum(amount if condition is None else when(condition, amount)))


def overflow_safe_token_sum() -> Column:
    """Return `token_sum` as a double. Only amounts that risk overflow are summed as doubles."""
    is_oversized = F.abs("amount") >= MAX_PAYOUT
    oversized_sum = zero_if_null(F.sum(when(is_oversized, col("amount"))))
    return token_sum(~is_oversized).cast("double") + oversized_sum


def payout(value: Column | str) -> Column:
    """Cast an unrounded payout to a decimal so that sums are independent of row order."""
    return _to_column(value).cast(PAYOUT_DECIMAL)


def payout_sum(value: Column | str) -> Column:
    """Return the order-independent sum of unrounded payouts as a double."""
    return F.sum(payout(value)).cast("double")


def round_to_millionths(value: Column | str) -> Column:
    """Round half up to six places to remove floating-point error before ranking or rounding."""
    return _to_column(value).cast(MILLIONTHS_DECIMAL)


def round_to_cents(value: Column | str) -> Column:
    """Round half up to six places and then to two, so that the double 2.675 becomes 2.68."""
    return round_to_millionths(value).cast(CENTS_DECIMAL)


def cast_amounts_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal token and payout columns to doubles. Columns rounded to cents stay decimal."""
    decimal_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DecimalType)
        and field.dataType.scale > CENTS_DECIMAL.scale
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
