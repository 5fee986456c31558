"""Exact decimal arithmetic. Monetary amounts are never converted to floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    try_divide,
    when,
)

WIDE_AMOUNT_TYPE = "decimal(38,0)"
CONVERTED_AMOUNT_TYPE = "decimal(38,3)"
MART_MEASURE_TYPE = "decimal(17,3)"


def widen_to_decimal(amount_column: str = "amount") -> Column:
    """Cast a bigint column to decimal to avoid integer overflow in sums, differences and negation."""
    return col(amount_column).cast("decimal(19,0)")


def convert_amount(amount_column: str, rate_column: str) -> Column:
    """Multiply a payment amount by an exchange rate."""
    return (widen_to_decimal(amount_column) * col(rate_column)).cast("decimal(26,3)")


def fit(value: Column, dtype: str) -> Column:
    """Cast ``value`` to ``dtype``, failing the job on overflow or an invalid cast regardless of ANSI mode."""
    error_message = concat(value.cast("string"), lit(f" does not fit {dtype}"))
    return when(
        value.isNotNull(), coalesce(value.try_cast(dtype), raise_error(error_message))
    )


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts, rounding half up to three decimal places: 323 / 80 gives 4.038."""
    return fit(
        F.round(numerator.cast("decimal(19,0)") / denominator.cast("decimal(19,0)"), 3),
        MART_MEASURE_TYPE,
    )


def share(part: Column, total: Column) -> Column:
    """Return ``part / total`` as an unrounded double, or null if ``total`` is 0."""
    return try_divide(part.cast("double"), total.cast("double"))
