"""Rounding functions for the published tables. All of them round half to even.

They differ in how they detect a tie. Spark's ``round`` and ``bround`` use the shortest decimal
representation of a double, which matches none of these rules, so neither is used for them.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Doubles of this magnitude or greater have no fractional part.
_INTEGRAL_DOUBLE_THRESHOLD = f"{2**52}D"


def _unscale(value: str, scaled_sql: str, scale: int) -> Column:
    """Return ``scaled_sql / scale`` without negative zero, or ``value`` if it is too large to have a fraction.

    ``scaled_sql`` refers to the value as ``v``. Binding it with ``transform`` evaluates it once, and keeps
    codegen from exceeding the JVM method size limit when a row has many rounded columns.
    """
    return expr(
        f"transform(array({value}), v -> if(abs(v) < {_INTEGRAL_DOUBLE_THRESHOLD}, {scaled_sql} / {scale} + 0D, v))[0]"
    )


def round_scaled(value: str, places: int) -> Column:
    """Scale the double, round it and scale it back, so 0.025 rounds to 0.02."""
    scale = 10**places
    return _unscale(value, f"rint(v * {scale})", scale)


def round_exact(value: str, places: int) -> Column:
    """Round using the exact binary value, so 0.025, whose double is slightly larger, rounds to 0.03.

    Scaling error only matters when the product is an exact tie. Splitting the value into its leading
    24 bits and the remainder makes both partial products exact, which determines whether the true
    product is above or below the tie.
    """
    scale = 10**places
    scaling_error = (
        f"(double(float(v)) * {scale} - v * {scale}) + (v - double(float(v))) * {scale}"
    )
    tie_correction = f"if(abs(v * {scale}) % 1 = 0.5D, signum({scaling_error}) / 2, 0D)"
    return _unscale(value, f"rint(v * {scale} + {tie_correction})", scale)


def stable_mean(total: str, count: str) -> Column:
    """Compute a mean from a sum and a count. Return null if the count is 0.

    Floating-point error in a sum depends on the order of addition and could change how a tie is
    rounded. Rounding that error away first keeps reruns and merged loads consistent.
    """
    return expr(f"try_divide(round({total}, 9), {count})")


def round_ratio(numerator: str, denominator: str, places: int) -> Column:
    """Round the exact quotient of two integers. Return null if the denominator is 0."""
    scale = 10**places
    return expr(
        f"rint(try_divide(double({numerator}) * {scale}, {denominator})) / {scale} + 0D"
    )


def format_two_decimals(value: str) -> Column:
    """Format an already rounded double with exactly two decimal places and no negative zero."""
    return expr(
        f"""CASE WHEN abs({value}) < 1e15 THEN string(CAST({value} AS decimal(18, 2)))
                 WHEN {value} IS NOT NULL THEN format_string('%.2f', {value}) END"""
    )
