"""Exact means and percentages, rounded half-up to two decimal places.

Floating-point sums depend on row order, and a mean such as 50.015 is not representable as a double, so
``round(avg(x), 2)`` can move a student across a threshold between runs. These functions sum integers
or decimals and divide once, so the result is deterministic regardless of partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Recover the score's original decimal value, with enough precision to sum 10^14 scores without overflow.
_DECIMAL_SCORE_SQL = "cast({} AS decimal(21,15))"
_HUNDREDTHS_SQL = "cast(rint(({}) * 100) AS bigint)"


def exact_sum(score: str) -> Column:
    """Sum scores using exact decimal arithmetic."""
    return F.expr(f"sum({_DECIMAL_SCORE_SQL.format(score)})")


def to_hundredths(value: str) -> Column:
    """Convert a value with at most two decimal places to an integer number of hundredths."""
    return F.expr(_HUNDREDTHS_SQL.format(value))


def rounded_quotient(total_hundredths: str, count: str) -> Column:
    """Divide a non-negative exact total, given in hundredths, by a count. Return null if the count is 0."""
    return F.expr(
        f"CASE WHEN ({count}) > 0 THEN (({total_hundredths}) * 2 + ({count})) div (({count}) * 2) / 100 END"
    )


def rounded_score(score: str, where: str = "true") -> Column:
    """Average scores with any number of decimal places over the rows matching ``where``."""
    decimal_score = f"CASE WHEN {where} THEN {_DECIMAL_SCORE_SQL.format(score)} END"
    return rounded_quotient(
        f"sum({decimal_score}) * 100", f"count(CASE WHEN {where} THEN {score} END)"
    )


def rounded_mean(value: str, where: str = "true") -> Column:
    """Average values with at most two decimal places over the rows matching ``where``."""
    hundredths = f"CASE WHEN {where} THEN {_HUNDREDTHS_SQL.format(value)} END"
    return rounded_quotient(f"sum({hundredths})", f"count({hundredths})")


def rounded_percentage(numerator: str, denominator: str) -> Column:
    """Return the ratio of two counts as a percentage, or null if the denominator is 0."""
    return rounded_quotient(f"({numerator}) * 10000", denominator)
