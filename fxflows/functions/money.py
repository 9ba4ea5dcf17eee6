"""Exact money arithmetic on decimal columns.

Amounts are ``decimal(18,2)`` and rates ``decimal(18,9)``.  Every measure is
computed in decimal and only turned into a double at the end, so means are
exact before rounding and halves round away from zero (Spark's ``round`` on a
decimal is HALF_UP).  Constants are passed as ``Decimal`` literals: a Python
float would turn the column into a double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def dec(value: Decimal | int | str) -> Column:
    """Decimal literal."""
    return F.lit(Decimal(str(value)))


def margin(fee: Column, amount: Column, benchmark: Decimal) -> Column:
    """fee - amount x benchmark: what is charged above a benchmark fee rate."""
    return (fee - amount * dec(benchmark)).cast("decimal(23,4)")


def net_amount(amount: Column, fee: Column) -> Column:
    """Amount that is converted once the fee is taken."""
    return (amount - fee).cast("decimal(19,2)")


def fee_pct(fee: Column, amount: Column) -> Column:
    """fee / amount x 100 as an exact decimal; NULL when the amount is 0."""
    return F.try_divide(fee * dec(100), amount).cast("decimal(38,16)")


def received_amount(net: Column, rate: Column, peg: Decimal) -> Column:
    """Net francs converted through the euro: net / peg x rate.

    The product is taken first so no digits are lost before the division.
    """
    return F.try_divide(net * rate, dec(peg))


def per_unit(rate: Column, unit: int, peg: Decimal) -> Column:
    """What ``unit`` francs net deliver at ``rate``: rate x unit / peg.

    This is received_amount / net_amount x unit with the net amount cancelled,
    so it is exact whatever the amount sent.
    """
    return F.try_divide(rate * dec(unit), dec(peg)).cast("decimal(36,16)")


def exact_mean(col: Column) -> Column:
    """Mean of the non-NULL values as a decimal quotient (NULL if none)."""
    return mean_of(F.sum(col), F.count(col))


def mean_of(total: Column, count: Column) -> Column:
    """total / count as a decimal quotient; NULL when count is 0 or NULL.

    The count is taken as decimal(13,0) (up to ten trillion rows) so that the
    quotient keeps at least 16 decimals for sums of up to 22 integer digits.
    """
    return F.try_divide(total, count.cast("decimal(13,0)"))


def rounded(col: Column, digits: int) -> Column:
    """Round half away from zero, then expose as a double."""
    return F.round(col, digits).cast("double")


def rounded_ratio(part: Column, whole: Column, digits: int = 0) -> Column:
    """part / whole rounded once, half away from zero; NULL on a zero or NULL
    divisor.

    The last digit is decided by whole-number division, so no digit of the
    quotient is lost before rounding, however large both numbers are.
    """
    above, below = F.abs(part).cast("decimal(34,9)"), F.nullif(F.abs(whole), F.lit(0)).cast("decimal(34,9)")
    units = F.call_function("div", above * dec(2 * 10**digits) + below, below * dec(2))
    sign = F.signum(part.cast("double")) * F.signum(whole.cast("double"))
    return (units.cast("double") / F.lit(float(10**digits))) * sign


def ratio_pct(part: Column, whole: Column, digits: int) -> Column:
    """part / whole x 100, rounded once."""
    return rounded_ratio(part * dec(100), whole, digits)


def spread_pct(low: Column, high: Column, digits: int) -> Column:
    """(high - low) / low x 100, rounded once; NULL if low is 0."""
    return ratio_pct(high - low, low, digits)
