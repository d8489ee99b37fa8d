"""Numeric expressions: half-away-from-zero rounding, money and rates.

Rates and means are rounded the way the dashboard reports them: the double is
multiplied by 100 in double precision, rounded half away from zero to a whole
number and divided by 100. Rounding the double directly to two places would
disagree on values such as 23 / 4000 * 100 = 0.575, whose product by 100 is
57.49999999999999.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
MONEY_SUM = "decimal(20,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(c: Column | str) -> Column:
    """Round a number to two places, half away from zero, as a double."""
    return F.round(_col(c).cast("double") * F.lit(100.0), 0) / F.lit(100.0)


def to_money(c: Column | str) -> Column:
    """Fix a double measure to ``decimal(10,2)``.

    The double is multiplied by 100, rounded half away from zero to whole cents
    and divided by 100, so 0.285 gives 0.28 and 2.675 gives 2.68. NaN, infinity
    and values outside ``decimal(10,2)`` stop the job instead of turning into
    NULL or a wrong number.
    """
    x = _col(c).cast("double")
    cents = F.round(x * F.lit(100.0), 0)
    exact = (cents.cast("decimal(38,0)") / F.lit(100)).cast(MONEY)
    # Checked here rather than left to ANSI casts, so the rule holds in any session.
    bad = F.isnan(x) | (F.abs(x) == F.lit(float("inf"))) | (F.abs(cents) >= F.lit(1e10))
    return F.when(bad, F.raise_error(F.lit("value cannot become decimal(10,2) money"))).otherwise(exact)


def text_to_money(c: Column | str) -> Column:
    """Fix a decimal number written as text to ``decimal(10,2)``, rounding half away from zero exactly.

    Text carries its decimal digits, so ``"1.005"`` gives 1.01 (the double
    nearest 1.005 would give 1.00).
    """
    return F.round(_col(c).cast("decimal(38,18)"), 2).cast(MONEY)


def to_int(c: Column | str) -> Column:
    """Strict integer cast; text that is not a number fails under ANSI mode."""
    return _col(c).cast("int")


def rate_pct(part: Column, whole: Column) -> Column:
    """``round2(part * 100.0 / whole)`` with the quotient computed as a double.

    NULL when ``whole`` is 0 or NULL.
    """
    return round2(part.cast("double") * F.lit(100.0) / F.when(whole != 0, whole.cast("double")))
