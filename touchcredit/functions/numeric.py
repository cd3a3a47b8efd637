"""Exact decimal arithmetic for money and ratios.

Money stays decimal through sums, products and divisions, and is rounded once
at the end, so results do not depend on float error. Spark rounds decimals
exactly: ``round`` is half-up (away from zero) and ``bround`` is half-even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operand types for divisions. They keep the quotient's scale at 14 digits or
# more, so rounding it to 4 places equals rounding the exact quotient.
_NUMERATOR = "decimal(24,8)"
_DENOMINATOR = "decimal(24,8)"
_QUOTIENT = "decimal(38,14)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_ratio(numerator: Column | str, denominator: Column | str, scale: int = 1) -> Column:
    """``scale * numerator / denominator`` as a decimal, exact for operands under 10^16 (10^14 for percentages).

    Null when the denominator is zero or null, or the numerator is null.
    """
    num, den = _col(numerator), _col(denominator)
    exact = F.try_divide((num * F.lit(scale) if scale != 1 else num).try_cast(_NUMERATOR),
                         F.nullif(den.try_cast(_DENOMINATOR), F.lit(0).cast(_DENOMINATOR)))
    # Operands of 10^16 and more don't fit these types; their ratio is taken in double precision.
    large = F.try_divide(num.cast("double") * F.lit(float(scale)), F.nullif(den.cast("double"), F.lit(0.0)))
    return F.coalesce(exact, large.try_cast(_QUOTIENT))


def round_half_up(c: Column | str, places: int) -> Column:
    """SQL ROUND: ties away from zero, on the exact decimal value."""
    return F.round(_col(c), places)


def round_half_even(c: Column | str, places: int) -> Column:
    """Banker's rounding: ties to the even digit, on the exact decimal value."""
    return F.bround(_col(c), places)
