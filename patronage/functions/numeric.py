"""Rounding, exact sums and histogram binning as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used to add money and ratios exactly, so that a sum does not
# depend on the order in which partitions are combined.
EXACT = "decimal(38,12)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, places: int) -> Column:
    """Round a double to ``places`` decimals, exact halves to even.

    Scales, rounds with ``rint`` and unscales, the way array libraries round.
    """
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def round_half_up(c, places: int) -> Column:
    """Round a double to ``places`` decimals, exact halves away from zero.

    The value is scaled first, so a product such as 1.015 * 100 that lies below
    the half rounds down, as SQL engines do on binary doubles.
    """
    if places == 0:
        return F.round(_col(c), 0)
    scale = float(10 ** places)
    return F.round(_col(c) * F.lit(scale), 0) / F.lit(scale)


def exact_sum(c) -> Column:
    """Sum of a numeric column computed in decimal, returned as a double."""
    return F.sum(_col(c).cast(EXACT)).cast("double")


def exact_mean(c) -> Column:
    """Mean of a numeric column from an exact decimal sum."""
    return F.try_divide(F.sum(_col(c).cast(EXACT)).cast("double"), F.count(_col(c)))


def histogram_bin(x, lo, hi, bins: int) -> Column:
    """Equal-width bin index in [0, bins) with the last bin closed.

    ``lo`` and ``hi`` are the range already widened when it is empty, so
    ``hi > lo`` always holds.
    """
    x, lo, hi = _col(x), _col(lo), _col(hi)
    return F.least(F.floor((x - lo) * F.lit(float(bins)) / (hi - lo)),
                   F.lit(bins - 1)).cast("int")


def widened_range(lo, hi):
    """Widen an empty range by 0.5 each way, as plotting histograms do."""
    lo, hi = _col(lo), _col(hi)
    same = lo == hi
    return (F.when(same, lo - 0.5).otherwise(lo),
            F.when(same, hi + 0.5).otherwise(hi))
