"""Exact rounding of means and sample standard deviations of integer scores.

Means and spreads are rounded half up to two decimals from their exact values. Doubles cannot do
that reliably (2.675 is stored below itself), so both are computed in integer hundredths from
``n``, ``sum`` and ``sum of squares``, which are exact, mergeable aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BIG = "decimal(38,0)"


def _floor_div_exact(num: Column, den: Column) -> Column:
    """Exact ``floor(num / den)`` for non-negative longs: a double estimate, corrected by one."""
    q = F.floor(num.cast("double") / den.cast("double")).cast("long")
    q = F.when(q * den > num, q - 1).otherwise(q)
    return F.when((q + 1) * den <= num, q + 1).otherwise(q)


def mean_half_up_2(n: Column, total: Column) -> Column:
    """``sum / n`` rounded half up to two decimals (non-negative integer scores)."""
    hundredths = _floor_div_exact(total.cast("long") * 200 + n, n.cast("long") * 2)
    return F.when(n > 0, hundredths.cast("double") / 100.0)


# Below this many scores in a group every intermediate of the spread fits in a 64-bit integer
# (scores are at most 5, so 40000 * (n * sumsq - sum^2) < 1e6 * n^2 and (m + 1)^2 * n^2 < 2e5 * n^2).
LONG_SAFE_COUNT = 2_000_000


def _std_hundredths(n: Column, total: Column, total_sq: Column, kind: str) -> Column:
    nb, sb, qb = n.cast(kind), total.cast(kind), total_sq.cast(kind)
    num = (nb * qb - sb * sb) * F.lit(40000).cast(kind)
    den = nb * (nb - F.lit(1).cast(kind))
    m0 = F.floor(F.sqrt(num.cast("double") / den.cast("double"))).cast("long")
    m0b = m0.cast(kind)
    m1 = F.when(m0b * m0b * den > num, m0 - 1).otherwise(m0)
    m1b = m1.cast(kind)
    m2 = F.when((m1b + 1) * (m1b + 1) * den <= num, m1 + 1).otherwise(m1)
    return F.shiftright(m2 + 1, 1)


def std_half_up_2(n: Column, total: Column, total_sq: Column, long_safe_count: int = LONG_SAFE_COUNT) -> Column:
    """Sample standard deviation rounded half up to two decimals; 0 when ``n`` is 1.

    With ``N = n*sumsq - sum^2`` and ``D = n*(n-1)``, ``100*std = sqrt(10000*N/D)``. Let
    ``m = floor(sqrt(40000*N/D))``, found exactly by correcting a double estimate with integer
    comparisons; the half-up result in hundredths is ``(m + 1) div 2``. Groups below
    ``long_safe_count`` scores use 64-bit integers, larger ones 38-digit decimals.
    """
    hundredths = F.when(n < long_safe_count, _std_hundredths(n, total, total_sq, "long")).otherwise(
        _std_hundredths(n, total, total_sq, _BIG)
    )
    return F.when(n == 1, F.lit(0.0)).when(n > 1, hundredths.cast("double") / 100.0)
