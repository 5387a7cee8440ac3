"""Exact rounding rules used in reports, with integer arithmetic only.

Mean vote: the exact ratio sum / count rounded half up to one decimal,
floor((20*s + n) / (2*n)) / 10.

Percent change: 100*diff/old rounded to two decimals, where the value rounded
is the double nearest to 100*diff/old taken at its exact binary value, exact
ties going to even. Spark's double-to-decimal cast goes through the shortest
decimal text (2.675 becomes 2.675, not 2.67499999...), so it cannot be used.
Instead, with t = 20000*diff/old (hundredths of a percent, doubled):

- if t is not an odd integer, the rounding is decided by the exact rational and
  equals floor((t + 1) / 2);
- if t is odd, the exact value sits on a tie and the double nearest to it
  decides: the sign of (x*200 - t), x = double(t)/200, is computed without
  rounding error by splitting x into two halves (Veltkamp), and an exactly
  representable tie goes to the even neighbour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(numerator: Column, denominator: Column) -> Column:
    """Exact BIGINT floor division for a positive denominator, operands below 2**53.

    The dividend minus its remainder is an exact multiple of the divisor, so the
    double quotient is an exact integer.
    """
    n = numerator.cast("long")
    d = denominator.cast("long")
    return ((n - F.pmod(n, d)).cast("double") / d.cast("double")).cast("long")


def mean_half_up_tenth(total: Column, count: Column) -> Column:
    """total / count rounded half up to one decimal, as DOUBLE; NULL when count is 0 or NULL."""
    n = count.cast("long")
    tenths = floor_div(total.cast("long") * F.lit(20) + n, n * F.lit(2))
    return F.when(n > 0, tenths.cast("double") / F.lit(10.0))


def _tie_direction(t: Column) -> Column:
    """Sign of double(t)/200 - t/200 for an integer t below 2**53, computed exactly."""
    x = t.cast("double") / F.lit(200.0)
    c = x * F.lit(134217729.0)
    high = c - (c - x)
    low = x - high
    return F.signum((high * F.lit(200.0) - t.cast("double")) + low * F.lit(200.0))


def percent_change(diff: Column, old: Column) -> Column:
    """100*diff/old rounded to two decimals as Python's round() does; NULL when old is 0 or NULL."""
    o = old.cast("long")
    sign = F.when(o < 0, F.lit(-1)).otherwise(F.lit(1)).cast("long")
    den = o * sign
    num = diff.cast("long") * F.lit(20000) * sign
    t = floor_div(num, den)
    exact = F.pmod(num, den) == 0
    odd = F.pmod(t, F.lit(2)) == 1
    half_down = floor_div(t, F.lit(2))
    direction = _tie_direction(t)
    tie_result = (
        F.when(direction > 0, half_down + 1)
        .when(direction < 0, half_down)
        .otherwise(F.when(F.pmod(half_down, F.lit(2)) == 0, half_down).otherwise(half_down + 1))
    )
    hundredths = F.when(exact & odd, tie_result).otherwise(floor_div(t + 1, F.lit(2)))
    return F.when(o.isNotNull() & (o != 0) & diff.isNotNull(), hundredths.cast("double") / F.lit(100.0))


def with_percent_change(df, new: str, old: str, out: str):
    """Add ``out`` = percent_change(new - old, old), staging the integer parts as columns.

    The staged columns keep each generated expression small (a single nested
    expression per percent column exceeds the generated-method size limit when
    several are computed in one projection).
    """
    n, o = F.col(new).cast("long"), F.col(old).cast("long")
    sign = F.when(o < 0, F.lit(-1)).otherwise(F.lit(1)).cast("long")
    tmp = {"_pc_den": o * sign, "_pc_num": (n - o) * F.lit(20000) * sign}
    df = df.withColumns(tmp)
    den, num = F.col("_pc_den"), F.col("_pc_num")
    safe_den = F.when(den > 0, den)
    df = df.withColumns({"_pc_t": floor_div(num, safe_den), "_pc_exact": F.pmod(num, safe_den) == 0})
    t = F.col("_pc_t")
    df = df.withColumns({"_pc_half": floor_div(t, F.lit(2)), "_pc_odd": F.pmod(t, F.lit(2)) == 1, "_pc_dir": _tie_direction(t)})
    half, direction = F.col("_pc_half"), F.col("_pc_dir")
    tie = (
        F.when(direction > 0, half + 1)
        .when(direction < 0, half)
        .otherwise(F.when(F.pmod(half, F.lit(2)) == 0, half).otherwise(half + 1))
    )
    hundredths = F.when(F.col("_pc_exact") & F.col("_pc_odd"), tie).otherwise(floor_div(t + 1, F.lit(2)))
    value = F.when(o.isNotNull() & (o != 0) & n.isNotNull(), hundredths.cast("double") / F.lit(100.0))
    return df.withColumn(out, value).drop(*tmp, "_pc_t", "_pc_exact", "_pc_half", "_pc_odd", "_pc_dir")
