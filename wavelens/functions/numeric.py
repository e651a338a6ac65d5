"""Numeric column functions: exact percentages, safe ratios, compact dollar labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffixes of the compact dollar label by thousands steps.
USD_SUFFIXES = ("", "K", "M", "B", "T")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent(num: Column | str, den: Column | str) -> Column:
    """100 * num / den of non-negative counts, rounded to 2 decimals with halves away from zero.

    Computed exactly in integers: hundredths = floor((20000 * num + den) / (2 * den)).
    A zero denominator gives NULL.
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    a = F.lit(20000) * n + d
    b = F.lit(2) * d
    hundredths = F.when(d != 0, ((a - F.pmod(a, b)) / b).cast("long"))
    return (hundredths.cast("decimal(38,0)") / F.lit(100)).cast("double")


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double, unrounded; NULL when den is zero or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def usd_label(c: Column | str) -> Column:
    """Compact dollar label of an amount, as on chart axes.

    Rounds to 3 significant digits (ties to even), divides by 1000 while the
    magnitude is at least 1000, strips trailing zeros and adds '$' and K/M/B/T:
    1125 -> '$1.12K', 123456 -> '$123K', 999500 -> '$1M', -1500 -> '$-1.5K'.
    NULL, or a rounded magnitude of 1e15 or more, gives NULL.
    """
    v = _col(c).cast("double")
    mag = F.floor(F.log10(F.abs(v)))
    scale = F.pow(F.lit(10.0), mag - 2)
    # Between 1 and 1000 most decimal fractions have no exact double, so ties are decided in whole 2**-52 steps.
    places = F.when(mag == 0, 100).when(mag == 1, 10).otherwise(1)
    steps52 = (F.abs(v) * F.lit(2.0**52)).cast("long").cast("decimal(20,0)") * places.cast("decimal(3,0)")
    one = F.lit(2**52).cast("decimal(20,0)")
    rest = steps52 % one
    whole = ((steps52 - rest) / one).cast("long")
    up = (rest * 2 > one) | ((rest * 2 == one) & (whole % 2 == 1))
    exact = F.signum(v) * (whole + F.when(up, 1).otherwise(0)) / places
    near = F.when((F.abs(v) >= 1) & (F.abs(v) < 1000), exact).otherwise(F.bround(v / scale, 0) * scale)
    rounded = F.when(v == 0, F.lit(0.0)).otherwise(near)
    steps = F.when(F.abs(rounded) < 1000, F.lit(0)).otherwise(F.floor(F.log10(F.abs(rounded)) / 3).cast("int"))
    shown = rounded / F.pow(F.lit(1000.0), steps)
    text = F.regexp_replace(F.regexp_replace(F.format_string("%.6f", shown), "0+$", ""), r"\.$", "")
    suffix = F.element_at(F.array(*[F.lit(s) for s in USD_SUFFIXES]), steps + 1)
    return F.when(v.isNull() | (steps >= len(USD_SUFFIXES)), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("$"), text, suffix)
    )
