"""Column expressions with the business rules every report shares.

* Member names compare case-insensitively and ignore trailing blanks, so a name is
  reported as its upper-case text without trailing blanks (``member``).
* Money is kept as exact ``decimal(12,2)`` until the last step and only then turned
  into a double (``money``).
* Percentages are ``100*a/b`` computed in decimal arithmetic and rounded half up to
  two places, null when the denominator is 0 (``pct_half_up``).
* "Integer means" are ``sum div count`` over non-null values, truncated (``int_mean``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_keep(c: Column | str) -> Column:
    """Unicode upper case with blanks kept, as the dimensions store names."""
    return F.upper(_col(c))


def member(c: Column | str) -> Column:
    """A dimension member as reports show and group it: upper case, no trailing blanks."""
    return F.rtrim(F.upper(_col(c)))


def money(c: Column | str) -> Column:
    """An exact decimal sum returned as double."""
    return _col(c).cast("double")


def ratio_half_up(numerator: Column | str, denominator: Column | str, places: int = 2,
                   factor: int = 1) -> Column:
    """``round(factor*a/b, places)`` rounded half away from zero, exactly.

    Works on scaled integers: with k = round(factor*a/b * 10^places) computed as
    ``floor((2*factor*10^places*|a| + |b|) / (2*|b|))`` by exact decimal integer
    arithmetic, the result is ``sign * k / 10^places``. Inputs may carry up to four
    decimals (money has two). Null when b is 0 or null.
    """
    a = (_col(numerator).cast("decimal(30,4)") * F.lit(10000)).cast("decimal(38,0)")
    b = (_col(denominator).cast("decimal(30,4)") * F.lit(10000)).cast("decimal(38,0)")
    scale = 10 ** places
    big_n = F.abs(a) * F.lit(2 * factor * scale) + F.abs(b)
    big_d = F.abs(b) * F.lit(2)
    k = ((big_n - F.pmod(big_n, big_d)) / big_d).cast("decimal(38,0)")
    negative = (a < 0) != (b < 0)
    signed = F.when(negative, -k).otherwise(k)
    return F.when(b != 0, signed.cast("double") / F.lit(float(scale)))


def pct_half_up(numerator: Column | str, denominator: Column | str, places: int = 2) -> Column:
    """``round(100*a/b, places)`` half up, exact; null when b is 0 or null."""
    return ratio_half_up(numerator, denominator, places, factor=100)


def ratio_pct(numerator: Column | str, denominator: Column | str) -> Column:
    """Unrounded ``100*a/b`` as double; null when b is 0 or null."""
    a = _col(numerator).cast("double")
    b = _col(denominator).cast("double")
    return F.try_divide(a * F.lit(100.0), F.nullif(b, F.lit(0.0)))


def int_mean(c: Column | str) -> Column:
    """Aggregate: sum div count over non-null values, truncated toward 0; null when none."""
    x = _col(c).cast("bigint")
    return F.call_function("div", F.sum(x), F.nullif(F.count(x), F.lit(0)))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def date_key(ts: Column | str) -> Column:
    """yyyymmdd integer of a timestamp's UTC calendar date."""
    d = utc_date(ts)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def as_flag(c: Column | str) -> Column:
    """Boolean as 0/1 integer, null kept."""
    return _col(c).cast("int")
