"""Column expressions shared by the jobs: dates, receipt ids, money and noise.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLION = 1_000_000


def sale_date(ts: Column | str) -> Column:
    """Calendar date of a wall-clock sale time (no time-zone shift)."""
    return F.col(ts).cast("date") if isinstance(ts, str) else ts.cast("date")


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(F.col(d) if isinstance(d, str) else d, "month")


def week_start(d: Column | str) -> Column:
    """Monday of the ISO week of a date."""
    return F.date_trunc("week", F.col(d) if isinstance(d, str) else d).cast("date")


def iso_week(d: Column | str) -> Column:
    """ISO week number, 1 to 53."""
    return F.weekofyear(F.col(d) if isinstance(d, str) else d)


def iso_week_year(d: Column | str) -> Column:
    """The year an ISO week belongs to (a week's Thursday decides it)."""
    return F.year(F.date_add(week_start(d), 3))


def iso_weekday(d: Column | str) -> Column:
    """Weekday number, 1 for Monday to 7 for Sunday."""
    return (F.weekday(F.col(d) if isinstance(d, str) else d) + 1).cast("int")


def is_weekend(d: Column | str) -> Column:
    """True on Saturday and Sunday."""
    return F.weekday(F.col(d) if isinstance(d, str) else d).isin(5, 6)


def offset_date(as_of: str | Column, days: Column | int) -> Column:
    """A date plus (or, for negative days, minus) whole days."""
    base = F.to_date(F.lit(as_of)) if isinstance(as_of, str) else as_of
    return F.date_add(base, days if isinstance(days, Column) else F.lit(days))


def line_amount(quantity: Column, price: Column) -> Column:
    """Quantity times unit price, exact (decimal(21,2) for decimal(10,2) prices)."""
    return quantity * price


def volatility_factor(key_cols: list[Column], volatility_millionths: int, seed: int,
                      as_of: str) -> Column:
    """Repeatable noise factor in millionths, uniform over [1 - v, 1 + v].

    The factor is hashed from the seed, the run date and the row's key, so it
    does not depend on partitioning or on the order rows are processed in.
    """
    v = int(volatility_millionths)
    key = F.concat_ws("|", F.lit(str(seed)), F.lit(as_of), *[c.cast("string") for c in key_cols])
    h = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
    return (F.lit(MILLION - v) + F.pmod(h, F.lit(2 * v + 1))).cast("bigint")


def scaled_mean(total: Column, count: Column, factor_millionths: Column) -> Column:
    """``total / count * factor / 10^6`` rounded half away from zero to cents.

    Computed exactly in integer cents: with S the total in cents and n the
    count, the result is ``(2|S|f + n 10^6) div (2 n 10^6)`` with the sign of
    S restored. Null when the total is null or the count is zero.
    """
    cents = F.abs(total * F.lit(100)).cast("decimal(38,0)")
    n = count.cast("decimal(20,0)")
    numerator = F.lit(2) * cents * factor_millionths.cast("decimal(20,0)") + n * F.lit(MILLION)
    denominator = F.lit(2) * n * F.lit(MILLION)
    # Integer division without rounding: subtract the remainder first, so the
    # quotient is an exact whole number.
    rounded = ((numerator - numerator % denominator) / denominator).cast("decimal(38,0)")
    signed = F.when(total < 0, -rounded).otherwise(rounded)
    return F.when(count > 0, (signed / F.lit(100)).cast("decimal(18,2)"))
