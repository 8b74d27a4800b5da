"""Calendar periods: day, Monday-start week, month; ages between dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def period_start(col: Column | str, grain: str) -> Column:
    """First date of the day, week (weeks start on Monday) or month holding `col`."""
    day = F.to_date(_c(col))
    if grain == "day":
        return day
    if grain == "week":
        # dayofweek: Sunday 1 ... Saturday 7, so (dow + 5) % 7 is days since Monday
        return F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    if grain == "month":
        return F.trunc(day, "month")
    if grain == "year":
        return F.trunc(day, "year")
    raise ValueError(f"unknown grain {grain!r}")


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Calendar days from the date of `earlier` to the date of `later`."""
    return F.datediff(F.to_date(_c(later)), F.to_date(_c(earlier)))


def weeks_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole weeks between the Monday-start weeks holding the two dates."""
    return (F.datediff(period_start(later, "week"), period_start(earlier, "week")) / 7).cast("int")


def months_between_starts(later: Column | str, earlier: Column | str) -> Column:
    """Calendar months from the month of `earlier` to the month of `later`."""
    a, b = F.to_date(_c(later)), F.to_date(_c(earlier))
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")


def elapsed_days(later: Column | str, earlier: Column | str) -> Column:
    """Whole 24-hour periods from `earlier` to `later`, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", _c(earlier), _c(later))
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")
