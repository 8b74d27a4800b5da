"""Rounding, exact money arithmetic and safe division.

Reports round half away from zero, as PostgreSQL does on numeric values.
Money is multiplied and summed as decimals so that sums do not depend on the
order in which partitions are combined."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,6)"


def money(col: Column | str) -> Column:
    """A double amount as an exact decimal (the shortest decimal that prints as it)."""
    return F.col(col).cast(MONEY) if isinstance(col, str) else col.cast(MONEY)


def money_product(a: Column | str, b: Column | str) -> Column:
    """a × b as an exact decimal; NULL when either is NULL."""
    return money(a) * money(b)


def round_decimal(col: Column, digits: int) -> Column:
    """Round half away from zero to `digits` places and type as decimal(38, digits)."""
    return F.round(col.cast("decimal(38,18)") if digits > 0 else col, digits).cast(f"decimal(38,{digits})")


def safe_div(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def exact_ratio(num: Column, den: Column, digits: int, scale: int = 100) -> Column:
    """scale × num / den for non-negative integer counts, rounded half away from
    zero to `digits` places with integer arithmetic only, as decimal(38, digits).

    NULL when either count is NULL or den is 0."""
    unit = scale * 10 ** digits
    num_l, den_l = num.cast("long"), den.cast("long")
    whole = F.when(den_l > 0, F.call_function("div", F.lit(2 * unit) * num_l + den_l, F.lit(2) * den_l))
    whole = whole.cast("decimal(38,0)")
    return (whole / F.lit(10 ** digits)).cast(f"decimal(38,{digits})")


def trunc_long(col: Column) -> Column:
    """Truncate toward zero to a whole number (long)."""
    return F.when(col.isNotNull(), F.when(col >= 0, F.floor(col)).otherwise(F.ceil(col))).cast("long")


def rounded_mean(col: Column | str, digits: int) -> Column:
    """Mean of the values' decimal forms, rounded half away from zero, as a double.

    Averaging exact decimals keeps a mean such as 2.805 from landing on either
    side of the tie by binary error before it is rounded."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(F.avg(c.cast("decimal(38,10)")), digits).cast("double")
