"""Recency-frequency-monetary scoring of customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import exact_ratio
from ledgerlens.operators.quantiles import exact_quantile_row
from ledgerlens.operators.relational import scalar_row


def rfm_scores(values: DataFrame) -> DataFrame:
    """Add r, f, m scores and the three-digit `code` to per-user RFM values.

    r: [min, max] of recency in three equal-width right-closed bins (minimum in
    the first) scored 3, 2, 1 from the most recent; 2 for everyone when all
    recencies are equal. f: 1, 2, or 3 for three or more orders; users with no
    orders get no f and no code. m: right-closed bins at the interpolated
    terciles of monetary, scored 1, 2, 3; on a repeated edge the lowest bin wins.
    Bin edges are fitted over all users of `values`."""
    money = F.col("monetary").cast("double")
    st = scalar_row(values, rmin=F.min("recency").cast("double"), rmax=F.max("recency").cast("double"))
    terciles = exact_quantile_row(values, "monetary", [1 / 3, 2 / 3])
    step = (st["rmax"] - st["rmin"]) / F.lit(3.0)
    rec = F.col("recency").cast("double")
    r = (F.when(st["rmin"] == st["rmax"], F.lit(2))
         .when(rec <= st["rmin"] + step, F.lit(3))
         .when(rec <= st["rmin"] + step * F.lit(2.0), F.lit(2))
         .otherwise(F.lit(1)))
    f = (F.when(F.col("frequency") == 1, F.lit(1)).when(F.col("frequency") == 2, F.lit(2))
         .when(F.col("frequency") >= 3, F.lit(3)))
    m = F.when(money <= terciles[0], F.lit(1)).when(money <= terciles[1], F.lit(2)).otherwise(F.lit(3))
    scored = values.withColumns({"r": r, "f": f, "m": m})
    return scored.withColumn("code", F.when(F.col("f").isNotNull(),
                                            F.concat(F.col("r").cast("string"), F.col("f").cast("string"),
                                                     F.col("m").cast("string"))))


def rfm_segments(scores: DataFrame, digits: int = 2) -> DataFrame:
    """Users and percent share of coded users per RFM code."""
    coded = scores.where(F.col("code").isNotNull())
    total = scalar_row(coded, n=F.count(F.lit(1)))["n"]
    seg = coded.groupBy("code").agg(F.count(F.lit(1)).alias("users"))
    return seg.select("code", F.col("users").cast("long"), exact_ratio(F.col("users"), total, digits).alias("share"))


# Named groups of RFM codes. Low value: one order and the lowest spend tercile
# (codes 111, 211, 311). Lapsed: least recent, other than low value (112, 113,
# 121, 122, 123, 131, 132, 133). Loyal: recent or fairly recent with three or
# more orders or top-tercile spend (for example 333, 233, 313). Everything else
# is 'regular'.
def rfm_group(r, f, m):
    return (F.when((f == 1) & (m == 1), F.lit("low_value"))
            .when(r == 1, F.lit("lapsed"))
            .when((r >= 2) & ((f == 3) | (m == 3)), F.lit("loyal"))
            .otherwise(F.lit("regular")))


def rfm_named_groups(scores: DataFrame, digits: int = 2) -> DataFrame:
    """Users and percent share of coded users per named group, with the codes it holds."""
    coded = scores.where(F.col("code").isNotNull()).withColumn(
        "rfm_group", rfm_group(F.col("r"), F.col("f"), F.col("m")))
    total = scalar_row(coded, n=F.count(F.lit(1)))["n"]
    grouped = coded.groupBy("rfm_group").agg(
        F.count(F.lit(1)).alias("users"),
        F.array_join(F.array_sort(F.collect_set("code")), ",").alias("codes"))
    return grouped.select("rfm_group", "codes", F.col("users").cast("long"),
                          exact_ratio(F.col("users"), total, digits).alias("share"))
