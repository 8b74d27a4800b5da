"""Listing-market reports over flats, their advertisements and localities.

All reports first drop outlier flats with discrete-percentile limits fitted
on all flats; the limits are one aggregate, inlined into the filter as a
scalar subquery, so the flat scan keeps its partitioning and no join is
needed. Every function takes (spark, base_dir, ...) and returns a lazy
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import rounded_mean
from ledgerlens.operators.quantiles import exact_quantiles
from ledgerlens.operators.relational import scalar_row
from ledgerlens.sources import read_table

CORE_CITY = "PZJM"
TOWN_TYPE = "K7QX"
YEARS = (2015, 2018)
CORE_CITY_PREFIX = "нево"
# Month names of the year in Russian, January to December.
MONTH_NAMES = ["Январь", "Февраль", "Март", "Апрель", "Май", "Июнь", "Июль", "Август", "Сентябрь", "Октябрь",
               "Ноябрь", "Декабрь"]
# (column, quantile) pairs of the outlier limits.
LIMITS = [("total_area", 0.99), ("rooms", 0.99), ("balcony", 0.99), ("ceiling_height", 0.99),
          ("ceiling_height", 0.01)]


def _limits(flats: DataFrame) -> F.Column:
    """The outlier limits as one struct-valued scalar: exact discrete
    percentiles of every limited column, selected in one distributed pass
    over the columns stacked as (column_name, value)."""
    names = sorted({c for c, _ in LIMITS})
    ps = sorted({p for _, p in LIMITS})
    stacked = flats.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in names])))
    lim = exact_quantiles(stacked, "value", ps, ["column_name"], discrete=True)

    def pick(c, p):
        return F.max(F.when(F.col("column_name") == c, F.col("q")[ps.index(p)]))
    return scalar_row(lim, area=pick("total_area", 0.99), rooms=pick("rooms", 0.99),
                      balcony=pick("balcony", 0.99), ceil_hi=pick("ceiling_height", 0.99),
                      ceil_lo=pick("ceiling_height", 0.01))


def clean_flats_of(flats: DataFrame) -> DataFrame:
    """Flats inside strict discrete-percentile limits: area below its p99; rooms and
    balconies NULL or below p99; ceiling NULL or strictly between p1 and p99."""
    lim = _limits(flats)
    ok = ((F.col("total_area") < lim["area"]) &
          (F.col("rooms").isNull() | (F.col("rooms") < lim["rooms"])) &
          (F.col("balcony").isNull() | (F.col("balcony") < lim["balcony"])) &
          (F.col("ceiling_height").isNull() |
           ((F.col("ceiling_height") > lim["ceil_lo"]) & (F.col("ceiling_height") < lim["ceil_hi"]))))
    return flats.where(F.coalesce(ok, F.lit(False)))


def outlier_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of flats that pass the outlier limits."""
    return clean_flats_of(read_table(spark, base_dir, "flats")).select("id")


def limits_approx(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate outlier limits with bounded memory per task, for very large inputs.

    Each value is an element of the column whose rank is within n/accuracy of
    the exact one."""
    flats = read_table(spark, base_dir, "flats")
    agg = flats.agg(*[F.percentile_approx(c, p, accuracy).cast("double").alias(f"v{i}")
                      for i, (c, p) in enumerate(LIMITS)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("p"), F.col(f"v{i}").alias("value"))
                     for i, (c, p) in enumerate(LIMITS)])
    return agg.select(F.inline(rows))


def _town_listings(spark, base_dir) -> DataFrame:
    flats = clean_flats_of(read_table(spark, base_dir, "flats")).where(F.col("type_id") == TOWN_TYPE)
    ads = read_table(spark, base_dir, "flat_ads").where(
        (F.col("first_day_exposition") >= F.lit(f"{YEARS[0]}-01-01").cast("date")) &
        (F.col("first_day_exposition") < F.lit(f"{YEARS[1] + 1}-01-01").cast("date")))
    return flats.join(ads, "id").withColumn("price_m2", F.try_divide("last_price", "total_area"))


def _median(col: str) -> F.Column:
    """Discrete median of a small-domain count column (rooms, floor, balconies,
    ponds, parks): the aggregate holds one entry per distinct count per group."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {col})").cast("double")


def _pct_of_rows(cond: F.Column) -> F.Column:
    return F.round(F.lit(100.0) * F.count_if(cond) / F.count(F.lit(1)), 2)


def time_on_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """Town listings by core city or rest and by time on market."""
    rows = _town_listings(spark, base_dir)
    days = F.col("days_exposition")
    period = (F.when(days.isNull(), F.lit("unsold"))
              .when((days >= 1) & (days <= 30), F.lit("month"))
              .when((days >= 31) & (days <= 90), F.lit("quarter"))
              .when((days >= 91) & (days <= 180), F.lit("half_year"))
              .otherwise(F.lit("long")))
    region = F.when(F.col("city_id") == CORE_CITY, F.lit("core")).otherwise(F.lit("rest"))
    rows = rows.withColumns({"region": region, "period": period,
                             "balcony0": F.coalesce(F.col("balcony"), F.lit(0.0))})
    per = rows.groupBy("region", "period").agg(
        F.count(F.lit(1)).cast("long").alias("listings"),
        rounded_mean("price_m2", 0).alias("avg_price_m2"),
        rounded_mean("total_area", 2).alias("avg_total_area"),
        _median("rooms").alias("median_rooms"), _median("balcony0").alias("median_balcony"),
        rounded_mean("ceiling_height", 2).alias("avg_ceiling_height"),
        _median("floor").alias("median_floor"), _median("ponds_around3000").alias("median_ponds"),
        _median("parks_around3000").alias("median_parks"),
        rounded_mean(F.col("airports_nearest") / 1000, 0).alias("avg_airport_km"),
        _pct_of_rows(F.col("is_apartment") == 1).alias("pct_apartment"),
        _pct_of_rows(F.col("open_plan") == 1).alias("pct_open_plan"),
        _pct_of_rows(F.col("rooms") == 0).alias("pct_studio"))
    share = F.round(F.col("listings") / F.sum("listings").over(Window.partitionBy("region")), 2)
    return per.select("region", "period", "listings", share.alias("share"), "avg_price_m2", "avg_total_area",
                      "median_rooms", "median_balcony", "avg_ceiling_height", "median_floor", "median_ponds",
                      "median_parks", "avg_airport_km", "pct_apartment", "pct_open_plan", "pct_studio")


def _season_side(rows: DataFrame, month: F.Column, suffix: str) -> DataFrame:
    per = rows.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("n"), rounded_mean("price_m2", 2).alias(f"avg_price_m2_{suffix}"),
        rounded_mean("total_area", 2).alias(f"avg_area_{suffix}"))
    total = F.sum("n").over(Window.partitionBy())
    return per.select("month", F.col("n").cast("long").alias(suffix),
                      F.round(F.col("n") / total, 2).alias(f"share_{suffix}"),
                      f"avg_price_m2_{suffix}", f"avg_area_{suffix}",
                      F.dense_rank().over(Window.orderBy(F.col("n").desc())).cast("int").alias(f"rank_{suffix}"))


def seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month of the year: town listings published and sold, shares, mean price
    per m², mean area and rank by count."""
    rows = _town_listings(spark, base_dir)
    published = _season_side(rows, F.month("first_day_exposition"), "published")
    sold_rows = rows.where(F.col("days_exposition").isNotNull())
    sold = _season_side(sold_rows, F.month(F.date_add("first_day_exposition",
                                                      F.col("days_exposition").cast("int"))), "sold")
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return published.join(sold, "month").select(
        F.col("month").cast("int"), F.element_at(names, F.col("month")).alias("month_name"),
        "published", "share_published", "sold", "share_sold", "avg_price_m2_published", "avg_price_m2_sold",
        "avg_area_published", "avg_area_sold", "rank_published", "rank_sold")


def locality_ranking(spark: SparkSession, base_dir: str, k: int = 15) -> DataFrame:
    """The k localities outside the core city with most listings, with sold share,
    means, medians and a quartile of selling speed over all localities."""
    flats = clean_flats_of(read_table(spark, base_dir, "flats"))
    ads = read_table(spark, base_dir, "flat_ads")
    places = read_table(spark, base_dir, "localities")
    rows = flats.join(ads, "id").join(places, "city_id", "left")
    rows = rows.where(F.col("city").isNotNull() & ~F.col("city").ilike(f"{CORE_CITY_PREFIX}%"))
    rows = rows.withColumns({"price_m2": F.try_divide("last_price", "total_area"),
                             "balcony0": F.coalesce(F.col("balcony"), F.lit(0.0))})
    per = rows.groupBy("city").agg(
        F.count(F.lit(1)).cast("long").alias("listings"),
        F.round(F.count("days_exposition") / F.count(F.lit(1)), 2).alias("sold_share"),
        rounded_mean("total_area", 2).alias("avg_total_area"), rounded_mean("price_m2", 2).alias("avg_price_m2"),
        _median("floor").alias("median_floor"), _median("rooms").alias("median_rooms"),
        rounded_mean("ceiling_height", 2).alias("avg_ceiling_height"), _median("balcony0").alias("median_balcony"),
        F.avg("days_exposition").alias("_days"))
    quartile = F.ntile(4).over(Window.orderBy(F.col("_days").asc_nulls_last(), F.col("city").asc()))
    ranked = per.withColumn("speed_quartile", quartile.cast("int"))
    top = ranked.orderBy(F.col("listings").desc(), F.col("city").asc()).limit(k)
    return top.select("city", "listings", "sold_share", "avg_total_area", "avg_price_m2", "median_floor",
                      "median_rooms", "avg_ceiling_height", "median_balcony",
                      F.round(F.col("_days"), 2).alias("avg_days_exposition"), "speed_quartile")
