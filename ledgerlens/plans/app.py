"""App unit economics: acquisition profiles, activity, cohorts, CAC, LTV, ROI,
retention and payback, from sessions, purchases and marketing spend.

Every function takes (spark, base_dir, ...) and returns a lazy DataFrame.

Scale notes: profiles are one aggregation of sessions by user. Joins of
sessions or orders to profiles are key joins on user_id; profiles come out of
an aggregation already hash-partitioned by user, so only the fact side moves,
and adaptive skew handling splits a hot user's partition. Spend is reduced to
one row per day and channel before it meets anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import days_between, months_between_starts, period_start
from ledgerlens.functions.numeric import safe_div
from ledgerlens.operators.cohorts import allocate_cac, first_touch_profiles
from ledgerlens.operators.profiling import count_repeat_rows
from ledgerlens.operators.relational import scalar_row
from ledgerlens.sources import read_table

COHORT_CUTOFF = "2024-11-01"
HORIZON_DAYS = 28
BRACKET = (13, 27)
ROI_CHANNEL = "search_ads"


def _visits(spark, base_dir):
    return read_table(spark, base_dir, "app_visits")


def _orders(spark, base_dir):
    return read_table(spark, base_dir, "app_orders")


def _costs(spark, base_dir):
    return read_table(spark, base_dir, "app_costs")


def profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: first_dt, first_channel (ties: smallest channel) and cac."""
    prof = first_touch_profiles(_visits(spark, base_dir)).drop("first_ts")
    return allocate_cac(prof, _costs(spark, base_dir))


def user_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per app user: acquisition date, first channel and acquisition cost."""
    return profiles(spark, base_dir).select("user_id", "first_dt", "first_channel", "cac")


def visit_lifetimes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every session with its user's cohort date, first channel and age in days."""
    prof = first_touch_profiles(_visits(spark, base_dir)).select("user_id", "first_dt", "first_channel")
    return _visits(spark, base_dir).join(prof, "user_id").select(
        "user_id", "session_start", "channel", "first_dt", "first_channel",
        days_between("session_start", "first_dt").alias("age_days"))


# ---------------------------------------------------------------- activity

def _user_days(spark, base_dir):
    return _visits(spark, base_dir).select("user_id", F.to_date("session_start").alias("day")).distinct()


def active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct active users per day, Monday-start week and month."""
    days = _user_days(spark, base_dir)
    parts = [days.groupBy(period_start("day", g).alias("period_start"))
             .agg(F.count_distinct("user_id").cast("long").alias("active_users"))
             .select(F.lit(g).alias("grain"), "period_start", "active_users")
             for g in ("day", "week", "month")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def stickiness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: mean DAU over active days, MAU and 100 × mean DAU / MAU."""
    days = _user_days(spark, base_dir).withColumn("month", F.trunc("day", "month"))
    dau = days.groupBy("month", "day").agg(F.count(F.lit(1)).alias("dau")) \
        .groupBy("month").agg(F.avg("dau").alias("mean_dau"))
    mau = days.groupBy("month").agg(F.count_distinct("user_id").cast("long").alias("mau"))
    return dau.join(mau, "month").select("month", "mean_dau", "mau",
                                         (F.lit(100.0) * F.col("mean_dau") / F.col("mau")).alias("stickiness"))


def new_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """New users per acquisition day and first channel."""
    prof = first_touch_profiles(_visits(spark, base_dir))
    return prof.groupBy("first_dt", "first_channel").agg(F.count(F.lit(1)).cast("long").alias("new_users"))


# ---------------------------------------------------------------- cohorts

def _cohort_key(grain: str):
    return period_start("first_dt", grain)


def cohort_cac(spark: SparkSession, base_dir: str, cutoff: str = COHORT_CUTOFF) -> DataFrame:
    """Per monthly cohort before the cutoff: users and mean CAC."""
    prof = profiles(spark, base_dir).withColumn("cohort_month", _cohort_key("month"))
    return (prof.where(F.col("cohort_month") < F.lit(cutoff).cast("date"))
            .groupBy("cohort_month")
            .agg(F.count(F.lit(1)).cast("long").alias("users"), F.avg("cac").alias("mean_cac")))


def _ltv_roi(spark, base_dir, keys, cutoff, horizon):
    prof = profiles(spark, base_dir)
    prof = prof.withColumns({"cohort_month": _cohort_key("month"), "cohort_week": _cohort_key("week")})
    prof = prof.where(F.col(keys[0]) < F.lit(cutoff).cast("date"))
    size = prof.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("users"), F.avg("cac").alias("mean_cac"))
    orders = _orders(spark, base_dir).join(prof.select("user_id", "first_dt", *keys), "user_id")
    revenue = (orders.where(days_between("event_dt", "first_dt") < horizon)
               .groupBy(*keys).agg(F.sum("revenue").alias("revenue")))
    out = revenue.join(size, keys)
    ltv = F.col("revenue") / F.col("users")
    return out.select(*keys, "users", "revenue", ltv.alias("ltv"), "mean_cac",
                      F.when(F.col("mean_cac") != 0, F.lit(100.0) * (ltv - F.col("mean_cac")) / F.col("mean_cac"))
                      .alias("roi_pct"))


def monthly_ltv_roi(spark: SparkSession, base_dir: str, cutoff: str = COHORT_CUTOFF,
                    horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per monthly cohort: revenue within the horizon, LTV per user, mean CAC and ROI percent."""
    return _ltv_roi(spark, base_dir, ["cohort_month"], cutoff, horizon)


def weekly_channel_ltv_roi(spark: SparkSession, base_dir: str, cutoff: str = COHORT_CUTOFF,
                           horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per weekly cohort and first channel: revenue within the horizon, LTV, mean CAC and ROI percent."""
    return _ltv_roi(spark, base_dir, ["cohort_week", "first_channel"], cutoff, horizon)


def monthly_unit_economics(spark: SparkSession, base_dir: str, cutoff: str = COHORT_CUTOFF,
                           horizon: int = HORIZON_DAYS) -> DataFrame:
    """Unit economics with spend booked per month: per acquisition month and
    first channel, users acquired, the month's spend, CAC (spend over users),
    revenue within the horizon, LTV and ROI percent.

    Spend is summed per calendar month and channel, so a channel-month's
    budget is charged to the users acquired in it whatever day they came;
    channel-months with spend but no users are kept with 0 users."""
    keys = ["cohort_month", "first_channel"]
    prof = first_touch_profiles(_visits(spark, base_dir)).withColumn("cohort_month", _cohort_key("month"))
    prof = prof.where(F.col("cohort_month") < F.lit(cutoff).cast("date"))
    size = prof.groupBy(*keys).agg(F.count(F.lit(1)).alias("users"))
    spend = _costs(spark, base_dir).groupBy(
        period_start("dt", "month").alias("cohort_month"), F.col("channel").alias("first_channel")) \
        .agg(F.sum("costs").alias("spend")).where(F.col("cohort_month") < F.lit(cutoff).cast("date"))
    orders = _orders(spark, base_dir).join(prof.select("user_id", "first_dt", *keys), "user_id")
    revenue = (orders.where(days_between("event_dt", "first_dt") < horizon)
               .groupBy(*keys).agg(F.sum("revenue").alias("revenue")))
    out = size.join(spend, keys, "full").join(revenue, keys, "left")
    users = F.coalesce(F.col("users"), F.lit(0)).cast("long")
    cost = F.coalesce(F.col("spend"), F.lit(0.0))
    rev = F.coalesce(F.col("revenue"), F.lit(0.0))
    out = out.select(*keys, users.alias("users"), cost.alias("spend"), rev.alias("revenue"))
    cac = F.when(F.col("users") > 0, F.col("spend") / F.col("users"))
    ltv = F.when(F.col("users") > 0, F.col("revenue") / F.col("users"))
    return out.select(*keys, "users", "spend", cac.alias("cac"), "revenue", ltv.alias("ltv"),
                      F.when(cac != 0, F.lit(100.0) * (ltv - cac) / cac).alias("roi_pct"))


def bracket_retention(spark: SparkSession, base_dir: str, lo: int = BRACKET[0], hi: int = BRACKET[1],
                      cutoff: str = COHORT_CUTOFF) -> DataFrame:
    """Per weekly cohort and channel: percent of users seen again at any age in [lo, hi] days."""
    visits = _visits(spark, base_dir)
    prof = first_touch_profiles(visits).withColumn("cohort_week", _cohort_key("week")) \
        .where(F.col("cohort_week") < F.lit(cutoff).cast("date"))
    age = days_between("session_start", "first_dt")
    returned = (visits.join(prof.select("user_id", "first_dt"), "user_id")
                .where(age.between(lo, hi)).select("user_id").distinct().withColumn("_ret", F.lit(1)))
    per = prof.join(returned, "user_id", "left").groupBy("cohort_week", "first_channel").agg(
        F.count(F.lit(1)).cast("long").alias("cohort_users"),
        F.count("_ret").cast("long").alias("returners"))
    return per.withColumn("retention_pct", F.when(F.col("returners") > 0,
                                                  F.lit(100.0) * F.col("returners") / F.col("cohort_users")))


def cohort_conversion(spark: SparkSession, base_dir: str, horizon: int = HORIZON_DAYS,
                      cutoff: str = COHORT_CUTOFF) -> DataFrame:
    """Per weekly cohort and channel: percent of users who buy within the horizon."""
    prof = first_touch_profiles(_visits(spark, base_dir)).withColumn("cohort_week", _cohort_key("week")) \
        .where(F.col("cohort_week") < F.lit(cutoff).cast("date"))
    orders = _orders(spark, base_dir).join(prof.select("user_id", "first_dt"), "user_id")
    buyers = (orders.where(days_between("event_dt", "first_dt") < horizon)
              .select("user_id").distinct().withColumn("_buy", F.lit(1)))
    per = prof.join(buyers, "user_id", "left").groupBy("cohort_week", "first_channel").agg(
        F.count(F.lit(1)).cast("long").alias("cohort_users"), F.count("_buy").cast("long").alias("buyers"))
    return per.withColumn("conversion_pct", F.when(F.col("buyers") > 0,
                                                   F.lit(100.0) * F.col("buyers") / F.col("cohort_users")))


def spend_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean daily spend per Monday-start week and channel."""
    daily = _costs(spark, base_dir).groupBy("dt", "channel").agg(F.sum("costs").alias("spend"))
    return daily.groupBy(period_start("dt", "week").alias("week"), "channel").agg(
        F.count(F.lit(1)).cast("long").alias("days"), F.sum("spend").alias("total_spend"),
        F.avg("spend").alias("mean_daily_spend"))


def payback_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel, weekly cohort and week of life: cumulative revenue, LTV and ROI (a fraction)."""
    prof = profiles(spark, base_dir).withColumn("cohort_week", _cohort_key("week"))
    keys = ["first_channel", "cohort_week"]
    size = prof.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("users"), F.avg("cac").alias("mean_cac"))
    orders = _orders(spark, base_dir).join(prof.select("user_id", *keys), "user_id")
    week_age = (F.datediff(period_start("event_dt", "week"), F.col("cohort_week")) / 7).cast("int")
    weekly = orders.groupBy(*keys, week_age.alias("week_age")).agg(F.sum("revenue").alias("revenue"))
    w = Window.partitionBy(*keys).orderBy("week_age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = weekly.withColumn("cum_revenue", F.sum("revenue").over(w)).join(size, keys)
    ltv = F.col("cum_revenue") / F.col("users")
    return curve.select(*keys, "week_age", "revenue", "cum_revenue", "users", ltv.alias("ltv"), "mean_cac",
                        F.when(F.col("mean_cac") != 0, (ltv - F.col("mean_cac")) / F.col("mean_cac")).alias("roi"))


def roi_matrix(spark: SparkSession, base_dir: str, channel: str = ROI_CHANNEL, max_age: int = 7) -> DataFrame:
    """Cohort-by-week ROI table of one channel, weeks of life 0..max_age as columns."""
    curve = payback_curve(spark, base_dir).where(
        (F.col("first_channel") == channel) & F.col("week_age").between(0, max_age))
    ages = list(range(max_age + 1))
    wide = curve.groupBy("cohort_week").pivot("week_age", ages).agg(F.first("roi"))
    return wide.select(F.date_format("cohort_week", "yyyy-MM-dd").alias("cohort_week"),
                       *[F.col(str(a)).cast("double").alias(f"roi_{a}") for a in ages])


def payback_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel and weekly cohort: the first week of life with ROI ≥ 0, NULL if none."""
    curve = payback_curve(spark, base_dir)
    return curve.groupBy("first_channel", "cohort_week").agg(
        F.min(F.when(F.col("roi") >= 0, F.col("week_age"))).cast("int").alias("payback_week"))


def monthly_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retention by monthly acquisition cohort and calendar month of life."""
    visits = _visits(spark, base_dir)
    prof = first_touch_profiles(visits).withColumn("cohort_month", _cohort_key("month"))
    size = prof.groupBy("cohort_month").agg(F.count(F.lit(1)).cast("long").alias("cohort_users"))
    active = (visits.join(prof.select("user_id", "cohort_month"), "user_id")
              .select("user_id", "cohort_month",
                      months_between_starts("session_start", "cohort_month").alias("month_age"))
              .groupBy("cohort_month", "month_age").agg(F.count_distinct("user_id").cast("long").alias("active_users")))
    return active.join(size, "cohort_month").select(
        "cohort_month", "month_age", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"))


# ---------------------------------------------------------------- monetisation

def monetization_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per calendar month: revenue, orders, active and paying users, ARPU, ARPPU, AOV and conversion."""
    visits = _visits(spark, base_dir).groupBy(F.trunc(F.to_date("session_start"), "month").alias("month")) \
        .agg(F.count_distinct("user_id").alias("active_users"))
    orders = _orders(spark, base_dir).groupBy(F.trunc(F.to_date("event_dt"), "month").alias("month")).agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders"),
        F.count_distinct("user_id").alias("paying_users"))
    m = visits.join(orders, "month", "full")
    revenue = F.coalesce(F.col("revenue"), F.lit(0.0))
    active = F.coalesce(F.col("active_users"), F.lit(0)).cast("long")
    paying = F.coalesce(F.col("paying_users"), F.lit(0)).cast("long")
    n_orders = F.coalesce(F.col("orders"), F.lit(0)).cast("long")
    return m.select("month", revenue.alias("revenue"), n_orders.alias("orders"), active.alias("active_users"),
                    paying.alias("paying_users"), safe_div(revenue, active).alias("arpu"),
                    safe_div(revenue, paying).alias("arppu"), safe_div(revenue, n_orders).alias("aov"),
                    safe_div(paying, active).alias("conversion"))


def _user_first_attrs(spark, base_dir):
    visits = _visits(spark, base_dir)
    first = F.min(F.struct("session_start", "channel", "region", "device")).alias("f")
    return visits.groupBy("user_id").agg(first).select(
        "user_id", F.col("f.channel").alias("channel"), F.col("f.region").alias("region"),
        F.col("f.device").alias("device"))


def segment_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users, share of users and revenue by first channel, region and device."""
    users = _user_first_attrs(spark, base_dir)
    spend = _orders(spark, base_dir).groupBy("user_id").agg(F.sum("revenue").alias("revenue"))
    per_user = users.join(spend, "user_id", "left")
    total = scalar_row(users, n=F.count(F.lit(1)))["n"]
    parts = []
    for dim in ("channel", "region", "device"):
        parts.append(per_user.groupBy(F.col(dim).alias("value")).agg(
            F.count(F.lit(1)).cast("long").alias("users"),
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
            .select(F.lit(dim).alias("dimension"), "value", "users",
                    (F.col("users") / total.cast("double")).alias("share"), "revenue"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def channel_payers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per first channel and overall: users, payers, payer share, orders and revenue per payer."""
    prof = first_touch_profiles(_visits(spark, base_dir)).select("user_id", "first_channel")
    spend = _orders(spark, base_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
    per_user = prof.join(spend, "user_id", "left")
    rolled = per_user.rollup("first_channel").agg(
        F.grouping("first_channel").alias("_total"),
        F.count(F.lit(1)).cast("long").alias("users"), F.count("orders").cast("long").alias("payers"),
        F.sum("orders").alias("_orders"), F.sum("revenue").alias("_revenue"))
    return rolled.select(
        F.when(F.col("_total") == 1, F.lit("all")).otherwise(F.col("first_channel")).alias("first_channel"),
        "users", "payers", safe_div(F.col("payers"), F.col("users")).alias("payer_share"),
        safe_div(F.col("_orders"), F.col("payers")).alias("orders_per_payer"),
        safe_div(F.col("_revenue"), F.col("payers")).alias("revenue_per_payer"))


# ---------------------------------------------------------------- source checks

def source_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight data checks of the visit, order and cost sources, reported and never raised."""
    visits, orders, costs = _visits(spark, base_dir), _orders(spark, base_dir), _costs(spark, base_dir)

    def named(name, df):
        return df.select(F.lit(name).alias("check"), F.col("value").cast("long"))

    visit_users = visits.select("user_id").distinct()
    order_users = orders.select("user_id").distinct()
    checks = [
        named("visits_repeat_rows", count_repeat_rows(visits)),
        named("orders_repeat_rows", count_repeat_rows(orders)),
        named("costs_repeat_rows", count_repeat_rows(costs)),
        named("buyers_without_visit", order_users.join(visit_users, "user_id", "left_anti")
              .agg(F.count(F.lit(1)).alias("value"))),
        named("visitors_without_order", visit_users.join(order_users, "user_id", "left_anti")
              .agg(F.count(F.lit(1)).alias("value"))),
        named("sessions_without_end", visits.agg(F.count_if(F.col("session_end").isNull()).alias("value"))),
        named("sessions_ending_before_start",
              visits.agg(F.count_if(F.col("session_end") < F.col("session_start")).alias("value"))),
        named("split_cost_pairs", costs.groupBy("dt", "channel").count()
              .agg(F.count_if(F.col("count") > 1).alias("value"))),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out
