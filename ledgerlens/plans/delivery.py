"""Food-delivery reports over the event log, partners and dishes.

Every function takes (spark, base_dir, ...) and returns a lazy DataFrame; the
keyword parameters carry the report's city, period and other settings, with
the values the delivery dashboard uses as defaults.

Scale notes: the log is the largest table and one account may hold a large
share of its rows. Distinct counts are planned as a map-side de-duplication on
(key, user) followed by a count, so a hot user collapses to one row per task
before any shuffle. Partner and dish tables are dimension-sized and are joined
by key; adaptive execution broadcasts them only when their measured size is
under the broadcast threshold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import elapsed_days, period_start
from ledgerlens.functions.numeric import exact_ratio, money_product, round_decimal, rounded_mean
from ledgerlens.functions.text import clean_text
from ledgerlens.operators.clustering import kmeans_elbow, kmeans_labels, standardize
from ledgerlens.operators.cohorts import day_retention
from ledgerlens.operators.funnel import funnel as funnel_of
from ledgerlens.operators.profiling import duplicate_profile as duplicate_profile_of
from ledgerlens.operators.profiling import histogram, non_integral_counts
from ledgerlens.operators.profiling import numeric_ranges as numeric_ranges_of
from ledgerlens.operators.relational import scalar_row
from ledgerlens.operators.rfm import rfm_named_groups, rfm_scores
from ledgerlens.operators.rfm import rfm_segments as rfm_segments_of
from ledgerlens.session import written_once
from ledgerlens.sources import read_table

# The funnel of the delivery app, in order.
FUNNEL_STEPS = ["authorization", "main_page", "reg_page", "confirm_phone", "object_page", "add_to_cart", "order"]

CITY_ID = 7
PERIOD_START = "2021-05-01"
PERIOD_END = "2021-06-30"
COHORT_END = "2021-06-24"
RFM_AS_OF = "2021-07-03 00:00:00"
FEATURES = ("orders", "avg_revenue", "objects")
# Bins that show the shape of each RFM measure.
RFM_BINS = {"recency": 40, "frequency": 20, "monetary": 75}


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "delivery_events")


def _city_period(events: DataFrame, city_id: int, start: str, end: str) -> DataFrame:
    return events.where((F.col("city_id") == city_id) &
                        F.col("log_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def _commission() -> F.Column:
    return money_product("revenue", "commission")


# ---------------------------------------------------------------- engagement

def daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (log_date, city_id): distinct users with any event and with an order."""
    ev = _events(spark, base_dir)
    per_user = ev.groupBy("log_date", "city_id", "user_id").agg(
        F.max(F.when(F.col("event") == "order", 1).otherwise(0)).alias("ordered"))
    return per_user.groupBy("log_date", "city_id").agg(
        F.count("user_id").cast("long").alias("active_users"),
        F.coalesce(F.sum(F.when(F.col("user_id").isNotNull(), F.col("ordered"))), F.lit(0))
        .cast("long").alias("ordering_users"))


def weekly_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (Monday-start week of log_date, city_id): distinct users with any
    event and with an order, the weekly view of the daily dashboard."""
    ev = _events(spark, base_dir).select(period_start("log_date", "week").alias("week_start"), "city_id",
                                          "user_id", "event")
    per_user = ev.groupBy("week_start", "city_id", "user_id").agg(
        F.max(F.when(F.col("event") == "order", 1).otherwise(0)).alias("ordered"))
    return per_user.groupBy("week_start", "city_id").agg(
        F.count("user_id").cast("long").alias("active_users"),
        F.coalesce(F.sum(F.when(F.col("user_id").isNotNull(), F.col("ordered"))), F.lit(0))
        .cast("long").alias("ordering_users"))


def segment_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source and device of each user's first event (earliest time; ties
    to the smallest source, then device): users, ordering users, orders,
    revenue and commission (revenue times its rate). Orders are distinct order ids; money is summed
    over distinct order rows, so a row logged twice counts once."""
    ev = _events(spark, base_dir).where(F.col("user_id").isNotNull())
    first = ev.groupBy("user_id").agg(F.min(F.struct("datetime", "source", "device_type")).alias("_f")) \
        .select("user_id", F.col("_f.source").alias("source"), F.col("_f.device_type").alias("device_type"))
    orders = ev.where(F.col("event") == "order").distinct()
    per_user = orders.groupBy("user_id").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("revenue").alias("revenue"),
        F.sum(F.col("revenue") * F.col("commission")).alias("commission"))
    users = first.join(per_user, "user_id", "left")
    return users.groupBy("source", "device_type").agg(
        F.count(F.lit(1)).cast("long").alias("users"),
        F.count_if(F.col("orders").isNotNull()).cast("long").alias("ordering_users"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("orders"),
        F.sum("revenue").alias("revenue"), F.sum("commission").alias("commission"))


def daily_ordering_users(spark: SparkSession, base_dir: str, city_id: int = CITY_ID,
                         start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Daily distinct users with an order in one city and period (the dashboard's DAU)."""
    ev = _city_period(_events(spark, base_dir), city_id, start, end).where(F.col("event") == "order")
    return ev.groupBy("log_date").agg(F.count_distinct("user_id").cast("long").alias("dau"))


def daily_conversion_rate(spark: SparkSession, base_dir: str, city_id: int = CITY_ID,
                          start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Daily share of active users who ordered, in one city and period."""
    ev = _city_period(_events(spark, base_dir), city_id, start, end)
    per_user = ev.groupBy("log_date", "user_id").agg(
        F.max(F.when(F.col("event") == "order", 1).otherwise(0)).alias("ordered"))
    daily = per_user.groupBy("log_date").agg(
        F.count("user_id").cast("long").alias("active_users"),
        F.coalesce(F.sum(F.when(F.col("user_id").isNotNull(), F.col("ordered"))), F.lit(0))
        .cast("long").alias("ordering_users"))
    return daily.withColumn("conversion_rate",
                            F.try_divide(F.col("ordering_users").cast("double"), F.col("active_users")))


def dau_approx(spark: SparkSession, base_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate daily distinct users per city, for very large logs.

    Uses the DataSketches HLL sketch built into Spark: small groups are kept as
    exact lists of hashed coupons, large ones as a fixed-size sketch of 2^k
    registers (relative error about 1.04 / 2^(k/2), 0.8% for k = 14), so task
    memory does not grow with the number of users and sketches could be merged
    across days."""
    ev = _events(spark, base_dir)
    return ev.groupBy("log_date", "city_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("double").alias("approx_users"))


def user_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per Monday-start week: active users, and how many of them are new, were also
    active the week before, or are back after a break; and users lost since the week
    before. Every week from the first to the last is listed."""
    weeks = (_events(spark, base_dir).where(F.col("user_id").isNotNull())
             .select("user_id", period_start("log_date", "week").alias("week_start")).distinct())
    own = Window.partitionBy("user_id").orderBy("week_start")
    before, after = F.lag("week_start").over(own), F.lead("week_start").over(own)
    week = F.col("week_start")
    seen = weeks.select(
        week, before.isNull().alias("new"), F.coalesce(before == F.date_sub(week, 7), F.lit(False)).alias("kept"),
        F.coalesce(after == F.date_add(week, 7), F.lit(False)).alias("stays"))
    per_week = seen.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("active"), F.count_if("new").alias("new"), F.count_if("kept").alias("kept"),
        F.count_if(~F.col("stays")).alias("leaving"))
    span = per_week.agg(F.min("week_start").alias("a"), F.max("week_start").alias("b")).where("a is not null")
    spine = span.select(F.explode(F.expr("sequence(a, b, interval 7 days)")).alias("week_start"))
    lost = per_week.select(F.date_add("week_start", 7).alias("week_start"), F.col("leaving").alias("lost"))
    count = {name: F.coalesce(name, F.lit(0)).cast("long") for name in ("active", "new", "kept", "lost")}
    return (spine.join(per_week, "week_start", "left").join(lost, "week_start", "left").select(
        "week_start", count["active"].alias("active_users"), count["new"].alias("new_users"),
        count["kept"].alias("kept_users"), (count["active"] - count["new"] - count["kept"]).alias("returned_users"),
        count["lost"].alias("lost_users")))


# ---------------------------------------------------------------- revenue

def monthly_order_commission(spark: SparkSession, base_dir: str, city_id: int = CITY_ID,
                             start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Per month: distinct orders, platform commission and commission per order."""
    ev = _city_period(_events(spark, base_dir), city_id, start, end).where(F.col("revenue").isNotNull())
    monthly = ev.groupBy(period_start("log_date", "month").alias("month")).agg(
        F.count_distinct("order_id").cast("long").alias("orders"),
        F.coalesce(F.sum(_commission()), F.lit(0).cast("decimal(38,12)")).alias("_sum"))
    return monthly.select(
        "month", "orders", round_decimal(F.col("_sum"), 2).alias("commission_total"),
        round_decimal(F.when(F.col("orders") > 0, F.col("_sum") / F.col("orders")), 2).alias("commission_per_order"))


def _partner_commission(spark: SparkSession, base_dir: str, city_id: int, start: str, end: str) -> DataFrame:
    ev = _city_period(_events(spark, base_dir), city_id, start, end).where(F.col("revenue").isNotNull())
    partners = read_table(spark, base_dir, "delivery_partners")
    joined = ev.join(partners, ["rest_id", "city_id"])
    return joined.groupBy("rest_id", "chain", "type").agg(
        F.coalesce(F.sum(_commission()), F.lit(0).cast("decimal(38,12)")).alias("_sum"))


def chain_commission(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per restaurant chain, over the whole log: spellings of its name, restaurants,
    distinct orders and platform commission. Names that differ only by case or outer
    white space are one chain."""
    partners = read_table(spark, base_dir, "delivery_partners").select(
        clean_text("chain").alias("name"), "chain", "rest_id", "city_id")
    chains = partners.groupBy("name").agg(F.count_distinct("chain").alias("spellings"),
                                          F.count_distinct("rest_id").alias("restaurants"))
    earned = (_events(spark, base_dir).where(F.col("event") == "order")
              .join(partners.select("rest_id", "city_id", "name").distinct(), ["rest_id", "city_id"])
              .groupBy("name").agg(F.count_distinct("order_id").alias("orders"), F.sum(_commission()).alias("_sum")))
    return chains.join(earned, "name", "left").select(
        F.col("name").alias("chain"), "spellings", "restaurants", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        round_decimal(F.coalesce("_sum", F.lit(0)), 2).alias("commission"))


def top_partners_by_commission(spark: SparkSession, base_dir: str, k: int = 3, city_id: int = CITY_ID,
                               start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """The k restaurants that earned the platform most commission, with chain and kind."""
    per = _partner_commission(spark, base_dir, city_id, start, end)
    top = per.orderBy(F.col("_sum").desc(), F.col("rest_id").asc()).limit(k)
    return top.select("rest_id", "chain", "type", round_decimal(F.col("_sum"), 2).alias("ltv"))


def top_dishes_of_top_partners(spark: SparkSession, base_dir: str, k_partners: int = 2, k_dishes: int = 5,
                               city_id: int = CITY_ID, start: str = PERIOD_START,
                               end: str = PERIOD_END) -> DataFrame:
    """The dish groups earning most commission at the top-earning restaurants.

    The top restaurants are a k-row result, so they are broadcast to filter the
    log; dishes are matched on object and restaurant together."""
    top = (_partner_commission(spark, base_dir, city_id, start, end)
           .orderBy(F.col("_sum").desc(), F.col("rest_id").asc()).limit(k_partners).select("rest_id", "chain"))
    ev = _city_period(_events(spark, base_dir), city_id, start, end).where(F.col("revenue").isNotNull())
    dishes = read_table(spark, base_dir, "delivery_dishes")
    rows = ev.join(F.broadcast(top), "rest_id").join(dishes, ["object_id", "rest_id"])
    groups = rows.groupBy("chain", "name", "spicy", "fish", "meat").agg(
        F.coalesce(F.sum(_commission()), F.lit(0).cast("decimal(38,12)")).alias("_sum"))
    best = groups.orderBy(F.col("_sum").desc(), F.col("name").asc(), F.col("chain").asc()).limit(k_dishes)
    return best.select("chain", "name", "spicy", "fish", "meat", round_decimal(F.col("_sum"), 2).alias("ltv"))


def dish_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each dish's number and share of ordered rows, with its name and restaurant."""
    ev = _events(spark, base_dir).where((F.col("event") == "order") & F.col("object_id").isNotNull())
    total = scalar_row(ev, n=F.count(F.lit(1)))["n"]
    per = ev.groupBy("object_id").agg(F.count(F.lit(1)).alias("orders"))
    dishes = read_table(spark, base_dir, "delivery_dishes").select("object_id", "name", "rest_id")
    return per.join(dishes, "object_id", "left").select(
        "object_id", "name", "rest_id", F.col("orders").cast("long"),
        (F.col("orders") / total.cast("double")).alias("share"))


def dish_companions(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Per dish the k other dishes of its restaurant that most of its users looked at,
    put in the cart or ordered as well, with the share of the dish's users.

    Users who touched the same dishes of a restaurant are counted together first, so
    pairs are formed once per different set of dishes; a set is at most a menu long."""
    touched = (_events(spark, base_dir)
               .where(F.col("user_id").isNotNull() & F.col("rest_id").isNotNull() & F.col("object_id").isNotNull())
               .groupBy("rest_id", "user_id").agg(F.sort_array(F.collect_set("object_id")).alias("dishes"))
               .groupBy("rest_id", "dishes").agg(F.count(F.lit(1)).alias("users")))
    pairs = (touched.select("rest_id", "users", F.explode("dishes").alias("object_id"), "dishes")
             .select("rest_id", "users", "object_id", F.explode("dishes").alias("companion_id"))
             .groupBy("rest_id", "object_id", "companion_id").agg(F.sum("users").alias("users")))
    dish = Window.partitionBy("rest_id", "object_id")
    itself = F.col("companion_id") == F.col("object_id")
    # the dish itself has all its users and comes first
    rank = F.row_number().over(dish.orderBy(itself.desc(), F.desc("users"), "companion_id")) - 1
    return (pairs.withColumns({"rank": rank, "all": F.max(F.when(itself, F.col("users"))).over(dish)})
            .where(F.col("rank").between(1, k))
            .select("rest_id", "object_id", "rank", "companion_id", "users", (F.col("users") / F.col("all")).alias("share")))


# ---------------------------------------------------------------- retention

def retention_curve(spark: SparkSession, base_dir: str, city_id: int = CITY_ID, start: str = PERIOD_START,
                    cohort_end: str = COHORT_END, end: str = PERIOD_END, max_day: int = 7,
                    by: str | None = None) -> DataFrame:
    """Users of one city's cohorts active on each of days 0..max_day after their first
    visit; with `by`, per cohort week or month."""
    period = [dt.date.fromisoformat(day) for day in (start, end, cohort_end)]
    return day_retention(_events(spark, base_dir).where(F.col("city_id") == city_id), *period, max_day, by)


def retention_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The retention curve per first-visit month."""
    return retention_curve(spark, base_dir, by="month")


# ---------------------------------------------------------------- funnels

def funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users per funnel step, as percents of the first and previous steps."""
    return funnel_of(_events(spark, base_dir), [(s, [s]) for s in FUNNEL_STEPS])


def funnel_by_device(spark: SparkSession, base_dir: str) -> DataFrame:
    """The funnel per device type."""
    return funnel_of(_events(spark, base_dir), [(s, [s]) for s in FUNNEL_STEPS], by="device_type")


# ---------------------------------------------------------------- RFM

def rfm_values(spark: SparkSession, base_dir: str, as_of: str = RFM_AS_OF) -> DataFrame:
    """Per ordering user: whole days since the last order, order rows and commission."""
    ts = F.lit(as_of).cast("timestamp_ntz")
    ev = _events(spark, base_dir).where(
        (F.col("event") == "order") & F.col("user_id").isNotNull() & (F.col("datetime") <= ts))
    per_row = round_decimal(_commission(), 2)
    agg = ev.groupBy("user_id").agg(
        F.max("datetime").alias("_last"), F.count("order_id").cast("long").alias("frequency"),
        F.coalesce(F.sum(per_row), F.lit(0)).alias("_m"))
    return agg.select("user_id", elapsed_days(ts, F.col("_last")).alias("recency"), "frequency",
                      F.col("_m").cast("decimal(38,2)").alias("monetary"))


def rfm_segments(spark: SparkSession, base_dir: str, as_of: str = RFM_AS_OF) -> DataFrame:
    """Users and percent share per three-digit RFM code."""
    return rfm_segments_of(rfm_scores(written_once(rfm_values(spark, base_dir, as_of), "rfm-values")))


def rfm_groups(spark: SparkSession, base_dir: str, as_of: str = RFM_AS_OF) -> DataFrame:
    """RFM codes rolled up into loyal, lapsed, low-value and regular users."""
    return rfm_named_groups(rfm_scores(written_once(rfm_values(spark, base_dir, as_of), "rfm-values")))


def rfm_distributions(spark: SparkSession, base_dir: str, as_of: str = RFM_AS_OF) -> DataFrame:
    """Histograms of recency, frequency and monetary value over the ordering users, to
    choose the limits of the scores."""
    values = written_once(rfm_values(spark, base_dir, as_of), "rfm-values")
    out = None
    for measure, bins in RFM_BINS.items():
        part = histogram(values, measure, bins).select(F.lit(measure).alias("measure"), "bin", "lower", "upper",
                                                       F.col("rows").alias("users"))
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- restaurants

def partner_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per restaurant: order rows, mean basket revenue and distinct dishes touched."""
    ev = _events(spark, base_dir).where(F.col("rest_id").isNotNull())
    return ev.groupBy("rest_id").agg(
        F.count("order_id").cast("long").alias("orders"),
        rounded_mean("revenue", 2).alias("avg_revenue"),
        F.count_distinct("object_id").cast("long").alias("objects"))


def _cluster_points(spark: SparkSession, base_dir: str) -> DataFrame:
    feats = partner_features(spark, base_dir).where(F.col("avg_revenue").isNotNull())
    return standardize(feats, FEATURES)


def partner_kmeans_elbow(spark: SparkSession, base_dir: str, max_k: int = 10) -> DataFrame:
    """Within-cluster sum of squares of restaurant clusterings for k = 1..max_k."""
    points = _cluster_points(spark, base_dir)
    costs = kmeans_elbow(points, [f"{c}_z" for c in FEATURES], range(1, max_k + 1))
    return spark.createDataFrame(costs, "k int, wcss double")


def partner_clusters(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """k clusters of restaurants, numbered by ascending mean standardised orders,
    with size and mean unscaled features."""
    points = _cluster_points(spark, base_dir)
    labelled = kmeans_labels(points, [f"{c}_z" for c in FEATURES], k)
    per = labelled.groupBy(F.col("cluster").alias("raw")).agg(
        F.count(F.lit(1)).cast("long").alias("restaurants"), F.avg("orders_z").alias("_order_z"),
        F.avg("orders").alias("mean_orders"), F.avg("avg_revenue").alias("mean_avg_revenue"),
        F.avg("objects").alias("mean_objects"))
    w = Window.orderBy("_order_z", "raw")
    return per.select((F.row_number().over(w) - 1).cast("int").alias("cluster"), "restaurants", "mean_orders",
                      "mean_avg_revenue", "mean_objects")


# ---------------------------------------------------------------- data quality

def duplicate_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surplus copies and rows in repeated groups, over whole rows and over (visit, event, time)."""
    return duplicate_profile_of(_events(spark, base_dir),
                                {"all_columns": None, "visit_event_time": ["visit_id", "event", "datetime"]})


def id_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per id column of the log: rows, missing ids, fractional ids and ids
    that are not whole numbers (missing or fractional), before ids are used as
    join and grouping keys."""
    return non_integral_counts(_events(spark, base_dir), ["user_id", "visit_id", "object_id", "order_id"])


def numeric_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Range and narrowest storage type of each numeric column of the log."""
    return numeric_ranges_of(_events(spark, base_dir),
                             ["user_id", "city_id", "visit_id", "object_id", "order_id", "revenue", "delivery",
                              "commission"])
