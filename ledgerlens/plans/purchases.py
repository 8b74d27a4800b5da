"""Payer analytics over app sessions and purchases: how purchase amounts are
distributed, how many purchases carry no money, how payers differ from
non-payers in activity, and the payer share per region and device.

A purchase is a distinct purchase row: an exact repeat of a row is the same
purchase logged twice. A payer is a user whose purchases add up to more than
zero, so a user with only zero-amount purchases is a buyer but not a payer.

Scale notes: every per-user figure is an aggregation by user_id (map-side
partial aggregation collapses a user holding many rows before the shuffle);
per-user tables are joined on user_id, both sides already hash-partitioned by
the key. The median is an exact distributed selection, not a single-task
aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import safe_div
from ledgerlens.operators.quantiles import exact_quantile_row
from ledgerlens.sources import read_table


def _purchases(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "app_orders").distinct()


def _sessions(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "app_visits").distinct()


def purchase_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: purchases, buyers, purchases with an amount, total revenue and
    the minimum, maximum, mean, median and sample deviation of the amounts."""
    buys = _purchases(spark, base_dir)
    median = exact_quantile_row(buys, "revenue", [0.5])[0]
    stats = buys.agg(
        F.count(F.lit(1)).cast("long").alias("purchases"),
        F.count_distinct("user_id").cast("long").alias("buyers"),
        F.count("revenue").cast("long").alias("amounts"),
        F.sum("revenue").alias("total_revenue"), F.min("revenue").alias("min_amount"),
        F.max("revenue").alias("max_amount"), F.avg("revenue").alias("mean_amount"),
        F.stddev_samp("revenue").alias("std_amount"))
    return stats.select("purchases", "buyers", "amounts", "total_revenue", "min_amount", "max_amount",
                        "mean_amount", median.alias("median_amount"), "std_amount")


def zero_purchase_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: purchases with an amount, how many are zero and their share;
    buyers, and how many buyers only ever made zero-amount purchases."""
    buys = _purchases(spark, base_dir).where(F.col("revenue").isNotNull())
    per_user = buys.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max(F.abs("revenue")).alias("_top"))
    users = per_user.agg(F.count(F.lit(1)).cast("long").alias("buyers"),
                         F.count_if(F.col("_top") == 0).cast("long").alias("zero_only_buyers"))
    rows = buys.agg(F.count(F.lit(1)).cast("long").alias("purchases"),
                    F.count_if(F.col("revenue") == 0).cast("long").alias("zero_purchases"))
    u = users.select(F.struct("*").alias("u")).scalar()
    return rows.select(
        "purchases", "zero_purchases", safe_div(F.col("zero_purchases"), F.col("purchases")).alias("zero_share"),
        u["buyers"].alias("buyers"), u["zero_only_buyers"].alias("zero_only_buyers"),
        safe_div(u["zero_only_buyers"], u["buyers"]).alias("zero_only_share"))


def _per_user(spark, base_dir) -> DataFrame:
    """Per known user (a session or a purchase): sessions, purchases, revenue."""
    sessions = _sessions(spark, base_dir).where(F.col("user_id").isNotNull()) \
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"))
    buys = _purchases(spark, base_dir).where(F.col("user_id").isNotNull()) \
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("purchases"), F.sum("revenue").alias("revenue"))
    both = sessions.join(buys, "user_id", "full")
    return both.select("user_id", F.coalesce("sessions", F.lit(0)).alias("sessions"),
                       F.coalesce("purchases", F.lit(0)).alias("purchases"),
                       F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def payer_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payers against non-payers: users, sessions, purchases and revenue, in
    total and per user."""
    users = _per_user(spark, base_dir)
    cls = F.when(F.col("revenue") > 0, F.lit("payer")).otherwise(F.lit("non_payer")).alias("user_class")
    per = users.groupBy(cls).agg(
        F.count(F.lit(1)).cast("long").alias("users"), F.sum("sessions").cast("long").alias("sessions"),
        F.sum("purchases").cast("long").alias("purchases"), F.sum("revenue").alias("revenue"))
    return per.select("user_class", "users", "sessions", "purchases", "revenue",
                      safe_div(F.col("sessions"), F.col("users")).alias("sessions_per_user"),
                      safe_div(F.col("purchases"), F.col("users")).alias("purchases_per_user"),
                      safe_div(F.col("revenue"), F.col("users")).alias("revenue_per_user"))


def payer_share_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payer share overall, per region and per region and device of the first
    session: users, payers, share, purchases, revenue, mean purchase and
    revenue per payer. `level` names the grouping of each row."""
    first = _sessions(spark, base_dir).where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min(F.struct("session_start", "channel", "region", "device")).alias("_f")) \
        .select("user_id", F.col("_f.region").alias("region"), F.col("_f.device").alias("device"))
    buys = _purchases(spark, base_dir).where(F.col("user_id").isNotNull()) \
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("purchases"), F.sum("revenue").alias("revenue"))
    users = first.join(buys, "user_id", "left")
    rolled = users.rollup("region", "device").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).cast("long").alias("users"),
        F.count_if(F.col("revenue") > 0).cast("long").alias("payers"),
        F.coalesce(F.sum("purchases"), F.lit(0)).cast("long").alias("purchases"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    level = F.when(F.col("_g") == 3, F.lit("all")).when(F.col("_g") == 1, F.lit("region")) \
        .otherwise(F.lit("region_device"))
    return rolled.select(
        level.alias("level"), "region", "device", "users", "payers",
        safe_div(F.col("payers"), F.col("users")).alias("payer_share"), "purchases", "revenue",
        safe_div(F.col("revenue"), F.col("purchases")).alias("mean_purchase"),
        safe_div(F.col("revenue"), F.col("payers")).alias("revenue_per_payer"))
