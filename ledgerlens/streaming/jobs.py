"""The live reports: delivery orders per day and city, dishes left in carts, the history
of active users, app activity per day and channel, and the A/B test's cumulative
deposits per user.

Each takes (spark, base_dir) like the batch reports, streams the table's
files from `base_dir`, keeps the result table up to date and returns it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.calendar import period_start
from ledgerlens.functions.numeric import money_product, round_decimal
from ledgerlens.plans.refresh import run_folder, store_tables
from ledgerlens.plans.trial import AB_TEST, ARMS, running_arpu
from ledgerlens.sources.tables import SCHEMAS, table_path
from ledgerlens.streaming.incremental import (read_batches, read_result, read_stream, run_batches, run_incremental,
                                              stream_folder, write_batch)

ORDERS_SCHEMA = T.StructType([
    T.StructField("log_date", T.DateType()), T.StructField("city_id", T.IntegerType()),
    T.StructField("order_rows", T.LongType()), T.StructField("orders", T.LongType()),
    T.StructField("ordering_users", T.LongType()), T.StructField("commission", T.DecimalType(38, 2))])
ACTIVE_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("channel", T.StringType()),
    T.StructField("active_users", T.LongType()), T.StructField("sessions", T.LongType())])


def orders_per_day(order_rows: DataFrame) -> DataFrame:
    """Per (log_date, city_id) of 'order' rows: rows, distinct orders and users, commission."""
    return order_rows.groupBy("log_date", "city_id").agg(
        F.count(F.lit(1)).cast("long").alias("order_rows"), F.count_distinct("order_id").cast("long").alias("orders"),
        F.count_distinct("user_id").cast("long").alias("ordering_users"),
        round_decimal(F.coalesce(F.sum(money_product("revenue", "commission")), F.lit(0)), 2).alias("commission"))


def delivery_orders_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily order rows, orders, ordering users and commission per city, kept up to date."""
    def prepare(batch):
        return batch.where(F.col("event") == "order").select(
            "log_date", "city_id", "user_id", "order_id", "revenue", "commission")

    path = run_incremental(spark, table_path(base_dir, "delivery_events"), SCHEMAS["delivery_events"],
                           "delivery_orders", prepare, "log_date", orders_per_day, ORDERS_SCHEMA.fieldNames(),
                           out_dir, max_files_per_trigger)
    return read_result(spark, path, ORDERS_SCHEMA)


def active_per_day(sessions: DataFrame) -> DataFrame:
    """Per (date, channel): distinct users and sessions."""
    return sessions.groupBy("date", "channel").agg(
        F.count_distinct("user_id").cast("long").alias("active_users"), F.count(F.lit(1)).cast("long").alias("sessions"))


def app_active_users_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily active users and sessions per channel, kept up to date."""
    def prepare(batch):
        return batch.select(F.to_date("session_start").alias("date"), "channel", "user_id")

    path = run_incremental(spark, table_path(base_dir, "app_visits"), SCHEMAS["app_visits"], "app_active_users",
                           prepare, "date", active_per_day, ACTIVE_SCHEMA.fieldNames(), out_dir, max_files_per_trigger)
    return read_result(spark, path, ACTIVE_SCHEMA)


def trial_cumulative_arpu_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Cumulative deposits per user per arm of the A/B test, kept up to date.

    State: each user's first date, and per arm and date the amount and the users first
    seen then. A batch looks up its own users' first dates and stores only what it
    changes; a user first seen earlier than known moves from one date to the other."""
    source = table_path(base_dir, "trial_events")
    folder = stream_folder(spark, "trial_arpu_state", source, out_dir)
    first_seen = "ab_group string, user_id string, date date"
    daily = "ab_group string, date date, amount decimal(38,6), new_users long"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.where((F.col("ab_test") == AB_TEST) & F.col("ab_group").isin(*ARMS))
                .select("ab_group", "user_id", F.to_date("event_ts").alias("date"), "amount"))
        known = (read_batches(batch.sparkSession, f"{folder}/first_seen", first_seen, batch_id)
                 .groupBy("ab_group", "user_id").agg(F.min("date").alias("known")))
        earlier = (rows.groupBy("ab_group", "user_id").agg(F.min("date").alias("date"))
                   .join(known, ["ab_group", "user_id"], "left").where("known is null or date < known"))
        write_batch(earlier.select("ab_group", "user_id", "date"), f"{folder}/first_seen", batch_id)
        none = F.lit(0).cast("decimal(38,6)")
        changes = (
            rows.select("ab_group", "date", F.coalesce(F.col("amount").cast("decimal(38,6)"), none).alias("amount"),
                        F.lit(0).alias("new_users"))
            .unionByName(earlier.select("ab_group", "date", none.alias("amount"), F.lit(1).alias("new_users")))
            .unionByName(earlier.where("known is not null").select("ab_group", F.col("known").alias("date"),
                                                                   none.alias("amount"), F.lit(-1).alias("new_users"))))
        write_batch(changes.groupBy("ab_group", "date").agg(
            F.sum("amount").cast("decimal(38,6)").alias("amount"), F.sum("new_users").alias("new_users")),
            f"{folder}/daily", batch_id)

    run_batches(read_stream(spark, source, SCHEMAS["trial_events"], max_files_per_trigger), folder, handle)
    changes = read_batches(spark, f"{folder}/daily", daily)
    return _table(spark, running_arpu(changes.groupBy("ab_group", "date").agg(
        F.sum("amount").alias("amount"), F.sum("new_users").alias("new_users"))), "trial_cumulative_arpu_live", out_dir)


def _table(spark: SparkSession, rows: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Write a stream's current result and show it under its name, in place of the last one."""
    folder = run_folder(spark, out_dir, name)
    store_tables(spark, [(name, rows)], folder)
    return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")


def delivery_abandoned_carts_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Dishes left in the cart by visits that never ordered, with the user and the time
    they were last added, kept up to date.

    Spark's state store holds each visit's cart, user and whether it ordered. Only the
    visits that a batch changes are stored again; their newest state counts, so a late
    order takes its visit off the list."""
    source = table_path(base_dir, "delivery_events")
    folder = stream_folder(spark, "abandoned_carts", source, out_dir)
    dish = F.when((F.col("event") == "add_to_cart") & F.col("object_id").isNotNull(), F.struct("object_id", "datetime"))
    visits = read_stream(spark, source, SCHEMAS["delivery_events"], max_files_per_trigger).groupBy("visit_id").agg(
        F.min("user_id").alias("user_id"), F.coalesce(F.bool_or(F.col("event") == "order"), F.lit(False)).alias("ordered"),
        F.collect_set(dish).alias("added"))
    run_batches(visits, folder, lambda batch, batch_id: write_batch(batch, f"{folder}/visits", batch_id), "update")
    state = "user_id long, ordered boolean, added array<struct<object_id:long,datetime:timestamp_ntz>>"
    newest = (read_batches(spark, f"{folder}/visits", f"visit_id long, {state}").groupBy("visit_id")
              .agg(F.max_by(F.struct("user_id", "ordered", "added"), "batch_id").alias("visit")))
    carts = (newest.where("not visit.ordered").select("visit_id", "visit.user_id", F.inline("visit.added"))
             .groupBy("visit_id", "object_id").agg(F.min("user_id").alias("user_id"), F.max("datetime").alias("last_added")))
    return _table(spark, carts, "delivery_abandoned_carts", out_dir)


def delivery_active_users_history(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                  max_files_per_trigger: int | None = None, lg_config_k: int = 14) -> DataFrame:
    """Approximate active users per day, week and month and city, from stored daily
    sketches (relative error about 0.8%).

    A batch merges its sketches into those of the days it touches and stores these days
    anew; each day's newest version counts. Merging the same users again changes
    nothing, so a day may be loaded twice. Weeks and months merge stored days."""
    source = table_path(base_dir, "delivery_events")
    folder = stream_folder(spark, "active_users_history", source, out_dir)
    schema = "log_date date, city_id int, users binary"

    def newest(before: int | None = None, dates: list | None = None) -> DataFrame:
        days = read_batches(spark, f"{folder}/days", schema, before)
        days = days if dates is None else days.where(F.col("log_date").isin(dates))
        latest = days.groupBy("log_date").agg(F.max("batch_id").alias("batch_id"))
        return days.join(latest, ["log_date", "batch_id"]).select("log_date", "city_id", "users")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # at most one row per calendar date
        dates = [row[0] for row in batch.select("log_date").distinct().collect()]
        fresh = batch.groupBy("log_date", "city_id").agg(F.hll_sketch_agg("user_id", lg_config_k).alias("users"))
        merged = fresh.unionByName(newest(batch_id, dates)).groupBy("log_date", "city_id").agg(
            F.hll_union_agg("users").alias("users"))
        write_batch(merged, f"{folder}/days", batch_id)

    run_batches(read_stream(spark, source, SCHEMAS["delivery_events"], max_files_per_trigger), folder, handle)
    grains = F.array(*[F.struct(F.lit(grain).alias("grain"), period_start("log_date", grain).alias("period_start"))
                       for grain in ("day", "week", "month")])
    return (newest().select("city_id", "users", F.inline(grains)).groupBy("grain", "period_start", "city_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("approx_users")))
