"""Acquisition profiles, cost allocation and cohort retention."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import period_start
from ledgerlens.functions.numeric import exact_ratio


def first_touch_profiles(visits: DataFrame, user_col: str = "user_id", ts_col: str = "session_start",
                         attrs: Sequence[str] = ("channel",)) -> DataFrame:
    """Per user: the date of the earliest session and that session's attributes.

    Ties on the timestamp go to the smallest attribute values in the order
    given. Output: user, first_ts, first_dt and first_{attr} for each attr."""
    first = F.min(F.struct(F.col(ts_col).alias("ts"), *[F.col(a).alias(a) for a in attrs])).alias("first")
    agg = visits.where(F.col(user_col).isNotNull()).groupBy(user_col).agg(first)
    return agg.select(user_col, F.col("first.ts").alias("first_ts"), F.to_date("first.ts").alias("first_dt"),
                      *[F.col(f"first.{a}").alias(f"first_{a}") for a in attrs])


def allocate_cac(profiles: DataFrame, costs: DataFrame, date_col: str = "dt", channel_col: str = "channel",
                 cost_col: str = "costs") -> DataFrame:
    """Add `cac`: the spend of the user's acquisition day and channel split evenly
    over the users acquired then. NULL when no spend row exists; spend of days
    and channels that acquired nobody is lost.

    Spend is at most one row per day and channel after the first aggregation,
    so the per-(day, channel) unit costs are a calendar-sized table joined by key."""
    spend = costs.groupBy(F.col(date_col).alias("first_dt"), F.col(channel_col).alias("first_channel")) \
        .agg(F.sum(cost_col).alias("_spend"))
    sizes = profiles.groupBy("first_dt", "first_channel").agg(F.count(F.lit(1)).alias("_n"))
    unit = sizes.join(spend, ["first_dt", "first_channel"]).select(
        "first_dt", "first_channel", (F.col("_spend") / F.col("_n")).alias("cac"))
    return profiles.join(unit, ["first_dt", "first_channel"], "left")


def day_retention(events: DataFrame, start: dt.date, end: dt.date, cohort_end: dt.date, max_day: int = 7,
                  by: str | None = None, digits: int = 2) -> DataFrame:
    """Users active on each day since their first visit, over the running maximum.

    `events` holds (user_id, first_date, log_date). Cohorts are users with a first_date
    from `start` to `cohort_end`; activity counts from `start` to `end`. One pass sets a
    bit per active day of a user, in words of 60 days, and each first date reads the bits
    of the days after it: no user meets its activity in a join. With `by`, a calendar
    grain, there is a curve per cohort period (column cohort_<grain>). retention_rate
    divides each day's users by the largest count of any earlier or equal day of the same
    curve (not by the cohort size), rounded half away from zero."""
    first, day = F.col("first_date"), F.datediff("log_date", F.lit(start))
    words = [F.bit_or(F.when(F.col("log_date").between(F.lit(start), F.lit(end)) & (F.floor(day / 60) == word),
                             F.call_function("shiftleft", F.lit(1).cast("long"), day - 60 * word)))
             for word in range((end - start).days // 60 + 1)]
    users = (events.where("user_id is not null").groupBy("user_id")
             .agg(F.array(*words).alias("words"),
                  F.collect_set(F.when(first.between(F.lit(start), F.lit(cohort_end)), first)).alias("firsts"))
             .where(F.size("firsts") > 0))

    def active_days(first_date: Column) -> Column:
        def active(age: Column) -> Column:
            at = F.datediff(first_date, F.lit(start)) + age
            return F.getbit(F.get("words", F.floor(at / 60).cast("int")), at % 60) == 1

        group = [period_start(first_date, by).alias("period")] if by else []
        ages = F.filter(F.sequence(F.lit(0), F.lit(max_day)), active)
        return F.transform(ages, lambda age: F.struct(*group, age.alias("day_since_install")))

    keys = [f"cohort_{by}"] if by else []
    # a user with several first dates counts once per curve and day
    counted = (users.select(F.inline(F.array_distinct(F.flatten(F.transform("firsts", active_days)))))
               .withColumnsRenamed({"period": f"cohort_{by}"})
               .groupBy(*keys, "day_since_install").agg(F.count(F.lit(1)).alias("retained_users")))
    w = (Window.partitionBy(*keys) if by else Window).orderBy("day_since_install") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counted.select(*keys, "day_since_install", "retained_users",
                          exact_ratio(F.col("retained_users"), F.max("retained_users").over(w), digits, scale=1)
                          .alias("retention_rate"))
