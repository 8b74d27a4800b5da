"""Investing-app event history and its onboarding A/B test: funnels,
acquisition, assignment checks, metric tests, cumulative views and bootstrap.

Every function takes (spark, base_dir, ...) and returns a lazy DataFrame.

A user is taken per group: someone with rows in both groups counts in each
group with that group's rows. All tests reduce to one row per (group, user)
first; the per-arm moments are then a small aggregate, and test statistics
are column arithmetic on one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import exact_ratio
from ledgerlens.functions.stats import two_proportion_z
from ledgerlens.operators.bootstrap import quantile_diff_replicates
from ledgerlens.operators.experiments import arm_moments, with_student_test, with_welch_test
from ledgerlens.operators.funnel import funnel
from ledgerlens.operators.profiling import histogram
from ledgerlens.operators.quantiles import exact_quantiles
from ledgerlens.operators.relational import first_values
from ledgerlens.session import written_once
from ledgerlens.sources import read_table

AB_TEST = "onboarding_v2"
ARMS = ("control", "test")
DEPOSITS = ("first_deposit", "second_deposit")
RISK_LEVELS = ("low", "medium", "high")
# The investing app's funnel; 'introduction' is not a step.
FUNNEL_STEPS = [("install / open_web", ["install", "open_web"]), ("registration", ["registration"]),
                ("main_page", ["main_page"]), ("onboarding_complete", ["onboarding_complete"]),
                ("first_deposit", ["first_deposit"]), ("asset_purchase", ["asset_purchase"]),
                ("second_deposit", ["second_deposit"])]


def _events(spark, base_dir):
    return read_table(spark, base_dir, "trial_events")


def _test_rows(spark, base_dir, any_group: bool = False) -> DataFrame:
    ev = _events(spark, base_dir).where(F.col("ab_test") == AB_TEST)
    return ev.where(F.col("ab_group").isNotNull() if any_group else F.col("ab_group").isin(*ARMS))


# ---------------------------------------------------------------- whole app

def app_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users per funnel step over all events."""
    return funnel(_events(spark, base_dir), FUNNEL_STEPS, event_col="event_name")


def funnel_by_arm(spark: SparkSession, base_dir: str) -> DataFrame:
    """The funnel per arm of the test, percents to one place."""
    return funnel(_test_rows(spark, base_dir), FUNNEL_STEPS, event_col="event_name", by="ab_group",
                  by_values=list(ARMS), digits=1)


def acquisition_trend(spark: SparkSession, base_dir: str, window: int = 14) -> DataFrame:
    """Daily new users with a trailing mean over the last `window` dates that have users."""
    firsts = _events(spark, base_dir).groupBy("user_id").agg(F.min("first_dt").alias("first_dt"))
    daily = firsts.groupBy("first_dt").agg(F.count(F.lit(1)).cast("long").alias("new_users"))
    w = Window.orderBy("first_dt").rowsBetween(1 - window, Window.currentRow)
    return daily.withColumn("trailing_mean", F.avg("new_users").over(w))


def arpu(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deposit amount per user over all users, payers or not, and per payer."""
    per_user = _events(spark, base_dir).groupBy("user_id").agg(
        F.sum("amount").alias("amount"), F.count("amount").alias("paid"))
    one = per_user.agg(F.count(F.lit(1)).cast("long").alias("users"),
                       F.count_if(F.col("paid") > 0).cast("long").alias("payers"),
                       F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"))
    return one.select("users", "payers", "total_amount",
                      F.try_divide(F.col("total_amount"), F.col("users")).alias("arpu"),
                      F.try_divide(F.col("total_amount"), F.col("payers")).alias("arppu"))


def payload_presence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event name: rows and rows with amount, asset and risk level filled."""
    return _events(spark, base_dir).groupBy("event_name").agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.count("amount").cast("long").alias("amount_rows"),
        F.count("asset").cast("long").alias("asset_rows"), F.count("risk_level").cast("long").alias("risk_rows"))


def _first_purchases(ev: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Per user with an asset purchase that has a risk level: each column's own first
    value among the purchases, and whether the user ever made a second deposit."""
    bought = F.col("event_name") == "asset_purchase"
    purchases = ev.select("user_id", "event_ts", "event_name", *[F.when(bought, F.col(c)).alias(c) for c in columns])
    return first_values(purchases, ["user_id"], columns, "event_ts", outcome=F.max(
        F.when(F.col("event_name") == "second_deposit", 1).otherwise(0))).where(F.col("risk_level").isNotNull())


def second_deposit_by_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of buyers with a second deposit, by risk level of their first purchase."""
    users = _first_purchases(_events(spark, base_dir), ("risk_level",))
    per = users.groupBy("risk_level").agg(F.count(F.lit(1)).cast("long").alias("users"),
                                          F.sum("outcome").cast("long").alias("second_depositors"))
    return per.withColumn("share_pct", F.lit(100.0) * F.col("second_depositors") / F.col("users"))


def deposit_histogram(spark: SparkSession, base_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of deposit amounts."""
    deposits = _events(spark, base_dir).where(F.col("event_name").isin(*DEPOSITS))
    return histogram(deposits, "amount", bins)


# ---------------------------------------------------------------- assignment checks

def arm_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users of the test seen in more than one group."""
    per = _test_rows(spark, base_dir, any_group=True).groupBy("user_id").agg(
        F.count_distinct("ab_group").cast("long").alias("groups"), F.count(F.lit(1)).cast("long").alias("test_rows"))
    return per.where(F.col("groups") > 1)


def _entering(spark, base_dir):
    rows = _test_rows(spark, base_dir).where(F.col("event_name").isin("install", "open_web"))
    return rows.groupBy("ab_group").agg(F.count_distinct("user_id").alias("n"))


def arm_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users entering each arm and the absolute and relative gap."""
    per = _entering(spark, base_dir)
    one = per.agg(F.coalesce(F.max(F.when(F.col("ab_group") == "control", F.col("n"))), F.lit(0))
                  .cast("long").alias("control_users"),
                  F.coalesce(F.max(F.when(F.col("ab_group") == "test", F.col("n"))), F.lit(0))
                  .cast("long").alias("test_users"))
    gap = F.abs(F.col("test_users") - F.col("control_users"))
    return one.select("control_users", "test_users", gap.cast("long").alias("gap"),
                      F.try_divide(F.lit(100.0) * gap, F.col("control_users")).alias("gap_pct"))


def arm_enrollment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily and cumulative new users per arm."""
    firsts = _test_rows(spark, base_dir).groupBy("ab_group", "user_id").agg(F.min("first_dt").alias("first_dt"))
    daily = firsts.groupBy("first_dt", "ab_group").agg(F.count(F.lit(1)).cast("long").alias("new_users"))
    w = Window.partitionBy("ab_group").orderBy("first_dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cum_users", F.sum("new_users").over(w).cast("long"))


# ---------------------------------------------------------------- metric tests

def compare_arpu(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deposits per user by arm, with a Student t-test on per-user totals."""
    units = _test_rows(spark, base_dir).groupBy("ab_group", "user_id").agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total"))
    m = with_student_test(arm_moments(units, "total"))
    abs_diff = F.col("test_mean") - F.col("control_mean")
    return m.select(F.col("control_n").alias("control_users"), F.col("test_n").alias("test_users"),
                    F.coalesce(F.col("control_sum"), F.lit(0.0)).alias("control_total"),
                    F.coalesce(F.col("test_sum"), F.lit(0.0)).alias("test_total"),
                    F.col("control_mean").alias("control_arpu"), F.col("test_mean").alias("test_arpu"),
                    abs_diff.alias("abs_diff"),
                    F.when(F.col("control_mean") != 0, F.lit(100.0) * abs_diff / F.col("control_mean"))
                    .alias("rel_diff_pct"), "t_stat", "df", "p_value")


def _conversion_units(spark, base_dir, base_event: str, goal_event: str) -> DataFrame:
    per = _test_rows(spark, base_dir).groupBy("ab_group", "user_id").agg(
        F.max(F.when(F.col("event_name") == base_event, 1).otherwise(0)).alias("base"),
        F.max(F.when(F.col("event_name") == goal_event, 1).otherwise(0)).alias("goal"))
    return per.where(F.col("base") == 1)


def _conversion_columns(m: DataFrame) -> list:
    rate_c = F.lit(100.0) * F.col("control_converted") / F.col("control_base")
    rate_t = F.lit(100.0) * F.col("test_converted") / F.col("test_base")
    rc = F.when(F.col("control_base") > 0, rate_c)
    rt = F.when(F.col("test_base") > 0, rate_t)
    return [F.col("control_base").cast("long"), F.col("control_converted").cast("long"), rc.alias("control_rate_pct"),
            F.col("test_base").cast("long"), F.col("test_converted").cast("long"), rt.alias("test_rate_pct"),
            (rt - rc).alias("lift_pts"), F.when(rc != 0, F.lit(100.0) * (rt - rc) / rc).alias("lift_pct")]


def compare_conversion(spark: SparkSession, base_dir: str, base_event: str = "registration",
                       goal_event: str = "first_deposit") -> DataFrame:
    """Conversion from the base to the goal event by arm, with a Student t-test on 0/1 outcomes."""
    m = with_student_test(arm_moments(_conversion_units(spark, base_dir, base_event, goal_event), "goal"))
    m = m.withColumns({"control_base": F.col("control_n"), "test_base": F.col("test_n"),
                       "control_converted": F.coalesce(F.col("control_sum"), F.lit(0.0)),
                       "test_converted": F.coalesce(F.col("test_sum"), F.lit(0.0))})
    return m.select(*_conversion_columns(m), "t_stat", "df", "p_value")


def compare_repeat_conversion(spark: SparkSession, base_dir: str, base_event: str = "first_deposit",
                              goal_event: str = "second_deposit") -> DataFrame:
    """Conversion from first to second deposit by arm, with a pooled two-proportion z-test."""
    m = arm_moments(_conversion_units(spark, base_dir, base_event, goal_event), "goal")
    m = m.withColumns({"control_base": F.col("control_n"), "test_base": F.col("test_n"),
                       "control_converted": F.coalesce(F.col("control_sum"), F.lit(0.0)),
                       "test_converted": F.coalesce(F.col("test_sum"), F.lit(0.0))})
    z, p = two_proportion_z(F.col("control_converted"), F.col("control_base"),
                            F.col("test_converted"), F.col("test_base"))
    return m.select(*_conversion_columns(m), z.alias("z_stat"), p.alias("p_value"))


def _payers(spark, base_dir) -> DataFrame:
    deposits = _test_rows(spark, base_dir).where(F.col("event_name").isin(*DEPOSITS))
    return deposits.groupBy("ab_group", "user_id").agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total"))


def compare_arppu(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deposits per depositing user by arm, with a Student t-test."""
    m = with_student_test(arm_moments(_payers(spark, base_dir), "total"))
    abs_diff = F.col("test_mean") - F.col("control_mean")
    return m.select(F.col("control_n").alias("control_payers"), F.col("test_n").alias("test_payers"),
                    F.col("control_mean").alias("control_arppu"), F.col("test_mean").alias("test_arppu"),
                    abs_diff.alias("abs_diff"),
                    F.when(F.col("control_mean") != 0, F.lit(100.0) * abs_diff / F.col("control_mean"))
                    .alias("rel_diff_pct"), "t_stat", "df", "p_value")


def compare_deposit_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size of single deposits by arm, each deposit a unit, with a Student t-test."""
    units = _test_rows(spark, base_dir).where(F.col("event_name").isin(*DEPOSITS) & F.col("amount").isNotNull())
    m = with_student_test(arm_moments(units, "amount"))
    abs_diff = F.col("test_mean") - F.col("control_mean")
    return m.select(F.col("control_n").alias("control_deposits"), F.col("test_n").alias("test_deposits"),
                    F.col("control_mean").alias("control_mean"), F.col("test_mean").alias("test_mean"),
                    abs_diff.alias("abs_diff"),
                    F.when(F.col("control_mean") != 0, F.lit(100.0) * abs_diff / F.col("control_mean"))
                    .alias("rel_diff_pct"), "t_stat", "df", "p_value")


def stratified_conversion(spark: SparkSession, base_dir: str, alpha: float = 0.05) -> DataFrame:
    """Second-deposit rate by risk level of the first purchase and arm, with a
    Student t-test per level at the Bonferroni-corrected alpha / levels."""
    users = _first_purchases(_test_rows(spark, base_dir, any_group=True), ("risk_level", "ab_group"))
    m = with_student_test(arm_moments(users, "outcome", by=["risk_level"]))
    levels = spark.createDataFrame([(r,) for r in RISK_LEVELS], "risk_level string")
    out = levels.join(m, "risk_level", "left")
    return out.select(
        "risk_level", F.coalesce(F.col("control_n"), F.lit(0)).cast("long").alias("control_users"),
        F.col("control_mean").alias("control_rate"),
        F.coalesce(F.col("test_n"), F.lit(0)).cast("long").alias("test_users"), F.col("test_mean").alias("test_rate"),
        "t_stat", "df", "p_value",
        (F.col("p_value") < F.lit(alpha / len(RISK_LEVELS))).alias("significant"))


# ---------------------------------------------------------------- cumulative views

def _daily_user_amounts(rows: DataFrame) -> DataFrame:
    """One row per (group, user, date) with that day's amount (0 if none)."""
    return rows.groupBy("ab_group", "user_id", F.to_date("event_ts").alias("date")).agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("a"))


def running_arpu(daily: DataFrame) -> DataFrame:
    """Per (date, group): amount so far over users seen so far, from the amount and the
    users first seen (new_users) per (ab_group, date)."""
    dates = daily.select("date").distinct()
    spine = dates.select("date", F.explode(F.array(*[F.lit(a) for a in ARMS])).alias("ab_group"))
    w = Window.partitionBy("ab_group").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = spine.join(daily, ["ab_group", "date"], "left").select(
        "date", "ab_group", F.sum(F.coalesce(F.col("amount"), F.lit(0).cast("decimal(38,6)"))).over(w).alias("total"),
        F.sum(F.coalesce(F.col("new_users"), F.lit(0))).over(w).alias("users"))
    return cum.where(F.col("users") > 0).select(
        "date", "ab_group", F.col("total").cast("double").alias("total_amount"), F.col("users").cast("long"),
        (F.col("total").cast("double") / F.col("users")).alias("arpu"))


def cumulative_arpu(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per test date and arm: deposits so far over users seen so far."""
    daily = _daily_user_amounts(_test_rows(spark, base_dir))
    first_seen = daily.groupBy("ab_group", "user_id").agg(F.min("date").alias("date")) \
        .groupBy("ab_group", "date").agg(F.count(F.lit(1)).alias("new_users"))
    amounts = daily.groupBy("ab_group", "date").agg(F.sum(F.col("a").cast("decimal(38,6)")).alias("amount"))
    return running_arpu(amounts.join(first_seen, ["ab_group", "date"], "left"))


def cumulative_p_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per test date: Welch t-test of per-user deposit totals so far, test minus control.

    Running moments replace a re-scan per date: with a user's daily amount a and
    running total s, each date adds its new users to n, a to Σx and s² − (s−a)²
    to Σx², so n, Σx and Σx² per arm and date are running sums."""
    daily = _daily_user_amounts(_test_rows(spark, base_dir)).withColumn("a", F.col("a").cast("decimal(38,6)"))
    wu = Window.partitionBy("ab_group", "user_id").orderBy("date")
    daily = daily.withColumns({"s": F.sum("a").over(wu.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
                               "new": F.when(F.row_number().over(wu) == 1, 1).otherwise(0)})
    per_day = daily.groupBy("ab_group", "date").agg(
        F.sum("new").alias("dn"), F.sum("a").alias("dsum"),
        F.sum(F.col("s") * F.col("s") - (F.col("s") - F.col("a")) * (F.col("s") - F.col("a"))).alias("dsq"))
    dates = daily.select("date").distinct()
    spine = dates.select("date", F.explode(F.array(*[F.lit(a) for a in ARMS])).alias("ab_group"))
    zero = F.lit(0).cast("decimal(38,6)")
    joined = spine.join(per_day, ["ab_group", "date"], "left")
    w = Window.partitionBy("ab_group").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = joined.select("date", "ab_group",
                        F.sum(F.coalesce("dn", F.lit(0))).over(w).alias("n"),
                        F.sum(F.coalesce("dsum", zero)).over(w).alias("sx"),
                        F.sum(F.coalesce("dsq", zero)).over(w).alias("sxx"))
    run = run.withColumns({
        "mean": F.when(F.col("n") > 0, F.col("sx").cast("double") / F.col("n")),
        "var": F.when(F.col("n") > 1, ((F.col("sxx") - F.col("sx") * F.col("sx") / F.col("n")).cast("double"))
                      / (F.col("n") - 1))})
    wide = run.groupBy("date").agg(*[
        F.max(F.when(F.col("ab_group") == a, F.col(c))).alias(f"{a}_{k}")
        for a in ARMS for c, k in (("n", "n"), ("mean", "mean"), ("var", "var"))])
    tested = with_welch_test(wide)
    return tested.select("date", F.col("control_n").cast("long").alias("control_users"),
                         F.col("test_n").cast("long").alias("test_users"), "t_stat", "df", "p_value")


# ---------------------------------------------------------------- bootstrap

def bootstrap_quantiles(spark: SparkSession, base_dir: str, ps=(0.25, 0.5, 0.75), replicates: int = 10_000,
                        seed: int = 42, level: float = 0.95) -> DataFrame:
    """Bootstrap intervals for the test-minus-control difference of quantiles of
    deposit totals per paying user."""
    payers = written_once(_payers(spark, base_dir), "payers")
    observed = exact_quantiles(payers, "total", ps, ["ab_group"])
    obs = observed.agg(F.max(F.when(F.col("ab_group") == "control", F.col("q"))).alias("qc"),
                       F.max(F.when(F.col("ab_group") == "test", F.col("q"))).alias("qt"))
    obs_rows = obs.select(F.inline(F.array(*[
        F.struct(F.lit(float(p)).alias("p"), F.col("qc")[i].alias("control_q"), F.col("qt")[i].alias("test_q"))
        for i, p in enumerate(ps)])))
    diffs = quantile_diff_replicates(payers, "total", "ab_group", ps, replicates, seed)
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    # one diff per replicate and p: the state is bounded by `replicates`, not by the data
    ci = diffs.groupBy("p").agg(F.percentile("diff", F.array(F.lit(lo), F.lit(hi))).alias("ci"))
    return obs_rows.join(ci, "p", "left").select(
        "p", "control_q", "test_q", (F.col("test_q") - F.col("control_q")).alias("diff"),
        F.col("ci")[0].alias("ci_low"), F.col("ci")[1].alias("ci_high"))
