"""A/B-test building blocks: per-arm moments and the tests built on them.

Units are reduced to one row per (arm, unit) upstream; here they are folded to
count, mean and sample variance per arm in one partial-and-final aggregation,
then turned into one row per stratum with both arms side by side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.stats import student_t, welch_t


def arm_moments(units: DataFrame, value_col: str, group_col: str = "ab_group", by: Sequence[str] = (),
                arms: tuple[str, str] = ("control", "test")) -> DataFrame:
    """One row per `by` value with {arm}_n, {arm}_mean, {arm}_var and {arm}_sum for both arms.

    Counts are 0 for an arm without units; mean, variance and sum are then NULL."""
    v = F.col(value_col).cast("double")
    per_arm = (units.where(F.col(group_col).isin(*arms) & F.col(value_col).isNotNull())
               .groupBy(*by, group_col)
               .agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.var_samp(v).alias("var"),
                    F.sum(v).alias("sum")))
    aggs = []
    for arm in arms:
        is_arm = F.col(group_col) == arm
        aggs += [F.coalesce(F.max(F.when(is_arm, F.col("n"))), F.lit(0)).cast("long").alias(f"{arm}_n"),
                 F.max(F.when(is_arm, F.col("mean"))).alias(f"{arm}_mean"),
                 F.max(F.when(is_arm, F.col("var"))).alias(f"{arm}_var"),
                 F.max(F.when(is_arm, F.col("sum"))).alias(f"{arm}_sum")]
    return per_arm.groupBy(*by).agg(*aggs)


def with_student_test(moments: DataFrame, arms: tuple[str, str] = ("control", "test")) -> DataFrame:
    """Add t_stat, df and p_value of the pooled-variance t-test, second arm minus first."""
    a, b = arms
    t, df, p = student_t(F.col(f"{a}_n"), F.col(f"{a}_mean"), F.col(f"{a}_var"),
                         F.col(f"{b}_n"), F.col(f"{b}_mean"), F.col(f"{b}_var"))
    return moments.withColumns({"t_stat": t, "df": df, "p_value": p})


def with_welch_test(moments: DataFrame, arms: tuple[str, str] = ("control", "test")) -> DataFrame:
    """Add t_stat, df and p_value of Welch's unequal-variance t-test, second arm minus first."""
    a, b = arms
    t, df, p = welch_t(F.col(f"{a}_n"), F.col(f"{a}_mean"), F.col(f"{a}_var"),
                       F.col(f"{b}_n"), F.col(f"{b}_mean"), F.col(f"{b}_var"))
    return moments.withColumns({"t_stat": t, "df": df, "p_value": p})
