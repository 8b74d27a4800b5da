"""Small exact cases for the shared expressions and operators."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.binning import bin_by_edges
from ledgerlens.functions.calendar import elapsed_days, period_start, weeks_between
from ledgerlens.functions.numeric import exact_ratio
from ledgerlens.functions.stats import normal_two_sided_p, t_two_sided_p, two_proportion_z
from ledgerlens.operators import relational
from ledgerlens.operators.bootstrap import resampled_ranks
from ledgerlens.operators.experiments import arm_moments, with_student_test, with_welch_test
from ledgerlens.operators.funnel import funnel
from ledgerlens.operators.profiling import box_summary, duplicate_profile, histogram
from ledgerlens.operators.rfm import rfm_scores


def test_exact_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 5), (3, None), (3, 0)], "a long, b long")
    got = [r[0] for r in df.select(exact_ratio(F.col("a"), F.col("b"), 2)).collect()]
    assert [None if g is None else float(g) for g in got] == [12.5, 33.33, 66.67, 0.0, None, None]


def test_period_start_and_ages(spark):
    df = spark.createDataFrame([(dt.date(2024, 6, 2), dt.date(2024, 6, 3))], "a date, b date")
    r = df.select(period_start("a", "week").alias("w"), period_start("a", "month").alias("m"),
                  weeks_between("b", "a").alias("age")).first()
    # Sunday 2 June 2024 is in the week starting Monday 27 May; a Monday purchase is one week later
    assert r.w == dt.date(2024, 5, 27) and r.m == dt.date(2024, 6, 1) and r.age == 1
    ts = spark.createDataFrame([(dt.datetime(2021, 7, 2, 18, 0), dt.datetime(2021, 7, 3))], "a timestamp_ntz, b timestamp_ntz")
    assert ts.select(elapsed_days("b", "a")).first()[0] == 0


def test_bins_are_right_closed_and_repeated_edges_go_low(spark):
    df = spark.createDataFrame([(0.0,), (3.0,), (6.0,), (9.0,), (10.0,), (None,)], "v double")
    got = [r[0] for r in df.select(bin_by_edges(F.col("v"), [0, 3, 3, 9], ["a", "b", "c"])).collect()]
    assert got == ["a", "a", "c", "c", None, None]


def test_histogram_counts(spark):
    df = spark.createDataFrame([(0.0,), (3.0,), (6.0,), (9.0,)], "v double")
    rows = histogram(df, "v", 3).orderBy("bin").collect()
    assert [r.rows for r in rows] == [1, 1, 2]


def test_duplicate_profile(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "x string")
    r = duplicate_profile(df, {"all": None}).first()
    assert (r.rows, r.groups, r.surplus_rows, r.rows_in_repeats) == (6, 3, 3, 5)


def test_repeated_rows_are_counted_after_the_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 2)
    spark.range(60).selectExpr("id div 2 as x", "0.0D as y").write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    counted = duplicate_profile(df, {"all": None})
    plan = counted._jdf.queryExecution().executedPlan().toString().splitlines()
    scan = next(i for i, line in enumerate(plan) if "FileScan" in line)
    assert "Exchange hashpartitioning" in plan[scan - 1] and ", 30)" in plan[scan - 1]
    assert tuple(counted.first())[1:] == (60, 30, 30, 60)


def test_box_summary(spark):
    df = spark.createDataFrame([(v,) for v in (1.0, 2.0, 3.0, 4.0, 100.0)], "v double")
    r = box_summary(df, "v").first()
    assert (r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.outliers) == (2.0, 3.0, 4.0, 1.0, 4.0, 1)


def test_funnel_counts_steps_independently(spark):
    # step 2 has more users than step 1 and step 3 has none
    rows = [(1, "a"), (2, "a"), (1, "b"), (2, "b"), (3, "b"), (None, "a")]
    df = spark.createDataFrame(rows, "user_id long, event string")
    out = funnel(df, [("a", ["a"]), ("b", ["b"]), ("c", ["c"])]).orderBy("step_no").collect()
    assert [r.users for r in out] == [2, 3, None]
    assert [None if r.pct_of_previous is None else float(r.pct_of_previous) for r in out] == [None, 150.0, None]


def test_student_and_welch_match_known_values(spark):
    # made-up samples: control 0, 0, 10, 20, 30; test 0, 20, ..., 120
    rows = [("control", float(v)) for v in (0, 0, 10, 20, 30)] + \
        [("test", float(v)) for v in (0, 20, 40, 60, 80, 100, 120)]
    units = spark.createDataFrame(rows, "ab_group string, v double")
    s = with_student_test(arm_moments(units, "v")).first()
    assert math.isclose(s.t_stat, 2.378354, rel_tol=1e-6) and s.df == 10
    assert math.isclose(s.p_value, 0.038721, rel_tol=1e-4)
    w = with_welch_test(arm_moments(units, "v")).first()
    assert math.isclose(w.t_stat, 2.768207, rel_tol=1e-6) and math.isclose(w.df, 7.445972, rel_tol=1e-6)
    assert math.isclose(w.p_value, 0.026119, rel_tol=1e-4)


def test_t_p_value_of_known_point(spark):
    one = spark.range(1).select(F.call_function("try_reflect", F.lit("org.apache.commons.math3.special.Beta"),
                                                F.lit("regularizedBeta"), F.lit(10 / 14.0),
                                                F.lit(5.0), F.lit(0.5)).cast("double")).first()[0]
    assert math.isclose(one, 0.0733880347707, rel_tol=1e-9)
    p = spark.range(1).select(t_two_sided_p(F.lit(2.0), F.lit(10.0))).first()[0]
    assert math.isclose(p, 0.0733880347707, rel_tol=1e-9)


def test_two_proportion_z(spark):
    z, p = two_proportion_z(F.lit(30), F.lit(100), F.lit(45), F.lit(100))
    r = spark.range(1).select(z.alias("z"), p.alias("p")).first()
    assert math.isclose(r.z, 2.190890, rel_tol=1e-6) and math.isclose(r.p, 0.028460, rel_tol=1e-4)
    assert spark.range(1).select(normal_two_sided_p(F.lit(None).cast("double"))).first()[0] is None


def test_weighted_percentile_matches_repeated_values(spark):
    df = spark.createDataFrame([(1.0, 2), (5.0, 0), (7.0, 1), (9.0, 3)], "v double, w long")
    got = df.where("w > 0").agg(F.percentile("v", F.array(F.lit(.25), F.lit(.5), F.lit(.75)), F.col("w"))).first()[0]
    assert got == list(np.percentile([1, 1, 7, 9, 9, 9], [25, 50, 75]))


def test_resampled_ranks_follow_the_order_statistics_of_a_resample():
    rng = np.random.default_rng(3)
    drawn = np.sort(rng.integers(0, 40, (40_000, 40)), axis=1)
    for p, k in ((0.0, 0), (0.3, 11), (1.0, 39)):
        for place, ranks in enumerate(resampled_ranks(40, p, 40_000, rng)):
            classic = drawn[:, min(k + place, 39)]
            assert abs(ranks.mean() - classic.mean()) < 0.2 and abs(ranks.std() - classic.std()) < 0.2
    assert all((ranks == 0).all() for ranks in resampled_ranks(1, 0.5, 10, rng))


def test_rfm_scores(spark):
    rows = [(1, 0, 1, 10.0), (2, 3, 2, 20.0), (3, 6, 3, 30.0), (4, 9, 5, 40.0), (5, 9, 0, 0.0)]
    df = spark.createDataFrame(rows, "user_id long, recency int, frequency long, monetary double")
    out = {r.user_id: r.code for r in rfm_scores(df).collect()}
    # recency bins over [0, 9]: (0,3] scores 3, (3,6] scores 2, (6,9] scores 1; user 5 has no orders
    assert out[1] == "311" and out[2] == "322" and out[4] == "133" and out[5] is None


def test_non_integral_counts_cover_missing_fractional_and_nan(spark):
    from ledgerlens.operators.profiling import non_integral_counts
    df = spark.createDataFrame([(1, 1.0), (None, 2.5), (3, None), (4, float("nan")), (5, -3.0)], "a long, b double")
    got = [tuple(r) for r in non_integral_counts(df, ["a", "b"]).collect()]
    assert got == [(1, "a", 5, 1, 0, 1), (2, "b", 5, 1, 2, 3)]
