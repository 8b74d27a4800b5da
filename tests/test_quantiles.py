"""Exact quantiles by distributed selection against Spark's own percentile
aggregates, on built rows with ties, NULLs, one-value groups and a hot group."""

import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.operators.quantiles import values_at_ranks, exact_median, exact_quantile_row, exact_quantiles

PS = [0.0, 0.1, 0.25, 0.33, 0.5, 0.75, 0.9, 0.99, 1.0]


def _frame(spark, seed):
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(6):
        n = [1, 2, 7, 40, 300, 3000][g]
        # group 5 holds most rows; group 0 a single value
        vals = rng.lognormal(3, 2, n) if g % 2 else rng.integers(-20, 20, n).astype(float)
        rows += [(g, float(v), int(rng.integers(0, 4))) for v in vals]
    rows += [(1, None, 1), (9, None, 2), (5, 0.0, 1), (5, -0.0, 1)]
    return spark.createDataFrame(rows, "g int, v double, w int")


def _as_list(q):
    return [None if x is None else float(x) for x in q]


@pytest.mark.parametrize("seed,buckets", [(1, 4), (2, 16), (3, 512)])
def test_grouped_matches_percentile(spark, seed, buckets):
    df = _frame(spark, seed)
    arr = F.array(*[F.lit(p) for p in PS])
    want = {r.g: _as_list(r.q) for r in df.groupBy("g").agg(F.percentile("v", arr).alias("q"))
            .where(F.col("q").isNotNull()).collect()}
    got = {r.g: _as_list(r.q) for r in exact_quantiles(df, "v", PS, ["g"], buckets=buckets).collect()}
    assert got == want


@pytest.mark.parametrize("buckets", [3, 64])
def test_weighted_and_discrete_match(spark, buckets):
    df = _frame(spark, 4)
    arr = F.array(*[F.lit(p) for p in PS])
    want_w = {r.g: _as_list(r.q) for r in df.where("w > 0").groupBy("g")
              .agg(F.percentile("v", arr, F.col("w")).alias("q")).where(F.col("q").isNotNull()).collect()}
    got_w = {r.g: _as_list(r.q) for r in exact_quantiles(df, "v", PS, ["g"], weight="w", buckets=buckets).collect()}
    assert got_w == want_w
    disc = df.groupBy("g").agg(*[F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY v)").alias(f"p{i}")
                                 for i, p in enumerate(PS)])
    want_d = {r.g: _as_list(r[1:]) for r in disc.collect() if r.p0 is not None}
    got_d = {r.g: _as_list(r.q) for r in exact_quantiles(df, "v", PS, ["g"], discrete=True,
                                                         buckets=buckets).collect()}
    assert got_d == want_d


def test_whole_frame_scalar_and_empty(spark):
    df = _frame(spark, 5)
    want = _as_list(df.agg(F.percentile("v", F.array(*[F.lit(p) for p in PS]))).first()[0])
    got = _as_list(df.select(exact_quantile_row(df, "v", PS, buckets=8).alias("q")).first().q)
    assert got == want
    empty = df.where("v > 1e300")
    assert df.limit(1).select(exact_quantile_row(empty, "v", [0.5]).alias("q")).first().q is None
    med = {r.g: r.median for r in exact_median(df, "v", ["g"]).collect()}
    assert med == {r.g: r.m for r in df.groupBy("g").agg(F.median("v").alias("m")).collect() if r.m is not None}


def test_plan_sorts_only_selected_buckets(spark):
    df = _frame(spark, 6)
    plan = exact_quantiles(df, "v", [0.5], ["g"], buckets=32)._jdf.queryExecution().optimizedPlan().toString()
    # only the bounded-memory sketch, no exact percentile aggregate holding a whole group
    assert "percentile_approx(" in plan and "percentile(" not in plan.replace("percentile_approx(", "")
    assert "Window" in plan


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(-5, 5), min_size=1, max_size=60),
       ps=st.lists(st.floats(0, 1), min_size=1, max_size=4), buckets=st.integers(2, 9))
def test_random_ties_match_numpy(spark, values, ps, buckets):
    df = spark.createDataFrame([(float(v) / 2,) for v in values], "v double")
    got = df.select(exact_quantile_row(df, "v", ps, buckets=buckets).alias("q")).first().q
    disc = df.select(exact_quantile_row(df, "v", ps, discrete=True, buckets=buckets).alias("q")).first().q
    arr = np.array([float(v) / 2 for v in values])
    assert all(math.isclose(g, float(np.percentile(arr, 100 * p)), rel_tol=1e-12, abs_tol=1e-12)
               for g, p in zip(got, ps))
    assert disc == [float(np.quantile(arr, p, method="inverted_cdf")) for p in ps]


def test_values_at_ranks(spark):
    rng = np.random.default_rng(8)
    groups = {"a": np.round(rng.normal(0, 5, 3000), 1), "b": np.repeat([2.0, 7.0], [40, 2])}
    rows = spark.createDataFrame([(g, float(v)) for g, values in groups.items() for v in values] + [("a", None)],
                                 "g string, v double")
    ranks = [(g, int(r)) for g, values in groups.items() for r in {0, len(values) - 1, *rng.integers(0, len(values), 60)}]
    found = values_at_ranks(rows, "v", spark.createDataFrame(ranks, "g string, rank long"), "g", buckets=16).collect()
    assert {(r.g, r.rank): r.value for r in found} == {(g, r): np.sort(groups[g])[r] for g, r in ranks}
    assert len(found) == len(ranks)
