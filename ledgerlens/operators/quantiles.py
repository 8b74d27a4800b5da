"""Exact quantiles by distributed selection.

Spark's `percentile` keeps every distinct value of a group in the task that
merges the group. For a global percentile over a continuous column (amounts,
prices, areas) that is one task holding the whole column. Here the exact
answer is found in stages that never hold more than a slice of one group:

1. values are counted per (group, value), with map-side partial aggregation,
   so a hot value or a hot group collapses before the shuffle;
2. approximate quantiles of the distinct values cut each group into about
   `buckets` ranges of similar size (bounded-memory sketches);
3. rows per (group, bucket) and their running offsets give, for every wanted
   rank, the one bucket that holds it;
4. only those buckets are sorted, each in its own task, to read the values at
   the wanted ranks.

The approximate cut points only decide how the work is split, never the
answer: every value falls in exactly one bucket, so the result equals
`percentile` (linear interpolation) or `percentile_disc` exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _rank_targets(ps: Sequence[float], discrete: bool, n: Column) -> list[tuple[int, Column]]:
    """(slot, 0-based rank) pairs: slots 2i and 2i+1 are the ranks below and above quantile i."""
    out = []
    for i, p in enumerate(ps):
        if discrete:
            r = F.greatest(F.ceil(F.lit(p) * n) - 1, F.lit(0)).cast("long")
            out += [(2 * i, r), (2 * i + 1, r)]
        else:
            pos = F.lit(p) * (n - 1)
            out += [(2 * i, F.floor(pos).cast("long")), (2 * i + 1, F.ceil(pos).cast("long"))]
    return out


def exact_quantiles(df: DataFrame, value: str, ps: Sequence[float], by: Sequence[str] = (),
                    weight: str | None = None, discrete: bool = False, buckets: int = 512,
                    accuracy: int = 10000) -> DataFrame:
    """Per group of `by` (or once for the whole frame): column `q`, an array
    of doubles, one per fraction in `ps`, equal to
    `percentile(value, ps[, weight])` or, with `discrete`, to
    `percentile_disc`. NULL values and non-positive weights are ignored;
    groups without values are absent."""
    by = list(by)
    if buckets < 2:
        raise ValueError("buckets must be at least 2")
    ps = [float(p) for p in ps]
    if not ps or any(not 0.0 <= p <= 1.0 for p in ps):
        raise ValueError("fractions must lie in [0, 1]")
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    vals = df.where(F.col(value).isNotNull())
    if weight:
        vals = vals.where(w > 0)
    counts = vals.groupBy(*by, F.col(value).cast("double").alias("_v")).agg(F.sum(w).alias("_c"))

    cuts = F.array_distinct(F.percentile_approx(
        "_v", [i / buckets for i in range(1, buckets)], accuracy)).alias("_b")
    if by:
        bounds = counts.groupBy(*by).agg(cuts)
        placed = counts.join(bounds, by)
    else:
        placed = counts.withColumn("_b", counts.select(cuts).scalar())
    placed = placed.select(*by, "_v", "_c",
                           F.size(F.filter("_b", lambda x: x <= F.col("_v"))).alias("_k"))

    # Rows per bucket, then per group the buckets in order with their running ends.
    per_bucket = placed.groupBy(*by, "_k").agg(F.sum("_c").alias("_kc"))
    layout = per_bucket.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("_k", "_kc"))).alias("_ks"))
    layout = layout.where(F.size("_ks") > 0).withColumn("_ends", F.transform(
        "_ks", lambda x, i: F.aggregate(F.slice("_ks", 1, i + 1), F.lit(0).cast("long"),
                                        lambda acc, y: acc + y["_kc"])))
    layout = layout.withColumn("_n", F.element_at("_ends", -1))

    # Each wanted rank falls in the first bucket whose running end exceeds it.
    slots = _rank_targets(ps, discrete, F.col("_n"))
    wanted = F.array(*[F.struct(F.lit(s).alias("_s"), r.alias("_r")) for s, r in slots])
    layout = layout.withColumn("_t", F.transform(wanted, lambda t: F.struct(
        t["_s"].alias("_s"), t["_r"].alias("_r"),
        F.size(F.filter("_ends", lambda e: e <= t["_r"])).alias("_j"))))
    picked = layout.select(*by, "_n", "_ks", "_ends", "_t", F.explode(F.array_distinct(
        F.transform("_t", lambda t: t["_j"]))).alias("_j"))
    picked = picked.select(
        *by, "_n", F.element_at("_ks", F.col("_j") + 1)["_k"].alias("_k"),
        F.when(F.col("_j") > 0, F.element_at("_ends", F.col("_j"))).otherwise(F.lit(0)).alias("_off"),
        F.filter("_t", lambda t: t["_j"] == F.col("_j")).alias("_rs"))

    # Sort only the buckets that hold a wanted rank, each in its own window partition.
    inside = placed.join(picked, [*by, "_k"])
    upto = Window.partitionBy(*by, "_k").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = inside.withColumn("_hi", F.col("_off") + F.sum("_c").over(upto))
    found = inside.select(*by, "_n", "_v", F.explode(F.filter(
        "_rs", lambda t: (F.col("_hi") - F.col("_c") <= t["_r"]) & (t["_r"] < F.col("_hi")))).alias("_t")) \
        .select(*by, "_n", "_v", F.col("_t._s").alias("_s"))

    at = found.groupBy(*by).agg(
        F.max("_n").alias("_n"),
        *[F.max(F.when(F.col("_s") == s, F.col("_v"))).alias(f"_x{s}") for s, _ in slots])
    qs = []
    for i, p in enumerate(ps):
        lo, hi = F.col(f"_x{2 * i}"), F.col(f"_x{2 * i + 1}")
        if discrete:
            qs.append(lo)
            continue
        pos = F.lit(p) * (F.col("_n") - 1)
        lower, higher = F.floor(pos), F.ceil(pos)
        qs.append(F.when((lower == higher) | (lo == hi), lo)
                  .otherwise((higher - pos) * lo + (pos - lower) * hi))
    return at.where(F.col("_n").isNotNull()).select(*by, F.array(*qs).alias("q"))


def values_at_ranks(df: DataFrame, value: str, ranks: DataFrame, by: str, buckets: int = 512) -> DataFrame:
    """The value at each wanted 0-based rank of its group's sorted non-NULL values.

    `ranks` has columns `by` and `rank`, each pair once; the result adds `value`. Values
    are counted and cut into ranges as for exact quantiles, and only the ranges that
    hold a wanted rank are sorted."""
    counts = (df.where(F.col(value).isNotNull()).groupBy(by, F.col(value).cast("double").alias("value"))
              .agg(F.count(F.lit(1)).alias("n")))
    cuts = counts.groupBy(by).agg(
        F.array_distinct(F.percentile_approx("value", [i / buckets for i in range(1, buckets)], 10_000)).alias("cuts"))
    placed = counts.join(F.broadcast(cuts), by).select(
        by, "value", "n", F.size(F.filter("cuts", lambda x: x <= F.col("value"))).alias("range"))
    ranges = placed.groupBy(by, "range").agg(F.sum("n").alias("held"))
    before = Window.partitionBy(by).orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = ranges.withColumn("end", F.sum("held").over(before)).select(
        by, "range", (F.col("end") - F.col("held")).alias("start"), "end")
    wanted = (ranges.join(ranks, by).where((F.col("rank") >= F.col("start")) & (F.col("rank") < F.col("end")))
              .select(by, "range", "rank"))
    # values and wanted ranks in one order: a rank takes the last value that starts at or before it
    values = placed.join(ranges.join(wanted.select(by, "range").distinct(), [by, "range"]), [by, "range"])
    inside = Window.partitionBy(by, "range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = values.select(by, "range", (F.col("start") + F.sum("n").over(inside) - F.col("n")).alias("at"), "value")
    along = (Window.partitionBy(by, "range").orderBy("at", F.col("value").isNull())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    asked = wanted.select(by, "range", F.col("rank").alias("at"), F.lit(None).cast("double").alias("value"))
    return (values.unionByName(asked).withColumn("found", F.last("value", ignorenulls=True).over(along))
            .where(F.col("value").isNull()).select(by, F.col("at").alias("rank"), F.col("found").alias("value")))


def exact_quantile_row(df: DataFrame, value: str, ps: Sequence[float], weight: str | None = None,
                       discrete: bool = False, buckets: int = 512) -> Column:
    """The whole-frame `exact_quantiles` array as a scalar subquery (NULL when
    there are no values), to be inlined into filters and projections."""
    return exact_quantiles(df, value, ps, (), weight, discrete, buckets).select("q").scalar()


def exact_median(df: DataFrame, value: str, by: Sequence[str], alias: str = "median") -> DataFrame:
    """Per group of `by`: the exact median of `value` as column `alias`."""
    return exact_quantiles(df, value, [0.5], by).select(*by, F.col("q")[0].alias(alias))
