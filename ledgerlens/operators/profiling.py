"""Data profiling: column completeness, repeated rows, value ranges and
storage types, numeric summaries, histograms and box-plot numbers.

Each profile is one or two aggregations over the whole table, reshaped into a
long result with one row per column or statistic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.quantiles import exact_quantile_row
from ledgerlens.operators.relational import dealt_by, scalar_row

INTEGER_RANGES = [("tinyint", -(2 ** 7), 2 ** 7 - 1), ("smallint", -(2 ** 15), 2 ** 15 - 1),
                  ("int", -(2 ** 31), 2 ** 31 - 1), ("bigint", -(2 ** 63), 2 ** 63 - 1)]


def column_profile(df: DataFrame, digits: int = 2) -> DataFrame:
    """Per column, in table order: type, rows, non-NULL and NULL counts and percent NULL."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                              F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col("_rows").alias("rows"), F.col(f"_nn{i}").alias("non_null"))
                     for i, f in enumerate(fields)])
    out = agg.select(F.inline(rows))
    return out.select(
        F.col("position").cast("int"), "column_name", "data_type",
        F.col("rows").cast("long"), F.col("non_null").cast("long"),
        (F.col("rows") - F.col("non_null")).cast("long").alias("nulls"),
        F.round(F.try_divide(100.0 * (F.col("rows") - F.col("non_null")), F.col("rows")), digits).alias("null_pct"))


def duplicate_profile(df: DataFrame, subsets: Mapping[str, Sequence[str] | None]) -> DataFrame:
    """Repeated rows per subset of columns (None means all columns).

    Rows equal in the subset form a group, NULLs equal to each other. Gives
    rows, groups, surplus rows Σ(n−1) and rows in repeated groups Σn for n>1."""
    parts = []
    for name, cols in subsets.items():
        cols = cols or df.columns
        groups = dealt_by(df, cols).groupBy(*[F.col(f"`{c}`") for c in cols]).count()
        parts.append(groups.agg(
            F.lit(name).alias("subset"),
            F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("rows"),
            F.count(F.lit(1)).cast("long").alias("groups"),
            F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("surplus_rows"),
            F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count")).otherwise(0)), F.lit(0))
            .cast("long").alias("rows_in_repeats")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_repeat_rows(df: DataFrame) -> DataFrame:
    """One row, one column `value`: rows beyond the first copy among rows equal in all columns."""
    groups = dealt_by(df, df.columns).groupBy(*[F.col(f"`{c}`") for c in df.columns]).count()
    return groups.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("value"))


def non_integral_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column, in the order given: rows, missing values, values with a
    fractional part, and their sum `not_whole_ids` (an id column must hold a
    whole number in every row). Integer columns can only be missing; NaN counts
    as fractional. One aggregation over the table."""
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        col = F.col(f"`{c}`")
        aggs.append(F.count_if(col.isNull()).alias(f"_m{i}"))
        if isinstance(df.schema[c].dataType, integral):
            aggs.append(F.lit(0).cast("long").alias(f"_f{i}"))
        else:
            x = col.cast("double")
            aggs.append(F.count_if(F.isnan(x) | (x != F.floor(x))).alias(f"_f{i}"))
    stats = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                              F.col(f"_m{i}").alias("missing"), F.col(f"_f{i}").alias("fractional"))
                     for i, c in enumerate(cols)])
    out = stats.select("_rows", F.inline(rows))
    return out.select(F.col("position").cast("int"), "column_name", F.col("_rows").cast("long").alias("rows"),
                      F.col("missing").cast("long"), F.col("fractional").cast("long"),
                      (F.col("missing") + F.col("fractional")).cast("long").alias("not_whole_ids"))


def numeric_ranges(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: min and max as double and the narrowest type holding them.

    Integer columns get the first of tinyint, smallint, int, bigint whose range
    holds both ends; floating columns get 'float' when every value survives a
    round trip through a 32-bit float, else 'double'."""
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    fields = [f for f in df.schema.fields if isinstance(f.dataType, numeric) and (cols is None or f.name in cols)]
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.min(c).alias(f"_min{i}"), F.max(c).alias(f"_max{i}")]
        if isinstance(f.dataType, (T.FloatType, T.DoubleType, T.DecimalType)):
            lossy = c.cast("float").cast("double") != c.cast("double")
            aggs.append(F.count_if(lossy).alias(f"_lossy{i}"))
    stats = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        lo, hi = F.col(f"_min{i}"), F.col(f"_max{i}")
        if isinstance(f.dataType, (T.FloatType, T.DoubleType, T.DecimalType)):
            narrow = F.when(lo.isNotNull(), F.when(F.col(f"_lossy{i}") == 0, F.lit("float")).otherwise(F.lit("double")))
        else:
            narrow = None
            for name, a, b in INTEGER_RANGES:
                cond = (lo >= F.lit(a)) & (hi <= F.lit(b))
                narrow = F.when(cond, F.lit(name)) if narrow is None else narrow.when(cond, F.lit(name))
        rows.append(F.struct(F.lit(f.name).alias("column_name"), lo.cast("double").alias("min_value"),
                             hi.cast("double").alias("max_value"), narrow.alias("narrowest")))
    return stats.select(F.inline(F.array(*rows)))


def quantiles(df: DataFrame, col: str, ps: Sequence[float], approx: bool = False, accuracy: int = 10000) -> Column:
    """Linearly interpolated quantiles of `col` over the whole frame, as an
    array-valued scalar subquery.

    The exact form is a distributed selection (only the ranges holding the
    wanted ranks are sorted); the approximate form is one bounded-memory
    sketch aggregation."""
    if approx:
        arr = F.array(*[F.lit(float(p)) for p in ps])
        return scalar_row(df, q=F.percentile_approx(F.col(col), arr, accuracy).cast("array<double>"))["q"]
    return exact_quantile_row(df, col, ps)


def describe(df: DataFrame, col: str, percentiles: Sequence[float] = (0.25, 0.5, 0.75),
             approx: bool = False) -> DataFrame:
    """Long summary of one numeric column: count, mean, std (sample), min,
    the given interpolated percentiles ('p25' ...), max."""
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    c = F.col("v")
    q = quantiles(values, "v", percentiles, approx)
    stats = values.agg(
        F.count(c).alias("count"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"),
        F.min(c).alias("min"), F.max(c).alias("max"))
    names = ["count", "mean", "std", "min"] + [f"p{round(p * 100):d}" for p in percentiles] + ["max"]
    values_out = [F.col("count").cast("double"), F.col("mean"),
                  F.when(F.col("count") >= 2, F.col("std")), F.col("min")]
    values_out += [q[i] for i in range(len(percentiles))] + [F.col("max")]
    rows = [F.struct(F.lit(n).alias("statistic"), v.cast("double").alias("value")) for n, v in zip(names, values_out)]
    return stats.select(F.inline(F.array(*rows)))


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width histogram over [min, max]: bins are [a, b) and the last is closed.

    All `bins` rows are returned, empty ones with 0. When min = max every value
    falls in bin 0. Whole numbers and decimals are placed by exact arithmetic (to 6
    decimal places), floating-point values by the edges as reported."""
    if df.schema[col].dataType.typeName() not in ("double", "float"):
        return _exact_histogram(df, col, bins)
    v = F.col(col).cast("double")
    values = df.select(v.alias("v")).where(F.col("v").isNotNull())
    rng = scalar_row(values, lo=F.min("v"), hi=F.max("v"))
    width = (rng["hi"] - rng["lo"]) / F.lit(bins)
    # the quotient can fall on the wrong side of an edge; the edges as reported decide
    near = F.floor(F.try_divide(F.col("v") - rng["lo"], width))
    bin_of = F.when(width > 0, F.greatest(F.lit(0), F.least(F.lit(bins - 1), near + F.when(
        F.col("v") < rng["lo"] + near * width, -1).when(F.col("v") >= rng["lo"] + (near + 1) * width, 1)
        .otherwise(0)))).otherwise(0)
    counts = values.groupBy(bin_of.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    spine = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (spine.join(counts, "bin", "left")
            .select("bin", (rng["lo"] + F.col("bin") * width).alias("lower"),
                    (rng["lo"] + (F.col("bin") + 1) * width).alias("upper"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))


def _exact_histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    values = df.select(F.col(col).cast("decimal(28,6)").alias("v")).where(F.col("v").isNotNull())
    rng = scalar_row(values, lo=F.min("v"), hi=F.max("v"))
    steps, width = F.lit(bins).cast("decimal(5,0)"), rng["hi"] - rng["lo"]
    place = F.least(F.call_function("div", (F.col("v") - rng["lo"]) * steps, width), F.lit(bins - 1))
    counts = (values.groupBy(F.when(width > 0, place).otherwise(0).cast("int").alias("bin"))
              .agg(F.count(F.lit(1)).alias("rows")))
    spine = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")).where(rng["lo"].isNotNull())
    edge = [(rng["lo"].cast("double") + (F.col("bin") + i) * (width.cast("double") / bins)) for i in (0, 1)]
    return (spine.join(counts, "bin", "left")
            .select("bin", edge[0].alias("lower"), edge[1].alias("upper"),
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def box_summary(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Box-plot numbers: interpolated quartiles, whiskers (furthest values within
    k·IQR of the box) and the count of values beyond them."""
    v = F.col(col).cast("double")
    values = df.select(v.alias("v")).where(F.col("v").isNotNull())
    q = quantiles(values, "v", (0.25, 0.5, 0.75))
    q1, med, q3 = q[0], q[1], q[2]
    iqr = q3 - q1
    lo_fence, hi_fence = q1 - F.lit(k) * iqr, q3 + F.lit(k) * iqr
    stats = values.agg(
        F.count(F.lit(1)).alias("values"),
        F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("whisker_high"),
        # a value is beyond the whiskers exactly when it is beyond the fences
        F.count_if((F.col("v") < lo_fence) | (F.col("v") > hi_fence)).alias("outliers"))
    return stats.select(
        F.col("values").cast("long"), q1.alias("q1"), med.alias("median"), q3.alias("q3"), iqr.alias("iqr"),
        "whisker_low", "whisker_high", F.col("outliers").cast("long"))
