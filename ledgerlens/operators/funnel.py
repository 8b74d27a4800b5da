"""Step funnels where each step is counted independently.

A step's users are the distinct users with at least one event of the step,
whatever else they did; so later steps may exceed earlier ones. Steps nobody
reached still get a row, with NULL users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import exact_ratio
from ledgerlens.operators.relational import literal_rows


def step_number(event_col: str, steps: Sequence[tuple[str, Sequence[str]]]):
    expr = None
    for no, (_, names) in enumerate(steps, start=1):
        cond = F.col(event_col).isin(*names)
        expr = F.when(cond, F.lit(no)) if expr is None else expr.when(cond, F.lit(no))
    return expr


def funnel(events: DataFrame, steps: Sequence[tuple[str, Sequence[str]]], user_col: str = "user_id",
           event_col: str = "event", by: str | None = None, by_values: Sequence[str] | None = None,
           digits: int = 2) -> DataFrame:
    """Users per step, percent of the first step and of the previous one.

    `steps` lists (label, event names) in order. With `by`, the funnel is
    computed per value of that column: the values in `by_values` when given,
    else every value present in `events`. Percents are exact ratios rounded
    half away from zero to `digits` places."""
    keys = [by] if by else []
    tagged = events.select(*keys, F.col(user_col).alias("_user"), step_number(event_col, steps).alias("step_no"))
    counts = (tagged.where(F.col("_user").isNotNull() & F.col("step_no").isNotNull())
              .groupBy(*keys, "step_no").agg(F.count_distinct("_user").alias("users")))
    spine_rows = [{"step_no": no, "step": label} for no, (label, _) in enumerate(steps, start=1)]
    if by and by_values is not None:
        groups = events.sparkSession.createDataFrame([(v,) for v in by_values], f"{by} string")
    elif by:
        groups = events.select(by).distinct()
    else:
        groups = events.sparkSession.range(1).select()
    spine = literal_rows(groups, spine_rows, keep=keys)
    joined = spine.join(counts, on=[*keys, "step_no"], how="left")
    w = Window.partitionBy(*keys).orderBy("step_no") if keys else Window.orderBy("step_no")
    first = F.max(F.when(F.col("step_no") == 1, F.col("users"))).over(
        w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    prev = F.lag("users").over(w)
    return joined.select(
        *keys,
        F.col("step_no").cast("int").alias("step_no"),
        F.col("step").cast("string").alias("step"),
        F.col("users").cast("long").alias("users"),
        exact_ratio(F.col("users"), first, digits).alias("pct_of_first"),
        exact_ratio(F.col("users"), prev, digits).alias("pct_of_previous"),
    )
