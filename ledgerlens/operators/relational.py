"""Small relational helpers used across the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scalar_row(df: DataFrame, **exprs: Column) -> Column:
    """A one-row aggregate of `df` as a struct-valued scalar subquery.

    Fields are read with `row["name"]`. Spark runs the aggregate once as a
    subquery and inlines its value, so no join or broadcast of the statistics
    is needed and the main scan keeps its partitioning."""
    return df.select(F.struct(*[e.alias(k) for k, e in exprs.items()]).alias("row")).scalar()


#: Rows that a task groups; a map of so many wide rows takes a few hundred MB.
ROWS_PER_TASK = 1_000_000


def dealt_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows dealt out by these columns to tasks of a bounded number of rows, to be
    grouped by them there.

    For groups of few rows each. Grouping before the shuffle would then merge next to
    nothing, and would hold all that a task reads in memory. Counts the rows first, which
    needs only the footers of a Parquet table."""
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))
    return df.repartition(tasks, *[F.col(f"`{c}`") for c in columns])


def join_suffixed(left: DataFrame, right: DataFrame, on: dict[str, str], suffixes: tuple[str, str],
                  how: str = "left") -> DataFrame:
    """Join on left column = right column for each pair of `on`, keeping all columns.

    Names that both sides use, whatever their case, get their side's suffix; a name
    that still clashes then is an error. NULL keys match nothing."""
    taken = [{name.lower() for name in side.columns} for side in (left, right)]
    clashes = taken[0] & taken[1]
    names = [{name: name + suffix if name.lower() in clashes else name for name in side.columns}
             for side, suffix in zip((left, right), suffixes)]
    result = [name.lower() for side in names for name in side.values()]
    if len(set(result)) < len(result):
        raise ValueError(f"columns clash even with the suffixes {suffixes}: {sorted(result)}")
    left, right = (side.withColumnsRenamed(new) for side, new in zip((left, right), names))
    return left.join(right, [left[names[0][a]] == right[names[1][b]] for a, b in on.items()], how)


def first_values(df: DataFrame, keys: Sequence[str], columns: Sequence[str], order: str,
                 **more: Column) -> DataFrame:
    """Per key each column's own first non-NULL value by `order` (ties: the smallest
    value), so a gap in one column never hides another. `more` adds aggregates."""
    firsts = [F.min(F.when(F.col(c).isNotNull(), F.struct(order, c)))[c].alias(c) for c in columns]
    return df.groupBy(*keys).agg(*firsts, *[value.alias(name) for name, value in more.items()])


def literal_rows(df: DataFrame, rows: Sequence[dict], keep: Sequence[str] = ()) -> DataFrame:
    """Expand every row of `df` into the given literal rows (a fixed spine).

    Each output row keeps the `keep` columns of its input row. Used to attach a
    short, fixed list (funnel steps, arms, statistics) without a join."""
    structs = [F.struct(*[F.lit(v).alias(k) for k, v in r.items()]) for r in rows]
    return df.select(*keep, F.inline(F.array(*structs)))
