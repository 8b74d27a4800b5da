"""Bootstrap of quantile differences between two arms, without resampling any row.

Drawing n of n units with replacement only decides which of the sorted values the
quantile falls on. The rank behind the k-th smallest of n draws is that of the k-th
smallest of n uniform numbers, which follows a beta distribution. So a replicate needs
two ranks per quantile and arm, whatever the size of the arms, and the values at these
ranks are looked up in the sorted data."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.quantiles import values_at_ranks


def resampled_ranks(n: int, p: float, replicates: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """0-based ranks, in the sorted sample of `n` units, of the order statistics below
    and above quantile `p` of each resample."""
    k = int(p * (n - 1))
    below = rng.beta(k + 1, n - k, replicates)
    above = below + (1 - below) * rng.beta(1, n - k - 1, replicates) if k + 1 < n else below
    return tuple(np.minimum(n * uniform, n - 1).astype(np.int64) for uniform in (below, above))


def quantile_diff_replicates(units: DataFrame, value_col: str, group_col: str, ps: Sequence[float], replicates: int,
                             seed: int, arms: tuple[str, str] = ("control", "test")) -> DataFrame:
    """One row per (replicate, p) with diff = q_p(second arm) − q_p(first arm) of a
    resample of each arm at its own size, interpolated between order statistics.
    Empty when an arm has no units."""
    spark = units.sparkSession
    sizes = dict(units.where(F.col(value_col).isNotNull() & F.col(group_col).isin(*arms))
                 .groupBy(group_col).count().collect())
    rng = np.random.default_rng(seed)
    draws = []
    for arm in arms if len(sizes) == 2 else ():
        for p in ps:
            # the share of the upper order statistic in the interpolation
            upper = p * (sizes[arm] - 1) % 1
            for share, ranks in zip((1 - upper, upper), resampled_ranks(sizes[arm], p, replicates, rng)):
                draws += [(arm, float(p), i, share if arm == arms[1] else -share, rank)
                          for i, rank in enumerate(ranks.tolist())]
    drawn = spark.createDataFrame(draws, f"{group_col} string, p double, replicate int, share double, rank long")
    values = values_at_ranks(units, value_col, drawn.select(group_col, "rank").distinct(), group_col)
    return (drawn.join(values, [group_col, "rank"]).groupBy("replicate", "p")
            .agg(F.sum(F.col("share") * F.col("value")).alias("diff")))
