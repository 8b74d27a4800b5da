"""Right-closed binning by edges, as in `pandas.cut`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bin_by_edges(col: Column, edges: Sequence[Column | float], labels: Sequence, include_lowest: bool = True) -> Column:
    """Label of the right-closed bin (e[i], e[i+1]] holding `col`.

    The first bin also holds e[0] when `include_lowest`. Values outside the
    edges, and NULL, give NULL. With repeated edges a value goes to the lowest
    bin it fits, so a bin between equal edges stays empty."""
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per bin")
    lo = F.lit(edges[0]) if not isinstance(edges[0], Column) else edges[0]
    expr = None
    for i, label in enumerate(labels):
        upper = edges[i + 1] if isinstance(edges[i + 1], Column) else F.lit(edges[i + 1])
        cond = col <= upper
        if i == 0:
            cond = cond & ((col >= lo) if include_lowest else (col > lo))
        else:
            cond = cond & (col > lo)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
