"""Order-insensitive comparison of a Spark result with reference rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_rows_match(spark_rows, ref_rows, columns=None, rel=1e-9, abs_=1e-9, sort_cols=None):
    """Rows equal as multisets, floats within tolerance. Rows are sorted by
    `sort_cols` (indexes) or all columns before pairing."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in ref_rows]
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    key = (lambda r: _sort_key([r[i] for i in sort_cols])) if sort_cols else _sort_key
    a.sort(key=key)
    b.sort(key=key)
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb), f"width {len(ra)} != {len(rb)}"
        for i, (x, y) in enumerate(zip(ra, rb)):
            name = columns[i] if columns else i
            assert _close(x, y, rel, abs_), f"column {name}: {x!r} != {y!r}\nspark {ra}\nref   {rb}"


def check_against_sql(spark_df, con, sql, rel=1e-9, abs_=1e-9, key_count=None):
    """Compare a Spark DataFrame with DuckDB SQL over the same inputs."""
    ref = con.execute(sql)
    ref_cols = [d[0] for d in ref.description]
    ref_rows = ref.fetchall()
    assert ref_cols == spark_df.columns, f"columns {spark_df.columns} != {ref_cols}"
    rows = [tuple(r) for r in spark_df.collect()]
    sort_cols = list(range(key_count)) if key_count else None
    assert_rows_match(rows, ref_rows, spark_df.columns, rel, abs_, sort_cols)
