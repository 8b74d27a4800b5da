"""Two-sample test statistics from per-arm moments, and their p-values.

Everything here is a column expression over a handful of aggregated rows:
counts, means and sample variances per arm. Tail probabilities come from the
regularised incomplete beta and complementary error functions of Apache
Commons Math, which ships with Spark, called through `try_reflect`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t distribution: I_{df/(df+t²)}(df/2, 1/2)."""
    x = (df / (df + t * t)).cast("double")
    p = F.call_function("try_reflect", F.lit(_BETA), F.lit("regularizedBeta"), x,
                        (df / 2).cast("double"), F.lit(0.5).cast("double"))
    return F.when(t.isNotNull() & df.isNotNull() & (df > 0), p.cast("double"))


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided p-value of the standard normal: erfc(|z| / √2)."""
    p = F.call_function("try_reflect", F.lit(_ERF), F.lit("erfc"), (F.abs(z) / F.sqrt(F.lit(2.0))).cast("double"))
    return F.when(z.isNotNull(), p.cast("double"))


def student_t(n1: Column, m1: Column, v1: Column, n2: Column, m2: Column, v2: Column) -> tuple[Column, Column, Column]:
    """Pooled-variance t-test of arm 2 minus arm 1: (t, df, two-sided p).

    All NULL when an arm has fewer than two units or the standard error is 0."""
    n1d, n2d = n1.cast("double"), n2.cast("double")
    pooled = ((n1d - 1) * v1 + (n2d - 1) * v2) / (n1d + n2d - 2)
    se = F.sqrt(pooled * (F.lit(1.0) / n1d + F.lit(1.0) / n2d))
    ok = (n1 >= 2) & (n2 >= 2) & (se > 0)
    t = F.when(ok, (m2 - m1) / se)
    df = F.when(ok, n1d + n2d - 2)
    return t, df, t_two_sided_p(t, df)


def welch_t(n1: Column, m1: Column, v1: Column, n2: Column, m2: Column, v2: Column) -> tuple[Column, Column, Column]:
    """Unequal-variance t-test of arm 2 minus arm 1 with Welch–Satterthwaite df."""
    n1d, n2d = n1.cast("double"), n2.cast("double")
    a1, a2 = v1 / n1d, v2 / n2d
    se = F.sqrt(a1 + a2)
    ok = (n1 >= 2) & (n2 >= 2) & (se > 0)
    t = F.when(ok, (m2 - m1) / se)
    df = F.when(ok, (a1 + a2) * (a1 + a2) / (a1 * a1 / (n1d - 1) + a2 * a2 / (n2d - 1)))
    return t, df, t_two_sided_p(t, df)


def two_proportion_z(x1: Column, n1: Column, x2: Column, n2: Column) -> tuple[Column, Column]:
    """Pooled two-proportion z-test of arm 2 minus arm 1, no continuity correction: (z, p)."""
    n1d, n2d = n1.cast("double"), n2.cast("double")
    pooled = (x1 + x2).cast("double") / (n1d + n2d)
    ok = (n1 > 0) & (n2 > 0) & (pooled > 0) & (pooled < 1)
    se = F.sqrt(pooled * (1 - pooled) * (F.lit(1.0) / n1d + F.lit(1.0) / n2d))
    z = F.when(ok, (x2 / n2d - x1 / n1d) / se)
    return z, normal_two_sided_p(z)
