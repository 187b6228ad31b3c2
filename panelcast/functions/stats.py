"""Statistical constants and expressions for forecast intervals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-sided 95% quantiles of Student's t distribution (the 0.975 quantile) for
# 1 to 30 degrees of freedom, in order.
T_975 = (
    12.706205, 4.302653, 3.182446, 2.776445, 2.570582, 2.446912, 2.364624, 2.306004, 2.262157, 2.228139,
    2.200985, 2.178813, 2.160369, 2.144787, 2.131450, 2.119905, 2.109816, 2.100922, 2.093024, 2.085963,
    2.079614, 2.073873, 2.068658, 2.063899, 2.059539, 2.055529, 2.051831, 2.048407, 2.045230, 2.042272,
)
Z_975 = 1.959964


def t_quantile_975(df: Column) -> Column:
    """The 0.975 quantile of Student's t with ``df`` degrees of freedom; null for ``df < 1``.

    Exact (to six decimals) up to 30 degrees of freedom, then the Cornish-Fisher
    expansion around the normal quantile, which is accurate to about 1e-5 there.
    """
    z = Z_975
    c1 = (z ** 3 + z) / 4
    c2 = (5 * z ** 5 + 16 * z ** 3 + 3 * z) / 96
    c3 = (3 * z ** 7 + 19 * z ** 5 + 17 * z ** 3 - 15 * z) / 384
    d = df.cast("double")
    expansion = F.lit(z) + F.lit(c1) / d + F.lit(c2) / (d * d) + F.lit(c3) / (d * d * d)
    table = F.array(*[F.lit(v) for v in T_975])
    return F.when(df < 1, F.lit(None).cast("double")).when(
        df <= len(T_975), F.element_at(table, df.cast("int"))
    ).otherwise(expansion)


def prediction_half_width(t: Column, sse: Column, n: Column, sxx: Column, x: Column, mean_x: Column) -> Column:
    """Half width of the least-squares prediction interval at ``x``.

    ``t * s * sqrt(1 + 1/n + (x - mean_x)^2 / Sxx)`` with ``s^2 = SSE / (n - 2)``; null
    with fewer than three points or no spread in ``x``.
    """
    ok = (n >= 3) & (sxx > 0)
    s2 = F.greatest(sse, F.lit(0.0)) / (n - 2).cast("double")
    return F.when(ok, t * F.sqrt(s2 * (F.lit(1.0) + F.lit(1.0) / n.cast("double") + (x - mean_x) * (x - mean_x) / sxx)))


