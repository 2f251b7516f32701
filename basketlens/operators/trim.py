"""Outlier bounds and trimming of RFM profiles.

The bounds are six numbers (5th and 95th percentile of each metric), taken
once over all profiles before any trimming.  They are brought to the driver
and applied as literal comparisons, so the trim is a plain filter with no
join at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.percentiles import approx_percentiles, exact_percentiles

METRICS = ["recency", "frequency", "monetary"]
LOWER, UPPER = 5.0, 95.0


def _long_metrics(rfm: DataFrame) -> DataFrame:
    return rfm.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRICS])
        ).alias("mv")
    ).select("mv.metric", "mv.value")


def rfm_bounds(rfm: DataFrame, exact: bool = True) -> DataFrame:
    """One row per metric: (metric, p5, p95).

    ``exact`` uses the type-6 rule; otherwise a one-pass approximate
    percentile whose rank error is about 1/10,000 of the customers.
    """
    long = _long_metrics(rfm)
    pct = exact_percentiles(long, [LOWER, UPPER]) if exact else approx_percentiles(long, [LOWER, UPPER])
    return pct.groupBy("metric").agg(
        F.max(F.when(F.col("p") == LOWER, F.col("value"))).alias("p5"),
        F.max(F.when(F.col("p") == UPPER, F.col("value"))).alias("p95"),
    )


def bounds_dict(bounds: DataFrame) -> dict[str, tuple[float, float]]:
    """The (at most three) bound rows as a dict metric -> (p5, p95); empty without customers."""
    rows = bounds.limit(len(METRICS) + 1).collect()
    if len(rows) > len(METRICS):
        raise ValueError("bounds must have one row per metric")
    if rows and {r["metric"] for r in rows} != set(METRICS):
        raise ValueError("bounds must cover every metric")
    return {r["metric"]: (float(r["p5"]), float(r["p95"])) for r in rows}


def trim_outliers(rfm: DataFrame, bounds: dict[str, tuple[float, float]], inclusive: bool = False) -> DataFrame:
    """Keep customers strictly inside (or, ``inclusive``, within) all bounds.

    A customer equal to a bound is dropped by default, so a constant metric
    empties the result.  Without bounds there were no customers to begin with.
    """
    cond = F.lit(bool(bounds))
    for m in bounds:
        lo, hi = bounds[m]
        if inclusive:
            cond = cond & (F.col(m) >= F.lit(lo)) & (F.col(m) <= F.lit(hi))
        else:
            cond = cond & (F.col(m) > F.lit(lo)) & (F.col(m) < F.lit(hi))
    return rfm.where(cond)


def trimmed_customers(rfm: DataFrame, inclusive: bool = False, exact: bool = True) -> DataFrame:
    """Profiles inside their own 5th and 95th percentiles."""
    return trim_outliers(rfm, bounds_dict(rfm_bounds(rfm, exact)), inclusive)
