"""Feature vectors for segmentation.

* Standardized features: ``(x - mean) / std`` per metric with the mean and
  sample standard deviation of a reference set (the trimmed customers).  The
  scaler is three pairs of numbers, computed in one aggregation.
* Hashed features: the legacy vector, each metric value hashed
  as a term into 1,000 buckets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.hashing import DEFAULT_BUCKETS, hashed_term_counts

METRICS = ["recency", "frequency", "monetary"]


@dataclass(frozen=True)
class Scaler:
    """Per-metric mean and standard deviation, in the order of ``METRICS``."""

    mean: tuple[float, float, float]
    std: tuple[float, float, float]

    def standardize(self, df: DataFrame, prefix: str = "z_", metrics: list[str] | None = None) -> DataFrame:
        """Add ``z_<metric>`` columns; a zero deviation gives 0."""
        metrics = metrics or METRICS
        cols = [
            (
                F.lit(0.0)
                if s == 0.0
                else (F.col(m).cast("double") - F.lit(mu)) / F.lit(s)
            ).alias(prefix + m)
            for m, mu, s in zip(metrics, self.mean, self.std)
        ]
        return df.select("*", *cols)

    def unscale(self, z: list[float]) -> list[float]:
        return [v * s + mu for v, mu, s in zip(z, self.mean, self.std)]


def fit_scaler(reference: DataFrame) -> Scaler:
    """Mean and sample standard deviation (divisor n - 1) of each metric."""
    aggs = []
    for m in METRICS:
        aggs += [F.avg(m).alias(f"mean_{m}"), F.stddev_samp(m).alias(f"std_{m}")]
    row = reference.agg(F.count(F.lit(1)).alias("n"), *aggs).collect()[0]
    if row["n"] == 0:
        raise ValueError("cannot fit a scaler on no customers (did the outlier trim remove everyone?)")
    mean = tuple(float(row[f"mean_{m}"]) for m in METRICS)
    std = tuple(_finite_or_zero(row[f"std_{m}"]) for m in METRICS)
    return Scaler(mean, std)


def _finite_or_zero(value) -> float:
    """A deviation of a single customer is undefined; treat it as no spread."""
    if value is None or value != value:
        return 0.0
    return float(value)


def hashed_features(rfm: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Sparse hashed vector of (recency, frequency, monetary): indices and counts."""
    indices, counts = hashed_term_counts([F.col(m) for m in METRICS], buckets)
    return rfm.select("customer_id", indices.alias("indices"), counts.alias("counts"))
