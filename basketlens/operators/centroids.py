"""Scoring against a table of segment centres.

A segmentation model is a handful of centres plus a scaler, so it is read to
the driver (after a bound check) and compiled into literal expressions: the
nearest centre of a customer is a narrow projection, with no join and no
shuffle, on batch and stream alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.operators.features import Scaler

MAX_CENTERS = 10_000


@dataclass(frozen=True)
class SegmentModel:
    """Centres in standardized space, the scaler, and cluster ids."""

    clusters: tuple[int, ...]
    centers: tuple[tuple[float, ...], ...]
    scaler: Scaler

    @property
    def k(self) -> int:
        return len(self.clusters)

    def nearest(self, z: list[Column]) -> Column:
        """struct(sq, cluster) of the nearest centre; exact ties to the smaller cluster."""
        cands = []
        for cid, center in zip(self.clusters, self.centers):
            sq = None
            for zc, c in zip(z, center):
                diff = zc - F.lit(float(c))
                term = diff * diff
                sq = term if sq is None else sq + term
            cands.append(F.struct(sq.alias("sq"), F.lit(int(cid)).alias("cluster")))
        return F.array_min(F.array(*cands))

    def cluster_of(self, recency: Column, frequency: Column, monetary: Column) -> Column:
        """Nearest cluster of raw (recency, frequency, monetary) columns."""
        z = []
        for col, mu, s in zip((recency, frequency, monetary), self.scaler.mean, self.scaler.std):
            z.append(F.lit(0.0) if s == 0.0 else (col.cast("double") - F.lit(mu)) / F.lit(s))
        return self.nearest(z)["cluster"]

    def assign(self, rfm: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """Cluster and Euclidean distance for each profile row."""
        keep = keep if keep is not None else list(rfm.columns)
        z = self.scaler.standardize(rfm, prefix="_z_")
        best = self.nearest([F.col("_z_recency"), F.col("_z_frequency"), F.col("_z_monetary")])
        return z.select(
            *keep,
            best["cluster"].alias("cluster"),
            F.sqrt(best["sq"]).alias("distance"),
        )

    def squared_distance(self, rfm: DataFrame) -> DataFrame:
        z = self.scaler.standardize(rfm, prefix="_z_")
        best = self.nearest([F.col("_z_recency"), F.col("_z_frequency"), F.col("_z_monetary")])
        return z.select("customer_id", best["sq"].alias("sq"), best["cluster"].alias("cluster"))


def load_segment_model(table: DataFrame) -> SegmentModel:
    """Read an exported model table ``(cluster, center, mean, std)``."""
    rows = table.select("cluster", "center", "mean", "std").limit(MAX_CENTERS + 1).collect()
    if not rows:
        raise ValueError("the segment model has no centres")
    if len(rows) > MAX_CENTERS:
        raise ValueError(f"a segment model with more than {MAX_CENTERS} centres is not supported")
    rows = sorted(rows, key=lambda r: r["cluster"])
    mean = tuple(float(x) for x in rows[0]["mean"])
    std = tuple(float(x) for x in rows[0]["std"])
    return SegmentModel(
        clusters=tuple(int(r["cluster"]) for r in rows),
        centers=tuple(tuple(float(x) for x in r["center"]) for r in rows),
        scaler=Scaler(mean, std),
    )


def wssse(model: SegmentModel, rfm: DataFrame) -> DataFrame:
    """One row: customers and the within-set sum of squared errors."""
    return model.squared_distance(rfm).agg(
        F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum("sq"), F.lit(0.0)).alias("wssse")
    )


def drift(saved: SegmentModel, fresh: SegmentModel, profiles: DataFrame) -> DataFrame:
    """How a freshly trained model differs from the saved one.

    Each fresh centre is matched to the nearest saved centre (in the saved
    model's standardized space).  One row per fresh cluster with customers:
    cluster, matched saved cluster, distance between the two centres in
    original units, customers, and the share of them that the saved model
    places in a different segment than the matched one.
    """
    spark = profiles.sparkSession
    rows = []
    for cid, centre in zip(fresh.clusters, fresh.centers):
        units = fresh.scaler.unscale(list(centre))
        z = [
            0.0 if s == 0.0 else (u - m) / s for u, m, s in zip(units, saved.scaler.mean, saved.scaler.std)
        ]
        dists = [sum((a - b) ** 2 for a, b in zip(z, c)) for c in saved.centers]
        j = min(range(len(dists)), key=lambda i: (dists[i], saved.clusters[i]))
        old_units = saved.scaler.unscale(list(saved.centers[j]))
        shift = sum((a - b) ** 2 for a, b in zip(units, old_units)) ** 0.5
        rows.append((cid, saved.clusters[j], shift))
    matches = spark.createDataFrame(rows, "cluster int, saved_cluster int, centre_shift double")
    cols = (F.col("recency"), F.col("frequency"), F.col("monetary"))
    both = profiles.select(fresh.cluster_of(*cols).alias("cluster"), saved.cluster_of(*cols).alias("now_saved"))
    # One row per fresh cluster: a bounded broadcast.
    joined = both.join(F.broadcast(matches), "cluster")
    return joined.groupBy("cluster", "saved_cluster", "centre_shift").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg((F.col("now_saved") != F.col("saved_cluster")).cast("double")).alias("moved_share"),
    )
