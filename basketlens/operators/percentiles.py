"""Exact interpolated percentiles (Hyndman and Fan type 6) on Spark.

Definition, for the ``c`` values of a group sorted as ``x[1..c]``:
``n = p/100 * (c+1)``, ``k = floor(n)``, ``d = n - k``; the percentile is
``x[1]`` if ``c = 1`` or ``k <= 0``, ``x[c]`` if ``k >= c``, else
``x[k] + d * (x[k+1] - x[k])``.

A global sort or ``row_number`` would put a whole metric in one task.
Instead:

1. count each distinct ``(group, value)`` (combined map-side);
2. cut each group's distinct values into ordered buckets at approximate
   quantile edges (edges only balance the work; the answer is exact for any
   edges);
3. count rows per bucket - a table of at most ``MAX_BUCKETS`` rows per group -
   and find the bucket holding each wanted rank;
4. sort only those buckets, with a running count partitioned by bucket.

Only statistics bounded by the number of groups and buckets reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAX_BUCKETS = 256
VALUES_PER_BUCKET = 500_000


def _targets(stats: list, ps: list[float]) -> list[tuple]:
    """Per (group, p): the two ranks to read and the interpolation weight."""
    rows = []
    for group, c, _ in stats:
        for p in ps:
            n = (p / 100.0) * (c + 1)
            k = math.floor(n)
            d = n - k
            if c == 1 or k <= 0:
                lo, hi, d = 1, 1, 0.0
            elif k >= c:
                lo, hi, d = c, c, 0.0
            else:
                lo, hi = k, k + 1
            rows.append((group, float(p), int(lo), int(hi), float(d)))
    return rows


def exact_percentiles(
    df: DataFrame, ps: list[float], group: str = "metric", value: str = "value"
) -> DataFrame:
    """Type-6 percentiles of ``value`` per ``group``: columns (group, p, value).

    Null values are ignored; a group without values gives no rows.
    """
    spark: SparkSession = df.sparkSession
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(F.col(group).alias("g"), F.col(value).cast("double").alias("v"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .persist()
    )
    try:
        stats = [
            (r["g"], int(r["c"]), int(r["nd"]))
            for r in counts.groupBy("g").agg(F.sum("cnt").alias("c"), F.count(F.lit(1)).alias("nd")).collect()
        ]
        if not stats:
            return spark.createDataFrame([], f"{group} string, p double, value double")

        # Approximate edges for groups too large for one sorted bucket.
        edges: dict = {}
        big = [(g, nd) for g, _, nd in stats if nd > VALUES_PER_BUCKET]
        if big:
            # One pass for all large groups, at the finest cut any of them needs.
            nb = min(MAX_BUCKETS, max(math.ceil(nd / VALUES_PER_BUCKET) for _, nd in big))
            qs = [i / nb for i in range(1, nb)]
            names = [g for g, _ in big]
            for row in (
                counts.where(F.col("g").isin(names))
                .groupBy("g")
                .agg(F.percentile_approx("v", qs, 10_000).alias("e"))
                .collect()
            ):
                edges[row["g"]] = sorted(set(float(x) for x in row["e"]))
        bucket = F.lit(0)
        for g, e in edges.items():
            arr = F.array(*[F.lit(x) for x in e])
            bucket = F.when(F.col("g") == F.lit(g), F.size(F.filter(arr, lambda x: x < F.col("v")))).otherwise(bucket)
        bucketed = counts.withColumn("b", bucket.cast("int"))

        targets = _targets(stats, ps)
        # Rows per bucket, and the rank range each bucket covers; without
        # edges a group is one bucket and its total is already known.
        if edges:
            per_bucket = bucketed.groupBy("g", "b").agg(F.sum("cnt").alias("bc")).collect()
        else:
            per_bucket = [{"g": g, "b": 0, "bc": c} for g, c, _ in stats]
        offsets: dict = {}
        ranges = []
        for g in sorted({r["g"] for r in per_bucket}, key=str):
            running = 0
            for r in sorted((r for r in per_bucket if r["g"] == g), key=lambda r: r["b"]):
                offsets[(g, r["b"])] = running
                ranges.append((g, r["b"], running, running + int(r["bc"])))
                running += int(r["bc"])
        wanted = set()
        for g, _, lo, hi, _ in targets:
            for rank in (lo, hi):
                for rg, b, start, end in ranges:
                    if rg == g and start < rank <= end:
                        wanted.add((g, b, rank))
        wanted_df = spark.createDataFrame(
            [(g, b, offsets[(g, b)], rank) for g, b, rank in wanted],
            "g string, b int, off long, rank long",
        )
        # Only the buckets holding a wanted rank are sorted.
        in_buckets = bucketed.join(
            F.broadcast(wanted_df.select("g", "b", "off").distinct()), ["g", "b"], "inner"
        )
        w = Window.partitionBy("g", "b").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
        cum = in_buckets.withColumn("hi_rank", F.col("off") + F.sum("cnt").over(w)).withColumn(
            "lo_rank", F.col("hi_rank") - F.col("cnt")
        )
        picked = cum.join(
            F.broadcast(wanted_df.select("g", "b", "rank")), ["g", "b"], "inner"
        ).where((F.col("lo_rank") < F.col("rank")) & (F.col("rank") <= F.col("hi_rank")))
        at_rank = {(r["g"], int(r["rank"])): float(r["v"]) for r in picked.select("g", "rank", "v").collect()}
    finally:
        counts.unpersist()

    out = []
    for g, p, lo, hi, d in targets:
        x_lo = at_rank[(g, lo)]
        x_hi = at_rank[(g, hi)]
        out.append((g, p, x_lo + d * (x_hi - x_lo) if d else x_lo))
    return spark.createDataFrame(out, f"{group} string, p double, value double")


def approx_percentiles(
    df: DataFrame, ps: list[float], group: str = "metric", value: str = "value", accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles per group in one aggregation pass.

    The rank error is at most about ``c / accuracy``; the answer is always
    one of the input values.
    """
    agg = df.where(F.col(value).isNotNull()).groupBy(group).agg(
        F.percentile_approx(F.col(value).cast("double"), [p / 100.0 for p in ps], accuracy).alias("qs")
    )
    return agg.select(
        group,
        F.posexplode("qs").alias("i", "value"),
    ).select(
        group,
        F.element_at(F.array(*[F.lit(float(p)) for p in ps]), F.col("i") + 1).alias("p"),
        "value",
    )


#: Accuracy of stored sketches: percentiles are off by about 0.3% of the ranks.
SKETCH_SIZE = 1024


def value_sketch(value: Column) -> Column:
    """Aggregate: a sketch of the values that can be stored and merged with others."""
    return F.kll_sketch_agg_double(value.cast("double"), SKETCH_SIZE)


def merge_sketches(sketch: str) -> Column:
    """Aggregate: the sketch of all values of several sketches."""
    return F.kll_merge_agg_double(sketch, SKETCH_SIZE)


def sketch_percentiles(sketch: Column, ps: list[float]) -> Column:
    """Array of percentiles of a sketch's values."""
    return F.kll_sketch_get_quantile_double(sketch, F.array(*(F.lit(p / 100.0) for p in ps)))
