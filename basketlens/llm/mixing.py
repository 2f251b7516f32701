"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected ``target / size`` times in the mix.
The running sum of these expectations plus one random offset crosses an
integer once per copy to take, so each source gets its share within about one
document, and no document is taken more than one copy above its expectation.
Documents stand in order of size class, so long and short ones are drawn in
proportion and the words taken follow the target as closely as the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Documents ranked by one task, about.
RANKED_TOGETHER = 1_000_000


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def repeating_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """(source, weight): the weights in turn, over the sources by code point with null last.

    ``sources`` has one row per source, so the only global order is over those.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))


def target_sizes(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources`` (source, source_size, weight) with each one's ``target``.

    The targets add up to ``share`` times all sizes, in proportion to the
    weights, but stop at ``most`` times the source's size; what is above goes to
    the others by weight, until none is above.  Only sums reach the driver.
    """
    top = F.col("source_size") * most
    level, full = 0.0, -1
    while True:
        capped = (F.col("weight") * level >= top) if full >= 0 else F.lit(False)
        row = sources.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(capped, top).otherwise(0.0)).alias("given"),
            F.sum(F.when(capped, 0.0).otherwise(F.col("weight"))).alias("open"),
            F.sum(capped.cast("long")).alias("full"),
        ).first()
        if row["full"] in (None, full) or not row["open"]:
            break
        full, level = row["full"], max(level, (share * row["all"] - row["given"]) / row["open"])
    return sources.withColumn("target", F.least(top, F.col("weight") * level) if not (row["full"] and not row["open"]) else top)


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    share: float = 1.5,
    most: float = 2.0,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
    seed: int = 0,
    tie_col: str | None = None,
) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, how often the mix takes the row.

    ``size_col`` is the row's size in words or tokens (null: 0).  Rows of a null
    source form a source of their own.  Rows that repeat an id are ranked side
    by side and each counts; those of one size go by ``tie_col``, such as a hash
    of the text, and in any order without it.  A source of size 0 has the target 0 and is not
    taken.  The same rows and seed give the same mix, however they are
    partitioned.  The three new names must be free in ``docs``.  An empty table
    gives an empty result.
    """
    size = F.coalesce(F.col(size_col), F.lit(0))
    sources = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(size).alias("source_size"), F.count("*").alias("_rows"))
    sources = materialize(repeating_weights(sources, weights))
    rows = sources.agg(F.sum("_rows")).first()[0] or 0
    sources = target_sizes(sources, share, most).select(F.col("source").alias("_source"), "source_size", "target")

    # Ranks of a source's rows: within groups of one size class and shard, then over the groups.
    docs = docs.withColumn("_class", F.when(size > 0, F.floor(F.log2(size) * 8)).otherwise(-1)).withColumn(
        "_shard", F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(rows // RANKED_TOGETHER + 1))
    )
    group = [F.col(source_col), F.col("_class"), F.col("_shard")]
    counts = docs.groupBy(group[0].alias("_s"), group[1].alias("_c"), group[2].alias("_h")).agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("_s").orderBy("_c", "_h")) - F.col("_n")
    counts = counts.withColumn("_before", before)
    same = group[0].eqNullSafe(F.col("_s")) & (group[1] == F.col("_c")) & (group[2] == F.col("_h"))
    ranked = docs.withColumn("_rank", F.row_number().over(Window.partitionBy(*group).orderBy(id_col, size_col, *([tie_col] if tie_col else [])))).join(counts, same)
    ranked = ranked.join(sources, F.col(source_col).eqNullSafe(F.col("_source")))

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), source_col), F.lit(1 << 30)) / float(1 << 30)
    rank = F.col("_rank") + F.col("_before")
    copies = F.floor(rate * rank + offset) - F.floor(rate * (rank - 1) + offset)
    return ranked.withColumn("copies", copies).drop("_class", "_shard", "_s", "_c", "_h", "_n", "_before", "_rank", "_source")


def emit_copies(mixed: DataFrame) -> DataFrame:
    """One row per copy taken, numbered by ``copy`` from 1."""
    return mixed.filter("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
