"""Near-duplicate documents by bottom-k sketches of their word shingles.

1. One hash function orders all shingles; a document's sketch is its ``k``
   smallest.  Documents with equal shingle sets are one node from here on.
2. Inverted lists of the retained values give the candidates.  A document only
   enters the lists of its rarest values: two documents as similar as asked
   share so much of their sketches that they must meet in one of those, and
   passages that thousands of documents share are never looked up.
3. Each list compares its members with one centre, the member whose values are
   the most common.  The union of two sketches estimates the similarity, and
   pairs that come near the threshold are verified on the full sets.
4. Lists whose members are not all connected by then are settled by the full
   sets: the same rule on all shingles, with the exact bounds that follow from
   set sizes, from the shingles nobody else has and from the place of the first
   common one, leaves few pairs to verify.

A group of copies is thus never expanded into all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.components import connected_components
from basketlens.llm.words import WordHasher, mix, slices, windows
from basketlens.session import materialize

#: Ids that may be sent to all executors, 8 bytes each; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
#: Values that each entry of an inverted list carries along to recognise repeated pairs.
HEAD = 32
#: Share of a full sketch that similar documents have in common, over five standard deviations below the threshold.
SKETCH_MARGIN = 0.25


def shingle_sets(hasher: WordHasher, texts: pa.Array, n: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes (63 bits) of each text; a text of fewer than ``n`` words has one shingle."""
    words, at = hasher(texts)
    hashes, starts = windows(words, at, n)
    hashes = (hashes >> np.uint64(1)).astype(np.int64)
    out = [np.unique(hashes[a:b]) for a, b in zip(starts, starts[1:])]
    for i in np.flatnonzero((np.diff(at) > 0) & (np.diff(at) < n)):
        own = words[at[i] : at[i + 1]]
        whole = windows(own, np.array([0, len(own)]), len(own))[0] + np.uint64(len(own))
        out[i] = (mix(whole) >> np.uint64(1)).astype(np.int64)
    return out


def _sketches(docs: DataFrame, n: int, k: int) -> DataFrame:
    """(id, n_shingles, set_a, set_b, sketch) of each row of (id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in slices(batches, "text"):
            sets = shingle_sets(hasher, batch["text"], n)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([int(s.sum()) for s in sets], pa.int64()),
                    pa.array([int(np.bitwise_xor.reduce(mix(s)).astype(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                    pa.array([s[:k] for s in sets], pa.list_(pa.int64())),
                ],
                names=["id", "n_shingles", "set_a", "set_b", "sketch"],
            )

    return docs.mapInArrow(run, "id long, n_shingles long, set_a long, set_b long, sketch array<long>")


def _only(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The rows whose id is in the computed table ``ids``."""
    ids = ids.toDF(column)
    return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, column, "left_semi")


def _rarest(values: DataFrame, needed: Column) -> DataFrame:
    """Each node's entries in the inverted lists that it must meet a similar node in.

    ``values`` has (node, n, size, value), one row per value; ``needed`` is the
    number of values that a similar node shares at least.  Also returns
    ``shared``, the number of the node's values that any other node has,
    ``weight``, how often all nodes have them, ``place``, how many of its values
    come before the entry's, and ``head``, the values of its first entries, in an
    order that is the same for all nodes.
    """
    common = values.groupBy("value").agg(F.count("*").alias("df")).filter("df > 1")
    lists = values.join(common, "value").groupBy("node", "n", "size").agg(
        F.sort_array(F.collect_set(F.struct("df", "value"))).alias("found"), F.sum("df").alias("weight")
    )
    lists = lists.withColumn("shared", F.size("found")).withColumn("keep", F.col("shared") - needed + 1).filter("keep > 0")
    kept = F.slice("found", 1, F.col("keep").cast("int")).getField("value").alias("kept")
    lists = lists.select("node", "n", "shared", "weight", kept)
    return lists.select("node", "n", "shared", "weight", F.slice("kept", 1, HEAD).alias("head"), F.posexplode("kept").alias("place", "value"))


def _verified(pairs: DataFrame, texts: DataFrame, n: int, threshold: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are as similar as asked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in slices(slices(batches, "text_a"), "text_b"):
            keep = []
            for x, y in zip(shingle_sets(hasher, batch["text_a"], n), shingle_sets(hasher, batch["text_b"], n)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(both > 0 and both >= threshold * (len(x) + len(y) - both) - 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    found = pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
    return found.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8, shingle: int = 5, k: int = 64
) -> DataFrame:
    """(id, n_shingles, component_id) of each row: the smallest id it is linked with, directly or through others.

    Two documents are linked if the Jaccard similarity of their sets of
    distinct ``shingle``-word shingles is ``threshold`` or more.  Words are
    split at white space, ASCII capitals count as small letters.  A text of
    fewer words is one shingle; an empty, blank or null text has none and is
    linked with nothing.  Repeated rows stay and share a component.  Other
    columns are not read, whatever their names.  An empty table gives an empty
    result.  All links are confirmed on full sets; the sketches miss a link
    with a probability below one in a million.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = materialize(_sketches(docs, shingle, k))
    key = ["n_shingles", "set_a", "set_b"]
    groups = materialize(sketches.filter("n_shingles > 0").groupBy(*key).agg(F.min("id").alias("node")))
    nodes = sketches.join(groups.withColumnRenamed("node", "id"), ["id", *key], "left_semi").select(
        F.col("id").alias("node"), F.col("n_shingles").alias("n"), F.size("sketch").alias("size"), "sketch"
    )

    # A similar text has up to n / threshold shingles; if that is more than k, its sketch may lack some of the common ones.
    share = F.when(F.col("n") > threshold * k, threshold - SKETCH_MARGIN).otherwise(threshold)
    index = _rarest(nodes.select("node", "n", "size", F.explode("sketch").alias("value")), F.ceil(share * F.col("size") - 1e-9))
    index = materialize(index.drop("head", "place"))
    lists = index.groupBy("value").agg(F.max(F.struct("weight", (-F.col("node")).alias("last"))).alias("top"), F.countDistinct("node").alias("members"))
    lists = lists.filter("members > 1").select("value", (-F.col("top.last")).alias("a"))
    met = materialize(index.join(lists, "value").select("value", "a", F.col("node").alias("b")))
    members = materialize(met.select("b").distinct())
    texts = materialize(_only(docs.withColumnRenamed("id", "node"), "node", members).dropDuplicates(["node"]))

    sketch = _only(nodes.select("node", "sketch"), "node", members).dropDuplicates(["node"])

    def linked(pairs: DataFrame) -> DataFrame:
        near = pairs.join(sketch.toDF("b", "y"), "b").join(sketch.toDF("a", "x"), "a")
        union = F.slice(F.sort_array(F.array_union("x", "y")), 1, k)
        near = near.withColumn("union", union).filter(
            F.size(F.array_intersect(F.array_intersect("union", "x"), "y")) >= (threshold - SKETCH_MARGIN) * F.size("union")
        )
        return materialize(_verified(near.select("a", "b"), texts, shingle, threshold))

    links = linked(met.filter("a <> b").select("a", "b").distinct())
    labels = materialize(connected_components(links))

    links = links.union(_settled(met, labels, texts, shingle, threshold))
    labels = connected_components(links.union(labels.filter("node <> label")))
    final = groups.join(labels, "node", "left").select(*key, F.coalesce("label", "node").alias("component_id"))
    return sketches.join(final, key, "left").select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def _apart(met: DataFrame, labels: DataFrame) -> DataFrame:
    """(value, b, label) of all entries of lists whose members are not all connected."""
    known = met.join(labels.toDF("b", "label"), "b", "left").select("value", "b", F.coalesce("label", "b").alias("label"))
    open_lists = known.groupBy("value").agg(F.min("label").alias("x"), F.max("label").alias("y")).filter("x <> y").select("value")
    return materialize(known.join(open_lists, "value", "left_semi"))


def _settled(met: DataFrame, labels: DataFrame, texts: DataFrame, shingle: int, threshold: float) -> DataFrame:
    """Links between members of one list that the comparisons with its centre have not connected."""
    left = materialize(_apart(met, labels).select(F.col("b").alias("node"), "label").distinct())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in slices(batches, "text", 1 << 20):
            sets = shingle_sets(hasher, batch["text"], shingle)
            sizes = np.array([len(s) for s in sets], np.int64)
            columns = [np.repeat(batch["node"].to_numpy(), sizes), np.repeat(sizes, sizes), np.concatenate(sets)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["node", "n", "value"])

    values = _only(texts, "node", left.select("node")).mapInArrow(run, "node long, n long, value long")
    index = _rarest(values.withColumn("size", F.col("n")), F.ceil(threshold * F.col("n") - 1e-9))
    index = materialize(index.join(left, "node").select("value", "place", "head", "node", "n", "shared", "label"))
    a, b = index.alias("a"), index.alias("b")
    # By the first value that a pair shares, it can have no more in common than what follows in both orders.
    most = F.least(F.col("a.shared") - F.col("a.place"), F.col("b.shared") - F.col("b.place"))
    possible = most >= threshold * (F.col("a.n") + F.col("b.n") - most) - 1e-9
    apart = (F.col("a.node") < F.col("b.node")) & (F.col("a.label") != F.col("b.label"))
    # A pair leaves by the first value that it shares; one that shares none of the heads may leave repeatedly.
    once = F.coalesce(F.get(F.array_intersect("a.head", "b.head"), F.lit(0)) == F.col("a.value"), F.lit(True))
    pairs = a.join(b, (F.col("a.value") == F.col("b.value")) & apart & possible & once)
    pairs = materialize(pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())
    return _verified(pairs, texts, shingle, threshold)
