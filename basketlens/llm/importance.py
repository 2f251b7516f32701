"""Documents drawn by how much they resemble a target collection.

Each word run falls into one of a fixed number of buckets.  A bucket's gain is
the log ratio of its share in the target to its share in the documents, so an
array of gains scores a text by its buckets alone.  Gumbel noise from each
document's id makes the highest scores a weighted sample without replacement.
The scores are put in order by a distributed radix sort, from the last digit of
the key to the first: every pass counts the digits of each block of rows, turns
the counts into offsets and sends every row to its place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.words import NOT_ALPHANUMERIC, slices
from basketlens.session import materialize

BUCKETS = 10_000
#: Bits of a key that one pass sorts by, and rows whose digits are counted together, at most.
DIGIT_BITS, BLOCK_ROWS = 12, 1_000_000
#: Bytes of a text that are split into words at a time.
PIECE = 1 << 20
_GAPS = bytes(0x20 if c in NOT_ALPHANUMERIC else c for c in range(256))


def _words(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text, in lists of bounded size; ASCII capitals as small letters."""
    data, begin = (text or "").encode("utf-8", "surrogatepass"), 0
    while begin < len(data):
        end = begin + PIECE
        while end < len(data) and data[end] not in NOT_ALPHANUMERIC:
            end += 1
        yield data[begin:end].lower().translate(_GAPS).split()
        begin = end


def feature_buckets(text: str | None, longest: int = 1, buckets: int = BUCKETS) -> tuple[np.ndarray, int]:
    """(bucket of every run of 1 to ``longest`` words, number of words)."""
    found, words, before = [np.zeros(0, np.uint32)], 0, []
    for part in _words(text):
        words += len(part)
        found.append(np.fromiter(map(crc32, part), np.uint32, len(part)))
        part = before + part
        for n in range(2, longest + 1):
            first = max(0, len(before) - n + 1)  # runs that end in this part
            found.append(np.fromiter((crc32(b" ".join(part[i : i + n])) for i in range(first, len(part) - n + 1)), np.uint32))
        before = part[len(part) - longest + 1 :] if longest > 1 else []
    return np.concatenate(found) % np.uint32(buckets), words


def bucket_counts(docs: DataFrame, text_col: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; one number per bucket reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in slices(batches, "text"):
            for text in batch["text"]:
                counts += np.bincount(feature_buckets(text.as_py(), longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used])], names=["bucket", "count"])

    total = np.zeros(buckets, np.int64)
    for row in docs.select(F.col(text_col).alias("text")).mapInArrow(run, "bucket int, count long").groupBy("bucket").agg(F.sum("count")).collect():
        total[row[0]] = row[1]
    return total


def gains(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """What one feature of each bucket adds to a weight: 1000 times the log of how much commoner it is in the target, rounded down."""
    all_target, all_raw, n = int(target.sum()), int(raw.sum()), len(raw)
    ratio = lambda t, s: (t + 1) * (all_raw + n) / ((s + 1) * (all_target + n))
    return np.array([math.floor(1000 * math.log(ratio(int(t), int(s)))) for t, s in zip(target, raw)], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, id_col: str = "doc_id", text_col: str = "text", longest: int = 1) -> DataFrame:
    """(id, n_words, n_features, weight) of every row; the weight of a text without words is 0."""
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = [(words, len(found), int(gain[found].sum())) for found, words in (feature_buckets(t.as_py(), longest, len(gain)) for t in batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["id"], *(pa.array(c, pa.int64()) for c in zip(*rows))], names=["id", "n_words", "n_features", "weight"])

    return docs.mapInArrow(run, "id long, n_words long, n_features long, weight long")


def noise(id_: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, that depends on the seed and the id alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_.cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(chance))).cast("long")


def radix_rank(rows: DataFrame, keys: list[Column]) -> DataFrame:
    """``rows`` with ``rank`` from 1, in ascending order of ``keys``, which are whole numbers without nulls.

    Rows with equal keys are ranked in any order.  No task sorts more than one
    block of rows.  The names ``rank`` and ``_key0``, ``_key1`` ... must be free.
    """
    spark = rows.sparkSession
    names = [f"_key{i}" for i in range(len(keys))]
    rows = materialize(rows.withColumns(dict(zip(names, keys))))
    bounds = rows.agg(F.count("*").alias("n"), *(F.min(k).alias(f"min{k}") for k in names), *(F.max(k).alias(f"max{k}") for k in names)).first()
    n = bounds["n"]
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n // BLOCK_ROWS))
    size = max(1, -(-n // blocks))
    # Any order will do to begin with; the parts of a stored table hold the same rows whenever they are read.
    rows = rows.withColumn("rank", F.monotonically_increasing_id()).withColumn("_block", F.shiftright("rank", 33))
    digits = []
    for name in reversed(names):
        least, span = bounds[f"min{name}"], (bounds[f"max{name}"] - bounds[f"min{name}"] if n else 0)
        key = F.col(name) - least if span < 1 << 63 else F.col(name).bitwiseXOR(F.lit(-(1 << 63)))
        digits += [F.shiftrightunsigned(key, shift).bitwiseAND((1 << DIGIT_BITS) - 1) for shift in range(0, span.bit_length(), DIGIT_BITS)]
    for digit in digits or [F.lit(0)]:
        rows = _counting_pass(rows.withColumn("_digit", digit)).withColumn("_block", F.floor((F.col("rank") - 1) / size))
    return rows.drop("_block", *names)


def _counting_pass(rows: DataFrame) -> DataFrame:
    """Rows in the order of ``_digit``, equal ones in that of their old ``rank``."""
    counts = rows.groupBy("_digit", "_block").agg(F.count("*").alias("_n"))
    counts = materialize(counts)
    digits = counts.groupBy("_digit").agg(F.sum("_n").alias("_all"))  # at most 2^DIGIT_BITS rows
    digits = digits.select("_digit", (F.sum("_all").over(Window.orderBy("_digit")) - F.col("_all")).alias("_lower"))
    before = F.sum("_n").over(Window.partitionBy("_digit").orderBy("_block")) - F.col("_n")
    places = counts.withColumn("_before", before).join(F.broadcast(digits), "_digit").select("_digit", "_block", (F.col("_lower") + F.col("_before")).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("rank"))
    placed = rows.withColumn("_within", within).join(places, ["_digit", "_block"])
    return materialize(placed.withColumn("rank", F.col("_offset") + F.col("_within")).drop("_digit", "_block", "_offset", "_within"))


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = BUCKETS,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
) -> DataFrame:
    """(id, n_features, weight, score, rank) of every document, ``rank`` only for those drawn.

    ``percent`` of the documents with ``least_words`` or more are drawn: those
    with the highest scores, equal ones by the smaller id.  Null texts have no
    words; a null id counts as the largest.  Rows that repeat an id share its
    noise and are ranked each, in any order if their scores are equal too.  Other
    columns are not read.  Without documents the result is empty; without a
    target the commonest buckets weigh least.
    """
    gain = gains(bucket_counts(target, target_text_col, longest, buckets), bucket_counts(docs, text_col, longest, buckets))
    weighed = materialize(weigh(docs, gain, id_col, text_col, longest).withColumn("score", F.col("weight") + noise(F.col("id"), seed)))
    able = F.col("n_words") >= least_words
    ranked = radix_rank(weighed.filter(able), [-F.col("score"), F.col("id").isNull().cast("long"), F.coalesce("id", F.lit(0))])
    drawn = weighed.filter(able).count() * percent // 100
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(weighed.filter(~able).withColumn("rank", F.lit(None).cast("long"))).drop("n_words")
