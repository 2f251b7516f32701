"""Term-frequency hashing of numeric values into a fixed number of buckets.

Each value is one term.  Its bucket is the non-negative remainder of the
32-bit MurmurHash3 (x86, seed 42) of the value's IEEE-754 bits, which is what
Spark's ``hash`` computes for a double.  A vector counts terms per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1000


def term_bucket(value: Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Bucket of one double term; -0.0 is hashed as +0.0."""
    as_double = value.cast("double")
    positive_zero = F.when(as_double == 0.0, F.lit(0.0)).otherwise(as_double)
    return F.pmod(F.hash(positive_zero), F.lit(buckets))


def hashed_term_counts(values: list[Column], buckets: int = DEFAULT_BUCKETS) -> tuple[Column, Column]:
    """Sparse term counts of several values: (ascending bucket indices, counts)."""
    all_buckets = F.array(*[term_bucket(v, buckets) for v in values])
    indices = F.array_sort(F.array_distinct(all_buckets))
    counts = F.transform(
        indices,
        lambda i: F.size(F.filter(all_buckets, lambda b: b == i)).cast("double"),
    )
    return indices, counts
