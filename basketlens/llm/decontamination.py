"""Training documents that contain passages of benchmark items, by spaced seeds.

A seed is a mask over neighbouring words that ignores some positions, so a
passage with single words replaced still has windows whose hash is that of the
item.  Where a hash of a document meets one of an item, the two are laid over
each other and the overlap around the hit is measured word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.words import WordHasher, mix, slices

#: 1: the word counts, 0: any word may stand here.  Every stretch of ten or more equal words with at most a third replaced has one of these.
MASKS = ("1111", "100111", "101011", "1010011")
#: Benchmark words searched for in one pass over the documents; more are searched in further passes.
BLOCK_WORDS = 4_000_000
_FILTER_BITS = 23


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The masked hash of every window."""
    total = np.zeros(max(0, len(words) - len(mask) + 1), np.uint64)
    for i, kind in enumerate(mask):
        if kind == "1":
            total += words[i : i + len(total)] * np.uint64(2 * i + 3)
    return mix(total)


class BenchmarkIndex:
    """Seeds of benchmark items: sorted hashes with the word positions they start at."""

    def __init__(self, ids: list[int | None], texts: pa.Array, min_overlap: int, least_item_words: int = 1):
        self.ids, self.min_overlap = ids, min_overlap
        self.words, self.at = WordHasher()(texts)
        self.item_of = np.repeat(np.arange(len(ids)), np.diff(self.at))
        self.seeds = []
        sizes = np.diff(self.at)
        short = [n for n in np.unique(sizes).tolist() if max(1, least_item_words) <= n < min_overlap]
        for mask, of_size in [(m, sizes >= min_overlap) for m in MASKS] + [("1" * n, sizes == n) for n in short]:
            seeds = _seeds(self.words, mask)
            inside = np.flatnonzero(self.item_of[: len(seeds)] == self.item_of[len(mask) - 1 :]) if len(seeds) else np.zeros(0, np.int64)
            inside = inside[of_size[self.item_of[inside]]]
            order = inside[np.argsort(seeds[inside], kind="stable")]
            present = np.zeros(1 << _FILTER_BITS, bool)
            present[seeds[order] >> np.uint64(64 - _FILTER_BITS)] = True
            self.seeds.append((mask, seeds[order], order, present))

    def _diagonals(self, words: np.ndarray, doc_of: np.ndarray) -> np.ndarray:
        """Distinct (document, item, place of the item's first word) with a common seed."""
        found = []
        for mask, keys, places, present in self.seeds:
            seeds = _seeds(words, mask)
            maybe = np.flatnonzero(present[seeds >> np.uint64(64 - _FILTER_BITS)])
            first, last = (np.searchsorted(keys, seeds[maybe], side) for side in ("left", "right"))
            counts = last - first
            here = np.repeat(maybe, counts)
            there = places[np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
            item = self.item_of[there]
            inside = doc_of[here] == doc_of[here + len(mask) - 1]
            hits = np.stack([doc_of[here], item, here - (there - self.at[item])], 1)[inside]
            if "0" not in mask:  # whole short items, of which the first place in a document is enough
                hits = hits[np.unique(hits[:, :2], axis=0, return_index=True)[1]]
            found.append(hits)
        return np.unique(np.concatenate(found), axis=0)

    def search(self, words: np.ndarray, at: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """(document, item, words in common, first word, last word) of the longest overlap of each pair."""
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for doc, item, start in self._diagonals(words, np.repeat(np.arange(len(at) - 1), np.diff(at))).tolist():
            a, b = max(start, int(at[doc])), min(start + int(self.at[item + 1] - self.at[item]), int(at[doc + 1]))
            shift = int(self.at[item]) - start
            common, first, last = _overlap(words[a:b] == self.words[a + shift : b + shift])
            if common >= min(self.min_overlap, int(self.at[item + 1] - self.at[item])) and common > best.get((doc, item), (0,))[0]:
                best[doc, item] = (common, a + first - int(at[doc]), a + last - int(at[doc]))
        return [(*pair, *overlap) for pair, overlap in best.items()]


def _overlap(equal: np.ndarray) -> tuple[int, int, int]:
    """(equal words, first, last) of the stretch with the most equal words among those with at most a third replaced."""
    total = np.concatenate([[0], np.cumsum(np.where(equal, 1, -2))])  # a stretch qualifies if it does not fall
    begin = np.searchsorted(-np.minimum.accumulate(total), -total)  # the first place that is no higher than each end
    count = np.concatenate([[0], np.cumsum(equal)])
    end = int(np.argmax(count - count[begin]))
    same = begin[end] + np.flatnonzero(equal[begin[end] : end])
    return (len(same), int(same[0]), int(same[-1])) if len(same) else (0, 0, -1)


def _blocks(benchmark: DataFrame, *limits: int) -> Iterator[BenchmarkIndex]:
    ids: list[int | None] = []
    texts: list[str] = []
    size = 0
    for row in benchmark.toLocalIterator():
        ids.append(row[0])
        texts.append(row[1] or "")
        size += len(texts[-1]) // 5 + 1
        if size > BLOCK_WORDS:
            yield BenchmarkIndex(ids, pa.array(texts, pa.large_string()), *limits)
            ids, texts, size = [], [], 0
    if ids:
        yield BenchmarkIndex(ids, pa.array(texts, pa.large_string()), *limits)


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_overlap: int = 10,
    least_item_words: int = 1,
) -> DataFrame:
    """(id, item_id, overlap, item_words, first_word, last_word) of every document and item with a common passage.

    ``overlap`` counts the equal words of the longest common stretch, in which
    up to a third of the words may be replaced; it is ``min_overlap`` or more.
    None is missed if ``min_overlap`` is at least 10.  Items of fewer words are
    found where they stand as a whole, without replacements; those of fewer than
    ``least_item_words`` are not searched for.
    Words are split at white space, ASCII capitals count as small letters.
    Null and empty texts match nothing.  Repeated documents or items give a row
    each; other columns are not read.  Without documents, items or overlaps the
    result is empty.

    The benchmark is searched in blocks of bounded size, each sent to all
    executors; the documents are read once per block and never shuffled.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, item_id long, overlap long, item_words long, first_word long, last_word long"
    found = None
    for block in _blocks(benchmark.select(F.col(item_col).cast("long"), item_text_col), min_overlap, least_item_words):
        shared = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            hasher, index = WordHasher(), shared.value
            for batch in slices(batches, "text"):
                ids = batch["id"].to_pylist()
                rows = [
                    (ids[doc], index.ids[item], common, int(index.at[item + 1] - index.at[item]), first, last)
                    for doc, item, common, first, last in index.search(*hasher(batch["text"]))
                ]
                columns = list(zip(*rows)) or [[]] * 6
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=schema.replace(" long", "").split(", "))

        part = docs.mapInArrow(run, schema)
        found = part if found is None else found.union(part)
    return spark.createDataFrame([], schema) if found is None else found
