"""How the words of each source differ from those of its language.

Every task sorts pointers to the starts of words in its Arrow buffers, never
the words themselves.  The sort is a multikey quicksort whose characters are
eight bytes wide.  Equal words end up side by side, so one look along the sorted
pointers gives how often each source has a word and in how many documents.
Spark sums these counts; all figures that follow are whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.words import slices
from basketlens.session import materialize

#: Bytes of text whose pointers are sorted together.
SLICE_BYTES = 16 << 20
#: Pointers that are sorted at once rather than split around a pivot.
SMALL = 1 << 14
#: Sources (of one language each) whose totals are sent to all executors, at most.
BROADCAST_SOURCES = 100_000

# Letters as they are compared: ASCII capitals as small letters, all other ASCII characters as gaps (0).
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[:128] = [ord(chr(c).lower()) if chr(c).isalpha() else 0 for c in range(128)]
_FIRST_BYTES = np.array([(1 << 64) - (1 << (64 - 8 * n)) for n in range(9)], np.uint64)


class WordPointers:
    """Places of all words of some texts, as the bounds of each in one buffer of folded bytes."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        size = int(at[-1] - at[0])
        self.data = np.zeros(size + 8, np.uint8)
        if size:
            self.data[:size] = _FOLDED[np.frombuffer(data, np.uint8)[at[0] : at[-1]]]
        at = at - at[0]
        word = self.data[: size + 1] != 0
        joined = np.zeros(size + 1, bool)  # joined[i]: bytes i - 1 and i belong to one word
        joined[1:] = word[1:] & word[:-1]
        joined[at] = False
        self.start = np.flatnonzero(word & ~joined)
        self.end = np.flatnonzero(word[:-1] & ~joined[1:]) + 1
        self.text = np.searchsorted(at, self.start, "right") - 1
        self._eight = np.ndarray(size + 1, ">u8", self.data, strides=(1,))

    def characters(self, pointers: np.ndarray, depth: int) -> np.ndarray:
        """The eight bytes of each word from ``depth`` on, filled up with zeros."""
        at = self.start[pointers] + depth
        left = np.clip(self.end[pointers] - at, 0, 8)
        return self._eight[np.minimum(at, len(self._eight) - 1)].astype(np.uint64) & _FIRST_BYTES[left]

    def sort(self, order: np.ndarray) -> np.ndarray:
        """Sorts the pointers ``order`` in place by their words; returns where a new word begins.

        Equal words keep their order.
        """
        fresh = np.zeros(len(order), bool)
        fresh[:1] = True
        todo = [(0, len(order), 0)]
        while todo:
            low, high, depth = todo.pop()
            part = order[low:high]
            if high - low <= SMALL:
                fresh[low:high] |= self._sort_small(part, depth)
                continue
            key = self.characters(part, depth)
            sample = np.sort(key[:: len(key) // 99 + 1])
            pivot = sample[len(sample) // 2]
            less, same, more = part[key < pivot], part[key == pivot], part[key > pivot]
            order[low:high] = np.concatenate([less, same, more])
            middle, after = low + len(less), high - len(more)
            fresh[middle] = True
            fresh[after : after + 1] |= after < high
            todo += [(a, b, depth) for a, b in ((low, middle), (after, high)) if a < b]
            if int(pivot) & 0xFF:  # the words go on
                todo.append((middle, after, depth + 8))
        return fresh

    def _sort_small(self, part: np.ndarray, depth: int) -> np.ndarray:
        """As ``sort``, for words that are equal up to ``depth``; each step looks only at words that are still alike."""
        fresh = np.zeros(len(part), bool)
        fresh[:1] = True
        open_ = np.arange(len(part))
        while len(open_):
            run = np.cumsum(fresh)[open_]
            key = self.characters(part[open_], depth)
            by = np.lexsort((key, run))
            part[open_], key = part[open_[by]], key[by]
            fresh[open_[1:]] |= (key[1:] != key[:-1]) & (run[1:] == run[:-1])
            single = fresh & np.append(fresh[1:], True)
            open_ = open_[((key & np.uint64(0xFF)) != 0) & ~single[open_]]
            depth += 8
        return fresh

    def words(self, pointers: np.ndarray) -> pa.Array:
        """The words as UTF-8 bytes."""
        start, size = self.start[pointers], self.end[pointers] - self.start[pointers]
        at = np.concatenate([[0], np.cumsum(size)])
        data = self.data[np.arange(at[-1]) + np.repeat(start - at[:-1], size)]
        return pa.Array.from_buffers(pa.large_binary(), len(pointers), [None, pa.py_buffer(at), pa.py_buffer(data)]).cast(pa.binary())


def count_words(texts: pa.Array, group: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """(word, group, occurrences, texts with it) of every word and group of texts."""
    pointers = WordPointers(texts)
    order = np.argsort(group[pointers.text], kind="stable")
    fresh = pointers.sort(order)
    text = pointers.text[order]
    owner = group[text]
    fresh[1:] |= owner[1:] != owner[:-1]
    new_text = fresh.copy()
    new_text[1:] |= text[1:] != text[:-1]
    rows = np.flatnonzero(fresh)
    documents = np.add.reduceat(new_text.astype(np.int64), rows) if len(rows) else rows
    return pointers.words(order[rows]), owner[rows], np.diff(np.append(rows, len(order))), documents


def source_words(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """(lang, source, term, count, documents) of every word of every source.

    Words are runs of letters; ASCII capitals count as small letters.  Nulls
    count as empty.  Repeated rows count each; other columns are not read.  One
    text and its pointers, about ten times its size, must fit in a task's memory.
    """
    docs = docs.select(F.coalesce(lang_col, F.lit("")).alias("lang"), F.coalesce(source_col, F.lit("")).alias("source"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _gathered(batches):
            lang, source = (pc.dictionary_encode(batch[c]) for c in ("lang", "source"))
            width = len(source.dictionary)
            group = lang.indices.to_numpy().astype(np.int64) * width + source.indices.to_numpy()
            words, owner, count, documents = count_words(batch["text"], group)
            for a in range(0, len(words), 100_000):
                b = slice(a, a + 100_000)
                names = [lang.dictionary.take(pa.array(owner[b] // width)), source.dictionary.take(pa.array(owner[b] % width))]
                yield pa.RecordBatch.from_arrays([*names, words[b], pa.array(count[b]), pa.array(documents[b])], names=["lang", "source", "term", "count", "documents"])

    found = docs.mapInArrow(run, "lang string, source string, term binary, count long, documents long")
    return found.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in batches of about ``SLICE_BYTES`` of text."""
    held, size = [], 0
    for batch in slices(batches, "text", SLICE_BYTES):
        if held and size + batch.nbytes > SLICE_BYTES:
            yield pa.concat_batches(held)
            held, size = [], 0
        held.append(batch)
        size += batch.nbytes
    if held:
        yield pa.concat_batches(held)


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A smoothed share in billionths, rounded down, plus 1."""
    whole = lambda x: x.cast("decimal(20,0)")
    return F.call_function("div", whole(count + 5) * F.lit(1_000_000_000).cast("decimal(10,0)"), whole(total + 5 * terms)) + 1


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over all terms of a task of the differences between each two of a language's sources."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            rows = batch["shares"].filter(pc.equal(batch["lang"], lang))
            shares = rows.flatten().to_numpy().reshape(len(rows), -1)
            total = totals.setdefault(lang, np.zeros((shares.shape[1],) * 2, np.int64))
            for i in range(shares.shape[1]):
                total[i] += np.abs(shares - shares[:, i : i + 1]).sum(0)
    for lang, total in totals.items():
        n = len(total)
        for i in range(n):
            columns = [pa.array([lang] * n), pa.array(np.full(n, i, np.int32)), pa.array(np.arange(n, dtype=np.int32)), pa.array(total[i])]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "a", "b", "value"])


def audit_sources(
    docs: DataFrame, least_documents: int = 30, top: int = 50, text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """(lang, source, part, item, value, rank): how far each source is from the others, and its typical words.

    Only words in ``least_documents`` or more documents of a language count.  The
    share of a word is smoothed by five occurrences and given in billionths.
    Part ``pair`` has a row for each other source of the language: ``value`` is
    the sum of the differences between their shares of all words, 0 if no word
    counts.  Part ``term`` has the ``top`` words whose share in the source exceeds
    that in the language most.  Ranks start at 1 with the highest value, equal
    ones in order of ``item``.  Null texts, languages and sources count as empty
    ones.  Sources without words appear too; an empty table gives an empty result.
    """
    docs = docs.select(F.coalesce(lang_col, F.lit("")).alias("lang"), F.coalesce(source_col, F.lit("")).alias("source"), F.col(text_col).alias("text"))
    terms = source_words(docs).groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.map_from_entries(F.collect_list(F.struct("source", "count"))).alias("counts"))
    terms = materialize(terms.filter(F.col("documents") >= least_documents).drop("documents"))

    # One row per language: its number of terms, its words, and its sources with theirs.
    found = terms.select("lang", F.explode("counts").alias("source", "count")).groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = docs.select("lang", "source").distinct().join(found, ["lang", "source"], "left").select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"))
    languages = sources.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"), F.sum("total").alias("total"))
    counted = terms.groupBy(F.col("lang").alias("l")).agg(F.count("*").alias("terms"))
    languages = materialize(languages.join(counted, F.col("lang") == F.col("l"), "left").select("lang", "sources", "total", F.coalesce("terms", F.lit(0)).alias("terms")))
    few = (languages.agg(F.sum(F.size("sources"))).first()[0] or 0) <= BROADCAST_SOURCES
    known = terms.join(F.broadcast(languages) if few else languages, "lang")

    shares = F.transform("sources", lambda s: _share(F.coalesce(F.try_element_at("counts", s["source"]), F.lit(0)), s["total"], F.col("terms")))
    sums = known.select("lang", shares.alias("shares")).mapInArrow(_distances, "lang string, a int, b int, value long")
    sums = sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    pairs = languages.select("lang", F.posexplode("sources").alias("a", "one"), "sources").select("lang", "a", "one", F.posexplode("sources").alias("b", "other")).filter("a <> b")
    pairs = pairs.join(sums, ["lang", "a", "b"], "left").select(
        "lang", F.col("one.source").alias("source"), F.lit("pair").alias("part"), F.col("other.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value")
    )

    size = F.aggregate(F.map_values("counts"), F.lit(0).cast("long"), lambda a, b: a + b)
    own = known.select("lang", "term", "terms", "sources", _share(size, F.col("total"), F.col("terms")).alias("usual"), F.explode("counts").alias("source", "count"))
    total = F.filter("sources", lambda s: s["source"] == F.col("source"))[0]["total"]
    own = own.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (_share(F.col("count"), total, F.col("terms")) - F.col("usual")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).unionByName(ranked(own.filter("value > 0")).filter(F.col("rank") <= top))
