"""Toxic texts by a weighted lexicon that is learned from labelled documents.

Texts are folded first: look-alike letters and digits inside words become the
letters they stand for.  The lexicon holds words and beginnings of words, each
with the weight of evidence it had in the labelled documents, and exception
phrases in which a match does not count.  An Aho-Corasick automaton finds all of
them in one pass; the weights found, over the square root of the number of
words, give the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.words import slices
from basketlens.session import materialize

#: Labelled documents that a lexicon is learned from, at most.
SAMPLE_DOCUMENTS = 4000
#: Entries of a lexicon, at most, and word beginnings looked at for it; those of least weight or fewest documents are left out.
MAX_ENTRIES, MAX_CANDIDATES = 10_000, 200_000
#: Least weight of an entry, and the toxic documents that must have it.
LEAST_WEIGHT, LEAST_DOCUMENTS = 2.2, 4
#: Letters of a word's beginning that can be an entry.
PREFIXES = range(4, 10)

# Cyrillic and Greek small letters, and the Latin ones they look like.
_LOOK_ALIKES = str.maketrans("авекмнорстухіјѕԁһԛԝαεικνορτυχ", "abekmhopctyxijsdhqwaeikvoptux")
_LOOK_ALIKES |= {0xFF41 + i: 0x61 + i for i in range(26)}  # full-width letters
_LOOK_ALIKES |= {c: 0x20 for block in (range(0xA0, 0xC0), range(0x2000, 0x2070), range(0x3000, 0x3040)) for c in block}  # other signs and spaces
_HAS_LOOK_ALIKES = re.compile(f"[{''.join(map(chr, _LOOK_ALIKES))}]")
# Digits and signs written for letters, as in "tr4sh"; the signs count only before a letter.
_DIGITS = bytes.maketrans(b"013457", b"oieast")
_SIGNS = re.compile(rb"[@$]+(?=[a-z0-9])")
_GAPS = bytes(c if c > 127 or chr(c).isalnum() else 0x20 for c in _DIGITS)


def fold(text: str | None) -> str:
    """Words in small letters with one space before and after each."""
    text = (text or "").lower()
    if not text.isascii() and _HAS_LOOK_ALIKES.search(text):
        text = text.translate(_LOOK_ALIKES)
    data = text.encode("utf-8", "replace")
    if b"$" in data or b"@" in data:
        data = _SIGNS.sub(lambda m: m[0].replace(b"@", b"a").replace(b"$", b"s"), data)
    data = b" %b " % data.translate(_GAPS)
    while b"  " in data:
        data = data.replace(b"  ", b" ")
    return data.decode("utf-8")


def pieces(folded: str) -> set[str]:
    """All possible entries in a text: `` word `` and `` beginning``."""
    words = set(folded.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in PREFIXES if n <= len(w)}


@dataclass
class Lexicon:
    """Entries with weights, exception phrases, and the logistic curve from their density to a score."""

    entries: dict[str, float]
    exceptions: tuple[str, ...] = ()
    slope: float = 0.0
    base: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.entries.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase.strip()} ", (len(phrase.strip()) + 2, None))
        if len(found):
            found.make_automaton()
        return found

    def score(self, density: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.base + self.slope * density, -500, 500)))


def matches(automaton: ahocorasick.Automaton, folded: str) -> list[tuple[int, int, float]]:
    """(start, end, weight) of every entry that stands in no exception phrase."""
    if not len(automaton):
        return []
    found, spared = [], []
    for last, (size, weight) in automaton.iter(folded):
        (spared if weight is None else found).append((last + 1 - size, last + 1, weight))
    if not spared:
        return found
    begins = np.array([s[0] for s in spared])
    order = np.argsort(begins, kind="stable")
    begins, reach = begins[order], np.maximum.accumulate(np.array([s[1] for s in spared])[order])
    return [m for m in found if not (i := int(np.searchsorted(begins, m[0], "right"))) or reach[i - 1] < m[1]]


def phrases_around(automaton: ahocorasick.Automaton, folded: str) -> set[str]:
    """Each match's word with the word before and with the word after it."""
    phrases = set()
    for start, end, _ in matches(automaton, folded):
        stop = folded.index(" ", end - 1)
        if start:
            phrases.add(folded[folded.rfind(" ", 0, start) + 1 : stop])
        if stop + 1 < len(folded):
            phrases.add(folded[start + 1 : folded.index(" ", stop + 1)])
    return phrases


def density(automaton: ahocorasick.Automaton, text: str | None) -> float:
    """Weights of all matches over the square root of the number of words; 0 for a text without words."""
    folded = fold(text)
    return sum(m[2] for m in matches(automaton, folded)) / math.sqrt(max(1, folded.count(" ") - 1))


def _weight(toxic: int, clean: int, share: float, prior: float = 3.0) -> float:
    """Log odds of documents with an entry against those of all documents, drawn to 0 where there are few."""
    return math.log((toxic + prior * share) / (clean + prior * (1 - share))) - math.log(share / (1 - share))


def _chosen(candidates: list[tuple[str, float]]) -> dict[str, float]:
    """The heaviest entries of which none begins another; of equal ones the longest."""
    entries: dict[str, float] = {}
    beginnings: set[str] = set()
    for entry, weight in candidates:
        parts = [entry[:n] for n in range(2, len(entry))]
        if entry not in beginnings and not any(p in entries for p in parts):
            entries[entry] = weight
            beginnings.update(parts)
    return entries


def _curve(x: np.ndarray, y: np.ndarray, penalty: float = 0.01) -> tuple[float, float]:
    """(slope, base) of the logistic curve through the labels, by Newton's method."""
    a, at = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ at, -30, 30)))
        slope = a.T @ (y - p) - penalty * at
        move = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + penalty * np.eye(2), slope)
        at = at + np.clip(move, -5, 5)
        if np.abs(move).max() < 1e-9:
            break
    return float(at[0]), float(at[1])


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", exceptions: tuple[str, ...] = ()
) -> Lexicon:
    """A lexicon learned from at most ``SAMPLE_DOCUMENTS`` of the labelled documents.

    ``labels`` has the id and the label, 1 for toxic and 0 for clean; rows without
    either are left out.  ``exceptions`` are phrases that never count; those that
    stand around matches of three clean documents and no toxic one are added.
    Without documents of both labels the lexicon is empty and every text scores
    the share of toxic ones, or 0.
    """
    chosen = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label")).dropna().filter("label IN (0, 1)")
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "label").limit(SAMPLE_DOCUMENTS)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id").select("label", "text")
    texts = materialize(texts.repartition(docs.sparkSession.sparkContext.defaultParallelism))
    totals = {row["label"]: row["count"] for row in texts.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return Lexicon({}, tuple(exceptions), base=20.0 if toxic else -20.0)
    share = toxic / (toxic + clean)

    def documents_with(label: int, finder) -> DataFrame:
        """(entry, documents): how many documents of a label have what ``finder()`` finds in a folded text."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found_in = finder()
            for batch in slices(batches, "text", 2 << 20):
                counts = Counter(entry for text in batch["text"] for entry in found_in(fold(text.as_py())))
                yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["entry", "documents"])

        found = texts.filter(F.col("label") == label).select("text").mapInArrow(run, "entry string, documents long")
        return found.groupBy("entry").agg(F.sum("documents").alias("documents"))

    common = documents_with(1, lambda: pieces).filter(F.col("documents") >= LEAST_DOCUMENTS).orderBy(F.desc("documents"), "entry")
    common = {row["entry"]: row["documents"] for row in common.limit(MAX_CANDIDATES).collect()}
    wanted = frozenset(common)
    in_clean = {row["entry"]: row["documents"] for row in documents_with(0, lambda: lambda folded: pieces(folded) & wanted).collect()}
    weighed = [(entry, _weight(n, in_clean.get(entry, 0), share)) for entry, n in common.items()]
    best = sorted((x for x in weighed if x[1] >= LEAST_WEIGHT), key=lambda x: (-x[1], -len(x[0]), x[0]))[:MAX_ENTRIES]
    lexicon = Lexicon(_chosen(best), tuple(exceptions))

    around = lambda: partial(phrases_around, lexicon.automaton())
    spared = documents_with(0, around).filter("documents >= 3").join(documents_with(1, around), "entry", "left_anti")
    spared = spared.orderBy(F.desc("documents"), "entry").limit(MAX_ENTRIES)
    found = Lexicon(lexicon.entries, (*exceptions, *(row["entry"] for row in spared.collect())))

    def densities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = found.automaton()
        for batch in slices(batches, "text", 2 << 20):
            x = [density(automaton, t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(x, pa.float64())], names=["label", "density"])

    rows = texts.mapInArrow(densities, "label int, density double").orderBy("label", "density").collect()
    slope, base = _curve(np.array([r["density"] for r in rows]), np.array([r["label"] for r in rows], float))
    return replace(found, slope=slope, base=base)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every row, from 0 to 1; higher means more likely toxic.

    Null and empty texts score as texts without a match.  Repeated rows stay;
    other columns are not read.  An empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in slices(batches, "text"):
            found = np.array([density(automaton, t.as_py()) for t in batch["text"]])
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(lexicon.score(found), pa.float64())], names=["id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, "id long, score double")
