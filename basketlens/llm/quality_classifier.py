"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its own figures and those of its neighbours speak
for either, and a line tends to be like the one before it.  The forward-backward
algorithm gives each line's probability of being good; weighted by the lines'
lengths, these add up to the quality of the document.

The field is fitted on a sample of labelled documents whose lines take over the
label of their document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.words import WordHasher, mix, slices

#: Labelled documents that the field is fitted on, at most; the choice is by a hash of their ids.
SAMPLE_DOCUMENTS = 4_000
_ASCII = np.arange(256)
#: Kinds of bytes whose share of a line counts.
_KINDS = (
    np.isin(_ASCII, list(b"#*$%&@^~_=+<>{}[]\\")),
    _ASCII == ord("|"),
    np.isin(_ASCII, list(b"!?")),
    np.isin(_ASCII, list(b".,;:")),
    (_ASCII >= 65) & (_ASCII <= 90),
    (_ASCII >= 48) & (_ASCII <= 57),
)
_OWN = len(_KINDS) + 6
N_FEATURES = 3 * _OWN + 1


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lines of all texts, each with its line break, and each text's first line, with the total at the end.

    Every text has a line at least, if an empty one.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[: at[-1]] if data else np.zeros(0, np.uint8)
    breaks = np.flatnonzero(raw[at[0] :] == 10) + at[0] + 1
    inner = breaks[~np.isin(breaks, at)]
    places = np.sort(np.concatenate([at[:-1], inner]), kind="stable")
    first = np.searchsorted(inner, at) + np.arange(len(at))  # inner breaks and text starts before each text
    ends = np.append(places, at[-1])
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(places), [None, pa.py_buffer(ends.astype(np.int64)), data or pa.py_buffer(b"")]), first


def _shares(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def line_features(hasher: WordHasher, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features of every line, its length in bytes, first line of each text)."""
    lines, first = split_lines(texts)
    _, offsets, data = lines.buffers()
    at = np.frombuffer(offsets, np.int64)[: len(lines) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]]
    at = at - at[0]
    size = np.diff(at)
    columns = []
    for kind in _KINDS:
        total = np.concatenate([[0], np.cumsum(kind[raw], dtype=np.int64)])
        columns.append(_shares(total[at[1:]] - total[at[:-1]], size))
    words, word_at = hasher(lines.cast(pa.large_string()))
    n_words = np.diff(word_at)
    line_of = np.repeat(np.arange(len(lines)), n_words)
    spread = mix(line_of.astype(np.uint64)) ^ words
    _, one = np.unique(spread, return_index=True)
    distinct = np.bincount(line_of[one], minlength=len(lines))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words, dtype=np.uint64)])
    text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = mix(total[word_at[1:]] - total[word_at[:-1]]) ^ mix(text_of.astype(np.uint64))
    seen = np.ones(len(lines))
    seen[np.unique(whole, return_index=True)[1]] = 0
    columns += [
        np.log1p(n_words) / 5,
        np.minimum(_shares(size, n_words), 20) / 10,
        1 - _shares(distinct, n_words),
        (_shares(distinct, n_words) < 0.4) * (n_words > 5) * 1.0,
        seen * (n_words > 0),
        (n_words == 0) * 1.0,
    ]
    own = np.stack(columns, 1).astype(np.float32)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.concatenate([own, before, after, np.ones((len(own), 1), np.float32)], 1), size, first


@dataclass
class LineField:
    """Weights for good lines, against bad ones, and the log weight of each (label, next label)."""

    weights: np.ndarray
    steps: np.ndarray

    def marginals(self, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(probability that each line is good, expected uses of each step), by forward-backward over all texts at once."""
        own = np.zeros((len(features), 2))
        own[:, 1] = np.clip(features @ self.weights, -30, 30)
        own = np.exp(own - own.max(1, keepdims=True))
        step = np.exp(self.steps)
        counts = np.diff(first)
        order = np.argsort(-counts, kind="stable")
        starts, sizes = first[:-1][order], counts[order]
        ahead, behind = np.empty_like(own), np.ones_like(own)
        longest = int(sizes.max(initial=0))
        active = [int(np.searchsorted(-sizes, -i, "left")) for i in range(longest)]  # texts of more than i lines
        for i, n in enumerate(active):
            at = starts[:n] + i
            value = own[at] if i == 0 else (ahead[at - 1] @ step) * own[at]
            ahead[at] = value / value.sum(1, keepdims=True)
        uses = np.zeros((2, 2))
        for i in range(longest - 1, 0, -1):
            at = starts[: active[i]] + i
            onward = own[at] * behind[at]
            both = ahead[at - 1][:, :, None] * step * onward[:, None, :]
            uses += (both / both.sum((1, 2), keepdims=True)).sum(0)
            value = onward @ step.T
            behind[at - 1] = value / value.sum(1, keepdims=True)
        good = ahead * behind
        return good[:, 1] / good.sum(1), uses

    def qualities(self, features: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Mean probability of the lines of each text, weighted by their lengths."""
        weight = size + 1.0
        good, _ = self.marginals(features, first)
        return np.clip(np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1]), 0, 1)


def fit(features: np.ndarray, first: np.ndarray, labels: np.ndarray, passes: int = 300, penalty: float = 1e-4) -> LineField:
    """The field with the most likely labels; each text counts the same, whatever its length."""
    field = LineField(np.zeros(features.shape[1]), np.zeros((2, 2)))
    lines = np.diff(first)
    label = np.repeat(labels, lines).astype(float)
    weight = np.repeat(1 / lines, lines) / len(lines)
    wanted = np.array([[np.sum((lines - 1) * (labels == 0)), 0], [0, np.sum((lines - 1) * (labels == 1))]]) / max(1, lines.sum())
    first_moment = second_moment = np.zeros(features.shape[1] + 4)
    for i in range(1, passes + 1):
        good, uses = field.marginals(features, first)
        slope = np.concatenate([features.T @ ((label - good) * weight), (wanted - uses / max(1, lines.sum())).ravel()])
        slope -= penalty * np.concatenate([field.weights, field.steps.ravel()])
        first_moment = 0.9 * first_moment + 0.1 * slope
        second_moment = 0.99 * second_moment + 0.01 * slope**2
        move = 0.1 * (first_moment / (1 - 0.9**i)) / (np.sqrt(second_moment / (1 - 0.99**i)) + 1e-8)
        field = LineField(field.weights + move[:-4], np.clip(field.steps + move[-4:].reshape(2, 2), -3, 3))
    return field


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> LineField:
    """A field fitted on at most ``SAMPLE_DOCUMENTS`` of the labelled documents.

    ``labels`` has the id and the label, 1 for good and 0 for bad; rows without
    either are left out.  Only line figures of the sample reach the driver.
    Without labelled documents every line is as likely good as bad.
    """
    chosen = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "label").limit(SAMPLE_DOCUMENTS)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in slices(batches, "text", 2 << 20):
            features, _, first = line_features(hasher, batch["text"])
            rows = [features[a:b].tobytes() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array(rows, pa.binary())], names=["id", "label", "features"])

    found = docs.join(F.broadcast(chosen), "id").mapInArrow(run, "id long, label int, features binary").orderBy("id", "label").collect()
    if not found:
        return LineField(np.zeros(N_FEATURES), np.zeros((2, 2)))
    parts = [np.frombuffer(bytes(row["features"]), np.float32).reshape(-1, N_FEATURES) for row in found]
    return fit(np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])]), np.array([row["label"] for row in found]))


def score_quality(docs: DataFrame, field: LineField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every row: the probability that its text is good, from 0 to 1.

    A null or empty text is scored as one empty line.  Repeated rows stay; other
    columns are not read.  An empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in slices(batches, "text", 2 << 20):
            scores = field.qualities(*line_features(hasher, batch["text"]))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(scores, pa.float64())], names=["id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, "id long, score double")


def keep_good(docs: DataFrame, field: LineField, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The rows whose texts score ``least`` or more, with all their columns, in one pass without a shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in slices(batches, text_col, 2 << 20):
            yield batch.filter(pa.array(field.qualities(*line_features(hasher, batch[text_col])) >= least))

    return docs.mapInArrow(run, docs.schema)
