"""Scores of texts under a word model with interpolated modified Kneser-Ney smoothing.

Pairs of neighbouring words are counted in Spark.  Every task keeps its counts
as sorted arrays of hashes and sends them on in parts, one per range of hashes;
each part is merged on its own and written to the shared folder as a sorted
array.  Workers that score texts map those files into memory, so the operating
system reads what is looked up and no process holds the model.

The model has the corpus's full vocabulary and all pairs, without thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.shared_files import map_array, write_array
from basketlens.llm.words import WordHasher, mix, slices
from basketlens.session import materialize, run_dir

#: Stands before the first word and after the last one.
END = np.uint64(0x5E2D_58D8_B3BC_E8B1)
#: Characters of text for each part of the model, and counts that a task keeps before it sends them on.
PART_CHARS, KEPT_COUNTS = 32 << 20, 4_000_000
_BLOCK = "part long, kind string, keys binary, counts binary"


def _pack(values: np.ndarray, rising: bool) -> bytes:
    """Compressed 64-bit numbers: byte by byte, of sorted ones the steps."""
    steps = np.diff(values, prepend=values[:1] * 0) if rising else values
    return pa.compress(np.ascontiguousarray(steps.astype(np.uint64).view(np.uint8).reshape(-1, 8).T).tobytes(), "zstd", asbytes=True) if len(values) else b""


def _unpack(data: bytes, n: int, rising: bool) -> np.ndarray:
    if not n:
        return np.zeros(0, np.uint64)
    planes = np.frombuffer(pa.decompress(data, n * 8, "zstd", asbytes=True), np.uint8).reshape(8, n)
    steps = np.ascontiguousarray(planes.T).view(np.uint64).ravel()
    return np.cumsum(steps, dtype=np.uint64) if rising else steps


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their counts."""
    if not len(keys):
        return keys.astype(np.uint64), counts.astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order].astype(np.uint64), first)


def _blocks(keys: np.ndarray, counts: np.ndarray, part_of: np.ndarray, kind: str) -> pa.RecordBatch:
    """Sorted keys with counts as one packed row per part; ``counts`` may have several columns."""
    rows = []
    order = np.argsort(part_of, kind="stable")
    parts, first = np.unique(part_of[order], return_index=True)
    for part, at in zip(parts.tolist(), np.split(order, first[1:]) if len(parts) else []):
        size = np.int64(len(at)).tobytes()
        rows.append((int(part), kind, size + _pack(keys[at], True), _pack(counts[at].ravel(), False)))
    types = [pa.int64(), pa.string(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 4, types)], names=["part", "kind", "keys", "counts"])


def _merged(table: pa.Table, width: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The keys and summed counts of all blocks of a part."""
    keys, counts = [np.zeros(0, np.uint64)], [np.zeros((0, width), np.uint64)]
    for k, c in zip(table["keys"].to_pylist(), table["counts"].to_pylist()):
        n = int(np.frombuffer(k[:8], np.int64)[0])
        keys.append(_unpack(k[8:], n, True))
        counts.append(_unpack(c, n * width, False).reshape(n, width))
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    columns = [_summed(keys, counts[:, i]) for i in range(width)]
    return columns[0][0], np.stack([c for _, c in columns], 1)


def _tokens(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts with an end after each, and each text's first place, with the total at the end."""
    return np.insert(words, at[1:], END), at + np.arange(len(at))


def _small(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint16 if values.max(initial=0) < 1 << 16 else np.uint32 if values.max(initial=0) < 1 << 32 else np.uint64)


def _discounts(n: list[int]) -> tuple[float, float, float]:
    """Discounts for counts of 1, 2 and more, from how many keys have the counts 1 to 4."""
    if not all(n):
        return 0.5, 0.75, 0.9  # too few texts to estimate them
    y = n[0] / (n[0] + 2 * n[1])
    raw = (1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2])
    return tuple(min(max(d, 0.1), i + 0.9) for i, d in enumerate(raw))


def _discounted(counts: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    return np.maximum(counts - np.array([0.0, *discounts])[np.minimum(counts, 3).astype(np.int64)], 0.0)


@dataclass
class WordModel:
    """The model's figures and the files of its sorted arrays, part by part."""

    parts: int
    tokens: int = 0
    size: int = 0
    pairs: int = 0
    words: list[tuple[int, int, str, str]] = field(default_factory=list)  # (part, first id, hashes, counts)
    contexts: dict[int, tuple[str, str]] = field(default_factory=dict)  # part: (weight left for single words, words seen before)
    pair_files: dict[int, tuple[str, str]] = field(default_factory=dict)  # part: (pairs, counts)
    pair_discounts: tuple[float, float, float] = (0.5, 0.75, 0.9)
    word_discounts: tuple[float, float, float] = (0.5, 0.75, 0.9)
    word_left: float = 1.0

    def word_part(self, hashes: np.ndarray) -> np.ndarray:
        """Ranges of hashes, so that the parts in order are one sorted array."""
        return ((hashes >> np.uint64(32)) * np.uint64(self.parts)) >> np.uint64(32)

    def pair_part(self, pairs: np.ndarray) -> np.ndarray:
        return self.word_part(mix(pairs))


class Lookup:
    """Looks up words and pairs in the mapped arrays."""

    def __init__(self, model: WordModel):
        self.model = model
        self.words = {part: (first, map_array(h), map_array(c)) for part, first, h, c in model.words}
        self.contexts = {part: tuple(map(map_array, files)) for part, files in model.contexts.items()}
        self.pairs = {part: tuple(map(map_array, files)) for part, files in model.pair_files.items()}

    @staticmethod
    def _by_part(parts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        order = np.argsort(parts, kind="stable")
        found, first = np.unique(parts[order], return_index=True)
        yield from zip(found.tolist(), np.split(order, first[1:]) if len(found) else [])

    @staticmethod
    def _find(array: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.minimum(np.searchsorted(array, keys), len(array) - 1)
        return place, array[place] == keys

    def ids(self, tokens: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """(id of every distinct token or -1, its figures); ``tokens`` must be sorted."""
        ids = np.full(len(tokens), -1, np.int64)
        out = {"count": np.zeros(len(tokens), np.int64), "left": np.ones(len(tokens)), "before": np.zeros(len(tokens), np.int64)}
        for part, at in self._by_part(self.model.word_part(tokens)):
            if part in self.words:
                first, hashes, counts = self.words[part]
                place, hit = self._find(hashes, tokens[at])
                at, place = at[hit], place[hit]
                ids[at], out["count"][at] = first + place, counts[place]
                if part in self.contexts:
                    left, before = self.contexts[part]
                    out["left"][at], out["before"][at] = left[place], before[place]
        return ids, out

    def pair_counts(self, pairs: np.ndarray) -> np.ndarray:
        """Counts of distinct pairs in order."""
        out = np.zeros(len(pairs), np.int64)
        for part, at in self._by_part(self.model.pair_part(pairs)):
            if part in self.pairs:
                keys, counts = self.pairs[part]
                place, hit = self._find(keys, pairs[at])
                out[at[hit]] = counts[place[hit]]
        return out


def _pairs(ids: np.ndarray, at: np.ndarray, end: int) -> np.ndarray:
    """Every token with the one before it; an end stands before the first."""
    before = np.concatenate([[end], ids[:-1]])
    before[at[:-1]] = end
    return (before.astype(np.uint64) << np.uint64(32)) | (ids.astype(np.uint64) & np.uint64(0xFFFFFFFF))


def _counted(docs: DataFrame, model: WordModel, kind: str) -> DataFrame:
    """Packed counts of all words, or of all pairs once the model has its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        lookup = Lookup(model) if kind == "pairs" else None
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        new: list[np.ndarray] = []

        def merge() -> None:
            nonlocal keys, counts
            fresh = np.unique(np.concatenate(new), return_counts=True) if new else (keys[:0], counts[:0])
            keys, counts = _summed(np.concatenate([keys, fresh[0]]), np.concatenate([counts, fresh[1].astype(np.uint64)]))
            new.clear()

        for batch in slices(batches, "text"):
            tokens, at = _tokens(*hasher(batch["text"]))
            if lookup:
                distinct, place = np.unique(tokens, return_inverse=True)
                ids = lookup.ids(distinct)[0]
                tokens = _pairs(ids[place], at, int(ids[np.searchsorted(distinct, END)]))
            new.append(tokens)
            if sum(map(len, new)) > KEPT_COUNTS:
                merge()
            if len(keys) > KEPT_COUNTS:
                yield _blocks(keys, counts, (model.pair_part if lookup else model.word_part)(keys), kind)
                keys, counts = keys[:0], counts[:0]
        merge()
        yield _blocks(keys, counts, (model.pair_part if lookup else model.word_part)(keys), kind)

    return docs.mapInArrow(run, _BLOCK)


def _row(**values: object) -> pa.Table:
    return pa.table({k: [v] for k, v in values.items()})


def train(docs: DataFrame, text_col: str = "text") -> WordModel:
    """A model of all texts; null texts count as empty ones, which hold one end."""
    spark = docs.sparkSession
    docs = docs.select(F.col(text_col).alias("text"))
    folder = run_dir(spark, "word-model")
    model = WordModel(int((docs.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARS + 8))

    def words(table: pa.Table) -> pa.Table:
        keys, counts = _merged(table)
        return _row(part=table["part"][0].as_py(), size=len(keys), total=int(counts.sum()), keys=write_array(folder, keys), counts=write_array(folder, _small(counts[:, 0])))

    found = _counted(docs, model, "words").groupBy("part").applyInArrow(words, "part long, size long, total long, keys string, counts string")
    for row in sorted(found.collect(), key=lambda r: r["part"]):  # one row per part
        model.words.append((row["part"], model.size, row["keys"], row["counts"]))
        model.size, model.tokens = model.size + row["size"], model.tokens + row["total"]
    if model.size >= 1 << 32:
        raise ValueError("the corpus has over 2^32 distinct words; split it")
    if not model.size:
        return model
    starts = np.array([first for _, first, _, _ in model.words], np.uint64)
    part_at = np.array([part for part, *_ in model.words], np.int64)

    def pairs(table: pa.Table) -> pa.Table:
        """Writes a part of the pairs and passes on what single words gain from it."""
        keys, counts = _merged(table)
        counts, out = counts[:, 0], []
        ones = np.ones(len(keys), np.uint64)
        for ids, values in ((keys >> np.uint64(32), np.minimum(counts, 3)), (keys & np.uint64(0xFFFFFFFF), ones * 0)):
            ids, kinds = _summed_kinds(ids, values)
            out.append((ids, kinds))
        ids = np.union1d(out[0][0], out[1][0])
        gains = np.zeros((len(ids), 4), np.uint64)  # pairs it begins that are found once, twice, more often; pairs it ends
        gains[np.searchsorted(ids, out[0][0]), :3] = out[0][1][:, 1:]
        gains[np.searchsorted(ids, out[1][0]), 3] = out[1][1][:, 0]
        files = [write_array(folder, keys).encode(), write_array(folder, _small(counts)).encode()]
        sizes = np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5].astype(np.int64)
        own = pa.RecordBatch.from_arrays(
            [pa.array([table["part"][0].as_py()]), pa.array(["file"]), pa.array([b"\n".join(files)], pa.binary()), pa.array([np.append(sizes, len(keys)).tobytes()], pa.binary())],
            names=["part", "kind", "keys", "counts"],
        )
        return pa.Table.from_batches([own, _blocks(ids, gains, part_at[np.searchsorted(starts, ids, "right") - 1], "gains")])

    found = materialize(_counted(docs, model, "pairs").groupBy("part").applyInArrow(pairs, _BLOCK))
    sizes = np.zeros(5, np.int64)
    for row in found.filter("kind = 'file'").collect():  # one row per part
        model.pair_files[row["part"]] = tuple(bytes(row["keys"]).decode().split("\n"))
        sizes += np.frombuffer(bytes(row["counts"]), np.int64)
    model.pairs, model.pair_discounts = int(sizes[4]), _discounts(sizes[:4].tolist())

    def contexts(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        first, counts = next((f, map_array(c)) for p, f, _, c in model.words if p == part)
        ids, gains = _merged(table, 4)
        at = (ids - np.uint64(first)).astype(np.int64)
        left, before = np.ones(len(counts), np.float32), np.zeros(len(counts), np.uint64)
        left[at] = gains[:, :3] @ np.array(model.pair_discounts) / counts[at]
        before[at] = gains[:, 3]
        sizes = np.bincount(np.minimum(before, 5).astype(np.int64), minlength=6)
        return _row(part=part, left=write_array(folder, left), before=write_array(folder, _small(before)), sizes=sizes[1:].tolist())

    found = found.filter("kind = 'gains'").groupBy("part").applyInArrow(contexts, "part long, left string, before string, sizes array<long>")
    sizes = np.zeros(5, np.int64)
    for row in found.collect():  # one row per part
        model.contexts[row["part"]] = (row["left"], row["before"])
        sizes += np.array(row["sizes"])
    model.word_discounts = _discounts(sizes[:4].tolist())
    lost = np.array([*model.word_discounts, model.word_discounts[2], model.word_discounts[2]])
    model.word_left = float(sizes @ lost) / model.pairs
    return model


def _summed_kinds(ids: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each distinct id has each of the kinds 0 to 3."""
    keys, counts = np.unique(ids << np.uint64(2) | kinds, return_counts=True)
    distinct, place = np.unique(keys >> np.uint64(2), return_inverse=True)
    out = np.zeros((len(distinct), 4), np.uint64)
    out[place, (keys & np.uint64(3)).astype(np.int64)] = counts
    return distinct, out


def score(docs: DataFrame, model: WordModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, base_score, score) of every row.

    Tokens are the words between white space, ASCII capitals as small letters,
    and one end.  ``n_known``: tokens that the model's texts have.
    ``base_score`` and ``score`` are log10 probabilities of the text: by single
    words with one added to each count, and by the model.  A null or empty text
    is scored as its end alone.  Repeated rows stay; other columns are not read.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, lookup = WordHasher(), Lookup(model)
        for batch in slices(batches, "text"):
            tokens, at = _tokens(*hasher(batch["text"]))
            distinct, place = np.unique(tokens, return_inverse=True)
            ids, of = lookup.ids(distinct)
            single = _discounted(of["before"], model.word_discounts) / max(1, model.pairs) + model.word_left / (model.size + 1)
            base = np.log10((of["count"] + 1) / (model.tokens + model.size + 1))
            end = int(np.searchsorted(distinct, END))
            before = np.concatenate([[end], place[:-1]])
            before[at[:-1]] = end
            pairs = (ids[before].astype(np.uint64) << np.uint64(32)) | (ids[place].astype(np.uint64) & np.uint64(0xFFFFFFFF))
            known = np.flatnonzero((ids[before] >= 0) & (ids[place] >= 0))
            pair, which = np.unique(pairs[known], return_inverse=True)
            chance = of["left"][before] * single[place]
            chance[known] += _discounted(lookup.pair_counts(pair)[which], model.pair_discounts) / of["count"][before[known]]
            sums = [np.add.reduceat(x, at[:-1]) for x in ((of["count"][place] > 0).astype(np.int64), base[place], np.log10(chance))]
            columns = [batch["id"], pa.array(np.diff(at)), *map(pa.array, sums)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_tokens", "n_known", "base_score", "score"])

    return docs.mapInArrow(run, "id long, n_tokens long, n_known long, base_score double, score double")
