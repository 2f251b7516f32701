"""Licence notices in texts, by a positional index of their rare words.

The index holds, for every known notice, the words that the fewest documents of
the corpus have, with their places in the notice.  A text looks up those of its
words, and where several stand at the same distances as in the notice, it may
hold that notice.  It does if the notice's key phrases stand there too, and are
not part of a longer key phrase of another notice found there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.words import NOT_ALPHANUMERIC, WordHasher, slices

#: Phrases that name a licence wherever they stand.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Conditions of the Creative Commons licences, in their usual spellings.
_NC, _SA, _ND = ("noncommercial", "non commercial"), ("sharealike", "share alike"), ("noderivatives", "noderivs", "no derivatives", "no derivs")
_CONDITIONS = (
    ("cc-by", ("",)),
    ("cc-by-sa", _SA),
    ("cc-by-nd", _ND),
    ("cc-by-nc", _NC),
    ("cc-by-nc-sa", tuple(f"{a} {b}" for a in _NC for b in _SA)),
    ("cc-by-nc-nd", tuple(f"{a} {b}" for a in _NC for b in _ND)),
)

#: Names that stand in "SPDX-License-Identifier" lines, without their versions.
_IDENTIFIERS = (
    ("MIT", "mit"),
    ("Apache", "apache-2"),
    ("BSD", "bsd"),
    ("GPL", "gpl"),
    ("LGPL", "lgpl"),
    ("AGPL", "agpl"),
    ("MPL", "mpl-2"),
    ("ISC", "isc"),
    ("CC0", "cc0"),
    ("Unlicense", "unlicense"),
    ("BSL", "boost"),
    ("EPL", "eclipse"),
    ("OFL", "open-font"),
)

#: Usual notices: (label, text, phrases that must stand in it).
NOTICES = (
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
        ("permission is hereby granted", "free of charge"),
    ),
    ("mit", "Released under the MIT License", ("mit license",)),
    (
        "apache-2",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License",
        ("apache license version 2",),
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ("redistribution and use in source and binary forms",),
    ),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        ("gnu general public license",),
    ),
    (
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public license",),
    ),
    (
        "lgpl",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
        "the Free Software Foundation",
        ("gnu lesser general public license",),
    ),
    (
        "agpl",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
        "the Free Software Foundation",
        ("gnu affero general public license",),
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        ("for any purpose with or without fee is hereby granted",),
    ),
    (
        "cc0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
        ("all copyright and related or neighboring rights",),
    ),
    ("unlicense", "This is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
    *(
        (label, f"This work is licensed under a Creative Commons Attribution {x} 4.0 International License", (f"creative commons attribution {x}",))
        for label, spellings in _CONDITIONS
        for x in spellings
    ),
    *(("cc-by", f"CC BY {version}", (f"cc by {version[0]}",)) for version in ("4.0", "3.0", "2.5", "2.0")),
    *((f"cc-by-{x}", f"CC BY {x} 4.0", (f"cc by {x.replace('-', ' ')}",)) for x in ("nc", "sa", "nd", "nc-sa", "nc-nd")),
    *((label, f"SPDX-License-Identifier: {name}", (f"spdx license identifier {name.lower()}",)) for name, label in _IDENTIFIERS),
    ("boost", "Distributed under the Boost Software License, Version 1.0", ("boost software license",)),
    ("eclipse", "made available under the terms of the Eclipse Public License", ("eclipse public license",)),
    ("open-font", "This Font Software is licensed under the SIL Open Font License, Version 1.1", ("sil open font license",)),
)
#: Words of each notice that are looked up, the rarest first, and how many of them must stand as in the notice.
LOOKED_UP, AGREEING = 8, 3
#: Words by which a key phrase may stand outside the notice's place.
SLACK = 5


def _find(words: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Starts of the places where the phrase's words stand consecutively."""
    at = np.flatnonzero(words[: max(0, len(words) - len(phrase) + 1)] == phrase[0])
    for i in range(1, len(phrase)):
        at = at[words[at + i] == phrase[i]]
    return at


def document_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """How many texts have each word hash of a fixed, small vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = WordHasher(NOT_ALPHANUMERIC), np.zeros(len(vocabulary), np.int64)
        for batch in slices(batches, "text"):
            words, at = hasher(batch["text"])
            place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
            hit = np.flatnonzero(vocabulary[place] == words)
            doc = np.searchsorted(at, hit, "right")
            total += np.bincount(np.unique(doc * len(vocabulary) + place[hit]) % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(vocabulary)), pa.int64()), pa.array(total)], names=["word", "n"])

    counts = docs.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {int(vocabulary[r["word"]]): r["n"] for r in counts.collect()}


class NoticeIndex:
    """Postings of the notices' rarest words, by the words' document frequency in the corpus."""

    def __init__(self, frequencies: dict[int, int], n_docs: int):
        hasher = WordHasher(NOT_ALPHANUMERIC)
        self.notices, postings = [], []
        for i, (label, text, keys) in enumerate(NOTICES):
            words = hasher.words(text)
            idf = np.array([math.log((n_docs + 1) / (frequencies.get(w, 0) + 1)) + 1e-6 for w in words.tolist()])
            rare = np.argsort(-idf, kind="stable")[:LOOKED_UP]
            postings += [(words[p], i, p, idf[p]) for p in rare]
            self.notices.append((label, len(words), min(AGREEING, len(rare)), float(idf[rare].sum()), [hasher.words(k) for k in keys]))
        postings.sort(key=lambda x: int(x[0]))
        self.words = np.array([x[0] for x in postings], np.uint64)
        self.postings = [x[1:] for x in postings]
        self.phrases = [(hasher.words(phrase), label) for phrase, label in PHRASES.items()]

    def base(self, words: np.ndarray) -> list[tuple[int, int, str]]:
        """(start, words, label) of every phrase of ``PHRASES`` in a run of words."""
        return [(int(at), len(phrase), label) for phrase, label in self.phrases for at in _find(words, phrase)]

    def lookup(self, words: np.ndarray) -> np.ndarray:
        """Places of the words that have postings."""
        return np.flatnonzero(self.words[np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)] == words)

    def notices_in(self, words: np.ndarray, places: np.ndarray) -> dict[str, float]:
        """Labels with their scores, the share of the notice's rarity that stands in place."""
        votes: dict[tuple[int, int], dict[int, float]] = {}
        for place in places.tolist():
            for i in range(*(int(np.searchsorted(self.words, words[place], side)) for side in ("left", "right"))):
                notice, position, idf = self.postings[i]
                votes.setdefault((notice, place - int(position)), {})[int(position)] = float(idf)
        hits = []  # (label, score, (first word, end) of the key phrases)
        for (notice, start), agreeing in votes.items():
            label, size, least, total, keys = self.notices[notice]
            if len(agreeing) >= least:
                begin = max(0, start - SLACK)
                near = words[begin : start + size + SLACK]
                at = [(begin + int(i), begin + int(i) + len(key)) for key in keys for i in _find(near, key)[:1]]
                if len(at) == len(keys):
                    hits.append((label, min(1.0, sum(agreeing.values()) / total), at))
        spans = {span for _, _, at in hits for span in at}
        found: dict[str, float] = {}
        for label, score, at in hits:
            if not all(any(a <= first and end <= b and (a, b) != (first, end) for a, b in spans) for first, end in at):
                found[label] = max(found.get(label, 0.0), score)
        return found


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence figures of every row.

    ``n_words``: words of ASCII letters, digits and other characters;
    ``n_base``: places of the phrases in ``PHRASES``, ``first_word`` and
    ``last_word`` their smallest and largest start (null without any),
    ``base_labels`` their labels; ``labels`` adds those of the notices found by
    the index; ``score``: 1 with a phrase, else the best notice's share in place.

    Labels are sorted and joined by commas, empty if there are none.  A null or
    empty text has no words and the score 0.  Repeated rows stay; other columns
    are not read.  An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    hasher = WordHasher(NOT_ALPHANUMERIC)
    vocabulary = np.unique(np.concatenate([hasher.words(text) for _, text, _ in NOTICES]))
    index = NoticeIndex(document_frequencies(docs, vocabulary), docs.count())
    schema = "id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NOT_ALPHANUMERIC)
        for batch in slices(batches, "text"):
            words, at = hasher(batch["text"])
            base: dict[int, list[tuple[int, str]]] = {}
            for start, size, label in index.base(words):
                doc = int(np.searchsorted(at, start, "right")) - 1
                if start + size <= at[doc + 1]:
                    base.setdefault(doc, []).append((start - int(at[doc]), label))
            places = index.lookup(words)
            cuts = np.searchsorted(places, at)
            rows = []
            for doc, id_ in enumerate(batch["id"].to_pylist()):
                own = base.get(doc, [])
                starts, labels = [s for s, _ in own], {label for _, label in own}
                found = {}
                if cuts[doc + 1] - cuts[doc] >= 2:
                    found = index.notices_in(words[at[doc] : at[doc + 1]], places[cuts[doc] : cuts[doc + 1]] - at[doc])
                score = 1.0 if own else max(found.values(), default=0.0)
                rows.append((id_, int(at[doc + 1] - at[doc]), len(own), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)), ",".join(sorted(labels | set(found))), score))
            types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]
            names = [field.split()[0] for field in schema.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return docs.mapInArrow(run, schema)
