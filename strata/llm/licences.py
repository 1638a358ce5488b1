"""Licence notices in documents.

Notices are short and stand anywhere in a text, so texts are cut into
overlapping windows a little longer than the notices of each length class. A
window is compared by MinHash: it is a candidate for a notice if any of the 64
lowest shingle hashes agree. A window that holds a notice shares at least an
eighth of its shingles with it, so it is missed with a probability below
0.0002. Candidates are then checked word by word: at least 0.8 of the notice's
shingles of three words must stand in the window, among them all that hold a
version number and most of those that set the notice apart from a similar one
of another licence. Tags (SPDX-License-Identifier) are read as they are."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import words
from strata.llm.columns import flat, ranges, slices, texts_of
from strata.llm.licence_notices import short_notices, whole_texts

SHINGLE = 3
CONTAINED = 0.8
BANDS = 64
_SLICE = 4 << 20
#: Longer notices have numbered paragraphs; only numbers in their titles tell the version.
_LONG, _TITLE = 100, 14
_FINEST = 4
_TOP = np.uint64(48)
_TAG = re.compile(rb"spdx license identifier +")

#: Notices and the licences that they name (SPDX identifiers).
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation, "
                "either version 3 of the License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    *short_notices(), *whole_texts(),
]


def plain_words(text: bytes) -> list[bytes]:
    return words.PLAIN[np.frombuffer(text, np.uint8)].tobytes().split()


def shingles(found: list[bytes]) -> set[tuple[bytes, ...]]:
    return set(zip(*(found[k:] for k in range(SHINGLE))))


def tagged(line: bytes) -> list[str]:
    """Identifiers in a tag's expression, such as ``MIT OR Apache-2.0``."""
    found = re.sub(r"\bWITH\s+\S+", " ", line.decode("utf-8", "replace"), flags=re.IGNORECASE)
    return [re.sub(r"(-only|-or-later|\+)$", "", name) for name in re.findall(r"[A-Za-z0-9][A-Za-z0-9.+-]*", found)]


class Notices:
    """Notices by length class, with the lowest hashes of their shingles."""

    def __init__(self, notices: list[tuple[str, str]]):
        self.factors = words.numbers(21, BANDS)
        known = {(name, tuple(plain_words(text.encode()))): None for name, text in notices}
        self.names = [name for name, _ in known]
        self.tags = {name.lower(): name for name in self.names}
        found = [list(f) for _, f in known]
        if short := [self.names[i] for i, f in enumerate(found) if len(f) < SHINGLE]:
            raise ValueError(f"notices of fewer than {SHINGLE} words: {short}")
        self.shingles = [shingles(f) for f in found]
        self.numbers = [{s for s in shingles(f if len(f) <= _LONG else f[:_TITLE]) if re.search(rb"\d", b" ".join(s))} for f in found]
        self.apart, self.quoted = self.compared()
        classes = defaultdict(list)                 # half a window, in shingles: notices
        for i, f in enumerate(found):
            classes[max(_FINEST, 1 << int(np.ceil(np.log2(1.25 * (len(f) - SHINGLE + 1)))))].append(i)
        self.classes = {half: np.array(own) for half, own in sorted(classes.items())}
        self.lows = np.array([(self.hashed(f)[:, None] * self.factors).min(axis=0) for f in found])
        self.tables = {half: [self.table(own, k) for k in range(BANDS)] for half, own in self.classes.items()}

    def compared(self) -> tuple[list[list[set[tuple[bytes, ...]]]], list[set[int]]]:
        """For each notice, what it has and a notice of another licence lacks
        that holds enough of it to be taken for it; and the notices of other
        licences that stand in it word for word."""
        holders = defaultdict(list)
        for i, own in enumerate(self.shingles):
            for s in own:
                holders[s].append(i)
        apart, quoted = [], [set() for _ in self.names]
        for i, own in enumerate(self.shingles):
            shared = Counter(j for s in own for j in holders[s])
            near = [j for j, n in shared.items() if n >= CONTAINED * len(own) and self.names[j] != self.names[i]]
            apart.append([set(d) for d in {frozenset(own - self.shingles[j]) for j in near} if d])
            for j in near:
                if own < self.shingles[j]:
                    quoted[j].add(i)
        return apart, quoted

    @staticmethod
    def hashed(found: list[bytes]) -> np.ndarray:
        data, offsets = flat(pa.array([b" ".join(found)], pa.binary()))
        return words.runs(words.hashes(data, words.spans(data, offsets)[0]), SHINGLE, 22)

    def share(self, i: int, window: set[tuple[bytes, ...]]) -> float:
        """Share of a notice's shingles in a window; 0 if it isn't this notice."""
        own = self.shingles[i]
        share = len(own & window) / len(own)
        if share < CONTAINED or not self.numbers[i] <= window or any(2 * len(d & window) <= len(d) for d in self.apart[i]):
            return 0.0
        return share

    def candidates(self, own: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
        """Texts, first words and notices of windows to check, and their length
        in words, from the shingle hashes of texts with ``counts`` shingles."""
        places, half, below, first = {}, _FINEST, 1, np.cumsum(counts) - counts
        while half <= max(self.classes):            # blocks of each size are made of those of half the size
            blocks = -(-counts // half)
            text = np.repeat(np.arange(len(counts)), blocks)
            at = ranges(np.zeros(len(counts), np.int64), blocks)
            places[half] = text, at * half, np.append(text[1:] == text[:-1], False)[:len(text)], first[text] + at * (half // below)
            first, below, half = np.cumsum(blocks) - blocks, half, 2 * half
        hits = {half: [np.zeros(0, np.int64)] for half in self.classes}
        for k, factor in enumerate(self.factors):
            value = own * factor
            for half, (_, _, more, cuts) in places.items():
                value = np.minimum.reduceat(value, cuts)
                if half in self.classes:
                    low = value.copy()
                    low[more] = np.minimum(low[more], value[1:][more[:-1]])
                    hits[half].append(self.equal(low, k, half))
        for half, found in hits.items():
            block, notice = np.divmod(np.unique(np.concatenate(found)), len(self.names))
            text, at, _, _ = places[half]
            yield text[block], at[block], notice, 2 * half + SHINGLE - 1

    def table(self, notices: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Lowest hashes in order, their notices, and which upper bits occur."""
        order = np.argsort(self.lows[notices, k])
        known, maybe = self.lows[notices[order], k], np.zeros(1 << 16, bool)
        maybe[known >> _TOP] = True
        return known, notices[order], maybe

    def equal(self, low: np.ndarray, k: int, half: int) -> np.ndarray:
        """Blocks and notices (as one number) whose lowest hashes agree."""
        known, notices, maybe = self.tables[half][k]
        block = np.flatnonzero(maybe[low >> _TOP])
        start = np.searchsorted(known, low[block], "left")
        many = np.searchsorted(known, low[block], "right") - start
        return np.repeat(block, many) * len(self.names) + notices[ranges(start, many)]

    def named(self, found: dict[int, tuple[float, int]]) -> dict[str, tuple[float, int]]:
        """The best place of each licence, without those that other notices only quote."""
        quoted = set().union(*(self.quoted[i] for i in found))
        best = {}
        for i, at in found.items():
            if i not in quoted:
                best[self.names[i]] = max(best.get(self.names[i], at), at)
        return best


def scan(df: DataFrame, notices: list[tuple[str, str]] | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, licences (sorted names, empty if none) and
    matches (name, contained: the share of the notice's shingles found, word:
    where the window begins). A NULL text has none; upper case, punctuation and
    white space make no difference. A name is left out where a longer one says
    more, as GPL-3.0 does for GPL."""
    known = df.sparkSession.sparkContext.broadcast(Notices(NOTICES if notices is None else notices))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = known.value
        for batch in slices(batches, "text", _SLICE):
            given, offsets = flat(batch.column("text"))
            data = words.PLAIN[given]
            starts, ends, counts = words.spans(data, offsets)
            begin = np.cumsum(counts) - counts
            found: list[dict[int, tuple[float, int]]] = [{} for _ in counts]
            per = np.maximum(counts - SHINGLE + 1, 0)
            if per.sum():
                hashed = words.runs(words.hashes(data, starts), SHINGLE, 22)[ranges(begin, per)]
                for texts, at, notice, length in own.candidates(hashed, per):
                    place = None
                    for t, a, i in zip(texts.tolist(), at.tolist(), notice.tolist()):
                        if place != (t, a):
                            place = t, a
                            a_word, b_word = begin[t] + a, min(begin[t] + a + length, begin[t] + counts[t])
                            window = shingles(data[starts[a_word]:ends[b_word - 1]].tobytes().split())
                        if share := own.share(i, window):
                            found[t][i] = max(found[t].get(i, (share, -a)), (share, -a))
            best = [own.named(f) if f else {} for f in found]
            whole = given.tobytes()
            for tag in _TAG.finditer(data.tobytes()):
                t = int(np.searchsorted(offsets, tag.start(), "right")) - 1
                stop = whole.find(b"\n", tag.end(), offsets[t + 1])
                for name in tagged(whole[tag.end():stop if stop >= 0 else offsets[t + 1]]):
                    if name := own.tags.get(name.lower()):
                        best[t][name] = 1.0, int(begin[t] - np.searchsorted(starts, tag.start()))
            best = [{n: v for n, v in b.items() if not any(other.startswith(f"{n}-") for other in b)} for b in best]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "licences": pa.array([sorted(b) for b in best], pa.list_(pa.string())),
                "matches": pa.array([[{"name": n, "contained": s, "word": -a} for n, (s, a) in sorted(b.items())] for b in best],
                                    pa.list_(pa.struct([("name", pa.string()), ("contained", pa.float64()), ("word", pa.int64())])))})
    return texts_of(df, key, text).mapInArrow(
        run, "doc_id long, licences array<string>, matches array<struct<name: string, contained: double, word: long>>")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document's notices name."""
    return scan(spark.read.parquet(f"{data_dir}/documents.parquet"))
