"""Fingerprints of documents by SpotSigs.

Common words stand in every text, so they mark spots: a spot is a common word
with the two content words after it. The set of a text's spots hardly changes
under small edits and hardly overlaps with that of other texts. So that every
text has spots, some rarer words chosen by their hash mark spots as well, and
the first content words stand for themselves.

Repeated spots are numbered, so the set also tells how often each occurs. A
fingerprint is the size of the set, a digest of all its members and those with
the lowest hashes, as text, so it differs as soon as the sets do. Texts are
compared by the Jaccard similarity of their whole sets."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import words
from strata.llm.columns import flat, texts_of

#: Frequent English, German, French and Spanish words.
COMMON = """a an and are as at be but by for from has have he in is it not of on or that the they this to was were with
auf das dem den der des die ein eine im ist mit nicht sich sie und von zu
au aux ce dans du elle est et il la le les ne pas pour que qui sur un une
como con del el en es las lo los más no para por se su una y""".split()
CONTENT_WORDS = 2
OPENING = 16
MEMBERS = 128                           # written out in a fingerprint
RARE = 8                                # one content word in so many marks a spot
#: Characters that one task compares, about.
STRETCH_CHARS = 16 << 20

_HALF, _LOW = np.uint64(32), np.uint64(0xFFFFFFFF)


def _hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flat(column)
    data = words.PLAIN[data]
    starts, _, counts = words.spans(data, offsets)
    return words.hashes(data, starts), counts


_KNOWN = np.sort(_hashes(pa.array(COMMON))[0])
_MAYBE = np.zeros(1 << 16, bool)
_MAYBE[_KNOWN & np.uint64(0xFFFF)] = True


class Spots:
    """Spots of a batch of texts: ``kept`` has the text's place in the upper
    half of each number and the spot's hash in the lower, ascending."""

    def __init__(self, kept: np.ndarray, sizes: np.ndarray):
        self.kept, self.sizes = kept, sizes
        self.cuts = np.searchsorted(kept, np.arange(len(sizes) + 1, dtype=np.uint64) << _HALF)

    def part(self, start: int, stop: int) -> Spots:
        """The same for the texts from ``start`` to before ``stop``."""
        own = self.kept[self.cuts[start]:self.cuts[stop]] - (np.uint64(start) << _HALF)
        return Spots(own, self.sizes[start:stop])

    def as_text(self) -> list[str]:
        """Each text's fingerprint."""
        data = (self.kept & _LOW).astype("<u4")
        return [base64.b64encode(n.tobytes() + hashlib.blake2b(data[a:b], digest_size=16).digest()
                                 + data[a:min(b, a + MEMBERS)].tobytes()).decode()
                for n, a, b in zip(self.sizes.astype("<u4"), self.cuts.tolist(), self.cuts[1:].tolist())]


def likeness(a: Spots, b: Spots) -> np.ndarray:
    """Jaccard similarity of each text of ``a`` with that of ``b``; texts
    without any spot are alike."""
    shared = np.intersect1d(a.kept, b.kept, assume_unique=True) >> _HALF
    both = np.bincount(shared.astype(np.int64), minlength=len(a.sizes))
    either = a.sizes + b.sizes - both
    return np.where(either, both / np.maximum(either, 1), 1.0)


def spots(column: pa.Array) -> Spots:
    """Spots of a text column."""
    own, counts = _hashes(column)
    common = _MAYBE[own & np.uint64(0xFFFF)]
    some = np.flatnonzero(common)
    common[some] = np.isin(own[some], _KNOWN)
    ends = np.cumsum(counts)
    text = np.repeat(np.arange(len(counts)), counts)
    content = np.flatnonzero(~common)
    upto = np.cumsum(~common)                                   # content words up to and with each word
    marks = np.flatnonzero(common | (own % np.uint64(RARE) == 0))
    last = upto[marks] + CONTENT_WORDS - 1
    inside = last < len(content)
    marks, last = marks[inside], last[inside]
    inside = content[last] < ends[text[marks]]
    marks, last = marks[inside], last[inside]
    chain = own[marks]
    for k in range(CONTENT_WORDS):
        chain = words.mix(chain * np.uint64(3) + own[content[last - CONTENT_WORDS + 1 + k]])
    before = np.append(0, upto)[(ends - counts)]                # content words before each text
    opening = content[np.arange(len(content)) - before[text[content]] < OPENING]
    found = np.concatenate([chain, own[opening]]) & _LOW
    found = np.sort(np.concatenate([text[marks], text[opening]]).astype(np.uint64) << _HALF | found)
    place = np.arange(len(found))
    fresh = np.append(True, found[1:] != found[:-1])[:len(found)]
    again = (place - np.maximum.accumulate(np.where(fresh, place, 0))).astype(np.uint64)
    found = np.where(again > 0, (found & ~_LOW) | (words.mix((found & _LOW) + (again << _HALF)) & _LOW), found)
    found = np.unique(found)
    sizes = np.bincount((found >> _HALF).astype(np.int64), minlength=len(counts))
    return Spots(found, sizes)


def with_next(docs: DataFrame, stretch_chars: int = STRETCH_CHARS) -> DataFrame:
    """Deal documents into stretches of ascending ``doc_id`` (NULL first, equal
    ids by text). Each stretch ends with a copy of what follows it, marked
    ``extra``: the start of the next one or, after the last, of the first."""
    row = docs.agg(F.min("doc_id").alias("low"), F.count(F.lit(1)).alias("n"), F.count("doc_id").alias("known"),
                   F.sum(F.length("text").cast("long")).alias("size")).first()
    parts = max(1, -(-(row["size"] or 0) // stretch_chars))
    first = row.low if row.known == row.n else None     # the smallest id, which may be NULL
    cuts = np.zeros(0, np.int64)
    if parts > 1 and row.known:
        shares = [k / parts for k in range(1, parts)]
        near = np.unique(np.array(docs.agg(F.percentile_approx("doc_id", shares).alias("cuts")).first().cuts, np.int64))

        @F.pandas_udf("int")
        def between(ids):
            return pd.Series(np.searchsorted(near, ids.to_numpy(np.int64), "right"))
        # Percentiles are rounded, so each stretch opens with the smallest id that is really there.
        opening = docs.where("doc_id is not null").select("doc_id", between("doc_id").alias("stretch"))
        cuts = np.sort([r.cut for r in opening.groupBy("stretch").agg(F.min("doc_id").alias("cut")).collect()])
        cuts = cuts[cuts > row.low]

    @F.pandas_udf("array<int>")
    def stretches(ids):
        none = ids.isna().to_numpy()
        value = ids.fillna(0).to_numpy(np.int64)
        at = np.where(none, 0, np.searchsorted(cuts, value, "right"))
        opens = ~none & (at > 0) & (value == np.append(0, cuts)[at])
        lowest = none if first is None else ~none & (value == first)
        return pd.Series([[int(a)] + [int(a) - 1] * bool(o) + [len(cuts)] * bool(w) for a, o, w in zip(at, opens, lowest)])

    dealt = docs.select("doc_id", "text", F.posexplode(stretches("doc_id")).alias("extra", "stretch"))
    wrapped = (F.col("extra") > 0).alias("extra")
    order = ["stretch", "extra", "doc_id", "text"]
    # One task for each stretch, which hashing would deal unevenly.
    return dealt.select("doc_id", "text", "stretch", wrapped).repartitionById(parts, "stretch").sortWithinPartitions(*order)


def fingerprints(df: DataFrame, key: str = "doc_id", text: str = "text",
                 stretch_chars: int = STRETCH_CHARS) -> DataFrame:
    """Fingerprints of every text and of an edited copy, whose last quarter of
    characters is replaced by the start of the next document's text: doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, and how alike the
    fingerprint is to the edited text's (near_edited) and to that of the next
    document (near_next).

    A NULL text is empty; texts without words have a fingerprint without
    members and are alike. Equal keys follow one another by text; the last document is
    followed by the first (a single one by itself)."""
    def rows(own: list[tuple], following: str) -> pa.RecordBatch:
        n = len(own)
        texts = [t for _, t in own]
        after = [*texts[1:], following]
        edited = [t[:len(t) - len(t) // 4] + o[:len(t) // 4] for t, o in zip(texts, after)]
        all_texts, other = spots(pa.array([*texts, following], pa.large_string())), spots(pa.array(edited, pa.large_string()))
        here = all_texts.part(0, n)
        return pa.record_batch({
            "doc_id": pa.array([i for i, _ in own], pa.int64()), "n_chars": pa.array([len(t) for t in texts], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
            "fingerprint": pa.array(here.as_text()), "edited_fingerprint": pa.array(other.as_text()),
            "near_edited": pa.array(likeness(here, other)),
            "near_next": pa.array(likeness(here, all_texts.part(1, n + 1)))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, size, stretch, done = [], 0, None, False
        for batch in batches:
            for at, extra, key, value in zip(*(batch.column(c).to_pylist() for c in ("stretch", "extra", "doc_id", "text"))):
                if at != stretch:
                    stretch, done = at, False
                if done:
                    continue                    # more copies of what follows the stretch
                if own and (extra or size > 4 << 20):
                    yield rows(own, value)
                    own, size = [], 0
                done = extra
                if not extra:
                    own.append((key, value))
                    size += len(value)
        if own:
            raise RuntimeError(f"no document follows {own[-1][0]}")

    return with_next(texts_of(df, key, text), stretch_chars).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and how they stand up to an edit."""
    return fingerprints(spark.read.parquet(f"{data_dir}/documents.parquet"))
