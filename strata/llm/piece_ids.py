"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

The automaton holds all pieces of a model. One pass over a text gives, at each
position, every piece that ends there, the longest first and the others over
output links, and relaxes the best way to get there. For a unigram model that
is the highest sum of scores. For a BPE model a step is open only where merging
the two pieces' characters leaves the same two pieces; exactly one way is then
left, and it is the one that merging the whole text gives.

No piece goes on past a space, so each distinct word of a batch is encoded once."""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from strata.llm.columns import binaries, flat, ranges, slices, texts_of
from strata.llm.tokens import LONGEST_KEPT
from strata.llm.words import LETTER, MARK

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
_WORDS_KEPT = 150_000
_UNIGRAM, _BPE = 1, 2
_NORMAL, _USER, _BYTE = 1, 4, 6
_UNKNOWN_PENALTY = 10.0
_SLICE = 2 << 20


def model_path(folder: str | None = None, name: str = MODEL_FILE) -> str:
    """The model file, in ``folder`` or else the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Pieces:
    """A model's pieces, ready to encode words and decode ids."""

    def __init__(self, path: str):
        model = model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        self.kind, rules = model.trainer_spec.model_type, model.normalizer_spec
        if self.kind not in (_UNIGRAM, _BPE) or rules.precompiled_charsmap or rules.remove_extra_whitespaces \
                or not rules.add_dummy_prefix or not rules.escape_whitespaces:
            raise ValueError(f"{path}: only BPE and unigram models that keep texts as they are can be used")
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type in (_NORMAL, _USER)}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError(f"{path}: pieces go on past a space")
        # Where no piece joins a letter with a following mark, texts may be cut there as well.
        self.marks_apart = not any(LETTER[ord(a)] and MARK[ord(b)] for piece in self.ids
                                   for a, b in zip(piece, piece[1:]) if a < "\x80" and b < "\x80")
        self.scores = {piece: model.pieces[i].score for piece, i in self.ids.items()}
        self.lowest = min(self.scores.values()) - _UNKNOWN_PENALTY
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == _BYTE}
        self.unknown = next((i for i, p in enumerate(model.pieces) if p.type == 2), 0)
        # What each id stands for in a decoded text.
        self.texts = [bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE
                      else p.piece.replace(SPACE, " ").encode() if p.type in (_NORMAL, _USER)
                      else " ⁇ ".encode() if i == self.unknown else b"" for i, p in enumerate(model.pieces)]
        self.apart = functools.lru_cache(maxsize=1 << 18)(self._apart)

    @functools.cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """All pieces; built by the first text to encode, since decoding needs none."""
        found = ahocorasick.Automaton()
        for piece in self.ids:
            found.add_word(piece, len(piece))
        found.make_automaton()
        return found

    def _apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces leaves these two."""
        parts = [*left, *right]
        scores = self.scores
        while True:
            merges = [(-scores[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scores]
            if not merges:
                return parts == [left, right]
            _, k = min(merges)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            if sum(map(len, parts[:k])) < len(left) < sum(map(len, parts[:k + 1])):
                return False

    def split(self, word: str) -> list[str]:
        """The pieces of a word, in which spaces are written as ▁."""
        back = self._merged(word) if self.kind == _BPE else self._likeliest(word)
        parts, at = [], len(word)
        while at:
            length = back[at] or 1              # a character that is no piece stands alone
            parts.append(word[at - length:at])
            at -= length
        return parts[::-1]

    def _merged(self, word: str) -> list[int]:
        """Length of the piece that ends at each position when the text up to there is merged."""
        back, apart = [0] * (len(word) + 1), self.apart
        for end, length in self.automaton.iter(word):
            if not back[end + 1]:
                start = end + 1 - length
                if not start or apart(word[start - (back[start] or 1):start], word[start:end + 1]):
                    back[end + 1] = length
        return back

    def _likeliest(self, word: str) -> list[int]:
        """Length of the piece that ends the way with the highest score to each position."""
        best, back = [0.0] + [-np.inf] * len(word), [0] * (len(word) + 1)
        reached = 0

        def alone(upto: int) -> None:           # characters that are no piece, up to a position
            nonlocal reached
            for at in range(reached + 1, upto + 1):
                if word[at - 1] not in self.scores and best[at - 1] + self.lowest > best[at]:
                    best[at], back[at] = best[at - 1] + self.lowest, 1
            reached = max(reached, upto)

        for end, length in self.automaton.iter(word):
            alone(end)
            score = best[end + 1 - length] + self.scores[word[end + 1 - length:end + 1]]
            if score > best[end + 1]:
                best[end + 1], back[end + 1] = score, length
        alone(len(word))
        return back

    def encode(self, word: str) -> list[int]:
        found: list[int] = []
        for piece in self.split(word):
            known = self.ids.get(piece)
            if known is not None:
                found.append(known)
            elif self.bytes:
                found += [self.bytes[b] for b in piece.encode()]
            else:
                found.append(self.unknown)
        return found


@functools.lru_cache(maxsize=2)
def load(path: str) -> Pieces:
    return Pieces(path)


@functools.lru_cache(maxsize=_WORDS_KEPT)
def _word_ids(path: str, word: str) -> bytes:
    return array("I", load(path).encode(word.replace(" ", SPACE))).tobytes()


def encode(path: str, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts, one text after another, and each text's number of ids."""
    data, offsets = flat(column)
    counts = np.diff(offsets)
    some = np.flatnonzero(counts)
    if not len(some):
        return np.zeros(0, np.uint32), np.zeros(len(counts), np.int64)
    data = np.insert(data, offsets[:-1][some], 0x20)            # each text starts like a word
    offsets = np.append(0, np.cumsum(counts + (counts > 0)))
    space = data == 0x20
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    if load(path).marks_apart:
        cut[1:] |= MARK[data[1:]] & LETTER[data[:-1]]
    mark = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81))
    if len(mark):                   # a text that holds ▁ itself is encoded whole
        own = np.unique(np.searchsorted(offsets, mark, "right") - 1)
        cut[ranges(offsets[own], offsets[own + 1] - offsets[own])] = False
    cut[offsets[:-1][some]] = True
    starts = np.flatnonzero(cut)
    found = binaries(data, np.append(starts, len(data))).dictionary_encode()
    ids = [(_word_ids if len(word) <= LONGEST_KEPT else _word_ids.__wrapped__)(path, word)
           for word in found.dictionary.cast(pa.large_string()).to_pylist()]
    per = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    code = found.indices.to_numpy()
    lengths = per[code]
    upto = np.append(0, np.cumsum(lengths))
    return (np.frombuffer(b"".join(ids), np.uint32)[ranges((np.cumsum(per) - per)[code], lengths)],
            np.diff(upto[np.searchsorted(starts, offsets)]))


def decode(path: str, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The texts that the ids stand for."""
    data, offsets = flat(pa.array(load(path).texts, pa.binary()))
    lengths = np.diff(offsets)[ids]
    whole = data[ranges(offsets[:-1][ids], lengths)]
    ends = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(counts))]
    first = np.flatnonzero(np.diff(ends))
    whole = np.delete(whole, ends[:-1][first])                  # the space that each text was given
    return binaries(whole, np.append(0, np.cumsum(np.diff(ends) - (np.diff(ends) > 0))))


def encoded(df: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_pieces and ids (little-endian 32-bit) of each text; a NULL or
    empty text has none. Equal rows stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE):
            ids, n = encode(path, batch.column("text"))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_pieces": pa.array(n),
                                   "ids": binaries(ids.astype("<u4"), np.append(0, np.cumsum(n)) * 4).cast(pa.binary())})
    return texts_of(df, key, text).mapInArrow(run, "doc_id long, n_pieces long, ids binary")


def decoded(df: DataFrame, path: str) -> DataFrame:
    """The rows of :func:`encoded` with their texts. ``▁`` in a text comes back
    as a space, which the pieces write the same way."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids", _SLICE):
            data, offsets = flat(batch.column("ids"))
            texts = decode(path, np.frombuffer(data.tobytes(), "<u4"), np.diff(offsets) // 4)
            yield pa.record_batch([*batch.columns, texts.cast(pa.binary()).cast(pa.string())], [*batch.schema.names, "text"])
    return df.mapInArrow(run, "doc_id long, n_pieces long, ids binary, text string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, decode them again, and give checksums of both."""
    path = model_path()
    rows = decoded(encoded(spark.read.parquet(f"{data_dir}/documents.parquet"), path), path)
    return rows.select("doc_id", "n_pieces", F.crc32("ids").alias("ids_crc32"), F.sha2("text", 256).alias("text_sha256"))
