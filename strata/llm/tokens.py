"""Token ids of whole texts by a ``tokenizers`` file, in bulk.

Most words of a batch occur many times, and a byte-level BPE vocabulary with
the usual split pattern never joins characters across the start of a white
space run. Texts are therefore cut there, each distinct piece of a batch is
encoded once by the library, and the ids are put together again. Tokenizers
built in another way, and texts with rare kinds of white space, go through the
library whole; the ids are the same either way.
"""

from __future__ import annotations

import functools
import json
import os
import re
import string
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models

from strata.llm.columns import binaries, flat, ranges
from strata.llm.words import LETTER, MARK

TOKENIZER_FILE = "byte_bpe_50k.json"
_SPACE = 0x20
#: Pieces whose ids a Python worker remembers between batches (about 50 MB).
_WORDS_KEPT = 200_000
#: Longer pieces are rare and encoded anew, so that their texts don't fill the memory.
LONGEST_KEPT = 64
#: Letters whose words the split pattern keeps whole.
_LETTERS = string.ascii_letters + "".join(c for c in map(chr, range(0xC0, 0x100)) if c.isalpha())
_WORD = re.compile(f" ?[{_LETTERS}]+").fullmatch

_WHITE = np.zeros(256, bool)
_WHITE[[0x09, 0x0A, 0x0D, 0x20]] = True
#: Single bytes, and first bytes of characters, that some definition of white
#: space may hold besides the four above.
_RARE = np.zeros(256, bool)
_RARE[[0x0B, 0x0C, 0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3]] = True


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The vocabulary file, in ``folder`` or else the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=4)
def load(path: str) -> tuple[Tokenizer, models.Model, dict[int, str] | None]:
    """The tokenizer, its merges, and how it writes the letters of plain words
    (None if texts may not be cut at white space)."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    split = spec.get("pre_tokenizer") or {}
    plain = (spec["model"]["type"] == "BPE" and not spec.get("normalizer") and split.get("type") == "ByteLevel"
             and not split.get("add_prefix_space") and split.get("use_regex", True))
    letters = {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in _LETTERS + " "} if plain else None
    return tokenizer, tokenizer.model, letters


def _library(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    found = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    counts = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter((i for ids in found for i in ids), np.uint32, int(counts.sum())), counts


def _rare_white(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts hold white space other than space, tab and line ends."""
    at = np.flatnonzero(_RARE[data])
    if not len(at):
        return np.zeros(len(offsets) - 1, bool)
    padded = np.concatenate([data, np.zeros(2, np.uint8)])
    a, b, c = padded[at], padded[at + 1], padded[at + 2]
    white = (a < 0x20) | ((a == 0xC2) & ((b == 0x85) | (b == 0xA0)))
    white |= (a == 0xE1) & ((b == 0x9A) | (b == 0xA0)) | ((a == 0xE3) & (b == 0x80) & (c == 0x80))
    white |= (a == 0xE2) & (((b == 0x80) & ((c <= 0x8A) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF))) | (b == 0x81))
    found = np.zeros(len(offsets) - 1, bool)
    found[np.searchsorted(offsets, at[white], "right") - 1] = True
    return found


def _piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts may be cut: before a white space run, before its last
    character, after that one unless it is a space (which joins the word), and
    between a letter and a punctuation mark."""
    white = _WHITE[data]
    before = np.concatenate([[False], white[:-1]])
    after = np.concatenate([white[1:], [True]])
    inner = offsets[1:-1]
    after[inner[(inner > 0) & (inner < len(data))] - 1] = True     # a text's last character has no word after it
    last = np.concatenate([[0], data[:-1]])
    cut = (white & ~before) | (white & ~after) | (~white & before & (last != _SPACE))
    cut[1:] |= MARK[data[1:]] & LETTER[data[:-1]]
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


@functools.lru_cache(maxsize=_WORDS_KEPT)
def _piece_ids(path: str, text: str) -> bytes:
    """Ids of one piece. A plain word goes straight to the vocabulary's merges."""
    tokenizer, model, letters = load(path)
    if _WORD(text):
        ids = [t.id for t in model.tokenize(text.translate(letters))]
    else:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
    return array("I", ids).tobytes()


def _encode_pieces(path: str, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of distinct pieces, one piece after another, and how many each has."""
    texts = pieces.cast(pa.large_string()).to_pylist()
    found = [(_piece_ids if len(t) <= LONGEST_KEPT else _piece_ids.__wrapped__)(path, t) for t in texts]
    counts = np.fromiter(map(len, found), np.int64, len(found)) // 4
    return np.frombuffer(b"".join(found), np.uint32), counts


def encode(path: str, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts, one text after another, and each text's number of ids."""
    tokenizer, _, letters = load(path)
    data, offsets = flat(column)
    n = len(offsets) - 1
    if letters is None:
        return _library(tokenizer, [t or "" for t in column.to_pylist()])
    counts = np.zeros(n, np.int64)
    if not len(data):
        return np.zeros(0, np.uint32), counts
    starts = _piece_starts(data, offsets)
    pieces = binaries(data, np.append(starts, len(data))).dictionary_encode()
    ids, per = _encode_pieces(path, pieces.dictionary)
    code = pieces.indices.to_numpy()
    lengths = per[code]
    flat_ids = ids[ranges((np.cumsum(per) - per)[code], lengths)]
    upto = np.concatenate([[0], np.cumsum(lengths)])
    counts = np.diff(upto[np.searchsorted(starts, offsets)])
    odd = np.flatnonzero(_rare_white(data, offsets))
    if len(odd):
        own, n_own = _library(tokenizer, [column[int(i)].as_py() for i in odd])
        parts, k, cut = np.split(flat_ids, np.cumsum(counts)[:-1]), 0, np.cumsum(n_own)
        for j, i in enumerate(odd):
            parts[i], k = own[k:cut[j]], cut[j]
            counts[i] = n_own[j]
        flat_ids = np.concatenate(parts)
    return flat_ids, counts


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same with ``end_id`` after each text."""
    return np.insert(ids, np.cumsum(counts), np.uint32(end_id)), counts + 1
