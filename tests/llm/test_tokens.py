"""Token ids, packed sequences, token files and SentencePiece against the libraries."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from strata.llm import packing, piece_ids, token_files, tokens


def library_ids(texts):
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path())
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def split(ids, counts):
    return [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]


ODD = ["", None, "it's 'tis don't", " lead", "trail ", "a \n b\r\n\tc", "x\x0b y\x1cz", "<|endoftext|>", "\n\n", "É×÷ß", "a.b,c  (d)"]


def test_ids_equal_the_library(docs):
    texts = ODD + [r.text for r in docs.collect()]
    assert split(*tokens.encode(tokens.tokenizer_path(), pa.array(texts))) == library_ids(texts)


def test_other_tokenizers_go_through_the_library():
    path = tokens.tokenizer_path(name="word_bpe_49k.json")
    found = Tokenizer.from_file(path)
    found.encode_special_tokens = True
    assert split(*tokens.encode(path, pa.array(["Two words", ""]))) == [
        found.encode(t, add_special_tokens=False).ids for t in ("Two words", "")]


@pytest.mark.parametrize("length", [16, 1024])
def test_pieces_put_every_document_together(odd_docs, length):
    rows = packing.pack(odd_docs, tokens.tokenizer_path(), length=length).collect()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    copies = [r.doc_id for r in odd_docs.collect()]
    places = sorted((r.sequence_id * length + r.offset, r.length) for r in rows)
    assert [p for p, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
    assert all(r.offset + r.length <= length for r in rows)
    for key, ids in zip(texts, library_ids(texts.values())):
        own = sorted((r.start, r.ids) for r in rows if r.doc_id == key)
        whole = np.array([*ids, 0], "<u4").tobytes()
        pieces = [whole[s * 4:s * 4 + len(b)] == bytes(b) for s, b in own]
        assert all(pieces) and sum(len(b) for _, b in own) == len(whole) * copies.count(key)


def test_token_files_return_what_was_written(spark, odd_docs, tmp_path):
    token_files.write(odd_docs, str(tmp_path / "t"), tokens.tokenizer_path())
    rows = sorted(token_files.read(spark, str(tmp_path / "t")).collect(), key=lambda r: (r.file, r.before))
    keys = [r.doc_id for r in rows]
    assert keys == sorted(keys, key=lambda k: (k is not None, k or 0)) and len(keys) == odd_docs.count()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    for row, ids in zip(rows, library_ids(texts[r.doc_id] for r in rows)):
        assert np.frombuffer(row.ids, "<u4").tolist() == [*ids, 2]


def test_coder_round_trip_and_damage():
    rng = np.random.default_rng(5)
    for n in (0, 1, 63, 70_000, 200_000):
        ids = (rng.zipf(1.3, n) % 50_000).astype(np.uint32)
        arrays = token_files.encode(ids)
        assert (token_files.decode(arrays, n) == ids).all()
    assert arrays["words"].nbytes < ids.nbytes / 2
    arrays["words"] = arrays["words"] ^ 1
    with pytest.raises(token_files.DamagedFile):
        token_files.decode(arrays, n)
    whole = token_files.segment([1], np.array([3]), np.array([7, 7, 2], np.uint32))
    with pytest.raises(token_files.DamagedFile):
        list(token_files.segments(memoryview(whole[:-1])))


@pytest.mark.parametrize("top", [50_000, 1 << 31])
def test_distinct_ids_of_small_and_large_vocabularies(top):
    ids = np.random.default_rng(2).integers(0, top, 5_000).astype(np.uint32)
    for found, expected in zip(token_files.distinct(ids), np.unique(ids, return_inverse=True, return_counts=True)):
        assert (found == expected).all()


def test_pieces_equal_the_library_and_come_back(docs):
    path = piece_ids.model_path()
    rows = {r.doc_id: r for r in piece_ids.decoded(piece_ids.encoded(docs, path), path).collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for doc in docs.collect():
        assert np.frombuffer(rows[doc.doc_id].ids, "<u4").tolist() == library.encode(doc.text or "")
        assert rows[doc.doc_id].text == (doc.text or "")


def test_unigram_models_take_the_highest_score(tmp_path):
    """The same pieces, declared a unigram model."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(piece_ids.model_path(), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1
    path = tmp_path / "unigram.model"
    path.write_bytes(model.SerializeToString())
    own = piece_ids.load(str(path))

    def best(word):
        """Highest sum of scores over all ways to cut the word."""
        return max((own.scores[word[:k]] + best(word[k:]) for k in range(1, len(word) + 1) if word[:k] in own.scores),
                   default=float("-inf")) if word else 0.0
    for word in ("the", "brown", "international", "a"):
        parts = own.split(piece_ids.SPACE + word)
        assert "".join(parts) == piece_ids.SPACE + word
        assert sum(own.scores[p] for p in parts) == best(piece_ids.SPACE + word)


def test_empty_tables(spark, no_docs, tmp_path):
    path = tokens.tokenizer_path()
    assert packing.pack(no_docs, path).count() == 0
    token_files.write(no_docs, str(tmp_path / "none"), path)
    assert token_files.read(spark, str(tmp_path / "none")).count() == 0
    assert piece_ids.encoded(no_docs, piece_ids.model_path()).count() == 0
