"""Rows and names that must not get lost: large ids, repeated keys, long lines, long words, extreme values."""

from __future__ import annotations

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest

from strata.llm import fingerprints, licences, near_vectors, piece_ids, repeats, tokens


@pytest.mark.parametrize("first", [0, (1 << 61) + 1, -(1 << 62)])
def test_every_text_has_a_fingerprint_whatever_the_ids(spark, first):
    texts = [f"the word{k} and some more of text {k}" * 3 for k in range(40)]
    df = spark.createDataFrame([(first + k, t) for k, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = {r.doc_id: r for r in fingerprints.fingerprints(df, stretch_chars=300).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    one = {r.doc_id: r for r in fingerprints.fingerprints(df).collect()}
    assert sorted(rows) == [first + k for k in range(40)] and rows == one


def test_unrelated_texts_under_one_key_stay(spark, small_dir):
    columns = spark.read.parquet(f"{small_dir}/documents.parquet").schema
    one, two = (" ".join(f"{w}{k}" for k in range(40)) for w in ("one", "two"))
    rows = spark.createDataFrame([(k, t, "en", "s", len(t)) for k, t in [(5, one), (5, two), (6, two), (7, one)]], columns)
    kept = corpus_pipeline.drop_near_copies(spark, rows, small_dir).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(5, one), (5, two)]


def test_licence_tags_are_read_to_the_end_of_the_line(spark):
    names = sorted({name for name, _ in licences.NOTICES if not any(
        other.startswith(f"{name}-") for other, _ in licences.NOTICES)})[:30]
    text = f"// SPDX-License-Identifier: {' OR '.join(names)}\nMIT comes on the next line"
    (row,) = licences.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert row.licences == names and len(" OR ".join(names)) > 200


def test_long_words_that_differ_are_different_words(spark):
    a, b = "b" + "x" * 4095 + "a", "a" + "x" * 4095 + "b"
    texts = [" ".join([w] + [f"w{k}" for k in range(19)]) for w in (a, b, b)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.n_removed for r in repeats.without_repeats(df).orderBy("doc_id").collect()] == [0, 0, 20]


def test_vectors_of_extreme_lengths_link(spark):
    base = np.random.default_rng(1).normal(size=8)
    sizes = [1e-200, 1.0, 1e200, 1e300, 5e-310]
    rows = [(k, 0, [float(x * s) for x in base]) for k, s in enumerate(sizes)]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    assert {(r.n_links, r.component_id) for r in near_vectors.near_vectors(df).collect()} == {(4, 0)}


def test_long_pieces_are_not_remembered():
    for module, cached in ((tokens, tokens._piece_ids), (piece_ids, piece_ids._word_ids)):
        before = cached.cache_info().currsize
        path = tokens.tokenizer_path() if module is tokens else piece_ids.model_path()
        ids, _ = module.encode(path, pa.array(["日本語" * 1000 + str(k) for k in range(20)]))
        assert len(ids) and cached.cache_info().currsize <= before + 3
