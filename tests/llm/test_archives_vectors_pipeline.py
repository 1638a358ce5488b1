"""Web archives, near vectors and the whole pipeline."""

from __future__ import annotations

import glob
import gzip
import zipfile

import corpus_pipeline
import numpy as np
import pytest

from strata.llm import archives, near_vectors


def test_archives_come_back_and_open_elsewhere(spark, tmp_path):
    long = "<p>é</p>" * 200
    rows = [(1, "http://a", long), (2, None, long), (3, "b c", "short"), (4, "d", "short"), (5, "e", None), (None, "f", "x")]
    folder = str(tmp_path / "w")
    archives.write(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), folder)
    found = {r.page_id: r for r in archives.read(spark, folder).collect()}
    assert (found[1].record_type, found[1].refers_to, found[1].payload) == ("revisit", 2, None)
    assert found[1].payload_digest == found[2].payload_digest and found[1].payload_bytes == len(long.encode())
    assert found[2].record_type == "response" and bytes(found[2].payload).decode() == long
    assert {found[k].record_type for k in (3, 4, 5, None)} == {"response"} and found[5].payload_bytes == 0
    for path in glob.glob(f"{folder}/*.txt"):
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None
            assert gzip.decompress(package.read(package.namelist()[0])).startswith(b"WARC/1.1")


def test_records_are_read_by_their_ranges():
    parts = [archives.record(k, None, bytes(5000), "00" * 20, 0, True, "2024-01-01T00:00:00Z") for k in range(50)]
    data, own = archives.member("a", b"".join(parts), 0)
    lines = "\n".join(f'["a", {sum(map(len, parts[:k]))}, {len(parts[k])}, {k}]' for k in range(50))
    index, second = archives.member(archives.INDEX, lines.encode(), len(data))
    whole, read = data + index + archives.directory([own, second], len(data) + len(index)), []

    def reader(offset, length):
        read.append((offset, length))
        return whole[offset:offset + length]
    assert [r["page_id"] for r in archives.records(reader, len(whole), lambda key: key == 49)] == [49]
    assert not any(a <= 40 and a + n > len(parts[0]) + 40 for a, n in read if n < len(whole) - 70_000)


def test_zip64_directories():
    """Offsets beyond four gigabytes, without writing that much."""
    far = archives.Member("far", 5 << 30, 7, 0)
    tail = archives.directory([far], 6 << 30)
    start = 6 << 30

    def reader(offset, length):
        return tail[max(0, offset - start):max(0, offset + length - start)].rjust(min(length, start + len(tail) - offset), b"\0")
    assert archives.members(reader, start + len(tail)) == {"far": far}
    with pytest.raises(archives.NotAnArchive):
        archives.members(lambda offset, length: b"x" * length, 100)


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    """Groups, single pairs, copies and unusable vectors, over graphs of few members."""
    monkeypatch.setattr(near_vectors, "PART", 40)
    monkeypatch.setattr(near_vectors, "CHECKED", 30)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    near = np.repeat(base[:6], 15, axis=0) + rng.normal(size=(90, 16)) * 0.05
    vectors = [*base, *near, base[20], base[20] * 2]
    rows = [(k, k % 2, [float(x) for x in v]) for k, v in enumerate(vectors)]
    odd = [(1000, None, rows[0][2]), (1001, 0, None), (1002, 0, [0.0] * 16), (1003, 0, [float("nan")] + [1.0] * 15),
           (1004, 0, [None] + [1.0] * 15), (1005, 0, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").repartition(4)
    found = {r.vec_id: r for r in near_vectors.near_vectors(df).collect()}
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    label = np.arange(len(unit)) % 2
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    group = np.arange(len(unit))
    for _ in range(20):
        group = np.array([group[own].min() for own in linked])
    assert [found[k].n_links for k in range(len(unit))] == (linked.sum(1) - 1).tolist()
    assert [found[k].component_id for k in range(len(unit))] == group.tolist()
    assert all((found[k].n_links, found[k].component_id, found[k].kept) == (0, k, True) for k in range(1000, 1006))
    assert near_vectors.near_vectors(df.limit(0)).count() == 0


def test_a_chain_of_vectors_is_one_group(spark):
    """Twenty degrees apart, so only neighbours link; the middle link leads to neither end's lowest id."""
    angles = {key: np.radians(20 * k) for k, key in enumerate([1, 10, 5, 12, 2])}
    df = spark.createDataFrame([(k, 0, [float(np.cos(a)), float(np.sin(a))]) for k, a in angles.items()],
                               "vec_id long, label int, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(df).collect()}
    assert found == {1: (1, 1), 10: (2, 1), 5: (2, 1), 12: (2, 1), 2: (1, 1)}


def test_links_that_the_search_misses_are_added(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "search", lambda vectors, links, queries, begin, reach: np.zeros((len(queries), len(vectors)), bool))
    df = spark.createDataFrame([(1, 0, [1.0, 0.0]), (2, 0, [1.0, 0.1]), (3, 0, [0.0, 1.0])], "vec_id long, label int, embedding array<double>")
    assert {(r.vec_id, r.n_links, r.component_id) for r in near_vectors.near_vectors(df).collect()} == {(1, 1, 1), (2, 1, 1), (3, 0, 3)}


def test_pipeline_keeps_clean_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, mid_dir)
        assert after.columns == columns, name
        assert after.count() > 0.85 * docs.count(), name
        docs = after.cache()
    assert corpus_pipeline.run(spark, mid_dir).select("doc_id").distinct().count() == docs.count()


def test_pipeline_takes_odd_rows(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    odd = spark.createDataFrame([(1, None, None, None, None), (2, "", "en", "s", 0), (3, "words of text", None, None, 13),
                                 (None, "no key", "en", None, 6), (3, "words of text", None, None, 13)], docs.schema)
    for given in (docs, odd):
        rows = given
        for _, stage in corpus_pipeline.STAGES:
            rows = stage(spark, rows, small_dir)
        assert sorted(str(r.doc_id) for r in rows.collect()) == (["3", "None"] if given is odd else [])


def test_one_row_of_each_group_stays(spark, small_dir):
    """Also where rows share a key: exact copies go, another text under the same key stays."""
    columns = spark.read.parquet(f"{small_dir}/documents.parquet").schema
    one, two, three = (" ".join(f"{w}{k}" for k in range(40)) for w in ("one", "two", "three"))
    given = [(1, one), (1, one), (2, one), (2, two), (2, two), (3, two), (4, three)]
    rows = spark.createDataFrame([(k, t, "en", "s", len(t)) for k, t in given], columns)
    kept = corpus_pipeline.drop_near_copies(spark, rows, small_dir).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, one), (2, two), (4, three)]
