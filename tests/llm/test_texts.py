"""Repeated passages, near-copies, fingerprints, licences and languages
against plain brute-force versions."""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
import xxhash

from strata.llm import fingerprints, language, licence_notices, licences, near_copies, repeats
from strata.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_left(rows, window):
    """Kept words of each (key, text), by remembering every window."""
    seen, out = set(), {}
    for key, text in rows:
        found = WORD.findall(text or "")
        gone = set()
        for k in range(len(found) - window + 1):
            own = tuple(found[k:k + window])
            gone.update(range(k, k + window) if own in seen else ())
            seen.add(own)
        out[key] = [w for k, w in enumerate(found) if k not in gone]
    return out


def test_repeats_equal_brute_force(docs):
    rows = sorted((r.doc_id, r.text) for r in docs.collect() if r.text is not None)
    for window in (6, 20):
        found = {r.doc_id: r for r in repeats.without_repeats(docs, window=window).collect()}
        for key, kept in words_left(rows, window).items():
            assert found[key].kept == " ".join(kept)
            assert found[key].n_words - found[key].n_removed == len(kept)
            assert WORD.findall(found[key].kept_text) == kept
        assert found[0].n_words == 0 and found[5].others.spans == "own 5"


def test_repeats_in_small_vocabularies(spark):
    """Many overlapping repeats: texts over three words."""
    texts = ["".join("abc"[(k * k + k // (t + 2)) % 3] + " " for k in range(60)) for t in range(12)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.kept for r in repeats.without_repeats(df, window=8).collect()}
    assert found == {k: " ".join(v) for k, v in words_left(enumerate(texts), 8).items()}


def test_rows_that_repeat_or_lack_a_key(odd_docs, no_docs):
    rows = repeats.without_repeats(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert len({r.kept for r in rows if r.doc_id == 8}) == 1
    assert repeats.without_repeats(no_docs).count() == 0
    near = near_copies.near_copies(odd_docs).collect()
    assert len(near) == len(rows) and near_copies.near_copies(no_docs).count() == 0
    assert len(fingerprints.fingerprints(odd_docs).collect()) == len(rows)
    assert fingerprints.fingerprints(no_docs).count() == 0


def simhash(text):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(found[k:k + 3]) for k in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_equal_brute_force(docs, monkeypatch):
    monkeypatch.setattr(near_copies, "TREE_SIZE", 2)        # so that shards are cut into several trees
    prints = {r.doc_id: simhash(r.text) for r in docs.collect()}
    group = {k: k for k in prints}
    for _ in prints:
        group = {k: min(group[j] for j in prints if (prints[j] ^ prints[k]).bit_count() <= 3) for k in prints}
    rows = {r.doc_id: (r.fingerprint, r.component_id) for r in near_copies.near_copies(docs).collect()}
    assert rows == {k: (f"{prints[k]:016x}", group[k]) for k in prints}


def test_tree_finds_all_within_the_radius():
    tree, values = near_copies.Tree(), [int(xxhash.xxh64_intdigest(str(k)) & 0xFFF) for k in range(300)]
    for value in values:
        tree.add(value)
    assert sorted(tree.near(77, 3)) == sorted(v for v in values if (v ^ 77).bit_count() <= 3)


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(0, 40)]
    star = [(100, k) for k in range(101, 150)] + [(149, 100), (7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(1, 41)}, **{k: 100 for k in range(101, 150)}}


def test_fingerprints_follow_edits(docs):
    rows = sorted(fingerprints.fingerprints(docs).collect())
    texts = [r.text or "" for r in sorted(docs.collect())]
    for k, (row, text) in enumerate(zip(rows, texts)):
        after = texts[(k + 1) % len(texts)]
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + after[:quarter]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1
    assert rows[8].fingerprint == rows[13].fingerprint and rows[8].near_edited > 0.5
    assert rows[7].near_next < 0.2 and rows[8].near_next > 0.5       # the next one holds the same passage


def test_long_texts_are_compared_whole():
    """Any changed word counts, however many spots a text has."""
    base = [f"the w{k} v{k}" for k in range(3000)]
    changed = [[*base[:k], f"the x{k} y{k}", *base[k + 1:]] for k in range(100, 3000, 290)]
    found = fingerprints.spots(pa.array([" ".join(t) for t in [base, *changed]]))
    assert len(set(found.as_text())) == len(changed) + 1
    sets = [set((found.kept[a:b] & 0xFFFFFFFF).tolist()) for a, b in zip(found.cuts, found.cuts[1:])]
    alike = fingerprints.likeness(found.part(0, len(changed)), found.part(1, len(changed) + 1))
    assert alike.tolist() == [len(a & b) / len(a | b) for a, b in zip(sets, sets[1:])] and 0.99 < alike.min() <= alike.max() < 1


def test_licences_are_found_anywhere(spark):
    """The notices' words in other cases and places, and a text that only mentions one."""
    filler = " ".join(f"filler{k}" for k in range(90))
    texts = [f"{filler} LICENSED under the apache license, version 2.0! {filler}", "Released under the MIT License.",
             "the MIT License is short", None, "", f"{filler} {licences.NOTICES[6][1]} and more"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.licences for r in licences.scan(df).collect()}
    assert found == {0: ["Apache-2.0"], 1: ["MIT"], 2: [], 3: [], 4: [], 5: ["BSD"]}


def licences_of(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.licences for r in sorted(licences.scan(df).collect())]


def test_whole_licences_give_their_own_name(spark):
    """Also those that quote others, as the Mozilla licence does with the GNU licences."""
    names, texts = zip(*licence_notices.whole_texts())
    assert licences_of(spark, texts) == [[name] for name in names]


def test_common_wordings_of_licences(spark):
    header = "you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by the " \
             "Free Software Foundation, either version {} of the License, or (at your option) any later version."
    given = {"Licensed under the MIT License": ["MIT"], header.format("Affero", "3"): ["AGPL-3.0"],
             header.format("Lesser", "2.1"): ["LGPL-2.1"], "Distributed under the ISC license.": ["ISC"],
             "This data is released under CC0 1.0.": ["CC0-1.0"], "available under the Eclipse Public License 2.0": ["EPL-2.0"],
             "This is free and unencumbered software released into the public domain.": ["Unlicense"],
             "// SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0) OR MIT\nint x": ["GPL-2.0", "MIT"],
             "Licensed under the GPL": ["GPL"], "They moved here under the old licence of the town": []}
    assert licences_of(spark, given) == list(given.values())


def test_versions_of_licences_differ(spark):
    given = {"This work is licensed under the GNU General Public License, version 2": ["GPL-2.0"],
             "This work is licensed under the GNU General Public License, version 3": ["GPL-3.0"],
             "This work is licensed under the GNU General Public License, version 7": ["GPL"],
             "Licensed under the Apache License, Version 1.1": ["Apache-1.1"], "Licensed under CC BY 3.0": ["CC-BY-3.0"],
             "This work is licensed under a Creative Commons Attribution 2.5 License": ["CC-BY-2.5"]}
    assert licences_of(spark, given) == list(given.values())


def test_languages_of_held_out_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    rows = language.document_languages(spark, mid_dir).where("held_out").join(docs, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_languages_of_odd_texts(odd_docs, no_docs):
    model = language.trained(odd_docs, "lang", "text", "doc_id")
    rows = {r.row.doc_id: r.lang_pred for r in language.identify(odd_docs, model).collect()}
    assert rows[0] == rows[1] == rows[2] == rows[14] == language.UNKNOWN and rows[3] == "en"
    untaught = language.trained(no_docs, "lang", "text", "doc_id")
    assert {r.lang_pred for r in language.identify(odd_docs, untaught).collect()} == {language.UNKNOWN}
