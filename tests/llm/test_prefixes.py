"""The tree of shared openings against one built from dictionaries."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm.prefixes import Parentheses, prefix_tree

#: Made-up turns.
SAID = ["hello", "hello there, you", None, "", "tell me more", "yes", "no no no", "long " * 3000]


def by_hand(turns: list[tuple], others: list[int]) -> set:
    spoken = defaultdict(list)
    for key, at, role, text in turns:
        spoken[key].append(((at is not None, at or 0), (role or "", text or "")))
    whole = {k: tuple(t for _, t in sorted(v)) for k, v in spoken.items()} | {k: () for k in others if k not in spoken}
    members, ends = defaultdict(list), defaultdict(list)
    for key, said in whole.items():
        ends[said].append(key)
        for depth in range(len(said) + 1):
            members[said[:depth]].append(key)
    children, leaves, saved = Counter(k[:-1] for k in members if k), Counter(), Counter()
    for node, keys in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(keys) - 1) * words
    return {(min(keys), len(node), min(members[node[:-1]]) if node else None, len(keys), children[node], leaves[node],
             saved[node], hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
            for node, keys in members.items()}


def conversations(seed: int, count: int, kinds: int, longest: int) -> list[tuple]:
    draw = np.random.default_rng(seed)
    return [(key, at or None, "user" if at % 2 else "assistant", SAID[int(draw.integers(kinds))])
            for key in range(count) for at in range(int(draw.integers(1, longest)))]


@pytest.mark.parametrize("shard_bytes", [1, 300, 1 << 20])
@pytest.mark.parametrize("kinds, longest", [(2, 8), (8, 5), (1, 30)])
def test_tree_equals_dictionaries(spark, shard_bytes, kinds, longest):
    turns = conversations(kinds, 200, kinds, longest)
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("path", F.lit("own"))
    ids = spark.createDataFrame([(k,) for k in (3, 999, 1000)], "conv_id long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")       # several tasks for few rows
    try:
        rows = [tuple(r) for r in prefix_tree(df, ids, shard_bytes=shard_bytes).collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(rows) == len(set(rows))
    assert set(rows) == by_hand(turns, [3, 999, 1000])


def test_only_empty_conversations_rows_without_key_and_none(spark):
    turns = spark.createDataFrame([(None, 1, "user", "whose?")], "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(10,), (9,), (None,)], "conv_id long")
    (root,) = prefix_tree(turns, ids).collect()
    assert tuple(root) == (9, 0, None, 2, 0, 1, 0, hashlib.sha256(b"9,10").hexdigest())
    assert prefix_tree(turns).count() == 0


def test_closing_parentheses():
    draw, signs = np.random.default_rng(1), [1]
    while sum(signs):
        signs.append(1 if len(signs) < 500 and draw.random() < .55 else -1)
    opened, match = [], {}
    for at, sign in enumerate(signs):
        if sign == 1:
            opened.append(at)
        else:
            match[opened.pop()] = at
    places = np.array(sorted(match))
    assert Parentheses(np.array(signs)).closing(places).tolist() == [match[p] for p in places.tolist()]
