"""Scores by the backoff model against counting by hand."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm.backoff import COMMON, discounts, scores

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")] + ["</s>"]


class ByHand:
    """The same model with one dictionary for each length of run."""

    def __init__(self, texts: list, order: int):
        self.order, self.counts = order, [Counter() for _ in range(order + 1)]
        for text in texts:
            tokens = ["<s>"] * (order - 1) + lowered(text)
            for at in range(order - 1, len(tokens)):
                for length in range(1, order + 1):
                    self.counts[length][tuple(tokens[at - length + 1:at + 1])] += 1
        self.total = sum(self.counts[1].values())
        self.off = [None] + [discounts([sum(c == r for c in n.values()) for r in range(1, COMMON + 2)]) for n in self.counts[1:]]
        self.after = [{} for _ in range(order + 1)]
        for length in range(1, order + 1):
            for run in self.counts[length]:
                self.after[length].setdefault(run[:-1], []).append(run[-1])

    def seen(self, run: tuple) -> float:
        count, history = self.counts[len(run)][run], sum(self.counts[len(run)][run[:-1] + (w,)] for w in self.after[len(run)][run[:-1]])
        return (count - self.off[len(run)][min(count, COMMON)]) / history

    def chance(self, run: tuple) -> float:
        history = run[:-1]
        if self.counts[len(run)][run]:
            return self.seen(run)
        if len(run) == 1:
            return 1 - sum(self.seen((w,)) for w in self.after[1].get((), []))
        if history not in self.after[len(run)]:
            return self.chance(run[1:])
        follow = self.after[len(run)][history]
        free = 1 - sum(self.seen(history + (w,)) for w in follow)
        return free / (1 - sum(self.chance(history[1:] + (w,)) for w in follow)) * self.chance(run[1:])

    def score(self, text: str | None) -> float:
        tokens = ["<s>"] * (self.order - 1) + lowered(text)
        return sum(math.log10(self.chance(tuple(tokens[at - self.order + 1:at + 1]))) for at in range(self.order - 1, len(tokens)))


def made_up(count: int) -> list:
    """Texts of few words, so that runs repeat, and some odd ones."""
    draw = np.random.default_rng(5)
    texts = [" ".join(f"w{int(k)}" for k in draw.zipf(1.4, draw.integers(1, 40)) % 60) for _ in range(count)]
    return texts + [None, "", " \n", "W1 w1\tw1", "never seen before", texts[0], "x" * 9000, "é日本 w1"]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_counting_by_hand(spark, order):
    rows = [(k, t, k % 5 != 0) for k, t in enumerate(made_up(150))]
    df = spark.createDataFrame(rows, "doc_id long, text string, score boolean").repartition(6)
    found = {r.doc_id: r for r in scores(df, F.col("score"), order=order, block_bytes=600).collect()}
    model = ByHand([t for _, t, learn in rows if learn], order)
    single, kinds = model.counts[1], len(model.counts[1])
    assert len(found) == len(rows)
    for key, text, learn in rows:
        row, tokens = found[key], lowered(text)
        assert (row.learn, row.n_tokens, row.train_tokens) == (learn, len(tokens), model.total)
        assert row.n_known == sum(single[(t,)] > 0 for t in tokens)
        base = sum(math.log10((single[(t,)] + .1) / (model.total + .1 * (kinds + 1))) for t in tokens)
        assert row.base_score == pytest.approx(base)
        assert row.score == pytest.approx(model.score(text)), text


def test_chances_after_any_history_add_up_to_one():
    model = ByHand(made_up(60), 2)
    words = [run[0] for run in model.counts[1]] + ["unknown"]
    for history in ["w1", "w2", "<s>", "never"]:
        assert sum(model.chance((history, w)) for w in words) == pytest.approx(1)


def test_discounts():
    assert discounts([100, 30, 15, 8, 5, 3])[1:].tolist() == pytest.approx([.4, .5, 3 - 32 / 15, 4 - 25 / 8, 5 - 18 / 5])
    assert discounts([0] * 6)[1:].tolist() == [.5] * COMMON
    assert discounts([1, 9, 0, 0, 0, 0])[1:].tolist() == [.5] * COMMON


def test_nothing_learnt_and_no_texts(spark):
    df = spark.createDataFrame([(None, "a b"), (1, None)], "doc_id long, text string")
    rows = sorted(scores(df, F.lit(False)).collect(), key=lambda r: r.n_tokens)
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in rows] == [(1, 0, 0, 0, 0), (3, 0, 0, 0, 0)]
    assert scores(df.limit(0), F.lit(True)).count() == 0
