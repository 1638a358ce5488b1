"""How likely texts are, by a Katz backoff model of the corpus itself.

A token's probability is its discounted share among what followed the same
tokens before it. If that never happened, the probability comes from the shorter
history, times the history's backoff weight, and so on down to a single token
and at last to the unknown one. Good-Turing estimates decide how much every
count gives up; the backoff weights hand out exactly that, so the probabilities
of all tokens after any history add up to 1.

Texts are stored as blocks of token numbers. Each block sends the distinct runs
of tokens that it holds to where their hash range is counted, and gets back how
often each one occurs in all training texts. So what travels grows with the
distinct runs, and a token that makes up a third of the corpus costs one entry a
block. Weights of histories that are needed are added up and joined as rows."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import words
from strata.llm.columns import flat, ranges, slices, stored

ORDER = 2
#: Runs seen up to so many times have a discount of their own.
COMMON = 5
BLOCK_BYTES = 8 << 20
#: What every count is raised by in the plain model that scores are compared with.
RAISED = 0.1

START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
_BLOCKS = "block long, keys array<long>, learn array<boolean>, sizes array<int>, words binary, tokens binary"
_RESULTS = ("kind string, block long, text int, doc_id long, learn boolean, n_tokens long, n_known long, "
            "base_score double, score double, history long, times long, free double, covered double")


def _pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, the first bytes of all of them together."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T) if len(values) else values
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(-1)


def _pack_rising(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=np.uint64(0)))


def _unpack_rising(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed, np.uint64), dtype=np.uint64)


def run_hashes(sequence: np.ndarray, length: int) -> np.ndarray:
    return words.runs(sequence, length, 20 + length)


class Runs:
    """The runs of 1 to ``order`` tokens that end at each token of a block. Every
    text is led by a start mark, which only serves as history."""

    def __init__(self, row: dict, order: int):
        self.keys, self.learn, sizes = row["keys"], np.array(row["learn"], bool), np.array(row["sizes"], np.int64)
        first = np.cumsum(sizes + order) - sizes - order
        sequence = np.full(int((sizes + order).sum()), START)
        sequence[ranges(first + order, sizes)] = _unpack_rising(row["words"])[_unpack(row["tokens"], np.int32)]
        at = ranges(first + order - 1, sizes + 1)
        self.text = np.repeat(np.arange(len(sizes)), sizes + 1)
        self.token = np.append(False, self.text[1:] == self.text[:-1])[:len(at)]      # not a start mark
        self.learnt = self.learn[self.text]
        self.run, self.place, self.distinct = [], [], []
        for length in range(1, order + 1):
            found = np.unique(run_hashes(sequence, length)[at - length + 1], return_index=True, return_inverse=True)
            self.distinct.append(found[0])
            self.place.append(found[1])
            self.run.append(found[2].astype(np.int32))


def _blocks(docs: DataFrame, size: int) -> DataFrame:
    """Texts as token numbers: lower-case words and an end mark."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", size):
            data, offsets = flat(batch.column("text"))
            data = lower[data]
            starts, _, counts = words.spans(data, offsets)
            tokens = np.full(len(starts) + len(counts), END)
            tokens[ranges(np.cumsum(counts + 1) - counts - 1, counts)] = words.hashes(data, starts)
            known, number = np.unique(tokens, return_inverse=True)
            yield pa.RecordBatch.from_pylist([{
                "block": uuid.uuid4().int >> 65, "keys": batch.column("doc_id").to_pylist(),
                "learn": batch.column("learn").to_pylist(), "sizes": (counts + 1).tolist(),
                "words": _pack_rising(known), "tokens": _pack(number.astype(np.int32))}], schema=schema)
    schema = pa.schema([("block", pa.int64()), ("keys", pa.list_(pa.int64())), ("learn", pa.list_(pa.bool_())),
                        ("sizes", pa.list_(pa.int32())), ("words", pa.binary()), ("tokens", pa.binary())])
    return docs.mapInArrow(run, _BLOCKS)


def _counted(blocks: DataFrame, parts: int, order: int) -> DataFrame:
    """For each block, length and hash range how often the block's runs occur in
    all training texts. Each number ends in two bits: whether a text outside
    training has the run, and whether this block is the first that learns it.
    Rows without a block tell how many runs occur once, twice, ..., how many
    there are, and their occurrences."""
    shift = np.uint64(64 - parts.bit_length() + 1)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                runs = Runs(row, order)
                for length, (known, run) in enumerate(zip(runs.distinct, runs.run), 1):
                    times = np.bincount(run[runs.learnt], minlength=len(known))
                    wanted = np.bincount(run[~runs.learnt], minlength=len(known)) > 0
                    own = (known >> shift).astype(np.int64) if parts > 1 else np.zeros(len(known), np.int64)
                    cuts = np.append(np.flatnonzero(np.diff(own, prepend=-1)), len(known))
                    yield pa.record_batch({
                        "part": pa.array(own[cuts[:-1]].astype(np.int32)), "block": pa.array([row["block"]] * (len(cuts) - 1)),
                        "length": pa.array(np.full(len(cuts) - 1, length, np.int32)),
                        "runs": pa.array([_pack_rising(known[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
                        "times": pa.array([_pack((times * 2 + wanted)[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())})

    marks = [run_hashes(np.full(length, START), length)[0] for length in range(1, order + 1)]

    def count(group: pa.Table) -> pa.Table:
        length, blocks_ = group.column("length")[0].as_py(), group.column("block").to_pylist()
        known = [_unpack_rising(packed) for packed in group.column("runs").to_pylist()]
        times = np.concatenate([_unpack(packed, np.int64) for packed in group.column("times").to_pylist()])
        cuts = np.cumsum([len(k) for k in known])[:-1]
        known = np.concatenate(known)
        order_ = np.argsort(known, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(known[order_]) != 0))
        sizes = np.diff(np.append(first, len(order_)))
        total = np.add.reduceat(times[order_] >> 1, first)
        wanted = np.bitwise_or.reduceat(times[order_] & 1, first)
        learner = np.minimum.reduceat(np.where(times[order_] > 1, np.arange(len(order_)), len(order_)), first)
        answer = np.empty_like(times)
        answer[order_] = np.repeat(total * 4 + wanted * 2, sizes)
        answer[order_[learner[learner < len(order_)]]] += 1
        real = total[(total > 0) & (known[order_[first]] != marks[length - 1])]
        rare = np.bincount(real[real <= COMMON + 1], minlength=COMMON + 2)[1:]
        packed = [_pack(a) for a in np.split(answer, cuts)]
        return pa.table({
            "part": pa.array([group.column("part")[0].as_py()] * (len(packed) + 1), pa.int32()),
            "block": pa.array([*blocks_, None], pa.int64()), "length": pa.array([length] * (len(packed) + 1), pa.int32()),
            "times": pa.array([*packed, None], pa.binary()),
            "rare": pa.array([*[None] * len(packed), [*rare.tolist(), len(real), int(real.sum())]], pa.list_(pa.int64()))})
    asked = blocks.mapInArrow(ask, "part int, block long, length int, runs binary, times binary")
    return asked.groupBy("part", "length").applyInArrow(
        count, "part int, block long, length int, times binary, rare array<long>")


def discounts(times: list[int]) -> np.ndarray:
    """What a run seen 0, 1, 2, ... times gives up of its count, by Good and
    Turing: ``times`` tells how many runs occur once, twice, and so on. The last
    value holds for all higher counts. Where too few runs make an estimate
    useless, that of the count before is taken, and half a count for the first."""
    off = [0.0]
    for r, (now, more) in enumerate(zip(times, times[1:]), 1):
        amount = r - (r + 1) * more / now if now and more else 0.0
        off.append(amount if 0 < amount < r else off[-1] or 0.5)
    return np.array(off)


class Model:
    """Totals of the training texts: discounts by length of run, and the single tokens."""

    def __init__(self, rare: dict[int, list[int]], order: int):
        none = [0] * (COMMON + 3)
        self.off = [discounts(rare.get(length, none)[:COMMON + 1]) for length in range(1, order + 1)]
        self.distinct, self.tokens = rare.get(1, none)[COMMON + 1:]
        seen = np.array(rare.get(1, none)[:COMMON])
        free = seen @ self.off[0][1:] + (self.distinct - seen.sum()) * self.off[0][-1]
        self.unknown = free / self.tokens if self.tokens else 1.0

    def given_up(self, length: int, times: np.ndarray) -> np.ndarray:
        return self.off[length - 1][np.minimum(times, COMMON)]


def _scored(runs: Runs, block: int, answers: list[np.ndarray], model: Model) -> pa.Table:
    """A block's texts with their scores as far as known, the histories whose
    weights are still missing, and what the block's runs say about such weights."""
    times = [a >> 2 for a in answers]
    at = np.flatnonzero(runs.token)
    own = [t[r[at]] for t, r in zip(times, runs.run)]
    before = [np.full(len(at), model.tokens)] + [t[r[at - 1]] for t, r in zip(times, runs.run[:-1])]
    chance = np.full(len(at), model.unknown)
    missing = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for length, (count, history) in enumerate(zip(own, before), 1):
        seen = count > 0
        chance[seen] = (count[seen] - model.given_up(length, count[seen])) / history[seen]
        if length > 1:
            places = np.flatnonzero(~seen & (history > 0))
            missing.append((runs.text[at[places]], runs.distinct[length - 2][runs.run[length - 2][at[places] - 1]]))
    text, n = runs.text[at], len(runs.keys)
    base = np.log10((own[0] + RAISED) / (model.tokens + RAISED * (model.distinct + 1)))
    docs = pa.table({
        "kind": ["text"] * n, "block": pa.array([block] * n, pa.int64()), "text": pa.array(np.arange(n, dtype=np.int32)),
        "doc_id": pa.array(runs.keys, pa.int64()), "learn": pa.array(runs.learn), "n_tokens": pa.array(np.bincount(text, minlength=n)),
        "n_known": pa.array(np.bincount(text[own[0] > 0], minlength=n)),
        "base_score": pa.array(np.bincount(text, base, n)), "score": pa.array(np.bincount(text, np.log10(chance), n))})

    needed = np.stack([np.concatenate(column).astype(np.uint64) for column in zip(*missing)], axis=1)
    needed, repeated = np.unique(needed, axis=0, return_counts=True)
    asks = pa.table({"kind": ["missing"] * len(needed), "block": pa.array([block] * len(needed), pa.int64()),
                     "text": pa.array(needed[:, 0].astype(np.int32)), "history": pa.array(needed[:, 1].view(np.int64)),
                     "times": pa.array(repeated)})
    tables = [docs, asks]
    for length in range(2, len(times) + 1):
        place = runs.place[length - 1]
        history = runs.run[length - 2][place - 1]
        pick = np.flatnonzero((answers[length - 1] & 1 > 0) & runs.token[place])
        pick = pick[answers[length - 2][history[pick]] & 2 > 0]
        count, place, history = times[length - 1][pick], place[pick], history[pick]
        shorter = times[length - 2][runs.run[length - 2][place]]
        whole = times[length - 3][runs.run[length - 3][place - 1]] if length > 2 else model.tokens
        free = model.given_up(length, count) / times[length - 2][history]
        covered = (shorter - model.given_up(length - 1, shorter)) / whole
        some = np.unique(history)
        tables.append(pa.table({
            "kind": ["weight"] * len(some), "history": pa.array(runs.distinct[length - 2][some].view(np.int64)),
            "free": pa.array(np.bincount(history, free)[some]), "covered": pa.array(np.bincount(history, covered)[some])}))
    return pa.concat_tables(tables, promote_options="default")


def scores(df: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", order: int = ORDER,
           block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every text with its log10 probability: the key, learn (whether the model
    learnt from it), n_tokens (words and one end), n_known (those that training
    texts hold), train_tokens, base_score (by raised counts of single tokens)
    and score (by the backoff model with histories of ``order`` - 1 tokens).

    Words are runs of characters other than ASCII white space, A-Z in lower case.
    A NULL text is empty and has only its end; rows for which ``learn`` is NULL
    are learnt from, and repeated rows count each. If nothing is learnt, every
    token is the unknown one, with probability 1. No texts make no rows."""
    docs = df.select(F.col(f"`{key}`").cast("long").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
                     F.coalesce(learn, F.lit(True)).alias("learn"))
    blocks = stored(_blocks(docs, block_bytes), "token-blocks")
    answers = stored(_counted(blocks, 1 << (blocks.count() // 2).bit_length(), order), "run-counts")
    totals = (answers.where("block is null").select("length", F.posexplode("rare").alias("place", "n"))
              .groupBy("length", "place").agg(F.sum("n").alias("n")).orderBy("length", "place").collect())
    rare: dict[int, list[int]] = {}
    for row in totals:
        rare.setdefault(row.length, []).append(row.n)
    model = Model(rare, order)

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        row, parts = block.to_pylist()[0], found.sort_by([("length", "ascending"), ("part", "ascending")])
        lengths = parts.column("length").to_numpy()
        times = [np.concatenate([_unpack(packed, np.int64) for packed in parts.filter(pa.array(lengths == length)).column("times").to_pylist()])
                 for length in range(1, order + 1)]
        done = _scored(Runs(row, order), row["block"], times, model)
        return pa.table([done.column(f.name) if f.name in done.column_names else pa.nulls(len(done), f.type) for f in fields],
                        schema=fields)
    fields = pa.schema([("kind", pa.string()), ("block", pa.int64()), ("text", pa.int32()), ("doc_id", pa.int64()),
                        ("learn", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()),
                        ("score", pa.float64()), ("history", pa.int64()), ("times", pa.int64()), ("free", pa.float64()),
                        ("covered", pa.float64())])
    results = stored(blocks.groupBy("block").cogroup(answers.where("block is not null").groupBy("block"))
                     .applyInArrow(score, _RESULTS), "text-scores")

    weights = (results.where("kind = 'weight'").groupBy("history").agg(F.sum("free").alias("free"), F.sum("covered").alias("covered"))
               .select("history", F.log10(F.col("free") / (1 - F.col("covered"))).alias("weight")))
    backed_off = (results.where("kind = 'missing'").join(weights, "history").groupBy("block", "text")
                  .agg(F.sum(F.col("times") * F.col("weight")).alias("weight")))
    return (results.where("kind = 'text'").join(backed_off, ["block", "text"], "left")
            .select(F.col("doc_id").alias(key), "learn", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                    "base_score", (F.col("score") + F.coalesce("weight", F.lit(0.0))).alias("score")))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model that every tenth one is held out from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    found = scores(spark.read.parquet(f"{data_dir}/documents.parquet"), ~held_out)
    return found.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")
