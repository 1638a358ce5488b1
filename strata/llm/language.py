"""Language of texts by prediction by partial matching.

For each language a tree of byte contexts of up to three bytes is counted on a
sample of labelled texts. A byte costs what its longest known context says;
where that context never saw it, an escape is paid and the next shorter
context is asked, down to all bytes being alike. Statistics are frozen after
training, so the cost of every byte after every context is worked out once and
whole texts are scored by table look-ups. The language with the shortest code
wins."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.columns import flat, slices

#: About how many labelled texts of each language are learned from.
SAMPLE = 1500
ORDER = 3
UNKNOWN = "und"
_SLICE = 1 << 19


@dataclass
class Model:
    """Costs in bits: of each symbol (a byte seen in training, or 0 for all
    others) after each context, for each language."""
    languages: list[str]
    symbols: np.ndarray         # of each byte
    context: np.ndarray         # row of ``costs`` for three symbols
    costs: np.ndarray           # [context, symbol, language]


def grams(df: DataFrame, language: str, text: str) -> DataFrame:
    """How often each run of four bytes occurs in each language's texts. A text
    starts after three spaces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE):
            names = batch.column("language").dictionary_encode()
            data, offsets = flat(batch.column("text"))
            for k, name in enumerate(names.dictionary.to_pylist()):
                own = np.flatnonzero(names.indices.to_numpy() == k)
                data_k = np.concatenate([np.append(np.full(ORDER, 0x20, np.uint8), data[offsets[i]:offsets[i + 1]])
                                         for i in own]).astype(np.int64)
                four = data_k[:-3] << 24 | data_k[1:-2] << 16 | data_k[2:-1] << 8 | data_k[3:]
                gram, n = np.unique(four, return_counts=True)
                yield pa.record_batch({"language": pa.array([name] * len(gram)), "gram": pa.array(gram), "n": pa.array(n)})
    counted = (df.select(F.col(language).alias("language"), F.col(text).alias("text"))
               .mapInArrow(run, "language string, gram long, n long"))
    return counted.groupBy("language", "gram").agg(F.sum("n").alias("n"))


def fit(gram: np.ndarray, language: np.ndarray, n: np.ndarray, languages: list[str]) -> Model:
    """A model from counts of four-byte runs."""
    if not languages:
        return Model([], np.zeros(256, np.int64), np.zeros(1, np.int64), np.zeros((1, 1, 0), np.float32))
    four = np.stack([gram >> 24 & 255, gram >> 16 & 255, gram >> 8 & 255, gram & 255]).astype(np.int64)
    symbols = np.zeros(256, np.int64)
    seen = np.unique(four[3])
    symbols[seen] = np.arange(1, len(seen) + 1)
    size = len(seen) + 1
    four = symbols[four]
    # Order 0 upwards: costs[c, s, l] of symbol s after the context c of that order.
    costs = np.full((1, size, len(languages)), np.log2(size))
    below = np.zeros(1, np.int64)                   # row of the shorter context, for each context
    for order in range(ORDER + 1):
        key = np.zeros(len(gram), np.int64)
        for k in range(ORDER - order, ORDER):
            key = key * size + four[k]
        contexts, row = np.unique(key, return_inverse=True)
        if order:
            shorter = contexts % size ** (order - 1)
            below = rows_of[shorter]
        counts = np.zeros((len(contexts), size, len(languages)))
        np.add.at(counts, (row, four[3], language), n)
        total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0)
            own = -np.log2(counts / (total + kinds))
        costs = np.where(counts > 0, own, escape + costs[below])
        # Contexts never seen at this order keep the row of their longest known end.
        rows_of = np.full(size ** order, -1, np.int64)
        rows_of[contexts] = np.arange(len(contexts))
        if order:
            unseen = np.flatnonzero(rows_of < 0)
            known, short = np.unique(earlier[unseen % size ** (order - 1)], return_inverse=True)
            rows_of[unseen] = len(contexts) + short
            costs = np.concatenate([costs, last[known]])
        earlier, last = rows_of, costs
    return Model(languages, symbols, rows_of.astype(np.int32), costs.astype(np.float32))


def score(model: Model, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Best language of each text, and how sure that is: from 0 to 1, the share
    of the best among all languages by mean code length, weighted by length."""
    data, offsets = flat(column)
    n = np.diff(offsets)
    bits = np.zeros((len(n), len(model.languages)))
    if len(data):
        size = np.int64(model.costs.shape[1])
        s = model.symbols[data]
        space = model.symbols[0x20]
        one, two, three = (np.concatenate([np.full(k, space), s[:-k]])[:len(s)] for k in (1, 2, 3))
        begin = offsets[:-1][n > 0]
        for k, column_k in ((1, one), (2, two), (3, three)):
            for j in range(k):
                at = begin + j
                column_k[at[at < len(s)]] = space     # what stands before a text's start
        code = model.context[(three * size + two) * size + one]
        each = model.costs.reshape(-1, len(model.languages))[code.astype(np.int64) * size + s]
        bits[n > 0] = np.add.reduceat(each, begin, axis=0, dtype=np.float64)
    best = bits.argmin(1)
    gap = np.minimum(bits - bits.min(1, keepdims=True), 1000)
    return best, 1 / np.exp2(-gap).sum(1)


def trained(df: DataFrame, language: str, text: str, key: str, sample: int = SAMPLE) -> Model:
    """Learn from about ``sample`` texts of each language, chosen by a hash of
    the key; rows without a language or text are left out."""
    rows = df.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(language).count().collect()}
    if not counts:
        return fit(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), [])
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, sample / n))])
    draw = F.pmod(F.xxhash64(key), F.lit(1 << 20)) / F.lit(float(1 << 20))
    found = grams(rows.where(draw < share[F.col(language)]), language, text).toPandas()
    languages = sorted(found.language.unique())
    return fit(found.gram.to_numpy(), found.language.map(languages.index).to_numpy(np.int64), found.n.to_numpy(), languages)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``row`` (all columns as given), ``lang_pred`` and ``score`` (0 to 1) of
    each text; ``und`` with score 0 if it is NULL or has no letter, or nothing
    was learned. Only the text decides."""
    shared, place = df.sparkSession.sparkContext.broadcast(model), df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for whole in batches:
            texts = whole.column("row").field(place)
            for batch in slices([pa.record_batch([*whole.columns, texts], ["row", "letters", "text"])], "text", _SLICE):
                letters = batch.column("letters").to_numpy(zero_copy_only=False)
                if len(names) == 1:
                    best, sure = np.zeros(len(letters), int), np.zeros(len(letters))
                    letters = np.zeros(len(letters), bool)
                else:
                    best, sure = score(shared.value, batch.column("text"))
                yield pa.record_batch({"row": batch.column("row"),
                                       "lang_pred": pa.array(np.where(letters, names[best], UNKNOWN), pa.string()),
                                       "score": pa.array(np.where(letters, sure, 0.0))})
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), has_letter(F.col(f"`{text}`")).alias("letters"))
    schema = T.StructType([T.StructField("row", rows.schema["row"].dataType), T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(run, schema)


def held_out(key: str) -> Column:
    """A third of the documents, which a model never learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, by a model that learned from two thirds of
    the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = trained(docs.where(~held_out("doc_id")), "lang", "text", "doc_id")
    return (identify(docs.select("doc_id", "text"), model)
            .select("row.doc_id", held_out("row.doc_id").alias("held_out"), "lang_pred", "score"))
