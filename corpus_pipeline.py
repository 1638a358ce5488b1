"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir) and works on all documents it is given.
All but the last return the columns of ``documents``, so a stage can be run
alone on any table of that shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import language, near_copies, packing, repeats, tokens
from strata.llm.columns import bound_batches, stored


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: NULL texts and those without a letter.
    The others get the language found in their text, whatever they were labelled."""
    bound_batches(spark)
    model = language.trained(docs, "lang", "text", "doc_id")
    found = language.identify(docs, model)
    # Without a single labelled text nothing can be found; letters then decide alone.
    accepted = F.col("lang_pred") != language.UNKNOWN if model.languages else language.has_letter(F.col("row.text"))
    name = F.coalesce(F.when(F.col("lang_pred") != language.UNKNOWN, F.col("lang_pred")), "row.lang")
    return found.where(accepted).select(*[name.alias(c) if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-copies, that with the smallest key.
    Documents without a key stay."""
    found = near_copies.near_copies(docs)
    listed = stored(found.where("doc_id is not null").groupBy("doc_id")
                    .agg(F.count(F.lit(1)).alias("n_rows"), F.max(F.expr("doc_id != component_id")).alias("extra"))
                    .where("n_rows > 1 or extra"), "near-copies")
    kept = docs.join(listed, "doc_id", "left_anti").select(docs.columns)
    repeated = listed.where("n_rows > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    # Rows that share a key are told apart by their fingerprints.
    fingerprint = F.udf(lambda text: f"{near_copies.fingerprint((text or '').encode()):016x}")
    rows = (docs.join(repeated, "doc_id", "left_semi")
            .select("doc_id", fingerprint("text").alias("fingerprint"), F.struct(*docs.columns).alias("row"))
            .groupBy("doc_id", "fingerprint").agg(F.min_by("row", F.struct("row.text")).alias("row")))
    first = found.where("doc_id = component_id").select("doc_id", "fingerprint", "root").distinct()
    one = rows.join(first, ["doc_id", "fingerprint"]).groupBy("doc_id", "root").agg(F.min_by("row", "fingerprint").alias("row"))
    return kept.unionByName(one.select("row.*"))


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that stand in an earlier document, and documents of
    which nothing else is left; the others keep their texts as they are."""
    kept = repeats.without_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    new = {"doc_id": F.col("doc_id"), "text": F.col("kept_text"),
           "n_chars": F.length("kept_text").cast(docs.schema["n_chars"].dataType)}
    return kept.select(*[new.get(c, F.col(f"others.`{c}`")).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of what is left, in sequences of one length."""
    return packing.pack(docs, tokens.tokenizer_path())


STAGES = [
    ("language", keep_languages),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written once."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
