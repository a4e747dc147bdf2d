"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the
folder of the other tables.  Null and empty texts, repeated rows and empty tables pass
through every stage, and columns of any name keep their values.  All stages but the last return documents.  ``run`` stores
every stage's result, so that lost work is redone from the last stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.llm import disclosure, mixing, packing, simhash, toxicity
from mostrador.llm.common import read_corpus
from mostrador.llm.queries import toxicity_model
from mostrador.operators.materialize import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str, limit: float = 0.3) -> DataFrame:
    """Keep documents whose toxicity is below ``limit``; empty ones are kept."""
    whole = docs.select(F.struct("*").alias("document"), "doc_id", "text")
    scored = toxicity.score_texts(whole, toxicity_model(spark, sf_dir))
    return scored.where(F.col("toxicity") < limit).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Where an id repeats, the text decides as well, and of fully equal rows one stays.
    """
    keyed = docs.withColumn("_row", F.struct("doc_id", F.xxhash64("doc_id", "text").alias("hash")))
    grouped = simhash.group_near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text"))
    chosen = grouped.select(F.col("component_id").alias("_row")).distinct()
    return keyed.join(chosen, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and words that reveal it, in all texts."""
    redacted = disclosure.redact(F.col("text"), F.col("spans"))
    found = disclosure.find_personal_data(docs).withColumn("text", redacted)
    return found.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources get their shares."""
    whole = docs.select(F.struct("*").alias("document"), "doc_id", "text", "source")
    mixed = mixing.sample_to_targets(whole)
    return mixed.select(F.explode(F.array_repeat("document", F.col("copies"))).alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents and their places in sequences of 2048."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"], with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name).df
    return docs
