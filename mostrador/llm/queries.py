"""Runnable corpus jobs: each takes a session and the folder of the tables.

The jobs read ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url, html) and ``benchmark`` (text) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import byte_pairs, disclosure, language_model, mixing, packing, phrases, quality, resampling, sharding, simhash
from . import toxicity, urls
from .common import read_corpus


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is taken when sources weigh 3, 1 and 2 in turn and
    the mixture is half as large again as the corpus."""
    mixed = mixing.sample_to_targets(read_corpus(spark, folder).select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the text rules and come from a source that mostly passes them."""
    judged = quality.judge(read_corpus(spark, folder))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate"
    )


def interleaved_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and place of every document in 40 shards that match the corpus's sources."""
    dealt = sharding.interleave(read_corpus(spark, folder), shards=40)
    return dealt.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


# Which hosts and paths are known to be wanted or not: verdict, host, path.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep by their address."""
    return urls.judge_urls(read_corpus(spark, folder, "pages"), URL_RULES)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data or words that reveal it."""
    found = disclosure.find_personal_data(read_corpus(spark, folder).select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = list(disclosure.KINDS)
    entities = F.filter("spans", lambda s: s["rank"] < len(kinds))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(listed(entities), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack(read_corpus(spark, folder), os.environ["TOKENIZER_DIR"])


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    grouped = simhash.group_near_duplicates(read_corpus(spark, folder))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return grouped.select("doc_id", digits.alias("fingerprint"), "component_id")


def phrase_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every text's phrase fingerprint, and how like it is to an edited copy and to the next text."""
    return phrases.compare_with_next(read_corpus(spark, folder))


def remainder(key, parts: int):
    """The CRC-32 of an id's digits, modulo ``parts``: a lasting split of the documents."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % parts


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Model:
    """Trained on the labelled documents that are not held out for testing."""
    labels = read_corpus(spark, folder, "labels").where(remainder(F.col("doc_id"), 4) != 2)
    return toxicity.fit(read_corpus(spark, folder), labels)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to be labelled toxic."""
    scored = toxicity.score_texts(read_corpus(spark, folder).select("doc_id", "text"), toxicity_model(spark, folder))
    return scored.select(
        "doc_id",
        (remainder(F.col("doc_id"), 4) == 2).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"),
    )


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is to a language model trained on six sevenths of them."""
    held_out = remainder(F.col("doc_id"), 7) == 2
    documents = read_corpus(spark, folder).withColumn("train", ~held_out)
    return language_model.score_texts(documents).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, with digests of the tokens and of the text they stand for."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = byte_pairs.decode(byte_pairs.encode(read_corpus(spark, folder), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("content", 256).alias("decoded_sha256"),
    )


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the tenth of the documents that is drawn by it."""
    return resampling.resample(read_corpus(spark, folder), read_corpus(spark, folder, "benchmark"))
