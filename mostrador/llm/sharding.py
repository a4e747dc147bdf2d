"""Deal documents into shards that all have the corpus's mixture of sources.

Proportional stratified interleaving: each source is shuffled by a seeded hash,
a row's rank in its source becomes a fraction between 0 and 1, and all rows are
sorted by that fraction.  Any stretch of the sorted order then holds every source
in proportion, so cutting it into equal stretches gives shards that match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.materialize import materialize
from .common import running_total, slices_for, uniform


def interleave(documents: DataFrame, shards: int, seed: int = 17, row_overhead: int = 16) -> DataFrame:
    """Return doc_id, source, size, text_crc32, shard and slot for every row.

    ``shard`` runs from 0 to ``shards - 1``; shard row counts differ by at most
    one.  ``slot`` is the place in the shard, gapless from 0.  ``size`` is the
    text's UTF-8 bytes plus ``row_overhead``.

    A null text counts as empty, null sources form one source of their own, and
    null or repeated ids are allowed: every input row gets one output row, and
    fully equal rows take neighbouring places.  An empty table gives no rows.
    Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = materialize(
        documents.select(
            "doc_id",
            F.col("source").isNull().alias("no_source"),
            F.coalesce("source", F.lit("")).alias("source_name"),
            (F.octet_length(text) + row_overhead).cast("bigint").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            uniform(F.lit(seed), "doc_id", text).alias("shuffled"),
            F.lit(1).cast("bigint").alias("one"),
        ),
        "shard_rows",
    )
    slices, stratum, ties = slices_for(rows.rows), ["no_source", "source_name"], ["doc_id", "text_crc32"]
    per_source = rows.df.groupBy(*stratum).agg(F.count("*").alias("source_rows"))
    ranked = (
        running_total(rows.df, stratum, "shuffled", ties, "one", "rank", slices)
        .join(per_source, stratum)
        .withColumn("fraction", (F.col("rank") + 0.5) / F.col("source_rows"))
    )
    ordered = running_total(
        materialize(ranked, "shard_order").df, [], "fraction", ["shuffled", *stratum, *ties], "one", "place", slices
    )
    total = F.lit(max(rows.rows, 1)).cast("bigint")
    shard = F.expr(f"place * {shards} div {max(rows.rows, 1)}")
    first = F.ceil(F.col("shard") * total / F.lit(shards))
    return ordered.withColumn("shard", shard).select(
        "doc_id",
        F.when(~F.col("no_source"), F.col("source_name")).alias("source"),
        "size",
        "text_crc32",
        F.col("shard").cast("int").alias("shard"),
        (F.col("place") - first).cast("bigint").alias("slot"),
    )
