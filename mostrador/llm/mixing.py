"""Draw a corpus whose sources have chosen shares, by Pareto order sampling.

A source that should appear more than once over is first taken whole as often as
it fits.  What is left of its target is drawn without replacement: documents are
ranked by their random odds over their inclusion odds, and taken in that order
until the target is met.  Longer documents have higher inclusion odds: the odds grow with
the square root of the length, so a mixture keeps more long contexts than a plain draw.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.materialize import materialize
from .common import WORD, running_total, slices_for, uniform

STRATUM = ["no_source", "source_name"]


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Targets per source from a table with one row per source.

    Sources in code-point order, the null source last, weigh ``weights`` in turn.
    They share ``share`` times the total size; no target passes ``most`` times its
    source's size, and what that cuts off goes to the others by weight.

    The final targets are ``min(most * size, level * weight)`` for one level.
    Going through the sources by the level at which each is full, the level is
    right once the sources that are not yet full can hold the rest.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(*STRATUM)
    by_full = Window.orderBy("full_at", *STRATUM)
    held = F.coalesce(F.sum("cap").over(by_full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_full.rowsBetween(0, Window.unboundedFollowing))
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sizes.withColumn("weight", F.element_at(turn, (F.row_number().over(by_name) - 1) % len(weights) + 1))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) * share - held) / open_weight)
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"])
        .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
        .select(*STRATUM, "source_size", "mean_size", "target")
    )


def _with_priority(sized: DataFrame) -> DataFrame:
    """Add ``priority``, between 0 and 1: documents with low ones are taken first.

    It rises with the random odds over the inclusion odds.  What all inclusion odds of a source
    have in common does not change the order, so the target alone sets their level.
    """
    odds = F.sqrt((F.col("size") + 1) / (F.col("mean_size") + 1))
    return sized.withColumn("priority", F.col("draw") / (F.col("draw") + odds * (1 - F.col("draw"))))


def _sized(documents: DataFrame, seed: int) -> DataFrame:
    """What the draw needs, beside the documents' own columns, which stay apart in ``document``."""
    return documents.select(
        F.struct("*").alias("document"),
        "doc_id",
        F.col("source").isNull().alias("no_source"),
        F.coalesce("source", F.lit("")).alias("source_name"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        uniform(F.lit(seed), "doc_id", F.coalesce("text", F.lit(""))).alias("draw"),
    )


def source_cuts(sizes: DataFrame, rows: int, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """One row per source: its size and target, how many whole copies every
    document gets, and the highest priority that gets one more."""
    per_source = sizes.groupBy(*STRATUM).agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size"))
    targets = source_targets(per_source, weights, share, most)
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    plan = materialize(targets.withColumn("whole", F.floor(times).cast("int")), "mixing_targets").df
    drawn = _with_priority(sizes.join(plan, STRATUM))
    ranked = running_total(drawn, STRATUM, "priority", ["doc_id"], "size", "ahead", slices_for(rows))
    left = F.col("target") - F.col("whole") * F.col("source_size")
    cuts = (
        ranked.where((left > 0) & (F.col("ahead") + F.col("size") / 2 <= left))
        .groupBy(*STRATUM)
        .agg(F.max("priority").alias("cut"))
    )
    return plan.join(cuts, STRATUM, "left")


def sample_to_targets(
    documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 29
) -> DataFrame:
    """Add size, source_size, target, copies and taken to every document.

    ``size`` counts words, ``copies`` says how often the mixture has the document,
    and ``taken`` is their product.  The words taken from a source differ from its
    target by at most half the document at the cut.  Copies never exceed ``most``
    rounded up.  The draw depends only on the seed, the id and the text, so
    reruns agree.

    Texts are never shuffled: the cuts come from a table of sizes, and the table
    of cuts, one row per source, is stored, so that Spark knows its size and
    broadcasts it only if it is small.

    Null texts have size 0.  Null sources form one source.  Rows with equal id and
    text are drawn together.  An empty table stays empty.  Other columns are kept;
    names that clash with the added ones are replaced.
    """
    added = ["size", "source_size", "target", "copies", "taken"]
    kept = documents.drop(*added)
    sizes = materialize(_sized(kept, seed).select("doc_id", *STRATUM, "size", "draw"), "mixing_sizes")
    cuts = materialize(source_cuts(sizes.df, sizes.rows, weights, share, most), "mixing_cuts").df
    again = F.coalesce(F.col("priority") <= F.col("cut"), F.lit(False))
    return (
        _with_priority(_sized(kept, seed).join(cuts, STRATUM))
        .withColumn("copies", F.col("whole") + again.cast("int"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select("document.*", *added)
    )
