"""Drop documents by rules on their text and by how their host does on those rules.

Each document is tested on its own first.  Failures are then counted per host and
the failure rate is shrunk towards the rate of all hosts with a beta prior fitted
to them, so that a host with a handful of documents is judged by the corpus and a
large one by itself.  Hosts whose shrunken rate stands far above that prior lose all
documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.materialize import materialize
from .common import GAP, let, words_of

WINDOW = 8
SYMBOLS = r"[#*$%&|<>]"


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of eight words that the text has twice or more.

    Most texts repeat no window, which a distinct count shows; only the others
    have their windows sorted to find which ones repeat.
    """

    def covered(keys: Column) -> Column:
        placed = F.array_sort(F.transform(keys, lambda key, at: F.struct(key.alias("key"), at.alias("at"))))
        return let(placed, lambda sorted_: let(_repeated_starts(sorted_), _reach))

    def count(keys: Column) -> Column:
        return F.when(F.size(F.array_distinct(keys)) < F.size(keys), covered(keys)).otherwise(F.lit(0))

    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    return F.when(F.size(words) > WINDOW, let(windows, count)).otherwise(F.lit(0))


def _repeated_starts(placed: Column) -> Column:
    """Where windows start that have an equal neighbour in the order of their keys."""

    def twice(window: Column, i: Column) -> Column:
        before = F.get(placed, i - 1)["key"]
        after = F.get(placed, i + 1)["key"]
        return F.coalesce(window["key"] == before, F.lit(False)) | F.coalesce(window["key"] == after, F.lit(False))

    return F.array_sort(F.transform(F.filter(placed, twice), lambda window: window["at"]))


def _reach(starts: Column) -> Column:
    """Words covered by windows at these ascending starts: each adds what the one before does not reach."""
    added = F.transform(
        starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(at - F.get(starts, i - 1), F.lit(WINDOW)))
    )
    return F.aggregate(added, F.lit(0), lambda total, n: total + n)


def measure(documents: DataFrame) -> DataFrame:
    """Add the counts that the rules use to every document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        documents.withColumn("_words", words_of(F.col("text")))
        .withColumn("_lines", lines)
        .withColumn("n_words", F.size("_words").cast("bigint"))
        .withColumn("word_chars", F.length(F.regexp_replace(text, GAP, "")).cast("bigint"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"))
        .withColumn("n_lines", F.size("_lines").cast("bigint"))
        .withColumn("line_chars", F.length(F.array_join("_lines", "")).cast("bigint"))
        .withColumn("dup_line_chars", F.col("line_chars") - F.length(F.array_join(F.array_distinct("_lines"), "")))
        .withColumn("n_repeat_words", repeated_words(F.col("_words")).cast("bigint"))
        .drop("_words", "_lines")
    )


def upper_limit(rate: float, weight: float, tail: float) -> float:
    """The rate that a beta distribution of this mean and weight exceeds with chance ``tail``."""
    a, b = rate * weight, (1 - rate) * weight
    scale = math.lgamma(weight) - math.lgamma(a) - math.lgamma(b)
    step, above, at = 0.005, 0.0, 40.0
    # Over the log odds the density has no poles, so even steps from the top will do.
    while above < tail and at > -40.0:
        above += step * math.exp(scale - a * math.log1p(math.exp(-at)) - b * math.log1p(math.exp(at)))
        at -= step
    return 1 / (1 + math.exp(-at))


def host_verdicts(judged: DataFrame, host: str, failed: str, tail: float) -> DataFrame:
    """One row per host: its documents, failures, shrunken failure rate and verdict.

    The prior is a beta distribution with the mean and the spread, by moments, of the
    hosts that are not rejected; rejected ones would widen it until they fit in.  The
    search starts from the median host and a narrow prior, and ends when the same
    number of hosts is rejected again.

    The prior weighs between 2 and 100 documents and its mean counts as 2 % at least
    for the limit, so that a large host is not rejected for being slightly worse.
    """
    counts = judged.groupBy(host).agg(
        F.count("*").alias("host_docs"), F.sum(F.col(failed).cast("bigint")).alias("host_failed")
    )
    # Stored, so that Spark knows the size before it picks a join.
    hosts = materialize(counts, "quality_hosts").df
    raw = F.col("host_failed") / F.col("host_docs")
    shrunken = lambda rate, weight: (F.col("host_failed") + weight * rate) / (F.col("host_docs") + weight)
    totals = hosts.agg(F.sum("host_failed").alias("failed"), F.sum("host_docs").alias("docs")).first()
    overall = totals["failed"] / totals["docs"] if totals["docs"] else 0.0
    rate = hosts.agg(F.percentile_approx(shrunken(overall, 2.0), 0.5)).first()[0] or 0.0
    weight, rejected = 100.0, None
    for _ in range(20):
        limit = upper_limit(min(0.98, max(0.02, rate)), weight, tail)
        verdict = shrunken(rate, weight) > limit
        fit = hosts.agg(
            F.count_if(verdict).alias("rejected"),
            F.sum(F.when(~verdict, F.col("host_failed"))).alias("failed"),
            F.sum(F.when(~verdict, F.col("host_docs"))).alias("docs"),
            F.var_pop(F.when(~verdict, raw)).alias("variance"),
            F.avg(F.when(~verdict, 1 / F.col("host_docs"))).alias("noise"),
        ).first()
        if fit["rejected"] == rejected or not fit["docs"]:
            break
        rejected, rate = fit["rejected"], fit["failed"] / fit["docs"]
        binomial = rate * (1 - rate)
        between = fit["variance"] - binomial * fit["noise"]
        weight = min(100.0, max(2.0, binomial / between - 1)) if between > 0 else 100.0
    return hosts.withColumn("host_rate", shrunken(rate, weight)).withColumn("host_rejected", F.col("host_rate") > limit)


def judge(documents: DataFrame, host: str = "source", tail: float = 0.001) -> DataFrame:
    """Return doc_id, the host, the counts, base_failed, failed, host_rate and kept per document.

    ``base_failed`` marks documents with fewer than 20 words, or with more than 30 % of
    their words in repeated windows.  ``failed`` adds those with more than one symbol
    for ten words, and those where over 30 % of the lines, with over 20 % of the
    characters, repeat earlier lines.  A document is kept if it has not failed and its
    host's shrunken failure rate is not above the limit that the prior passes with chance
    ``tail``.

    Null and blank texts have no words and fail.  Documents without a host are
    judged as one host.  Repeated rows each count.  An empty table gives no rows.
    """
    counts = measure(documents.select("doc_id", F.col(host).alias("host"), "text")).drop("text")
    short_or_repeated = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    symbols = 10 * F.col("n_symbols") > F.col("n_words")
    lines = (10 * F.col("n_dup_lines") > 3 * F.col("n_lines")) & (5 * F.col("dup_line_chars") > F.col("line_chars"))
    ruled = counts.withColumn("base_failed", short_or_repeated).withColumn("failed", F.col("base_failed") | symbols | lines)
    judged = materialize(ruled, "quality_counts").df
    hosts = host_verdicts(judged, "host", "failed", tail)
    verdicts = hosts.select(F.col("host").alias("_host"), "host_rate", "host_rejected")
    return (
        judged.join(verdicts, F.col("host").eqNullSafe(F.col("_host")), "left")
        .withColumn("kept", ~F.col("failed") & ~F.col("host_rejected"))
        .drop("_host", "host_rejected")
    )
