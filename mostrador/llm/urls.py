"""Judge page addresses by rules and by the templates their paths follow.

The paths of a host form a tree.  Branches that are built alike, such as one for every
language or every user, are merged into a wildcard, and a template is rejected when its
labelled pages, smoothed by the corpus, are almost all bad.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.materialize import materialize

Rule = tuple[str, str, str]  # verdict, host, path
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; null if none does."""
    fitting = None
    for verdict, name, start in sorted(rules, key=lambda rule: -len(rule[1] + rule[2])):
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(start))
        chosen = F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))
        fitting = F.when(fits, chosen) if fitting is None else fitting.when(fits, chosen)
    return F.lit(None).cast("struct<rule:string,verdict:string>") if fitting is None else fitting


def template_tree(paths: DataFrame, likeness: float) -> DataFrame:
    """Add ``template`` to a stored table of distinct hosts and segments, with pages, labelled and bad.

    Every branch is compared with all branches of its parent taken together: which
    segments follow it, in which shares, and, if it has labelled pages, which share of
    them is bad.  Where both agree to ``likeness`` the branch joins the others in ``?``, a
    name that no path can hold; it keeps its own name otherwise.  Only shares count, so a
    site that grows evenly keeps its templates.  Paths are read to their end.
    """
    # A branch is known by the hash of the path that leads to it.
    trail = F.aggregate(
        "segments",
        F.array(F.lit(0).cast("bigint")),
        lambda done, s: F.array_append(done, F.xxhash64(F.element_at(done, -1), s)),
    )
    steps = F.transform(
        "segments",
        lambda s, i: F.struct(
            i.alias("level"),
            F.get("trail", i).alias("parent"),
            F.get("trail", i + 1).alias("branch"),
            s.alias("segment"),
            F.coalesce(F.get("segments", i + 1), F.lit("")).alias("next"),
        ),
    )
    counts = ("pages", "labelled", "bad")
    walked = paths.withColumn("trail", trail).select("host", "segments", *counts, F.explode(steps).alias("step"))
    walked = walked.select("host", "segments", *counts, "step.*")
    node = ["host", "parent", "branch"]
    follow = materialize(walked.groupBy(*node, "next").agg(*[F.sum(c).alias(c) for c in counts]), "url_branches").df
    branches = follow.groupBy(*node).agg(*[F.sum(c).alias(c) for c in counts])
    parents = follow.groupBy("host", "parent").agg(*[F.sum(c).alias(f"all_{c}") for c in counts])
    usual = follow.groupBy("host", "parent", "next").agg(F.sum("pages").alias("usual"))
    shared = F.least(F.col("here") / F.col("pages"), F.col("usual") / F.col("all_pages"))
    alike = (
        follow.select(*node, "next", F.col("pages").alias("here"))
        .join(usual, ["host", "parent", "next"])
        .join(branches, node)
        .join(parents, ["host", "parent"])
        .groupBy(*node)
        .agg(
            F.sum(shared).alias("built"),
            F.first(F.abs(F.try_divide("bad", "labelled") - F.try_divide("all_bad", "all_labelled"))).alias("apart"),
        )
        .select(*node, ((F.col("built") >= likeness) & (F.coalesce("apart", F.lit(0.0)) <= 1 - likeness)).alias("alike"))
    )
    name = F.when(F.col("alike"), "?").otherwise(F.col("segment"))
    named = (
        walked.join(alike, node)
        .groupBy("host", "segments")
        .agg(F.array_sort(F.collect_list(F.struct("level", name.alias("name")))).alias("names"))
        .select("host", "segments", F.array_join(F.transform("names", lambda n: n["name"]), "/").alias("template"))
    )
    return paths.join(named, ["host", "segments"], "left").withColumn("template", F.coalesce("template", F.lit("")))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    likeness: float = 0.8,
    prior_pages: float = 5.0,
    reject_purity: float = 0.8,
) -> DataFrame:
    """Return page_id, host, path, rule, template, purity and verdict for every page.

    ``rules`` decide the pages they fit and label them for the tree, which decides
    the rest.  A template's purity is the share of bad pages among its labelled
    ones, with ``prior_pages`` pages added at the corpus's share.  A template is
    rejected only if at least half of its pages are labelled: rules that name bad
    paths alone say nothing about their neighbours.

    A null address, or one without ``://``, has an empty host and path and is judged
    like any other; long paths are read whole.  Repeated rows each count and each get a row; other columns are
    ignored; an empty table gives no rows.
    """
    url = F.coalesce("url", F.lit(""))
    # Numbers and long mixed codes name single pages, not kinds of page.
    shaped = F.transform(
        F.filter(F.split(F.col("path"), "/"), lambda s: s != ""), lambda s: F.when(s.rlike(r"[0-9]|^.{40,}$"), "*").otherwise(s)
    )
    read = (
        pages.select("page_id", url.alias("url"))
        .withColumn("host", F.translate(F.regexp_extract("url", ADDRESS, 1), UPPER, LOWER))
        .withColumn("path", F.regexp_extract("url", ADDRESS, 2))
        .withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
        .select("page_id", "host", "path", "fit.rule", F.col("fit.verdict").alias("ruled"), shaped.alias("segments"))
    )
    read = materialize(read, "urls").df
    counts = read.groupBy("host", "segments").agg(
        F.count("*").alias("pages"), F.count("ruled").alias("labelled"), F.count_if(F.col("ruled") == "block").alias("bad")
    )
    tree = materialize(template_tree(materialize(counts, "url_paths").df, likeness), "url_tree").df
    corpus = tree.agg(F.sum("bad").alias("bad"), F.sum("labelled").alias("labelled")).first()
    overall = corpus["bad"] / corpus["labelled"] if corpus["labelled"] else 0.0
    purity = (F.col("bad") + prior_pages * overall) / (F.col("labelled") + prior_pages)
    templates = (
        tree.groupBy("host", "template")
        .agg(*[F.sum(c).alias(c) for c in ("pages", "labelled", "bad")])
        .select("host", "template", purity.alias("purity"), (2 * F.col("labelled") >= F.col("pages")).alias("known"))
    )
    judged = tree.select("host", "segments", "template").join(templates, ["host", "template"])
    judged = materialize(judged, "url_templates").df
    rejected = F.col("known") & (F.col("purity") >= reject_purity)
    return read.join(judged, ["host", "segments"]).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("ruled", F.when(rejected, "block").otherwise("allow")).alias("verdict"),
        "template",
        "purity",
    )
