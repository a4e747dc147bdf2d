"""Find personal data in texts, and the words around it that would give it away.

Emails, IP addresses, card numbers and phone numbers are found by pattern.  A word
can reveal such an entity even when the entity itself is masked, because the two
keep appearing in the same texts.  How much a word reveals is measured in information: the
pointwise mutual information of word and entity over the corpus, as a share of the
information the entity itself carries.  Words above one threshold are replaced by a
general term, words above a second one are removed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.materialize import materialize
from .common import let

# Each kind's pattern.  Possessive repeats and the look-behind keep the search linear
# on long runs; they find the same leftmost matches as the plain patterns would.
KINDS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold before it is worth searching for the kind.
HINTS = {
    "email": lambda text: F.contains(text, F.lit("@")),
    "ip": lambda text: text.rlike(r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]"),
    "card": lambda text: text.rlike(r"[0-9](?:[\x20-]?[0-9]){11}"),
    "phone": lambda text: F.contains(text, F.lit("+")),
}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
SPAN = "struct<start:int,rank:int,kind:string,end:int,found:string>"
NO_SPANS = f"cast(array() as array<{SPAN}>)"


def located(text: Column, pattern: Column, rank: int, kind: Column) -> Column:
    """Spans of all matches, in code points: a match starts after the text between
    the matches before it and those matches themselves."""

    def walk(pair: Column) -> Column:
        steps = F.arrays_zip(pair["between"], pair["found"])
        first = F.struct(F.lit(0).alias("at"), F.expr(NO_SPANS).alias("spans"))

        def step(done: Column, x: Column) -> Column:
            start = done["at"] + F.length(x["between"])
            end = start + F.length(x["found"])
            span = F.struct(
                start.alias("start"), F.lit(rank).alias("rank"), kind.alias("kind"), end.alias("end"), x["found"].alias("found")
            )
            return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

        return F.aggregate(F.slice(steps, 1, F.size(pair["found"])), first, step, lambda done: done["spans"])

    return let(
        F.struct(
            F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found")
        ),
        walk,
    )


def _luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled, and the others sum to a multiple of ten."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(F.try_to_number(d, F.lit("9")).cast("int"), F.lit(0)))
    parts = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(parts, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def entity_spans(text: Column) -> Column:
    """All valid emails, IP addresses, cards and phone numbers by start, then kind."""

    def of_kind(rank: int, kind: str) -> Column:
        found = located(text, F.lit(KINDS[kind]), rank, F.lit(kind))
        return F.when(HINTS[kind](text), F.filter(found, lambda span: _valid(kind, span["found"]))).otherwise(F.expr(NO_SPANS))

    return F.array_sort(F.concat(*[of_kind(rank, kind) for rank, kind in enumerate(KINDS)]))


def mark_different_texts(mentions: DataFrame, bands: int = 6, hashes: int = 3) -> DataFrame:
    """(entity, text, different): the texts of every entity that occurs in two different ones or more.

    Texts count as copies of each other if they agree in one of ``bands`` groups of ``hashes``
    min-hashes over runs of five words: 99 of 100 pairs that share 0.8 of their runs do, and
    one of 20 that share 0.2.  ``different`` is true for one text of each set of copies.
    """
    words = F.split("text", r"\s+")
    runs = lambda w: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - 5, F.lit(0))), lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(5)])
    )
    smallest = lambda found, n: F.array_min(F.transform(found, lambda h: F.xxhash64(h, F.lit(n))))
    least = lambda found: F.array(*[F.xxhash64(*[smallest(found, hashes * b + n) for n in range(hashes)]) for b in range(bands)])
    found = mentions.select(
        F.xxhash64("text").alias("_text"),
        F.array_distinct(F.transform("spans", lambda s: s["found"])).alias("entities"),
        let(let(words, runs), least).alias("least"),
    )
    found = materialize(found.select(F.explode("entities").alias("entity"), "_text", "least"), "entity_texts").df
    chosen = found
    for n in range(bands):
        one = F.min(F.struct("_text", "least")).alias("one")
        chosen = chosen.groupBy("entity", F.get("least", F.lit(n)).alias("_least")).agg(one).select("entity", "one.*")
    several = chosen.groupBy("entity").count().where("count > 1").select("entity")
    chosen = chosen.select("entity", "_text", F.lit(True).alias("different"))
    return (
        found.join(several, "entity", "left_semi")
        .join(chosen, ["entity", "_text"], "left")
        .select("entity", "_text", F.coalesce("different", F.lit(False)).alias("different"))
    )


def revealing_words(documents: DataFrame, mentions: DataFrame, generalise: float, remove: float, chance: float) -> DataFrame:
    """(entity, word, kind) for words that disclose too much about an entity.

    ``mentions`` has the distinct texts with their spans.  A word counts for an entity
    wherever it stands in the same text, once per text; copies and near copies are one
    observation.  A word reveals an entity only if meeting it so often in the entity's
    texts has a probability of at most ``chance``, over all words tried, for a word that
    is spread evenly over the corpus.  One text in common is never evidence.
    """
    letters = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), F.lit(0)))
    marked = materialize(mark_different_texts(mentions), "entity_copies").df
    texts = mentions.withColumn("_text", F.xxhash64("text")).select("_text", F.length("text").alias("length"), letters.alias("words"))
    near = marked.join(texts, "_text")
    sizes = near.where("different").groupBy("entity").agg(F.sum("length").alias("entity_length"))
    pairs = (
        near.select("entity", "different", F.explode("words").alias("word"))
        .groupBy("entity", "word")
        .agg(F.count("*").alias("n_texts"), F.count_if("different").alias("n_both"))
    )
    tried = materialize(pairs, "entity_words")
    pairs = tried.df.where("n_both > 1").join(sizes, "entity")
    corpus = documents.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("_text", F.xxhash64("text"))
    # Stored, so that Spark knows its size: usually far smaller than the documents.
    repeated = corpus.groupBy("_text").agg(F.count("*").alias("copies"), F.max(F.length("text")).alias("length"))
    repeated = materialize(repeated.where("copies > 1"), "repeated_texts").df
    # The copies of a text share one observation.
    spread = (
        corpus.join(repeated.select("_text", "copies"), "_text", "left")
        .select(F.explode(letters).alias("word"), (1 / F.coalesce("copies", F.lit(1))).alias("part"))
        .groupBy("word")
        .agg(F.round(F.sum("part")).alias("n_corpus"))
    )
    surplus = repeated.agg(F.sum((F.col("copies") - 1) * F.col("length"))).first()[0] or 0
    total = float(max((corpus.agg(F.sum(F.length("text"))).first()[0] or 0) - surplus, 1))
    # The share of the corpus that an entity's texts make up, and of a word's texts that hold the entity.
    share = F.least(F.col("entity_length") / total, F.lit(0.999))
    n_word = F.greatest(F.col("n_corpus") - F.col("n_texts"), F.lit(0)) + F.col("n_both")
    told = F.col("n_both") / F.col("n_word")
    disclosed = F.log(told / F.col("share")) / -F.log("share")
    rest = F.when(told < 1, (1 - told) * F.log((1 - told) / (1 - F.col("share")))).otherwise(0.0)
    evidence = F.col("n_word") * (told * F.log(told / F.col("share")) + rest)  # Chernoff's bound, as a logarithm
    return (
        pairs.join(spread, "word")
        .select("entity", "word", "n_both", n_word.alias("n_word"), share.alias("share"))
        .where((disclosed >= generalise) & (evidence >= math.log(max(tried.rows, 1) / chance)))
        .select("entity", "word", F.when(disclosed >= remove, "removed").otherwise("general").alias("kind"))
    )


def find_personal_data(
    documents: DataFrame, generalise: float = 0.6, remove: float = 0.85, chance: float = 0.01
) -> DataFrame:
    """Add ``spans`` to every document: start, end, kind and found text.

    Kinds are email, ip, card and phone, then ``general`` and ``removed`` for words
    that reveal an entity of the same text.  Word spans never overlap entities.
    Positions count code points; ends are exclusive.

    A null text has no spans; texts of any length are searched whole.  Equal texts get equal spans.  Other columns are kept,
    except for a ``spans`` column, which is replaced.  An empty table stays empty.
    """
    documents = documents.drop("spans")
    text = F.coalesce(F.col("text"), F.lit(""))
    mentions = materialize(
        documents.select(text.alias("text"))
        .withColumn("spans", entity_spans(F.col("text")))
        .where(F.size("spans") > 0)
        .distinct(),
        "mentions",
    ).df
    revealing = revealing_words(documents, mentions, generalise, remove, chance)
    words = (
        mentions.select("text", "spans", F.explode(F.array_distinct(F.transform("spans", lambda s: s["found"]))).alias("entity"))
        .join(revealing, "entity")
        .groupBy("text", "spans", "kind")
        .agg(F.array_join(F.array_sort(F.collect_set("word")), "|").alias("words"))
        .withColumn("pattern", F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), "words", F.lit(r")(?!\p{L})")))
        .withColumn("found", located(F.col("text"), F.col("pattern"), len(KINDS), F.col("kind")))
        .withColumn(
            "found",
            F.filter("found", lambda w: ~F.exists("spans", lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"]))),
        )
        .groupBy(F.xxhash64("text").alias("_text"))
        .agg(F.flatten(F.collect_list("found")).alias("_words"))
    )
    # Stored, so that Spark knows its size: usually far smaller than the documents.
    words = materialize(words, "revealing_spans").df
    return (
        documents.withColumn("_text", F.xxhash64(text))
        .join(words, "_text", "left")
        .withColumn("spans", F.array_sort(F.concat(entity_spans(text), F.coalesce("_words", F.expr(NO_SPANS)))))
        .drop("_text", "_words")
    )


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in capitals; removed words leave nothing.

    Where spans overlap, the first one names what replaces them all.
    """

    def step(done: Column, span: Column) -> Column:
        name = F.when(span["kind"] == "removed", "").otherwise(F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">")))
        kept = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        grown = F.when(span["start"] >= done["at"], F.concat(done["out"], kept, name)).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), grown.alias("out"))

    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, first, step, rest)).otherwise(text)
