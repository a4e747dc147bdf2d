"""Customer data work: contact cleanup, city-level locations and identity
components linking customer ids that share an email or phone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import squeeze_spaces, strip_accents, title_words, with_nfc
from ..operators.joins import broadcast_if_small
from ..operators.keys import dense_keys
from ..operators.materialize import materialize
from ..session import checkpoint_dir
from .warehouse import DEFAULT_COUNTRY, UNKNOWN_CITY

EMAIL_PATTERN = r"^[^@\s]+@[^@\s]*\.[^@\s]*$"
MIN_PHONE_DIGITS = 8
# A delivery note starts at the first of these separators.
NOTE_SEPARATORS = r" - | \("
UNKNOWN_LOCATION_ID = 0


def clean_email(c):
    e = F.lower(F.trim(c))
    return F.when(e.rlike(EMAIL_PATTERN), e)


def phone_digits(c, keep: int | None = None, minimum: int = MIN_PHONE_DIGITS):
    digits = F.regexp_replace(c, r"[^0-9]", "")
    if keep is not None:
        digits = F.substring(digits, -keep, keep)
    return F.when(F.length(digits) >= minimum, digits)


def clean_text(c):
    """Trimmed, inner space runs made single; case kept (apply ``with_nfc`` first)."""
    return squeeze_spaces(c)


def customer_contact_cleanup(customer_dim: DataFrame) -> DataFrame:
    """Standardised email, phone digits and address text (NFC) per customer."""
    return with_nfc(customer_dim, "address").select(
        "customer_id",
        clean_email(F.col("email")).alias("email_clean"),
        phone_digits(F.col("phone")).alias("phone_digits"),
        clean_text(F.col("address")).alias("address_clean"),
    )


def _address_part(parts, i: int):
    raw = F.try_element_at(parts, F.lit(i))
    v = title_words(clean_text(raw))
    return F.when(F.length(v) > 0, v)


def parse_addresses(customer_dim: DataFrame) -> DataFrame:
    """customer_id, city and province parsed from each customer's address."""
    body = F.element_at(F.split(clean_text(F.col("address")), NOTE_SEPARATORS, 2), 1)
    parts = F.split(body, ",")
    return with_nfc(customer_dim.where(F.col("address").isNotNull()), "address").select(
        "customer_id",
        F.when(F.size(parts) >= 2, _address_part(parts, 2)).alias("city"),
        F.when(F.size(parts) >= 3, _address_part(parts, 3)).alias("province"),
    )


def dim_location_parsed(customer_dim: DataFrame) -> tuple[DataFrame, DataFrame]:
    """City-level locations with an unknown member 0, and the customer-to-city map.

    Cities are numbered in code-point order; a city's region is the province
    most often stated with it (ties: the smallest).  Returns
    ``(dim_location, customer_location)``; customers without an address or a
    city map to 0.
    """
    parsed = materialize(parse_addresses(customer_dim).where(F.col("city").isNotNull()), "parsed_addresses").df
    province_votes = (
        parsed.where(F.col("province").isNotNull())
        .groupBy("city", "province")
        .agg(F.count(F.lit(1)).alias("votes"))
        .groupBy("city")
        .agg(F.min(F.struct(-F.col("votes"), F.col("province"))).alias("best"))
        .select("city", F.col("best.province").alias("region"))
    )
    cities = parsed.select("city").distinct().join(province_votes, "city", "left")
    keyed = dense_keys(cities, ["city"], "location_id")
    spark = customer_dim.sparkSession
    unknown = spark.createDataFrame(
        [(UNKNOWN_LOCATION_ID, UNKNOWN_CITY, UNKNOWN_CITY, DEFAULT_COUNTRY)],
        "location_id bigint, city string, region string, country string",
    )
    dim = keyed.select("location_id", "city", "region", F.lit(DEFAULT_COUNTRY).alias("country")).unionByName(
        unknown
    )
    mapping = (
        customer_dim.select("customer_id")
        .join(parsed.select("customer_id", "city"), "customer_id", "left")
        .join(keyed.select("city", "location_id"), "city", "left")
        .select("customer_id", F.coalesce("location_id", F.lit(UNKNOWN_LOCATION_ID)).cast("bigint").alias("location_id"))
    )
    return dim, mapping


def identity_keys(customers: DataFrame) -> DataFrame:
    """(customer_id, key) pairs: normalised email and the last 9 phone digits."""
    email = F.lower(F.trim(F.col("email")))
    phone = phone_digits(F.col("phone"), keep=9, minimum=9)
    keys = F.array(
        F.when(F.length(email) > 0, F.concat(F.lit("e:"), email)),
        F.when(phone.isNotNull(), F.concat(F.lit("p:"), phone)),
    )
    return (
        customers.select("customer_id", F.explode(keys).alias("key"))
        .where(F.col("key").isNotNull())
        .distinct()
    )


def customer_identity_components(customers: DataFrame) -> DataFrame:
    """Connected groups of customer ids sharing an email or phone key.

    Label propagation on the customer-key graph: each round gives every key
    the smallest label among its customers and every customer the smallest
    label among its keys, then follows each label to its own label
    (pointer jumping).  Labels are checkpointed each round so the lineage
    stays short; the loop stops when no label changes.
    """
    checkpoint_dir(customers.sparkSession)
    ids = customers.select("customer_id").distinct()
    edges = materialize(identity_keys(customers), "identity_edges").df
    labels = materialize(ids.select("customer_id", F.col("customer_id").alias("label")), "identity_labels").df
    while True:
        key_label = edges.join(labels, "customer_id").groupBy("key").agg(F.min("label").alias("key_label"))
        via_keys = edges.join(key_label, "key").groupBy("customer_id").agg(F.min("key_label").alias("cand"))
        step = labels.join(via_keys, "customer_id", "left").select(
            "customer_id", F.least("label", F.coalesce("cand", "label")).alias("label")
        )
        jumped = (
            step.alias("a")
            .join(step.alias("b"), F.col("a.label") == F.col("b.customer_id"), "left")
            .select(
                F.col("a.customer_id").alias("customer_id"),
                F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"),
            )
        )
        jumped = materialize(jumped, "identity_labels").df
        changed = (
            jumped.alias("n")
            .join(labels.alias("o"), "customer_id")
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "customer_id", F.col("label").alias("component_id"), "component_size"
    )


# Edits that two spellings of a name or an address may be apart.
MOST_EDITS = 2
# Records at one address that are compared directly; where there are more, only names that share a part.
RECORDS_COMPARED = 50
BUSY_ADDRESSES_BROADCAST = 100_000


def compared_text(c):
    """Lower case without accents; every run of other characters than letters and digits is one space."""
    return F.trim(F.regexp_replace(strip_accents(F.lower(c)), r"[^\p{L}\p{N}]+", " "))


def _segments(text):
    """The text's length and its ``MOST_EDITS + 1`` even parts, by number."""
    size, parts = F.length(text), MOST_EDITS + 1
    start = lambda i: F.floor(size * i / parts).cast("int")
    return F.array(
        *[F.struct(size.alias("size"), F.lit(i).alias("part"), F.substring(text, start(i) + 1, start(i + 1) - start(i)).alias("piece"))
          for i in range(parts)]
    )


def _possible_segments(text):
    """Parts, as ``_segments`` gives them, of which any text within ``MOST_EDITS`` has at least one.

    Only texts up to this one's length are meant, so a pair is found from its longer text.
    An edit spoils at most one part, so one part is left whole; with ``i`` parts before it, it
    can be taken at most ``i`` places from where it was, and likewise counted from the end.
    """
    parts, tried = MOST_EDITS + 1, []
    for shorter in range(parts):
        size = F.length(text) - shorter
        for i in range(parts):
            start, end = (F.floor(size * k / parts).cast("int") for k in (i, i + 1))
            for moved in range(max(-i, shorter - (MOST_EDITS - i)), min(i, shorter + (MOST_EDITS - i)) + 1):
                fits = (start + moved >= 0) & (size >= 0) & (end + moved <= F.length(text))
                piece = F.substring(text, start + moved + 1, end - start)
                tried.append(F.when(fits, F.struct(size.alias("size"), F.lit(i).alias("part"), piece.alias("piece"))))
    return F.array_distinct(F.array_compact(F.array(*tried)))


def similar_customers(records: DataFrame) -> DataFrame:
    """Pairs of records whose names and addresses differ by at most ``MOST_EDITS`` edits each.

    The addresses must hold the same digits.  ``records`` holds customer_id, name and address;
    those without a name or an address are left out.

    Similar addresses are sought among the distinct ones, through a part that both have.  A
    record then meets the records at such an address.  At an address of very many customers
    it meets only those whose names share a part too, so neither a frequent name nor such an
    address brings all its records together.  Parts only choose what is compared: no pair is missed.
    """
    texts = materialize(
        records.select("customer_id", compared_text(F.col("name")).alias("name"), compared_text(F.col("address")).alias("address"))
        .where(F.col("name").isNotNull() & F.col("address").isNotNull()),
        "compared_customers",
    ).df
    addresses = texts.select("address", F.regexp_replace("address", "[^0-9]", "").alias("digits")).distinct()
    near = (
        addresses.withColumn("key", F.explode(_possible_segments(F.col("address"))))
        .join(addresses.select(F.col("address").alias("other"), "digits", F.explode(_segments(F.col("address"))).alias("key")), ["digits", "key"])
        .select("address", "other", F.levenshtein("address", "other", MOST_EDITS).alias("address_edits"))
        .where(F.col("address_edits") >= 0)
    )
    # Names are compared from the longer one, so similar addresses are needed both ways.
    way = lambda a, b: F.struct(F.col(a).alias("address"), F.col(b).alias("other"), "address_edits")
    both_ways = near.select(F.inline(F.array(way("address", "other"), way("other", "address")))).distinct()
    near = materialize(both_ways, "similar_addresses").df
    busy = materialize(
        texts.groupBy("address").agg(F.count(F.lit(1)).alias("records")).where(F.col("records") > RECORDS_COMPARED)
        .select("address", F.lit(True).alias("busy")),
        "busy_addresses",
    )

    def keyed(people: DataFrame, parts) -> DataFrame:
        """``people`` once for each of ``parts`` at busy addresses, and once at all others."""
        whole = F.array(F.struct(F.lit(0).alias("size"), F.lit(0).alias("part"), F.lit("").alias("piece")))
        marked = people.join(broadcast_if_small(busy.df, busy.rows, BUSY_ADDRESSES_BROADCAST), "address", "left")
        return marked.withColumn("key", F.explode(F.when(F.col("busy"), parts).otherwise(whole))).drop("busy")

    nearby = texts.join(near, "address").select("customer_id", "name", F.col("other").alias("address"), "address_edits")
    left = keyed(nearby, _possible_segments(F.col("name")))
    others = texts.select(F.col("customer_id").alias("other_id"), F.col("name").alias("other_name"), "address")
    right = keyed(others, _segments(F.col("other_name")))
    return (
        left.join(right, ["address", "key"])
        .where(F.col("customer_id") != F.col("other_id"))
        .withColumn("name_edits", F.levenshtein("name", "other_name", MOST_EDITS))
        .where(F.col("name_edits") >= 0)
        .select(
            F.least("customer_id", "other_id").alias("customer_a"),
            F.greatest("customer_id", "other_id").alias("customer_b"),
            "name_edits",
            "address_edits",
        )
        .distinct()
    )
