"""Draw the documents that are most like a target text, by hashed word features.

A document's weight is the log ratio of how often its features' buckets occur in the target
and in the corpus.  Adding random noise of the right shape to the weights and taking the
highest sums is the same as drawing by importance without replacement.

Features are hashed by CRC-32.  This checksum is linear: every byte contributes a value that
depends only on the byte and its distance from the end, and the contributions are joined by
exclusive or.  So all features of many texts are hashed together from one table.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.keys import dense_keys
from ..operators.materialize import materialize
from .common import portions

# Bytes of a feature that are hashed together; longer features are folded block by block.
BLOCK = 64
# Bytes whose contributions are held at once.
BYTES_AT_ONCE = 2_000_000


def _crc(content: bytes, before: int = 0) -> int:
    return zlib.crc32(content, before)


# What a byte adds to the checksum, by its distance from the end.
CONTRIBUTION = np.array(
    [[_crc(bytes([b]) + bytes(d)) ^ _crc(bytes(d + 1)) for b in range(256)] for d in range(BLOCK)], np.uint32
)
# The checksum of that many zero bytes.
CONSTANT = np.array([_crc(bytes(n)) for n in range(BLOCK + 1)], np.uint32)
# What each of the four bytes of a value becomes when a whole block follows it.
MOVED = np.array([[_crc(bytes(BLOCK), b << 8 * k) ^ _crc(bytes(BLOCK)) for b in range(256)] for k in range(4)], np.uint32)

# ASCII letters and digits and all bytes of other characters make words; A-Z are lower-cased.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
IN_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


def crc32_of_spans(content: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span of ``content``, a byte array.  Spans may overlap; none is empty."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    sizes = ends - starts
    if len(starts) > 1 and sizes.sum() > BYTES_AT_ONCE:
        half = len(starts) // 2
        halves = (starts[:half], ends[:half]), (starts[half:], ends[half:])
        return np.concatenate([crc32_of_spans(content, *part) for part in halves])
    # Blocks are counted from a span's end, so only its first one can be short.
    blocks = -(-sizes // BLOCK)
    last = np.cumsum(blocks)
    span = np.repeat(np.arange(len(starts)), blocks)
    behind = BLOCK * (last[span] - 1 - np.arange(last[-1]))
    stops = ends[span] - behind
    lengths = np.minimum(BLOCK, stops - starts[span])
    stops_joined = np.cumsum(lengths)
    from_end = np.repeat(stops_joined, lengths) - 1 - np.arange(stops_joined[-1])
    places = np.repeat(stops, lengths) - 1 - from_end
    parts = np.bitwise_xor.reduceat(CONTRIBUTION[from_end, content[places]], stops_joined - lengths)
    first = last - blocks
    found = parts[first]
    folding, step = np.flatnonzero(blocks > 1), 1
    while len(folding):
        value = found[folding]
        moved = MOVED[0, value & 255] ^ MOVED[1, value >> 8 & 255] ^ MOVED[2, value >> 16 & 255] ^ MOVED[3, value >> 24]
        found[folding] = moved ^ parts[first[folding] + step]
        step += 1
        folding = folding[blocks[folding] > step]
    constants = CONSTANT[np.minimum(sizes, BLOCK)]
    for size in np.unique(sizes[sizes > BLOCK]).tolist():
        constants[sizes == size] = _crc(bytes(size))
    return found ^ constants


def word_features(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text, and row and bucket of every run of 1 to ``longest`` words."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = IN_WORD[content]
    # A word also ends where its text does.
    cut = np.zeros(len(content) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside & (cut[:-1] | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside & (cut[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    # The words again, lower-cased, with one space after each.
    joined = np.full(int((ends - starts + 1).sum()), ord(" "), np.uint8)
    new_ends = np.cumsum(ends - starts + 1) - 1
    new_starts = new_ends - (ends - starts)
    spaces = np.zeros(len(joined), bool)
    spaces[new_ends] = True
    joined[~spaces] = LOWER[content[inside]]
    row = np.searchsorted(offsets, starts, "right") - 1
    rows, hashes = [], []
    for size in range(1, min(longest, len(row)) + 1):
        together = np.flatnonzero(row[: len(row) - size + 1] == row[size - 1 :])
        rows.append(row[together])
        hashes.append(crc32_of_spans(joined, new_starts[together], new_ends[together + size - 1]) % np.uint32(buckets))
    counts = np.bincount(row, minlength=len(texts))
    return counts, np.concatenate([np.zeros(0, np.int64), *rows]), np.concatenate([np.zeros(0, np.uint32), *hashes])


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket.

    Every task sums up its own texts, so the shuffle holds at most ``buckets`` rows a task, and
    the driver receives at most ``buckets`` rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in portions(batches):
            counts += np.bincount(word_features(batch.column("text"), longest, buckets)[2], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "features"])

    rows = texts.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, "bucket bigint, features bigint")
    total = np.zeros(buckets)
    for row in rows.groupBy("bucket").agg(F.sum("features").alias("features")).collect():
        total[row["bucket"]] = row["features"]
    return total


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 1,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: str = "2024",
) -> DataFrame:
    """Score every document by its likeness to ``target`` and rank the ``percent`` that are drawn.

    Features are the runs of 1 to ``longest`` words.  Returns ``doc_id``, ``n_features``,
    ``weight`` (thousandths of a natural logarithm), ``score`` (the weight and noise fixed by
    ``seed`` and the id) and ``rank``, null for documents that are not drawn.  Only
    documents of at least ``least_words`` words can be drawn; ties go to the smaller id.

    Null, empty and blank texts have no features and weight 0.  Texts of any length are read
    whole.  Rows with equal ids get equal noise, and each can be drawn; a null id counts as
    empty.  An empty table gives no rows; an empty target makes frequent features weigh less.
    Other columns are ignored.
    """
    corpus, wanted = bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets)
    ratios = (wanted + 1) * (corpus.sum() + buckets) / ((corpus + 1) * (wanted.sum() + buckets))
    gains = np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios.tolist()])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            words, rows, hashes = word_features(batch.column("text"), longest, buckets)
            weights = np.zeros(batch.num_rows, np.int64)
            np.add.at(weights, rows, gains[hashes])
            features = np.bincount(rows, minlength=batch.num_rows)
            columns = [batch.column("doc_id"), *map(pa.array, (words, features, weights))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    weighed = texts.mapInArrow(weigh, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digits, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = materialize(weighed.withColumn("score", F.col("weight") + noise), "scored")
    can_be_drawn = F.col("n_words") >= least_words
    drawn = scored.df.where(can_be_drawn).count() * percent // 100
    ranked = dense_keys(scored.df, [can_be_drawn.desc(), F.col("score").desc(), "doc_id"], "place")
    return ranked.select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank")
    )
