"""Fingerprint texts by the phrases that locally consistent parsing finds in them.

The parser cuts a text where the text itself says so, never by counting from the start.
Deterministic coin tossing gives each symbol a small label from the few symbols before
it, so that neighbours always differ; a phrase starts at every peak of the labels.  Each
phrase is named by a hash of its symbols, and the names are parsed again for longer
phrases.  Where two texts share a passage, they share all phrases inside it, wherever
it stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.materialize import materialize

KEPT = 32  # names in a fingerprint
DIGITS = 8  # hexadecimal digits of each


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers (the finishing steps of MurmurHash3)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def toss(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Twice the lowest bit in which a symbol differs from the one before it, plus that bit.

    Neighbours that differed still differ.  The first symbol of a text is compared
    with its own complement.
    """
    before = np.empty_like(symbols)
    before[1:] = symbols[:-1]
    before[first] = ~symbols[first]
    differs = symbols ^ before
    lowest = differs & (~differs + symbols.dtype.type(1))
    place = np.bitwise_count(lowest - symbols.dtype.type(1))
    return 2 * place + ((symbols & lowest) != 0)


def parse(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level: the names of the phrases, and where each text starts among them."""
    first = np.zeros(len(symbols), bool)
    first[starts] = True
    # A run of one symbol is one symbol, named by the run's length.
    head = first.copy()
    head[1:] |= symbols[1:] != symbols[:-1]
    at = np.flatnonzero(head)
    length = np.diff(np.append(at, len(symbols)))
    runs, first = symbols[at], first[at]
    runs = np.where(length > 1, mix(runs + length.astype(np.uint64)), runs)
    labels = runs
    for _ in range(4):
        labels = toss(labels, first).astype(np.uint8)
    peak = first.copy()
    peak[1:-1] |= (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:]) & ~first[2:]
    # Phrases of one symbol at a text's start are joined to the next.
    peak[1:] &= ~(first[:-1] & ~first[1:])
    at = np.flatnonzero(peak)
    inside = np.arange(len(runs)) - np.repeat(at, np.diff(np.append(at, len(runs))))
    names = mix(np.add.reduceat(mix(runs + (inside.astype(np.uint64) << np.uint64(40))), at))
    return names, np.flatnonzero(first[at])


def fingerprints(texts: list[str], levels: int = 2) -> list[np.ndarray]:
    """The smallest phrase names of each text, at most ``KEPT``; none for an empty text."""
    lengths = np.array([len(t) for t in texts])
    filled = np.flatnonzero(lengths)
    found = [np.zeros(0, np.uint32)] * len(texts)
    if not len(filled):
        return found
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = points.astype(np.uint64)
    starts = np.append(0, np.cumsum(lengths[filled])[:-1])
    for _ in range(levels):
        symbols, starts = parse(symbols, starts)
    names = (symbols >> np.uint64(32)).astype(np.uint32)
    for row, part in zip(filled, np.split(names, starts[1:])):
        found[row] = np.unique(part)[:KEPT]
    return found


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of common phrases, estimated from the smallest names of both texts together."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    smallest = np.union1d(a, b)[:KEPT]
    both = np.intersect1d(a, b, assume_unique=True)
    return float(np.isin(smallest, both, assume_unique=True).mean())


def written(names: np.ndarray) -> str:
    return names.astype(">u4").tobytes().hex()


def compare_with_next(documents: DataFrame, most_chars: int = 1_000_000) -> DataFrame:
    """Fingerprint every text, and the same text with its second half overwritten.

    The overwritten half takes the beginning of the next text in the order of doc_id;
    after the last text comes the first.  Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next.

    Texts are shuffled once, into sorted ranges.  A task meets every row's successor
    except its last one's; the rows at the ends of the ranges are stored and matched up
    afterwards.

    Null texts count as empty; an empty text has an empty fingerprint, which is like
    another empty one only.  Null ids come first, and rows with equal ids are ordered by
    their text, so equal rows are interchangeable.  A table with one row is its own
    successor.  An empty table gives no rows; other columns are ignored.
    """
    columns = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compared(ids: list, texts: list[str]) -> Iterator[pa.RecordBatch]:
        """All texts but the last, which is only the last one's successor."""
        first = 0
        while first < len(texts) - 1:
            stop, size = first + 1, len(texts[first])
            while stop < len(texts) - 1 and size < most_chars:
                size += len(texts[stop])
                stop += 1
            part = texts[first : stop + 1]
            edited = [t[: len(t) - len(t) // 2] + after[: len(t) // 2] for t, after in zip(part, part[1:])]
            own, changed = fingerprints(part), fingerprints(edited)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids[first:stop], id_type),
                    pa.array([len(t) for t in part[:-1]], pa.int64()),
                    pa.array([sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited]),
                    pa.array([written(f) for f in own[:-1]]),
                    pa.array([written(f) for f in changed]),
                    pa.array([likeness(a, b) for a, b in zip(own, changed)]),
                    pa.array([likeness(a, b) for a, b in zip(own, own[1:])]),
                    *[pa.nulls(stop - first, kind) for kind in (pa.string(), pa.int64(), pa.string())],
                ],
                names,
            )
            first = stop

    def edge(end: str, part: int, key, text: str) -> pa.RecordBatch:
        blank = [pa.nulls(1, kind) for kind in (pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64())]
        return pa.RecordBatch.from_arrays(
            [pa.array([key], id_type), *blank, pa.array([end]), pa.array([part], pa.int64()), pa.array([text])], names
        )

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ids, texts = TaskContext.get().partitionId(), [], []
        for batch in batches:
            if not batch.num_rows:
                continue
            if not texts:
                yield edge("first", part, batch["doc_id"][0].as_py(), batch["text"][0].as_py())
            ids, texts = ids[-1:] + batch["doc_id"].to_pylist(), texts[-1:] + batch["text"].to_pylist()
            yield from compared(ids, texts)
        if texts:
            yield edge("last", part, ids[-1], texts[-1])

    def seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, after in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "after"))):
                yield from compared([key], [text, after])

    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    names = ["doc_id", *columns, "end", "part", "text"]
    kind = rows.schema["doc_id"].dataType.simpleString()
    id_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    schema = (
        f"doc_id {kind}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double, end string, part bigint, text string"
    )
    order = ["doc_id", F.xxhash64("text")]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order, "text")
    stored = materialize(ranged.mapInArrow(ranges, schema), "phrase_ranges").df
    # One row per range and end.
    follow = stored.where("end = 'first'").select("part")
    everything = Window.orderBy("part")
    follow = follow.select(
        "part", F.lead("part").over(everything).alias("next"), F.min("part").over(Window.partitionBy()).alias("lowest")
    ).select("part", F.coalesce("next", "lowest").alias("next"))
    heads = stored.where("end = 'first'").select(F.col("part").alias("next"), F.col("text").alias("after"))
    ends = stored.where("end = 'last'").select("part", "doc_id", "text").join(follow, "part").join(heads, "next")
    last = ends.select("doc_id", "text", "after").mapInArrow(seams, schema)
    return stored.where("end is null").unionByName(last).select("doc_id", *columns)
