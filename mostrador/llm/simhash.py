"""Group near-duplicate documents by SimHash fingerprints and tables of pivot distances.

A fingerprint sums up a text's word shingles in 64 bits; similar texts differ in few.
To find fingerprints within a small distance of each other, their distances to many
fixed reference fingerprints, the pivots, are computed once.  By the triangle
inequality two near fingerprints are almost equally far from every pivot, so a pair is
discarded as soon as one of these distances differs by more than the limit, and only
the survivors are compared.

The comparison runs inside blocks, so that no task sees all pairs.  The 64 bits are cut
into two bands more than the limit; near fingerprints then agree in at least two whole
bands, and every choice of two bands gives a block.  Blocks that stay large are cut
again in the same way on their remaining bits.  No near pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.materialize import materialize
from .graph import components

BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
PIVOTS = np.random.default_rng(64).integers(0, 2**64, 32, dtype=np.uint64)
LARGE_BLOCK = 1024


def fingerprint(text: bytes, words: int = 3, seed: int = 42) -> int:
    """The SimHash of a UTF-8 text: a bit is set if over half of its shingles' hashes have it.

    Upper-case ASCII letters count as lower-case.  A text with fewer words than a shingle
    is one shingle; one without words is 0.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    if len(tokens) < words:
        shingles = [b" ".join(tokens)]
    else:
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, seed) for s in shingles], "<u8")
    by_byte = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(by_byte[:, i], minlength=256) @ BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def band_masks(bits: list[int], limit: int) -> list[tuple[int, list[int]]]:
    """For every choice of two bands: the mask of their bits, and the bits left over."""
    bands = np.array_split(bits, limit + 2)
    chosen = [np.concatenate(pair).tolist() for pair in combinations(bands, 2)]
    return [(sum(1 << b for b in pair), [b for b in bits if b not in pair]) for pair in chosen]


def near_pairs(prints: np.ndarray, bits: list[int], limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of different fingerprints within ``limit``, all of which differ in ``bits`` only."""
    if len(prints) > LARGE_BLOCK and len(bits) > 8:
        for mask, rest in band_masks(bits, limit):
            keys = prints & np.uint64(mask)
            order = np.argsort(keys, kind="stable")
            edges = np.flatnonzero(np.diff(keys[order])) + 1
            for block in np.split(prints[order], edges):
                if len(block) > 1:
                    yield from near_pairs(block, rest, limit)
        return
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    left, right = np.triu_indices(len(prints), 1)
    for pivot in range(len(PIVOTS)):
        close = np.abs(table[left, pivot] - table[right, pivot]) <= limit
        left, right = left[close], right[close]
    close = np.bitwise_count(prints[left] ^ prints[right]) <= limit
    yield prints[left[close]], prints[right[close]]


def star_links(pairs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """As few links as connect the same fingerprints: each to the smallest of its group."""
    left, right = (np.concatenate(side) for side in zip(*pairs))
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = ends[: len(left)], ends[len(left) :]
    root = np.arange(len(nodes))
    while True:
        before = root.copy()
        np.minimum.at(root, left, before[right])
        np.minimum.at(root, right, before[left])
        root = root[root]
        if np.array_equal(root, before):
            break
    away = root != np.arange(len(nodes))
    return nodes[away], nodes[root[away]]


def link_blocks(batches: Iterator[pa.RecordBatch], masks: list[tuple[int, list[int]]], limit: int) -> Iterator[pa.RecordBatch]:
    """Links inside the blocks of rows (choice, key, fingerprint) sorted by choice and key."""
    waiting: list[np.ndarray] = []

    def links(choice: int, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        pairs = [p for p in near_pairs(prints.view(np.uint64), masks[choice][1], limit) if len(p[0])]
        if pairs:
            a, b = star_links(pairs)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    for batch in batches:
        rows = np.stack([batch.column(c).to_numpy() for c in ("choice", "key", "fingerprint")], axis=1)
        if waiting:
            rows = np.concatenate([*waiting, rows])
        edges = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
        starts = np.concatenate([[0], edges])
        for start, stop in zip(starts[:-1], starts[1:]):
            if stop - start > 1:
                yield from links(rows[start, 0], rows[start:stop, 2].copy())
        waiting = [rows[starts[-1] :]] if len(rows) else []
    if waiting and len(waiting[0]) > 1:
        yield from links(waiting[0][0, 0], waiting[0][:, 2].copy())


def group_near_duplicates(documents: DataFrame, words: int = 3, limit: int = 2) -> DataFrame:
    """Return doc_id, fingerprint (a signed 64-bit integer) and component_id for every row.

    Documents whose fingerprints differ in ``limit`` bits or fewer are linked, and linked
    documents form one component, named by its smallest doc_id.

    Null, empty and blank texts have fingerprint 0 and are linked like others.  Equal
    texts are one fingerprint, however many there are.  A component of documents without
    ids has a null name.  An empty table gives no rows; other columns are ignored.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py() or b"", words) for text in batch.column("text")]
            signed = pa.array(np.array(prints, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), signed], ["doc_id", "fingerprint"])

    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    signed = materialize(texts.mapInArrow(sign, f"doc_id {kind}, fingerprint bigint"), "fingerprints").df
    distinct = materialize(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_prints").df

    masks = band_masks(list(range(64)), limit)
    signed_mask = lambda mask: F.lit(int(np.uint64(mask).view(np.int64)))
    keys = [
        F.struct(F.lit(i).cast("bigint").alias("choice"), F.col("fingerprint").bitwiseAND(signed_mask(mask)).alias("key"))
        for i, (mask, _) in enumerate(masks)
    ]
    links = (
        distinct.select("fingerprint", F.explode(F.array(*keys)).alias("block"))
        .select("block.choice", "block.key", "fingerprint")
        .repartition("choice", "key")
        .sortWithinPartitions("choice", "key")
        .mapInArrow(lambda batches: link_blocks(batches, masks, limit), "a bigint, b bigint")
    )
    roots = components(links).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = materialize(grouped.join(names, "root").select("fingerprint", "component_id"), "groups").df
    return signed.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
