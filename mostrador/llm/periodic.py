"""Find stretches of words that repeat with a fixed period, by block convolution.

At every scale the words are cut into blocks of a power of two.  A stretch whose period
lies between one and two block lengths holds at least two whole blocks that come again
one period later.  Those distances show up as zeros in the sum of squared differences
between a block and the words behind it, for all distances at once by a number-theoretic
transform.  Every distance found is then extended word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import portions

# A prime with roots of unity of every order up to 2**27, and a generator of its field.
PRIME, GENERATOR = 2013265921, 31
# Numbers transformed together by one task.
NUMBERS_AT_ONCE = 1 << 20


@lru_cache(maxsize=None)
def _powers(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``, as a column."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < half:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % PRIME])
    return powers[:, None]


def _reduced(values: np.ndarray) -> np.ndarray:
    """``values`` below twice the prime, modulo the prime; the subtraction wraps where it is too much."""
    return np.minimum(values, values - np.uint64(PRIME))


def _transform(columns: np.ndarray) -> np.ndarray:
    """The transform of every column, in bit-reversed order."""
    half = len(columns) // 2
    while half:
        pairs = columns.reshape(-1, 2, half, columns.shape[1])
        low, high = pairs[:, 0], pairs[:, 1]
        changed = (low + np.uint64(PRIME) - high) * _powers(half, False) % PRIME
        pairs[:, 0], pairs[:, 1] = _reduced(low + high), changed
        half //= 2
    return columns


def _transform_back(columns: np.ndarray) -> np.ndarray:
    half = 1
    while half < len(columns):
        pairs = columns.reshape(-1, 2, half, columns.shape[1])
        low, high = pairs[:, 0].copy(), pairs[:, 1] * _powers(half, True) % PRIME
        pairs[:, 0], pairs[:, 1] = _reduced(low + high), _reduced(low + np.uint64(PRIME) - high)
        half *= 2
    return columns * np.uint64(pow(len(columns), -1, PRIME)) % PRIME


def block_matches(words: np.ndarray, blocks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the given blocks of ``size`` words come again, and at which distances in [size, 2 * size).

    Words are coded by small numbers, so that no sum reaches the prime and every sum is
    exact.  Different words can share a code: a match may be false, but none is missed.
    """
    codes = words % max(2, isqrt((PRIME - 1) // size))
    found_blocks, found_distances = [], []
    step = max(1, NUMBERS_AT_ONCE // (2 * size))
    for first in range(0, len(blocks), step):
        some = blocks[first : first + step]
        block = codes[some * size + np.arange(size)[:, None]]
        behind = codes[(some + 1) * size + np.arange(2 * size)[:, None]]
        turned = np.zeros(behind.shape, np.uint64)
        turned[:size] = block[::-1]
        products = _transform_back(_transform(turned) * _transform(behind.astype(np.uint64)) % PRIME)
        products = products[size - 1 : 2 * size - 1].astype(np.int64)
        squares = np.concatenate([np.zeros((1, len(some)), np.int64), np.cumsum(behind**2, axis=0)])
        differences = (block**2).sum(axis=0) + squares[size : 2 * size] - squares[:size] - 2 * products
        shift, column = np.nonzero(differences == 0)
        found_blocks.append(some[column])
        found_distances.append(shift + size)
    return np.concatenate(found_blocks), np.concatenate(found_distances)


def _distance_to_next(words: np.ndarray) -> np.ndarray:
    """How many places on each word comes again; the length of ``words`` if it does not."""
    order = np.argsort(words, kind="stable")
    gaps = np.full(len(words), len(words))
    again = np.flatnonzero(words[order[1:]] == words[order[:-1]])
    gaps[order[again]] = order[again + 1] - order[again]
    return gaps


def _within(found: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which stretches lie wholly within one of the runs ``found`` (start, end, period)."""
    if not len(found):
        return np.zeros(len(starts), bool)
    found = found[np.argsort(found[:, 0])]
    reach = np.concatenate([[0], np.maximum.accumulate(found[:, 1])])
    return reach[np.searchsorted(found[:, 0], starts, "right")] >= ends


def _equal_stretches(words: np.ndarray, lows: np.ndarray, highs: np.ndarray, periods: np.ndarray):
    """All longest stretches of places in each [low, high) that hold the same word one period later."""
    sizes = highs - lows + 1  # one place more, which counts as different, ends each range
    ends = np.cumsum(sizes)
    which = np.repeat(np.arange(len(lows)), sizes)
    places = np.arange(ends[-1]) - (ends - sizes)[which] + lows[which]
    same = np.zeros(len(places) + 1, bool)
    same[1:] = words[places] == words[np.minimum(places + periods[which], len(words) - 1)]
    same[ends] = False
    starts, stops = np.flatnonzero(~same[:-1] & same[1:]), np.flatnonzero(same[:-1] & ~same[1:])
    return which[starts], places[starts], places[starts] + stops - starts


def find_runs(words: np.ndarray, longest: int, least_words: int = 6, least_repeats: int = 4) -> np.ndarray:
    """Every run in ``words`` as (start, end, smallest period), by period.

    ``words`` are numbers from 0 up, equal for equal words.  A number that occurs once ends
    every run, so texts can be joined by such numbers and searched together; ``longest``
    is the length of the longest text.  ``least_repeats`` is at least 4.

    A stretch with a period that is not its smallest lies within a run of a smaller scale,
    and is dropped by that, so texts of one repeated word cost no more than others.
    """
    total = len(words)
    gaps = _distance_to_next(words)
    # Room for the words behind the last block.
    padded = np.concatenate([words, total + np.arange(2 * max(longest, 1))])
    found = np.zeros((0, 3), np.int64)
    size = 1
    while least_repeats * size <= longest:
        blocks = total // size
        # Each word of a block that comes again within twice its length does so too.
        near = gaps[: blocks * size].reshape(blocks, size).max(axis=1) < 2 * size
        beside = np.zeros(blocks, bool)
        beside[1:] |= near[:-1]
        beside[:-1] |= near[1:]
        candidates = np.flatnonzero(near & beside)
        if len(candidates):
            block, distance = block_matches(padded, candidates, size)
            order = np.lexsort([block, distance])
            block, distance = block[order], distance[order]
            breaks = np.flatnonzero((np.diff(block) != 1) | (np.diff(distance) != 0)) + 1
            firsts, lasts = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(block)]]) - 1
            longer = lasts > firsts
            firsts, lasts = firsts[longer], lasts[longer]
            starts, ends, periods = block[firsts] * size, (block[lasts] + 1) * size, distance[firsts]
            new = ~_within(found, starts, ends + periods)
            starts, ends, periods = starts[new], ends[new], periods[new]
            if len(starts):
                lows, highs = np.maximum(starts - size, 0), np.minimum(ends + size, total - periods)
                which, starts, ends = _equal_stretches(words, lows, np.maximum(highs, lows), periods)
                periods = periods[which]
                ends = ends + periods
                long_enough = ends - starts >= np.maximum(least_words, least_repeats * periods)
                new = long_enough & ~_within(found, starts, ends)
                found = np.concatenate([found, np.column_stack([starts, ends, periods])[new]])
        size *= 2
    return found


def _collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, without those that any run holds after its first period."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def _search(texts: list[list[bytes]]) -> Iterator[np.ndarray]:
    """The runs of each text, by start and then period, with starts and ends counted in the text."""
    numbers = {word: i for i, word in enumerate(set().union(*texts))}
    sizes = np.array([len(words) + 1 for words in texts])
    ends = np.cumsum(sizes)
    joined = np.zeros(ends[-1], np.int64)
    for words, end in zip(texts, ends):
        joined[end - 1 - len(words) : end - 1] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    joined[ends - 1] = len(numbers) + np.arange(len(texts))
    runs = find_runs(joined, int(sizes.max()) - 1)
    runs = runs[np.lexsort([runs[:, 2], runs[:, 0]])]
    cuts = np.searchsorted(runs[:, 0], ends)
    for first, last, start in zip(np.concatenate([[0], cuts]), cuts, ends - sizes):
        yield runs[first:last] - [start, start, 0]


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def repeated_runs(documents: DataFrame) -> DataFrame:
    """Find every run of repeated words in each document, and the text without the repeats.

    A run is a stretch of at least six words that repeats its first ``period`` words at least
    four times and cannot be made longer.  Returns ``doc_id``, ``runs`` (start, length
    and smallest period in words, by start and then period) and ``collapsed``, the words
    that remain when each run keeps its first period only, joined by single spaces.

    Null, empty and blank texts have no runs and an empty ``collapsed``.  Texts of any length
    are searched whole.  Null and repeated ids are passed through.  An empty table gives no
    rows.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            texts = [(text.as_py() or "").encode().split() for text in batch.column("text")]
            runs = list(_search(texts))
            listed = [[{"start": s, "length": e - s, "period": p} for s, e, p in r.tolist()] for r in runs]
            kept = pa.array([_collapse(*both) for both in zip(texts, runs)], pa.binary())
            columns = [batch.column("doc_id"), pa.array(listed, RUNS), kept.cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    rows = documents.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return rows.mapInArrow(run, schema)


def run_report(found: DataFrame) -> DataFrame:
    """One row per document of ``repeated_runs``: its number of runs, the one repeated most often, and digests.

    The strongest run has the greatest length in periods; ties go to the smaller start and
    then the smaller period.  Quotients of numbers under 2**26 are told apart by doubles.
    """
    ranked = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("times"), -r["start"], -r["period"], r["length"]))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = found.select("*", F.array_max(ranked).alias("_best")).select(
        "*", (-F.col("_best.col2")).alias("start"), F.col("_best.length").alias("length"), (-F.col("_best.col3")).alias("period")
    )
    return best.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "start",
        "length",
        "period",
        F.expr("1000 * length div period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
