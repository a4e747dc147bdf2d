"""Pack tokenised documents into sequences of a fixed length, by bounded online best fit.

Each task keeps a fixed number of open sequences in a bitset keyed by their free
space.  A piece goes into the open sequence it fits most tightly; when it fits none
and all places are taken, the fullest sequence closes to make room.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the byte-level vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
COLUMNS = "piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"


class Encoder:
    """Texts to token ids, as little-endian unsigned 32-bit integers.

    A word with the space before it always gets the same ids, so they are kept.
    Only texts in which a space meets other white space are encoded as a whole,
    because there the split depends on what follows.
    """

    LOOSE_SPACE = re.compile(r" (?=\s|$)")

    def __init__(self, tokenizer_dir: str, kept_words: int = 400_000):
        with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(
            "byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
        )
        self.kept_words = kept_words
        self.known: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.asarray(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        if END_OF_TEXT in text or self.LOOSE_SPACE.search(text):
            return self._encode(text)
        first, *words = text.split(" ")
        if len(self.known) > self.kept_words:
            self.known.clear()
        known = self.known
        ids = [self._encode(first)]
        for word in words:
            found = known.get(word)
            if found is None:
                found = known[word] = self._encode(" " + word)
            ids.append(found)
        return b"".join(ids)


class OpenSequences:
    """Places pieces; ``place`` returns the sequence's number and the offset in it."""

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.spaces = 0  # bit f is set if an open sequence has f free places
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.open = self.started = 0

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.started
            self.started += 1
        if space > length:
            if self.open == self.most_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.by_space[space - length].append(sequence)
            self.spaces |= 1 << (space - length)
            self.open += 1
        return sequence, self.capacity - space


def pack(
    documents: DataFrame,
    tokenizer_dir: str,
    capacity: int = 2048,
    most_open: int = 4096,
    end_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Return a row per piece: where it starts in its document and where it is packed.

    A document is its token ids and then ``end_id``.  One longer than ``capacity`` is
    cut into pieces of that length, the first of which may be shorter.  Sequences are
    filled without gaps.  ``with_ids`` adds the piece's token ids.

    Every task packs its own rows, longest first within a batch, so nothing is
    shuffled, and a task that runs again packs the same way.

    Null and empty texts give one piece with ``end_id`` alone.  Null and repeated ids
    are passed through.  An empty table gives no rows.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sequences = Encoder(tokenizer_dir), OpenSequences(capacity, most_open)
        base = TaskContext.get().partitionId() << 40
        end = np.asarray([end_id], "<u4").tobytes()
        for batch in batches:
            pieces = []
            for row, text in enumerate(batch.column("text")):
                ids = encode(text.as_py() or "") + end
                size = len(ids) // 4
                first = (size - 1) % capacity + 1
                cuts = [0, *range(first, size + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[4 * start : 4 * stop]
                    pieces.append((start - stop, row, piece, start, zlib.crc32(part), part if with_ids else b""))
            pieces.sort(key=lambda p: p[:3])
            if not pieces:
                continue
            lengths = [-p[0] for p in pieces]
            places = [sequences.place(n) for n in lengths]
            columns = [
                batch.column("doc_id").take(pa.array([p[1] for p in pieces])),
                pa.array([p[2] for p in pieces], pa.int32()),
                pa.array([p[3] for p in pieces], pa.int64()),
                pa.array(lengths, pa.int64()),
                pa.array([p[4] for p in pieces], pa.int64()),
                pa.array([base + s for s, _ in places], pa.int64()),
                pa.array([offset for _, offset in places], pa.int64()),
            ]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
            if with_ids:
                ids = np.frombuffer(b"".join(p[5] for p in pieces), "<u4").astype(np.int32)
                ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {COLUMNS}" + ", ids array<int>" * with_ids
    return rows.mapInArrow(run, schema)
