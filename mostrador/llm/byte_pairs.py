"""Encode texts to byte-pair tokens and back, by the last token of every prefix.

Two tokens can follow each other only if merging their joined bytes gives the same two
tokens again, and tokens that all fit their neighbours are the encoding.  So every
prefix of some bytes has exactly one token that can come last.  ``PrefixTable`` keeps it
for each prefix: more bytes are added without looking at the earlier ones again, and an
edit is encoded anew only until the table agrees with the old one.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import portions
from .packing import PATTERN

NEVER = 1 << 60
# Bytes of text that one task cuts into words together.
TEXT_AT_ONCE = 2_000_000
# Pieces up to SHORT_PIECE characters are encoded side by side, this many together.
SHORT_PIECE, PIECES_AT_ONCE = 40, 20_000
# Pairs of tokens whose answers are kept.
MOST_PAIRS = 1_000_000


class Vocabulary:
    """Tokens by rank.  A token's rank must be above those of the two tokens it is merged from.

    ``step`` leads, byte by byte, to a state for the end of the bytes read; ``longest_end``
    gives the longest token that ends there and ``shorter_end`` the next shorter one.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.sizes = np.zeros(max(self.tokens) + 1, np.int64)
        self.sizes[list(self.tokens)] = [len(token) for token in self.tokens.values()]
        self.edges: dict[int, tuple[list[int], list[int]]] = {}
        self.single: dict[int, bool] = {}
        self.pairs, self.fitting = np.array([-1]), np.array([False])
        self._connect()

    def _connect(self) -> None:
        states = {b"": 0}
        levels: list[list[tuple[int, int, int]]] = [[] for _ in range(self.longest)]
        for token in self.ranks:
            size = len(token)
            while token[:size] not in states:
                size -= 1
            for end in range(size + 1, len(token) + 1):
                states[token[:end]] = len(states)
                levels[end - 1].append((states[token[: end - 1]], token[end - 1], states[token[:end]]))
        self.step = np.zeros((len(states), 256), np.int32)
        self.longest_end = np.full(len(states), -1, np.int32)
        self.shorter_end = np.full(len(self.sizes), -1, np.int32)
        whole = np.full(len(states), -1, np.int32)
        whole[[states[token] for token in self.ranks]] = list(self.ranks.values())
        for level in filter(None, levels):
            before, byte, state = np.array(level).T
            # Where the same bytes without their first ones lead.
            fallback = self.step[before, byte]
            self.step[before, byte] = state
            ends = self.longest_end[fallback]
            tokens = whole[state]
            self.longest_end[state] = np.where(tokens >= 0, tokens, ends)
            self.shorter_end[tokens[tokens >= 0]] = ends[tokens >= 0]
            self.step[state] = self.step[fallback]

    def _parts(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose merge gives ``token``."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, i = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                raise ValueError(f"no merges lead to the token {token!r}")
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def _edges(self, rank: int) -> tuple[list[int], list[int]]:
        """The tokens that stand first, and those that stand last, while ``rank`` is merged from bytes."""
        if rank not in self.edges:
            token = self.tokens[rank]
            if len(token) == 1:
                self.edges[rank] = [rank], [rank]
            else:
                left, right = self._parts(token)
                self.edges[rank] = [*self._edges(self.ranks[left])[0], rank], [*self._edges(self.ranks[right])[1], rank]
        return self.edges[rank]

    def _fits(self, first: int, second: int) -> bool:
        """Whether the bytes of two tokens, joined and merged, give these two tokens again.

        The neighbours at the joint are followed from single bytes up.  Merges run by rank
        and from left to right, so the joint is merged if its rank comes up before either
        neighbour has gone into its next token.
        """
        lefts, rights = self._edges(first)[1], self._edges(second)[0]
        i = j = 0
        while True:
            next_left = lefts[i + 1] if i + 1 < len(lefts) else NEVER
            next_right = rights[j + 1] if j + 1 < len(rights) else NEVER
            joint = self.ranks.get(self.tokens[lefts[i]] + self.tokens[rights[j]], NEVER)
            if joint < next_left and joint <= next_right:
                return False
            if next_left == next_right == NEVER:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def fits(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """``_fits`` for many pairs of tokens; answers are kept, in order of the pairs."""
        pairs = first.astype(np.int64) << 32 | second
        places = np.searchsorted(self.pairs, pairs)
        new = np.unique(pairs[self.pairs[np.minimum(places, len(self.pairs) - 1)] != pairs])
        if len(new):
            if len(self.pairs) > MOST_PAIRS:
                self.pairs, self.fitting = self.pairs[:1], self.fitting[:1]
                return self.fits(first, second)
            at = np.searchsorted(self.pairs, new)
            answers = [self._fits(pair >> 32, pair & 0xFFFFFFFF) for pair in new.tolist()]
            self.pairs, self.fitting = np.insert(self.pairs, at, new), np.insert(self.fitting, at, answers)
            places = np.searchsorted(self.pairs, pairs)
        return self.fitting[places]

    def fits_one(self, first: int, second: int) -> bool:
        pair = first << 32 | second
        if pair not in self.single:
            if len(self.single) > MOST_PAIRS:
                self.single.clear()
            self.single[pair] = self._fits(first, second)
        return self.single[pair]

    def last_tokens(self, pieces: list[bytes]) -> np.ndarray:
        """The last token of every prefix: a row for each piece, a column for each length."""
        sizes = np.array([len(piece) for piece in pieces])
        order = np.argsort(-sizes, kind="stable")
        joined, starts = np.frombuffer(b"".join(pieces), np.uint8), (np.cumsum(sizes) - sizes)[order]
        last = np.full((int(sizes.max()) + 1, len(pieces)), -1, np.int32)
        state = np.zeros(len(pieces), np.int32)
        for end in range(1, len(last)):
            going = np.searchsorted(-sizes[order], -end, "right")
            state = self.step[state[:going], joined[starts[:going] + end - 1]]
            waiting, token = np.arange(going), self.longest_end[state]
            while len(waiting):
                before = end - self.sizes[token]
                right = before == 0
                right[~right] = self.fits(last[before[~right], waiting[~right]], token[~right])
                last[end, waiting[right]] = token[right]
                waiting, token = waiting[~right], self.shorter_end[token[~right]]
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return last[:, back]

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece, as little-endian unsigned 32-bit integers."""
        last, ends = self.last_tokens(pieces), np.array([len(piece) for piece in pieces])
        found, counts = np.zeros(last.shape, "<u4"), np.zeros(len(pieces), np.int64)
        going = np.flatnonzero(ends)
        while len(going):
            token = last[ends[going], going]
            counts[going] += 1
            found[-counts[going], going] = token
            ends[going] -= self.sizes[token]
            going = going[ends[going] > 0]
        rows, width = found.T.tobytes(), 4 * len(found)
        return [rows[(i + 1) * width - 4 * n : (i + 1) * width] for i, n in enumerate(counts.tolist())]


class PrefixTable:
    """The last token of each prefix of some bytes that are merged together, open to changes."""

    def __init__(self, vocabulary: Vocabulary, content: bytes = b""):
        self.vocabulary, self.content = vocabulary, b""
        self.last: list[int] = []
        self.states = [0]
        self.append(content)

    def _add(self, byte: int) -> None:
        vocabulary, end = self.vocabulary, len(self.states)
        self.states.append(int(vocabulary.step[self.states[-1], byte]))
        token = int(vocabulary.longest_end[self.states[-1]])
        while vocabulary.sizes[token] < end and not vocabulary.fits_one(self.last[end - vocabulary.sizes[token] - 1], token):
            token = int(vocabulary.shorter_end[token])
        self.last.append(token)

    def append(self, more: bytes) -> None:
        self.content += more
        for byte in more:
            self._add(byte)

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of the bytes from ``start`` to ``stop``; returns how many places were encoded.

        A last token depends on no more places than the longest token has bytes.  Once that
        many behind the edit are as before, so are all others.
        """
        last, states, behind = self.last, self.states, stop - start - len(new)
        self.content = self.content[:start] + new + self.content[stop:]
        self.last, self.states = last[:start], states[: start + 1]
        agreed = 0
        for end in range(start + 1, len(self.content) + 1):
            self._add(self.content[end - 1])
            agreed = agreed + 1 if end > start + len(new) and last[end + behind - 1] == self.last[-1] else 0
            if agreed == self.vocabulary.longest:
                self.last += last[end + behind :]
                self.states += states[end + behind + 1 :]
                return end - start
        return len(self.content) - start

    def ids(self) -> bytes:
        """The encoding of all bytes, as little-endian unsigned 32-bit integers."""
        found, end = [], len(self.last)
        while end:
            found.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[found[-1]])
        return np.array(found[::-1], "<u4").tobytes()


class TextEncoder:
    """Texts to token ids.

    Text is cut by the vocabulary's pattern and each piece encoded by itself.  A word with the
    space before it always gets the same ids, so they are kept.  Only where a space
    meets other white space does the cut depend on what follows.
    """

    LOOSE_SPACE = re.compile(r" (?=\s|$)")
    SYMBOL = "\N{BULLET}"

    def __init__(self, path: str, kept: int = 200_000):
        self.vocabulary = Vocabulary(path)
        self.pattern = regex.compile(PATTERN)
        self.letter = regex.compile(r"[\p{L}\p{N}]")
        single_bytes = {bytes([i]): i for i in range(256)}
        self.letters = tiktoken.Encoding("letters", pat_str=r"[\p{L}\p{N}]", mergeable_ranks=single_bytes, special_tokens={})
        self.kept = kept
        self.parts: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        """The pieces of a text that are encoded separately.

        Letters that are newer than the vocabulary's own tables of Unicode count as symbols there.
        """
        shape = text
        if not text.isascii():
            known = set(self.letters.decode(self.letters.encode_ordinary(text)))
            newer = set(self.letter.findall(text)) - known
            if newer:
                shape = text.translate(dict.fromkeys(map(ord, newer), self.SYMBOL))
        return [text[m.start() : m.end()] for m in self.pattern.finditer(shape)]

    def _learn(self, known: dict[str, bytes], parts: set[str], before: str) -> None:
        """Add the ids of each part with ``before`` ahead of it."""
        cut = {part: [before + part] if part.isalpha() else self.split(before + part) for part in parts}
        ids = {}
        pieces = list(set().union(*cut.values()))
        short = [piece for piece in pieces if len(piece) <= SHORT_PIECE]
        for first in range(0, len(short), PIECES_AT_ONCE):
            some = short[first : first + PIECES_AT_ONCE]
            ids.update(zip(some, self.vocabulary.encode([piece.encode() for piece in some])))
        ids.update((piece, PrefixTable(self.vocabulary, piece.encode()).ids()) for piece in pieces if len(piece) > SHORT_PIECE)
        known.update((part, b"".join([ids[piece] for piece in pieces])) for part, pieces in cut.items())

    def __call__(self, texts: list[str]) -> list[bytes]:
        if len(self.parts) + len(self.spaced) > self.kept:
            self.parts.clear()
            self.spaced.clear()
        whole, words = [], []
        for text in texts:
            if self.LOOSE_SPACE.search(text):
                whole.append(self.split(text))
                words.append([])
            else:
                first, *rest = text.split(" ")
                whole.append([first])
                words.append(rest)
        self._learn(self.parts, set().union(*whole) - self.parts.keys(), "")
        self._learn(self.spaced, set().union(*words) - self.spaced.keys(), " ")
        part, spaced = self.parts.__getitem__, self.spaced.__getitem__
        return [b"".join([*map(part, w), *map(spaced, s)]) for w, s in zip(whole, words)]


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a vocabulary file, made once in each Python worker."""
    return TextEncoder(path)


@lru_cache(maxsize=2)
def token_bytes(path: str) -> pa.Array:
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return pa.array([ranks.get(i) for i in range(max(ranks) + 1)], pa.large_binary())


def encode(documents: DataFrame, vocabulary: str) -> DataFrame:
    """The token ids of every text: ``doc_id`` and ``ids``, little-endian unsigned 32-bit integers.

    ``vocabulary`` is a file of base64 tokens and their ranks, which every executor can
    read.  Strings that name special tokens are ordinary text.

    Null and empty texts have no ids (an empty value, not null).  Texts of any length are
    encoded whole.  Null and repeated ids are passed through.  An empty table gives no rows.
    Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = text_encoder(vocabulary)
        for batch in portions(batches, TEXT_AT_ONCE):
            ids = pa.array(to_ids([text.as_py() or "" for text in batch.column("text")]), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The bytes that token ids stand for, added to the columns of ``encode`` as ``content``.

    Null ids count as none.  An id that the vocabulary lacks is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(vocabulary)
        for batch in batches:
            contents = []
            for ids in batch.column("ids"):
                found = tokens.take(pa.array(np.frombuffer(ids.as_py() or b"", "<u4")))
                if found.null_count:
                    raise ValueError("an id stands for no token of the vocabulary")
                contents.append((found.buffers()[2] or pa.py_buffer(b"")).to_pybytes())
            columns = [batch.column("doc_id"), batch.column("ids"), pa.array(contents, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "content"])

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, content binary")
