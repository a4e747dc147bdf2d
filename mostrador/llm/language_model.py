"""Score texts with an n-gram language model held in Elias-Fano tries.

The model is spread over shards, each a trie of the n-grams that hash to it.  A level
holds its contexts, where each context's successors start, and the successors, as
increasing integers in Elias-Fano form: a few bits each.  Every entry has one byte for
its quantised probability.  A look-up finds the context first and then searches only
among that context's successors.

Documents are cut into blocks.  A block sends each shard the distinct n-grams it holds,
once, both to be counted and to be looked up.  The shard adds up what the training
documents hold, builds its trie in a memory-mapped file, and sends back one byte for
each n-gram.  Words, pairs and longer n-grams go one length after the other, so that
memory does not grow with the model's order.  So neither the model nor its vocabulary
is ever in one place, and both may grow with the corpus.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.materialize import materialize
from ..session import scratch_path
from .phrases import mix

END = "\n"  # follows the last word of every text; no word contains it
SUCCESSOR_BITS = 30
STEPS = 8.0  # of the probability's logarithm to base 2, for each doubling


class Increasing:
    """Increasing integers in Elias-Fano form, readable from a memory map.

    The low bits of each number are stored as they are.  The high bits say which bucket
    a number is in; the buckets' sizes are stored in unary, a 1 for each number and a 0
    at the end of each bucket.
    """

    def __init__(self, values: np.ndarray, universe: int, file):
        self.size = len(values)
        self.low_bits = max(0, (universe // max(self.size, 1)).bit_length() - 1)
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        buckets = (universe >> self.low_bits) + 1
        unary = np.zeros(self.size + buckets, np.uint8)
        unary[high + np.arange(self.size)] = 1
        self.unary_bits = len(unary)
        self.unary = mapped(np.packbits(unary), file)
        low = values & np.uint64((1 << self.low_bits) - 1)
        planes = range(0, self.low_bits, 8)
        self.low = [mapped((low >> np.uint64(b)).astype(np.uint8), file) for b in planes]

    def ends(self) -> np.ndarray:
        """How many numbers there are up to the end of each bucket."""
        zeros = np.flatnonzero(np.unpackbits(self.unary, count=self.unary_bits) == 0)
        return np.append(0, zeros - np.arange(len(zeros)))

    def low_of(self, index: np.ndarray) -> np.ndarray:
        out = np.zeros(len(index), np.uint64)
        for plane, values in enumerate(self.low):
            out |= values[index].astype(np.uint64) << np.uint64(8 * plane)
        return out

    def get(self, index: np.ndarray, ends: np.ndarray) -> np.ndarray:
        bucket = np.searchsorted(ends, index, side="right") - 1
        return (bucket.astype(np.uint64) << np.uint64(self.low_bits)) | self.low_of(index)

    def find(self, wanted: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where each wanted number is, or -1: a binary search in its bucket."""
        bucket = (wanted >> np.uint64(self.low_bits)).astype(np.int64)
        low = wanted & np.uint64((1 << self.low_bits) - 1)
        first, stop = ends[bucket], ends[bucket + 1]
        last = stop.copy()
        while (open_ := np.flatnonzero(first < last)).size:
            middle = (first[open_] + last[open_]) // 2
            below = self.low_of(middle) < low[open_]
            first[open_[below]] = middle[below] + 1
            last[open_[~below]] = middle[~below]
        there = first < stop
        there[there] = self.low_of(first[there]) == low[there]
        return np.where(there, first, -1)


def mapped(values: np.ndarray, file) -> np.ndarray:
    """The same values, backed by the file instead of memory."""
    if not len(values):
        return values
    start = file.seek(0, 2)
    values.tofile(file)
    file.flush()
    return np.memmap(file, values.dtype, "r", start, values.shape)


class Trie:
    """The n-grams of one shard: keys with a context's hash above the successor's."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, file):
        contexts, starts = np.unique(keys >> np.uint64(SUCCESSOR_BITS), return_index=True)
        successors = keys & np.uint64((1 << SUCCESSOR_BITS) - 1)
        owner = np.repeat(np.arange(len(contexts), dtype=np.uint64), np.diff(np.append(starts, len(keys))))
        self.contexts = Increasing(contexts, 1 << (64 - SUCCESSOR_BITS), file)
        # Numbering successors within their context makes the whole level increasing.
        self.successors = Increasing((owner << np.uint64(SUCCESSOR_BITS)) | successors, len(contexts) << SUCCESSOR_BITS, file)
        self.codes = mapped(quantise(counts), file)
        self.directories = self.contexts.ends(), self.successors.ends()

    def codes_of(self, keys: np.ndarray) -> np.ndarray:
        """The quantised probability of each key's n-gram; 0 if the trie lacks it."""
        codes = np.zeros(len(keys), np.uint8)
        context = self.contexts.find(keys >> np.uint64(SUCCESSOR_BITS), self.directories[0])
        known = np.flatnonzero(context >= 0)
        within = (context[known].astype(np.uint64) << np.uint64(SUCCESSOR_BITS)) | (
            keys[known] & np.uint64((1 << SUCCESSOR_BITS) - 1)
        )
        place = self.successors.find(within, self.directories[1])
        codes[known[place >= 0]] = self.codes[place[place >= 0]]
        return codes


def quantise(counts: np.ndarray) -> np.ndarray:
    """One byte for an n-gram's share of the corpus, in logarithmic steps from a single occurrence."""
    return np.minimum(255, 1 + np.rint(STEPS * np.log2(counts))).astype(np.uint8)


def restore(codes: np.ndarray) -> np.ndarray:
    """The occurrences a quantised probability stands for."""
    return np.where(codes > 0, 2.0 ** ((codes - 1.0) / STEPS), 0.0)


class Codes(dict):
    """Numbers words in the order in which they appear."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def ngram_keys(hashes: np.ndarray, begins: np.ndarray, length: int) -> np.ndarray:
    """The key of the n-gram that ends at each token; 0 where its text has fewer tokens so far."""
    context = np.zeros(len(hashes), np.uint64)
    for back in range(1, length):
        moved = np.zeros(len(hashes), np.uint64)
        moved[back:] = hashes[:-back]
        context = mix(context + moved + np.uint64(back))
    successor = hashes >> np.uint64(64 - SUCCESSOR_BITS)
    keys = (context >> np.uint64(SUCCESSOR_BITS) << np.uint64(SUCCESSOR_BITS)) | successor
    keys[np.arange(len(hashes)) - begins < length - 1] = 0
    return keys


def unmix(values: np.ndarray) -> np.ndarray:
    """The integers that ``mix`` scattered to these."""
    for factor in (0xC4CEB9FE1A85EC53, 0xFF51AFD7ED558CCD):
        values = (values ^ (values >> np.uint64(33))) * np.uint64(pow(factor, -1, 1 << 64))
    return values ^ (values >> np.uint64(33))


def planes(values: np.ndarray) -> bytes:
    """All lowest bytes first, then all second ones: high bytes, mostly zero, compress to nothing."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(width, len(data) // width).T.copy().view(kind).ravel()


def pack_keys(scattered: np.ndarray) -> bytes:
    """Ascending scattered keys as the steps between them."""
    return planes(np.diff(scattered, prepend=np.uint64(0)))


def unpack_keys(data: bytes) -> np.ndarray:
    return unmix(np.cumsum(from_planes(data, np.uint64), dtype=np.uint64))


class Block:
    """Tokenised documents, and the n-grams they hold, one length at a time."""

    def __init__(self, row: dict, shards: int):
        self.tokens = from_planes(zstandard.decompress(row["tokens"]), np.int32)
        self.words = np.frombuffer(row["words"], np.uint64)
        self.lengths = np.asarray(row["lengths"], np.int64)
        self.train = np.repeat(np.asarray(row["train"], bool), self.lengths)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.shards = shards

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The distinct keys of this length in scattered order, and each token's place among them."""
        if length == 1:
            scattered, places = np.unique(mix(self.words), return_inverse=True)
            return scattered, places[self.tokens]
        begins = np.repeat(self.starts, self.lengths)
        return np.unique(mix(ngram_keys(self.words[self.tokens], begins, length)), return_inverse=True)

    def messages(self, length: int) -> Iterator[tuple[int, bytes, bytes]]:
        """For each shard with n-grams here: its number, these n-grams, and how often training texts here hold them.

        A message holds an n-gram at least, so there are never more messages than tokens.
        """
        scattered, places = self.ngrams(length)
        seen = np.bincount(places[self.train], minlength=len(scattered)).astype(np.uint32)
        # Each shard has an equal range of the scattered keys.
        bounds = np.array([(shard << 64) // self.shards for shard in range(1, self.shards)], np.uint64)
        cuts = [0, *np.searchsorted(scattered, bounds), len(scattered)]
        for shard, (start, stop) in enumerate(zip(cuts, cuts[1:])):
            if stop > start:
                yield shard, zstandard.compress(pack_keys(scattered[start:stop]), 1), zstandard.compress(planes(seen[start:stop]), 1)

    def scores(self, answers: list[dict], order: int, total: int, distinct: int, growth: float) -> list[np.ndarray]:
        """For each text: tokens, known tokens, the score by words alone, and the model's."""
        replies = {(a["length"], a["shard"]): a["reply"] for a in answers}

        def replied(length: int) -> list[bytes]:
            return [zstandard.decompress(replies[length, shard]) for shard in range(self.shards) if (length, shard) in replies]

        _, places = self.ngrams(1)
        known = np.concatenate([from_planes(part, np.uint32) for part in replied(1)])[places].astype(float)
        alone = (known + 1) / (total + distinct + 1)
        chance, shorter = alone, known
        for length in range(2, order + 1):
            scattered, places = self.ngrams(length)
            # Key 0, which scatters to 0, stands for texts with too few tokens so far.
            here = np.where(scattered == 0, 0.0, restore(np.frombuffer(b"".join(replied(length)), np.uint8)))[places]
            # The context is the shorter n-gram that ends one token earlier.
            context = np.maximum(np.append(0.0, shorter[:-1]), here)
            context[self.starts] = 0.0
            unseen = np.maximum(context, 1.0) ** growth
            chance = (here + unseen * chance) / (context + unseen)
            shorter = here
        summed = lambda values: np.add.reduceat(values, self.starts)
        return [self.lengths, summed((known > 0).astype(np.int64)), summed(np.log10(alone)), summed(np.log10(chance))]


def blocks_of(documents: DataFrame, most_tokens: int) -> DataFrame:
    """Cut documents (doc_id, text, train) into blocks of about ``most_tokens`` tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, number, held = TaskContext.get().partitionId() << 32, 0, 0
        codes, tokens, ids, lengths, train = Codes(), [], [], [], []

        def block() -> pa.RecordBatch:
            words = np.array([xxhash.xxh64_intdigest(word) for word in codes], np.uint64)
            row = {
                "block": [base + number],
                "doc_ids": [pa.concat_arrays(ids)],
                "lengths": [lengths],
                "train": [train],
                "tokens": [zstandard.compress(planes(np.concatenate(tokens)), 1)],
                "words": [words.tobytes()],
            }
            kinds = [pa.int64(), pa.list_(ids[0].type), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(row.values(), kinds)], list(row))

        for batch in batches:
            for i, text in enumerate(batch["text"]):
                words = (text.as_py() or b"").lower().split()
                words.append(END.encode())
                tokens.append(np.fromiter(map(codes.__getitem__, words), np.int32, len(words)))
                ids.append(batch["doc_id"].slice(i, 1))
                lengths.append(len(words))
                train.append(batch["train"][i].as_py())
                held += len(words)
                if held >= most_tokens:
                    yield block()
                    number, held = number + 1, 0
                    codes, tokens, ids, lengths, train = Codes(), [], [], [], []
        if lengths:
            yield block()

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"block bigint, doc_ids array<{kind}>, lengths array<bigint>, train array<boolean>, tokens binary, words binary"
    return documents.select("doc_id", F.col("text").cast("binary").alias("text"), "train").mapInArrow(run, schema)


def answer(asked: pa.Table) -> pa.Table:
    """Count a shard's n-grams of one length over all blocks, and answer every block.

    Words are answered with their counts, longer n-grams with quantised probabilities.
    """
    length, shard = asked["length"][0].as_py(), asked["shard"][0].as_py()
    wanted = [unpack_keys(zstandard.decompress(keys.as_py())) for keys in asked["keys"]]
    counts = np.concatenate([from_planes(zstandard.decompress(seen.as_py()), np.uint32) for seen in asked["seen"]])
    every = np.concatenate(wanted)[counts > 0]
    order = np.argsort(every)
    every, counts = every[order], counts[counts > 0][order].astype(np.int64)
    first = np.flatnonzero(np.append(True, every[1:] != every[:-1])) if len(every) else np.zeros(0, np.int64)
    known, counts = every[first], np.add.reduceat(counts, first) if len(first) else counts

    def count_of(keys: np.ndarray) -> np.ndarray:
        if not len(known):
            return np.zeros(len(keys), np.uint32)
        place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return np.where(known[place] == keys, counts[place], 0).astype(np.uint32)

    with tempfile.TemporaryFile() as file:
        look_up = count_of if length == 1 else Trie(known, counts, file).codes_of
        replies = [zstandard.compress(planes(look_up(keys)), 1) for keys in wanted]
    same = lambda value: pa.array([value] * len(wanted), pa.int64())
    return pa.table(
        {
            "block": asked["block"],
            "length": same(length),
            "shard": same(shard),
            "distinct": same(len(known)),
            "reply": pa.array(replies, pa.binary()),
        }
    )


def score_texts(
    documents: DataFrame, train: str = "train", order: int = 3, growth: float = 0.95, block_tokens: int = 2_000_000
) -> DataFrame:
    """Train on the documents whose ``train`` column is true and score all of them.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score.  A text's
    tokens are its words, with ASCII letters in lower case, and one end.  ``base_score``
    is its log10 probability by single words with one added to each count; ``score`` is
    the n-gram model's.  A context seen c times is expected to have c ** ``growth``
    different successors (Heaps' law), and as many occurrences are added to its own,
    spread like those after the next shorter context.

    Null and blank texts are an end alone.  Repeated rows each count.  A null in
    ``train`` means false.  Without any training text all words are unknown.  An empty
    table gives no rows; other columns are ignored.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", "text", F.coalesce(F.col(train), F.lit(False)).alias("train"))
    # Bucketed by block, so that the blocks stay where they are when the answers come back.
    table = f"blocks_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = blocks_of(rows, block_tokens).write.bucketBy(buckets, "block").option("path", scratch_path(spark, "tables", table))
    writer.saveAsTable(table)
    blocks = spark.table(table)
    trained = F.aggregate(
        F.zip_with("lengths", "train", lambda n, t: F.when(t, n).otherwise(0)), F.lit(0).cast("bigint"), lambda a, n: a + n
    )
    total, count = blocks.agg(F.sum(trained), F.count("*")).first()
    total, shards = int(total or 0), max(16, 2 * count // 3)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = Block({c: batch[c][row].as_py() for c in ("tokens", "words", "lengths", "train")}, shards)
                for length in range(1, order + 1):
                    shard, keys, seen = zip(*block.messages(length))
                    number = batch["block"].take(pa.array([row] * len(shard)))
                    sizes = pa.array([length] * len(shard), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [number, sizes, pa.array(shard, pa.int64()), pa.array(keys, pa.binary()), pa.array(seen, pa.binary())],
                        ["block", "length", "shard", "keys", "seen"],
                    )

    asked = blocks.mapInArrow(ask, "block bigint, length bigint, shard bigint, keys binary, seen binary")
    answers = asked.groupBy("length", "shard").applyInArrow(
        answer, "block bigint, length bigint, shard bigint, distinct bigint, reply binary"
    )
    answers = materialize(answers, "ngram_answers").df
    distinct = int(answers.where("length = 1").groupBy("shard").agg(F.max("distinct").alias("n")).agg(F.sum("n")).first()[0] or 0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = Block({c: batch[c][row].as_py() for c in ("tokens", "words", "lengths", "train")}, shards)
                columns = block.scores(batch["answers"][row].as_py(), order, total, distinct, growth)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][row].values, *map(pa.array, columns)],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score"],
                )

    gathered = answers.groupBy("block").agg(F.collect_list(F.struct("length", "shard", "reply")).alias("answers"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = blocks.join(gathered.hint("merge"), "block").mapInArrow(
        score, f"doc_id {kind}, n_tokens bigint, n_known bigint, base_score double, score double"
    )
    result = materialize(scored, "text_scores").df
    spark.sql(f"DROP TABLE {table}")  # the name only: the table's files stay with the other stored ones
    return result.withColumn("train_tokens", F.lit(total).cast("bigint"))
