"""Repeated words, byte-pair tokens and resampling, against brute-force versions on made-up texts."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken

from mostrador.llm import byte_pairs, language_model, periodic, resampling

SCHEMA = "doc_id bigint, text string, ids string, runs string, score string, content string, place string"


@pytest.fixture(scope="module")
def rows():
    """Invented texts with nulls, blanks, repeated rows, a long text, unusual letters and repeated phrases."""
    rng = random.Random(4)
    words = ["Gato", "perro", "Éter", "don't", "x", "12", "año", "漢字かな", "\U000323b0b", "é", "--", "a_b"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(80)]
    texts += ["b " + "Gato perro x " * k + "fin" for k in range(1, 9)] + ["uno uno\tuno\nuno uno uno", "z" * 3000]
    texts += [None, "", " \n\t ", "  two  spaces ", "x " * 9000, "a\r\n\r\n  b"]
    numbered = [(i, text) for i, text in enumerate(texts)] + [(None, "sin id"), (3, texts[3]), (3, texts[3])]
    return [row + ("clash",) * 5 for row in numbered]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def runs_by_comparing(words):
    """Every run, by comparing all words at every distance."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        end = 0
        while end < len(words) - period:
            start = end
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            stop = end + period
            shorter = (all(words[k] == words[k + p] for k in range(start, stop - p)) for p in range(1, period))
            if stop - start >= max(6, 4 * period) and end > start and not any(shorter):
                found.append((start, stop - start, period))
            end += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_of_random_words():
    rng = random.Random(1)
    for _ in range(60):
        texts = []
        for _ in range(rng.randrange(1, 9)):
            kinds, words = rng.choice([1, 2, 3, 50]), []
            for _ in range(rng.randrange(6)):
                unit = [b"%d" % rng.randrange(kinds) for _ in range(rng.randrange(1, 17))]
                words += (unit * rng.randrange(1, 9))[: rng.randrange(1, 120)]
            texts.append(words)
        found = [[(s, e - s, p) for s, e, p in runs.tolist()] for runs in periodic._search(texts)]
        assert found == [runs_by_comparing(words) for words in texts]


def test_runs_and_collapsed_texts(docs, rows, nothing):
    expected = Counter()
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_by_comparing(words) if len(words) < 5000 else [(0, len(words), 1)]
        repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected[doc_id, tuple(runs), " ".join(w for i, w in enumerate(words) if i not in repeats)] += 1
    found = periodic.repeated_runs(docs)
    assert Counter((r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in found.collect()) == expected
    report = {r.doc_id: r for r in periodic.run_report(found).collect()}
    assert (report[85].start, report[85].length, report[85].period, report[85].exponent_milli) == (1, 18, 3, 6000)
    assert report[0].start is None and report[90].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic.run_report(periodic.repeated_runs(nothing)).count() == 0


def test_tokens_are_the_library_s_and_decode_to_the_text(docs, rows, nothing, vocabulary):
    ranks = byte_pairs.text_encoder(vocabulary).vocabulary.ranks
    library = tiktoken.Encoding("library", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = Counter((i, np.array(library.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t, *_ in rows)
    found = byte_pairs.decode(byte_pairs.encode(docs, vocabulary), vocabulary).collect()
    assert Counter((r.doc_id, bytes(r.ids), bytes(r.content)) for r in found) == expected
    assert byte_pairs.decode(byte_pairs.encode(nothing, vocabulary), vocabulary).count() == 0


def test_appends_and_edits_equal_a_fresh_encoding(vocabulary):
    rng = random.Random(7)
    words = byte_pairs.text_encoder(vocabulary).vocabulary
    for letters in ["ab", "abcdefghijklmnopqrstuvwxyz", "0123456789abcdef"] * 40:
        content = "".join(rng.choices(letters, k=rng.randrange(400))).encode()
        table = byte_pairs.PrefixTable(words, content[:50])
        table.append(content[50:])
        assert table.ids() == words.encode([content])[0]
        start = rng.randrange(len(content) + 1)
        stop, new = min(len(content), start + rng.randrange(4)), content[: rng.randrange(5)]
        encoded = table.replace(start, stop, new)
        fresh = byte_pairs.PrefixTable(words, content[:start] + new + content[stop:])
        assert (table.last, table.states, table.content) == (fresh.last, fresh.states, fresh.content)
    assert encoded <= len(content)


def test_checksums_of_short_and_long_spans():
    rng = np.random.default_rng(3)
    content = rng.integers(0, 256, 2000).astype(np.uint8)
    starts = rng.integers(0, 1000, 300)
    ends = starts + np.concatenate([np.arange(1, 201), rng.integers(1, 1000, 100)])
    expected = [zlib.crc32(content[a:b].tobytes()) for a, b in zip(starts, ends)]
    assert resampling.crc32_of_spans(content, starts, ends).tolist() == expected


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_by_brute_force(docs, rows, nothing, longest):
    target = docs.where("doc_id % 7 = 0")

    def features(text):
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % 500 for run in runs]

    corpus = Counter(b for row in rows for b in features(row[1])[1])
    wanted = Counter(b for row in rows if row[0] is not None and row[0] % 7 == 0 for b in features(row[1])[1])
    totals = (corpus.total() + 500) / (wanted.total() + 500)
    expected = []
    for doc_id, text, *_ in rows:
        words, buckets = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) / (corpus[b] + 1) * totals)) for b in buckets)
        digits = hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8]
        noise = math.floor(-1000 * math.log(-math.log((int(digits, 16) + 0.5) / 4294967296)))
        expected.append((doc_id, len(buckets), weight, weight + noise, words))
    drawn = sorted((r for r in expected if r[4] >= 20), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    drawn = drawn[: len(drawn) * 30 // 100]
    found = resampling.resample(docs, target, percent=30, longest=longest, buckets=500).collect()
    assert Counter(map(tuple, (r[:4] for r in found))) == Counter(r[:4] for r in expected)
    assert [r.doc_id for r in sorted(found, key=lambda r: r.rank or 0) if r.rank] == [r[0] for r in drawn]
    assert resampling.resample(nothing, nothing).count() == 0


def test_word_probabilities_by_brute_force(docs, rows, nothing):
    """Base scores and known words; the long text and the repeated rows count like any other."""
    trained = docs.selectExpr("doc_id", "text", "coalesce(doc_id % 3 <> 0, false) AS train")

    def tokens(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        return ["".join(c.lower() if c.isascii() else c for c in word) for word in words] + ["\n"]

    counts = Counter(t for i, text, *_ in rows if i is not None and i % 3 for t in tokens(text))
    total, distinct = counts.total(), len(counts)
    expected = []
    for doc_id, text, *_ in rows:
        found = tokens(text)
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in found)
        expected.append((-1 if doc_id is None else doc_id, len(found), sum(counts[t] > 0 for t in found), total, base))
    scored = language_model.score_texts(trained, block_tokens=700).collect()
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in scored)
    assert [r[:4] for r in got] == [r[:4] for r in sorted(expected)]
    assert [r[4] for r in got] == pytest.approx([r[4] for r in sorted(expected)])
    assert language_model.score_texts(trained.limit(0)).count() == 0
