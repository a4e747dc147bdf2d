"""Score texts for toxicity with a string-kernel support vector machine.

Two words are alike if they share many subsequences of four letters, each worth less
the more it is spread out.  An insult with letters inserted, dropped or inflected still
shares most of them.  The machine is trained on labelled texts, word by word, through
the kernel's values against a set of landmark words (the Nyström approximation).  At first
every word has the label of the texts it stands in; then only those words of toxic texts
stay toxic that the machine itself finds so, and it is trained again.  Since
the kernel sums over subsequences, the trained machine folds into one weight for each
subsequence, and scoring a word takes a few dozen table look-ups.

A text is as toxic as its most toxic word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.materialize import materialize
from .common import uniform

EDGE = 27  # stands before a word's first letter and after its last
BASE = 36
SPAN = 6  # letters that a subsequence may stretch over
DECAY = 0.5  # what each skipped letter costs
LONGEST = 24  # longer words are scored in overlapping pieces
# Signs that commonly stand in for letters.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
# Letters one by one, as in a word spelled out with spaces.
SPELLED = re.compile(r" [^\W\d_](?: [^\W\d_]){2,}(?= |$)")


def _letter_codes() -> np.ndarray:
    """The code of each character: 1 to 26 for a plain Latin letter, above ``EDGE`` for one
    with an accent, else 0."""
    codes = np.zeros(0x250, np.int32)
    for point in range(len(codes)):
        letter = LOOKALIKES.get(chr(point), chr(point).lower()[0])
        if "a" <= letter <= "z":
            codes[point] = ord(letter) - 96
        elif letter.isalpha():
            codes[point] = EDGE + 1 + ord(letter) % (BASE - EDGE - 1)
    codes[ord("\n")] = EDGE
    return codes


CODES = _letter_codes()
STEPS = [(0, *rest) for rest in combinations(range(1, SPAN), 3)]


def subsequences(words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """The words' four-letter subsequences: numbers, which of them exist, and their worth.

    Each item has a row per word.  Characters that are no letters are left out first.
    """
    points = np.frombuffer("".join(f"{w}\n" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    row = np.cumsum(points == 10) - (points == 10)
    code = np.where(points < len(CODES), CODES[np.minimum(points, len(CODES) - 1)], 0)
    row, code = row[code > 0], code[code > 0]
    at = np.arange(len(row)) - np.searchsorted(row, np.arange(len(words)))[row] + 1
    letters = np.zeros((len(words), LONGEST + SPAN + 2), np.int32)
    letters[:, 0] = EDGE
    letters[row, at] = code
    for steps in STEPS:
        parts = [letters[:, s : s + LONGEST] for s in steps]
        number = ((parts[0] * BASE + parts[1]) * BASE + parts[2]) * BASE + parts[3]
        yield number, parts[3] > 0, DECAY ** (steps[3] - 3)


@dataclass(frozen=True)
class Model:
    weights: np.ndarray  # by subsequence number
    offset: float
    slope: float  # from the margin of the most toxic word to log odds
    intercept: float

    def margins(self, words: Sequence[str]) -> np.ndarray:
        total = np.zeros(len(words))
        norm = np.full(len(words), 1e-9)
        for number, there, worth in subsequences(words):
            total += worth * (self.weights[number] * there).sum(axis=1)
            norm += worth**2 * there.sum(axis=1)
        return total / np.sqrt(norm) + self.offset

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.intercept, -30, 30)))


def units(text: str) -> list[str]:
    """The distinct words of a text, spelled-out ones joined, long ones in pieces."""
    text = text.lower()
    words = set(text.split())
    words.update(found.replace(" ", "") for found in SPELLED.findall(" " + text))
    for word in [w for w in words if len(w) > LONGEST]:
        words.remove(word)
        words.update(word[i : i + LONGEST] for i in range(0, len(word) - LONGEST // 2, LONGEST // 2))
    return list(words)


def kernel_features(words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
    """The kernel between each word and each landmark."""
    entries: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    norms = np.full(len(landmarks), 1e-9)
    for number, there, worth in subsequences(landmarks):
        row, _ = np.nonzero(there)
        entries.append((row, number[there], np.full(len(row), worth)))
        norms += worth**2 * there.sum(axis=1)
    row, number, worth = (np.concatenate(part) for part in zip(*entries))
    used, column = np.unique(number, return_inverse=True)
    table = np.zeros((len(used) + 1, len(landmarks)), np.float32)  # the last row is for all others
    np.add.at(table, (column, row), worth / np.sqrt(norms[row]))
    place = np.full(BASE**4, len(used))
    place[used] = np.arange(len(used))
    out = np.zeros((len(words), len(landmarks)), np.float32)
    for first in range(0, len(words), 2000):
        part = words[first : first + 2000]
        norm = np.full(len(part), 1e-9)
        for number, there, worth in subsequences(part):
            norm += worth**2 * there.sum(axis=1)
            where = place[number]
            shared = there & (where < len(used))
            for position in np.flatnonzero(shared.any(axis=0)):
                row = np.flatnonzero(shared[:, position])
                out[first + row] += worth * table[where[row, position]]
        out[first : first + 2000] /= np.sqrt(norm)[:, None]
    return out


def train_machine(
    features: np.ndarray, toxic: np.ndarray, cost: np.ndarray, penalty: float = 0.1, rounds: int = 30
) -> np.ndarray:
    """Weights, then the offset, of a linear machine with squared hinge loss, by Newton's method."""
    x = np.hstack([features, np.ones((len(features), 1), features.dtype)])
    y = np.where(toxic, 1.0, -1.0)
    w = np.zeros(x.shape[1])
    ridge = np.eye(len(w)) * penalty
    ridge[-1, -1] = 1e-6
    for _ in range(rounds):
        active = y * (x @ w) < 1
        weighted = x[active] * cost[active, None]
        new = np.linalg.solve(ridge + weighted.T @ x[active], weighted.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = (w + new) / 2
    return w


def fold(landmarks: Sequence[str], share: np.ndarray, offset: float) -> Model:
    """The machine with the given share of each landmark, as one weight for each subsequence."""
    weights, norms = np.zeros(BASE**4), np.full(len(landmarks), 1e-9)
    for _, there, worth in subsequences(landmarks):
        norms += worth**2 * there.sum(axis=1)
    for number, there, worth in subsequences(landmarks):
        row, _ = np.nonzero(there)
        np.add.at(weights, number[there], worth * (share / np.sqrt(norms))[row])
    return Model(weights.astype(np.float32), offset, 1.0, 0.0)


def train(
    toxic: list[str],
    clean: list[str],
    landmarks: int = 400,
    most_words: int = 6_000,
    passes: int = 3,
    sure: float = 0.4,
    cost: float = 200.0,
    seed: int = 5,
) -> Model:
    """Train on texts; with nothing to learn from, every text gets the same low score.

    A word counts by the share of toxic and of clean texts that it stands in, so one that
    is as common in both teaches nothing, and one seen in a single text very little.  After
    each of ``passes`` trainings only words with a margin above ``sure`` keep the label of their toxic
    texts.  Every fifth text is left out and sets the final odds.  The machine learns from up to ``most_words`` words of toxic texts, the most frequent ones, and from
    as many random and as many hard words of clean texts.
    """
    rng = np.random.default_rng(seed)
    numbers: dict[str, int] = {}

    def read(text: str) -> np.ndarray:
        found = {re.sub(r"^\W+|\W+$", "", w) for w in units(text)} - {""}
        return np.array([numbers.setdefault(w, len(numbers)) for w in sorted(found)], np.int32)

    bad, good = [read(t) for t in toxic], [read(t) for t in clean]
    left_out = bad[::5] + good[::5]
    is_bad = np.arange(len(left_out)) < len(bad[::5])
    bad, good = ([text for i, text in enumerate(texts) if i % 5] for texts in (bad, good))
    words = list(numbers)
    in_texts = lambda texts: np.bincount(np.concatenate([np.empty(0, np.int32), *texts]), minlength=len(words))
    pick = lambda some, n: some[np.sort(rng.permutation(len(some))[:n])]
    in_good = in_texts(good)
    harmless = np.flatnonzero(in_good)

    def learn(labelled: np.ndarray, texts: int, hardest: np.ndarray, varied: bool) -> tuple[Model, np.ndarray]:
        """A machine for words labelled toxic in so many of ``texts`` texts, and every word's margin."""
        positive = np.flatnonzero(labelled)
        positive = positive[np.argsort(-labelled[positive], kind="stable")][:most_words]
        negative = np.unique(np.concatenate([pick(harmless, most_words), hardest, positive[in_good[positive] > 0]]))
        # Words that toxic texts have more often than chance would give make the best landmarks.
        expected = (labelled + in_good)[positive] * texts / (texts + len(good))
        striking = positive[np.argsort((expected - labelled[positive]) / np.sqrt(expected + 1), kind="stable")]
        marks = [striking[: landmarks // 4], pick(striking[landmarks // 4 :], landmarks // 4), pick(negative, landmarks // 2)]
        chosen = [words[i] for i in np.unique(np.concatenate(marks))]
        # The same words with a letter pushed in, as people write them to get past filters.
        longer = [i for i in positive if varied and len(words[i]) > 2]
        places = [rng.integers(1, len(words[i])) for i in longer]
        pushed = [words[i][:at] + chr(97 + rng.integers(26)) + words[i][at:] for i, at in zip(longer, places)]
        rows = [words[i] for i in positive] + pushed + [words[i] for i in negative]
        is_toxic = np.arange(len(rows)) < len(positive) + len(pushed)
        counts = np.concatenate([labelled[positive], labelled[np.array(longer, int)] / 4, in_good[negative]])
        values, vectors = np.linalg.eigh(kernel_features(chosen, chosen).astype(float))
        root = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
        w = train_machine(kernel_features(rows, chosen) @ root, is_toxic, cost * counts / np.where(is_toxic, texts, len(good)))
        model = fold(chosen, root @ w[:-1], float(w[-1]))
        return model, np.concatenate([model.margins(words[i : i + 20_000]) for i in range(0, len(words), 20_000)])

    in_bad = in_texts(bad)
    if not in_bad.any() or not len(harmless):
        return Model(np.zeros(BASE**4, np.float32), -1.0, 1.0, -2.0)
    labelled, hardest = in_bad, harmless[:0]
    for turn in range(passes):
        model, margins = learn(labelled, len(bad), hardest, varied=turn > 0)
        labelled = np.where(margins > sure, in_bad, 0)
        if not labelled.any():
            break
        # The harmless words it takes for insults teach it most.
        hardest = harmless[np.argsort(-margins[harmless], kind="stable")[:most_words]]
    worst = np.array([margins[text].max() if len(text) else -2.0 for text in left_out])
    slope, intercept = _fit_odds(worst, is_bad)
    return Model(model.weights, model.offset, slope, intercept)


def _fit_odds(margin: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one number, slightly regularised."""
    x = np.stack([margin, np.ones(len(margin))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - toxic) + 0.1 * w
        w = w - np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 0.1 * np.eye(2), gradient)
    return float(max(w[0], 0.0)), float(w[1])


def fit(documents: DataFrame, labels: DataFrame, most_toxic: int = 2000, most_clean: int = 4000) -> Model:
    """Train on the documents (doc_id, text) that have labels (doc_id, toxic 0 or 1).

    About ``most_toxic`` and ``most_clean`` labelled documents are used, drawn by a hash
    of the id, so the driver's share of the work is bounded.  Rows without an id, a text
    or a label are skipped.
    """
    labels = labels.select("doc_id", "toxic").where("doc_id is not null and toxic in (0, 1)")
    found = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    share = {kind: most / max(found.get(kind, 0), 1) for kind, most in ((1, most_toxic), (0, most_clean))}
    drawn = uniform("doc_id") < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0])
    # Stored, so that Spark knows it is small and leaves the texts where they are.
    chosen = materialize(labels.where(drawn), "toxicity_sample").df
    rows = documents.select("doc_id", "text").where("text is not null").join(chosen, "doc_id").select("text", "toxic").collect()
    texts = lambda kind: sorted(r["text"] for r in rows if r["toxic"] == kind)
    return train(texts(1), texts(0))


def score_texts(documents: DataFrame, model: Model, kept_words: int = 400_000) -> DataFrame:
    """Add ``toxicity``, between 0 and 1, to every document.

    Null and empty texts score as texts without a toxic word; long ones are read whole.  Equal texts score the
    same.  Other columns are kept, except for one named ``toxicity``, which is replaced.
    An empty table stays empty.
    """
    documents = documents.drop("toxicity")
    shared = documents.sparkSession.sparkContext.broadcast(model)  # a fixed 7 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value, {}
        for batch in batches:
            worst = np.full(batch.num_rows, -2.0)
            for first in range(0, batch.num_rows, 500):
                texts = [units(t.as_py() or "") for t in batch.column("text")[first : first + 500]]
                if len(known) > kept_words:
                    known.clear()
                new = list({w for words in texts for w in words if w not in known})
                for i in range(0, len(new), 20_000):
                    part = new[i : i + 20_000]
                    known.update(zip(part, model.margins(part).tolist()))
                for i, words in enumerate(texts):
                    if words:
                        worst[first + i] = max(map(known.__getitem__, words))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(model.probability(worst))], [*batch.schema.names, "toxicity"]
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(run, f"{fields}, toxicity double")
