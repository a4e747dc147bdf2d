"""The corpus operators on small made-up rows, against brute force and round trips."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from mostrador.llm import disclosure, language_model, mixing, packing, phrases, quality, sharding, simhash, toxicity, urls

SCHEMA = "doc_id bigint, text string, source string, lang string, size string, spans string"


def made_up_rows():
    """Invented texts with nulls, blanks, repeats, a long text, and personal data that is made up."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 90))), f"s{i % 4 % 3}") for i in range(120)]
    rows += [(200 + i, rows[5][1], "s0") for i in range(30)]
    rows += [(300, None, "s0"), (301, "", None), (302, " \n\t ", "s1"), (None, "no id here", "s1"), (303, "x " * 5000, "s2")]
    rows += [(304, "mail a.b@c.example or +1 (202) 555-0100, host 10.0.0.256 and 10.0.0.25.", "s2"), rows[0], rows[0]]
    return [(i, t, s, "en", "clash", "clash") for i, t, s in rows]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_match_the_sources(docs, rows, nothing):
    dealt = sharding.interleave(docs, shards=5).toPandas()
    assert len(dealt) == len(rows)
    sizes = dealt.groupby("shard").slot.agg(["size", "max", "nunique"])
    assert sizes["size"].max() - sizes["size"].min() <= 1
    assert (sizes["max"] + 1 == sizes["size"]).all() and (sizes["nunique"] == sizes["size"]).all()
    hot = (dealt.source == "s0").groupby(dealt.shard).sum()
    assert hot.max() - hot.min() <= 2
    assert sharding.interleave(nothing, shards=5).count() == 0


def test_mixture_meets_its_targets(docs, rows, nothing):
    mixed = mixing.sample_to_targets(docs).toPandas()
    assert len(mixed) == len(rows) and (mixed["taken"] <= 2 * mixed["size"]).all()
    for _, part in mixed.groupby("source", dropna=False):
        assert abs(part["taken"].sum() - part["target"].iloc[0]) <= part["size"].max() / 2 + 1
    assert mixed.drop_duplicates("source")["target"].sum() == pytest.approx(1.5 * mixed["size"].sum())
    assert mixing.sample_to_targets(nothing).count() == 0


def test_mixture_prefers_long_documents_and_keeps_columns(spark):
    # One source of short and long invented texts; its target is met by half a copy of each on average.
    rows = [(i, "x " * (3 if i % 2 else 48), "s", 7, "a", "b", "c", 5) for i in range(6000)]
    columns = "doc_id bigint, text string, source string, draw int, chance string, cut string, whole string, priority int"
    mixed = mixing.sample_to_targets(spark.createDataFrame(rows, columns), weights=[1], share=0.5)
    assert mixed.columns[:8] == [c.split()[0] for c in columns.split(", ")]
    found = mixed.toPandas()
    assert (found.draw == 7).all() and (found.cut == "b").all() and (found.priority == 5).all()
    assert abs(found.taken.sum() - found.target[0]) <= 24
    taken = found.groupby("size").copies.mean()
    ratio = taken[48] / (1 - taken[48]) / (taken[3] / (1 - taken[3]))
    assert ratio == pytest.approx((49 / 4) ** 0.5, rel=0.15)


def test_repeated_words_by_brute_force(docs, rows, nothing):
    judged = quality.judge(docs).toPandas()
    expected = Counter()
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        expected[doc_id, len(words), len({j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)})] += 1
    found = [None if np.isnan(i) else int(i) for i in judged.doc_id]
    assert Counter(zip(found, judged.n_words, judged.n_repeat_words)) == expected
    assert quality.judge(nothing).count() == 0


def test_symbols_repeated_lines_and_bad_hosts(spark):
    # Invented texts: on one host nearly half are full of symbols, on the others one in twenty is.
    rng = random.Random(5)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(40))
    rows = [(100 * h + i, prose() + " ###" * 5 * (i % 20 < (9 if h == 7 else 1)), f"h{h}") for h in range(12) for i in range(60)]
    line = "one line of six words\n"
    rows += [(5000, prose() + "\n" + 5 * line, "h0"), (5001, prose() + "\n" + line, "h0")]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).toPandas()
    kept = judged.set_index("doc_id").kept
    assert not kept[judged[judged.host == "h7"].doc_id].any()
    assert kept[[i for i, _, h in rows if h != "h7" and i < 5000 and i % 100 % 20]].all()
    assert not kept[[0, 20, 5000]].any() and kept[5001]


def test_personal_data_is_found_and_redacted(docs, nothing):
    found = disclosure.find_personal_data(docs)
    spans = {(s["kind"], s["found"]) for r in found.where("doc_id = 304").collect() for s in r["spans"]}
    assert spans == {("email", "a.b@c.example"), ("phone", "+1 (202) 555-0100"), ("ip", "10.0.0.25")}
    text = found.where("doc_id = 304").select(disclosure.redact(found["text"], found["spans"])).first()[0]
    assert text == "mail <EMAIL> or <PHONE>, host 10.0.0.256 and <IP>."
    assert disclosure.find_personal_data(nothing).count() == 0


def test_words_that_reveal_an_entity(spark):
    # An invented nickname that stands by one address in different sentences, and nowhere else.
    texts = [f"{w} zorblax wrote from zor@x.example {w} today" for w in ("alpha", "beta", "gamma", "delta")]
    texts += [f"plain words number {i} wrote today" for i in range(60)]
    found = disclosure.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    words = {s["found"] for r in found.collect() for s in r["spans"] if s["kind"] != "email"}
    assert "zorblax" in words and "today" not in words


def test_copies_do_not_hide_revealing_words(spark):
    # The same kind of invented nickname and address; one of the texts has a thousand copies.
    texts = [f"{w} zorblax wrote from zor@x.example {w} today" for w in ("alpha", "beta", "gamma", "delta")]
    texts += [f"plain words number {i} wrote today" for i in range(60)] + texts[:1] * 1000
    found = disclosure.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    words = {s["found"] for r in found.collect() for s in r["spans"] if s["kind"] != "email"}
    assert "zorblax" in words and "today" not in words


def test_revealing_words_far_away_and_in_near_copies(spark):
    # Invented texts: a nickname stands 500 characters from its address; another address only has near copies.
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(300)]
    prose = lambda n: rng.choices(vocabulary, k=n)
    texts = [" ".join(["zorblax", *prose(80), "zor@x.example", *prose(20)]) for _ in range(5)]
    passage = [*prose(50), "quibbert", *prose(30), "qui@x.example", *prose(60)]
    for i in range(0, 140, 20):
        texts.append(" ".join([*passage[:i], f"edit{'abcdefg'[i // 20]}", *passage[i + 1 :]]))
    texts += [" ".join(prose(100)) for _ in range(200)]
    found = disclosure.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    words = {s["found"] for r in found.collect() for s in r["spans"] if s["kind"] != "email"}
    assert words == {"zorblax"}


def test_packing_round_trip(docs, rows, nothing):
    folder = os.environ["TOKENIZER_DIR"]
    packed = packing.pack(docs, folder, capacity=64, with_ids=True).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    expected = Counter(tuple(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [0]) for r in rows if r[0] and r[0] > 5)
    joined = Counter(
        tuple(np.concatenate(list(part.ids))) for _, part in packed[packed.doc_id > 5].sort_values("piece").groupby("doc_id")
    )
    assert joined == expected
    places = packed.sort_values(["sequence_id", "offset"])
    assert (places.groupby("sequence_id").length.cumsum() - places.length == places.offset).all()
    assert places.groupby("sequence_id").length.sum().max() <= 64
    assert packing.pack(nothing, folder).count() == 0


def test_tokens_of_loose_spaces():
    encode = packing.Encoder(os.environ["TOKENIZER_DIR"])
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("a  b", "a \n b", "a\n  b ", " a", "it's  x  y", "x <|endoftext|> y", "a\n\n b\tc"):
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_near_fingerprints_by_brute_force():
    rng = np.random.default_rng(1)
    centre = rng.integers(0, 2**64, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (3000, 3)).astype(np.uint64)
    prints = np.unique(centre[rng.integers(0, 40, 3000)] ^ np.bitwise_xor.reduce(flips, axis=1))
    pairs = {(int(a), int(b)) for x, y in simhash.near_pairs(prints, list(range(64)), 2) for a, b in zip(x, y)}
    left, right = np.nonzero(np.triu(np.bitwise_count(prints[:, None] ^ prints) <= 2, 1))
    assert {frozenset(p) for p in pairs} == {frozenset(p) for p in zip(prints[left].tolist(), prints[right].tolist())}


def test_near_duplicate_groups(docs, rows, nothing):
    grouped = simhash.group_near_duplicates(docs).toPandas()
    assert len(grouped) == len(rows)
    assert set(grouped[grouped.doc_id.between(200, 229)].component_id) == {5}
    assert simhash.group_near_duplicates(nothing).count() == 0


def test_phrases_survive_a_shift():
    rng = random.Random(8)
    shared = "".join(rng.choices("abcdefgh ", k=3000))
    moved = "some other beginning, " + shared
    a, b, other = phrases.fingerprints([shared, moved, "".join(rng.choices("abcdefgh ", k=3000))])
    assert phrases.likeness(a, b) > 0.8 and phrases.likeness(a, other) < 0.2


def test_every_text_meets_the_next(docs, rows, nothing):
    assert phrases.compare_with_next(docs).count() == len(rows)
    assert phrases.compare_with_next(docs.where("doc_id = 304")).first()["near_next"] == 1.0
    assert phrases.compare_with_next(nothing).count() == 0


def test_elias_fano_search(tmp_path):
    rng = np.random.default_rng(2)
    keys = np.unique(rng.integers(0, 2**64, 5000, dtype=np.uint64) >> np.uint64(3))
    counts = rng.integers(1, 500, len(keys))
    with open(tmp_path / "levels", "w+b") as file:
        trie = language_model.Trie(keys, counts, file)
        restored = language_model.restore(trie.codes_of(keys))
        assert np.abs(restored / counts - 1).max() < 0.05
        assert not trie.codes_of(keys[:-1] + np.uint64(1)).any() or np.isin(keys[:-1] + np.uint64(1), keys).any()


def test_model_prefers_known_word_order(spark, nothing):
    rows = [(i, "the small cat sat on the mat", True) for i in range(20)]
    rows += [(100, "the small cat sat on the mat", False), (101, "mat the on sat cat small the", False), (102, None, False)]
    scored = language_model.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string, train boolean")).toPandas()
    by_id = scored.set_index("doc_id")
    assert by_id.score[100] > by_id.score[101] and by_id.base_score[100] == pytest.approx(by_id.base_score[101])
    assert by_id.n_tokens[102] == 1 and (scored.train_tokens == 160).all()
    assert language_model.score_texts(nothing.selectExpr("doc_id", "text", "true as train")).count() == 0


def test_model_knows_word_triples(spark):
    rows = [(i, text, True) for i in range(20) for text in ("red fox runs", "old fox sleeps")]
    rows += [(100, "red fox runs", False), (101, "red fox sleeps", False)]  # every pair is as frequent in both
    scored = language_model.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string, train boolean")).toPandas()
    by_id = scored.set_index("doc_id")
    assert by_id.score[100] > by_id.score[101] + 0.3


def test_packed_keys_come_back():
    keys = np.random.default_rng(6).integers(0, 2**64, 1000, dtype=np.uint64)
    scattered = np.sort(language_model.mix(keys))
    assert set(language_model.unpack_keys(language_model.pack_keys(scattered)).tolist()) == set(keys.tolist())
    assert len(language_model.unpack_keys(b"")) == 0


def test_toxicity_tolerates_changed_insults(spark, docs, rows, nothing):
    # Invented texts; "grobnik" is a made-up insult.
    rng = random.Random(4)
    plain = [" ".join("".join(rng.choices("abcdefghilmnoprst", k=6)) for _ in range(30)) for _ in range(300)]
    model = toxicity.train([t + " grobnik" for t in plain[:60]], plain[60:])
    score = lambda text: model.probability(model.margins(toxicity.units(text)).max())
    assert min(score("you grobnik"), score("you gr0bnik"), score("g r o b n i k you")) > 0.5 > score(plain[0])
    assert toxicity.score_texts(docs, model).count() == len(rows)
    assert toxicity.score_texts(nothing, model).count() == 0


def test_toxicity_learns_short_insults_from_whole_texts():
    # Invented texts; "zug" is a made-up insult among words that toxic and clean texts share.
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefghilmnoprst", k=rng.randrange(2, 8))) for _ in range(500)]
    text = lambda *more: " ".join([*rng.choices(vocabulary, k=40), *more])
    model = toxicity.train([text("zug") for _ in range(60)], [text() for _ in range(240)])
    score = lambda text: model.probability(model.margins(toxicity.units(text)).max())
    assert min(score(text("zug")) for _ in range(40)) > 0.5
    assert np.mean([score(text()) > 0.3 for _ in range(100)]) < 0.05


def test_url_rules_and_templates(spark):
    rules = [("allow", "com", "/"), ("block", "a.com", "/x/")]
    pages = [(1, "http://A.com/x/1"), (2, "http://b.com/x/1?q"), (3, None), (4, "http://xa.com/x/"), (5, "http://c.org/p#f")]
    found = urls.judge_urls(spark.createDataFrame(pages, "page_id bigint, url string"), rules).collect()
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found}
    assert got == {
        1: ("a.com", "/x/1", "a.com/x/", "block"),
        2: ("b.com", "/x/1", "com/", "allow"),
        3: ("", "", None, "allow"),
        4: ("xa.com", "/x/", "com/", "allow"),
        5: ("c.org", "/p", None, "allow"),
    }


def test_url_verdicts_do_not_depend_on_the_number_of_pages(spark):
    rules = [("block", "net", "/es/"), ("block", "net", "/fr/")]
    paths = ["es/a", "es/b", "es/c", "fr/a", "fr/b", "fr/c", "de/a", "de/b"]
    for times in (1, 10):
        pages = [(i, f"http://small.net/{path}") for i, path in enumerate(paths * times)]
        found = urls.judge_urls(spark.createDataFrame(pages, "page_id bigint, url string"), rules).collect()
        assert {r["path"] for r in found if r["verdict"] == "allow"} == {"/de/a", "/de/b"}


def test_urls_of_a_branch_built_like_blocked_ones(spark):
    # Invented sites: /de/ is built like the blocked /es/ and /fr/, /tools/ is not.
    rules = [("block", "net", "/es/"), ("block", "net", "/fr/")]
    paths = [f"{s}/{kind}/deep/down/{i}" for s in ("es", "fr", "de") for kind in ("news", "shop") for i in range(10 if s != "de" else 5)]
    paths += [f"tools/{name}" for name in ("mail", "clock", "map")]
    for times in (1, 10):
        pages = [(i, f"http://site.net/{path}") for i, path in enumerate(paths * times)]
        found = urls.judge_urls(spark.createDataFrame(pages, "page_id bigint, url string"), rules).collect()
        assert len(found) == len(pages)
        assert {r["path"].split("/")[1] for r in found if r["verdict"] == "allow"} == {"tools"}
    nothing = spark.createDataFrame([], "page_id bigint, url string")
    assert urls.judge_urls(nothing, rules).count() == 0
