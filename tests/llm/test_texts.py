"""Operators on texts against brute force, the libraries they agree with, and exact round trips."""

import math
import time
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from studyflow.llm import copy_groups, golay, jobs, language_model, packing, piece_count, secret_scan, simhash, toxicity, word_encoding
from studyflow.llm.vocabulary import encoding, read_ranks, tokenizer_file
from studyflow.llm.workers import ship_library

RANKS, PIECES = tokenizer_file("byte_bpe_multi_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
LONG = " ".join(f"word{i % 997}" for i in range(60_000))
#: Odd rows made up for the tests: nulls, blanks, repeats, a very long text, rare characters.
TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog near the river"), (2, "the QUICK brown fox jumps over the lazy dog near the river"),
    (3, None), (4, ""), (5, "  \n "), (6, LONG), (6, LONG), (7, "日本語 ▁ <s> 😀\x00 naïve\r\n\tend  "), (None, "no id here at all"), (8, "don't stop  now"),
]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns carry names that the operators use themselves.
    return ship_library(spark).createDataFrame([(i, t, "x") for i, t in TEXTS], "doc_id long, text string, score string")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_golay_code_is_perfect():
    indices = golay.decode(np.arange(1 << golay.LENGTH, dtype=np.uint32))
    assert set(np.bincount(indices)) == {1 << 11}


def test_keys_meet_for_all_close_fingerprints():
    random = np.random.default_rng(3)
    ones = random.integers(0, 2**64, 3000, np.uint64)
    others = ones.copy()
    for _ in range(simhash.MAX_DISTANCE):
        others ^= np.uint64(1) << random.integers(0, 64, len(ones), np.uint64)
    keys = [set(zip(owners.tolist(), k.tolist())) for k, owners in map(simhash.candidate_keys, (ones, others))]
    assert {owner for owner, _ in keys[0] & keys[1]} == set(range(len(ones)))


@pytest.mark.parametrize("size", [5, 400])
def test_links_connect_what_all_pairs_connect(size):
    random = np.random.default_rng(size)
    prints = np.unique(random.integers(0, 2**64, 1, np.uint64) ^ sum(np.uint64(1) << random.integers(0, 12, size, np.uint64) for _ in range(3)))
    a, b = simhash.links_within_keys(np.zeros(len(prints), np.uint64), prints, 2)

    def groups(pairs):
        root = {int(p): int(p) for p in prints}
        for _ in root:
            for x, y in pairs:
                root[x] = root[y] = min(root[x], root[y])
        return root

    every = [(int(x), int(y)) for x in prints for y in prints if (int(x) ^ int(y)).bit_count() <= 2]
    assert groups(list(zip(a.tolist(), b.tolist()))) == groups(every)


def test_near_duplicates(docs, nothing):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(TEXTS) and simhash.near_duplicates(nothing).count() == 0
    group = {r.doc_id: r.component_id for r in rows}
    assert (group[1], group[2]) == (1, 1) and {group[i] for i in (3, 4, 5)} == {3} and group[6] == 6
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 3, 6, 7, 8, None}


def test_near_duplicates_are_dropped_by_row(spark):
    rows = [(1, "one two three"), (2, "one two three"), (2, "four five six"), (3, "seven eight"), (3, "seven eight"), (None, "nine ten"), (None, "nine ten")]
    kept = simhash.without_near_duplicates(ship_library(spark).createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[2], rows[3], rows[5]], key=str)


def test_token_counts_match_the_library(docs, nothing):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    got = Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in piece_count.token_counts(docs, PIECES).collect())
    assert got == Counter((i, len((t or "").encode()), len(library.encode(t or ""))) for i, t in TEXTS)
    assert piece_count.token_counts(nothing, PIECES).count() == 0


def test_encoding_matches_the_library_and_returns(docs, nothing):
    codec = encoding(read_ranks(RANKS))
    for block_bytes in (50, word_encoding.BLOCK_BYTES):
        rows = word_encoding.decode(word_encoding.encode(docs, RANKS, block_bytes=block_bytes), RANKS).collect()
        got = Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist()), bytes(r.decoded)) for r in rows)
        assert got == Counter((i, tuple(codec.encode_ordinary(t or "")), (t or "").encode()) for i, t in TEXTS)
    assert word_encoding.encode(nothing, RANKS, decoded=True).count() == 0


def test_language_model(docs, nothing, monkeypatch):
    training = F.coalesce(F.col("doc_id") != 2, F.lit(True))
    counts = Counter(w for i, t in TEXTS if i != 2 for w in [*(t or "").lower().encode().split(), None])
    total, distinct = sum(counts.values()), len(counts)

    def base(text):
        return sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in [*(text or "").lower().encode().split(), None])

    for most in (language_model.BROADCAST_BYTES, 1 << 15):  # one pass, and several
        monkeypatch.setattr(language_model, "BROADCAST_BYTES", most)
        rows = language_model.scored(docs, training).collect()
        assert sorted((r.doc_id or 0, round(r.base_score, 4)) for r in rows) == sorted((i or 0, round(base(t), 4)) for i, t in TEXTS)
        assert all(r.train_tokens == total and r.score <= 0 for r in rows)
        seen = next(r for r in rows if r.doc_id == 2)
        assert seen.score > seen.base_score  # its pairs were learned from its copy
    assert language_model.scored(nothing, training).count() == 0


def test_secrets(docs, nothing, spark):
    # Credentials made up for the test.
    key, mixed = "AKIA" + "QX7" * 6, "fJ8kQ2vXz7Lp0Rt5Wm3Yb9Ns"
    texts = ["é password = 'Sm4llBoats-2031' " + key, f"id {mixed}", "0123456789abcdef" * 2, "token=secret=abcdef", "a_long_function_name_2", None]
    table = ship_library(spark).createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.secret_spans] for r in secret_scan.secret_spans(table, RANKS).collect()}
    assert found[0][:2] == [("assign", 2, 29), ("access", 31, 53)] or found[0][0][:2] == ("assign", 2)
    assert found[1] == [("random", 3, 27)] and found[2] == [("hex", 0, 32)] and [s[0] for s in found[3]] == ["assign"]
    assert found[4] == found[5] == []
    clean = {r.doc_id: r.text for r in secret_scan.redacted(table, RANKS).collect()}
    assert clean[1] == "id [secret]" and clean[4] == texts[4] and clean[5] is None and key not in clean[0]
    assert secret_scan.redacted(docs, RANKS).count() == len(TEXTS) and secret_scan.secret_spans(nothing, RANKS).count() == 0


def test_random_keys_in_one_case_or_in_groups():
    # Keys made up for the test.
    codec = encoding(read_ranks(RANKS))
    for key in ("QWJXKZPLMVBNRTYHGFDS", "xkqzjwvprmtnbhgdlfscwqpz", "AB12-CD34-EF56-GH78-JK90"):
        assert secret_scan.find_spans(f"id {key}.", lambda t: len(codec.encode_ordinary(t))) == [("random", 3, 3 + len(key))]
    for name in ("a_long_function_name_2", "internationalization", "src/main/resources/table_10", "2024-01-02-03-04-05-06"):
        assert secret_scan.find_spans(name, lambda t: len(codec.encode_ordinary(t))) == []


def test_packing(docs, spark):
    random = np.random.default_rng(5)
    rows = [(i, int(random.integers(0, 300)), f"s{min(i % 7, 3)}" if i % 5 else None, i // 3) for i in range(500)] + [(None, None, None, None)]
    plan = packing.packed(spark.createDataFrame(rows, "doc_id long, size long, source string, cluster long"), 100).collect()
    sizes, bins = Counter(), {}
    for r in plan:
        sizes[r.doc_id] += r["size"]
        bins.setdefault(r.bin_id, []).append(r)
    assert dict(sizes) == {i: size or 0 for i, size, _, _ in rows}
    source, cluster = {r[0]: r[2] for r in rows}, {r[0]: r[3] for r in rows}
    for held in bins.values():
        assert sum(r["size"] for r in held) <= 100
        for kind in (source, cluster):
            names = [kind[r.doc_id] for r in held if kind[r.doc_id] is not None]
            assert len(names) == len(set(names))


def test_near_copies_are_packed_apart(spark, scratch):
    words = [f"word{i}" for i in range(300)]
    texts = [" ".join(words[:at] + ["changed"] + words[at:]) for at in (20, 100, 250)] + [None, "short"]
    rows = [(i, t, f"source{i}") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    plan = jobs.packed_documents(spark, scratch).collect()
    assert sorted(r.doc_id for r in plan) == [0, 1, 2, 3, 4]
    groups = copy_groups.with_copy_group(spark.read.parquet(f"{scratch}/documents.parquet"), ["doc_id"]).collect()
    assert len({r.cluster for r in groups if r.doc_id < 3}) == 1 and len({r.cluster for r in groups}) == 3
    assert len({r.bin_id for r in plan if r.doc_id < 3}) == 3


def test_toxicity_on_held_out_texts(docs, nothing, spark):
    random = np.random.default_rng(1)
    words = ["".join(random.choice(list("abdeiklnorst"), 6)) for _ in range(800)]

    def text(toxic):
        made = list(random.choice(words, random.integers(5, 200)))
        if toxic:  # forms of made-up insults; the ending is new each time
            made.insert(random.integers(len(made)), random.choice(["grumblo", "zwickig"]) + random.choice(words)[:3])
        return " ".join(made).encode()

    labels = [int(i % 4 == 0) for i in range(600)]
    classifier = toxicity.train([text(x) for x in labels], labels)
    scores = classifier.scores([text(x) for x in labels])
    assert np.mean((scores >= 0.5) == np.array(labels)) > 0.95
    rows = toxicity.with_toxicity(docs, classifier).collect()
    assert len(rows) == len(TEXTS) and all(0 <= r.toxicity <= 1 for r in rows) and toxicity.with_toxicity(nothing, classifier).count() == 0
    assert toxicity.train([], []).scores([b"anything"])[0] < 0.5


#: Texts made up to be as hard as possible to match, a million characters or so each.
HARD = {
    "separators": "+-" * 500_000 + "aB1c", "capitalized words": "Mr Quill " + "Word " * 200_000, "dotted parts": "me@" + "a." * 500_000 + "b",
    "initials": "Mr " + "A." * 500_000, "hyphens": "Mr Quill " + "A1-" * 300_000, "digits": "7" * 1_000_000, "spaces": "token" + " " * 1_000_000,
    "letters": "xQ" * 500_000, "numbers": "123-" * 250_000,
}


def test_sequences_hold_their_documents(docs):
    items = docs.withColumn("source", F.col("score"))
    parts = jobs.packed_corpus(items).collect()
    sequences, texts = {}, {}
    for r in sorted(parts, key=lambda r: (r.bin_id, r.position)):
        assert len(r.content) == r["size"]
        sequences[r.bin_id] = sequences.get(r.bin_id, b"") + r.content
    assert max(map(len, sequences.values())) == jobs.SEQUENCE_BYTES
    for r in sorted(parts, key=lambda r: r.start):
        texts[r.doc_id] = texts.get(r.doc_id, b"") + r.content
    assert all(texts[i] == (t or "").encode() for i, t in TEXTS if i != 6)
