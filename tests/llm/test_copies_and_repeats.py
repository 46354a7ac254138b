"""Exact copies, periodic runs and spelling variants against brute force."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from studyflow.llm import exact_copies, spelling, word_runs
from studyflow.llm.workers import ship_library

COLUMNS = "doc_id long, text string, digest string, word string"
#: Odd texts made up for the tests.
ODD = [None, "", " \n\t ", "one two", "one \x0b two", "one  two ", "naïve naïve", "one two"]


def table(spark, texts, ids=None):
    """Documents with extra columns whose names the operators use themselves."""
    ids = ids or range(len(texts))
    return ship_library(spark).createDataFrame([(i, t, "x", "y") for i, t in zip(ids, texts, strict=True)], COLUMNS)


def plain_runs(words):
    """Every run, found by walking along each period; a stretch counts with its smallest one."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_periodic_runs(spark, monkeypatch):
    monkeypatch.setattr(word_runs, "BLOCK_WORDS", 300)
    dice = random.Random(5)
    texts = [*ODD, "tick tock " * 400]
    for _ in range(300):
        words = dice.choices("abcde"[: dice.randint(1, 5)], k=dice.randint(0, 90))
        start = dice.randint(0, len(words))
        period = dice.randint(1, 9)
        texts.append(" ".join(words[:start] + (words[start : start + period] * 20)[: len(words) - start]))
    rows = {r.doc_id: r for r in word_runs.periodic_runs(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        expected = plain_runs(words)
        assert [tuple(r) for r in rows[i].runs] == expected
        dropped = {w for s, n, p in expected for w in range(s + p, s + n)}
        assert rows[i].collapsed == b" ".join(w for k, w in enumerate(words) if k not in dropped).decode()
    assert word_runs.periodic_runs(table(spark, [])).count() == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants(spark):
    dice = random.Random(8)
    stems = ["".join(dice.choices("abcé", k=dice.randint(6, 9))) for _ in range(60)]
    words = ["lantern"] * 300 + ["lantirn"] * 50 + ["lantirm"] * 8
    for stem in stems:
        words += [stem] * dice.choice([3, 8, 60, 300])
        for _ in range(4):
            at = dice.randrange(len(stem))
            words += [stem[:at] + dice.choice(["", "ü", "a", stem[at] * 2]) + stem[at + 1 :]] * dice.choice([4, 6, 40])
    dice.shuffle(words)
    texts = [*ODD, *(" ".join(words[i : i + 50]).replace("a", "A", 5) for i in range(0, len(words), 50))]
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    got = {tuple(r) for r in spelling.spelling_variants(table(spark, texts)).collect()}
    assert got == {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert root("lantirm") == "lantern" and form["lantirm"] == "lantirn"
    assert spelling.spelling_variants(table(spark, [])).count() == 0


def weak(text):
    """A digest that many texts share, so that only a look at the full texts tells them apart."""
    return (F.length(text) % 3).cast("string")


@pytest.mark.parametrize("digest", [exact_copies.sha256, weak])
def test_exact_copies_arriving_in_parts(spark, scratch, digest):
    dice = random.Random(2)
    texts = [*ODD, *dice.choices(["a b", "a  b", "b a", "c", "dd"], k=200)]
    ids = [None, 7, 7, *range(10, len(texts) + 7)]
    dice.shuffle(ids)
    folder, state = f"{scratch}/docs", f"{scratch}/state"
    for part in (slice(0, 90), slice(90, None)):
        table(spark, texts[part], ids[part]).write.mode("append").parquet(folder)
        rows = exact_copies.exact_copies(spark, folder, state, digest).collect()
        groups = defaultdict(list)
        for i, text in list(zip(ids, texts, strict=True))[: part.stop]:
            words = "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in text or "")
            while "  " in words:
                words = words.replace("  ", " ")
            groups[words].append(i)
        expected = Counter()
        for members in groups.values():
            first = min(members, key=lambda i: (i is None, i))
            expected.update((i, first, len(members)) for i in members)
        assert Counter((r.doc_id, r.keep_id, r.group_size) for r in rows) == expected
        assert Counter(r.keep_id for r in rows if r.kept) == Counter(min(m, key=lambda i: (i is None, i)) for m in groups.values())


def test_exact_copies_of_an_empty_table(spark, scratch):
    table(spark, []).write.parquet(f"{scratch}/none")
    assert exact_copies.exact_copies(spark, f"{scratch}/none").count() == 0
