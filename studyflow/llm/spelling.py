"""Rare spellings grouped with the frequent word that they are most likely meant to be.

Two words are near if one edit turns one into the other.  To find all near words, the vocabulary is held as a
minimal automaton, which is composed with a transducer that makes exactly one edit, and with itself again:
every path through the composition spells a pair of near words.

The automaton of a whole corpus would not fit into one task.  An edit lies in one quarter of a word, and the
other three stay as they are.  Read from behind that quarter, around the end and up to it, near words lead from
the initial state to the same state, so each such state is a partition of its own with an automaton of the
quarters that follow.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyflow.llm.storage import stored

WORD = re.compile("[a-zÀ-ÿ]+")
MIN_LETTERS = 6
MIN_COUNT = 5
#: A word is a variant of one that is at least this many times as frequent.
RATIO = 5
#: Parts of a word that may hold the edit.
PARTS = 4


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and its number of occurrences ``n`` in all texts, for words that are long and frequent enough.

    Words are runs of Latin letters up to U+00FF; only A to Z are lower-cased.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch.column(0):
                # Bytes lower-case ASCII letters alone.
                counts.update(WORD.findall((text.as_py() or b"").lower().decode()))
            words = [w for w in counts if len(w) >= min_letters]
            yield pa.record_batch([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())], ["word", "n"])

    counted = docs.select(F.col("text").cast("binary")).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class State:
    """A state of an automaton: its transitions by letter, and whether a word may end here."""

    __slots__ = ("final", "next")

    def __init__(self):
        self.next: dict[str, State] = {}
        self.final = False


def minimal_acceptor(words: list[str]) -> State:
    """The smallest automaton that accepts exactly the given words (sorted, distinct)."""
    root, known = State(), {}
    open_: list[tuple[State, str, State]] = []

    def close(depth: int) -> None:
        # States below this depth can no longer change; equal ones become one.
        while len(open_) > depth:
            parent, letter, state = open_.pop()
            form = (state.final, *((c, id(s)) for c, s in state.next.items()))
            parent.next[letter] = known.setdefault(form, state)

    before = ""
    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(word, before, strict=False)) if a != b), min(len(word), len(before)))
        close(shared)
        state = open_[-1][2] if open_ else root
        for letter in word[shared:]:
            child = State()
            state.next[letter] = child
            open_.append((state, letter, child))
            state = child
        state.final = True
        before = word
    close(0)
    return root


def _endings(one: State, other: State) -> Iterator[str]:
    """What both states accept."""
    paths = [(one, other, "")]
    while paths:
        a, b, read = paths.pop()
        if a.final and b.final:
            yield read
        paths += ((a.next[c], b.next[c], read + c) for c in a.next.keys() & b.next.keys())


def one_edit_pairs(acceptor: State) -> Iterator[tuple[str, str]]:
    """Accepted pairs where one letter is replaced (smaller word first) or one is put in (shorter word first)."""
    paths = [(acceptor, "")]
    while paths:
        state, read = paths.pop()
        for letter, after in state.next.items():
            for end in _endings(state, after):
                yield read + end, read + letter + end
            for other, instead in state.next.items():
                if letter < other:
                    for end in _endings(after, instead):
                        yield read + letter + end, read + other + end
            paths.append((after, read + letter))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words from ``word`` and ``n``, each once: ``a``, ``a_n``, ``b`` and ``b_n``."""
    # Of two near words the shorter has `size` letters; a word may be the shorter one or the longer.
    sizes = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size"))
    parts = sizes.select("*", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    start = F.floor(F.col("size") * F.col("part") / PARTS).cast("int")
    end = F.floor(F.col("size") * (F.col("part") + 1) / PARTS).cast("int")
    placed = parts.select("word", "n", "size", start.alias("start"), (F.col("size") - end).alias("behind"))
    open_length = F.length("word") - F.col("start") - F.col("behind")
    around = F.concat(F.substr("word", F.lit(1), F.col("start")), F.substr("word", F.col("start") + open_length + 1))
    keyed = placed.select("size", "start", around.alias("around"), F.substr("word", F.col("start") + 1, open_length).alias("open"), "n")

    def compose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found: list[tuple] = []
        for (_, start, around), members in groupby(rows, itemgetter(0, 1, 2)):
            counts = {open_: n for *_, open_, n in members}
            if len(counts) > 1:
                head, tail = around[:start], around[start:]
                for a, b in one_edit_pairs(minimal_acceptor(sorted(counts))):
                    found.append((head + a + tail, counts[a], head + b + tail, counts[b]))
            if len(found) >= 10_000:
                yield _pairs(found)
                found = []
        yield _pairs(found)

    sorted_ = keyed.repartition("size", "start", "around").sortWithinPartitions("size", "start", "around")
    return sorted_.mapInArrow(compose, "a string, a_n long, b string, b_n long").distinct()


def _pairs(found: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*found, strict=True)) or [[]] * 4
    kinds = (pa.string(), pa.int64()) * 2
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["a", "a_n", "b", "b_n"])


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each ``word`` leads to, following ``form`` from word to word.

    Counts grow fivefold with every step, so chains are short; each pass doubles the part of them that is covered.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        roots = moved.drop("moved")


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """Every word of the vocabulary with the more frequent word that it is a variant of.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.  ``form`` is the near word with the largest
    count (ties: the smaller word) if that is at least ``ratio`` times the word's own, otherwise null; ``root`` is where
    following forms ends.  Null texts have no words; repeated rows count each time; only ``text`` is read; an
    empty table gives an empty result.
    """
    words = stored(word_counts(docs, min_letters, min_count), "words")
    pairs = stored(near_words(words), "near-words")
    near = pairs.select(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("less"), F.col("b").alias("other")).alias("near")).union(
        pairs.select("b", F.struct(-F.col("a_n"), "a"))
    )
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("best"))
    joined = words.join(best, "word", "left")
    form_n = -F.col("best.less")
    variant = form_n >= F.col("n") * ratio
    known = stored(
        joined.select(
            "word", F.when(variant, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(variant, form_n).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
