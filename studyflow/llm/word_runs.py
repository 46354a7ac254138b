"""Periodic runs: stretches of a text in which the same few words repeat over and over.

A stretch with period q repeats itself q words on, so it shows as a long common extension of two positions q
apart.  Extensions are answered from a sorted sample of suffixes: positions whose remainder by seven lies in a
difference cover.  Any two positions reach sampled ones after the same few words, which are compared one by one;
from there the smallest common prefix between two ranks, found in a sparse table, tells how far they agree.

A run of at least four periods agrees with itself over three, so for each period only every third multiple of it
need be tried as a start.  Summed over all periods, that grid has about n log n / 3 positions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Positions with these remainders are sampled; every remainder is a difference of two of them.
COVER, PERIOD = (0, 1, 3), 7
MIN_WORDS = 6
MIN_REPEATS = 4
#: Texts are put together up to this many words, which bounds memory; a longer text is taken on its own.
BLOCK_WORDS = 1 << 20

RUNS = "array<struct<start:long,length:long,period:long>>"


def _shift_table() -> np.ndarray:
    """For two remainders, the fewest words after which both positions are sampled."""
    reach = range(PERIOD)
    return np.array([[next(d for d in reach if (i + d) % PERIOD in COVER and (j + d) % PERIOD in COVER) for j in reach] for i in reach])


_SHIFT = _shift_table()
_SLOT = np.array([COVER.index(r) if r in COVER else -1 for r in range(PERIOD)])


class Extensions:
    """Longest common extensions of positions in a sequence of numbers (int32) whose last one occurs once."""

    def __init__(self, words: np.ndarray):
        blocks = len(words) // PERIOD + 2
        self._words = np.full(blocks * PERIOD, -1, np.int32)
        self._words[: len(words)] = words
        starts = (np.arange(blocks - 1)[:, None] * PERIOD + np.array(COVER)).ravel()
        levels = self._sorted_prefixes(starts)
        self._rank = levels[-1]
        order = np.empty(len(starts), np.int32)
        order[self._rank] = np.arange(len(starts), dtype=np.int32)
        self._table = self._minima(self._common(levels, starts, order[:-1], order[1:]))

    def _sorted_prefixes(self, starts: np.ndarray) -> list[np.ndarray]:
        """Ranks of the sampled suffixes by their first 7, 14, 28, … words, until all differ.

        The rank is the number of smaller suffixes, so only those that still share one are sorted again.
        """
        count = len(starts)
        rank = np.zeros(count, np.int32)
        open_ = np.arange(count)
        for k in range(PERIOD):
            rank, open_ = self._refined(rank, open_, self._words[starts[open_] + k])
        levels, step = [rank], len(COVER)
        while len(open_):
            behind = open_ + step
            following = np.where(behind < count, levels[-1][np.minimum(behind, count - 1)], -1 - open_)
            rank, open_ = self._refined(levels[-1], open_, following)
            levels.append(rank)
            step *= 2
        return levels

    @staticmethod
    def _refined(rank: np.ndarray, open_: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks after the suffixes that share one are told apart by what follows, and those still sharing one."""
        if not len(open_):
            return rank, open_
        keys = (rank[open_].astype(np.int64) << 32) + (following.astype(np.int64) + (1 << 31))
        order = np.argsort(keys, kind="stable")
        keys, members = keys[order], open_[order]
        at = np.arange(len(keys))
        old = keys >> 32
        group = np.maximum.accumulate(np.where(np.r_[True, old[1:] != old[:-1]], at, 0))
        first = np.r_[True, keys[1:] != keys[:-1]]
        same = np.maximum.accumulate(np.where(first, at, 0))
        new = rank.copy()
        new[members] = old + same - group
        alone = first & np.r_[first[1:], True]
        return new, np.sort(members[~alone])

    def _common(self, levels: list[np.ndarray], starts: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Words that pairs of sampled suffixes have in common at their start."""
        one, other = one.astype(np.int64), other.astype(np.int64)
        length = np.zeros(len(one), np.int32)
        last = len(starts) - 1
        for level in range(len(levels) - 1, -1, -1):
            rank = levels[level]
            equal = (rank[np.minimum(one, last)] == rank[np.minimum(other, last)]) & (np.maximum(one, other) <= last)
            one, other = one + equal * (len(COVER) << level), other + equal * (len(COVER) << level)
            length += equal * np.int32(PERIOD << level)
        end = len(self._words) - 1
        a, b = starts[np.minimum(one, last)], starts[np.minimum(other, last)]
        going = np.maximum(one, other) <= last
        for k in range(PERIOD):
            going &= self._words[np.minimum(a + k, end)] == self._words[np.minimum(b + k, end)]
            length += going
        return length

    @staticmethod
    def _minima(values: np.ndarray) -> list[np.ndarray]:
        """Sparse table: row k holds the smallest of each 2 ** k neighbours."""
        table = [values]
        while len(table[-1]) > 1 << (len(table) - 1):
            step = 1 << (len(table) - 1)
            table.append(np.minimum(table[-1][:-step], table[-1][step:]))
        return table

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many words the sequences from two different positions have in common."""
        shift = _SHIFT[one % PERIOD, other % PERIOD]
        length = np.zeros(len(one), np.int64)
        going = np.ones(len(one), bool)
        for k in range(PERIOD - 1):
            going &= (k >= shift) | (self._words[one + np.minimum(k, shift)] == self._words[other + np.minimum(k, shift)])
            length += going & (k < shift)
        a, b = (one + shift)[going], (other + shift)[going]
        ranks = [self._rank[x // PERIOD * len(COVER) + _SLOT[x % PERIOD]] for x in (a, b)]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level):
            here = level == k
            found[here] = np.minimum(self._table[k][low[here]], self._table[k][high[here] - (1 << k)])
        length[going] += found
        return length


def runs_in(words: np.ndarray, longest: int) -> np.ndarray:
    """Start, length and smallest period of every run, one per row, by start and period.

    ``words`` numbers the words of one or more texts, each followed by a number that occurs nowhere else;
    ``longest`` is the length of the longest text.
    """
    starts, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for period in range(1, longest // MIN_REPEATS + 1):
        step = (MIN_REPEATS - 1) * period
        ahead = words[period::step]
        hits = np.flatnonzero(words[::step][: len(ahead)] == ahead)
        if len(hits):
            starts.append(hits * step)
            periods.append(np.full(len(hits), period))
    start, period = np.concatenate(starts), np.concatenate(periods)
    if not len(start):
        return np.zeros((0, 3), np.int64)
    behind = len(words) - 1 - start
    # Read backwards, the first text needs an end of its own; -2 is no word's number.
    back = Extensions(np.append(words[::-1], np.int32(-2))).common(behind, behind - period) - 1
    length = back + period + Extensions(words).common(start, start + period)
    long_enough = length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
    found = np.stack([start - back, length, period], 1)[long_enough]
    # A stretch also repeats itself after multiples of its period; the smallest one counts.
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    new = np.r_[True, (found[1:, :2] != found[:-1, :2]).any(1)][: len(found)]
    found = found[new]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _blocks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """Words of the texts, a bounded number at a time."""
    block, size = [], 0
    for text in texts:
        words = (text.as_py() or b"").split()
        if block and size + len(words) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append(words)
        size += len(words) + 1
    if block:
        yield block


def _found(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, bytes]]:
    """Runs of each text, and the text without what they repeat."""
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes)
    flat = [word for text in texts for word in (*text, b"")]
    numbers = pa.array(flat, pa.large_binary()).dictionary_encode().indices.to_numpy().astype(np.int32)
    numbers[ends - 1] = len(flat) + np.arange(len(texts))
    runs = runs_in(numbers, int(sizes.max()) - 1)
    owner = np.searchsorted(ends, runs[:, 0], side="right")
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    for number, words in enumerate(texts):
        mine = runs[cuts[number] : cuts[number + 1]] - [ends[number] - sizes[number], 0, 0]
        if len(mine):
            drop = np.zeros(len(words) + 1, np.int64)
            np.add.at(drop, mine[:, 0] + mine[:, 2], 1)
            np.add.at(drop, mine[:, 0] + mine[:, 1], -1)
            words = [w for w, d in zip(words, np.cumsum(drop)[:-1], strict=True) if not d]
        yield mine, b" ".join(words)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every document.

    A run is a stretch of at least six words that repeats itself at least four times and that neither neighbour
    continues; ``runs`` lists start (word number), length and smallest period by start, then period.
    ``collapsed`` is the text with each run cut to its first period, its words joined by single spaces.

    Words end at ASCII white space.  A null or blank text has no runs and an empty ``collapsed``; rows that share
    an id each keep a row; other columns play no part; an empty table gives an empty result.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in _blocks(batch.column(1)):
                runs, texts = zip(*_found(block), strict=True)
                offsets = pa.array(np.r_[0, np.cumsum([len(r) for r in runs])].astype(np.int32))
                columns = [pa.array(c) for c in np.concatenate(runs).astype(np.int64).T.copy()]
                lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, fields=list(kind.value_type)))
                ids = batch.column(0).slice(done, len(block))
                yield pa.record_batch([ids, lists, pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])
                done += len(block)

    source = docs.select("doc_id", F.col("text").cast("binary"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs {RUNS}, collapsed string"
    return source.mapInArrow(run, schema)
