"""Scoring texts with a bigram model held in a log-frequency Bloom filter.

The filter stores each word and word pair with its count, rounded down to a power of two: a pair seen eight
times is entered four times, as levels one to four.  A count is read by probing level after level until one
is missing.  The filter never misses what it holds and rarely reports what it does not, and takes little
more than a byte for a pair.

Counting cuts the keys into shares, so no task holds more than a bounded part.  The filter's segments follow
the last word of a pair, so a text's score is a sum over segments, and a corpus with a larger filter than one
broadcast may carry is scored in several passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyflow.llm.packed_columns import packed, unpacked
from studyflow.llm.storage import stored
from studyflow.llm.word_hashes import mixed, slices, words_of

END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text
PROBES = 6
BITS_PER_ENTRY = PROBES / math.log(2)
#: Weight of the single-word model in a pair's probability, as a number of sightings.
SMOOTHING = 8.0
#: Most bytes of filter and word counts sent to workers at a time.
BROADCAST_BYTES = 256 << 20
#: Text bytes whose words and pairs are counted in one share.
SHARE_BYTES = 32 << 20
#: Text bytes that one task counts before it hands its counts on.
COUNTED_BYTES = 16 << 20
_LOW_BITS = np.uint64((1 << 54) - 1)


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, the ends of texts included, and the place after each text's last token."""
    words = words_of(texts)
    return np.insert(words.hashes, words.text_ends, END), words.text_ends + np.arange(1, len(texts) + 1)


def _pairs(tokens: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the adjacent pairs and the place of each pair's second token; the key's top bits are that token's."""
    first = np.zeros(len(tokens), bool)
    first[np.r_[0, ends[:-1]].astype(np.int64)] = True
    second = np.flatnonzero(~first)
    before, word = tokens[second - 1], tokens[second]
    return (mixed(before * np.uint64(3) + word) & _LOW_BITS) | (word & ~_LOW_BITS), second


def _segment(keys: np.ndarray, segments: int) -> np.ndarray:
    return ((keys >> np.uint64(54)) % np.uint64(segments)).astype(np.int64)


def _levels(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts.astype(np.float64))[1]


def _typical(levels: np.ndarray) -> np.ndarray:
    """Middle of the counts that share a level."""
    return np.where(levels > 0, 1.5 * np.exp2(levels - 1) - 0.5, 0)


def _places(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and step of the probes for each key at a level, as 32-bit numbers."""
    hashes = mixed(keys + np.uint64(level * 0x632BE59BD9B4E019 & (1 << 64) - 1))
    return (hashes >> np.uint64(32)).astype(np.uint32), hashes.astype(np.uint32) | np.uint32(1)


def _scaled(places: np.ndarray, sizes: np.ndarray | np.uint64) -> np.ndarray:
    """Map 32-bit numbers evenly to places below the sizes."""
    return places.astype(np.uint64) * sizes >> np.uint64(32)


def _filter(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    size = 8 * (1 + int(levels.sum() * BITS_PER_ENTRY) // 8)
    bits = np.zeros(size, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        place, step = _places(keys[levels >= level], level)
        for _ in range(PROBES):
            bits[_scaled(place, np.uint64(size))] = True
            place = place + step
    return np.packbits(bits, bitorder="little")


@dataclass(frozen=True)
class Model:
    """The part of a model that one broadcast carries."""

    segments: int
    shares: int
    held: np.ndarray  # which segments are in it
    bits: np.ndarray
    offsets: np.ndarray  # first bit and size of each segment and share
    sizes: np.ndarray
    words: np.ndarray  # sorted, with their exact counts
    counts: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Level of each key, zero if it is not in the filter."""
        found = np.zeros(len(keys), np.int64)
        alive = np.arange(len(keys))
        own = _segment(keys, self.segments) * self.shares + (keys % np.uint64(self.shares)).astype(np.int64)
        level = 1
        while len(alive):
            place, step = _places(keys[alive], level)
            part = own[alive]
            offsets, sizes = self.offsets[part], self.sizes[part]
            hit = np.full(len(alive), True)
            for _ in range(PROBES):
                at = offsets + _scaled(place, sizes)
                hit &= self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & np.uint8(1) != 0
                place += step
            alive = alive[hit]
            found[alive] = level
            level += 1
        return found

    def exact(self, words: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.counts[at], 0)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def _count(shares: int):
    """Count words and pairs of some texts, by share."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (t.as_py() for batch in batches for t in batch.column(0))
        for some in slices(texts, COUNTED_BYTES):
            words, pairs = [], []
            for few in slices(some):
                tokens, ends = _tokens(few)
                words.append(tokens)
                pairs.append(_pairs(tokens, ends)[0])
            for kind, keys in ((0, words), (1, pairs)):
                keys, counts = np.unique(np.concatenate(keys), return_counts=True)
                own = (keys % np.uint64(shares)).astype(np.int64)
                order = np.argsort(own, kind="stable")
                ends = np.searchsorted(own[order], np.arange(shares + 1))
                for share in np.unique(own):
                    part = order[ends[share] : ends[share + 1]]
                    data = packed(key=keys[part], count=counts[part].astype(np.uint32))
                    yield pa.record_batch({"share": [int(share)], "kind": [kind], "data": [data]})

    return run


def _build(segments: int):
    """Total counts of one share, as a filter and a word list for each segment."""

    def run(rows: pa.Table) -> pa.Table:
        totals = []
        for kind in (0, 1):
            parts = [unpacked(d) for k, d in zip(rows.column("kind").to_pylist(), rows.column("data"), strict=True) if k == kind]
            columns = [np.concatenate([p.column(i).to_numpy() for p in parts] or [np.empty(0, np.uint64)]) for i in (0, 1)]
            totals.append(_summed(columns[0], columns[1].astype(np.int64)))
        (words, uses), (pairs, pair_uses) = totals
        keys = np.concatenate([words, pairs])
        levels = _levels(np.concatenate([uses, pair_uses]))
        of_key, of_word = _segment(keys, segments), _segment(words, segments)
        out = []
        for segment in range(segments):
            mine, own = of_key == segment, of_word == segment
            bits = _filter(keys[mine], levels[mine]).tobytes()
            out.append((segment, bits, words[own].tobytes(), uses[own].tobytes(), int(uses[own].sum()), int(own.sum())))
        share = rows.column("share")[0].as_py()
        names = ["segment", "bits", "words", "counts", "tokens", "distinct"]
        table = pa.table(dict(zip(names, map(list, zip(*out, strict=True)), strict=True)))
        return table.add_column(0, "share", pa.array([share] * segments, pa.int64()))

    return run


def trained(texts: DataFrame) -> tuple[DataFrame, int, int]:
    """Count all ``text`` rows; returns the stored model table and its numbers of shares and segments."""
    total = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    shares = 1 + total // SHARE_BYTES
    # Two keys for every two bytes of text at most, so no segment can outgrow a broadcast.
    segments = min(1024, 1 + int(total * (BITS_PER_ENTRY / 8 + 6)) // BROADCAST_BYTES)
    counted = texts.select(F.col("text").cast("binary")).mapInArrow(_count(shares), "share long, kind long, data binary")
    schema = "share long, segment long, bits binary, words binary, counts binary, tokens long, distinct long"
    return stored(counted.groupBy("share").applyInArrow(_build(segments), schema), "language-model"), shares, segments


def _load(rows: DataFrame, chosen: list[int], shares: int, segments: int) -> Model:
    """Bring some segments together on the driver, to be broadcast; their size was checked before."""
    places = segments * shares
    offsets, sizes = np.zeros(places, np.uint64), np.ones(places, np.uint64)
    bits, words, counts, end = [np.zeros(1, np.uint8)], [], [], 8
    for row in rows.where(F.col("segment").isin(chosen)).toLocalIterator():
        at = row.segment * shares + row.share
        offsets[at], sizes[at] = end, 8 * len(row.bits)
        bits.append(np.frombuffer(row.bits, np.uint8))
        words.append(np.frombuffer(row.words, np.uint64))
        counts.append(np.frombuffer(row.counts, np.int64))
        end += 8 * len(row.bits)
    keys = np.concatenate(words) if words else np.empty(0, np.uint64)
    uses = np.concatenate(counts).astype(np.uint32) if counts else np.empty(0, np.uint32)
    order = np.argsort(keys)
    held = np.isin(np.arange(segments), chosen)
    return Model(segments, shares, held, np.concatenate(bits), offsets, sizes, keys[order], uses[order])


SCORES = "n_tokens long, n_known long, base_part double, score double"


def _score(shared, total: int, distinct: int):
    """Each text's share of the scores that the broadcast segments decide."""

    def parts(model: Model, texts: list[bytes]) -> list[np.ndarray]:
        tokens, ends = _tokens(texts)
        starts = np.r_[0, ends[:-1]].astype(np.int64)
        words, places = np.unique(tokens, return_inverse=True)
        here = model.held[_segment(words, model.segments)]
        exact = np.where(here, model.exact(words), 0)
        about = np.where(here, _typical(model.levels(words)), 0)
        pairs, second = _pairs(tokens, ends)
        alone = (about + 1) / (total + distinct + 1)
        score = np.where(here, np.log10(alone), 0)[places]
        mine = here[places[second]]
        pairs, second = pairs[mine], second[mine]
        different, same = np.unique(pairs, return_inverse=True)
        seen = _typical(model.levels(different))[same]
        score[second] = np.log10(seen + SMOOTHING * alone[places[second]])
        # Every token but a text's last is the context of the next.
        context = np.where(here, np.log10(about + SMOOTHING), 0)[places]
        context[ends - 1] = 0
        values = (here[places] & (exact > 0)[places], np.log10(exact + 1)[places], score - context)
        return [np.diff(np.r_[0, ends]), *(np.add.reduceat(v.astype(t), starts) for v, t in zip(values, (int, float, float), strict=True))]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = [field.split()[0] for field in SCORES.split(", ")]
        for batch in batches:
            done = 0
            for some in slices(t.as_py() for t in batch.column("text")):
                ids = batch.slice(done, len(some))
                done += len(some)
                columns = [pa.array(c) for c in parts(model, some)]
                yield pa.record_batch([ids.column("doc_id"), ids.column("digest"), *columns], ["doc_id", "digest", *names])

    return run


def scored(docs: DataFrame, is_training: Column) -> DataFrame:
    """Log10 probability of every document under a model of the training ones.

    ``docs`` has ``doc_id`` and ``text``; ``is_training`` says which rows to learn from.  A text is its words,
    with ASCII letters in lower case, and an end.  Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (single words with exact counts, one added to each) and
    ``score`` (the pair model).  A null text is empty and has only its end; without training rows every token
    is unknown.  Rows are kept as they are, repeated ids included.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), is_training.alias("training"))
    model, shares, segments = trained(rows.where("training").select("text"))
    size = F.sum(F.octet_length("bits") + F.octet_length("words") * 3 / 2)
    sums = model.groupBy("segment").agg(F.sum("tokens").alias("n"), F.sum("distinct").alias("v"), size.alias("size")).collect()
    total, distinct = sum(r.n for r in sums), sum(r.v for r in sums)
    passes, room = [[]], BROADCAST_BYTES
    for row in sorted(sums):
        if row.size > room and passes[-1]:
            passes.append([])
            room = BROADCAST_BYTES
        passes[-1].append(row.segment)
        room -= row.size
    if not sums:
        passes = [list(range(segments))]
    texts = rows.select("doc_id", F.xxhash64("text").alias("digest"), F.col("text").cast("binary").alias("text"))
    context = docs.sparkSession.sparkContext
    schema = f"doc_id long, digest long, {SCORES}"
    found = None
    for chosen in passes:
        shared = context.broadcast(_load(model, chosen, shares, segments))
        part = texts.mapInArrow(_score(shared, total, distinct), schema)
        if len(passes) > 1:
            part = stored(part, "scores")  # so that one model at a time is with the workers
            shared.unpersist()
        found = part if found is None else found.union(part)
    if len(passes) > 1:
        # Repeated rows have equal parts; each comes back as often as it was there.
        copies = F.count("*") / len(passes)
        sums = [(F.sum(c) / copies).cast(t).alias(c) for c, t in (("n_known", "long"), ("base_part", "double"), ("score", "double"))]
        found = found.groupBy("doc_id", "digest").agg(F.first("n_tokens").alias("n_tokens"), *sums, copies.cast("int").alias("copies"))
        found = found.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    base = F.col("base_part") - F.col("n_tokens") * math.log10(total + distinct + 1)
    return found.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
