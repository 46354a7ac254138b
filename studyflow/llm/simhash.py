"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A document's 64-bit fingerprint summarises its word shingles; similar documents differ in few bits.
To find all fingerprints within four bits of each other without comparing every pair, each one is cut
into three segments.  If two fingerprints differ in at most four bits, then either one segment is
equal, or two segments differ in one bit each at most.  The first case is met by the segment's value
as a key.  For the second, each segment is decoded to its nearest Golay codeword; one side also
lists the codewords of its one-bit neighbours, so both sides share a pair of codeword indices.
Fingerprints that share a key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from studyflow.llm import golay
from studyflow.llm.components import components
from studyflow.llm.hot_keys import joined_to_groups
from studyflow.llm.storage import stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width of each
_SEED = 42
_SLICE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: bit i is set if it is set in over half of the shingle hashes.

    ASCII letters are lower-cased and words end at ASCII white space.  A text with fewer words than
    a shingle is one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    total = len(words) - size + 1
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    counts = np.zeros(64, np.int64)
    for start in range(0, total, _SLICE):
        part = np.fromiter(hashes, np.dtype("<u8"), min(_SLICE, total - start))
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * counts > total, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the columns to ``keep`` and ``fingerprint`` (as a signed long) of every document.

    A null text counts as empty.
    """
    names = ["doc_id", *keep, "fingerprint"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *others, texts = batch.columns
            values = np.fromiter(
                (fingerprint(t.as_py() or b"", shingle_words) for t in texts), np.uint64, len(texts)
            )
            yield pa.record_batch([*others, pa.array(values.view(np.int64))], names)

    others = docs.select(F.col("doc_id").cast("long"), *keep)
    source = docs.select(F.col("doc_id").cast("long"), *keep, F.col("text").cast("binary"))
    return source.mapInArrow(run, StructType([*others.schema, StructField("fingerprint", LongType())]))


def candidate_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and, for each, the position of the fingerprint it belongs to."""
    parts = [(prints >> np.uint64(first)) & np.uint64((1 << width) - 1) for first, width in SEGMENTS]
    keys, owners = [], []
    everyone = np.arange(len(prints))
    for kind, part in enumerate(parts):
        keys.append(part | np.uint64(kind << 32))
        owners.append(everyone)
    around = [golay.decode_around(p, width).astype(np.uint64) for p, (_, width) in zip(parts, SEGMENTS, strict=True)]
    for kind, (i, j) in enumerate(((0, 1), (0, 2), (1, 2)), start=len(SEGMENTS)):
        mine = (around[i] << np.uint64(12)) | around[j][:, :1]
        theirs = (around[i][:, :1] << np.uint64(12)) | around[j]
        both = np.sort(np.hstack([mine, theirs]), axis=1)
        new = np.ones(both.shape, bool)
        new[:, 1:] = both[:, 1:] != both[:, :-1]
        keys.append(both[new] | np.uint64(kind << 32))
        owners.append(np.nonzero(new)[0])
    return np.concatenate(keys), np.concatenate(owners)


def _near(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= distance


def _forest(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect exactly what all close pairs of one large key group connect.

    A search from each fingerprint takes only those not reached yet, so a dense group costs about one
    comparison for each member and gives fewer links than members.
    """
    left = prints
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            one = frontier.pop()
            close = _near(left, one, distance)
            if close.any():
                found, left = left[close], left[~close]
                yield np.full(len(found), one), found
                frontier.extend(found)


_SMALL_GROUP = 16


def links_within_keys(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among the fingerprints that share a key, enough to connect all close ones."""
    order = np.lexsort((prints, keys))
    keys, prints = keys[order], prints[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    ones, others = [], []
    for start, size in zip(starts[sizes > _SMALL_GROUP], sizes[sizes > _SMALL_GROUP], strict=True):
        for a, b in _forest(prints[start : start + size], distance):
            ones.append(a)
            others.append(b)
    small = np.repeat((sizes > 1) & (sizes <= _SMALL_GROUP), sizes)
    keys, prints = keys[small], prints[small]
    for step in range(1, _SMALL_GROUP):
        hit = (keys[step:] == keys[:-step]) & _near(prints[step:], prints[:-step], distance)
        ones.append(prints[:-step][hit])
        others.append(prints[step:][hit])
    return np.concatenate(ones), np.concatenate(others)


def fingerprint_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that differ in at most ``distance`` bits.

    Chains of these links connect the same fingerprints as all close pairs do.  ``distance`` can be 4
    at most, as the keys promise no more.
    """
    if distance > MAX_DISTANCE:
        raise ValueError(f"keys find distances up to {MAX_DISTANCE} bits")

    def expand(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            keys, owners = candidate_keys(values)
            yield pa.record_batch(
                [pa.array(keys.view(np.int64)), pa.array(values[owners].view(np.int64))], ["key", "fingerprint"]
            )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
        if columns:
            keys, values = (np.concatenate(c) for c in zip(*columns, strict=True))
            a, b = links_within_keys(keys, values.view(np.uint64), distance)
            if len(a):
                yield pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    keyed = prints.select("fingerprint").mapInArrow(expand, "key long, fingerprint long")
    return keyed.repartition("key").mapInArrow(compare, "a long, b long")


def grouped(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE, keep: Sequence[str] = ()
) -> DataFrame:
    """``near_duplicates`` with the columns to ``keep`` and ``root``, which names the group even without ids."""
    prints = stored(fingerprints(docs, shingle_words, keep), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "distinct-fingerprints")
    roots = components(fingerprint_links(distinct, distance)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    rooted = stored(rooted, "fingerprint-roots")
    group = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count("*").alias("members")), "copy-groups")
    named = joined_to_groups(rooted, group, "root", "members").select("fingerprint", "root", "component_id", "copies")
    named = stored(named, "named-fingerprints")
    return joined_to_groups(prints, named, "fingerprint", "copies").select("doc_id", *keep, "fingerprint", "root", "component_id")


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest ``doc_id`` of the
    group, for each input row.  Equal fingerprints are merged before any search, so copies cost
    nothing however many there are.  A null text counts as empty, and texts without words are copies of
    each other; a group whose ids are all null has a null ``component_id``; an empty table gives an
    empty result.
    """
    return grouped(docs, shingle_words, distance).select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one row of each near-duplicate group: the one with the smallest ``doc_id``.

    Each row goes by its own text, also where rows share a ``doc_id``; rows without one come last.
    """
    # All columns travel in one, so none can clash with those added here.
    hashed = docs.select(F.struct("*").alias("document"), F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("content"))
    rows = stored(grouped(hashed, keep=["content"]).groupBy("root", "doc_id", "content").count(), "group-rows")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "content")
    first = rows.groupBy("root").agg(F.min(order).alias("first")).select("first.doc_id", "first.content")

    def joined(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        right = right.select(F.col("doc_id").alias("other_id"), F.col("content").alias("other"))
        return left.join(right, F.col("doc_id").eqNullSafe(F.col("other_id")) & (F.col("content") == F.col("other")), how)

    kept = joined(hashed, joined(rows, first, "left_anti"), "left_anti")
    repeated = joined(rows.where("count > 1"), first, "left_semi")
    once = joined(kept, repeated, "left_anti")
    return once.union(joined(kept, repeated, "left_semi").dropDuplicates(["doc_id", "content"])).select("document.*")
