"""Groups of texts that share most of their word shingles, by MinHash.

Two texts agree in one minimum with a probability of their Jaccard similarity, and in all minima of a band
with its sixth power.  Over 32 bands, of the pairs with a similarity of 0.8 one in 17,000 is missed; pairs
below 0.3 are rarely linked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from studyflow.llm.components import components
from studyflow.llm.storage import stored
from studyflow.llm.word_hashes import Words, mixed, slices, words_of

SHINGLE_WORDS = 5
BANDS, BAND_SIZE = 32, 6
_STEP = np.uint64(0xD6E8FEB86659FD93)
_random = np.random.default_rng(42)
_FACTORS = _random.integers(0, 1 << 32, BANDS * BAND_SIZE, np.uint32) | np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, BANDS * BAND_SIZE, np.uint32)


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles in order, and how many each text has; a shorter text is one shingle."""
    counts = np.diff(words.text_ends, prepend=0)
    begin, end = np.repeat(words.text_ends - counts, counts), np.repeat(words.text_ends, counts)
    place = np.arange(len(words.hashes))
    sums = np.zeros(len(place), np.uint64)
    for step in range(SHINGLE_WORDS - 1, -1, -1):
        sums *= _STEP
        some = np.flatnonzero(place + step < end)
        sums[some] += words.hashes[some + step]
    whole = (place + SHINGLE_WORDS <= end) | (place == begin)
    return (mixed(sums[whole]) >> np.uint64(32)).astype(np.uint32), np.clip(counts - SHINGLE_WORDS + 1, np.minimum(counts, 1), None)


def band_keys(texts: list[bytes]) -> np.ndarray:
    """One row per UTF-8 text with a key for each band of its minima; words end at ASCII white space."""
    hashes, counts = _shingles(words_of(texts))
    lowest = np.full((len(_FACTORS), len(texts)), (1 << 32) - 1, np.uint32)
    filled = np.flatnonzero(counts)
    starts = (np.cumsum(counts) - counts)[filled]
    if len(filled):
        for row, factor, offset in zip(lowest, _FACTORS, _OFFSETS, strict=True):
            row[filled] = np.minimum.reduceat(hashes * factor + offset, starts)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64)[:, None], (BANDS, len(texts)))
    for minima in lowest.reshape(BANDS, BAND_SIZE, -1).transpose(1, 0, 2):
        keys = mixed(keys * _STEP + minima)
    return keys.T.view(np.int64)


def with_copy_group(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The columns to ``keep`` and ``cluster`` (long), equal for texts that are linked, directly or through others.

    Case is ignored, a null text counts as empty, and texts without words are copies of each other.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *others, texts = batch.columns
            keys = np.concatenate([band_keys(some) for some in slices(t.as_py() for t in texts)] or [np.empty((0, BANDS), np.int64)])
            keys = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * BANDS, keys.ravel())
            yield pa.record_batch([*others, keys], [*keep, "keys"])

    source = docs.select(*keep, F.lower("text").cast("binary"))
    schema = StructType([*docs.select(*keep).schema, StructField("keys", ArrayType(LongType()))])
    keyed = stored(source.mapInArrow(run, schema).withColumn("node", F.xxhash64("keys")), "band-keys")
    members = keyed.select("node", F.explode("keys").alias("key")).distinct()
    shared = members.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b")
    links = members.join(shared.select("key", "a"), "key").select("a", F.col("node").alias("b"))
    roots = components(links)
    return keyed.join(roots, "node", "left").select(*keep, F.coalesce("root", "node").alias("cluster"))
