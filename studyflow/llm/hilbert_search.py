"""Approximate nearest neighbours along shifted Hilbert curves.

Each curve projects the vectors to a few random directions, shifts them, and orders them along a Hilbert
curve, which keeps most neighbours near each other.  The order is cut into key windows of equal size.  A
query is compared with all vectors of its own window and the two next to it, and the best of all curves
are ranked by their true distance.

Vectors without structure need many curves, as no order keeps all their neighbours together; the defaults
suit them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyflow.llm.storage import stored
from studyflow.llm.vectors import HITS, best_places, first_of_each, matrix, ranked, usable, without_copies

CURVES = 14
WINDOWS = 16  # per curve
DIRECTIONS, BITS = 8, 6  # a key has 48 bits, which a double holds exactly
#: Vectors of one window that are compared in one task.
BLOCK_ROWS = 20_000
_QUERY_ROWS = 256


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of points with whole coordinates below ``2 ** bits``; a row per point."""
    x = cells.T.astype(np.int64)
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i in range(dims):
            high = (x[i] & bit) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    keys = np.zeros_like(turn)
    for level in range(bits - 1, -1, -1):
        for i in range(dims):
            keys = keys << 1 | x[i] >> level & 1
    return keys


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Keys of the vectors on one of the curves, which depend on nothing but the curve's number.

    Vectors are scaled to length one first, so the key range fits any data.
    """
    random = np.random.default_rng(curve)
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    dims = vectors.shape[1]
    axes = np.linalg.qr(random.standard_normal((dims, dims)))[0][:, :DIRECTIONS]
    spread = 3 / np.sqrt(dims)  # most projections of a unit vector lie within this
    points = (vectors / lengths) @ axes / (2 * spread) + 0.25 + random.uniform(0, 0.5, axes.shape[1])
    cells = np.clip(points * (1 << BITS) / 1.5, 0, (1 << BITS) - 1)
    return hilbert_keys(np.pad(cells, ((0, 0), (0, DIRECTIONS - cells.shape[1]))), BITS)


def _compare(wanted: int):
    def run(queries: pa.Table, data: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and data.num_rows:
            points, ids = matrix(data.column("vector")), data.column("group_id").to_numpy()
            squares = np.einsum("ij,ij->i", points, points)
            asked, names = matrix(queries.column("vector")), queries.column("group_id").to_numpy()
            for start in range(0, len(asked), _QUERY_ROWS):
                some = asked[start : start + _QUERY_ROWS]
                costs = squares - 2 * some @ points.T
                slack = 1e-9 * (squares.max() + np.einsum("ij,ij->i", some, some).max())
                rows, columns = best_places(costs, wanted, slack)
                exact = np.sqrt(np.square(some[rows] - points[columns]).sum(1))
                keep = first_of_each(rows, exact, ids[columns], wanted)
                found.append((names[start + rows[keep]], ids[columns[keep]], exact[keep]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[], [], []]
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["query", "vector_id", "score"])

    return run


def nearest(table: DataFrame, is_query, neighbours: int, curves: int = CURVES, windows: int = WINDOWS) -> DataFrame:
    """Each query's nearest vectors by Euclidean distance, in double precision.

    ``table`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on ``vec_id``.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, nearest first and ties to the smaller id.  All
    other rows are candidates, copies of the query included.  Rows that can't be compared (see ``usable``)
    and zero vectors take no part; with no other vector a query has no rows.
    """
    rows = usable(table, F.col("embedding"), zero=False)
    groups = stored(without_copies(rows, neighbours + 1), "vectors")
    queries = rows.where(is_query)
    asked = groups.join(queries.select("vector").distinct(), "vector", "left_semi")

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(pa.chunked_array([batch.column(0)]))
            for curve in range(curves if len(vectors) else 0):
                keys = curve_keys(vectors, curve)
                yield pa.record_batch({"curve": pa.array(np.full(len(keys), curve, np.int32)), "key": pa.array(keys)})

    shares = [i / windows for i in range(1, windows)]
    cuts = (
        groups.select("vector").mapInArrow(keyed, "curve int, key long")
        .groupBy("curve").agg(F.percentile_approx("key", shares, 10_000).alias("cuts")).collect()
    )
    borders = {row.curve: np.array(row.cuts) for row in cuts}  # a few numbers for each curve
    blocks = 1 + groups.count() // (windows * BLOCK_ROWS)
    place = "curve int, window int, block int, group_id long, vector array<double>"

    def spread(reach: int):
        """Send vectors to their window, or to all blocks of the windows within reach."""

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, vectors = batch.column("group_id"), batch.column("vector")
                points = matrix(pa.chunked_array([vectors]))
                for curve in range(curves if len(ids) else 0):
                    own = np.searchsorted(borders[curve], curve_keys(points, curve))
                    for step in range(-reach, reach + 1):
                        for block in range(blocks if reach else 1):
                            blocked = np.full(len(own), block) if reach else ids.to_numpy() // 7 % blocks
                            columns = [np.full(len(own), curve), own + step, blocked]
                            yield pa.record_batch(
                                [*(pa.array(c.astype(np.int32)) for c in columns), ids, vectors],
                                ["curve", "window", "block", "group_id", "vector"],
                            )

        return run

    keys = ("curve", "window", "block")
    sent = asked.select("group_id", "vector").mapInArrow(spread(1), place).where(f"window between 0 and {windows - 1}")
    data = groups.select("group_id", "vector").mapInArrow(spread(0), place)
    hits = sent.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(_compare(neighbours + 1), HITS.format(score="double"))
    return ranked(queries, groups, hits, neighbours, F.col("score").asc())
