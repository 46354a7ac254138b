"""Exact search for the largest inner products, pruned by Voronoi cells.

A few vectors serve as pivots, and every vector belongs to the cell of its nearest pivot.  The size of the
cells bounds all products between the queries of one cell and the data of another.  Queries are copied
only to cells that can hold one of their best partners, and solved there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studyflow.llm.storage import stored
from studyflow.llm.vectors import HITS, best_places, first_of_each, matrix, ranked, usable, without_copies

PIVOTS = 32
#: Vectors of one cell that are compared in one task.
BLOCK_ROWS = 20_000
_QUERY_ROWS = 256


def products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, exact as long as they fit 64 bits."""
    if len(data) and np.abs(queries).max() * np.abs(data).max() * data.shape[1] < 2**53:
        return (queries @ data.T).astype(np.int64)
    return queries.astype(np.int64) @ data.T.astype(np.int64)


def needed_cells(pivots: np.ndarray, query_radius: dict[int, float], cells: dict[int, tuple[float, float]]) -> dict[int, list[int]]:
    """Data cells that queries of each cell have to see.

    ``cells`` gives for each data cell its radius and the radius that already holds as many vectors as are
    wanted (infinite if it has fewer).  A product of two vectors differs from that of their pivots by no more
    than their distances to them allow.
    """
    lengths, near = np.linalg.norm(pivots, axis=1), {}
    for own, reach in query_radius.items():
        center = pivots @ pivots[own]

        def spread(cell: int, radius: float, own: int = own, reach: float = reach) -> float:
            return lengths[own] * radius + reach * lengths[cell] + reach * radius

        # Rounding may not cost a partner.
        slack = 1e-9 * (1 + np.abs(center).max())
        enough = [center[c] - spread(c, full) for c, (_, full) in cells.items() if np.isfinite(full)]
        sure = max(enough, default=-np.inf) - slack
        near[own] = [c for c, (radius, _) in cells.items() if center[c] + spread(c, radius) >= sure]
    return near


def _compare(wanted: int):
    def run(queries: pa.Table, data: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and data.num_rows:
            points, ids = matrix(data.column("vector")), data.column("group_id").to_numpy()
            asked, names = matrix(queries.column("vector")), queries.column("group_id").to_numpy()
            for start in range(0, len(asked), _QUERY_ROWS):
                costs = -products(asked[start : start + _QUERY_ROWS], points)
                rows, columns = best_places(costs, wanted, 0)
                own = costs[rows, columns]
                keep = first_of_each(rows, own, ids[columns], wanted)
                found.append((names[start + rows[keep]], ids[columns[keep]], -own[keep]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query", "vector_id", "score"])

    return run


def largest_products(table: DataFrame, vector: Column, is_query, partners: int, pivots: int = PIVOTS) -> DataFrame:
    """Each query's partners with the largest inner product.

    ``vector`` gives whole-number components; ``is_query`` is a condition on ``vec_id``.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, largest first and ties to the smaller id.  Every
    other row is a candidate.  Rows that can't be compared (see ``usable``) take no part; zero vectors do.
    """
    rows = usable(table, vector, zero=True)
    groups = stored(without_copies(rows, partners + 1), "vectors")
    queries = rows.where(is_query)
    chosen = groups.orderBy(F.xxhash64("group_id"), "group_id").limit(pivots).select("vector").collect()
    centers = np.array([row.vector for row in chosen])

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(pa.chunked_array([batch.column("vector")])) if batch.num_rows else np.empty((0, centers.shape[1]))
            cells = np.argmin(np.square(centers).sum(1) - 2 * points @ centers.T, axis=1).astype(np.int32)
            radius = np.sqrt(np.square(points - centers[cells]).sum(1))
            yield pa.record_batch(
                [*batch.columns, pa.array(cells), pa.array(radius)], ["group_id", "vector", "cell", "radius"]
            )

    placed = groups.select("group_id", "vector").mapInArrow(assign, "group_id long, vector array<double>, cell int, radius double")
    asked = placed.join(queries.select("vector").distinct(), "vector", "left_semi")
    nearest_first = F.row_number().over(Window.partitionBy("cell").orderBy("radius"))
    full = (
        placed.select("cell", "radius").withColumn("place", nearest_first).where(F.col("place") <= partners + 1)
        .groupBy("cell").agg(F.count("*").alias("n"), F.max("radius").alias("full"))
    )
    sizes = placed.groupBy("cell").agg(F.max("radius").alias("radius"), F.count("*").alias("size"))
    summary = sizes.join(full, "cell").collect()  # a row for each pivot
    cells = {r.cell: (r.radius, r.full if r.n > partners else float("inf")) for r in summary}
    reach = {r.cell: r.radius for r in asked.groupBy("cell").agg(F.max("radius").alias("radius")).collect()}
    blocks = {r.cell: 1 + r.size // BLOCK_ROWS for r in summary}
    targets = [
        (own, cell, block)
        for own, near in (needed_cells(centers, reach, cells) if reach else {}).items()
        for cell in near
        for block in range(blocks[cell])
    ]
    spark = table.sparkSession
    copies = F.broadcast(spark.createDataFrame(targets, "cell int, target int, block int"))  # pivots x blocks rows
    sent = asked.join(copies, "cell").select(
        F.col("target").alias("cell"), "block", F.col("group_id").alias("group_id"), F.col("vector").alias("vector")
    )
    count = F.element_at(F.create_map(*(F.lit(x) for pair in blocks.items() for x in pair)), F.col("cell")) if blocks else F.lit(1)
    data = placed.select("cell", F.pmod(F.xxhash64("group_id"), count).cast("int").alias("block"), "group_id", "vector")
    hits = (
        sent.groupBy("cell", "block").cogroup(data.groupBy("cell", "block"))
        .applyInArrow(_compare(partners + 1), HITS.format(score="long"))
    )
    return ranked(queries, groups, hits, partners, F.col("score").desc())
