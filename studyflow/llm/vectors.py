"""Shared steps of vector searches: usable vectors, copies, and the best candidates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HITS = "query long, vector_id long, score {score}"


def usable(table: DataFrame, vector: Column, zero: bool) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that a search can compare.

    Left out are rows without an id, and vectors that are null, empty, hold a null or non-finite
    component, have another length than most vectors, or are all zero unless ``zero`` allows them.
    """
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col("vec_id").cast("long"), vector.cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & fine)
    if not zero:
        rows = rows.where(F.exists("vector", lambda x: x != 0))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length.n if length else 0))


def without_copies(rows: DataFrame, needed: int) -> DataFrame:
    """Each different vector once: ``group_id``, the smallest id, and ``ids``, the ``needed`` smallest.

    No search returns more than that many copies, so however many rows share a vector, their other ids
    are dropped before the rows are brought together.
    """
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    few = rows.withColumn("place", place).where(F.col("place") <= needed)
    groups = few.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    return groups.select(F.col("ids")[0].alias("group_id"), "ids", "vector")


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as a matrix."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def best_places(costs: np.ndarray, wanted: int, slack: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``wanted`` smallest costs, with all that are within ``slack`` of the last."""
    if costs.shape[1] > wanted:
        last = np.partition(costs, wanted - 1, axis=1)[:, wanted - 1 : wanted]
        return np.nonzero(costs <= last + slack)
    return np.nonzero(np.ones(costs.shape, bool))


def first_of_each(rows: np.ndarray, costs: np.ndarray, ids: np.ndarray, wanted: int) -> np.ndarray:
    """Places of each row's ``wanted`` smallest costs, ties to the smaller id."""
    order = np.lexsort((ids, costs, rows))
    rows = rows[order]
    starts = np.r_[0, np.flatnonzero(rows[1:] != rows[:-1]) + 1] if len(rows) else np.empty(0, int)
    rank = np.arange(len(rows)) - np.repeat(starts, np.diff(np.r_[starts, len(rows)]))
    return order[rank < wanted]


def ranked(queries: DataFrame, groups: DataFrame, hits: DataFrame, wanted: int, best: Column) -> DataFrame:
    """The final lists: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` are rows, ``hits`` relate different vectors (``query`` and ``vector_id`` are group ids) and
    ``best`` orders scores.  A hit stands for all copies of its vector, but never for the query's own row.
    """
    per_vector = Window.partitionBy("query").orderBy(best, "vec_id")
    copies = (
        hits.distinct()
        .join(groups.select(F.col("group_id").alias("vector_id"), "ids"), "vector_id")
        .select("query", "score", F.explode("ids").alias("vec_id"))
        .withColumn("place", F.row_number().over(per_vector))
        .where(F.col("place") <= wanted + 1)
        .groupBy("query")
        .agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found"))
    )
    own = queries.join(groups.select("vector", F.col("group_id").alias("query")), "vector").select("vec_id", "query")
    return (
        own.join(copies, "query")
        .select(F.col("vec_id").alias("query_id"), F.filter("found", lambda f: f["vec_id"] != F.col("vec_id")).alias("found"))
        .select("query_id", F.posexplode(F.slice("found", 1, wanted)).alias("at", "hit"))
        .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "hit.vec_id", "hit.score")
    )
