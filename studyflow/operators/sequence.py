"""Consecutive numbering and running sums without funnelling a group into one task.

A window partitioned by a group puts the whole group in one task, and a
window with no partition puts everything there.  Here rows are first
range-partitioned on (group, order), so a large group is spread over many
partitions; each slice is numbered locally, and slice offsets come from a
small table of per-slice totals.  Callers pass a slim frame (keys and a
weight) and join the result back on a unique key.

Which slice a row falls into depends on a sample of the rows, so the sliced
rows are written once: numbers and offsets always speak of the same slices,
whatever Spark shares, repeats or recomputes after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studyflow.workspace import written_once


def running_position(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    weight: Column | None = None,
    index_col: str = "index",
    before_col: str = "before",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``index_col`` (1-based rank within group) and ``before_col`` (sum of weights before).

    ``order_cols`` must order rows uniquely within a group.  The other columns of ``df`` are kept.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    w = (weight if weight is not None else F.lit(1)).cast("bigint")
    ranged = written_once(
        df.repartitionByRange(parts, *group_cols, *order_cols)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_w", w),
        "slices",
    )
    local_win = Window.partitionBy(*group_cols, "_slice").orderBy(*order_cols)
    local = ranged.withColumn("_li", F.row_number().over(local_win)).withColumn(
        "_lb", F.sum("_w").over(local_win.rowsBetween(Window.unboundedPreceding, -1))
    )
    totals = ranged.groupBy(*group_cols, "_slice").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_w").alias("_s")
    )
    slice_win = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *group_cols,
        "_slice",
        F.coalesce(F.sum("_n").over(slice_win), F.lit(0)).alias("_on"),
        F.coalesce(F.sum("_s").over(slice_win), F.lit(0)).alias("_os"),
    )
    joined = local.join(offsets, on=[*group_cols, "_slice"], how="inner")
    return joined.withColumn(index_col, (F.col("_on") + F.col("_li")).cast("bigint")).withColumn(
        before_col, (F.col("_os") + F.coalesce(F.col("_lb"), F.lit(0))).cast("bigint")
    ).drop("_slice", "_w", "_li", "_lb", "_on", "_os")
