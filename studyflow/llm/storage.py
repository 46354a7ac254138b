"""Intermediate tables that outlive lost executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from studyflow.workspace import shared_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame once to the session's shared folder and read it back.

    Later steps then read files that every executor sees instead of repeating the work, and a lost
    executor costs only the tasks it was running.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
