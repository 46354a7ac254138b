"""Everything that ingestion and cleaning refused, in one stored table for review and replay."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.operators.warehouse import Warehouse
from studyflow.sources.api_pages import page_parsed


def refused_pages(pages: DataFrame) -> DataFrame:
    """Page files that are not one JSON object, with their bodies."""
    return pages.where(page_parsed(F.col("body")).isNull()).select(
        F.lit("page_file").alias("kind"), F.col("page_file").alias("item"), F.lit("unreadable_page").alias("reason"),
        F.col("body").alias("content"))


def refused_runs(ledger: DataFrame) -> DataFrame:
    """Failed ingest runs, with what each kind of source fails for."""
    source = F.col("source_type")
    reason = F.when(source == "csv", "missing_file").when(source == "sql", "failed_query").otherwise("unreadable_page")
    return ledger.where(F.col("status") == "failed").select(
        F.lit("run").alias("kind"), F.col("run_id").cast("string").alias("item"), reason.alias("reason"),
        F.lit(None).cast("string").alias("content"))


def refused_records(cleaned: DataFrame) -> DataFrame:
    """Staged records without a valid study id or title, with their payloads.

    A filter would move below the cleaning and repeat the parsing; a list without rows stays where it is.
    """
    refused = F.struct(
        F.lit("record").alias("kind"), F.concat_ws(":", "run_id", "seq").alias("item"),
        F.col("reject_issue.issue_type").alias("reason"), F.col("payload").alias("content"))
    return cleaned.select(F.inline(F.when(~F.col("accepted"), F.array(refused))))


def store(spark: SparkSession, refused: DataFrame, folder: str) -> DataFrame:
    """Publish ``refused`` as the table's new state, in place of the one before, and return it as stored."""
    version = uuid.uuid4().hex
    path = f"{folder}/versions/{version}/dead_letters"
    refused.write.parquet(path)
    Warehouse(folder).publish(spark, version)
    return spark.read.schema(refused.schema).parquet(path)
