"""Locating the landed input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table, stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def spread(files: DataFrame, name: str) -> DataFrame:
    """Landed files, one per row, dealt out over all tasks by the column that names them.

    Many large texts fit into one row group, which a single task reads; without this, that task would also parse them.
    """
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(tasks, name)


@dataclass(frozen=True)
class LandedInputs:
    """The raw inputs of the registry workload; a table is looked for only when it is asked for."""

    spark: SparkSession
    base_dir: str

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "LandedInputs":
        return cls(spark, base_dir)

    @property
    def requests(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "ingest_requests")

    @property
    def pages(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "registry_pages")

    @property
    def exports(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "export_files")

    @property
    def partner(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "partner_trials")
