"""End-to-end jobs: ingest, process (one call or run by run) and validate."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.operators.staging import append_ledger, ingest, ledger_events, read_staging, run_ledger
from studyflow.operators.transform import transform_staged
from studyflow.operators.warehouse import Warehouse, load
from studyflow.plans.reports import validation_summary
from studyflow.sources.tables import LandedInputs
from studyflow.workspace import Workspace

TRANSFORM_KEEP = ["run_id", "seq", "requested_at"]


def ingest_all_requests(spark: SparkSession, input_dir: str, ws: Workspace) -> dict:
    """Stage every request of ``input_dir`` not yet staged in ``ws``; safe to repeat."""
    return ingest(spark, LandedInputs.load(spark, input_dir), ws)


def transformed_staging(spark: SparkSession, ws: Workspace, run_id: int | None = None) -> DataFrame:
    """Committed staging (one run or all) transformed to studies and issues."""
    return transform_staged(read_staging(spark, ws, run_id), keep=TRANSFORM_KEEP)


def finish_ledger(spark: SparkSession, ws: Workspace, warehouse: Warehouse) -> None:
    """Enter the rejected rows of each loaded run in the ledger, unless they are there.

    The warehouse publishes its list of runs together with their studies.  A job that stops right after that
    leaves the entries to the next call of this function.
    """
    known = ledger_events(spark, ws).where(F.col("event") == "rejected").select("run_id").distinct()
    latest = warehouse.run_log(spark).groupBy("run_id").agg(F.max("records_rejected").alias("records_rejected"))
    missing = latest.join(known, "run_id", "left_anti").select(
        "run_id", F.lit("rejected").alias("event"), F.lit(None).alias("batch_id"),
        F.lit(_dt.datetime.now(_dt.timezone.utc)).alias("event_time"), F.lit(None).alias("requested_at"),
        F.lit(None).alias("source_name"), F.lit(None).alias("source_type"), F.lit(None).alias("status"),
        F.lit(None).alias("records_extracted"), F.lit(None).alias("records_loaded"),
        "records_rejected", F.lit(None).alias("error_message"),
    )
    if not missing.isEmpty():
        append_ledger(missing, ws)


def _successful_runs(spark: SparkSession, ws: Workspace) -> DataFrame:
    return run_ledger(spark, ws).where(F.col("status") == "success").select("run_id", "requested_at", "batch_id")


def process_staged(spark: SparkSession, ws: Workspace, warehouse: Warehouse, run_id: int | None = None) -> dict:
    """Transform staged rows (all, or one run) and upsert them as one call.

    Issues carry ``run_id`` (null for all staging).  For a single run the
    run's ledger row gets its rejected count.
    """
    t = transformed_staging(spark, ws, run_id)
    if run_id is None:
        return load(spark, t, warehouse)
    runs = _successful_runs(spark, ws).where(F.col("run_id") == run_id).drop("batch_id")
    result = load(spark, t, warehouse, call_run=run_id, runs=runs)
    finish_ledger(spark, ws, warehouse)
    return result


def runs_to_load(spark: SparkSession, ws: Workspace, warehouse: Warehouse) -> tuple[DataFrame, bool]:
    """Successful runs that the warehouse has not loaded, and whether all of them come after those it has."""
    loaded = warehouse.run_log(spark).select("run_id", "requested_at")
    pending = _successful_runs(spark, ws).join(loaded, "run_id", "left_anti")
    last = loaded.agg(F.max(F.struct("requested_at", "run_id"))).first()[0]
    first = pending.agg(F.min(F.struct("requested_at", "run_id"))).first()[0]
    return pending, last is None or first is None or tuple(first) > tuple(last)


def process_runs_in_order(spark: SparkSession, ws: Workspace, warehouse: Warehouse) -> dict | None:
    """Apply every staged run that is not loaded yet as its own call, in run order, in one set-based load.

    Equivalent to calling :func:`process_staged` once per run in
    (requested_at, run_id) order: winners, dimensions and children are those
    of the last call to touch each key, issues carry their run's id, sponsor
    classes fill run by run, and each run's ledger row gets its rejected count.
    Only the staged files of new runs are read.  Returns None if there is nothing to load.
    """
    finish_ledger(spark, ws, warehouse)
    pending, _ = runs_to_load(spark, ws, warehouse)
    batches = [r.batch_id for r in pending.select("batch_id").distinct().collect()]  # one for each ingest call
    if not batches:
        return None
    staged = read_staging(spark, ws, batches=batches).join(pending.select("run_id"), "run_id", "left_semi")
    result = load(spark, transform_staged(staged, keep=TRANSFORM_KEEP), warehouse, per_run=True, runs=pending.drop("batch_id"))
    finish_ledger(spark, ws, warehouse)
    return result


def validate_staged(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Dry run over all staging: totals and issue histogram, nothing written."""
    return validation_summary(transformed_staging(spark, ws))
