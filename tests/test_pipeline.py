"""Ingest, staging replay and run-by-run loading over the landed sample tables."""

import json
import duckdb
import pytest
from pyspark.sql import functions as F

from studyflow.operators.staging import (
    STAGED_COLUMNS,
    finish_runs,
    ingest,
    plan_runs,
    read_staging,
    run_ledger,
    with_arrival,
)
from studyflow.operators.warehouse import CHILD_TABLES, Warehouse
from studyflow.plans import catalog, jobs
from studyflow.plans import reference_sql
from studyflow.sources.tables import LandedInputs
from studyflow.streaming.ingest_stream import stream_ingest
from studyflow.workspace import Workspace

KEY = ["run_id", "seq"]


def _key(row):
    return tuple((v is not None, str(v)) for v in row)


def rows(df, cols=("run_id", "seq", "source", "nct_id", "payload")):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=_key)


def test_ingest_is_exactly_once_across_restarts(spark, data_root, scratch):
    inputs = LandedInputs.load(spark, f"{data_root}/sf0.001")
    fresh = Workspace(f"{scratch}/fresh")
    ingest(spark, inputs, fresh)
    expected = rows(read_staging(spark, fresh))

    ws = Workspace(f"{scratch}/restarted")
    first = inputs.requests.orderBy("requested_at").limit(2)
    ingest(spark, inputs, ws, requests=first)
    # A call that staged rows but died before finishing its runs.
    staged, outcomes = plan_runs(inputs.requests, inputs)
    staged.withColumn("batch_id", F.lit("lost")).write.mode("append").partitionBy("batch_id").parquet(ws.staging)
    ingest(spark, inputs, ws)
    ingest(spark, inputs, ws)
    assert rows(read_staging(spark, ws)) == expected
    ledger = run_ledger(spark, ws).collect()
    assert len(ledger) == inputs.requests.count()
    assert all(r.status in ("success", "failed") for r in ledger)
    assert all((r.error_message is None) == (r.status == "success") for r in ledger)


def test_staged_rows_are_written_by_the_tasks_that_hold_them(spark, scratch):
    run = "1L run_id, timestamp_ntz'2026-01-01 00:00:00' requested_at"
    held = spark.range(0, 30, 1, 3).selectExpr(*run.split(", "), "id + 1 seq", "'s' source", "'k' nct_id", "'{}' payload", "'csv' format")
    outcomes = spark.range(1).selectExpr(*run.split(", "), "'s' source_name", "'csv' source_type", "'success' status", "null error_message")
    ws = Workspace(scratch)
    assert finish_runs(held.select(*STAGED_COLUMNS), outcomes, ws, "batch") == 30
    # Were they dealt out by run, they would all be in one file.
    assert spark.read.parquet(ws.staging).select(F.input_file_name()).distinct().count() == 3
    assert read_staging(spark, ws).count() == 30


def test_arrival_follows_request_time(spark, data_root):
    ws = catalog.staged_workspace(spark, f"{data_root}/sf0.01")
    scan = with_arrival(spark, ws, read_staging(spark, ws)).select("arrival", "run_id", "seq", "requested_at")
    ordered = [tuple(r) for r in scan.orderBy("requested_at", "run_id", "seq").collect()]
    assert [r[0] for r in ordered] == list(range(1, len(ordered) + 1))
    one_run = ordered[-1][1]
    alone = with_arrival(spark, ws, read_staging(spark, ws, run_id=one_run)).collect()
    assert sorted(r.arrival for r in alone) == [r[0] for r in ordered if r[1] == one_run]


def test_run_by_run_load_equals_sequential_calls(spark, data_root, scratch):
    ws = Workspace(f"{scratch}/ws")
    jobs.ingest_all_requests(spark, f"{data_root}/sf0.001", ws)
    batch = Warehouse(f"{scratch}/batch")
    jobs.process_runs_in_order(spark, ws, batch)
    rejected = {r.run_id: r.n for r in jobs.transformed_staging(spark, ws).groupBy("run_id")
                .agg(F.count_if(~F.col("accepted")).alias("n")).collect()}
    ledger = {r.run_id: r.records_rejected for r in run_ledger(spark, ws).collect()}
    assert {k: v for k, v in ledger.items() if k in rejected} == rejected
    assert all(v == 0 for k, v in ledger.items() if k not in rejected)
    seq = Warehouse(f"{scratch}/seq")
    runs = run_ledger(spark, ws).where("status = 'success'").orderBy("requested_at", "run_id").collect()
    for r in runs:
        jobs.process_staged(spark, ws, seq, run_id=r.run_id)
    for name in ["studies", "conditions", "sponsors", "countries", *CHILD_TABLES]:
        drop = [c for c in ("first_loaded_at", "last_updated_at") if c in batch.table(spark, name).columns]
        a, b = batch.table(spark, name).drop(*drop), seq.table(spark, name).drop(*drop)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    issue_cols = ["run_id", "nct_id", "field_name", "issue_type", "raw_value", "action"]
    assert rows(batch.issue_log(spark), issue_cols) == rows(seq.issue_log(spark), issue_cols)


def test_single_call_and_run_by_run_give_the_same_studies(spark, data_root):
    a = catalog.process_staged(spark, f"{data_root}/sf0.01")
    b = catalog.process_runs_in_order(spark, f"{data_root}/sf0.01")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    audit = catalog.constraint_audit(spark, f"{data_root}/sf0.01").collect()
    assert len(audit) == 20 and all(r.violations == 0 for r in audit)


def test_stream_restart_stages_each_run_once(spark, data_root, scratch):
    inputs = LandedInputs.load(spark, f"{data_root}/sf0.001")
    landing = f"{scratch}/landing"
    requests = inputs.requests.orderBy("requested_at", "request_id").collect()
    schema = inputs.requests.schema

    def land(i, req):
        spark.createDataFrame([req], schema).coalesce(1).write.parquet(f"{landing}/part-{i:04d}")

    ws = Workspace(f"{scratch}/stream")
    half = len(requests) // 2
    for i, req in enumerate(requests[:half]):
        land(i, req)
    stream_ingest(spark, landing, lambda: inputs, ws, file_glob="*.parquet")
    for i, req in enumerate(requests[half:], half):
        land(i, req)
    stream_ingest(spark, landing, lambda: inputs, ws, file_glob="*.parquet")
    batch = Workspace(f"{scratch}/batch")
    ingest(spark, inputs, batch)
    assert rows(read_staging(spark, ws)) == rows(read_staging(spark, batch))


REFERENCE_PAIRS = [
    (catalog.validate_ids, reference_sql.VALIDATE_ID_SQL),
    (catalog.standardize_statuses, reference_sql.STANDARDIZE_ENUM_SQL),
    (catalog.parse_sexes, reference_sql.PARSE_SEX_SQL),
    (catalog.durations, reference_sql.DURATION_DAYS_SQL),
    (catalog.split_lists, reference_sql.SPLIT_LIST_SQL),
    (catalog.sql_scan, reference_sql.SQL_SCAN_SQL),
    (catalog.flat_conditions, reference_sql.FLAT_CONDITIONS_SQL),
    (catalog.flat_sponsors, reference_sql.FLAT_SPONSORS_SQL),
    (catalog.flat_sites, reference_sql.FLAT_LOCATIONS_SQL),
]


def _plain(value):
    if hasattr(value, "asDict"):
        return {k: _plain(v) for k, v in value.asDict().items()}
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [_plain(v) for v in value]
    return value


def _normal(value):
    if isinstance(value, (list, tuple, dict)) or hasattr(value, "asDict"):
        return json.dumps(_plain(value), sort_keys=True, default=str)
    return None if value is None else str(value)


def test_late_landing_keeps_arrival_order(spark, data_root, scratch):
    inputs = LandedInputs.load(spark, f"{data_root}/sf0.001")
    landing = f"{scratch}/landing"
    schema = inputs.requests.schema
    # Newest request lands first, so every later micro-batch holds an earlier request.
    for i, req in enumerate(inputs.requests.orderBy(F.desc("requested_at")).collect()):
        spark.createDataFrame([req], schema).coalesce(1).write.parquet(f"{landing}/part-{i:04d}")
    ws = Workspace(f"{scratch}/stream")
    stream_ingest(spark, landing, lambda: inputs, ws, file_glob="*.parquet")
    batch = Workspace(f"{scratch}/batch")
    ingest(spark, inputs, batch)
    cols = ("arrival", "run_id", "seq")
    assert rows(with_arrival(spark, ws, read_staging(spark, ws)), cols) == rows(
        with_arrival(spark, batch, read_staging(spark, batch)), cols)


@pytest.mark.parametrize("job,sql", REFERENCE_PAIRS, ids=[j.__name__ for j, _ in REFERENCE_PAIRS])
def test_jobs_match_reference_sql(spark, data_root, job, sql):
    folder = f"{data_root}/sf0.01"
    con = duckdb.connect()
    for name in ("ingest_requests", "partner_trials"):
        con.execute(f"create view {name} as select * from read_parquet('{folder}/{name}.parquet')")
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    expected = sorted((tuple(_normal(v) for v in row) for row in result.fetchall()), key=_key)
    got_df = job(spark, folder)
    assert got_df.columns == names
    got = sorted((tuple(_normal(v) for v in row) for row in got_df.collect()), key=_key)
    assert got == expected
