"""Append-only staging of raw records and the ledger of ingest runs.

Every ingest request is one run (run_id = request_id).  Runs are planned
together as one set of DataFrame joins: CSV requests against the export
files, API requests against their landed pages, SQL requests against the
partner table.  The staged rows of one ingest call are written under their
own ``batch_id`` folder; the ledger's ``finished`` events, written after that
write has committed, are what make a batch visible.  A call that dies
half-way leaves an invisible batch and unfinished runs, which the next call
stages again: every run ends up staged exactly once.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from studyflow.functions.text import strip_text
from studyflow.operators.transform import route_format
from studyflow.operators.sequence import running_position
from studyflow.sources.api_pages import parsed_pages
from studyflow.sources.csv_exports import normalized_records, ragged_lines
from studyflow.sources.partner_db import requested_batch, sql_payload
from studyflow.sources.tables import LandedInputs, spread
from studyflow.workspace import Workspace, path_exists, remove_own_folder

DEFAULT_MAX_RECORDS = 1000

# Cleaning a record takes far longer than reading it, so files are small enough to share out evenly between tasks.
STAGED_FILE_ROWS = 20_000

LEDGER_SOURCE_TYPES = {"csv": "csv", "api": "json_api", "sql": "sql"}

STAGING_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("nct_id", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("format", T.StringType()),
        T.StructField("batch_id", T.StringType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("event", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("source_name", T.StringType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("records_extracted", T.IntegerType()),
        T.StructField("records_loaded", T.IntegerType()),
        T.StructField("records_rejected", T.IntegerType()),
        T.StructField("error_message", T.StringType()),
    ]
)

STAGED_COLUMNS = ["run_id", "seq", "source", "nct_id", "payload", "requested_at", "format"]

_KEY_SCHEMA = (
    "nct_id string, nct_number string, nctid string, "
    "protocolSection struct<identificationModule struct<nctId string>>"
)


def staging_key(payload: Column) -> Column:
    """Study id of a staged payload, for the staging key column; not validated.

    First present, non-empty value of the top-level nct_id, nct_number,
    nctid, then protocolSection.identificationModule.nctId; stripped of
    white space but not upper-cased, so an all-space id gives ''.
    """
    k = F.from_json(payload, _KEY_SCHEMA)
    chosen = F.coalesce(
        F.nullif(k["nct_id"], F.lit("")),
        F.nullif(k["nct_number"], F.lit("")),
        F.nullif(k["nctid"], F.lit("")),
        F.nullif(k["protocolSection"]["identificationModule"]["nctId"], F.lit("")),
    )
    return strip_text(chosen)


def flat_key(*values: Column) -> Column:
    """Staging key of a flat record from its nct_id, nct_number and nctid values, in that order.

    The same rule as :func:`staging_key`, applied before the record is
    serialized so the payload need not be parsed again.
    """
    return strip_text(F.coalesce(*[F.nullif(v, F.lit("")) for v in values]))


# ---------------------------------------------------------------- planning


def _outcome(reqs: DataFrame, source_name: Column, kind: str, failed: Column, error: Column) -> DataFrame:
    return reqs.select(
        "run_id",
        "requested_at",
        source_name.alias("source_name"),
        F.lit(LEDGER_SOURCE_TYPES[kind]).alias("source_type"),
        F.when(failed, F.lit("failed")).otherwise(F.lit("success")).alias("status"),
        F.when(failed, error).alias("error_message"),
    )


def _checkpointed(df: DataFrame, name: str) -> DataFrame:
    return df.checkpoint()


def plan_csv_runs(requests: DataFrame, exports: DataFrame, materialize=_checkpointed) -> tuple[DataFrame, DataFrame]:
    """Staged rows and outcomes of CSV requests: one row per data line, seq = line number."""
    reqs = requests.where(F.col("source_type") == "csv").select(
        F.col("request_id").alias("run_id"), "requested_at", "path"
    )
    names = exports.select(F.col("file_name").alias("_fn")).distinct()
    found = reqs.join(names, reqs["path"] == names["_fn"], "left").select(
        *reqs.columns, F.col("_fn").isNotNull().alias("_found")
    )
    outcomes = _outcome(
        found,
        F.concat(F.lit("csv:"), F.col("path")),
        "csv",
        ~F.col("_found"),
        F.concat(F.lit("export file not found: "), F.coalesce(F.col("path"), F.lit("<none>"))),
    )
    wanted = exports.join(
        reqs.select(F.col("path").alias("file_name")).distinct(), "file_name", "left_semi"
    )
    records = materialize(normalized_records(spread(wanted, "file_name")), "export_records")
    small = reqs.withColumnRenamed("path", "file_name")
    rec = F.col("record")
    rows = records.join(small, "file_name").select(
        "run_id",
        F.col("record_no").alias("seq"),
        F.concat(F.lit("csv:"), F.col("file_name")).alias("source"),
        flat_key(rec["nct_id"], rec["nct_number"], rec["nctid"]).alias("nct_id"),
        F.to_json("record", {"ignoreNullFields": "false"}).alias("payload"),
        "requested_at",
        # Normalized headers are lower-case, so no CSV record has a protocolSection key.
        F.lit("csv").alias("format"),
    )
    return rows, outcomes


_CONDITIONS_SCHEMA = "protocolSection struct<conditionsModule struct<conditions array<string>>>"


def _matches_condition(study: Column, cond: Column) -> Column:
    conditions = F.coalesce(
        F.from_json(study, _CONDITIONS_SCHEMA)["protocolSection"]["conditionsModule"]["conditions"],
        F.array().cast("array<string>"),
    )
    return F.exists(conditions, lambda c: F.coalesce(F.lower(c).contains(cond), F.lit(False)))


def first_landed_pages(pages: DataFrame) -> DataFrame:
    """For each fetch and page number, the page file that landed first (ties: smaller name)."""
    slim = pages.select("fetch_id", "page_no", "fetched_at", "page_file")
    first = slim.groupBy("fetch_id", "page_no").agg(
        F.min(F.struct("fetched_at", "page_file")).alias("_m")
    )
    # The names are sent to the pages; Spark counts a body as a few bytes and would shuffle and sort the pages.
    return pages.join(F.broadcast(first.select(F.col("_m.page_file").alias("page_file"))), "page_file", "left_semi")


def plan_api_runs(requests: DataFrame, pages: DataFrame, materialize=_checkpointed) -> tuple[DataFrame, DataFrame]:
    """Staged rows and outcomes of API requests.

    Studies come in page then array order; the condition filter applies
    first, then the record cap.  Page offsets are running sums over slim
    (run, page, kept count) rows, so no fetch is gathered into one task.
    """
    reqs = requests.where(F.col("source_type") == "api").select(
        F.col("request_id").alias("run_id"),
        "requested_at",
        "fetch_id",
        F.coalesce(F.col("max_records"), F.lit(DEFAULT_MAX_RECORDS)).cast("bigint").alias("cap"),
        F.lower(F.col("query_condition")).alias("cond"),
    )
    kept = first_landed_pages(pages.join(reqs.select("fetch_id").distinct(), "fetch_id", "left_semi"))
    parsed = parsed_pages(spread(kept, "page_file"))
    req_pages = materialize(parsed.join(reqs, "fetch_id").select(
        "run_id",
        "requested_at",
        "fetch_id",
        "cap",
        "page_no",
        "page_file",
        "readable",
        F.when(
            F.col("cond").isNull(), F.col("studies")
        ).otherwise(F.filter("studies", lambda s: _matches_condition(s, F.col("cond")))).alias("kept"),
    ), "api_pages")

    health = req_pages.groupBy("run_id").agg(F.bool_and("readable").alias("_ok"))
    with_health = reqs.join(health, "run_id", "left")
    outcomes = _outcome(
        with_health,
        F.concat(F.lit("api:fetch-"), F.col("fetch_id").cast("string")),
        "api",
        ~F.coalesce(F.col("_ok"), F.lit(True)),
        F.concat(F.lit("unreadable page file in fetch "), F.col("fetch_id").cast("string")),
    )
    good = req_pages.join(F.broadcast(health.where("_ok")), "run_id", "left_semi")
    offsets = running_position(
        good.select("run_id", "page_no", F.coalesce(F.size("kept"), F.lit(0)).alias("n")),
        ["run_id"],
        ["page_no"],
        weight=F.col("n"),
    )
    rows = (
        good.join(F.broadcast(offsets.select("run_id", "page_no", "before")), ["run_id", "page_no"])
        .select("run_id", "requested_at", "fetch_id", "cap", "before", F.posexplode("kept").alias("_pos", "payload"))
        .withColumn("seq", F.col("before") + F.col("_pos") + 1)
        .where(F.col("seq") <= F.col("cap"))
        .select(
            "run_id",
            "seq",
            F.concat(F.lit("api:fetch-"), F.col("fetch_id").cast("string")).alias("source"),
            F.coalesce(F.col("payload"), F.lit("null")).alias("payload"),
            "requested_at",
        )
        .withColumn("nct_id", staging_key(F.col("payload")))
        .withColumn("format", route_format(F.col("payload")))
    )
    return rows, outcomes


def plan_sql_runs(requests: DataFrame, partner: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staged rows and outcomes of partner-database requests: one batch each, record_id order."""
    reqs = requests.where(F.col("source_type") == "sql").select(
        F.col("request_id").alias("run_id"), "requested_at", requested_batch(F.col("query")).alias("batch")
    )
    outcomes = _outcome(
        reqs,
        F.lit("sql:external"),
        "sql",
        F.col("batch").isNull(),
        F.lit("unsupported partner query: expected SELECT * FROM partner_trials WHERE extract_batch = N"),
    )
    wanted = partner.join(
        reqs.where(F.col("batch").isNotNull()).select(F.col("batch").alias("extract_batch")).distinct(),
        "extract_batch",
        "left_semi",
    )
    order = running_position(wanted.select("extract_batch", "record_id"), ["extract_batch"], ["record_id"])
    # Tables of numbers are hashed, so the records are not sorted.
    numbered = wanted.join(order.select("record_id", F.col("index").alias("seq")).hint("shuffle_hash"), "record_id")
    numbered = numbered.select(
        "extract_batch", "seq", flat_key(F.col("nct_id").cast("string")).alias("nct_id"),
        sql_payload(partner).alias("payload"))
    small = reqs.where(F.col("batch").isNotNull())
    rows = numbered.join(small, numbered["extract_batch"] == small["batch"]).select(
        "run_id", "seq", F.lit("sql:external").alias("source"), "nct_id", "payload", "requested_at",
        # Partner columns are fixed and none is called protocolSection.
        F.lit("csv").alias("format"),
    )
    return rows, outcomes


def plan_runs(requests: DataFrame, inputs: LandedInputs, materialize=_checkpointed) -> tuple[DataFrame, DataFrame]:
    """Staged rows and ledger outcomes of a set of requests.

    ``materialize(df, name)`` stores an intermediate that is read more than
    once (parsed exports and API pages); by default a reliable checkpoint.  Only tables that the requests ask for are read.
    """
    plans = {"csv": partial(plan_csv_runs, materialize=materialize), "api": partial(plan_api_runs, materialize=materialize),
             "sql": plan_sql_runs}
    rows, outcomes = _empty(requests.sparkSession, STAGING_SCHEMA).select(*STAGED_COLUMNS), None
    for kind, table in (requested_inputs(requests, inputs) or {"csv": inputs.exports}).items():
        staged, ended = plans[kind](requests, table)
        rows = rows.unionByName(staged.select(*STAGED_COLUMNS))
        outcomes = ended if outcomes is None else outcomes.unionByName(ended)
    return rows, outcomes


def requested_inputs(requests: DataFrame, inputs: LandedInputs) -> dict[str, DataFrame]:
    """For each kind of source that the requests name, its landed table from the first to the last key asked for.

    Landed tables grow in the order of these keys.  The bounds reach the Parquet scan, whose statistics then spare a
    small batch of requests all older and newer row groups, however much has landed.
    """
    keys = {
        "csv": ("exports", "file_name", F.col("path")),
        "api": ("pages", "fetch_id", F.col("fetch_id")),
        "sql": ("partner", "extract_batch", requested_batch(F.col("query"))),
    }
    spans = requests.where(F.col("source_type").isin(*keys)).groupBy("source_type").agg(*[
        F.struct(F.min(key).alias("first"), F.max(key).alias("last")).alias(kind) for kind, (_, _, key) in keys.items()])
    tables = {}
    for row in spans.collect():
        name, column, _ = keys[row.source_type]
        span = row[row.source_type]
        tables[row.source_type] = getattr(inputs, name).where(F.col(column).between(span["first"], span["last"]))
    return tables


# ---------------------------------------------------------------- ledger


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def ledger_events(spark: SparkSession, ws: Workspace) -> DataFrame:
    if not path_exists(spark, ws.ledger):
        return _empty(spark, LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ws.ledger)


def append_ledger(events: DataFrame, ws: Workspace) -> None:
    events.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields]).coalesce(1).write.mode(
        "append"
    ).parquet(ws.ledger)


def run_ledger(spark: SparkSession, ws: Workspace) -> DataFrame:
    """One audit row per run, folded from the append-only ledger events."""
    ev = ledger_events(spark, ws)
    fin = F.col("event") == "finished"
    rej = F.col("event") == "rejected"
    folded = ev.groupBy("run_id").agg(
        F.min(F.when(F.col("event") == "started", F.col("event_time"))).alias("started_at"),
        F.max_by(F.struct("event_time", "source_name", "source_type", "status", "records_extracted",
                          "records_loaded", "error_message", "batch_id", "requested_at"),
                 F.when(fin, F.col("event_time"))).alias("_fin"),
        F.max_by(F.struct("source_name", "source_type", "requested_at"), F.col("event_time")).alias("_any"),
        F.max_by(F.col("records_rejected"), F.when(rej, F.col("event_time"))).alias("_rej"),
    )
    return folded.select(
        "run_id",
        F.coalesce("_fin.source_name", "_any.source_name").alias("source_name"),
        F.coalesce("_fin.source_type", "_any.source_type").alias("source_type"),
        "started_at",
        F.col("_fin.event_time").alias("completed_at"),
        F.coalesce(F.col("_fin.status"), F.lit("running")).alias("status"),
        F.coalesce(F.col("_fin.records_extracted"), F.lit(0)).alias("records_extracted"),
        F.coalesce(F.col("_fin.records_loaded"), F.lit(0)).alias("records_loaded"),
        F.coalesce(F.col("_rej"), F.lit(0)).alias("records_rejected"),
        F.col("_fin.error_message").alias("error_message"),
        F.col("_fin.batch_id").alias("batch_id"),
        F.coalesce("_fin.requested_at", "_any.requested_at").alias("requested_at"),
    )


def committed_batch_ids(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Ids of ingest batches whose runs finished: one row per ingest call."""
    ev = ledger_events(spark, ws)
    return ev.where((F.col("event") == "finished") & (F.col("status") == "success")).select(
        "batch_id").distinct()


# ---------------------------------------------------------------- ingest


def start_runs(runs: DataFrame, ws: Workspace, batch_id: str) -> None:
    """Put runs on record before anything is read for them: run_id, requested_at, source_name, source_type."""
    append_ledger(runs.select(
        "run_id", F.lit("started").alias("event"), F.lit(batch_id).alias("batch_id"),
        F.lit(_dt.datetime.now(_dt.timezone.utc)).alias("event_time"), "requested_at", "source_name",
        "source_type", F.lit("running").alias("status"), F.lit(None).alias("records_extracted"),
        F.lit(None).alias("records_loaded"), F.lit(None).alias("records_rejected"),
        F.lit(None).alias("error_message"),
    ), ws)


def finish_runs(rows: DataFrame, outcomes: DataFrame, ws: Workspace, batch_id: str) -> int:
    """Stage the rows of successful runs, then close all runs in the ledger, which makes the rows visible.

    ``rows`` has the staged columns but for the batch.  ``outcomes`` has run_id, requested_at, source_name,
    source_type, status and error_message; it is read twice.  Returns the number of staged rows.
    """
    good = outcomes.where(F.col("status") == "success").select("run_id")
    staged = rows.join(F.broadcast(good), "run_id", "left_semi")
    # Payloads are most of what an ingest holds, so they are written where they were read or numbered, not dealt out again.
    staged.write.option("maxRecordsPerFile", STAGED_FILE_ROWS).parquet(f"{ws.staging}/batch_id={batch_id}", compression="zstd")
    counts = (
        rows.sparkSession.read.schema(STAGING_SCHEMA).parquet(ws.staging)
        .where(F.col("batch_id") == batch_id)
        .groupBy("run_id").agg(F.count(F.lit(1)).alias("_n"))
    )
    finished = outcomes.join(counts, "run_id", "left").select(
        "run_id", F.lit("finished").alias("event"), F.lit(batch_id).alias("batch_id"),
        F.lit(_dt.datetime.now(_dt.timezone.utc)).alias("event_time"), "requested_at", "source_name",
        "source_type", "status",
        F.when(F.col("status") == "success", F.coalesce("_n", F.lit(0))).otherwise(0).alias("records_extracted"),
        F.when(F.col("status") == "success", F.coalesce("_n", F.lit(0))).otherwise(0).alias("records_loaded"),
        F.lit(0).alias("records_rejected"),
        "error_message",
    )
    append_ledger(finished, ws)
    return int(counts.agg(F.sum("_n")).first()[0] or 0)


def finished_runs(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Ids and request times of the runs that are done, successful or not."""
    return ledger_events(spark, ws).where(F.col("event") == "finished").select("run_id", "requested_at").distinct()


def _store_refused(requests: DataFrame, inputs: LandedInputs, ws: Workspace, batch_id: str, parsed: dict[str, DataFrame]) -> None:
    """Keep what staging cannot hold: export lines whose cells do not fit their header, and unreadable pages.

    ``parsed`` has the requested exports and pages as the ingest read them, so none is parsed again.
    """
    if "export_records" in parsed:
        ragged_lines(parsed["export_records"]).write.parquet(f"{ws.quarantine}/export_lines/batch_id={batch_id}")
    if "api_pages" in parsed:
        landed = requested_inputs(requests, inputs)
        unreadable = parsed["api_pages"].where(~F.col("readable")).select("page_file").distinct()
        landed["api"].join(F.broadcast(unreadable), "page_file", "left_semi").write.parquet(f"{ws.quarantine}/pages/batch_id={batch_id}")


def ingest(spark: SparkSession, inputs: LandedInputs, ws: Workspace, requests: DataFrame | None = None) -> dict:
    """Stage every request that has no finished run yet, as one batch.

    Safe to call again after a failure or a stop: finished runs are skipped,
    unfinished ones are staged again under a new batch, and only batches
    with finished events are ever read.
    """
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{ws.root}/rdd-checkpoints")
    requests = requests if requests is not None else inputs.requests
    batch_id = uuid.uuid4().hex
    scratch = f"{ws.root}/scratch/{batch_id}"

    tables: dict[str, DataFrame] = {}

    def materialize(df: DataFrame, name: str) -> DataFrame:
        # A written table, computed once; a checkpoint would compute it twice.
        df.write.mode("errorifexists").parquet(f"{scratch}/{name}", compression="zstd")
        tables[name] = spark.read.parquet(f"{scratch}/{name}")
        return tables[name]

    done = finished_runs(spark, ws).select(F.col("run_id").alias("request_id"))
    pending = requests.join(done, "request_id", "left_anti")
    if pending.isEmpty():
        return {"batch_id": None, "runs": 0, "staged": 0}
    pending = materialize(pending, "pending")
    n_pending = pending.count()

    source = F.col("source_type")
    start_runs(pending.select(
        F.col("request_id").alias("run_id"), "requested_at",
        F.when(source == "csv", F.concat(F.lit("csv:"), "path"))
        .when(source == "api", F.concat(F.lit("api:fetch-"), F.col("fetch_id").cast("string")))
        .otherwise("sql:external").alias("source_name"),
        F.when(source == "api", "json_api").otherwise(source).alias("source_type"),
    ), ws, batch_id)

    rows, outcomes = plan_runs(pending, inputs, materialize)
    outcomes = materialize(outcomes, "outcomes")
    _store_refused(pending, inputs, ws, batch_id, tables)

    total = finish_runs(rows, outcomes, ws, batch_id)
    remove_own_folder(spark, scratch)
    return {"batch_id": batch_id, "runs": n_pending, "staged": total}


def read_staging(spark: SparkSession, ws: Workspace, run_id: int | None = None, batches: list[str] | None = None) -> DataFrame:
    """Committed staged rows (run_id, seq, source, nct_id, payload, requested_at, format).

    Each ingest call wrote one folder; only those committed, or the given ones, are read.
    """
    if batches is None:
        batches = sorted(r.batch_id for r in committed_batch_ids(spark, ws).collect())
    if not batches:
        return _empty(spark, STAGING_SCHEMA).select(*STAGED_COLUMNS)
    df = spark.read.schema(STAGING_SCHEMA).parquet(ws.staging).where(F.col("batch_id").isin(batches))
    if run_id is not None:
        df = df.where(F.col("run_id") == F.lit(run_id))
    return df.select(*STAGED_COLUMNS)


def with_arrival(spark: SparkSession, ws: Workspace, staged: DataFrame) -> DataFrame:
    """Add ``arrival``: rank over all staged records by (requested_at, run_id) then seq.

    Run offsets are running sums of staged counts over the ledger's finished
    runs, so a run replayed alone keeps the ranks it has among all runs.
    """
    runs = run_ledger(spark, ws).where(
        (F.col("status") == "success") & (F.col("records_extracted") > 0)
    ).select("run_id", "requested_at", "records_extracted")
    offsets = running_position(
        runs, [], ["requested_at", "run_id"], weight=F.col("records_extracted")
    ).select("run_id", F.col("before").alias("_offset"))
    return staged.join(offsets, "run_id").withColumn(
        "arrival", (F.col("_offset") + F.col("seq")).cast("bigint")
    ).drop("_offset")
