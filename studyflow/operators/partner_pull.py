"""Pulling rows from the partner database: any query a user writes, or only what changed since the last sync.

Both stage rows as runs of the ledger, like every other ingest: a run's rows become visible when it is
finished, a finished run is never repeated, and one that stopped midway is done again from its start.
"""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyflow.operators.sequence import running_position
from studyflow.operators.staging import finish_runs, finished_runs, flat_key, staging_key, start_runs
from studyflow.sources.partner_db import result_payloads, sql_payload
from studyflow.workspace import Workspace, remove_own_folder

SOURCE = "sql:external"
# Queries that run at the same time.
PARALLEL_QUERIES = 4
# Settings of the sessions that queries run in: standard quoting and errors, and no tables but the partner's.
QUERY_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    "spark.sql.runSQLOnFiles": "false",
}
# Functions that would let a query run code on the cluster.
_CODE_CALL = re.compile(r"\b(?:reflect|try_reflect|java_method)\s*\(", re.IGNORECASE)
_LITERAL = re.compile(r"'[^']*'")


def _runs(runs: DataFrame) -> DataFrame:
    return runs.select("run_id", "requested_at", F.lit(SOURCE).alias("source_name"), F.lit("sql").alias("source_type"))


# ------------------------------------------------------------ queries


def selected(session: SparkSession, query: str) -> DataFrame:
    """The result of a SELECT; anything else raises an error before it does something."""
    if _CODE_CALL.search(_LITERAL.sub("''", query)):
        raise ValueError("the query calls code")
    # Only a query can stand in parentheses, so no command gets through.
    return session.sql(f"SELECT * FROM (\n{query.strip().rstrip(';')}\n)")


def _query_session(spark: SparkSession, view: str) -> SparkSession:
    """A session of its own, in which the partner table is the only view."""
    session = spark.newSession()
    for name, value in QUERY_SETTINGS.items():
        session.conf.set(name, value)
    session.table(f"global_temp.{view}").createOrReplaceTempView("partner_trials")
    return session


def ingest_queries(spark: SparkSession, queries: DataFrame, partner: DataFrame, ws: Workspace) -> dict:
    """Run each query (``query_id``, ``requested_at``, ``query``) that has no finished run, and stage its rows.

    A query that is no valid SELECT, names something unknown or fails while it runs leaves a failed run with the
    reason; the others go on.  Rows are numbered in the order in which the query gives them.
    """
    done = finished_runs(spark, ws).select(F.col("run_id").alias("query_id"))
    # One row for each query that somebody wrote since the last call.
    pending = queries.join(done, "query_id", "left_anti").select("query_id", "requested_at", "query").collect()
    if not pending:
        return {"runs": 0, "staged": 0, "failed": 0}
    batch_id = uuid.uuid4().hex
    scratch = f"{ws.root}/scratch/{batch_id}"
    times = spark.createDataFrame([(q.query_id, q.requested_at) for q in pending], "run_id bigint, requested_at timestamp_ntz")
    start_runs(_runs(times), ws, batch_id)

    view = f"partner_{batch_id}"
    partner.createGlobalTempView(view)

    def run(number: int) -> str | None:
        """Write the result of one query; return why it failed."""
        query = pending[number]
        try:
            rows = result_payloads(selected(_query_session(spark, view), query.query))
            rows.select(F.monotonically_increasing_id().alias("row"), "payload").write.parquet(f"{scratch}/results/run_id={query.query_id}")
        except (PySparkException, ValueError) as error:
            return str(error).strip().splitlines()[0] or type(error).__name__
        return None

    try:
        with ThreadPoolExecutor(PARALLEL_QUERIES) as pool:
            errors = list(pool.map(run, range(len(pending))))
    finally:
        spark.catalog.dropGlobalTempView(view)

    results = [f"{scratch}/results/run_id={q.query_id}" for q, error in zip(pending, errors, strict=True) if error is None]
    schema = "row bigint, payload string, run_id bigint"
    found = spark.read.schema(schema).option("basePath", f"{scratch}/results").parquet(*results) if results else spark.createDataFrame([], schema)
    numbered = running_position(found, ["run_id"], ["row"], index_col="seq")
    outcomes = spark.createDataFrame([(q.query_id, e) for q, e in zip(pending, errors, strict=True)], "run_id bigint, error_message string")
    outcomes = _runs(times).join(outcomes, "run_id").withColumn("status", F.when(F.col("error_message").isNull(), "success").otherwise("failed"))
    staged = numbered.join(times, "run_id").select(
        "run_id", "seq", F.lit(SOURCE).alias("source"), staging_key(F.col("payload")).alias("nct_id"), "payload", "requested_at",
        # Column names are lower-cased, so none is called protocolSection.
        F.lit("csv").alias("format"),
    )
    total = finish_runs(staged, outcomes, ws, batch_id)
    remove_own_folder(spark, scratch)
    return {"runs": len(pending), "staged": total, "failed": len(pending) - len(results)}


# ------------------------------------------------------------ syncs


def first_sync_after(records: DataFrame, syncs: DataFrame) -> DataFrame:
    """``record_id`` and ``run_id`` of the first sync at or after each record's ``updated_at``.

    Records that changed after the last sync are left out.  Comparing every record with every sync would be slow,
    so both are joined by day: a record's sync is one of its own day, or else the first of a later day.  There are
    only as many days as the calendar has between the first change and the last sync.
    """
    times = syncs.select(F.to_date("requested_at").alias("day"), F.struct(F.col("requested_at").alias("at"), "run_id").alias("sync"))
    changed = records.select("record_id", "updated_at", F.to_date("updated_at").alias("day"))
    days = times.groupBy("day").agg(F.sort_array(F.collect_set("sync")).alias("syncs"))
    every = changed.select("day").distinct().join(days, "day", "full_outer")
    later = F.first(F.col("syncs")[0], ignorenulls=True).over(Window.orderBy("day").rowsBetween(1, Window.unboundedFollowing))
    calendar = every.select("day", "syncs", later.alias("later"))
    same_day = F.get(F.filter("syncs", lambda s: s["at"] >= F.col("updated_at")), 0)
    joined = changed.join(calendar, "day").select("record_id", F.coalesce(same_day, "later").alias("sync"))
    return joined.where("sync is not null").select("record_id", "sync.run_id")


def sync_partner(spark: SparkSession, syncs: DataFrame, partner: DataFrame, ws: Workspace) -> dict:
    """Stage, for each sync (``run_id``, ``requested_at``) not done yet, what changed since the one before it.

    The position reached is the latest finished sync in the ledger.  It moves in the same step that makes the
    rows visible, so a restart neither skips nor repeats a record.
    """
    done = finished_runs(spark, ws)
    pending = syncs.join(done, "run_id", "left_anti").select("run_id", "requested_at")
    if pending.isEmpty():
        return {"runs": 0, "staged": 0}
    batch_id = uuid.uuid4().hex
    position = done.agg(F.max("requested_at")).first()[0]
    changed = partner if position is None else partner.where(F.col("updated_at") > F.lit(position))
    start_runs(_runs(pending), ws, batch_id)
    numbers = running_position(first_sync_after(changed, pending), ["run_id"], ["record_id"], index_col="seq")
    rows = changed.join(numbers.select("record_id", "run_id", "seq"), "record_id").join(pending, "run_id").select(
        "run_id", "seq", F.lit(SOURCE).alias("source"), flat_key(F.col("nct_id").cast("string")).alias("nct_id"),
        sql_payload(partner).alias("payload"), "requested_at", F.lit("csv").alias("format"),
    )
    outcomes = _runs(pending).select("*", F.lit("success").alias("status"), F.lit(None).cast("string").alias("error_message"))
    runs = pending.count()
    return {"runs": runs, "staged": finish_runs(rows, outcomes, ws, batch_id)}
