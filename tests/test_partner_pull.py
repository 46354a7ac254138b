"""Queries and syncs on the partner database, against DuckDB and a plain loop."""

import datetime as dt
import json
import random

import duckdb
import pytest

from studyflow.operators import partner_pull
from studyflow.operators.staging import read_staging, run_ledger, with_arrival
from studyflow.workspace import Workspace

NOON = dt.datetime(2031, 5, 1, 12)
# Made-up trials; the last query of each kind fails on its own.
TRIALS = [(i, i % 3, f" nct9000000{i} " if i % 4 else None, i * 7 % 5 - 1, 0.1 * i, NOON + dt.timedelta(microseconds=i % 2)) for i in range(12)]
COLUMNS = "record_id bigint, batch int, nct_id string, enrollment bigint, ratio double, updated_at timestamp_ntz"
GOOD = [
    "SELECT * FROM partner_trials WHERE batch = 1 ORDER BY record_id DESC;",
    'select NCT_ID as "Nct_Number", enrollment from PARTNER_TRIALS -- all of them',
    "SELECT batch, count(*) AS n, max(updated_at) AS last, avg(enrollment) AS mean FROM partner_trials GROUP BY batch HAVING count(*) > 1",
    "SELECT DISTINCT t.batch FROM partner_trials t WHERE t.enrollment IN (SELECT max(enrollment) FROM partner_trials)",
    "SELECT nct_id FROM partner_trials WHERE nct_id = 'NCT'",
    "SELECT 'reflect (x)' AS note, enrollment, enrollment FROM partner_trials WHERE record_id < 2",
]
BAD = [
    "SELECT nct_id FROM partner_trials WHERE batch = ", "SELECT color FROM partner_trials", "SELECT * FROM other_table", "DROP TABLE partner_trials",
    "SELECT 1 / (enrollment - enrollment) FROM partner_trials", "SELECT reflect('java.lang.Math', 'abs', 1) FROM partner_trials", "",
]


@pytest.fixture()
def trials(spark):
    return spark.createDataFrame(TRIALS, COLUMNS)


def test_every_query_runs_on_its_own(spark, scratch, trials):
    ws = Workspace(f"{scratch}/ws")
    texts = [*GOOD, GOOD[0], *BAD]
    queries = spark.createDataFrame([(i, NOON, q) for i, q in enumerate(texts)], "query_id bigint, requested_at timestamp_ntz, query string")
    assert partner_pull.ingest_queries(spark, queries.where("query_id < 3"), trials, ws)["failed"] == 0
    partner_pull.ingest_queries(spark, queries, trials, ws)
    assert partner_pull.ingest_queries(spark, queries, trials, ws)["runs"] == 0
    ledger = {r.run_id: r for r in run_ledger(spark, ws).collect()}
    assert [ledger[i].status for i in range(len(texts))] == ["success"] * (len(GOOD) + 1) + ["failed"] * len(BAD)
    assert all((r.error_message or "") != "" for r in ledger.values() if r.status == "failed")

    staged = with_arrival(spark, ws, read_staging(spark, ws)).orderBy("run_id", "seq").collect()
    assert len({r.arrival for r in staged}) == len(staged)
    db = duckdb.connect()
    db.register("partner_trials", trials.toPandas())
    for i, query in enumerate([*GOOD, GOOD[0]]):
        result = db.sql(query)
        expected = [{n.lower(): None if v is None or v != v else str(v) for n, v in zip(result.columns, row, strict=True)} for row in result.fetchall()]
        got = [json.loads(r.payload) for r in staged if r.run_id == i]
        if "enrollment, enrollment" in query:
            expected = [{k: v for k, v in row.items() if k in got[0]} for row in expected]
        if "ORDER BY" not in query:
            expected, got = (sorted(rows, key=str) for rows in (expected, got))
        assert got == expected and ledger[i].records_extracted == len(expected)
    assert {r.nct_id for r in staged if r.run_id == 1} == {t[2] and t[2].strip() for t in TRIALS}


def test_syncs_take_only_what_changed(spark, scratch):
    dice = random.Random(4)
    moments = [NOON + dt.timedelta(hours=dice.randint(0, 400)) for _ in range(12)]
    moments[5] = moments[4]
    syncs = list(enumerate(moments, 100))
    rows = [(i, 0, "NCT90000017", 1, 0.5, dice.choice([NOON + dt.timedelta(minutes=dice.randint(-9000, 30000)), dice.choice(moments)])) for i in range(300)]
    partner = spark.createDataFrame(rows, COLUMNS)
    in_order = sorted(syncs, key=lambda s: (s[1], s[0]))
    expected = {}
    for record, *_, changed in rows:
        run = next((run for run, at in in_order if at >= changed), None)
        if run is not None:
            expected[record] = run

    table = spark.createDataFrame(syncs, "run_id bigint, requested_at timestamp_ntz")
    early = spark.createDataFrame(in_order[:7], table.schema)
    for name, calls in {"at once": [table], "restarted": [early, early, table, table]}.items():
        ws = Workspace(f"{scratch}/{name}")
        for call in calls:
            partner_pull.sync_partner(spark, call, partner, ws)
        staged = read_staging(spark, ws).collect()
        assert {int(json.loads(r.payload)["record_id"]): r.run_id for r in staged} == expected and len(staged) == len(expected)
        assert {r.run_id for r in run_ledger(spark, ws).collect() if r.status == "success"} == {run for run, _ in syncs}
