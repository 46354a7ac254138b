"""Loading new runs into a warehouse that already holds others."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from studyflow.operators import warehouse as warehouse_module
from studyflow.operators.staging import finish_runs, run_ledger, start_runs
from studyflow.operators.transform import route_format
from studyflow.operators.warehouse import TABLE_SCHEMAS, AuditFailed, Warehouse
from studyflow.plans import jobs
from studyflow.workspace import Workspace
from tests.records import api, flat, staged_frame

TIMES = ["first_loaded_at", "last_updated_at"]


def stage(spark, ws, run_id, payloads):
    """Stage made-up payloads as one run of its own batch."""
    at = dt.datetime(2031, 1, run_id)
    runs = spark.createDataFrame([(run_id, at, "made up", "csv")], "run_id bigint, requested_at timestamp_ntz, source_name string, source_type string")
    start_runs(runs, ws, f"batch{run_id}")
    rows = staged_frame(spark, payloads, run_id, requested_at=at).select(
        "run_id", "seq", F.lit("made up").alias("source"), F.lit(None).cast("string").alias("nct_id"), "payload", "requested_at",
        route_format(F.col("payload")).alias("format"))
    finish_runs(rows, runs.select("*", F.lit("success").alias("status"), F.lit(None).cast("string").alias("error_message")), ws, f"batch{run_id}")


RUNS = {
    1: [api(f"NCT8{i:07}", f"Study {i}") for i in range(40)] + ["{}"],
    2: [api("NCT80000003", "Study 3, amended", sponsorCollaboratorsModule={"leadSponsor": {"name": "Dune Clinic"}}), {}, {}],
    3: [flat(nct_number="NCT80000003", sponsor_collaborators="Dune Clinic"), flat(nct_number="NCT80000099")],
    4: [api("NCT80000007", sponsorCollaboratorsModule={"leadSponsor": {"name": "Dune Clinic", "class": "OTHER"}})],
}


def contents(spark, wh):
    return {name: sorted(map(str, wh.table(spark, name).drop(*TIMES).collect())) for name in TABLE_SCHEMAS}


def test_new_runs_touch_only_their_parts(spark, scratch):
    ws, wh = Workspace(f"{scratch}/ws"), Warehouse(f"{scratch}/wh")
    before = None
    for run_id, payloads in RUNS.items():
        stage(spark, ws, run_id, payloads)
        jobs.process_runs_in_order(spark, ws, wh)
        after = wh.snapshot(spark).tables
        if before:
            ids = {p.get("nct_number") or p["protocolSection"]["identificationModule"]["nctId"] for p in payloads if p}
            hit = {r[0] for r in spark.createDataFrame([(i,) for i in ids], "nct_id string").select(warehouse_module.part_of("nct_id", wh.parts)).collect()}
            for name in set(TABLE_SCHEMAS) - set(warehouse_module.DIMENSIONS):
                assert {k: v for k, v in after[name].items() if k not in hit} == {k: v for k, v in before[name].items() if k not in hit}
            assert len(hit) < len(after["studies"])
        before = after
    assert jobs.process_runs_in_order(spark, ws, wh) is None

    whole = Warehouse(f"{scratch}/whole", parts=3)
    jobs.process_runs_in_order(spark, ws, whole)
    assert contents(spark, wh) == contents(spark, whole)
    assert len(wh.published_loads(spark)) == len(RUNS) and len(whole.published_loads(spark)) == 1
    assert sorted(map(str, wh.issue_log(spark).drop("issue_id", "load_id", "detected_at").collect())) == sorted(
        map(str, whole.issue_log(spark).drop("issue_id", "load_id", "detected_at").collect()))
    assert wh.table(spark, "sponsors").where("name = 'Dune Clinic'").first().agency_class == "OTHER"


@pytest.mark.parametrize("step", ["publish", "append_ledger"])
def test_a_stopped_load_is_finished_later(spark, scratch, monkeypatch, step):
    ws, wh = Workspace(f"{scratch}/ws"), Warehouse(f"{scratch}/wh")
    for run_id in (1, 2):
        stage(spark, ws, run_id, RUNS[run_id])

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(*((Warehouse, "publish") if step == "publish" else (jobs, "append_ledger")), stop)
        with pytest.raises(KeyboardInterrupt):
            jobs.process_runs_in_order(spark, ws, wh)
    jobs.process_runs_in_order(spark, ws, wh)
    assert {r.run_id: r.records_rejected for r in run_ledger(spark, ws).collect()} == {1: 1, 2: 2}
    assert wh.table(spark, "studies").count() == 40 and len(wh.published_loads(spark)) == 1


def test_a_fault_in_a_later_load_is_caught(spark, scratch, monkeypatch):
    ws, wh = Workspace(f"{scratch}/ws"), Warehouse(f"{scratch}/wh")
    stage(spark, ws, 1, RUNS[1])
    jobs.process_runs_in_order(spark, ws, wh)
    held = contents(spark, wh)
    stage(spark, ws, 2, RUNS[2])
    # Children that are added without removing those of the version before.
    monkeypatch.setattr(warehouse_module, "replace_children", lambda stored, new, reloaded: stored.unionByName(new.select(*stored.columns)))
    with pytest.raises(AuditFailed, match="eligibility_unique=1"):
        jobs.process_runs_in_order(spark, ws, wh)
    assert contents(spark, wh) == held
