"""Change log, adverse events and refused items, on records made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from studyflow.operators.adverse_events import event_totals
from studyflow.operators.dead_letters import refused_pages, refused_runs
from studyflow.operators.history import TRACKED_FIELDS, field_changes


def test_changes_are_found_within_a_day_and_across_days(spark):
    rows = [
        ("NCT90000001", 1, 1, dt.datetime(2026, 1, 1, 8), True, "A", 5),
        ("NCT90000001", 1, 2, dt.datetime(2026, 1, 1, 8), True, "B", 5),
        ("NCT90000001", 2, 1, dt.datetime(2026, 1, 2, 8), False, "rejected", 9),
        ("NCT90000001", 3, 1, dt.datetime(2026, 1, 4, 8), True, "B", None),
        ("NCT90000001", 4, 1, dt.datetime(2026, 1, 4, 9), True, "B", None),
        ("NCT90000002", 4, 2, dt.datetime(2026, 1, 4, 9), True, "C", 1),
    ]
    frame = spark.createDataFrame(
        rows, "nct_id string, run_id bigint, seq bigint, requested_at timestamp_ntz, accepted boolean, "
              "title string, size int")
    values = {"brief_title": F.col("title"), "enrollment": F.col("size")}
    study = F.struct(*[values.get(f, F.lit(None).cast("string")).alias(f) for f in TRACKED_FIELDS])
    got = {tuple(r) for r in field_changes(frame.withColumn("study", study)).collect()}
    assert got == {
        ("NCT90000001", 1, 2, "brief_title", "A", "B"),
        ("NCT90000001", 3, 1, "enrollment", "5", None),
    }


def test_events_of_one_term_are_added_up_over_arms(spark):
    module = {
        "seriousEvents": [{"term": " Rash ", "organSystem": None, "stats": [{"numAffected": 2, "numAtRisk": "30"}]},
                          {"term": "Rash", "organSystem": "Skin", "stats": [{"numAffected": "3"}, {"numAffected": -1}]}],
        "otherEvents": [{"term": "Rash"}, {"term": "  ", "stats": [{"numAffected": 1}]}],
    }
    payloads = [("NCT90000001", json.dumps({"resultsSection": {"adverseEventsModule": module}})),
                ("NCT90000002", json.dumps({"protocolSection": {}}))]
    got = {tuple(r) for r in event_totals(spark.createDataFrame(payloads, "nct_id string, payload string")).collect()}
    assert got == {("NCT90000001", "Rash", True, None, 5, 30), ("NCT90000001", "Rash", False, None, None, None)}


def test_refused_pages_and_runs_carry_their_reason(spark):
    pages = spark.createDataFrame(
        [("a", 1, 1, dt.datetime(2026, 1, 1), '{"studies": []}'), ("b", 1, 2, dt.datetime(2026, 1, 1), '{"studies": [')],
        "page_file string, fetch_id bigint, page_no int, fetched_at timestamp_ntz, body string")
    assert [tuple(r) for r in refused_pages(pages).collect()] == [("page_file", "b", "unreadable_page", '{"studies": [')]
    ledger = spark.createDataFrame(
        [(1, "csv", "failed"), (2, "json_api", "failed"), (3, "sql", "failed"), (4, "csv", "success")],
        "run_id bigint, source_type string, status string")
    assert {(r.item, r.reason) for r in refused_runs(ledger).collect()} == {
        ("1", "missing_file"), ("2", "unreadable_page"), ("3", "failed_query")}
