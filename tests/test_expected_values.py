"""Reports and named jobs on small tables made up for the tests, with the values that they must give."""

import datetime as dt
import json

import pytest

from studyflow.plans import catalog, reports
from tests.records import api


def values(df):
    return [tuple(r) for r in df.collect()]


def test_type_phase_report(spark):
    groups = [("A", "PHASE1", 5), ("A", None, 3), ("A", "UNKNOWN", 3), (None, "PHASE1", 1)]
    rows = [(f"{g}-{i}", kind, phase) for g, (kind, phase, n) in enumerate(groups) for i in range(n)]
    studies = spark.createDataFrame(rows, "nct_id string, study_type string, phase string")
    assert values(reports.type_phase(studies)) == [
        ("A", "PHASE1", 5, 41.7), ("A", "UNKNOWN", 3, 25.0), ("A", "UNKNOWN", 3, 25.0), ("UNKNOWN", "PHASE1", 1, 8.3)]


def test_conditions_report(spark):
    studies = spark.createDataFrame([(f"s{i}",) for i in range(8)], "nct_id string")
    links = spark.createDataFrame([(f"s{i}", c) for c, n in {1: 3, 2: 5, 3: 3, 4: 1}.items() for i in range(n)], "nct_id string, condition_id bigint")
    names = spark.createDataFrame([(1, "Rash"), (2, "Cough"), (3, "Ache"), (4, "Itch"), (5, "Unused")], "condition_id bigint, name string")
    assert values(reports.top_conditions(studies, links, names, top=3)) == [("Cough", 5, 62.5), ("Ache", 3, 37.5), ("Rash", 3, 37.5)]


def test_geography_report(spark):
    sites = [("s1", 1), ("s1", 1), ("s1", 1), ("s2", 1), ("s2", 2), ("s3", 2), ("s3", None), ("s4", 3)]
    locations = spark.createDataFrame(sites, "nct_id string, country_id bigint")
    countries = spark.createDataFrame([(1, "Peru"), (2, "Mali"), (3, "Fiji"), (4, "Oman")], "country_id bigint, name string")
    assert values(reports.geography(locations, countries)) == [("Mali", 2, 2, 1.0), ("Peru", 2, 4, 2.0), ("Fiji", 1, 1, 1.0)]


def test_issue_counts_by_run(spark):
    log = [(1, "start_date", "partial_date", "kept", "s1"), (1, "start_date", "partial_date", "kept", "s1"), (1, "start_date", "partial_date", "kept", "s2"),
           (1, "nct_id", "invalid_nct_id", "rejected", None), (2, "start_date", "partial_date", "kept", "s1")]
    counted = reports.issue_counts_by_run(spark.createDataFrame(log, "run_id bigint, field_name string, issue_type string, action string, nct_id string"))
    assert set(values(counted)) == {
        (1, "start_date", "partial_date", "kept", 3, 2), (1, "nct_id", "invalid_nct_id", "rejected", 1, 0), (2, "start_date", "partial_date", "kept", 1, 1)}


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """A folder of landed pages that hold four elements."""
    folder = str(tmp_path_factory.mktemp("landed"))
    studies = [
        api(results="no", sponsorCollaboratorsModule={
            "leadSponsor": {"name": " Reef Trust ", "class": "other_gov"},
            "collaborators": [{"name": "Quay Hospital"}, {"name": " "}, {"name": "Reef Trust", "class": "NIH"}]},
            armsInterventionsModule={"interventions": [
                {"type": "Dietary Supplement", "name": " Kelp ", "description": ""}, {"type": None, "name": "Rest"}, {"type": "DRUG", "name": ""},
                {"type": "Dietary Supplement", "name": "Kelp"}]},
            designModule={"enrollmentInfo": {"type": "anticipated", "count": "2.5E12"}}),
        {"hasResults": True}, {}, api(nct_id="NCT90000018", title=2.5e12, results=[], designModule={"enrollmentInfo": {"type": " actual ", "count": 2.5e12}}),
    ]
    page = [("fetch-1/page-00001.json", 1, 1, dt.datetime(2031, 1, 1), json.dumps({"studies": studies}))]
    schema = "page_file string, fetch_id bigint, page_no int, fetched_at timestamp_ntz, body string"
    spark.createDataFrame(page, schema).write.parquet(f"{folder}/registry_pages.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{folder}/results_pages.parquet")
    return folder


def by_position(df, *columns):
    return {r.pos: r[columns[0]] if len(columns) == 1 else tuple(r[c] for c in columns) for r in df.collect()}


def test_nested_lists(spark, landed):
    interventions = by_position(catalog.api_interventions(spark, landed), "interventions")
    assert [tuple(i) for i in interventions[0]] == [
        ("DIETARY_SUPPLEMENT", "Kelp", None), (None, "Rest", None), ("DIETARY_SUPPLEMENT", "Kelp", None)]
    assert not interventions[1] and not interventions[2] and not interventions[3]
    sponsors = by_position(catalog.api_sponsors(spark, landed), "sponsors")
    assert [tuple(s) for s in sponsors[0]] == [
        ("Reef Trust", "OTHER_GOV", "LEAD"), ("Quay Hospital", None, "COLLABORATOR"), ("Reef Trust", "NIH", "COLLABORATOR")]


def test_flags_types_and_numbers(spark, landed):
    assert by_position(catalog.has_results(spark, landed), "has_results") == {0: True, 1: False, 2: False, 3: False}
    repaired = by_position(catalog.enrollment_type_repair(spark, landed), "enrollment_type", "issue_type", "action", "raw_value")
    assert repaired == {0: (None, "unknown_value", "set_null", "anticipated"), 3: ("ACTUAL", None, None, None)}
    # A text keeps its spelling, a number reads as it is written.
    assert by_position(catalog.parse_enrollments(spark, landed), "raw", "value", "invalid") == {
        0: ("2.5E12", None, True), 1: (None, None, False), 2: (None, None, False), 3: ("2500000000000.0", None, True)}
    assert by_position(catalog.clean_text_values(spark, landed), "value")[3] == "2500000000000.0"


def test_exports_are_ingested_without_other_tables(spark, scratch):
    at = dt.datetime(2031, 1, 1)
    requests = [(1, at, "csv", "a.csv", None, None, None, None), (2, at, "csv", "lost.csv", None, None, None, None), (3, at, "api", None, 5, None, None, None)]
    spark.createDataFrame(requests, "request_id bigint, requested_at timestamp_ntz, source_type string, path string, fetch_id bigint, max_records int, "
                          "query_condition string, query string").write.parquet(f"{scratch}/ingest_requests.parquet")
    files = [("a.csv", at, "NCT Number,Title\nNCT90000017,Tea\nNCT90000018,NA,extra\n")]
    spark.createDataFrame(files, "file_name string, exported_at timestamp_ntz, body string").write.parquet(f"{scratch}/export_files.parquet")
    staged = catalog.ingest_csv(spark, scratch).orderBy("seq").collect()
    assert [(r.run_id, r.seq, r.nct_id, json.loads(r.payload)) for r in staged] == [
        (1, 1, "NCT90000017", {"nct_number": "NCT90000017", "title": "Tea"}), (1, 2, "NCT90000018", {"nct_number": "NCT90000018", "title": None})]
