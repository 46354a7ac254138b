"""Load semantics of the warehouse and the reports built on it."""

import datetime as dt

from pyspark.sql import functions as F

from studyflow.operators.transform import transform_staged
from studyflow.operators.warehouse import Warehouse, constraint_audit, load
from studyflow.plans import reports
from tests.records import api, flat, staged_frame


def staged(spark, runs):
    """Union of staged frames: runs is a list of (run_id, day, payloads)."""
    frames = [staged_frame(spark, payloads, run_id=r, requested_at=dt.datetime(2026, 1, day))
              for r, day, payloads in runs]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return transform_staged(out)


def test_later_flat_version_replaces_api_version(spark, scratch):
    wh = Warehouse(f"{scratch}/wh")
    res = load(spark, staged(spark, [(1, 1, [api()]), (2, 2, [flat(nct_number="NCT90000017")])]), wh)
    assert res["loaded"] == 2
    studies = wh.table(spark, "studies").collect()
    assert len(studies) == 1 and studies[0].has_results is False and studies[0].versions == 2
    assert wh.table(spark, "outcomes").count() == 0
    # The superseded version's condition stays in the dimension without a link.
    names = {r.name for r in wh.table(spark, "conditions").collect()}
    assert "Fatigue" in names and "Wound Healing" in names
    linked = wh.table(spark, "study_conditions").join(wh.table(spark, "conditions"), "condition_id")
    assert {r.name for r in linked.collect()} == {"Appetite, Low", "Wound Healing"}


def test_rejected_version_changes_nothing(spark, scratch):
    wh = Warehouse(f"{scratch}/wh")
    res = load(spark, staged(spark, [(1, 1, [api()]), (2, 2, [api(identificationModule={
        "nctId": "NCT90000017", "briefTitle": "  "})])]), wh)
    assert res["rejected"] == 1
    [s] = wh.table(spark, "studies").collect()
    assert s.brief_title == "Light therapy for shift workers"


def test_sponsor_class_first_occurrence_then_filled_by_later_call(spark, scratch):
    first = api(sponsorCollaboratorsModule={"leadSponsor": {"name": "Acme", "class": None}})
    second = api(identificationModule={"nctId": "NCT00000002", "briefTitle": "B"},
                 sponsorCollaboratorsModule={"leadSponsor": {"name": "Acme", "class": "NIH"}})
    batch = staged(spark, [(1, 1, [first]), (2, 2, [second])])
    one = Warehouse(f"{scratch}/one")
    load(spark, batch, one)
    assert one.table(spark, "sponsors").where("name = 'Acme'").first().agency_class is None
    runs = Warehouse(f"{scratch}/runs")
    load(spark, batch, runs, per_run=True)
    assert runs.table(spark, "sponsors").where("name = 'Acme'").first().agency_class == "NIH"
    # Two separate calls behave like the run-by-run load.
    calls = Warehouse(f"{scratch}/calls")
    load(spark, batch.where("run_id = 1"), calls, call_run=1)
    load(spark, batch.where("run_id = 2"), calls, call_run=2)
    assert calls.table(spark, "sponsors").where("name = 'Acme'").first().agency_class == "NIH"


def test_processing_twice_doubles_only_the_issue_log(spark, scratch):
    wh = Warehouse(f"{scratch}/wh")
    batch = staged(spark, [(1, 1, [api(), flat()])])
    load(spark, batch, wh)
    before = {n: sorted(map(tuple, wh.table(spark, n).drop("first_loaded_at", "last_updated_at")
                            .collect())) for n in ["studies", "conditions", "sponsors", "study_locations"]}
    issues = wh.issue_log(spark).count()
    load(spark, batch, wh)
    after = {n: sorted(map(tuple, wh.table(spark, n).drop("first_loaded_at", "last_updated_at")
                           .collect())) for n in before}
    assert before == after
    assert wh.issue_log(spark).count() == 2 * issues
    assert all(r.violations == 0 for r in constraint_audit(spark, wh.tables(spark)).collect())


def test_reports_group_before_labelling_and_round(spark):
    studies = spark.createDataFrame(
        [("NCT00000001", None, 2, 10), ("NCT00000002", "UNKNOWN", 3, None), ("NCT00000003", None, None, 5)],
        "nct_id string, overall_status string, duration_days int, enrollment int",
    ).withColumn("phase", F.lit("PHASE1")).withColumn("start_date", F.lit(None).cast("date"))
    enr = reports.enrollment(studies).collect()
    assert [(r.status, r.trials) for r in enr] == [("UNKNOWN", 2), ("UNKNOWN", 1)]
    assert enr[0].total_participants == 15 and enr[0].avg_per_trial == 8.0 and enr[1].total_participants is None
    [t] = reports.timeline(studies).collect()
    assert (t.avg_days, t.median_days, t.with_known_duration) == (3.0, 2.0, 2)


def test_completion_report_needs_five_studies(spark):
    rows = [(f"NCT{i:08d}", "DRUG" if i < 4 else "DEVICE") for i in range(9)]
    interventions = spark.createDataFrame(rows, "nct_id string, intervention_type string")
    studies = spark.createDataFrame([(r[0], "COMPLETED" if i % 2 else "TERMINATED") for i, r in enumerate(rows)],
                                    "nct_id string, overall_status string")
    out = reports.completion(studies, interventions).collect()
    assert [(r.intervention_type, r.studies, r.completed, r.stopped_early) for r in out] == [("DEVICE", 5, 2, 3)]
    assert out[0].completion_rate_pct == 40.0


def test_audit_counts_each_broken_rule(spark):
    # Made-up tables that break every rule once (twice for the two orphan kinds).
    t = {
        "studies": spark.createDataFrame(
            [("NCT00000001", "A", 5, "ACTUAL", "2020-01-01", "2021-01-01"),
             ("NCT00000001", None, -1, "GUESSED", "2020-01-01", "2019-01-01"),
             ("BAD", "C", None, None, None, None)],
            "nct_id string, brief_title string, enrollment int, enrollment_type string, "
            "start_date string, completion_date string",
        ).withColumn("start_date", F.to_date("start_date")).withColumn("completion_date", F.to_date("completion_date")),
        "conditions": spark.createDataFrame([(1, "X"), (1, "X")], "condition_id bigint, name string"),
        "sponsors": spark.createDataFrame([(2, "S", None)], "sponsor_id bigint, name string, agency_class string"),
        "countries": spark.createDataFrame([(3, "C")], "country_id bigint, name string"),
        "study_conditions": spark.createDataFrame([("NCT00000001", 1), ("NCT00000001", 1), ("NCT00000009", 7)],
                                                  "nct_id string, condition_id bigint"),
        "study_sponsors": spark.createDataFrame([("NCT00000001", 2, "LEAD"), ("NCT00000001", 2, "OWNER")],
                                                "nct_id string, sponsor_id bigint, role string"),
        "study_locations": spark.createDataFrame([(1, "NCT00000001", 0, "f", None, None, 3)],
                                                 "location_id bigint, nct_id string, position int, facility string, "
                                                 "city string, state string, country_id bigint"),
        "interventions": spark.createDataFrame([(1, "NCT00000001", 0, "DRUG", None, None)],
                                               "intervention_id bigint, nct_id string, position int, "
                                               "intervention_type string, name string, description string"),
        "outcomes": spark.createDataFrame([(1, "NCT00000001", 0, "MAIN", None, None)],
                                          "outcome_id bigint, nct_id string, position int, outcome_type string, "
                                          "measure string, time_frame string"),
        "eligibility": spark.createDataFrame(
            [("NCT00000001", "BOTH", -1.0, 2.0), ("NCT00000001", "ALL", 1.0, 2.0)],
            "nct_id string, sex string, min_age_years double, max_age_years double",
        ).withColumn("min_age_years", F.col("min_age_years").cast("decimal(5,2)")).withColumn(
            "max_age_years", F.col("max_age_years").cast("decimal(5,2)")).withColumn(
            "healthy_volunteers", F.lit(None).cast("boolean")),
    }
    got = {r.rule: r.violations for r in constraint_audit(spark, t).collect()}
    assert got == {
        "studies_nct_id_format": 1, "studies_nct_id_unique": 1, "studies_title_not_null": 1,
        "studies_enrollment_nonnegative": 1, "studies_enrollment_type": 1, "studies_date_order": 1,
        "conditions_name_unique": 1, "sponsors_name_unique": 0, "countries_name_unique": 0,
        "dimension_id_unique": 1, "study_conditions_unique": 1, "study_sponsors_unique": 0,
        "study_sponsors_role": 1, "outcomes_type": 1, "outcomes_measure_not_null": 1,
        "interventions_name_not_null": 1, "eligibility_unique": 1, "eligibility_sex": 1,
        "eligibility_ages_nonnegative": 1, "child_orphans": 2,
    }


def test_audit_joins_the_ids_of_all_child_tables_at_once(spark, scratch):
    audit = constraint_audit(spark, Warehouse(scratch).tables(spark))
    assert {r.violations for r in audit.collect()} == {0}
    # One join for the studies and one for each dimension.
    assert audit._jdf.queryExecution().analyzed().toString().count("Join LeftAnti") == 4
