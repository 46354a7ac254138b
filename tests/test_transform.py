"""Staged records and the studies and issues expected of them."""

import datetime as dt
import re
from decimal import Decimal

import pytest

from studyflow.operators.transform import clean_interventions, transform_staged
from tests.records import api, flat, staged_frame


def outcome(spark, payload):
    """The study (None if rejected) and the (field, type, raw value) of each issue."""
    row = transform_staged(staged_frame(spark, [payload])).first()
    study = row.study.asDict(recursive=True) if row.accepted else None
    return study, [(i.field_name, i.issue_type, i.raw_value) for i in row.issues]


def test_nested_record(spark):
    study, issues = outcome(spark, api())
    expected = {
        "nct_id": "NCT90000017", "phase": "PHASE2", "enrollment": 84, "enrollment_type": "ESTIMATED",
        "start_date": dt.date(2031, 9, 12), "completion_date": dt.date(2033, 2, 1), "has_results": False,
        "conditions": ["Sleep Loss", "Fatigue"],
        "locations": [{"facility": "Pier Ward", "city": "Bergen", "state": None, "country": "Norway"}],
        "outcomes": [{"outcome_type": "SECONDARY", "measure": "Hours slept", "time_frame": "6 weeks"}],
        "eligibility": {"sex": "FEMALE", "min_age_years": Decimal("2.50"), "max_age_years": None, "healthy_volunteers": True},
    }
    assert {name: study[name] for name in expected} == expected
    assert issues == [("completion_date", "partial_date", "2033-02")]


def test_flat_record(spark):
    study, issues = outcome(spark, flat())
    expected = {
        "nct_id": "NCT90000024", "phase": "PHASE1/PHASE2", "overall_status": "ENROLLING_BY_INVITATION", "enrollment": 36,
        "start_date": dt.date(2030, 10, 3), "completion_date": dt.date(2031, 6, 20),
        "conditions": ["Appetite, Low", "Wound Healing"],
        "interventions": [{"intervention_type": "DIETARY_SUPPLEMENT", "name": "Kelp", "description": None},
                          {"intervention_type": None, "name": "Plain water", "description": None}],
        "locations": [{"facility": "Ward 9", "city": "Porto", "state": "Norte", "country": "Portugal"}],
        "eligibility": {"sex": "MALE", "min_age_years": Decimal("21.00"), "max_age_years": Decimal("40.00"), "healthy_volunteers": None},
    }
    assert {name: study[name] for name in expected} == expected
    assert [(s["name"], s["role"]) for s in study["sponsors"]] == [("Tide Foundation", "LEAD"), ("Quay Hospital", "COLLABORATOR")]
    assert issues == []


@pytest.mark.parametrize("payload, issue", [
    (api(nct_id="NCT77"), ("nct_id", "invalid_nct_id", "NCT77")),
    (api(title=" \t"), ("brief_title", "missing_value", None)),
    (flat(nct_number="EU-2031-5"), ("nct_id", "invalid_nct_id", "EU-2031-5")),
])
def test_rejected_records_have_one_issue(spark, payload, issue):
    study, issues = outcome(spark, payload)
    assert study is None and [i[:2] for i in issues] == [issue[:2]]
    assert issue[2] is None or issues[0][2] == issue[2]


@pytest.mark.parametrize("cells, field, value, issue", [
    ({"completion_date": "2029-12-31"}, "completion_date", None, ("completion_date", "completion_before_start", "2029-12-31")),
    ({"start_date": "spring 2030"}, "start_date", None, ("start_date", "invalid_date", "spring 2030")),
    ({"enrollment": "a dozen"}, "enrollment", None, ("enrollment", "invalid_enrollment", "a dozen")),
])
def test_repaired_fields(spark, cells, field, value, issue):
    study, issues = outcome(spark, flat(**cells))
    assert study[field] == value and issue in issues


def test_text_that_looks_like_a_number_keeps_its_spelling(spark):
    study, _ = outcome(spark, api(title="2.5E3"))
    assert study["brief_title"] == "2.5E3"


def test_a_bad_minimum_age_leaves_the_maximum(spark):
    study, issues = outcome(spark, flat(age="4000 Years to 52 Years"))
    assert study["eligibility"]["min_age_years"] is None and study["eligibility"]["max_age_years"] == Decimal("52.00")
    assert ("age", "invalid_age", "4000 Years to 52 Years") in issues


def test_compiled_methods_are_small_enough_for_the_jvm(spark, capsys):
    # The JVM interprets methods of more than 8,000 bytes.
    transform_staged(staged_frame(spark, [flat()])).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_names_in_lists_are_trimmed_once(spark):
    entries = spark.createDataFrame(
        [([("Drug", " Aspirin ", None), ("Drug", " \u3000", "d"), (None, None, "e")],)],
        "i array<struct<intervention_type:string,name:string,description:string>>")
    names = entries.select(clean_interventions("i")["name"].alias("names"))
    assert names.first().names == ["Aspirin"]
    # The plan holds one trim of a name, with the characters to trim.
    assert names._jdf.queryExecution().optimizedPlan().toString().count(".name, Some(") == 1
