"""Origins of stored values, and studies that compete for participants, on records made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

from studyflow.operators.lineage import value_lineage
from studyflow.operators.transform import transform_staged
from studyflow.plans.reports import competing_trials
from tests.records import api, flat, staged_frame


def test_values_are_traced_to_the_last_accepted_record(spark):
    day = dt.datetime(2031, 1, 1)
    design = {"phases": ["PHASE1", "PHASE2"], "studyType": " observational ", "enrollmentInfo": {"type": "guess", "count": "many"}}
    status = {"overallStatus": "Completed", "startDateStruct": {"date": "2031-05"}, "completionDateStruct": {"date": "2031-02"}}
    last = api("nct90000017 ", "  Later title ", results=True, designModule=design, statusModule=status)
    first = staged_frame(spark, [api(), last, api(title=" "), "{}"], 5, requested_at=day + dt.timedelta(1))
    other = staged_frame(spark, [api(title="Older"), flat(phases=" Phase 1|Phase 2", enrollment="-3")], 9, requested_at=day)
    staged = first.unionByName(other)
    studies = transform_staged(staged).where("accepted and seq = 2").select("study.*")
    runs = spark.createDataFrame([(5, "json_api"), (9, "csv")], "run_id long, source_type string")
    got = {(r.nct_id, r.field): tuple(r)[2:] for r in value_lineage(studies, staged, runs).collect()}
    assert len(got) == 24

    nested = {field: (value, raw, issues) for (nct_id, field), (value, raw, *_, issues) in got.items() if nct_id == "NCT90000017"}
    assert nested == {
        "brief_title": ("Later title", "  Later title ", []), "official_title": (None, None, []),
        "study_type": ("OBSERVATIONAL", " observational ", []), "overall_status": ("COMPLETED", "Completed", []),
        "phase": ("PHASE1/PHASE2", '["PHASE1","PHASE2"]', []), "enrollment": (None, "many", ["invalid_enrollment"]),
        "enrollment_type": (None, "guess", ["unknown_value"]), "start_date": ("2031-05-01", "2031-05", ["partial_date"]),
        "primary_completion_date": (None, None, []),
        "completion_date": (None, "2031-02", ["completion_before_start", "partial_date"]),
        "why_stopped": (None, None, []), "has_results": ("true", "true", [])}
    assert got["NCT90000017", "phase"][2:5] == (5, 2, "json_api")
    assert got["NCT90000024", "phase"] == ("PHASE1/PHASE2", " Phase 1|Phase 2", 9, 2, "csv", [])
    assert got["NCT90000024", "enrollment"] == (None, "-3", 9, 2, "csv", ["invalid_enrollment"])
    assert got["NCT90000024", "has_results"] == ("false", None, 9, 2, "csv", [])


def test_competitors_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    ages = [None, Decimal("0.50"), Decimal(18), Decimal(40), Decimal(65)]
    trials = [
        (f"N{i:02}", rng.choice(["RECRUITING"] * 4 + ["COMPLETED", None]), rng.choice([None, "ALL", "MALE", "FEMALE"]), rng.choice(ages), rng.choice(ages),
         rng.sample([1, 2, 3], rng.randrange(3)), [rng.choice([None, 7, 8]) for _ in range(rng.randrange(5))])
        for i in range(80)]
    trials.append(("N80", "RECRUITING", None, None, None, [4], [7, 7]))  # the only one of its condition
    # Some limits are the wrong way round, and some studies have no eligibility row.
    described = [t for i, t in enumerate(trials) if i % 9]
    everyone = {t[0]: ("ALL", 0, 1000) for t in trials}
    people = everyone | {t[0]: (t[2] or "ALL", t[3] or 0, t[4] or 1000) for t in described}

    def compete(a, b):
        (sex, youngest, oldest), (other_sex, other_youngest, other_oldest) = people[a], people[b]
        return {sex, other_sex} != {"MALE", "FEMALE"} and youngest <= other_oldest and other_youngest <= oldest

    entries = {(t[0], c, s) for t in trials if t[1] == "RECRUITING" for c in t[5] for s in t[6] if s}
    expected = {
        (n, f"condition {c}", f"country {s}", sum(n != m and (c, s) == (d, u) and compete(n, m) for m, d, u in entries))
        for n, c, s in entries}

    def frame(rows, schema):
        return spark.createDataFrame(list(rows), schema)

    rows = competing_trials(
        frame([t[:2] for t in trials], "nct_id string, overall_status string"),
        frame([(t[0], *t[2:5]) for t in described], "nct_id string, sex string, min_age_years decimal(5,2), max_age_years decimal(5,2)"),
        frame([(t[0], c) for t in trials for c in t[5]], "nct_id string, condition_id long"),
        frame([(c, f"condition {c}") for c in (1, 2, 3, 4)], "condition_id long, name string"),
        frame([(t[0], s) for t in trials for s in t[6]], "nct_id string, country_id long"),
        frame([(s, f"country {s}") for s in (7, 8)], "country_id long, name string")).collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected
    assert {r.competitors == 0 for r in rows} == {True, False}
