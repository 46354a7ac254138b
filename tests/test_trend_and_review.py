"""Figures kept with each load, and findings for review, on records made up for the tests."""

import datetime as dt
import statistics
from collections import defaultdict

from pyspark.sql import functions as F

from studyflow.operators.adverse_events import event_risk
from studyflow.operators.review import COMPARED_FIELDS, duplicate_studies, implausible_values, source_conflicts
from studyflow.operators.trend import figures_by_run
from studyflow.operators.warehouse import Warehouse
from studyflow.plans import jobs
from studyflow.workspace import Workspace
from tests.records import api
from tests.test_incremental_load import stage


def trial(number, phase, days, enrollment):
    """A study of a phase that lasts some days; without a phase, an end or an enrollment where those are None."""
    start = dt.date(2030, 1, 1)
    dates = {"startDateStruct": {"date": str(start)}}
    if days is not None:
        dates["completionDateStruct"] = {"date": str(start + dt.timedelta(days))}
    design = {"phases": [phase] if phase else [], "enrollmentInfo": {"count": enrollment, "type": "ACTUAL"}}
    return api(f"NCT7{number:07}", f"Trial {number}", statusModule=dates, designModule=design)


RUNS = {
    1: [trial(i, ("PHASE1", "PHASE2", None)[i % 3], i % 7 * 10 if i % 5 else None, i if i % 4 else None) for i in range(30)],
    2: ["{}"],
    # Studies that change their phase, or only their duration, or nothing; one comes twice, and two are new.
    3: [trial(0, "PHASE2", 99, 5), trial(1, "PHASE2", 400, None), trial(2, None, 20, 2), trial(0, "PHASE3", None, None),
        trial(50, "PHASE3", 7, 8), trial(51, "PHASE4", None, None)],
    4: [trial(51, "PHASE1", 3, 1), trial(50, "PHASE1", 3, 1), trial(0, "PHASE1", 3, None)],
}


def fresh_figures(studies):
    groups = defaultdict(list)
    for s in studies:
        groups[s.phase].append(s)
    figures = set()
    for phase, members in groups.items():
        days = [s.duration_days for s in members if s.duration_days is not None]
        people = [s.enrollment for s in members if s.enrollment is not None]
        figures.add((phase, len(members), len(days), float(statistics.median(days)) if days else None, sum(people) if people else None))
    return figures


def test_figures_of_each_run_equal_a_fresh_computation(spark, scratch):
    ws, step_by_step, at_once = Workspace(f"{scratch}/ws"), Warehouse(f"{scratch}/steps"), Warehouse(f"{scratch}/once")
    expected = {}
    for run_id, payloads in RUNS.items():
        stage(spark, ws, run_id, payloads)
        jobs.process_runs_in_order(spark, ws, step_by_step)
        expected[run_id] = fresh_figures(step_by_step.table(spark, "studies").collect())
    jobs.process_runs_in_order(spark, ws, at_once)
    assert expected[1] == expected[2] != expected[3]
    for warehouse in (step_by_step, at_once):
        found = defaultdict(set)
        for r in warehouse.phase_figures(spark).collect():
            found[r.run_id].add((r.phase, r.trials, r.with_known_duration, r.median_days, r.total_participants))
        assert found == expected
    # The next load starts from cells that equal those of the studies.
    assert sorted(map(str, at_once.cells(spark).collect())) == sorted(map(str, step_by_step.cells(spark).collect()))


def test_a_run_without_a_load_repeats_the_figures_before_it(spark):
    at = dt.datetime(2031, 5, 1)
    runs = spark.createDataFrame([(i, at + dt.timedelta(hour)) for i, hour in ((9, 1), (4, 2), (7, 3), (5, 4), (6, 5))], "run_id long, requested_at timestamp_ntz")
    loaded = spark.createDataFrame([(4,), (5,)], "run_id long")
    figures = spark.createDataFrame([(4, "PHASE1", 2, "x"), (5, None, 1, "x"), (5, "PHASE1", 3, "x")], "run_id long, phase string, trials long, load_id string")
    got = {tuple(r) for r in figures_by_run(runs, loaded, figures).select("run_id", "phase", "trials").collect()}
    assert got == {(4, "PHASE1", 2), (7, "PHASE1", 2), (5, None, 1), (5, "PHASE1", 3), (6, None, 1), (6, "PHASE1", 3)}


def test_sources_conflict_only_by_their_last_accepted_values(spark):
    at = dt.datetime(2031, 5, 1)
    rows = [
        ("A", 1, 1, at, "api:fetch-1", True, "Old title", 5), ("A", 1, 2, at, "api:fetch-1", True, "Title", 5),
        ("A", 2, 1, at, "csv:file", True, "Title", 6), ("A", 3, 1, at, "sql:external", True, "title", None),
        ("A", 4, 1, at, "sql:external", False, "Refused", 9),
        ("B", 1, 3, at, "api:fetch-1", True, "One source", 1), ("B", 5, 1, at, "api:fetch-2", True, "Only", 2),
        (None, 5, 2, at, "csv:file", False, None, None),
    ]
    frame = spark.createDataFrame(rows, "nct_id string, run_id long, seq long, requested_at timestamp_ntz, source string, accepted boolean, title string, size int")
    values = {"brief_title": F.col("title"), "enrollment": F.col("size")}
    study = F.struct(*[values.get(f, F.lit(None).cast("string")).alias(f) for f in COMPARED_FIELDS])
    got = {tuple(r) for r in source_conflicts(frame.withColumn("study", study)).collect()}
    assert got == {("A", "brief_title", "Title", "Title", "title"), ("A", "enrollment", "5", "6", None)}


def test_duplicates_share_title_sponsor_and_dates(spark):
    day, other = dt.date(2031, 1, 1), dt.date(2032, 1, 1)
    studies = spark.createDataFrame([
        ("N3", "Sleep and  light", day, None), ("N1", "SLEEP and light", day, None), ("N2", "Sleep and light", day, other),
        ("N4", "Sleep and light", None, None), ("N5", "Sleep and light", None, None), ("N6", "Sleep and light", day, None),
        ("N7", "Sleep and light", day, None),
    ], "nct_id string, brief_title string, start_date date, completion_date date")
    links = [(n, 1, "LEAD") for n in ("N2", "N3", "N4", "N5")] + [("N1", 2, "LEAD"), ("N1", 3, "COLLABORATOR"), ("N6", 1, "COLLABORATOR"), ("N7", 3, "LEAD")]
    links = spark.createDataFrame(links, "nct_id string, sponsor_id long, role string")
    sponsors = spark.createDataFrame([(1, "Dune Clinic"), (2, "dune\tclinic"), (3, "Quay")], "sponsor_id long, name string")
    got = {tuple(r) for r in duplicate_studies(studies, links, sponsors).collect()}
    assert got == {("N1", "N1", 2), ("N3", "N1", 2), *[(n, n, 1) for n in ("N2", "N4", "N5", "N6", "N7")]}


def test_implausible_values(spark):
    now = dt.datetime(2031, 6, 1)
    runs = spark.createDataFrame([(1, now - dt.timedelta(365)), (2, now - dt.timedelta(365, 1))], "run_id long, requested_at timestamp_ntz")
    rows = [
        ("N1", "COMPLETED", None, None, None, 2, 1), ("N2", "TERMINATED", None, None, None, 4, 1), ("N3", "TERMINATED", None, "Funds", None, 301, 2),
        ("N4", "RECRUITING", None, None, "X", 10, 1), ("N5", "RECRUITING", None, None, "X", 1000, 2), ("N6", "COMPLETED", None, None, None, 2, 2),
        ("N7", None, None, None, "Y", None, None),
    ]
    studies = spark.createDataFrame(rows, "nct_id string, overall_status string, completion_date date, why_stopped string, study_type string, enrollment int, last_updated_run long")
    got = {tuple(r) for r in implausible_values(studies, runs, F.lit(now).cast("timestamp_ntz")).collect()}
    assert got == {
        ("N1", "completed_without_date", None), ("N6", "completed_without_date", None), ("N2", "terminated_without_reason", None),
        ("N3", "enrollment_outlier", "301"), ("N5", "recruiting_not_updated", "2030-05-31")}


def test_event_risk_with_and_without_an_intervention(spark):
    events = spark.createDataFrame([
        ("N1", "Rash", False, 2, 10), ("N1", "rash", False, 1, 10), ("N2", "Rash", False, 5, 50), ("N3", "Rash", False, 9, 90),
        ("N4", "Rash", False, 9, 9), ("N2", "Rash", True, 0, 50), ("N2", "Cough", False, None, 50), ("N3", "Fever", False, 1, 0),
    ], "nct_id string, event_term string, is_serious boolean, subjects_affected long, subjects_at_risk long")
    given = spark.createDataFrame([("N1", "Kelp"), ("N1", "kelp"), ("N2", "Kelp"), ("N2", "Water"), ("N3", "Water"), ("N5", "Kelp")], "nct_id string, name string")
    got = {(r.intervention, r.event_term, r.is_serious): tuple(r)[3:] for r in event_risk(events, given).collect()}
    kelp, water = 8 / 70, 14 / 140
    assert got == {
        ("kelp", "rash", False): (2, 8, 70, kelp, 0.1, kelp / 0.1), ("water", "rash", False): (2, 14, 140, water, 0.15, water / 0.15),
        ("kelp", "rash", True): (1, 0, 50, 0.0, None, None), ("water", "rash", True): (1, 0, 50, 0.0, None, None)}
