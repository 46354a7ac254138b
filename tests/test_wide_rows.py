"""Wide rows (pages, payloads, whole studies) stay in place where ids or numbers are enough."""

import random
import statistics

import pytest

from studyflow.operators.dead_letters import refused_pages, refused_records
from studyflow.operators.lineage import winning_records
from studyflow.operators.staging import first_landed_pages
from studyflow.operators.trend import BLOCK, phase_figures
from studyflow.operators.warehouse import rows_numbered

from tests.records import api, staged_frame
from tests.test_plans import plan


@pytest.fixture()
def large_tables(spark):
    """Plans as for tables too large to be sent whole."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_rows_are_fetched_by_number_without_moving_them(large_tables):
    numbers = [0, 1, 7, 8, 9, 32767, 32768, 32769, 65536, (1 << 33), (1 << 33) + 1, (5 << 33) + 40000]
    wide = large_tables.createDataFrame([(n, f"text {n}") for n in numbers], "row long, text string")
    for chosen in (numbers[::2], numbers[1::2], numbers, []):
        found = rows_numbered(wide, large_tables.createDataFrame([(n,) for n in chosen], "row long"))
        assert sorted(r.row for r in found.collect()) == chosen
    assert "SortMergeJoin" not in plan(found) and "BroadcastHashJoin" in plan(found)


def test_first_pages_are_found_without_sorting_bodies(large_tables):
    pages = large_tables.createDataFrame(
        [(1, 1, 5, "b", "{}"), (1, 1, 4, "c", "{}"), (1, 2, 4, "d", "{}")],
        "fetch_id long, page_no int, fetched_at int, page_file string, body string")
    first = first_landed_pages(pages)
    assert {r.page_file for r in first.collect()} == {"c", "d"}
    assert "SortMergeJoin" not in plan(first)


def test_winning_records_are_found_without_sorting_payloads(large_tables):
    winners = winning_records(staged_frame(large_tables, [api(title="Old"), api(title="New"), api("bad id")]))
    assert [r.seq for r in winners.collect()] == [2]
    assert "SortMergeJoin" not in plan(winners)


def test_refused_items_are_read_once(large_tables):
    pages = large_tables.createDataFrame([("a", "{}"), ("b", "[")], "page_file string, body string")
    pages = pages.selectExpr("*", "1 as fetch_id", "1 as page_no", "1 as fetched_at")
    assert [r.item for r in refused_pages(pages).collect()] == ["b"]
    assert "Join" not in plan(refused_pages(pages))
    cleaned = large_tables.createDataFrame(
        [(1, 1, True, None, "kept"), (1, 2, False, ("invalid_nct_id",), "refused")],
        "run_id long, seq long, accepted boolean, reject_issue struct<issue_type:string>, payload string")
    assert [tuple(r) for r in refused_records(cleaned).collect()] == [("record", "1:2", "invalid_nct_id", "refused")]
    assert "Filter" not in plan(refused_records(cleaned))  # it would move below the cleaning


def test_figures_over_many_calls(spark):
    rng, calls, rows = random.Random(4), 2 * BLOCK + 9, []
    for phase in ("PHASE1", None):
        for days in (None, 3, 10, 11, 700):
            call = rng.randrange(3)
            while call <= calls:
                last = min(calls, call + rng.choice((0, 1, 5, BLOCK, 2 * BLOCK)))
                enrolled = rng.randrange(2)
                rows.append((phase, days, call, last, rng.randrange(1, 4), enrolled, enrolled * rng.randrange(9)))
                call = last + rng.randrange(1, 20)
    running = spark.createDataFrame(
        rows, "phase string, duration_days int, call int, last int, trials long, enrolled long, participants long")
    expected = set()
    for call in range(1, calls + 1):
        for phase in ("PHASE1", None):
            held = [r for r in rows if r[0] == phase and r[2] <= call <= r[3]]
            days = [r[1] for r in held if r[1] is not None for _ in range(r[4])]
            if held:
                expected.add((call, phase, sum(r[4] for r in held), len(days), float(statistics.median(days)) if days else None,
                              sum(r[6] for r in held) if any(r[5] for r in held) else None))
    figures = phase_figures(running)
    assert {tuple(r) for r in figures.collect()} == expected
    assert "hashpartitioning(phase" in plan(figures) and "block" in plan(figures)  # cells are not repeated for each call
