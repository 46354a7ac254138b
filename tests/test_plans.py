"""Physical plans: no Python evaluation, partial aggregation before shuffles, pushed filters."""

import io
import contextlib

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from studyflow.operators.sequence import running_position
from studyflow.operators.staging import read_staging, requested_inputs
from studyflow.operators.transform import transform_staged
from studyflow.operators.warehouse import study_versions
from studyflow.plans import catalog, reports
from studyflow.sources.tables import LandedInputs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_transform_and_load_plans(spark, data_root):
    ws = catalog.staged_workspace(spark, f"{data_root}/sf0.001")
    t = transform_staged(read_staging(spark, ws), keep=["run_id", "seq", "requested_at"])
    text = plan(t)
    assert not any(node in text for node in PYTHON_NODES)
    assert "Exchange" not in text
    winners = plan(study_versions(t.where("accepted"), per_run=False, call_run=None))
    assert "partial_max_by" in winners and winners.index("partial_max_by") > winners.index("Exchange")


def test_single_run_read_pushes_filters(spark, data_root):
    ws = catalog.staged_workspace(spark, f"{data_root}/sf0.001")
    text = plan(read_staging(spark, ws, run_id=1))
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id,1)]" in text
    assert "PartitionFilters: [isnotnull(batch_id" in text


def test_requests_read_only_what_landed_for_them(spark, scratch):
    spark.range(6).selectExpr("id as fetch_id", "'{}' as body").write.parquet(f"{scratch}/registry_pages.parquet")
    spark.createDataFrame([("a.csv",), ("b.csv",)], "file_name string").write.parquet(f"{scratch}/export_files.parquet")
    requests = spark.createDataFrame(
        [("api", None, 3, None), ("api", None, 2, None), ("csv", None, None, None), ("other", "a.csv", 0, None)],
        "source_type string, path string, fetch_id long, query string")
    landed = requested_inputs(requests, LandedInputs(spark, scratch))
    assert set(landed) == {"api", "csv"}
    assert {r.fetch_id for r in landed["api"].collect()} == {2, 3}
    assert landed["csv"].isEmpty()  # the request names no file
    assert "GreaterThanOrEqual(fetch_id,2), LessThanOrEqual(fetch_id,3)]" in plan(landed["api"])


def test_reports_aggregate_before_joining_names(spark, data_root):
    _, wh = catalog.single_call_warehouse(spark, f"{data_root}/sf0.001")
    text = plan(reports.top_conditions(wh.table(spark, "studies"), wh.table(spark, "study_conditions"),
                                       wh.table(spark, "conditions")))
    assert "partial_count" in text and not any(node in text for node in PYTHON_NODES)
    text = plan(reports.geography(wh.table(spark, "study_locations"), wh.table(spark, "countries")))
    assert text.count("partial_count") >= 2


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 9)), min_size=1, max_size=60, unique=True),
       st.integers(1, 7))
def test_running_position_is_independent_of_partitioning(spark, rows, parts):
    df = spark.createDataFrame([(g, o, o % 4) for g, o in rows], "g int, o int, w int")
    got = sorted(tuple(r) for r in running_position(df, ["g"], ["o"], weight=F.col("w"), num_partitions=parts)
                 .select("g", "o", "index", "before").collect())
    want = []
    for g in sorted({g for g, _ in rows}):
        before = 0
        for i, o in enumerate(sorted(o for gg, o in rows if gg == g), 1):
            want.append((g, o, i, before))
            before += o % 4
    assert got == sorted(want)
