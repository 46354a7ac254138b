"""Raw sources: CSV export cells, landed API pages and partner queries."""

import csv
import datetime as dt
import io

from pyspark.sql import functions as F

from studyflow.operators.staging import plan_csv_runs
from studyflow.sources.api_pages import study_elements, unreadable_pages
from studyflow.sources.csv_exports import csv_ragged_lines, csv_records, header_names, normalized_records, ragged_lines
from studyflow.sources.partner_db import requested_batch
from studyflow.sources.tables import read_table

# Made up for the test: quoting, doubled quotes, embedded line breaks, CRLF,
# missing-value tokens, padding, a duplicate line and a ragged line.
TRICKY = (
    ' NCT Number ,Title,Sponsor-Collaborators,Enrollment\r\n'
    'NCT00000001,"A, B ""quoted"" title",Acme|Beta,150.0\r\n'
    'NCT00000002,"line one\nline two",N/A,\r\n'
    'NCT00000002,"line one\nline two",N/A,\r\n'
    '  nct00000003 ,NA,"",null\r\n'
    'NCT00000004,short\r\n'
    'NCT00000005,x,y,z,extra\r\n'
)


def exports(spark, bodies):
    rows = [(f"exports/p000/f{i}.csv", dt.datetime(2026, 1, 1), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_name string, exported_at timestamp_ntz, body string")


def test_records_match_python_csv(spark):
    df = exports(spark, [TRICKY, "a,b\n1,2"])
    got = {(r.file_name, r.record_no): dict(r.record) for r in csv_records(df).collect()}
    expected = {}
    na = {"", "N/A", "NA", "null"}
    for i, body in enumerate([TRICKY, "a,b\n1,2"]):
        rows = list(csv.reader(io.StringIO(body, newline="")))
        for n, row in enumerate(rows[1:], 1):
            expected[(f"exports/p000/f{i}.csv", n)] = {
                h: (row[k] if k < len(row) and row[k] not in na else None) for k, h in enumerate(rows[0])}
    assert got == expected
    ragged = [(r.record_no, r.header_fields, r.record_fields) for r in csv_ragged_lines(df).collect()]
    assert sorted(ragged) == [(5, 4, 2), (6, 4, 5)]


def test_real_exports_match_python_csv(spark, data_root):
    df = read_table(spark, f"{data_root}/sf0.01", "export_files")
    got = {(r.file_name, r.record_no): list(r.fields) for r in
           __import__("studyflow.sources.csv_exports", fromlist=["x"]).parsed_exports(df).collect()}
    expected = {}
    for r in df.collect():
        rows = list(csv.reader(io.StringIO(r.body, newline="")))
        for n, row in enumerate(rows[1:], 1):
            expected[(r.file_name, n)] = row
    assert got == expected


def test_header_normalization(spark):
    df = exports(spark, [TRICKY, "Sponsor/Collaborators,NCTId\nx,y"])
    got = {r.raw_header: r.column for r in header_names(df).collect()}
    assert got[" NCT Number "] == "nct_number"
    assert got["Sponsor-Collaborators"] == "sponsor_collaborators"
    assert got["Sponsor/Collaborators"] == "sponsor/collaborators"
    keys = normalized_records(df).where("record_no = 1").select(F.map_keys("record")).collect()
    assert sorted(list(r[0]) for r in keys) == [["nct_number", "title", "sponsor_collaborators", "enrollment"],
                                                ["sponsor/collaborators", "nctid"]]


def test_unreadable_pages_are_set_aside(spark):
    good = '{"studies": [{"protocolSection": {}}, {}], "nextPageToken": "t1"}'
    rows = [("fetch-1/page-00001.json", 1, 1, dt.datetime(2026, 1, 1), good),
            ("fetch-1/page-00002.json", 1, 2, dt.datetime(2026, 1, 1), '{"studies": [{"protocolSection": {'),
            ("fetch-1/page-00003.json", 1, 3, dt.datetime(2026, 1, 1), '{"nextPageToken": null}')]
    pages = spark.createDataFrame(rows, "page_file string, fetch_id bigint, page_no int, "
                                        "fetched_at timestamp_ntz, body string")
    elems = study_elements(pages).collect()
    assert [(e.page_file, e.pos, e.next_page_token) for e in elems] == [
        ("fetch-1/page-00001.json", 0, "t1"), ("fetch-1/page-00001.json", 1, "t1")]
    assert [r.page_file for r in unreadable_pages(pages).collect()] == ["fetch-1/page-00002.json"]


def test_partner_query_shapes(spark):
    queries = ["SELECT * FROM partner_trials WHERE extract_batch = 9",
               "select *\n  from partner_trials\n where extract_batch = 11\n order by record_id",
               "SELECT nct_id FROM partner_trials WHERE extract_batch = 1", None]
    df = spark.createDataFrame([(q,) for q in queries], "query string")
    assert [r[0] for r in df.select(requested_batch(F.col("query"))).collect()] == [9, 11, None, None]


def test_quotes_inside_a_field_are_text(spark):
    body = 'id,title\n1,5" tube\n2,"a ""b"", c"\n3,6" tube\n'
    exports = spark.createDataFrame([("f.csv", body)], "file_name string, body string")
    assert [r.record["title"] for r in csv_records(exports).orderBy("record_no").collect()] == ['5" tube', 'a "b", c', '6" tube']


def test_only_one_whole_object_is_a_page(spark):
    bodies = ['{"studies": [{"a": 1}]}', "{}", '{"studies": []} more', '{"studies": []}{"studies": []}', "{'studies': []}", "[1]", '{"studies": [']
    pages = spark.createDataFrame([(b,) for b in bodies], "body string")
    from studyflow.sources.api_pages import parsed_pages

    assert [r.readable for r in parsed_pages(pages).collect()] == [True, True] + [False] * 5


def test_files_of_one_row_group_are_parsed_by_several_tasks(spark, scratch):
    names = [f"export-{i}.csv" for i in range(16)]
    bodies = [(name, f"nct_id,title\nNCT{i:08d},a\nNCT{i:08d},b,c\n") for i, name in enumerate(names)]
    spark.createDataFrame(bodies, "file_name string, body string").coalesce(1).write.parquet(f"{scratch}/exports")
    requests = spark.createDataFrame(
        [(i, dt.datetime(2024, 1, 1), "csv", name) for i, name in enumerate(names)],
        "request_id bigint, requested_at timestamp_ntz, source_type string, path string")
    parsed = {}

    def keep(df, name):
        parsed[name] = df.withColumn("task", F.spark_partition_id()).cache()
        return parsed[name]

    rows, _ = plan_csv_runs(requests, spark.read.parquet(f"{scratch}/exports"), keep)
    assert rows.count() == 32
    assert parsed["export_records"].select("task").distinct().count() > 1
    assert ragged_lines(parsed["export_records"]).count() == 16
