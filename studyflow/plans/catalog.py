"""Named jobs over a folder of landed inputs, each returning a DataFrame.

Every function takes ``(spark, input_dir)``, where ``input_dir`` holds the
landed tables (``ingest_requests``, ``registry_pages``, ``export_files``,
``partner_trials``) as Parquet.  Jobs that need staged or loaded data run
the pipeline in a workspace under the session's shared checkpoint folder:
staging takes only requests it has not seen, and a warehouse is loaded once
for each state of the staging, so new requests show up in every job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.functions import (
    clean_text,
    json_truth,
    parse_age,
    parse_sex,
    split_list,
    standardize_enum,
    title_case,
    validate_id,
)
from studyflow.operators import adverse_events, dead_letters as refused, partner_pull, review
from studyflow.operators.history import field_changes
from studyflow.operators.lineage import value_lineage as traced_values
from studyflow.operators.staging import committed_batch_ids, ingest, read_staging, run_ledger as ledger_rows, with_arrival
from studyflow.operators.transform import (
    DATE_FIELDS,
    FLAT_AGE_PATTERN,
    api_locations,
    api_outcomes,
    api_sponsor_entries,
    api_intervention_entries,
    clean_conditions,
    clean_interventions,
    clean_records,
    clean_sponsors,
    flat_field,
    flat_intervention_entries,
    flat_locations as flat_location_entries,
    flat_sponsor_entries,
    raw_records,
    route_format as route_of,
    transform_staged,
)
from studyflow.operators.trend import figures_by_run
from studyflow.operators.warehouse import CHILD_TABLES, Warehouse, constraint_audit as audit_rules
from studyflow.plans import jobs, reports
from studyflow.schemas import API_RECORD, FLAT_ALIASES, FLAT_RECORD
from studyflow.sources.api_pages import study_elements, unreadable_pages
from studyflow.sources.csv_exports import csv_ragged_lines, csv_records, header_names
from studyflow.sources.partner_db import requested_batch
from studyflow.sources.tables import LandedInputs, read_table
from studyflow.streaming.ingest_stream import stream_ingest
from studyflow.workspace import Workspace

STUDY_COLUMNS = [
    "nct_id", "brief_title", "official_title", "study_type", "overall_status", "phase", "enrollment",
    "enrollment_type", "start_date", "primary_completion_date", "completion_date", "duration_days",
    "why_stopped", "has_results", "source",
]


# ------------------------------------------------------------ workspaces


def staged_workspace(spark: SparkSession, input_dir: str, purpose: str = "pipeline") -> Workspace:
    """The workspace of ``input_dir`` with every request staged."""
    ws = Workspace.for_inputs(spark, input_dir, purpose)
    jobs.ingest_all_requests(spark, input_dir, ws)
    return ws


def _loaded_warehouse(spark: SparkSession, ws: Workspace, name: str, process, loads: int = 1) -> Warehouse:
    """The warehouse that holds exactly what is staged now, loaded ``loads`` times if this state is new."""
    batches, digest = committed_batch_ids(spark, ws).agg(
        F.count("*"), F.sum(F.xxhash64("batch_id").cast("decimal(38,0)"))).first()
    wh = Warehouse(ws.warehouse(f"{name}-{batches}-{digest or 0}"))
    while len(wh.published_loads(spark)) < loads:
        process(spark, ws, wh)
    return wh


def single_call_warehouse(spark: SparkSession, input_dir: str) -> tuple[Workspace, Warehouse]:
    """Warehouse loaded by one call over all staging."""
    ws = staged_workspace(spark, input_dir)
    return ws, _loaded_warehouse(spark, ws, "single-call", jobs.process_staged)


def per_run_warehouse(spark: SparkSession, input_dir: str) -> tuple[Workspace, Warehouse]:
    """Warehouse loaded run by run, in run order, with its own staging and ledger.

    New runs are added to what is loaded.  Should one have been requested before a loaded run, all are loaded anew
    into another warehouse, as order decides which version of a study stays.
    """
    ws = staged_workspace(spark, input_dir, "per-run")
    number = 0
    while True:
        wh = Warehouse(ws.warehouse(f"per-run-{number}"))
        if jobs.runs_to_load(spark, ws, wh)[1]:
            jobs.process_runs_in_order(spark, ws, wh)
            return ws, wh
        number += 1


def _partner(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "partner_trials")


def _api_elements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Study elements of readable pages read as nested records, with parsed values."""
    elements = study_elements(read_table(spark, input_dir, "registry_pages"))
    as_api = elements.select("page_file", "pos", F.col("study").alias("payload"), F.lit("api").alias("format"))
    return raw_records(as_api, parse=True)


def _all_elements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Study elements of the registry's pages and of those fetched for their results."""
    pages = [study_elements(read_table(spark, input_dir, name)) for name in ("registry_pages", "results_pages")]
    return pages[0].unionByName(pages[1])


def _protocol(spark: SparkSession, input_dir: str) -> DataFrame:
    """Study elements with their parsed nested record ``ps``."""
    elements = study_elements(read_table(spark, input_dir, "registry_pages"))
    return elements.select("page_file", "pos", F.from_json("study", API_RECORD)["protocolSection"].alias("ps"))


def _transformed(spark: SparkSession, input_dir: str) -> DataFrame:
    ws = staged_workspace(spark, input_dir)
    return clean_records(raw_records(read_staging(spark, ws), parse=True))


def _of_accepted(parsed: DataFrame, *columns: Column | str) -> DataFrame:
    """Columns of accepted records.

    A filter would move below the parsing and parse every payload again; a list without rows stays where it is.
    """
    return parsed.select(F.inline(F.when(F.col("accepted"), F.array(F.struct(*columns)))))


def _empty_struct_array(t: str) -> Column:
    return F.array().cast(t)


# ------------------------------------------------------------ cleaners


def clean_text_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Brief titles of API elements, trimmed, empty as null."""
    e = _api_elements(spark, input_dir)
    return e.select("page_file", "pos", F.col("r_title").alias("raw"), F.col("brief_title").alias("value"))


def validate_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Partner study ids checked and normalized."""
    p = _partner(spark, input_dir)
    nct_id, valid = validate_id(F.col("nct_id"))
    return p.select("record_id", nct_id.alias("nct_id"), valid.alias("valid"))


def _per_date_field(e: DataFrame, cols) -> DataFrame:
    rows = F.array(*[
        F.struct(F.lit(f).alias("field"), *[c(f) for c in cols]) for f in DATE_FIELDS
    ])
    return e.select("page_file", "pos", F.inline(rows))


def parse_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """The three date texts of API elements, parsed, with unreadable ones flagged."""
    e = _api_elements(spark, input_dir)
    out = _per_date_field(e, [
        lambda f: F.col(f"r_{f}").alias("raw"),
        lambda f: F.col(f"{f}_value").alias("value"),
        lambda f: F.col(f"{f}_invalid").alias("invalid"),
    ])
    return out.where(F.col("raw").isNotNull())


def partial_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Whether each present date text of API elements lacks a day or month."""
    e = _api_elements(spark, input_dir)
    out = _per_date_field(e, [
        lambda f: F.col(f"r_{f}").alias("raw"),
        lambda f: F.col(f"{f}_partial").alias("partial"),
    ])
    return out.where(F.col("raw").isNotNull()).drop("raw")


def parse_enrollments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrollment counts of API elements truncated to whole participants."""
    e = _api_elements(spark, input_dir)
    return e.select("page_file", "pos", F.col("r_enrollment").alias("raw"), F.col("enrollment").alias("value"),
                    F.col("enrollment_invalid").alias("invalid"))


def standardize_phases(spark: SparkSession, input_dir: str) -> DataFrame:
    """Canonical phase of each API element."""
    e = _api_elements(spark, input_dir)
    return e.select("page_file", "pos", F.col("r_phase").alias("phase"))


def standardize_statuses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Partner overall status as an upper-case underscore code."""
    p = _partner(spark, input_dir)
    return p.select("record_id", standardize_enum(F.col("overall_status")).alias("status"))


def parse_ages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Minimum and maximum ages of API elements in years."""
    e = _api_elements(spark, input_dir)
    rows = F.array(
        F.struct(F.lit("min_age_years").alias("field"), F.col("r_min_age").alias("raw"),
                 F.col("min_age_years").alias("years"), F.col("min_age_invalid").alias("invalid")),
        F.struct(F.lit("max_age_years").alias("field"), F.col("r_max_age").alias("raw"),
                 F.col("max_age_years").alias("years"), F.col("max_age_invalid").alias("invalid")),
    )
    return e.where(F.col("format") == "api").select("page_file", "pos", F.inline(rows)).where(
        F.col("raw").isNotNull())


def parse_sexes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Partner sex eligibility normalized to ALL, MALE or FEMALE."""
    p = _partner(spark, input_dir)
    sex, invalid = parse_sex(F.col("gender"))
    return p.select("record_id", sex.alias("sex"), invalid.alias("invalid"))


def parse_bools(spark: SparkSession, input_dir: str) -> DataFrame:
    """Healthy-volunteer flags of API elements as booleans."""
    e = _api_elements(spark, input_dir)
    return e.select("page_file", "pos", F.col("healthy_volunteers").alias("value"))


def title_cased(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each condition element of API records, title-cased."""
    p = _protocol(spark, input_dir)
    return p.select(
        "page_file", "pos",
        F.posexplode(F.coalesce(F.col("ps.conditionsModule.conditions"), F.array().cast("array<string>"))).alias(
            "idx", "raw"),
    ).select("page_file", "pos", F.col("idx").cast("int"), "raw", title_case(clean_text(F.col("raw"))).alias("value"))


def split_lists(spark: SparkSession, input_dir: str) -> DataFrame:
    """Partner condition cells split into entries."""
    p = _partner(spark, input_dir)
    return p.select("record_id", split_list(F.col("conditions")).alias("items"))


def durations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Partner study durations in days."""
    p = _partner(spark, input_dir)
    return p.select("record_id", F.datediff("completion_date", "start_date").alias("duration_days"))


def has_results(spark: SparkSession, input_dir: str) -> DataFrame:
    """Whether the study of each API element has posted results, however the flag is written."""
    record = F.from_json("study", "hasResults variant")
    is_study = route_of("study") == "api"
    return _all_elements(spark, input_dir).select("page_file", "pos", F.when(is_study, record["hasResults"]).alias("flag")).select(
        "page_file", "pos", json_truth(F.col("flag")).alias("has_results"))


# ------------------------------------------------------------ nested and packed lists


def api_conditions(spark: SparkSession, input_dir: str) -> DataFrame:
    p = _protocol(spark, input_dir)
    raw = F.coalesce(F.col("ps.conditionsModule.conditions"), F.array().cast("array<string>"))
    return p.select("page_file", "pos", clean_conditions(raw).alias("conditions"))


def api_sponsors(spark: SparkSession, input_dir: str) -> DataFrame:
    p = _protocol(spark, input_dir)
    module = F.coalesce(F.col("ps.sponsorCollaboratorsModule"), F.struct(
        F.lit(None).cast("struct<name:string,class:string>").alias("leadSponsor"),
        _empty_struct_array("array<struct<name:string,class:string>>").alias("collaborators")))
    return p.select("page_file", "pos", clean_sponsors(api_sponsor_entries(module)).alias("sponsors"))


def api_interventions(spark: SparkSession, input_dir: str) -> DataFrame:
    p = _protocol(spark, input_dir)
    return p.select("page_file", "pos",
                    clean_interventions(api_intervention_entries(F.col("ps.armsInterventionsModule"))).alias(
                        "interventions"))


def api_sites(spark: SparkSession, input_dir: str) -> DataFrame:
    p = _protocol(spark, input_dir)
    return p.select("page_file", "pos", api_locations(F.col("ps.contactsLocationsModule")).alias("locations"))


def api_outcome_measures(spark: SparkSession, input_dir: str) -> DataFrame:
    p = _protocol(spark, input_dir)
    return p.select("page_file", "pos", api_outcomes(F.col("ps.outcomesModule")).alias("outcomes"))


def api_eligibility(spark: SparkSession, input_dir: str) -> DataFrame:
    e = _api_elements(spark, input_dir)
    elig = F.when(
        (F.col("format") == "api") & F.col("r_elig_present"),
        F.struct("sex", "min_age_years", "max_age_years", "healthy_volunteers"),
    )
    return e.select("page_file", "pos", elig.alias("eligibility"))


def flat_conditions(spark: SparkSession, input_dir: str) -> DataFrame:
    p = _partner(spark, input_dir)
    return p.select("record_id", clean_conditions(split_list(F.col("conditions"))).alias("conditions"))


def flat_interventions(spark: SparkSession, input_dir: str) -> DataFrame:
    p = _partner(spark, input_dir)
    return p.select("record_id",
                    clean_interventions(flat_intervention_entries(F.col("interventions"))).alias("interventions"))


def flat_sites(spark: SparkSession, input_dir: str) -> DataFrame:
    p = _partner(spark, input_dir)
    return p.select("record_id", flat_location_entries(F.col("locations")).alias("locations"))


def flat_sponsors(spark: SparkSession, input_dir: str) -> DataFrame:
    p = _partner(spark, input_dir)
    return p.select("record_id", clean_sponsors(flat_sponsor_entries(F.col("sponsors"))).alias("sponsors"))


def flat_eligibility(spark: SparkSession, input_dir: str) -> DataFrame:
    """Partner eligibility from the sex cell and the first two age mentions of the age text."""
    p = _partner(spark, input_dir)
    hits = F.when(F.length("age") > 0, F.regexp_extract_all(F.col("age"), F.lit(FLAT_AGE_PATTERN), 0))
    sex, _ = parse_sex(F.col("gender"))
    step = p.select(
        "record_id", "gender", "age", sex.alias("sex"),
        *parse_age(F.try_element_at(hits, F.lit(1))), *parse_age(F.try_element_at(hits, F.lit(2))),
    ).toDF("record_id", "gender", "age", "sex", "min_v", "min_bad", "max_v", "max_bad")
    elig = F.when(
        F.col("gender").isNotNull() | F.col("age").isNotNull(),
        F.struct(
            F.col("sex").alias("sex"),
            F.when(~F.col("min_bad"), F.col("min_v")).alias("min_age_years"),
            F.col("max_v").alias("max_age_years"),
            F.lit(None).cast("boolean").alias("healthy_volunteers"),
        ),
    )
    return step.select("record_id", elig.alias("eligibility"))


# ------------------------------------------------------------ sources


def csv_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every landed CSV export as headed text records."""
    return csv_records(read_table(spark, input_dir, "export_files"))


def header_normalize(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw CSV header names and the column names the flat transform looks up."""
    return header_names(read_table(spark, input_dir, "export_files"))


def api_page_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per study element of every readable landed page file."""
    return study_elements(read_table(spark, input_dir, "registry_pages"))


def csv_ragged_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quarantine: CSV lines whose field count differs from their file's header."""
    return csv_ragged_lines(read_table(spark, input_dir, "export_files"))


def unreadable_page_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quarantine: landed API page files whose body is not one JSON object."""
    return unreadable_pages(read_table(spark, input_dir, "registry_pages"))


def sql_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows each partner-database request selects, with its request id."""
    inputs = LandedInputs.load(spark, input_dir)
    reqs = inputs.requests.where(F.col("source_type") == "sql").select(
        "request_id", requested_batch(F.col("query")).alias("extract_batch"))
    return reqs.join(inputs.partner, "extract_batch").select("request_id", *inputs.partner.columns)


# ------------------------------------------------------------ staging


STAGED = ["run_id", "seq", "source", "nct_id", "payload"]


def _staged(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_staging(spark, staged_workspace(spark, input_dir)).select(*STAGED)


def ingest_all_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """The staging table after every request has been ingested in time order."""
    return _staged(spark, input_dir)


def _ingested(spark: SparkSession, input_dir: str, source_type: str) -> DataFrame:
    """Rows staged for the requests of one kind of source, which needs only the tables of that source."""
    ws = Workspace.for_inputs(spark, input_dir, f"{source_type}-only")
    inputs = LandedInputs.load(spark, input_dir)
    ingest(spark, inputs, ws, inputs.requests.where(F.col("source_type") == source_type))
    return read_staging(spark, ws).select(*STAGED)


def ingest_csv(spark: SparkSession, input_dir: str) -> DataFrame:
    """One staged record for each line of the requested export files."""
    return _ingested(spark, input_dir, "csv")


def ingest_api(spark: SparkSession, input_dir: str) -> DataFrame:
    """One staged record for each study that an API request takes from its landed pages."""
    return _ingested(spark, input_dir, "api")


def ingest_sql(spark: SparkSession, input_dir: str) -> DataFrame:
    """One staged record for each partner row that a request selects."""
    return _ingested(spark, input_dir, "sql")


def stream_ingest_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Staging built by streaming the landed requests through the ingest job."""
    ws = Workspace.for_inputs(spark, input_dir, "stream")
    stream_ingest(spark, f"{input_dir}/ingest_requests.parquet", lambda: LandedInputs.load(spark, input_dir), ws)
    return read_staging(spark, ws).select("run_id", "seq", "source", "nct_id", "payload")


def ingest_partner_queries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows staged for the queries that users wrote on the partner database, each query being one run."""
    ws = Workspace.for_inputs(spark, input_dir, "partner-queries")
    partner_pull.ingest_queries(spark, read_table(spark, input_dir, "partner_queries"), _partner(spark, input_dir), ws)
    return read_staging(spark, ws).select("run_id", "source", "nct_id", "payload")


def incremental_partner_sync(spark: SparkSession, input_dir: str) -> DataFrame:
    """Partner records staged by the first sync after their last change."""
    ws = Workspace.for_inputs(spark, input_dir, "partner-sync")
    requests = read_table(spark, input_dir, "ingest_requests").where(F.col("source_type") == "sql")
    syncs = requests.select(F.col("request_id").alias("run_id"), "requested_at")
    partner_pull.sync_partner(spark, syncs, _partner(spark, input_dir), ws)
    record_id = F.get_json_object("payload", "$.record_id").cast("bigint")
    return read_staging(spark, ws).select("run_id", record_id.alias("record_id"), "nct_id", "payload")


def run_ledger(spark: SparkSession, input_dir: str) -> DataFrame:
    """One audit row per ingest run after ingesting all requests."""
    ws = staged_workspace(spark, input_dir)
    return ledger_rows(spark, ws).select(
        "run_id", "source_name", "source_type", "status", "records_extracted", "records_loaded",
        "records_rejected", "error_message")


def stage_raw(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows each run appended to staging."""
    ws = staged_workspace(spark, input_dir)
    return ledger_rows(spark, ws).select("run_id", F.col("records_extracted").cast("bigint").alias("staged"))


def staging_key(spark: SparkSession, input_dir: str) -> DataFrame:
    return _staged(spark, input_dir).select("run_id", "seq", "nct_id")


def staged_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Staging replayed with each record's arrival rank."""
    ws = staged_workspace(spark, input_dir)
    return with_arrival(spark, ws, read_staging(spark, ws)).select("arrival", "run_id", "seq", "payload")


def route_format(spark: SparkSession, input_dir: str) -> DataFrame:
    ws = staged_workspace(spark, input_dir)
    return read_staging(spark, ws).select("run_id", "seq", "format")


# ------------------------------------------------------------ transform


def alias_coalesce(spark: SparkSession, input_dir: str) -> DataFrame:
    """The sixteen logical fields of flat staged records, raw."""
    ws = staged_workspace(spark, input_dir)
    flat = read_staging(spark, ws).where(F.col("format") == "csv").select(
        "run_id", "seq", F.from_json("payload", FLAT_RECORD).alias("rec"))
    return flat.select("run_id", "seq", *[flat_field(F.col("rec"), f).alias(f) for f in FLAT_ALIASES])


def identity_gate(spark: SparkSession, input_dir: str) -> DataFrame:
    t = _transformed(spark, input_dir)
    r = F.col("reject_issue")
    return t.select("run_id", "seq", "accepted", "nct_id", r["field_name"].alias("field_name"),
                    r["issue_type"].alias("issue_type"), r["raw_value"].alias("raw_value"),
                    r["action"].alias("action"))


def enrollment_repair(spark: SparkSession, input_dir: str) -> DataFrame:
    bad = F.col("enrollment_invalid")
    return _of_accepted(
        _transformed(spark, input_dir), "run_id", "seq", "nct_id", "enrollment",
        F.when(bad, F.lit("invalid_enrollment")).alias("issue_type"),
        F.when(bad, F.col("r_enrollment")).alias("raw_value"))


def enrollment_type_repair(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrollment types of accepted API elements: actual or estimated, others nulled with an issue."""
    elements = _all_elements(spark, input_dir).select(
        "page_file", "pos", F.col("study").alias("payload"), F.lit("api").alias("format"))
    bad = F.col("enrollment_type_invalid")
    return _of_accepted(
        raw_records(elements, parse=True), "page_file", "pos", "nct_id", "enrollment_type",
        F.when(bad, F.lit("unknown_value")).alias("issue_type"),
        F.when(bad, F.lit("set_null")).alias("action"),
        F.when(bad, F.col("r_enrollment_type")).alias("raw_value"))


def date_repair(spark: SparkSession, input_dir: str) -> DataFrame:
    def issue(f: str) -> Column:
        return (F.when(F.col(f"{f}_invalid"), F.lit("invalid_date"))
                .when(F.col(f"{f}_value").isNotNull() & F.col(f"{f}_partial"), F.lit("partial_date")))

    rows = F.array(*[
        F.struct(
            F.lit(f).alias("field"),
            F.col(f"{f}_value").alias("value"),
            issue(f).alias("issue_type"),
            F.when(issue(f) == "invalid_date", F.lit("set_null"))
            .when(issue(f) == "partial_date", F.lit("approximated_to_period_start")).alias("action"),
            F.when(issue(f).isNotNull(), F.col(f"r_{f}")).alias("raw_value"),
        ) for f in DATE_FIELDS
    ])
    accepted = F.when(F.col("accepted"), rows)
    return _transformed(spark, input_dir).select("run_id", "seq", "nct_id", F.inline(accepted)).select(
        "run_id", "seq", "field", "nct_id", "value", "issue_type", "action", "raw_value")


def date_order_repair(spark: SparkSession, input_dir: str) -> DataFrame:
    return _of_accepted(
        _transformed(spark, input_dir), "run_id", "seq", "nct_id", F.col("start_date_value").alias("start_date"),
        F.col("completion_checked").alias("completion_date"), F.col("order_issue_raw").alias("issue_raw_value"))


def cleaned_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every staged record in one study shape, with its issues by field and type."""
    staged = read_staging(spark, staged_workspace(spark, input_dir))
    study = [F.col("study")[c].alias(c) for c in STUDY_COLUMNS if c not in ("nct_id", "duration_days", "source")]
    return transform_staged(staged, keep=["run_id", "seq"]).select(
        "run_id", "seq", "accepted", "nct_id", *study, F.sort_array("issues").alias("issues"))


def study_change_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every change of a study's fields between its successive accepted versions."""
    ws = staged_workspace(spark, input_dir)
    # Written first: the comparison reads the versions three times.
    cleaned = f"{ws.scratch()}/cleaned"
    jobs.transformed_staging(spark, ws).write.parquet(cleaned)
    return field_changes(spark.read.parquet(cleaned))


def dead_letters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unreadable page files, failed runs and rejected records, stored with reason and content."""
    ws = staged_workspace(spark, input_dir)
    pages = [refused.refused_pages(read_table(spark, input_dir, name)) for name in ("registry_pages", "results_pages")]
    rows = (
        pages[0].unionByName(pages[1])
        .unionByName(refused.refused_runs(ledger_rows(spark, ws)))
        .unionByName(refused.refused_records(clean_records(raw_records(read_staging(spark, ws), parse=True))))
    )
    return refused.store(spark, rows, f"{ws.quarantine}/dead_letters")


def validate_staged(spark: SparkSession, input_dir: str) -> DataFrame:
    """Dry-run totals and issue histogram over all staging."""
    return jobs.validate_staged(spark, staged_workspace(spark, input_dir))


# ------------------------------------------------------------ warehouse


def process_staged(spark: SparkSession, input_dir: str) -> DataFrame:
    """Studies after one load call over all staging."""
    _, wh = single_call_warehouse(spark, input_dir)
    return wh.table(spark, "studies").select(*STUDY_COLUMNS)


def process_runs_in_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """Studies after loading each run as its own call, in run order."""
    _, wh = per_run_warehouse(spark, input_dir)
    return wh.table(spark, "studies").select(*STUDY_COLUMNS)


def upsert_studies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load audit of every study after run-by-run loading."""
    _, wh = per_run_warehouse(spark, input_dir)
    return wh.table(spark, "studies").select("nct_id", "first_loaded_run", "last_updated_run", "versions")


def issue_counts_by_run(spark: SparkSession, input_dir: str) -> DataFrame:
    _, wh = per_run_warehouse(spark, input_dir)
    return reports.issue_counts_by_run(wh.issue_log(spark))


def replace_children(spark: SparkSession, input_dir: str) -> DataFrame:
    """Child rows per table and study after run-by-run loading."""
    _, wh = per_run_warehouse(spark, input_dir)
    out = None
    for name in CHILD_TABLES:
        part = wh.table(spark, name).groupBy("nct_id").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("child_table"), "nct_id", "rows")
        out = part if out is None else out.unionByName(part)
    return out


def _single(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    _, wh = single_call_warehouse(spark, input_dir)
    return wh.table(spark, name)


def dim_conditions(spark: SparkSession, input_dir: str) -> DataFrame:
    return _single(spark, input_dir, "conditions").select("name", "condition_id")


def dim_sponsors(spark: SparkSession, input_dir: str) -> DataFrame:
    return _single(spark, input_dir, "sponsors").select("name", "agency_class", "sponsor_id")


def dim_countries(spark: SparkSession, input_dir: str) -> DataFrame:
    return _single(spark, input_dir, "countries").select("name", "country_id")


def link_conditions(spark: SparkSession, input_dir: str) -> DataFrame:
    links = _single(spark, input_dir, "study_conditions")
    names = _single(spark, input_dir, "conditions")
    return links.join(names, "condition_id").select("nct_id", F.col("name").alias("condition"))


def link_sponsors(spark: SparkSession, input_dir: str) -> DataFrame:
    links = _single(spark, input_dir, "study_sponsors")
    names = _single(spark, input_dir, "sponsors")
    return links.join(names, "sponsor_id").select("nct_id", F.col("name").alias("sponsor"), "role")


def load_interventions(spark: SparkSession, input_dir: str) -> DataFrame:
    return _single(spark, input_dir, "interventions").select(
        "nct_id", "position", "intervention_type", "name", "description")


def load_locations(spark: SparkSession, input_dir: str) -> DataFrame:
    sites = _single(spark, input_dir, "study_locations")
    names = _single(spark, input_dir, "countries")
    return sites.join(names, "country_id", "left").select(
        "nct_id", "position", "facility", "city", "state", F.col("name").alias("country"))


def load_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    return _single(spark, input_dir, "outcomes").select("nct_id", "position", "outcome_type", "measure", "time_frame")


def load_eligibility(spark: SparkSession, input_dir: str) -> DataFrame:
    return _single(spark, input_dir, "eligibility")


def issue_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every issue logged by the single load call."""
    _, wh = single_call_warehouse(spark, input_dir)
    return wh.issue_log(spark).select("run_id", "nct_id", "field_name", "issue_type", "raw_value", "action")


def process_staged_twice(spark: SparkSession, input_dir: str) -> DataFrame:
    """The issue log after two load calls over the same staging: every issue is logged by both."""
    ws = staged_workspace(spark, input_dir)
    wh = _loaded_warehouse(spark, ws, "twice", jobs.process_staged, loads=2)
    return wh.issue_log(spark).select("run_id", "nct_id", "field_name", "issue_type", "raw_value", "action")


def load_adverse_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Adverse events of every study with posted results, after loading all landed results pages."""
    folder = Workspace.for_inputs(spark, input_dir, "results").warehouse()
    adverse_events.load_events(spark, read_table(spark, input_dir, "results_pages"), folder)
    return adverse_events.stored_events(spark, folder)


def constraint_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Violations per integrity rule of the loaded warehouse."""
    _, wh = single_call_warehouse(spark, input_dir)
    return audit_rules(spark, wh.tables(spark))


# ------------------------------------------------------------ reports


def report_type_phase(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.type_phase(_single(spark, input_dir, "studies"))


def report_conditions(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.top_conditions(_single(spark, input_dir, "studies"),
                                  _single(spark, input_dir, "study_conditions"),
                                  _single(spark, input_dir, "conditions"))


def report_completion(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.completion(_single(spark, input_dir, "studies"), _single(spark, input_dir, "interventions"))


def report_geography(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.geography(_single(spark, input_dir, "study_locations"), _single(spark, input_dir, "countries"))


def report_timeline(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.timeline(_single(spark, input_dir, "studies"))


def report_enrollment(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.enrollment(_single(spark, input_dir, "studies"))


def run_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per-run monitoring: staged, accepted, rejected, issues and rejection rate."""
    ws = staged_workspace(spark, input_dir)
    transformed = transform_staged(read_staging(spark, ws), keep=["run_id", "seq"])
    return reports.run_quality(ledger_rows(spark, ws), transformed)


def source_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """How many studies each combination of source kinds delivers."""
    ws = staged_workspace(spark, input_dir)
    return reports.source_overlap(transform_staged(read_staging(spark, ws), keep=["run_id", "seq", "source"]))


def registry_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Studies, median duration and participants per phase as each run left them, from the figures kept by the loads."""
    ws, wh = per_run_warehouse(spark, input_dir)
    runs = ledger_rows(spark, ws).where(F.col("status") != "running").select("run_id", "requested_at")
    figures = figures_by_run(runs, wh.run_log(spark), wh.phase_figures(spark))
    return figures.select(
        "run_id", F.coalesce("phase", F.lit(reports.UNKNOWN)).alias("phase"), "trials", "with_known_duration", "median_days",
        "total_participants")


def competing_trials(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recruiting studies with the number of others that seek the same people for a condition in a country."""
    _, wh = single_call_warehouse(spark, input_dir)
    tables = ("studies", "eligibility", "study_conditions", "conditions", "study_locations", "countries")
    return reports.competing_trials(*[wh.table(spark, name) for name in tables])


# ------------------------------------------------------------ findings for review


def value_lineage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every value of a stored study with the raw text, staged record and issues behind it."""
    ws, wh = single_call_warehouse(spark, input_dir)
    return traced_values(wh.table(spark, "studies"), read_staging(spark, ws), ledger_rows(spark, ws))


def source_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fields of a study on which the registry, its exports and the partner database disagree."""
    staged = read_staging(spark, staged_workspace(spark, input_dir))
    return review.source_conflicts(transform_staged(staged, keep=["run_id", "seq", "requested_at", "source"]))


def duplicate_studies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stored studies with the smallest id under which the same study is registered."""
    _, wh = single_call_warehouse(spark, input_dir)
    return review.duplicate_studies(*[wh.table(spark, name) for name in ("studies", "study_sponsors", "sponsors")])


def plausibility_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stored studies with implausible values; the run-by-run load knows which run brought each version."""
    ws, wh = per_run_warehouse(spark, input_dir)
    latest = read_table(spark, input_dir, "ingest_requests").agg(F.max("requested_at")).first()[0]
    return review.implausible_values(
        wh.table(spark, "studies"), ledger_rows(spark, ws), F.lit(latest).cast("timestamp_ntz"))


def adverse_event_risk(spark: SparkSession, input_dir: str) -> DataFrame:
    """How often each adverse event strikes in studies of an intervention and in studies without it."""
    return adverse_events.event_risk(load_adverse_events(spark, input_dir), _single(spark, input_dir, "interventions"))
