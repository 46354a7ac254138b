"""Staged payloads to clean studies and data-quality issues.

Both payload formats are first resolved into one raw record (text leaves and
raw lists), which is then cleaned and validated once.  Everything is a
narrow chain of selects over native expressions: no shuffle, no Python.

Issue order within a record: identity rejection alone, else enrollment,
the three dates, completion before start, enrollment type, sex and ages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyflow.functions import (
    clean_text,
    json_number_text,
    json_truth,
    partial_date,
    split_list,
    standardize_enum,
    standardize_phase,
    strip_text,
    title_case,
)
from studyflow.functions.codes import bool_from_code, code_text, id_from_code, sex_from_code
from studyflow.functions.dates import date_from_text, date_text
from studyflow.functions.numbers import age_from_text, age_text, enrollment_from_text
from studyflow.functions.text import WS_CLASS, apart, clean_entries
from studyflow.schemas import API_RECORD, ELIGIBILITY_MODULE, FLAT_ALIASES, FLAT_RECORD

DATE_FIELDS = ("start_date", "primary_completion_date", "completion_date")
ENROLLMENT_TYPES = ("ACTUAL", "ESTIMATED")

# An age mention inside free text such as "18 Years to 65 Years (Adult)".
FLAT_AGE_PATTERN = r"(?i)(?<![0-9])[0-9]++[" + WS_CLASS + r"]*+(?:Year|Month|Week|Day)s?"



def _null_s() -> Column:
    return F.lit(None).cast("string")


def route_format(payload: Column) -> Column:
    """``api`` for a JSON object with a top-level protocolSection key, else ``csv``."""
    keys = F.json_object_keys(payload)
    is_api = F.coalesce(F.array_contains(keys, "protocolSection"), F.lit(False))
    return F.when(is_api, F.lit("api")).otherwise(F.lit("csv"))


def _empty(t: str) -> Column:
    return F.array().cast(t)


def flat_field(rec: Column, field: str) -> Column:
    """First non-null of a logical field's alternative column names (empty text counts)."""
    return F.coalesce(*[rec[a] for a in FLAT_ALIASES[field]])


# ------------------------------------------------------------ list cleaners
#
# Texts that may not be blank are trimmed and then compared with '' by the filter: clean_text in a lambda trims twice.


def clean_conditions(raw: Column) -> Column:
    """Cleaned, title-cased, non-empty conditions, first occurrence of each kept."""
    return F.array_distinct(F.transform(clean_entries(raw), title_case))


def clean_sponsors(raw: Column) -> Column:
    """Sponsors with cleaned names and standardized class; nameless entries dropped."""
    entries = F.transform(
        raw,
        lambda s: F.struct(
            strip_text(s["name"]).alias("name"),
            standardize_enum(s["agency_class"]).alias("agency_class"),
            s["role"].alias("role"),
        ),
    )
    return F.filter(entries, lambda s: s["name"] != "")


def clean_interventions(raw: Column) -> Column:
    """Interventions with standardized type and cleaned texts; nameless ones dropped."""
    entries = F.transform(
        raw,
        lambda i: F.struct(
            standardize_enum(i["intervention_type"]).alias("intervention_type"),
            strip_text(i["name"]).alias("name"),
            clean_text(i["description"]).alias("description"),
        ),
    )
    return F.filter(entries, lambda i: i["name"] != "")


def api_sponsor_entries(module: Column) -> Column:
    """Raw lead sponsor (role LEAD) then collaborators (role COLLABORATOR)."""
    lead = module["leadSponsor"]
    lead_arr = F.when(
        lead.isNotNull(),
        F.array(F.struct(lead["name"].alias("name"), lead["class"].alias("agency_class"),
                         F.lit("LEAD").alias("role"))),
    ).otherwise(_empty("array<struct<name:string,agency_class:string,role:string>>"))
    collabs = F.transform(
        F.coalesce(module["collaborators"], _empty("array<struct<name:string,class:string>>")),
        lambda c: F.struct(c["name"].alias("name"), c["class"].alias("agency_class"),
                           F.lit("COLLABORATOR").alias("role")),
    )
    return F.concat(lead_arr, collabs)


def api_intervention_entries(module: Column) -> Column:
    return F.transform(
        F.coalesce(module["interventions"], _empty("array<struct<type:string,name:string,description:string>>")),
        lambda i: F.struct(i["type"].alias("intervention_type"), i["name"].alias("name"),
                           i["description"].alias("description")),
    )


def api_locations(module: Column) -> Column:
    """Every site, none dropped; country title-cased."""
    return F.transform(
        F.coalesce(module["locations"],
                   _empty("array<struct<facility:string,city:string,state:string,country:string>>")),
        lambda loc: F.struct(
            clean_text(loc["facility"]).alias("facility"),
            clean_text(loc["city"]).alias("city"),
            clean_text(loc["state"]).alias("state"),
            title_case(clean_text(loc["country"])).alias("country"),
        ),
    )


def api_outcomes(module: Column) -> Column:
    """Primary, then secondary, then other outcome measures; blank measures dropped."""
    def tagged(arr: Column, kind: str) -> Column:
        return F.transform(
            F.coalesce(arr, _empty("array<struct<measure:string,timeFrame:string>>")),
            lambda o: F.struct(
                F.lit(kind).alias("outcome_type"),
                strip_text(o["measure"]).alias("measure"),
                clean_text(o["timeFrame"]).alias("time_frame"),
            ),
        )

    both = F.concat(
        tagged(module["primaryOutcomes"], "PRIMARY"),
        tagged(module["secondaryOutcomes"], "SECONDARY"),
        tagged(module["otherOutcomes"], "OTHER"),
    )
    return F.filter(both, lambda o: o["measure"] != "")


def flat_sponsor_entries(cell: Column) -> Column:
    """Packed sponsors: the first entry is the lead, later ones collaborators; no class."""
    return F.transform(
        split_list(cell),
        lambda x, i: F.struct(
            x.alias("name"),
            _null_s().alias("agency_class"),
            F.when(i == 0, F.lit("LEAD")).otherwise(F.lit("COLLABORATOR")).alias("role"),
        ),
    )


def flat_intervention_entries(cell: Column) -> Column:
    """``Type: Name`` entries split at the first colon; no colon gives no type."""
    def entry(x: Column) -> Column:
        at = F.instr(x, ":")
        return F.struct(
            F.when(at > 0, F.substring_index(x, ":", 1)).alias("intervention_type"),
            F.when(at > 0, F.substr(x, at + 1)).otherwise(x).alias("name"),
            _null_s().alias("description"),
        )

    return F.transform(split_list(cell), entry)


def flat_locations(cell: Column) -> Column:
    """``Facility, City, State, Country`` entries read by their number of parts.

    Parts are stripped but empty parts stay empty strings.  Four or more
    parts: facility first, city, state and country last.  Three: facility,
    state, country.  Two: facility and country.  One: facility only.
    """
    def entry(parts: Column) -> Column:
        n = F.size(parts)

        def at(i) -> Column:
            return F.get(parts, i)

        return F.struct(
            at(F.lit(0)).alias("facility"),
            F.when(n >= 4, at(n - 3)).alias("city"),
            F.when(n >= 3, at(n - 2)).alias("state"),
            F.when(n >= 2, title_case(at(n - 1))).alias("country"),
        )

    split = F.transform(split_list(cell), lambda x: F.transform(F.split(x, ","), strip_text))
    return F.transform(split, entry)


# ------------------------------------------------------------ raw record


def api_raw_columns(record: Column, payload: Column) -> list[Column]:
    """Raw record columns of nested API payloads, from the parsed record (``API_RECORD``) and its text."""

    def leaf(path: str) -> Column:
        return F.try_variant_get(F.try_parse_json(payload), f"$.protocolSection.{path}", "variant")

    ps = record["protocolSection"]
    has_results = record["hasResults"]
    ident, status, design = ps["identificationModule"], ps["statusModule"], ps["designModule"]
    elig_text = ps["eligibilityModule"]
    elig = F.from_json(elig_text, ELIGIBILITY_MODULE)
    no_sponsors = F.struct(
        F.lit(None).cast("struct<name:string,class:string>").alias("leadSponsor"),
        _empty("array<struct<name:string,class:string>>").alias("collaborators"),
    )
    dates = {
        "start_date": status["startDateStruct"]["date"],
        "primary_completion_date": status["primaryCompletionDateStruct"]["date"],
        "completion_date": status["completionDateStruct"]["date"],
    }
    return [
        ident["nctId"].alias("r_id"),
        json_number_text(ident["briefTitle"], leaf("identificationModule.briefTitle")).alias("r_title"),
        ident["officialTitle"].alias("r_official_title"),
        design["studyType"].alias("r_study_type"),
        status["overallStatus"].alias("r_status"),
        standardize_phase(design["phases"], True).alias("r_phase"),
        json_number_text(design["enrollmentInfo"]["count"], leaf("designModule.enrollmentInfo.count")).alias("r_enrollment"),
        design["enrollmentInfo"]["type"].alias("r_enrollment_type"),
        *[dates[f].alias(f"r_{f}") for f in DATE_FIELDS],
        status["whyStopped"].alias("r_why_stopped"),
        json_truth(has_results).alias("r_has_results"),
        F.coalesce(ps["conditionsModule"]["conditions"], _empty("array<string>")).alias("r_conditions"),
        api_sponsor_entries(F.coalesce(ps["sponsorCollaboratorsModule"], no_sponsors)).alias("r_sponsors"),
        api_intervention_entries(ps["armsInterventionsModule"]).alias("r_interventions"),
        api_locations(ps["contactsLocationsModule"]).alias("r_locations"),
        api_outcomes(ps["outcomesModule"]).alias("r_outcomes"),
        F.coalesce(F.size(F.json_object_keys(elig_text)) > 0, F.lit(False)).alias("r_elig_present"),
        elig["sex"].alias("r_sex"),
        elig["minimumAge"].alias("r_min_age"),
        elig["maximumAge"].alias("r_max_age"),
        elig["healthyVolunteers"].alias("r_healthy"),
        _null_s().alias("r_age"),
    ]


def flat_raw_columns(flat: Column) -> list[Column]:
    """Raw record columns of flat payloads, from the parsed record (``FLAT_RECORD``)."""
    age = flat_field(flat, "age")
    hits = F.when(F.length(age) > 0, F.regexp_extract_all(age, F.lit(FLAT_AGE_PATTERN), 0))
    return [
        flat_field(flat, "nct_id").alias("r_id"),
        flat_field(flat, "brief_title").alias("r_title"),
        flat_field(flat, "official_title").alias("r_official_title"),
        flat_field(flat, "study_type").alias("r_study_type"),
        flat_field(flat, "overall_status").alias("r_status"),
        standardize_phase(flat_field(flat, "phase"), False).alias("r_phase"),
        flat_field(flat, "enrollment").alias("r_enrollment"),
        _null_s().alias("r_enrollment_type"),
        *[flat_field(flat, f).alias(f"r_{f}") for f in DATE_FIELDS],
        _null_s().alias("r_why_stopped"),
        F.lit(False).alias("r_has_results"),
        F.coalesce(F.split(flat_field(flat, "conditions"), r"\|"), _empty("array<string>")).alias("r_conditions"),
        flat_sponsor_entries(flat_field(flat, "sponsors")).alias("r_sponsors"),
        flat_intervention_entries(flat_field(flat, "interventions")).alias("r_interventions"),
        flat_locations(flat_field(flat, "locations")).alias("r_locations"),
        _empty("array<struct<outcome_type:string,measure:string,time_frame:string>>").alias("r_outcomes"),
        (flat_field(flat, "sex").isNotNull() | age.isNotNull()).alias("r_elig_present"),
        flat_field(flat, "sex").alias("r_sex"),
        F.try_element_at(hits, F.lit(1)).alias("r_min_age"),
        F.try_element_at(hits, F.lit(2)).alias("r_max_age"),
        _null_s().alias("r_healthy"),
        age.alias("r_age"),
    ]


def raw_records(df: DataFrame, payload: str = "payload", parse: bool = False) -> DataFrame:
    """Add ``format`` and the unified raw record columns (``r_*``) of each payload.

    API payloads are read with the nested schema, all other payloads as flat
    records.  The two formats are separate branches of a union: each branch
    evaluates only its own expressions, compiles as its own code unit, and,
    with ``format`` stored in staging, reads only row groups of its format.
    Lists come out partly cleaned where the formats differ (sites, outcomes);
    :func:`clean_records` does the rest.  With ``parse`` each branch also
    parses the values (:func:`value_columns`), which keeps every compiled
    code unit small.
    """
    if "nct_id" in df.columns:
        df = df.withColumnRenamed("nct_id", "staging_key")
    if "format" not in df.columns:
        df = df.withColumn("format", route_format(F.col(payload)))
    base = [c for c in df.columns]
    # Each branch parses its payload into a column first.  Lambdas of
    # higher-order functions evaluate their arguments outside Spark's shared
    # sub-expressions, so referring to the parse itself would parse again.
    api = (
        df.where(F.col("format") == "api")
        .select(*base, F.from_json(F.col(payload), API_RECORD).alias("_rec"))
        .select(*base, *api_raw_columns(F.col("_rec"), F.col(payload)))
    )
    flat = (
        df.where(F.col("format") != "api")
        .select(*base, F.from_json(F.col(payload), FLAT_RECORD).alias("_rec"))
        .select(*base, *flat_raw_columns(F.col("_rec")))
    )
    if parse:
        api = api.select("*", *prepared_columns()).select("*", *value_columns())
        flat = flat.select("*", *prepared_columns()).select("*", *value_columns())
    return api.unionByName(flat)


# ------------------------------------------------------------ validation


def _issue(cond: Column, field: str | Column, kind: str, raw: Column, action: str, nct_id: Column) -> Column:
    field_col = field if isinstance(field, Column) else F.lit(field)
    return F.when(
        cond,
        F.struct(
            field_col.alias("field_name"),
            F.lit(kind).alias("issue_type"),
            raw.cast("string").alias("raw_value"),
            F.lit(action).alias("action"),
            nct_id.alias("nct_id"),
        ),
    )


def prepared_columns() -> list[Column]:
    """Trimmed and normalized texts, computed once before the value parsers use them."""
    cols = [
        apart(code_text(F.col("r_id"))).alias("t_id"),
        clean_text(F.col("r_title")).alias("brief_title"),
        clean_text(F.col("r_enrollment")).alias("t_enrollment"),
        code_text(F.col("r_sex")).alias("t_sex"),
        age_text(F.col("r_min_age")).alias("t_min_age"),
        age_text(F.col("r_max_age")).alias("t_max_age"),
        code_text(F.col("r_healthy")).alias("t_healthy"),
        standardize_enum(F.col("r_enrollment_type")).alias("t_enrollment_type"),
        clean_text(F.col("r_official_title")).alias("official_title"),
        standardize_enum(F.col("r_study_type")).alias("study_type"),
        standardize_enum(F.col("r_status")).alias("overall_status"),
        clean_text(F.col("r_why_stopped")).alias("why_stopped"),
    ]
    for f in DATE_FIELDS:
        cols += [
            date_text(F.col(f"r_{f}")).alias(f"t_{f}"),
            (F.col(f"r_{f}").isNotNull() & partial_date(F.col(f"r_{f}"))).alias(f"{f}_partial"),
        ]
    return cols


def value_columns() -> list[Column]:
    """Parsed values and invalid flags, from the prepared texts."""
    vid, valid = id_from_code(F.col("t_id"))
    enrollment, enrollment_bad = enrollment_from_text(F.col("t_enrollment"))
    cols = [
        apart(vid).alias("nct_id"),
        (valid & F.col("brief_title").isNotNull()).alias("accepted"),
        _issue(~valid, "nct_id", "invalid_nct_id", F.coalesce(F.col("r_id"), F.lit("None")),
               "rejected_record", _null_s()).alias("_id_issue"),
        enrollment.alias("enrollment"),
        enrollment_bad.alias("enrollment_invalid"),
    ]
    for f in DATE_FIELDS:
        value, bad = date_from_text(F.col(f"t_{f}"))
        cols += [value.alias(f"{f}_value"), bad.alias(f"{f}_invalid")]
    etype = F.col("t_enrollment_type")
    sex, sex_bad = sex_from_code(F.col("t_sex"))
    min_age, min_bad = age_from_text(F.col("t_min_age"))
    max_age, max_bad = age_from_text(F.col("t_max_age"))
    cols += [
        F.when(etype.isin(*ENROLLMENT_TYPES) | etype.isNull(), etype).alias("enrollment_type"),
        (etype.isNotNull() & ~etype.isin(*ENROLLMENT_TYPES)).alias("enrollment_type_invalid"),
        sex.alias("sex"),
        sex_bad.alias("sex_invalid"),
        min_age.alias("min_age_years"),
        min_bad.alias("min_age_invalid"),
        max_age.alias("max_age_years"),
        max_bad.alias("max_age_invalid"),
        bool_from_code(F.col("t_healthy")).alias("healthy_volunteers"),
    ]
    return cols


def clean_records(parsed: DataFrame) -> DataFrame:
    """Gate, repairs and issues over parsed records (``raw_records(.., parse=True)``).

    Adds ``reject_issue``, ``completion_checked``, ``order_issue_raw``, the
    ``study`` struct (null when rejected) and the ``issues`` array.
    """
    step = parsed
    nid = F.col("nct_id")
    is_api = F.col("format") == "api"
    start = F.col("start_date_value")
    comp_parsed = F.col("completion_date_value")
    before_start = start.isNotNull() & comp_parsed.isNotNull() & (comp_parsed < start)
    flat_min_bad = ~is_api & F.col("min_age_invalid")
    flat_max_bad = ~is_api & ~F.col("min_age_invalid") & F.col("max_age_invalid")
    elig_on = F.col("r_elig_present")

    reject = F.when(
        ~F.col("accepted"),
        F.coalesce(
            F.col("_id_issue"),
            _issue(F.lit(True), "brief_title", "missing_value", _null_s(), "rejected_record", nid),
        ),
    )
    date_issues = []
    for f in DATE_FIELDS:
        date_issues.append(
            F.coalesce(
                _issue(F.col(f"{f}_invalid"), f, "invalid_date", F.col(f"r_{f}"), "set_null", nid),
                _issue(F.col(f"{f}_value").isNotNull() & F.col(f"{f}_partial"), f, "partial_date",
                       F.col(f"r_{f}"), "approximated_to_period_start", nid),
            )
        )
    issues_kept = F.array_compact(
        F.array(
            _issue(F.col("enrollment_invalid"), "enrollment", "invalid_enrollment", F.col("r_enrollment"),
                   "set_null", nid),
            *date_issues,
            _issue(before_start, "completion_date", "completion_before_start",
                   F.date_format(comp_parsed, "yyyy-MM-dd"), "set_null", nid),
            _issue(F.col("enrollment_type_invalid"), "enrollment_type", "unknown_value",
                   F.col("r_enrollment_type"), "set_null", nid),
            _issue(elig_on & F.col("sex_invalid"), "sex", "unknown_value", F.col("r_sex"), "set_null", nid),
            _issue(elig_on & is_api & F.col("min_age_invalid"), "min_age_years", "invalid_age",
                   F.col("r_min_age"), "set_null", nid),
            _issue(elig_on & is_api & F.col("max_age_invalid"), "max_age_years", "invalid_age",
                   F.col("r_max_age"), "set_null", nid),
            _issue(elig_on & (flat_min_bad | flat_max_bad), "age", "invalid_age", F.col("r_age"),
                   "set_null", nid),
        )
    )
    completion = F.when(~before_start, comp_parsed)
    eligibility = F.when(
        elig_on,
        F.struct(
            F.col("sex").alias("sex"),
            F.when(~flat_min_bad, F.col("min_age_years")).alias("min_age_years"),
            F.col("max_age_years"),
            F.col("healthy_volunteers").alias("healthy_volunteers"),
        ),
    )
    study = F.struct(
        nid.alias("nct_id"),
        F.col("brief_title"),
        F.col("official_title"),
        F.col("study_type"),
        F.col("overall_status"),
        F.col("r_phase").alias("phase"),
        F.col("enrollment"),
        F.col("enrollment_type"),
        F.col("start_date_value").alias("start_date"),
        F.col("primary_completion_date_value").alias("primary_completion_date"),
        completion.alias("completion_date"),
        F.col("why_stopped"),
        F.col("r_has_results").alias("has_results"),
        clean_conditions(F.col("r_conditions")).alias("conditions"),
        clean_sponsors(F.col("r_sponsors")).alias("sponsors"),
        clean_interventions(F.col("r_interventions")).alias("interventions"),
        F.col("r_locations").alias("locations"),
        F.col("r_outcomes").alias("outcomes"),
        eligibility.alias("eligibility"),
    )
    return step.select(
        "*",
        reject.alias("reject_issue"),
        F.when(F.col("accepted"), completion).alias("completion_checked"),
        F.when(F.col("accepted") & before_start, F.date_format(comp_parsed, "yyyy-MM-dd")).alias("order_issue_raw"),
        F.when(F.col("accepted"), study).alias("study"),
        F.when(F.col("accepted"), issues_kept).otherwise(F.array(reject)).alias("issues"),
    )


TRANSFORMED_COLUMNS = ["accepted", "nct_id", "study", "issues"]


def transform_staged(staged: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One result per staged row: ``accepted``, ``nct_id``, ``study`` and ``issues``.

    ``keep`` names staged columns carried through (run_id, seq, ...).
    """
    keep = keep if keep is not None else [c for c in staged.columns if c not in ("payload", "nct_id")]
    cleaned = clean_records(raw_records(staged, parse=True))
    return cleaned.select(*keep, *TRANSFORMED_COLUMNS)
