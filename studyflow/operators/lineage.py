"""Where a stored value came from: the staged record, its raw text and the issues logged on the way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyflow.operators.history import TRACKED_FIELDS
from studyflow.operators.transform import clean_records, flat_field, raw_records
from studyflow.operators.warehouse import ARRIVAL
from studyflow.schemas import FLAT_RECORD

# The cleaning normalizes these two while it reads a record, so their raw text is read from the payload again.
_UNREAD = "protocolSection struct<designModule:struct<phases:string>>, hasResults string"

_RAW_COLUMNS = {"brief_title": "r_title", "overall_status": "r_status"}


def winning_records(staged: DataFrame) -> DataFrame:
    """The staged record that each study's stored version was made from: its last accepted one.

    Only ids and arrival numbers are compared, so payloads move once, in the join, which hashes the numbers and so
    does not sort the payloads.
    """
    accepted = F.when(F.col("accepted"), F.struct(*ARRIVAL))
    last = raw_records(staged, parse=True).groupBy("nct_id").agg(F.max(accepted).alias("last"))
    winners = last.where("last is not null").select("last.run_id", "last.seq")
    return staged.join(winners.hint("shuffle_hash"), ["run_id", "seq"], "left_semi")


def _raw_value(field: str) -> Column:
    is_api = F.col("format") == "api"
    if field == "phase":
        return F.when(is_api, F.col("unread.protocolSection.designModule.phases")).otherwise(flat_field(F.col("flat"), "phase"))
    if field == "has_results":
        return F.when(is_api, F.col("unread.hasResults"))
    return F.col(_RAW_COLUMNS.get(field, f"r_{field}"))


def value_lineage(studies: DataFrame, staged: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per stored study and field: its value, the raw text behind it, that record's address and issues.

    ``staged`` is the staging that ``studies`` were loaded from, ``runs`` gives the source_type of each run_id.  Raw
    text is untrimmed; lists are JSON text.  What a record does not hold is null.
    """
    records = clean_records(raw_records(winning_records(staged), parse=True)).select(
        "*", F.from_json("payload", _UNREAD).alias("unread"), F.from_json("payload", FLAT_RECORD).alias("flat"))
    origins = records.select(
        "nct_id", "run_id", "seq", "issues", F.struct(*[_raw_value(f).alias(f) for f in TRACKED_FIELDS]).alias("raw"))
    values = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"stored.{f}").cast("string").alias("value"), F.col(f"raw.{f}").alias("raw_value"))
        for f in TRACKED_FIELDS])
    stored = studies.select("nct_id", F.struct(*TRACKED_FIELDS).alias("stored"))
    traced = stored.join(origins, "nct_id").join(runs.select("run_id", "source_type"), "run_id").select(
        "nct_id", "run_id", "seq", "source_type", "issues", F.inline(values))
    on_field = F.filter("issues", lambda i: i["field_name"] == F.col("field"))
    return traced.select(
        "nct_id", "field", "value", "raw_value", "run_id", "seq", "source_type",
        F.sort_array(F.transform(on_field, lambda i: i["issue_type"])).alias("issue_types"))
