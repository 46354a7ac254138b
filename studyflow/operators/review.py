"""Findings for people to settle: conflicting sources, studies registered twice, implausible values.

Nothing here changes the warehouse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyflow.functions.text import WS_CLASS

SOURCE_KINDS = ("api", "csv", "sql")

COMPARED_FIELDS = (
    "brief_title", "official_title", "study_type", "overall_status", "phase", "enrollment", "start_date",
    "primary_completion_date", "completion_date",
)

# An enrollment is an outlier above this multiple of the median of its study type.
OUTLIER_FACTOR = 100

# A recruiting study should be heard of again within this many days.
UPDATE_DAYS = 365


def source_conflicts(transformed: DataFrame) -> DataFrame:
    """Fields on which the last accepted records of different kinds of source disagree, with each kind's value.

    ``transformed`` has run_id, seq, requested_at, source, accepted, nct_id and study.  A null contradicts nothing.
    """
    kind = F.split("source", ":")[0]
    arrival = F.struct("requested_at", "run_id", "seq")
    values = F.array(*[F.col("study")[name].cast("string") for name in COMPARED_FIELDS])
    # One aggregation picks the record of every kind; rejected records have no place in the order.
    last = transformed.groupBy("nct_id").agg(*[
        F.max_by(values, F.when(F.col("accepted") & (kind == k), arrival)).alias(k) for k in SOURCE_KINDS])
    rows = F.array(*[
        F.struct(F.lit(name).alias("field"), *[F.col(k)[i].alias(f"{k}_value") for k in SOURCE_KINDS])
        for i, name in enumerate(COMPARED_FIELDS)])
    different = F.size(F.array_distinct(F.array_compact(F.array(*[f"{k}_value" for k in SOURCE_KINDS]))))
    return last.select("nct_id", F.inline(rows)).where(different > 1)


def _comparable(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, f"[{WS_CLASS}]+", " "))


def duplicate_studies(studies: DataFrame, study_sponsors: DataFrame, sponsors: DataFrame) -> DataFrame:
    """For each study the smallest id among those with its title, lead sponsor and dates, and how many they are.

    Case and white space make no difference.  A study without a lead sponsor or start date is compared with none.
    """
    leads = study_sponsors.where("role = 'LEAD'").join(sponsors, "sponsor_id").groupBy("nct_id").agg(
        F.min(_comparable(F.col("name"))).alias("sponsor"))
    joined = studies.join(leads, "nct_id", "left")
    alone = F.col("sponsor").isNull() | F.col("start_date").isNull()
    # A study that is compared with none carries its own id in the key, which also keeps such studies apart in the join.
    keyed = joined.select("nct_id", F.struct(
        _comparable(F.col("brief_title")).alias("title"), "sponsor", "start_date", "completion_date",
        F.when(alone, F.col("nct_id")).alias("own")).alias("identity"))
    groups = keyed.groupBy("identity").agg(F.min("nct_id").alias("original_id"), F.count("*").alias("copies"))
    return keyed.join(groups, "identity").select("nct_id", "original_id", "copies")


def implausible_values(studies: DataFrame, runs: DataFrame, latest_request: Column) -> DataFrame:
    """Stored studies whose values are valid one by one but not believable together, one row for each rule broken.

    ``runs`` gives the requested_at of each run_id.  Recruiting studies are measured against ``latest_request``.
    """
    counted = studies.where("enrollment is not null").groupBy("study_type", "enrollment").count()
    medians = counted.groupBy("study_type").agg(F.percentile("enrollment", F.lit(0.5), F.col("count")).alias("median")).select(
        F.col("study_type").alias("type"), "median")
    joined = studies.join(medians, F.col("study_type").eqNullSafe(F.col("type")), "left").join(
        runs.select(F.col("run_id").alias("last_updated_run"), "requested_at"), "last_updated_run", "left")
    status = F.col("overall_status")
    rules = {
        "completed_without_date": ((status == "COMPLETED") & F.col("completion_date").isNull(), F.lit(None)),
        "terminated_without_reason": ((status == "TERMINATED") & F.col("why_stopped").isNull(), F.lit(None)),
        "enrollment_outlier": (F.col("enrollment") > OUTLIER_FACTOR * F.col("median"), F.col("enrollment")),
        "recruiting_not_updated": (
            (status == "RECRUITING") & (F.col("requested_at") < latest_request - F.expr(f"interval {UPDATE_DAYS} days")),
            F.date_format("requested_at", "yyyy-MM-dd")),
    }
    findings = F.array_compact(F.array(*[
        F.when(broken, F.struct(F.lit(rule).alias("rule"), value.cast("string").alias("value")))
        for rule, (broken, value) in rules.items()]))
    return joined.select("nct_id", F.inline(findings))
