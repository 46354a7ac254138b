"""The six warehouse reports, competing trials, the dry-run validation summary and issue monitoring.

Reports group by the stored value and label afterwards, so a null group and
a stored ``UNKNOWN`` are two rows with the same label.  Shares and means are
computed in decimal and rounded half away from zero; the median is rounded
half to even.  Every aggregation is partial before its shuffle, and names
are attached after aggregating, so hot conditions and countries cost no more
than cold ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"
STOPPED_EARLY = ("TERMINATED", "WITHDRAWN", "SUSPENDED")
DEFAULT_TOP = 10


def _pct(part: Column, whole: Column, scale: int = 1) -> Column:
    ratio = part.cast("decimal(38,0)") * F.lit(100) / whole.cast("decimal(38,0)")
    return F.round(ratio, scale).cast("double")


def _ratio(part: Column, whole: Column, scale: int) -> Column:
    return F.round(part.cast("decimal(38,0)") / whole.cast("decimal(38,0)"), scale).cast("double")


def _study_total(studies: DataFrame) -> DataFrame:
    return studies.agg(F.count(F.lit(1)).alias("_total"))


def type_phase(studies: DataFrame) -> DataFrame:
    """Studies per study type and phase, with the share of all studies."""
    groups = studies.groupBy("study_type", "phase").agg(F.count(F.lit(1)).alias("trials"))
    return groups.crossJoin(F.broadcast(_study_total(studies))).select(
        "study_type", "phase", "trials", _pct(F.col("trials"), F.col("_total")).alias("pct")
    ).orderBy(F.desc("trials"), F.asc_nulls_first("study_type"), F.asc_nulls_first("phase")).select(
        F.coalesce("study_type", F.lit(UNKNOWN)).alias("study_type"),
        F.coalesce("phase", F.lit(UNKNOWN)).alias("phase"),
        "trials",
        "pct",
    )


def top_conditions(studies: DataFrame, study_conditions: DataFrame, conditions: DataFrame,
                   top: int = DEFAULT_TOP) -> DataFrame:
    """The most common conditions by linked studies, share of all studies."""
    per_id = study_conditions.groupBy("condition_id").agg(F.count(F.lit(1)).alias("studies"))
    named = per_id.join(conditions, "condition_id").crossJoin(F.broadcast(_study_total(studies)))
    return (
        named.select(
            F.col("name").alias("condition"),
            "studies",
            _pct(F.col("studies"), F.col("_total")).alias("pct_of_studies"),
        )
        .orderBy(F.desc("studies"), F.asc("condition"))
        .limit(top)
    )


def completion(studies: DataFrame, interventions: DataFrame, min_studies: int = 5) -> DataFrame:
    """Per intervention type: studies, completed, stopped early and completion rate."""
    typed = interventions.select("nct_id", "intervention_type").distinct()
    joined = typed.join(studies.select("nct_id", "overall_status"), "nct_id")
    status = F.col("overall_status")
    groups = joined.groupBy("intervention_type").agg(
        F.count(F.lit(1)).alias("studies"),
        F.count_if(status == "COMPLETED").alias("completed"),
        F.count_if(status.isin(*STOPPED_EARLY)).alias("stopped_early"),
    ).where(F.col("studies") >= min_studies)
    return (
        groups.select(
            "intervention_type", "studies", "completed", "stopped_early",
            _pct(F.col("completed"), F.col("studies")).alias("completion_rate_pct"),
        )
        .orderBy(F.desc("completion_rate_pct"), F.asc_nulls_first("intervention_type"))
        .select(
            F.coalesce("intervention_type", F.lit(UNKNOWN)).alias("intervention_type"),
            F.col("studies").cast("bigint"),
            F.col("completed").cast("bigint"),
            F.col("stopped_early").cast("bigint"),
            "completion_rate_pct",
        )
    )


def geography(study_locations: DataFrame, countries: DataFrame, top: int = DEFAULT_TOP) -> DataFrame:
    """Countries with the most studies, with site counts and sites per study."""
    per_study = (
        study_locations.where(F.col("country_id").isNotNull())
        .groupBy("country_id", "nct_id")
        .agg(F.count(F.lit(1)).alias("sites"))
    )
    per_country = per_study.groupBy("country_id").agg(
        F.count(F.lit(1)).alias("studies"), F.sum("sites").alias("sites")
    )
    named = per_country.join(countries, "country_id")
    return (
        named.select(
            F.col("name").alias("country"),
            "studies",
            F.col("sites").cast("bigint").alias("sites"),
            _ratio(F.col("sites"), F.col("studies"), 1).alias("sites_per_study"),
        )
        .orderBy(F.desc("studies"), F.asc("country"))
        .limit(top)
    )


def timeline(studies: DataFrame) -> DataFrame:
    """Per phase: studies, known durations, mean and median days, start range."""
    d = F.col("duration_days")
    groups = studies.groupBy("phase").agg(
        F.count(F.lit(1)).alias("trials"),
        F.count(d).alias("with_known_duration"),
        F.round(F.avg(d.cast("decimal(20,0)")), 0).cast("double").alias("avg_days"),
        F.bround(F.percentile(d, F.lit(0.5)), 0).cast("double").alias("median_days"),
        F.min("start_date").alias("earliest_start"),
        F.max("start_date").alias("latest_start"),
    )
    return groups.orderBy(F.desc("trials"), F.asc_nulls_first("phase")).select(
        F.coalesce("phase", F.lit(UNKNOWN)).alias("phase"),
        "trials", "with_known_duration", "avg_days", "median_days", "earliest_start", "latest_start",
    )


def enrollment(studies: DataFrame) -> DataFrame:
    """Per overall status: studies, total, mean and largest enrollment."""
    e = F.col("enrollment")
    groups = studies.groupBy("overall_status").agg(
        F.count(F.lit(1)).alias("trials"),
        F.sum(e).cast("bigint").alias("total_participants"),
        F.round(F.avg(e.cast("decimal(20,0)")), 0).cast("double").alias("avg_per_trial"),
        F.max(e).alias("largest_trial"),
    )
    return groups.orderBy(F.desc("trials"), F.asc_nulls_first("overall_status")).select(
        F.coalesce("overall_status", F.lit(UNKNOWN)).alias("status"),
        "trials", "total_participants", "avg_per_trial", "largest_trial",
    )


def validation_summary(transformed: DataFrame) -> DataFrame:
    """Valid and rejected totals plus a histogram of ``field: issue_type``; writes nothing.

    One pass: every staged row contributes a ``total`` tag and one ``issue``
    tag per issue, and a single aggregation counts the tags.
    """
    spark = transformed.sparkSession
    total = F.struct(
        F.lit("total").alias("kind"),
        F.when(F.col("accepted"), F.lit("valid")).otherwise(F.lit("rejected")).alias("name"),
    )
    issue_tags = F.transform(
        "issues",
        lambda i: F.struct(F.lit("issue").alias("kind"),
                           F.concat_ws(": ", i["field_name"], i["issue_type"]).alias("name")),
    )
    tags = transformed.select(F.explode(F.concat(F.array(total), issue_tags)).alias("t")).select("t.*")
    zero = spark.createDataFrame([("total", "valid"), ("total", "rejected")], "kind string, name string")
    counted = tags.groupBy("kind", "name").agg(F.count(F.lit(1)).alias("count")).unionByName(
        zero.withColumn("count", F.lit(0).cast("bigint")))
    summed = counted.groupBy("kind", "name").agg(F.sum("count").cast("bigint").alias("count"))
    return summed.orderBy(
        F.when(F.col("kind") == "total", 0).otherwise(1),
        F.when(F.col("name") == "valid", 0).otherwise(1),
        F.desc("count"),
        F.asc("name"),
    )


def issue_counts_by_run(issue_log: DataFrame) -> DataFrame:
    """Issues and distinct studies per run, field, issue type and action."""
    keys = ["run_id", "field_name", "issue_type", "action"]
    per_study = issue_log.groupBy(*keys, "nct_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_study.groupBy(*keys).agg(
        F.sum("_n").cast("bigint").alias("issues"),
        F.count("nct_id").cast("bigint").alias("studies"),
    )


def run_quality(ledger: DataFrame, transformed: DataFrame) -> DataFrame:
    """Per ingest run: staged, accepted and rejected records, issues and rejection rate.

    Runs are listed in run order; failed runs and runs that staged nothing
    appear with zero counts.
    """
    per_run = transformed.groupBy("run_id").agg(
        F.count_if("accepted").alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        F.sum(F.size("issues")).alias("issues"),
        F.count_distinct(F.when(F.col("accepted"), F.col("nct_id"))).alias("studies"),
    )
    joined = ledger.join(per_run, "run_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.orderBy("requested_at", "run_id").select(
        "run_id",
        "source_type",
        "status",
        F.col("records_extracted").cast("bigint").alias("staged"),
        F.coalesce(F.col("accepted"), zero).cast("bigint").alias("accepted"),
        F.coalesce(F.col("rejected"), zero).cast("bigint").alias("rejected"),
        F.coalesce(F.col("issues"), zero).cast("bigint").alias("issues"),
        F.coalesce(F.col("studies"), zero).cast("bigint").alias("studies"),
        F.when(F.col("records_extracted") > 0,
               _pct(F.coalesce(F.col("rejected"), zero), F.col("records_extracted"), 2)).alias("rejected_pct"),
    )


def source_overlap(transformed: DataFrame) -> DataFrame:
    """Studies by the combination of source kinds (api, csv, sql) that delivered accepted versions."""
    kind = F.split(F.col("source"), ":").getItem(0)
    per_study = (
        transformed.where("accepted")
        .select("nct_id", kind.alias("kind"))
        .distinct()
        .groupBy("nct_id")
        .agg(F.array_join(F.array_sort(F.collect_set("kind")), "+").alias("sources"))
    )
    return per_study.groupBy("sources").agg(F.count(F.lit(1)).alias("studies")).orderBy(
        F.desc("studies"), F.asc("sources"))


def competing_trials(studies: DataFrame, eligibility: DataFrame, study_conditions: DataFrame, conditions: DataFrame,
                     study_locations: DataFrame, countries: DataFrame) -> DataFrame:
    """For each recruiting study, condition and country, how many other recruiting studies could enroll the same people.

    Two studies compete unless one takes only men and the other only women, or their age ranges don't meet.  Without
    eligibility data a study takes everyone.  Studies are first counted by the kind of people that they seek, and only
    kinds are compared with each other: a condition has as many of them as sexes and age limits in use, however many
    studies it has.
    """
    place, kind = ["condition_id", "country_id"], ["sex", "youngest", "oldest"]
    people = studies.where("overall_status = 'RECRUITING'").select("nct_id").join(eligibility, "nct_id", "left").select(
        "nct_id", F.coalesce("sex", F.lit("ALL")).alias("sex"), F.coalesce("min_age_years", F.lit(0)).alias("youngest"),
        # No stored age can be above this one.
        F.coalesce("max_age_years", F.lit("999.99").cast("decimal(5,2)")).alias("oldest"))
    sites = study_locations.where("country_id is not null").select("nct_id", "country_id").distinct()
    sought = people.join(study_conditions.select("nct_id", "condition_id").distinct(), "nct_id").join(sites, "nct_id")

    kinds = sought.groupBy(*place, *kind).agg(F.count("*").alias("trials"))
    others = kinds.select(*place, *[F.col(c).alias(f"other_{c}") for c in [*kind, "trials"]])
    same_people = (
        ((F.col("sex") == F.col("other_sex")) | (F.col("sex") == "ALL") | (F.col("other_sex") == "ALL"))
        & (F.col("youngest") <= F.col("other_oldest")) & (F.col("other_youngest") <= F.col("oldest")))
    # A study meets its own kind too, unless its age limits are the wrong way round.
    itself = F.when(F.col("youngest") <= F.col("oldest"), 1).otherwise(0)
    rivals = kinds.join(others, place).groupBy(*place, *kind).agg(
        (F.sum(F.when(same_people, F.col("other_trials")).otherwise(0)) - itself).alias("competitors"))
    return (
        sought.join(rivals, [*place, *kind])
        .join(conditions.select("condition_id", F.col("name").alias("condition")), "condition_id")
        .join(countries.select("country_id", F.col("name").alias("country")), "country_id")
        .select("nct_id", "condition", "country", "competitors"))
