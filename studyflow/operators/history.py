"""Audit trail of the registry: what changed between a study's delivered versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRACKED_FIELDS = (
    "brief_title", "official_title", "study_type", "overall_status", "phase", "enrollment", "enrollment_type",
    "start_date", "primary_completion_date", "completion_date", "why_stopped", "has_results",
)


def field_changes(transformed: DataFrame) -> DataFrame:
    """One row per accepted version and field whose value differs from the study's version before it.

    ``transformed`` has run_id, seq, requested_at, accepted, nct_id and study.  Values are compared and
    returned as text; two nulls are equal.  Versions are compared within one day at a time, each day
    starting from the last version of the study's day before, so a study that holds a large part of all
    rows is spread over as many tasks as it has days.
    """
    order = F.struct("requested_at", "run_id", "seq")
    versions = transformed.where("accepted").select(
        "nct_id", F.to_date("requested_at").alias("day"), order.alias("arrival"),
        F.array(*[F.col("study")[name].cast("string") for name in TRACKED_FIELDS]).alias("fields"))
    last_of_day = versions.groupBy("nct_id", "day").agg(F.max("arrival").alias("arrival"))
    next_day = F.lead("day").over(Window.partitionBy("nct_id").orderBy("day"))
    carried = last_of_day.withColumn("next_day", next_day).where(F.col("next_day").isNotNull())
    carried = versions.join(carried, ["nct_id", "day", "arrival"]).select(
        "nct_id", F.col("next_day").alias("day"), "arrival", "fields", F.lit(True).alias("carried"))
    within_day = Window.partitionBy("nct_id", "day").orderBy("arrival")
    compared = (
        versions.withColumn("carried", F.lit(False)).unionByName(carried)
        .withColumn("before", F.lag("fields").over(within_day))
        .where(~F.col("carried") & F.col("before").isNotNull())
    )
    pairs = F.array(*[
        F.struct(F.lit(name).alias("field"), F.col("before")[i].alias("old_value"), F.col("fields")[i].alias("new_value"))
        for i, name in enumerate(TRACKED_FIELDS)
    ])
    return compared.select("nct_id", "arrival.run_id", "arrival.seq", F.inline(pairs)).where(
        ~F.col("old_value").eqNullSafe(F.col("new_value")))
