"""Adverse events of studies, from the results sections of landed pages."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.functions import clean_text, parse_enrollment
from studyflow.operators.staging import first_landed_pages
from studyflow.operators.transform import raw_records
from studyflow.operators.warehouse import Warehouse, replace_children
from studyflow.sources.api_pages import parsed_pages, unreadable_pages
from studyflow.workspace import remove_own_folder

TABLE = "adverse_events"
TABLE_SCHEMA = (
    "nct_id string, event_term string, is_serious boolean, organ_system string, subjects_affected bigint, "
    "subjects_at_risk bigint"
)

_EVENTS = "array<struct<term string, organSystem string, stats array<struct<numAffected string, numAtRisk string>>>>"
_RESULTS = f"resultsSection struct<adverseEventsModule struct<seriousEvents {_EVENTS}, otherEvents {_EVENTS}>>"


def latest_studies(pages: DataFrame) -> DataFrame:
    """The last valid record of each study (nct_id, payload) in fetches whose pages are all readable.

    The order is that of landing, then page file, then place on the page.
    """
    parsed = parsed_pages(first_landed_pages(pages))
    failed = parsed.where(~F.col("readable")).select("fetch_id").distinct()
    elements = parsed.join(failed, "fetch_id", "left_anti").select(
        "fetched_at", "page_file", F.posexplode("studies").alias("pos", "payload")).withColumn("format", F.lit("api"))
    place = F.when(F.col("accepted"), F.struct("fetched_at", "page_file", "pos"))
    last = raw_records(elements, parse=True).groupBy("nct_id").agg(F.max(place).alias("last")).where(
        F.col("last").isNotNull())
    return elements.join(last.select("nct_id", "last.page_file", "last.pos"), ["page_file", "pos"]).select(
        "nct_id", "payload")


def _listed(events: Column, serious: bool) -> Column:
    present = F.coalesce(events, F.array().cast(_EVENTS))
    return F.transform(present, lambda e: F.struct(F.lit(serious).alias("is_serious"), e.alias("event")))


def event_totals(studies: DataFrame) -> DataFrame:
    """One row per study, event term and seriousness, with subjects added up over all study arms.

    Unreadable and missing counts are skipped; with none left the total is null.
    """
    module = F.from_json("payload", _RESULTS)["resultsSection"]["adverseEventsModule"]
    lists = studies.select("nct_id", module.alias("m"))
    events = lists.select("nct_id", F.posexplode(
        F.concat(_listed(F.col("m.seriousEvents"), True), _listed(F.col("m.otherEvents"), False))).alias("pos", "e"))
    arms = events.select(
        "nct_id", "pos", "e.is_serious", clean_text(F.col("e.event.term")).alias("event_term"),
        clean_text(F.col("e.event.organSystem")).alias("organ_system"), F.explode_outer("e.event.stats").alias("arm"),
    ).where(F.col("event_term").isNotNull())
    return arms.groupBy("nct_id", "event_term", "is_serious").agg(
        F.min_by("organ_system", "pos").alias("organ_system"),
        F.sum(parse_enrollment(F.col("arm.numAffected"))[0]).alias("subjects_affected"),
        F.sum(parse_enrollment(F.col("arm.numAtRisk"))[0]).alias("subjects_at_risk"))


def stored_events(spark: SparkSession, folder: str) -> DataFrame:
    """The last published adverse-events table in ``folder``; empty before any load."""
    version = Warehouse(folder).current_version(spark)
    if version is None:
        return spark.createDataFrame([], TABLE_SCHEMA)
    return spark.read.schema(TABLE_SCHEMA).parquet(f"{folder}/versions/{version}/{TABLE}")


def load_events(spark: SparkSession, pages: DataFrame, folder: str) -> None:
    """Replace the events of every study on ``pages`` and set unreadable pages aside.

    Other studies keep their events; a study that comes without events loses those it had.
    """
    version = uuid.uuid4().hex
    scratch = f"{folder}/scratch/{version}"
    latest_studies(pages).write.parquet(scratch)
    studies = spark.read.parquet(scratch)
    rows = replace_children(stored_events(spark, folder), event_totals(studies), studies.select("nct_id"))
    rows.write.parquet(f"{folder}/versions/{version}/{TABLE}")
    unreadable = unreadable_pages(pages).select("page_file").join(pages, "page_file")
    unreadable.write.parquet(f"{folder}/quarantine/load={version}")
    Warehouse(folder).publish(spark, version)
    remove_own_folder(spark, scratch)


def event_risk(events: DataFrame, interventions: DataFrame) -> DataFrame:
    """How often each event strikes in studies with an intervention, against studies that report it without.

    Only studies with both events and interventions count, and only events with known numbers of subjects.  Case makes
    no difference in names and terms.  The studies without an intervention are all that report the event less those
    that have it, so no study is paired with another.
    """
    given = interventions.select("nct_id", F.lower("name").alias("intervention")).where("intervention is not null").distinct()
    known = events.where("subjects_affected is not null and subjects_at_risk > 0").join(
        given.select("nct_id").distinct(), "nct_id", "left_semi")
    event = ["event_term", "is_serious"]
    per_study = known.withColumn("event_term", F.lower("event_term")).groupBy("nct_id", *event).agg(
        F.sum("subjects_affected").alias("affected"), F.sum("subjects_at_risk").alias("at_risk"))
    sums = [F.count("*").alias("studies"), F.sum("affected").alias("affected"), F.sum("at_risk").alias("at_risk")]
    everywhere = per_study.groupBy(*event).agg(*sums[1:]).toDF(*event, "all_affected", "all_at_risk")
    compared = per_study.join(given, "nct_id").groupBy("intervention", *event).agg(*sums).join(everywhere, event)
    others_at_risk = F.col("all_at_risk") - F.col("at_risk")
    risks = compared.select(
        "intervention", *event, "studies", "affected", "at_risk", (F.col("affected") / F.col("at_risk")).alias("risk"),
        F.when(others_at_risk > 0, (F.col("all_affected") - F.col("affected")) / others_at_risk).alias("other_risk"))
    return risks.withColumn("risk_ratio", F.when(F.col("other_risk") > 0, F.col("risk") / F.col("other_risk")))
