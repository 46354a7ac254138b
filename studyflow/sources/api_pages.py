"""Landed API page files: ``{"studies": [...], "nextPageToken": "..."}`` bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE_FIELDS = "studies:array<string>,nextPageToken:string"


def page_parsed(body: Column) -> Column:
    """Page struct (studies as JSON texts, nextPageToken); null when the body is not one JSON object.

    Read as a list, a body with text after its object, or with several objects, gives another number of
    elements than one.
    """
    listed = F.from_json(
        F.concat(F.lit("["), body, F.lit("]")), f"array<struct<{PAGE_FIELDS}>>", {"allowSingleQuotes": "false"})
    return F.when(F.size(listed) == 1, listed[0])


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``studies``, ``next_page_token`` and ``readable`` columns (body dropped)."""
    parsed = pages.withColumn("_p", page_parsed(F.col("body")))
    return parsed.select(
        *[c for c in pages.columns if c != "body"],
        F.col("_p.studies").alias("studies"),
        F.col("_p.nextPageToken").alias("next_page_token"),
        F.col("_p").isNotNull().alias("readable"),
    )


def study_elements(pages: DataFrame) -> DataFrame:
    """One row per study element of every readable page: page_file, pos, study, next_page_token.

    No filter, cap or de-duplication applies; retried page files are separate rows.
    """
    parsed = parsed_pages(pages).where("readable")
    return parsed.select(
        "page_file",
        F.posexplode("studies").alias("pos", "study"),
        "next_page_token",
    ).select("page_file", F.col("pos").cast("int"), F.coalesce("study", F.lit("null")).alias("study"), "next_page_token")


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Quarantine: page files whose body is not one JSON object."""
    parsed = parsed_pages(pages)
    return parsed.where(~F.col("readable")).select("page_file", "fetch_id", "page_no", "fetched_at")
