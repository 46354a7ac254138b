"""Column-level cleaners: each takes and returns pyspark Columns (JVM-side only)."""

from studyflow.functions.text import (
    WHITESPACE,
    clean_text,
    split_list,
    standardize_enum,
    strip_text,
    title_case,
)
from studyflow.functions.dates import parse_date, partial_date
from studyflow.functions.numbers import json_number_text, parse_age, parse_enrollment
from studyflow.functions.codes import json_truth, parse_bool, parse_sex, standardize_phase, validate_id

__all__ = [
    "WHITESPACE",
    "clean_text",
    "split_list",
    "standardize_enum",
    "strip_text",
    "title_case",
    "parse_date",
    "partial_date",
    "json_number_text",
    "parse_age",
    "parse_enrollment",
    "json_truth",
    "parse_bool",
    "parse_sex",
    "standardize_phase",
    "validate_id",
]
