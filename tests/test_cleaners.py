"""Column cleaners: expected values, and generated input against Python's own semantics."""

import datetime as dt
import json
import time
from decimal import Decimal

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from studyflow.functions import (
    clean_text,
    json_number_text,
    json_truth,
    parse_age,
    parse_bool,
    parse_date,
    parse_enrollment,
    parse_sex,
    partial_date,
    split_list,
    standardize_enum,
    standardize_phase,
    title_case,
    validate_id,
)
from studyflow.operators.transform import FLAT_AGE_PATTERN
from studyflow.sources.partner_db import requested_batch


def run(spark, values, *cols):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, raw string")
    rows = df.select("i", *[c(F.col("raw")).alias(f"c{k}") for k, c in enumerate(cols)]).orderBy("i").collect()
    return [tuple(r[1:]) if len(cols) > 1 else r[1] for r in rows]


def pair(fn, k):
    return lambda c: fn(c)[k]


def both(fn):
    return pair(fn, 0), pair(fn, 1)


D, N = dt.date, Decimal
EXAMPLES = {
    "ids": (both(validate_id), {"\tnct90000031": ("NCT90000031", True), "NCT9000003": (None, False), "XNCT90000031": (None, False)}),
    "dates": (both(parse_date), {
        "2031-07-09": (D(2031, 7, 9), False), "July 9, 2031": (D(2031, 7, 9), False), "july 2031": (D(2031, 7, 1), False),
        "2031": (D(2031, 1, 1), False), "2031-02-29": (None, True), "9.7.2031": (None, True), " ": (None, False)}),
    "counts": (both(parse_enrollment), {
        "77.9": (77, False), "-0.2": (0, False), "-8": (None, True), "3000000000": (None, True), "7 people": (None, True)}),
    "ages": (both(parse_age), {
        "9 Months": (N("0.75"), False), "26 weeks": (N("0.50"), False), "NONE": (None, False), "adult": (None, True)}),
    "sexes": (both(parse_sex), {"f": ("FEMALE", False), "ALL": ("ALL", False), "any": (None, True)}),
    "partial dates": ((partial_date,), {"May 2032": True, "2032-05": True, "May 4, 2032": False}),
    "phases": ((standardize_phase,), {"Phase 4|Phase 3": "PHASE3/PHASE4", '["NA", "PHASE4"]': "PHASE4", "Not Applicable": "NA"}),
    "codes": ((standardize_enum,), {"No longer available": "NO_LONGER_AVAILABLE", "Suspended, by sponsor": "SUSPENDED_BY_SPONSOR"}),
    "flags": ((parse_bool,), {"NO": False, "1": True, "perhaps": None}),
    "lists": ((split_list,), {"left |  | right": ["left", "right"], "one, two": ["one, two"]}),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_examples(spark, name):
    cleaners, examples = EXAMPLES[name]
    assert run(spark, list(examples), *cleaners) == list(examples.values())


TEXT = st.text(alphabet=st.sampled_from(list("abcXYZ '-1/é\t\n\xa0") + [" ", "\x1f"]), max_size=12)


@settings(max_examples=15, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_clean_text_matches_python_strip(spark, values):
    got = run(spark, values, clean_text)
    assert got == [v.strip() or None for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_title_case_matches_python_title(spark, values):
    got = run(spark, values, title_case)
    assert got == [v.title() for v in values]


COUNT_SPELLINGS = [
    lambda n: f"{n}", lambda n: f" {n}.0 ", lambda n: f"{n}.75", lambda n: f"+{n}", lambda n: f"{n}e0", lambda n: f"{n}00E-2",
    lambda n: f"{n:_}", lambda n: f"{n}.", lambda n: "0" * 50 + f"{n}",
]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2**31 - 1), st.sampled_from(COUNT_SPELLINGS)), min_size=1, max_size=30))
def test_counts_are_read_in_every_spelling(spark, values):
    assert run(spark, [spell(n) for n, spell in values], *both(parse_enrollment)) == [(n, False) for n, _ in values]


def test_other_text_is_no_count(spark):
    values = ["-1", "2147483648", "1e99", "1__0", "_1", "1_", "1 0", "1,200", "e5", ".", "inf", "0x10", "five"]
    assert run(spark, values, *both(parse_enrollment)) == [(None, True)] * len(values)


DATE_SPELLINGS = [
    (lambda d: f"{d:%Y-%m-%d}", {}), (lambda d: f"{d.year:04}-{d.month}-{d.day}", {}), (lambda d: f"{d:%B} {d.day}, {d.year:04}", {}),
    (lambda d: f"  {d:%B}  {d.day}, {d.year:04}".upper(), {}), (lambda d: f"{d:%Y-%m}", {"day": 1}),
    (lambda d: f"{d:%B} {d.year:04}".lower(), {"day": 1}), (lambda d: f"{d.year:04}", {"day": 1, "month": 1}),
]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.dates(dt.date(1000, 1, 1)), st.sampled_from(DATE_SPELLINGS)), min_size=1, max_size=30))
def test_dates_are_read_in_every_spelling(spark, values):
    assert run(spark, [spell(d) for d, (spell, _) in values], *both(parse_date)) == [(d.replace(**first), False) for d, (_, first) in values]


def test_other_text_is_no_date(spark):
    values = ["2031-13-01", "2031-00-10", "Jan 5, 2031", "5 January 2031", "January 32, 2031", "2031/01/05", "0000", "20310105", "soon"]
    assert run(spark, values, *both(parse_date)) == [(None, True)] * len(values)


def test_a_value_of_any_length_is_cleaned_in_seconds(spark):
    # Made up to be as hard as possible to match.
    values = ["7" * 10**6, "7_" * 10**6, "1." + "7" * 10**6, "7" * 10**6 + "x", " " * 10**6 + "x" + " " * 10**6, "9-" * 10**6, "A b," * 10**5]
    started = time.monotonic()
    cleaners = [clean_text, standardize_enum, title_case, standardize_phase, partial_date, validate_id, parse_age, parse_date, parse_enrollment]
    single = [c if c in cleaners[:5] else pair(c, 0) for c in cleaners]
    got = run(spark, values, *single, lambda c: F.size(F.regexp_extract_all(c, F.lit(FLAT_AGE_PATTERN), 0)), requested_batch)
    assert [row[-3] for row in got] == [None, None, 1, None, None, None, None]
    assert time.monotonic() - started < 60


@settings(max_examples=10, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, width=64)
                .filter(lambda x: x != int(x) or abs(x) >= 1e7 or abs(x) < 1e-3), min_size=1, max_size=20))
def test_json_number_text_matches_json_spelling(spark, values):
    docs = [json.dumps({"n": v}) for v in values] + ['{"n": "2.5E12"}']  # a text stays as it is
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "i int, doc string")
    leaf = F.from_json("doc", "n string")["n"]
    got = [r[0] for r in df.orderBy("i").select(json_number_text(leaf, F.variant_get(F.parse_json("doc"), "$.n", "variant"))).collect()]
    assert got == [json.dumps(v) for v in values] + ["2.5E12"]


def test_json_values_are_true_if_they_say_anything(spark):
    expected = {
        "true": True, "false": False, "null": False, "0": False, "0.0": False, "-2": True, "1e400": True, '""': False, '" "': True,
        '"false"': True, '"0"': True, "[]": False, "[0]": True, "{}": False, '{"a": null}': True,
    }
    rows = spark.createDataFrame([(f'{{"flag": {v}}}', w) for v, w in expected.items()] + [("{}", False)], "record string, wanted boolean")
    flag = F.from_json("record", "flag variant")["flag"]
    wrong = rows.withColumn("flag", flag).withColumn("found", json_truth(F.col("flag"))).where("not (found <=> wanted)")
    assert [r.record for r in wrong.select("record").collect()] == []
