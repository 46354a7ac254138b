"""Numeric cleaners: participant counts, age limits and JSON number text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from studyflow.functions.text import WS_CLASS, clean_text

INT_MAX = 2147483647

# Decimal floating-point text: sign, digits (single underscores between
# digits allowed), optional fraction, optional exponent.  The repeats are
# possessive, so a number of any length is matched in a loop.
_DIGITS = r"[0-9]++(?:_[0-9]++)*+"
_FLOAT = (
    r"^[+-]?(?:" + _DIGITS + r"(?:\.(?:" + _DIGITS + r")?+)?+|\." + _DIGITS + r")"
    r"(?:[eE][+-]?" + _DIGITS + r")?+$"
)

# Age units and how many of each make one year.
AGE_UNITS = {"YEAR": 1, "MONTH": 12, "WEEK": 52, "DAY": 365, "HOUR": 8760, "MINUTE": 525600}
_AGE = r"^([0-9]+(?:\.[0-9]+)?)[" + WS_CLASS + r"]*(YEAR|MONTH|WEEK|DAY|HOUR|MINUTE)"
_AGE_NULLS = ("N/A", "NA", "NONE")

# The exponents that Double.toString writes: from 7 up and from -4 down.
_JAVA_SCI = r"^(-?)([0-9])\.([0-9]+)E([7-9]|[1-9][0-9]+|-[4-9]|-[1-9][0-9]+)$"


def shortest_float_text(value: Column) -> Column:
    """Shortest ``d.ddde+XX`` spelling of a double that reads back as the same double."""
    spellings = F.transform(
        F.sequence(F.lit(0), F.lit(16)),
        lambda p: F.printf(F.concat(F.lit("%."), p.cast("string"), F.lit("e")), value),
    )
    return F.get(F.filter(spellings, lambda c: c.cast("double") == value), 0)


def _python_float_style(shortest: Column) -> Column:
    magnitude = F.abs(shortest.cast("double"))
    positional = F.regexp_replace(
        F.regexp_replace(shortest.try_cast("decimal(38,20)").cast("string"), "0+$", ""), "[.]$", ".0"
    )
    scientific = F.regexp_replace(shortest, "e([+-])0([0-9])$", "e$1$2")
    scientific = F.regexp_replace(scientific, "e([+-])([0-9])$", "e$10$2")
    return F.when((magnitude >= 1e-4) & (magnitude < 1e16), positional).otherwise(scientific)


def float_text(value: Column) -> Column:
    """A double in the shortest spelling that reads back as the same one: ``150.0``, ``1e+16``."""
    return F.get(F.transform(F.array(shortest_float_text(value)), _python_float_style), 0)


def json_number_text(col: Column, value: Column) -> Column:
    """Rewrite a JSON number that Spark printed in Java style the way it is written.

    ``col`` is the leaf read as a string and ``value`` the same leaf as a variant, which tells a number from a
    text that looks like one; it is only worked out where the text does.

    Spark's JSON reader re-prints floating-point leaves with Java's
    ``Double.toString`` (``1.0E12``), which is neither the producers' form nor
    always the shortest one.  Producers write the shortest round-trip digits,
    positional from 1e-4 up to 1e16 (``1000000000000.0``) and ``1e+16`` style
    outside.  Texts pass through unchanged.  The rewrite binds its
    intermediate values in lambdas, so each is computed once per value.
    """
    rewritten = float_text(col.try_cast("double"))
    return F.when(col.rlike(_JAVA_SCI), F.when(F.schema_of_variant(value) == "STRING", col).otherwise(rewritten)).otherwise(col)


def enrollment_from_text(t: Column) -> tuple[Column, Column]:
    """``(value, invalid)`` of already trimmed count text (see :func:`parse_enrollment`)."""
    whole = F.when(t.rlike(_FLOAT), F.regexp_replace(t, "_", "")).try_cast("double").try_cast("bigint")
    value = F.when(whole.between(0, INT_MAX), whole.cast("int"))
    return value, t.isNotNull() & value.isNull()


def parse_enrollment(col: Column) -> tuple[Column, Column]:
    """Return ``(value, invalid)``: the count truncated toward zero.

    Empty or null text gives null and is not invalid.  Text that is not a
    decimal number, or whose truncated value is negative or above the int
    range, is invalid with a null value.  ``-0.5`` truncates to a valid 0.
    """
    return enrollment_from_text(clean_text(col))


def age_text(col: Column) -> Column:
    """Trimmed, upper-cased age text."""
    return F.upper(clean_text(col))


def age_from_text(u: Column) -> tuple[Column, Column]:
    """``(years, invalid)`` of already trimmed, upper-cased age text (see :func:`parse_age`)."""
    divisors = F.create_map(*[x for k, v in AGE_UNITS.items() for x in (F.lit(k), F.lit(float(v)))])
    years = F.bround(
        F.regexp_extract(u, _AGE, 1).cast("double")
        / F.try_element_at(divisors, F.regexp_extract(u, _AGE, 2)),
        2,
    )
    value = F.when(u.rlike(_AGE) & (years < 1000), years.cast("decimal(5,2)"))
    blank = u.isNull() | u.isin(*_AGE_NULLS)
    return value, ~blank & value.isNull()


def parse_age(col: Column) -> tuple[Column, Column]:
    """Return ``(years, invalid)`` for an age limit such as ``18 Years``.

    The upper-cased text must start with a number and a unit; anything may
    follow.  Years are rounded to two decimals as decimal(5,2).  Empty, N/A,
    NA and NONE give null without being invalid; 1000 years or more is invalid.
    """
    return age_from_text(age_text(col))
