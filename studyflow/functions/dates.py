"""Date parsing for the five spellings found in registry records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from studyflow.functions.text import WS_CLASS, clean_text


# The five accepted spellings, each with the parser pattern that reads it.
# Only the pattern whose shape matches is tried: a failed parse costs an
# exception, so trying the others in turn would be slow.
_FORMS = (
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$", "MMMM d, yyyy"),
    (r"^[0-9]{4}-[0-9]{1,2}$", "yyyy-M"),
    (r"^[A-Za-z]+ [0-9]{4}$", "MMMM yyyy"),
    (r"^[0-9]{4}$", "yyyy"),
)
_YEAR_ZERO = r"^0000|0000$"


def date_text(col: Column) -> Column:
    """Trimmed date text with every run of white space turned into one space."""
    return F.regexp_replace(clean_text(col), "[" + WS_CLASS + "]+", " ")


def date_from_text(t: Column) -> tuple[Column, Column]:
    """``(value, invalid)`` of already normalized date text (see :func:`parse_date`)."""
    parsed = None
    for shape, fmt in _FORMS:
        parsed = (F.when if parsed is None else parsed.when)(t.rlike(shape), F.try_to_date(t, fmt))
    value = F.when(~t.rlike(_YEAR_ZERO), parsed)
    return value, t.isNotNull() & value.isNull()


def parse_date(col: Column) -> tuple[Column, Column]:
    """Return ``(value, invalid)`` for date text.

    Forms, first match wins: YYYY-M-D; Month D, YYYY; YYYY-M; Month YYYY; YYYY
    (full English month names in any case, years 0001 to 9999).  A missing
    month or day is 1.  Empty or null text gives a null value and is not
    invalid; any other text that matches no form is invalid.
    """
    return date_from_text(date_text(col))


def partial_date(col: Column) -> Column:
    """True when trimmed text has no comma and not exactly two hyphens; empty gives false."""
    t = clean_text(col)
    flag = ~t.contains(",") & (F.regexp_count(t, F.lit("-")) != 2)
    return F.coalesce(flag, F.lit(False))
