"""Text cleaners: trimming, casing, list splitting and enum codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts: ASCII tab to carriage return,
# the separators U+001C to U+001F, space, U+0085, no-break space, U+1680,
# U+2000 to U+200A, line and paragraph separators, U+202F, U+205F and U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regex character class body.  In ranges, as each part costs a test for every character read.
WS_CLASS = r"\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Text of plain letters and other ASCII characters whose casing is right already.
_TITLE_CASED = r"^[ -@\[-`{-~]*+(?:[A-Z][a-z]*+[ -@\[-`{-~]++)*+(?:[A-Z][a-z]*+)?+\z"


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once.

    Column expressions are trees: an expression used three times is computed
    three times, and inside higher-order functions Spark does not share it.
    Passing it through a one-element ``transform`` names it once.
    """
    return F.get(F.transform(F.array(value), body), 0)


def apart(value: Column) -> Column:
    """``value`` itself, as an expression that keeps its projection out of the code shared with its neighbours.

    Spark turns neighbouring projections into one method, and the JVM compiles no method of more than 8 KB but
    interprets it, at half the speed or less.  A projection with a lambda is left out and gets small methods.
    """
    return bind(value, lambda x: x)


def strip_text(col: Column) -> Column:
    """Remove leading and trailing white space; an all-space value gives ''."""
    return F.btrim(col.cast("string"), F.lit(WHITESPACE))


def clean_text(col: Column) -> Column:
    """Strip white space at both ends; empty text and null give null."""
    return F.nullif(strip_text(col), F.lit(""))


def title_case(col: Column) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    Any non-letter (digit, apostrophe, hyphen, space...) ends a run, so
    ``crohn's`` gives ``Crohn'S`` and ``h1n1`` gives ``H1N1``.  The text is
    cut into alternating letter and non-letter tokens, each token is
    capitalised with ``initcap`` (tokens hold no spaces, so initcap only
    touches their first character) and the tokens are joined again.
    Text that is cased like that already, or has only plain letters and spaces, needs no cutting.
    """
    tokens = F.regexp_extract_all(col, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    joined = F.array_join(F.transform(tokens, lambda t: F.initcap(t)), "")
    return F.when(col.rlike(_TITLE_CASED), col).when(col.rlike("^[A-Za-z ]*+\\z"), F.initcap(col)).otherwise(joined)


def clean_entries(entries: Column) -> Column:
    """The trimmed, non-empty texts of an array."""
    return F.filter(F.transform(entries, strip_text), lambda x: x != "")


def split_list(col: Column) -> Column:
    """Split a pipe-packed cell into trimmed, non-empty entries; null gives []."""
    return F.coalesce(clean_entries(F.split(col, r"\|")), F.array().cast("array<string>"))


def standardize_enum(col: Column) -> Column:
    """Upper-case; runs of white space, '-', ',' or '/' become one '_'; edge '_' go.

    A lone separator gives the empty string, not null.
    """
    text = F.upper(clean_text(col))
    joined = F.regexp_replace(text, "[" + WS_CLASS + ",/-]+", "_")
    return F.btrim(joined, F.lit("_"))
