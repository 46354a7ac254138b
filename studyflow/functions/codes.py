"""Code cleaners: study ids, phases, sex and yes/no flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from studyflow.functions.text import bind, clean_text, strip_text

NCT_ID_PATTERN = r"^NCT[0-9]{8}$"

# Phase tokens that mean "not applicable".
PHASE_NA_TOKENS = ("", "N/A", "NA", "NOTAPPLICABLE", "NONE")

SEX_CODES = {"ALL": "ALL", "MALE": "MALE", "FEMALE": "FEMALE", "M": "MALE", "F": "FEMALE"}

TRUE_WORDS = ("TRUE", "YES", "T", "Y", "1", "ACCEPTS HEALTHY VOLUNTEERS")
FALSE_WORDS = ("FALSE", "NO", "F", "N", "0")


def code_text(col: Column) -> Column:
    """Trimmed, upper-cased text, the common first step of code cleaners."""
    return F.upper(clean_text(col))


def id_from_code(t: Column) -> tuple[Column, Column]:
    """``(nct_id, valid)`` of already trimmed, upper-cased id text."""
    valid = F.coalesce(t.rlike(NCT_ID_PATTERN), F.lit(False))
    return F.when(valid, t), valid


def validate_id(col: Column) -> tuple[Column, Column]:
    """Return ``(nct_id, valid)``: trimmed, upper-cased, NCT plus eight ASCII digits."""
    return id_from_code(code_text(col))


def _phase_token(tok: Column) -> Column:
    return (
        F.when(tok.isin(*PHASE_NA_TOKENS), F.lit("NA"))
        .when(tok == "EARLYPHASE1", F.lit("EARLY_PHASE1"))
        .otherwise(tok)
    )


def _squeezed(tok: Column) -> Column:
    return F.regexp_replace(F.upper(strip_text(tok)), "[ _]", "")


def standardize_phase(col: Column, json_lists: bool = True) -> Column:
    """Canonical phase: tokens deduplicated, NA dropped beside a real phase, sorted, '/'-joined.

    ``col`` is the phase as text.  With ``json_lists`` a JSON array text (how a
    list-valued API field reads as a string) gives its elements, a null element
    reading as ``None``; any other text is split on '|'.  Blank text and an
    empty list give null; ``[""]`` gives NA.
    """
    text = col.cast("string")
    split = F.split(clean_text(text), r"\|")
    if json_lists:
        listed = F.when(F.startswith(F.ltrim(text), F.lit("[")), F.from_json(text, "array<string>"))
        tokens = F.coalesce(
            F.transform(listed, lambda x: F.coalesce(x, F.lit("None"))), split
        )
    else:
        tokens = split
    canon = F.array_distinct(F.transform(F.transform(tokens, _squeezed), _phase_token))

    def joined(c: Column) -> Column:
        kept = F.when(F.size(c) > 1, F.array_remove(c, "NA")).otherwise(c)
        return F.when(F.size(kept) > 0, F.array_join(F.array_sort(kept), "/"))

    return bind(canon, joined)


def sex_from_code(t: Column) -> tuple[Column, Column]:
    """``(sex, invalid)`` of already trimmed, upper-cased text."""
    codes = F.create_map(*[x for k, v in SEX_CODES.items() for x in (F.lit(k), F.lit(v))])
    mapped = F.try_element_at(codes, t)
    return mapped, t.isNotNull() & mapped.isNull()


def parse_sex(col: Column) -> tuple[Column, Column]:
    """Return ``(sex, invalid)``: ALL, MALE or FEMALE; M and F are accepted."""
    return sex_from_code(code_text(col))


def bool_from_code(t: Column) -> Column:
    """Boolean of already trimmed, upper-cased yes/no text."""
    return F.when(t.isin(*TRUE_WORDS), F.lit(True)).when(t.isin(*FALSE_WORDS), F.lit(False))


def parse_bool(col: Column) -> Column:
    """Yes/no wording to a boolean; unknown wording, empty and null give null."""
    return bool_from_code(code_text(col))


def json_truth(value: Column) -> Column:
    """Whether a JSON value (variant) says anything: false if absent, null, false, 0, "", [] or {}.

    The wording of text is not read, so the text ``false`` is true.
    """
    kind, text = F.schema_of_variant(value), value.cast("string")
    return (
        F.when(value.isNull() | (kind == "VOID"), False)
        .when(kind == "STRING", text != "")
        .when(kind == "BOOLEAN", text == "true")
        .when(kind.startswith("ARRAY") | kind.startswith("OBJECT"), ~text.isin("[]", "{}"))
        .otherwise(F.coalesce(text.try_cast("double") != 0, F.lit(False)))
    )
