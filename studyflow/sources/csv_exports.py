"""CSV export files landed as one text cell per file.

Each ``export_files`` row holds a whole file.  Records and fields are cut
with two Java regular expressions that follow RFC 4180 quoting (quoted
fields may hold commas, doubled quotes and line breaks; lines end in LF,
CRLF or CR).  A file is the unit of parallelism: files are bounded in size,
and none is shuffled here; callers spread them over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyflow.functions.text import strip_text

# A quoted section, which may span lines, only opens at the start of a
# field; a quote anywhere else is text.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'

# One record: fields between commas, then a line end.  Possessive quantifiers keep the regex engine
# from backtracking, and long quoted cells are consumed by one
# character-class loop, so cell length does not grow the stack.
RECORD_PATTERN = rf'((?:(?:{_QUOTED})?+[^,\r\n]*+,)*+(?:{_QUOTED})?+[^,\r\n]*+)(?:\r\n|\n|\r)'

# One field, always preceded by a comma (a comma is put before the record),
# so every match consumes input and empty fields are never skipped.
FIELD_PATTERN = rf',((?:{_QUOTED})?+[^,]*+)'

# Cell texts read as missing, exactly as the pandas CSV reader's default list.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def split_records(body: Column) -> Column:
    """Non-empty records of a CSV text, header first."""
    records = F.regexp_extract_all(F.concat(body, F.lit("\n")), F.lit(RECORD_PATTERN), 1)
    return F.filter(records, lambda r: r != "")


def _unquote(field: Column) -> Column:
    """Text of a field; what follows a closing quote belongs to it."""
    quoted = field.startswith('"') & field.rlike(f"^{_QUOTED}")
    section = F.regexp_extract(field, f"^{_QUOTED}", 0)
    inner = F.replace(F.substr(section, F.lit(2), F.length(section) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, F.concat(inner, F.substr(field, F.length(section) + 1))).otherwise(field)


def split_fields(record: Column) -> Column:
    """Field texts of one record, quotes removed."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    return F.transform(fields, _unquote)


def na_to_null(value: Column) -> Column:
    """Null for a cell exactly equal to a missing-value token."""
    return F.when(~value.isin(*NA_TOKENS), value)


def normalize_header(name: Column) -> Column:
    """Trim, lower-case, then turn each space and each hyphen into '_'."""
    lowered = F.lower(strip_text(name))
    return F.translate(lowered, " -", "__")


def _unique_names(names: Column) -> Column:
    """Repeated names get a '.N' suffix (N = earlier occurrences), first kept as is."""
    return F.transform(
        names,
        lambda h, i: F.when(
            F.size(F.filter(F.slice(names, 1, i), lambda x: x == h)) > 0,
            F.concat(h, F.lit("."), F.size(F.filter(F.slice(names, 1, i), lambda x: x == h)).cast("string")),
        ).otherwise(h),
    )


def _files(exports: DataFrame) -> DataFrame:
    """One row per file: file_name, header (raw names) and data lines."""
    recs = exports.select("file_name", split_records(F.col("body")).alias("_recs"))
    return recs.select(
        "file_name",
        F.when(F.size("_recs") > 0, split_fields(F.col("_recs")[0])).alias("header"),
        F.filter("_recs", lambda r, i: i > 0).alias("_data"),
    )


def _lines(files: DataFrame, *file_cols: str) -> DataFrame:
    """One row per data line (record_no from 1), carrying the given per-file columns."""
    exploded = files.select(*file_cols, F.posexplode("_data").alias("_pos", "line"))
    return exploded.select(*file_cols, (F.col("_pos") + 1).cast("bigint").alias("record_no"), "line")


def parsed_exports(exports: DataFrame) -> DataFrame:
    """One row per data record: file_name, record_no, header, fields, line.

    ``header`` holds the raw header names, ``fields`` the record's cells
    (unquoted, not yet nulled); record_no counts data lines from 1.
    """
    lines = _lines(_files(exports), "file_name", "header")
    return lines.select("file_name", "record_no", "header", split_fields(F.col("line")).alias("fields"), "line")


def _keyed(files: DataFrame, keys: Column, positions: Column) -> DataFrame:
    """Records as maps from ``keys`` to the cells at ``positions`` (1-based), worked out per file.

    A record whose field count differs from its header's also keeps its ``line``.
    """
    per_file = files.select("file_name", "_data", keys.alias("_keys"), positions.alias("_at"), F.size("header").alias("header_fields"))
    lines = _lines(per_file, "file_name", "_keys", "_at", "header_fields").withColumn("_fields", split_fields(F.col("line")))
    # The cells are a column of their own: a lambda that referred to the
    # split expression would evaluate it again for every cell.
    values = F.transform("_at", lambda i: na_to_null(F.try_element_at(F.col("_fields"), i)))
    n = F.size("_fields")
    return lines.select("file_name", "record_no", F.map_from_arrays("_keys", values).alias("record"), "header_fields",
                        n.alias("record_fields"), F.when(n != F.col("header_fields"), F.col("line")).alias("line"))


def csv_records(exports: DataFrame) -> DataFrame:
    """Headed text records: file_name, record_no, record (raw header -> cell text).

    A repeated raw header name gets a ``.N`` suffix, N counting earlier occurrences.
    """
    files = _files(exports)
    positions = F.transform("header", lambda h, i: i + 1)
    return _keyed(files, _unique_names(F.col("header")), positions).select("file_name", "record_no", "record")


def csv_ragged_lines(exports: DataFrame) -> DataFrame:
    """Quarantine: records whose field count differs from their header's."""
    return ragged_lines(normalized_records(exports))


def ragged_lines(records: DataFrame) -> DataFrame:
    """Those of the :func:`normalized_records` whose cells do not fit their header."""
    return records.where(F.col("line").isNotNull()).select("file_name", "record_no", "header_fields", "record_fields", "line")


def normalized_records(exports: DataFrame) -> DataFrame:
    """Records keyed by normalized header names, for staging: file_name, record_no, record, field counts and line.

    When two raw headers normalize to one name the later column wins.
    Extra cells beyond the header are left out of ``record``; such records, and those with too few cells,
    have their text in ``line``, which is null for all others.  Header work happens once per file.
    """
    files = _files(exports).withColumn("_names", F.transform("header", normalize_header))
    names = F.col("_names")
    last = F.filter(
        F.transform(names, lambda n, i: F.struct(
            n.alias("k"), (i + 1).alias("at"),
            (F.size(F.filter(F.slice(names, i + 2, F.size(names)), lambda x: x == n)) == 0).alias("keep"))),
        lambda e: e["keep"],
    )
    files = files.withColumn("_last", last)
    return _keyed(files, F.col("_last.k"), F.col("_last.at"))


def header_names(exports: DataFrame) -> DataFrame:
    """Distinct raw header names with their normalized column names."""
    recs = exports.select(split_records(F.col("body")).alias("_recs")).where(F.size("_recs") > 0)
    raw = recs.select(F.explode(split_fields(F.col("_recs")[0])).alias("raw_header")).distinct()
    return raw.select("raw_header", normalize_header(F.col("raw_header")).alias("column"))
