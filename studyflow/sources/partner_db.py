"""Partner-database rows, requested as ``SELECT * ... WHERE extract_batch = N``.

The partner table is read as a DataFrame: from landed Parquet in batch jobs,
or over JDBC with :func:`read_partner_jdbc`.  Each request's SQL text is
recognised as a whole-batch extract and answered with one join for all
requests, instead of one database round trip per request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.functions.numbers import float_text

# SELECT * FROM partner_trials WHERE extract_batch = N [ORDER BY record_id] [;]
# in any case and layout.
BATCH_QUERY_PATTERN = (
    r"(?is)^\s*select\s+\*\s+from\s+partner_trials\s+where\s+extract_batch\s*=\s*([0-9]+)"
    r"(?:\s+order\s+by\s+record_id(?:\s+asc)?)?\s*+;?+\s*+$"
)


def requested_batch(query: Column) -> Column:
    """The extract_batch a request's query selects, null when the query has another shape."""
    return F.when(query.rlike(BATCH_QUERY_PATTERN), F.regexp_extract(query, BATCH_QUERY_PATTERN, 1).cast("int"))


def read_partner_jdbc(
    spark: SparkSession,
    url: str,
    table: str = "partner_trials",
    partition_column: str = "record_id",
    lower_bound: int = 0,
    upper_bound: int = 1 << 40,
    num_partitions: int = 64,
    fetch_size: int = 1000,
    properties: dict | None = None,
) -> DataFrame:
    """Read the partner table over JDBC, split into parallel range reads on record_id."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", lower_bound)
        .option("upperBound", upper_bound)
        .option("numPartitions", num_partitions)
        .option("fetchsize", fetch_size)
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def _value_text(col: Column, kind: str) -> Column:
    if kind in ("timestamp", "timestamp_ntz"):
        base = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
        micros = F.date_format(col, "SSSSSS")
        return F.when(micros != "000000", F.concat(base, F.lit("."), micros)).otherwise(base)
    if kind in ("float", "double"):
        return F.when(F.isnan(col) | (F.abs(col) == float("inf")), col.cast("string")).otherwise(float_text(col.cast("double")))
    return col.cast("string")


def sql_payload(partner: DataFrame) -> Column:
    """JSON object of every column, each non-null value as text, nulls kept.

    Integers print in decimal, dates as yyyy-mm-dd and timestamps as
    yyyy-mm-dd hh:mm:ss with .ffffff only when microseconds are not zero.
    """
    fields = [_value_text(F.col(f.name), f.dataType.typeName()).alias(f.name.lower()) for f in partner.schema.fields]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def result_payloads(result: DataFrame) -> DataFrame:
    """The rows of a query as ``payload``, whatever its columns are called; of equal names the last one counts."""
    names = {field.name.lower(): i for i, field in enumerate(result.schema.fields)}
    plain = result.toDF(*(f"c{i}" for i in range(len(result.columns))))
    fields = [_value_text(F.col(f"c{i}"), plain.schema[i].dataType.typeName()).alias(name) for name, i in names.items()]
    return plain.select(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("payload"))
