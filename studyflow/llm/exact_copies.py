"""Exact duplicates of a growing folder of documents, found by two streams with lasting state.

The first stream gives every new document a digest and notes where its text lies.  The second keeps, for each
digest ever seen, the smallest document id, the place of that document's text and the number of copies.  This
state lives on disk (RocksDB, saved under the checkpoint folder) and never expires, so a copy is found however
late it arrives.  A digest alone proves nothing: the texts that share one are fetched and compared in full.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyflow.llm.hot_keys import joined_to_groups
from studyflow.llm.storage import stored
from studyflow.workspace import shared_root

#: State is kept on disk; each partition of it takes only the room that it needs, however many there are.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def single_spaced(text: Column) -> Column:
    """The text with each stretch of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _place() -> Column:
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("place")


def _run(result: DataFrame, state: str, name: str, sink: str, mode: str, path: str | None = None) -> None:
    """Process what has arrived since the last call, then stop."""
    writer = result.writeStream.format(sink).outputMode(mode).trigger(availableNow=True)
    writer.option("checkpointLocation", f"{state}/{name}").start(path).awaitTermination()


def updated_state(spark: SparkSession, folder: str, state: str, digest: Callable[[Column], Column] = sha256) -> tuple[DataFrame, DataFrame]:
    """Take in the documents that are new in ``folder``; return all digests, and the state of repeated ones.

    Digests have ``doc_id``, ``digest`` and ``place``; the state, given for repeated digests, has ``digest``,
    ``first`` (id and place of the smallest id, rows without an id last) and ``copies``.  A call that stops midway
    is continued by the next one.
    """
    schema = spark.read.parquet(folder).select("doc_id", "text").schema
    files = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
    seen = files.select("doc_id", digest(single_spaced(F.col("text"))).alias("digest"), _place())
    _run(seen, state, "digest-stream", "parquet", "append", f"{state}/digests")

    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "place")
        digests = spark.readStream.schema(seen.schema).parquet(f"{state}/digests")
        groups = digests.groupBy("digest").agg(F.min(order).alias("first"), F.count("*").alias("copies"))
        _run(groups, state, "group-stream", "noop", "update")
        kept = spark.read.format("statestore").load(f"{state}/group-stream")
        kept = kept.select("key.digest", F.col("value.min").alias("first"), F.col("value.count").alias("copies"))
        repeated = stored(kept.where("copies > 1"), "repeated-digests")
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    return spark.read.schema(seen.schema).parquet(f"{state}/digests"), repeated


def exact_copies(spark: SparkSession, folder: str, state: str | None = None, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """For every document in a folder of Parquet files: which equal document stays, and how many there are.

    Returns ``doc_id``, ``digest`` (of the single-spaced text), ``keep_id``, ``group_size`` and ``kept``.  Texts are
    equal if they differ in nothing but the length and kind of white space; a null text counts as empty.  Of equal
    texts the smallest ``doc_id`` stays; rows without one give way to any other, and of rows that share an id only
    one is kept.  An empty table gives an empty result; other columns play no part.

    Pass the same ``state`` folder again to add only files that have arrived since.  Files must not change once
    they are taken in.
    """
    state = state or f"{shared_root(spark)}/llm/exact-copies-{uuid.uuid4().hex}"
    digests, repeated = updated_state(spark, folder, state, digest)
    alone = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "place")
    rows = joined_to_groups(digests, repeated, "digest", "copies", "left").select(
        "doc_id", "digest", "place", F.coalesce("first", alone).alias("first"), F.coalesce("copies", F.lit(1)).alias("copies")
    )
    rows = stored(rows, "digest-groups")

    # Fetch the texts of all hits by their place.  The smallest and largest text of a group differ only if
    # different texts share a digest, and each task sends on no more than these two.
    hits = rows.where("copies > 1").select("doc_id", "digest", "place")
    texts = spark.read.parquet(folder).select(single_spaced(F.col("text")).alias("content"), _place())
    full = texts.join(hits, "place")
    mixed = full.groupBy("digest").agg(F.min("content").alias("low"), F.max("content").alias("high")).where("low <> high")
    mixed = stored(mixed.select("digest"), "mixed-digests")
    if not mixed.isEmpty():
        same = Window.partitionBy("digest", "content")
        apart = full.join(mixed, "digest").select(
            "doc_id", "digest", "place", F.min(alone).over(same).alias("first"), F.count("*").over(same).alias("copies")
        )
        rows = rows.join(mixed, "digest", "left_anti").unionByName(apart)
    return rows.select(
        "doc_id", "digest", F.col("first.doc_id").alias("keep_id"), F.col("copies").cast("long").alias("group_size"),
        (F.col("place") == F.col("first.place")).alias("kept"),
    )
