"""Ingest requests as they land, as a restartable Structured Streaming query.

Requests are read with the file stream source; every micro-batch is staged
by the batch ingest job (:func:`studyflow.operators.staging.ingest`), whose
ledger makes each run exactly-once: a micro-batch replayed after a failure
skips the runs it already finished, and a failed run is recorded once and
never retried.  Run order is (requested_at, request_id) whatever the
micro-batch boundaries, because arrival ranks are derived from the ledger
when staging is read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from studyflow.operators.staging import ingest
from studyflow.sources.tables import LandedInputs
from studyflow.workspace import Workspace


def start_request_stream(
    spark: SparkSession,
    requests_dir: str,
    inputs: Callable[[], LandedInputs],
    ws: Workspace,
    file_glob: str = "*.parquet",
    checkpoint: str | None = None,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start streaming the requests landing in ``requests_dir``, a folder or one file, into staging.

    ``inputs`` lists the landed tables; it is asked anew for every micro-batch, so data that lands after the
    stream has started is found.

    Files whose names match ``file_glob``, in the folder or any folder below
    it, are taken oldest first, at most
    ``files_per_batch`` per micro-batch.  With ``available_now`` the query
    stages everything landed so far and stops; otherwise it keeps polling.
    """
    schema = inputs().requests.schema
    source = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", file_glob)
        .option("recursiveFileLookup", "true")
        .parquet(requests_dir)
    )

    def stage(batch: DataFrame, epoch_id: int) -> None:
        ingest(spark, inputs(), ws, requests=batch)

    writer = (
        source.writeStream.foreachBatch(stage)
        .option("checkpointLocation", checkpoint or f"{ws.root}/stream-checkpoint")
        .queryName(f"ingest-requests-{abs(hash(ws.root)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_ingest(spark: SparkSession, requests_dir: str, inputs: Callable[[], LandedInputs], ws: Workspace,
                  file_glob: str = "*.parquet", files_per_batch: int = 1) -> None:
    """Stage every request file landed in ``requests_dir`` and wait for the stream to finish."""
    query = start_request_stream(spark, requests_dir, inputs, ws, file_glob=file_glob,
                                 files_per_batch=files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"request stream failed: {query.exception()}")
