"""Packing documents into training sequences of equal length.

Best-fit decreasing: documents go, longest first, into the fullest sequence that still has room.  A
sequence holds at most one document of a source and one of a group of copies, so it never repeats
itself and no source fills it alone.  Open sequences are kept in order of free room with bitmaps of what
they hold; the search starts at the tightest fit and moves on until nothing conflicts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: Documents that are packed together.  A search looks at each open sequence once at most, so this bounds
#: its length; more documents only mean more such lots.
LOT = 4096
#: A lot whose documents bring their content along also ends at this many bytes of it.
LOT_BYTES = 64 << 20

PLAN = "bin_id long, position int, doc_id long, start long, size long"


class OpenBins:
    """Bins in order of free room, with the sources and clusters that each one holds."""

    def __init__(self) -> None:
        self.room: list[int] = []
        self.bins: list[int] = []
        self.held: list[tuple[int, int]] = []

    def take(self, size: int, source: int, cluster: int) -> tuple[int, int, int, int] | None:
        """Remove and return the tightest bin that has room and no conflict: number, room and bitmaps."""
        at = bisect_left(self.room, size)
        for at in range(at, len(self.room)):
            sources, clusters = self.held[at]
            if not (sources & source or clusters & cluster):
                del self.held[at]
                return self.bins.pop(at), self.room.pop(at), sources, clusters
        return None

    def put(self, number: int, room: int, sources: int, clusters: int) -> None:
        at = bisect_left(self.room, room)
        self.room.insert(at, room)
        self.bins.insert(at, number)
        self.held.insert(at, (sources, clusters))


def pack_lot(
    items: list[tuple[int | None, int, str | None, int | None]], capacity: int, numbers: Iterator[int]
) -> Iterator[tuple[int, int, int, int, int]]:
    """Sequence, position, item number, start and size of each part, for one lot of (doc_id, size, source, cluster)."""
    bits: defaultdict[tuple, int] = defaultdict(lambda: 1 << len(bits))
    open_bins, filled = OpenBins(), defaultdict(int)

    def place(number: int, item: int, start: int, size: int) -> tuple[int, int, int, int, int]:
        filled[number] += 1
        return number, filled[number] - 1, item, start, size

    def order(item):
        doc_id, size, source, cluster = items[item]
        return -(size % capacity or min(size, capacity)), doc_id is None, doc_id or 0, source or "", cluster or 0

    for item in sorted(range(len(items)), key=order):
        _, size, source, cluster = items[item]
        start = 0
        while size - start >= capacity:  # whole sequences of a long document
            yield place(next(numbers), item, start, capacity)
            start += capacity
        rest = size - start
        if start and not rest:
            continue
        source_bit = 0 if source is None else bits["source", source]
        cluster_bit = 0 if cluster is None else bits["cluster", cluster]
        found = open_bins.take(rest, source_bit, cluster_bit)
        number, room, sources, clusters = found or (next(numbers), capacity, 0, 0)
        yield place(number, item, start, rest)
        open_bins.put(number, room - rest, sources | source_bit, clusters | cluster_bit)


def packed(items: DataFrame, capacity: int) -> DataFrame:
    """Plan of which part of which document goes where.

    ``items`` has ``doc_id``, ``size``, ``source`` and ``cluster`` (long).  Each row of the result puts
    ``size`` units of a document from ``start`` on at ``position`` of sequence ``bin_id``.  Documents longer
    than a sequence fill whole ones with their first parts and share one with the rest.  A null source or
    cluster conflicts with nothing, a null size counts as zero, and a document of size zero takes a place
    without room.  Nothing is dropped.

    If ``items`` also has ``content`` (binary, ``size`` bytes long), so has the result: the part that is placed.  The
    contents of a sequence, in order of position, are then the sequence itself.
    """
    with_content = "content" in items.columns
    plan = PLAN + (", content binary" if with_content else "")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 36)
        schema = pa.schema([("bin_id", pa.int64()), ("position", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int64()), ("size", pa.int64())])
        if with_content:
            schema = schema.append(pa.field("content", pa.binary()))
        lot: list[tuple] = []
        contents: list[bytes] = []

        def rows() -> pa.RecordBatch:
            parts = []
            for number, position, item, start, size in pack_lot(lot, capacity, numbers):
                part = [contents[item][start : start + size]] if with_content else []
                parts.append((number, position, lot[item][0], start, size, *part))
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*parts, strict=True), schema.types, strict=True)], schema)

        held = 0
        for batch in batches:
            for doc_id, size, source, cluster, *content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                lot.append((doc_id, size or 0, source, cluster))
                if content:
                    contents.append(content[0] or b"")
                    held += len(contents[-1])
                if len(lot) == LOT or held >= LOT_BYTES:
                    yield rows()
                    lot.clear()
                    contents.clear()
                    held = 0
        if lot:
            yield rows()

    # Dealt out by id, every lot gets its share of a source or cluster however large that is.
    source = items.selectExpr(
        "cast(doc_id as long)", "cast(size as long)", "cast(source as string)", "cast(cluster as long)", *(["content"] if with_content else [])
    )
    return source.repartition("doc_id", "size").mapInArrow(run, plan)
