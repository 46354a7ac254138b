"""Byte-level BPE over a whole corpus, encoding each distinct word once.

Documents are cut into pre-tokens.  A block of documents keeps them as numbers into its own word list,
in order of position.  The word lists are dealt out by word, each distinct word is merged into token
ids in one place, and the ids return to their blocks, where every document is put together again by
position.  A word that fills a third of all text travels once for each block, not once for each use.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyflow.llm.packed_columns import packed, unpacked
from studyflow.llm.vocabulary import SPLIT_PATTERN, encoding, read_ranks

#: Text bytes whose words are numbered together.
BLOCK_BYTES = 32 << 20
#: Shares that the words are dealt into.
WORD_SHARES = 1024
WHOLE = r"(?s:.+)"


class _Block:
    """Documents of one block, as numbers into the block's word list."""

    def __init__(self):
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids: list[int | None] = []
        self.docs: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id: int | None, words: list[str], size: int) -> None:
        self.ids.append(doc_id)
        self.docs.append(np.fromiter(map(self.numbers.__getitem__, words), np.uint32, len(words)))
        self.size += size

    def row(self, block: int) -> pa.RecordBatch:
        places = np.concatenate(self.docs)
        uses = np.bincount(places, minlength=len(self.numbers))
        # Frequent words get small numbers, which compress well.
        order = np.argsort(-uses, kind="stable")
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order), dtype=np.uint32)
        places = rank[places]
        words = np.fromiter(self.numbers, object, len(self.numbers))[order]
        return pa.record_batch(
            {
                "block": pa.array([block], pa.int64()),
                "docs": pa.array([packed(doc_id=pa.array(self.ids, pa.int64()), words=[len(d) for d in self.docs])], pa.binary()),
                "places": pa.array([packed(low=(places & 255).astype(np.uint8), high=places >> 8)], pa.binary()),
                "words": pa.array([packed(word=pa.array(words, pa.string()))], pa.binary()),
            }
        )


def _blocks(docs: DataFrame, pattern: str, block_bytes: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern).findall
        names = count(TaskContext.get().partitionId() << 32)
        block = _Block()
        for batch in batches:
            for doc_id, text in zip(*batch.columns, strict=True):
                text = text.as_py() or ""
                block.add(doc_id.as_py(), split(text), len(text))
                if block.size >= block_bytes:
                    yield block.row(next(names))
                    block = _Block()
        if block.docs:
            yield block.row(next(names))

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Both uses of the blocks below read this one exchange.
    return source.mapInArrow(run, "block long, docs binary, places binary, words binary").repartition("block")


def _dealt_words(blocks: DataFrame) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch.column("block"), batch.column("words"), strict=True):
                words = unpacked(data).column(0)
                shares = np.array([zlib.crc32(w.as_py().encode()) % WORD_SHARES for w in words])
                order = np.argsort(shares, kind="stable")
                ends = np.searchsorted(shares[order], np.arange(WORD_SHARES + 1))
                for share in np.unique(shares):
                    places = order[ends[share] : ends[share + 1]]
                    data = packed(place=places.astype(np.uint32), word=words.take(pa.array(places)))
                    yield pa.record_batch({"share": [int(share)], "block": [block.as_py()], "words": [data]})

    return blocks.mapInArrow(run, "share long, block long, words binary").repartition("share")


def _encoded_words(words: DataFrame, ranks) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Words are pre-tokens already, so the encoding must not cut them again.
        encode = lru_cache(maxsize=None)(encoding(ranks.value, WHOLE).encode_ordinary)
        for batch in batches:
            found = []
            for data in batch.column("words"):
                words = unpacked(data)
                ids = [encode(w) for w in words.column("word").to_pylist()]
                found.append(packed(place=words.column("place"), ids=pa.array(ids, pa.list_(pa.uint32()))))
            yield pa.record_batch({"block": batch.column("block"), "ids": pa.array(found, pa.binary())})

    return words.mapInArrow(run, "block long, ids binary")


def _reader(ranks: dict[bytes, int]) -> Callable[[np.ndarray], bytes]:
    """Turns token ids into the bytes that they stand for."""
    token = {rank: text for text, rank in ranks.items()}.__getitem__
    return lambda ids: b"".join(map(token, ids.tolist()))


#: Documents that are put together before they are handed on.
_ROWS = 500


def _together(ranks, decoded: bool):
    """Put the documents of one block together, from their places and the ids of the block's words."""

    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        docs, places = (unpacked(blocks.column(name)[0]) for name in ("docs", "places"))
        places = places.column("low").to_numpy() + (places.column("high").to_numpy() << 8)
        table = pa.Table.from_batches([unpacked(d) for d in answers.column("ids")] or [_NO_WORDS]).combine_chunks()
        lists = table.column("ids").combine_chunks()
        offsets, order = lists.offsets.to_numpy(), np.argsort(table.column("place").to_numpy())
        ids, starts, lengths = lists.values.to_numpy(), offsets[:-1][order], np.diff(offsets)[order]
        ends = np.r_[0, np.cumsum(docs.column("words").to_numpy())].astype(np.int64)
        read = _reader(ranks.value) if decoded else None
        out = []
        for first in range(0, docs.num_rows, _ROWS):
            names, found = docs.column("doc_id").slice(first, _ROWS), []
            for start, end in pairwise(ends[first : first + _ROWS + 1]):
                own = places[start:end]
                sizes = lengths[own]
                # Position of each id of the document in the block's id list.
                steps = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                found.append(ids[np.repeat(starts[own], sizes) + steps].astype("<u4"))
            row = {"doc_id": names, "ids": pa.array([i.tobytes() for i in found], pa.binary())}
            if read:
                row["decoded"] = pa.array(map(read, found), pa.binary())
            out.append(pa.record_batch(row))
        return pa.Table.from_batches(out)

    return run


_NO_WORDS = pa.record_batch({"place": pa.array([], pa.uint32()), "ids": pa.array([], pa.list_(pa.uint32()))})


def encode(
    docs: DataFrame, ranks_path: str, decoded: bool = False, pattern: str = SPLIT_PATTERN, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Token ids of every document: ``doc_id`` and ``ids``, little-endian unsigned 32-bit integers.

    Ids are those of byte-pair merging each pre-token by the ranks, without special tokens.  With ``decoded``,
    the bytes that the ids decode to follow.  A null or empty text has no ids.  Rows are kept as they are,
    repeated ids included.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    blocks = _blocks(docs, pattern, block_bytes)
    answers = _encoded_words(_dealt_words(blocks), ranks)
    schema = "doc_id long, ids binary" + ", decoded binary" * decoded
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_together(ranks, decoded), schema)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that stored ``ids`` stand for, looked up in the token table."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        read = _reader(ranks.value)
        for column in columns:
            yield pa.array([read(np.frombuffer(ids.as_buffer(), "<u4")) for ids in column], pa.binary())

    return encoded.withColumn("decoded", F.arrow_udf(run, "binary")("ids"))
