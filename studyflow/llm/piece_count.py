"""Token counts for sentence-piece byte-pair models, by merging alone.

A text's symbols form a linked list, and a heap holds the adjacent pairs that the vocabulary can merge.
The pair with the best score is merged first, the leftmost among equals.  What remains is the number of
tokens: no token ids are made.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
_CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Distinct chunks whose counts a worker remembers before it starts anew.
REMEMBERED = 2_000_000


def merge_ranks(model: bytes) -> tuple[dict[str, int], frozenset[str]]:
    """Merge order of a model's pieces, and the characters that are pieces themselves.

    Only byte-pair models that fall back to bytes for unknown characters are supported.
    """
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = range(processor.vocab_size())
    if not any(processor.is_byte(i) for i in ids):
        raise ValueError("the model has no byte pieces")
    plain = [i for i in ids if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i))]
    scores = {processor.id_to_piece(i): processor.get_score(i) for i in plain}
    order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
    return {piece: order[score] for piece, score in scores.items()}, frozenset(p for p in scores if len(p) == 1)


_POSITION_BITS = 32
_POSITION = (1 << _POSITION_BITS) - 1


def merged_count(chunk: str, ranks: dict[str, int], known: frozenset[str]) -> int:
    """Tokens of a text that is merged as a whole."""
    symbols = list(chunk)
    count = end = len(symbols)
    before, after = list(range(-1, end - 1)), list(range(1, end + 1))
    # The rank at which each symbol merges with the next; a heap entry with another rank is out of date.
    pair_ranks = [ranks.get(a + b, -1) for a, b in pairwise(symbols)]
    pair_ranks.append(-1)
    heap = [rank << _POSITION_BITS | i for i, rank in enumerate(pair_ranks) if rank >= 0]
    heapify(heap)
    while heap:
        entry = heappop(heap)
        i = entry & _POSITION
        if pair_ranks[i] != entry >> _POSITION_BITS:
            continue
        j = after[i]
        merged = symbols[i] = symbols[i] + symbols[j]
        symbols[j] = ""
        pair_ranks[j] = pair_ranks[i] = -1
        count -= 1
        after[i] = k = after[j]
        if k < end:
            before[k] = i
            rank = pair_ranks[i] = ranks.get(merged + symbols[k], -1)
            if rank >= 0:
                heappush(heap, rank << _POSITION_BITS | i)
        h = before[i]
        if h >= 0:
            rank = pair_ranks[h] = ranks.get(symbols[h] + merged, -1)
            if rank >= 0:
                heappush(heap, rank << _POSITION_BITS | h)
    # Characters outside the vocabulary become one token for each byte.
    return count + sum(len(s.encode()) - 1 for s in symbols if len(s) == 1 and s not in known)


class _ChunkCounts(dict):
    """Token count of each chunk met so far; a new chunk is merged when it is looked up."""

    def __init__(self, ranks: dict[str, int], known: frozenset[str]):
        super().__init__({"": 0})
        self.ranks, self.known = ranks, known
        #: Neighbouring characters inside any piece; no merge spans others.
        self.joined = frozenset(a + b for piece in ranks for a, b in pairwise(piece))

    def __missing__(self, chunk: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
            self[""] = 0
        cuts = [i for i, (a, b) in enumerate(pairwise(chunk), 1) if a + b not in self.joined]
        if cuts:
            count = sum(self[chunk[i:j]] for i, j in pairwise([0, *cuts, len(chunk)]))
        else:
            count = merged_count(chunk, self.ranks, self.known)
        self[chunk] = count
        return count


class TokenCounter:
    """Counts the tokens of whole texts, merging each distinct chunk once.

    Merges never join a character to a space after it, nor a line end to anything, so texts are cut
    there.  A model that does join them is refused.
    """

    def __init__(self, model: bytes):
        ranks, known = merge_ranks(model)
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in ranks):
            raise ValueError("the model merges across spaces or lines")
        self.counts = _ChunkCounts(ranks, known)

    def __call__(self, text: str) -> int:
        if not text:
            return 0
        if text[0] == " " or "  " in text or SPACE in text:  # runs of spaces are merged with what follows them
            lines = (SPACE + text.replace(" ", SPACE)).split("\n")
            chunks = [chunk for line in lines for chunk in _CHUNK.findall(line)]
            return len(lines) - 1 + sum(map(self.counts.__getitem__, chunks))
        chunks = (SPACE + text.replace(" ", f" {SPACE}").replace("\n", " \n ")).split(" ")
        return sum(map(self.counts.__getitem__, chunks))


@lru_cache(maxsize=1)
def _worker_counter(model: bytes) -> TokenCounter:
    """One counter for all tasks that a Python worker runs, so that later ones find its chunks."""
    return TokenCounter(model)


def token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document, without special tokens.

    A null text counts as empty, which has no tokens.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _worker_counter(shared.value)
        for batch in batches:
            counts = pa.array([counter(t.as_py() or "") for t in batch.column(2)], pa.int64())
            yield pa.record_batch([batch.column(0), batch.column(1), counts], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    source = docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long"), text)
    return source.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
