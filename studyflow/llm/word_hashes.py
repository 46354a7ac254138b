"""Words of many texts at once, as arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

_RANDOM = np.random.default_rng(20_240_607)
_BYTE = _RANDOM.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
#: Texts whose words are hashed together, in bytes.
SLICE_BYTES = 1 << 21


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly; different keys stay different."""
    keys = keys ^ (keys >> np.uint64(31))
    keys = keys * np.uint64(0xBF58476D1CE4E5B9)
    keys = keys ^ (keys >> np.uint64(29))
    keys = keys * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(32))


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


@dataclass(frozen=True)
class Words:
    """Words of some texts: where they lie in the joined bytes, their hashes, and where each text's words end.

    ``data`` starts and ends with a space, and each text is followed by one.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    text_ends: np.ndarray


def words_of(texts: list[bytes]) -> Words:
    """Words are runs without ASCII white space; ASCII letters count as lower case."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _powers(_BASE, len(data)), out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts])
    text_ends = np.cumsum([len(t) + 1 for t in texts]) if texts else np.empty(0, np.int64)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, text_ends))


def slices(texts: Iterable[bytes | None], size: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """Texts in order, in lists of about ``size`` bytes; a null text counts as empty."""
    some, total = [], 0
    for text in texts:
        some.append(text or b"")
        total += len(some[-1]) + 1
        if total >= size:
            yield some
            some, total = [], 0
    if some:
        yield some
