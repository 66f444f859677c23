"""Words and their hashes for whole batches of texts, in a few numpy passes.

A word is a run of bytes other than the six ASCII white-space characters
(space and tab to carriage return).  UTF-8 never uses those bytes inside a
longer character, so the scan works on the encoded bytes directly.

Hashes are sums of per-byte random values times powers of an odd number,
modulo 2**64, so the hash of any span comes from two prefix sums.  A mixing
step afterwards spreads them evenly.  Windows of words are hashed the same way
from the mixed word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

U64 = np.uint64
#: Texts are scanned in slices of about this many bytes, which keeps the work arrays small.
SLICE_BYTES = 1 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Every ASCII byte but letters and digits: what separates words without their punctuation.
IS_PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Words:
    """The words of several texts: byte spans in ``data``; text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose texts take about ``size`` bytes; a longer text is a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text))
        offsets = text_bytes(column)[1]
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


def text_slices(texts: list[str]) -> Iterator[pa.Array]:
    """A list of texts as string columns of about ``SLICE_BYTES`` each."""
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
    return (part.column(0) for part in slices(iter([batch]), "text"))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows in them; a null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def scan(column: pa.Array, between: np.ndarray = IS_SPACE) -> Words:
    """The words of every text in a string column; ``between`` marks the bytes that separate them."""
    data, offsets = text_bytes(column)
    inside = ~between[data]
    edge = np.zeros(len(data) + 1, dtype=bool)  # a text begins here
    edge[offsets] = True
    begins, stops = inside.copy(), inside.copy()
    if len(data):
        begins[1:] &= ~inside[:-1] | edge[1:-1]
        stops[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


@lru_cache(maxsize=8)
def _tables(seed: int) -> tuple[np.ndarray, int, int]:
    random = np.random.default_rng(seed)
    base = int(random.integers(1 << 62, (1 << 63) - 1)) * 2 + 1
    return random.integers(0, (1 << 64) - 1, 256, dtype=U64), base, pow(base, -1, 1 << 64)


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n`` at least, modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) <= n:
        steps = np.full(max(n + 1, SLICE_BYTES + 1), base & ((1 << 64) - 1), dtype=U64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= 4 * SLICE_BYTES:
            _powers[base] = known
    return known


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly (one-to-one)."""
    keys = keys ^ (keys >> U64(30))
    keys = keys * U64(0xBF58476D1CE4E5B9)
    keys ^= keys >> U64(27)
    keys *= U64(0x94D049BB133111EB)
    keys ^= keys >> U64(31)
    return keys


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 1) -> np.ndarray:
    """One evenly spread hash for each span of ``values`` (uint64)."""
    _, base, inverse = _tables(seed)
    total = np.zeros(len(values) + 1, dtype=U64)
    np.cumsum(values * powers(base, len(values))[: len(values)], out=total[1:])
    spans = (total[ends] - total[starts]) * powers(inverse, len(values))[starts]
    return mix(spans ^ (ends - starts).astype(U64))


def word_hashes(words: Words, lower: bool = False, seed: int = 1) -> np.ndarray:
    """A 64-bit hash of each word; ``lower`` treats A-Z as a-z."""
    table = _tables(seed)[0]
    return span_hashes((table[LOWER] if lower else table)[words.data], words.starts, words.ends, seed)


def window_starts(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of ``size`` words start, and the windows of each text as ranges of these starts."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    ranges = np.concatenate([[0], np.cumsum(counts)])
    starts = np.arange(ranges[-1]) + np.repeat(first[:-1] - ranges[:-1], counts)
    return starts, ranges


def signed(keys: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return keys.view(np.int64)
