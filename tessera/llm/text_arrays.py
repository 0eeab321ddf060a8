"""Whole texts as flat byte arrays inside Arrow batches, with words and
substring hashes computed by numpy for many documents at once."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space and the control characters tab to carriage return separate words.
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
#: Letters of words compared without case and punctuation: A-Z, a-z and every byte of a non-ASCII character.
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Text that tasks work on at a time; tables over it take eight bytes for each of its bytes.
BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 1 << 64): np.ones(1, np.uint64)}


_factors = np.zeros(0, np.uint64)
#: Only some C libraries can be asked to return freed memory.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def give_back() -> None:
    """Return what freed arrays took to the machine. Worker processes outlive their tasks, and so would their memory."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def _power_table(base: int, size: int) -> np.ndarray:
    if len(_powers[base]) < size:
        factors = np.full(-(-size >> 16) << 16, base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base][:size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and where each row starts (one more than rows). Null reads as empty."""
    rows = pc.fill_null(column.cast(pa.large_binary()), b"")
    starts = np.frombuffer(rows.buffers()[1], np.int64)[rows.offset:rows.offset + len(rows) + 1] if len(rows) else np.zeros(1, np.int64)
    data = rows.buffers()[2]
    data = np.frombuffer(data, np.uint8)[starts[0]:starts[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return data, starts - starts[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows whose texts hold about ``size`` bytes; one longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, row = np.cumsum(lengths, dtype=np.int64), 0
        while row < batch.num_rows:
            before = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(row, stop - row)
            row = stop
        give_back()


def spans(data: np.ndarray, starts: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end positions of the runs of bytes in ``inside``; runs end with their document."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    solid = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1] | edge[1:-1]
    closes[:-1] &= ~solid[1:] | edge[1:-1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return spans(data, starts, ~WHITE)


def owners(starts: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The row that each position lies in."""
    return np.searchsorted(starts, positions, "right") - 1


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``substring_hashes`` gets the hash of any short substring.

    From some 2,000 bytes on, texts can be made whose sums agree; ``span_hashes`` is for those.
    """
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data)), out=sums[1:])
    return sums


def substring_hashes(sums: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each substring ``[first, last)``; equal strings have equal hashes wherever they stand."""
    inverse = _power_table(pow(_BASE, -1, 1 << 64), len(sums))
    return mix((sums[last] - sums[first]) * inverse[first])


def window_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray, size: int = BLOCK_BYTES) -> np.ndarray:
    """Hashes of short strings that may overlap, with ascending ends, in pieces of about ``size`` bytes."""
    out, row = np.empty(len(first), np.uint64), 0
    while row < len(first):
        stop = max(row + 1, int(np.searchsorted(last, first[row] + size, "right")))
        low = first[row]
        sums = prefix_hashes(data[low:last[stop - 1]])
        out[row:stop] = substring_hashes(sums, first[row:stop] - low, last[row:stop] - low)
        row = stop
    return out


def _place_factors(begin: int, end: int) -> np.ndarray:
    """Pseudo-random factors of the places ``begin`` to ``end`` in a span."""
    return mix(np.arange(begin + 1, end + 1, dtype=np.uint64) * np.uint64(_BASE))


def span_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray, size: int = BLOCK_BYTES) -> np.ndarray:
    """Hashes of ascending spans that don't overlap, of any length, with tables of about ``size`` bytes.

    Every place in a span has a factor of its own, unrelated to the others, so no pattern in the text makes sums agree.
    """
    global _factors
    out, row = np.empty(len(first), np.uint64), 0
    while row < len(first):
        low = first[row]
        stop = int(np.searchsorted(last, low + size, "right"))
        if stop <= row:
            parts = [((data[at:min(at + size, last[row])].astype(np.uint64) + np.uint64(1))
                      * _place_factors(at - low, min(at + size, last[row]) - low)).sum() for at in range(low, last[row], size)]
            out[row] = np.array(parts, np.uint64).sum()
            row += 1
            continue
        piece, begins = data[low:last[stop - 1]], first[row:stop] - low
        widths = np.diff(begins, append=len(piece))
        if len(_factors) < widths.max():
            _factors = _place_factors(0, 2 * int(widths.max()))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * _factors[np.arange(len(piece)) - np.repeat(begins, widths)], out=sums[1:])
        out[row:stop] = sums[last[row:stop] - low] - sums[begins]
        row = stop
    return mix(out)
