"""Vectorised scanning of text columns inside Arrow batches.

A batch of texts is cut into chunks of bounded size, each one flat array of
UTF-8 bytes with the offsets of its texts. Words and other spans of a chunk
are hashed together with one prefix sum, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over a 64-bit value (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def random_words(seed: int, n: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values, the same on every machine."""
    start = np.uint64((seed * 0xD1342543DE82EF95 + 1) % (1 << 64))
    return mix(start + np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE))


BYTE_CODES = random_words(1, 256)


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        factors = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        table = _powers[base] = np.multiply.accumulate(factors)
    return table


def prefix_hash(codes: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hash`` reads the hash of any span."""
    sums = np.empty(len(codes) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(codes * _power_table(_BASE, len(codes))[:len(codes)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans; equal contents hash alike wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(sums))[starts])


def text_chunks(texts: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cuts a text column into (first row, bytes, offsets) of about ``limit`` bytes.

    A text is never split, so one longer than ``limit`` is a chunk by itself.
    NULL counts as empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + n + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True, none of which crosses a text's edge."""
    before = np.empty(len(mask) + 1, dtype=bool)
    before[0] = False
    before[1:] = mask
    before[offsets] = False
    starts = np.flatnonzero(mask & ~before[:-1])
    after = np.empty(len(mask) + 1, dtype=bool)
    after[-1] = False
    after[:-1] = mask
    after[offsets] = False
    ends = np.flatnonzero(mask & ~after[1:]) + 1
    return starts, ends


def gather_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every range, one range after the other."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(starts - before, lengths)


def code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[str, np.ndarray, np.ndarray]:
    """The chunk as one string, its code points, and the offsets counted in them."""
    text = data.tobytes().decode("utf-8")
    points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    if len(points) == len(data):
        return text, points, offsets
    seen = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return text, points, seen[offsets]
