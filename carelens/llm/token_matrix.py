"""Binary training rows: best-fit-decreasing packing of whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm import textscan
from carelens.llm.tokens import encoder

POOL_TOKENS = 4_000_000

ROWS = ("row_id long, doc_ids array<long>, doc_starts array<long>, cu_seqlens array<int>, input_ids binary, "
        "position_ids binary")


class RoomTree:
    """Segment tree over free room: finds the fullest row that still takes a piece."""

    def __init__(self, width: int):
        self.size = 1 << width.bit_length()
        self.best = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(width + 1)]

    def _update(self, room: int) -> None:
        i = room + self.size
        self.best[i] = 1 if self.rows[room] else 0
        while i > 1:
            i //= 2
            self.best[i] = self.best[2 * i] | self.best[2 * i + 1]

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        if len(self.rows[room]) == 1:
            self._update(room)

    def take(self, need: int) -> tuple[int, int] | None:
        """A row with the least room of at least ``need``, and that room."""
        i = need + self.size
        while not self.best[i]:
            while i & 1:
                i //= 2
            if not i:
                return None
            i += 1
        while i < self.size:
            i = 2 * i if self.best[2 * i] else 2 * i + 1
        room = i - self.size
        row = self.rows[room].pop()
        if not self.rows[room]:
            self._update(room)
        return row, room


def best_fit_decreasing(sizes: np.ndarray, width: int) -> list[list[int]]:
    """Rows of piece numbers; each row's sizes sum to ``width`` at most."""
    tree, rows = RoomTree(width), []
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        row, room = tree.take(size) or (len(rows), width)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if room > size:
            tree.put(row, room - size)
    return rows


def _rows(tokenizer: str, width: int, end_id: int, pad_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: list[tuple] = []
        held, number = 0, TaskContext.get().partitionId() << 40

        def emit() -> Iterator[pa.RecordBatch]:
            nonlocal number
            packed = best_fit_decreasing(np.array([len(p[2]) for p in pieces], dtype=np.int64), width)
            for low in range(0, len(packed), 1024):
                out = []
                for row in packed[low:low + 1024]:
                    parts = [pieces[i] for i in row]
                    ends = np.cumsum([0] + [len(p[2]) for p in parts])
                    ids = np.full(width, pad_id, dtype="<u4")
                    ids[:ends[-1]] = np.concatenate([p[2] for p in parts])
                    places = np.arange(width) - np.repeat([*ends[:-1], ends[-1]], [*np.diff(ends), width - ends[-1]])
                    out.append((number, [p[0] for p in parts], [p[1] for p in parts], ends.tolist(), ids.tobytes(), places.astype("<u4").tobytes()))
                    number += 1
                kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=[c.split()[0] for c in ROWS.split(", ")])
            pieces.clear()

        for batch in batches:
            for row, data, offsets in textscan.text_chunks(batch.column(1)):
                ids, at = encoder(tokenizer).encode(data, offsets)
                for i, doc in enumerate(batch.column(0).slice(row, len(offsets) - 1).to_pylist()):
                    own = np.append(ids[at[i]:at[i + 1]], np.uint32(end_id))
                    pieces += [(doc, s, own[s:s + width]) for s in range(0, len(own), width)]
                    held += len(own)
                if held >= POOL_TOKENS:
                    yield from emit()
                    held = 0
        if pieces:
            yield from emit()
    return run


def token_rows(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", width: int = 2048,
               end_id: int = 0, pad_id: int = 0) -> DataFrame:
    """Fixed-width binary rows of token ids, ready to be read as a matrix.

    Each document is its ids and ``end_id``; a NULL text counts as empty. A
    document longer than ``width`` is split into full rows and a rest, losing
    nothing; all pieces are packed by best fit in decreasing size, over pools
    of about ``POOL_TOKENS`` ids in each partition.

    Returns one row per matrix row: ``row_id``, the ``doc_ids`` of its
    segments, the place ``doc_starts`` of each segment in its document, the
    cumulative segment lengths ``cu_seqlens``, and little-endian 32-bit
    ``input_ids`` and ``position_ids`` (0 again where a segment starts; behind
    the last segment there is padding).
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        _rows(tokenizer, width, end_id, pad_id), ROWS)
