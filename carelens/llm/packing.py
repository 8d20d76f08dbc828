"""Packing tokenised documents into training sequences under several limits."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm import textscan
from carelens.llm.tokens import encoder

POOL_PIECES = 256

PIECES = ("id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "loss_tokens long")


@dataclass
class Piece:
    """Consecutive ids of one document; the first ``unscored`` of them bear no loss."""

    doc: int | None
    start: int
    ids: np.ndarray
    unscored: int
    doc_tokens: int

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc, self.start, self.ids[:n], min(n, self.unscored), self.doc_tokens),
                Piece(self.doc, self.start + n, self.ids[n:], max(0, self.unscored - n), self.doc_tokens))


class Packer:
    """Fills one sequence after the other from a pool of pieces.

    The next piece is the one whose demand (tokens, one segment, loss-bearing
    tokens) has the largest dot product with what the sequence has left, each
    as a share of its limit. When no whole piece fits, the best one is cut. A
    sequence that can't be filled is cut back to a power of two, so it needs
    no padding, and the rest returns to the pool.
    """

    def __init__(self, max_tokens: int, max_segments: int, max_loss: int):
        self.limits = np.array([max_tokens, max_segments, max_loss], dtype=np.float64)
        self.pool: list[Piece] = []
        self.demand = np.zeros((3, 4 * POOL_PIECES))

    def add(self, piece: Piece) -> None:
        if len(self.pool) == self.demand.shape[1]:
            self.demand = np.concatenate([self.demand, np.zeros_like(self.demand)], axis=1)
        self.demand[:, len(self.pool)] = len(piece.ids), 1, len(piece.ids) - piece.unscored
        self.pool.append(piece)

    def _take(self, i: int) -> Piece:
        piece, last = self.pool[i], self.pool.pop()
        if i < len(self.pool):
            self.pool[i] = last
            self.demand[:, i] = self.demand[:, len(self.pool)]
        return piece

    def sequence(self) -> list[Piece]:
        """The pieces of the next sequence; the pool must not be empty."""
        left, chosen = self.limits.copy(), []
        while self.pool and left[0] >= 1 and left[1] >= 1:
            demand = self.demand[:, :len(self.pool)]
            score = (left / self.limits ** 2) @ demand
            fits = (demand <= left[:, None]).all(axis=0)
            if fits.any():
                piece = self._take(int(np.argmax(np.where(fits, score, -1.0))))
            else:
                piece = self._take(int(np.argmax(score)))
                room = int(min(left[0], left[2] + piece.unscored))
                if room < 1:
                    self.add(piece)
                    break
                piece, rest = piece.cut(room)
                self.add(rest)
            left -= (len(piece.ids), 1, len(piece.ids) - piece.unscored)
            chosen.append(piece)
        total = int(self.limits[0] - left[0])
        surplus = total - (1 << total.bit_length() - 1) if left[0] else 0
        while surplus:
            piece = chosen.pop()
            size = len(piece.ids)
            if size > surplus:
                piece, rest = piece.cut(size - surplus)
                chosen.append(piece)
                self.add(rest)
            else:
                self.add(piece)
            surplus -= min(size, surplus)
        return chosen


def _pack(tokenizer: str, limits: tuple[int, int, int], end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, number = Packer(*limits), TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def place(pieces: list[Piece]) -> None:
            nonlocal number
            offset = 0
            for p in pieces:
                n = len(p.ids)
                rows.append((p.doc, p.start, n, zlib.crc32(p.ids.astype("<u4").tobytes()), p.doc_tokens, number, offset, n - p.unscored))
                offset += n
            number += 1

        def flush() -> pa.RecordBatch:
            names = [c.split()[0] for c in PIECES.split(", ")]
            out = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)
            rows.clear()
            return out

        whole = min(limits[0], limits[2])
        for batch in batches:
            for row, data, offsets in textscan.text_chunks(batch.column(2)):
                docs = batch.column(0).slice(row, len(offsets) - 1).to_pylist()
                ids, at = encoder(tokenizer).encode(data, offsets)
                prompts = batch.column(1).slice(row, len(docs))
                lead, lead_at = None, np.zeros(len(offsets), dtype=np.int64)
                if prompts.null_count < len(prompts):
                    parts = [encoder(tokenizer).encode(d, o) for _, d, o in textscan.text_chunks(prompts)]
                    lead = np.concatenate([p for p, _ in parts])
                    lead_at = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(o) for _, o in parts]))])
                for i, doc in enumerate(docs):
                    head = [lead[lead_at[i]:lead_at[i + 1]]] if lead is not None else []
                    own = np.concatenate([*head, ids[at[i]:at[i + 1]], [end_id]]).astype(np.uint32)
                    piece = Piece(doc, 0, own, int(lead_at[i + 1] - lead_at[i]), len(own))
                    while len(piece.ids) >= limits[0] == whole:
                        full, piece = piece.cut(whole)
                        place([full])
                    if len(piece.ids):
                        packer.add(piece)
                while len(packer.pool) > POOL_PIECES:
                    place(packer.sequence())
                if rows:
                    yield flush()
        while packer.pool:
            place(packer.sequence())
        if rows:
            yield flush()
    return run


def pack_sequences(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   prompt_col: str | None = None, max_tokens: int = 1024, max_segments: int = 256,
                   max_loss_tokens: int | None = None, end_id: int = 0) -> DataFrame:
    """Packs documents into sequences by vector bin packing.

    A document's ids are those of ``prompt_col`` (if given; they bear no loss),
    those of ``text_col``, and ``end_id``. NULL texts count as empty, so each
    row has at least one id. Sequences hold at most ``max_tokens`` ids,
    ``max_segments`` pieces and ``max_loss_tokens`` loss-bearing ids (default:
    as many as ids); documents are cut wherever that fills a sequence, and each
    id lies in exactly one piece. ``tokenizer`` is the path of a byte-level BPE
    file that every executor can open.

    Each input partition is packed by itself, without a shuffle and with a
    bounded pool. Returns one row per piece: the id column, ``start`` and
    ``length`` in the document, ``ids_crc32`` (of little-endian 32-bit ids),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, ``loss_tokens``.
    """
    limits = (max_tokens, max_segments, max_tokens if max_loss_tokens is None else max_loss_tokens)
    if min(limits) < 1:
        raise ValueError("every limit must be at least 1")
    prompt = F.col(prompt_col).cast("string") if prompt_col else F.lit(None).cast("string")
    packed = docs.select(F.col(id_col).cast("long").alias("id"), prompt.alias("prompt"),
                         F.col(text_col).cast("string").alias("text")).mapInArrow(_pack(tokenizer, limits, end_id), PIECES)
    return packed.withColumnRenamed("id", id_col)
