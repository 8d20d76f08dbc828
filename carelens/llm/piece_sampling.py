"""Sampled SentencePiece segmentations and their lossless decoding."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm import textscan

#: Characters of a chunk whose lattices are built together; a longer word is one part by itself.
PART_CHARACTERS = 1 << 21
#: After so many characters of a word, the sums of its last places are brought back to about 1.
RESCALE_EVERY = 24

_STEP, _UNIT = textscan.random_words(17, 2) | np.uint64(1)


def _point_codes(points: np.ndarray) -> np.ndarray:
    return textscan.mix(points.astype(np.uint64) + np.uint64(0x51))


class PieceLattice:
    """Weights of a model's pieces and the lattices of words built from them.

    The scores of a unigram model are log-probabilities, so a piece weighs
    exp(sharpness * score). Those of a merge model only count its merges; there
    a weight falls with the rank r of the score as (r + 10) ** -sharpness. A
    character without a piece of its own is one arc that stands for its byte
    pieces, and weighs as little as the least likely piece.
    """

    def __init__(self, model: str, sharpness: float):
        sp = sentencepiece.SentencePieceProcessor(model_file=model)
        size = sp.get_piece_size()
        plain = [i for i in range(size) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        plain.sort(key=lambda i: (-sp.get_score(i), i))
        texts = [sp.id_to_piece(i).replace("▁", " ") for i in plain]
        self.byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int64)
        if any(sp.is_unknown(int(i)) for i in self.byte_ids):
            raise ValueError("the model has no byte pieces, so it can't hold every text")
        self.longest = max(len(t) for t in texts if "  " not in t)
        points = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32)
        ends = np.cumsum([len(t) for t in texts])
        sums, begins = textscan.prefix_hash(_point_codes(points)), np.append(0, ends[:-1])
        starts = np.repeat(begins, ends - begins)
        self.hashes, first = np.unique(textscan.span_hash(sums, starts, np.arange(len(points)) + 1), return_index=True)
        self.ids, self.weights = np.full(len(first), -1, dtype=np.int64), np.zeros(len(first))
        whole = np.searchsorted(self.hashes, textscan.span_hash(sums, begins, ends))
        scores = np.array([sp.get_score(i) for i in plain])
        merges = (scores == np.round(scores)).all()
        weights = (np.arange(len(plain)) + 10.0) ** -sharpness if merges else np.exp(sharpness * scores)
        self.ids[whole], self.weights[whole] = plain, weights
        self.rare = weights.min()
        contents = [b""] * size
        for i, t in zip(plain, texts):
            contents[i] = t.encode()
        for b, i in enumerate(self.byte_ids):
            contents[i] = bytes([b])
        self.sizes = np.array([len(c) for c in contents], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.contents = np.frombuffer(b"".join(contents), dtype=np.uint8)

    def sample(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draws a segmentation of every word; returns all ids and how many each word has.

        Forward filtering runs once for each different word, over all words at
        a time: the states of a word are the places between its characters,
        and the arcs into a state are the pieces that end there. A piece is
        looked for only while some piece starts like the text. The sums of long
        words are rescaled on the way, so a word of any length has one lattice.
        """
        sums = textscan.prefix_hash(_point_codes(points))
        _, first, which = np.unique(textscan.span_hash(sums, starts, ends), return_index=True, return_inverse=True)
        begin, length = starts[first], ends[first] - starts[first]
        base = np.cumsum(length + 1) - length - 1
        state = textscan.gather_ranges(base, length)
        place = textscan.gather_ranges(np.zeros_like(length), length)
        left = np.repeat(length, length) - place
        at = textscan.gather_ranges(begin, length)

        arcs = []
        for size in range(1, min(self.longest, int(length.max())) + 1):
            hashes = textscan.span_hash(sums, at, at + size)
            found = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            known = self.hashes[found] == hashes
            piece = np.where(known, self.ids[found], -1)
            full = np.flatnonzero(piece >= 0)
            arcs.append((state[full] + size, place[full] + size, np.full(len(full), size), piece[full], self.weights[found[full]]))
            if size == 1:
                rare = np.flatnonzero(piece < 0)
                char = points[at[rare]].astype(np.int64)
                arcs.append((state[rare] + 1, place[rare] + 1, np.ones_like(char), -1 - char, np.full(len(char), self.rare)))
            longer = np.flatnonzero(known & (left > size))
            state, place, left, at = state[longer], place[longer], left[longer], at[longer]
        into, place, size, piece, weight = map(np.concatenate, zip(*arcs))
        order = np.argsort(place * (base[-1] + length[-1] + 1) + into, kind="stable")
        into, place, size, piece, weight = (x[order] for x in (into, place, size, piece, weight))
        total = np.zeros(base[-1] + length[-1] + 1)
        total[base] = 1.0
        heads = np.flatnonzero(np.diff(into, prepend=-1))
        bounds = np.searchsorted(place, np.arange(1, int(length.max()) + 2))
        first_head = np.searchsorted(heads, bounds)
        long, recent = np.flatnonzero(length > RESCALE_EVERY), np.arange(self.longest)
        for here, (low, high) in enumerate(zip(bounds[:-1], bounds[1:]), 1):
            part = heads[first_head[here - 1]:first_head[here]]
            weight[low:high] *= total[into[low:high] - size[low:high]]
            total[into[part]] = np.add.reduceat(weight[low:high], part - low)
            weight[low:high] /= total[into[low:high]]
            if here % RESCALE_EVERY == 0:
                long = long[length[long] > here]
                latest = base[long] + here
                total[latest[:, None] - recent[:here + 1]] /= total[latest][:, None]
        upto = np.cumsum(weight)
        upto -= np.repeat(np.append(0.0, upto[heads[1:] - 1]), np.diff(np.append(heads, len(into))))
        upto[np.append(heads[1:], len(into)) - 1] = 2.0
        first_arc = np.zeros(len(total), dtype=np.int64)
        first_arc[into[heads]] = heads

        live, draw, steps = np.arange(len(starts)), seeds.copy(), []
        state, left = (base + length)[which], length[which]
        while len(live):
            draw += _STEP
            uniform = (textscan.mix(draw) >> np.uint64(11)).astype(np.float64) * 2.0 ** -53
            arc = first_arc[state]
            behind = np.flatnonzero(upto[arc] <= uniform)
            while len(behind):
                arc[behind] += 1
                behind = behind[upto[arc[behind]] <= uniform[behind]]
            steps.append((live, piece[arc]))
            left = left - size[arc]
            more = left > 0
            live, state, left, draw = live[more], (state - size[arc])[more], left[more], draw[more]
        counts = np.zeros(len(starts), dtype=np.int64)
        for live, _ in steps:
            counts[live] += 1
        slot = np.cumsum(counts)
        drawn = np.empty(slot[-1], dtype=np.int64)
        for live, pieces in steps:
            slot[live] -= 1
            drawn[slot[live]] = pieces
        return self._spell(drawn, counts)

    def _spell(self, drawn: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replaces characters without a piece (negative) by their byte pieces."""
        rare = np.flatnonzero(drawn < 0)
        if not len(rare):
            return drawn, counts
        raw = [self.byte_ids[list(chr(-1 - c).encode())] for c in drawn[rare].tolist()]
        extra = np.array([len(r) for r in raw])
        sizes = np.ones(len(drawn), dtype=np.int64)
        sizes[rare] = extra
        out = np.repeat(drawn, sizes)
        out[textscan.gather_ranges((np.cumsum(sizes) - sizes)[rare], extra)] = np.concatenate(raw)
        ends = np.cumsum(counts)
        return out, np.diff(np.append(0, np.cumsum(sizes)[ends - 1]))

    def decode(self, ids: np.ndarray) -> bytes:
        """The text's UTF-8 bytes, with the leading space that encoding adds."""
        return self.contents[textscan.gather_ranges(self.starts[ids], self.sizes[ids])].tobytes()


@lru_cache(maxsize=2)
def lattice(model: str, sharpness: float) -> PieceLattice:
    """One lattice for each model and Python worker."""
    return PieceLattice(model, sharpness)


def unit_spans(points: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words with the space before them; a run without spaces is one word, however long."""
    head = points == 0x20
    head[offsets[:-1]] = True
    starts = np.flatnonzero(head)
    return starts, np.append(starts[1:], len(points))


def _drawn(table: PieceLattice, points: np.ndarray, starts: np.ndarray, ends: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Samples a chunk in parts of whole words, so that only one part's lattices are in memory."""
    first, found = 0, []
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + PART_CHARACTERS, side="right")))
        low, high = int(starts[first]), int(ends[last - 1])
        found.append(table.sample(points[low:high], starts[first:last] - low, ends[first:last] - low, seeds[first:last]))
        first = last
    ids, counts = zip(*found)
    return np.concatenate(ids), np.concatenate(counts)


def _segment(model: str, sharpness: float, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = lattice(model, sharpness)
        for batch in batches:
            for row, data, offsets in textscan.text_chunks(batch.column(1), 2 * textscan.CHUNK_BYTES):
                keys = batch.column(0).slice(row, len(offsets) - 1)
                spaced = np.insert(data, offsets[:-1], 0x20)
                _, points, at = textscan.code_points(spaced, offsets + np.arange(len(offsets)))
                starts, ends = unit_spans(points, at)
                units = np.searchsorted(starts, at)
                sizes = np.diff(units)
                place = textscan.gather_ranges(np.zeros_like(sizes), sizes).astype(np.uint64)
                row_seed = textscan.mix(keys.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.uint64) + np.uint64(seed))
                ids, counts = _drawn(table, points, starts, ends, np.repeat(row_seed, sizes) ^ textscan.mix(place * _UNIT))
                stops = np.append(0, np.cumsum(counts))[units]
                decoded = [hashlib.sha256(table.decode(ids[a:b])[1:]).hexdigest() for a, b in zip(stops[:-1].tolist(), stops[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(np.diff(stops)), pa.ListArray.from_arrays(pa.array(stops.astype(np.int32)), pa.array(ids.astype(np.int32))),
                     pa.array(decoded)], names=["id", "n_pieces", "piece_ids", "decoded_sha256"])
    return run


def sampled_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text",
                   sharpness: float = 1.0, seed: int = 0) -> DataFrame:
    """One sampled segmentation of each text, the same whenever the row and the seed are.

    Forward filtering sums the weights of all segmentations of a word, and
    backward sampling draws one in proportion to its weight. Pieces that span
    a space between words aren't used. A run without spaces, such as Chinese
    text or a long URL, is one word with one lattice, which takes some 200 bytes
    of memory for each of its characters. ``model`` is the path of a SentencePiece
    file with byte pieces that every executor can open.

    Returns the id column, ``n_pieces``, ``piece_ids`` and ``decoded_sha256``,
    the SHA-256 of the UTF-8 text decoded from the pieces; it equals that of
    the input. A NULL text counts as empty, which is one space piece. Rows
    with equal ids and texts are segmented alike; rows without id share a key.
    """
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        _segment(model, sharpness, seed), "id long, n_pieces long, piece_ids array<int>, decoded_sha256 string"
    ).withColumnRenamed("id", id_col)


def decode_pieces(ids: list[int], model: str) -> str:
    """The text of a segmentation made by ``sampled_pieces``."""
    return lattice(model, 1.0).decode(np.array(ids, dtype=np.int64)).decode()[1:]
