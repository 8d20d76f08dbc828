"""Document fingerprints from locally consistent parsing."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm import textscan
from carelens.llm.storage import keep

LEVELS = 3
DIGITS = 128

_MULTIPLIERS = (textscan.random_words(23, DIGITS) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_RUN = textscan.random_words(29, 1)[0]


def _toss(names: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Deterministic coin tossing: a name becomes the lowest bit place where it differs from the one before, and that bit.

    Neighbours that differ stay different, while the range of names shrinks to its logarithm.
    """
    one = names.dtype.type(1)
    before = np.empty_like(names)
    before[1:] = names[:-1]
    before[heads] = names[heads] ^ one
    apart = names ^ before
    place = np.bitwise_count((apart & (~apart + one)) - one)
    return (2 * place + ((names >> place.astype(names.dtype)) & one).astype(np.uint8)).astype(np.uint8)


def parse_phrases(names: np.ndarray, offsets: np.ndarray, short: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Names of the next level's phrases, and the offsets of each text's phrases.

    A run of equal names is one symbol. Phrases start where the tossed labels
    (fewer than six) have a local maximum, which depends on a few neighbours
    only; so equal substrings are cut alike but for their ends. ``short``: a
    smaller value that tells the names apart, to toss coins with.
    """
    if not len(names):
        return names, offsets
    text_heads = offsets[:-1][np.diff(offsets) > 0]
    new = np.append(True, names[1:] != names[:-1])
    new[text_heads] = True
    runs = np.flatnonzero(new)
    length = np.diff(np.append(runs, len(names)))
    symbols = names[runs]
    long = length > 1
    symbols[long] = textscan.mix(symbols[long] + length[long].astype(np.uint64) * _RUN)
    heads = np.searchsorted(runs, text_heads)
    labels = _toss(symbols if short is None else short[runs], heads)
    for _ in range(3 if short is None else 2):
        labels = _toss(labels, heads)
    cut = np.zeros(len(symbols), dtype=bool)
    cut[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    cut[heads[1:] - 1] = False
    cut[heads] = True
    starts = np.flatnonzero(cut)
    phrases = textscan.span_hash(textscan.prefix_hash(symbols), starts, np.append(starts[1:], len(symbols)))
    return phrases, np.searchsorted(starts, np.searchsorted(runs, offsets))


def fingerprints(texts: list[str]) -> list[str]:
    """Hexadecimal fingerprints; '' for an empty text.

    Each digit holds the low bits of the least phrase name under one order, so
    two fingerprints agree in a digit as often as their texts share phrases.
    """
    out = []
    for _, data, offsets in textscan.text_chunks(pa.array(texts, pa.large_string())):
        names, at = parse_phrases(textscan.BYTE_CODES[data], offsets, data)
        for _ in range(LEVELS - 1):
            names, at = parse_phrases(names, at)
        full = np.flatnonzero(np.diff(at) > 0)
        digits = np.zeros((len(full), DIGITS), dtype=np.uint8)
        short = (names >> np.uint64(32)).astype(np.uint32)
        for i, m in enumerate(_MULTIPLIERS if len(full) else []):
            least = np.minimum.reduceat(short * m, at[:-1][full])
            digits[:, i] = (least * np.uint32(0x9E3779B1)) >> np.uint32(28)
        packed = (digits[:, ::2] << 4 | digits[:, 1::2]).tobytes().hex()
        part = [""] * (len(offsets) - 1)
        for k, i in enumerate(full.tolist()):
            part[i] = packed[k * DIGITS:(k + 1) * DIGITS]
        out += part
    return out


def likeness(a: str, b: str) -> float:
    """Estimated share of common phrases, 0 to 1; digits that agree by chance are discounted."""
    if not a or not b:
        return float(a == b)
    agree = np.frombuffer(a.encode(), np.uint8) == np.frombuffer(b.encode(), np.uint8)
    return max(0.0, (float(agree.mean()) - 1 / 16) / (15 / 16))


_FIELDS = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
_ROW = "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compared(ids: list, texts: list[str], following: list[str]) -> list[list]:
    """Columns of the result for texts whose next texts are known."""
    edited = []
    for text, after in zip(texts, following):
        n = len(text) // 4
        edited.append(text[:len(text) - n] + after[:n])
    prints = fingerprints(texts + edited + following[-1:])
    own, changed, last = prints[:len(texts)], prints[len(texts):2 * len(texts)], prints[2 * len(texts):]
    return [ids, [len(t) for t in texts], [hashlib.sha256(e.encode()).hexdigest() for e in edited], own, changed,
            [likeness(a, b) for a, b in zip(own, changed)], [likeness(a, b) for a, b in zip(own, own[1:] + last)]]


def _batch(columns: list[list], more: list[list]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2, pa.int64(), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns + more, kinds)],
                                      names=(_FIELDS + ["part", "first_text", "last_text"])[:len(columns + more)])


def _within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares each row with the next one; the partition's last row is handed on with its first text."""
    first, ids, texts, size = None, [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            first = text if first is None else first
            ids.append(key)
            texts.append(text)
            size += len(text)
            if size > textscan.CHUNK_BYTES and len(ids) > 1:
                yield _batch(_compared(ids[:-1], texts[:-1], texts[1:]), [[None] * (len(ids) - 1)] * 3)
                ids, texts, size = ids[-1:], texts[-1:], len(texts[-1])
    if len(ids) > 1:
        yield _batch(_compared(ids[:-1], texts[:-1], texts[1:]), [[None] * (len(ids) - 1)] * 3)
    if ids:
        yield _batch([ids[-1:], *[[None]] * 6], [[TaskContext.get().partitionId()], [first], texts[-1:]])


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, text, after in zip(*[c.to_pylist() for c in batch.columns]):
            yield _batch(_compared([key], [text], [after]), [])


def document_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all texts and of edited texts, with how alike they are.

    The edited text has its last quarter of characters replaced by the first
    as many of the next document by ascending id (after the last: the first).
    The texts are range-partitioned once by id; each partition compares its
    own neighbours, and one row of each partition is compared with the first
    text of the next.

    Returns the id column, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to the
    edited and to the next text). NULL counts as empty text; rows without id
    come first, and rows with equal ids are ordered by their texts' hashes.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    parsed = keep(rows.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text")).mapInArrow(
        _within, _ROW + ", part long, first_text string, last_text string"), "fingerprints")
    edges = parsed.where("part is not null")
    order = Window.orderBy("part")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = F.coalesce(F.lead("first_text").over(order), F.first("first_text").over(whole))
    last = edges.select("id", "last_text", following.alias("next_text")).mapInArrow(_across, _ROW)
    return parsed.where("part is null").select(_FIELDS).union(last).withColumnRenamed("id", id_col)
