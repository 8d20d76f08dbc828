"""Near-duplicate documents by min-max hashing of word shingles."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm import textscan
from carelens.llm.components import connected_components
from carelens.llm.storage import keep

BAND_ROWS = 6
MISS_RATE = 1e-7
BLOCK_SHINGLES = 3_000_000

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_FOLDED = textscan.BYTE_CODES.copy()
_FOLDED[65:91] = _FOLDED[97:123]
_PLACES = textscan.random_words(11, 64) | np.uint64(1)


def band_count(threshold: float) -> int:
    """Even number of bands that miss a pair at the threshold once in 1 / MISS_RATE."""
    bands = math.log(MISS_RATE) / math.log(1 - threshold ** BAND_ROWS)
    return 2 * math.ceil(bands / 2)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and how many each text has.

    A text with fewer than ``width`` words has all of them as its only shingle.
    """
    starts, ends = textscan.runs(~_SPACES[data], offsets)
    words = textscan.span_hash(textscan.prefix_hash(_FOLDED[data]), starts, ends)
    first = np.searchsorted(starts, offsets)
    n_words, first = np.diff(first), first[:-1]
    n = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    padded = np.concatenate([words, np.zeros(width, dtype=np.uint64)])
    combined = np.zeros(len(words), dtype=np.uint64)
    for k in range(width):
        combined += padded[k:k + len(words)] * _PLACES[k]
    for short in range(1, width):
        at = first[n_words == short]
        combined[at] = np.uint64(short) + sum(words[at + k] * _PLACES[k] for k in range(short))
    shingles = textscan.mix(combined[textscan.gather_ranges(first, n)])
    edges = np.concatenate([[0], np.cumsum(n)])
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        shingles[a:b].sort()
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[edges[:-1][n > 0]] = True
    counts = np.diff(np.concatenate([[0], np.cumsum(new)])[edges])
    return shingles[new], counts


def band_keys(shingles: np.ndarray, counts: np.ndarray, bands: int) -> np.ndarray:
    """One row of band keys for each non-empty set.

    Every multiplier orders the shingles once, and both the smallest and the
    largest value are kept. A band joins either minima or maxima of different
    orders, so it agrees with probability similarity ** BAND_ROWS.
    """
    starts = np.cumsum(counts) - counts
    half = bands // 2
    keys = np.zeros((len(counts), bands), dtype=np.uint64)
    if not len(counts):
        return keys
    multipliers = (textscan.random_words(7, BAND_ROWS * half) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    order = np.empty_like(short)
    for i, m in enumerate(multipliers):
        np.multiply(short, m, out=order)
        band, place = i // BAND_ROWS, _PLACES[i % BAND_ROWS]
        keys[:, band] += (np.minimum.reduceat(order, starts).astype(np.uint64) + np.uint64(1)) * place
        keys[:, half + band] += (np.maximum.reduceat(order, starts).astype(np.uint64) + np.uint64(1)) * place
    return textscan.mix(keys + np.arange(bands, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019))


def _signatures(width: int, bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in textscan.text_chunks(batch.column(1)):
                shingles, counts = shingle_sets(data, offsets, width)
                full = counts > 0
                starts = (np.cumsum(counts) - counts)[full]
                digests = np.zeros((2, len(counts)), dtype=np.uint64)
                if full.any():
                    for i in range(2):
                        digests[i, full] = np.add.reduceat(textscan.mix(shingles ^ _PLACES[20 + i]), starts)
                keys = band_keys(shingles, counts[full], bands).view(np.int64)
                lists = np.concatenate([[0], np.cumsum(full * bands)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(counts)), pa.array(counts.astype(np.int64)),
                    pa.array(digests[0].view(np.int64)), pa.array(digests[1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(lists), pa.array(keys.ravel()))],
                    names=["id", "n_shingles", "d1", "d2", "bands"])
    return run


def similar_pairs(shingles: np.ndarray, counts: np.ndarray, threshold: Fraction, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs of sets that join all sets linked at the threshold, as a forest.

    Two sets can only reach the threshold if they share one of their rarest
    elements, so only sets that do are compared, by exact intersection, and
    only while they aren't joined yet. ``side``: only sets of different sides
    are compared.
    """
    n = len(counts)
    ends = np.cumsum(counts)
    starts = ends - counts
    _, codes, uses = np.unique(shingles, return_inverse=True, return_counts=True)
    rank = np.empty(len(uses), dtype=np.int64)
    rank[np.argsort(uses, kind="stable")] = np.arange(len(uses))
    tokens = rank[codes]
    for a, b in zip(starts.tolist(), ends.tolist()):
        tokens[a:b].sort()
    num, den = threshold.numerator, threshold.denominator
    prefix = counts - (-(-counts * num // den)) + 1
    prefix[counts == 0] = 0
    at = textscan.gather_ranges(starts, prefix)
    owner = np.repeat(np.arange(n), prefix)
    order = np.argsort(tokens[at], kind="stable")
    listed, owners = tokens[at][order], owner[order]
    low = np.searchsorted(listed, tokens[at], "left")
    own = np.empty(len(order), dtype=np.int64)
    own[order] = np.arange(len(order))
    before = np.cumsum(prefix) - prefix

    root = np.arange(n)
    members = [[i] for i in range(n)]
    found: list[tuple[int, int]] = []
    mark = np.zeros(len(uses), dtype=bool)
    for i in range(n):
        span = slice(before[i], before[i] + prefix[i])
        near = np.unique(owners[textscan.gather_ranges(low[span], own[span] - low[span])])
        near = near[(root[near] != root[i]) & (counts[near] * den >= counts[i] * num) & (counts[i] * den >= counts[near] * num)]
        if side is not None:
            near = near[side[near] != side[i]]
        if not len(near):
            continue
        mine = tokens[starts[i]:ends[i]]
        mark[mine] = True
        step = 1
        while len(near):
            part, near = near[:step], near[step:]
            edge = np.cumsum(counts[part]) - counts[part]
            shared = np.add.reduceat(mark[tokens[textscan.gather_ranges(starts[part], counts[part])]].astype(np.int64), edge)
            for j in part[shared * den >= (counts[part] + counts[i] - shared) * num].tolist():
                if root[i] != root[j]:
                    found.append((i, j))
                    keep_, drop = sorted((root[i], root[j]), key=lambda r: -len(members[r]))
                    root[members[drop]] = keep_
                    members[keep_] += members[drop]
            near = near[root[near] != root[i]]
            step *= 4
        mark[mine] = False
    return found


def _confirm(width: int, threshold: Fraction):
    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        sets, sizes = [], []
        for _, data, offsets in textscan.text_chunks(group["text"]):
            shingles, counts = shingle_sets(data, offsets, width)
            sets.append(shingles)
            sizes.append(counts)
        side = group["block"].to_numpy() if group["p"][0] != group["q"][0] else None
        pairs = similar_pairs(np.concatenate(sets), np.concatenate(sizes), threshold, side)
        ids = group["id"].to_numpy()
        ends = np.array(pairs, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": ids[ends[:, 0]], "b": ids[ends[:, 1]]})
    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    threshold: str | Fraction = "0.8") -> DataFrame:
    """Groups of documents whose word-shingle sets have a Jaccard similarity of ``threshold`` or more.

    1. Texts with the same set form a class, named by its smallest id.
    2. Classes that agree in a band of their min-max signature may be similar.
       Only the smallest of a band is paired with the others; components of
       these pairs hold every similar pair that shares any band.
    3. Inside a component the full sets are compared. Large components are
       dealt out in pairs of blocks, so no task has to hold one whole.

    Returns one row per input row: ``id_col``, ``n_shingles``, ``component_id``
    (smallest id reachable over links, its own included) and ``kept`` (whether
    that is the row itself). Empty, blank and NULL texts have no shingles and
    are linked with nothing. Rows that share an id count as one document. A
    row without id gets the component of its text and isn't kept. Other
    columns of ``docs`` are ignored.
    """
    threshold = Fraction(threshold)
    bands = band_count(float(threshold))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = keep(texts.mapInArrow(
        _signatures(width, bands), "id long, n_shingles long, d1 long, d2 long, bands array<long>"), "signatures")

    sets = keep(signed.where("n_shingles > 0 and id is not null").groupBy("d1", "d2", "n_shingles")
                .agg(F.min(F.struct("id", "bands")).alias("least"))
                .select("d1", "d2", "n_shingles", "least.*"), "sets")
    banded = sets.select("id", F.explode("bands").alias("band"))
    first = banded.groupBy("band").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1").drop("n")
    maybe = connected_components(banded.join(first, "band").select(F.col("least").alias("a"), F.col("id").alias("b")))

    sized = maybe.union(maybe.select("component", "component").distinct()).join(
        sets.groupBy("id").agg(F.sum("n_shingles").alias("n")), F.col("node") == F.col("id")).select("id", "component", "n")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    dealt = (sized.join(blocks, "component")
             .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", "component", "block", F.least("block", "other").alias("p"), F.greatest("block", "other").alias("q")))
    links = (dealt.join(texts, "id").groupBy("component", "p", "q")
             .applyInArrow(_confirm(width, threshold), "a long, b long"))
    linked = connected_components(links)

    named = sets.select("d1", "d2", F.col("id").alias("least")).join(
        linked, F.col("least") == F.col("node"), "left").select("d1", "d2", F.coalesce("component", "least").alias("found"))
    return (signed.drop("bands").join(named, ["d1", "d2"], "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("found", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False))))
