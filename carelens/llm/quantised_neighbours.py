"""Near-duplicate embeddings by product quantisation with exact reranking."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.components import connected_components
from carelens.llm.storage import keep

SAMPLE_ROWS = 20_000
LISTS = 32
PARTS = 8
CODES = 32
BLOCK_ROWS = 4096


def _centres(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Lloyd's k-means from evenly spread rows; empty clusters keep their centre."""
    centres = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)].copy()
    for _ in range(rounds):
        own = (points @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)
        for i in np.unique(own):
            centres[i] = points[own == i].mean(axis=0)
    return centres


def fit_quantiser(sample: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Coarse centres and one codebook for the residuals of each subspace."""
    centres = _centres(sample, LISTS)
    residuals = sample - centres[(sample @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)]
    return centres, [_centres(part, CODES) for part in np.array_split(residuals, min(PARTS, sample.shape[1]), axis=1)]


def _no_quantiser(width: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """One list and one code at the origin, for lengths too rare to be in the sample: all their vectors are compared exactly."""
    return np.zeros((1, width)), [np.zeros((1, width))]


def _unit(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values ** 2).sum(axis=1, keepdims=True))


def _by_width(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of each vector length."""
    widths = batch.column(4).to_numpy()
    order = np.argsort(widths, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(widths[order])) + 1):
        if len(rows):
            yield batch if len(rows) == len(batch) else batch.take(pa.array(rows))


def _probes(quantisers: dict[int, tuple[np.ndarray, list[np.ndarray]]], radius: float):
    """Deals every vector to its own list, and as a query to each list that can hold a neighbour.

    A neighbour in another list lies beyond the plane halfway between both
    centres, so lists whose plane is further away than the radius are left out.
    """
    between_all = {width: np.sqrt(((centres[:, None] - centres) ** 2).sum(axis=2)) for width, (centres, _) in quantisers.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _by_width(whole)):
            width = batch.column(4)[0].as_py()
            centres = quantisers.get(width, _no_quantiser(width))[0]
            between = between_all.get(width, np.zeros((1, 1)))
            x = _unit(batch.column(3))
            far = (centres ** 2).sum(axis=1) - 2 * x @ centres.T
            own = far.argmin(axis=1)
            margin = (far - far.min(axis=1, keepdims=True)) / np.maximum(2 * between[own], 1e-12)
            row, near = np.nonzero(margin <= radius + 1e-9)
            yield pa.RecordBatch.from_arrays(
                [c.take(pa.array(row)) for c in batch.columns] + [pa.array(near.astype(np.int32)), pa.array(near == own[row])],
                names=["id", "label", "n", "embedding", "width", "list", "listed"])
    return run


def _forest(links: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> list[tuple[int, int]]:
    """Edges that connect whatever the link matrix connects."""
    group, edges = {}, []
    root = np.arange(len(columns))
    for i in np.flatnonzero(links.any(axis=1)).tolist():
        found = np.flatnonzero(links[i])
        roots, first = np.unique(root[found], return_index=True)
        edges += [(int(rows[i]), int(columns[j])) for j in found[first]]
        if len(roots) > 1:
            root[np.isin(root, roots)] = roots[0]
    return edges


def _search(quantisers: dict[int, tuple[np.ndarray, list[np.ndarray]]], cosine: float):
    radius = math.sqrt(2 - 2 * cosine)

    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        x = _unit(group["embedding"].combine_chunks() if isinstance(group["embedding"], pa.ChunkedArray) else group["embedding"])
        ids, sizes = group["id"].to_numpy(), group["n"].to_numpy()
        base = np.flatnonzero(group["base"].to_numpy(zero_copy_only=False))
        queries = np.flatnonzero(group["query"].to_numpy(zero_copy_only=False))
        out: list[tuple[int, int, int]] = []
        if len(base) and len(queries):
            centres, books = quantisers.get(x.shape[1], _no_quantiser(x.shape[1]))
            centre = centres[group["list"][0].as_py()]
            stored, error, at, codes = x[base] - centre, np.zeros(len(base)), 0, []
            for book in books:
                part = stored[:, at:at + book.shape[1]]
                code = ((book ** 2).sum(axis=1) - 2 * part @ book.T).argmin(axis=1)
                error += ((part - book[code]) ** 2).sum(axis=1)
                codes.append(code)
                at += book.shape[1]
            limit = (radius + np.sqrt(error) + 1e-9) ** 2
            for low in range(0, len(queries), 256):
                q = queries[low:low + 256]
                asked, at, distance = x[q] - centre, 0, np.zeros((len(q), len(base)))
                for book, code in zip(books, codes):
                    part = asked[:, at:at + book.shape[1]]
                    table = (part ** 2).sum(axis=1, keepdims=True) - 2 * part @ book.T + (book ** 2).sum(axis=1)
                    distance += table[:, code]
                    at += book.shape[1]
                links = distance <= limit
                some = np.flatnonzero(links.any(axis=0))
                exact = np.zeros_like(links)
                exact[:, some] = links[:, some] & (x[q] @ x[base[some]].T >= cosine)
                exact &= ids[q][:, None] != ids[base]
                counts = exact @ sizes[base]
                out += [(int(a), int(a), int(n)) for a, n in zip(ids[q], counts) if n]
                out += [(a, b, 0) for a, b in _forest(exact, ids[q], ids[base])]
        a, b, n = zip(*out) if out else ((), (), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "n": pa.array(n, pa.int64())})
    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label") -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``cosine``, in double precision.

    Equal vectors are one class. Classes are coded by coarse lists and
    residual subspace codes, fitted on about ``SAMPLE_ROWS`` rows; all of them
    are indexed. Each class is a query to every list that can hold a
    neighbour, looks up asymmetric distances there, and compares exactly what
    the quantisation error can't rule out, so no link is missed. Large lists
    are dealt out in blocks of queries and of stored vectors.

    Returns one row per input row: the id column, ``n_links`` (other rows
    linked directly), ``component_id`` (smallest id reachable) and ``kept``.
    Vectors that are NULL, empty or zero, hold NULL or non-finite components
    or have no label or id, link with nothing. Vectors of different lengths
    never link, and each length has a quantiser of its own. Repeated rows count as linked rows.
    """
    values = F.col("embedding")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("embedding"))
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.exists(values, lambda v: v != 0)
                        & F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != math.inf)))
    classes = keep(usable.groupBy("label", "embedding").agg(F.min("id").alias("id"), F.count("*").alias("n"))
                   .select("id", "label", "n", "embedding", F.size("embedding").alias("width")), "classes")
    share = min(1.0, SAMPLE_ROWS / max(1, classes.count()))
    sample = classes.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).select("embedding", "width").toArrow()
    quantisers = {width: fit_quantiser(_unit(sample.filter(pc.equal(sample["width"], width))["embedding"].combine_chunks()))
                  for width in pc.unique(sample["width"]).to_pylist()}

    kind = classes.schema["label"].dataType.simpleString()
    probes = keep(classes.mapInArrow(_probes(quantisers, math.sqrt(2 - 2 * cosine)),
                                     f"id long, label {kind}, n long, embedding array<double>, width int, list int, listed boolean"), "probes")
    sizes = probes.groupBy("label", "width", "list").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("asks"), F.ceil(F.sum(F.col("listed").cast("int")) / BLOCK_ROWS).cast("int").alias("holds")).where("holds > 0")
    both = probes.join(sizes, ["label", "width", "list"])
    spot = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    every = lambda n: F.sequence(F.lit(0), n - 1)
    asked = both.withColumn("p", spot(F.col("asks"))).withColumn("q", F.explode(every(F.col("holds")))).withColumn("query", F.lit(True)).withColumn("base", F.lit(False))
    held = both.where("listed").withColumn("q", spot(F.col("holds"))).withColumn("p", F.explode(every(F.col("asks")))).withColumn("query", F.lit(False)).withColumn("base", F.lit(True))
    columns = ["id", "label", "n", "embedding", "width", "list", "p", "q", "query", "base"]
    found = keep(asked.select(columns).union(held.select(columns)).groupBy("label", "width", "list", "p", "q").applyInArrow(
        _search(quantisers, cosine), "a long, b long, n long"), "links")

    linked = found.groupBy("a").agg(F.sum("n").alias("links"))
    groups = connected_components(found.select("a", "b"))
    known = (classes.join(linked, F.col("id") == F.col("a"), "left").join(groups, F.col("id") == F.col("node"), "left")
             .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    return (rows.join(known, ["label", "embedding"], "left").select(
        F.col("id").alias(id_col), F.when(F.col("id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False))))
