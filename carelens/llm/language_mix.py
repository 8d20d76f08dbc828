"""Languages of documents, as a mixture estimated from n-gram likelihoods."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm import textscan

BUCKETS = 1 << 16
SEGMENT_WORDS = 6
ROUNDS = 12

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_FOLD[~_LETTERS] = 32


def _grams(data: np.ndarray) -> np.ndarray:
    """Bucket of the four bytes that end at each place; all signs but letters are alike."""
    x = _FOLD[data]
    code = x.copy()
    for k in (1, 2, 3):
        code[k:] |= x[:-k] << np.uint32(8 * k)
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(16)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for row, data, offsets in textscan.text_chunks(batch.column(1)):
            grams = _grams(data)
            names = batch.column(0).slice(row, len(offsets) - 1).to_pylist()
            for i, name in enumerate(names):
                if name not in counts:
                    counts[name] = np.zeros(BUCKETS, dtype=np.int64)
                part = grams[offsets[i] + 3:offsets[i + 1]]
                if len(part):
                    counts[name] += np.bincount(part, minlength=BUCKETS)
    for name, table in counts.items():
        full = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(full), pa.string()), pa.array(full), pa.array(table[full])], names=["lang", "bucket", "n"])


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Log-probabilities of hashed n-grams in each language, from all labelled rows.

    The counts are summed in Spark; what reaches the driver is one number for
    each language and bucket. Rows without text or language are left out.
    """
    rows = labelled.select(F.col(lang_col).cast("string"), F.col(text_col).cast("string")).dropna()
    counts = rows.mapInArrow(_count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(names)), 0.5)
    table[counts["bucket"].to_numpy(), np.searchsorted(names, counts["lang"]) if names else []] += counts["n"].to_numpy()
    return names, np.log(table / table.sum(axis=0)).astype(np.float32)


def _mixture(likelihood: np.ndarray, of: np.ndarray, starts: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation of every text's language shares; also the log-likelihood reached."""
    n = np.diff(np.append(starts, len(of)))[:, None]
    for _ in range(ROUNDS):
        joint = likelihood * share[of]
        share = np.add.reduceat(joint / joint.sum(axis=1, keepdims=True), starts, axis=0) / n
        share = np.maximum(share, 1e-9) * (share > 0)
    return share, np.add.reduceat(np.log((likelihood * share[of]).sum(axis=1)), starts)


def language_shares(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Shares of the languages in each text; zeros where it has no letter.

    The parts that a mixture is made of are segments of a few words. For each
    number of languages, the most frequent ones are fitted again alone, and
    the number with the best likelihood less half the logarithm of the number
    of segments per language is taken.
    """
    shares = np.zeros((len(offsets) - 1, table.shape[1]))
    starts, _ = textscan.runs(_LETTERS[data], offsets)
    text = np.searchsorted(offsets, starts, side="right") - 1
    if not len(starts) or not table.shape[1]:
        return shares
    first = np.flatnonzero(np.diff(text, prepend=-1))
    place = np.arange(len(starts)) - np.repeat(first, np.diff(np.append(first, len(starts))))
    chosen = place % SEGMENT_WORDS == 0
    starts, text = starts[chosen], text[chosen]
    first = np.flatnonzero(np.diff(text, prepend=-1))
    of = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(text))))
    score = np.add.reduceat(table[_grams(data)], starts, axis=0).astype(np.float64)
    likelihood = np.exp(np.maximum(score - score.max(axis=1, keepdims=True), -60))
    size = np.diff(np.append(first, len(text)))
    width = table.shape[1]
    full, reached = _mixture(likelihood, of, first, np.full((len(first), width), 1 / width))
    best, value = full, reached - width * np.log(size + 1) / 2
    order = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
    for k in range(1, width):
        share, reached = _mixture(likelihood, of, first, (order < k) / k)
        better = reached - k * np.log(size + 1) / 2 > value
        value = np.where(better, reached - k * np.log(size + 1) / 2, value)
        best = np.where(better[:, None], share, best)
    shares[text[first]] = best / best.sum(axis=1, keepdims=True)
    return shares


def language_evidence(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> np.ndarray:
    """By how much the languages explain each text better than chance does.

    That is the log-likelihood of the n-grams that end in a letter, in the
    best language for each text, less that of evenly spread n-grams. Texts
    without such n-grams, and all texts if there are no languages, have 0.
    """
    whole = _LETTERS[data]
    for k in range(3):
        whole[np.minimum(offsets[:-1] + k, offsets[1:] - 1)[np.diff(offsets) > 0]] = False
    at = np.flatnonzero(whole)
    if not len(at) or not table.shape[1]:
        return np.zeros(len(offsets) - 1)
    text = np.searchsorted(offsets, at, side="right") - 1
    first = np.flatnonzero(np.diff(text, prepend=-1))
    n = np.diff(np.append(first, len(at)))
    evidence = np.zeros(len(offsets) - 1)
    evidence[text[first]] = np.add.reduceat(table[_grams(data)[at]], first, axis=0, dtype=np.float64).max(axis=1) + n * np.log(BUCKETS)
    return evidence


def _predict(names: list[str], table: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in textscan.text_chunks(batch.column(1)):
                ids = batch.column(0).slice(row, len(offsets) - 1)
                shares = language_shares(data, offsets, table)
                ascii_letters = np.concatenate([[0], np.cumsum(_LETTERS[data] & (data < 128))])[offsets]
                blank = np.diff(ascii_letters) == 0
                for i in np.flatnonzero(blank).tolist():
                    blank[i] = not any(map(str.isalpha, data[offsets[i]:offsets[i + 1]].tobytes().decode()))
                shares[blank] = 0
                top = shares.argmax(axis=1) if names else []
                known = shares.any(axis=1)
                used = [np.flatnonzero(s > 0.01) for s in shares]
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array([names[t] if k else "und" for t, k in zip(top, known)] if names else ["und"] * len(ids), pa.string()),
                    pa.array(shares.max(axis=1, initial=0.0)),
                    pa.array([[names[j] for j in u] for u in used], pa.list_(pa.string())),
                    pa.array([s[u].tolist() for s, u in zip(shares, used)], pa.list_(pa.float64())),
                    pa.array(language_evidence(data, offsets, table), mask=blank)],
                    names=["id", "lang_pred", "score", "languages", "shares", "evidence"])
    return run


def document_languages(docs: DataFrame, model: tuple[list[str], np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The languages of every text and their shares.

    Returns the id column, ``lang_pred`` (largest share), its share ``score``,
    the selected ``languages`` with their ``shares``, and ``evidence``: how much
    better than chance they explain the text (``language_evidence``; NULL
    without any letter). ``und`` with score 0 stands for texts that are NULL or
    have no letter, and for all texts if no language was learned. Ids play no part, so
    repeated rows and rows without id are treated like any other.
    """
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string")).mapInArrow(
        _predict(*model), f"id {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double, languages array<string>, shares array<double>, evidence double"
    ).withColumnRenamed("id", id_col)
