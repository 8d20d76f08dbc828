"""Toxicity of documents: calibrated boosted trees over dense text features."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm import textscan
from carelens.llm.storage import keep

NEAR_WORDS = 5
#: Least log-likelihood ratio (five standard errors) of a word's share of toxic texts against that of all texts to enter the lexicon.
LEAST_SIGNIFICANCE = 25.0
#: Bytes of the word starts that are learned beside whole words, for inflected forms.
START_BYTES = (4, 5, 6)

#: Words that address a reader directly.
SECOND_PERSON = "you your yours yourself tu te toi ton vous votre vos du dich dir dein deine ihr euch usted ustedes tú ti".split()

_CODES = textscan.BYTE_CODES.copy()
_CODES[65:91] = _CODES[97:123]
for _sign, _letter in zip(b"013457@$", b"oieastas"):
    _CODES[_sign] = _CODES[_letter]
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_SIGN = np.zeros(256, dtype=bool)
_SIGN[list(b"0123456789@$")] = True
_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[65:91] = True
_LOUD = np.zeros(256, dtype=bool)
_LOUD[list(b"!?#*%&$^~")] = True


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every word and its starts, its text, and whether it has digits or signs; these are read as letters they resemble."""
    starts, ends = textscan.runs(_LETTER[data] | _SIGN[data], offsets)
    letters = np.append(0, np.cumsum(_LETTER[data]))
    kept = letters[ends] > letters[starts]
    starts, ends = starts[kept], ends[kept]
    sums = textscan.prefix_hash(_CODES[data])
    forms = [textscan.span_hash(sums, starts, ends)]
    forms += [textscan.span_hash(sums, starts, np.minimum(starts + n, ends)) ^ np.uint64(n) for n in START_BYTES]
    return np.stack(forms), np.searchsorted(offsets, starts, side="right") - 1, letters[ends] - letters[starts] < ends - starts


def _second_person() -> np.ndarray:
    text = [w.encode() for w in SECOND_PERSON]
    data = np.frombuffer(b"".join(text), dtype=np.uint8)
    return np.sort(_words(data, np.cumsum([0] + [len(t) for t in text]))[0][0])


def text_features(data: np.ndarray, offsets: np.ndarray, lexicon: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """One row of dense features for each text; all are 0 for an empty one.

    ``lexicon`` holds sorted word hashes and their log-odds. A word counts as
    much as the strongest of its forms.
    """
    n = len(offsets) - 1
    known, odds = lexicon
    forms, text, mixed = _words(data, offsets)
    words = forms[0]
    count = lambda of, w=None: np.bincount(of, weights=w, minlength=n).astype(np.float64)
    n_words, n_bytes = np.maximum(count(text), 1), np.maximum(np.diff(offsets), 1)
    place = np.minimum(np.searchsorted(known, forms), len(known) - 1)
    weight = np.where(known[place] == forms, odds[place], 0.0).max(axis=0, initial=0.0)
    rude, you = weight > 0, np.isin(words, _second_person())
    at, yours = np.flatnonzero(rude), np.flatnonzero(you)
    near = np.zeros(len(at), dtype=bool)
    if len(yours) and len(at):
        after = np.searchsorted(yours, at)
        for k in (np.maximum(after - 1, 0), np.minimum(after, len(yours) - 1)):
            near |= (abs(yours[k] - at) <= NEAR_WORDS) & (text[yours[k]] == text[at])
    kinds = np.unique(np.stack([text[at].astype(np.uint64), words[at]], axis=1), axis=0)[:, 0].astype(np.int64) if len(at) else at
    rate = lambda table: np.diff(np.append(0, np.cumsum(table[data]))[offsets]) / n_bytes
    strongest = np.zeros(n)
    np.maximum.at(strongest, text[at], weight[at])
    return np.stack([
        np.log1p(count(text[at], weight[at])), count(text[at], weight[at]) / n_words, count(kinds), strongest,
        count(text[at], weight[at] * near) / n_words, count(text[yours]) / n_words,
        rate(_CAPITAL), rate(_LOUD), count(text, mixed) / n_words, np.log1p(count(text))], axis=1)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column(1).to_numpy()
        for row, data, offsets in textscan.text_chunks(batch.column(0)):
            forms, text, _ = _words(data, offsets)
            words, text = forms.ravel(), np.tile(text, len(forms))
            if len(words):
                order = np.lexsort((text, words))
                words, text = words[order], text[order]
                new = np.append(True, (words[1:] != words[:-1]) | (text[1:] != text[:-1]))
                words, marks = words[new], toxic[row + text[new]].astype(np.int64)
                heads = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words[heads].view(np.int64)), pa.array(np.add.reduceat(marks, heads)),
                     pa.array(np.diff(np.append(heads, len(words))))], names=["word", "toxic", "n"])


def _featured(lexicon: tuple[np.ndarray, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in textscan.text_chunks(batch.column(1)):
                values = text_features(data, offsets, lexicon)
                ends = np.arange(len(offsets), dtype=np.int32) * values.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(values)), pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))],
                    names=["id", "values"])
    return run


def _features(rows: DataFrame, id_col: str, text_col: str, lexicon: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.select(F.col(id_col).alias("id"), F.col(text_col).cast("string")).mapInArrow(
        _featured(lexicon), f"id {kind}, values array<double>").select("id", array_to_vector("values").alias("features"))


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> Callable[..., DataFrame]:
    """Learns a scoring function from labelled texts (0 or 1; other labels are ignored).

    The lexicon holds every word that is significantly likelier in toxic
    documents than in others, weighted by its log-odds, so that it has at most
    as many entries as the labelled texts have words. Two thirds of the rows
    fit the trees, the rest the isotonic calibration. Without rows of both
    labels, or when all texts fall to the calibration, every score is the share
    of toxic rows (0 without any rows).

    The returned function takes (docs, id_col, text_col) and returns the id
    column and ``score``; NULL counts as empty text.
    """
    rows = keep(labelled.where(F.col(label_col).isin(0, 1)).select(
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), F.col(label_col).cast("int").alias("toxic")), "labelled")
    n, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    constant = lambda docs, id_col="doc_id", text_col="text": docs.select(id_col, F.lit(toxic / max(n, 1)).alias("score"))
    if toxic in (0, n):
        return constant
    words = rows.mapInArrow(_word_counts, "word long, toxic long, n long").groupBy("word").agg(F.sum("toxic").alias("a"), F.sum("n").alias("n"))
    found, others, share = F.col("a") + 0.5, F.col("n") - F.col("a") + 0.5, toxic / n
    odds = F.log(found / (toxic + 1)) - F.log(others / (n - toxic + 1))
    ratio = 2 * (found * F.log(found / (F.col("n") + 1) / share) + others * F.log(others / (F.col("n") + 1) / (1 - share)))
    significant = words.select("word", odds.alias("odds")).where((odds > 0) & (ratio >= LEAST_SIGNIFICANCE)).toPandas()
    hashes = np.append(significant["word"].to_numpy(dtype=np.int64), np.int64(0)).view(np.uint64)
    order = np.argsort(hashes)
    lexicon = hashes[order], np.append(significant["odds"].to_numpy(dtype=np.float64), 0.0)[order]

    known = keep(_features(rows.withColumn("key", F.struct("toxic", (F.pmod(F.xxhash64("text"), F.lit(3)) == 0).alias("held"))), "key", "text", lexicon)
                 .select("id.*", "features").coalesce(4), "features")
    if known.where("not held").isEmpty():
        return constant
    trees = GBTClassifier(labelCol="toxic", maxIter=12, maxDepth=3, stepSize=0.3, seed=1).fit(known.where("not held"))
    raw = lambda rows: trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])
    calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="calibrated").fit(
        raw(known.where("held")).select("raw", F.col("toxic").cast("double"))) if not known.where("held").isEmpty() else None

    def score(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        scored = raw(_features(docs, id_col, text_col, lexicon))
        scored = calibration.transform(scored) if calibration else scored.withColumn("calibrated", F.col("raw"))
        return scored.select(F.col("id").alias(id_col), F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0)).alias("score"))
    return score
