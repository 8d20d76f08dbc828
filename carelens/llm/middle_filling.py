"""Fill-in-the-middle rearrangement of documents, cut at unit boundaries found by a wavelet matrix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm import textscan

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_OTHER, _NEWLINE, _BLANK, _STOP, _CONTINUED = range(5)
#: A unit ends after any character of these classes.
UNITS = {"line": (_NEWLINE,), "sentence": (_NEWLINE, _STOP), "word": (_NEWLINE, _BLANK)}

_CLASS = np.zeros(256, dtype=np.uint8)
_CLASS[0x0A], _CLASS[[0x20, 0x09, 0x0D]], _CLASS[list(b".!?")] = _NEWLINE, _BLANK, _STOP
_CLASS[0x80:0xC0] = _CONTINUED
_LEVELS = 3


class WaveletMatrix:
    """Counts of every class before any place, from one bit vector for each bit of the class.

    Each level keeps one bit of all symbols, packed into 64-bit words with
    running totals, and then deals the symbols out: zeros first, ones after.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for shift in reversed(range(_LEVELS)):
            ones = (symbols >> shift & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(ones) // 64 + 1, dtype=np.uint64)
            words.view(np.uint8)[:len(packed)] = packed
            before = np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64))
            self.levels.append((words, before, len(ones) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, places: np.ndarray) -> np.ndarray:
        """How often the class occurs before each place."""
        first, last = np.zeros_like(places), places
        for shift, (words, before, zeros) in zip(reversed(range(_LEVELS)), self.levels):
            ones = [before[p >> 6] + np.bitwise_count(words[p >> 6] & ((np.uint64(1) << (p & 63).astype(np.uint64)) - np.uint64(1))) for p in (first, last)]
            first, last = [zeros + n for n in ones] if symbol >> shift & 1 else [p - n for p, n in zip((first, last), ones)]
        return last - first

    def locate(self, symbols: tuple[int, ...], wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The smallest places up to which the classes together occur ``wanted`` times, by bisection on their ranks."""
        while (low < high).any():
            middle = (low + high) // 2
            enough = sum(self.rank(s, middle) for s in symbols) >= wanted
            low, high = np.where(enough | (low >= high), low, middle + 1), np.where(enough, middle, high)
        return low


def unit_cuts(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray, ends_unit: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of units of each text, both cuts as byte places, and the code points before each cut and end.

    The cuts follow as many units as two draws leave modulo one more than the number of units.
    """
    matrix = WaveletMatrix(_CLASS[data])
    starts, ends = offsets[:-1], offsets[1:]
    count = lambda places: sum(matrix.rank(s, places) for s in ends_unit)
    before, total = count(starts), count(ends)
    tail = np.zeros(len(starts), dtype=bool)
    full = ends > starts
    tail[full] = ~np.isin(_CLASS[data[ends[full] - 1]], ends_unit)
    n = total - before + tail
    units = np.sort(draws % (n + 1), axis=0)
    cuts = np.stack([np.where(k == n, ends, matrix.locate(ends_unit, before + k, starts, ends)) for k in units])
    characters = np.stack([p - starts - matrix.rank(_CONTINUED, p) + matrix.rank(_CONTINUED, starts) for p in (*cuts, ends)])
    return n, cuts, characters


def _rearrange(ends_unit: tuple[int, ...]):
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in textscan.text_chunks(batch.column("text")):
                size = len(offsets) - 1
                part = batch.slice(row, size)
                forms = part.column("form").to_pylist()
                draws = np.stack([part.column(c).to_numpy() for c in ("draw_1", "draw_2")])
                n, cuts, characters = unit_cuts(data, offsets, draws, ends_unit)
                raw, texts = data.tobytes(), []
                for form, a, b, c, d in zip(forms, offsets.tolist(), *cuts.tolist(), offsets[1:].tolist()):
                    p, s, m = marks[0] + raw[a:b], marks[1] + raw[c:d], marks[2] + raw[b:c]
                    texts.append(raw[a:d] if form == "plain" else p + s + m if form == "psm" else s + p + m)
                plain = np.array([f == "plain" for f in forms])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(n), part.column("form"), pa.array(characters[0], mask=plain), pa.array(characters[1] - characters[0], mask=plain),
                     pa.array(texts, pa.binary()).cast(pa.string())], names=["id", "n", "form", "prefix_chars", "middle_chars", "output"])
    return run


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = "line", percent: int = 100,
                   suffix_first_percent: int = 50, seed: int = 7) -> DataFrame:
    """Moves the middle of each text behind its suffix, so that a model learns to fill gaps.

    A text is cut in two places between its units: lines, sentences or words,
    each with the character that ends it. Four draws from the SHA-256 of seed
    and id choose both cuts, whether the text is rearranged at all
    (``percent``), and whether the suffix or the prefix leads
    (``suffix_first_percent``). Equal ids and texts always give equal output.

    Returns the id column, ``n`` (units), ``form`` (``psm``: prefix, suffix,
    middle; ``spm``: suffix, prefix, middle; ``plain``: as it was),
    ``prefix_chars``, ``middle_chars`` (code points; NULL if plain) and
    ``output``. NULL counts as empty; empty texts, and texts that hold one of
    the three marks, stay plain. A row without id draws from the seed alone.
    A task holds the texts of one Arrow batch, or one text if that is longer.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(drawn, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains(text, F.lit(mark))
    form = F.when((text == "") | marked | (draw[2] % 100 >= percent), "plain").when(draw[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), draw[0].alias("draw_1"), draw[1].alias("draw_2"), form.alias("form"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(_rearrange(UNITS[unit]), f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string").withColumnRenamed("id", id_col)


def restored_text(output: Column, form: Column) -> Column:
    """The original text, from an output and its form alone."""
    split = lambda text, mark: (F.substring_index(text, mark, 1), F.substring_index(text, mark, -1))
    head, middle = split(output, MIDDLE)
    suffix, prefix = split(F.substr(head, F.lit(len(SUFFIX) + 1)), PREFIX)
    prefix_2, suffix_2 = split(F.substr(head, F.lit(len(PREFIX) + 1)), SUFFIX)
    return F.when(form == "spm", F.concat(prefix, middle, suffix)).when(form == "psm", F.concat(prefix_2, middle, suffix_2)).otherwise(output)
