"""Byte-level BPE ids of whole text columns.

A vocabulary's split rule is applied to a chunk of texts at once with array
operations; each different word of a chunk is looked up in a table of fixed
size, where a new word takes the place of an older one, and only words that
aren't there go through the BPE merges.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import tiktoken

from carelens.llm import textscan

TABLE_BITS = 21
TABLE_IDS = 16_000_000

_LETTER, _NUMBER, _SPACE = 1, 2, 3
_WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(maxsize=1)
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Class and hash code of every code point."""
    major = {"L": _LETTER, "N": _NUMBER}
    classes = np.array([major.get(unicodedata.category(chr(c))[0], 0) for c in range(0x110000)], dtype=np.uint8)
    classes[_WHITE_SPACE] = _SPACE
    return classes, textscan.random_words(3, 0x110000)


def word_starts(points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the words of the split rule start.

    A word is a run of letters, of digits or of other signs, with one space
    before it if there is one; English contractions after an apostrophe; or
    the rest of a run of white space.
    """
    n = len(points)
    if not n:
        return np.zeros(0, dtype=np.int64)
    kind = _character_tables()[0][points]
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    cut = edge[:-1].copy()
    cut[1:] |= kind[1:] != kind[:-1]
    last = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & ~edge[1:-1])
    cut[last] = True
    cut[last[points[last] == 0x20] + 1] = False
    for at in np.flatnonzero((points == 0x27) & cut).tolist():
        stop = int(offsets[np.searchsorted(offsets, at, side="right")])
        after = "".join(map(chr, points[at + 1:min(at + 3, stop)].tolist()))
        size = 1 if after[:1] in ("s", "t", "m", "d") else 2 if after in ("re", "ve", "ll") else 0
        if size:
            cut[at + 1] = False
            if at + 1 + size < n:
                cut[at + 1 + size] = True
    return np.flatnonzero(cut)


class BytePairEncoder:
    """Encoder for a ``tokenizers`` JSON file with a byte-level BPE vocabulary."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        model, added = content["model"], content.get("added_tokens") or []
        if any(t.get(flag) for t in added for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that take in their surroundings aren't supported")
        self.added = {t["content"]: [t["id"]] for t in added}
        self.added_pattern = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        vocab = model["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        merged = [vocab[a + b] for a, b in pairs]
        if merged != sorted(merged):
            raise ValueError("the ids of this vocabulary don't follow the order of its merges")
        ranks = {bytes(byte_of[c] for c in word): i for word, i in vocab.items() if all(c in byte_of for c in word) and (len(word) == 1 or i <= merged[-1])}
        self.words = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.hashes = np.zeros(1 << TABLE_BITS, dtype=np.uint64)
        self.begins = np.zeros(1 << TABLE_BITS, dtype=np.int64)
        self.sizes = np.zeros(1 << TABLE_BITS, dtype=np.int64)
        self.ids, self.used = np.zeros(1 << 20, dtype=np.uint32), 0

    def _words(self, text: str, points: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the words start; an added token, such as an end mark, is one word and splits the text like an edge."""
        if not self.added_pattern.search(text):
            return word_starts(points, at)
        spans = [(a + m.start(), a + m.end()) for a, b in zip(at[:-1].tolist(), at[1:].tolist()) for m in self.added_pattern.finditer(text[a:b])]
        starts, ends = np.array(spans, dtype=np.int64).reshape(-1, 2).T
        cuts = word_starts(points, np.unique(np.concatenate([at, starts, ends])))
        inside = np.searchsorted(starts, cuts, side="left") > np.searchsorted(ends, cuts, side="right")
        return cuts[~inside]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a chunk of texts, and the offsets of each text's ids."""
        text, points, at = textscan.code_points(data, offsets)
        starts = self._words(text, points, at)
        if not len(starts):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(offsets), dtype=np.int64)
        ends = np.append(starts[1:], len(points))
        hashes = textscan.span_hash(textscan.prefix_hash(_character_tables()[1][points]), starts, ends)
        if self.used > TABLE_IDS:
            self.hashes[:], self.used = 0, 0
        slots = hashes >> np.uint64(64 - TABLE_BITS)
        begins, sizes = self.begins[slots], self.sizes[slots]
        missing = np.flatnonzero(self.hashes[slots] != hashes)
        if len(missing):
            new, first, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
            encode, first = self.words.encode_ordinary, missing[first]
            words = [text[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
            found = [self.added.get(w) or encode(w) for w in words]
            counts = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
            stops = self.used + np.cumsum(counts)
            while len(self.ids) < stops[-1]:
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ids[self.used:stops[-1]] = np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=int(stops[-1] - self.used))
            self.used = int(stops[-1])
            begins[missing], sizes[missing] = (stops - counts)[which], counts[which]
            places = slots[first]
            self.hashes[places], self.begins[places], self.sizes[places] = new, stops - counts, counts
        total = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[textscan.gather_ranges(begins, sizes)], total[np.searchsorted(starts, at)]


@lru_cache(maxsize=2)
def encoder(path: str) -> BytePairEncoder:
    """One encoder for each vocabulary and Python worker."""
    return BytePairEncoder(path)
