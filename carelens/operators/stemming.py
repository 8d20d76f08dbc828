"""Word stems by Porter's suffix-stripping algorithm of 1980, and base forms from a lexicon.

Stems are computed once for each distinct word, in Arrow batches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Suffixes and what replaces them, by the algorithm's steps.
PLURALS = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
DOUBLE_SUFFIXES = {
    "ational": "ate", "tional": "tion", "enci": "ence", "anci": "ance", "izer": "ize", "abli": "able", "alli": "al", "entli": "ent",
    "eli": "e", "ousli": "ous", "ization": "ize", "ation": "ate", "ator": "ate", "alism": "al", "iveness": "ive", "fulness": "ful",
    "ousness": "ous", "aliti": "al", "iviti": "ive", "biliti": "ble"}
DERIVED_SUFFIXES = {"icate": "ic", "ative": "", "alize": "al", "iciti": "ic", "ical": "ic", "ful": "", "ness": ""}
LONE_SUFFIXES = dict.fromkeys(["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion", "ou", "ism", "ate", "iti", "ous",
                               "ive", "ize"], "")


def _shape(word: str) -> str:
    """``v`` for each vowel and ``c`` for each consonant; y is a vowel after a consonant."""
    shape = ""
    for letter in word:
        shape += "v" if letter in "aeiou" or letter == "y" and shape[-1:] == "c" else "c"
    return shape


def _measure(word: str) -> int:
    """How many times a run of vowels is followed by one of consonants."""
    return len(re.findall("v+c+", _shape(word)))


def _closed(word: str) -> bool:
    """Whether the word ends like 'hop': consonant, vowel and a consonant other than w, x and y."""
    return _shape(word).endswith("cvc") and word[-1] not in "wxy"


def _doubled(word: str) -> bool:
    return word[-2:-1] == word[-1:] and _shape(word).endswith("cc")


def _replace(word: str, rules: dict[str, str], least: int) -> str:
    """Applies the rule of the longest suffix, if what stands before it has more than ``least`` measures."""
    suffix = max((s for s in rules if word.endswith(s)), key=len, default=None)
    if suffix is None:
        return word
    rest = word[:-len(suffix)]
    if _measure(rest) <= least or suffix == "ion" and rest[-1:] not in ("s", "t"):
        return word
    return rest + rules[suffix]


def stem(word: str) -> str:
    """The stem of a lower-case word; words of two letters or with other signs than a to z stay."""
    if len(word) < 3 or re.search("[^a-z]", word):
        return word
    word = _replace(word, PLURALS, -1)
    past = next((s for s in ("eed", "ing", "ed") if word.endswith(s)), None)
    rest = word[:-len(past)] if past else word
    if past == "eed":
        word = rest + "ee" if _measure(rest) else word
    elif past and "v" in _shape(rest):
        short = _doubled(rest) and rest[-1] not in "lsz"
        silent = rest.endswith(("at", "bl", "iz")) or not _doubled(rest) and _measure(rest) == 1 and _closed(rest)
        word = rest[:-1] if short else rest + "e" if silent else rest
    if word.endswith("y") and "v" in _shape(word[:-1]):
        word = word[:-1] + "i"
    word = _replace(word, DOUBLE_SUFFIXES, 0)
    word = _replace(word, DERIVED_SUFFIXES, 0)
    word = _replace(word, LONE_SUFFIXES, 1)
    if word.endswith("e") and (_measure(word[:-1]) > 1 or _measure(word[:-1]) == 1 and not _closed(word[:-1])):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def most_used(lexicon: DataFrame, value: str) -> DataFrame:
    """One row per word: the ``value`` of its most used entry, of equal ones that with the first tag."""
    first = Window.partitionBy("word").orderBy(F.desc("n_uses"), "tag", value)
    return lexicon.withColumn("place", F.row_number().over(first)).where("place = 1").select("word", value)


def with_terms(words: DataFrame, lexicon: DataFrame, word_col: str = "word") -> DataFrame:
    """Adds the ``stem`` of each row's lower-case word and its ``term``: the stem's lemma in the lexicon, or the stem.

    Pass distinct words; each row is stemmed.
    """
    def stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(stem=[stem(w) for w in batch[word_col]])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in words.schema)
    lemmas = most_used(lexicon, "lemma").withColumnRenamed("word", "stem")
    return (words.mapInPandas(stems, f"{kinds}, stem string").join(lemmas, "stem", "left")
            .select(*words.columns, "stem", F.coalesce("lemma", "stem").alias("term")))


def is_term_length(word: Column) -> Column:
    return F.length(word).between(2, 40)
