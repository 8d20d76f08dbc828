"""Part-of-speech tags, noun-phrase chunks and phrase normalisation for feedback text.

Tokens come from ``operators.text.tokenize``. Tagging joins a lexicon and
falls back to suffix rules (Spark expressions). Per-sentence steps
(neighbouring tags, grammar chunks, IOB groups, runs of tags) are windows
partitioned by sentence, which is bounded by its length; the grammar matcher
is an Arrow-batched pandas function over sentences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, IndexToString, StopWordsRemover, StringIndexer
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from carelens.operators.stemming import is_term_length, most_used, with_terms

# The part a tag can play in a noun phrase: opener, modifier or noun.
TAG_CODES = {"DT": "o", "PDT": "o", "PRP$": "o", "JJ": "m", "JJR": "m", "JJS": "m", "CD": "m",
             "NN": "n", "NNS": "n", "NNP": "n", "NNPS": "n"}
# A phrase may open with determiners or a possessive and ends with its last noun.
NP_RULES = [r"o*m*n+"]


def tag_tokens(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Adds ``tag``: the most used one of the lower-cased word in the lexicon, else one by suffix rules."""
    w = F.col("word")
    lw = F.lower(w)
    rule = (F.when(w.rlike(r"^[0-9]+$"), "CD")
            .when(w.rlike(r"^\p{Lu}") & (F.col("word_idx") > 0), "NNP")
            .when(lw.endswith("ing") & (F.length(lw) > 4), "VBG")
            .when(lw.endswith("ed") & (F.length(lw) > 3), "VBD")
            .when(lw.endswith("ly") & (F.length(lw) > 3), "RB")
            .when(lw.rlike(r"(ous|ful|able|ible|ive|less)$"), "JJ")
            .when(lw.endswith("s") & ~lw.endswith("ss") & (F.length(lw) > 3), "NNS")
            .otherwise("NN"))
    known = most_used(lexicon, "tag").toDF("lw", "lex_tag")
    return tokens.withColumn("lw", lw).join(known, "lw", "left").select(*tokens.columns, F.coalesce("lex_tag", rule).alias("tag"))


#: Columns that name a feedback sentence.
SENTENCE = ("survey_id", "sent_idx")


def _sentence_window(sentence: Sequence[str] = SENTENCE) -> WindowSpec:
    return Window.partitionBy(*sentence).orderBy("word_idx")


def token_features(tagged: DataFrame, sentence: Sequence[str] = SENTENCE, keep: Sequence[str] = ()) -> DataFrame:
    """Word, tag, neighbouring tags (edges <START>/<END>), tag pairs, and the sorted
    '+'-joined set of tags since the last determiner before the token.

    ``keep`` names further columns to carry along.
    """
    w = _sentence_window(sentence)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    base = tagged.select("*", F.coalesce(F.lag("tag").over(w), F.lit("<START>")).alias("prevpos"),
                         F.coalesce(F.lead("tag").over(w), F.lit("<END>")).alias("nextpos"),
                         F.coalesce(F.count_if(F.col("tag") == "DT").over(before), F.lit(0)).alias("_part"))
    # A part starts after each determiner, so the running set never holds more than the different tags.
    since = F.collect_set(F.when(F.col("tag") != "DT", F.col("tag"))).over(
        Window.partitionBy(*sentence, "_part").orderBy("word_idx").rowsBetween(Window.unboundedPreceding, -1))
    return base.select(
        *sentence, "word_idx", "word", F.col("tag").alias("pos"), "prevpos", "nextpos",
        F.concat_ws("+", "prevpos", "tag").alias("prevpos_pos"), F.concat_ws("+", "tag", "nextpos").alias("pos_nextpos"),
        F.array_join(F.array_sort(since), "+").alias("tags_since_dt"), *keep)


def chunk_tagger(slots: int = 1 << 16) -> Pipeline:
    """Maximum-entropy tagger from token features to ``iob`` values; its result is the column ``iob_pred``."""
    indexer = StringIndexer(inputCol="iob", outputCol="label", handleInvalid="skip")
    hasher = FeatureHasher(inputCols=["word", "pos", "prevpos", "nextpos", "prevpos_pos", "pos_nextpos", "tags_since_dt"],
                           outputCol="features", numFeatures=slots)
    return Pipeline(stages=[indexer, hasher, LogisticRegression(family="multinomial", maxIter=100, regParam=1e-4)])


def tag_chunks(tagger: PipelineModel, features: DataFrame) -> DataFrame:
    """The features with their most likely ``iob_pred``; a known ``iob`` plays no part."""
    indexer, hasher, model = tagger.stages
    back = IndexToString(inputCol="prediction", outputCol="iob_pred", labels=indexer.labels)
    return back.transform(model.transform(hasher.transform(features))).select(*features.columns, "iob_pred")


def grammar_iob(tags: list[str]) -> list[str]:
    """IOB noun-phrase labels of one sentence's tags under the ordered rules."""
    code = [TAG_CODES.get(t, "x") for t in tags]
    chunked = [False] * len(code)
    labels = ["O"] * len(code)
    for rule in NP_RULES:
        text = "".join("#" if c else ch for c, ch in zip(chunked, code))
        for m in re.finditer(rule, text):
            if m.end() == m.start():
                continue
            for i in range(m.start(), m.end()):
                chunked[i] = True
                labels[i] = "B-NP" if i == m.start() else "I-NP"
    return labels


def _iob_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        yield pdf.assign(iobs=[grammar_iob(list(t)) for t in pdf["tags"]]).drop(columns=["tags"])


def grammar_chunks(tagged: DataFrame) -> DataFrame:
    """Tokens with IOB labels from the noun-phrase grammar, one sentence per group."""
    sent = (tagged.groupBy("survey_id", "sent_idx")
            .agg(F.array_sort(F.collect_list(F.struct("word_idx", "word", "tag"))).alias("toks")))
    with_tags = sent.select("survey_id", "sent_idx", "toks", F.transform("toks", lambda t: t["tag"]).alias("tags"))
    labelled = with_tags.mapInPandas(
        _iob_batches, "survey_id long, sent_idx int, toks array<struct<word_idx:int,word:string,tag:string>>, "
                      "iobs array<string>")
    return labelled.select("survey_id", "sent_idx", F.inline(F.arrays_zip("toks", "iobs"))).select(
        "survey_id", "sent_idx", "toks.word_idx", "toks.word", "toks.tag", F.col("iobs").alias("iob"))


def iob_phrases(tokens: DataFrame, iob: str = "iob", sentence: Sequence[str] = SENTENCE) -> DataFrame:
    """Noun phrases from IOB labels: a B starts a phrase, following I tokens continue it."""
    w = _sentence_window(sentence)
    inside = F.col(iob).isin("B-NP", "I-NP")
    start = F.when(F.col(iob) == "B-NP", 1).when(inside & ~F.coalesce(F.lag(inside).over(w), F.lit(False)), 1).otherwise(0)
    numbered = tokens.select(*sentence, "word_idx", "word", iob,
                             F.sum(start).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("phrase_idx"))
    return numbered.where(inside).groupBy(*sentence, "phrase_idx").agg(
        F.min("word_idx").alias("start"), F.max("word_idx").alias("end"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("word_idx", "word"))), lambda x: x["word"]),
                     " ").alias("phrase"))


def chunk_metrics(tagged: DataFrame, gold: str = "iob", predicted: str = "iob_pred", sentence: Sequence[str] = SENTENCE) -> DataFrame:
    """One row: words, phrases on both sides, tag accuracy, and phrase precision, recall and F-score.

    A predicted phrase is right if a gold one has the same first and last word.
    """
    phrases = [iob_phrases(tagged, c, sentence).select(*sentence, "start", "end", F.lit(c == gold).alias("is_gold"), F.lit(c == predicted).alias("is_predicted"))
               for c in (gold, predicted)]
    both = phrases[0].union(phrases[1]).groupBy(*sentence, "start", "end").agg(F.max("is_gold").alias("g"), F.max("is_predicted").alias("p"))
    counts = both.agg(F.count_if("g").alias("n_gold"), F.count_if("p").alias("n_predicted"), F.count_if(F.col("g") & F.col("p")).alias("n_correct"))
    words = tagged.agg(F.count("*").alias("n_words"), F.avg((F.col(gold) == F.col(predicted)).cast("double")).alias("tag_accuracy"))
    share = lambda a, b: F.when(b != 0, a / b)
    scored = words.crossJoin(counts).select(
        "n_words", "n_gold", "n_predicted", "n_correct", "tag_accuracy", share(F.col("n_correct"), F.col("n_predicted")).alias("precision"),
        share(F.col("n_correct"), F.col("n_gold")).alias("recall"))
    return scored.withColumn("f_score", share(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))


def tag_run_phrases(tagged: DataFrame, tags: str = "^[CDJNP]", sentence: Sequence[str] = SENTENCE) -> DataFrame:
    """The longest runs of neighbouring words whose tags all match a pattern, as phrases.

    Within a run, a word's place grows as fast as its rank among the matching
    words of the sentence, so their difference names the run.
    """
    kept = tagged.where(F.col("tag").rlike(tags))
    run = F.col("word_idx") - F.row_number().over(_sentence_window(sentence))
    return kept.withColumn("run", run).groupBy(*sentence, "run").agg(
        F.min("word_idx").alias("first_word_idx"), F.count("*").cast("int").alias("n_words"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("word_idx", "word"))), lambda x: x["word"]), " ").alias("phrase")).drop("run")


def normalize_phrases(phrases: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Keeps non-stopwords of 2-40 characters, lower-cases them, reduces them to stems and
    base forms and joins them with spaces; phrases left empty are dropped.

    Stems are computed once per distinct word and joined back.
    """
    words = phrases.select("*", F.posexplode(F.split("phrase", " ")).alias("pos", "w"))
    kept = words.where(is_term_length(F.col("w")) & ~F.lower("w").isin(StopWordsRemover.loadDefaultStopWords("english"))).withColumn("lw", F.lower("w"))
    terms = with_terms(kept.select("lw").distinct(), lexicon, "lw")
    key = [c for c in phrases.columns if c != "phrase"]
    return (kept.join(terms, "lw").groupBy(*key).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "term"))), lambda x: x["term"]), " ").alias("normalized"))
            .where(F.col("normalized") != ""))
