"""From raw documents to packed training sequences, in four stages.

Each stage takes (spark, docs, data_dir) and returns what the next one reads:
the columns of ``documents``, or the packed pieces from the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm import jobs, language_mix, minhash, packing
from carelens.llm.storage import keep
from carelens.sources.tables import read_table

#: Logarithm of the odds for a learned language, against chance, below which a text counts as gibberish; a few letters can't reach it.
LEAST_EVIDENCE = -10


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each row as one value that passes through an operator in place of an id, so that its verdict needs no join."""
    return docs.select(F.struct(*docs.columns).alias("row"), *docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes documents whose calibrated toxicity reaches the threshold."""
    return jobs.toxicity_model(docs, data_dir)(_whole_rows(docs), "row").where(F.col("score") < jobs.TOXIC_SCORE).select("row.*")


def drop_unknown_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes documents without letters, and those whose letters chance explains better than any learned language.

    Longer texts in a language without labelled documents are among the latter.
    If no language could be learned at all, only documents without letters go.
    """
    judged = language_mix.document_languages(_whole_rows(docs), jobs.language_model(docs), "row")
    return judged.where(F.col("evidence") >= LEAST_EVIDENCE).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group with 80% of its five-word shingles in common, and one of repeated rows."""
    copies = minhash.near_duplicates(docs).where("not kept and doc_id is not null and doc_id != component_id")
    return docs.join(copies.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns).dropDuplicates()


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs what is left into sequences of 1024 tokens."""
    return packing.pack_sequences(docs, jobs.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each result is written before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
