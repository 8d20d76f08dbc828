"""Corpus jobs: each takes a session and a data folder and returns one table."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm import (language_mix, licenses, merkle, middle_filling, minhash, packing, personal_data, phrase_fingerprint,
                          piece_sampling, quantised_neighbours, token_matrix, toxicity, warc)
from carelens.sources.tables import read_table

#: About as many labelled rows at most fit the toxicity model.
TRAINING_ROWS = 20_000
TOXIC_SCORE = 0.7


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from all training: a third of them, by the CRC of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with at least 85% of their three-word shingles in common."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"), width=3, threshold="0.85")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to archives, finds every capture through the URL index and reads it back."""
    pages = read_table(spark, data_dir, "pages")
    index = warc.build_index(warc.write_archives(pages))
    return warc.read_captures(warc.find_captures(index, pages.select("url")))


def toxicity_model(docs: DataFrame, data_dir: str) -> Callable[..., DataFrame]:
    """A scoring function that learns from the labelled rows of ``docs`` outside the held-out third."""
    labels = (read_table(docs.sparkSession, data_dir, "labels").where(F.col("toxic").isin(0, 1) & ~held_out())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    share = min(1.0, TRAINING_ROWS / max(1, labels.count()))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return toxicity.fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated toxicity of every document."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity_model(docs, data_dir)(docs).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of documents that are a known licence notice."""
    return licenses.license_notices(read_table(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible sampled segmentation of every document."""
    return piece_sampling.sampled_pieces(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def language_model(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of the labelled documents outside the held-out third."""
    return language_mix.fit_languages(docs.where(~held_out()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document, learned from the labelled ones outside the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    return language_mix.document_languages(docs, language_model(docs)).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages", "shares")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut and packed into sequences of 1024 tokens."""
    return packing.pack_sequences(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of one label with a cosine of at least 0.98."""
    return quantised_neighbours.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as rows of 2048 binary token ids."""
    return token_matrix.token_rows(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrase fingerprints of every document, of its edited text and how alike they are."""
    return phrase_fingerprint.document_fingerprints(read_table(spark, data_dir, "documents"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests and proofs of all documents, and whether tampering is noticed.

    In every seventh document or so, by the CRC of its id, ``n_chars`` is raised
    by one after the manifest is made; the root folded from such a row's leaf
    no longer equals the manifest's.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    raised = F.col("n_chars") + F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, 1).otherwise(0)
    docs = read_table(spark, data_dir, "documents").withColumn(
        "tampered", merkle.row_digest([raised if c == "n_chars" else F.col(c) for c in columns]))
    return (merkle.merkle_manifest(docs, columns, carry=["tampered"])
            .withColumn("folded_root", merkle.fold(F.col("tampered"), F.col("path")))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("path")), 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def documents_with_moved_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for filling in the middle, with digests of the output and of the text restored from it."""
    moved = middle_filling.fill_in_middle(read_table(spark, data_dir, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(middle_filling.restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of known formats, and all spans, also those revealed by context."""
    found = personal_data.personal_data(read_table(spark, data_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.span_text(F.col("base")), 256).alias("base_sha256"),
                        personal_data.span_text(F.col("spans")).alias("spans"))
