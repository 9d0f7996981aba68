"""The operators with production settings over a folder of tables (<folder>/<table>.parquet)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm import alignment, exact_copies, fill_in_middle, language_model, licenses, mixing, near_duplicates, nearest, packing, quality, repeated_text
from feedpulse.llm import personal_data as personal_data_spans
from feedpulse.llm.text import n_words, text_of


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    entries = quality.ledger(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes("basic")).alias("base_failed"),
        quality.passes("standard").alias("kept"),
        "failures",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix with fixed source weights takes."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", n_words(text_of()).alias("size"))
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of a few permitted lengths."""
    return packing.pack(_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their two-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents").select("doc_id", "text"), shingle_words=2)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document names e-mail and IP addresses, payment cards and phone numbers.

    Spans read kind:start:end and are joined by commas. The counts and the hash are those of
    the usual formats; ``spans`` also holds what was learned from context.
    """
    found = personal_data_spans.find(_table(spark, data_dir, "documents").select("doc_id", "text"))
    names = F.array(*[F.lit(kind) for kind in personal_data_spans.KINDS])

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    def count(k: int) -> Column:
        return F.size(F.filter("seeds", lambda s: s["kind"] == k)).cast("long")

    counts = [count(k).alias(f"n_{kind}") for k, kind in enumerate(personal_data_spans.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("seeds"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur elsewhere too."""
    cut = repeated_text.without_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    return nearest.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a language model finds every document, learned from four fifths of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    return language_model.score(_table(spark, data_dir, "documents"), held_out)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document states, and the sentences that show them."""
    found = licenses.recognise(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"), F.array_join("licenses", ",").alias("licenses"), F.array_join("sentences", ",").alias("sentences"))


def fill_in_middle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut at line ends for filling in its middle, with digests of what is
    written and of what it restores to."""
    cut = fill_in_middle.rearrange(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(fill_in_middle.restored(), 256).alias("restored_sha256"),
    )


def exact_copy_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the same text, and which one of them stays."""
    return exact_copies.copies(_table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary match in every document."""
    vocabularies = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.align(_table(spark, data_dir, "documents").select("doc_id", "text"), *vocabularies)
