"""Corpus jobs over a folder of tables: documents and pages with production parameters."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (contamination, credentials, divergence, exact_dedup, mixing, near_dedup, packing, passages, pii,
                            quality, warc)
from ledgerlens.llm.shared import shared_folder
from ledgerlens.llm.text import spans_as_text
from ledgerlens.llm.token_totals import TokenTotals, count_tokens

SEQUENCE_TOKENS = 2048
SHINGLE_WORDS = 3
REPEATED_WORDS = 20
SOURCE_WEIGHTS = [5, 2, 1]
MIX_SHARE = 1.5
TOKENIZER = "word_bpe_49k"


def tokenizer(folder: str | None = None) -> str:
    """The definition of the corpus tokenizer, from ``folder`` or the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{TOKENIZER}.json"), encoding="utf-8") as file:
        return file.read()


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def _with_digest(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the given kinds, a hash of their spans, and all spans as text."""
    of_kinds = F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, kinds), F.sha2(spans_as_text(of_kinds), 256).alias("base_sha256"),
                        spans_as_text(F.col("spans")).alias("spans"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of texts that are equal but for white space."""
    return exact_dedup.mark_exact_copies(_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, with linked weaker parts."""
    return _with_digest(credentials.secrets(_table(spark, folder, "documents")), tuple(credentials.STRONG))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and group of near copies."""
    return near_dedup.near_copies(_table(spark, folder, "documents"), SHINGLE_WORDS)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back from them."""
    records = warc.archive_pages(_table(spark, folder, "pages"), _new_folder(spark, "pages"))

    def page(record: str) -> Column:
        return F.regexp_extract(record, "<urn:page:(.+)>", 1).try_cast("long")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    docs = _table(spark, folder, "documents")
    pieces = packing.token_pieces(docs, tokenizer(), SEQUENCE_TOKENS)
    # A checksum stands for the ids, which need not be shuffled then.
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS, docs.count())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources by weight takes of each document."""
    return mixing.mix_shares(_table(spark, folder, "documents"), SOURCE_WEIGHTS, MIX_SHARE)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures and whether it is good enough to train on."""
    return quality.judge_quality(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.col("failed").alias("base_failed"), "kept", "probability")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document occurs earlier in runs of 20 words, and a hash of the rest."""
    return passages.remove_repeats(_table(spark, folder, "documents"), REPEATED_WORDS).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return _with_digest(pii.personal_data(_table(spark, folder, "documents")), ("email", "ip", "card", "phone"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source and language, from the first batch of a new rollup."""
    totals = TokenTotals(spark, _new_folder(spark, "token-totals"))
    totals.commit(0, count_tokens(_table(spark, folder, "documents"), tokenizer(), TOKENIZER))
    return totals.read()


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document, in runs of ten words, occurs in benchmark items, and in which."""
    found = contamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set them apart."""
    return divergence.audit_sources(_table(spark, folder, "documents"))
