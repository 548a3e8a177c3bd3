"""Corpus jobs over a folder of input tables, each `(spark, tables_dir) -> DataFrame`."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatmart.llm.bpe import decode_ids, encode_texts
from chatmart.llm.decontaminate import find_leaks
from chatmart.llm.exact_copies import mark_copies
from chatmart.llm.hard_negatives import mine_negatives
from chatmart.llm.interpolation import score_texts
from chatmart.llm.language import label_languages
from chatmart.llm.lexical_search import search_documents
from chatmart.llm.licenses import scan_licenses
from chatmart.llm.line_quality import judge_documents
from chatmart.llm.ngram_join import similar_documents
from chatmart.llm.repeats import remove_repeats
from chatmart.llm.surrogates import replace_private_data


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of several folds, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def surrogate_key() -> str:
    """The secret in SURROGATE_KEY; without it a random one, so surrogates agree within one run only."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words removed as repeats of earlier passages, and a digest of the rest."""
    kept = remove_repeats(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its probability under a model learned from six folds of seven."""
    held_out = _in_fold(7, 2)
    scores = score_texts(_table(spark, tables_dir, "documents"), ~held_out)
    return scores.withColumn("held_out", held_out)


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its class of near copies, which share 85 % of their four-word shingles."""
    return similar_documents(_table(spark, tables_dir, "documents"), n=4, percent=85)


def token_digests(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Per document: number and digest of its byte-level BPE tokens, and of what they decode to.

    `ranks_path` defaults to the multilingual vocabulary in the folder TOKENIZER_DIR.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = encode_texts(_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks_path)
    return decode_ids(coded, ranks_path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its predicted language, learned from four folds of five."""
    held_out = _in_fold(5, 0)
    labels = label_languages(_table(spark, tables_dir, "documents"), ~held_out)
    return labels.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain items of the benchmark, with place and similarity."""
    return find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: text statistics and whether it passes the quality rules."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return judge_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_percent"
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: license phrases and notices, their places and labels."""
    return scan_licenses(_table(spark, tables_dir, "documents"))


def private_data_surrogates(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """All documents with personal data and secrets replaced.

    `key` defaults to the environment variable SURROGATE_KEY, and to a new random one without it.
    """
    return replace_private_data(_table(spark, tables_dir, "documents").select("doc_id", "text"), key or surrogate_key())


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the newest document with the same text, which stays, and the size of their group."""
    marked = mark_copies(_table(spark, tables_dir, "documents"), keep="largest")
    return marked.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh one carries the next label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector"))
    return mine_negatives(vectors, F.col("id") % 100 == 0, scale=256)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that rank highest for each benchmark item."""
    return search_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
