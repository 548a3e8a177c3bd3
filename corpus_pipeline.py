"""From raw documents to tokens for training, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. Its rows are written as
Parquet and read again by the next stage, so a lost executor never repeats an earlier one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatmart.llm.bpe import encode_texts
from chatmart.llm.components import shared_folder
from chatmart.llm.decontaminate import find_leaks
from chatmart.llm.jobs import surrogate_key
from chatmart.llm.line_quality import clean_documents
from chatmart.llm.ngram_join import similar_documents
from chatmart.llm.surrogates import replace_private_data


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop poor documents, and boilerplate lines from the others."""
    return clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each class of near copies."""
    copies = similar_documents(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    leaks = find_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data and secrets by surrogates."""
    replaced = replace_private_data(docs, surrogate_key())
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the texts' token ids, packed as little-endian unsigned 32-bit integers."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_texts(docs, path).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("private_data", private_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last one's rows."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = f"{shared_folder(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
