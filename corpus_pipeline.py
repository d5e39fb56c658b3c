"""From raw documents to token ids, in five stages.

Each stage works on all that the one before it kept, is written as a Parquet
table and read again.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.llm import jaccard_join, line_dedup, phrase_index, quality_rules, text_encoding
from wxframe.session import scratch_path


KEY = "_document_key"


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of id and text, as ids may be null or repeat."""
    return docs.withColumn(KEY, F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text"))


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_rules.keep_good_documents(docs)


def distinct_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that others have already."""
    return line_dedup.drop_repeated_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Of rows with the same id and text, one stays too.
    """
    rows = keyed(docs)
    groups = jaccard_join.similar_groups(rows.select(F.col(KEY).alias("doc_id"), "text"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", KEY)  # null ids last
    kept = (groups.select(F.col("doc_id").alias(KEY), "component_id").distinct()
            .join(rows.select(KEY, "doc_id").distinct(), KEY)
            .groupBy("component_id").agg(F.min(order)[KEY].alias(KEY)).select(KEY))
    return rows.join(kept, KEY, "left_semi").dropDuplicates([KEY]).select(*docs.columns)


def unleaked_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    rows = keyed(docs)
    found = phrase_index.indexed_matches(rows.select(F.col(KEY).alias("doc_id"), "text"),
                                         spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    leaks = found.where(F.size("hits") > 0).select(F.col("doc_id").alias(KEY)).distinct()
    return rows.join(leaks, KEY, "left_anti").select(*docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the documents that are left, and a digest of the text they decode to."""
    vocabulary = text_encoding.vocabulary_path()
    both = text_encoding.decode_texts(text_encoding.encode_texts(docs, vocabulary), vocabulary)
    return both.select("doc_id", "token_ids", F.sha2("text", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", distinct_lines),
    ("n-gram Jaccard join", distinct_documents),
    ("benchmark decontamination", unleaked_documents),
    ("BPE encoding", encoded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
