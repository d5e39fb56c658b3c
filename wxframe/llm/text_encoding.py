"""Byte-pair encoding of whole texts and decoding back.

Texts of any length are encoded whole: see ``tokenizing`` for how long
stretches without a natural cut are encoded from halves.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.llm.tokenizing import codec
from wxframe.llm.workers import map_arrow

VOCABULARY = "byte_bpe_50k.json"
ROWS_AT_ONCE = 256


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and the ``token_ids`` of each row's whole text.

    A null text counts as empty and gives an empty list.  Rows that repeat are
    encoded each; other columns are left out.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = codec(vocabulary)
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(k, ROWS_AT_ONCE)
                found = encoder.encode_texts([x or "" for x in rows.column(1).to_pylist()])
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                ids = pa.array(np.concatenate(found).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.ListArray.from_arrays(pa.array(ends), ids)],
                    ["doc_id", "token_ids"])
        encoder.forget_pieces()

    return map_arrow(
        docs.select(F.col("doc_id").cast("long"), "text"), encode, "doc_id long, token_ids array<int>")


def decode_texts(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` with the ``text`` that each row's ``token_ids`` stand for."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = codec(vocabulary)
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(k, ROWS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([*rows.columns, decoder.decode_texts(rows.column(1))],
                                                 ["doc_id", "token_ids", "text"])

    return map_arrow(
        encoded.select("doc_id", "token_ids"), decode, "doc_id long, token_ids array<int>, text string")


def vocabulary_path(name: str = VOCABULARY) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, data_dir: str,
                      vocabulary: str | None = None) -> DataFrame:
    """Encode and decode all documents: token counts and digests of both."""
    vocabulary = vocabulary or vocabulary_path()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    both = decode_texts(encode_texts(docs, vocabulary), vocabulary)
    return both.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
