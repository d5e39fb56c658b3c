"""Training token files: flat integers with 64-bit document offsets.

A dataset is a folder with three flat files for each part, all memory-mapped
by readers, and one small index table:

* ``<part>.tokens``: token ids, unsigned little-endian, 16 bits wide where the
  vocabulary fits and 32 otherwise;
* ``<part>.offsets``: signed 64-bit, where each document starts in the part,
  and the part's length at the end;
* ``<part>.ids``: signed 64-bit document ids (the lowest 64-bit number stands
  for null);
* ``index``: a Parquet table with each part's place among all tokens.

Documents lie in ascending id order.  Parts are written without knowing each
other; a running sum over the parts' lengths then gives every part its base.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxframe.llm.tokenizing import codec
from wxframe.llm.workers import map_arrow
from wxframe.session import scratch_path

NULL_ID = -(2**63)
VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
INDEX_SCHEMA = "first_id long, part string, width int, n_docs long, n_tokens long"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"
ROWS_AT_ONCE = 256


def _store(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI that every executor reaches."""
    return pafs.FileSystem.from_uri(path)


def write_token_files(docs: DataFrame, folder: str, vocabulary: str,
                      end_id: int = END_OF_DOCUMENT) -> None:
    """Encode ``doc_id, text`` and write a dataset into a new ``folder``.

    A null text counts as empty, so every document has at least its end id.
    Repeated ids are all kept, ordered by text.  An empty table gives an index
    without parts.  Each attempt of a task writes files of its own, and only
    those that the index names count, so a lost executor leaves no damage.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = codec(vocabulary)
        width = 2 if max(encoder.library.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        part = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        ids, offsets = [], [np.zeros(1, np.int64)]
        end = np.array([end_id], np.uint32)
        with store.open_output_stream(f"{root}/{part}.tokens") as out:
            for batch in batches:
                for k in range(0, batch.num_rows, ROWS_AT_ONCE):
                    rows = batch.slice(k, ROWS_AT_ONCE)
                    found = encoder.encode_texts([x or "" for x in rows.column(1).to_pylist()])
                    tokens = [y for x in found for y in (x, end)]
                    out.write(np.concatenate(tokens).astype(f"<u{width}").tobytes())
                    sizes = np.array([len(x) + 1 for x in found], np.int64)
                    offsets.append(offsets[-1][-1] + np.cumsum(sizes))
                    ids.append(rows.column(0).fill_null(NULL_ID).to_numpy())
        if not ids:
            return
        ids, offsets = np.concatenate(ids), np.concatenate(offsets)
        for name, values in (("offsets", offsets), ("ids", ids)):
            with store.open_output_stream(f"{root}/{part}.{name}") as out:
                out.write(values.astype("<i8").tobytes())
        yield pa.RecordBatch.from_pylist([{
            "first_id": int(ids[0]), "part": part, "width": width,
            "n_docs": len(ids), "n_tokens": int(offsets[-1])}],
            schema=pa.schema([("first_id", pa.int64()), ("part", pa.string()),
                              ("width", pa.int32()), ("n_docs", pa.int64()),
                              ("n_tokens", pa.int64())]))

    tie = F.xxhash64("text")  # parts may divide the rows of one repeated id
    ordered = (docs.select(F.col("doc_id").cast("long"), "text").withColumn("tie", tie)
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
               .drop("tie"))
    map_arrow(ordered, write, INDEX_SCHEMA).write.parquet(f"{folder}/parts")
    # One row for each part: the only thing that a single task ever orders.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (docs.sparkSession.read.parquet(f"{folder}/parts")
     .withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
     .write.parquet(f"{folder}/index"))


def _mapped(store: pafs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A flat file as an array: memory-mapped where the store is a disk."""
    if isinstance(store, pafs.LocalFileSystem):
        return np.memmap(path, kind, "r") if os.path.getsize(path) else np.empty(0, kind)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a dataset: ``doc_id, start, n_tokens, token_ids``.

    ``start`` counts the ids of all documents before; ``token_ids`` holds the
    ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        for batch in batches:
            for row in batch.to_pylist():
                at = f"{root}/{row['part']}"
                tokens = _mapped(store, f"{at}.tokens", f"<u{row['width']}")
                offsets, ids = _mapped(store, f"{at}.offsets", "<i8"), _mapped(store, f"{at}.ids", "<i8")
                for k in range(0, len(ids), ROWS_AT_ONCE):
                    own, ends = ids[k:k + ROWS_AT_ONCE], offsets[k:k + ROWS_AT_ONCE + 1]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(own, pa.int64(), mask=own == NULL_ID),
                        pa.array(ends[:-1] + row["base"]), pa.array(np.diff(ends)),
                        pa.array([tokens[a:b].astype("<u4").tobytes()
                                  for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
                    ], ["doc_id", "start", "n_tokens", "token_ids"])

    index = spark.read.parquet(f"{folder}/index")
    parts = max(1, index.count())
    return map_arrow(index.repartition(parts), read, DOCUMENT_SCHEMA)


def document_token_files(spark: SparkSession, data_dir: str,
                         vocabulary: str | None = None) -> DataFrame:
    """Write all documents as token files and describe them as read back.

    One row for each document: where it starts, its length with the end id and
    the checksum of its ids.
    """
    folder = scratch_path(spark, "token-files")
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), folder, vocabulary)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
