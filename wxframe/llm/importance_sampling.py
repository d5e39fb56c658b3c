"""Draws documents that resemble a target text more often than others.

Features are runs of words, hashed into buckets.  A bucket's gain is the
logarithm of how much more frequent it is in the target than in the documents,
and a document's weight is the mean gain of its features.  Adding Gumbel noise
to the weights and taking the highest scores draws without replacement, in
proportion to the exponential of the weights.

The hash is CRC-32, computed for all features of a block of text at once.  Over
a span of bytes it is the exclusive or of one number for each byte, which depends
on the byte and on its distance from the end, and of one for the span's length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxframe.llm.text_blocks import LOWER, NOT_ALPHANUMERIC, blocks, word_spans
from wxframe.llm.vectors import summed_over_tasks
from wxframe.llm.workers import map_arrow
from wxframe.session import scratch_path

LONGEST_RUN = 1
BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
#: Longer spans are hashed in blocks of this many bytes, counted from the end.
CRC_BLOCK = 256
#: Spans are hashed together up to about this many bytes.
CRC_BYTES_AT_ONCE = 1 << 20
_ONES = np.uint32(0xFFFFFFFF)
_POLYNOMIAL = 0xEDB88320


@lru_cache(maxsize=1)
def crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds at each distance from the end, and the start value after
    each number of bytes up to ``CRC_BLOCK``."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = (one >> 1) ^ np.where(one & 1, np.uint32(_POLYNOMIAL), np.uint32(0))
    step = lambda value: (value >> 8) ^ one[value & 0xFF]
    at_distance, start = [one], [np.full(1, _ONES)]
    for _ in range(CRC_BLOCK):
        at_distance.append(step(at_distance[-1]))
        start.append(step(start[-1]))
    return np.array(at_distance[:CRC_BLOCK]), np.concatenate(start)


def crc32_spans(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of ``data``, none of them empty."""
    result = np.empty(len(begins), np.uint32)
    total = np.cumsum(ends - begins)
    first = 0
    while first < len(begins):
        before = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, before + CRC_BYTES_AT_ONCE, "right")))
        if ends[first] - begins[first] > CRC_BYTES_AT_ONCE:
            result[first] = _crc32_long(data[begins[first]:ends[first]])
        else:
            result[first:last] = _crc32_together(data, begins[first:last], ends[first:last])
        first = last
    return result


def _skip_block(value: np.ndarray) -> np.ndarray:
    """Checksums so far, moved on by ``CRC_BLOCK`` bytes."""
    table, _ = crc_tables()
    return (table[CRC_BLOCK - 1, value & 0xFF] ^ table[CRC_BLOCK - 2, value >> 8 & 0xFF]
            ^ table[CRC_BLOCK - 3, value >> 16 & 0xFF] ^ table[CRC_BLOCK - 4, value >> 24])


def _crc32_together(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    table, start = crc_tables()
    sizes = ends - begins
    n_blocks = (sizes + CRC_BLOCK - 1) // CRC_BLOCK
    # Blocks of all spans in order; only the first of a span may be shorter.
    span = np.repeat(np.arange(len(sizes)), n_blocks)
    first_block = np.cumsum(n_blocks) - n_blocks
    from_end = n_blocks[span] - (np.arange(len(span)) - first_block[span])
    block_begin = np.maximum(ends[span] - from_end * CRC_BLOCK, begins[span])
    block_end = ends[span] - (from_end - 1) * CRC_BLOCK
    block_sizes = block_end - block_begin
    starts = np.cumsum(block_sizes) - block_sizes
    inside = np.arange(int(block_sizes.sum())) - np.repeat(starts, block_sizes)
    byte = data[np.repeat(block_begin, block_sizes) + inside]
    distance = np.repeat(block_sizes, block_sizes) - 1 - inside
    parts = np.bitwise_xor.reduceat(table[distance, byte], starts)
    value = start[block_sizes[first_block]] ^ parts[first_block]
    for k in range(1, int(n_blocks.max())):
        longer = np.flatnonzero(n_blocks > k)
        value[longer] = _skip_block(value[longer]) ^ parts[first_block[longer] + k]
    return value ^ _ONES


def _crc32_long(data: np.ndarray) -> np.uint32:
    """CRC-32 of one very long span, in parts of bounded size."""
    table, start = crc_tables()
    head = len(data) % CRC_BLOCK or CRC_BLOCK
    distance = np.arange(CRC_BLOCK - 1, -1, -1)
    value = start[head:head + 1] ^ np.bitwise_xor.reduce(table[distance[-head:], data[:head]])
    for a in range(head, len(data), CRC_BYTES_AT_ONCE):
        lines = data[a:a + CRC_BYTES_AT_ONCE].reshape(-1, CRC_BLOCK)
        for part in np.bitwise_xor.reduce(table[distance, lines], axis=1):
            value = _skip_block(value) ^ part
    return (value ^ _ONES)[0]


def feature_buckets(data: np.ndarray, offsets: np.ndarray, longest: int = LONGEST_RUN,
                    n_buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket and the document of each feature, and the words of each document.

    Features are all runs of 1 to ``longest`` words, joined by one space.
    """
    data = LOWER[data]
    begins, ends, before = word_spans(data, offsets, NOT_ALPHANUMERIC)
    n_words = np.diff(before)
    document = np.repeat(np.arange(len(n_words)), n_words)
    if longest > 1:  # put one space between words, so that runs are spans too
        sizes = ends - begins
        new_ends = np.cumsum(sizes + 1) - 1
        new_begins = new_ends - sizes
        text = np.full(int(new_ends[-1]) + 1 if len(sizes) else 0, ord(" "), np.uint8)
        inside = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        text[np.repeat(new_begins, sizes) + inside] = data[np.repeat(begins, sizes) + inside]
        data, begins, ends = text, new_begins, new_ends
    buckets, documents = [], []
    for length in range(1, longest + 1):
        if len(begins) < length:
            break
        whole = np.flatnonzero(document[:len(document) - length + 1] == document[length - 1:])
        buckets.append(crc32_spans(data, begins[whole], ends[whole + length - 1]) % np.uint32(n_buckets))
        documents.append(document[whole])
    return (np.concatenate(buckets) if buckets else np.empty(0, np.uint32),
            np.concatenate(documents) if documents else np.empty(0, np.int64), n_words)


def bucket_counts(texts: DataFrame, longest: int = LONGEST_RUN, n_buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``text`` fall into each bucket."""
    def count(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros(n_buckets, np.int64)
        for _, data, offsets in blocks([batch]):
            total += np.bincount(feature_buckets(data, offsets, longest, n_buckets)[0], minlength=n_buckets)
        return total

    return summed_over_tasks(texts.select("text"), count, n_buckets).astype(np.int64)


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of target share over source share, smoothed by one."""
    n = len(source)
    s, t = float(source.sum() + n), float(target.sum() + n)
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t)))
                     for a, b in zip(source.tolist(), target.tolist())], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST_RUN) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of each row of ``docs``.

    The weight is the floored mean gain of the document's features, 0 without any.
    """
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            buckets, document, n_words = feature_buckets(data, offsets, longest, len(gains))
            n_features = np.bincount(document, minlength=len(n_words))
            total = np.zeros(len(n_words), np.int64)
            np.add.at(total, document, gains[buckets])
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(n_words), pa.array(n_features),
                 pa.array(total // np.maximum(n_features, 1))],
                ["doc_id", "n_words", "n_features", "weight"])

    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), weigh,
                     "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: str, seed: int = SEED):
    """Thousandths of a Gumbel-distributed number that depends on seed and id only."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296.0)))


def draw_highest(scored: DataFrame, able, percent: int = PERCENT) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3 and so on from the highest ``score`` down,
    for ``percent`` of the rows where ``able`` holds, and null for others.

    Ties go to the smaller ``doc_id``; rows without an id come last.  Ranks are
    counted within each score and moved on by the rows of higher scores.  Scores
    are thousandths of logarithms, so there are some ten thousand of them at
    most, and none holds a large share of the rows.
    """
    able = F.coalesce(able, F.lit(False))
    counts = scored.where(able).groupBy("score").agg(F.count(F.lit(1)).alias("rows"))
    higher = Window.orderBy(F.desc("score"))
    starts = counts.select(
        "score", (F.sum("rows").over(higher) - F.col("rows")).alias("start"),
        (F.sum("rows").over(Window.partitionBy()) * percent / 100).cast("long").alias("drawn"))
    local = Window.partitionBy("score", "_able").orderBy(F.col("doc_id").asc_nulls_last())
    place = F.when(F.col("_able"), F.col("start") + F.row_number().over(local))
    return (scored.withColumn("_able", able).join(F.broadcast(starts), "score", "left")
            .withColumn("rank", place)
            .withColumn("rank", F.when(F.col("rank") <= F.col("drawn"), F.col("rank")).cast("long"))
            .select(*scored.columns, "rank"))


def resample(docs: DataFrame, target: DataFrame, longest: int = LONGEST_RUN, n_buckets: int = BUCKETS,
             percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Each document's ``n_features``, ``weight``, ``score`` and ``rank`` in the draw.

    Both tables have a ``text``; a null text has no words.  Repeated rows each
    count.  An empty target pulls towards rare features; without documents the
    result is empty.
    """
    gains = bucket_gains(bucket_counts(docs, longest, n_buckets), bucket_counts(target, longest, n_buckets))
    folder = scratch_path(docs.sparkSession, "importance-weights")
    weigh_documents(docs, gains, longest).write.parquet(folder)
    weights = docs.sparkSession.read.parquet(folder)
    scored = weights.withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed))
    return draw_highest(scored, F.col("n_words") >= least_words, percent).select(
        "doc_id", "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn towards the words of the benchmark texts."""
    return resample(spark.read.parquet(f"{data_dir}/documents.parquet"),
                    spark.read.parquet(f"{data_dir}/benchmark.parquet"))
