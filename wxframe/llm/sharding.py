"""Uniform shuffle of rows into shards of equal size.

Rows lie in many source blocks.  How many rows each block sends to each shard
is drawn exactly, from the distribution that a uniform permutation of all rows
would give (a matrix of hypergeometric draws whose column sums are the shard
sizes).  Each block then permutes its rows, deals them out by its line of the
matrix, and every shard permutes what it gets.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

N_SHARDS = 16
ROWS_IN_BLOCK = 250_000
MIN_BLOCKS = 1024


def hypergeometric(rng: random.Random, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows, taken without return, are ``good`` ones.

    Inverts the distribution outwards from its mode, so a draw takes about as
    many steps as the standard deviation, for populations of any size.
    """
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    up = down = min(high, max(low, (drawn + 1) * (good + 1) // (good + bad + 2)))
    log_choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    p_up = p_down = math.exp(log_choose(good, up) + log_choose(bad, drawn - up)
                             - log_choose(good + bad, drawn))
    left = rng.random() - p_up
    mode = up
    while left > 0 and (p_up > 0 or p_down > 0):
        if up < high:
            p_up *= (good - up) * (drawn - up) / ((up + 1) * (bad - drawn + up + 1))
            up += 1
            left -= p_up
            if left <= 0:
                return up
        else:
            p_up = 0.0
        if down > low:
            p_down *= down * (bad - drawn + down) / ((good - down + 1) * (drawn - down + 1))
            down -= 1
            left -= p_down
            if left <= 0:
                return down
        else:
            p_down = 0.0
    return mode  # also for the last bit of rounding


def communication_matrix(sizes: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each source block sends to each shard.

    Line sums are the block sizes; column sums differ by one at most.
    """
    total, rng = sum(sizes), random.Random(seed)
    room = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = []
    for size in sizes:
        line, open_room = [], sum(room)
        for k in range(shards):
            open_room -= room[k]
            take = hypergeometric(rng, room[k], open_room, size - sum(line))
            line.append(take)
        room = [a - b for a, b in zip(room, line)]
        matrix.append(line)
    return matrix


def shuffle_into_shards(rows: DataFrame, keys: list[str], shards: int = N_SHARDS,
                        seed: int = 0) -> DataFrame:
    """``rows`` with a ``shard`` and a gapless ``slot`` in it, both from 0.

    ``keys`` tell rows apart; rows equal in all of them may swap places.  Nulls
    and repeated rows count like others.  Shard sizes differ by one at most.
    The result has the columns ``row`` (the given columns), ``shard``, ``slot``.
    """
    spark = rows.sparkSession
    own = [F.col(f"`{c}`") for c in rows.columns]
    key = [F.col(f"`{c}`") for c in keys]
    dealt = rows.select(
        F.struct(*own).alias("row"), F.xxhash64(F.lit(seed), *key).alias("first"),
        F.xxhash64(F.lit(seed + 1), *key).alias("second"))
    n_rows = rows.count()
    blocks = max(MIN_BLOCKS, math.ceil(n_rows / ROWS_IN_BLOCK))
    block = F.pmod(F.hash("second", "first"), F.lit(blocks)).alias("block")
    # One number for each block and one line of the matrix: the only data that
    # passes through the driver.
    sizes = dict(dealt.groupBy(block).count().collect())
    matrix = communication_matrix([sizes.get(b, 0) for b in range(blocks)], shards, seed)
    lines, sent = [], [0] * shards
    for b, line in enumerate(matrix):
        ends = [sum(line[:k + 1]) for k in range(shards)]
        lines.append((b, ends, list(sent)))
        sent = [x + y for x, y in zip(sent, line)]
    plan = spark.createDataFrame(lines, "block int, ends array<long>, sent array<long>")

    local = Window.partitionBy("block").orderBy("first", "second")
    placed = (dealt.select("*", block).withColumn("place", F.row_number().over(local))
              .join(F.broadcast(plan), "block")
              .withColumn("shard", F.size(F.filter("ends", lambda e: e < F.col("place")))))
    return _permute_shards(placed.select("row", "shard", "first", "second"), shards, n_rows)


def _permute_shards(placed: DataFrame, shards: int, n_rows: int) -> DataFrame:
    """Give each shard's rows a uniform order: that of a random number.

    Rows are numbered within narrow ranges of that number, and each range
    starts where the ranges before it end, so no task holds a whole shard.
    """
    ranges = max(MIN_BLOCKS // shards, math.ceil(n_rows / shards / ROWS_IN_BLOCK))
    unit = F.shiftrightunsigned("second", 11) / F.lit(float(2**53))
    ranged = placed.withColumn("range", F.floor(unit * ranges).cast("int"))
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("shard", "range").count()
              .select("shard", "range", F.coalesce(F.sum("count").over(before), F.lit(0))
                      .alias("start")))
    local = Window.partitionBy("shard", "range").orderBy("second", "first")
    return (ranged.withColumn("place", F.row_number().over(local) - 1)
            .join(F.broadcast(starts), ["shard", "range"])  # one row for each range
            .select("row", "shard", (F.col("start") + F.col("place")).alias("slot")))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in shards of equal row counts: where each one goes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    placed = shuffle_into_shards(docs, ["doc_id", "text"])
    text = F.coalesce("row.text", F.lit(""))
    return placed.select(
        "row.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard",
        "slot", F.lit(None).cast("int").alias("grown_shard"))
