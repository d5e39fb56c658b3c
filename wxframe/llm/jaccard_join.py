"""Exact similarity join of documents on their sets of word shingles.

Documents link when their sets' Jaccard similarity is at least 3/4.  Three
steps find all links without comparing all documents:

1. Shingles are counted over all documents.  A document with more than a
   quarter of its shingles nowhere else has no links; of any other, its rarest
   quarter must share a shingle with every partner.
2. Documents that share such a shingle form candidate groups.
3. Each group is searched with a signature tree: its nodes hold the combined
   bitmaps and the size range of the sets below, and two nodes are only opened
   together if their bitmaps and sizes leave room for a link.

Equal sets count as one throughout, and groups of documents that are linked
already are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.llm.components import connected_groups
from wxframe.llm.shared_hashes import set_key, shared_hashes
from wxframe.llm.text_blocks import hash_shingles, hash_words
from wxframe.llm.workers import map_arrow
from wxframe.session import scratch_path

SHINGLE_WORDS = 5
SIGNATURE_BITS = 2048
FANOUT = 8
MEMBERS_AT_ONCE = 2048
PAIRS_AT_ONCE = 1 << 12


def least_overlap(a: int, b: int) -> int:
    """Shingles that sets of these sizes must share to link."""
    return -(-3 * (a + b) // 7)


def _shingles(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return hash_shingles(*hash_words(data, offsets), SHINGLE_WORDS)


def _rarest_quarter(sizes: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """How many shared shingles lie in the rarest quarter of each set."""
    quarter = sizes - -(-3 * sizes // 4) + 1
    return np.clip(quarter - (sizes - shared), 0, shared)


class SignatureTree:
    """Bitmaps and size ranges of sets, level by level; level 0 has the sets."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        bits = np.zeros((len(sets), SIGNATURE_BITS), bool)
        for row, s in zip(bits, sets):
            row[(s % np.uint64(SIGNATURE_BITS)).astype(np.int64)] = True
        # Shingles beyond one for each bit, which a shared bit may stand for.
        spare = self.sizes - bits.sum(axis=1)
        self.levels = [(np.packbits(bits, axis=1).view(np.uint64), self.sizes, self.sizes, spare)]
        while len(self.levels[-1][0]) > 1:
            bitmaps, low, high, spare = self.levels[-1]
            at = np.arange(0, len(low), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(bitmaps, at), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.maximum.reduceat(spare, at)))

    def candidates(self, group: np.ndarray) -> Iterator[np.ndarray]:
        """Pairs of sets that may link and are in different groups so far, some at a time.

        The pairs opened last are searched first, so few wait at any time.
        """
        top = len(self.levels) - 1
        waiting = [(top, np.zeros((1, 2), np.int64))]
        ends = [(np.minimum.reduceat(group, at), np.maximum.reduceat(group, at))
                for at in (np.arange(0, len(group), FANOUT ** level) for level in range(top + 1))]
        step = np.arange(FANOUT)
        while waiting:
            level, pairs = waiting.pop()
            if len(pairs) > PAIRS_AT_ONCE:
                waiting.append((level, pairs[PAIRS_AT_ONCE:]))
            a, b = pairs[:PAIRS_AT_ONCE].T
            (bitmaps, low, high, spare), (first, last) = self.levels[level], ends[level]
            done = (first[a] == last[a]) & (first[b] == last[b]) & (first[a] == first[b])
            sized = (4 * high[a] >= 3 * low[b]) & (4 * high[b] >= 3 * low[a]) & ~done
            a, b = a[sized], b[sized]
            room = np.bitwise_count(bitmaps[a] & bitmaps[b]).sum(axis=1) + np.minimum(spare[a], spare[b])
            fits = 7 * room >= 3 * (low[a] + low[b])
            a, b = a[fits], b[fits]
            if not level:
                yield np.stack([a, b], axis=1)[a < b]
            elif len(a):
                a = np.repeat(a[:, None] * FANOUT + step, FANOUT, axis=1).ravel()
                b = np.tile(b[:, None] * FANOUT + step, FANOUT).ravel()
                waiting.append((level - 1, np.stack([a, b], axis=1)[(a <= b) & (b < len(self.levels[level - 1][0]))]))


def link_sets(sets: list[np.ndarray]) -> np.ndarray:
    """The group of each set: the first of the sets that it links to, over any steps."""
    parent = np.arange(len(sets))

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    def try_link(a: int, b: int) -> None:
        x, y = root(a), root(b)
        if x != y:
            shared = len(sets[a]) + len(sets[b]) - len(np.union1d(sets[a], sets[b]))
            if shared >= least_overlap(len(sets[a]), len(sets[b])):
                parent[max(x, y)] = min(x, y)

    for k in range(1, len(sets)):  # copies of one text mostly link right here
        try_link(k - 1, k)
        try_link(0, k)
    group = np.array([root(k) for k in range(len(sets))])
    if len(np.unique(group)) > 1:
        for pairs in SignatureTree(sets).candidates(group):
            for a, b in pairs.tolist():
                try_link(a, b)
    return np.array([root(k) for k in range(len(sets))])


def _search_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order of candidate group and part -> links between set keys."""
    rows = (row for batch in batches for k in range(0, batch.num_rows, 256)
            for row in batch.slice(k, 256).to_pylist())
    for _, members in groupby(rows, lambda r: (r["root"], r["low"], r["high"])):
        members = list(members)
        texts = [(r["text"] or "").encode() for r in members]
        offsets = np.cumsum([0, *map(len, texts)])
        sets = _shingles(np.frombuffer(b"".join(texts), np.uint8), offsets)
        # Rows that only repeat the id of a member have other sets.
        own = {r["key"]: s for r, s in zip(members, sets) if set_key(s) == r["key"]}
        keys = sorted(own, key=lambda k: (len(own[k]), k))
        sets = [own[k] for k in keys]
        found = link_sets(sets)
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()),
                                          pa.array([keys[k] for k in found], pa.binary())], ["a", "b"])


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``doc_id, text``.

    The component is the smallest id among documents that links reach.  Texts
    without words, or null, link with nothing.  Documents with fewer than five
    words have one shingle, the whole sequence.  Repeated ids are documents of
    their own where their words differ.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "shingle-sets")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    shared_hashes(docs, _shingles, _rarest_quarter).write.parquet(folder)
    sets = (spark.read.parquet(folder)
            .withColumnsRenamed({"size": "n_shingles", "shared": "rare"}))

    # One document stands for all with equal sets.
    some = sets.where(F.size("rare") > 0).groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.first("rare").alias("rare"))
    shared = some.select("key", F.explode("rare").alias("shingle"))
    least = (shared.groupBy("shingle").agg(F.min("key").alias("b"), F.max("key").alias("last"))
             .where("b <> last").drop("last"))
    near = connected_groups(shared.join(least, "shingle").select(F.col("key").alias("a"), "b").distinct())

    # Large candidate groups are searched in pairs of parts.
    parts = near.groupBy("root").agg(F.ceil(F.count("node") / MEMBERS_AT_ONCE).alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    placed = (near.join(parts, "root").withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("root", F.col("node").alias("key"), F.least("part", "other").alias("low"),
                      F.greatest("part", "other").alias("high"))
              .join(some.select("key", "doc_id"), "key"))
    texts = docs.join(placed, docs["doc_id"].eqNullSafe(placed["doc_id"])).drop("doc_id")
    links = map_arrow(texts.repartition("root", "low", "high")
                      .sortWithinPartitions("root", "low", "high", "key")
                      .select("root", "low", "high", "key", "text"),
                      _search_groups, "a binary, b binary")
    groups = connected_groups(links)

    named = (sets.groupBy("key").agg(F.min("doc_id").alias("least_id"))
             .join(groups, F.col("key") == F.col("node"), "left")
             .withColumn("root", F.coalesce("root", "key")))
    names = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    linked = named.join(names, "root").select("key", "component_id")
    return sets.join(linked, "key").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
        .alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
