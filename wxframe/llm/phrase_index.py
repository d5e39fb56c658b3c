"""Positional inverted index over documents, and phrase search in it.

The index has one row for each block of documents: its terms, how often each
occurs, and all their positions in term order.  A phrase is found from its
rarest term in the block: the positions of that term, less the term's place in
the phrase, are the possible starts, and the positions of the other terms,
from rare to frequent, rule starts out.  Terms are 64-bit hashes of words.

Benchmark texts are searched as windows of consecutive words, to find
documents that leak them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.llm.text_blocks import NOT_ALPHANUMERIC, blocks, byte_column, hash_words
from wxframe.llm.workers import map_arrow
from wxframe.session import scratch_path

WINDOW = 10
PHRASE_BYTES_AT_ONCE = 32 << 20
INDEX_SCHEMA = ("block long, doc_ids array<long>, first_words binary, terms binary, "
                "counts binary, positions binary")
MATCH_SCHEMA = "block long, row int, doc_id long, n_words long, hits array<int>, items array<long>"
_LOW = np.int64((1 << 32) - 1)


def build_index(docs: DataFrame) -> DataFrame:
    """Index every word of ``doc_id, text``; a null text has no words."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for rows, data, offsets in blocks(batches):
            words, before = hash_words(data, offsets, NOT_ALPHANUMERIC)
            order = np.argsort(words, kind="stable")
            terms, counts = np.unique(words[order], return_counts=True)
            yield pa.RecordBatch.from_arrays([
                pa.array([block]), pa.array([rows.column(0).to_pylist()], pa.list_(pa.int64())),
                *[pa.array([x.tobytes()], pa.binary()) for x in (
                    before.astype(np.int64), terms, counts.astype(np.uint32),
                    order.astype(np.uint32))]],
                ["block", "doc_ids", "first_words", "terms", "counts", "positions"])
            block += 1

    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), index, INDEX_SCHEMA)


def _phrases(items: pa.Table, window: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(item of each phrase, its terms) for each phrase length that occurs."""
    data, offsets = byte_column(items.column("text").combine_chunks())
    words, before = hash_words(data, offsets, NOT_ALPHANUMERIC)
    counts = np.diff(before)
    found = []
    for length in sorted({min(n, window) for n in counts.tolist() if n}):
        own = np.flatnonzero(counts == length if length < window else counts >= window)
        starts = [np.arange(before[i], before[i + 1] - length + 1) for i in own]
        of = np.repeat(own, [len(x) for x in starts])
        found.append((of, words[np.concatenate(starts)[:, None] + np.arange(length)]))
    return found


def _search(terms: np.ndarray, counts: np.ndarray, positions: np.ndarray, phrases: np.ndarray,
            slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Phrases that occur in a block, and the places of their words.

    With a ``slop``, words are looked up in the phrase's order, each at the first
    place that is free; if any choice of places fits, this one does.
    """
    at = np.minimum(np.searchsorted(terms, phrases), len(terms) - 1)
    alive = np.flatnonzero((terms[at] == phrases).all(axis=1))
    at = at[alive]
    rare_first = (np.tile(np.arange(phrases.shape[1]), (len(at), 1)) if slop
                  else np.argsort(counts[at], axis=1, kind="stable"))
    ends = np.cumsum(counts, dtype=np.int64)
    rarest = np.take_along_axis(at, rare_first[:, :1], 1)[:, 0]
    size = counts[rarest].astype(np.int64)
    phrase = np.repeat(np.arange(len(alive)), size)
    step = np.arange(len(phrase)) - np.repeat(np.cumsum(size) - size, size)
    first = positions[(ends[rarest] - size)[phrase] + step].astype(np.int64)
    start = first - rare_first[phrase, 0]
    places = np.zeros((len(phrase), phrases.shape[1]), np.int64)
    places[np.arange(len(phrase)), rare_first[phrase, 0]] = first
    keys = np.repeat(np.arange(len(terms), dtype=np.int64), counts) << 32 | positions
    for k in range(1, phrases.shape[1]):
        column = rare_first[phrase, k]
        wanted = start + column
        term = at[phrase, column].astype(np.int64) << 32
        lowest = np.maximum(wanted - slop, places[:, k - 1] + 1) if slop else np.maximum(wanted, 0)
        found = keys[np.minimum(np.searchsorted(keys, term | lowest), len(keys) - 1)]
        good = (found >> 32 == term >> 32) & (np.abs((found & _LOW) - wanted) <= slop) & (start >= 0)
        places[np.arange(len(phrase)), column] = found & _LOW
        phrase, start, places = phrase[good], start[good], places[good]
    return alive[phrase], places


def find_phrases(index: DataFrame, items: DataFrame, window: int = WINDOW,
                 slop: int = 0) -> DataFrame:
    """For each indexed document, the words inside occurrences of item phrases.

    ``items`` has ``item_id, text``; its phrases are all runs of ``window``
    words, or the whole item where it is shorter.  With a ``slop``, each word
    may stand that many places from where the phrase has it, counted from the
    phrase's first word; the words keep their order.  ``hits`` are word
    numbers in the document and ``items`` the ids of the items found; an item
    without an id adds hits only.  Items are sent to the tasks in parts of
    bounded size, each searched in all blocks.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / PHRASE_BYTES_AT_ONCE))
    part = F.pmod(F.xxhash64("text"), F.lit(parts))
    found = None
    for k in range(parts):
        some = items.where(part == k).select(F.col("item_id").cast("long"), "text").toArrow()
        matches = map_arrow(index, _matcher(some, window, slop), MATCH_SCHEMA)
        found = matches if found is None else found.unionAll(matches)
    if parts == 1:
        return found.drop("block", "row")
    joined = lambda c: F.array_distinct(F.flatten(F.collect_list(c))).alias(c)
    return (found.groupBy("block", "row").agg(F.first("doc_id").alias("doc_id"),
                                              F.first("n_words").alias("n_words"),
                                              joined("hits"), joined("items"))
            .drop("block", "row"))


def _matcher(items: pa.Table, window: int, slop: int):
    """The Arrow function that searches blocks for some items."""
    phrases = _phrases(items, window) if items.num_rows else []
    ids = items.column("item_id").to_pylist()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for k in range(b.num_rows) for r in b.slice(k, 1).to_pylist()):
            terms, counts, positions, before = (np.frombuffer(row[c], kind) for c, kind in (
                ("terms", np.uint64), ("counts", np.uint32), ("positions", np.uint32),
                ("first_words", np.int64)))
            n_docs = len(row["doc_ids"])
            hits, items_found = [np.empty(0, np.int64)], [set() for _ in range(n_docs)]
            for of, windows in phrases if len(terms) else []:
                found, places = _search(terms, counts, positions, windows, slop)
                doc = np.searchsorted(before, places, "right") - 1
                whole = (doc == doc[:, :1]).all(axis=1)  # not across two documents
                hits.append(places[whole].ravel())
                for d, item in set(zip(doc[whole, 0].tolist(), of[found[whole]].tolist())):
                    if ids[item] is not None:
                        items_found[d].add(ids[item])
            hits = np.unique(np.concatenate(hits))
            cuts = np.searchsorted(hits, before)
            yield pa.RecordBatch.from_arrays([
                pa.array([row["block"]] * n_docs, pa.int64()), pa.array(range(n_docs), pa.int32()),
                pa.array(row["doc_ids"], pa.int64()), pa.array(np.diff(before)),
                pa.array([(hits[a:b] - c).tolist() for a, b, c in zip(cuts, cuts[1:], before)],
                         pa.list_(pa.int32())),
                pa.array([sorted(x) for x in items_found], pa.list_(pa.int64()))],
                ["block", "row", "doc_id", "n_words", "hits", "items"])
    return match


def indexed_matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Store the index of ``docs`` in the shared folder and search it for ``items``."""
    folder = scratch_path(docs.sparkSession, "phrase-index")
    build_index(docs).write.parquet(folder)
    return find_phrases(docs.sparkSession.read.parquet(folder), items)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain passages of which benchmark items."""
    found = indexed_matches(spark.read.parquet(f"{data_dir}/documents.parquet"),
                            spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    names = F.sort_array(F.col("items").cast("array<string>"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))
