"""Which hashes do documents share?  Counted over all documents, without a row each.

Tasks send the hashes of a block of documents as packed arrays, one for each
range of hashes.  Whoever gets a range counts its hashes and sends those found
in several documents back to their blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe.llm.text_blocks import blocks, mix
from wxframe.llm.workers import map_arrow

RANGE_BYTES = 16 << 20
MIN_RANGES = 128
HashesOf = Callable[[np.ndarray, np.ndarray], list[np.ndarray]]
Choose = Callable[[np.ndarray, np.ndarray], np.ndarray]

SENT_SCHEMA = ("range int, block long, shingles binary, docs binary, doc_ids array<long>, "
               "sizes binary, keys binary")
BACK_SCHEMA = ("block long, shingles binary, docs binary, counts binary, doc_ids array<long>, "
               "sizes binary, keys binary")
SET_SCHEMA = "doc_id long, key binary, size long, shared array<long>"


def set_key(shingles: np.ndarray) -> bytes:
    """A 128-bit name of a set."""
    other = mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    return np.array([shingles.sum(dtype=np.uint64), other.sum(dtype=np.uint64)]).tobytes()


def _send(ranges: int, hashes_of: HashesOf):
    """Blocks of documents -> their shingles by range of hash, 32 bits of each."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for rows, data, offsets in blocks(batches):
            sets = hashes_of(data, offsets)
            sizes = np.array([len(s) for s in sets], np.int64)
            keys = b"".join(map(set_key, sets))
            shingles = np.concatenate(sets)
            docs = np.repeat(np.arange(len(sets), dtype=np.uint32), sizes)
            of = ((shingles >> np.uint64(32)) % np.uint64(ranges)).astype(np.int64)
            order = np.argsort(of, kind="stable")
            cuts = np.searchsorted(of[order], np.arange(ranges + 1))
            shingles, docs = shingles[order].astype(np.uint32), docs[order]
            spans = list(zip(cuts, cuts[1:]))
            # The documents themselves travel with one of the ranges, which differs
            # from block to block: no task gets those of all blocks.
            head = int(mix(np.array([block], np.uint64))[0] % np.uint64(ranges))
            at_head = lambda value: [*[None] * head, value, *[None] * (ranges - head - 1)]
            yield pa.RecordBatch.from_arrays([
                pa.array(range(ranges), pa.int32()), pa.array([block] * ranges, pa.int64()),
                pa.array([shingles[a:b].tobytes() for a, b in spans], pa.binary()),
                pa.array([docs[a:b].tobytes() for a, b in spans], pa.binary()),
                pa.array(at_head(rows.column(0).to_pylist()), pa.list_(pa.int64())),
                pa.array(at_head(sizes.tobytes()), pa.binary()),
                pa.array(at_head(keys), pa.binary())],
                ["range", "block", "shingles", "docs", "doc_ids", "sizes", "keys"])
            block += 1
    return send


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order of range -> shingles found in several documents, with counts.

    Shingles that agree in range and 32 bits count together; that can only add
    candidates.
    """
    for which, rows in groupby(_rows(batches), lambda r: r["range"]):
        rows = list(rows)
        parts = [np.frombuffer(r["shingles"], np.uint32) for r in rows]
        _, of, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        counts = counts[of].astype(np.uint32)
        first = 0
        for row, part in zip(rows, parts):
            own = counts[first:first + len(part)]
            first += len(part)
            many = own > 1
            if many.any() or row["doc_ids"] is not None:
                yield pa.RecordBatch.from_pylist([{
                    "block": row["block"],
                    "shingles": (part[many].astype(np.int64) | which << 32).tobytes(),
                    "docs": np.frombuffer(row["docs"], np.uint32)[many].tobytes(),
                    "counts": own[many].tobytes(),
                    "doc_ids": row["doc_ids"], "sizes": row["sizes"], "keys": row["keys"]}],
                    schema=_BACK)


_BACK = pa.schema([("block", pa.int64()), ("shingles", pa.binary()), ("docs", pa.binary()),
                   ("counts", pa.binary()), ("doc_ids", pa.list_(pa.int64())),
                   ("sizes", pa.binary()), ("keys", pa.binary())])


def _gather(choose: Choose):
    """Rows in order of block -> every document with its rarest shared hashes."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(_rows(batches), lambda r: r["block"]):
            rows = list(rows)
            head = next(r for r in rows if r["doc_ids"] is not None)
            shingles, docs, counts = (np.concatenate([np.frombuffer(r[c], kind) for r in rows])
                                      for c, kind in (("shingles", np.int64), ("docs", np.uint32),
                                                      ("counts", np.uint32)))
            order = np.lexsort((shingles, counts, docs))
            shingles, docs = shingles[order], docs[order]
            sizes = np.frombuffer(head["sizes"], np.int64)
            cuts = np.searchsorted(docs, np.arange(len(sizes) + 1))
            take = choose(sizes, np.diff(cuts))
            yield pa.RecordBatch.from_arrays([
                pa.array(head["doc_ids"], pa.int64()),
                pa.array([head["keys"][16 * k:16 * k + 16] for k in range(len(sizes))], pa.binary()),
                pa.array(sizes),
                pa.array([shingles[a:a + n] for a, n in zip(cuts, take)], pa.list_(pa.int64()))],
                ["doc_id", "key", "size", "shared"])
    return gather


def shared_hashes(docs: DataFrame, hashes_of: HashesOf, choose: Choose) -> DataFrame:
    """``doc_id, key, size, shared`` for every row of ``doc_id, text``.

    ``hashes_of`` gives each document's set of hashes; ``key`` names the set
    and ``size`` counts it.  ``shared`` holds codes of hashes that are in
    several documents, the rarest first, as many as ``choose`` says from the
    sizes of the sets and of their shared parts.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(MIN_RANGES, math.ceil(size / RANGE_BYTES))
    sent = map_arrow(docs.select(F.col("doc_id").cast("long"), "text"),
                     _send(ranges, hashes_of), SENT_SCHEMA)
    back = map_arrow(sent.repartition("range").sortWithinPartitions("range"), _count, BACK_SCHEMA)
    return map_arrow(back.repartition("block").sortWithinPartitions("block"),
                     _gather(choose), SET_SCHEMA)

