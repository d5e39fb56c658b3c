"""Remove passages that an earlier document has already.

A byte goes if a string of ``LENGTH`` bytes over it also starts in a document
with a smaller id.  Each such string has an anchor: the short string in it with
the smallest hash.  Equal strings have equal anchors at equal places, so only
text around anchors that several documents share is compared, where the rows of
one anchor meet.  Text that a document repeats is sent there once.  Anchors in
more than ``COMMON`` documents would fill one task; each string around them is
hashed where it stands, and only the smallest id of each hash is looked up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.llm.shared_hashes import set_key, shared_hashes
from wxframe.llm.text_blocks import blocks, hash_spans, hash_windows, mix
from wxframe.llm.workers import map_arrow
from wxframe.session import drop_stored, scratch_path, stored

LENGTH = 50
ANCHOR = 16
PLACES = LENGTH - ANCHOR + 1  # of an anchor in a string
AROUND = LENGTH + PLACES - 1  # bytes of all strings with one anchor
ROWS_AT_ONCE = 1 << 14
BYTES_AT_ONCE = 1 << 17  # of text whose strings are hashed together; each byte takes over 100 meanwhile
COMMON = 1000
_LOW = np.uint64(0xFFFFFFFF)
_HIGH = ~_LOW

PASSAGE_SCHEMA = ("anchor long, doc_id long, text_key long, begins array<int>, first int, last int, "
                  "passage binary")
STRING_SCHEMA = "string long, doc_id long, text_key long, begin int"
REPEAT_SCHEMA = "doc_id long, text_key long, begins array<int>, repeats long"
Runs = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
Found = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _anchors(data: np.ndarray, offsets: np.ndarray) -> Runs:
    """Strings in a row that have one anchor: the first and last one's start, the anchor's start and hash."""
    n = len(data) - LENGTH + 1
    if n < 1:
        none = np.empty(0, np.int64)
        return none, none, none, none.view(np.uint64)
    hashes = hash_windows(data, ANCHOR)
    least = hashes & _HIGH | np.arange(len(hashes), dtype=np.uint64)  # of equal ones, the leftmost
    width = 1
    while 2 * width <= PLACES:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - PLACES + width], least[PLACES - width:])
    inside = np.arange(LENGTH, n + LENGTH) <= np.repeat(offsets[1:], np.diff(offsets))[:n]
    first = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])])
    last = np.append(first[1:], n) - 1
    good = inside[first]
    first, last = first[good], last[good]
    anchor = (least[first] & _LOW).astype(np.int64)
    return first, last, anchor, hashes[anchor]


def _anchor_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The distinct anchors of each document, from some documents at a time."""
    found, start = [], 0
    while start < len(offsets) - 1:
        end = max(int(np.searchsorted(offsets, offsets[start] + BYTES_AT_ONCE, "right")) - 1, start + 1)
        own = offsets[start:end + 1]
        text, own = data[own[0]:own[-1]], own - own[0]
        first, _, _, hashes = _anchors(text, own)
        found += _sets(first, hashes, own)
        start = end
    return found


def _sets(first: np.ndarray, hashes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The distinct anchors of each document."""
    cuts = np.searchsorted(first, offsets).tolist()
    found = []
    for a, b in zip(cuts, cuts[1:]):
        own = np.sort(hashes[a:b])
        found.append(own[np.append(own[1:] != own[:-1], True)] if b > a else own)
    return found


def _shared_strings(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> Found:
    """``_anchors`` that are shared, and the document of each."""
    first, last, anchor, hashes = _anchors(data, offsets)
    keys = map(set_key, _sets(first, hashes, offsets))
    own = np.array([a == b for a, b in zip(keys, rows.column(3).to_pylist())])
    shared = np.unique(rows.column(4).flatten().to_numpy().astype(np.int64) & 0xFFFFFFFF)
    doc = np.searchsorted(offsets, first, "right") - 1
    good = own[doc] & np.isin((hashes & _LOW).astype(np.int64), shared)
    return first[good], last[good], anchor[good], hashes[good], doc[good]


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with shared anchors -> a hash of each string around those."""
    for rows, data, offsets in blocks(batches, limit=BYTES_AT_ONCE):
        first, last, _, hashes, doc = _shared_strings(rows, data, offsets)
        if len(first):
            size = last - first + 1
            starts = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
            hashes, doc = np.repeat(hashes, size), np.repeat(doc, size)
            strings = mix(hash_spans(data, starts, starts + LENGTH) ^ hashes)
            yield pa.RecordBatch.from_arrays([
                pa.array(strings.view(np.int64)), rows.column(0).take(pa.array(doc)),
                rows.column(2).take(pa.array(doc)), pa.array((starts - offsets[doc]).astype(np.int32))],
                ["string", "doc_id", "text_key", "begin"])


def _passages(common: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents with shared anchors -> the text around each of those that is not common."""
    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches, limit=BYTES_AT_ONCE):
            found = _shared_strings(rows, data, offsets)
            rare = ~np.isin((found[3] & _LOW).astype(np.int64), common.value)
            first, last, anchor, hashes, doc = (x[rare] for x in found)
            if not len(first):
                continue
            begin = anchor - PLACES + 1  # where the earliest string would start
            padded = np.concatenate([np.zeros(AROUND, np.uint8), data, np.zeros(AROUND, np.uint8)])
            starts, ends = first - begin, last - begin
            at = begin + AROUND
            texts = hash_spans(padded, at, at + AROUND)
            for values in (doc, starts, ends):
                texts = mix(texts + values.astype(np.uint64))
            _, one, same, counts = np.unique(texts, return_index=True, return_inverse=True, return_counts=True)
            order = np.argsort(one[same], kind="stable")  # the places of each text, in turn
            in_turn = np.argsort(one)  # neighbours overlap, which packs well
            one, counts = one[in_turn], counts[in_turn]
            places = (begin - offsets[doc])[order].astype(np.int32)
            cuts = np.append(0, np.cumsum(counts)).astype(np.int32)
            for k in range(0, len(one), ROWS_AT_ONCE):
                some = one[k:k + ROWS_AT_ONCE]
                at, d = begin[some], doc[some]
                text = padded[at[:, None] + AROUND + np.arange(AROUND)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(hashes[some].view(np.int64)), rows.column(0).take(pa.array(d)),
                    rows.column(2).take(pa.array(d)),
                    pa.ListArray.from_arrays(pa.array(cuts[k:k + len(some) + 1]), pa.array(places)),
                    pa.array(starts[some].astype(np.int32)), pa.array(ends[some].astype(np.int32)),
                    pa.Array.from_buffers(pa.binary(), len(text), [
                        None, pa.py_buffer(np.arange(len(text) + 1, dtype=np.int32) * np.int32(AROUND)),
                        pa.py_buffer(text)])],
                    ["anchor", "doc_id", "text_key", "begins", "first", "last", "passage"])
    return passages


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order of anchor -> which of a passage's strings are repeats."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        anchor = batch.column(0).to_numpy()
        cut = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0
        if cut or waiting and waiting[-1].column(0)[-1].as_py() != anchor[0]:
            yield from _compare([*waiting, batch.slice(0, cut)])
            waiting = []
        waiting.append(batch.slice(cut))
    yield from _compare(waiting)


def _compare(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not sum(b.num_rows for b in batches):
        return
    rows = pa.Table.from_batches(batches).combine_chunks()
    anchor, doc, first, last = (rows.column(c).to_numpy() for c in ("anchor", "doc_id", "first", "last"))
    text = np.frombuffer(b"".join(rows.column("passage").to_pylist()), np.uint8)
    place = np.arange(PLACES)
    row, place = np.nonzero((place >= first[:, None]) & (place <= last[:, None]))
    begins = row * AROUND + place
    strings = np.empty(len(row), np.uint64)
    step = 1 << 14  # passages hashed at once
    for k in range(0, len(first), step):
        a, b = np.searchsorted(row, [k, k + step])
        at = begins[a:b] - k * AROUND
        strings[a:b] = hash_spans(text[k * AROUND:(k + step) * AROUND], at, at + LENGTH)
    strings = mix(strings ^ anchor.view(np.uint64)[row])
    order = np.argsort(strings)
    strings, of = strings[order], doc[row[order]]
    new = np.flatnonzero(np.r_[True, strings[1:] != strings[:-1]])
    least = np.minimum.reduceat(of, new)
    repeat = np.empty(len(row), bool)
    repeat[order] = of > np.repeat(least, np.diff(new, append=len(of)))
    bits = np.zeros(len(first), np.int64)
    np.bitwise_or.at(bits, row[repeat], np.int64(1) << place[repeat])
    found = np.flatnonzero(bits)
    if len(found):
        yield pa.RecordBatch.from_arrays([
            rows.column("doc_id").take(pa.array(found)).combine_chunks(),
            rows.column("text_key").take(pa.array(found)).combine_chunks(),
            rows.column("begins").take(pa.array(found)).combine_chunks(), pa.array(bits[found])],
            ["doc_id", "text_key", "begins", "repeats"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with their repeats -> removed spans and what is left."""
    bit = np.arange(PLACES)
    for rows, data, offsets in blocks(batches):
        spans, kept = [], []
        for k, found in enumerate(rows.column(2)):
            text = data[offsets[k]:offsets[k + 1]]
            change = np.zeros(len(text) + 1, np.int32)
            if found.values is not None:
                begins, repeats = found.values.flatten()
                repeats = np.repeat(repeats.to_numpy(), begins.value_lengths().to_numpy())
                begin = begins.flatten().to_numpy().astype(np.int64)
                row, place = np.nonzero(repeats[:, None] >> bit & 1)
                starts = np.unique(begin[row] + place)
                change[starts] += 1
                np.subtract.at(change, starts + LENGTH, 1)
            gone = np.cumsum(change[:-1]) > 0
            edges = np.flatnonzero(np.diff(np.r_[False, gone, False]))
            spans.append([{"begin": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
            kept.append(text[~gone].tobytes())
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), pa.array(np.diff(offsets)), pa.array(spans, _SPANS), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "removed", "kept"])


_SPANS = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))


def _common_repeats(docs: DataFrame, shared: DataFrame, common: np.ndarray, folder: str) -> DataFrame:
    """Repeats among the strings around common anchors.

    The smallest id of a string is found before rows meet, and stored, so that
    Spark can split the join where one string has many rows.
    """
    spark = docs.sparkSession
    codes = spark.createDataFrame(pa.table({"low": common}))
    own = (shared.select("doc_id", "key", F.explode("shared").alias("code"))
           .join(F.broadcast(codes), _low("code") == F.col("low"), "left_semi")
           .groupBy("doc_id", "key").agg(F.collect_set("code").alias("shared")))
    strings = stored(map_arrow(docs.join(own, "doc_id"), _strings, STRING_SCHEMA), f"{folder}/strings")
    least = stored(strings.groupBy("string").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("greatest"))
                   .where("least < greatest").select("string", "least"), f"{folder}/least")
    repeats = stored(strings.join(least, "string").where("doc_id > least")
                     .groupBy("doc_id", "text_key", F.expr("begin - begin % 32").alias("begin"))
                     .agg(F.expr("bit_or(shiftleft(1L, begin % 32))").alias("repeats"))
                     .select("doc_id", "text_key", F.array("begin").alias("begins"), "repeats"),
                     f"{folder}/common-repeats")
    drop_stored(spark, f"{folder}/strings")
    drop_stored(spark, f"{folder}/least")
    return repeats


def _low(code: str) -> Column:
    return F.col(code).bitwiseAND(F.lit(0xFFFFFFFF))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, removed, kept`` for every row of ``doc_id, text``.

    ``removed`` holds maximal spans of bytes and ``kept`` the bytes that are
    left, which may begin or end inside a character.  A null text is empty.
    Rows without an id, or with the same id, remove nothing from each other.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "repeated-text")
    text_key = F.xxhash64("text").alias("text_key")
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    named = docs.where("doc_id IS NOT NULL")
    shared = shared_hashes(named, _anchor_sets, lambda sizes, shared: shared)
    shared = stored(shared.where(F.size("shared") > 0).distinct(), f"{folder}/shared")
    common = (shared.select(F.explode("shared").alias("code")).groupBy(_low("code").alias("low")).count()
              .where(F.col("count") > COMMON).select("low").toArrow()["low"].to_numpy())
    named = named.select("doc_id", "text", text_key)
    passages = map_arrow(named.join(shared.select("doc_id", "key", "shared"), "doc_id"),
                         _passages(spark.sparkContext.broadcast(common)), PASSAGE_SCHEMA)
    repeats = stored(map_arrow(passages.repartition("anchor").sortWithinPartitions("anchor"),
                               _find_repeats, REPEAT_SCHEMA), f"{folder}/repeats")
    if len(common):
        repeats = repeats.union(_common_repeats(named, shared.select("doc_id", "key", "shared"), common, folder))
    drop_stored(spark, f"{folder}/shared")
    of_doc = repeats.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("begins", "repeats")).alias("repeats"))
    both = docs.select("*", text_key).join(of_doc, ["doc_id", "text_key"], "left")
    return map_arrow(both.select("doc_id", "text", "repeats"), _cut_out,
                     "doc_id long, n_bytes long, removed array<struct<begin long, end long>>, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document earlier ones have, and a digest of the rest."""
    cut = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
