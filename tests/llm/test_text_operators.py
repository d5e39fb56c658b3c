"""Operators on text against plain versions of what they compute."""

from __future__ import annotations

import functools
import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wxframe.llm import (
    jaccard_join,
    phrase_index,
    quality_rules,
    repeated_text,
    sharding,
    shared_hashes,
    text_encoding,
    token_files,
    tokenizing,
    workers,
)
from wxframe.llm.components import connected_groups
from wxframe.llm.tokenizing import codec


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return {x: os.path.join(folder, f"{x}.json") for x in ("byte_bpe_50k", "word_bpe_49k")}


def words(text):
    return (text or "").encode().lower().split()


def test_encoding_equals_the_library_and_decodes_back(docs, no_docs, rows, vocabularies):
    from tokenizers import Tokenizer

    path = vocabularies["byte_bpe_50k"]
    library = Tokenizer.from_file(path)
    encoded = text_encoding.encode_texts(docs, path)
    got = text_encoding.decode_texts(encoded, path).collect()
    want = [(d, tuple(library.encode(t or "", add_special_tokens=False).ids), t or "")
            for d, t, *_ in rows]
    assert Counter((r.doc_id, tuple(r.token_ids), r.text) for r in got) == Counter(want)
    assert text_encoding.encode_texts(no_docs, path).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
def test_odd_pieces_are_encoded_as_in_the_whole_text(vocabularies, name):
    encoder, rng = codec(vocabularies[name]), random.Random(3)
    parts = [*"ab AB  \n\t'sé\u0301\x01\x00|,.19 ß中", "\u2003", "\xa0", "\x85", "<|endoftext|>", " the", " don't"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(3000)]
    want = [x.ids for x in encoder.library.encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in encoder.encode_texts(texts)] == want


def test_columns_of_tokens_decode_as_each_list_does(vocabularies):
    encoder = codec(vocabularies["byte_bpe_50k"])
    lists = [x.tolist() for x in encoder.encode_texts(["one two", "", "é 中文 <|endoftext|>", " \n"])]
    lists += [encoder.encode("語")[:1], []]  # a part of a character
    column = pa.array(lists, pa.list_(pa.int32()))
    for some in (column, column.slice(1, 3), column.slice(4), column.slice(0, 0)):
        assert encoder.decode_texts(some).to_pylist() == [encoder.decode(x) for x in some.to_pylist()]


def test_encoding_keeps_few_pieces_after_a_task(docs, vocabularies, monkeypatch):
    path = vocabularies["byte_bpe_50k"]
    monkeypatch.setattr(tokenizing, "FIRST_PIECES", 100)
    monkeypatch.setattr(text_encoding, "map_arrow", lambda df, function, schema: function)
    text = " ".join(f"w{k}" for k in range(1000))
    rows = pa.RecordBatch.from_pydict({"doc_id": [1], "text": [text]})
    found, = text_encoding.encode_texts(docs, path)(iter([rows]))
    assert found.column(1)[0].as_py() == codec(path).library.encode(text, add_special_tokens=False).ids
    assert len(codec(path).kept) <= 100


def test_tasks_give_freed_memory_back(monkeypatch):
    calls = []
    monkeypatch.setattr(workers, "release_memory", lambda: calls.append(1))
    assert list(workers.releasing(lambda batches: (x + 1 for x in batches))(iter([1, 2]))) == [2, 3]
    assert calls == [1]


@pytest.mark.parametrize("leaf", [3, 50])
def test_halves_join_to_the_encoding_of_the_whole(vocabularies, leaf):
    encoder, rng = codec(vocabularies["byte_bpe_50k"]), random.Random(leaf)
    for _ in range(40):
        text = "".join(rng.choice(["th", "er", "é", "ß", "a", "語", "tion"]) for _ in range(200))
        assert encoder.encode_halves(text, leaf) == encoder.library.encode(text).ids


def test_token_files_round_trip(spark, docs, no_docs, rows, tmp_dir, vocabularies):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabularies["word_bpe_49k"])
    token_files.write_token_files(docs, f"{tmp_dir}/a", vocabularies["word_bpe_49k"])
    got = sorted(token_files.read_token_files(spark, f"{tmp_dir}/a").collect(), key=lambda r: r.start)
    ids = lambda r: [int.from_bytes(r.token_ids[k:k + 4], "little") for k in range(0, len(r.token_ids), 4)]
    want = Counter((d, (*library.encode(t or "", add_special_tokens=False).ids, 2)) for d, t, *_ in rows)
    assert Counter((r.doc_id, tuple(ids(r))) for r in got) == want
    assert [r.start for r in got] == [sum(x.n_tokens for x in got[:k]) for k in range(len(got))]
    order = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert order == sorted(order)
    token_files.write_token_files(no_docs, f"{tmp_dir}/b", vocabularies["word_bpe_49k"])
    assert token_files.read_token_files(spark, f"{tmp_dir}/b").count() == 0


def test_shards_are_even_and_gapless(docs, no_docs, rows):
    got = sharding.shuffle_into_shards(docs, ["doc_id", "text"], shards=4).collect()
    assert Counter(tuple(r.row) for r in got) == Counter(rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert len(slots) == 4 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shuffle_into_shards(no_docs, ["doc_id"]).count() == 0


def test_hypergeometric_draws_have_the_right_mean_and_spread():
    rng = random.Random(1)
    drawn = [sharding.hypergeometric(rng, 30, 70, 20) for _ in range(20_000)]
    mean = sum(drawn) / len(drawn)
    assert abs(mean - 6) < 0.06
    assert abs(sum((x - mean) ** 2 for x in drawn) / len(drawn) - 20 * 0.3 * 0.7 * 80 / 99) < 0.12


def test_quality_measures(docs, no_docs, rows):
    def plain(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen, covered = Counter(zip(w, w[1:], w[2:])), set()
        for k in range(len(w) - 2):
            if seen[tuple(w[k:k + 3])] > 1:
                covered |= {k, k + 1, k + 2}
        return len(w), sum(map(len, w)), len(covered)

    got = quality_rules.measure(docs).select("doc_id", "measures.*").collect()
    assert (Counter((r.doc_id, r.n_words, r.word_chars, r.n_repeat_words) for r in got)
            == Counter((d, *plain(t)) for d, t, *_ in rows))
    assert quality_rules.keep_good_documents(docs).columns == docs.columns
    assert quality_rules.keep_good_documents(no_docs).count() == 0


def test_phrases_and_near_phrases(spark, docs, no_docs, rows):
    items = spark.createDataFrame(
        [(1, rows[5][1]), (2, "two words"), (3, None), (None, "one"), (4, "not there at all")],
        "item_id long, text string")
    found = phrase_index.find_phrases(phrase_index.build_index(docs), items).collect()
    assert len(found) == len(rows)
    named = defaultdict(set)
    for r in found:
        named[r.doc_id] |= set(r["items"])
    assert {d for d, x in named.items() if 1 in x} == {None, 5, 21, 22, 23, 24}
    assert named[4] == {2} and named[0] == set()
    assert next(r for r in found if r.doc_id == 3 and r.n_words == 1).hits == [0]
    near = spark.createDataFrame([(0, "red blue green"), (1, "red x blue green")], "doc_id long, text string")
    item = spark.createDataFrame([(1, "red blue green")], "item_id long, text string")
    index = phrase_index.build_index(near)
    hits = lambda slop: {r.doc_id: r.hits for r in phrase_index.find_phrases(index, item, slop=slop).collect()}
    assert hits(0) == {0: [0, 1, 2], 1: []} and hits(1) == {0: [0, 1, 2], 1: [0, 2, 3]}
    assert phrase_index.find_phrases(phrase_index.build_index(no_docs), items).count() == 0


def test_near_phrases_use_each_word_once_whatever_else_is_indexed(spark):
    texts = ["the end", "the x the", "red x blue x green", "red red green green", "red blue x green", "blue red green"]
    index = phrase_index.build_index(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1))
    items = spark.createDataFrame([(1, "the the"), (2, "red blue green")], "item_id long, text string")
    got = {r.doc_id: (r.hits, r["items"]) for r in phrase_index.find_phrases(index, items, slop=1).collect()}
    assert got == {0: ([], []), 1: ([0, 2], [1]), 2: ([], []), 3: ([], []), 4: ([0, 1, 3], [2]), 5: ([], [])}


def test_similar_groups(docs, no_docs, rows):
    sets = []
    for _, text, *_ in rows:
        w = words(text)
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None),
                    default=None) for g in group}
    want = Counter((d, len(s), least[g] if s else d) for (d, *_), s, g in zip(rows, sets, group))
    assert Counter(map(tuple, jaccard_join.similar_groups(docs).collect())) == want
    assert jaccard_join.similar_groups(no_docs).count() == 0


def test_no_range_of_hashes_takes_the_documents_of_all_blocks(spark):
    ids = [None, 7, 7, *range(100, 197)]  # one may be null or repeat
    docs = spark.createDataFrame([(k, f"text {k}") for k in ids], "doc_id long, text string").repartition(20)
    hashes = lambda data, offsets: [np.arange(3, dtype=np.uint64) << np.uint64(32)] * (len(offsets) - 1)
    sent = workers.map_arrow(docs, shared_hashes._send(128, hashes), shared_hashes.SENT_SCHEMA)
    heads = sent.where("doc_ids IS NOT NULL").select("range", "block", "doc_ids").collect()
    assert Counter(k for r in heads for k in r.doc_ids) == Counter(ids)
    assert len(heads) == len({r.block for r in heads}) == 20
    assert max(Counter(r.range for r in heads).values()) < 5


def test_candidate_pairs_come_some_at_a_time():
    rng = np.random.default_rng(1)
    common = np.arange(118, dtype=np.uint64)
    # Every two sets are nearly similar enough.
    sets = [np.append(common, rng.integers(1000, 1 << 60, 22, dtype=np.uint64)) for _ in range(300)]
    tree = jaccard_join.SignatureTree(sets)
    bitmaps, spare = tree.levels[0][0], tree.levels[0][3]
    room = lambda a, b: int(np.bitwise_count(bitmaps[a] & bitmaps[b]).sum() + min(spare[a], spare[b]))
    want = {(a, b) for b in range(300) for a in range(b) if 7 * room(a, b) >= 3 * 280}
    found = list(tree.candidates(np.arange(300)))
    assert len(want) > 2 * jaccard_join.PAIRS_AT_ONCE >= 2 * max(map(len, found))
    pairs = [tuple(p) for some in found for p in some.tolist()]
    assert len(pairs) == len(want) and set(pairs) == want


def without_repeats(rows, doc, text):
    """The text's bytes outside 50-byte strings that earlier documents have."""
    text = (text or "").encode()
    gone = set()
    for k in range(len(text) - 49):
        if doc is not None and any(d is not None and d < doc and text[k:k + 50] in (t or "").encode()
                                   for d, t, *_ in rows):
            gone |= set(range(k, k + 50))
    return doc, bytes(b for k, b in enumerate(text) if k not in gone)


def test_periodic_text_is_cut_out_wherever_it_stands(spark):
    rows = [(1, "so on. " * 20), (2, "start " + "so on. " * 90 + "middle " + "so on. " * 9 + "end"),
            (3, "so on. " * 7), (4, "and so on, " * 30), (5, "and so on, " * 12 + "so on. " * 12)]
    got = repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, bytes(r.kept)) for r in got} == {without_repeats(rows, *r) for r in rows}


def test_a_passage_in_many_documents_does_not_meet_in_one_task(spark, monkeypatch):
    rng, largest, map_arrow = random.Random(4), [], repeated_text.map_arrow
    common, rare = ("".join(rng.choices("abcdefgh ", k=70)) for _ in range(2))
    own = lambda: "".join(rng.choices("ijklmnop ", k=60))
    texts = {k: own() + common + own() + (rare if k % 400 == 7 else "") for k in range(1200)}
    first, want = {}, {}
    for k, text in texts.items():
        gone = {b for a in range(len(text) - 49) if first.setdefault(text[a:a + 50], k) < k for b in range(a, a + 50)}
        want[k] = "".join(c for b, c in enumerate(text) if b not in gone)

    def watched(df, function, schema):
        if function is repeated_text._find_repeats:
            largest.append(df.groupBy("anchor").count().agg(F.max("count")).first()[0])
        return map_arrow(df, function, schema)

    monkeypatch.setattr(repeated_text, "map_arrow", watched)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept).decode() for r in repeated_text.remove_repeats(docs).collect()}
    assert got == want and largest[0] <= 1000


def test_anchors_of_many_documents_take_bounded_memory():
    data = np.random.default_rng(5).integers(97, 123, 1 << 22, np.uint8)
    offsets = np.arange(0, len(data) + 1, 1 << 12)
    tracemalloc.start()
    found = repeated_text._anchor_sets(data, offsets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30 * len(data)
    assert len(found) == len(offsets) - 1
    for k in (0, 500, 1023):
        alone, = repeated_text._anchor_sets(data[offsets[k]:offsets[k + 1]], np.array([0, 1 << 12]))
        assert np.array_equal(found[k], alone)


def test_earlier_passages_are_cut_out(docs, no_docs, rows):
    short = [r for r in rows if len(r[1] or "") < 6000]
    got = repeated_text.remove_repeats(docs).collect()
    have = Counter((r.doc_id, bytes(r.kept)) for r in got)
    assert not Counter(without_repeats(rows, *r[:2]) for r in short) - have and len(got) == len(rows)
    assert repeated_text.remove_repeats(no_docs).count() == 0


def test_documents_without_own_ids_go_by_their_text(spark, tmp_dir):
    rng = random.Random(8)
    a, b, c, d = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(4))
    spark.createDataFrame([(1, d)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    docs = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    rows = [(1, a), (None, f"{a} end"), (2, f"{a} more"), (2, b), (None, c), (None, f"{c} end"), (3, None)]
    got = {tuple(r) for r in corpus_pipeline.distinct_documents(spark, docs(rows), tmp_dir).collect()}
    assert got in [{(1, a), (2, b), (3, None), (None, x)} for x in (c, f"{c} end")]
    rows = [(None, d), (None, a), (4, f"so {d}"), (4, b), (5, None)]
    got = corpus_pipeline.unleaked_documents(spark, docs(rows), tmp_dir).collect()
    assert {tuple(r) for r in got} == {(None, a), (4, b), (5, None)}


def test_last_stage_decodes_what_it_encodes(spark, docs, rows, tmp_dir, vocabularies):
    got = corpus_pipeline.encoded_documents(spark, docs, tmp_dir).collect()
    want = Counter((d, hashlib.sha256((t or "").encode()).hexdigest()) for d, t, *_ in rows)
    assert Counter((r.doc_id, r.decoded_sha256) for r in got) == want


def test_connected_groups(spark):
    edges = [(k, k + 1) for k in range(12)] + [(100, 101), (102, 100), (7, 7)]
    got = connected_groups(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {**dict.fromkeys(range(13), 0), **dict.fromkeys((100, 101, 102), 100)}
    assert len(got) == 16
