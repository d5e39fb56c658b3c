"""Whitening, nearest neighbours and importance resampling against plain versions."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from wxframe.llm import importance_sampling, whitening

VECTOR_SCHEMA = "vec_id long, embedding array<float>, x int, score string, vector int"


def made_up_vectors() -> list[tuple]:
    """Random directions, near copies, one vector that many rows share, and odd rows.

    The last columns have names that the operators use themselves.
    """
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((300, 8)) * 0.3
    vectors[100:150] = vectors[7]
    vectors[150:200] = vectors[9] + rng.standard_normal((50, 8)) * 0.01
    rows = [(k, [float(c) for c in np.float32(v)]) for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 8, [0.1] * 7 + [None], [0.1] * 7 + [float("nan")],
           [0.1] * 7 + [float("inf")], [0.5] * 5]
    rows += [(400 + 20 * k, v) for k, v in enumerate(odd)]
    return [(*r, 1, None, 2) for r in rows]


@pytest.fixture(scope="module")
def vector_rows():
    return made_up_vectors()


@pytest.fixture(scope="module")
def vector_dir(spark, vector_rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame(vector_rows, VECTOR_SCHEMA).repartition(4).write.parquet(
        f"{folder}/embeddings.parquet")
    return folder


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], VECTOR_SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    for name in ("documents", "benchmark"):
        spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{folder}/{name}.parquet")
    return folder


def finite(rows):
    return [(i, v) for i, v, *_ in rows
            if v and len(v) == 8 and all(c is not None and math.isfinite(c) for c in v)]


def test_whitened_vectors_equal_a_plain_version(spark, vector_dir, vector_rows):
    rows = finite(vector_rows)
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for _, v in rows])
    values, vectors = np.linalg.eigh(np.cov((x - 1_000_000.0).T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    plain = (x - x.mean(axis=0)) @ vectors / np.sqrt(values)
    sums = [int(s) for s in x.sum(axis=0)]
    got = whitening.whitened_embeddings(spark, vector_dir).collect()
    assert len(got) == len(rows) * 8
    by_key = {(r.vec_id, r.component): r for r in got}
    for component in range(1, 9):
        own = np.array([by_key[i, component].whitened for i, _ in rows])
        sign = np.sign(own @ plain[:, component - 1])
        assert np.allclose(own, sign * plain[:, component - 1], atol=1e-8)
    for (vec_id, _), line in zip(rows, x.tolist()):
        r = by_key[vec_id, 1]
        assert r.n == len(rows) and r.identity_error < 1e-9
        assert r.deviation == sum((len(rows) * a - s)**2 for a, s in zip(line, sums))
        assert r.explained == pytest.approx(values[0] / values.sum())


def test_distinct_vectors_may_count_once(spark):
    rows = [([0, 1], 5), ([2, 0], 1), ([4, 5], 1)]
    distinct = spark.createDataFrame(rows, "x array<long>, count long")
    fit = whitening.fit_whitening(distinct, 2, weighted=False)
    assert fit.n == 3 and fit.sums.tolist() == [6, 6]
    assert whitening.identity_error(
        whitening.whiten(distinct.selectExpr("x", "1L AS count"), fit), fit) < 1e-9


def test_deviations_beyond_64_bits_are_null():
    fit = whitening.Whitening(10**9, np.array([10**15, 10**15 + 1]), np.eye(2), np.ones(2))
    assert whitening._deviation(np.array([[10**6, 10**6], [10**6 + 10, 10**6]]), fit).to_pylist() == [1, None]


def test_span_checksums_equal_the_library(monkeypatch):
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 50_000, dtype=np.uint8)
    begins = rng.integers(0, 49_000, 400)
    ends = np.append(begins + rng.integers(1, 1000, 400), len(data))
    begins = np.append(begins, 0)
    want = [zlib.crc32(data[a:b].tobytes()) for a, b in zip(begins, ends)]
    assert importance_sampling.crc32_spans(data, begins, ends).tolist() == want
    monkeypatch.setattr(importance_sampling, "CRC_BYTES_AT_ONCE", 4096)
    assert importance_sampling.crc32_spans(data, begins, ends).tolist() == want


def plain_features(text, longest):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    return words, [b" ".join(words[k:k + n]) for n in range(1, longest + 1)
                   for k in range(len(words) - n + 1)]


def plain_draw(docs, target, longest=1, n_buckets=10_000, percent=10):
    """Rows of (doc_id, n_features, weight, score, rank) as plain loops give them."""
    bucket = lambda f: zlib.crc32(f) % n_buckets
    source = Counter(bucket(f) for _, t in docs for f in plain_features(t, longest)[1])
    wanted = Counter(bucket(f) for t in target for f in plain_features(t, longest)[1])
    s, t = sum(source.values()) + n_buckets, sum(wanted.values()) + n_buckets
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t)))
    rows, able = [], []
    for k, (doc_id, text) in enumerate(docs):
        words, features = plain_features(text, longest)
        weight = sum(gain(bucket(f)) for f in features) // max(len(features), 1)
        name = "" if doc_id is None else doc_id
        h = int(hashlib.sha256(f"2024:{name}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append([doc_id, len(features), weight, score, None])
        if len(words) >= 20:
            able.append(k)
    able.sort(key=lambda k: (-rows[k][3], rows[k][0] is None, rows[k][0]))
    for rank, k in enumerate(able[:len(able) * percent // 100], 1):
        rows[k][4] = rank
    return Counter(map(tuple, rows))


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_a_plain_version(docs, rows, longest):
    target = docs.where("doc_id % 3 = 0")
    got = importance_sampling.resample(docs, target, longest=longest, percent=40).collect()
    want = plain_draw([r[:2] for r in rows], [r[1] for r in rows if r[0] is not None and r[0] % 3 == 0],
                      longest, percent=40)
    # Rows of one id have one noise; which of them has which rank may differ.
    assert Counter(tuple(r)[:4] for r in got) == Counter(r[:4] for r in want.elements())
    assert sorted(r["rank"] for r in got if r["rank"]) == sorted(r[4] for r in want.elements() if r[4])


def test_stored_documents_are_drawn_as_by_plain_loops(spark, sf0001_dir):
    read = lambda name: spark.read.parquet(f"{sf0001_dir}/{name}.parquet")
    docs = [tuple(r) for r in read("documents").select("doc_id", "text").collect()]
    target = [r.text for r in read("benchmark").select("text").collect()]
    got = importance_sampling.documents_like_benchmark(spark, sf0001_dir)
    assert Counter(map(tuple, got.collect())) == plain_draw(docs, target)
