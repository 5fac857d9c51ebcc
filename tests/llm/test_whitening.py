"""Whitening against a direct computation with NumPy on small rows made up for the tests."""

import math

import numpy as np
import pytest

from tracemill.llm import queries, whitening


def _by_hand(x, most):
    away = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(away.T @ away / len(x))
    values, axes = values[::-1][:most], axes[:, ::-1][:, :most]
    return away @ axes / np.sqrt(values), values


def test_whitened_rows_equal_a_direct_computation(spark):
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(200, 5)) * [900, 300, 100, 30, 10]).astype(int) + 100_000
    x = np.concatenate([x, np.repeat(x[:3], 40, axis=0)])  # copies count as often as they occur
    rows = [(i % 150, v.tolist(), "kept", 7) for i, v in enumerate(x)]
    odd = [(900, None, "no vector", 7), (901, [1, None, 3, 4, 5], "hole", 7), (902, [1, 2], "short", 7), (903, [], "empty", 7)]
    df = spark.createDataFrame(rows + odd, "id long, vector array<long>, weight string, n int")
    got = whitening.whiten(df, most=3).collect()
    want, values = _by_hand(x.astype(float), 3)
    n, sums = len(x), x.sum(axis=0)
    deviation = {tuple(v): sum((n * int(c) - int(s)) ** 2 for c, s in zip(v, sums)) for v in x}
    by_vector = {tuple(v): w for v, w in zip(x, want)}
    assert len(got) == n and {r["weight"] for r in got} == {"kept"} and {r["n"] for r in got} == {n}
    signs = np.sign(np.array(got[0]["whitened"]) * by_vector[tuple(got[0]["vector"])])
    for r in got:
        assert np.allclose(np.array(r["whitened"]) * signs, by_vector[tuple(r["vector"])], atol=1e-8)
        assert int(r["deviation"]) == deviation[tuple(r["vector"])]
        assert r["identity_error"] < 1e-9
    assert got[0]["explained"] == pytest.approx(values / np.trace(np.cov(x.T, bias=True)))


def test_deviation_stays_exact_beyond_64_bits(spark):
    df = spark.createDataFrame([([2**40],), ([0],), ([0],)], "vector array<long>")
    got = {r["vector"][0]: int(r["deviation"]) for r in whitening.whiten(df, most=1).collect()}
    assert got == {2**40: 2**82, 0: 2**80}


def test_no_rows_and_equal_rows(spark):
    empty = spark.createDataFrame([], "id long, vector array<long>")
    assert whitening.whiten(empty, most=2).collect() == []
    same = whitening.whiten(spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "id long, vector array<long>"), most=2).collect()
    assert [(r["whitened"], r["identity_error"]) for r in same] == [([], None)] * 2


def test_whitened_embeddings_of_a_table(spark, tmp_path):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(120, 10)).astype("float32")
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(vectors)]
    rows += [(500, None, 1.0), (501, [math.nan] * 10, 1.0), (502, [math.inf] * 10, 1.0), (503, [None] * 10, 1.0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened double")
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    out = queries.whitened_embeddings(spark, str(tmp_path))
    assert out.dtypes == [
        ("vec_id", "bigint"), ("component", "int"), ("n", "bigint"), ("deviation", "bigint"),
        ("whitened", "double"), ("explained", "double"), ("identity_error", "double"),
    ]
    got = out.collect()
    assert len(got) == 120 * 8
    want, _ = _by_hand(np.floor(1024 * vectors.astype(float)) + 100_000, 8)
    for r in got:
        assert abs(r["whitened"]) == pytest.approx(abs(want[r["vec_id"], r["component"] - 1]), abs=1e-8)
