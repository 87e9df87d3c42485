"""Whitening, spelling variants and language identification against plain restatements."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
import pytest

from listing_lake.llm import language, spelling, whitening

VECTORS = "vec_id long, embedding array<float>, whitened string"


def vectors(spark, rows: list):
    return spark.createDataFrame([(i, v, "w") for i, v in enumerate(rows)], VECTORS)


def test_whitened_vectors_against_a_full_decomposition(spark):
    random = np.random.default_rng(3)
    good = (random.standard_normal((300, 12)) @ np.diag([3.0, 3, 3, 2, 1, 1, 1, 1, 1, 0.5, 0.1, 0.1])).astype(np.float32)
    good[100:200] = good[0]
    odd = [None, [], [1.0] * 3, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [None] + [0.0] * 11, [1e30] * 12]
    df = vectors(spark, [*good.tolist(), *odd])
    fitted = whitening.fit_whitening(df.select("embedding"))
    x = np.floor(1024 * good.astype(float)).astype(np.int64) + 100_000
    assert fitted.n == 300 and fitted.sums == x.sum(axis=0).tolist()
    covariance = np.cov(x.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    assert np.allclose(fitted.eigenvalues, values[::-1][:8], rtol=1e-12) and fitted.trace == pytest.approx(np.trace(covariance))
    assert np.allclose(np.abs((axes[:, ::-1][:, :8] * fitted.axes).sum(axis=0)), 1)
    rows = sorted(whitening.whiten(df, fitted).collect())
    assert [r.vec_id for r in rows] == list(range(300))
    got = np.array([r.whitened for r in rows])
    assert np.allclose(got, (x - x.mean(axis=0)) @ fitted.axes / np.sqrt(fitted.eigenvalues))
    assert np.abs(np.cov(got.T, bias=True) - np.eye(8)).max() < 1e-9 > whitening.identity_error(df.select("embedding"), fitted)
    assert [int(r.deviation) for r in rows] == [sum((300 * int(c) - int(s)) ** 2 for c, s in zip(v, x.sum(axis=0))) for v in x]


def test_whitening_of_vectors_without_or_with_little_variance(spark):
    same = vectors(spark, [[1.0, 2.0, 3.0]] * 5)
    fitted = whitening.fit_whitening(same.select("embedding"))
    assert fitted.axes.shape == (3, 0) and whitening.identity_error(same.select("embedding"), fitted) == 0
    assert {(int(r.deviation), len(r.whitened)) for r in whitening.whiten(same, fitted).collect()} == {(0, 0)}
    line = vectors(spark, [[float(k), 2.0 * k, 0.0] for k in range(9)])
    assert whitening.fit_whitening(line.select("embedding")).axes.shape == (3, 1)
    assert whitening.fit_whitening(same.limit(0).select("embedding")) is None


def test_clustered_eigenvalues_get_orthogonal_vectors():
    q, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((40, 40)))
    values = np.array([5.0] * 4 + [5 - 1e-12] * 2 + [1.0] * 34)
    found, axes = whitening.leading_components(q @ np.diag(values) @ q.T, 8)
    assert np.allclose(found, values[:8]) and np.allclose(axes.T @ axes, np.eye(8), atol=1e-13)


def one_edit(a: str, b: str) -> bool:
    """Whether deleting, inserting or replacing one letter of ``a`` gives ``b``."""
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a != b and (a[k + 1 :] == b[k:] or a[k:] == b[k + 1 :] or a[k + 1 :] == b[k + 1 :])


def test_near_words_of_a_list_with_empty_frames(monkeypatch):
    monkeypatch.setattr(spelling, "ROWS", 2)
    words = [b"abcdef", b"abcdeg", b"uvwxyz"]
    rows = [(*place, i, 5) for i, word in enumerate(words) for place in spelling.blocks(word)]
    dealt = pd.DataFrame(rows, columns=["block", "stretch", "mark", "id", "n"]).sort_values(["block", "stretch"])
    empty = dealt.iloc[:0]
    found = pd.concat(spelling.scan_blocks([empty, dealt.iloc[:3], empty, dealt.iloc[3:], empty]))
    assert found.groupby("id")["n_near"].sum().to_dict() == {0: 1, 1: 1}
    assert list(spelling.scan_blocks([empty])) == []


def test_a_block_that_ends_in_a_zero_byte_is_not_cut(monkeypatch):
    monkeypatch.setattr(spelling, "ROWS", 2)
    entries = [(b"a", b"xyz", 0, 1, 5), (b"b\0", b"abc", 0, 2, 5), (b"b\0", b"abd", 0, 3, 9), (b"c", b"abc", 0, 4, 5)]
    rows = pd.DataFrame(entries, columns=["block", "stretch", "mark", "id", "n"])
    found = pd.concat(spelling.scan_blocks([rows.iloc[:2], rows.iloc[2:]]))
    assert sorted(found[["id", "n_near", "best_n"]].itertuples(index=False, name=None)) == [(2, 1, 9), (3, 1, 5)]


def test_ngrams_of_a_word():
    grams, counts = language.ngrams("Aba!")
    letters = {tuple(g >> shift & 0x1FFFFF for shift in (42, 21, 0)): n for g, n in zip(grams.tolist(), counts.tolist())}
    text = {"".join(map(chr, key)).lstrip("\0"): n for key, n in letters.items()}
    assert text == {"a": 2, "b": 1, " a": 1, "ab": 1, "ba": 1, "a ": 1, " ab": 1, "aba": 1, "ba ": 1}
