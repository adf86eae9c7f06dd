"""Winnowing, whitening and hard negatives against brute force, on rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemill.llm import hard_negatives, whitening, winnowing
from tidemill.llm.words import run_hashes

INF = float("inf")


def winnowed_by_definition(text: str, gram: int, window: int) -> set:
    """(hash, place) of the least hash of every window, the rightmost of equal ones."""
    gram = min(gram, len(text))
    hashes = [int(run_hashes(np.array([ord(c) + 1 for c in text[i:i + gram]], dtype=np.uint64), gram, winnowing.FACTOR)[0])
              for i in range(len(text) - gram + 1)]
    window = min(window, len(hashes))
    found = set()
    for start in range(len(hashes) - window + 1):
        place = min(range(start, start + window), key=lambda i: (hashes[i] >> 22, -i))
        found.add((hashes[place], place))
    return found


@pytest.mark.parametrize("text", ["a", "abcab", "aaaaaaaaaaaaaaaaaaaaaaaaa", "naïve 日本語 texts \U0001F600 repeat " * 9,
                                  "".join(random.Random(3).choice("abcd ") for _ in range(700))])
def test_winnowing_keeps_the_least_hash_of_every_window(text):
    hashes, places = winnowing.winnow(text, 5, 4)
    assert {(int(h), int(p)) for h, p in zip(hashes.view(np.uint64), places)} == winnowed_by_definition(text, 5, 4)
    assert len(set(places.tolist())) == len(places)


def test_long_texts_are_winnowed_in_parts(monkeypatch):
    text = "".join(random.Random(4).choice("abcdefgh ") for _ in range(5000))
    whole = winnowing.winnow(text, 12, 8)
    monkeypatch.setattr(winnowing, "PART", 64)
    parts = winnowing.winnow(text, 12, 8)
    assert all((a == b).all() for a, b in zip(whole, parts))


def test_shared_passages_share_a_hash_at_their_places(spark):
    rng = random.Random(5)
    prose = lambda n: "".join(rng.choice("abcdefghij ") for _ in range(n))
    passage = prose(24 + 16 - 1)                # the shortest passage that must be found
    pairs = [(prose(rng.randint(0, 300)), prose(rng.randint(0, 300))) for _ in range(40)]
    rows = [(i, a + passage + prose(50), b + passage + prose(9), len(a), len(b)) for i, (a, b) in enumerate(pairs)]
    df = winnowing.fingerprinted(spark.createDataFrame(rows, "i int, x string, y string, a int, b int"), {"x": "fx", "y": "fy"})
    for r in df.collect():
        of_x, of_y = dict(zip(r["fx"]["places"], r["fx"]["hashes"])), dict(zip(r["fy"]["places"], r["fy"]["hashes"]))
        assert any(of_y.get(p - r["a"] + r["b"]) == h for p, h in of_x.items() if p >= r["a"])


def test_fingerprints_of_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "short", "y"), (3, "short", "y"), (None, "short", None), (5, "word " * 40_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string").withColumn("text_0", F.lit(0))
    found = winnowing.fingerprinted(docs, {"text": "print"})
    assert found.columns == ["doc_id", "text", "row", "text_0", "print"]
    got = found.select("doc_id", "row", winnowing.digest(F.col("print")).alias("d"), F.size("print.hashes").alias("n"),
                       winnowing.likeness(F.col("print"), F.col("print")).alias("same")).collect()
    assert len(got) == 6 and {r["same"] for r in got} == {1.0}
    assert {r["n"] for r in got if r["doc_id"] in (1, 2)} == {0}
    assert len({r["d"] for r in got}) == 3                          # empty, short, long
    assert winnowing.fingerprinted(docs.where("false"), {"text": "text"}).collect() == []


def vectors(spark, rows: list, kind: str = "double"):
    return spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>").withColumn("vector", F.lit("clash"))


def test_whitening_matches_a_dense_eigendecomposition(spark):
    rng = np.random.default_rng(6)
    x = rng.standard_normal((400, 12)) * np.r_[9, 5, 4.99, 4.98, np.ones(8)] + 1000
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, x[0].tolist()), (900, x[0].tolist())]    # copies count once
    rows += [(901, None), (902, [None] + [1.0] * 11), (903, [INF] * 12), (904, [float("nan")] * 12), (905, []), (906, [1.0, 2.0])]
    sound = whitening.sound_vectors(vectors(spark, rows))
    model = whitening.fit(sound, 4)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.n == 400 and model.identity_error < 1e-9
    np.testing.assert_allclose(model.eigenvalues, values[::-1][:4], rtol=1e-12)
    got = {r["vec_id"]: r["whitened"] for r in whitening.whitened(sound, model).collect()}
    assert set(got) == {*range(400), 900}
    want = (x - x.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    np.testing.assert_allclose(np.abs([got[i] for i in range(400)]), np.abs(want), atol=1e-8)


def test_whitening_of_large_whole_numbers_sums_exactly(spark):
    rows = [(i, [2**45 + i, -i, 7]) for i in range(20)]
    model = whitening.fit(whitening.sound_vectors(vectors(spark, rows, "long")), 3)
    assert model.sums == [20 * 2**45 + 190, -190, 140]
    assert len(model.eigenvalues) == 1                              # both varying dimensions move together


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [3.0, 4.0])], [(1, [3.0, 4.0]), (2, [3.0, 4.0])]])
def test_whitening_without_variance_gives_no_component(spark, rows):
    sound = whitening.sound_vectors(vectors(spark, rows))
    assert [r["whitened"] for r in whitening.whitened(sound, whitening.fit(sound)).collect()] == [[]] * sound.count()


@pytest.mark.parametrize("matrix", [np.eye(5), np.diag([3.0, 3, 3, 1]), np.diag([1e10, 5, 5, 1, 1e-3]), np.array([[2.0]]), np.ones((6, 6))])
def test_principal_components_of_repeated_eigenvalues(matrix):
    values, vectors = whitening.principal_components(matrix, 4)
    want = np.linalg.eigvalsh(matrix)[::-1][:4]
    np.testing.assert_allclose(values, want[:len(values)], rtol=1e-12)
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    np.testing.assert_allclose(matrix @ vectors.T, vectors.T * values, atol=1e-9 * want[0])


def negatives_by_brute_force(rows: list, anchors: set, positives: int = 5, negatives: int = 3) -> list:
    found = []
    for anchor, label, x in (r for r in rows if r[0] in anchors):
        scored = sorted((-int(np.dot(x, v)), i, lab) for i, lab, v in rows)
        for p, i, _ in [s for s in scored if s[2] == label and s[1] != anchor][:positives]:
            hard = [s for s in scored if s[2] != label and -50 * p <= -100 * s[0] <= -95 * p][:negatives]
            found += [(anchor, i, rank, n, -p, -score) for rank, (score, n, _) in enumerate(hard, 1)]
    return sorted(found)


@pytest.mark.parametrize("size,block_bytes", [(64, 1 << 20), (64, 3000), (70, 1 << 20), (3, 1 << 20)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, size, block_bytes):
    """Narrow vectors make many ties; most rows have one label."""
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", block_bytes)
    rng = np.random.default_rng(size)
    centres = rng.standard_normal((6, size)) * (40 if size > 3 else 1)
    rows = [(i, int(rng.choice(4, p=[.7, .1, .1, .1])), np.rint(centres[rng.integers(6)] + rng.standard_normal(size) * (30 if size > 3 else 2)).astype(int).tolist())
            for i in range(500)]
    odd = [(600, None, rows[0][2]), (601, 1, None), (602, 1, []), (603, 1, [None] * size), (604, 1, [2**40] * size), (None, 1, rows[0][2]), (605, 1, [1, 2]), rows[20]]
    items = spark.createDataFrame(rows + odd, "vec_id long, label int, vector array<long>").withColumns({"score": F.lit("x"), "anchor": F.lit(1)})
    got = hard_negatives.hard_negatives(items, F.col("vec_id") % 20 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(tuple(r) for r in got.collect()) == negatives_by_brute_force(rows, set(range(0, 500, 20)))


def test_hard_negatives_of_an_empty_table(spark):
    items = spark.createDataFrame([], "vec_id long, label string, vector array<long>")
    assert hard_negatives.hard_negatives(items, F.lit(True)).collect() == []


def test_products_lie_within_their_bounds():
    rng = np.random.default_rng(8)
    x, y = rng.integers(-200, 200, (50, 100)), rng.integers(-200, 200, (300, 100))
    words, alignments, rest = hard_negatives.sign_codes(y @ hard_negatives.rotation(100))
    estimate, within = hard_negatives.Anchors.of(x, np.arange(50), np.zeros(50)).estimates(words, alignments, rest)
    assert (np.abs(estimate - x @ y.T) <= within).all()
    assert within.mean() < 0.25 * np.linalg.norm(x, axis=1).mean() * np.linalg.norm(y, axis=1).mean()
