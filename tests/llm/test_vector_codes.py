"""Vector codes against a plain version that compares every part with every entry (vectors made up for the tests)."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from portfolio_metrics.llm import vector_codes as module
from portfolio_metrics.llm.vector_codes import vector_codes, vector_codes_job


def plain(rows, parts, entries, rounds):
    kept = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[2]))
    size = len(kept[0][2]) // parts
    cut = [[tuple(v[p * size : (p + 1) * size]) for p in range(parts)] for _, _, v in kept]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(books[p]))

    for _ in range(rounds):
        near = [[nearest(p, c[p])[1] for c in cut] for p in range(parts)]
        for p in range(parts):
            for i in range(len(books[p])):
                if own := [c[p] for c, n in zip(cut, near[p]) if n == i]:
                    books[p][i] = tuple(sum(x) // len(own) for x in zip(*own))
    found = [[nearest(p, c[p]) for p in range(parts)] for c in cut]
    return [(r[0], r[1], "".join(f"{i:02x}" for _, i in f), sum(d for d, _ in f)) for r, f in zip(kept, found)], books


@pytest.mark.parametrize("small_subtree", [1, 1_024])
def test_a_walk_finds_the_nearest_entries(monkeypatch, small_subtree):
    monkeypatch.setattr(module, "SMALL_SUBTREE", small_subtree)
    dice = np.random.default_rng(3)
    parts, which, times = module.different_parts(dice.integers(-3, 4, (500, 4)))
    codebook = dice.integers(-3, 4, (10, 4))
    entry, distance = module.nearest_entries(parts, codebook)
    plainly = np.square(parts[:, None] - codebook).sum(axis=2)
    assert (entry == plainly.argmin(axis=1)).all() and (distance == plainly.min(axis=1)).all()
    assert times.sum() == 500 and (np.bincount(which) == times).all()


def test_codes_equal_the_plain_version(spark):
    dice = random.Random(5)
    grid = [-0.5, -0.004, -0.001, 0.0, 0.002, 0.3]  # few values, so that parts repeat, share beginnings and tie
    rows = [(i, i % 3 or None, [dice.choice(grid) for _ in range(12)]) for i in range(300)]
    rows += [rows[7], rows[7], (None, 9, [0.25] * 12), (300, 1, None), (301, 1, [float("nan")] * 12), (302, 1, [None, *[0.0] * 11]),
             (303, 1, [float("-inf"), *[0.0] * 11])]
    vectors = spark.createDataFrame(rows, "id bigint, label int, vector array<float>").withColumn("code", F.lit("clash")).repartition(5)
    expected, books = plain([(i, label, v and [x if x is None else float(np.float32(x)) for x in v]) for i, label, v in rows], 4, 8, 2)
    coded, codebooks = vector_codes(vectors, parts=4, entries=8, rounds=2)
    assert codebooks.tolist() == [[list(e) for e in b] for b in books]
    assert sorted(map(repr, map(tuple, coded.collect()))) == sorted(map(repr, expected))


def test_no_vectors_give_no_codes(spark):
    for rows in ([], [(1, 1, None), (2, 1, [float("nan")] * 4), (3, 1, []), (4, 1, [0.5] * 3)]):
        coded, codebooks = vector_codes(spark.createDataFrame(rows, "id bigint, label int, vector array<float>"), parts=4)
        assert coded.collect() == [] and codebooks is None


def test_other_lengths_are_left_out(spark):
    rows = [(1, 1, [0.5] * 4), (2, 1, [0.5] * 8), (3, 1, [0.25] * 4)]
    coded, _ = vector_codes(spark.createDataFrame(rows, "id bigint, label int, vector array<float>"), parts=4)
    assert sorted(tuple(r) for r in coded.collect()) == [(1, 1, "00000000", 0), (3, 1, "01010101", 0)]


def test_table_of_codes_agrees_with_the_plain_version(spark, data_root):
    folder = f"{data_root}/odd"
    source = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "label", "embedding").collect()]
    expected, books = plain(source, 16, 64, 2)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    by_label = {}
    for _, label, _, error in expected:
        by_label[label] = by_label.get(label, 0) + error
    got = sorted(tuple(r) for r in vector_codes_job(spark, folder).collect())
    assert got == sorted((i, code, error, by_label[label], digest) for i, label, code, error in expected)
