"""Whitening, clustering and text classification on small made-up tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm.clusters import cluster_vectors, loosening, reassign, squared_distances
from encore.llm.eigen import count_above, leading_eigenpairs
from encore.llm.exact_sums import complete, fixed_point
from encore.llm.text_classifier import classify_texts, labelled_texts, learn_classifier
from encore.llm.whitening import fit_whitening, whiten_vectors, whitening_error

SCHEMA = "id long, vector array<bigint>, whitened string, cluster string"


def vector_table(spark, vectors, more=()):
    rows = [(i, v, "as it was", "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame([*rows, *[(i, v, None, None) for i, v in more]], SCHEMA).repartition(3)


def symmetric(values, seed=1):
    q, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    out = (q * values) @ q.T
    return (out + out.T) / 2


@pytest.mark.parametrize("values", [
    [9, 7, 7, 7, 4, 1, 0.5], [3, 2, 1e-9, 0, 0, 0], [-5, -1, 0, 2, 8], [4], [1, 1, 1],
    [1, 1 - 1e-13, 0.5]])
def test_eigenpairs(values):
    matrix = symmetric(np.array(values, dtype=float))
    found, vectors = leading_eigenpairs(matrix, 4)
    positive = sorted((v for v in values if v > 0), reverse=True)[:4]
    assert np.allclose(found, positive, atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert count_above(matrix, 0.7) == sum(v > 0.7 for v in values)


def test_eigenpairs_of_nothing():
    for matrix in (np.zeros((0, 0)), np.zeros((3, 3))):
        assert len(leading_eigenpairs(matrix, 2)[0]) == 0


def test_whitening_equals_plain_computation(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(-50, 50, (300, 6)) * [9, 5, 4, 3, 2, 1] + 10 ** 9
    x[:40] = x[0]  # copies
    odd = [(900, None), (901, []), (902, [1, None, 3, 4, 5, 6]), (903, [1, 2]), (None, x[0].tolist())]
    table = vector_table(spark, x.tolist(), odd)
    model = fit_whitening(table, components=3)
    every = np.vstack([x, x[:1]])
    assert model.n == 301 and list(model.sums) == every.sum(axis=0).tolist()
    values, vectors = np.linalg.eigh(np.cov((every - 10 ** 9).T, bias=True))
    assert np.allclose(model.variances, values[::-1][:3])
    assert model.trace == pytest.approx(values.sum())
    rows = whiten_vectors(table, model).collect()
    assert len(rows) == 301 and rows[0].doc.asDict().keys() == {"id", "vector", "whitened", "cluster"}
    got = np.array([r.whitened for r in rows])
    plain = (np.array([r.doc.vector for r in rows]) - every.mean(axis=0)) @ vectors[:, ::-1][:, :3]
    plain /= np.sqrt(values[::-1][:3])
    assert np.allclose(np.abs(got), np.abs(plain), atol=1e-6)
    assert whitening_error(table, model) < 1e-9


def test_whitening_without_spread(spark):
    same = vector_table(spark, [[5, 5]] * 4)
    model = fit_whitening(same)
    assert [r.whitened for r in whiten_vectors(same, model).collect()] == [[]] * 4
    assert whitening_error(same, model) == 0
    assert fit_whitening(same.limit(0)) is None
    assert whiten_vectors(same, None).count() == 0


def test_exact_for_huge_numbers(spark):
    table = vector_table(spark, [[2 ** 29, 0], [-(2 ** 29), 0], [0, 3000], [0, -3000]])
    assert fit_whitening(table).variances.tolist() == pytest.approx([2.0 ** 57, 4.5e6])


def test_no_other_centroid_comes_closer_than_loosened():
    rng = np.random.default_rng(5)
    shares = []
    for _ in range(400):
        old = rng.normal(size=(4, 3)) * 5
        new = old + rng.normal(size=(4, 3)) * rng.choice([0.1, 1, 5])
        radius = rng.random(4) * rng.choice([0.1, 2, 6])
        loosened = loosening(old, new, radius)
        way = np.linalg.norm(new - old, axis=1)
        for i in range(4):
            points = rng.normal(size=(100, 3))
            points = old[i] + points / np.linalg.norm(points, axis=1, keepdims=True) * radius[i]
            for j in set(range(4)) - {i}:
                closer = np.linalg.norm(points - old[j], axis=1) - np.linalg.norm(points - new[j], axis=1)
                assert closer.max() <= loosened[i] + 1e-9
            shares.append(loosened[i] / max(way[j] for j in range(4) if j != i))
    assert max(shares) <= 1 + 1e-9 and np.mean(shares) < 0.7


def plain_clusters(x, centroids, rounds):
    for last in [False] * rounds + [True]:
        distance = squared_distances(x, centroids)
        nearest = distance.argmin(axis=1)
        if last:
            return nearest, distance.min(axis=1), centroids
        centroids = np.array([x[nearest == j].sum(axis=0) // max((nearest == j).sum(), 1)
                              if (nearest == j).any() else c for j, c in enumerate(centroids)])


def test_clusters_equal_plain_search(spark):
    rng = np.random.default_rng(6)
    x = np.concatenate([rng.integers(-9, 10, (150, 3)) + [50 * i, 0, -20 * i] for i in range(5)])
    x[100:200] = x[100]  # copies
    start = np.concatenate([x[:4], x[:1], [[10 ** 6] * 3]])  # a tie and a centroid far from all
    odd = [(900, None), (901, []), (902, [1, None, 3]), (903, [1, 2]), (None, x[3].tolist())]
    placed, centroids = cluster_vectors(vector_table(spark, x.tolist(), odd), start, 4)
    nearest, distance, last = plain_clusters(np.vstack([x, x[3:4]]), start, 4)
    rows = {r.doc.id: (r.cluster, r.distance) for r in placed.collect()}
    assert rows == dict(zip([*range(len(x)), None], zip(nearest.tolist(), distance.tolist())))
    assert (centroids == last).all() and placed.schema["doc"].dataType.names[-1] == "cluster"
    nothing, _ = cluster_vectors(vector_table(spark, [[1, 2, 3]]), np.zeros((0, 3)), 2)
    assert nothing.count() == 0


def test_settled_vectors_are_not_searched_again():
    rng = np.random.default_rng(7)
    x = np.concatenate([rng.integers(-9, 10, (100, 2)) + [400 * i, 0] for i in range(4)])
    centroids = np.array([[400 * i + 3, 2] for i in range(4)])
    state = reassign(x, np.zeros(400, int), np.full(400, -np.inf), centroids, np.zeros(4))
    moved = centroids - 1
    radius = np.array([np.sqrt(state[1][state[0] == j].max()) for j in range(4)])
    again = reassign(x, state[0], state[2], moved, loosening(centroids, moved, radius))
    assert state[3].all() and not again[3].any()
    assert (again[1] == squared_distances(x, moved).min(axis=1)).all()


def test_distances_beyond_double_precision():
    assert squared_distances(np.array([[2 ** 31, 1]]), np.array([[0, 0]])).tolist() == [[2 ** 62 + 1]]


def test_fixed_point(spark):
    rows = spark.createDataFrame([([0.5, -0.01],), ([float("nan")],), ([float("inf")],), ([None],), (None,)],
                                 "v array<float>")
    got = rows.where(complete(F.col("v"))).select(fixed_point(F.col("v"), 64, 10).alias("x")).collect()
    assert [r.x for r in got] == [[42, 9]]


def test_text_classifier(spark):
    # Invented words; a few of them mark class 1.
    rng = np.random.default_rng(8)
    words = np.array(["".join(rng.choice(list("abcdefgh"), rng.integers(2, 9))) for _ in range(300)]
                     + ["ZORKED", "quimbly"])

    def text(marked, n):
        return " ".join(words[np.where(rng.random(n) < 0.05 * marked, rng.integers(300, 302, n),
                                       rng.integers(0, 300, n))])

    rows = [(text(i % 5 == 0, int(rng.integers(60, 300))), int(i % 5 == 0), "clash") for i in range(500)]
    odd = [(None, 0, None), ("", 0, None), ("zorked", None, None), ("zorked", 7, None), *rows[:1] * 50]
    known = spark.createDataFrame([(i, *r) for i, r in enumerate(rows + odd)],
                                  "doc_id long, text string, label int, score string")
    texts, labels = known.drop("label"), known.drop("text")
    model = learn_classifier(texts, labels, "label")
    new = [(i, text(i % 2 == 1, 200)) for i in range(60)]
    new += [(100, None), (100, ""), (None, "zorked quimbly zorked"), (102, text(True, 60_000)), (103, text(False, 60_000))]
    docs = spark.createDataFrame(new, "doc_id long, text string").withColumn("score", F.lit("clash"))
    got = classify_texts(docs, model).collect()
    assert len(got) == len(new) and all(0 <= r.score <= 1 for r in got)
    by_id = {r.doc_id: r.score >= 0.5 for r in got}
    assert sum(by_id[i] == (i % 2 == 1) for i in range(60)) >= 58
    assert by_id[None] and by_id[102] and not by_id[103] and not by_id[100]
    again = learn_classifier(texts.repartition(5), labels, "label")
    assert np.allclose(again.weights, model.weights)
    nothing = learn_classifier(texts, labels.where("label is null"), "label")
    assert {r.score for r in classify_texts(docs, nothing).collect()} == {0.0}
    assert classify_texts(docs.limit(0), model).count() == 0
    few = labelled_texts(texts, labels, "label", most=20).collect()
    assert len(few) == 20 == len({r.place for r in few})
