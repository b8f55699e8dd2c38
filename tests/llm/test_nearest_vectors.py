"""Neighbour search against comparing a query with every vector."""

import numpy as np
from pyspark.sql import functions as F

from riskframe.llm import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, query_id long, bucket string"


def search(spark, rows, folder, k=10):
    table = spark.createDataFrame([(i, v, 0, "x") for i, v in rows], SCHEMA).repartition(4)
    found = {}
    for r in nearest_vectors.nearest_neighbours(table, F.col("vec_id") % 50 == 0, str(folder), k).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["score"], r["vec_id"])
    for ranked in found.values():
        assert sorted(ranked) == list(range(1, len(ranked) + 1))
    return {q: [ranked[n] for n in sorted(ranked)] for q, ranked in found.items()}


def plain(rows, query, k=10):
    vectors = {i: np.array(v, np.float32).astype(float) for i, v in rows}
    return sorted((float(np.sqrt(((v - vectors[query]) ** 2).sum())), i) for i, v in vectors.items() if i != query)[:k]


def test_finds_nine_of_ten_neighbours_with_exact_distances(spark, tmp_path):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 24))
    rows = [(k, (centres[k % 12] + rng.normal(size=24) * 0.7).tolist()) for k in range(3000)]
    found, hits, total = search(spark, rows, tmp_path / "groups"), 0, 0
    for query in range(0, 3000, 50):
        truth = plain(rows, query)
        assert found[query] == sorted(found[query]) and len(found[query]) == 10
        hits += len(set(truth) & set(found[query]))
        total += 10
    assert hits >= 0.9 * total


def test_the_buckets_alone_find_most_neighbours():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(4000, 32)) * 3
    hashing = nearest_vectors.Hashing(32, float(np.sqrt(vectors.var(0).sum())))
    buckets, probes = hashing.buckets(vectors), hashing.probes(vectors[:60])
    assert (probes[:, :, 0] == buckets[:60]).all()
    hits, seen = 0, 0
    for k in range(60):
        near = np.argsort(((vectors - vectors[k]) ** 2).sum(1))[1:11]
        met = np.any([np.isin(buckets[:, t], probes[k, t]) for t in range(nearest_vectors.TABLES)], axis=0)
        hits += met[near].sum()
        seen += met.mean()
    assert hits >= 0.9 * 600
    assert seen < 0.85 * 60


def test_many_copies_ties_and_unusable_vectors(spark, tmp_path):
    same = [1.0, 2.0, 3.0]
    rows = [(k, same) for k in range(1300)] + [(5000, [9.0, 9.0, 9.0]), (5001, [9.0, 9.0, 8.0])]
    odd = [(None, same), (6000, None), (6050, [0.0, 0.0, 0.0]), (6100, [1.0, None, 2.0]), (6150, [1.0, float("nan"), 2.0]), (6200, [float("inf"), 1.0, 2.0]), (6250, []), (6300, [1.0]), (3, same)]
    found = search(spark, rows + odd, tmp_path / "copies")
    assert set(found) == {*range(0, 1300, 50), 5000}
    assert found[100] == [(0.0, k) for k in range(10)]
    assert found[0] == [(0.0, k) for k in range(1, 11)]
    assert found[5000] == plain(rows, 5000)


def test_few_or_no_vectors(spark, tmp_path):
    rows = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [5.0, 5.0])]
    assert search(spark, rows, tmp_path / "few") == {0: plain(rows, 0)}
    assert search(spark, rows[:1], tmp_path / "one") == {}
    assert search(spark, [], tmp_path / "none") == {}
    assert search(spark, [(0, None)], tmp_path / "null") == {}
