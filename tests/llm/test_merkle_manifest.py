"""The manifest's hashes against a plain tree, and what a changed table shows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from riskframe.llm import merkle_manifest

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, hash int, at string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[k : k + 3])) for k in range(0, len(nodes), 3)]
    return nodes[0]


@pytest.fixture(scope="module")
def rows():
    sizes = {None: 1, "a": 2, "b": 3, "c": 28, "d": 81, "e": 82, "é": 250, "": 4}
    return [(1000 * k + 7 * n, source, f"text {n}\nß" if n % 5 else (None if n % 2 else "")) for k, (source, size) in enumerate(sizes.items()) for n in range(size)]


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(5)


def test_every_row_proves_the_root(spark, tmp_path, rows):
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[1], []).append(plain_leaf(row))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {s: plain_root(groups[s]) for s in order}

    path, docs = str(tmp_path / "manifest"), table(spark, rows)
    root = merkle_manifest.write_manifest(docs, path, "source", "doc_id", COLUMNS)
    assert root == plain_root([subroots[s] for s in order])
    held = merkle_manifest.verify_rows(docs, path, "source", "doc_id", COLUMNS).collect()
    assert sorted(r["leaf"] for r in held) == sorted(map(plain_leaf, rows))
    for r in held:
        node = r["leaf"]
        for near in r["proof"]:
            node = digest(near["left"] + node + near["right"])
        assert node == r["folded_root"] == r["root"] == root
        assert r["verified"] and r["subroot"] == subroots[r["group"]]


def test_changed_and_missing_rows_are_found(spark, tmp_path, rows):
    path, docs = str(tmp_path / "manifest"), table(spark, rows)
    merkle_manifest.write_manifest(docs, path, "source", "doc_id", COLUMNS)
    now = docs.where("doc_id != 3000").withColumn("text", F.when(F.col("doc_id") == 4007, "other").otherwise(F.col("text")))
    held = {r["key"]: r for r in merkle_manifest.verify_rows(now, path, "source", "doc_id", COLUMNS).collect()}
    assert {k for k, r in held.items() if not r["verified"]} == {3000, 4007}
    assert held[3000]["folded_root"] is None
    assert held[4007]["folded_root"] not in (None, held[4007]["root"])


def test_repeated_keys_null_keys_and_one_row(spark, tmp_path):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, "a", "z"), (None, None, None), (2, None, "long " * 300_000)]
    docs, path = table(spark, rows), str(tmp_path / "odd")
    merkle_manifest.write_manifest(docs, path, "source", "doc_id", COLUMNS)
    held = merkle_manifest.verify_rows(docs, path, "source", "doc_id", COLUMNS).collect()
    assert len(held) == len(rows) and all(r["verified"] for r in held)

    path = str(tmp_path / "one")
    assert merkle_manifest.write_manifest(docs.where("doc_id = 2"), path, "source", "doc_id", COLUMNS) == plain_leaf(rows[-1])
    (row,) = merkle_manifest.verify_rows(docs, path, "source", "doc_id", COLUMNS).collect()
    assert row["verified"] and row["proof"] == []


def test_empty_table(spark, tmp_path):
    docs, path = table(spark, []), str(tmp_path / "empty")
    assert merkle_manifest.write_manifest(docs, path, "source", "doc_id", COLUMNS) == digest("")
    assert merkle_manifest.verify_rows(docs, path, "source", "doc_id", COLUMNS).count() == 0
