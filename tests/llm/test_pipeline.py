"""The corpus pipeline from end to end on a small folder of tables made up for the test."""

import random

import corpus_pipeline
import pytest

_letters = random.Random(5)
WORDS = ["".join(_letters.choices("abcdefghiklmnoprstuwz", k=7)) for _ in range(2000)]
SECRET = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"  # made up for the test


def tables(spark, folder, docs, labels, items):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(k, t, None if k % 7 == 0 else "en", None if k % 5 == 0 else "s", len(t or "")) for k, t in docs]
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_takes_out_what_it_is_for(spark, tmp_path):
    draw = random.Random(1)
    prose = lambda n=60: " ".join(draw.choices(WORDS, k=n))
    docs = {k: prose() for k in range(200)}
    docs |= {k: f"{prose(20)} vile scum {prose(20)}" for k in range(1000, 1106)}
    item = prose(20)
    docs |= {300: docs[0], 301: docs[1] + " more", 302: f"{prose()} {item} {prose()}", 303: None, 304: "", 305: f'{prose()} api_token = "{SECRET}"'}
    labels = [(k, 1, int(k >= 1000)) for k in docs if not 300 <= k < 1000]
    folder = tables(spark, tmp_path / "in", docs.items(), labels, [(1, item)])
    got = {r["doc_id"]: r["n_tokens"] for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(got) == {*range(200), 303, 304, 305}
    assert got[303] == got[304] == 0 < got[305]


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_empty_tables_and_texts(spark, tmp_path, docs):
    folder = tables(spark, tmp_path / "in", docs, [], [])
    assert corpus_pipeline.run(spark, folder).count() == len(docs)
