"""Encoding and the token store against the tokenizer library itself."""

import gc
import random

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from riskframe.llm import byte_level, prefix_bpe, token_store

PARTS = [
    "a", "b", "th", "ing", " ", " ", " ", "  ", "\n", "\n\n", "\t", "'s", "'", "é", "ß", "漢字", "🙂", "1", "23", "!", "<|endoftext|>", "\x1c", "\x85",
    "don't", "==", "\r\n", "ª", "×",
]


def odd_texts(n):
    draw = random.Random(3)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 14))) for _ in range(n)]


def test_prefix_encoding_equals_the_library():
    definition = byte_level.tokenizer_text()
    library = Tokenizer.from_str(definition)
    encoder, decoder = prefix_bpe.coders(definition)
    for text in [*odd_texts(3000), "x" * 5000, "supercalifragilistic " * 300]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, repr(text)
        assert decoder.decode(encoder.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_rows_with_nulls_and_clashing_columns_are_encoded(spark):
    rows = [(1, "one two", "x"), (1, "one two", "x"), (None, None, "y"), (2, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = prefix_bpe.encode_texts(docs, byte_level.tokenizer_text()).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"], r["decoded"]) for r in got) == [(0, 0, ""), (1, 2, "one two"), (1, 2, "one two"), (2, 0, "")]
    assert prefix_bpe.encode_texts(docs.limit(0), byte_level.tokenizer_text()).count() == 0


def test_workers_keep_no_encoder_after_their_task(spark):
    def alive(batches):
        for batch in batches:
            yield pd.DataFrame({"n": [sum(isinstance(x, byte_level.TextEncoder) for x in gc.get_objects())] * len(batch)})

    docs = spark.range(80).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    assert prefix_bpe.encode_texts(docs, byte_level.tokenizer_text()).agg({"n_tokens": "min"}).first()[0] > 0
    assert spark.range(80).mapInPandas(alive, "n long").agg({"n": "max"}).first()[0] == 0


def test_store_gives_back_every_document_in_order(spark, tmp_path):
    definition = byte_level.tokenizer_text()
    library = Tokenizer.from_str(definition)
    texts = dict(enumerate([*odd_texts(200), None, "long " * 20_000]))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    token_store.write_store(docs, str(tmp_path / "store"), definition, end_id=2)
    start = 0
    for row in token_store.read_store(spark, str(tmp_path / "store")).orderBy("doc_id").collect():
        want = [*library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(row["ids"], "<u4").tolist() == want
        assert (row["start"], row["n_tokens"]) == (start, len(want))
        start += len(want)
    file = spark.read.parquet(str(tmp_path / "store/files.parquet")).orderBy("part").first()
    (one,) = token_store.read_file(str(tmp_path / "store"), file["name"], file["width"], keys=[3])
    assert one["id"].tolist() == [3]


def test_empty_store(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_store.write_store(docs, str(tmp_path / "store"), byte_level.tokenizer_text())
    assert token_store.read_store(spark, str(tmp_path / "store")).count() == 0
