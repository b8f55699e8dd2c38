"""Byte-pair encoding by dynamic programming over prefixes, and its inverse.

Every prefix of a piece has exactly one encoding, and its last token settles the rest: it is
the vocabulary word that ends there and is compatible with the last token of the prefix before
it.  An Aho-Corasick automaton lists the words that end at each position, a pair test picks the one,
and following the stored tokens backwards gives the ids.  Work grows with the piece's length,
not with the number of merges it takes.
"""

from __future__ import annotations

import gc
import json
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from riskframe.llm.byte_level import TextEncoder, byte_alphabet
from riskframe.session import ship_package

KNOWN_PAIRS = 200_000
"""Most pair tests whose outcome a task keeps."""
KNOWN_CHUNKS = 500_000
"""Most chunks of text a task keeps encoded."""
ROWS_OUT = 1000
"""Documents whose ids and decoded texts a task holds at a time."""


class PrefixBpe:
    """Merges pieces written in the byte alphabet, by the tables of a tokenizer definition."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        vocabulary = model["vocab"]
        size = max(vocabulary.values()) + 1
        self._length = [0] * size
        self._made_at = [-1] * size  # place in the merge order; -1 for single bytes
        self._halves = [(-1, -1)] * size
        self._merged: dict[tuple[int, int], int] = {}
        for order, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self._merged.setdefault(pair, order)
            if self._made_at[whole] < 0:
                self._made_at[whole], self._halves[whole] = order, pair
        self._endings = ahocorasick.Automaton()
        for word, token in vocabulary.items():
            self._length[token] = len(word)
            if len(word) == 1 or self._made_at[token] >= 0:
                self._endings.add_word(word, token)
        self._endings.make_automaton()
        self._fits: dict[int, bool] = {}  # by one number for both tokens, which takes less memory than a pair
        self._whole: dict[int, bool] = {}

    def encode(self, piece: str) -> list[int]:
        last = [-1] * (len(piece) + 1)
        for at, token in self._endings.iter(piece):
            end = at + 1
            if last[end] >= 0:
                continue
            start = end - self._length[token]
            if self._stands_alone(token) if start == 0 else last[start] >= 0 and self._compatible(last[start], token):
                last[end] = token
        ids, end = [], len(piece)
        while end:
            ids.append(last[end])
            end -= self._length[last[end]]
        return ids[::-1]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives these two tokens again."""
        pair = left * len(self._length) + right
        known = self._fits.get(pair)
        if known is None:
            if len(self._fits) >= KNOWN_PAIRS:
                self._fits.clear()
            known = self._fits[pair] = self._stay_apart(left, right, len(self._merged))
        return known

    def _stands_alone(self, token: int) -> bool:
        """Whether merging the token's own bytes gives the token."""
        known = self._whole.get(token)
        if known is None:
            left, right = self._halves[token]
            known = self._whole[token] = left < 0 or (
                self._stands_alone(left) and self._stands_alone(right) and self._stay_apart(left, right, self._made_at[token])
            )
        return known

    def _stay_apart(self, left: int, right: int, until: int) -> bool:
        """Whether no merge before ``until`` joins bytes across the border of two tokens.

        The two tokens are taken apart in reverse order of their merges.  What touches the
        border at each moment may merge across it only if that comes before the next merge
        on either side; of equal merges the left one comes first.
        """
        while True:
            if self._merged.get((left, right), until) < until:
                return False
            left_at, right_at = self._made_at[left], self._made_at[right]
            if left_at < 0 and right_at < 0:
                return True
            if left_at > right_at:
                until, left = left_at, self._halves[left][1]
            else:
                until, right = right_at + 1, self._halves[right][0]


class TextDecoder:
    """Turns ids back into text; bytes that are no UTF-8 become replacement characters."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        byte = {ord(c): b for b, c in enumerate(byte_alphabet())}
        words = {i: w for w, i in parsed["model"]["vocab"].items()}
        self._bytes = {i: w.translate(byte).encode("latin-1") for i, w in words.items()}
        self._bytes |= {t["id"]: t["content"].encode() for t in parsed["added_tokens"]}

    def decode(self, ids: bytes) -> str:
        numbers = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self._bytes.__getitem__, numbers)).decode("utf-8", "replace")


def coders(definition: str) -> tuple[TextEncoder, TextDecoder]:
    """A new encoder and decoder for a tokenizer."""
    return TextEncoder(definition, PrefixBpe(definition).encode, KNOWN_CHUNKS), TextDecoder(definition)


def encode_texts(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit), ``decoded``.

    Null and empty texts have no ids and decode to the empty text.  Repeated rows and null
    keys are kept; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, decoder = coders(shared.value)
        for batch in (whole[at : at + ROWS_OUT] for whole in batches for at in range(0, len(whole), ROWS_OUT)):
            ids = [encoder.encode(text) for text in batch["text"]]
            yield pd.DataFrame({
                "id": batch["id"],
                "n_tokens": [len(i) // 4 for i in ids],
                "ids": ids,
                "decoded": [decoder.decode(i) for i in ids],
            })
        del encoder, decoder
        gc.collect()  # an encoder and its cache hold each other, and the worker has other tasks to come

    key = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return rows.mapInPandas(encode, f"id {key}, n_tokens long, ids binary, decoded string").withColumnRenamed("id", id_col)
