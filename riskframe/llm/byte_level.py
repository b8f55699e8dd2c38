"""Whole-text byte-level BPE from cached encodings of space-separated chunks.

A byte-level tokenizer splits text before every single space that a non-space character
follows, so the ids of a text are the ids of its chunks in order.  Chunks repeat, so each is
split and merged once per worker.  The cache is emptied when it is full: memory stays bounded
and the ids do not depend on it.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable

from tokenizers import Tokenizer

CACHED_CHUNKS = 1_000_000
"""Most chunks a worker keeps encoded (about 250 MB)."""
CACHED_PIECES = 50_000
"""Most pieces of chunks, such as punctuation and frequent words, a worker keeps merged."""

_LOOSE_SPACE = re.compile(r" (?=\s|\Z)")
_TIGHT_SPACE = re.compile(r" (?=\S)")
# Runs whose split is plain: letters of the Latin blocks, digits, ASCII symbols but no
# apostrophe, and a line feed on its own.  Any other chunk goes through the tokenizer's splitter.
_PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ɏ]+|[0-9]+|[!-&(-/:-@\\[-`{-~]+|\n(?=[^\n])")


def tokenizer_text(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer file's content; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    stands = {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}
    return [stands[b] for b in range(256)]


LONG_KEY = 60
"""Longer pieces and chunks are encoded each time, so that the kept ones take little memory."""


class _Cache(dict):
    """Computes missing values, keeps those of short keys, and starts anew when full."""

    def __init__(self, compute: Callable, most: int):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= LONG_KEY:
            if len(self) >= self.most:
                self.clear()
            self[key] = value
        return value


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``merge`` gives the ids of one piece written in the byte alphabet; without it the
    tokenizer's own model merges.
    """

    def __init__(self, definition: str, merge: Callable[[str], list[int]] | None = None, cached: int = CACHED_CHUNKS):
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self._added = re.compile("|".join(map(re.escape, added))) if added else None
        self._added_ids = {t: tokenizer.token_to_id(t) for t in added}
        self._splitter = tokenizer.pre_tokenizer
        model = tokenizer.model
        merge = merge or (lambda piece: [t.id for t in model.tokenize(piece)])
        shown = dict(enumerate(byte_alphabet()))
        self._merge = merge
        self._pieces = _Cache(lambda piece: merge(piece.encode().decode("latin-1").translate(shown)), CACHED_PIECES)
        self._chunks = _Cache(lambda chunk: self._ids(" " + chunk), cached)

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; null counts as empty."""
        if not text:
            return b""
        chunks = _TIGHT_SPACE.split(text) if _LOOSE_SPACE.search(text) else text.split(" ")
        first = self._ids(chunks[0]) if chunks[0] else b""
        return first + b"".join(map(self._chunks.__getitem__, chunks[1:]))

    def _ids(self, chunk: str) -> bytes:
        ids, at = array("I"), 0
        if self._added and self._added.search(chunk):
            for found in self._added.finditer(chunk):
                ids.extend(self._split(chunk[at : found.start()]))
                ids.append(self._added_ids[found.group()])
                at = found.end()
        ids.extend(self._split(chunk[at:]))
        return ids.tobytes()

    def _split(self, chunk: str) -> list[int]:
        lead = int(chunk[:1] == " ")
        pieces = _PLAIN.findall(chunk, lead)
        if not pieces or pieces[0] == "\n" or sum(map(len, pieces)) + lead != len(chunk):
            return [i for p, _ in self._splitter.pre_tokenize_str(chunk) for i in self._merge(p)] if chunk else []
        if lead:
            pieces[0] = " " + pieces[0]
        return [i for p in pieces for i in self._pieces[p]]
