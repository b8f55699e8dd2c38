"""Token-id files: every document compressed on its own against one shared dictionary.

Short id arrays compress badly alone.  A zstandard dictionary trained on serialised id arrays
holds what they have in common, so each document can be a frame of its own and be read without
its neighbours.

A store is a folder with the dictionary, ``files.parquet`` (one row per file, in order) and the
files.  A file holds, one after the other: the format's mark, the dictionary's SHA-256, the
frames in ascending key order, an Arrow table with each document's key, offset, length and
token count, and the offset of that table as an unsigned 64-bit integer.
"""

from __future__ import annotations

import hashlib
import io
import math
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.byte_level import TextEncoder
from riskframe.session import ship_package

MARK = b"TOKENS01"
DICTIONARY_BYTES = 64 * 1024
SAMPLE_DOCS = 1000
"""Documents the dictionary is trained on, spread over the table by a hash of their key."""
SAMPLE_CHARS = 20_000
"""Longest text used for training: the dictionary serves short documents."""
READ_BYTES = 16 * 1024 * 1024
"""Decompressed ids a reader hands over at a time."""

_encoders: dict[str, TextEncoder] = {}


def _encoder(definition: str) -> TextEncoder:
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = TextEncoder(definition)
    return _encoders[key]


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def _narrow(ids: np.ndarray, width: str) -> bytes:
    return ids.astype(width).tobytes()


def train_dictionary(arrays: list[bytes]) -> bytes:
    """A dictionary for these serialised id arrays; with too few to train on, their own bytes."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except zstandard.ZstdError:
        return b"".join(arrays)[-DICTIONARY_BYTES:]


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def write_store(
    docs: DataFrame, path: str, definition: str, end_id: int | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text and write the store to ``path``, a new folder all executors reach.

    Null and empty texts have no ids but the end id.  Null keys come first; rows that share a
    key stand side by side in the order of their texts.  A task that is run again writes a file
    of another name, and ``files.parquet`` lists only the files of finished tasks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    width = "<u2" if max(_vocabulary_size(definition), (end_id or 0) + 1) <= 1 << 16 else "<u4"
    end = np.array([] if end_id is None else [end_id], "<u4").tobytes()

    step = max(1, math.ceil(rows.count() / SAMPLE_DOCS))
    sample = rows.where((F.pmod(F.xxhash64("id"), F.lit(step)) == 0) & (F.length("text") <= SAMPLE_CHARS)).limit(2 * SAMPLE_DOCS)
    encoder = TextEncoder(definition)
    content = train_dictionary([_narrow(np.frombuffer(encoder.encode(r["text"]) + end, "<u4"), width) for r in sample.collect()])
    mark = hashlib.sha256(content).digest()
    store, folder = _open(path)
    store.create_dir(folder, recursive=True)
    with store.open_output_stream(f"{folder}/{mark.hex()}.dictionary") as out:
        out.write(content)
    shared = spark.sparkContext.broadcast((definition, content))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        definition, content = shared.value
        encoder = _encoder(definition)
        packer = zstandard.ZstdCompressor(level=1, dict_data=_dictionary(content))
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}.tokens"
        store, folder = _open(path)
        index, tokens = [], 0
        with store.open_output_stream(f"{folder}/{name}") as out:
            out.write(MARK + mark)
            at = len(MARK + mark)
            for batch in batches:
                lengths, counts = [], []
                for text in batch["text"]:
                    ids = np.frombuffer(encoder.encode(text) + end, "<u4")
                    frame = packer.compress(_narrow(ids, width))
                    out.write(frame)
                    lengths.append(len(frame))
                    counts.append(len(ids))
                offsets = at + np.cumsum([0, *lengths[:-1]], dtype=np.int64)
                at += sum(lengths)
                tokens += sum(counts)
                keys = pa.array(batch["id"], from_pandas=True, type=None if batch["id"].notna().any() else pa.int64())
                index.append(pa.table({"id": keys, "offset": offsets, "length": lengths, "n_tokens": counts}))
            if not index:
                return
            table = pa.concat_tables(index, promote_options="permissive")
            with pa.ipc.new_stream(packed := io.BytesIO(), table.schema) as writer:
                writer.write_table(table)
            out.write(packed.getvalue() + struct.pack("<Q", at))
        yield pd.DataFrame({"part": [part], "name": [name], "n_docs": [table.num_rows], "n_tokens": [tokens], "width": [width]})

    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInPandas(write, "part int, name string, n_docs long, n_tokens long, width string").write.parquet(f"{path}/files.parquet")


def read_store(spark: SparkSession, path: str, key_type: str = "long", id_col: str = "doc_id") -> DataFrame:
    """One row per stored document: key, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids`` (little-endian unsigned 32-bit)."""
    ship_package(spark)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{path}/files.parquet")
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file in batch.itertuples():
                yield from read_file(path, file.name, file.width, file.start)

    rows = placed.repartition(max(1, files.count()), "name").mapInPandas(read, f"id {key_type}, start long, n_tokens long, ids binary")
    return rows.withColumnRenamed("id", id_col)


def read_file(path: str, name: str, width: str = "<u2", start: int = 0, keys: list | None = None) -> Iterator[pd.DataFrame]:
    """Documents of one file, or only those with the given keys."""
    store, folder = _open(path)
    with store.open_input_file(f"{folder}/{name}") as file:
        size = file.size()
        head = file.read_at(len(MARK) + 32, 0)
        if head[: len(MARK)] != MARK:
            raise ValueError(f"{name} is no token file")
        with store.open_input_file(f"{folder}/{head[len(MARK):].hex()}.dictionary") as kept:
            unpacker = zstandard.ZstdDecompressor(dict_data=_dictionary(kept.read()))
        (at,) = struct.unpack("<Q", file.read_at(8, size - 8))
        index = pa.ipc.open_stream(file.read_at(size - 8 - at, at)).read_all().to_pandas()
        index["start"] = start + index["n_tokens"].cumsum() - index["n_tokens"]
        if keys is not None:
            index = index[index["id"].isin(keys)]
        for _, docs in index.groupby((index["n_tokens"].cumsum() * 4) // READ_BYTES):
            ids = [
                np.frombuffer(unpacker.decompress(file.read_at(length, offset)), width).astype("<u4").tobytes()
                for offset, length in zip(docs["offset"].tolist(), docs["length"].tolist(), strict=True)
            ]
            yield docs[["id", "start", "n_tokens"]].assign(ids=ids)


def _vocabulary_size(definition: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition).get_vocab_size(with_added_tokens=True)
