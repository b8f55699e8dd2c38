"""Secrets in text: broad candidates, and a random forest that removes the false ones.

Long runs of letters and digits are mostly harmless: card numbers, checksums, names in paths.
The forest learns from labelled findings what sets a secret apart: its length, how often letters
and digits take turns, how much of it is words, whether it stands in a path, and what is written
next to it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.session import ship_package

FIT_FINDINGS = 10_000
"""Most labelled findings of each class the forest is fitted on, chosen by a hash of their text and place."""
MASK = "[SECRET]"

_CANDIDATE = re.compile(r"[A-Za-z0-9+/_\-]{16,}={0,2}")
_PARTS = re.compile(r"[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")
_WORD = re.compile(r"[A-Za-z]{4,}")
_CREDENTIAL = re.compile(
    r"token(?!i[sz])|secret(?!ar)|passw|passphrase|pwd|api.?key|access.?key|private.?key|auth(?!or(?!i))|bearer|credential", re.IGNORECASE
)
_GIVES = re.compile(r"(?<=[\w.\-\"'\s])[=:]\s*[\"'`]?")
_VALUE = re.compile(r"[^\s\"'`,;&<>(){}\[\]]{8,}")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HARMLESS = frozenset("sha md checksum commit digest uuid guid revision example sample dummy placeholder hash order phone card".split())
_ASSIGNED = re.compile(r"[=:]\s*[\"'`]?$")
_NAMED = re.compile(r"(?:^|[^A-Za-z])([A-Za-z][\w.\-]*)[\"']?\s*[=:]\s*[\"'`]?$")
_TOLD = re.compile(r"(?:^|[\s(\"'`])([A-Za-z]+\d*)\s+[\"'`(]?$")
_TEST_PATH = re.compile(r"test|example|sample|fixture|mock|docs?\b", re.IGNORECASE)
SHORT_VALUE = 8
"""Least characters of a value given to a credential's name."""
BEFORE = 60
"""Characters in front of a candidate that count as its neighbourhood."""

FEATURES = ("length", "turns", "digit_share", "distinct_share", "word_share", "slashes", "in_url", "test_path", "credential_near", "harmless_near", "assigned")
_COLUMNS = ", ".join(f"{f} double" for f in FEATURES)


def _is_harmless(text: str) -> bool:
    """Whether a whole word of the text, or of a name in it such as ``commitSha256``, is a harmless one."""
    return not _HARMLESS.isdisjoint(map(str.lower, _NAME_PARTS.findall(text)))


def _spans(text: str) -> list[tuple[int, int]]:
    """Where the long runs stand, and the shorter values given to a credential's name.

    Runs, values and the marks in front of values are walked through side by side, each once.
    """
    runs = [match.span() for match in _CANDIDATE.finditer(text)]
    given, values, value, next_run = [], _VALUE.finditer(text), (0, 0), 0
    for match in _GIVES.finditer(text):
        start = match.end()
        while value and value[1] <= start:
            value = next((found.span() for found in values), None)
        if not value:
            break
        end = value[1]
        if start < value[0] or end - start < SHORT_VALUE or given and start < given[-1][1]:
            continue
        while next_run < len(runs) and runs[next_run][1] <= start:
            next_run += 1
        if next_run < len(runs) and runs[next_run][0] < end:
            continue
        named = _NAMED.search(text[max(0, start - BEFORE) : start])
        if named and _CREDENTIAL.search(named[1]):
            given.append((start, end))
    return sorted(runs + given)


def find_candidates(text: str | None, path: str | None = None) -> list[dict]:
    """Runs of 16 or more letters, digits and ``+/_-`` that hold a digit, and values of 8 or more characters assigned to a credential's name.

    The dictionary a candidate is held against are the other words of its text.  ``label`` is 1
    for a value with letters and digits that is assigned to a credential's name, whatever stands
    near it; 0 for runs without letters, in a URL or with a harmless name or word right before
    them; and null where neither is clear, as for a name that is both.
    """
    found, words = [], None
    for start, end in _spans(text or ""):
        value, before = text[start:end], text[max(0, start - BEFORE) : start]
        digits = sum(map(str.isdigit, value))
        named = _NAMED.search(before)
        credential = bool(named and _CREDENTIAL.search(named[1]))
        if not digits and not credential:
            continue
        if words is None:
            words = {w.lower() for w in _WORD.findall(_CANDIDATE.sub(" ", text))}
        in_url = "://" in before.rsplit(None, 1)[-1] if before.split() and not before[-1:].isspace() else False
        told = named or _TOLD.search(before)
        harmless = bool(told and _is_harmless(told[1]))
        letters = sum(map(str.isalpha, value))
        if credential:
            clear = 1 if digits and letters and not harmless else None if letters else 0
        else:
            clear = 0 if not letters or in_url or harmless else None
        found.append({
            "start": start, "length": float(len(value)), "turns": (len(_PARTS.findall(value)) - 1) / len(value),
            "digit_share": digits / len(value), "distinct_share": len(set(value)) / len(value),
            "word_share": sum(len(w) for w in _WORD.findall(value) if w.lower() in words) / len(value),
            "slashes": float(value.count("/")), "in_url": float(in_url), "test_path": float(bool(_TEST_PATH.search(path or ""))),
            "credential_near": float(bool(_CREDENTIAL.search(before))), "harmless_near": float(_is_harmless(before.rsplit("\n", 1)[-1][-25:])),
            "assigned": float(bool(_ASSIGNED.search(before))), "label": clear,
        })
    return found


def findings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """One row per candidate: ``id_col``, ``digest`` (MD5 of the text), ``start`` (from 0), ``FEATURES``, ``label``."""
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                {"id": key, "digest": digest} | one
                for key, digest, text, path in batch.itertuples(index=False, name=None)
                for one in find_candidates(text, path)
            ]
            if rows:
                found = pd.DataFrame(rows)
                yield found.assign(label=found["label"].astype("Int32"))

    path = docs[path_col].cast("string") if path_col else F.lit(None).cast("string")
    rows = docs.select(docs[id_col].cast("string").alias("id"), F.md5(docs[text_col]).alias("digest"), docs[text_col].alias("text"), path.alias("path"))
    found = rows.where("text is not null").mapInPandas(scan, f"id string, digest string, start int, {_COLUMNS}, label int")
    return found.withColumn("id", F.col("id").cast(docs.schema[id_col].dataType)).withColumnRenamed("id", id_col)


def judge(found: DataFrame, labelled: DataFrame) -> DataFrame:
    """The findings with ``probability`` and ``is_secret``, by a forest fitted on ``labelled`` (``FEATURES`` and ``label``).

    If the labels are all alike or missing, nothing can be learnt and findings keep their own label; unclear ones are no secrets.
    """
    chosen = [
        labelled.where(F.col("label") == k).dropDuplicates(["digest", "start"]).orderBy(F.xxhash64("digest", "start")).limit(FIT_FINDINGS) for k in (0, 1)
    ]
    if any(part.isEmpty() for part in chosen):
        probability: Column = F.coalesce(F.col("label").cast("double"), F.lit(0.0))
        return found.withColumns({"probability": probability, "is_secret": probability >= 0.5})
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol="label", probabilityCol="_p", rawPredictionCol="_raw", predictionCol="_class", numTrees=40, maxDepth=6, seed=7
    )
    model = forest.fit(assembler.transform(chosen[0].unionByName(chosen[1])))
    scored = model.transform(assembler.transform(found)).withColumn("probability", vector_to_array("_p")[1])
    return scored.withColumn("is_secret", F.col("probability") >= 0.5).drop("_features", "_p", "_raw", "_class")


def scan_documents(docs: DataFrame, scratch: str, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """Every candidate of every whole text, judged.  ``scratch`` is a new folder all executors reach."""
    findings(docs, id_col, text_col, path_col).write.parquet(f"{scratch}/findings")
    found = docs.sparkSession.read.parquet(f"{scratch}/findings")
    return judge(found, found)


def mask_secrets(docs: DataFrame, scratch: str, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """The documents, all of them and with all their columns, with ``MASK`` in place of each secret."""
    judged = scan_documents(docs, scratch, id_col, text_col, path_col).where("is_secret")
    span = F.struct((-F.col("start")).alias("back"), F.col("length").cast("int").alias("length"))
    judged.groupBy(F.col("digest").alias("_digest")).agg(F.sort_array(F.collect_set(span)).alias("_spans")).write.parquet(f"{scratch}/secrets")
    spans = docs.sparkSession.read.parquet(f"{scratch}/secrets")
    if spans.count() <= 1_000_000:  # a few dozen bytes each
        spans = F.broadcast(spans)
    masked = F.aggregate("_spans", docs[text_col], lambda text, s: F.overlay(text, F.lit(MASK), 1 - s["back"], s["length"]))
    joined = docs.join(spans, F.md5(docs[text_col]) == spans["_digest"], "left")
    text = F.when(F.col("_spans").isNull(), docs[text_col]).otherwise(masked)
    return joined.select(*(text.alias(c) if c == text_col else docs[c] for c in docs.columns))
