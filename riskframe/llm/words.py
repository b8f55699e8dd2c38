"""Words and word windows of whole texts as columns, computed by Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]"
"""What separates words."""


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The runs between spaces, tabs and line ends; null text has none."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), f"^{SPACES}+|{SPACES}+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"{SPACES}+"))


def window_hashes(words: Column, size: int) -> Column:
    """A 64-bit hash for each run of ``size`` words, in order; none if there are fewer words."""
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return bind(
        hashed,
        lambda h: F.when(F.size(h) < size, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.sequence(F.lit(1), F.size(h) - (size - 1)), lambda i: F.xxhash64(F.slice(h, i, size)))
        ),
    )


def words_in_repeats(windows: Column, size: int) -> Column:
    """How many words lie in windows that occur at least twice, each word counted once."""

    def covered(ranked: Column) -> Column:
        at = lambda i: F.get(ranked, i)["hash"]
        repeated = F.filter(ranked, lambda w, i: (w["hash"] == at(i - 1)) | (w["hash"] == at(i + 1)))
        starts = F.array_sort(F.transform(repeated, lambda w: w["at"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda seen, start: F.struct(
                (start + size).alias("end"), (seen["n"] + start + size - F.greatest(seen["end"], start)).alias("n")
            ),
            lambda seen: seen["n"],
        )

    return bind(
        windows,
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(
            bind(F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))), covered)
        ),
    )


def plain_words(text: Column) -> Column:
    """The runs of letters and digits in lower case, so that case, marks and layout do not matter."""
    apart = r"[^\p{L}\p{M}\p{N}]+"
    trimmed = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), f"^{apart}|{apart}$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, apart))
