"""URL filter: explicit rules first, then a ratio of two character language models.

Two variable-order Markov models, one of accepted and one of rejected URLs, give each character
a probability after the up to four before it, smoothed from shorter contexts (Witten-Bell).  A
URL's score is the mean log ratio per character, so long URLs are not favoured, and the limit is
set where hardly any accepted URL would be lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.stats import exact_quantile_values

ORDER = 5
"""Characters in the longest run that is counted."""
ACCEPTED_LOSS = 0.001
"""Share of the accepted URLs that may score above the limit."""
REJECTED_TERMS = (
    "adult", "ads", "bet", "bets", "casino", "escort", "lottery", "malware", "phishing", "pills", "poker", "porn", "sex",
    "slots", "spam", "tracker", "viagra", "warez", "xxx",
)
"""Words that mark a host as one to reject when no labelled URLs are at hand."""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; '' without one."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; '' without a host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_rest(url: Column) -> Column:
    """Everything after the host, with query and fragment; '' without a host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, written ``host/path``, that covers the host or a parent of it and starts the path; else null."""

    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)

    return F.coalesce(*(F.when(fits(rule), F.lit(rule)) for rule in sorted(rules, key=len, reverse=True)), F.lit(None).cast("string"))


def has_rejected_term(host: Column, terms: tuple[str, ...] = REJECTED_TERMS) -> Column:
    """Whether a word of the host name is one of ``terms``."""
    return F.arrays_overlap(F.split(host, r"[.\-_0-9]+"), F.array(*map(F.lit, terms)))


def _runs(lines: DataFrame) -> DataFrame:
    """Every run of up to ``ORDER`` characters of ``line``, with the place where it ends."""
    ends = F.sequence(F.lit(1), F.length("line"))
    runs = F.flatten(F.transform(ends, lambda end: F.transform(
        F.sequence(F.lit(1), F.least(end, F.lit(ORDER))),
        lambda n: F.struct(end.alias("end"), n.alias("n"), F.substring(F.col("line"), end - n + 1, n).alias("run")),
    )))
    return lines.select("*", F.inline(runs)).drop("label")


def train_ratio(labelled: DataFrame, scratch: str) -> DataFrame:
    """Log ratio of the two models for each run: ``run``, ``n``, ``ratio`` (above 0: likelier in a rejected URL).

    ``labelled`` has ``line``, ``accepted`` and ``rejected`` (how many such URLs).
    """
    classes = ("accepted", "rejected")
    _runs(labelled).groupBy("run", "n").agg(*(F.sum(c).alias(c) for c in classes)).write.parquet(f"{scratch}/runs")
    runs = labelled.sparkSession.read.parquet(f"{scratch}/runs")
    context = F.expr("substring(run, 1, n - 1)")
    contexts = runs.groupBy(context.alias("context"), "n").agg(
        *(F.sum(c).alias(f"{c}_n") for c in classes), *(F.sum((F.col(c) > 0).cast("int")).alias(f"{c}_kinds") for c in classes)
    )
    counted = runs.withColumn("context", context).join(contexts, ["context", "n"])
    shorter = None
    levels = []
    for n in range(1, ORDER + 1):
        level = counted.where(F.col("n") == n)
        if shorter is None:  # one more kind than seen, for characters that only later URLs have
            below = {c: 1 / (F.col(f"{c}_kinds") + 1) for c in classes}
        else:
            level = level.withColumn("tail", F.expr("substring(run, 2)")).join(shorter, "tail")
            below = {c: F.col(f"{c}_below") for c in classes}
        p = {c: F.coalesce(
            F.try_divide(F.col(c) + F.col(f"{c}_kinds") * below[c], F.col(f"{c}_n") + F.col(f"{c}_kinds")), below[c]
        ) for c in classes}
        level = level.select("run", "n", *(F.greatest(p[c], F.lit(1e-9)).alias(c) for c in classes))
        levels.append(level)
        shorter = level.select(F.col("run").alias("tail"), *(F.col(c).alias(f"{c}_below") for c in classes))
    ratios = levels[0]
    for level in levels[1:]:
        ratios = ratios.unionByName(level)
    return ratios.select("run", "n", (F.log("rejected") - F.log("accepted")).alias("ratio"))


def score_lines(lines: DataFrame, ratios: DataFrame) -> DataFrame:
    """``line`` and ``score``: the mean over its characters of the ratio of the longest run known there."""
    known = _runs(lines.select("line")).join(ratios.select("run", "ratio"), "run")
    return known.groupBy("line", "end").agg(F.max_by("ratio", "n").alias("ratio")).groupBy("line").agg(F.avg("ratio").alias("score"))


def judge_urls(
    pages: DataFrame, rules: dict[str, str], scratch: str, id_col: str = "page_id", url_col: str = "url", label: Column | None = None
) -> DataFrame:
    """One row per page: ``id_col``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block), ``score``.

    ``rules`` maps ``host/path`` to allow or block and comes first.  ``label`` says for each page
    whether its URL is known to be rejected (null: unknown); without it, ``has_rejected_term``
    does.  The models see whole URLs after the scheme; digits count as one character, and equal
    lines are scored once.  A URL without a host scores 0 and is allowed.  Repeated rows each get
    a row, an empty table gives none, and other columns are ignored.  ``scratch`` is a new folder all executors reach.
    """
    spark = pages.sparkSession
    host, path = url_host(pages[url_col]), url_path(pages[url_col])
    parts = pages.select(
        pages[id_col].alias("id"), host.alias("host"), path.alias("path"),
        (has_rejected_term(host) if label is None else label).alias("rejected"),
        F.when(host != "", F.concat(F.lit("^"), F.regexp_replace(F.lower(F.concat(host, url_rest(pages[url_col]))), r"\d+", "0"), F.lit("$"))).alias("line"),
    )
    parts.where("line is not null").groupBy("line").agg(
        F.count_if(~F.col("rejected")).alias("accepted"), F.count_if("rejected").alias("rejected")
    ).write.parquet(f"{scratch}/lines")
    lines = spark.read.parquet(f"{scratch}/lines")
    train_ratio(lines, scratch).write.parquet(f"{scratch}/ratios")
    score_lines(lines, spark.read.parquet(f"{scratch}/ratios")).join(lines, "line").write.parquet(f"{scratch}/scores")
    scores = spark.read.parquet(f"{scratch}/scores")
    parts.join(scores.select("line", "score"), "line", "left").withColumn("score", F.coalesce("score", F.lit(0.0))).write.parquet(f"{scratch}/judged")
    judged = spark.read.parquet(f"{scratch}/judged")
    accepted = judged.where("line IS NOT NULL AND NOT rejected")
    limit = exact_quantile_values(accepted, ["score"], [1 - ACCEPTED_LOSS])["score"][0]
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    blocked = F.col("score") > max(limit or 0.0, 0.0)
    verdict = F.coalesce(
        *(F.when(F.col("rule") == text, F.lit(verdict)) for text, verdict in rules.items()), F.when(blocked, "block").otherwise("allow")
    )
    return judged.withColumn("rule", rule).select(F.col("id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"), "score")
