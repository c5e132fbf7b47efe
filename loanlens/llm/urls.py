"""Judge URLs by rules on hosts and path prefixes. DataFrame functions only.

Each URL is expanded into host suffixes times path prefixes. These meet the rules in an
equi-join on a short hash prefix; the full digest and the rule's whole path confirm a
match, and the longest rule that fits decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.tables import lower_ascii, stored

PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"^(?s).*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s).*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _folder(path: Column) -> Column:
    """The path up to its last slash."""
    return F.regexp_extract(path, r"^(?s)(.*/)?", 0)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", page_id: str = "page_id",
               url: str = "url") -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict.

    ``rules`` has verdict, host and path. A rule fits its host and all subdomains, if the page's path starts with
    the rule's. The longest rule wins (host and path together, then the host; then ``block``). Without a rule the
    verdict is ``default`` and the rule is null. A null URL or one without ``://`` has neither host nor path.
    Equal URLs are judged once.
    """
    own = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"))
    parts = own.filter(F.col("url").isNotNull()).select("url").distinct().select(
        "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    # No longer suffix and no deeper folder than the rules have can match.
    deepest = rules.agg(F.max(F.size(F.split("host", r"\."))).alias("labels"), F.max(F.size(F.split(_folder(F.col("path")), "(?<=/)"))).alias("steps")).first()
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.greatest(F.lit(1), F.size(labels) - F.lit((deepest["labels"] or 1) - 1)), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.split(_folder(F.col("path")), "(?<=/)")
    folders = F.transform(F.sequence(F.lit(0), F.least(F.size(steps), F.lit(deepest["steps"] or 0))), lambda i: F.array_join(F.slice(steps, F.lit(1), i), ""))
    digest = lambda host, folder: F.sha2(F.concat(host, F.lit("\n"), folder), 256)
    looked = (
        parts.select("url", "path", F.explode(suffixes).alias("_host"), F.array_distinct(folders).alias("_folders"))
        .select("url", "path", "_host", F.explode("_folders").alias("_folder"))
        .select("url", "path", digest(F.col("_host"), F.col("_folder")).alias("_digest"))
        .withColumn("_short", F.substring("_digest", 1, PREFIX_DIGITS))
    )
    listed = rules.select(
        F.col("verdict").alias("_verdict"), F.col("path").alias("_path"), F.concat("host", "path").alias("_rule"),
        F.length("host").alias("_host_length"), digest(F.col("host"), _folder(F.col("path"))).alias("_listed"),
    ).withColumn("_short", F.substring("_listed", 1, PREFIX_DIGITS))
    fits = (F.col("_digest") == F.col("_listed")) & F.startswith(F.col("path"), F.col("_path"))
    rank = F.struct(F.length("_rule"), "_host_length", F.col("_verdict") == "block", "_rule", "_verdict")
    # Stored, so that Spark can split a URL that many pages share when it joins them.
    best = stored(looked.join(listed, "_short").filter(fits).groupBy("url").agg(F.max(rank).alias("_best"))
                  .select("url", "_best._rule", "_best._verdict"), "url-rules")
    return own.join(best, "url", "left").select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
        F.col("_rule").alias("rule"), F.coalesce("_verdict", F.lit(default)).alias("verdict"))
