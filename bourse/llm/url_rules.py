"""Allow and block rules for URLs, found through their rarest literal token.

A rule names a host and a path prefix. Its host labels and complete path
segments are literal tokens that every matching URL must contain, so indexing
each rule under the token that fewest URLs contain lets a URL fetch only the
few rules worth a regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.session import broadcast_if_small


def url_host(url: Column) -> Column:
    """The part between the first ``://`` and the next ``/``, ``?`` or ``#``; empty if there is none.

    Only the letters A to Z are lower-cased.
    """
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(
        F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit("")
    )


def url_path(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _quoted(text: Column) -> Column:
    return F.regexp_replace(text, r"([^\p{L}\p{N}/])", r"\\$1")


def _tokens(host: Column, path: Column) -> Column:
    return F.array_distinct(F.concat(F.split(host, r"\."), F.split(path, "/")))


def index_rules(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Rules (host, path, verdict) with their pattern and the token to find them by.

    ``urls`` holds (host, path); each rule gets the one of its tokens that
    fewest of them contain. The text after a rule's last slash may be cut
    short, so it is no token.
    """
    whole = F.regexp_replace("path", "[^/]*$", "")
    tokens = rules.select(
        F.concat("host", "path").alias("rule"),
        "verdict",
        F.concat(
            F.lit(r"^(?:[^/]*\.)?"), _quoted(F.col("host")), _quoted(F.col("path"))
        ).alias("pattern"),
        F.explode(F.array_remove(_tokens(F.col("host"), whole), "")).alias("token"),
    )
    wanted = broadcast_if_small(tokens.select("token").distinct())
    counts = (
        urls.select(F.explode(_tokens(F.col("host"), F.col("path"))).alias("token"))
        .join(wanted, "token")
        .groupBy("token")
        .count()
    )
    return (
        tokens.join(counts, "token", "left")
        .groupBy("rule", "verdict", "pattern")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "token")).alias("rarest"))
        .select("rule", "verdict", "pattern", F.col("rarest.token").alias("token"))
    )


def apply_rules(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Judge every row of ``pages`` (page_id, url) by its longest matching rule.

    ``rules`` holds (host, path, verdict); a rule covers its host and all
    subdomains where the URL's path starts with its own. Of equally long rules
    the greatest verdict in text order wins. Returns page_id, host, path,
    rule (null if none matches) and verdict (then ``otherwise``). URLs that are
    null or have no ``://`` have an empty host and path and match nothing.
    Repeated rows stay repeated; other columns are not read.
    """
    parts = (
        pages.groupBy("page_id", "url")
        .agg(F.count(F.lit(1)).cast("int").alias("copies"))
        .withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    )
    urls = pages.select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    index = broadcast_if_small(index_rules(rules, urls))
    fits = F.when(F.expr("concat(host, path) rlike pattern"),
                  F.struct(F.length("rule").alias("n"), "verdict", "rule"))
    return (
        parts.withColumn("token", F.explode(_tokens(F.col("host"), F.col("path"))))
        .join(index, "token", "left")
        .withColumn("fit", fits)
        .groupBy("page_id", "url")
        .agg(F.first("copies").alias("copies"), F.first("host").alias("host"),
             F.first("path").alias("path"), F.max("fit").alias("fit"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                F.coalesce("fit.verdict", F.lit(otherwise)).alias("verdict"))
    )
