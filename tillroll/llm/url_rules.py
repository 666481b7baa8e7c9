"""Judging URLs by lists of host and path rules.

Every URL is expanded into the expressions that could name it: each suffix of
its host with each folder its path lies in. Expressions and rules meet in an
equi-join on the first digits of their SHA-256 digests. The full digests confirm
a match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table

# Host and path of each rule, and what it says.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
DIGITS = 8


def host_of(url):
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url):
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_suffixes(host, deepest):
    """The host and the domains above it, up to so many parts long: ``c``, ``b.c``, ``a.b.c``."""
    parts = F.size(F.split(host, r"\."))
    return F.transform(F.sequence(F.lit(1), F.least(parts, deepest)),
                       lambda i: F.call_function("substring_index", host, F.lit("."), -i))


def path_folders(path, deepest):
    """The folders that the path lies in, up to so many levels: ``/``, ``/a/``, ``/a/b/``; none for an empty path."""
    levels = F.size(F.split(path, "/")) - 1
    return F.transform(F.filter(F.sequence(F.lit(0), F.least(levels, deepest)), lambda i: i > 0),
                       lambda i: F.concat(F.call_function("substring_index", path, F.lit("/"), i), F.lit("/")))


def rule_table(spark, rules=RULES) -> DataFrame:
    """The rules as rows of (host, path, verdict)."""
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row's ``page_id``.

    A rule fits its host and all subdomains if the URL's path starts with the
    rule's path. Rule paths name folders, so they end in ``/``; other rules stop
    the job with an error. The longest rule wins, and of equally long ones the
    one with the longer host, then a block. Without a rule, ``rule`` is null and the
    verdict is ``otherwise``. A null URL, or one without ``://``, has an empty host
    and path. Each distinct URL is judged once, so a very common one costs no more.
    """
    pages = pages.select("page_id", "url")
    urls = pages.where("url is not null").select("url").distinct()
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    # No expression longer than the longest rule can match, however long a URL is.
    parts, levels = rules.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")) - 1)).first()
    split = urls.select("url", host.alias("host"), path.alias("path"))
    named = split.select("url", F.explode(host_suffixes(F.col("host"), F.lit(parts or 0))).alias("suffix"),
                         path_folders(F.col("path"), F.lit(levels or 0)).alias("folders"))
    named = named.select("url", "suffix", F.explode("folders").alias("folder"))
    named = named.select("url", F.sha2(F.concat("suffix", "folder"), 256).alias("digest"))
    named = named.withColumn("head", F.substring("digest", 1, DIGITS)).alias("u")
    text = F.concat("host", "path")
    checked = F.when(F.col("path").endswith("/"), text).otherwise(
        F.raise_error(F.concat(F.lit("a rule's path must end in /: "), text)))
    listed = (rules.select(checked.alias("rule"), F.col("host").alias("rule_host"),
                           F.col("verdict").alias("says"))
              .withColumn("full", F.sha2("rule", 256))
              .withColumn("head", F.substring("full", 1, DIGITS)).alias("r"))
    rank = F.struct(F.length("rule"), F.length("rule_host"), F.col("says") == "block", "rule", "says")
    judged = (named.join(listed, "head").where("u.digest = r.full")
              .groupBy("url").agg(F.max(rank).alias("best")).select(F.col("url").alias("judged"), "best"))
    return (pages.join(judged, F.col("url") == F.col("judged"), "left")
            .select("page_id", host.alias("host"), path.alias("path"),
                    F.col("best.rule").alias("rule"),
                    F.coalesce("best.says", F.lit(otherwise)).alias("verdict")))


def judged_pages(spark, data_dir: str) -> DataFrame:
    """Every page's host, path, the rule that decides on it, and the verdict."""
    return judge_urls(read_table(spark, data_dir, "pages"), rule_table(spark))
