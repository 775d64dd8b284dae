"""What a blocklist of hosts and paths would block, before it is used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.functions.jsontext import strip_ws


def url_host(url: Column) -> Column:
    """The host of a url, from the first ``://`` on, in lower case and without user name and port; else empty or NULL."""
    authority = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.lower(F.regexp_replace(authority, r"(?s)^.*@|:[0-9]*$", ""))


def url_path(url: Column) -> Column:
    """What stands between a url's host and its ``?``, ``#`` or end."""
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _with_parents(host: Column) -> Column:
    """A host and all domains above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def url_blocklist_report(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Pages and distinct hosts blocked by each rule (``scope`` 'rule') and by each list ('list').

    A pattern is a host, perhaps with a path.  It blocks its host and all hosts
    below it, at its path and all paths below that.  Case of the host, white
    space at the ends and a final slash don't matter.  Blank patterns and urls
    without a host match nothing; a page counts once for a list, however many of
    its rules match.  ``pages`` and ``hosts`` are 0 where nothing is blocked.

    Pages are counted by url first.  A url meets a rule only where one of its
    domains is the rule's host, so no rule is compared with all pages.
    """
    urls = pages.select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")).where("host <> ''")
    urls = urls.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"))
    near = urls.select("host", "path", "n", F.explode(_with_parents(F.col("host"))).alias("domain"))

    pattern = F.regexp_replace(strip_ws(F.col("pattern")), "/$", "")
    rules = blocklist.select("list_name", "rule_id", pattern.alias("pattern")).select(
        "list_name", "rule_id", F.lower(F.substring_index("pattern", "/", 1)).alias("domain"), F.regexp_extract("pattern", "(?s)^[^/]*(.*)", 1).alias("below")
    )
    blanks = rules.where("coalesce(domain, '') = ''")
    # Lists repeat each other, so equal patterns are matched once.
    patterns = rules.where("domain <> ''").select("domain", "below").distinct()
    covers = (F.col("path") == F.col("below")) | F.startswith("path", F.concat("below", F.lit("/")))
    matched = near.join(patterns, "domain").where(covers)

    counts = (F.sum("n").alias("pages"), F.countDistinct("host").alias("hosts"))
    by_pattern = matched.groupBy("domain", "below").agg(*counts)
    by_rule = rules.where("domain <> ''").join(by_pattern, ["domain", "below"], "left").unionByName(blanks, allowMissingColumns=True)
    lists = rules.where("domain <> ''").select("list_name", "domain", "below").distinct()
    once = matched.join(lists, ["domain", "below"]).select("list_name", "host", "path", "n").distinct()
    by_list = blocklist.select("list_name").distinct().join(once.groupBy("list_name").agg(*counts), "list_name", "left")

    def rows(df: DataFrame, scope: str, rule_id: Column) -> DataFrame:
        blocked = (F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("pages", "hosts"))
        return df.select(F.lit(scope).alias("scope"), "list_name", rule_id.alias("rule_id"), *blocked)

    return rows(by_rule, "rule", F.col("rule_id")).unionByName(rows(by_list, "list", F.lit(None).cast("bigint")))
