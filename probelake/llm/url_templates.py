"""URL filters: fixed rules, and path templates learned per host.

The paths of a host form a tree of segments. Segments that vary, those with digits
and those that are mostly different from page to page, become wildcards, so that a
leaf is a template many pages share. Labelled pages give every branch a share of
blocked ones. Going down from all hosts to a template, a branch whose labels agree
with its parent's is merged with it; one that differs moves the share, the more the
more labels it has. Templates with a high share are blocked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelake.llm.storage import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From the first ``://`` up to a slash, question mark, hash or the end, A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest of ``rules`` (texts like ``example.org/en/``) that fits, or null.

    A rule fits its host and all hosts below it if the path starts with the rule's.
    """
    chain = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, rest = rule.partition("/")
        chain = chain.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + rest), F.lit(rule))
    return chain


def templates(pages: DataFrame, variety: float = 0.5, least: int = 20) -> DataFrame:
    """Add ``template``, an array of segments, to every row of ``pages`` (host, path).

    Runs of digits become ``#``. Then, level by level, the children of a branch
    become ``*`` if there are ``least`` or more and at least ``variety`` times as
    many as the branch has distinct paths. That goes on as deep as ``least`` paths
    share a branch.
    """
    segments = F.split(F.regexp_replace("path", r"\d+", "#"), "/")
    shaped = pages.withColumn("template", segments)
    paths = shaped.groupBy("host", "template").agg(F.count_distinct("path").alias("paths"))
    growing, finished, level = paths.withColumn("general", F.col("template")), [], 0
    while True:
        level += 1
        parent, deeper = F.slice("general", 1, level), F.size("general") > level
        children = growing.where(deeper).groupBy("host", parent.alias("parent")).agg(
            F.count_distinct(F.get("general", F.lit(level))).alias("children"), F.sum("paths").alias("under")
        )
        varied = deeper & (F.col("children") >= least) & (F.col("children") >= variety * F.col("under"))
        replaced = F.concat(parent, F.array(F.lit("*")), F.slice("general", F.lit(level + 2), F.size("general")))
        # Stored, because the next level reads the result more than once.
        shapes = stored(
            growing.withColumn("parent", parent)
            .join(children, ["host", "parent"], "left")
            .select(
                "host", "template", "paths", F.when(varied, replaced).otherwise(F.col("general")).alias("general"),
                (deeper & (F.col("under") >= least)).alias("grows"),
            ),
            "url-shapes",
        )
        finished.append(shapes.where("not coalesce(grows, false)").select("host", "template", "general"))
        growing = shapes.where("grows").drop("grows")
        if growing.isEmpty():
            break
    shapes = reduce(DataFrame.unionByName, finished)
    return shaped.join(shapes, ["host", "template"]).drop("template").withColumnRenamed("general", "template")


def blocked_shares(pages: DataFrame, weight: float = 4.0, sigmas: float = 1.5) -> DataFrame:
    """Per host and template of ``pages`` (host, template, blocked, which may be null): its smoothed share of blocked pages."""
    leaves = stored(
        pages.groupBy("host", "template").agg(F.count("blocked").alias("labelled"), F.count_if("blocked").alias("bad")), "url-leaves"
    )
    total = leaves.agg(F.sum("bad").alias("bad"), F.sum("labelled").alias("labelled")).first()
    prior = ((total["bad"] or 0) + 1.0) / ((total["labelled"] or 0) + 2.0)
    paths = leaves.select("*", F.explode(F.sequence(F.lit(0), F.size("template"))).alias("level")).withColumn("branch", F.slice("template", F.lit(1), F.col("level")))
    branches = paths.groupBy("host", "branch").agg(F.sum("labelled").alias("n"), F.sum("bad").alias("b"))
    chains = paths.select("host", "template", "level", "branch").join(branches, ["host", "branch"]).groupBy("host", "template").agg(
        F.sort_array(F.collect_list(F.struct("level", "n", "b"))).alias("chain")
    )

    def step(share: Column, branch: Column) -> Column:
        n, b = branch["n"].cast("double"), branch["b"].cast("double")
        alike = F.abs(b - n * share) <= sigmas * F.sqrt(n * share * (1 - share))
        return F.when(alike, share).otherwise((b + weight * share) / (n + weight))

    return chains.select("host", "template", F.aggregate("chain", F.lit(prior), step).alias("blocked_share"))


def judge_urls(pages: DataFrame, rules: dict[str, str], most_blocked: float = 0.6) -> DataFrame:
    """Per row of ``pages`` (page_id, url): host, path, rule, template, blocked_share and verdict.

    ``rules`` maps rules to ``allow`` or ``block``; the longest that fits decides,
    and the pages it decides are the labelled ones that templates are learned from.
    A missing url, or one without ``://``, has an empty host and path and is judged
    with the others of that kind. Repeated rows are judged once each.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"), matching_rule(rules, host, path).alias("rule"))
    blocking = [rule for rule, verdict in rules.items() if verdict == "block"]
    labelled = stored(templates(parsed).withColumn("blocked", F.col("rule").isin(blocking)), "url-templates")
    # Stored, because Spark splits a busy template's side of a join only if the other side is not aggregated in the same stage.
    judged = labelled.join(stored(blocked_shares(labelled), "url-shares"), ["host", "template"])
    learned = F.when(F.col("blocked_share") >= most_blocked, "block").otherwise("allow")
    fixed = F.when(F.col("blocked"), "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", "rule", F.when(F.col("rule").isNull(), learned).otherwise(fixed).alias("verdict"), F.array_join("template", "/").alias("template"), "blocked_share"
    )
