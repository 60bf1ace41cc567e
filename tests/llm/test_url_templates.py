"""Parsing and rules against plain Python, and templates that follow their labels."""

import re

from pyspark.sql import functions as F

from probelake.llm import jobs
from probelake.llm.url_templates import judge_urls


def plain_judgement(url, rules):
    found = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [r for r in rules if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
    rule = max(fits, key=len, default=None)
    return host, path, rule, rules.get(rule)


def test_rules_equal_plain_python(spark, data_dir):
    #: Made-up urls with odd hosts, several schemes in one, and no path.
    odd = [None, "", "no-scheme.org/x", "http://A.Example.ORG/es/1?x#y", "http://notexample.org/es/", "x://y.com/de/?u=http://z.org/", "http://b.org", "http://c.com/fr/#a/b"]
    pages = jobs.table(spark, data_dir, "pages").select("page_id", "url").unionByName(
        spark.createDataFrame([(-i, u) for i, u in enumerate(odd, 1)], "page_id long, url string")
    )
    urls = {r.page_id: r.url for r in pages.collect()}
    rows = judge_urls(pages, jobs.URL_RULES).collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path, rule, verdict = plain_judgement(urls[r.page_id], jobs.URL_RULES)
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")


def test_templates_follow_the_labels_of_their_branch(spark):
    #: Made-up site: pages under /ads/ are mostly blocked by rules on single paths, those under /news/ allowed.
    pages = spark.range(400).select(
        F.col("id").alias("page_id"),
        F.format_string("http://site.test/%s/%s/%d", F.when(F.col("id") % 2 == 0, "ads").otherwise("news"), F.md5(F.col("id").cast("string")), "id").alias("url"),
        F.lit(1).alias("host"),
    )
    rules = {f"site.test/ads/{c}": "block" for c in "01234567"} | {f"site.test/news/{c}": "allow" for c in "01234567"}
    rows = judge_urls(pages, rules).where("rule is null").collect()
    assert len(rows) > 100
    assert all(r.verdict == ("block" if "/ads/" in r.path else "allow") for r in rows)
    assert {r.template for r in rows} == {"/ads/*/#", "/news/*/#"}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_deep_paths_have_templates_too(spark):
    #: Made-up site: sections that differ only in the ninth segment, with a varying one after it.
    pages = spark.range(300).select(
        F.col("id").alias("page_id"),
        F.format_string("http://deep.test/a/b/c/d/e/f/g/h/%s/%s", F.when(F.col("id") % 2 == 0, "ads").otherwise("news"), F.md5(F.col("id").cast("string"))).alias("url"),
    )
    prefix = "deep.test/a/b/c/d/e/f/g/h"
    rules = {f"{prefix}/ads/{c}": "block" for c in "01234567"} | {f"{prefix}/news/{c}": "allow" for c in "01234567"}
    rows = judge_urls(pages, rules).where("rule is null").collect()
    assert rows and all(r.verdict == ("block" if "/ads/" in r.path else "allow") for r in rows)
    assert {r.template for r in rows} == {"/a/b/c/d/e/f/g/h/ads/*", "/a/b/c/d/e/f/g/h/news/*"}
