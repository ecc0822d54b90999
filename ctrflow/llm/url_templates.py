"""URL filter: host rules first, then a tree of path templates per host.

A host's paths form a tree of segments. Level by level, segments that vary
(numbers, or any of many siblings) turn into a wildcard, and labelled
branches whose share of blocked pages does not differ from their siblings'
merge into it. A branch with pages that a rule decides keeps its name as long
as it has siblings that no rule decides, so that these never inherit its
blocks. A page that no rule decides is blocked if its template's
smoothed share of good pages among the labelled ones is too low. Labels are
the rules' own decisions and any urls that are already known as good or bad.
A template without labels on its own host is judged by those of the same
template elsewhere, if they come from several hosts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.llm.text import ascii_lower, read_table

# (verdict, host, start of the path): a rule covers its host and all subdomains.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, in lower case; empty without one."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 1))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without a host mark."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 2)


def longest_rule(rules: Sequence[tuple[str, str, str]], field: str) -> Column:
    """The rule that fits ``host`` and ``path``, as its text or its verdict; null if none does."""
    found = F.lit(None).cast("string")
    for verdict, host, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = F.concat(F.lit("."), F.col("host")).endswith("." + host) & F.col("path").startswith(start)
        found = F.when(fits, F.lit(host + start if field == "rule" else verdict)).otherwise(found)
    return found


def differs(blocked: Column, labelled: Column, all_blocked: Column, all_labelled: Column, limit: float) -> Column:
    """Whether a branch's blocked share is unlike its siblings', by a two-proportion z test."""
    others, rest = all_labelled - labelled, all_blocked - blocked
    share = F.try_divide(all_blocked, all_labelled)
    spread = F.sqrt(share * (1 - share) * (F.try_divide(F.lit(1), labelled) + F.try_divide(F.lit(1), others)))
    apart = F.abs(F.try_divide(blocked, labelled) - F.try_divide(rest, others))
    return F.coalesce((spread > 0) & (apart > limit * spread), F.lit(False))


def path_templates(urls: DataFrame, levels: int = 4, kinds: int = 20, limit: float = 1.96) -> DataFrame:
    """``urls`` (host, path, pages, ruled, blocked, labelled) with each path's ``template``.

    The first ``levels`` - 1 segments are levels of the tree and the rest of
    the path is the last one. A level with over ``kinds`` siblings becomes a
    wildcard, but for labelled branches that differ from the others. Where rules
    decide some pages of a level and not all, the branches with such pages keep
    their names.
    """
    urls = urls.withColumn("template", F.lit(""))
    for level in range(levels):
        inner = F.substring_index(F.substring_index("path", "/", level + 2), "/", -1)
        rest = F.regexp_extract("path", f"(?s)^(?:/[^/]*){{{level}}}/(.*)$", 1)
        depth = F.length("path") - F.length(F.replace(F.col("path"), F.lit("/"), F.lit("")))
        urls = urls.withColumn("part", F.when(depth > level, rest if level == levels - 1 else inner))
        sums = [F.sum(c).alias(c) for c in ("pages", "ruled", "blocked", "labelled")]
        branches = urls.filter("part is not null").groupBy("host", "template", "part").agg(*sums)
        nodes = branches.groupBy("host", "template").agg(
            F.count("*").alias("siblings"), *(F.sum(c).alias(f"all_{c}") for c in ("pages", "ruled", "blocked", "labelled")))
        apart = differs(F.col("blocked"), F.col("labelled"), F.col("all_blocked"), F.col("all_labelled"), limit)
        alike = (F.col("labelled") > 0) & (F.col("all_labelled") > F.col("labelled"))
        ruled = (F.col("ruled") > 0) & (F.col("all_ruled") < F.col("all_pages"))
        varies = ~ruled & (F.col("part").rlike(r"^\d+(\.\w+)?/?$") | (~apart & (alike | (F.col("siblings") > kinds))))
        named = branches.join(nodes, ["host", "template"]) \
            .select("host", "template", "part", F.when(varies, "*").otherwise(F.col("part")).alias("name"))
        urls = urls.join(named, ["host", "template", "part"], "left") \
            .withColumn("template", F.concat("template", F.coalesce(F.concat(F.lit("/"), "name"), F.lit("")))) \
            .drop("part", "name").checkpoint()
    return urls


def template_purity(urls: DataFrame, least_hosts: int = 3) -> DataFrame:
    """The ``purity`` of each (host, template): the smoothed share of good pages among the labelled ones.

    Two good pages and one bad one are added, so a template without labels
    passes. Where its host has none, the labels of the same template on at
    least ``least_hosts`` other hosts count.
    """
    own = urls.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    others = own.filter("labelled > 0").groupBy("template") \
        .agg(F.count("*").alias("hosts"), F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked")) \
        .filter(F.col("hosts") >= least_hosts)
    labelled, blocked = (F.when(F.col("labelled") > 0, F.col(c)).otherwise(F.coalesce(f"all_{c}", F.lit(0))) for c in ("labelled", "blocked"))
    return own.join(others, "template", "left").select("host", "template", ((labelled - blocked + 2) / (labelled + 3)).alias("purity"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, least_good: float = 0.5,
               known: DataFrame | None = None) -> DataFrame:
    """Per page (page_id, url): host, path, rule, verdict, template and the template's ``purity``.

    ``known`` (url, blocked) holds urls that were judged elsewhere, say by
    hand, as a sample of what their templates lead to. They need not be among
    the pages. Rows without a verdict and urls that a rule decides add nothing.

    ``purity`` is that of :func:`template_purity`. A url that is null or has no ``://`` has an empty
    host and path and is judged like any other.
    """
    place = [url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")]
    pages = pages.select("page_id", *place)
    verdict = longest_rule(rules, "verdict")
    seen = pages.select("host", "path", F.lit(0).alias("bad"), F.lit(0).alias("told"))
    if known is not None:
        seen = seen.unionAll(known.filter("blocked is not null").select(*place, F.col("blocked").cast("int"), F.lit(1))
                             .filter(verdict.isNull()))
    urls = seen.groupBy("host", "path").agg(F.count("*").alias("pages"), F.sum("bad").alias("bad"), F.sum("told").alias("told")) \
        .withColumn("ruled", F.when(verdict.isNotNull(), F.col("pages")).otherwise(0)) \
        .withColumn("blocked", F.when(verdict == "block", F.col("pages")).otherwise(F.col("bad"))) \
        .withColumn("labelled", F.col("ruled") + F.col("told")).drop("bad", "told")
    urls = path_templates(urls)
    judged = urls.select("host", "path", "template").join(template_purity(urls), ["host", "template"])
    return pages.join(judged, ["host", "path"]).select(
        "page_id", "host", "path", longest_rule(rules, "rule").alias("rule"),
        F.coalesce(verdict, F.when(F.col("purity") < least_good, "block").otherwise("allow")).alias("verdict"),
        "template", "purity")


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's url."""
    return judge_urls(read_table(spark, folder, "pages"))
