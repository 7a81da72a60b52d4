"""URL filter: fixed rules first, then each host's reputation from labelled pages.

A host with few labelled pages says little about itself, so its share of good pages is shrunk towards that of its registered
domain, the domain's towards its suffix and the suffix's towards all pages. Each level is a beta-binomial prior for
the one below; how strongly it pulls is estimated from how much the level's members differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A host passes if, with this many standard deviations to spare, at least this share of its pages is good.
DEVIATIONS, LEAST_GOOD = 1.64, 0.5
#: Endings under which names are registered one level further down.
TWO_PART_SUFFIXES = ["ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "org.au", "org.uk"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for text without "://"."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    host = part(r"(?s)^.*?://([^/?#]*)")
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(r"(?s)^.*?://[^/?#]*([^?#]*)")


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict. A rule is a host, which stands for its subdomains too, and the beginning of a path."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule, says in sorted(rules, key=lambda r: len(r[0])):
        at, slash, rest = rule.partition("/")
        fits = ((host == at) | host.endswith("." + at)) & path.startswith(slash + rest)
        name, verdict = F.when(fits, rule).otherwise(name), F.when(fits, says).otherwise(verdict)
    return name, verdict


def _strength(groups: DataFrame) -> tuple[float, float]:
    """The overall share of good pages and how many pages the prior is worth, by the method of moments."""
    one = groups.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    if not one.n:
        return 0.5, 2.0
    mean = min(max(one.good / one.n, 0.01), 0.99)
    spread = groups.agg(F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - mean, F.lit(2))).alias("s"), F.count("*").alias("groups"), F.sum(F.col("n") * F.col("n")).alias("squares")).first()
    between = one.n - spread.squares / one.n
    if between <= 0:
        return mean, 10.0
    alike = (spread.s - (spread.groups - 1) * mean * (1 - mean)) / between / (mean * (1 - mean))
    return mean, min(max(1 / alike - 1, 2.0), 1000.0) if alike > 0 else 1000.0


def host_reputation(pages: DataFrame) -> DataFrame:
    """Per host: labelled pages, the shrunk share of good ones and its lower bound.

    pages has host and good (1, 0, or null where a page has no label). Hosts without labels take their domain's share.
    """
    labels = F.split("host", r"\.")
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.lit(1), F.size(labels) - n + 1), n), ".")
    hosts = pages.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
    two = last(2).isin(TWO_PART_SUFFIXES)
    hosts = hosts.withColumn("domain", F.when(two, last(3)).otherwise(last(2))).withColumn("suffix", F.when(two, last(2)).otherwise(last(1)))
    levels = [("suffix", hosts.groupBy("suffix")), ("domain", hosts.groupBy("suffix", "domain"))]
    prior = None
    for name, group in levels:
        own = group.agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        mean, worth = _strength(own.where("n > 0"))
        above = own.withColumn("prior", F.lit(mean)) if prior is None else own.join(prior, "suffix")
        share = (F.col("good") + worth * F.col("prior")) / (F.col("n") + worth)
        prior = above.select(*(["suffix"] if name == "suffix" else ["domain"]), share.alias("prior"))
    _, worth = _strength(hosts.where("n > 0"))
    found = hosts.join(prior, "domain")
    total = F.col("n") + worth
    share = (F.col("good") + worth * F.col("prior")) / total
    return found.select("host", F.col("n").alias("n_labelled"), share.alias("share_good"), (share - DEVIATIONS * F.sqrt(share * (1 - share) / (total + 1))).alias("lower_bound"))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Allow or block every page by its url.

    pages needs page_id, url and good (1, 0 or null); other columns are ignored. rules are pairs of a text such as
    "example.org/en/" and "allow" or "block". Returns page_id, host, path, rule (null where none fits), verdict, and the host's
    n_labelled, share_good and lower_bound. Urls that are null or have no "://" share an empty host.
    """
    host, path = url_parts(F.col("url"))
    parted = pages.select("page_id", "good", host.alias("host"), path.alias("path"))
    rule, says = matching_rule(F.col("host"), F.col("path"), rules)
    known = parted.drop("good").join(host_reputation(parted), "host", "left")
    method = F.when(F.col("lower_bound") >= LEAST_GOOD, "allow").otherwise("block")
    return known.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(says, method).alias("verdict"), "n_labelled", "share_good", "lower_bound")
