"""Judge urls by rules and, where no rule speaks, by what their path template is known for.

Rules label a part of the urls.  For every host the paths are turned into a tree
of templates: a segment stays as it is if it is common in its place and becomes a
wildcard if it varies.  Branches under the same parent whose labels look alike,
within the noise of their counts, are merged into the parent's wildcard.  A
template is rejected if nearly all of its labelled urls are blocked, smoothed so
that a few labels, or none, don't decide.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: A segment stays literal if it makes up this share of its place, and this many urls.
LEAST_SHARE = 0.05
LEAST_URLS = 5
#: Standard errors within which the labels of two branches count as alike.
ALIKE = 2.0
#: Blocked share of labelled urls from which a template is rejected, and its smoothing:
#: so many labels are added, half of them blocked.
REJECT = 0.9
SMOOTHING = 4.0

_SALTS = 64


@dataclass(frozen=True)
class UrlRule:
    """Holds for a host and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


DEFAULT_RULES = (
    UrlRule("net", "/", "block"),
    UrlRule("example.net", "/en/", "allow"),
    UrlRule("example.com", "/de/", "block"),
    UrlRule("org", "/fr/", "allow"),
)


def url_part(url: Column, part: int) -> Column:
    """Host (1) or path (2) of a url; empty without ``://``."""
    found = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit(""))
    return F.translate(found, UPPER, UPPER.lower()) if part == 1 else found


def matching_rule(rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct, or null."""
    fits = [
        F.when(
            F.concat(F.lit("."), "host").endswith("." + r.host) & F.col("path").startswith(r.path),
            F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: (-len(r.text), r.text))
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _spread_join(urls: DataFrame, facts: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on keys of which one may hold a third of all urls: its urls are dealt to many tasks."""
    salted = facts.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    return urls.join(salted, [*keys, "salt"], "left")


def _templates(urls: DataFrame) -> DataFrame:
    """``urls`` with the template of each path: rare segments replaced by ``*``."""
    seen = (
        urls.select("host", F.size("segments").alias("depth"), F.posexplode("segments").alias("at", "segment"))
        .groupBy("host", "depth", "at", "segment")
        .count()
    )
    place = seen.groupBy("host", "depth", "at").agg(F.sum("count").alias("all"))
    common = (
        seen.where(F.col("count") >= LEAST_URLS)
        .join(place, ["host", "depth", "at"])
        .where(F.col("count") >= LEAST_SHARE * F.col("all"))
        .groupBy("host", "depth")
        .agg(F.collect_set(F.struct("at", "segment")).alias("common"))  # at most 1 / LEAST_SHARE for each place
    )
    joined = _spread_join(urls.withColumn("depth", F.size("segments")), common, ["host", "depth"])
    stays = lambda s, i: (s == "") | F.array_contains("common", F.struct(i.alias("at"), s.alias("segment")))
    template = F.transform("segments", lambda s, i: F.when(stays(s, i), s).otherwise("*"))
    return joined.withColumn("template", F.array_join(template, "/")).drop("common", "depth")


def _merge_alike(branches: DataFrame) -> DataFrame:
    """One step up the tree: branches with labels like their siblings' join the parent's wildcard."""
    parent = F.regexp_replace("merged", r"[^/*]+((?:/\*?)*)$", "*$1")
    siblings = Window.partitionBy("host", "parent")
    pooled = branches.withColumn("parent", parent).withColumns(
        {"all_n": F.sum("labelled").over(siblings), "all_blocked": F.sum("blocked").over(siblings)}
    )
    others = F.col("all_n") - F.col("labelled")
    share = F.try_divide("all_blocked", "all_n")
    inverse = lambda n: F.try_divide(F.lit(1), n)
    error = F.sqrt(share * (1 - share) * (inverse(F.col("labelled")) + inverse(others)))
    apart = F.abs(F.try_divide("blocked", "labelled") - F.try_divide(F.col("all_blocked") - F.col("blocked"), others))
    alike = apart <= ALIKE * error  # null, so not alike, where either side has no labels
    return pooled.withColumn("merged", F.when(alike, F.col("parent")).otherwise(F.col("merged"))).drop(
        "parent", "all_n", "all_blocked"
    )


def judge_urls(
    pages: DataFrame, rules: tuple[UrlRule, ...] = DEFAULT_RULES, key: str = "page_id", url: str = "url"
) -> DataFrame:
    """Verdict on every row of ``pages``: the longest fitting rule's, else the template's.

    Returns the key, ``host``, ``path``, ``rule`` (null if none fits),
    ``verdict`` (``allow`` or ``block``), ``template`` and ``purity``, the
    smoothed blocked share of the template's labelled urls.  A url that is null
    or has no ``://`` has an empty host and path.  Repeated rows are all judged;
    other columns of ``pages`` are left out.
    """
    parts = pages.select(
        F.col(key).alias("key"), url_part(F.col(url), 1).alias("host"), url_part(F.col(url), 2).alias("path"),
        F.pmod(F.xxhash64(key, url), F.lit(_SALTS)).cast("int").alias("salt"),
    )
    ruled = parts.withColumn("fit", matching_rule(rules)).withColumn("segments", F.split("path", "/"))
    urls = _templates(ruled)
    counts = urls.groupBy("host", "template").agg(
        F.count("fit").alias("labelled"), F.count_if(F.col("fit.verdict") == "block").alias("blocked")
    )
    branches = counts.withColumn("merged", F.col("template"))
    for _ in range(2):
        branches = _merge_alike(branches)
    node = Window.partitionBy("host", "merged")
    purity = (F.sum("blocked").over(node) + SMOOTHING / 2) / (F.sum("labelled").over(node) + SMOOTHING)
    known = branches.select("host", "template", "merged", purity.alias("purity"))
    judged = _spread_join(urls, known, ["host", "template"])
    learned = F.when(F.col("purity") >= REJECT, "block").otherwise("allow")
    return judged.select(
        F.col("key").alias(key), "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", learned).alias("verdict"), F.col("merged").alias("template"), "purity",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the url of every crawled page."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url"))
