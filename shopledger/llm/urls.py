"""Allowing and blocking URLs: rules first, then gradient-boosted trees on the URL's spelling."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.storage import stored, table


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, for paths that start like the rule's."""

    verdict: str
    place: str  # host and path, such as example.com/en/


RULES = (
    Rule("allow", "com/"),
    Rule("block", "example.com/en/"),
    Rule("allow", "www.example.com/en/"),
    Rule("block", "net/es/"),
    Rule("block", "net/fr/"),
)

#: Words of gambling, pharmacy, adult, spam and tracking hosts, which label URLs where no better labels are given.
SPAM_WORDS = ("casino", "bets", "poker", "pills", "viagra", "adult", "porn", "spam", "track")

#: Labelled URLs from which the trees are grown, at most.
SAMPLE = 20_000
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ("length", "host_length", "depth", "digits", "hyphens", "entropy", "parameters", "labels", "secure",
            "suffix_share", "suffix_blocked")


def with_place(urls: DataFrame) -> DataFrame:
    """Add host (ASCII letters small) and path of ``url``; both are empty without ``://`` and for a null."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    return urls.withColumn("host", F.translate(F.regexp_extract(url, _PARTS, 1), _CAPITALS, _SMALL)) \
        .withColumn("path", F.regexp_extract(url, _PARTS, 2))


def ruled(rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits host and path, and its verdict; null where none fits."""
    place, verdict = [], []
    for rule in sorted(rules, key=lambda r: -len(r.place)):
        host, slash, path = rule.place.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        place.append(F.when(fits, rule.place))
        verdict.append(F.when(fits, rule.verdict))
    return F.coalesce(*place, F.lit(None).cast("string")), F.coalesce(*verdict, F.lit(None).cast("string"))


def with_features(urls: DataFrame) -> DataFrame:
    """Add what the spelling of a URL shows, and how its suffix does among all URLs.

    ``suffix_blocked`` is the share of blocked URLs among those of the suffix with a ``label`` (1: blocked),
    drawn towards one half where there are few.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    times = F.transform(F.array_distinct(F.split(url, "")), lambda c: F.length(url) - F.length(F.replace(url, c, F.lit(""))))
    bits = F.aggregate(times, F.lit(0.0), lambda a, n: a - F.when(n > 0, n / size * F.log2(n / size)).otherwise(0.0))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    urls = urls.withColumns({
        "length": F.length(url), "host_length": F.length("host"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda p: p != "")),
        "digits": F.regexp_count(url, F.lit("[0-9]")) / size, "hyphens": F.regexp_count(F.col("host"), F.lit("-")),
        "entropy": bits, "parameters": F.size(F.filter(F.split(query, "&"), lambda p: p != "")),
        "labels": F.size(F.split("host", r"\.")), "secure": F.startswith(url, F.lit("https")).cast("int"),
        "suffix": F.substring_index("host", ".", -1)})
    all_ = urls.agg(F.count("*")).first()[0]
    suffixes = stored(urls.groupBy("suffix").agg(
        (F.count("*") / F.lit(max(all_, 1))).alias("suffix_share"),
        ((F.coalesce(F.sum("label"), F.lit(0)) + 5) / (F.count("label") + 10)).alias("suffix_blocked")), "suffixes")
    return urls.join(suffixes, "suffix")


def judged(pages: DataFrame, rules: Sequence[Rule] = RULES, labels: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that decides or null, and the ``verdict``, for every row.

    Where no rule fits, gradient-boosted trees decide.  They learn from ``labels`` (url, label: 1 for
    blocked), of which a sample bounded by ``SAMPLE`` is used.  By default, all URLs with a host are labelled by
    whether a part of the host's name is one of ``SPAM_WORDS``; the trees carry this over to hosts spelt alike.  If the labelled URLs are all of one kind, that kind is the verdict; without any, URLs are allowed.
    Null URLs have an empty host and are judged like others; repeated rows each give their row.
    """
    rule, verdict = ruled(rules)
    urls = with_place(pages.select("page_id", "url")).withColumn("rule", rule).withColumn("ruled", verdict)
    if labels is None:
        spam = F.arrays_overlap(F.split("host", "[.-]"), F.array(*(F.lit(w) for w in SPAM_WORDS)))
        urls = urls.withColumn("label", F.when(F.col("host") != "", spam.cast("double")))
    else:
        known = labels.groupBy(F.col("url").alias("_url")).agg(F.max(F.col("label").cast("double")).alias("label"))
        urls = urls.join(known, F.col("url") == F.col("_url"), "left").drop("_url")
    urls = with_features(urls)
    sample = stored(urls.where("label is not null").orderBy(F.xxhash64("url"), "page_id").limit(SAMPLE)
                    .select("label", *FEATURES), "labelled-urls")
    kinds = sorted(r[0] for r in sample.select("label").distinct().collect())
    if len(kinds) == 2:
        trees = Pipeline(stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            GBTClassifier(labelCol="label", maxIter=15, maxDepth=4, seed=1, predictionCol="blocked")]).fit(sample)
        urls = trees.transform(urls)
    else:
        urls = urls.withColumn("blocked", F.lit(kinds[0] if kinds else 0.0))
    found = F.coalesce("ruled", F.when(F.col("blocked") == 1.0, "block").otherwise("allow"))
    return urls.select("page_id", "host", "path", "rule", found.alias("verdict"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every page of ``pages``."""
    return judged(table(spark, root, "pages"))
