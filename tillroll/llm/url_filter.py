"""Blocking URLs by stated rules and by association rules mined from examples.

A URL is seen as a set of tokens: the ends of its host name, its folders, its
file ending and the names of its parameters. FP-growth finds token
combinations that go with blocked or with allowed examples; those with enough
support and confidence become rules. A rule is indexed by its rarest token, so
a URL meets only the rules that one of its tokens points to.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.storage import checkpointed

BLOCK, ALLOW = "block", "allow"
#: (verdict, host, path)
SITE_RULES = [(BLOCK, "net", "/"), (ALLOW, "example.net", "/en/"), (BLOCK, "example.com", "/de/"), (ALLOW, "org", "/fr/")]


def host_of(url: Column) -> Column:
    """The host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL; numbers, which tell pages apart but not sites, are left out."""
    labels = F.split(host_of(url), r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat(F.lit("host "), F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    folders = F.transform(F.split(path_of(url), "/"), lambda part: F.concat(F.lit("folder "), part))
    ending = F.concat(F.lit("ending "), F.regexp_extract(path_of(url), r"\.([A-Za-z]+)$", 1))
    names = F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)"), 1)
    names = F.transform(names, lambda name: F.concat(F.lit("parameter "), name))
    return F.filter(F.array_distinct(F.concat(ends, folders, F.array(ending), names)), lambda token: ~token.rlike(r"^\w+ (\d+(\.\w+)?)?$"))


def mine_rules(examples: DataFrame, min_support: float = 0.002, min_confidence: float = 0.8) -> DataFrame:
    """Association rules from ``tokens`` to ``verdict``: ``antecedent``, ``verdict``, ``confidence``, ``support`` and ``rarest`` token.

    A longer rule is dropped if a part of it says the same with no less
    confidence. Without examples there are no rules.
    """
    schema = "antecedent array<string>, verdict string, confidence double, support double, rarest string"
    baskets = checkpointed(examples.select(F.array_append("tokens", F.concat(F.lit("verdict "), "verdict")).alias("items")))
    if baskets.isEmpty():
        return examples.sparkSession.createDataFrame([], schema)
    model = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    verdict = F.regexp_extract(F.col("consequent")[0], r"^verdict (\w+)$", 1)
    rules = model.associationRules.select(F.array_sort("antecedent").alias("antecedent"), verdict.alias("verdict"), "confidence", "support")
    rules = checkpointed(rules.where("verdict != ''"))

    parts = rules.select("*", F.posexplode("antecedent").alias("at", "left_out")).withColumn("part", F.array_remove("antecedent", F.col("left_out")))
    shorter = rules.select(F.col("antecedent").alias("part"), "verdict", F.col("confidence").alias("part_confidence"))
    covered = parts.join(shorter, ["part", "verdict"]).where("part_confidence >= confidence").select("antecedent", "verdict").distinct()
    kept = rules.join(covered, ["antecedent", "verdict"], "left_anti")

    counts = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rarest = kept.select("antecedent", "verdict", F.explode("antecedent").alias("token")).join(counts, "token")
    rarest = rarest.groupBy("antecedent", "verdict").agg(F.min(F.struct("freq", "token"))["token"].alias("rarest"))
    return kept.join(rarest, ["antecedent", "verdict"])


def _stated(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest stated rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    fitting = [
        F.when(((host == site) | host.endswith(f".{site}")) & path.startswith(folder), F.struct(F.lit(site + folder).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, site, folder in sorted(rules, key=lambda r: len(r[1] + r[2]), reverse=True)
    ]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule: string, verdict: string>"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], examples: DataFrame | None = None, id_col: str = "page_id", url_col: str = "url", min_support: float = 0.002, min_confidence: float = 0.8) -> DataFrame:
    """One row per row of ``pages``: ``id_col``, ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule``.

    A stated rule ``(verdict, host, path)`` fits its host and all subdomains if
    the URL's path starts with its own; the longest decides. Other URLs get the
    verdict of the mined rule with the highest confidence, then support, and
    are allowed if none fits. ``examples`` (``url`` and ``verdict``) are what
    the rules are mined from; by default, the pages that stated rules decide.
    A null URL or one without ``://`` has an empty host and path and is
    allowed. Ids may be null or repeated.
    """
    seen = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    seen = seen.select("id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), url_tokens(F.col("url")).alias("tokens"))
    seen = seen.withColumn("stated", _stated(F.col("host"), F.col("path"), rules))
    if examples is None:
        known = seen.where("stated is not null").select("tokens", "stated.verdict")
    else:
        known = examples.select(url_tokens(F.col("url")).alias("tokens"), "verdict")
    mined = mine_rules(known, min_support, min_confidence)

    # Pages of a site share their tokens, so each set of tokens is judged once.
    sets = seen.where("stated is null").select("tokens").distinct()
    meeting = sets.select("tokens", F.explode("tokens").alias("rarest")).join(mined, "rarest")
    meeting = meeting.where(F.size(F.array_except("antecedent", "tokens")) == 0)
    best = meeting.groupBy("tokens").agg(F.max(F.struct("confidence", "support", "verdict", "antecedent")).alias("best"))
    return seen.join(best, "tokens", "left").select(
        F.col("id").alias(id_col), "host", "path", "stated.rule",
        F.coalesce("stated.verdict", F.when(F.col("stated").isNull(), F.col("best.verdict")), F.lit(ALLOW)).alias("verdict"),
        F.when(F.col("stated").isNull(), F.array_join("best.antecedent", " + ")).alias("mined_rule"),
    )


def page_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Block or allow every page by the site rules, and by what they teach about other sites."""
    return judge_urls(spark.read.parquet(f"{source}/pages.parquet"), SITE_RULES)
