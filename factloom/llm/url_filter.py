"""Judging web addresses by given rules, and by rules mined from the addresses those decide.

An address that no given rule fits is compared with association rules: FP-growth finds the
combinations of tokens (parts of the host and path, names of parameters) that go with a verdict.
Rules of enough support and confidence are looked up through an index of their tokens.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.llm.graphs import saved, set_aside

# Verdict, host, path. A rule fits its host and all below it if the path starts with the rule's.
SITE_RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
              ("block", "net", "/es/"), ("block", "net", "/fr/"))
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """The host after the first ``://``, A to Z lower-cased; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """The path up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def url_tokens(host: Column, path: Column, url: Column) -> Column:
    """What association rules are made of: labels of the host, parts of the path, parameter names."""
    marked = lambda mark, parts: F.transform(F.filter(parts, lambda x: (x != "") & ~x.rlike("^[0-9]+$")), lambda x: F.concat(F.lit(mark), F.lower(x)))
    query = F.regexp_extract_all(F.coalesce(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), F.lit("")), F.lit(r"([^&=]+)=?[^&]*"), F.lit(1))
    return F.array_distinct(F.concat(marked("host:", F.split(host, r"\.")), marked("path:", F.split(path, r"[/.]")), marked("query:", query)))


def judge_by_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each host and path: host, path, rule, verdict, for those that one fits."""
    labels = F.split("host", r"\.")
    below = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return (pages.select("host", "path").distinct().withColumn("_host", F.explode(below))
            .join(rules.select(F.col("host").alias("_host"), F.col("path").alias("_path"), F.col("verdict")), "_host")
            .where(F.col("path").startswith(F.col("_path"))).withColumn("rule", F.concat("_host", "_path"))
            .groupBy("host", "path").agg(F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("best"))
            .select("host", "path", "best.rule", "best.verdict"))


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Association rules from token sets (tokens, verdict): id, tokens, verdict, confidence, support.

    A rule stays only if no rule with fewer tokens, all among its own, is as confident of the same verdict.
    """
    mark = F.concat(F.lit("verdict:"), "verdict")
    growth = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
    found = growth.fit(labelled.select(F.array_append("tokens", mark).alias("items"))).associationRules
    rules = saved(found.where(F.col("consequent")[0].startswith("verdict:") & ~F.exists("antecedent", lambda x: x.startswith("verdict:")))
                  .select(F.xxhash64(F.array_sort("antecedent"), "consequent").alias("id"), F.array_sort("antecedent").alias("tokens"),
                          F.substring_index(F.col("consequent")[0], ":", -1).alias("verdict"), "confidence", "support"), "url-rules")
    # Each rule looks for shorter ones among the sets that lack one of its tokens.
    shorter = rules.select("id", "verdict", "confidence", F.explode("tokens").alias("left")).join(rules.select("id", "tokens"), "id")
    shorter = shorter.where("size(tokens) > 1").select(F.col("id").alias("longer"), "confidence", F.xxhash64(F.array_remove("tokens", F.col("left")), F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("id"))
    redundant = shorter.join(rules.select("id", F.col("confidence").alias("_confidence")), "id").where("_confidence >= confidence").select(F.col("longer").alias("id"))
    return rules.join(redundant, "id", "left_anti")


def judge_by_tokens(pages: DataFrame, rules: DataFrame, default: str) -> DataFrame:
    """Verdict of the most confident rule whose tokens an address has all of: key, verdict.

    Each rule is indexed under the one of its tokens that the fewest addresses have.
    """
    words = pages.select("key", "tokens", F.explode("tokens").alias("token"))
    owned = rules.select("id", F.explode("tokens").alias("token")).join(words.groupBy("token").count(), "token", "left")
    rarest = owned.groupBy("id").agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "token"))["token"].alias("token"))
    index = rules.withColumnRenamed("tokens", "needed").join(rarest, "id")
    whole = words.join(index, "token").where(F.size(F.array_except("needed", "tokens")) == 0).withColumn("size", F.size("needed"))
    best = whole.groupBy("key").agg(F.max(F.struct("confidence", "size", "support", "verdict")).alias("best"))
    return pages.select("key").join(best, "key", "left").select("key", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def filter_urls(pages: DataFrame, *, rules: Sequence[tuple[str, str, str]] = SITE_RULES, min_support: float = 0.002,
                min_confidence: float = 0.8, default: str = "allow") -> DataFrame:
    """Judge every address: the columns of ``pages`` with host, path, rule and verdict.

    ``rules`` lists verdict, host and path; of those that fit, the longest wins and is named in
    rule. The addresses they decide are the labels from which rules over tokens are mined, for the
    others; ``default`` is the verdict where none fits. NULL and addresses without ``://`` have an
    empty host and path.
    """
    spark = pages.sparkSession
    pages, named = set_aside(pages)
    given = spark.range(1).select(F.inline(F.array(*[F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("host"), F.lit(p).alias("path")) for v, h, p in rules])))
    url = F.col("url")
    split = pages.drop("host", "path", "rule", "verdict").withColumn("host", host_of(url)).withColumn("path", path_of(url))
    ruled = saved(judge_by_rules(split, given), "ruled")
    known = split.select("url", "host", "path").join(ruled, ["host", "path"], "left").withColumn("tokens", url_tokens(F.col("host"), F.col("path"), url))
    mined = mine_rules(known.where("verdict is not null").select("tokens", "verdict"), min_support, min_confidence)
    open_ = known.where("verdict is null").select(F.xxhash64("tokens").alias("key"), "tokens").distinct()
    guessed = judge_by_tokens(open_, mined, default).select(F.col("key").alias("_key"), F.col("verdict").alias("_guess"))
    return named(split.join(ruled, ["host", "path"], "left").withColumn("_key", F.xxhash64(url_tokens(F.col("host"), F.col("path"), url)))
                 .join(guessed, "_key", "left").withColumn("verdict", F.coalesce("verdict", "_guess")).drop("_key", "_guess"))


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every page's address: page_id, host, path, rule, verdict."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict")
