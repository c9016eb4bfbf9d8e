"""Judging URLs by pattern rules that are looked up, not tried one by one.

A rule is a text in which ``*`` stands for anything and ``^`` for the edge of a word; ``||`` at its
start ties it to the host or any parent domain, otherwise it may fit anywhere in host and path, in
capitals or not.  Each rule is filed under the rarest of its literal tokens, measured over the URLs
at hand.  A URL's tokens fetch the rules filed under them, and only those are compiled and run.  A
rule without a whole literal token is filed under the empty token, which every URL has, so no rule
is lost.  Rules are a table like any other, so that long block lists can be kept beside the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.numbering import consecutive_ids
from .common import stored

#: Domains and paths decided by hand; the longest that fits wins, over all patterns.
DOMAIN_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
#: Patterns of pages that hold no prose worth keeping: adult, gambling, shop and account pages.
BLOCK_PATTERNS = ["^casino^", "^poker^", "^porn^", "^xxx^", "^sex^", "^escort^", "^viagra^", "^pills^",
                  "^adult^", "^bets^", "^spam^", "^ads^",
                  "^login^", "^signup^", "/cart/", "/checkout/", "/basket/"]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens(text: Column) -> Column:
    """The different tokens of a text, as written and with A-Z lower-cased."""
    found = F.regexp_extract_all(text, F.lit("([A-Za-z0-9]+)"), F.lit(1))
    return F.array_union(found, F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit("([A-Za-z0-9]+)"), F.lit(1)))


def rule_table(spark: SparkSession, domains: list[tuple[str, str]] = DOMAIN_RULES,
               blocked: list[str] = BLOCK_PATTERNS) -> DataFrame:
    """``pattern, verdict, rule``: ``rule`` names a domain rule and is NULL for plain patterns."""
    rows = [(f"||{rule}", verdict, rule) for rule, verdict in domains] + [(p, "block", None) for p in blocked]
    cells = [F.struct(*[F.lit(v).cast("string").alias(n) for n, v in zip(("pattern", "verdict", "rule"), row)])
             for row in rows]
    return spark.range(1).select(F.inline(F.array(*cells)))


def rule_index(rules: DataFrame, found: DataFrame) -> DataFrame:
    """``token, regex, rank`` and the rule's columns; ``found`` has a row per ``token`` of each URL.

    ``rank`` orders the rules: domain rules over patterns, then the longer, then by text, then allow
    over block.  Only tokens that some rule holds are counted.
    """
    literal = F.regexp_replace(F.regexp_replace("pattern", r"([\\.\[\]{}()+?^$|*])", r"\\$1"), r"\\\*", ".*")
    literal = F.regexp_replace(literal, r"\\\^", r"(?:^|[^A-Za-z0-9]|\$)")
    anchored = F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), F.substring(literal, 5, 1 << 30))
    written = F.when(F.col("pattern").startswith("||"), F.col("pattern")).otherwise(F.translate("pattern", _UPPER, _LOWER))
    whole = F.regexp_extract_all(written, F.lit(r"(?<![A-Za-z0-9*])(?<!^)([A-Za-z0-9]+)(?=[^A-Za-z0-9*])"), F.lit(1))
    order = {"named": F.col("rule").isNotNull(), "size": F.length("pattern"), "allows": F.col("verdict") == "allow"}
    numbered = consecutive_ids(rules.where("pattern IS NOT NULL").select("pattern", "verdict", "rule").distinct()
                               .withColumns(order), ["named", "size", "pattern", "allows", "rule"], id_col="rank")
    ranked = numbered.select(
        "pattern", "verdict", "rule", "rank",
        F.when(F.col("pattern").startswith("||"), anchored).otherwise(F.concat(F.lit("(?si)"), literal)).alias("regex"),
        F.when(F.size(whole) > 0, whole).otherwise(F.array(F.lit(""))).alias("own"))
    filed = stored(ranked.withColumn("token", F.explode("own")), "rule_tokens")
    seen = (found.join(filed.select("token").distinct(), "token", "left_semi")
            .groupBy("token").agg(F.count("*").alias("urls")))
    rarest = Window.partitionBy("rank").orderBy("urls", "token")
    return (filed.join(seen, "token", "left").na.fill(0, ["urls"])
            .withColumn("n", F.row_number().over(rarest)).where("n = 1")
            .select("token", "regex", "rank", "pattern", "verdict", "rule"))


def judge_urls(pages: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Every row's ``page_id, host, path, rule, verdict, pattern``.

    Needs ``page_id, url``; other columns are ignored.  A NULL URL, or one without ``://``, has
    an empty host and path and is allowed unless a rule fits an empty text.  Repeated rows and
    repeated or NULL ids stay rows of their own.  An empty table gives no rows.

    ``rules`` has ``pattern, verdict, rule`` as in ``rule_table``, which is also the default.
    Repeated rules count once, and rules without a pattern are ignored.
    """
    rules = rule_table(pages.sparkSession) if rules is None else rules
    parts = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", url_host(F.col("url")).alias("host"),
                         url_path(F.col("url")).alias("path"))
    site = F.concat("host", "path")
    index = stored(rule_index(rules, parts.select(F.explode(tokens(site)).alias("token"))), "url_rules")
    keys = parts.withColumn("token", F.explode(F.array_append(tokens(site), F.lit(""))))
    fits = F.when(F.rlike(site, F.col("regex")), F.col("rank"))
    best = (keys.join(index.select("token", "regex", "rank"), "token", "left")
            .groupBy("row", "page_id", "host", "path").agg(F.max(fits).alias("rank")))
    return (best.join(index.select("rank", "pattern", "verdict", "rule"), "rank", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"), "pattern"))
