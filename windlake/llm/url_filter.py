"""URL filtering by host and path rules, and by rules mined from labelled URLs.

Where no given rule fits a URL, association rules decide: frequent-pattern
mining finds combinations of URL tokens that mostly stand for unwanted pages.
A mined rule is filed under one of its tokens, so a URL only meets rules that
share a token with it.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windlake.sources.staging import stage

UNWANTED = "<unwanted>"
#: Fewest unwanted pages that a mined rule rests on, whatever their share.
LEAST_PAGES = 10
#: How many times as often as the average a rule's pages are unwanted, at least.
LEAST_LIFT = 1.2
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """``place`` is a host and the beginning of a path, as in ``example.org/a/``."""

    verdict: str
    place: str


def host(url: Column) -> Column:
    """The host after the first ``://``, A-Z in lower case; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def path(url: Column) -> Column:
    """The path behind the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def tokens(url: Column) -> Column:
    """Distinct words of a URL without its scheme; numbers say nothing."""
    parts = F.split(F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"(?s)^.*?://", ""), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(parts, lambda t: ~t.rlike(r"^\p{N}*$")))


def fitting_rule(own_host: Column, own_path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule for the host or a parent domain whose path begins the URL's."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r.place), r.place)):
        domain, _, start = rule.place.partition("/")
        inside = (own_host == domain) | own_host.endswith(f".{domain}")
        fits.append(F.when(inside & own_path.startswith(f"/{start}"), F.struct(F.lit(rule.place).alias("place"), F.lit(rule.verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<place:string,verdict:string>")


class Mined(NamedTuple):
    """``items`` has the item that each ``token`` belongs to. ``rules`` has the
    items a rule ``needs``, the one it is ``filed`` under, and its ``confidence``."""

    items: DataFrame
    rules: DataFrame


def mine_rules(labelled: DataFrame, support: float, confidence: float) -> Mined:
    """Token combinations that stand for unwanted pages.

    ``labelled`` has ``url`` and ``unwanted`` (boolean). ``support`` is the
    least share of labelled pages that hold the combination and are unwanted.
    A rule that a shorter one makes superfluous is left out.

    Tokens that only occur together, as those of a site's template, are one
    item: any of them says the same. So the combinations don't multiply with
    the length of URLs, and none of a URL's tokens is passed over.
    """
    rows = stage(labelled.where("unwanted is not null").select(F.monotonically_increasing_id().alias("row"), tokens(F.col("url")).alias("tokens"), "unwanted"))
    total = rows.rows.count()
    support = min(1.0, max(support, LEAST_PAGES / max(1, total)))
    single = rows.rows.select("row", "unwanted", F.explode("tokens").alias("token"))
    # tokens of all pages tell nothing
    seen = (
        single.groupBy("token").agg(F.count("*").alias("n"), F.count_if("unwanted").alias("bad"), F.bit_xor(F.xxhash64("row")).alias("pages"))
        .where((F.col("bad") >= support * total) & (F.col("n") < total))
    )
    items = stage(
        seen.groupBy("n", "pages").agg(F.min("token").alias("item"), F.collect_list("token").alias("tokens"))
        .select("item", F.explode("tokens").alias("token"))
    )
    held = single.join(items.rows, "token").groupBy("row", "unwanted").agg(F.collect_set("item").alias("items"))
    baskets = stage(held.select(F.when(F.col("unwanted"), F.array_append("items", F.lit(UNWANTED))).otherwise(F.col("items")).alias("items")))
    if baskets.rows.isEmpty():
        return Mined(items.rows, labelled.sparkSession.createDataFrame([], "filed string, needs array<string>, confidence double"))
    # pages without an item count too
    enough = min(1.0, support * total / baskets.rows.count())
    usual = rows.rows.agg(F.avg(F.col("unwanted").cast("int"))).first()[0]
    model = FPGrowth(itemsCol="items", minSupport=enough, minConfidence=max(confidence, LEAST_LIFT * usual)).fit(baskets.rows)
    found = stage(model.associationRules.where(F.col("consequent")[0] == UNWANTED).select(F.array_sort("antecedent").alias("needs"), "confidence"))
    filed = found.rows.select(F.col("needs")[0].alias("filed"), "needs", "confidence")
    # a shorter rule fits wherever a longer one does
    shorter = found.rows.select(F.col("needs").alias("fewer"), F.explode("needs").alias("filed")).where(F.col("filed") == F.col("fewer")[0])
    longer = found.rows.select("needs", F.explode("needs").alias("filed"))
    covered = longer.join(shorter, "filed").where((F.size("fewer") < F.size("needs")) & (F.size(F.array_except("fewer", "needs")) == 0)).select("needs")
    rules = stage(filed.join(covered.distinct(), "needs", "left_anti").select("filed", "needs", "confidence"))
    for table in (rows, baskets, found):
        table.discard()
    return Mined(items.rows, rules.rows)


def judge_urls(
    pages: DataFrame, rules: Sequence[UrlRule], labelled: DataFrame, support: float = 0.002, confidence: float = 0.5, url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    The longest fitting rule decides and is named in ``rule``. Other URLs are
    blocked if a mined rule fits them, and allowed otherwise; see
    :func:`mine_rules`. A null URL or one without ``://`` has no host and no
    path. Added columns replace input columns of the same name.
    """
    mined = mine_rules(labelled, support, confidence)
    judged = pages.withColumns({"host": host(F.col(url)), "path": path(F.col(url))}).withColumn("__fit", fitting_rule(F.col("host"), F.col("path"), rules))
    unsure = judged.where("__fit is null").select(F.col(url).alias("__url")).where("__url is not null").distinct()
    own = unsure.withColumn("token", F.explode(tokens(F.col("__url")))).join(mined.items, "token").groupBy("__url").agg(F.collect_set("item").alias("own"))
    blocked = (
        own.withColumn("filed", F.explode("own")).join(mined.rules, "filed")
        .where(F.size(F.array_except("needs", "own")) == 0).select("__url").distinct().withColumn("__hit", F.lit(True))
    )
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return judged.join(blocked, judged[url] == blocked["__url"], "left").select(
        *kept, "host", "path", F.col("__fit.place").alias("rule"),
        F.coalesce("__fit.verdict", F.when(F.col("__hit"), "block"), F.lit("allow")).alias("verdict"),
    )
