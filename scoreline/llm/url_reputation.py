"""URL filtering by rules and by the reputation of hosts.

A host's rate of bad pages is estimated with beta-binomial priors: the rate of its
suffix is shrunk to the overall rate, that of its registered domain to the suffix's,
and its own to the domain's. How strongly each level binds the next is estimated from
the data. A host is blocked when the lower bound of its rate is above a threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.session import new_run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEVELS = ("suffix", "domain", "host")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of a URL; both are empty for null
    and for text without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path``) that covers the host or a parent of it
    and begins the path, else null."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        covers = (host == name) | host.endswith("." + name)
        found.append(F.when(covers & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def level_key(host: Column, level: str) -> Column:
    """The host itself, its registered domain (last two labels) or suffix (last label)."""
    return host if level == "host" else F.substring_index(host, ".", -2 if level == "domain" else -1)


def prior_strength(groups: DataFrame) -> float:
    """Pages that the prior of a level counts for: the moment estimate over
    ``groups`` of ``n`` pages with ``bad`` bad ones, kept between 1 and 1000."""
    total = groups.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.count("*").alias("groups"),
                       F.sum(F.col("n") * F.col("n")).alias("squares"),
                       F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("between")).first()
    if not total["n"]:
        return 1.0
    mean = total["bad"] / total["n"]
    noise = mean * (1 - mean)
    free = total["groups"] - 1
    room = noise * (total["n"] - total["squares"] / total["n"] - free)
    spread = total["between"] - total["n"] * mean * mean - noise * free
    return min(1000.0, max(1.0, room / spread - 1)) if spread > 0 and room > 0 else 1000.0


def host_reputation(outcomes: DataFrame, host_col: str = "host", bad_col: str = "bad", z: float = 1.645) -> DataFrame:
    """Per host: ``pages`` judged, posterior ``rate`` of bad ones and its ``lower`` bound.

    ``outcomes`` has a row per page; ``bad_col`` is true, false or null (not judged,
    not counted). Null hosts count as the empty host. Its counts per host are written
    to the working folder and read for each level.
    """
    spark = outcomes.sparkSession
    folder = new_run_dir(spark, "host-counts")
    (outcomes.select(F.coalesce(outcomes[host_col], F.lit("")).alias("host"), outcomes[bad_col].cast("int").alias("b"))
     .groupBy("host").agg(F.count("b").alias("n"), F.coalesce(F.sum("b"), F.lit(0)).alias("bad")).write.parquet(folder))
    hosts = spark.read.parquet(folder)
    total = hosts.agg(F.sum("bad") / F.sum("n")).first()[0]
    levels = hosts.withColumn("prior", F.lit(0.5 if total is None else total))
    for level in LEVELS:
        counts = hosts.groupBy(level_key(F.col("host"), level).alias(level)).agg(
            F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        strength = prior_strength(counts.filter("n > 0"))
        shown = counts.select(level, F.col("n").alias("_n"), F.col("bad").alias("_bad"))
        levels = levels.withColumn("_key", level_key(F.col("host"), level))
        levels = levels.join(shown.withColumnRenamed(level, "_key"), "_key", "left").select(
            "host", "n", "bad", ((F.col("_bad") + strength * F.col("prior")) / (F.col("_n") + strength)).alias("prior"),
            (F.col("_n") + strength).alias("weight"))
    deviation = F.sqrt(F.col("prior") * (1 - F.col("prior")) / (F.col("weight") + 1))
    return levels.select("host", F.col("n").alias("pages"), F.col("prior").alias("rate"),
                         F.greatest(F.lit(0.0), F.col("prior") - z * deviation).alias("lower"))


def judge_urls(pages: DataFrame, rules: dict[str, str], threshold: float = 0.5, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule`` and ``verdict`` (block or allow) of every page.

    ``rules`` maps ``host/path`` to a verdict. Pages that a rule blocks count as bad
    pages of their host, all others as good ones, and hosts whose bound is above
    ``threshold`` are blocked where no rule says otherwise. Rows keep their number:
    repeated and null ids and null urls are judged like any others.
    """
    host, path = host_and_path(pages[url_col])
    parts = pages.select(pages[id_col], host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    stated = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    known = host_reputation(ruled.select("host", F.coalesce(stated == "block", F.lit(False)).alias("bad")))
    blocked = known.filter(F.col("lower") > threshold).select("host", F.lit("block").alias("_by_host"))
    return ruled.join(blocked, "host", "left").select(
        id_col, "host", "path", "rule", F.coalesce(stated, F.col("_by_host"), F.lit("allow")).alias("verdict"))
