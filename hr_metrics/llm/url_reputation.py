"""Page filtering by explicit rules and by the learned reputation of hosts.

Labelled pages give each host a count of good and bad outcomes. A host with few labels says
little, so its rate is shrunk towards that of its registered domain, the domain's towards that of
its suffix, and the suffix's towards all labelled pages: at each level the parent's mean is the
beta prior of the child's binomial outcomes. How many pages that prior is worth is learned from the
labels: many where the children of a level resemble their parents, few where they differ. A page is blocked
when even the lower posterior bound of its host's bad rate is above the tolerated rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (host, path start, verdict). A rule holds for its host and all subdomains.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
# Suffixes of two labels under which domains are registered; all others have one label.
LONG_SUFFIXES = [f"{second}.{country}" for country, seconds in {
    "uk": "ac co gov ltd me net nhs org plc sch", "au": "com edu gov id net org", "nz": "ac co geek govt net org school",
    "jp": "ac ad co ed go gr lg ne or", "kr": "ac co go ne or re", "cn": "ac com edu gov net org", "tw": "com edu gov idv net org",
    "hk": "com edu gov idv net org", "sg": "com edu gov net org", "in": "ac co edu gov net org", "za": "ac co gov net org web",
    "br": "com edu gov net org", "ar": "com edu gob net org", "mx": "com edu gob net org", "tr": "com edu gov net org",
    "il": "ac co gov net org", "id": "ac co go or web", "th": "ac co go in or", "ua": "com edu gov net org", "pl": "com edu gov net org",
}.items() for second in seconds.split()]
# What a prior is worth where no name of a level has two labelled pages, and the range of learned values.
PRIOR_PAGES = 10.0
LEAST_PRIOR, MOST_PRIOR = 1.0, 10_000.0
TOLERATED_BAD_RATE = 0.5
BOUND_DEVIATIONS = 1.645


def host_of(url: Column) -> Column:
    """The part between the first :// and the next /, ? or #, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to the next ? or #."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _last_labels(host: Column, more: int) -> Column:
    """The suffix of a host and `more` labels before it; a numeric address is left whole."""
    long = F.substring_index(host, ".", -2).isin(LONG_SUFFIXES)
    return (
        F.when(host.rlike(r"^\d+(\.\d+){3}$"), host)
        .when(long, F.substring_index(host, ".", -2 - more)).otherwise(F.substring_index(host, ".", -1 - more))
    )


def domain_of(host: Column) -> Column:
    """The registered domain: the suffix and one label more."""
    return _last_labels(host, 1)


def suffix_of(host: Column) -> Column:
    """The last label or labels, under which domains are registered."""
    return _last_labels(host, 0)


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """struct(rule, verdict) of the longest rule that fits, null where none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(rule_host + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def prior_strength(children: DataFrame) -> DataFrame:
    """One row, prior_pages: the pages that the beta prior of a level is worth, by the method of
    moments. `children` holds bad, pages and prior, the expected bad rate.

    The squared distance of bad from its expectation is pages * prior * (1 - prior), times
    1 + (pages - 1) * likeness, where likeness = 1 / (prior_pages + 1) is that of two pages of one name.
    """
    spread = F.col("prior") * (1 - F.col("prior"))
    excess = F.sum(F.pow(F.col("bad") - F.col("pages") * F.col("prior"), 2) - F.col("pages") * spread)
    pairs = F.sum(F.col("pages") * (F.col("pages") - 1) * spread)
    likeness = F.greatest(excess / F.when(pairs > 0, pairs), F.lit(1 / (MOST_PRIOR + 1)))
    learned = F.when(pairs > 0, F.greatest(1 / likeness - 1, F.lit(LEAST_PRIOR)))
    return children.agg(F.coalesce(learned, F.lit(PRIOR_PAGES)).alias("prior_pages"))


def host_reputation(outcomes: DataFrame) -> tuple[DataFrame, float]:
    """Posterior bad rates from labelled pages (host, bad 0/1; rows with a null label are
    ignored), and the rate of all of them together.

    The rows hold level ('host', 'domain' or 'suffix'), name, bad_rate and weight, the number of
    pages that the posterior is worth.
    """
    hosts = outcomes.where(F.col("bad").isNotNull()).groupBy("host").agg(
        F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("pages"))
    total = hosts.agg(F.sum("bad"), F.sum("pages")).first()
    overall = ((total[0] or 0) + 1) / ((total[1] or 0) + 2)

    def level(name: str, key: Column) -> DataFrame:
        return hosts.groupBy(key.alias("name")).agg(F.sum("bad").alias("bad"), F.sum("pages").alias("pages")).withColumn(
            "level", F.lit(name))

    def shrink(children: DataFrame, prior: Column) -> DataFrame:
        children = children.withColumn("prior", prior)
        weight = F.col("pages") + F.col("prior_pages")
        return children.crossJoin(F.broadcast(prior_strength(children))).select(
            "level", "name", ((F.col("bad") + F.col("prior_pages") * F.col("prior")) / weight).alias("bad_rate"), weight.alias("weight"))

    def under(children: DataFrame, parents: DataFrame, parent: Column) -> DataFrame:
        prior = parents.select(F.col("name").alias("parent"), F.col("bad_rate").alias("prior"))
        return shrink(children.withColumn("parent", parent).join(prior, "parent"), F.col("prior"))

    suffixes = shrink(level("suffix", suffix_of(F.col("host"))), F.lit(overall))
    domains = under(level("domain", domain_of(F.col("host"))), suffixes, suffix_of(F.col("name")))
    by_host = under(level("host", F.col("host")), domains, domain_of(F.col("name")))
    return by_host.unionByName(domains).unionByName(suffixes), overall


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str, str]] | None = None,
                tolerated: float = TOLERATED_BAD_RATE) -> DataFrame:
    """One row per row of `pages`: page_id, host, path, rule, verdict and bad_rate_bound.

    The longest fitting rule decides; where none fits, the posterior of the closest level with
    labelled pages does. A null url, or one without ://, has an empty host and path. A host of an
    unseen suffix is judged by all labelled pages together; with none at all it is allowed.
    """
    known, overall = host_reputation(outcomes)
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))

    def of(level: str) -> DataFrame:
        return known.where(F.col("level") == level).select(
            F.col("name").alias(f"{level}_name"), F.struct("bad_rate", "weight").alias(level))

    # Distinct hosts are judged first; pages then look their host up.
    hosts = parts.select(F.col("host").alias("judged")).distinct()
    nearest = F.coalesce("host", "domain", "suffix", F.struct(F.lit(overall).alias("bad_rate"), F.lit(PRIOR_PAGES).alias("weight")))
    rate, weight = F.col("nearest.bad_rate"), F.col("nearest.weight")
    bounds = (
        hosts.join(of("host"), F.col("host_name") == F.col("judged"), "left")
        .join(of("domain"), F.col("domain_name") == domain_of(F.col("judged")), "left")
        .join(of("suffix"), F.col("suffix_name") == suffix_of(F.col("judged")), "left")
        .select("judged", nearest.alias("nearest"))
        .select("judged", (rate - BOUND_DEVIATIONS * F.sqrt(rate * (1 - rate) / (weight + 1))).alias("bad_rate_bound"))
    )
    learned = F.when(F.col("bad_rate_bound") > tolerated, "block").otherwise("allow")
    return (
        parts.withColumn("found", longest_rule(F.col("host"), F.col("path"), RULES if rules is None else rules))
        .join(bounds, F.col("host") == F.col("judged"))
        .select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", learned).alias("verdict"), "bad_rate_bound")
    )
