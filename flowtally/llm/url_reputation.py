"""Filtering page addresses by rules and, where none fits, by the reputation of their host.

Reputation comes from labelled page outcomes.  Each host's share of good pages is shrunk
towards that of its registered domain, that one's towards its public suffix, and that
one's towards all pages, through beta-binomial priors: a host with few labelled pages
follows its surroundings, a host with many speaks for itself.  How much a prior weighs is
estimated from how far the members of a level differ beyond chance.  A page is blocked when even
the upper posterior bound of its host's share stays below the share that is asked for.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.storage import prepare, stored

# (host/path, verdict): a rule holds for its host and all subdomains.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)

# Second-level names under which country registries register domains.
REGISTRY_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")

PRIOR_PAGES = 10.0  # labelled pages that a prior weighs as much as where there are too few members to tell
LEAST_MEMBERS = 10  # beside the first ones of each group, from which on the weight is estimated
BOUND_DEVIATIONS = 1.645  # one-sided 95 %
LEAST_GOOD_SHARE = 0.5

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Between the first '://' and the next '/', '?' or '#', A-Z in lower case; empty for anything else."""
    host = F.translate(F.regexp_extract(url, _ADDRESS, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit(""))


def path_of(url: Column) -> Column:
    """From the end of the host up to '?' or '#'."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def rule_of(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """(rule, verdict) of the longest rule that fits, else NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):  # the last that is tried first is the longest
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _above(host: Column) -> tuple[Column, Column]:
    """The registered domain and the public suffix of a host, without its port."""
    labels = F.split(F.regexp_replace(host, r":\d*$", ""), r"\.")
    n = F.size(labels)
    deep = (n > 2) & (F.length(F.element_at(labels, -1)) == 2) & F.try_element_at(labels, F.lit(-2)).isin(*REGISTRY_LABELS)
    width = F.when(deep, 2).otherwise(1)
    last = lambda k: F.array_join(F.slice(labels, F.greatest(n - k + 1, F.lit(1)), k), ".")
    return last(width + 1), last(width)


def prior_weight(members: DataFrame, group: str) -> float:
    """How many labelled pages a group's share weighs as much as, for the share of one of its members.

    ``members`` has labelled pages n and good ones k.  By the method of moments for beta-binomial counts: the
    spread of shares within groups is compared with what chance gives and with what it would be if
    members were all good or all bad.  The weight lies between 1 and 1000 pages.
    """
    groups = members.where("n > 0").groupBy(group).agg(
        F.sum("n").alias("n"), F.sum("k").alias("k"), F.sum(F.col("k") ** 2 / F.col("n")).alias("kk"), F.sum(F.col("n") ** 2).alias("nn"),
        (F.count("*") - 1).alias("others"))
    chance = F.col("k") / F.col("n") * (1 - F.col("k") / F.col("n"))
    spread, by_chance, most, others = groups.agg(
        F.sum(F.col("kk") - F.col("k") ** 2 / F.col("n")), F.sum(chance * F.col("others")), F.sum(chance * (F.col("n") - F.col("nn") / F.col("n"))),
        F.sum("others")).first()
    if (others or 0) < LEAST_MEMBERS or most <= by_chance:
        return PRIOR_PAGES
    alike = (spread - by_chance) / (most - by_chance)  # correlation of two pages of one member
    return min(1000.0, max(1.0, 1 / max(alike, 1e-9) - 1))


def reputations(pages: DataFrame) -> DataFrame:
    """(host, labelled, share, upper): posterior mean and upper bound of each host's share of good pages.

    ``pages`` has the columns host and good (1, 0 or NULL where unlabelled).  Every host
    gets a row, with or without labelled pages; without any at all the share is one half.
    """
    hosts = pages.groupBy("host").agg(F.count("good").cast("double").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).cast("double").alias("k"))
    domain, suffix = _above(F.col("host"))
    hosts = stored(hosts.withColumns({"domain": domain, "suffix": suffix}), "hosts")

    def add_up(members: DataFrame, weight: float, *keys: str) -> DataFrame:
        # What lies above is judged by many, not by its largest member: none weighs more than a prior.
        part = F.least(F.lit(1.0), weight / F.greatest("n", F.lit(1.0)))
        return members.groupBy(*keys).agg(*[F.coalesce(F.sum(F.col(c) * part), F.lit(0.0)).alias(c) for c in ("n", "k")])

    shrunk = lambda prior, weight: (F.col("k") + weight * prior) / (F.col("n") + weight)
    of_domain = prior_weight(hosts, "domain")
    by_domain = add_up(hosts, of_domain, "domain", "suffix")
    of_suffix = prior_weight(by_domain, "suffix")
    by_suffix = add_up(by_domain, of_suffix, "suffix")
    of_all = prior_weight(by_suffix.withColumn("all", F.lit(1)), "all")
    overall = add_up(by_suffix, of_all).select(((F.col("k") + 1) / (F.col("n") + 2)).alias("overall"))
    suffixes = by_suffix.join(F.broadcast(overall)).select("suffix", shrunk(F.col("overall"), of_all).alias("suffix_share"))  # one row
    domains = by_domain.join(suffixes, "suffix").select("domain", shrunk(F.col("suffix_share"), of_suffix).alias("domain_share"))
    total = F.col("n") + of_domain
    share = shrunk(F.col("domain_share"), of_domain)
    deviation = F.sqrt(share * (1 - share) / (total + 1))
    return hosts.join(domains, "domain").select(
        "host", F.col("n").cast("long").alias("labelled"), share.alias("share"), F.least(share + BOUND_DEVIATIONS * deviation, F.lit(1.0)).alias("upper"))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, url_col: str = "url", good_col: str | None = None,
          least_share: float = LEAST_GOOD_SHARE) -> DataFrame:
    """``pages`` with host, path, rule and verdict ('allow' or 'block').

    ``good_col`` names a column of labelled outcomes (1 good, 0 bad, NULL unknown); without
    it the pages that a rule judges are the labelled ones.  A rule always wins over
    reputation.  Addresses that are NULL or have no '://' share the empty host.
    """
    judged = pages.withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))})
    judged = judged.withColumn("_found", rule_of(F.col("host"), F.col("path"), rules))
    good = F.col(good_col) if good_col else (F.col("_found.verdict") == "allow").cast("int")
    known = reputations(judged.select("host", good.alias("good")))
    blocked = known.where(F.col("upper") < least_share).select(F.col("host"), F.lit("block").alias("_reputation"))
    return judged.join(blocked, "host", "left").select(
        *[c for c in pages.columns if c not in ("host", "path", "rule", "verdict")], "host", "path", F.col("_found.rule").alias("rule"),
        F.coalesce("_found.verdict", "_reputation", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, fitting rule and verdict."""
    pages = prepare(spark).read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge(pages).drop("url")


PAGE_VERDICTS_RULES_SQL = """
WITH parts AS (
  SELECT page_id,
         coalesce(lower(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 1, 's')), '') AS host,
         coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 2, 's'), '') AS path
  FROM pages
), rules(rule, name, start) AS (
  VALUES ('org/', 'org', '/'), ('example.org/es/', 'example.org', '/es/'), ('example.org/en/1', 'example.org', '/en/1'),
         ('com/fr/', 'com', '/fr/'), ('com/de/', 'com', '/de/')
)
SELECT page_id, host, path, (
    SELECT rule FROM rules
    WHERE (host = name OR ends_with(host, '.' || name)) AND starts_with(path, start)
    ORDER BY length(rule) DESC LIMIT 1) AS rule
FROM parts
"""
