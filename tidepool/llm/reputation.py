"""URL filtering by rules, and by the reputation of hosts that no rule covers.

Pages that fit a rule are labelled outcomes: allowed or blocked. A host's share of allowed pages is estimated by shrinking what is
known of its own pages towards its registered domain, the domain's towards its suffix, and the suffix's towards all pages. Each
step takes a beta prior around the wider share, as strong as the beta-binomial spread between its members suggests. A page is
blocked if even the upper bound of its host's share lies below one half.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.layout import saved

#: Deviations that a bound lies above the estimated share, and the share that it must reach.
DEVIATIONS = 2.0
LEAST_SHARE = 0.5
#: Bounds of a prior's strength, in pages.
STRENGTHS = (1.0, 1000.0)
#: A key with more than this part of all rows is looked up by broadcast; there are fewer such keys than its inverse.
HOT_SHARE = 0.001
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for all pages of a host and its subdomains whose path starts as the rule's does."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, in lower-case ASCII, and the path of a URL; both empty if it is null or has no ``://``."""
    part = lambda number: F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)([^?#]*)", number)
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The text of the longest rule that fits, the first in text order among equals; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(sorted(rules, key=lambda x: x.text, reverse=True), key=lambda x: len(x.text)):
        own = (host == rule.host) | F.endswith(host, F.lit("." + rule.host))
        found = F.when(own & F.startswith(path, F.lit(rule.path)), F.lit(rule.text)).otherwise(found)
    return found


def domain_and_suffix(host: Column, suffixes: Sequence[str] = ()) -> tuple[Column, Column]:
    """The registered domain and the suffix it stands under: the last label, or a listed suffix of several labels.

    User names and ports do not count. A numeric address is its own domain, without a suffix.
    """
    name = F.regexp_replace(host, r"^.*@|:[0-9]*$", "")
    suffix = F.substring_index(name, ".", -1)
    domain = F.substring_index(name, ".", -2)
    for known in sorted(suffixes, key=lambda x: x.count(".")):
        own = F.endswith(name, F.lit("." + known))
        suffix = F.when(own, F.lit(known)).otherwise(suffix)
        domain = F.when(own, F.substring_index(name, ".", -known.count(".") - 2)).otherwise(domain)
    numeric = F.regexp_like(name, F.lit(r"^([0-9.]*|\[.*\])$"))
    return F.when(numeric, name).otherwise(domain), F.when(numeric, F.lit("")).otherwise(suffix)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], suffixes: Sequence[str] = ()) -> DataFrame:
    """(page_id, host, path, rule, verdict, allowed_share, upper_bound) of every page.

    Takes page_id and url. The verdict is the fitting rule's, or else that of the host's reputation, which the last two columns
    state. A null url, or one without ``://``, has an empty host and path; such pages form a host of their own. Repeated rows count
    one by one. Where no page fits a rule, every page is allowed.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = split.withColumn("rule", match_rule(F.col("host"), F.col("path"), rules))
    verdicts = {x.text: x.verdict for x in rules}
    allows = F.col("rule").isin([x for x, verdict in verdicts.items() if verdict == "allow"])
    outcome = F.when(F.col("rule").isNotNull(), allows)
    hosts = host_shares(judged.select("host", outcome.alias("good")), suffixes)
    found = look_up(judged, hosts, "host")
    by_rule = F.when(allows, "allow").when(F.col("rule").isNotNull(), "block")
    by_host = F.when(F.col("upper") < LEAST_SHARE, "block").otherwise("allow")
    return found.select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_host).alias("verdict"),
                        F.col("share").alias("allowed_share"), F.col("upper").alias("upper_bound"))


def host_shares(outcomes: DataFrame, suffixes: Sequence[str] = ()) -> DataFrame:
    """(host, members, share, upper): each host's rows, its estimated share of good ones, and that share's upper bound.

    Takes host and good, which is null where a row has no label.
    """
    good = F.col("good").cast("long")
    domain, suffix = domain_and_suffix(F.col("host"), suffixes)
    hosts = saved(outcomes.groupBy("host").agg(F.count("*").alias("members"), F.count("good").alias("n"), F.coalesce(F.sum(good), F.lit(0)).alias("k"))
                  .withColumns({"domain": domain, "suffix": suffix}))
    sums = [F.count("*").alias("members"), F.sum("n").alias("n"), F.sum("k").alias("k")]
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    tops = domains.groupBy("suffix").agg(*sums)
    n, k = tops.agg(F.sum("n"), F.sum("k")).first()
    tops = _shrunk(tops.withColumn("prior", F.lit(((k or 0) + 1) / ((n or 0) + 1))))
    domains = _shrunk(look_up(domains, tops, "suffix", {"share": "prior"}))
    return _shrunk(look_up(hosts, domains, "domain", {"share": "prior"})).select("host", "members", "share", "upper")


def _shrunk(level: DataFrame) -> DataFrame:
    """Adds share and upper: the beta posterior of k good rows out of n, under a prior around each row's prior share."""
    n, k, m = F.col("n"), F.col("k"), F.col("prior")
    pairs = level.where("n > 1").agg(F.sum(k * (k - 1) / (n - 1) - n * m * m), F.sum(n * m * (1 - m))).first()
    # How alike two rows of one member are, beyond the prior share; a beta prior of strength s makes it 1 / (s + 1).
    alike = pairs[0] / pairs[1] if pairs[1] else 0.0
    strength = round(min(max(1 / alike - 1, STRENGTHS[0]), STRENGTHS[1]), 6) if alike > 0 else STRENGTHS[1]
    share = (k + m * strength) / (n + strength)
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (n + strength + 1))
    return level.withColumn("share", share).withColumn("upper", F.col("share") + DEVIATIONS * spread)


def look_up(rows: DataFrame, table: DataFrame, key: str, names: dict[str, str] | None = None) -> DataFrame:
    """Adds the table's share and upper (or what names says, renamed) to the rows of its key; members counts those rows.

    Keys with many rows are found by broadcast, as there can be only few of them; the rest by an ordinary join.
    """
    names = names or {"share": "share", "upper": "upper"}
    total = table.agg(F.sum("members")).first()[0] or 0
    found = table.select(F.col(key).alias("__key"), "members", F.struct(*[F.col(x).alias(y) for x, y in names.items()]).alias("__found"))
    hot = found.where(F.col("members") > HOT_SHARE * total).select(F.col("__key").alias(key), F.col("__found").alias("__hot"))
    rest = found.where(F.col("members") <= HOT_SHARE * total).drop("members")
    # Rows that have found their key are spread, by what is no key.
    spread = F.concat(F.lit("\0"), F.xxhash64(*rows.columns).cast("string"))
    tried = rows.join(F.broadcast(hot), key, "left").withColumn("__key", F.when(F.col("__hot").isNull(), F.col(key)).otherwise(spread))
    both = tried.join(rest, "__key", "left").withColumn("__found", F.coalesce("__hot", "__found"))
    return both.select(*rows.columns, *[F.col(f"__found.{x}").alias(x) for x in names.values()])
