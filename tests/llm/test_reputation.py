"""URL verdicts against plain rules and plain arithmetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from tidepool.llm import reputation
from tidepool.llm.reputation import Rule

RULES = [Rule("org", "/", "allow"), Rule("bad.org", "/es/", "block"), Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block")]
SCHEMA = "page_id long, url string, host string"


def plain_split(url: str | None) -> tuple[str, str]:
    if "://" not in (url or ""):
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host), re.split("[?#]", rest[len(host):])[0]


def plain_rule(host: str, path: str) -> Rule | None:
    fits = [x for x in RULES if (host == x.host or host.endswith("." + x.host)) and path.startswith(x.path)]
    return max(fits, key=lambda x: len(x.text), default=None)


def plain_bounds(pages: dict[str, list[bool | None]]) -> dict[str, float]:
    """Upper bounds by host, for hosts of at least two labels, level by level."""
    up = {host: [host, ".".join(host.split(".")[-2:]), host.split(".")[-1]] for host in pages}
    known = [x for own in pages.values() for x in own if x is not None]
    share = {"": (sum(known) + 1) / (len(known) + 1)}
    parent, upper = {}, {}
    for level in (2, 1, 0):
        counts = defaultdict(lambda: [0, 0])
        for host, own in pages.items():
            name = up[host][level]
            parent[level, name] = (level + 1, up[host][level + 1]) if level < 2 else ""
            counts[level, name][0] += sum(x is not None for x in own)
            counts[level, name][1] += sum(x is True for x in own)
        top = sum(k * (k - 1) / (n - 1) - n * share[parent[x]] ** 2 for x, (n, k) in counts.items() if n > 1)
        bottom = sum(n * share[parent[x]] * (1 - share[parent[x]]) for x, (n, k) in counts.items() if n > 1)
        strength = min(max(bottom / top - 1, 1), 1000) if top > 0 and bottom else 1000
        for x, (n, k) in counts.items():
            share[x] = s = (k + share[parent[x]] * strength) / (n + strength)
            upper[x[1]] = s + 2 * (s * (1 - s) / (n + strength + 1)) ** 0.5
    return {host: upper[host] for host in pages}


def made_up_urls() -> list[str | None]:
    """Invented URLs: hosts that are mostly allowed, mostly blocked or unlabelled, one busy host, and malformed ones."""
    draw = random.Random(1)
    urls = []
    for i in range(120):
        sections = draw.choice((["fr"], ["de"], ["fr", "de", "en"], ["en"]))
        host = f"h{i}.{draw.choice(('good', 'poor', 'bad'))}.{draw.choice(('com', 'org', 'net'))}"
        urls += [f"https://{host}/{draw.choice(sections)}/{n}?q=/de/#x" for n in range(draw.randint(1, 12))]
    return urls + [f"http://busy.poor.com/de/{n}" for n in range(400)] + ["http://busy.poor.com/en/1"]


def test_equals_plain_rules_and_plain_shrinking(spark):
    urls = made_up_urls()
    found = reputation.judge_urls(spark.createDataFrame([(i, x, "clash") for i, x in enumerate(urls)], SCHEMA), RULES).collect()
    pages, expected = defaultdict(list), {}
    for i, url in enumerate(urls):
        host, path = plain_split(url)
        rule = plain_rule(host, path)
        pages[host].append(None if rule is None else rule.verdict == "allow")
        expected[i] = (host, path, rule and rule.text, rule and rule.verdict)
    bounds = plain_bounds(pages)
    assert len(found) == len(urls)
    verdicts = set()
    for row in found:
        host, path, rule, verdict = expected[row.page_id]
        assert row.upper_bound == pytest.approx(bounds[host], abs=1e-5)
        verdict = verdict or ("block" if row.upper_bound < 0.5 else "allow")
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)
        verdicts.add((rule is None, verdict))
    assert len(verdicts) == 4  # both verdicts, by rule and by reputation
    assert next(x.verdict for x in found if x.path == "/en/1" and x.host == "busy.poor.com") == "block"


def test_malformed_urls_and_empty_tables(spark):
    odd = [None, "", "no-scheme.org/", "://", "x://ORG", "x://É.ORG/a://b", "x://a.org:80?/", "x://bad.org/es/1", "x://[::1]/", "x://10.0.0.1/\n?"]
    pages = spark.createDataFrame([(i, x, None) for i, x in enumerate(odd)] + [(1, "", None)], SCHEMA)
    found = reputation.judge_urls(pages, RULES).collect()
    assert len(found) == 11
    for row in found:
        host, path = plain_split(odd[row.page_id])
        rule = plain_rule(host, path)
        assert (row.host, row.path, row.rule) == (host, path, rule and rule.text)
    assert reputation.judge_urls(pages.limit(0), RULES).count() == 0
    assert {x.verdict for x in reputation.judge_urls(pages, []).collect()} == {"allow"}


def test_suffixes_of_several_labels(spark):
    hosts = spark.createDataFrame([("a.b.co.uk",), ("u@b.com:80",), ("10.0.0.1",), ("com",), ("",)], "host string")
    from pyspark.sql import functions as F
    found = hosts.select(*[c.alias(n) for c, n in zip(reputation.domain_and_suffix(F.col("host"), ["co.uk"]), "ds", strict=True)]).collect()
    assert [tuple(x) for x in found] == [("b.co.uk", "co.uk"), ("b.com", "com"), ("10.0.0.1", ""), ("com", "com"), ("", "")]
