import re

from sparecast.llm.url_filter import ALLOW, BLOCK, HostRule, PatternRule, judge_urls
from sparecast.llm.url_rules import category_rules

RULES = [HostRule(ALLOW, "com"), HostRule(BLOCK, "a.com", "/en/"), HostRule(ALLOW, "www.a.com", "/en"), PatternRule(BLOCK, "^casino^"), PatternRule(BLOCK, "track*er")]
URLS = [
    "HTTP://A.COM/en/x", "http://www.a.com/english", "https://xa.com/en/", "http://b.org?u=a.com/en/", "x", None, "", "http://casino-x.org/", "http://mycasino.org/",
    "://a.com/en/", "http://a.com", "http://a.com/EN/", "http://b.org/TRACKING-er", "http://b.org/a\nb?c", "http://a.com/en/x", "http://casino.a.com/en/",
]


def expected(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    if not found:
        return "", "", None, ALLOW
    host, path = found[1].lower(), found[2]
    fits = [r for r in RULES[:3] if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    if fits:
        rule = max(fits, key=lambda r: len(r.name))
        return host, path, rule.name, rule.verdict
    blocked = re.search(r"(?i)(?<![a-z0-9])casino(?![a-z0-9])|track.*er", url.split("://", 1)[1])
    return host, path, None, BLOCK if blocked else ALLOW


def test_verdicts_equal_brute_force(spark):
    urls = spark.createDataFrame([(u, "w", "r") for u in [*URLS, URLS[0]]], "url string, word string, rest string")
    rows = judge_urls(urls, RULES).collect()
    assert len(rows) == len(URLS) + 1
    assert {r.doc.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == {u: expected(u) for u in URLS}
    assert judge_urls(urls.limit(0), RULES).count() == 0
    assert {r.verdict for r in judge_urls(urls, []).collect()} == {ALLOW}


def test_categories_block_hosts_and_pages(spark):
    """Made-up addresses, with words of each category where they tell and where they don't."""
    verdicts = {
        "https://shop.test/online-poker/1": BLOCK,
        "https://viagra.test/": BLOCK,
        "https://free.test/?q=XXX": BLOCK,
        "https://m.ads-track.test/news": BLOCK,
        "http://TRACKER.test": BLOCK,
        "http://spam-farm.test/a": BLOCK,
        "https://paper.test/classified/ads/used-banner": ALLOW,
        "https://paper.test/?from=ads.test/": ALLOW,
        "https://athletics.test/track": ALLOW,
        "https://alphabet.test/essex/adsorption": ALLOW,
    }
    urls = spark.createDataFrame([(url,) for url in verdicts], "url string")
    assert {r.doc.url: r.verdict for r in judge_urls(urls, category_rules()).collect()} == verdicts
