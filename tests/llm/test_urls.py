"""Address rules against a loop over all rules."""

import random

from relaytide.llm.urls import ALLOW, BLOCK, DEFAULT_RULES, UrlRule, filter_urls

ODD = [None, "", "no scheme", "http://", "http://NET/", "https://a.net", "https://a.net?x=/en/", "x://y://z.net/", "http://Example.NET/en/#a",
       "http://example.net/EN/", "http://my-net/", "http://b.org/fr/x?y", "http://example.com/de", "http://example.com/de/\n2",
       "http://free-bets.org/fr/1", "http://x.org/casino/", "http://www.casino-win.org:80/a/b", "http://bets", "http://\u212abets.org/", "http://ÄÖ.com/"]


def split(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if c.isascii() else c for c in host), slash + path


def test_sites_match_a_loop_over_the_rules(spark):
    rng = random.Random(3)
    sites = [UrlRule(f"{h}{p}", rng.choice([ALLOW, BLOCK])) for h in ("net", "a.net", "b.a.net", "com", "a-b.com") for p in ("/", "/en", "/en/", "/En/x")]
    urls = ODD + [f"http://{'.'.join(rng.choices(['a', 'b', 'a-b', 'net', 'com'], k=rng.randint(1, 4)))}"
                  f"{rng.choice(['', '/', '/en', '/en/x', '/En/x1', '/english', '?/en'])}" for _ in range(500)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for rules in (sites, DEFAULT_RULES[:4]):
        found, name = filter_urls(pages, rules)
        for row in found.collect():
            host, path = split(row["url"])
            fits = [r for r in rules for h, p in [r.text.split("/", 1)] if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
            best = max(fits, key=lambda r: (len(r.text), r.text), default=None)
            assert tuple(row[name]) == (host, path, best and best.text, None, best.verdict if best else ALLOW), row["url"]


def test_patterns_decide_where_no_site_rule_fits(spark):
    pages = spark.createDataFrame([(u, 1) for u in ODD], "url string, judged int")
    found, name = filter_urls(pages)
    blocked = {r["url"]: r[name]["pattern"] for r in found.collect() if r[name]["pattern"]}
    assert blocked == {"http://www.casino-win.org:80/a/b": "*^casino^", "http://bets": "*^bets^", "http://\u212abets.org/": "*^bets^"}
    assert found.columns == ["url", "judged", "judged_"]
    anywhere, name = filter_urls(pages, [UrlRule("*et*", BLOCK)])  # no whole word: compared with every address
    assert {r["url"] for r in anywhere.collect() if r[name]["verdict"] == BLOCK} == {u for u in ODD if "et" in split(u)[0]}


def test_no_pages_and_no_rules(spark):
    assert filter_urls(spark.createDataFrame([], "url string"))[0].count() == 0
    found, name = filter_urls(spark.createDataFrame([("http://a.net/",)], "url string"), [])
    assert found.first()[name]["verdict"] == ALLOW
