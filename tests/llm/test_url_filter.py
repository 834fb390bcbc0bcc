"""Verdicts on web addresses against a version that follows every link in plain Python. All addresses are made up."""

import random
import re

from linkweave.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls, page_links

RULES = [Rule(ALLOW, "com", "/"), Rule(BLOCK, "bad.com", "/x/"), Rule(BLOCK, "net", "/"), Rule(ALLOW, "good.net", "/")]


def parts(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    return (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")


def rule_of(url):
    host, path = parts(url)
    fits = [r for r in RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.host + r.path), default=None)


def expected_verdicts(urls, links):
    def key(url):
        return (parts(url)[0], re.sub("(?s)^.*?://[^/?#]*|#.*", "", url)) if parts(url)[0] else None

    group = {}
    for pair in links:
        if all(p and key(p) for p in pair):
            merged = set().union(*[group.get(key(p), {key(p)}) for p in pair])
            group |= dict.fromkeys(merged, merged)
    ruled = {key(u): rule_of(u).verdict for pair in links for u in pair if u and key(u) and rule_of(u)}
    out = []
    for url in urls:
        rule = rule_of(url)
        seen = {ruled[k] for k in group.get(url and key(url), ()) if k in ruled}
        out.append(rule.verdict if rule else BLOCK if seen == {BLOCK} else ALLOW)
    return out


def judged(spark, urls, links):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id INT, url STRING, host STRING")
    return judge_urls(pages, spark.createDataFrame(links, "url STRING, target STRING"), RULES).orderBy("page_id").collect()


def test_blocks_follow_links_as_in_plain_python(spark):
    rnd = random.Random(4)
    hosts = ["a.org", "B.org", "c.org", "bad.com", "ok.com", "e.net", "good.net", "sub.good.net"]
    urls = [f"http{rnd.choice(['', 's'])}://{rnd.choice(hosts)}{rnd.choice(['/', '/x/', ''])}{i % 60 or ''}" for i in range(200)]
    urls += [None, "", "no address", "://", "http://", "http://a.org?q=1", "http://a.org?q=1#top", "mailto:x@e.net", *urls[:3]]
    links = [(rnd.choice(urls), rnd.choice(urls)) for _ in range(70)] + [("http://new.org/", "http://e.net/hidden")]
    links += [(f"http://chain.org/{i}", f"http://chain.org/{i + 1}") for i in range(30)] + [("http://chain.org/30", "http://e.net")]
    links += [(f"http://star.org/{i}", "http://e.net/") for i in range(50)]
    urls += ["http://chain.org/0", "http://star.org/7", "https://new.org/#part"]
    rows = judged(spark, urls, links)
    assert [r.verdict for r in rows] == expected_verdicts(urls, links)
    assert [(r.host, r.path) for r in rows] == [parts(u) for u in urls]
    assert [r.rule for r in rows] == [rule_of(u) and rule_of(u).host + rule_of(u).path for u in urls]


def test_an_allowed_address_keeps_its_group_open(spark):
    links = [("http://a.org/", "http://e.net/"), ("http://a.org/", "http://good.net/")]
    assert [r.verdict for r in judged(spark, ["http://a.org/", "http://e.net/"], links)] == [ALLOW, BLOCK]


def test_no_pages_and_no_links(spark):
    assert judged(spark, [], []) == []
    assert [r.verdict for r in judged(spark, ["http://a.org/", None], [])] == [ALLOW, ALLOW]


def test_links_in_pages(spark):
    html = {
        "http://a.org/x/y?q": '<LINK href="/z?a=1&amp;b=2" rel="canonical">',
        "http://a.org/x/z": "<link rel=canonical href='other'>",
        "http://a.org": '<link rel="stylesheet" href="s.css"><link rel="canonical" href="//b.org/">',
        "https://c.org/": '<meta http-equiv="refresh" content="0; url=https://d.org/">',
        "https://none.org/": "<p>text</p>",
        "no address": '<link rel="canonical" href="/z">',
        "http://null.org/": None,
    }
    found = page_links(spark.createDataFrame(list(html.items()), "url STRING, html STRING")).collect()
    assert {tuple(r) for r in found} == {
        ("http://a.org/x/y?q", "http://a.org/z?a=1&b=2"),
        ("http://a.org/x/z", "http://a.org/x/other"),
        ("http://a.org", "http://b.org/"),
        ("https://c.org/", "https://d.org/"),
    }
