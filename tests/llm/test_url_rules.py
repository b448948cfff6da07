import random

from shopflow.llm.url_rules import RULES_SQL, judge_pages, page_links

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def plain(url):
    """host, path, rule and verdict by string operations."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
        host, rest = "".join(c.lower() if c.isascii() else c for c in rest[:cut]), rest[cut:]
        path = rest[:min([i for i in map(rest.find, "?#") if i >= 0], default=len(rest))]
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_rules_match_plain_search(spark):
    rng = random.Random(1)
    urls = [None, "", "no scheme.net/", "http://", "http://NET", "http://net/", "x://a://b.net/c", "http://notnet/", "http://a.net?x/",
            "http://É.NET/a\nb#c", "http://example.net/en/", "http://example.net/en", "//example.net/de/", "http://a.net:80/"]
    for _ in range(400):
        urls.append(rng.choice(["http://", "HTTPS://", ""]) + rng.choice(["", "www.", "A.b."]) +
                    rng.choice(["example.net", "Example.com", "x.org", "org", "sample.net", "example.com.net"]) +
                    rng.choice(["", "/", "/en/", "/de/1", "/fr/", "/fr"]) + rng.choice(["", "?utm_a=1", "#x", "?q=/de/"]))
    rows = [(i, u, None, "x", 1) for i, u in enumerate(urls)] + [(3, urls[3], "<p>", "x", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, verdict string, host int")
    got = judge_pages(pages, spark.sql(RULES_SQL)).collect()
    assert len(got) == len(rows)
    for r in got:
        host, path, rule, verdict = plain(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule), urls[r.page_id]
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")


def test_decisions_reach_other_addresses(spark):
    def link(to):
        return f"<head><LINK href='{to}' rel=canonical></head>"

    rows = [
        (1, "http://shop.example/a?utm_source=x", link("http://bad.net/a")),   # names a blocked page
        (2, "https://www.shop.example/a", None),                               # looks alike, but no link says so
        (3, "http://bad.net/a", None),
        (4, "http://mirror.example/b", '<meta http-equiv="refresh" content="0; url=//shop.example/a?utm_source=x#top">'),
        (5, "http://other.example/a", None),
        (6, "http://both.example/", link("http://bad.net/c")),
        (7, "http://bad.net/c", link("http://good.org/fr/c")),
        (8, "http://good.org/fr/c", None),
        (9, "http://shop.example/a?id=1", link("/a2")),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in judge_pages(pages, spark.sql(RULES_SQL)).collect()}
    assert got == {1: "block", 2: "allow", 3: "block", 4: "block", 5: "allow", 6: "allow", 7: "block", 8: "allow", 9: "allow"}
    assert ("shop.example/a?id=1", "shop.example/a2") in {tuple(r) for r in page_links(pages).collect()}


def test_verdicts_equal_a_search_of_the_graph(spark):
    rng = random.Random(4)
    urls = [f"http://{rng.choice(['a.example', 'b.example', 'example.com', 'x.net', 'good.org'])}/{rng.choice(['de', 'fr', 'en'])}/{i}"
            for i in range(250)]
    links = [(i, rng.randrange(250)) for i in range(250) if rng.random() < 0.6]
    near = {i: {i} for i in range(250)}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    html = {a: f'<link rel="canonical" href="{urls[b]}">' if a % 2 else f'<meta http-equiv=refresh content="0;url={urls[b]}">' for a, b in links}
    pages = spark.createDataFrame([(i, url, html.get(i)) for i, url in enumerate(urls)], "page_id long, url string, html string")
    for r in judge_pages(pages, spark.sql(RULES_SQL)).collect():
        reached, ahead = set(), [r.page_id]
        while ahead:
            page = ahead.pop()
            if page not in reached:
                reached.add(page)
                ahead += near[page]
        others = {plain(urls[i])[3] for i in reached}
        assert r.verdict == (plain(urls[r.page_id])[3] or ("allow" if "allow" in others or "block" not in others else "block"))


def test_relative_and_encoded_targets(spark):
    page = "https://Shop.example/a/b/c?id=1"
    cases = [("page2.html", "/a/b/page2.html"), ("../x", "/a/x"), ("../../../x/./y", "/x/y"), ("?id=3", "/a/b/c?id=3"), ("/r/../s", "/s"),
             ("?a=1&amp;b=2", "/a/b/c?a=1&b=2"), ("d?a=1&#38;b=&#x20AC;&no;&c", "/a/b/d?a=1&b=€&no;&c"), (".", "/a/b/"), ("..", "/a/"),
             ("go?to=http://bad.net/", "/a/b/go?to=http://bad.net/"), ("//shop.example/q", "/q"), ("HTTP://shop.example/z#f", "/z")]
    rows = [(i, page, f'<link rel="canonical" href="{to}">') for i, (to, _) in enumerate(cases)]
    rows += [(20, page, '<link rel="canonical" href="#top">'), (21, page, '<link rel="canonical" href="mailto:x">'), (22, None, rows[0][2]),
             (23, "http://bare.example", '<meta http-equiv="refresh" content="0; url=k">')]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert sorted(tuple(r) for r in page_links(pages).collect()) == sorted(
        [("shop.example/a/b/c?id=1", "shop.example" + to) for _, to in cases] + [("bare.example", "bare.example/k")])


def test_empty_table(spark):
    assert judge_pages(spark.createDataFrame([], "page_id long, url string, html string"), spark.sql(RULES_SQL)).count() == 0
