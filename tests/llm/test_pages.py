"""URL rules and main texts on small rows made up for the test."""

import itertools
import random

from wavelens.llm import url_filter
from wavelens.llm.main_text import BlockReader, extracted, main_text, page_texts, source_side
from wavelens.llm.url_filter import DigestArray, page_verdicts, url_verdicts, write_digests


def test_longest_fitting_rule_decides(spark):
    rules = [*url_filter.RULES, ("block", "a.b.net"), ("allow", "b.net/x"), ("allow", "a.b.net")]
    urls = ["http://EXAMPLE.org/es/1", "https://m.example.org/en/12?x", "https://example.org/en/2", "x://org/",
            "http://org", "http://notexample.org/es/", "http://a.com/fr/#x", "http://b.com/de/", "http://b.com/",
            "http://q.a.b.net?y", "http://c.b.net/xy", None, "", "no scheme", "http://", "a://b.com/://c.org/",
            "http://é.com/fr/\n"]

    def expected(url):
        if not url or "://" not in url:
            return "", "", None, "allow"
        rest = url.split("://", 1)[1]
        host = next((rest[:i] for i, c in enumerate(rest) if c in "/?#"), rest)
        path = next((rest[len(host):i] for i, c in enumerate(rest) if c in "?#"), rest[len(host):])
        host = host.replace("EXAMPLE", "example")
        fits = []
        for verdict, rule in rules:
            h, slash, p = rule.partition("/")
            if f".{host}".endswith(f".{h}") and path.startswith(slash + p):
                fits.append((len(rule), verdict == "block", rule, verdict))
        return host, path, *(max(fits)[2:] if fits else (None, "allow"))

    docs = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    for r in url_verdicts(docs, rules).collect():
        assert (r.host, r.path, r.rule, r.verdict) == expected(r.url), r.url
    assert url_verdicts(docs, []).where("verdict != 'allow'").count() == 0
    assert url_verdicts(docs.limit(0), rules).count() == 0


def test_equal_digests_are_told_apart_by_their_text(tmp_path, monkeypatch):
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda x: len(x))
    path, _ = write_digests([("allow", "ab/"), ("block", "cd/"), ("block", "e/")], str(tmp_path))
    found = DigestArray(path)
    assert [found.entries["size"][i] if i >= 0 else None for i in found.find(["cd/", "xx/", "e/", "ab/"])] == [3, None, 2, 3]
    assert [bool(found.entries["block"][i]) for i in found.find(["cd/", "ab/"])] == [True, False]


PARAGRAPH = "This sentence of the story is long enough to be told apart from a menu."
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="with-sidebar">
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">News</a></li></ul></nav>
<div class="cookie-notice"><p>{PARAGRAPH} Cookies!</p></div>
<article><h1>A &amp; B</h1><p><b>One<br>two &eacute;<p>{PARAGRAPH}</p><div class="ad">Buy it now, it is a good offer.</div>
<p>Ti.</p><script>var t = "</p>";</script><form>Your mail <input></form>
<section class="comments"><p>{PARAGRAPH} I agree.</p></section></article>
<aside><p>{PARAGRAPH}</p></aside><footer>&copy; me</footer></body></html>"""


def test_article_is_kept_and_boilerplate_dropped(spark, tmp_path):
    assert main_text(PAGE) == f"A & B One two é {PARAGRAPH} Ti."
    plain = f"<div><a href=x>Home</a> <a href=y>News</a></div><div><p>{PARAGRAPH}</p><p>Short.</p><p>{PARAGRAPH}</p></div>"
    assert main_text(plain) == f"{PARAGRAPH} Short. {PARAGRAPH}"
    odd = [None, "", "<", "<p", "<article>a &am", "<nav>" * 3000 + "x", "<p>x" * 3000, "&#0;&#x110000;", "<!-- <p>a"]
    docs = spark.createDataFrame([(i, "u", h, "x") for i, h in enumerate([*odd, PAGE])],
                                 "page_id int, url string, html string, text string")
    docs.write.parquet(f"{tmp_path}/pages.parquet")
    rows = {r.page_id: r for r in page_texts(spark, str(tmp_path)).collect()}
    assert len(rows) == 10 and all(r.n_chars == len(r.text) for r in rows.values())
    assert (rows[0].text, rows[4].text, rows[5].text, rows[9].text) == ("", "a &am", "", main_text(PAGE))
    assert docs.limit(0).select(extracted(docs.html)).count() == 0
    assert {r.rule for r in page_verdicts(spark, str(tmp_path)).collect()} == {None}


def test_a_word_in_a_name_does_not_empty_the_page():
    story = f"<h1>Title</h1><p>{PARAGRAPH}</p>" + f"<p>{PARAGRAPH} {PARAGRAPH}</p>" * 2
    text = f"Title {PARAGRAPH}" + f" {PARAGRAPH} {PARAGRAPH}" * 2
    menu = "<div class=sidebar><a href=x>Home</a></div>"
    assert main_text(f"<div class='content-sidebar-wrap'>{menu}<main><article>{story}</article></main></div>") == text
    assert main_text(f"<div class='content-sidebar-wrap'>{menu}<article>{story}</article></div>") == text
    assert main_text(f"<form id=aspnetForm>{menu}<div>{story}</div></form>") == text
    comments = f"<div class=comments><article class=comment>{story}</article></div>"
    assert main_text(f"<article>{story}{comments}</article>{comments}") == text
    sections = f"<h2 id='related-work'>Related work</h2><section id='discussion'><p>{PARAGRAPH}</p></section>"
    assert main_text(f"<article>{story}{sections}</article>") == f"{text} Related work {PARAGRAPH}"


def test_long_menus_without_end_tags_are_closed():
    article = f"<article><p>{PARAGRAPH}</p></article>"
    for items in ("<dl>" + "<dt>a<dd>b" * 300 + "</dl>", "<table>" + "<tr><td>a<td>b" * 300 + "</table>",
                  "<div>a" * 300, "<ul>" + "<li><div>a" * 300):
        assert main_text(f"<nav>{items}</nav>{article}") == PARAGRAPH
    reader = BlockReader()
    reader.read("<dl>" + "<dt>a<dd><p>b" * 9 + "<dd><table>" + "<tr><td>a<td><table><tr><td>b</table>" * 9)
    assert [tag for tag, *_ in reader.open] == ["", "dl", "dd", "table", "tr", "td"]


def test_cut_is_minimal():
    rng = random.Random(6)
    for _ in range(200):
        n = rng.randint(1, 7)
        costs = [(rng.randint(0, 9), rng.randint(0, 9)) for _ in range(n)]
        edges = [(a, b, rng.randint(1, 5)) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def cost(side):
            return (sum(b if s else a for s, (a, b) in zip(side, costs))
                    + sum(c for a, b, c in edges if side[a] != side[b]))

        assert cost(source_side(costs, edges)) == min(map(cost, itertools.product([False, True], repeat=n)))


def test_broken_markup_takes_no_text_and_no_time():
    # Made up for the test.
    article = "<article><p>A paragraph of ten words or more is what makes an article.</p>{}<p>It ends here.</p></article>"
    expected = "A paragraph of ten words or more is what makes an article. It ends here."
    for broken in ("<![ >", "<![1]>", "<![foo[>", "<![if !IE]><![endif]-->", "<![CDATA[ x ]]>", "<!x>"):
        assert main_text(article.format(broken)) == expected, broken
    for tail in ("<a ", "<!--", "<![", "</", "<a b=\"", "&"):
        main_text(article.format("") + tail * 100_000)
