"""Operations over web pages, on small tables that each test makes up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from farelane.llm import main_text, url_filter, web_archive
from farelane.llm.work_tables import new_path

SCHEMA = "page_id long, url string, html string"


def test_longest_rule_decides(spark):
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"), ("bad.io", "block")]
    urls = {
        "http://Example.NET/en/1?x=/de/": ("example.net/en/", "allow"),
        "https://a.example.net/de": ("net/", "block"),
        "https://notexample.com/de/1": (None, "allow"),
        "https://x.example.com/de/1#a": ("example.com/de/", "block"),
        "https://x.bad.io?q=1": ("bad.io", "block"),
        "example.net/en/": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.judge_urls(rows, "url", ["page_id"], rules).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in found] == list(urls.values())
    assert (found[0].host, found[0].path, found[4].path, found[5].host) == ("example.net", "/en/1", "", "")
    assert url_filter.judge_urls(rows.limit(0), "url", ["page_id"], rules).count() == 0


def test_colliding_digests_are_told_apart(monkeypatch, tmp_path):
    monkeypatch.setattr(url_filter, "_digest", lambda text: 7)
    file = tmp_path / "rules"
    file.write_bytes(b"".join(url_filter.build_rule_indexes([("a.com/", "block"), ("b.com/", "allow")])))
    index = url_filter.RuleIndex(str(file))
    assert index.judge(["a.com", "b.com", "c.com"], ["/", "/", "/"]) == [("a.com/", "block"), ("b.com/", "allow"), (None, None)]


@pytest.mark.parametrize("most_bytes", [1, 200, 1 << 30])
def test_rules_in_any_number_of_files_equal_a_plain_search(spark, most_bytes):
    # Made up for the test; "b.io/" and "io/ab" have the same length.
    luck = random.Random(5)
    hosts = [".".join(luck.choices(["a", "b", "io", ""], k=luck.randint(1, 4))) for _ in range(60)]
    paths = ["", "/", *("/" + "".join(luck.choices("ab/", k=luck.randint(1, 4))) for _ in range(20))]
    rules = {luck.choice(hosts) + luck.choice(paths): luck.choice(["allow", "block"]) for _ in range(40)}
    rules |= {"b.io/": "block", "io/ab": "allow"}
    urls = [f"http://{luck.choice(hosts)}{luck.choice(paths)}{luck.choice(['', '?a/b', '#/a'])}" for _ in range(400)]
    urls += ["http://b.io/ab", "x", None, "http://" + "a." * 20_000 + "b.io/"]

    def longest(url):
        if not url or "://" not in url:
            return None
        host, slash, path = re.split("[?#]", url.split("://", 1)[1])[0].partition("/")
        fits = [
            rule for rule in rules
            if host and f".{host}".endswith("." + rule.partition("/")[0]) and (slash + path).startswith("".join(rule.partition("/")[1:]))
        ]
        return max(fits, key=lambda rule: (len(rule), rule.index("/") if "/" in rule else len(rule)), default=None)

    rows = spark.createDataFrame([(k, u, "own") for k, u in enumerate(urls)], "n long, url string, host string")
    judged = url_filter.judge_urls(rows, "url", ["n", "host"], rules.items(), most_bytes=most_bytes)
    assert judged.columns == ["n", "host", "_host", "path", "rule", "verdict"]
    expected = [longest(u) for u in urls]
    assert [(r.host, r.rule, r.verdict) for r in judged.orderBy("n").collect()] == [("own", e, rules.get(e, "allow")) for e in expected]


#: Made up for the test.
PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><ul><li><a>Home</a></li></ul></nav>
<div class="ad">Buy this now</div><article><h1>A title</h1><p>Some wo<b>rd</b>s &amp;
 more   words of a text.<aside>Beside the text</aside><br>Last words of it.</p></article>
<div id="comments"><p>Nice</p></div><footer>(c) us</footer></body></html>"""


def test_main_text(spark):
    pages = [PAGE, PAGE.replace("article", "section"), None, "", "<p", "<nav><a>Home</a></nav>", "Plain words only"]
    rows = spark.createDataFrame([(k, "u", p) for k, p in enumerate(pages)], SCHEMA)
    found = main_text.extract_pages(rows, main_text.learn_weights(rows), ["page_id"]).orderBy("page_id").collect()
    text = "A title Some words & more words of a text. Last words of it."
    assert [r.text for r in found] == [text, text, "", "", "", "", "Plain words only"]


def test_lists_and_blocks_in_an_article_stay(spark):
    # Made up for the test: lists and plain blocks stand mostly outside of articles.
    body = "<p>Take these:</p><ul><li>Eggs</li><li>Flour and milk</li></ul><div>Mix it all well</div><p>Bake it.</p>"
    menu = "<nav><ul>" + "<li>Some menu entry</li>" * 20 + "</ul></nav><div>" + "Terms of this site " * 20 + "</div>"
    pages = [f'<body>{menu}<article class="post">{body}</article>{menu}</body>', *[f"<body>{menu}<article><p>Words of a text</p></article></body>"] * 5]
    rows = spark.createDataFrame([(k, "u", p) for k, p in enumerate(pages)], SCHEMA)
    found = main_text.extract_pages(rows, main_text.learn_weights(rows), ["page_id"]).orderBy("page_id").collect()
    assert found[0].text == "Take these: Eggs Flour and milk Mix it all well Bake it."


def test_long_boxes_do_not_split_an_article():
    # Made up for the test.
    box = "<aside><ul>" + "<li>Beside the text</li>" * 200 + "</ul></aside>"
    page = f"<nav>Home</nav><article><p>A short lead.</p>{box}<p>{'The body. ' * 30}</p>{box}<ul><li>The</li><li>end</li></ul></article><footer>Us</footer>"
    assert main_text.main_text(page, main_text.Weights()) == "A short lead. " + "The body. " * 30 + "The end"


def test_the_region_is_the_best_of_all():
    # Made up for the test; the weights add up exactly.
    weights = main_text.Weights({"div": 0.5, "section": -0.25, "td": 0.25}, {"p": -1.5, "div": -1.0, "section": -2.0, "b": -0.25})
    luck = random.Random(3)
    for _ in range(200):
        parts = ["one", "two words", "now three words", " ", "<p>", "</p>", "<div>", "</div>", "<section>", "</section>", "<b>x</b>"]
        page = "".join(luck.choices(parts, k=luck.randint(0, 25)))
        pieces = list(main_text.parse(page))
        scores = [weights.of_tag(p.tag, p.around) if p.tag else len(p.text.split()) * weights.of_word(p.around) for p in pieces]
        # Of equally good regions the first to end, and of those the shortest.
        regions = [(sum(scores[i:j]), -j, i) for i in range(len(pieces)) for j in range(i + 1, len(pieces) + 1)]
        best, end, start = max(regions, default=(0, 0, 0))
        region = pieces[start:-end] if best > 0 else []
        text = "".join(p.text if not p.tag else "" if p.tag in main_text.INLINE else " " for p in region)
        assert main_text.main_text(page, weights) == " ".join(text.split())


def article(body: str) -> str:
    return main_text.main_text(f"<body><nav>Home</nav><article>{body}</article></body>", main_text.Weights())


def test_names_mark_elements_of_every_kind():
    # Made up for the test.
    assert article('<p>One</p><p class="ad">Buy<p>Two</p><p class="ad big">Buy <b>it</b></p>Three') == "One Two Three"
    assert article('<ul><li>One<li class="comment">Nice<li>Two</ul><ul id=comments><li>Me <ul><li>too</li></ul> yes</li></ul>') == "One Two"
    assert article('One <span class="share">Share <span>this</span> now</span>two <td class="promo">x<td>three') == "One two three"
    assert article('<div class="comment-list">Nice</div><div class="share-price">Up by 3</div><h2 class="related works">No</h2>') == "Up by 3"
    assert article('<p class="notice">Old<div>New</div>') == "New"
    assert article('One<br class="ad">two<img class="banner">three') == "One twothree"


def test_deeply_nested_pages_take_time_in_proportion():
    import time

    def seconds(n: int) -> float:
        page = "<div><i class='x'>" * n + "Deep words" + "</div>" * n
        start = time.perf_counter()
        assert main_text.main_text(page, main_text.Weights({"p": 0.5})) == "Deep words"
        return time.perf_counter() - start

    assert seconds(20_000) < 20 * max(seconds(2_000), 0.02)


def test_archive_round_trip(spark):
    long, record = "long page " * 20, "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 4
    pages = [
        (1, "http://b.org/x", long), (2, "http://a.org/", long), (3, None, None), (4, "http://a.org/", "short"),
        (5, "http://a.org/\n", "short"), (6, "http://c.org", record), (7, "", "é\n\r\n\r\n"),
    ]
    archive = web_archive.write_archive(spark.createDataFrame(pages, SCHEMA).repartition(3), new_path(spark, "archive"))
    records = web_archive.read_archive(spark, archive)
    index = new_path(spark, "index")
    web_archive.write_index(records, index)
    found = {r.page_id: r for r in web_archive.read_captures(spark.read.parquet(index)).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (found[page_id].record_type, found[page_id].refers_to) == (("revisit", 1) if page_id == 2 else ("response", None))
    captures = web_archive.find_captures(spark, index, "https://A.org/").collect()
    assert sorted(r.page_id for r in captures) == [2, 4]
    short = next(r for r in captures if r.page_id == 4)
    whole = web_archive.read_record(spark, short.file, short.offset, short.length)
    assert whole.startswith(b"WARC/1.1") and whole.endswith(b"short\r\n\r\n")
