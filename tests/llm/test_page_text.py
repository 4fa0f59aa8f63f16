"""Main texts of small pages, and the branches that a site repeats."""

import html
import random
import re
import time
from collections import Counter, defaultdict
from math import log

import pytest

from dimweave.llm.page_text import blocks, branch_importance, extract_text, main_text, page_texts
from tests.conftest import data_dir

SCHEMA = "page_id bigint, url string, html string"


def text_of(page):
    return main_text(page, frozenset())


def test_blocks():
    page = """<html><head><title>no</title><style>p{}</style></head><body><header>Site</header><nav><ul><li>Menu</nav>
    <div class='cookie-notice'>We use</div><article><header><h1>A &amp;amp; B</h1></header><p><b>One<br>two  three<p>a < b &lt;i&gt;
    <a title="x > y" href=z>link</a>s<script>var t = "</p>";</script><!-- <p>not this</p> --><aside>more</aside>
    <ul><li>x<li>y</ul><div id=comments><p>I agree</p></div></article><footer>end</footer></body>"""
    assert text_of(page) == "A &amp; B\n\nOne two three\n\na < b <i> links\n\nx\n\ny"
    assert text_of("plain") == "plain"
    assert text_of("<div>a</div>b<!-- open <p>c") == "a\n\nb"
    assert text_of("") == text_of("<script>x") == text_of("<article></article>") == ""
    assert len(list(blocks("<div>x" * 3000))) == 3000


def test_deeply_nested_pages(spark):
    page = "".join(f"<div>part {i}</p></b>" for i in range(50_000))
    start = time.monotonic()
    found = extract_text(spark.createDataFrame([(1, "http://one.example/", page)], SCHEMA)).first()
    assert found.text == "\n\n".join(f"part {i}" for i in range(50_000))
    assert time.monotonic() - start < 30  # it would take many minutes if each block looked at all elements around it


def test_menus_of_links():
    menu = "".join(f"<li><a href=/{i}>Topic {i}</a>" for i in range(40))
    story = "<div class=story><p>A short text with <a href=/x>one link</a>.</div>"
    assert text_of(f"<div id=page><div class=topics><ul>{menu}</ul></div>{story}</div>") == "A short text with one link."
    cards = "".join(f"<a href=/{i}><div>Topic {i}</div></a>" for i in range(5))
    assert text_of(f"<div class=cards>{cards}</div>{story}") == "A short text with one link."
    assert text_of("<div><a href=1>One</a><p><a href=2>Two</a><p><a href=3>Three</a></div>") == "One\n\nTwo\n\nThree"
    assert text_of("<div><p><a href=1>Open <p>text <p>goes <p>on</div>") == "Open\n\ntext\n\ngoes\n\non"


def test_names_are_no_verdict():
    text = "<p>The first part of a long text.<p>The second part of it."
    whole = "The first part of a long text.\n\nThe second part of it."
    for around in ("<form>{}</form>", "<div class='elementor-widget-container'>{}</div>", "<div id=page class='comments-open'>{}</div>"):
        rest = "<div class=skip>Skip</div>" + around
        assert text_of(around.format(text)) == whole
        assert text_of(rest.format(f"<article>{text}</article>")) == whole
        assert text_of(f"<article>{around.format(text)}</article><div class=sidebar>News</div>") == whole
    # names still tell what is beside the text, even where that is longer
    assert text_of(f"<div class=entry>{text}</div><div class=related-posts><article>Another text</article></div>") == whole
    assert text_of(f"<article>{text}<div id=comments>{'<p>I agree with all of this.' * 50}</div></article>") == whole
    assert text_of(f"<div>{text}</div><div class=sidebar>{'<p>Some news.' * 10}</div><form>Search</form>") == whole


def test_teaser_cards_are_not_the_story():
    story = "<div class=story><p>The story of this page is long, and it stands outside of any article.<p>It has a second part.</div>"
    whole = "The story of this page is long, and it stands outside of any article.\n\nIt has a second part."
    card = "<article><h3>Another story</h3><p>A teaser</article>"
    for page in (story + card, card + story, f"<h1>Title</h1>{story}{card}{card}"):
        assert whole in text_of(page)
    both = "<article><p>The first of two long texts.</article><article><p>The second of two long texts.</article><div>Beside</div>"
    assert text_of(both) == "The first of two long texts.\n\nThe second of two long texts."


def test_small_sites_have_templates(spark):
    page = lambda i: f"<div class=hours>Open from nine to five</div><div class=story><p>The text of page {i} is here</p></div>"
    found = extract_text(spark.createDataFrame([(i, f"http://one.example/{i}", page(i)) for i in range(12)], SCHEMA)).collect()
    assert {r.page_id: r.text for r in found} == {i: f"The text of page {i} is here" for i in range(12)}


def test_menus_without_telling_marks(spark):
    # each page shows another choice of the site's topics, as plain text in plain elements
    rng = random.Random(4)
    topics = [f"Topic {i}" for i in range(12)]
    menu = lambda: "".join(f"<li>{t}</li>" for t in rng.sample(topics, 6))
    page = lambda i: f"<div class=a><ul>{menu()}</ul></div><div class=b><p>Page {i} says this.</p><p>And {i} more.</p></div>"
    found = extract_text(spark.createDataFrame([(i, f"http://one.example/{i}", page(i)) for i in range(40)], SCHEMA)).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Page {i} says this.\n\nAnd {i} more." for i in range(40)}


def test_importance_equals_a_plain_computation(spark):
    rng = random.Random(5)
    pages = [[rng.choice("abcdefgh") for _ in range(rng.randrange(1, 5))] for _ in range(30)]
    rows = [("one.example", "".join(f"<p>{x}</p>" for x in lines)) for lines in pages]
    found = branch_importance(spark.createDataFrame(rows + rows[:7] + [("two.example", "<p>a")], "host string, html string")).collect()
    distinct = {tuple(p) for p in pages}
    holders = defaultdict(set)
    for p in distinct:
        for line in p:
            holders[line].add(p)
    m, shared = len(distinct), [len(holders[x]) for p in distinct for x in set(p)]
    numbers = Counter(map(len, distinct))
    mean = lambda counts: sum(1 - log(c) / log(m) for c in counts) / len(counts)
    own = 0.9 * mean(shared) + 0.1 * mean([numbers[len(p)] for p in distinct])
    assert [r.host for r in found] == ["one.example"]
    assert list(found[0].template.values()) == [pytest.approx((m * own + 5) / (m + 5))]


def test_a_site_repeats_its_template(spark):
    page = lambda i: f"<div class=top>Same line</div><div class=story><p>Text number {i}</p></div>"
    rows = [(i, f"http://One.example/{i}", page(i)) for i in range(60)]
    rows += [(100, "http://two.example/", page(100)), (101, None, page(101)), (102, "http://one.example", None), (102, "http://one.example", None)]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as id", "2 as host", "3 as paths", "4 as text")
    found = sorted((r.page_id, r.text) for r in extract_text(df).collect())
    assert found[:60] == [(i, f"Text number {i}") for i in range(60)]
    assert found[60:] == [(100, "Same line\n\nText number 100"), (101, "Same line\n\nText number 101"), (102, ""), (102, "")]
    assert extract_text(df.limit(0)).count() == 0


def test_copies_of_a_page_are_one_page(spark):
    parts = lambda i: f"<div class=top>Same line</div><div class=story><p>Text number {i}</p></div>"
    bare = [(i, f"http://one.example/?visit={i}", parts(max(i, 120))) for i in range(200)]
    page = lambda i, n: f"<html><body><p>Seen {n} times</p><article>Text number {i}</article></body></html>"
    counted = [(1000 + i, f"http://two.example/?visit={i}", page(max(i, 120), i)) for i in range(200)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(bare + counted, SCHEMA)).collect()}
    assert found == {k + i: f"Text number {max(i, 120)}" for i in range(200) for k in (0, 1000)}


def test_articles_of_the_tables(spark):
    root = data_dir("sf0.1")
    found = {r.page_id: r.text for r in page_texts(spark, root).collect()}
    for r in spark.read.parquet(f"{root}/pages.parquet").collect():
        article = re.search("<article>(.*)</article>", r.html, re.DOTALL)[1]
        parts = re.split("</?(?:h1|p)>", re.sub("<br>", " ", re.sub("</?b>", "", article)))
        whole = [" ".join(html.unescape(p).split()) for p in parts]
        assert found[r.page_id] == "\n\n".join(p for p in whole if p)
