import html
import re
import time

import numpy as np
import pytest

from daybook.llm.page_text import extract_text, features, known_labels, learn_pages, page_texts, renamed, text_blocks


def expected(page):
    """The article of the sample pages, whose markup is known: headline and paragraphs."""
    inner = re.search(r"<article>(.*)</article>", page or "", re.S)
    blocks = re.split(r"</?(?:h1|p)>", inner[1]) if inner else []
    texts = [" ".join(html.unescape(re.sub(r"<br>", " ", re.sub(r"</?b>|<!--.*?-->", "", b))).split()) for b in blocks]
    return "\n".join(t for t in texts if t)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_articles_of_sample_pages(spark, small_dir, folder):
    base = small_dir.replace("sf0.001", folder)
    pages = {r.page_id: r for r in spark.read.parquet(f"{base}/pages.parquet").collect()}
    got = page_texts(spark, base).collect()
    assert len(got) == len(pages)
    for r in got:
        assert (r.text, r.n_chars, r.url) == (expected(pages[r.page_id].html), len(r.text), pages[r.page_id].url)


def test_blocks_of_broken_markup():
    page = "<p>One &amp; <b>t</b>wo<p>Three<br>four<ul><li>a<li><a href='x>y'>b</a></ul><script>if (a<b) '</p>'</script>tail &#233;<!-- x > y"
    found = [(names, text) for names, text, _ in text_blocks(page)]
    assert found == [(("p",), "One & two"), (("p",), "Three four"), (("ul", "li"), "a"), (("ul", "li"), "b"), ((), "tail é")]
    assert list(text_blocks("")) == [] and list(text_blocks("<")) == [((), "<", 0)]


@pytest.mark.parametrize(
    "part", ["<a ", "<div>x", '<a "', "<a<a", "<!x", "<a \"'", "<head><script>", "<td><table><div>", "<li><b>", "<!--", "</p", "<dd><i>x"]
)
def test_a_megabyte_of_broken_markup_takes_seconds(part):
    start = time.monotonic()
    blocks = list(text_blocks(part * (1_000_000 // len(part)) + "<p>"))
    assert features(blocks).shape[0] == len(blocks)
    known_labels(renamed(blocks, np.random.default_rng(1)))
    assert time.monotonic() - start < 20


def test_head_ends_without_its_end_tag():
    found = lambda page: [(names, text) for names, text, _ in text_blocks(page)]
    article = [(("article", "p"), "One"), ((), "Two")]
    meta = "<title>A <b> title</title><meta charset=utf-8><script>'<p>no</p>'</script><noscript><p>no</p></noscript>"
    for head in (f"<head>{meta}", f"<head>{meta}</head>", "<head><title>open</head>", "<head><script>open</head>", meta):
        assert found(f"{head}<article><p>One</p></article>Two") == article
    assert found(f"<html><head>{meta}Text<body>More") == [(("html",), "Text"), (("html", "body"), "More")]


def test_other_templates_and_odd_rows(spark, small_dir):
    model = learn_pages(spark.read.parquet(f"{small_dir}/pages.parquet"))
    story = "The river rose in the night and the town was cut off from the road, they said. " * 4
    page = f"<body><header><a href=/>Home</a></header><article><p>{story}</p><p>{story}</p></article><footer>&copy; us</footer></body>"
    rows = [(1, None), (2, ""), (3, page), (4, page), (5, "<div>" * 50000 + "deep"), (6, "<nav>" + "<a>x</a><br>" * 50000)]
    frame = spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "1 as text")
    got = {r.page_id: r.text for r in extract_text(frame, model).collect()}
    assert got[1] == got[2] == "" and got[3] == got[4] == "\n".join([story.strip()] * 2)
    assert extract_text(frame.limit(0), learn_pages(frame.limit(0))).count() == 0
