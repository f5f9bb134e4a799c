"""Page text, minimum cuts and vector links on small made-up inputs."""

from itertools import product
from random import Random

import numpy as np
import pytest

from accesslens.llm.cut import cut_labels
from accesslens.llm.embeddings import near_duplicate_vectors
from accesslens.llm.main_text import extract_main_text, leaning, main_text, page_blocks

PAGE = """<html><head><title>T</title><script>var x="</p>";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><a href=/>Home</a></nav><article><h1>A title</h1><p><b>First &amp; long
paragraph of this article.<br><p>Short.</p><div class="ad">Buy now, this is a very good offer for you.</div><p>End.</p></article>
<div class="comments"><p>I really liked to read this whole article today!</p></div><aside>More</aside>
<form>Mail</form><footer>&copy; us</footer></body></html>"""


def test_main_text_keeps_the_article_only(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert found == {1: "A title\nFirst & long paragraph of this article.\nShort.\nEnd.", 2: "", 3: ""}


ARTICLE = "<article><header><h1>A title</h1></header><p>First long paragraph of this article, with many words in it.</p><p>{}End.</p></article>"
TEXT = "A title\nFirst long paragraph of this article, with many words in it.\nEnd."


@pytest.mark.parametrize("name", ["layout with-sidebar", "page-wrapper navigation-top", "container social", "post-comments-enabled", "form-of-government"])
def test_named_wrappers_keep_their_article(name):
    side = '<div class="sidebar"><div><p>Read these other pages too.</p></div></div><div class="comments"><p>I liked it.</p></div>'
    long = "One more paragraph with quite a number of words to read. " * 3
    for article, text in ((ARTICLE.format(""), TEXT), (f"<div><p>{long}</p><p>{long}</p></div>", f"{long.strip()}\n{long.strip()}")):
        assert main_text(f'<body><nav>Home</nav><div class="{name}">{article}{side}</div></body>') == text


@pytest.mark.parametrize("element", ['<svg class="i"/>', '<svg class="i"><path d="M0"/></svg>', "<button>", "<math/>"])
def test_elements_without_an_end_do_not_end_the_page(element):
    assert main_text(ARTICLE.format(element)) == TEXT


def test_the_cut_overrules_a_single_block():
    page = f"<div>{'<p>A long paragraph with quite a number of words in it.</p>' * 2}<p>Why?</p>{'<p>Another long paragraph with quite a number of words.</p>' * 2}</div>"
    why = next(b for b in page_blocks(page) if b.text == "Why?")
    assert leaning(why, False) < 0 and "Why?" in main_text(page)


def test_long_repeated_and_missing_pages(spark):
    long = f"<article>{'<p>One more paragraph with several words.</p>' * 20_000}</article>"
    pages = spark.createDataFrame([(1, "u", long), (1, "u", long), (2, None, None)], "page_id long, url string, html string")
    texts = sorted(r.text for r in extract_main_text(pages).collect())
    assert texts == ["", *["\n".join(["One more paragraph with several words."] * 20_000)] * 2]
    assert extract_main_text(pages.where("false")).count() == 0


def test_cut_has_the_least_cost():
    rng = Random(1)
    for _ in range(300):
        n = rng.randint(1, 7)
        lean = [rng.randint(-6, 6) + 0.5 for _ in range(n)]
        links = {(a, b): rng.randint(1, 4) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5}

        def cost(labels):
            against = sum(abs(x) for x, label in zip(lean, labels) if (x > 0) != label)
            return against + sum(w for (a, b), w in links.items() if labels[a] != labels[b])

        assert cost(cut_labels(lean, links)) == min(map(cost, product([False, True], repeat=n)))


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=(30, 16))
    vectors = np.concatenate([centre, centre[:10] + rng.normal(scale=0.1, size=(10, 16)), centre[:5], 3 * centre[:2]])
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(100, None), (101, [0.0] * 16), (102, [None] * 16), (103, [float("nan")] * 16), (104, []), (105, [1.0, 0.0])]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    exact = np.array([r.embedding for r in table.where("vec_id < 100").orderBy("vec_id").collect()])
    unit = exact / np.linalg.norm(exact, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    found = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    assert [found[k].n_links for k in range(len(rows))] == linked.sum(axis=1).tolist()
    assert all(found[k].n_links == 0 and found[k].kept for k, _ in odd)
    assert all(found[k].component_id <= k for k in found)
