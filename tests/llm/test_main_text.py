"""Main text of made-up pages, and exact marginals on a small tree."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from playstar.llm.main_text import Tree, marginals, train, weights, with_main_text
from tests.llm.texts import prose

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a = "</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a><li><a href="/b">News</a></ul></nav><div class="ad">Buy now, {other}</div>
<article><h1>{title} &amp; more</h1><p><b>{one}<br><p>{two}</p><div class="comments"><p>{other}</p></div></article><footer>&copy; {other}</footer>"""


def _pages(n: int) -> tuple[list[tuple], list[str]]:
    parts = [{"title": prose(k, 5), "one": prose(k + 100, 40), "two": prose(k + 200, 3), "other": prose(k + 300, 12)} for k in range(n)]
    return [(k, PAGE.format(**p)) for k, p in enumerate(parts)], [f"{p['title']} & more\n{p['one']}\n{p['two']}" for p in parts]


def test_articles_without_their_frame(spark):
    data, expected = _pages(40)
    pages = spark.createDataFrame([*data, (40, None), (41, ""), (42, f"<p>cut off {prose(1, 30)} in a ta<"), (43, data[0][1])], "page_id int, html string")
    got = {r.page_id: r.text for r in with_main_text(pages, train(pages)).collect()}
    assert [got[k] for k in range(40)] == expected
    assert (got[40], got[41], got[43]) == ("", "", expected[0]) and "cut off" in got[42]
    assert with_main_text(pages.limit(0), train(pages.limit(0))).count() == 0


def test_hidden_elements_without_an_end_tag(spark):
    data, expected = _pages(6)
    changes = [("</head>", ""), ("</head><body>", ""), ("<h1>", "<svg/><h1>"), ("<h1>", '<math class="a" /><h1>'), ("<h1>", "<noscript><h1>"), ("<footer>", "<script>var a = '<p>';")]
    pages = spark.createDataFrame([(k, html.replace(*change)) for (k, html), change in zip(data, changes)], "page_id int, html string")
    assert [r.text for r in with_main_text(pages, weights({})).orderBy("page_id").collect()] == expected


def test_marginals_equal_the_sum_over_all_states():
    tree = Tree()
    tree.add_page("<div class=content><p>one two</p><aside>menu</aside></div><p>three")
    model = weights({})
    own = np.array([sum((model.features.get(f, np.zeros(3)) for f in features), np.zeros(3)) for features in tree.features])
    total = np.zeros((len(own), 3))
    for states in product(range(3), repeat=len(own)):
        score = sum(own[k, s] for k, s in enumerate(states))
        score += sum(model.pairs[int(tree.texts[k] is not None)][states[tree.parent[k]], states[k]] for k in range(1, len(own)))
        for k, s in enumerate(states):
            total[k, s] += np.exp(score)
    assert marginals(tree, model) == pytest.approx(total[:, 1] / total.sum(1))


def _kept(model, html: str) -> str:
    tree = Tree()
    tree.add_page(html)
    return "\n".join(text for text, chance in zip(tree.texts, marginals(tree, model)) if text and chance > 0.5)


def test_everyday_class_names(spark):
    data, _ = _pages(30)
    paragraphs = [prose(k, 40) for k in range(8)]
    article, others = ("".join(f"<p>{p}</p>" for p in some) for some in (paragraphs[:4], paragraphs[4:]))
    for model in (weights({}), train(spark.createDataFrame(data, "page_id int, html string"))):
        for names in ('id="content" class="sidebar-right"', 'class="post share-enabled"', "class='has-comments entry'"):
            for frame in ('class="comment-body"', 'id="sidebar"', 'class="widget widget_text"'):
                page = f"<body><nav><a href=x>Home</a></nav><div {names}>{article}</div><div {frame}>{others}</div><footer>c</footer>"
                assert _kept(model, page) == "\n".join(paragraphs[:4]), (names, frame)


def test_training_finds_articles_that_nothing_marks(spark):
    data, expected = _pages(60)
    model = train(spark.createDataFrame(data[:40], "page_id int, html string"), sample=30)
    unmarked = [html.replace("article>", "div>") for _, html in data[40:]]
    hits = {name: sum(_kept(m, page) == text for page, text in zip(unmarked, expected[40:])) for name, m in (("untrained", weights({})), ("trained", model))}
    assert hits["trained"] >= 18 > 5 > hits["untrained"]
