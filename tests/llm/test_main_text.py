"""Extraction of main text from pages made up for these tests."""

from __future__ import annotations

import itertools
import random

from ledgerlens.llm.main_text import extract_main_text, fit_shapes, minimum_cut

SCHEMA = "page_id long, url string, html string, text int, n_chars string"
STORY = "<p>The river rose again last night, and the lower road stayed closed until noon.</p><p>Yes.</p>" \
        "<p>Crews cleared <b>two</b> culverts&nbsp;&amp; a\n  ditch; work goes on.<br>More rain is due.</p>"
TOLD = "The river rose again last night, and the lower road stayed closed until noon. Yes. " \
       "Crews cleared two culverts & a ditch; work goes on. More rain is due."
MENU = "<ul><li><a href='/a'>Home</a><li><a href='/b'>News</a><li><a href='/c'>Contact us</a></ul>"
PAGES = {
    "tags": (f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>a='<p>no</p>'</script></head>"
             f"<body class='with-sidebar'><header><h1>The Daily</h1></header><nav>{MENU}</nav><main><article><header>"
             f"<h1>Flood</h1></header>{STORY}<footer>Filed under: weather</footer></article><section id=comments>"
             f"<article><p>First! Great read, thank you for this.</p></article></section></main><aside><p>Read our other"
             f" long and interesting stories about rivers.</p></aside><footer>&copy; 2020</footer></body></html>",
             f"Flood {TOLD}"),
    "classes": (f"<div id='page'><div class='site-header'>The Daily</div><div class='mainNav'>{MENU}</div>"
                f"<div class=\"cookie-notice\">We use cookies to improve your visit to this site.</div>"
                f"<div class='post-content'><h2>Flood</h2>{STORY}<div class='ad'>Buy a boat today, while stocks last."
                f"</div><form><label>Email</label><input></form></div><div class='sidebar'><p>Other stories you may "
                f"like to read.</p></div><div id='disqus_thread'><p>Nice.</p></div></div>", f"Flood {TOLD}"),
    "bare": (f"<table><tr><td>{MENU}<td>{STORY}</table>", TOLD),
    "broken": (f"<body><nav>{MENU}</nav><article>{STORY}<p><b>Unclosed<p>Cut off &am", f"{TOLD} Unclosed Cut off &am"),
    "cut in a tag": (f"<article>{STORY}<p class='x", TOLD),
    "hidden": (f"<article><p hidden>Secret.</p>{STORY}<p style='display: none'>Secret.</p><!-- <p>no</p> --></article>",
               TOLD),
    "quoted": (f"<article><p title='a > b' class=x>1 &lt; 2 &#x41;&#66;</p>{STORY}</article>", f"1 < 2 AB {TOLD}"),
    "null": (None, ""), "empty": ("", ""), "blank": (" \n ", ""), "only a menu": (f"<nav>{MENU}</nav>", ""),
    "long": ("<article>" + "<p>Word and word.</p>" * 30_000 + "</article>", " ".join(["Word and word."] * 30_000)),
    "long line": ("<article><p>" + "word " * 200_000 + "</article>", ("word " * 200_000).strip()),
}


def test_pages_keep_their_article_alone(spark):
    pages = spark.createDataFrame([(i, name, PAGES[name][0], 1, "x") for i, name in enumerate(PAGES)]
                                  + [(None, None, PAGES["bare"][0], 1, "x")] * 2, SCHEMA).repartition(4)
    for weights in (fit_shapes(pages), fit_shapes(pages.limit(0))):
        rows = extract_main_text(pages, weights).collect()
        found = {row.url: row.text for row in rows}
        for name, (_, text) in PAGES.items():
            assert found[name] == text, name
        assert len(rows) == len(PAGES) + 2 and found[None] == TOLD
        assert all(row.n_chars == len(row.text) for row in rows)


def test_minimum_cut_equals_trying_all_labels():
    rng = random.Random(1)
    for _ in range(400):
        n = rng.randint(1, 7)
        costs = [rng.randint(-6, 6) for _ in range(n)]
        edges = [(a, b, rng.randint(0, 5)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.6]

        def cost(labels):
            return (sum(max(c, 0) if not kept else max(-c, 0) for c, kept in zip(costs, labels))
                    + sum(capacity for a, b, capacity in edges if labels[a] != labels[b]))

        best = min(itertools.product([False, True], repeat=n), key=lambda labels: (cost(labels), -sum(labels)))
        assert minimum_cut(costs, edges) == list(best)


def test_minimum_cut_of_a_long_page():
    rng = random.Random(4)
    n = 30_000
    costs = [rng.randint(-8, 8) for _ in range(n)]
    kept = minimum_cut(costs, [(i, i + 1, 9) for i in range(n - 1)])
    assert 1 < sum(a != b for a, b in zip(kept, kept[1:])) < n / 10
