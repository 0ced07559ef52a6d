"""Page text on a made-up site, and nearest vectors against all inner products."""

import time

import numpy as np

from gridcast.llm import neighbours, pages


def test_article_text_stays_and_the_site_frame_goes(spark):
    page = lambda i: (
        f"<html><head><title>T{i}</title><style>p{{}}</style></head><body><header>Site</header><nav>Menu</nav><div class='note'>Same on all</div>"
        f"<div class='story'><h1>Head {i}</h1><p>Tom &amp; Jerry\n  no {i}<b>!</b></p></div><div class='comments'>hi</div><footer>(c)</footer></body>"
    )
    rows = [(i, f"https://site.test/{i}", page(i)) for i in range(12)] + [(12, None, None), (13, "", ""), (14, "https://other.test", "plain < text")]
    found = {r.page_id: r for r in pages.extracted_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i].text == f"Head {i} Tom & Jerry no {i}!" for i in range(12))
    assert (found[12].text, found[13].text, found[14].text) == ("", "", "plain < text")
    assert all(r.n_chars == len(r.text) for r in found.values())


def test_names_of_a_wrapper_do_not_remove_the_article():
    text = "<p>The story of the day, told at some length.</p>"
    rest = "<div class='comments'><p>First!</p></div><form><p>Your name</p></form>"
    for inner in (f"<article>{text}</article>{rest}", f"<div>{text}</div>{rest}", f"<main class='no-sidebar'>{text}{rest}</main>"):
        for page in (
            f"<html class='has-menu'><body class='single has-sidebar'>{inner}</body></html>",
            f"<body><div class='layout no-comments'>{inner}</div></body>", f"<body><form action='/'>{inner}</form></body>",
        ):
            assert pages.main_text(page) == "The story of the day, told at some length."
    related = "<div class='related'><article>One more</article><article>Another</article></div>"
    assert pages.main_text(f"<div>{text}</div>{related}") == "The story of the day, told at some length."


def test_teasers_and_comments_do_not_replace_the_story():
    story = "The story of the day, told at some length and to its very end."
    for page, text in {
        f"<div><p>{story}</p></div><article>One more</article><article>Another</article>": story,
        f"<div>{story}</div><article><p>A reader writes</p></article>": story,
        f"<article><h1>Head</h1><p>{story}</p><article>I disagree</article></article><p>Imprint</p>": f"Head {story}",
        f"<main><h1>Head</h1><article>{story}</article></main><p>Imprint</p>": f"Head {story}",
        f"<article><p>{story} <span class='ad'>Buy <span>it</span> now</span> More.</p></article>": f"{story} More.",
        f"<article><div class='share-price-table'>12.5</div><p class='ad-hoc'>{story}</p><div class='share-buttons'>Tell</div></article>": f"12.5 {story}",
        f"<div id=site-footer>Contact</div><p>{story}</p>": story,
        f"<div class=ad>{story}</div><article><h1>Brief</h1><p>Brief.</p></article>": "Brief Brief.",
    }.items():
        assert pages.main_text(page) == text


def test_the_style_tree_decides_where_no_element_names_the_article(spark):
    frame = "<div class='a'>Good morning</div><div class='b'><p>{}</p><p>{}</p></div><div class='c'>Weather: {}</div>"
    html = lambda i: frame.format(f"News {i}", f"More of {i}", "mild" if i % 40 else "storm")
    rows = [(i, "https://a.test/x", html(i)) for i in range(100)] + [(i, f"https://{i}.test/", html(i)) for i in range(100, 103)]
    found = {r.page_id: r.text for r in pages.extracted_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"News {i} More of {i}" for i in range(100))
    assert all(found[i].startswith("Good morning News") for i in range(100, 103))
    assert pages.extracted_text(spark.createDataFrame([], "page_id long, url string, html string, host int, dull int")).count() == 0


def test_long_broken_markup_takes_time_in_proportion():
    for part in ('<a "', "<div>", "<p></x>", "<span class=ad>", "<!--", "<a '>", '<b "> <i \'> ', "&lt"):
        page = part * (1_000_000 // len(part))
        began = time.process_time()
        pages.main_text(page)
        assert time.process_time() - began < 10, part


def test_headings_that_recur_on_a_site_stay(spark):
    headings = [f"Part {k}" for k in range(10)]
    article = lambda i: f"<article><h2>Examples</h2><p>Text {i}</p></article>"
    plain = lambda i: f"<div class='top'>Site</div><div class='story'><h2>{headings[i % 10]}</h2><p>Text {i}</p></div>"
    rows = [(i, "https://a.test/", article(i)) for i in range(20)] + [(i, "https://b.test/", plain(i)) for i in range(20, 3020)]
    found = {r.page_id: r.text for r in pages.extracted_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"{'Examples' if i < 20 else headings[i % 10]} Text {i}" for i in range(3020)}


def test_nearest_matches_all_inner_products(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 16))
    vectors[40:60] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.filter("vec_id % 20 = 0"), k=5, candidate_block=64, query_block=7)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found.collect()}
    assert len(got) == 15 * 5
    for q in range(0, 300, 20):
        scores = [(-float((vectors[q] * vectors[i]).sum()), i) for i in range(300) if i != q]
        for rank, (score, i) in enumerate(sorted(scores)[:5], 1):
            assert got[q, rank][0] == i and abs(got[q, rank][1] + score) < 1e-12
    assert neighbours.nearest(table.limit(0), table).count() == 0
