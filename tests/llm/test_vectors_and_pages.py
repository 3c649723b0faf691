"""Embedding and page operators against brute force, on small rows made up for the test."""

import numpy as np
import pytest

from placeweave.llm import caps, main_text, top_scores
from placeweave.llm.components import connected_components

SCHEMA = "vec_id long, embedding array<float>, id string, filter int, rank string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1, "y") for i, v in rows], SCHEMA)


def made_up_vectors(count=400):
    rand = np.random.default_rng(4)
    centres = rand.normal(size=(25, 16))
    rows = [(k, (centres[k % 25] + 0.25 * rand.normal(size=16)).astype(np.float32).tolist()) for k in range(count)]
    rows += [(count + k, rows[0][1]) for k in range(30)]
    odd = [None, [], [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [0.0] * 16]
    return rows, [(1000 + k, v) for k, v in enumerate(odd)]


def test_top_scores_equal_brute_force(spark):
    rows, odd = made_up_vectors()
    ids = np.array([i for i, _ in rows] + [1005])
    matrix = np.floor(64 * np.array([v for _, v in rows] + [[0.0] * 16])).astype(int)
    expected = set()
    for k in np.flatnonzero(ids % 20 == 0):
        scores = matrix @ matrix[k]
        order = [j for j in np.lexsort((ids, -scores)) if j != k][:20]
        expected |= {(int(ids[k]), r + 1, int(ids[j]), int(scores[j])) for r, j in enumerate(order)}
    assert {tuple(r) for r in top_scores.top_inner_products(vectors(spark, rows + odd)).collect()} == expected
    few = vectors(spark, rows[:4])
    assert top_scores.top_inner_products(few).count() == 3
    assert top_scores.top_inner_products(few.limit(0)).count() == 0


def test_top_scores_beside_a_very_long_vector(spark):
    # The long vector makes bins wide, and the 20th score lies at the very end of a bin.
    rows = [(0, [1 / 64, 0.0]), (500, [0.0, 40001 / 64])] + [(x, [x / 64, 0.0]) for x in range(1, 81)]
    found = top_scores.top_inner_products(vectors(spark, rows), query_every=1000).collect()
    assert sorted((r["rank"], r["id"], r["score"]) for r in found) == [(k + 1, 80 - k, 80 - k) for k in range(20)]


@pytest.mark.parametrize("block", [1024, 9])
def test_similar_vectors_against_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(caps, "BLOCK", block)
    rows, odd = made_up_vectors()
    matrix = np.array([v for _, v in rows], float)
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = {r["id"]: (r["n_links"], r["component"]) for r in caps.similar_vectors(vectors(spark, rows + odd)).collect()}
    links = np.array([found[i][0] for i, _ in rows])
    assert (links <= true).all() and links.sum() >= 0.9 * true.sum() > 0
    assert all(found[i] == (0, i) for i, _ in odd)
    assert len({found[i][1] for i, v in rows if v == rows[0][1]}) == 1
    assert caps.similar_vectors(vectors(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("count", [2_000, 80_000, 5_000_000])
def test_vectors_at_the_threshold_share_a_filter(count):
    rand = np.random.default_rng(8)
    one, other = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in rand.normal(size=(2, 600, 64)))
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other = 0.9 * one + (1 - 0.9**2) ** 0.5 * other / np.linalg.norm(other, axis=1, keepdims=True)
    filters = caps.CapFilters(64, count, 0.9, 7)
    shared = [bool(set(a) & set(b)) for a, b in zip(filters.of(one), filters.of(other))]
    assert np.mean(shared) >= 0.97


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(10, 90)] + [(5, 5), (3, 200), (200, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{k: 10 for k in range(10, 91)}, 3: 3, 200: 3}


def test_main_text_of_pages(spark):
    page = (
        "<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
        "<div class='cookie-notice'>We use cookies</div><main><article><h1>A &amp; B</h1><p>First <b>bold</b>\n text.<script>var t='</p>';</script>"
        "<div class=\"ad\">Buy now</div><p>Second&nbsp;one<br>here.</p></article><section class='comments'><p>Nice post!</p></section></main>"
        "<aside>More</aside><footer>&copy; x</footer></body></html>"
    )
    rows = [(1, "u", page), (2, "u", None), (3, None, ""), (4, "u", "<p>"), (5, "u", "plain words < only"), (1, "u", page)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, text string")
    found = [(r["id"], r["text"]) for r in main_text.main_texts(pages).collect()]
    text = "A & B\nFirst bold text.\nSecond one here."
    assert sorted(found) == [(1, text), (1, text), (2, ""), (3, ""), (4, ""), (5, "plain words < only")]
    assert main_text.main_texts(pages.limit(0)).count() == 0


@pytest.mark.parametrize(
    "page",
    [
        "<body><div class='content-sidebar-wrap'><main><p>{}</p></main><div class='sidebar'><p>Other posts</p></div></div></body>",
        "<body><div class='widget Blog'><div class='post'><p>{}</p></div></div><div class='sidebar'><div class='widget'>Other posts</div></div></body>",
        "<body><form id='page'><div><p>{}</p></div><div class='ad'>Buy now</div></form></body>",
        "<body><div><p class='ad'>Buy now<p>{}</div></body>",
        "<body><ul><li class='ad'>Buy now<li>{}</ul></body>",
        "<body><div class='x-widget'><h1>{}</h1></div><section class='comments'><p>Nice post!</p></section></body>",
        "<body><main><p>{}</p><section class='comments'><article><p>" + "Nice post! " * 40 + "</p></article></section></main></body>",
    ],
)
def test_marked_wrappers_keep_their_article(page):
    text = "The river rose in the night and the old bridge was closed until the morning."
    assert main_text.extract(page.format(text), {None: 0.5, "p": -0.1}) == text
