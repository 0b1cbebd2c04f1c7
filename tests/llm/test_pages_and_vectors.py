"""URL rules, main text and embeddings, on small rows that include odd ones. All pages and URLs are made up."""

from __future__ import annotations

import math
import random

import numpy as np

from vercat.llm import embeddings, html_text, url_rules
from vercat.llm.url_rules import Rule

URLS = [None, "", "no scheme", "http://", "HTTP://A.Net", "http://a.net/", "https://example.net/en/x?y#z", "https://www.example.net/de/",
        "http://example.com/de/1", "http://notexample.com/de/1", "http://x.org/fr/", "http://x.org/fr", "http://org/fr/a", "a://b://c/d", "http://net/\n/x"]


def plain_verdict(url: str | None) -> tuple:
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
        host, tail = rest[:end].lower(), rest[end:]
        path = tail[:min([tail.index(c) for c in "?#" if c in tail], default=len(tail))]
    fits = [r for r in url_rules.DEFAULT_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.key), default=None)
    return host, path, best and best.key, best.verdict if best else "allow"


def test_url_rules_equal_plain_matching(spark):
    rng = random.Random(2)
    urls = URLS + [f"http://{rng.choice(['a.', 'b.c.', ''])}{rng.choice(['example.', 'other.'])}{rng.choice(['net', 'com', 'org'])}"
                   f"/{rng.choice(['en', 'de', 'fr'])}/{i}" for i in range(300)]
    pages = spark.createDataFrame([(i, u, "clash", None) for i, u in enumerate(urls + [urls[6]])], "page_id long, url string, host string, keys string")
    found = {r["page_id"]: tuple(r)[1:] for r in url_rules.judged_urls(pages).collect()}
    assert found == {i: plain_verdict(u) for i, u in enumerate(urls + [urls[6]])}
    assert url_rules.judged_urls(pages.limit(0)).count() == 0


def test_cascade_is_exact_with_few_bits(spark):
    universe = spark.range(3000).selectExpr("string(id) key")
    levels = url_rules.cascade(universe.where("int(key) % 10 = 3"), universe, bits_per_key=2)
    found = universe.where(url_rules.member(levels, universe["key"]))
    assert {int(r["key"]) for r in found.collect()} == set(range(3, 3000, 10)) and len(levels) > 1


def test_own_rules(spark):
    pages = spark.createDataFrame([(1, "http://bad.example/x"), (2, "http://fine.example/")], "page_id long, url string")
    found = url_rules.judged_urls(pages, (Rule("block", "bad.example"),))
    assert {r["page_id"]: r["verdict"] for r in found.collect()} == {1: "block", 2: "allow"}


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav>
<div class="ad">Buy this now.</div><article><h1>A &amp; B</h1><p>First <b>bo</b>ld
 text.<br>More.<p>Second part, with an unclosed tag.</article>
<div class="comments"><h3>Replies</h3><p>I do not agree with this at all.</p></div><form><label>Search</label><input></form>
<script>var t = "</p>";</script><footer>&copy; Somebody</footer></body></html>"""


def test_main_text(spark):
    rows = [(1, "u", PAGE), (1, "u", PAGE), (2, None, None), (3, "", ""), (None, "x", "<"), (5, "y", "<p>" * 3000 + "x"), (6, "z", "<!-- open")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, text string")
    found = html_text.main_texts(pages).collect()
    assert len(found) == len(rows) and all(r["n_chars"] == len(r["text"]) for r in found)
    assert [r["text"] for r in found if r["page_id"] == 1] == ["A & B First bold text. More. Second part, with an unclosed tag."] * 2
    assert {r["text"] for r in found if r["page_id"] in (2, 3, 6)} == {""}
    assert html_text.main_texts(pages.limit(0)).count() == 0


# Made-up pages with markup as careless sites write it.
RIVER = "<p>The river rose early this year and the town watched it. Nobody had expected so much water in spring.</p>"


def test_main_text_beside_careless_markup():
    def text(page: str) -> str:
        return html_text.trained_labeller().main_text([html_text.blocks(page)])[0]

    river = RIVER[3:-4]
    assert text(f'<body><svg class="icon"/><div>{RIVER}</div></body>') == river
    assert text(f'<body><svg width="1"><path d="M0"/>{RIVER}</body>') == river
    assert [b[0] for b in html_text.blocks(f'<body><div><p class=x">Rain came.</p>{RIVER}</div></body>')] == ["Rain came.", river]
    assert text(f'<body><article title="a > b">{RIVER}</article><p') == river
    closing = "<div><p>© 2024 Example Media. All rights reserved.</p><p>Buy now and save on your first order today.</p></div>"
    assert text(f"<html><body><div><h1>River</h1>{RIVER}{RIVER}</div>{closing}</body></html>") == f"River {river} {river}"


def test_every_word_of_a_block_counts():
    one, other = (html_text.block_vectors([(f"first {word} last", (), 0)]) for word in ("river", "cookies"))
    assert (one != other).any()


def test_unclosed_tags_take_linear_time():
    assert html_text.blocks("<a " * 200_000) == [] and html_text.blocks('<p x="' * 100_001) == []


def test_labeller_on_unseen_layouts():
    rng = np.random.default_rng(77)
    pages = [p for p in (html_text.training_page(rng) for _ in range(200)) if p[0]]
    x, mask = html_text.padded([html_text.block_vectors(b) for b, _ in pages])
    chances = html_text.trained_labeller().probabilities(x, mask)
    wrong = [((c[:len(y)] >= 0.5) != (y > 0)).mean() for c, (_, y) in zip(chances, pages)]
    assert np.mean(wrong) < 0.01


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    model = html_text.BlockLabeller()
    model.w = {k: v.astype(np.float64) for k, v in model.w.items()}
    x, mask = rng.standard_normal((3, 4, html_text.INPUT)), np.array([[1, 1, 1, 1], [1, 1, 0, 0], [1, 1, 1, 0]], float)
    y = rng.integers(0, 2, (3, 4)).astype(float)

    def loss() -> float:
        p = model.probabilities(x, mask)
        return float(-((y * np.log(p) + (1 - y) * np.log(1 - p)) * mask).sum() / mask.sum())

    grads = model.gradients(x, mask, y)
    for k, at in (("on", (3, 5)), ("back", (170, 60)), ("out", (4, 0))):
        model.w[k][at] += 1e-3
        up = loss()
        model.w[k][at] -= 2e-3
        assert abs((up - loss()) / 2e-3 - grads[k][at]) < 1e-4
        model.w[k][at] += 1e-3


def test_linked_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((12, 20))
    rows = [(i, [float(v) for v in base[i % 12] + rng.standard_normal(20) * 0.18], i % 3 or None) for i in range(150)]
    rows += [(200 + i, rows[1][1], 1) for i in range(9)]
    rows += [(300, None, 1), (301, [], 1), (302, [0.0] * 20, 1), (303, [math.nan] * 20, 1), (304, [1.0, None], 1), (305, [1.0, 2.0], 1), (306, [2.0, 4.0], 1),
             (307, [math.inf] * 20, 1)]
    data = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, label int, node string")
    found = {r["vec_id"]: tuple(r)[1:] for r in embeddings.linked_vectors(data, 0.93, tile=16).collect()}

    def linked(a: tuple, b: tuple) -> bool:
        if a[2] is None or a[2] != b[2] or not a[1] or not b[1] or len(a[1]) != len(b[1]) or None in a[1] or None in b[1]:
            return False
        x, y = np.array(a[1]), np.array(b[1])
        return bool(np.isfinite(x).all() and np.isfinite(y).all() and x.any() and y.any() and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.93)

    links = {a[0]: [b[0] for b in rows if a[0] != b[0] and linked(a, b)] for a in rows}
    least = {i: i for i in links}
    for _ in links:
        least = {i: min([least[i], *(least[j] for j in js)]) for i, js in links.items()}
    assert found == {i: (len(js), least[i], least[i] == i) for i, js in links.items()}
    assert any(len(js) > 3 for js in links.values())
    assert embeddings.linked_vectors(data.limit(0)).count() == 0
