"""Page and vector operators against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from ordermill.llm import embeddings, main_text, url_rules

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
         ("example.net", "/en/x", "block"), ("a.example.net", "/zz", "allow")]


def plain_verdict(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1].split("#")[0].split("?")[0]
        host, slash, path = rest.partition("/")
        path = slash + path
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0]), len(r[1])), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


@pytest.mark.parametrize("rows", [100_000, 20])
def test_url_rules(spark, monkeypatch, rows):
    monkeypatch.setattr(url_rules, "RANGE_ROWS", rows)
    rng = random.Random(3)
    hosts = ["example.net", "A.example.NET", "b.a.example.net", "myexample.net", "net", "example.com", "x.org", "org", "Éa.org", "h", "", "example,foo.net", "net,x", "com,example"]
    urls = [f"https://{rng.choice(hosts)}{rng.choice(['', '/', '/en/x', '/en/', '/de/1', '/fr/?a=/b', '/zz#/en/', '?q=1', '#f'])}" for _ in range(300)]
    urls += [None, "", "no scheme/en/", "a://b://c/d"] + ["http://example.net/en/"] * 100
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, range string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {i: plain_verdict(u) for i, u in enumerate(urls)}
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_main_text_of_marked_and_unmarked_pages(spark):
    words = "many plain words of an article that goes on for a while, with commas and all. "
    menu = "<div class='nav'><a href=/a>Home</a><a href=/b>News</a></div>"
    pages = {
        f"<body>{menu}<article><h1>Title</h1><p>{words}<br>more<p>a &lt; b&nbsp;c &amp</article><footer>&copy; x</footer>":
            f"Title\n{words}more\na < b c &",
        f"<body>{menu}<div id=x><p>{words * 2}</p><p>{words}</p></div><div class='comments'><p>{words * 9}</p></div><form>q</form></body>":
            f"{words * 2}".strip() + "\n" + words.strip(),
        "plain text": "plain text", "": "", "<script>var a = '<p>no</p>'</script>": "",
        "<p>" * 3000 + "deep": "deep", "<div>" * 3000 + "deep": "deep",
    }
    rows = spark.createDataFrame([*((i, h, "clash") for i, h in enumerate(pages)), (99, None, None)], "page_id long, html string, text string")
    got = {r.page_id: r for r in main_text.extract_main_text(rows).collect()}
    assert [got[i].text for i in range(len(pages))] == list(pages.values())
    assert got[99].text == "" and all(r.n_chars == len(r.text) for r in got.values())


def test_pages_inside_a_form_or_without_an_end_of_the_head():
    words = "many plain words of an article that goes on for a while, with commas and all."
    article, menu = f"<h1>Title</h1><p>{words * 2}</p><p>{words}</p>", "<nav><a href=/a>Home</a></nav>"
    text = f"Title\n{words * 2}\n{words}"
    search = "<form><label>Search</label><input name=q><p>Enter some words</p></form>"
    for tag in ("article", "div"):
        for page in (f"<body><form method=post>{menu}<{tag}>{article}</{tag}></form></body>",
                     f"<html><head><title>Some page</title><meta charset=utf-8><body>{menu}<{tag}>{article}</{tag}>",
                     f"<title>Some page</title><{tag}>{article}</{tag}>",
                     f"<head><title>Some page</title><{tag}>{article}</{tag}>{search}"):
            assert main_text.main_text(page) == text, page
    titled = f"<body><header>Site</header><article><header><h1>Title</h1></header><p>{words * 2}</p><p>{words}</p></article></body>"
    assert main_text.main_text(titled) == text


def test_time_grows_with_the_depth_of_a_page():
    began = time.process_time()
    assert main_text.main_text("<div>" * 20_000 + "deep") == "deep"
    assert main_text.main_text("<td><p>" + "<section><button>" * 10_000 + "</b>" * 10_000) == ""
    assert time.process_time() - began < 4


def test_density_finds_every_part_of_an_article():
    words = "many plain words of an article that goes on for a while, with commas and all."
    parts = [f"{n} {words * 3}" for n in range(4)]
    first, second = (f"<p>{parts[i]}</p><p>{parts[i + 1]}</p>" for i in (0, 2))
    links = "<div>" + "<a href=/a>Some other page</a> " * 9 + "</div>"
    for tag in ("article", "section", "div"):
        assert main_text.main_text(f"<body>{links}<{tag}>{first}</{tag}><{tag}>{second}</{tag}></body>") == "\n".join(parts)
    # A short marked part does not hide the long text beside it.
    assert main_text.main_text(f"<body>{links}<article><p>Short.</p></article><div>{first}{second}</div></body>") == "\n".join(parts)
    assert main_text.main_text(f"<body><div>(c) 2020</div>{links}<article><p>{parts[0]}</p></article></body>") == parts[0]


def test_names_of_page_wrappers_do_not_drop_the_article():
    words = "many plain words of an article that goes on for a while, with commas and all."
    text = f"<p>{words * 2}</p><p>{words}</p>"
    side = "<div class=sidebar><p>Read this too.</p></div><div class=comment-list><article class=comment><p>I say so.</p></article></div>"
    for name in ("class='content has-sidebar'", "id=page class=header-fixed", "class='no-comments share-on'", "class=nav", "class=comments-open"):
        for tag in ("article", "main", "div"):
            page = f"<body><div {name}><{tag}>{text}</{tag}>{side}</div></body>"
            assert main_text.main_text(page) == f"{words * 2}\n{words}", page


def test_clustered_vectors_stay_in_their_cells():
    rng = np.random.default_rng(7)
    centres = np.linalg.qr(rng.normal(size=(16, 16)))[0][:6]
    units = np.repeat(centres, 50, axis=0) + rng.normal(size=(300, 16)) * 0.01
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    row, cell = embeddings.cells_of(units, units[::50], np.sqrt(0.2))
    assert (np.bincount(cell) == 50).all() and sorted(row) == list(range(300))


@pytest.mark.parametrize(("share", "size"), [(256, 8192), (16, 8192), (1, 16)])
def test_vector_links(spark, monkeypatch, share, size):
    monkeypatch.setattr(embeddings, "ROWS_PER_CELL", share)
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", size)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[i % 12] + rng.normal(size=8) * rng.choice([0.05, 0.25, 0.4])).astype(np.float32).tolist() for i in range(220)]
    vectors += [vectors[5]] * 30 + [[2 * x for x in vectors[6]], None, [0.0] * 8, [None, *[1.0] * 7], [float("nan")] * 8, [float("inf")] * 8,
                                    [1.0, 0.0], [1.0, 0.1], []]
    found = embeddings.link_vectors(spark.createDataFrame(
        [(i, v, "clash") for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, vector string"))
    sound = [v and None not in v and np.isfinite(v).all() and any(v) for v in vectors]
    group, links = list(range(len(vectors))), [0] * len(vectors)
    for i, a in enumerate(vectors):
        for j, b in enumerate(vectors[:i]):
            if sound[i] and sound[j] and len(a) == len(b) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.9:
                links[i], links[j] = links[i] + 1, links[j] + 1
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()} == {
        i: (n, g, g == i) for i, (n, g) in enumerate(zip(links, group, strict=True))}
