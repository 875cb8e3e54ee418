import base64
import hashlib
import math

import numpy as np

from roadcast.llm import html_template, inner_products, neighbour_graph, warc
from roadcast.session import fresh_path


def test_archives_return_every_payload_even_with_magic_inside(spark):
    # Made-up payloads; one holds a whole record, as a page about archives might.
    nested = "before\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\nWARC/1.0\r\nWARC-Type: x\r\nContent-Length: 99999\r\n\r\n"
    payloads = {1: "<p>a</p>", 2: None, 3: nested, 4: "<p>a</p>", 5: "", 6: "ü" * 5000, 7: nested + "WARC/1.0\r\n", 8: "end\r\n"}
    pages = spark.createDataFrame([(i, f"http://h/{i} \n", html) for i, html in payloads.items()], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(2), path := fresh_path(spark, "test-archives"))
    limit = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "1000")  # records then reach across splits
    try:
        rows = {int(r.record_id[12:-1]): r for r in warc.read_archives(spark, path).collect()}
    finally:
        spark.conf.set(limit, before)
    assert rows.keys() == payloads.keys()
    for i, html in payloads.items():
        data = (html or "").encode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
    assert {i: r.refers_to for i, r in rows.items() if r.type == "revisit"} == {4: "<urn:record:1>", 5: "<urn:record:2>"}


def test_main_text_leaves_out_furniture_and_template(spark):
    def page(i, body):
        return f"<html><head><title>t</title></head><body><nav>menu</nav><div>Site name</div><div class=text><h1>Title {i}</h1>{body}</div><div class='comments'>me too</div></body>"

    bodies = [f"<p>One&nbsp;&amp; {i}<br>two <b>bold</b><p>always here</p><script>var a='<p>x</p>'</script>" for i in range(6)]
    rows = [(i, f"http://Host.example/{i}", page(i, body)) for i, body in enumerate(bodies)] + [(9, None, None), (10, "x", "plain < text"), (11, "http://lone/", "<p>a<p>b")]
    texts = {r.page_id: r.text for r in html_template.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {i: f"Title {i}\nOne & {i} two bold\nalways here" for i in range(6)} | {9: "", 10: "plain < text", 11: "a\nb"}


def vectors(n, dim=8):
    return {i: [math.sin(i * 12.9898 + j * 78.233) * (1 + i % 7) for j in range(dim)] for i in range(n)}


ODD = [(9001, None), (9002, []), (9003, [None] * 8), (9004, [float("nan")] * 8), (9005, [float("inf")] * 8), (9006, [1.0])]


def test_inner_products_equal_brute_force(spark):
    rows = vectors(300) | {400: vectors(1)[0]}
    table = spark.createDataFrame([*rows.items(), *ODD], "vec_id long, embedding array<float>")
    scaled = inner_products.scale_to_integers(table, 256)
    whole = {r.vec_id: r.embedding for r in scaled.collect() if r.embedding and len(r.embedding) == 8}
    found = inner_products.top_inner_products(scaled.where("vec_id % 50 = 0"), scaled, k=5).orderBy("query_id", "rank").collect()
    expected = []
    for q in sorted(i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert [tuple(r) for r in found] == expected


def test_no_side_of_a_product_search_is_broadcast(spark):
    scaled = inner_products.scale_to_integers(spark.createDataFrame([*vectors(60).items()], "vec_id long, embedding array<float>"), 256)
    found = inner_products.top_inner_products(scaled.where("vec_id % 50 = 0"), scaled, k=5)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_graph_search_finds_nearest_vectors(spark):
    rows = vectors(600) | {i: [0.5] * 8 for i in range(1000, 1030)} | {2000: [0.0] * 8}  # many equal vectors, and a zero one
    table = spark.createDataFrame([*rows.items(), *ODD], "vec_id long, embedding array<double>")
    found = neighbour_graph.nearest_neighbours(table, "vec_id % 100 = 0", k=10).orderBy("query_id", "rank").collect()
    hits = 0
    for q in (0, 100, 200, 300, 400, 500, 1000):
        near = sorted((math.dist(rows[q], v), i) for i, v in rows.items() if i != q and i != 2000)[:10]
        own = [(r.score, r.vec_id) for r in found if r.query_id == q]
        assert all(abs(score - math.dist(rows[q], rows[i])) < 1e-9 for score, i in own) and own == sorted(own)
        hits += len({i for _, i in near} & {i for _, i in own})
    assert hits >= 63 and len(found) == 70


def test_one_long_vector_does_not_hide_the_others_neighbours(spark):
    rows = vectors(3000) | {5000: [2000.0] * 8}
    table = spark.createDataFrame([*rows.items()], "vec_id long, embedding array<double>")
    found = neighbour_graph.nearest_neighbours(table, "vec_id % 500 = 0 and vec_id < 3000", k=10, beam=50).collect()
    hits = sum(r.vec_id in sorted((i for i in rows if i != r.query_id), key=lambda i: math.dist(rows[r.query_id], rows[i]))[:10] for r in found)
    assert hits >= 54 and len(found) == 60


def test_graph_links_nearest_vectors_far_apart_in_the_first_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "BLOCK", 20)  # so that the first blocks hold a small share of all pairs
    values = np.random.default_rng(3).integers(-127, 128, (3000, 12)).astype(np.int8)
    codes = [(i, bytearray(np.float64(1).tobytes() + v.tobytes())) for i, v in enumerate(values)]
    graph = neighbour_graph.build_graph(spark.createDataFrame(codes, "id long, code binary")).selectExpr("node", "around.near as near").collect()
    near = {r.node: set(r.near) for r in graph}
    hits = 0
    for i in range(0, 3000, 30):
        distance = ((values.astype(float) - values[i]) ** 2).sum(axis=1)
        hits += len(near[i] & set(np.argsort(distance)[1:11].tolist()))
    assert hits >= 900


def test_labels_that_only_mention_furniture_keep_the_article():
    pages = [
        "<body class='home right-sidebar'><p>one</p><div class='nav-menu'>menu</div></body>",
        "<div class='content no-sidebar'><p>two</p></div><div class='box comments'>me too</div>",
        "<article class='post has-comments'>three</article>",
        "<form action='/'><main id=header><p>four</p></main></form>",
    ]
    assert [html_template.main_text(page, None, set()) for page in pages] == ["one", "two", "three", "four"]


def test_empty_pages_leave_the_hosts_template(spark):
    pages = [f"<body><div>Site name</div><div class=text><p>Article {i}</p></div></body>" for i in range(6)] + [None, "", "<p></p>"]
    rows = [(i, f"http://host.example/{i}", page) for i, page in enumerate(pages)]
    found = html_template.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Article {i}" for i in range(6)} | {6: "", 7: "", 8: ""}


def test_elements_that_a_part_of_their_class_marks_are_left_out():
    article = "<h1>Title</h1><p>A text that is longer than what stands around it.</p>"
    marked = ["div class='comment-list'", "ol class='commentlist'", "div class='site-header'", "div class='main-nav'", "div class='cookie-notice-text'", "div class=sidebar-left", "form action='/'"]
    for start in marked:
        end = start.split()[0]
        assert html_template.main_text(f"<div>{article}</div><{start}><div>other</div></{end}>", None, set()).split("\n")[0::2] == ["Title"]
        assert html_template.main_text(f"<{start}>{article}</{end}>", None, set()).startswith("Title\nA text")


def test_each_layout_of_a_host_has_its_template(spark):
    like = [f"<body><div>Site name</div><div class=text><p>Article {i}</p></div></body>" for i in range(8)]
    other = [f"<body><section>Our shop</section><section class=goods><p>Thing {i}</p></section></body>" for i in range(5)]
    pages = like + other + ["<body><p>Not found</p></body>"]
    rows = [(i, f"http://host.example/{i}", page) for i, page in enumerate(pages)]
    found = html_template.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in sorted(found)] == [f"Article {i}" for i in range(8)] + [f"Thing {i}" for i in range(5)] + ["Not found"]
