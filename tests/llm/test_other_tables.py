"""Pages, vectors and conversations on small made-up rows, odd ones included."""

import numpy as np
from pyspark.sql import functions as F

from rsvpflow.llm.chat import format_conversations, read_turns, reply_paths, threads
from rsvpflow.llm.main_text import LONGEST_TRAINING_PAGE, extract_main_text, train_field, training_sample
from rsvpflow.llm.neighbours import nearest_neighbours

PAGE = ("<html><body><nav><ul><li><a href='/'>Home</a></li></ul></nav><article><h1>Title &amp; more</h1><p>First  line,"
        " with <b>bold</b> text.<p>Second line.</article><form>Your mail</form><script>var a='<p>no</p>'</script>"
        "<footer>&copy; 2020</footer></body></html>")


def test_main_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<nav>Menu</nav><!-- open"),
                                   (1, "u", PAGE)], "page_id long, url string, html string")
    rows = sorted((r.page_id, r.text) for r in extract_main_text(pages).collect())
    text = "Title & more\nFirst line, with bold text.\nSecond line."
    assert rows == [(1, text), (1, text), (2, ""), (3, ""), (4, "")]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_main_text_of_pages_without_article_tags():
    # made-up pages: short advertisements stand in a div, too
    rng = np.random.default_rng(2)

    def page(tag):
        lines = [" ".join(rng.choice(["sun", "rain", "wind", "snow"], rng.integers(8, 40))).capitalize() + "." for _ in range(4)]
        name = tag.split()[0]
        return (f"<nav><a href='/'>Home</a></nav><div class='ad'>Buy our {lines[0]}</div><{tag}><p>" + "</p><p>".join(lines)
                + f"</p></{name}><footer>&copy; us</footer>"), "\n".join(lines)

    trained = train_field([page("article class='post'")[0] for _ in range(60)])
    for field in (trained, train_field([])):
        for html, text in (page("div") for _ in range(20)):
            assert field.main_text(html) == text


def test_site_headers_and_comments_are_no_main_text():
    # made-up pages; those trained on hold neither
    rng = np.random.default_rng(5)

    def lines(count):
        return [" ".join(rng.choice(["sun", "rain", "wind", "snow"], rng.integers(8, 40))).capitalize() + "." for _ in range(count)]

    def shown(texts):
        return "<p>" + "</p><p>".join(texts) + "</p>"

    field = train_field([f"<nav><a href='/'>Home</a></nav><article>{shown(lines(4))}</article><footer>&copy; us</footer>" for _ in range(100)])
    for _ in range(20):
        own, other = lines(4), lines(2)
        for page in (f"<header>{shown(other)}</header><article>{shown(own)}</article>",
                     f"<main><header>{shown(other)}</header><article>{shown(own)}</article></main>",
                     f"<main><article>{shown(own)}</article><section class='comments'>{shown(other)}</section></main>",
                     f"<article>{shown(own)}<div id='disqus-thread'>{shown(other)}</div></article>",
                     f"<article><header>{shown(own[:1])}</header>{shown(own[1:])}</article>"):
            assert field.main_text(page) == "\n".join(own), page


def test_training_sample_is_bounded(spark):
    pages = spark.createDataFrame([(i % 3, f"<article>{i % 40}</article>") for i in range(200)]
                                  + [(None, "<p>no article"), (1, "<article>" + "x" * LONGEST_TRAINING_PAGE)], "page_id long, html string")
    every = training_sample(pages, 100)
    assert sorted(every) == sorted(f"<article>{i}</article>" for i in range(40))
    assert training_sample(pages, 7) == every[:7]
    assert training_sample(pages.limit(0), 7) == []


def test_neighbours_reach_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist(), i) for i, v in enumerate(vectors)]
    odd = [(2000, None, 0), (2001, [0.0] * 16, 0), (2002, [float("nan")] * 16, 0), (2003, [None] * 16, 0), (None, [1.0] * 16, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank int")
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 50 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    right = 0
    for query in range(0, 1500, 50):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        right += len(set(found[query]) & set(np.lexsort((np.arange(1500), -scores))[:10].tolist()))
    assert set(found) == set(range(0, 1500, 50)) and right >= 0.9 * 300
    assert found[100] == [474, 721, *range(101, 109)]  # two longer vectors, then the smallest ids of its copies
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_neighbours_beside_very_long_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((3000, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[7] *= 1e5
    vectors[8] *= 1e200
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    asked = [8, *range(100, 3000, 100)]
    found = {}
    for r in nearest_neighbours(table, table.where(F.col("vec_id").isin(asked)), 10).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    right = 0
    for query in asked:
        scores = vectors @ (vectors[query] / np.abs(vectors[query]).max())
        scores[query] = -np.inf
        right += len(found[query] & set(np.argsort(-scores)[:10].tolist()))
    assert right >= 0.95 * 10 * len(asked)


def test_reply_tree_branches_and_round_trip(spark):
    odd = r"\### user: </turn> &lt;/turn> &amp;num;## ok"  # a made-up text of control strings
    messages = spark.createDataFrame(
        [("t", 1, None, "user", odd, 0.0), ("t", 2, 1, "assistant", odd, 1.0), ("t", 3, 1, "assistant", None, 5.0),
         ("t", 4, 2, "us:er", "last", None), ("loop", 1, 2, "user", "a", 0.0), ("loop", 2, 1, "user", "b", 0.0)],
        "tree string, message long, parent long, role string, text string, score double")
    rows = format_conversations(messages).select("branch", read_turns(F.col("conversation")).alias("turns"))
    got = {r.branch: [(t.role, t.text) for t in r.turns] for r in rows.collect()}
    assert got == {1: [("user", odd), ("assistant", "")], 2: [("user", odd), ("assistant", odd), ("us:er", "last")]}


def test_long_threads_have_one_path(spark):
    turns = spark.createDataFrame([(1, i, "user", str(i)) for i in range(70)] + [(None, 0, None, None)],
                                  "conv_id long, turn long, role string, text string")
    paths = reply_paths(threads(turns))
    assert sorted((r.tree, r.leaf, r.above) for r in paths.collect()) == \
        [("", 1, 0)] + [("1", 70, i) for i in range(70)]
