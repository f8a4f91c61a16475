import math
from itertools import product

from rateflow.llm import url_filter

RULES = [("block", "net", "/"), ("allow", "good.net", "/en/"), ("block", "shop.com", "/de/")]


def test_split_is_the_most_probable_one():
    words = {w: math.log10(p) for w, p in {"book": 0.1, "shop": 0.1, "books": 0.05, "hop": 0.02, "a": 0.1}.items()}
    worth = lambda w: words.get(w, -3 - 1.5 * len(w))
    for name in ("bookshop", "bookshopa", "xbook", "zzz", "a"):
        best = max(
            ("".join(c + " " * gap for c, gap in zip(name, [*gaps, False], strict=True)).split() for gaps in product((False, True), repeat=len(name) - 1)),
            key=lambda ws: sum(map(worth, ws)),
        )
        assert sum(map(worth, url_filter.split(name, words, -3))) == sum(map(worth, best))


def test_rules_and_classifier(spark):
    urls = [
        ("http://a.good.net/en/x", "good.net/en/", "allow"), ("http://good.net/fr/", "net/", "block"), ("http://shop.com/de/1?x", "shop.com/de/", "block"),
        ("HTTP://Shop.COM/en/", None, "allow"), ("http://notgood.network/", None, "allow"), ("http://best-casinopoker.com/slots", None, "block"),
        ("http://xnet/", None, "allow"), (None, None, None), ("no scheme", None, None), ("http://net?q=/", None, None),
    ]
    pages = [(k, u, "<title>Garden news and books</title>") for k, (u, _, _) in enumerate(urls)]
    more = [(100 + k, f"http://{w}.com/{k}", None) for k, w in enumerate(["gardennews", "booknews", "casinopoker", "garden"] * 25)]
    df = spark.createDataFrame(pages + more, "page_id long, url string, html string")
    got = {r.page_id: r for r in url_filter.judge(df, url_filter.train(df), RULES).collect()}
    assert len(got) == len(pages) + len(more)
    for k, (_, rule, verdict) in enumerate(urls):
        assert got[k].rule == rule and got[k].verdict in ((verdict,) if verdict else ("allow", "block")), urls[k]
    assert (got[3].host, got[3].path, got[7].host, got[8].path, got[9].host) == ("shop.com", "/en/", "", "", "net")


def test_rare_words_count(spark):
    """Made-up urls: a word that is rarer than 21,000 others splits names and decides."""
    letters = "bcdfghjklm"
    filler = ["".join(letters[int(d)] for d in f"{k:05d}") for k in range(21_000)]
    rows = [(k, "http://garden/" + "/".join(filler[k % 100 :: 100]), " ".join(["<title>", *filler[k % 100 :: 100], "</title>"])) for k in range(300)]
    rows += [(500 + k, "http://quixzy-casino/", "<title>quixzy</title>") for k in range(2)]
    asked = [(1_000, "http://quixzyquixzy/"), (1_001, "http://garden/"), (1_002, "http://garden/" + "y" * 9_000)]
    model = url_filter.train(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = url_filter.judge(spark.createDataFrame(asked, "page_id long, url string"), model, []).collect()
    assert {r.page_id: r.verdict for r in got} == {1_000: "block", 1_001: "allow", 1_002: "allow"}


def test_columns_of_the_same_names(spark):
    df = spark.createDataFrame([(1, "http://a.com/b", "<title>a</title>", 5, "x"), (1, "http://a.com/b", None, 6, "y")], "page_id long, url string, html string, n long, word string")
    got = url_filter.judge(df, url_filter.train(df), RULES).collect()
    assert sorted((r.page_id, r.n, r.word, r.host) for r in got) == [(1, 5, "x", "a.com"), (1, 6, "y", "a.com")]


def test_empty_tables(spark):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_filter.judge(df, url_filter.train(df), RULES).count() == 0
