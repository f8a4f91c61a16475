import pytest

from rateflow.llm import main_text

PAGE = """<!doctype html><html><head><title>T</title><style>p {{}}</style></head><body><nav><a href="/">Home</a></nav>
<div class="post-{0} story"><h1>Title &amp; more {0}</h1><p>First   <b>para</b>graph, long enough to count as running text.</p>
<script>var x = "<p>no</p>";</script><p>Second&nbsp;one &lt;here&gt; &#233;.</p><div class="share">Share this</div></div>
<div class="comments"><p>{1}</p></div><footer>Imprint</footer></body></html>"""
TEXT = "Title & more {0}\nFirst paragraph, long enough to count as running text.\nSecond one <here> é."


def extract(spark, rows):
    found = main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(r.n_chars == len(r.text) for r in found)
    return {r.page_id: r.text for r in found}


def test_articles_without_what_surrounds_them(spark):
    got = extract(spark, [(k, f"http://a.org/{k}", PAGE.format(k, "A reader's opinion. " * 40)) for k in range(5)])
    assert got == {k: TEXT.format(k) for k in range(5)}


def test_a_host_decides_together(spark):
    """One page's largest container is a list of links to read next; the host's other pages outvote it."""
    page = '<body><div class="story"><p>{}</p></div><div class="more"><p>{}</p></div></body>'
    rows = [(k, "http://a.org/", page.format("An article of some length. " * 9, "Next")) for k in range(6)]
    rows.append((9, "http://a.org/x", page.format("Short article.", "Read this next. " * 20)))
    assert extract(spark, rows)[9] == "Short article."


def test_headings_and_sections_beside_the_longest_part(spark):
    long, short = "A sentence of the long part. " * 20, "A sentence of another part. " * 3
    links = '<div class="next"><a href="/a">Another article to read</a> <a href="/b">One more</a></div>'
    article = f'<article><h1>Title</h1><p>Lead</p><div class="body"><p>{long}</p></div></article>'
    parts = f'<div class="post"><h1>Title</h1><div class="intro">{short}</div><div class="body">{long}</div><section class="end">{short}</section></div>'
    rows = [(k, f"http://{host}.org/{k}", f"<body>{page}{links}</body>") for host, page in (("a", article), ("b", parts)) for k in [ord(host), ord(host) + 9]]
    got = extract(spark, rows)
    assert got[ord("a")] == f"Title\nLead\n{long.strip()}"
    assert got[ord("b")] == "\n".join(["Title", short.strip(), long.strip(), short.strip()])


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "http://b.org", ""), (3, None, "plain text  only"), (4, "x", "<p>unclosed <b>tag"), (5, "y", "<div" * 10_000), (6, None, "a<br>b < c")]
    got = extract(spark, rows)
    assert (got[1], got[2], got[3], got[4], got[6]) == ("", "", "plain text only", "unclosed tag", "a b < c")
    assert extract(spark, []) == {}


@pytest.mark.parametrize("body", ["has-sidebar", "right-sidebar", "comments-open", "header-fixed", "w-2/3 has-sidebar"])
def test_names_of_a_layout_hide_no_article(spark, body):
    story = "An article of some length. " * 9
    links = '<div class="next">' + '<a href="/x">Read this next, it is long enough</a> ' * 30 + "</div>"
    page = f'<body class="{body}"><div class="{body.replace("right", "has")}"><article class="post comments-open"><p>{story}</p></article></div>{links}'
    page += '<div class="site-header">Menu</div><ul class="sidebar-left"><li>Widget</li></ul></body>'
    assert extract(spark, [(k, "http://a.org/", page) for k in range(3)]) == dict.fromkeys(range(3), story.strip())
