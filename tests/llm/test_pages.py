"""Page text and address rules."""

from parkflow.llm import html_text, url_rules

# A made-up page with every kind of part that is no main text.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="home"><header>Site</header>
<nav><a href="/">Home</a></nav><div class="ad">Buy</div><div class="post-%d"><h2>T&eacute;<i>x</i>t &amp; more</h2>
<div class="wrap"><p>One <b>two</b>three<p>four&nbsp;five<br>six<script>if(a<b)"</p>"</script></div>
<div class="comments"><p>No!</p></div><aside>x</aside><form>f</form></div><div class=sidebar>side</div><footer>f</footer>"""


def test_main_text(spark):
    rows = [(i, f"http://a.example/{i}", PAGE % i) for i in range(4)]
    rows += [(10, "http://a.example/x", "<p>Only <b>this"), (11, None, None), (12, "x", ""), (13, "http://b.example", "a < b &lt; c"),
             (14, "http://b.example", "<!-- x"), (15, "http://b.example", "<p " * 20000)]
    df = spark.createDataFrame([(*r, "y") for r in rows], "page_id long, url string, html string, host string")
    found = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_text(df).collect()}
    text = "Téxt & more One twothree four five six"
    assert {i: found[i] for i in range(4)} == {i: (text, len(text)) for i in range(4)}
    assert [found[i][0] for i in range(10, 16)] == ["Only this", "", "", "a < b < c", "", ""]
    assert html_text.extract_text(df.where("page_id < 0")).count() == 0


def own_text(page: str) -> str | None:
    return html_text.text_from(page, html_text.best_container(page))


def test_article_in_sibling_boxes():
    lead, body = "lead " * 40, "body " * 200
    links = "<div class=more>" + "<a href=/x>Another headline of this site</a> " * 9 + "</div>"
    parts = f"<div class=lead>{lead}</div><div class=text><p>{body}</p></div>"
    for page in (f"<body>{links}<div class=post>{parts}</div>", f"<body>{parts}</body>",
                 f"<body>{links}<div class=post><div class=lead>{lead}</div><div class=a><div class=b>{body}</div></div></div>"):
        assert own_text(page) == (lead + body).strip()
    title = "<div class=post><div class=title><h1><a href=/1>Title</a></h1></div>"
    assert own_text(f"<body>{links}{title}<div class=text>{body}</div></div>{links}") == "Title " + body.strip()
    assert own_text(f"<body><div class=top>Welcome!</div><div class=text>{body}</div>{links}") == body.strip()


def test_article_in_a_box_named_like_an_unwanted_part():
    body, side = "body " * 200, "<div class=sidebar><p>" + "side " * 50 + "</div>"
    for start in ("<div id=content-sidebar-wrap><div class=x>", "<div class='content has-sidebar'><div>", "<article class='post category-social'><div>"):
        assert own_text(f"<body>{start}<p>{body}</div>{side}</div></article>{side}") == body.strip()
    assert own_text(f"<div><p>{body}<span class=ad>Buy <span>this</span> now</span></div>") == body.strip()
    comments = "<div class=comments>" + "<p>Me too! " * 300 + "</div>"
    assert own_text(f"<body><div class=post><p>{body}</p>{comments}</div>") == body.strip()


def test_left_out_end_tags():
    body = "body " * 20
    for page in (f"<div><p class=notice>Old<p>{body}<p>end</div>", f"<div><p class=notice>Old<h2>{body}</h2>end</div>",
                 f"<div><ul><li class=ad>Buy<ul><li>this</ul>now<li>{body}</ul>end</div>", f"<div><ul><li class=ad>Buy</ul><p>{body}<p>end</div>",
                 f"<table><tr><td class=menu>Home<td>{body}<p>end</table>", f"<table><tr class=nav><td>Home<tr><td>{body}<p>end</table>",
                 f"<head><title>T</title><body><p>{body}<p>end"):
        assert own_text(page) == body + "end", page


def test_longest_rule_wins(spark):
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/")]
    urls = {"http://a.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
            "https://example.net/fr": ("example.net", "/fr", "net/", "block"), "http://b.net": ("b.net", "", None, "allow"),
            "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
            "x://example.com/de/?q=://net/": ("example.com", "/de/", "example.com/de/", "block"),
            "example.net/en/": ("", "", None, "allow"), "http:///en/": ("", "/en/", None, "allow"), None: ("", "", None, "allow")}
    df = spark.createDataFrame([(i, u, "z") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(df, rules).collect()}
    assert found == dict(enumerate(urls.values()))
    assert {r.verdict for r in url_rules.judge_urls(df, []).collect()} == {"allow"}
