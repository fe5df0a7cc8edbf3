from tenure.llm.main_text import extract_main_text, page_blocks

# Pages made up for the tests.
PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- <p>gone</p> -->
<div class="ad">Buy</div><div class="post-body-%d"><h1>A &amp; B</h1><p>One <b>bold</b>er<br>line&nbsp;&#33;<p>Two
 three</p><form><p>Mail?</p></form><div class="comments"><p>First!</p></div></div>
<div class="sidebar"><p>%s</p></div><footer>&copy;</footer></body></html>"""
TEXT = "A & B\n\nOne bolder line !\n\nTwo three"


def test_article_without_its_surroundings(spark):
    rows = [(i, f"https://a.example/{i}", PAGE % (i, "much longer text beside it " * i)) for i in range(5)]
    article = "<body><div class='box'>Notice</div><article><header><h1>T</h1></header><p>x &lt; y < z</p></article>"
    rows += [(10, "http://b.example/", article), (11, "http://b.example/?q", "<nav>only</nav>"), (12, None, None)]
    rows += [(13, "http://b.example/z", "<body><article><p>cut of"), (14, "", ""), (10, "http://b.example/", article)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {(r["page_id"], r["url"]): r["text"] for r in extract_main_text(df).collect()}
    assert {k[0]: v for k, v in got.items()} == {
        **{i: TEXT for i in range(5)}, 10: "T\n\nx < y < z", 11: "", 12: "", 13: "cut of", 14: ""
    }
    assert extract_main_text(df).count() == len(rows) and extract_main_text(df.limit(0)).count() == 0


def test_unclosed_markup():
    assert page_blocks("a<!-- b") == [((), "a")]
    assert page_blocks("<p>a</p><script>b") == [((), "a")]
    assert page_blocks('<p>a</p><p class="b') == [((), "a")]


def test_whole_text_without_an_article_element(spark):
    lead, story = "lead " * 40, "story " * 50
    both = f"<body><div class=content><div class=lead>{lead}</div><div class=story>{story}</div></div>"
    wrapped = f"<body><div class='content-sidebar-wrap'><article>{story}</article><div class=sidebar>x</div></div>"
    short = f"<body><div class=story>a</div><div class=other>{lead}</div>"
    story_only = f"<body><div class=story>{story * 9}</div>"
    pages = [("a", both), ("b", wrapped), ("c", f"<p>{lead}<p>{story}"), ("d", story_only), ("d", short)]
    rows = [(i, f"http://{host}.example/", page) for i, (host, page) in enumerate(pages)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in extract_main_text(df).collect()}
    lead, story, longer = lead.strip(), story.strip(), (story * 9).strip()
    assert got == {0: f"{lead}\n\n{story}", 1: story, 2: f"{lead}\n\n{story}", 3: longer, 4: lead}


def test_a_long_page_does_not_change_the_others(spark):
    story = "story " * 60
    page = f"<body><div class=box>Weather: sunny</div><article>{story}</article><div class=box>Top ten cars</div></body>"
    long = f"<body><p>{'other words ' * 900}</p><p>{'and more ' * 900}</p></body>"
    rows = [(i, "http://e.example/", page) for i in range(3)] + [(3, "http://e.example/", long)]
    for some in (rows, rows[2:]):
        df = spark.createDataFrame(some, "page_id long, url string, html string")
        got = {r["page_id"]: r["text"] for r in extract_main_text(df).collect()}
        assert got.pop(3) == f"{('other words ' * 900).strip()}\n\n{('and more ' * 900).strip()}"
        assert set(got.values()) == {story.strip()}
