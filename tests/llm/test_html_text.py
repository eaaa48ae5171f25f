"""Main text of made-up pages with everything around an article."""

from tillhouse.llm.html_text import extract_text, main_text, path_scores, blocks

SENTENCE = "A sentence of the article, with a comma and an end. "
PAGE = """<!DOCTYPE html><html><head><title>No title</title><style>p{}</style></head><body class="has-sidebar">
<header><h1>Site name</h1><nav><ul><li><a href="/">Home, sweet home.</a><li><a href="/b">B</a></ul></nav></header>
<div class="cookieNotice">We use cookies, and we need your consent to go on. Really, we do, as we said.</div>
<div id="page"><div class="story"><header-line></header-line><h2>The &amp; <i>title</i></h2>
<p>%s<a href="x">linked</a>&nbsp; words<br>go on
<p>Short.<div class="ad-box">Buy this, buy that, buy all of it now.</div>
<ul><li>One<li>Two &lt;b&gt;</ul><script>if (a < b) { "</p>" }</script>
<p>%s</p><div class="comments"><p>I do not agree, not at all. Never did.</p></div></div>
<aside>Other stories</aside></div><form><label>Mail</label></form><!-- a > b --><footer>&copy; 2024</footer>""" % (
    SENTENCE * 3, SENTENCE * 5,
)


def test_only_the_article_stays():
    first = (SENTENCE * 3) + "linked words go on"
    expected = ["The & title", first, "Short.", "One", "Two <b>", (SENTENCE * 5).strip()]
    assert main_text(PAGE) == "\n\n".join(expected)


def test_a_large_section_does_not_replace_the_article():
    intro, part = (SENTENCE * 2).strip(), (SENTENCE * 4).strip()
    section = "<section>" + f"<p>{part}</p>" * 9 + "</section>"
    page = f"<body><div><h1>Title</h1><p>{intro}</p>{section}<p>{intro}</p></div></body>"
    assert main_text(page) == "\n\n".join(["Title", intro, *[part] * 9, intro])


def test_names_do_not_remove_the_article_or_its_headline():
    text = (SENTENCE * 4).strip()
    article = f'<article><header class="entry-header"><h1>Title</h1></header><p>{text}</p></article>'
    side = '<div class="sidebar"><p>Other stories, and more of them.</p></div>'
    for name in ("content has-sidebar", "widget"):
        assert main_text(f'<body><div class="{name}">{article}{side}</div></body>') == f"Title\n\n{text}"


def test_headings_sections_and_code_stay_whatever_their_names():
    text = (SENTENCE * 4).strip()
    for part, expected in {
        '<h2 id="related-work">Related work</h2>': "Related work",
        '<section id="search-and-rescue"><p>Search and rescue.</p></section>': "Search and rescue.",
        '<section id="comments"><p>On comments.</p></section>': "On comments.",
        '<pre><code>x = 1 <span class="hljs-comment"># one</span> <span class="token comment"># two</span></code></pre>': "x = 1 # one # two",
        "<p>Let <math><mi>x</mi><mo>=</mo><mn>1</mn></math> be.</p>": "Let x=1 be.",
    }.items():
        aside = '<div class="share-links"><p>Share this page, now.</p></div><div class="comments"><p>I agree, fully.</p></div>'
        page = f"<article><p>{text}</p>{part}<p>{text}</p>{aside}</article>"
        assert main_text(page) == f"{text}\n\n{expected}\n\n{text}"


def test_a_title_above_a_byline_stays():
    text = (SENTENCE * 4).strip()
    page = f'<body><ul><li><a href="/">Home</a></ul><h1>Title</h1><p>By A. Writer</p><p>{text}</p><p>{text}</p></body>'
    assert main_text(page) == f"Title\n\nBy A. Writer\n\n{text}\n\n{text}"


def test_scores_prefer_text_to_links():
    page = "<div><p>Text, with marks. And more of it, too.</p><ul><li><a>Some words here to click on</a></li></ul></div>"
    scores = path_scores(blocks(page))
    assert scores["div", "p"] > 3 * scores["div", "ul", "li"]


def test_odd_pages(spark):
    pages = [None, "", "plain text\n only", "<p>a", "</p></div>x", "<div", "<a href='>", "<!-- never closed",
             "<script>x", "<nav><p>menu</p></nav>", "<article><p>Hi</p></article>", "<p>" + "w " * 500_000, "<div>" * 3000 + "deep"]
    rows = [(i, None, h, "other") for i, h in enumerate(pages)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in extract_text(df).collect()}
    assert [got[i].text for i in (0, 1, 2, 3, 4, 8, 9, 10, 12)] == ["", "", "plain text only", "a", "x", "", "", "Hi", "deep"]
    assert got[11].n_chars == 999_999 and len(got) == len(pages)
    assert extract_text(df.limit(0)).count() == 0
