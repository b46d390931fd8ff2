import html
import re

from sitestream.llm import page_text

PAGE = (
    '<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body><header>Site</header>'
    '<nav><ul><li><a href="/">Home</a></li></ul></nav><!-- x --><div class="cookie-notice">We use cookies</div><{tag}><h1>Head &amp; more</h1>'
    '<p><b>One\n  two<br>three<p>Four &lt;b&gt; &am</p><div class="ad">Buy</div><form>Name</form><ul><li>x<li>y</ul>{tail}</{end}><aside>Side</aside><footer>&copy; me</footer>'
)
TEXT = "Head & more\n\nOne two three\n\nFour <b> &am\n\nx\n\ny"


def run(spark, pages):
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, page struct<url: string, html: string>").select("page_id", "page.*")
    return {r.page_id: r.text for r in page_text.extract(table).collect()}


def test_text_of_the_article_only(spark):
    article = PAGE.format(tag="article", end="article", tail='<section id="comments">Nice!</section>')
    plain = [PAGE.format(tag='div class="body"', end="div", tail=f"<p>{'more ' * k}end</p>") for k in range(40, 45)]
    pages = [("http://a.example/1", article), ("https://u@b.example:80/x", article), *((f"http://c.example/{i}", p) for i, p in enumerate(plain)), (None, article), ("odd", None), ("http://a.example", "")]
    got = run(spark, pages)
    assert got[0] == got[1] == got[7] == TEXT and got[8] == got[9] == ""
    assert [got[i] for i in range(2, 7)] == [f"{TEXT}\n\n{'more ' * k}end" for k in range(40, 45)]


def test_broken_markup_does_not_stop_it(spark):
    odd = ["<", "<p", "text only", "<p a='>x</p>", "<!-- open", "<script>", "</p></p><p>a</div>b", "&#0;&#xD800;&bogus;", "<article>" * 300 + "deep", "<p '\"" * 3000]
    got = run(spark, [(f"http://{i}.example/", h) for i, h in enumerate(odd)])
    assert len(got) == len(odd) and got[2] == "text only" and got[6] == "a\n\nb" and got[8] == "deep"


def test_names_of_wrappers_and_headings_do_not_drop_the_article(spark):
    article = '<article><h1>Title</h1><p>Text</p><h2 id="related-work">Related work</h2></article>'
    pages = [
        f'<body class="single has-sidebar">{article}</body>', f'<main class="content with-sidebar">{article}</main>', f'<div class="has-sidebar"><form>{article}</form></div><div id="comments">Nice</div>',
        '<header>Site</header><div class="with-sidebar"><h1>Title</h1><p>Text</p><h2>Related work</h2></div>', f'{article}<div id="comments"><article>{"Nice " * 50}</article></div>',
    ]
    assert set(run(spark, [(f"http://{i}.example/", p) for i, p in enumerate(pages)]).values()) == {"Title\n\nText\n\nRelated work"}


def test_only_what_is_hidden_goes_with_its_tag(spark):
    page = '<article><svg class="icon"/><p>One</p><svg><text>no</text></svg><figure><figcaption>Caption</figcaption></figure><button>no</button><object><p>Two</p></article>'
    assert run(spark, [("http://a.example/", page)]) == {0: "One\n\nCaption\n\nTwo"}


def test_title_and_lead_beside_the_body_stay(spark):
    page = '<body><header>Site</header><div class="post"><h1>Title {0}</h1><p>Lead {0}</p><div class="body"><p>{1}</p></div></div></body>'
    pages = [("http://a.example/", page.format(i, f"text {i} " * 50)) for i in range(4)] + [("http://b.example/", page.format(4, "text 4 " * 50))]
    assert run(spark, pages) == {i: f"Title {i}\n\nLead {i}\n\n{(f'text {i} ' * 50).strip()}" for i in range(5)}


def test_one_page_of_another_layout_does_not_widen_the_others(spark):
    page = "<body><div>Site name</div><p>Welcome</p>{}</body>"
    bodies = [*(f"<article><p>Text {i}</p></article>" for i in range(3)), "<article>A</article><article>B</article>", "<p>No article</p>"]
    got = run(spark, [("http://a.example/", page.format(b)) for b in bodies])
    assert got == {0: "Text 0", 1: "Text 1", 2: "Text 2", 3: "A\n\nB", 4: "Welcome\n\nNo article"}


def test_site_header_goes_and_that_of_an_article_stays(spark):
    pages = ["<body><header>Site name</header><h1>Title</h1><p>Text</p>", "<header><p>Site</p></header><article><header><h1>Title</h1></header><p>Text</p></article>"]
    assert set(run(spark, [(f"http://{i}.example/", p) for i, p in enumerate(pages)]).values()) == {"Title\n\nText"}


def test_parts_that_all_pages_of_a_host_share_are_template(spark):
    page = "<body><div>Read us daily</div><h1>Title {0}</h1><p>Text {0}</p><p>More {0}</p><div>Made in Ulm</div>"
    got = run(spark, [(f"http://a.example/{i}", page.format(i)) for i in range(4)])
    assert got == {i: f"Title {i}\n\nText {i}\n\nMore {i}" for i in range(4)}
    copies = run(spark, [(f"http://a.example/{i}", page.format(7)) for i in range(4)])
    assert set(copies.values()) == {"Read us daily\n\nTitle 7\n\nText 7\n\nMore 7\n\nMade in Ulm"}


def test_markup_in_quoted_values(spark):
    page = '<article><p>One<img alt="a <b> c"> two</p><p title=\'x > y < z\'>Three</p><p a="open>Four</p><p b="c">Five</p></article>'
    assert run(spark, [("http://a.example/", page)]) == {0: "One two\n\nThree\n\nFour\n\nFive"}


def test_names_count_as_a_whole(spark):
    stays = ["share-price", "notice-of-intent", "has-sidebar", "comment-on-law", "ad-hoc"]
    goes = ["adsbygoogle", "commentlist", "share-buttons", "cookie-notice", "ad ad-slot-2", "related_posts", "site-footer", "x nav-bar"]
    page = "<article><p>Text</p>{}</article>".format("".join(f'<div class="{n}">{n}</div>' for n in stays + goes))
    assert run(spark, [("http://a.example/", page)]) == {0: "\n\n".join(["Text", *stays])}


def test_empty_table_and_clashing_columns(spark):
    table = spark.createDataFrame([("http://a.example/", "<p>x</p>", 1, 2)], "url string, html string, TEXT int, page_slot int")
    out = page_text.extract(table)
    assert out.columns == ["url", "html", "page_slot", "text"] and out.first().text == "x"
    assert page_text.extract(table.limit(0)).collect() == []


def test_every_page_of_the_table(spark, sf01):
    """The pages mark their article, so a pattern can say what is in it."""
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf01}/pages.parquet").collect()}
    for r in page_text.page_texts(spark, sf01).collect():
        inner = re.search(r"<article>(.*)</article>", pages[r.page_id], re.S)[1]
        parts = [" ".join(html.unescape(re.sub(r"<[^>]*>", "", b)).split()) for b in re.split(r"</?(?:p|h1)>", inner)]
        assert r.text == "\n\n".join(p for p in parts if p) and r.n_chars == len(r.text)
