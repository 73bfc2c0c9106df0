from tests.llm.conftest import prose, rows_of
from windowtally.llm.page_text import extract_main_text, page_main_text

#: Made-up pages and the main text each should give.
PAGES = [
    ("<nav>menu</nav><article><h1>A &amp; B</h1><p>one<br>two &nbsp; <b>th</b>ree<p>four</article><footer>x</footer>",
     "A & B\n\none two three\n\nfour"),
    ("<main>text<aside>side</aside> more<div class='post comments'><p>a reader</div><form>f</form></main> after", "text\n\nmore"),
    ("<article>a<script>if (1 < 2) '</p>'</script><style>p{}</style><!-- <p>no</p> -->b", "ab"),
    ("<article><p>cut off <a href=\"x", "cut off"),
    ("<article><div class='heading adaptive'>stays</div><div class='ad'>goes</div><div hidden>goes</div></article>", "stays"),
    ("<article><h2 id='related-work'>Related work</h2><section id='search-algorithm' class='social-history'>kept</section>"
     "<p class='notice'>goes</p><div class='box related-posts'>goes</div></article>", "Related work\n\nkept"),
    ("<h2 id='related-work'>Related work</h2>", "Related work"),
    ("<div class='ad'>goes</div><div id='sidebar'>goes</div><div id='text'>stays</div>", "stays"),
    ("<article><p class='ad'>goes<p>stays<div class=notice>goes</div><p class=ad>goes</article>", "stays"),
    ("<article>text<section id='comments'><p>goes</section><div id=disqus_thread>goes</div></article>", "text"),
    ("<article><a title=it's>one</a> <a title='a > b' href=x>two</a> <b class=\"x'y\">three</b></article>", "one two three"),
    ("<article><div class='mt-4 hidden md:block'>a</div><p data-title='The hidden garden'>b<p hidden>goes</article>", "a\n\nb"),
    ("<article class='post has-sidebar'><ul><li class=ad>goes<li>a<li>b</ul><p style='display: none'>goes</p>c</article>", "a\n\nb\n\nc"),
    ("<article><pre>x = 1 <span class='comment'># stays</span></pre></span> end</article>", "x = 1 # stays\n\nend"),
    ("<article></article>", ""), ("", ""), (None, ""), ("plain &lt;text&gt; only", "plain <text> only"),
]


def extracted(spark, rows):
    return rows_of(extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).select("page_id", "text"))


def test_markup_settles_pages_with_an_article(spark):
    rows = [(i, f"http://h{i}.example/", page) for i, (page, _) in enumerate(PAGES)]
    assert extracted(spark, rows) == sorted([(i, text) for i, (_, text) in enumerate(PAGES)], key=repr)


def test_runs_that_a_host_repeats_go_from_pages_without_an_article(spark, rng):
    banner = "all our offers and prices at one glance here"
    texts = [prose(rng, 40) for _ in range(3)]
    page = "<body><div>{}</div><div>{}</div></body>".format
    rows = [(i, "http://shop.example/x", page(banner, text)) for i, text in enumerate(texts)]
    rows += [(3, "http://other.example/", page(banner, texts[0])), (4, None, page(banner, "own words")), (0, *rows[0][1:])]
    expected = [*enumerate(texts), (0, texts[0]), (3, f"{banner}\n\n{texts[0]}"), (4, f"{banner}\n\nown words")]
    assert extracted(spark, rows) == sorted(expected, key=repr)


def test_shared_phrases_and_versions_of_a_page_keep_their_text(spark, rng):
    phrase = "as we have seen in the last chapter"
    texts = [f"{prose(rng, 20)} {phrase} {prose(rng, 20)}" for _ in range(5)]
    rows = [(i, "http://a.example/", f"<div>{text}</div>") for i, text in enumerate(texts)]
    body = prose(rng, 60)
    rows += [(10 + i, "http://b.example/", f"<p>{body}</p><p>Printed on day {i}</p>") for i in range(4)]
    expected = [*enumerate(texts), *((10 + i, f"{body}\n\nPrinted on day {i}") for i in range(4))]
    assert extracted(spark, rows) == sorted(expected, key=repr)


def test_long_runs_go_from_blocks_that_differ_elsewhere(spark, rng):
    terms, texts = prose(rng, 35), [prose(rng, 90) for _ in range(4)]
    rows = [(i, "http://a.example/", f"<p>{text}</p><p>Page {i} {terms}</p>") for i, text in enumerate(texts)]
    assert extracted(spark, rows) == [(i, f"{text}\n\nPage {i}") for i, text in enumerate(texts)]


def test_articles_lose_blocks_that_most_articles_of_the_host_hold(spark, rng):
    plea = "if you like our stories please tell all your friends"
    texts = [f"{prose(rng, 60)}\n\n{prose(rng, 40)}" for _ in range(6)]
    article = "<article><p>{}</p><p>{}</p></article>".format
    rows = [(i, "http://a.example/", article(text.replace("\n\n", "<p>"), plea)) for i, text in enumerate(texts)]
    rows += [(10 + i, "http://b.example/", article(text.replace("\n\n", "<p>"), plea)) for i, text in enumerate(texts[:3])]
    expected = [*enumerate(texts), *((10 + i, f"{text}\n\n{plea}") for i, text in enumerate(texts[:3]))]
    assert extracted(spark, rows) == sorted(expected, key=repr)


def test_edited_copies_of_an_article_keep_their_text(spark, rng):
    shared = "\n\n".join(prose(rng, 40) for _ in range(4))
    texts = [f"{prose(rng, 70)}\n\n{shared}" for _ in range(8)]
    rows = [(i, "http://a.example/", f"<article><p>{text.replace(chr(10) * 2, '<p>')}</article>") for i, text in enumerate(texts)]
    assert extracted(spark, rows) == [*enumerate(texts)]


def test_empty_tables_long_pages_and_other_columns(spark, rng):
    text = prose(rng, 200_000)
    rows = [(1, "http://a.example/", f"<p>{text}</p>", 5, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host long, text string")
    assert rows_of(extract_main_text(pages)) == [(1, "http://a.example/", text)]
    assert rows_of(extract_main_text(pages.limit(0))) == []


def test_one_row_per_page_of_the_tables(spark, odd_tables):
    pages = spark.read.parquet(f"{odd_tables}/pages.parquet")
    found = page_main_text(spark, odd_tables)
    assert found.count() == pages.count() and found.where("text is null or n_chars <> length(text)").count() == 0
