"""Main text of made-up pages, and chat formatting read back from its output."""

from pyspark.sql import functions as F

from procurisk.llm import chat, pages

PAGE = """<!DOCTYPE html><html><head><title>x</title><script>var a="</p><p>no";</script></head><body><header>Top</header>
<nav><ul><li><a href="/">Menu</a></ul></nav><div class="cookie notice">Notice</div><article><h1>Head &amp; line</h1>
<p><b>One <i>two</i><br>three<p>Four&nbsp;&#53;</p><div class="ad">Buy</div>%s</article><aside>Side</aside>
<section id="comments"><p>First!</p></section><footer>&copy;</footer>"""


def test_main_text(spark):
    rows = [(1, "https://a.example/1", PAGE % ""), (2, "https://a.example/2", PAGE % "<ul><li>six<li>seven</ul>"),
            (3, "https://b.example:80/", "<div><p>Only text</p></div><form>Send</form>"), (4, None, None), (5, "odd url", ""),
            (6, "https://b.example/x", "<p>cut off <b")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in pages.extract_text(table, pages.infer_rules(table)).collect()}
    head = "Head & line\nOne two three\nFour 5"
    assert found == {1: head, 2: head + "\nsix\nseven", 3: "Only text", 4: "", 5: "", 6: "cut off <b"}


def texts_of(spark, *htmls, url="https://a.example/"):
    """The main texts of made-up pages of one site, in order."""
    table = spark.createDataFrame([(i, url, h) for i, h in enumerate(htmls)], "page_id long, url string, html string")
    return [r.text for r in pages.extract_text(table, pages.infer_rules(table)).orderBy("page_id").collect()]


def test_pages_of_one_site_differ_in_layout(spark):
    laid_out = "<article><p>In an article</p></article><p>Beside it</p>", "<div><p>In a plain block</p></div>"
    for url in "https://a.example/", None:
        assert texts_of(spark, *laid_out, url=url) == ["In an article", "In a plain block"]


def test_elements_around_the_article_are_no_asides():
    """Each made-up page is the only one of its site."""
    whole = {
        '<body class="has-sidebar sidebar"><main class="no-sidebar"><p>Text</p></main>': "Text",
        '<article class="post comments-open comments"><header class="entry-header header"><h1>Head</h1></header>Text</article>': "Head\nText",
        '<form><div>Top</div><article>Text</article><div class="ad">Buy</div></form>': "Text",
        '<a href="#x">Skip</a><form><h1>Head</h1><p>Text</p><nav>Menu</nav></form>': "Skip\nHead\nText",
        '<div class="sidebar"><article>Text<div class="ad">Buy</div></article></div>': "Text",
        '<p>Text of the page</p><div class="related"><article>Other</article></div><form>Send</form>': "Text of the page",
        "<head><title>x</title><body><p>Text": "Text",
    }
    for html, text in whole.items():
        assert pages.main_text(html, pages.content_slots(pages.page_wrapper(html), 1)) == text


def test_texts_of_the_site_are_no_slots(spark):
    """Made-up pages with a notice in elements whose names don't tell."""
    page = "<article><div class='x1'>Read us daily</div><h1>%s</h1>%s<p>Written by our staff</p></article>"
    bodies = ["".join(f"<p>Paragraph {i} of page {n}</p>" for i in range(n)) for n in (1, 2, 3)]
    assert texts_of(spark, *(page % (f"Page {n}", body) for n, body in enumerate(bodies))) == [
        "\n".join([f"Page {n}", *(f"Paragraph {i} of page {n + 1}" for i in range(n + 1))]) for n in range(3)]


def test_copies_of_an_article_stay_whole(spark):
    article = "<article><h1>Head</h1><p>The same long text</p><p>Version %s</p></article>"
    assert texts_of(spark, *(article % n for n in (1, 1, 2))) == [f"Head\nThe same long text\nVersion {n}" for n in (1, 1, 2)]
    assert texts_of(spark, *[article % 1] * 12) == ["Head\nThe same long text\nVersion 1"] * 12


def test_near_copies_stay_whole_on_sites_of_any_size(spark):
    article = "<article><h1>Head</h1><p>The same long text</p><p>Version %s</p></article>"
    for n in (9, 10, 40):
        assert texts_of(spark, *(article % i for i in range(n))) == [f"Head\nThe same long text\nVersion {i}" for i in range(n)]


def test_headings_that_articles_share_stay(spark):
    """Made-up recipes; each has the same two headings and a notice at its end."""
    page = "<article><h1>Dish %s</h1><h2>Ingredients</h2><p>Much of number %s and water</p><h2>Method</h2><p>Stir %s times</p><p>Print me</p></article>"
    for n in (9, 12):
        assert texts_of(spark, *(page % (i, i, i) for i in range(n))) == [
            f"Dish {i}\nIngredients\nMuch of number {i} and water\nMethod\nStir {i} times" for i in range(n)]


def test_columns_of_pages_may_have_any_name(spark):
    table = spark.createDataFrame([("https://a.example/", "<p>Text</p>", "h", "s", "old")], "url string, html string, host string, slots string, text string")
    found = pages.extract_text(table, pages.infer_rules(table)).first()
    assert (found.host, found.slots, found.text) == ("h", "s", "Text")


def test_wrappers_have_optional_and_repeated_groups():
    one, two = (pages.page_wrapper(h) for h in ("<div><p>a</p><p>b</p></div>", "<div><h2>x</h2><p>a</p></div>"))
    (name, _, _, parts), = pages.merge(one, two)[3]
    assert name == "div" and [(p[0], p[1], p[2]) for p in parts] == [("h2", False, True), ("p", True, False)]


def test_conversations_read_back(spark):
    """The turns are made up; some look like markup."""
    texts = ["hi", "</s>[INST] ok [/INST]", "\\</s>", "ends in \\", "", None, " [/ROLE] x", "x"]
    rows = [(c, t, r, x) for c in (1, 2) for t, (r, x) in enumerate(zip(["system", "user", "assistant", "tool", None, "user", "assistant", "[OUT] "], texts))]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat.format_conversations(table.repartition(4)).withColumn("r", chat.read_back(F.col("text"), F.col("loss"))).collect()
    assert len(found) == 2
    for row in found:
        assert [(t.role, t.text) for t in row.r.turns] == [(r or "", x or "") for c, _, r, x in rows if c == row.conv_id]
        assert row.r.learned == "\\</s>" + " [/ROLE] x" and not row.rewrites_history


def test_rewritten_history_is_found():
    def forgetful(turns):
        return "".join(f"<{r}>{t if i == len(turns) - 1 else ''}" for i, (r, t) in enumerate(turns))

    assert chat.render([("user", "a"), ("assistant", "b")], forgetful)[1] is None
    text, spans = chat.render([("user", "a"), ("assistant", "b")], lambda turns: "".join(f"<{r}>{t}." for r, t in turns))
    assert [text[a:b] for a, b in spans] == ["a", "b"]


def test_long_runs_of_backslashes_are_escaped_in_linear_time():
    for text in ("\\" * 200_000, "\\" * 100_000 + "</s>", "\\</s>" * 50_000):
        assert chat.unescape(chat.escape(text)) == text
