from vintagelake.llm import pages

LONG = "This paragraph says something at length, and then says a little more of it. " * 3


def test_article_without_boilerplate():
    html = f"""<!DOCTYPE html><html><head><title>Title</title><style>p{{}}</style></head><body>
      <header><h1>Site</h1></header><div class="cookie-notice">We use cookies {LONG}</div>
      <nav><ul><li><a href="/">Home<li><a href="/x">X</ul></nav><!-- note --><div class=ad>Buy {LONG}</div>
      <article><h1>News &amp;\n views</h1><p><b>Bold start<br>next&nbsp;line<p>{LONG}</p><p>Short.</p>
      <script>var t="</p>";</script><ul><li>one<li>two</ul><form>Name <input></form>
      <div id="comments"><p>First! {LONG}</p></div></article>
      <aside>{LONG}</aside><footer>&copy; me {LONG}</footer></body></html>"""
    assert pages.main_text(html) == "\n\n".join(
        ["News & views", "Bold start next line", LONG.strip(), "Short.", "one", "two"])


def test_page_without_article_element():
    html = f"<div><a>Home</a></div><div><a>About</a></div>" + "<div><a>x</a></div>" * 20 + (
        f"<div><p>{LONG}<p>{LONG}<p>So.<p>{LONG}</div>") + "<div><a>y</a></div>" * 20
    text = pages.main_text(html).split("\n\n")
    assert text.count(LONG.strip()) == 3 and "So." in text and len(text) < 12


def test_pages_with_little_besides_their_text():
    for n in (1, 2, 5, 8):
        parts = [f"{i} {LONG}".strip() for i in range(n)]
        assert pages.main_text("".join(f"<p>{x}</p>" for x in parts)).split("\n\n") == parts
        assert pages.main_text("".join(f"<div>{x}</div>" for x in parts)).split("\n\n") == parts
        whole = ["Title", "By me", *parts, "The end."]
        menu = "<ul>" + "<li><a href='/x'>Menu</a>" * 9 + "</ul>"
        html = f"<h1><a href='/'>Title</a></h1><p>By me</p>{''.join(f'<p>{x}</p>' for x in parts)}<p>The end.</p>"
        assert pages.main_text(html).split("\n\n") == whole
        text = pages.main_text(f"<div>{menu}</div><div>{html}</div><div>{menu}</div>").split("\n\n")
        assert [x for x in text if x != "Menu"] == whole and text.count("Menu") < 9


def test_names_that_only_mention_boilerplate():
    for tag, names in (("div", "layout no-sidebar"), ("article", "post has-comments"), ("div", "content-with-ads")):
        html = f'<body><{tag} class="{names}"><p>{LONG}</p></{tag}><div class="comments-list">{LONG}</div>'
        assert pages.main_text(html) == LONG.strip()


def test_steps_grow_in_proportion_to_nesting(monkeypatch):
    closed, close = [], pages.PageLines._close

    def counted(self, depth):
        closed.append(len(self.open) - depth)
        close(self, depth)

    monkeypatch.setattr(pages.PageLines, "_close", counted)
    for unit in ("<b><div>", "<div></i>", "<b><p>", "<p><b></div>"):
        counts = []
        for n in (500, 1000):
            closed.clear()
            assert pages.main_text(unit * n + "deep") == "deep"
            counts.append(len(closed) + sum(closed))
        assert counts[1] <= 2 * counts[0] + 9


def test_odd_pages(spark):
    assert [pages.main_text(h) for h in (None, "", " ", "<", "<p", "<script>x", "plain words")] == [
        "", "", "", "<", "", "", "plain words"]
    for text in ("I <3 you", "1 < 2", "a <- b", "<p>x <= y"):
        assert pages.main_text(text) == text.removeprefix("<p>")
    assert [pages.main_text("text " + x) for x in ("<b", "</p", "<!-- x", "<?php")] == ["text"] * 4
    assert pages.main_text("<article>" + "<div>" * 3000 + "deep") == "deep"
    df = spark.createDataFrame([(1, None, None, "x"), (1, None, None, "x"), (2, "u", "<p>é", "x")],
                               "page_id long, url string, html string, text string")
    rows = sorted(tuple(r) for r in pages.extract_main_text(df).fillna("-").collect())
    assert rows == [(1, "-", "", 0), (1, "-", "", 0), (2, "u", "é", 1)]
    assert pages.extract_main_text(df.limit(0)).collect() == []
