"""Main text of small pages written for the test."""

from trailcount.llm.html_text import extract_text, main_text

ARTICLE = ["A headline of some words", "First paragraph with a link & more.", "Short.", "A last paragraph that is long enough to count as prose."]


def page(before="", inside="", after="", body="article"):
    h, _, b, c = ARTICLE
    return (f"<!DOCTYPE html><title>Site</title><script>var x='</p><p>no';</script><style>p{{}}</style><body>{before}<{body}><h1>{h}</h1>"
            f"<p>First\n paragraph <b>with</b> a <a href='x'>link</a> &amp;&nbsp;more.{inside}<p>{b}</p><p>{c}</p></{body.split()[0]}>{after}")


def test_only_the_article_is_kept():
    around = ("<nav><ul><li><a href='/a'>Home page of this site</a><li>Contact</ul></nav><div class='cookie-notice'><p>We use cookies, please accept them all now.</p></div>"
              "<header><p>Slogan of the whole site in one line</p></header>")
    after = ("<aside><p>Read these other articles, they are long and good too.</p></aside><section id='comments'><p>A reader says that this is a long comment.</p></section>"
             "<form><label>Your mail</label><input></form><footer>&copy; somebody</footer>")
    inner = "<div class='ad'>Buy this wonderful thing now, it is cheap</div><!-- <p>hidden</p> -->"
    for body in ("article", "main", "div class='content'"):
        text = main_text(page(around, inner, after, body))
        assert text == "\n".join([ARTICLE[0], ARTICLE[1], ARTICLE[2], ARTICLE[3]])


def test_lines_beside_left_out_ones_stay():
    aside = "<aside><p>Other</p><p>pages</p><p>to read</p><p>now</p></aside>"
    prose = "<p>" + "A long paragraph of prose. " * 20 + "</p>"
    links = "".join(f"<li><a href='/{i}'>Source {i}</a></li>" for i in range(4))
    for body in ("article", "div"):
        lines = main_text(f"<{body}><h1>News</h1>{aside}{prose}{aside}<ul>{links}</ul>{prose}{aside}<p>The end.</p></{body}>").split("\n")
        assert [x[:8] for x in lines] == ["News", "A long p", *["Source " + str(i) for i in range(4)], "A long p", "The end."]
    assert main_text(f"<article>{prose}<ul>{links}</ul><p>The end.</p></article>").endswith("Source 3\nThe end.")


def test_names_of_a_layout_do_not_exclude_its_content():
    prose = "A long paragraph of prose. " * 5
    for wrapper in ("div class='layout has-sidebar'", "div id='page' class='with-header'", "form id='whole-page'", "section id='related-work'"):
        assert main_text(f"<{wrapper}><article><p>{prose}</p></article></{wrapper.split()[0]}>") == prose.strip()
    assert main_text(f"<div class='sidebar'><main><p>{prose}</p></main></div>") == prose.strip()
    assert main_text(f"<article><p>{prose}</p><section id='related-work'><p>Others</p></section></article>").endswith("Others")
    for name in ("site-footer", "related-posts", "comment-list", "ad-300x250", "wide sidebar"):
        assert main_text(f"<article><p>{prose}</p></article><div class='{name}'><article><p>{prose}</p></article></div>") == prose.strip()


def test_odd_pages_give_a_defined_text(spark):
    rows = [(1, None), (2, ""), (3, "no markup at all"), (4, "<nav>menu</nav>"), (5, "<p>a<p>b" * 3000), (6, "<script>unclosed"), (7, "5 < 6 & 7 > 3"), (7, "<article><p>One word</article>")]
    got = [r.text for r in extract_text(spark.createDataFrame([(*r, "old") for r in rows], "page_id long, html string, text string")).orderBy("page_id", "html").collect()]
    assert got[:4] == ["", "", "no markup at all", ""]
    assert got[4] == "\n".join("ab" * 3000)
    assert got[5:] == ["", "5 < 6 & 7 > 3", "One word"]
