"""Text that page extraction must keep or drop. All pages are made up."""

import pytest

from racelake.llm.html_text import _main_text, extract_main_text

LONG = "long words " * 50


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<article><p>A</p><svg-icon></svg-icon><p>B</p></article>", "A\nB"),
        ("<article><p>A</p><svg/><p>B</p><svg class='x' /><p>C</p></article>", "A\nB\nC"),
        ("<article><p>A</p><svg><title>icon</title></svg><p>B</p></article>", "A\nB"),
        ("<article><p>A</p><button-group><p>B</p></button-group></article>", "A\nB"),
        ("<p>one <my-tip>and</my-tip>\n two</p><cookie-banner>no</cookie-banner>", "one and two"),
        (f"<p>Short.</p><div class='site-footer'>{LONG}</div>", "Short."),
        ("<div class='layout has-sidebar'><p>T</p><div class='sidebar'>no</div></div>", "T"),
        ("<form id='aspnetForm'><p>T</p><form class='search'>no</form></form>", "T"),
        ("<script>if (a < b) x</script ><style>p{}</style><p>T", "T"),
    ],
)
def test_pages(page, text):
    assert _main_text(page, set()) == text


def test_repeated_notice_in_articles(spark):
    """A box with the same words on every page of a site goes, though its name
    says nothing; the article and boxes that differ stay."""

    def page(i, notice="Read our rules before you go on."):
        return f"<article><h1>Title {i}</h1><div class='b1'>{notice}</div><p>{f'body{i} ' * 30}</p><div class='b2'>fact {i}</div></article>"

    rows = [(i, f"http://a.example/{i}", page(i), "kept") for i in range(6)]
    rows += [(10 + i, "http://few.example/", page(i), "kept") for i in range(2)]
    # Pages that share a whole article keep it.
    rows += [(20 + i, "http://same.example/", f"<article><div class='c'>{LONG}</div></article><footer>{i}</footer>", "kept") for i in range(6)]
    rows += [(30, None, None, "kept"), (31, "http://a.example/x", "", "kept")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, _html string")
    found = extract_main_text(pages)
    assert found.columns == [*pages.columns, "text"]
    text = {r.page_id: r.text for r in found.collect() if r._html == "kept"}
    assert len(text) == len(rows)
    assert text[3] == f"Title 3\n{('body3 ' * 30).strip()}\nfact 3"
    assert "Read our rules" in text[11] and text[22] == LONG.strip() and text[30] == text[31] == ""
    assert extract_main_text(pages.limit(0)).count() == 0
