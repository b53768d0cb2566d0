import html
import re

import pytest

from quire.llm import page_text
from quire.sources.tables import read_table


def marked_article(page):
    """The text of a page's only article element, by its tags alone."""
    inside = re.search(r"<article>(.*)</article>", page or "<article></article>", re.S)[1]
    blocks = re.split(r"</?(?:p|h1)>", re.sub(r"</?b>", "", inside.replace("<br>", " ")))
    lines = [" ".join(html.unescape(b).split()) for b in blocks]
    return "\n\n".join(line for line in lines if line)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_articles_of_sample_pages(spark, data_dir, folder):
    pages = read_table(spark, f"{data_dir}/{folder}", "pages")
    expected = sorted((r["page_id"], str(r["url"]), marked_article(r["html"])) for r in pages.collect())
    found = page_text.extract_pages(pages).collect()
    assert sorted((r["page_id"], str(r["url"]), r["text"]) for r in found) == expected
    assert all(r["n_chars"] == len(r["text"]) for r in found)


LONG = "A sentence of the story that goes on for a while. " * 6
TEXT = LONG.strip()

# Pages made up for the tests.
PAGES = {
    "bare text around the densest part": (
        f"<div>{LONG * 3}<div><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div></div>",
        "\n\n".join([" ".join([TEXT] * 3), TEXT, TEXT, TEXT]),
    ),
    "bare text with marked words above the densest part": (
        f'<div>{LONG * 2}<b>bold</b> end<div><div>{"<p>" + LONG + "</p>"}{("<p>" + LONG + "</p>") * 5}</div></div>'
        '<p>No</p></div><div><a href="a">one</a> <a href="b">two</a></div>',
        "\n\n".join([f"{TEXT} {TEXT} bold end", *[TEXT] * 6]),
    ),
    "text blocks of a page builder": (
        '<div class="builder-widget nav"><a href="a">one</a><a href="b">two</a></div><div class="builder-widget"><h2>Title</h2></div>'
        f'<div class="builder-widget"><p>{LONG}</p></div><div class="builder-widget"><p>{LONG}</p></div>',
        f"Title\n\n{TEXT}\n\n{TEXT}",
    ),
    "named parts of an article": (
        f'<article><h2 class="section-header">Part</h2><div class="notice">{LONG}</div><p>x = <math><mi>y</mi></math></p>'
        f'<div class="promo">No</div><div class="related">{"<a href=a>Another story</a> " * 30}</div>'
        f'<div class="comments">{LONG}</div></article>',
        "Part\n\nx = y",
    ),
    "names that are not about what they mention": (
        f'<article><p>{LONG}</p><p class="related-work">Earlier work.</p><p id="share-price">It fell.</p>'
        '<p class="ad-hoc">No plan.</p><p class="acme-ad">Buy!</p><p class="cookie-bar">Fine?</p></article>',
        f"{TEXT}\n\nEarlier work.\n\nIt fell.\n\nNo plan.",
    ),
    "short article under long comments": (
        f'<div><p>The whole story.</p></div><div class="comments"><p>{LONG * 3}</p><p>{LONG}</p></div>',
        "The whole story.",
    ),
    "short marked article beside a long notice": (
        f'<div class="cookie-notice"><p>{LONG * 3}</p></div><article><p>The whole story.</p></article>',
        "The whole story.",
    ),
    "article in one block of a page builder": (
        f'<article><h2>Part</h2><div class="builder-widget"><p>{LONG}</p></div></article>',
        f"Part\n\n{TEXT}",
    ),
    "densest part of a page without marked articles": (
        '<div>Menu <a href="a">one</a> <a href="b">two</a></div><div><p>First long paragraph of the story.</p>'
        "<p>Second paragraph, long enough too.</p><p>Short.</p></div>",
        "First long paragraph of the story.\n\nSecond paragraph, long enough too.\n\nShort.",
    ),
    "surroundings within the article": (
        '<main class="has-sidebar"><header><h1>Title</h1></header><p>Body &lt;text&gt;\n\t&amp; more<br>here<aside>No</aside>'
        '<form>No</form><div class="shareButtons">No</div><section id="comments"><article>No</article></section></main>',
        "Title\n\nBody <text> & more here",
    ),
    "lists and tables with end tags left out": (
        "<article><ul><li>a<li>b<b>c</b></ul><table><tr><td>1<td>2<tr><td>3</table></article>",
        "a\n\nbc\n\n1 2\n\n3",
    ),
    "text without tags": ("just text", "just text"),
    "nothing but scripts": ("<script>var a = '<p>no</p>'</script><style>p{}</style>", ""),
    "deep nesting": ("<div>" * 5000 + "deep", "deep"),
}


@pytest.mark.parametrize("name", PAGES)
def test_made_up_pages(name):
    page, text = PAGES[name]
    assert page_text.main_text(page) == text
