"""Markdown of small HTML pages."""

import pytest

from quire.sources.formats.html import read_html


@pytest.mark.parametrize("page, markdown", [
    ("<p>See <a href='/a b'>the <b>new</b> page</a>, <em> soon </em>.</p>", "See [the **new** page](/a%20b), *soon* ."),
    ("<ul><li><p>one</p><li>two<ol><li>deep<li>er</ol></ul>after", "- one\n\n- two\n\n  1. deep\n\n  2. er\n\nafter"),
    ("<table><tr><th>a<th><th>c<tr><td><td>2|3<td>4</table>", "| a |  | c |\n| --- | --- | --- |\n|  | 2\\|3 | 4 |"),
    ("<table><tr><td>x<td><h2>Head</h2>y</table>z", "| x |\n| --- |\n\n## Head\n\n| y |\n| --- |\n\nz"),
    ("<h2>One<br>line</h3><p>text", "## One line\n\ntext"),
    ("<h1>Open<p>text<h4><div>Inner</div></h4>", "# Open\n\ntext\n\n#### Inner"),
    ("<h3>An <i>old</i> <a href='/x'>link</a></h3>", "### An old link"),
    ("<p>a<noscript><p>hidden</p></noscript><p>b", "a\n\nb"),
    ("<p>a<noscript><p>shown<p>b", "a\n\nshown\n\nb"),
    ("<script>var s='</p>';</script><style>p{}</style><p>a &lt; b", "a < b"),
    ("<b>never closed <p>next", "never closed\n\nnext"),
    ("<table><tr><td><p>a</p><p>b</p></td></tr></table>", "| a b |\n| --- |"),
    ("", ""),
])
def test_markdown(page, markdown):
    assert read_html(page)[1] == markdown


def test_titles():
    assert read_html("<title> A &amp; B </title><p>x") == ("A & B", "x")
    assert read_html("<title>Open<body><p>x</p>") == ("Open", "x")
    assert read_html("<p>x") == (None, "x")
