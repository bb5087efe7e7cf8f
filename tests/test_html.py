"""Lenient table extraction on pages built here (made-up content)."""

from __future__ import annotations

from stakeflow.operators import html_rows

PAGE = (
    "<html><head><script>var t = \"</p>\";</script></head><body><!-- c --><p>intro<p><b>note"
    "<table><thead><tr><th>Company</th></tr></thead><tbody>"
    "<tr><td><span><a>Alder &amp; Co</a></span><td><span>Tech</span></td>"
    "<td><span> Sweden</span></td><td><div><a>Fund I</a><a>Fund II</a></div></td>"
    "<td><div><div> Aug 2019 </div></div></td><td><span>Industry, Innovation</span></td></tr>"
    "<tr><td><span>No link</span></td><td> 2011</td><td>EUR&nbsp;5m</td></tr>"
    "</tbody></table></body></html>")


def test_rows_and_cells():
    rows = html_rows.extract_rows(PAGE, "tbody", [(0, "span a"), (1, "td > span"), (2, "td > span"),
                                                  (3, "td div a"), (4, "td div div"), (5, "td span")])
    assert [(i, c) for i, c, _ in rows] == [(0, 6), (1, 3)]
    assert rows[0][2] == ["Alder & Co", "Tech", " Sweden", "Fund I", " Aug 2019 ", "Industry, Innovation"]
    assert rows[1][2] == [None, None, None, None, None, None]


def test_own_text_and_entities():
    rows = html_rows.extract_rows(PAGE, "tbody", [(1, html_rows.OWN_TEXT), (2, html_rows.OWN_TEXT)])
    assert rows[1][2] == [" 2011", "EUR 5m"]


def test_all_but_first_skips_only_page_first_row():
    rows = html_rows.extract_rows(PAGE, "all_but_first", [(0, "span a")])
    assert len(rows) == 2


def test_no_tbody_and_null_html():
    assert html_rows.extract_rows("<table><tr><td>x</td></tr></table>", "tbody", []) == []
    assert html_rows.extract_rows(None, "tbody", []) == []


def test_child_step_requires_parent():
    page = "<table><tbody><tr><td><div><span>deep</span></div></td></tr></tbody></table>"
    assert html_rows.extract_rows(page, "tbody", [(0, "td > span"), (0, "td span")])[0][2] == [None, "deep"]


def test_stray_end_tags_close_nothing_outside_the_cell():
    page = ("<div><b><table><tbody><tr><td><a>Alder</b></div></a></td><td>x</td></tr>"
            "<tr><td><a>Birch</a></td><td>y</td></tr></tbody></table></b></div>")
    rows = html_rows.extract_rows(page, "tbody", [(0, "a"), (1, html_rows.OWN_TEXT)])
    assert rows == [(0, 2, ["Alder", "x"]), (1, 2, ["Birch", "y"])]


def test_bare_less_than_sign_stays_in_the_text():
    rows = html_rows.extract_rows("<table><tbody><tr><td>A < B & C</td></tr></tbody></table>", "tbody",
                                  [(0, html_rows.OWN_TEXT)])
    assert rows[0][2] == ["A < B & C"]
