"""Layout of tables, and pages whose cost must not grow faster than their length. All pages here are made up."""

from __future__ import annotations

import time

import pytest

from sonara.llm.html_text import render


def test_cells_keep_their_blocks_and_plain_rows_stay_aligned():
    page = ("<table><tr><td><h2>Head</h2><p>One<p>Two<ul><li>a<li>b</ul><td>side"
            "<tr><td>x<td>y<tr><td>long<td>z</table>end")
    assert render(page) == "Head\n\nOne\n\nTwo\n\n- a\n- b\n\nside\n\nx     y\nlong  z\n\nend"


def test_quotes_count_only_in_attribute_values():
    assert render("""<p title="a>b">one</p><p it"s>two</p><p title='>'>three</p>""") == "one\n\ntwo\n\nthree"
    assert render('seen <a href="never closed>lost') == "seen"


@pytest.mark.parametrize("page, longest", [
    ("<div>" * 20_000 + "x", 1),
    ("<p><table><td>" + "<div>\n" * 20_000 + "x", 1),
    ("<a " * 100_000, 0),
    ('<a "' * 100_000, 0),
    ("<title></title" * 20_000, 0),
    ("<table><tr><td>" + "y" * 100_000 + "<td>z" + "<tr><td>a<td>b" * 5_000 + "</table>", 200_000),
])
def test_time_and_output_stay_in_proportion(page, longest):
    start = time.perf_counter()
    assert len(render(page)) <= longest
    assert time.perf_counter() - start < 5
