"""Tests for per-site boilerplate line removal."""

from pyspark.sql.functions import col, lit, nullif

from ledgerflow.llm.lines import remove_boilerplate
from ledgerflow.llm.urls import extract_host
from tests.inspection import get_executed_plan
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)


def test_removes_line_only_from_sites_where_it_exceeds_threshold(spark, join_style):
    def make_site_rows(url, n_pages, n_with_menu):
        return [
            (url, (" menu\r\n" if n < n_with_menu else "") + f"own {n}\n\nown {n}")
            for n in range(n_pages)
        ]

    rows = (
        make_site_rows("http://over/", 10, 4)
        + make_site_rows("http://tie/", 10, 3)
        + make_site_rows("http://tiny/", 2, 2)
        + make_site_rows(None, 30, 30)
    )
    site_name = nullif(extract_host(col("url")), lit(""))
    cleaned = remove_boilerplate(
        table(spark, rows, "url string, text string"), site_name, 0.3, 3
    )
    expected = [
        (
            (url, text.removeprefix(" menu\r\n"), 4, 1)
            if "menu" in text and url in ("http://over/", None)
            else (url, text, text.count("\n") + 1, 0)
        )
        for url, text in rows
    ]
    assert sorted(map(tuple, cleaned.collect()), key=repr) == sorted(expected, key=repr)
    assert "Python" not in get_executed_plan(
        cleaned
    ) and "InArrow" not in get_executed_plan(cleaned)


def test_edge_case_rows(spark):
    many_lines = "\n".join(map(str, range(30_000)))
    rows = [
        (1, None),
        (2, ""),
        (None, "echo\necho\necho"),
        *[(4, many_lines)] * 3,
        (5, f"first\n{many_lines}\nlast"),
    ]
    cleaned = remove_boilerplate(
        with_conflicting_columns(table(spark, rows), "N_LINES", "lines"), col("source")
    )
    actual = cleaned.orderBy("doc_id").collect()
    assert [(row.text, row.n_lines, row.n_removed_lines) for row in actual] == [
        ("echo\necho\necho", 3, 0),
        (None, 0, 0),
        ("", 0, 0),
        *[("", 30_000, 30_000)] * 3,
        ("first\nlast", 30_002, 30_000),
    ]
    assert_conflicting_columns_preserved(actual[0])


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(table(spark, []), col("source")).isEmpty()
