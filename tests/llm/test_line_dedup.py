"""Test per-host detection and removal of boilerplate lines."""

from tastemill.llm.line_dedup import (
    find_boilerplate_lines,
    drop_boilerplate_lines,
    url_host,
)
from tests.llm.corpus import documents, sorted_rows, with_clashing_columns

SETTINGS = {"max_ratio": 0.5, "min_pages": 2}


def test_drops_line_only_on_hosts_where_it_exceeds_max_ratio(spark):
    cases = [
        ("small", "menu\nfirst\n menu\r\n\nhalf", "first\n\nhalf", 2),
        ("small", "second\n\nmenu\nhalf\n", "second\n\nhalf\n", 1),
        ("small", "menu", "", 1),
        ("small", None, None, 0),
        ("large", "menu\nmenu\nmenu\nmenu", "menu\nmenu\nmenu\nmenu", 0),
        ("large", "menu", "menu", 0),
        *[("large", "", "", 0)] * 3,
        ("alone", "menu", "menu", 0),
        *[(None, "copy", "", 1)] * 2,
    ]
    docs = documents(
        spark, [(None, text, host) for host, text, *_ in cases], ", source string"
    )
    cleaned = drop_boilerplate_lines(
        with_clashing_columns(docs), **SETTINGS, count_as="count"
    )
    assert cleaned.columns == with_clashing_columns(docs).columns
    expected = [(host, text, count) for host, _, text, count in cases]
    assert sorted_rows(
        cleaned.select("source", "text", "count").collect()
    ) == sorted_rows(expected)
    lines = find_boilerplate_lines(docs, **SETTINGS).select(
        "host", "pages", "host_pages"
    )
    assert sorted_rows(lines.collect()) == sorted_rows([("small", 3, 4), (None, 2, 2)])
    assert drop_boilerplate_lines(docs.limit(0)).collect() == []


def test_groups_by_url_host_and_handles_long_texts_in_linear_time(spark):
    def make_text(prefix):
        return "\n".join(f"shared {i}\n{prefix} {i}" for i in range(100_000))

    urls = {
        "a": "https://WWW.Site.example:8080/a?b",
        "b": "http://site.example",
        "c": "not a url",
    }
    docs = documents(
        spark,
        [(1, make_text(prefix), url) for prefix, url in urls.items()],
        ", url string",
    )
    cleaned = dict(
        drop_boilerplate_lines(docs, url_host("url"), **SETTINGS)[
            "url", "text"
        ].collect()
    )
    assert cleaned[urls["a"]] == "\n".join(f"a {i}" for i in range(100_000))
    assert cleaned[urls["c"]] == make_text("c")
