"""Tests for URL filtering, checking the glob automaton against regexes. All URLs are made up."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from arealens.llm import queries
from arealens.llm.url_filters import (
    LOW_VALUE_RULES,
    GlobAutomaton,
    classify_urls,
    build_site_rules,
)
from tests.comparing import assert_same_rows, to_pandas, values
from tests.llm.corpus import make_texts

TOKENS = st.sampled_from(["a", "b", "é", "/", "?", "*", "**", r"\*"])
GLOBS = st.lists(TOKENS, max_size=9).map("".join)


def glob_to_regex(glob: str) -> str:
    wildcards = {"?": "[^/]", "*": "[^/]*", r"\*": r"\*"}
    return re.sub(r"\\\*|\*+|\?", lambda match: wildcards.get(match[0], ".*"), glob)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(GLOBS, max_size=40), st.lists(st.text("abé😀/*", max_size=8), min_size=1)
)
def test_automaton_returns_first_matching_glob(globs, urls):
    expected = [
        next(
            (
                n
                for n, glob in enumerate(globs)
                if re.fullmatch(glob_to_regex(glob), url)
            ),
            len(globs),
        )
        for url in urls
    ]
    assert GlobAutomaton(globs).first_matches(make_texts(urls)).tolist() == expected


def test_state_bits_carry_across_machine_words():
    automaton = GlobAutomaton([f"*.site{n}.test/{'x' * (n % 150)}" for n in range(500)])
    urls = [f"www.site{n}.test/{'x' * (n % 150)}" for n in range(501)]
    assert automaton.words > 500
    assert automaton.first_matches(make_texts(urls)).tolist() == list(range(501))


def test_site_rules_handle_edge_case_urls(frame, clashing):
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/1": ("", "", None, "allow"),
        "HTTP://WWW.Example.ORG/es/A?b#c": (
            "www.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?u=http://a.com/de/": ("example.org", "", None, "allow"),
        "http://É.net/a.com/de/": ("É.net", "/a.com/de/", None, "allow"),
        "://com/de/\n": ("com", "/de/\n", "com/de/", "block"),
        "http://casino.org/": ("casino.org", "/", "org/", "allow"),
        "http://casino.net": ("casino.net", "", "gambling", "block"),
        f"http://a.net/{'b/' * 9_000}c.zip": (
            "a.net",
            f"/{'b/' * 9_000}c.zip",
            "binary",
            "block",
        ),
    }
    pages = clashing(frame(url=[*cases] * 2))
    result = classify_urls(pages, [*build_site_rules(queries.SITES), *LOW_VALUE_RULES])
    assert (
        result.select("host", "path", "rule", "verdict").collect()
        == [*cases.values()] * 2
    )
    assert classify_urls(pages.limit(0)).isEmpty()


def test_host_matching_ignores_credentials_and_ports(frame):
    pages = frame(
        url=["http://me@bad.test.:8080/a", "http://bad.test", "http://bad.tester/"]
    )
    rules = build_site_rules([("block", "bad.test", "")])
    assert values(classify_urls(pages, rules), "verdict") == ["block", "block", "allow"]
    assert values(classify_urls(pages, [], default="block"), "verdict") == ["block"] * 3


def test_pattern_rules_match_canonical_url_and_site_rules_match_raw_url(
    spark, frame, tmp_path
):
    cases = {
        "a.xxx:80/p": "adult",
        "a.xxx./p": "adult",
        "a.%58xx": "adult",
        "casino@a.net/": None,
        "a.net/%6Cogin": "account",
        "a.net/x%2Flogin": None,
        "a.net/login/../ok": None,
        "a.net/../x/%2e%2E/./cart": "account",
        "a.net/a.zip/.": None,
        "example.org:80/es/": None,
        "example.org/es/../login": "example.org/es/",
    }
    pages = frame(page_id=range(len(cases)), url=[f"http://{url}" for url in cases])
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    result = queries.url_verdicts(spark, str(tmp_path)).selectExpr(
        "host || path", "reason"
    )
    assert dict(result.collect()) == cases


def test_query_matches_reference_sql(spark, small_dir, by_sql):
    query = queries.url_verdicts
    assert_same_rows(to_pandas(query(spark, small_dir)), by_sql(query))
