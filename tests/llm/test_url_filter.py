from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from kerbline.catalog import get_reference_sql
from kerbline.frames import create_literal_df
from kerbline.llm.bloom_cascade import BloomCascade
from kerbline.llm.queries import URL_RULES, url_verdicts
from kerbline.llm.url_filter import (
    CASCADE_KEYS,
    RULE_SCHEMA,
    build_keyword_blocklist,
    apply_url_rules,
)
from tests.llm.corpus import create_df, add_conflicting_columns
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_sample_tables_dir,
    settings,
)

PAGE_SCHEMA = "page_id bigint, url string"

# Each case is a synthetic URL followed by its expected host, path, rule and verdict.
CASES = [
    (
        "https://example.com/en/a?b#c",
        "example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    (
        "HTTP://Blog.EXAMPLE.com/en/",
        "blog.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    (
        "https://m.www.example.com/en/x",
        "m.www.example.com",
        "/en/x",
        "www.example.com/en/",
        "allow",
    ),
    ("https://notexample.com/en/x", "notexample.com", "/en/x", "com/", "allow"),
    ("https://example.com/EN/x", "example.com", "/EN/x", "com/", "allow"),
    ("https://example.com/en", "example.com", "/en", "com/", "allow"),
    ("https://example.com?next=/en/", "example.com", "", None, "allow"),
    ("https://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("x://net/fr/://example.com/", "net", "/fr/://example.com/", "net/fr/", "block"),
    ("http://É.example.net/es/\n1", "É.example.net", "/es/\n1", "net/es/", "block"),
    ("http://m.casino-7.example.org/", "m.casino-7.example.org", "/", None, "block"),
    ("http://casino.example.com/de/", "casino.example.com", "/de/", "com/", "allow"),
    ("http://casino.example.com#/de/", "casino.example.com", "", None, "block"),
    ("http://roads.example.org/", "roads.example.org", "/", None, "allow"),
    (
        f"http://{'a.' * 50_000}net/es/{'b' * 500_000}",
        f"{'a.' * 50_000}net",
        f"/es/{'b' * 500_000}",
        "net/es/",
        "block",
    ),
    (":///en/", "", "/en/", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_bloom_cascade_is_compact_and_exact_on_its_universe(spark):
    universe_df = spark.range(200_000).select(
        "id", F.col("id").cast("string").alias("key")
    )
    cascade = BloomCascade.of(
        universe_df.where("id % 40 = 0").drop("id"), universe_df.drop("id"), 200_000
    )
    assert universe_df.where(
        cascade.contains(F.col("key")) != F.expr("id % 40 = 0")
    ).isEmpty()
    assert len(cascade.filters) > 3
    assert 64 * sum(len(level.words) for level in cascade.filters) < 18 * 5000


@pytest.mark.parametrize("conf", [{}, {CASCADE_KEYS.key: 3}])
def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark, conf):
    cases_with_ids = [*enumerate(CASES), (None, CASES[0]), (0, CASES[0])]
    pages_df = add_conflicting_columns(
        create_df(
            spark, [(page_id, case[0]) for page_id, case in cases_with_ids], PAGE_SCHEMA
        )
    )
    with settings(spark, conf):
        verdicts_df = apply_url_rules(
            pages_df,
            create_literal_df(spark, URL_RULES, RULE_SCHEMA),
            build_keyword_blocklist(pages_df),
        )
    assert_rows_equal(
        verdicts_df, [(page_id, *case[1:]) for page_id, case in cases_with_ids]
    )


def test_ties_prefer_longer_host_then_block_rule(spark):
    rules = [
        ("block", "org", "/aa"),
        ("allow", "A.org", "/"),
        ("allow", "b.org", None),
        ("block", "b.org", ""),
    ]
    invalid_rules = [("maybe", "c.org", "/"), ("block", None, "/"), ("block", "", "")]
    pages_df = create_df(
        spark,
        enumerate(["http://a.org/aa", "http://b.org", "http://c.org/", None]),
        PAGE_SCHEMA,
    )
    verdicts_df = apply_url_rules(
        pages_df, create_literal_df(spark, rules + invalid_rules, RULE_SCHEMA)
    ).select("page_id", "rule", "verdict")
    assert_rows_equal(
        verdicts_df,
        [
            (0, "a.org/", "allow"),
            (1, "b.org", "block"),
            (2, None, "allow"),
            (3, None, "allow"),
        ],
    )


def test_empty_pages_return_no_rows_and_empty_rules_allow_all(spark):
    pages_df = create_df(spark, [(1, "http://a.org/")], PAGE_SCHEMA)
    rules_df = create_literal_df(spark, URL_RULES, RULE_SCHEMA)
    assert apply_url_rules(pages_df.limit(0), rules_df).count() == 0
    assert_rows_equal(
        apply_url_rules(pages_df, rules_df.limit(0)), [(1, "a.org", "/", None, "allow")]
    )


def test_query_matches_reference_sql_without_joins_or_python_udfs(spark, capsys):
    verdicts_df = url_verdicts(spark, get_sample_tables_dir("sf0.01"))
    verdicts_df.explain()
    assert not re.search(
        "Join|Exchange|Python|Pandas|Arrow|html", capsys.readouterr().out
    )
    assert_matches_sql(
        verdicts_df.toArrow(),
        get_reference_sql(url_verdicts),
        get_sample_tables_dir("sf0.01"),
    )
