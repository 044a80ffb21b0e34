"""Tests for URL filtering: parsing, rule precedence, hash collisions and large rule tables."""

import random
from unittest import mock

import pytest
from pyspark.sql.functions import col, format_string, sha2

from tests.support import row_multiset, final_plan, create_df
from vidlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    drop_blocked,
    classify_urls,
    create_rule_table,
)
from vidlake.session import settings


def pages(spark, urls):
    return create_df(spark, [(url,) for url in urls], "url STRING")


def test_most_specific_rule_takes_precedence(spark):
    rules = [
        (ALLOW, "test", "/"),
        (BLOCK, "Ads.Test", None),
        (ALLOW, "ads.test", "/ok"),
        (BLOCK, "test", "/okay/x"),
        (ALLOW, "both.test", "/"),
        (BLOCK, "both.test", "/"),
        (None, "odd.test", "/"),
        (BLOCK, None, "/"),
        (BLOCK, "a.te", "st/"),
    ]
    expected = [
        ("http://a.test/", "a.test", "/", "test/", ALLOW),
        ("http://a.test", "a.test", "", None, "review"),
        ("http://x.ADS.test?/ok", "x.ads.test", "", "ads.test", BLOCK),
        ("http://roads.test/a#b", "roads.test", "/a", "test/", ALLOW),
        ("http://ads.test/okay/x", "ads.test", "/okay/x", "ads.test/ok", ALLOW),
        ("http://both.test/", "both.test", "/", "both.test/", BLOCK),
        ("http://odd.test/", "odd.test", "/", "test/", ALLOW),
        ("ads.test/", "", "", None, "review"),
        (None, "", "", None, "review"),
    ]
    classified_df = classify_urls(
        pages(spark, [row[0] for row in expected]),
        create_rule_table(spark, rules),
        default="review",
    )
    assert row_multiset(classified_df) == row_multiset(expected)


def test_classifies_correctly_with_hash_prefix_collisions_and_no_broadcast(spark):
    rng = random.Random(2)
    rules = {
        (f"h{rng.randrange(600)}.test", f"/{rng.randrange(30)}"): rng.choice(
            [ALLOW, BLOCK]
        )
        for _ in range(2000)
    }
    url_parts = [
        (f"www.h{rng.randrange(700)}.test", f"/{rng.randrange(300)}")
        for _ in range(500)
    ]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            rule
            for rule in rules
            if host.endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules, key=lambda rule: len("".join(rule)), default=None
        )
        expected.append(
            (
                f"http://{host}{path}",
                host,
                path,
                best_rule and "".join(best_rule),
                rules.get(best_rule, ALLOW),
            )
        )
    rule_table = create_rule_table(
        spark, [(verdict, *rule) for rule, verdict in rules.items()]
    )
    no_broadcasts = settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with no_broadcasts, mock.patch("vidlake.workspace.MAX_BROADCAST_BYTES", 1000):
        classified_df = classify_urls(
            pages(spark, [row[0] for row in expected]), rule_table, prefix_bytes=1
        )
        assert "Broadcast" not in final_plan(classified_df)
        assert row_multiset(classified_df) == row_multiset(expected)


def test_empty_rule_table_assigns_default_verdict(spark):
    classified_df = classify_urls(
        pages(spark, ["http://a.test/"] * 2),
        create_rule_table(spark, []),
        default=BLOCK,
    )
    assert row_multiset(classified_df.select("rule", "verdict")) == {(None, BLOCK): 2}


def test_drop_blocked_preserves_allowed_rows_and_columns(spark):
    rows = [("http://a.test/", "x", "y")] * 2 + [
        ("http://b.test/", "x", "y"),
        (None, None, None),
    ]
    input_df = create_df(spark, rows, "url STRING, verdict STRING, `_route` STRING")
    allowed_df = drop_blocked(
        input_df, create_rule_table(spark, [(BLOCK, "b.test", "/")])
    )
    assert allowed_df.columns == input_df.columns and row_multiset(
        allowed_df
    ) == row_multiset(rows[:2] + rows[3:])


def test_drop_blocked_avoids_shuffling_pages_when_blocked_site_has_many_urls(spark):
    url = format_string("http://u%d.h%d.test/page/%d", "id", col("id") % 3, "id")
    crawl_df = spark.range(3000).select(url.alias("url"), sha2(url, 256).alias("html"))
    no_broadcasts = settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with no_broadcasts, mock.patch("vidlake.workspace.MAX_BROADCAST_BYTES", 1000):
        allowed_df = drop_blocked(
            crawl_df, create_rule_table(spark, [(BLOCK, "h1.test", "/")])
        )
        assert "Exchange hashpartitioning" not in final_plan(allowed_df)
        assert row_multiset(allowed_df) == row_multiset(
            crawl_df.filter(~col("url").contains(".h1."))
        )


@pytest.mark.parametrize("default", [ALLOW, BLOCK])
@pytest.mark.parametrize("n_rules", [0, 2, 4])
def test_drop_blocked_is_consistent_with_classify_urls(spark, default, n_rules):
    rules = [
        (BLOCK, "a.test", "/x/"),
        (ALLOW, "w.a.test", "/x/yz"),
        (ALLOW, "test", "/"),
        (BLOCK, "b.test", None),
    ]
    hosts = [
        "",
        "test",
        "a.test",
        "W.a.test",
        "v.w.a.test",
        "ba.test",
        "b.test",
        "a..test",
    ]
    paths = ["", "/", "/x", "/x/", "/x/y", "/x/yz/more", "?/x/", "/://a.test/x/"]
    input_df = pages(
        spark,
        [
            None,
            "a.test/x/",
            *(f"http://{host}{path}" for host in hosts for path in paths),
        ],
    )
    rule_table = create_rule_table(spark, rules[:n_rules])
    allowed_df = (
        classify_urls(input_df, rule_table, default=default)
        .filter(col("verdict") != BLOCK)
        .select("url")
    )
    assert row_multiset(drop_blocked(input_df, rule_table, default)) == row_multiset(
        allowed_df
    )
