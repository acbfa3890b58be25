import random
import re

from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    create_df_with_extra_columns,
    sort_rows,
    collect_sorted_rows,
)
from tillbook.llm.queries import URL_RULES, judge_page_urls
from tillbook.llm.queries_sql import URL_VERDICTS
from tillbook.llm.url_filter import match_prefixes, classify_urls

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def brute_force_verdict(url, rules):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    host_rules = [
        (h, p, verdict) for h, p, verdict in rules if f".{host}".endswith(f".{h}")
    ]
    matching_rules = [
        (len(h + p), len(h), verdict, h + p)
        for h, p, verdict in host_rules
        if path.startswith(p)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_url_verdicts_match_reference_sql(spark, typical_dir):
    assert_matches_sql(judge_page_urls(spark, typical_dir), URL_VERDICTS, typical_dir)


def test_classifies_edge_case_urls(spark):
    cases = [
        (
            "https://Blog.EXAMPLE.net/en/1?x=/de/",
            "blog.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/1#top", "example.net", "/EN/1", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?/a", "example.net", "", None, "allow"),
        (
            "http://example.com/de/\U0010ffff\n",
            "example.com",
            "/de/\U0010ffff\n",
            "example.com/de/",
            "block",
        ),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("x://É.org/fr/?to=http://a.net/", "É.org", "/fr/", "org/fr/", "allow"),
        ("http://net/" + "a" * 100_000, "net", "/" + "a" * 100_000, "net/", "block"),
        ("example.net/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    keyed_cases = [*enumerate(cases), (None, cases[0]), (0, cases[1])] * 2
    pages_df = create_df_with_extra_columns(
        spark, [(key, case[0]) for key, case in keyed_cases], PAGES
    )
    rules = [(rule["host"], rule["path"], rule["verdict"]) for rule in URL_RULES]
    rules += [(None, "/", "block"), ("org", "/", None)]
    assert collect_sorted_rows(
        classify_urls(pages_df, create_df_with_extra_columns(spark, rules, RULES))
    ) == sort_rows((key, *case[1:]) for key, case in keyed_cases)


def test_nested_and_tied_rules_match_brute_force(spark, like_a_cluster):
    rng = random.Random(4)

    def generate_host():
        return ".".join(
            rng.choices(["a", "ab", "b", "a-b", "é", ""], k=rng.randint(1, 4))
        )

    def generate_path():
        return "".join(rng.choices(["/", "/x", "/xy", "/é"], k=rng.randint(0, 3)))

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    urls = [
        f"http://{generate_host()}{generate_path()}" if key % 3 else "http://a.b/x"
        for key in range(3000)
    ]
    classified_df = classify_urls(
        create_df_with_extra_columns(spark, enumerate(urls), PAGES),
        create_df_with_extra_columns(spark, rules, RULES),
    )
    assert collect_sorted_rows(classified_df) == [
        (key, *brute_force_verdict(url, rules)) for key, url in enumerate(urls)
    ]


def test_prefix_matching_spreads_hot_key_across_partitions(spark, like_a_cluster):
    points_df = spark.range(32_000, numPartitions=32).select(
        F.lit("com.example.").alias("point")
    )
    prefixes_df = create_df_with_extra_columns(
        spark,
        [("com.", "outer"), ("com.example.", "inner")],
        "prefix string, value string",
    )
    partition_counts = (
        match_prefixes(points_df, prefixes_df)
        .groupBy(F.spark_partition_id(), "stack")
        .count()
        .collect()
    )
    assert all(
        row.stack == ["outer", "inner"] and row["count"] <= 8000
        for row in partition_counts
    )
    assert sum(row["count"] for row in partition_counts) == 32_000


def test_handles_empty_rules_and_empty_pages(spark):
    pages_df = create_df_with_extra_columns(spark, [(1, "http://a.net/")], PAGES)
    rules_df = create_df_with_extra_columns(spark, [("net", None, "block")], RULES)
    assert collect_sorted_rows(
        classify_urls(pages_df, rules_df.limit(0), default="block")
    ) == [(1, "a.net", "/", None, "block")]
    assert classify_urls(pages_df.limit(0), rules_df).isEmpty()
