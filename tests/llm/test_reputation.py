import pytest
from pyspark.sql import functions as F

from depotmart.llm import queries, queries_sql, reputation, urls
from depotmart.llm.queries import URL_RULES
from tests.llm.texts import with_clashing_columns
from tests.support import (
    assert_same_table,
    data_dir,
    get_query_plan,
    collect_sorted_rows,
    run_sql,
)


def make_pages_df(spark, page_urls):
    pages_df = spark.createDataFrame(
        list(enumerate(page_urls)), "page_id bigint, url string"
    )
    return with_clashing_columns(pages_df)


def make_outcomes_df(spark, counts_by_host):
    """Build synthetic pages from a mapping of host to (bad, good, unlabelled) page counts."""
    rows = [
        (f"https://{host}/", is_bad)
        for host, counts in counts_by_host.items()
        for is_bad, count in zip((True, False, None), counts)
        for _ in range(count)
    ]
    return with_clashing_columns(spark.createDataFrame(rows, "url string, bad boolean"))


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://Example.COM/en/1?x=/#y": (
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://net/fr/http://a.com/": ("net", "/fr/http://a.com/", "net/fr/", "block"),
        "http://É.net:80/es/\n": ("É.net:80", "/es/\n", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    empty_reputation_df = reputation.compute_host_reputation(
        make_outcomes_df(spark, {})
    )
    classified_df = reputation.classify_urls(
        make_pages_df(spark, cases), empty_reputation_df, URL_RULES
    )
    assert [row[1:5] for row in collect_sorted_rows(classified_df)] == list(
        cases.values()
    )
    assert (
        reputation.classify_urls(
            make_pages_df(spark, []), empty_reputation_df
        ).collect()
        == []
    )


def test_normalizes_host_and_extracts_suffix_and_domain(spark):
    cases = {
        "me@a.b.example.com.:8080": ("a.b.example.com", "com", "example.com"),
        "shop.example.co.uk": ("shop.example.co.uk", "co.uk", "example.co.uk"),
        "192.0.2.7": ("192.0.2.7", "", "192.0.2.7"),
        "[::1]:80": ("[::1]", "", "[::1]"),
        "localhost": ("localhost", "localhost", "localhost"),
    }
    host = urls.normalize_host(F.col("url"))
    actual = (
        make_pages_df(spark, cases)
        .select(host, *urls.suffix_and_domain(host))
        .collect()
    )
    assert list(map(tuple, actual)) == list(cases.values())


def test_shrinkage_matches_manual_calculation(spark):
    # The smoothed global rate is (3 + 1) / (4 + 2). No level is overdispersed, so each prior has
    # a weight of 200 pages.
    mean = 4 / 6
    for _ in reputation.LEVELS:
        mean = (3 + 200 * mean) / 204
    [row] = reputation.compute_host_reputation(
        make_outcomes_df(spark, {"a.example.com": (3, 1, 5)})
    ).collect()
    assert row[:5] == ("com", "example.com", "a.example.com", 4, 3)
    assert row.bad_share == pytest.approx(mean)
    assert row.bad_share_low == pytest.approx(
        mean - 1.644854 * (mean * (1 - mean) / 205) ** 0.5
    )


def test_hosts_are_blocked_on_sufficient_evidence_and_inherit_domain_reputation(spark):
    counts_by_host = {
        **{f"{n}.good{n % 4}.test": (2, 38, 0) for n in range(12)},
        **{f"{n}.farm.test": (27, 3, 0) for n in range(3)},
        "new.farm.test": (0, 0, 1),
        "hacked.good0.test": (150, 20, 0),
        "unlucky.good1.test": (2, 0, 0),
        "new.good2.test": (0, 0, 1),
    }
    reputation_df = reputation.compute_host_reputation(
        make_outcomes_df(spark, counts_by_host)
    )
    pages_df = make_pages_df(
        spark, [f"http://{host}:81/x" for host in counts_by_host] * 2
    )
    classified_df = reputation.classify_urls(
        pages_df, reputation_df, [urls.Rule(urls.ALLOW, "2.farm.test:81", "/")]
    )
    blocked_hosts = ["0.farm.test", "1.farm.test", "hacked.good0.test", "new.farm.test"]
    assert collect_sorted_rows(classified_df.where("verdict = 'block'"), "host") == [
        (f"{host}:81",) for host in blocked_hosts for _ in range(2)
    ]


def test_junk_detection_uses_only_visible_text(spark):
    cases = {
        "<p>Plain words &amp; more.</p><script>if(!a&&!b||c==1){}</script><!-- ### -->": False,
        "<p>BUY!! NOW!! cheap$$$ pills###</p>": True,
        "<p>" + "word " * 100_000 + "<style>" + "#" * 100_000: False,
        "<br>": None,
        None: None,
    }
    actual = (
        make_pages_df(spark, cases)
        .select(reputation.is_junk_page(F.col("url")))
        .collect()
    )
    assert [row[0] for row in actual] == list(cases.values())


def test_url_filter_matches_sql_and_uses_no_python_udfs(spark):
    classified_df = queries.url_filter(spark, data_dir("sf0.01"))
    rule_verdicts_df = classified_df.select(
        *classified_df.columns[:4], F.expr("nvl2(rule, verdict, NULL) AS verdict")
    )
    assert_same_table(
        rule_verdicts_df, run_sql(queries_sql.URL_RULE_VERDICTS, data_dir("sf0.01"))
    )
    assert not any(
        keyword in get_query_plan(classified_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
