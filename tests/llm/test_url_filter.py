"""Tests for URL filtering by rules and blocklist. All URLs are synthetic."""

import re
from collections import Counter, defaultdict
from urllib.parse import urlsplit

import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit

from shiftledger.llm.bloom import flag_membership
from shiftledger.llm.junk_pages import find_junk_urls
from shiftledger.llm.queries import URL_RULES, url_verdicts
from shiftledger.llm.url_filter import UrlRule, canonicalize_url, classify_urls
from tests.llm.corpora import to_multiset, lower, prose, split_words


def create_pages_df(spark, urls):
    df = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    return df.selectExpr(
        "*", "1 AS host", "2 AS verdict", "3 AS canonical_url", "4 AS _block"
    )


def test_canonicalizes_url_variants(spark):
    cases = {
        " HTTPS://user@WWW.Shop.Example.:443//a//b/?z=1&utm_source=x&a=2&#top": "shop.example/a/b?a=2&z=1",
        "http://m.shop.example:80?ref=feed": "shop.example",
        "http://m.example/A?referrer=1": "m.example/A?referrer=1",
        "http://shop.example:8080/?q=why?": "shop.example:8080?q=why?",
        "shop.example/a": None,
        "file:///a": None,
        None: None,
    }
    assert (
        dict(
            create_pages_df(spark, cases)
            .select("url", canonicalize_url(col("url")))
            .collect()
        )
        == cases
    )


def test_applies_longest_matching_rule_then_falls_back_to_blocklist(either_plan):
    cases = {
        "http://A.Example.NET/en/1?x": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://notexample.net/en/1": ("notexample.net", "/en/1", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net#/en/": ("example.net", "", None, "allow"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://É.internet/?u=http://a.net/": ("É.internet", "/", None, "allow"),
        "http://bad.example.org/fr/1": ("bad.example.org", "/fr/1", "org/fr/", "allow"),
        "https://www.bad.example.org/en/1/#a": (
            "www.bad.example.org",
            "/en/1/",
            None,
            "block",
        ),
        "http://bad.example.org/en/2": ("bad.example.org", "/en/2", None, "allow"),
        "x://h/" + "p" * 100_000: ("h", "/" + "p" * 100_000, None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist = [
        "http://bad.example.org/fr/1",
        *["http://bad.example.org/en/1"] * 2,
        "",
        None,
    ]
    pages_df = create_pages_df(either_plan, cases)
    pages_df = pages_df.union(pages_df).union(
        pages_df.withColumn("page_id", lit(None)).filter("url IS NULL")
    )
    verdicts_df = classify_urls(
        pages_df, create_pages_df(either_plan, blocklist), URL_RULES
    )
    expected = {(i, *row): 2 for i, row in enumerate(cases.values())} | {
        (None, *cases[None]): 1
    }
    assert (
        to_multiset(verdicts_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )


def test_block_rule_wins_ties_and_empty_inputs_are_supported(spark):
    rules = [UrlRule("allow", "a.example"), UrlRule("block", "a.example")]
    pages_df = create_pages_df(spark, ["http://a.example/", "http://b.example/"])
    empty_df = create_pages_df(spark, [])
    assert to_multiset(
        classify_urls(pages_df, empty_df, rules), "page_id", "verdict"
    ) == {
        (0, "block"): 1,
        (1, "allow"): 1,
    }
    assert classify_urls(empty_df, pages_df).collect() == []


def test_join_removes_bloom_filter_false_positives(spark):
    df = spark.range(60_000).selectExpr("id", "string(id) AS value")
    blocklist_df = df.filter("id % 6 = 0")

    def count_false_positives(bits_per_value):
        flagged_df = flag_membership(df, blocklist_df, "value", bits_per_value)
        outcomes = to_multiset(
            flagged_df.selectExpr("id % 6 = 0", "bloom_hit", "is_listed")
        )
        assert outcomes.pop((True, True, True)) == 10_000
        assert outcomes[False, False, False] + outcomes[False, True, False] == 50_000
        return outcomes[False, True, False]

    assert count_false_positives(16) < 150
    assert count_false_positives(2) > 20_000


def reference_canonical_url(url):
    parts = urlsplit(url)
    host = re.sub(r"^(www|m)\.", "", parts.hostname)
    query_params = sorted(
        p for p in parts.query.split("&") if p and not p.startswith(("utm_", "ref="))
    )
    return host, parts.path.rstrip("/"), *query_params


def is_low_quality(html):
    for tag in ("head", "script", "style", "nav", "footer"):
        html = re.sub(rf"(?s)<{tag}\b.*?</{tag}>", " ", html)
    text = re.sub(r"(?s)<!--.*?-->|<[^<>]*>", " ", html)
    words, n_symbols = split_words(text), sum(map(text.count, "#*$%&|<>"))
    return (
        len(words) < 40
        or 2 * n_symbols > len(words)
        or len(set(words)) ** 2 < 4 * len(words)
    )


def test_sample_page_verdicts_match_brute_force(spark, samples):
    pages = pq.read_table(samples / "sf0.1" / "pages.parquet").to_pylist()
    junk_flags_by_url = defaultdict(list)
    for page in pages:
        junk_flags_by_url[reference_canonical_url(page["url"])].append(
            is_low_quality(page["html"])
        )
    expected = Counter()
    blocklist_verdicts_by_host = defaultdict(set)
    for page in pages:
        host, path = lower(urlsplit(page["url"]).netloc), urlsplit(page["url"]).path
        host_rules = (
            rule for rule in URL_RULES if f".{host}".endswith(f".{rule.host}")
        )
        matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
        if rule := max(matching_rules, key=lambda rule: len(rule.name), default=None):
            expected[page["page_id"], host, path, rule.name, rule.verdict] += 1
        else:
            verdict = (
                "block"
                if all(junk_flags_by_url[reference_canonical_url(page["url"])])
                else "allow"
            )
            expected[page["page_id"], host, path, None, verdict] += 1
            blocklist_verdicts_by_host[host].add(verdict)
    verdicts_df = url_verdicts(spark, f"{samples}/sf0.1")
    assert (
        to_multiset(verdicts_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )
    assert {"allow", "block"} in blocklist_verdicts_by_host.values()


def test_blocklists_junk_only_urls_unless_blocklist_table_exists(spark, tmp_path):
    good_html = f"<p>{prose(1, 30_000)}</p>"
    pages = [
        ("http://a.example/good", good_html),
        ("https://www.a.example/good/", "<p>Not found</p>"),
        ("http://a.example/null", None),
        *[("http://a.example/stuffed", "buy cheap " * 500)] * 2,
        ("http://a.example/unclosed", "<script>" * 50_000 + good_html),
        (None, ""),
    ]
    rows = [(page_id, *page, "extra") for page_id, page in enumerate(pages)]
    pages_df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string, text string"
    )
    assert to_multiset(find_junk_urls(pages_df)) == {
        (url,): 1 for url, _ in pages[2:-1]
    }
    assert find_junk_urls(pages_df.limit(0)).isEmpty()
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    pages_df.filter("page_id = 0").select("url").write.parquet(
        str(tmp_path / "blocklist.parquet")
    )
    blocked_df = url_verdicts(spark, str(tmp_path)).filter("verdict = 'block'")
    assert to_multiset(blocked_df, "page_id") == {(0,): 1, (1,): 1}
