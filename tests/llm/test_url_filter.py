"""Tests comparing indexed URL rule matching with a brute-force reference."""

import random
import re

import pytest
from pyspark.errors import PySparkException

from tallyhouse.llm import queries
from tallyhouse.llm.url_filter import (
    find_candidate_rules,
    classify_urls,
    build_site_rules,
    build_wildcard_rules,
)
from tests.llm.support import (
    collect_by_id,
    random_strings,
    stored,
    with_conflicting_columns,
)
from tests.support import assert_rows, table

SITES_SCHEMA = "verdict string, host string, path string"
PATTERNS_SCHEMA = "verdict string, pattern string"
PAGES_SCHEMA = "page_id bigint, url string"


def reference_verdict(url, sites):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(site + prefix), verdict, site + prefix)
        for verdict, site, prefix in sites
        if (host == site or host.endswith(f".{site}")) and path.startswith(prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


def test_site_rules_match_brute_force(large_scale):
    rng = random.Random(0)
    hosts = [
        "com",
        "a.com",
        "b.a.com",
        "ba.com",
        "a.com.org",
        "a-com",
        "é.com",
        "é",
        "a.com:80",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/english",
        "/EN/",
        "/a.b(",
        "/aXb(",
        "/x.a.com/",
        "/\n",
    ]
    sites = [
        (rng.choice(["allow", "block"]), h, p)
        for h in hosts
        for p in rng.sample(paths, 3)
    ]
    urls = [
        None,
        "",
        "a.com/en/",
        "://",
        "x://?://a.com/",
        "http://" + "a." * 50_000 + "com/en/",
    ]
    urls += [
        f"https://{h}{p}{suffix}"
        for h in hosts
        for p in paths
        for suffix in ("", "?/en/", "#x")
    ]
    urls += [
        f"ftp://{url}"
        for url in random_strings([*hosts, *paths, ".", "A.COM", "É", "\n"], 300, 4)
    ]
    pages = with_conflicting_columns(
        table(large_scale, PAGES_SCHEMA, enumerate(urls * 2)), "host", "rule"
    )
    actual = collect_by_id(
        classify_urls(
            pages, build_site_rules(table(large_scale, SITES_SCHEMA, sites * 2))
        ),
        "page_id",
    )
    for page_id, url in enumerate(urls * 2):
        row = actual[page_id]
        assert (row.host, row.path, row.rule, row.verdict) == reference_verdict(
            url, sites
        ), url


def test_wildcards_ties_and_null_rules(spark):
    patterns = ["^casino^", "^free^*^pills^", "track", "/ad*.gif", None]
    sites = [
        ("allow", "good.org", None),
        ("allow", "tie.org", "/"),
        ("block", "TIE.org", "/"),
    ]
    rules = build_wildcard_rules(
        table(spark, PATTERNS_SCHEMA, [("block", p) for p in patterns])
    ).union(
        build_site_rules(table(spark, SITES_SCHEMA, [*sites, ("block", None, "/")]))
    )
    expected = {
        "http://my-CASINO.net/": ("block", "^casino^"),
        "http://x.net/Casino": ("block", "^casino^"),
        "http://casinos.net/": ("allow", None),
        "http://free.net/blue/pills": ("block", "^free^*^pills^"),
        "http://pills.net/free": ("allow", None),
        "http://soundtracks.net/": ("block", "track"),
        "http://x.net/adverts/1.gif": ("block", "/ad*.gif"),
        "http://good.org/casino": ("allow", "good.org"),
        "http://tie.org/": ("block", "tie.org/"),
    }
    classified_df = classify_urls(
        table(spark, PAGES_SCHEMA, [(None, url) for url in expected]), rules
    )
    assert_rows(
        classified_df.select("url", "verdict", "rule"),
        [(u, *v) for u, v in expected.items()],
    )


def test_candidate_rules_are_looked_up_by_rare_tokens(spark):
    sites = [("block", f"site{n}.example.com", "/") for n in range(300)]
    addresses = table(
        spark, "address string", [(f"site{n}.example.com/a",) for n in range(200)]
    )
    assert (
        find_candidate_rules(
            addresses, build_site_rules(table(spark, SITES_SCHEMA, sites))
        ).count()
        == 200
    )


def test_empty_tables(spark):
    rules, empty_rules = (
        build_site_rules(table(spark, SITES_SCHEMA, rows))
        for rows in ([("block", "com", "/")], [])
    )
    assert classify_urls(table(spark, PAGES_SCHEMA, []), rules).collect() == []
    assert (
        classify_urls(table(spark, PAGES_SCHEMA, [(1, "http://a.com/")]), empty_rules)
        .first()
        .verdict
        == "allow"
    )


def test_rejects_unknown_verdicts(spark):
    with pytest.raises(PySparkException, match="allow or block"):
        build_site_rules(table(spark, SITES_SCHEMA, [("maybe", "com", "/")])).collect()


def test_query_applies_the_crawl_policy(spark, medium_folder):
    actual = collect_by_id(queries.url_verdicts(spark, medium_folder), "page_id")
    for page in stored(medium_folder, "pages"):
        host, path, rule, verdict = reference_verdict(page["url"], queries.SITE_RULES)
        row = actual[page["page_id"]]
        assert row[1:5] == (host, path, rule, "block" if row.pattern else verdict)
