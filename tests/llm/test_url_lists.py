"""Tests for URL list verdicts against a reference that replays the list for each capture.

All hosts are fictitious.
"""

import random

from pyspark.sql import functions as F

from cambista.llm.url_lists import (
    filter_captures,
    classify_captures,
    validity_intervals,
)
from tests.builders import at, make_df
from tests.comparison import collect_sorted_rows


def make_url_list_df(spark, *entries):
    schema = "pattern STRING, action STRING, listed_at TIMESTAMP, expires_at TIMESTAMP"
    return make_df(
        spark, schema, [(*entry[:2], at(entry[2]), at(entry[3])) for entry in entries]
    )


def make_crawl_df(spark, captures):
    rows = [
        (page_id, url, at(seconds)) for page_id, (url, seconds) in enumerate(captures)
    ]
    return make_df(spark, "page_id BIGINT, url STRING, fetched_at TIMESTAMP", rows)


def collect_verdicts(spark, captures, *entries):
    classified = classify_captures(
        make_crawl_df(spark, captures), make_url_list_df(spark, *entries)
    )
    return [row.verdict for row in classified.orderBy("page_id").collect()]


def reference_verdict(url, fetched_at, entries):
    def sort_key(entry):
        return (
            entry[2],
            ["remove", "allow", "block"].index(entry[1]),
            entry[3] is None,
            entry[3],
        )

    latest_by_pattern = {
        entry[0]: entry
        for entry in sorted(entries, key=sort_key)
        if entry[2] <= fetched_at
    }
    (host, _, path), matches = url.partition("/"), [(0, 0, "unlisted")]
    for pattern, action, _, expires_at in latest_by_pattern.values():
        domain, _, path_prefix = pattern.partition("/")
        path_matches = not path_prefix or f"{path}/".startswith(f"{path_prefix}/")
        is_active = action != "remove" and (
            expires_at is None or fetched_at < expires_at
        )
        if is_active and path_matches and f".{host}".endswith(f".{domain}"):
            matches.append((len(domain), len(path_prefix), action))
    return max(matches)[2]


def test_verdicts_match_reference(spark, either_size):
    rng = random.Random(0)
    hosts = ["hot.test"] * 4 + ["a.hot.test", "b.a.hot.test", "shot.test", "other.test"]
    paths = ["", "", "/x", "/x/y", "/xy"]
    entries = [
        (
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(["block", "allow", "remove"]),
            rng.randrange(30),
            rng.choice([None, rng.randrange(40)]),
        )
        for _ in range(90)
    ]
    captures = [
        (rng.choice(hosts) + rng.choice(paths), rng.randrange(40)) for _ in range(600)
    ]
    expected = [reference_verdict(*capture, entries) for capture in captures]
    assert set(expected) == {"block", "allow", "unlisted"}
    assert collect_verdicts(spark, captures, *entries) == expected


def test_validity_intervals_do_not_overlap(spark):
    entries = make_url_list_df(
        spark,
        ("HTTP://Bad.test./", " Block", 10, None),
        ("bad.test", "remove", 20, None),
        ("bad.test", "allow", 30, None),
        ("bad.test", "block", 30, 35),
        ("bad.test", "block", 30, 35),
        ("bad.test", "allow", 50, None),
        *[
            (None, "block", 0, None),
            ("bad.test", "?", 5, None),
            ("bad.test", "block", None, None),
        ],
    )
    assert collect_sorted_rows(validity_intervals(entries)) == [
        ("bad.test", "allow", at(50), None),
        ("bad.test", "block", at(10), at(20)),
        ("bad.test", "block", at(30), at(35)),
    ]
    assert collect_sorted_rows(validity_intervals(entries.drop("expires_at")))[-1][
        2:
    ] == (at(30), at(50))


def test_urls_match_on_host_and_path_only(spark):
    expected = {
        "HTTPS://user:word@WWW.Bad.Test.:8080/a?b#c": "block",
        "//bad.test": "block",
        "bad.test:80/page": "block",
        f"http://{'a.' * 5000}bad.test{'/b' * 5000}": "block",
        "http://[2001:db8::1]:80/": "block",
        "http://bad.test@good.test/?next=bad.test": "unlisted",
        "http://good.test/bad.test": "unlisted",
        "http://notbad.test": "unlisted",
        "no url at all": "invalid",
        "http://": "invalid",
        "": "invalid",
        None: "invalid",
    }
    entries = [("bad.test", "block", 0, None), ("[2001:DB8::1]", "block", 0, None)]
    actual = collect_verdicts(
        spark, [*((url, 5) for url in expected), ("bad.test", None)], *entries
    )
    assert actual == [*expected.values(), "invalid"]


def test_handles_empty_url_list_and_empty_crawl(spark):
    assert collect_verdicts(spark, [("a.test", 0)]) == ["unlisted"]
    assert collect_verdicts(spark, [], ("a.test", "block", 0, None)) == []


def test_filter_captures_deduplicates_and_preserves_columns(spark):
    crawl = make_crawl_df(spark, [("a.test", 9), ("a.test", 10), (None, 9)])
    crawl = crawl.withColumns(
        dict.fromkeys(["verdict", "pattern", "row"], F.lit("extra"))
    )
    filtered = filter_captures(
        crawl.union(crawl), make_url_list_df(spark, ("a.test", "block", 10, None))
    )
    assert collect_sorted_rows(filtered) == [
        (0, "a.test", at(9), "extra", "extra", "extra")
    ]
