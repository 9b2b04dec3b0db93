"""Tests that listed URLs use the longest matching rule and others fall back to mined rules."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tallyhouse.llm.production import URL_LIST
from tallyhouse.llm.url_filter import classify_urls, mine_rules
from tallyhouse.operators.frames import literal_frame
from tests.llm.corpora import with_conflicting_columns
from tests.support import sort_rows, collect_rows

LISTED_URL_CASES = [
    (
        "https://a.Example.NET/en/x?q#f",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("https://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("ftp://net/", "net", "/", "net/", "block"),
    (
        "http://example.com/de/a\nb#/x",
        "example.com",
        "/de/a\nb",
        "example.com/de/",
        "block",
    ),
    ("http://É.org/fr/", "É.org", "/fr/", "org/fr/", "allow"),
    ("http://example.net?next=/en/", "example.net", "", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("http://planet/", "planet", "/", None, "allow"),
    ("a://b://example.net/", "b:", "//example.net/", None, "allow"),
    ("example.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def pages_frame(spark, rows):
    return with_conflicting_columns(
        literal_frame(spark, rows, "page_id LONG, url STRING")
    )


def examples_frame(spark, rows):
    return with_conflicting_columns(
        literal_frame(spark, rows, "url STRING, verdict STRING")
    )


def generate_sites(seed, count):
    """Yield (url, tokens, verdict) rows. Only a "free" host with a "bets" path is blocked."""
    rng = random.Random(seed)
    for i in range(count):
        host = rng.choice(["free", "news", "shop"])
        topic = rng.choice(["bets", "cats", "maps"])
        tld = rng.choice(["test", "invalid"])
        verdict = "block" if (host, topic) == ("free", "bets") else "allow"
        tokens = {f"host:{host}", f"host:{tld}", f"path:{topic}"}
        yield f"https://{host}.{tld}/{topic.title()}/{seed}/{i}", tokens, verdict


@pytest.fixture(scope="module")
def mined(spark):
    rows = [(url, verdict) for url, _, verdict in generate_sites(1, 400)]
    edge_case_rows = [
        *rows[:1] * 300,
        (None, "block"),
        ("no scheme", "block"),
        (rows[1][0], None),
    ]
    return mine_rules(examples_frame(spark, rows + edge_case_rows), min_support=0.02)


def test_url_list_handles_edge_case_urls_and_ids_without_mined_rules(spark):
    ids = [None, 1, 1, *range(len(LISTED_URL_CASES) - 3)]
    rows = [
        (page_id, *case) for page_id, case in zip(ids, LISTED_URL_CASES, strict=True)
    ] * 2
    empty_rules_df = mine_rules(examples_frame(spark, []))
    classified_df = classify_urls(
        pages_frame(spark, [row[:2] for row in rows]), URL_LIST, empty_rules_df
    )
    expected = sort_rows((row[0], *row[2:]) for row in rows)
    assert (
        collect_rows(classified_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )


def brute_force_rules(sites, least):
    counts = Counter(
        (tokens, verdict)
        for _, url_tokens, verdict in sites
        for size in (1, 2, 3)
        for tokens in combinations(sorted(url_tokens), size)
    )

    def compute_confidence(tokens, verdict):
        return counts[tokens, verdict] / max(
            1, counts[tokens, "allow"] + counts[tokens, "block"]
        )

    return sort_rows(
        (list(tokens), verdict, confidence, count / len(sites))
        for (tokens, verdict), count in counts.items()
        if count >= least and (confidence := compute_confidence(tokens, verdict)) >= 0.8
        if all(
            confidence > compute_confidence(subset, verdict)
            for subset in combinations(tokens, len(tokens) - 1)
        )
    )


def test_mined_rules_match_brute_force(mined):
    expected = brute_force_rules(list(generate_sites(1, 400)), least=8)
    assert collect_rows(mined, "tokens", "verdict", "confidence", "support") == expected


def test_mines_all_rules_from_urls_with_many_tokens(spark):
    rng, sites = random.Random(3), []
    for i in range(200):
        words = rng.sample([f"w{n}" for n in range(20)], rng.randrange(1, 19))
        verdict = "block" if {"w0", "w17", "w9"} <= set(words) else "allow"
        url = f"http://192.0.2.{i}/" + "/".join(words)
        sites.append((url, {f"path:{word}" for word in words}, verdict))
    rules_df = mine_rules(
        examples_frame(spark, [(url, verdict) for url, _, verdict in sites])
    )
    actual = collect_rows(rules_df, "tokens", "verdict", "confidence", "support")
    assert actual == brute_force_rules(sites, least=5)


def test_multi_token_rule_blocks_unseen_urls_unless_allowlisted(spark, mined):
    cases = [(url, verdict) for url, _, verdict in generate_sites(2, 100)]
    cases += [
        ("http://free.org/fr/bets", "allow"),
        ("http://free.org/de/bets", "block"),
    ]
    cases += [
        (
            "http://free.test/" + "/".join(f"p{n}" for n in range(20_000)) + "/bets",
            "block",
        )
    ]
    classified_df = classify_urls(
        pages_frame(spark, enumerate(url for url, _ in cases)), URL_LIST, mined
    )
    assert collect_rows(classified_df, "page_id", "verdict") == list(
        enumerate(case[1] for case in cases)
    )
    evidence_df = (
        classified_df.filter("verdict = 'block'").select("evidence").distinct()
    )
    assert collect_rows(evidence_df) == [(["host:free", "path:bets"],)]
    assert classify_urls(pages_frame(spark, []), [], mined).count() == 0


def test_shared_long_path_does_not_cause_combinatorial_explosion(spark):
    path = "/".join(f"step{i}" for i in range(60))
    rows = [(f"http://spam.test/{path}/{i}", "block") for i in range(50)]
    rows += [(f"http://good.test/{i}", "allow") for i in range(100)]
    rules_df = mine_rules(examples_frame(spark, rows))
    classified_df = classify_urls(
        pages_frame(spark, enumerate(url for url, _ in rows)), [], rules_df
    )
    assert rules_df.count() < 20
    assert collect_rows(classified_df, "page_id", "verdict") == list(
        enumerate(row[1] for row in rows)
    )
    single_segment_df = pages_frame(
        spark, [(i, f"http://new.test/step{i}") for i in range(60)]
    )
    assert (
        collect_rows(classify_urls(single_segment_df, [], rules_df), "verdict")
        == [("block",)] * 60
    )
