"""Tests for URL classification and the underlying Bloom filter cascade. All URLs are synthetic."""

import random
import re

import pyarrow as pa
import pytest

from starfit.llm import url_filter
from starfit.llm.bloom import MAX_CACHED_SHARDS, build_cascade
from starfit.llm.url_filter import RULES_SCHEMA, classify_urls
from tests.llm.corpora import (
    assert_records_equal,
    lower_ascii,
    records,
    run_concurrently,
    create_partitioned_df,
)
from tests.support import physical_plan

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/en/1", "block"),
    ("example.org", "/en/1", "block"),
    ("Example.org", "/en/10", "allow"),
    ("tie.example", None, "allow"),
    ("tie.example", "", "block"),
    (None, "/", "block"),
    ("net", "/", None),
]
BLOCKLIST = ["spam.example.org", "SPAM.example.net", None, ""]
CASES = [
    ("https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    (
        "http://A.b.EXAMPLE.org/en/19?x=/#y",
        "a.b.example.org",
        "/en/19",
        "example.org/en/1",
        "block",
    ),
    (
        "http://example.org/en/105",
        "example.org",
        "/en/105",
        "example.org/en/10",
        "allow",
    ),
    ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
    ("http://notexample.org/en/1", "notexample.org", "/en/1", "org/", "allow"),
    ("http://example.org?/en/1", "example.org", "", None, "allow"),
    ("http://spam.example.org/", "spam.example.org", "/", "org/", "allow"),
    ("http://spam.example.org#/", "spam.example.org", "", None, "block"),
    *[
        (
            "x://m.spam.example.net/a://b.org/",
            "m.spam.example.net",
            "/a://b.org/",
            None,
            "block",
        )
    ]
    * 2,
    ("http://nospam.example.net/É\n", "nospam.example.net", "/É\n", None, "allow"),
    ("http://tie.example", "tie.example", "", "tie.example", "block"),
    (
        f"http://{'a.' * 20_000}org/{'b' * 20_000}",
        f"{'a.' * 20_000}org",
        f"/{'b' * 20_000}",
        "org/",
        "allow",
    ),
    ("example.org/en/1", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]
ALL_KEYS = [f"key {i}" for i in range(5000)]
PAGES_SCHEMA = "page_id long, url string, verdict int"


def generate_addresses(seed: str, count: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    hosts = (
        ".".join(rng.choices(["a", "B", "ab", "c", "d", ""], k=rng.randint(2, 4)))
        for _ in range(count)
    )
    return [
        (host, "".join(["/", *rng.choices("/xé", k=4)][: rng.randint(0, 5)]))
        for host in hosts
    ]


RANDOM_RULES = [
    (*address, ["allow", "block"][n % 2])
    for n, address in enumerate(generate_addresses("rules", 300))
]
RANDOM_DOMAINS = [host for host, _ in generate_addresses("domains", 40)]
RANDOM_URLS = [
    f"http://{host}{path}?q" for host, path in generate_addresses("pages", 1500)
]


def by_trying_every_rule(url: str) -> tuple:
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()

    def matches_domain(domain: str) -> bool:
        return lower_ascii(f".{host}").endswith(lower_ascii(f".{domain}"))

    matching_rules = [
        (len(domain + prefix), verdict, lower_ascii(domain) + prefix)
        for domain, prefix, verdict in RANDOM_RULES
        if path.startswith(prefix) and matches_domain(domain)
    ]
    _, verdict, rule = max(
        matching_rules,
        default=(
            0,
            "block" if any(map(matches_domain, RANDOM_DOMAINS)) else "allow",
            None,
        ),
    )
    return url, rule, verdict


@pytest.fixture(scope="module")
def results(spark, table):
    def classify(urls: list, rules: list, blocklist: list, *shard_bytes: int):
        pages_df = create_partitioned_df(
            spark, [(i % 3 or None, url, 0) for i, url in enumerate(urls)], PAGES_SCHEMA
        )
        return classify_urls(
            pages_df,
            table(rules, RULES_SCHEMA),
            table(zip(blocklist), "domain string"),
            *shard_bytes,
        )

    urls = [case[0] for case in CASES]
    members_df = table(zip(ALL_KEYS[::7]), "key string")
    universe_df = table(zip(ALL_KEYS), "key string")
    return run_concurrently(
        spark,
        usual=lambda: classify(urls, RULES, BLOCKLIST),
        whole=lambda: classify(RANDOM_URLS, RANDOM_RULES, RANDOM_DOMAINS),
        sharded=lambda: classify(RANDOM_URLS, RANDOM_RULES, RANDOM_DOMAINS, 64),
        no_lists=lambda: classify(urls, [], []),
        empty=lambda: classify([], RULES, BLOCKLIST),
        deep=lambda: build_cascade(
            members_df, universe_df, shard_bytes=96, error_rate=0.1
        ),
    )


def test_longest_matching_rule_applies_with_blocklist_fallback(results):
    assert_records_equal(records(results["usual"]), "url host path rule verdict", CASES)


@pytest.mark.parametrize("layout", ["whole", "sharded"])
def test_verdicts_match_brute_force_reference_without_joins(results, layout):
    assert "Join" not in physical_plan(results[layout])
    assert_records_equal(
        records(results[layout]),
        "url rule verdict",
        map(by_trying_every_rule, RANDOM_URLS),
    )


def test_cascade_eliminates_false_positives_and_respects_shard_limits(results):
    levels = results["deep"].levels
    assert len(levels) >= 3 and len(levels[0].shards) > MAX_CACHED_SHARDS
    assert results["deep"].contains(pa.array(ALL_KEYS)).tolist() == [
        i % 7 == 0 for i in range(5000)
    ]
    assert (
        sum("_value" in vars(shard) for shard in levels[0].shards) == MAX_CACHED_SHARDS
    )
    assert max(shard.value.nbytes for level in levels for shard in level.shards) <= 96


def test_rules_for_other_hosts_add_no_lookup_keys(table, monkeypatch):
    def build_cascade_spy(members_df, universe_df, *args):
        key_counts.append(universe_df.count())
        return build_cascade(members_df, universe_df, *args)

    monkeypatch.setattr(url_filter, "build_cascade", build_cascade_spy)
    page_df = table([(1, "http://www.example.org/en/19", 0)], PAGES_SCHEMA)
    key_counts = []
    unrelated_rules = [
        (f"{'sub.' * (n % 7)}site{n}.org", "/" + "x" * (n % 199), "block")
        for n in range(20_000)
    ]
    for rules in (RULES, RULES + unrelated_rules):
        assert (
            classify_urls(
                page_df, table(rules, RULES_SCHEMA), table([], "domain string")
            )
            .first()
            .verdict
            == "block"
        )
    assert key_counts == [6, 14, 6] * 2


def test_rejects_blocklist_domain_with_too_many_labels(table):
    with pytest.raises(Exception, match="over 127 labels"):
        classify_urls(
            table([], PAGES_SCHEMA),
            table([], RULES_SCHEMA),
            table([("a." * 127 + "org",)], "domain string"),
        )


def test_allows_all_urls_when_rules_and_blocklist_are_empty(results):
    assert_records_equal(
        records(results["no_lists"]), "rule verdict", [(None, "allow")] * len(CASES)
    )


def test_empty_input_returns_no_rows(results):
    assert records(results["empty"]) == []
