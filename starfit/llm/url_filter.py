"""Allow or block pages by URL, without joining the pages to the rules or the blocklist.

Each URL is expanded into the lookup keys of all entries that could match it. The keys of all pages form the universe
of a Bloom filter cascade, which then gives exact membership results within the task that reads the page. Each page is
checked against three cascades in sequence, and each result narrows the next lookup:

1. Find which of the host and its parent domains are blocklisted or have rules.
2. For domains with rules, find the rule path lengths that do not exceed the length of the page's path.
3. At those lengths, find the prefixes of the page's path that are allowed or blocked.

A page's keys therefore depend only on its URL and its own domains' rules, however many rules other hosts have.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    arrow_udf,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    flatten,
    least,
    left,
    lit,
    raise_error,
    regexp_extract,
    replace,
    sequence,
    split_part,
    struct,
    transform,
    when,
)

from starfit.llm.bloom import (
    KEY_BATCH_BYTES,
    SHARD_BYTES,
    BloomFilterCascade,
    build_cascade,
)
from starfit.llm.expressions import lower_ascii
from starfit.llm.words import Words, coalesce_arrays, lists

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "host string, path string, verdict string"
# The maximum number of labels in a DNS name.
MOST_LABELS = 127

# Key kinds besides ALLOW and BLOCK: a blocklisted domain, a domain with rules, and a rule's path length for a domain.
_BLOCKLISTED = "domain"
_RULED = "ruled"
_LENGTH = "length"
_ADDRESS = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from each page's ``url``, the matching ``rule``, and the ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased; the path excludes the query and fragment. If the URL
    is null or has no ``://``, both are empty and the page is allowed. Duplicate rows get the same result, existing
    columns with the output names are overwritten, and empty input returns an empty DataFrame. The URLs are scanned
    four times, so they must be deterministic.

    :param rules: ``host``, ``path`` and a ``verdict`` of "allow" or "block". A rule matches its host and all
        subdomains if its path is a prefix of the page's path. The longest match wins, and "block" wins ties. A null
        path is treated as empty; rules with no host or any other verdict are ignored.
    :param blocklist: a ``domain`` column. If no rule matches, ``rule`` is null, and the page is blocked if its host
        is a listed domain or a subdomain of one. Null and empty domains are ignored. In either table, a name with
        more than :data:`MOST_LABELS` labels raises an error.
    :param shard_bytes: the maximum number of bytes collected or broadcast at once. It does not affect the result.
    """

    def lookup_keys(df: DataFrame, keys: Column, listed_keys: DataFrame) -> Column:
        universe = df.select(explode(keys).alias("key"))
        return _filter_listed_keys(
            build_cascade(listed_keys.toDF("key"), universe, shard_bytes), keys
        )

    url = coalesce(pages["url"], lit(""))
    url_parts = {
        "host": lower_ascii(regexp_extract(url, _ADDRESS, 1)),
        "path": regexp_extract(url, _ADDRESS, 2),
    }
    rules = _valid_rules(rules)
    blocklist = _normalize_hosts(blocklist.selectExpr("domain AS host"))
    # The rule and verdict columns hold intermediate lookup results until the final verdict is resolved.
    host, path, path_matches, domain_matches = map(
        col, ("host", "path", "rule", "verdict")
    )

    result = pages.withColumns(url_parts | {"rule": lit(None)})
    listed_domains = rules.select(_build_key(_RULED, host)).union(
        blocklist.select(_build_key(_BLOCKLISTED, host))
    )
    result = result.withColumn(
        "verdict", lookup_keys(result, _domain_keys(host), listed_domains)
    )
    listed_lengths = rules.select(_build_key(_LENGTH, host, F.length(path)))
    result = result.withColumn(
        "rule", lookup_keys(result, _length_keys(domain_matches, path), listed_lengths)
    )
    listed_prefixes = rules.select(_build_key(rules["verdict"], host, path))
    result = result.withColumn(
        "rule", lookup_keys(result, _prefix_keys(path_matches, path), listed_prefixes)
    )
    return result.withColumns(_resolve_verdict(path_matches, domain_matches))


def _valid_rules(rules: DataFrame) -> DataFrame:
    valid = rules.where(col("verdict").isin(ALLOW, BLOCK)).select(
        "host", "path", "verdict"
    )
    return _normalize_hosts(valid.fillna("", ["path"]))


def _normalize_hosts(entries: DataFrame) -> DataFrame:
    """Drop entries whose ``host`` can never match a page, then validate and ASCII-lowercase the remaining hosts."""
    host = col("host")
    too_many_labels = raise_error(
        concat(lit(f"a listed name has over {MOST_LABELS} labels: "), host)
    )
    normalized = when(
        _count_host_labels(host) > MOST_LABELS, too_many_labels
    ).otherwise(lower_ascii(host))
    return entries.where((host != "") & ~host.contains("#")).withColumn(
        "host", normalized
    )


def _count_host_labels(host: Column) -> Column:
    return F.length(host) - F.length(replace(host, lit("."))) + 1


def _build_key(kind: Column | str, domain: Column, *extra_parts: Column) -> Column:
    """Join the key parts with ``#``, a safe delimiter because a page's host and path never contain it."""
    return concat_ws("#", lit(kind), domain, *extra_parts)


def _split_key(key: Column) -> list[Column]:
    return [split_part(key, lit("#"), lit(position)) for position in (1, 2, 3)]


def _domain_keys(host: Column) -> Column:
    def build_suffix_keys(n_labels: Column) -> Column:
        domain = call_function("substring_index", host, lit("."), -n_labels)
        return array(_build_key(_RULED, domain), _build_key(_BLOCKLISTED, domain))

    return flatten(
        transform(
            sequence(lit(1), least(_count_host_labels(host), lit(MOST_LABELS))),
            build_suffix_keys,
        )
    )


def _length_keys(domain_matches: Column, path: Column) -> Column:
    # Spark does not support Python UDF arguments in which a nested lambda references an outer lambda's variable.
    def build_length_keys(key: Column) -> Column:
        repeated_domain = array_repeat(_split_key(key)[1], F.length(path) + 1)
        return transform(
            repeated_domain, lambda domain, length: _build_key(_LENGTH, domain, length)
        )

    return flatten(
        transform(
            F.filter(domain_matches, lambda key: key.startswith(_RULED)),
            build_length_keys,
        )
    )


def _prefix_keys(length_matches: Column, path: Column) -> Column:
    def build_verdict_keys(key: Column) -> Column:
        _, domain, length = _split_key(key)
        return array(
            *(
                _build_key(verdict, domain, left(path, length.cast("int")))
                for verdict in (ALLOW, BLOCK)
            )
        )

    return flatten(transform(length_matches, build_verdict_keys))


def _filter_listed_keys(cascade: BloomFilterCascade, keys: Column) -> Column:
    def filter_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for key_lists in coalesce_arrays(batches, KEY_BATCH_BYTES):
            matched = Words.where(key_lists, cascade.contains(key_lists.flatten()))
            yield lists(matched.bounds, matched.values)

    return arrow_udf(filter_batches, "array<string>")(keys)


def _resolve_verdict(
    prefix_matches: Column, domain_matches: Column
) -> dict[str, Column]:
    def build_sort_key(key: Column) -> Column:
        verdict, domain, prefix = _split_key(key)
        rule = concat(domain, prefix)
        return struct(F.length(rule), verdict.alias("verdict"), rule.alias("rule"))

    best_match = array_max(transform(prefix_matches, build_sort_key))
    blocklist_verdict = when(
        exists(domain_matches, lambda key: key.startswith(_BLOCKLISTED)), BLOCK
    ).otherwise(ALLOW)
    return {
        "rule": best_match["rule"],
        "verdict": coalesce(best_match["verdict"], blocklist_verdict),
    }
