"""Seeded hashes used as deterministic replacements for random sampling.

Hashing a row's own fields gives the same value regardless of partitioning, input order and task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, md5, substring


def rating_digest(salt: str) -> Column:
    """Return the hex MD5 of ``salt:user_id:item_id:ts``. The rating is excluded so that sampling cannot depend on it."""
    return md5(concat_ws(":", lit(salt), "user_id", "item_id", "ts"))


def hex_prefix_to_long(digest: Column, n_digits: int) -> Column:
    """Parse the first ``n_digits`` (at most 15) hex digits of a digest as a long."""
    return conv(substring(digest, 1, n_digits), 16, 10).cast("long")


def seeded_randint(salt: str, max_value: int) -> Column:
    """Return a deterministic, uniformly distributed integer from 1 to ``max_value`` (inclusive) for each rating."""
    return (hex_prefix_to_long(rating_digest(salt), 8) % max_value + 1).cast("int")
