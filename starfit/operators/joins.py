"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import StringType

from starfit.operators.partitions import (
    get_broadcast_threshold,
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_partitions,
)
from starfit.operators.skew import KeySample
from starfit.sources.scratch import materialize

_WORTH_CUTTING_DOWN = 8
_LARGEST_HASHED_SHARE = 8 << 20
_BYTES_PER_SIEVE_WORD = 16


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    sample: KeySample | None = None,
) -> DataFrame:
    """Left join ``df`` to ``lookup_df`` on ``keys``, salting hot keys if needed.

    Duplicate keys in ``lookup_df`` produce one output row per match. String keys are compared null-safely, because
    missing genres form a valid group; null IDs never match.

    No broadcast is forced. If ``lookup_df`` is within the session's broadcast threshold, it is joined directly and
    Spark broadcasts it. Otherwise both sides are shuffled, and each hot key is salted across as many tasks as its
    row count requires.

    :param sample: the sample used to detect hot keys, taken from ``df`` by default. Pass a sample of its upstream
        input when ``df`` is expensive to compute or is joined many times.
    """
    if fits_broadcast(lookup_df):
        return null_safe_join(df, lookup_df, keys)
    if _should_prefilter(df, lookup_df):
        return null_safe_join(df, semi_join_prefilter(lookup_df, df, keys), keys)

    if _fits_hash_join(lookup_df):
        lookup_df = lookup_df.hint("shuffle_hash")
    hot_keys = (sample or KeySample(df)).hot_keys(*keys)
    if not hot_keys:
        return null_safe_join(df, lookup_df, keys)

    # Salting by input partition ID also spreads exact duplicates, and gives the same salts when a task is retried.
    salted_df = df.withColumn("_salt", spark_partition_id() % hot_keys.n_pieces())
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), hot_keys.n_pieces() - 1))
    )
    return null_safe_join(salted_df, replicated_df, [*keys, "_salt"]).drop("_salt")


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a non-broadcast join hint to a materialized table whose size grows with the data.

    Use a shuffle hash join if the size per partition is small. Otherwise use a sort-merge join, because a hash
    table cannot spill to disk.
    """
    return df.hint("shuffle_hash" if _fits_hash_join(df) else "merge")


def measured(df: DataFrame) -> DataFrame:
    """Return ``df`` with a size estimate that :func:`lookup_join` can rely on.

    The planner assumes that an aggregate or UDF output is as large as its input. The DataFrame is materialized
    unless that estimate is already within the broadcast threshold.
    """
    return df if fits_broadcast(df) else materialize(df)


def semi_join_prefilter(
    lookup_df: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large ``lookup_df`` to the rows that match a small ``df``, using those ``keys`` present in ``df``.

    A subsequent join scans ``lookup_df`` but shuffles little of it. If the keys of ``df`` are too large to broadcast,
    some false positives remain (see :func:`bloom_prefilter`). No filter is applied unless ``df`` is much smaller.
    """
    common_keys = [key for key in keys if key in df.columns]
    if (
        not common_keys
        or fits_broadcast(lookup_df)
        or estimate_size_bytes(lookup_df)
        <= _WORTH_CUTTING_DOWN * estimate_size_bytes(df)
    ):
        return lookup_df
    if not fits_broadcast(df.select(*common_keys)):
        return bloom_prefilter(lookup_df, df, common_keys)
    return null_safe_join(
        lookup_df, df.select(*common_keys).distinct(), common_keys, "left_semi"
    )


def bloom_prefilter(
    lookup_df: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most ``lookup_df`` rows whose ``keys`` are not in ``df``, to reduce the shuffle in a subsequent join.

    Matching rows are always kept. The Bloom filter is stored as a table of 64-bit words, capped at the session's
    broadcast threshold, so its false positive rate grows with the number of keys. Filtering is skipped if either
    side is already small enough to broadcast.
    """
    keys_df = df.select(
        *(col(key).try_cast(lookup_df.schema[key].dataType).alias(key) for key in keys)
    )
    n_words = get_broadcast_threshold(lookup_df) // _BYTES_PER_SIEVE_WORD
    if n_words < 1 or fits_broadcast(keys_df) or fits_broadcast(lookup_df):
        return lookup_df
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"shiftrightunsigned({key_hash}, 18) % {n_words}"
    mask = " | ".join(
        f"shiftleft(1L, INT(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_df = keys_df.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    return lookup_df.join(
        broadcast(bloom_df),
        expr(f"{word_index} = _word AND ({mask}) & ~_bits = 0"),
        "left_semi",
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join on ``keys``, comparing string keys null-safely and keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        f"{key} {'<=>' if isinstance(right.schema[key].dataType, StringType) else '='} {right_key}"
        for key, right_key in aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    ).drop(*aliases.values())


def with_catalog(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the item's ``title`` and ``genres`` to each rating; both are null for items missing from ``movies``."""
    return lookup_join(
        ratings, movies.select("item_id", "title", "genres"), ["item_id"]
    )


def with_known_flags(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``user_known`` and ``item_known`` flags, indicating whether each ID independently appears in ``history``."""
    flagged_df, sample = df, KeySample(df)
    for key, flag_col in (("user_id", "user_known"), ("item_id", "item_known")):
        known_ids = measured(history.select(key).distinct()).selectExpr(
            key, f"true AS {flag_col}"
        )
        flagged_df = lookup_join(flagged_df, known_ids, [key], sample)
    return flagged_df.fillna(False, ["user_known", "item_known"])


def _fits_hash_join(df: DataFrame) -> bool:
    """Return whether the size per partition is small enough for a hash join to be cheaper than a sort-merge join."""
    return estimate_size_bytes(df) <= _LARGEST_HASHED_SHARE * get_shuffle_partitions(df)


def _should_prefilter(df: DataFrame, lookup_df: DataFrame) -> bool:
    return fits_broadcast(df) and estimate_size_bytes(
        lookup_df
    ) > _WORTH_CUTTING_DOWN * estimate_size_bytes(df)
