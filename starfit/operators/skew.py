"""Hot key detection for handling data skew.

The results only affect how a job is partitioned. Every row is processed regardless of what the sample contains.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr, when, xxhash64

from starfit.operators.partitions import get_shuffle_partitions

SAMPLE_FRACTION = 0.01
_FEWEST_SAMPLE_HITS = 8
_PIECES_PER_TASK = 8


@dataclass(frozen=True)
class HotKeys:
    """Skewed values of the ``keys`` columns. ``pieces`` maps each hot key's hash to its number of salt buckets."""

    keys: Sequence[str]
    pieces: dict[int, int]

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def is_hot(self) -> Column:
        """Return a non-null boolean column that is true for rows with a hot key."""
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.pieces)
        return expr(
            f"xxhash64({', '.join(self.keys)}) IN ({hashes})" if self else "false"
        )

    def n_pieces(self) -> Column:
        """Return the number of salt buckets for each row's key, or 1 if the key is not hot."""
        entries = ", ".join(
            f"{key_hash}L, {count}" for key_hash, count in self.pieces.items()
        )
        return when(
            self.is_hot(), expr(f"map({entries})")[xxhash64(*self.keys)]
        ).otherwise(1)


class KeySample:
    """Lazily sample ``df`` to detect hot keys, caching the result per set of key columns and task count.

    :param enrich: adds any key columns missing from ``df`` to the sampled rows.
    """

    def __init__(
        self,
        df: DataFrame,
        enrich: Callable[[DataFrame], DataFrame] = lambda sample_df: sample_df,
    ):
        self._rows, self._enrich = df, enrich
        self._found: dict[tuple[tuple[str, ...], int], HotKeys] = {}

    def hot_keys(self, *keys: str, n_tasks: int = 0) -> HotKeys:
        """Return the keys with more than half the average rows per task. There are fewer than two per task.

        :param n_tasks: the number of tasks, used if it exceeds the number of shuffle partitions.
        """
        width = max(n_tasks, get_shuffle_partitions(self._rows))
        if (keys, width) not in self._found:
            self._found[keys, width] = HotKeys(keys, self._pieces(keys, width))
        return self._found[keys, width]

    def _pieces(self, keys: Sequence[str], width: int) -> dict[int, int]:
        sample_df = self._enrich(self._rows.sample(SAMPLE_FRACTION, seed=0))
        key_counts_df = (
            sample_df.select(xxhash64(*keys).alias("key_hash"))
            .rollup("key_hash")
            .count()
        )
        counts = dict(key_counts_df.orderBy(desc("count")).limit(2 * width).collect())
        rows_per_task = counts.pop(None, 0) / width
        return {
            key_hash: math.ceil(_PIECES_PER_TASK * count / rows_per_task)
            for key_hash, count in counts.items()
            if count > max(rows_per_task / 2, _FEWEST_SAMPLE_HITS)
        }
