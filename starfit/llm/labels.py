"""Draw a bounded sample of labelled documents for training a classifier."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, expr, length, lit, xxhash64

from starfit.llm.tables import store, text_or_empty
from starfit.sources.scratch import release_materialized


@contextmanager
def labelled_sample(
    docs: DataFrame, labels: DataFrame, column: str, max_ids: int
) -> Iterator[DataFrame]:
    """Yield the ``doc_id``, ``text`` and ``label`` of the documents for up to ``max_ids`` ids, sampled by hash.

    The label is the 1 or 0 in the given ``column`` of ``labels``. Other values and null ids are ignored. Multiple labels
    for one id are resolved by majority vote, and ties are dropped. The sampled ids are broadcast to avoid shuffling the
    text. The DataFrame is only valid inside the ``with`` block.
    """
    valid_labels = labels.select("doc_id", labels[column].alias("label")).where(
        col("label").isin(0, 1)
    )
    votes = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .where("label != 0.5")
    )
    matched_labels = store(
        votes.join(
            docs.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi"
        )
    )
    id_hash = xxhash64("doc_id")
    sampled_labels = store(
        prefilter_lowest_hashes(matched_labels, id_hash, max_ids)
        .orderBy(id_hash, "doc_id")
        .limit(max_ids)
    )
    release_materialized(matched_labels)
    sample = docs.select("doc_id", text_or_empty(docs)).join(
        broadcast(sampled_labels), "doc_id"
    )
    yield sample.withColumn("label", expr("CAST(label > 0.5 AS INT)"))
    release_materialized(sampled_labels)


def prefilter_lowest_hashes(df: DataFrame, hash_col: Column, n_rows: int) -> DataFrame:
    """Keep the ``n_rows`` rows of a materialized DataFrame with the lowest 64-bit hash, plus up to about as many more.

    A sort with a limit would send ``n_rows`` rows from *every* partition to one task. A histogram of the hashes by bit
    length gives a threshold that filters out most of the unwanted rows first.
    """
    bit_length = length(F.bin(hash_col.bitwiseXOR(lit(-(1 << 63)))))
    cumulative_count = 0
    for threshold, count in sorted(df.groupBy(bit_length).count().collect()):
        if (cumulative_count := cumulative_count + count) >= n_rows:
            return df.where(bit_length <= threshold)
    return df
