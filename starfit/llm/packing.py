"""Pack documents into blocks of a few megabytes, so that results can be joined back without shuffling the texts.

Blocks are bucketed by block id. A table with one row per block and the same bucketing can be joined to them without
a shuffle.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from starfit.llm.tables import store_bucketed
from starfit.llm.words import lists, slices_by_size
from starfit.operators.joins import with_join_hint
from starfit.operators.partitions import get_shuffle_partitions

BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class BlockTransform:
    """A per-block transform. Each task calls ``start`` once to get a function returning the columns in ``schema``."""

    schema: str
    start: Callable[[], Callable[..., list[pa.Array]]]


@dataclass(frozen=True)
class PackedDocuments:
    """Each row of ``blocks`` has a ``block`` id, the total text size ``n_bytes``, and one array per document column."""

    blocks: DataFrame
    names: list[str]

    def column(self, name: str) -> Column:
        """Return the packed array column for the document column ``name``."""
        return self.blocks[_packed_column_name(_column_index(name, self.names))]

    def addressed(self, **columns: str) -> DataFrame:
        """Return each document's ``block``, its index ``place`` in the block, and ``columns`` aliased by keyword."""
        zipped = arrays_zip(
            *(self.column(name).alias(alias) for alias, name in columns.items())
        )
        exploded = self.blocks.select(
            "block", posexplode(zipped).alias("place", "document")
        )
        return exploded.select("block", "place", "document.*")

    def unpack(self, results: DataFrame) -> DataFrame:
        """Explode the blocks into documents, each with its element of every array in ``results``, or null if missing.

        ``results`` has at most one row per block. Its columns replace document columns with the same names.
        """
        added = [name for name in results.columns if name != "block"]
        retained = self._all_but(added)
        rows = join_blocks(self.blocks, results).select(
            inline(arrays_zip(*retained, *map(_coalesce_empty_array, added)))
        )
        return rows.toDF(*retained.values(), *added)

    def unpack_through(
        self, results: DataFrame, transform: BlockTransform
    ) -> DataFrame:
        """Like :meth:`unpack`, but add the columns ``transform`` computes from each block and its ``results`` row."""
        added = StructType.fromDDL(transform.schema)
        retained = self._all_but(added.names)
        doc_fields = (
            StructField(name, self.blocks.schema[name].dataType.elementType)
            for name in retained
        )
        schema = StructType([*doc_fields, *added])

        def unpack_rows(batches):
            block_fn = transform.start()
            for block in iter_blocks(batches):
                yield pa.record_batch(
                    [*(block[name].flatten() for name in retained), *block_fn(block)],
                    schema.names,
                )

        return (
            join_blocks(self.blocks, results)
            .mapInArrow(unpack_rows, schema)
            .toDF(*retained.values(), *added.names)
        )

    def _all_but(self, excluded: list[str]) -> dict[str, str]:
        return {
            _packed_column_name(i): name
            for i, name in enumerate(self.names)
            if name.lower() not in excluded
        }


def pack_documents(
    docs: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    metadata: BlockTransform | None = None,
    keep_text: bool = True,
) -> PackedDocuments:
    """Materialize all columns of ``docs``, in input order, as blocks with about ``block_bytes`` of ``text`` each.

    :param metadata: computes additional single-row columns from the texts of each block.
    :param keep_text: whether to store the texts alongside that metadata.
    """
    text_idx = _column_index("text", docs.columns)
    names = [_packed_column_name(i) for i in range(len(docs.columns))]
    stored_indices = [i for i in range(len(names)) if keep_text or i != text_idx]
    fields = [
        StructField(name, ArrayType(docs.schema[i].dataType))
        for name, i in zip(names, stored_indices)
    ]
    metadata_fields = StructType.fromDDL(metadata.schema) if metadata else []
    schema = StructType([*fields, StructField("n_bytes", LongType()), *metadata_fields])

    def pack_rows(batches):
        metadata_fn = metadata.start() if metadata else lambda texts: []
        for batch in batches:
            sizes = pc.binary_length(batch[text_idx]).fill_null(0).to_numpy()
            for part in slices_by_size(sizes, block_bytes):
                arrays = [to_single_row_list(batch[i][part]) for i in stored_indices]
                yield pa.record_batch(
                    [
                        *arrays,
                        [int(sizes[part].sum())],
                        *metadata_fn(batch[text_idx][part]),
                    ],
                    schema.names,
                )

    blocks = (
        docs.toDF(*names)
        .mapInArrow(pack_rows, schema)
        .withColumn("block", monotonically_increasing_id())
    )
    return PackedDocuments(
        store_bucketed(blocks, "block"), [docs.columns[i] for i in stored_indices]
    )


def to_single_row_list(values: pa.Array) -> pa.ListArray:
    """Wrap the values in a single-row list array, for use as a column of one block."""
    return lists([0, len(values)], values)


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each block of a task as a single-row batch."""
    return (batch.slice(index, 1) for batch in batches for index in range(len(batch)))


def collect_by_block(results: DataFrame, name: str) -> DataFrame:
    """Aggregate rows of ``block``, ``place`` and ``name`` into per-block results for :meth:`PackedDocuments.unpack`.

    Each document gets the sorted list of its ``name`` values, or null if it has none.
    """
    entries = col("listed")

    def pad_with_nulls(entry: Column, index: Column) -> Column:
        n_skipped = entry["place"] - coalesce(
            get(entries, index - 1)["place"] + 1, lit(0)
        )
        return concat(array_repeat(lit(None), n_skipped), array(entry[name]))

    partitioned = results.select("block", "place", name).repartition(
        get_shuffle_partitions(results), "block"
    )
    by_document = partitioned.groupBy("block", "place").agg(
        sort_array(collect_list(name)).alias(name)
    )
    by_block = by_document.groupBy("block").agg(
        sort_array(collect_list(struct("place", name))).alias("listed")
    )
    return store_bucketed(
        by_block.select(
            "block", flatten(F.transform(entries, pad_with_nulls)).alias(name)
        ),
        "block",
    )


def join_blocks(blocks: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` onto ``blocks``. Both must be bucketed by ``block``."""
    return blocks.join(with_join_hint(results), "block", "left")


def _packed_column_name(index: int) -> str:
    return f"column_{index}"


def _column_index(name: str, names: list[str]) -> int:
    return [other.lower() for other in names].index(name.lower())


def _coalesce_empty_array(name: str) -> Column:
    return coalesce(name, array()).alias(name)
