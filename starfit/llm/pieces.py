"""SentencePiece encoding using a lookup table of distinct chunks, and decoding.

SentencePiece replaces each space with a marker. If no piece in the model crosses a marker, a text can be split into
*chunks* (marker-prefixed words) whose token ids do not depend on their neighbors. Words repeat heavily in a corpus, so
each distinct chunk is encoded once and its ids are joined back to every occurrence.

A bounded table of frequent chunks is broadcast. Documents are packed into blocks that record each chunk's index in
that table, or else in the block's own list of rare chunks. Only the rare chunks are shuffled: they are sorted by
chunk, encoded in a streaming pass, and joined back to their blocks, which are not shuffled for the join.
"""

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, posexplode
from sentencepiece import SentencePieceProcessor

from starfit.llm.packing import (
    BLOCK_BYTES,
    BlockTransform,
    to_single_row_list,
    pack_documents,
)
from starfit.llm.tables import store, store_bucketed
from starfit.llm.vocabulary import (
    MAX_FREQUENT_WORDS,
    WordIndex,
    count_words,
    most_frequent_words,
)
from starfit.llm.words import (
    Words,
    counts_to_bounds,
    strings_to_bytes,
    lists,
    bytes_to_strings,
)
from starfit.operators.partitions import get_shuffle_partitions
from starfit.sources.scratch import release_materialized

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
DEFAULT_MODEL = "piece_bpe_32k.model"

# A serialized normalizer_spec with no character map, no dummy prefix and no trimming. Appending it to a model
# overrides the model's own spec, so that chunks of already normalized text are not normalized again.
_IDENTITY_NORMALIZER_SPEC = bytes.fromhex("1a06 1200 1800 2000")
_IDS_TYPE = pa.list_(pa.int32())
_INDEX_DTYPE = np.dtype("<i4")
# The chunk indices of text i are places[bounds[i]:bounds[i + 1]]. Rare chunks are indexed after the frequent ones.
_CHUNK_INDEX_SCHEMA = "places binary, bounds array<long>, rare array<string>"


@dataclass(frozen=True)
class PieceModel:
    """A broadcast SentencePiece model that any task can load.

    ``cuts_at_newline`` means that no piece contains a newline. ``id_type`` is the smallest dtype that fits every id.
    """

    serialized: Broadcast
    cuts_at_newline: bool
    id_type: np.dtype

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "PieceModel":
        """Load a local model file, by default :data:`DEFAULT_MODEL` in the directory ``$TOKENIZER_DIR``.

        Raises ``ValueError`` if the model's pieces can span two words.
        """
        serialized = _read_model(path)
        processor = SentencePieceProcessor(
            model_proto=serialized + _IDENTITY_NORMALIZER_SPEC
        )
        pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
        if any(
            re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece) for piece in pieces
        ):
            raise ValueError("the pieces of this model cross whitespace markers")
        spans_lines = any(
            "\n" in piece for piece in pieces
        ) or processor.unk_id() in processor.encode("\n")
        return cls(
            spark.sparkContext.broadcast(serialized),
            not spans_lines,
            np.min_scalar_type(len(pieces) - 1),
        )

    def processor(self, normalizing: bool = True) -> SentencePieceProcessor:
        """Create a SentencePiece processor for use in the current process."""
        return SentencePieceProcessor(
            model_proto=self.serialized.value
            + (b"" if normalizing else _IDENTITY_NORMALIZER_SPEC)
        )


def model_digest(path: str | None = None) -> str:
    """Return the SHA-256 digest of the file that :meth:`PieceModel.load` would read."""
    return hashlib.sha256(_read_model(path)).hexdigest()


def encode(
    docs: DataFrame,
    model: PieceModel,
    max_broadcast: int = MAX_FREQUENT_WORDS,
    decoding: bool = False,
    keep_text: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``ids``, the SentencePiece token ids of each full ``text``, without sampling and without BOS or EOS ids.

    An empty or null text has no ids. The ids depend only on the row's own text, so duplicate rows get the same ids.
    An existing ``ids`` column is replaced, and empty input produces empty output.

    :param max_broadcast: the maximum number of chunks whose ids are broadcast. Does not affect the result.
    :param decoding: also add or replace ``decoded``. This equals calling :func:`decode` on the ids, but avoids
        serializing them to Python again.
    :param keep_text: whether to include ``text`` in the result. Dropping it avoids storing a copy of the corpus.
    :param block_bytes: the amount of text a task holds in memory at a time. Does not affect the result.
    """
    counts = store(count_chunks(docs, model))
    table = encode_chunks(most_frequent_words(counts, max_broadcast), model).toArrow()
    # Give the most frequent chunks the smallest indices, which compress best.
    frequent = docs.sparkSession.sparkContext.broadcast(
        table.sort_by([("n", "descending")]).drop_columns("n")
    )
    release_materialized(counts)

    packed = pack_documents(
        docs,
        block_bytes,
        BlockTransform(_CHUNK_INDEX_SCHEMA, partial(_ChunkIndexer, model, frequent)),
        keep_text,
    )
    output_schema = "ids array<int>, decoded string" if decoding else "ids array<int>"
    assembler = BlockTransform(
        output_schema, partial(_TokenIdAssembler, model, frequent, decoding)
    )
    return packed.unpack_through(_encode_rare_chunks(packed.blocks, model), assembler)


def count_chunks(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return each distinct chunk in the texts as ``word``, with its count ``n``."""
    return count_words(docs, lambda: _Chunker(model).split)


def encode_chunks(chunks: DataFrame, model: PieceModel) -> DataFrame:
    """Add the token ``ids`` of each chunk in ``word``. Duplicate chunks within a batch are encoded only once."""

    def encode_distinct(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _encode_batches(model, batches)

    return chunks.withColumn("ids", arrow_udf(encode_distinct, "array<int>")("word"))


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text. Null ids are skipped, and a null or empty array gives an empty string."""

    def decode_batch(batch: pa.Array) -> pa.Array:
        return _decode_ids(model.processor(), batch)

    return arrow_udf(decode_batch, "string")(ids)


def _encode_batches(
    model: PieceModel, batches: Iterator[pa.Array]
) -> Iterator[pa.ListArray]:
    processor = model.processor(normalizing=False)
    for batch in batches:
        distinct = batch.dictionary_encode()
        yield pa.array(
            processor.encode(distinct.dictionary.to_pylist(), num_threads=1), _IDS_TYPE
        ).take(distinct.indices)


def _decode_ids(processor: SentencePieceProcessor, ids: pa.ListArray) -> pa.Array:
    rows = (
        row.values.drop_null().to_numpy().tolist() if row.is_valid else []
        for row in ids
    )
    return pa.array(
        (processor.decode(row) if row else "" for row in rows),
        pa.string(),
        size=len(ids),
    )


def _read_model(path: str | None) -> bytes:
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()


class _Chunker:
    """Applies the model's normalization to texts and splits them before each run of space markers."""

    def __init__(self, model: PieceModel):
        self._processor = model.processor()
        self._cuts_at_newline = model.cuts_at_newline

    def split(self, texts: pa.Array) -> Words:
        normalized = [
            self._processor.normalize(text)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        data, text_offsets = strings_to_bytes(pa.array(normalized, pa.binary()))
        first, second, third = SPACE_MARKER.encode()
        is_marker = np.zeros(len(data) + 1, bool)
        is_marker[:-3] = (
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_boundary = is_marker.copy()
        is_boundary[3:] &= ~is_marker[:-3]
        if self._cuts_at_newline:
            is_boundary[:-1] |= data == ord("\n")
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        return Words(
            bytes_to_strings(data, chunk_offsets),
            np.searchsorted(chunk_offsets, text_offsets),
        )


class _ChunkIndexer:
    """Converts the texts of a block into the columns of :data:`_CHUNK_INDEX_SCHEMA`."""

    def __init__(self, model: PieceModel, frequent: Broadcast):
        self._chunker = _Chunker(model)
        self._index = WordIndex(frequent.value["word"])
        self._n_frequent = len(frequent.value)

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        chunks = self._chunker.split(texts.fill_null(""))
        distinct = chunks.values.dictionary_encode()
        indices = self._index.find(distinct.dictionary).astype(_INDEX_DTYPE)
        rare = np.flatnonzero(indices < 0)
        indices[rare] = self._n_frequent + np.arange(len(rare))
        # Split the indices into byte planes, lowest byte first, because the high bytes are mostly 0 and compress well.
        planes = pa.array(
            [
                indices[distinct.indices.to_numpy()]
                .view(np.uint8)
                .reshape(-1, _INDEX_DTYPE.itemsize)
                .T.tobytes()
            ]
        )
        return [
            planes,
            to_single_row_list(pa.array(chunks.bounds)),
            to_single_row_list(distinct.dictionary.take(rare)),
        ]


def _encode_rare_chunks(blocks: DataFrame, model: PieceModel) -> DataFrame:
    """Return each ``block`` that has rare chunks, with their ``rare_ids`` in list order. Bucketed by ``block``.

    The ids of each chunk are shuffled as binary, which is far more compact than an array.
    """

    def encode_to_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encode_batches(model, batches):
            data = ids.flatten().to_numpy().astype(model.id_type).view(np.uint8)
            offsets = model.id_type.itemsize * counts_to_bounds(
                ids.value_lengths().to_numpy()
            )
            yield bytes_to_strings(data, offsets).view(pa.binary())

    def collect_ordered_ids(group: pa.Table) -> pa.Table:
        ids = group.sort_by("position")["ids"].combine_chunks()
        return pa.table(
            {"block": group["block"][:1], "rare_ids": to_single_row_list(ids)}
        )

    rare = blocks.select("block", posexplode("rare").alias("position", "word"))
    by_word = rare.repartition("word").sortWithinPartitions("word")
    encoded = store(
        by_word.select(
            "block",
            "position",
            arrow_udf(encode_to_bytes, "binary")("word").alias("ids"),
        )
    )
    by_block = encoded.repartition(get_shuffle_partitions(blocks), "block").groupBy(
        "block"
    )
    result = store_bucketed(
        by_block.applyInArrow(
            collect_ordered_ids, "block long, rare_ids array<binary>"
        ),
        "block",
    )
    release_materialized(encoded)
    return result


class _TokenIdAssembler:
    """Builds each text's token ids from the broadcast table and the block's rare ids, and optionally decodes them."""

    def __init__(self, model: PieceModel, frequent: Broadcast, decoding: bool):
        self._known = frequent.value["ids"].cast(_IDS_TYPE).combine_chunks()
        self._id_type = model.id_type
        self._processor = model.processor() if decoding else None

    def __call__(self, block: pa.RecordBatch) -> list[pa.Array]:
        data, offsets = strings_to_bytes(block["rare_ids"].flatten())
        rare_ids = lists(
            offsets // self._id_type.itemsize, data.view(self._id_type).astype(np.int32)
        )
        indices = (
            strings_to_bytes(block["places"])[0]
            .reshape(_INDEX_DTYPE.itemsize, -1)
            .T.ravel()
            .view(_INDEX_DTYPE)
        )
        ids_by_chunk = pa.concat_arrays([self._known, rare_ids]).take(indices)
        ids = lists(
            ids_by_chunk.offsets.to_numpy()[block["bounds"].flatten().to_numpy()],
            ids_by_chunk.values,
        )
        return (
            [ids]
            if self._processor is None
            else [ids, _decode_ids(self._processor, ids)]
        )
