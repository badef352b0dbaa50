"""Tokenization and hashing of words and word windows (n-grams), for use within a task.

All operations are vectorized over Arrow and NumPy arrays and process a few megabytes of text at a time.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20
XXH64_SEED = 42

_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
# The multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ASCII_FOLD_TABLE = "".join(
    c.lower() if c in string.ascii_letters + string.digits else " "
    for c in map(chr, range(128))
)
_BYTE_FOLD_TABLE = np.frombuffer(
    _ASCII_FOLD_TABLE.encode() + bytes(range(128, 256)), np.uint8
)


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to offsets: the start of each run, followed by the end of the last one."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def lists(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array whose element ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a batch into consecutive slices, each totalling less than ``limit`` plus the size of its last row."""
    slice_ids = counts_to_bounds(sizes)[:-1] // limit
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(bounds))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into consecutive slices of about ``limit`` bytes each. Individual texts are never split."""
    return slices_by_size(pc.binary_length(texts).to_numpy(), limit)


def coalesce_arrays(arrays: Iterable[pa.Array], min_bytes: int) -> Iterator[pa.Array]:
    """Concatenate consecutive arrays so that every output array but the last has at least ``min_bytes`` bytes."""
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        if (size := size + array.nbytes) >= min_bytes:
            yield pa.concat_arrays(buffer)
            buffer, size = [], 0
    if buffer:
        yield pa.concat_arrays(buffer)


def strings_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``strings`` and the offsets that delimit each string."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(
        offsets, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def bytes_to_strings(data: np.ndarray, bounds: np.ndarray) -> pa.StringArray:
    """Build a string array from bytes and offsets. This is the inverse of :func:`strings_to_bytes`."""
    return pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)
    )


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. The words of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. The texts must not be null."""
        tokens = pc.ascii_split_whitespace(texts)
        return cls.where(tokens, pc.binary_length(tokens.flatten()).to_numpy() > 0)

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> "Words":
        """ASCII-lowercase texts and split them on non-alphanumeric ASCII characters. The texts must not be null."""
        data, bounds = strings_to_bytes(texts)
        return cls.split(bytes_to_strings(_BYTE_FOLD_TABLE.take(data), bounds))

    @classmethod
    def where(cls, tokens: pa.ListArray, mask: np.ndarray) -> "Words":
        """Filter the string lists in ``tokens`` by a boolean ``mask`` over their flattened values."""
        bounds = counts_to_bounds(pc.list_value_length(tokens).to_numpy())
        return cls(tokens.flatten().filter(mask), counts_to_bounds(mask)[bounds])

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(counts_to_bounds(word_values)[self.bounds])

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` words that lies within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts() - size + 1, 0))


def xxh64(strings: pa.Array, seed: int = XXH64_SEED) -> np.ndarray:
    """Return the XXH64 hash of each string's UTF-8 bytes. The default seed matches Spark's ``xxhash64`` bit for bit."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(seed)), np.uint64, len(strings)
    )


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine each ordered pair of 64-bit values into a single 64-bit hash."""
    state = left.astype(np.uint64, copy=False) * np.uint64(_GOLDEN_GAMMA) + np.asarray(
        right
    ).astype(np.uint64, copy=False)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        state ^= state >> np.uint64(shift)
        state *= np.uint64(multiplier)
    return state ^ (state >> np.uint64(31))


def word_hashes(words: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each word. Collisions are independent across values of ``seed``.

    Nearly all words fit in two 8-byte loads, which is much faster than :func:`xxh64`.
    """
    data, bounds = strings_to_bytes(words)
    starts, lengths = bounds[:-1], np.diff(bounds)
    uint64_view = np.ndarray(len(data) + 9, "<u8", np.pad(data, (0, 16)), strides=(1,))
    hashes = lengths + (seed << 32)
    for offset in (0, 8):
        hashes = combine_hashes(
            hashes,
            uint64_view[starts + offset]
            & _LOW_BYTE_MASKS[np.clip(lengths - offset, 0, 8)],
        )
    long_word_indices = np.flatnonzero(lengths > 16)
    hashes[long_word_indices] = xxh64(words.take(long_word_indices), XXH64_SEED + seed)
    return hashes


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of ``size`` ``hashes`` by recursively combining the hashes of its two halves."""
    if size == 1:
        return hashes
    half_hashes = window_hashes(hashes, size - size // 2)
    step = size // 2
    return combine_hashes(half_hashes[:-step], half_hashes[step:])


def is_repeated(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that occur more than once."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def in_repeated_window(words: Words, hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of the words covered by a window of ``size`` words that repeats within the same text."""
    starts = words.window_starts(size)
    repeated_starts = starts[
        is_repeated(
            combine_hashes(window_hashes(hashes, size)[starts], words.owners()[starts])
        )
    ]
    covered = np.zeros(len(hashes), bool)
    for offset in range(size):
        covered[repeated_starts + offset] = True
    return covered
