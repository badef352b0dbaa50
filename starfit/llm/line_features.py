"""Extract language- and topic-independent numeric features for each line of a text."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starfit.llm.words import Words, strings_to_bytes, in_repeated_window, word_hashes

# Character classes whose fraction of a line is a feature. Lowercase letters, spaces and non-ASCII make up the rest.
_CHAR_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "punctuation": ".,;:?'\"()-",
    "exclamations": "!",
    "separators": "|/\\_",
    "symbols": "#$%&*+<=>@[]^`{}~",
}
FEATURES = (
    *_CHAR_CLASSES,
    "short_words",
    "doubled_words",
    "repeated_words",
    "log_words",
    "log_word_length",
    "starts_with_capital",
    "ends_sentence",
)

_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_CHAR_TO_CLASS = {
    char: class_id
    for class_id, chars in enumerate(_CHAR_CLASSES.values(), 1)
    for char in chars
}
_BYTE_TO_CLASS = np.array(
    [_CHAR_TO_CLASS.get(chr(byte), 0) for byte in range(256)], np.uint8
)
_SHORT_WORD_BYTES = 3
_REPEAT_WINDOW = 4


@dataclass(frozen=True)
class Lines:
    """The flattened lines of a batch: a :data:`FEATURES` row and character length per line, and a line count per text."""

    features: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        """Split the texts into lines, trim whitespace, drop blank lines and extract features."""
        raw_lines = pc.split_pattern(texts, "\n")
        trimmed = pc.ascii_trim_whitespace(raw_lines.flatten())
        lines = Words.where(
            type(raw_lines).from_arrays(raw_lines.offsets, trimmed),
            pc.binary_length(trimmed).to_numpy() > 0,
        )
        return cls(
            _extract_features(lines),
            pc.utf8_length(lines.values).to_numpy(),
            lines.counts(),
        )


def _extract_features(lines: Words) -> np.ndarray:
    data, bounds = strings_to_bytes(lines.values)
    n_bytes = np.diff(bounds)
    bin_indices = np.repeat(
        _N_CHAR_CLASSES * np.arange(len(n_bytes)), n_bytes
    ) + _BYTE_TO_CLASS.take(data)
    class_counts = np.bincount(
        bin_indices, minlength=_N_CHAR_CLASSES * len(n_bytes)
    ).reshape(-1, _N_CHAR_CLASSES)[:, 1:]

    words = Words.split(lines.values)
    n_words = words.counts()
    word_lengths = pc.binary_length(words.values).to_numpy()
    hashes = word_hashes(words.values)
    is_doubled = np.zeros(len(hashes), bool)
    bigram_starts = words.window_starts(2)
    is_doubled[bigram_starts] = hashes[bigram_starts] == hashes[bigram_starts + 1]
    is_repeated = in_repeated_window(
        Words(words.values, words.bounds[lines.bounds]), hashes, _REPEAT_WINDOW
    )

    return np.column_stack(
        [
            np.sqrt(class_counts / n_bytes[:, None]),
            *(
                words.sums(mask) / n_words
                for mask in (word_lengths <= _SHORT_WORD_BYTES, is_doubled, is_repeated)
            ),
            np.log10(n_words),
            np.log(words.sums(word_lengths) / n_words),
            np.isin(data[bounds[:-1]], list(string.ascii_uppercase.encode())),
            np.isin(data[bounds[1:] - 1], list(b".?!")),
        ]
    )
