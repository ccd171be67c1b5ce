"""Vectorized extraction of language-agnostic line features from batches of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from loanlake.llm.words import concat_text_bytes, hash_spans, find_true_runs

# Bytes in each character class. The remaining (non-ASCII) bytes form one additional class.
_CHAR_CLASSES = {
    "space": bytes(range(33)),
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "stop": b".?",
    "exclamation": b"!",
    "pause": b",;:'\"-()",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
}
_CHAR_CLASS_CODES = {name: code for code, name in enumerate(_CHAR_CLASSES)}
_BYTE_TO_CLASS = bytes(
    next(
        (
            _CHAR_CLASS_CODES[name]
            for name, members in _CHAR_CLASSES.items()
            if byte in members
        ),
        len(_CHAR_CLASS_CODES),
    )
    for byte in range(256)
)
_LINE_SHIFT = 32

FEATURES = (
    *(f"{name}_share" for name in _CHAR_CLASSES),
    *(
        "log_length",
        "log_word_length",
        "short_words",
        "stuttered_words",
        "repeated_words",
    ),
    *("starts_upper", "ends_with_stop"),
)


@dataclass(frozen=True)
class Lines:
    """The non-blank lines of a batch of texts. Text ``i`` spans ``offsets[i]:offsets[i + 1]``.

    ``numbers`` holds zero-based line numbers within each text, counting blank lines. ``lengths``
    are in bytes, and ``features`` has one column per entry in ``FEATURES``.
    """

    offsets: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        """Extract line features from an array of non-null texts."""
        data, text_starts = concat_text_bytes(texts, "\n")
        char_classes = np.frombuffer(data.translate(_BYTE_TO_CLASS), np.uint8)
        line_breaks = np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n"))
        word_starts, word_lengths = find_true_runs(
            char_classes != _CHAR_CLASS_CODES["space"]
        )
        word_offsets = np.searchsorted(word_starts, np.append(0, line_breaks))
        nonblank_lines = np.flatnonzero(np.diff(word_offsets))
        first_words = word_offsets[nonblank_lines]
        word_counts = np.diff(word_offsets)[nonblank_lines]
        last_words = first_words + word_counts - 1
        starts = word_starts[first_words]
        ends = (word_starts + word_lengths)[last_words]
        lengths = ends - starts
        bounds = np.column_stack([starts, ends]).ravel()

        def compute_sqrt_class_ratio(code: int) -> np.ndarray:
            return np.sqrt(
                np.add.reduceat(char_classes == code, bounds, dtype=np.int32)[::2]
                / lengths
            )

        def average_per_line(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, first_words, dtype=np.int64) / word_counts

        def compute_repeat_ratio(keys: np.ndarray) -> np.ndarray:
            return average_per_line(np.diff(keys, prepend=-1) == 0)

        hashes = (hash_spans(data, word_starts, word_lengths) >> 64 - _LINE_SHIFT).view(
            np.int64
        )
        line_word_keys = np.repeat(nonblank_lines << _LINE_SHIFT, word_counts) | hashes
        feature_columns = [
            *map(compute_sqrt_class_ratio, _CHAR_CLASS_CODES.values()),
            np.log(lengths),
            np.log(average_per_line(word_lengths)),
            average_per_line(word_lengths <= 3),
            compute_repeat_ratio(line_word_keys),
            compute_repeat_ratio(np.sort(line_word_keys)),
            char_classes[starts] == _CHAR_CLASS_CODES["upper"],
            char_classes[ends - 1] == _CHAR_CLASS_CODES["stop"],
        ]
        offsets = np.searchsorted(starts, text_starts)
        first_lines = np.repeat(
            np.searchsorted(line_breaks, text_starts[:-1]), np.diff(offsets)
        )
        return cls(
            offsets,
            nonblank_lines - first_lines,
            lengths,
            np.array(feature_columns, np.float32).T,
        )
