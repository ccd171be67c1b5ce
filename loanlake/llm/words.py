"""Vectorized word splitting and hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

# Hashing is vectorized for words up to this size. The rare longer ones are hashed individually.
_SHORT_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_IS_WORD_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
# Matches a non-ASCII character that is either a word by itself or a separator.
_CJK_OR_SEPARATOR_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7F\pL\pM\pN]"


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def concat_text_bytes(texts: pa.Array, terminator: str) -> tuple[bytes, np.ndarray]:
    """Concatenate texts, each followed by ``terminator``. Return the bytes and the text offsets."""
    terminator = pa.scalar(terminator, texts.type)
    empty = pa.scalar("", texts.type)
    terminated = pc.binary_join_element_wise(texts, empty, terminator).cast(
        pa.large_binary()
    )
    _, offsets, data = terminated.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return data[: offsets[-1]].to_pybytes(), offsets


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2] - edges[::2]


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span in ``data``."""
    uint64_windows = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    first_blocks = uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_blocks) + lengths.view(np.uint64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        next_blocks = (
            uint64_windows[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ next_blocks)
        pending = pending[remaining_bytes > 8]
    for span in pending:
        hashes[span] = xxh64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


@dataclass(frozen=True)
class Words:
    """Word hashes for a batch of texts. Text ``i`` maps to ``hashes[offsets[i]:offsets[i + 1]]``.

    A word is a case-insensitive run of letters, marks and digits. Each Chinese or Japanese
    character counts as a word.
    """

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into hashed words. Texts must be non-null and valid UTF-8."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _CJK_OR_SEPARATOR_PATTERN, r" \1 "
        )
        data, offsets = concat_text_bytes(normalized, " ")
        starts, lengths = find_true_runs(
            np.frombuffer(data.translate(_IS_WORD_BYTE), bool)
        )
        return cls(hash_spans(data, starts, lengths), np.searchsorted(starts, offsets))

    def __getitem__(self, text: int) -> np.ndarray:
        return self.hashes[self.offsets[text] : self.offsets[text + 1]]

    def in_rows(self, values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Reshape per-word values into fixed-width rows.

        Each text starts a new row and its last row is zero-padded. Returns the rows and the row
        offsets of the texts.
        """
        word_counts = np.diff(self.offsets)
        row_offsets = np.concatenate([[0], np.cumsum(-(-word_counts // width))])
        shifts = np.repeat(row_offsets[:-1] * width - self.offsets[:-1], word_counts)
        padded = np.zeros(row_offsets[-1] * width, values.dtype)
        padded[np.arange(len(values)) + shifts] = values
        return padded.reshape(-1, width), row_offsets
