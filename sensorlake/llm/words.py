"""Vectorized tokenization of texts into 64-bit word hashes.

Tokenization runs on the UTF-8 bytes, with A-Z lower-cased. Words are compared by hash; the
collision probability for any given pair of distinct words is 2^-64.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from sensorlake.llm.arrays import lengths_to_offsets, ranges, mix64, unpack

# Word separator sets: whitespace only, or every non-alphanumeric ASCII byte.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def word_hashes(
    texts: pa.Array, separators: bytes = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes in order and the word count of each text (0 for null)."""
    data, sizes = unpack(texts)
    offsets = lengths_to_offsets(sizes)
    translation = bytes.maketrans(separators, b" " * len(separators)).lower()
    normalized = (
        np.insert(data, offsets, ord(" ")).tobytes().translate(translation) + b" " * 7
    )
    in_word = np.frombuffer(normalized, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    return _hash_spans(normalized, starts, lengths), counts


def extend_phrase_hashes(
    phrase_hashes: np.ndarray, next_word_hashes: np.ndarray
) -> np.ndarray:
    """Return the hash of each phrase after appending one word."""
    return mix64(phrase_hashes * _HASH_MULTIPLIER + next_word_hashes)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each text's raw bytes without UTF-8 validation. Nulls become empty bytes."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each span by summing position-dependent hashes of its 8-byte chunks."""
    uint64_view = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view[positions] & _PREFIX_MASKS[np.minimum(remaining, 8)]
        return mix64(chunks + remaining.astype(np.uint64) * _HASH_MULTIPLIER)

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    span_idxs = np.repeat(long_spans, n_tail_chunks)
    offsets = 8 * ranges(1, n_tail_chunks)
    tail_hashes = hash_chunks(starts[span_idxs] + offsets, lengths[span_idxs] - offsets)
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1]
    )
    return hashes
