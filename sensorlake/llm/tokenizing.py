"""Tokenize texts and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from sensorlake.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    pack,
    ranges,
    unpack,
)
from sensorlake.llm.frames import Batches, text_blocks
from sensorlake.llm.words import WHITE_SPACE, text_bytes

_BLOCK_BYTES = 4 << 20
_CHUNK_CACHE_SIZE = 1 << 20
_CHUNKS_PER_CALL = 512

_OTHER, _ALPHANUMERIC, _PUNCTUATION, _SPACE = range(4)
_BYTE_CLASS = np.full(256, _OTHER, np.uint8)
_BYTE_CLASS[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC
_BYTE_CLASS[list(string.punctuation.encode())] = _PUNCTUATION
_BYTE_CLASS[list(WHITE_SPACE)] = _SPACE


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    most_tokens: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize ``docs`` and return one row per piece: ``doc_id, piece, start, length, ids``.

    ``end_id`` is appended to every document, so a null or empty text yields one token. Only
    documents longer than ``most_tokens`` are split, and only the first piece can be shorter than
    that. ``ids`` holds little-endian 32-bit integers. Each row is a separate document, regardless
    of its id. The tokenizer file is read on the driver and shipped in the task closure.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    by_chunks = _encodes_chunks_independently(json.loads(tokenizer_json))

    def tokenize_partition(batches: Batches) -> Batches:
        encoder = None
        for block in text_blocks(batches, _BLOCK_BYTES):
            encoder = encoder or Encoder(tokenizer_json, by_chunks)
            ids, n_ids = encoder.encode(block["text"])
            ids = np.insert(ids, np.cumsum(n_ids), end_id)
            n_ids = n_ids + 1
            n_pieces = -(-n_ids // most_tokens)
            doc_idx = parent_indices(n_pieces)
            piece_idx = ranges(0, n_pieces)
            end = n_ids[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * most_tokens
            length = np.minimum(end, most_tokens)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": pack(ids.astype("<u4", copy=False), length),
                }
            )

    texts = docs.select(col(id_column), col(text_column).cast("string")).toDF(
        "doc_id", "text"
    )
    piece_fields = StructType.fromDDL(
        "piece int, start bigint, length bigint, ids binary"
    )
    return texts.mapInArrow(
        tokenize_partition, StructType([texts.schema["doc_id"], *piece_fields])
    )


class Encoder:
    """A tokenizer wrapper that, where supported, encodes each distinct word only once per task.

    A byte-level tokenizer pre-tokenizes text with a fixed pattern before applying merges. Splitting
    the text into *chunks* where that pattern always splits doesn't change the token ids.
    """

    def __init__(self, tokenizer_json: str, by_chunks: bool) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_chunks = by_chunks
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.specials = [token.content.encode() for token in added_tokens]
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.known = pa.array([], pa.binary())
        self.known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        data, sizes = unpack(texts)
        raw_bytes = data.tobytes()
        if not self.by_chunks or any(special in raw_bytes for special in self.specials):
            ids_per_text = [
                self._ids(text.decode(errors="replace")) for text in text_bytes(texts)
            ]
            return np.concatenate(ids_per_text), np.array(list(map(len, ids_per_text)))

        text_starts = lengths_to_offsets(sizes)
        boundaries = _find_chunk_boundaries(raw_bytes, text_starts)
        chunks = pack(data, np.diff(boundaries)).dictionary_encode()
        ids, n_ids = unpack(
            self._look_up(chunks.dictionary).take(chunks.indices), np.uint32
        )
        return ids, np.diff(
            lengths_to_offsets(n_ids)[np.searchsorted(boundaries, text_starts)]
        )

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """Return the packed ids of distinct chunks, caching new chunks until the cache is full."""
        indices = pc.index_in(chunks, self.known).fill_null(-1).to_numpy().copy()
        uncached = chunks.filter(indices < 0)
        indices[indices < 0] = len(self.known) + np.arange(len(uncached))
        all_ids = pa.concat_arrays([self.known_ids, self._encode_chunks(uncached)])
        self.known = pa.concat_arrays([self.known, uncached])[:_CHUNK_CACHE_SIZE]
        self.known_ids = all_ids[:_CHUNK_CACHE_SIZE]
        return all_ids.take(indices)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        words = [chunk.decode(errors="replace") for chunk in text_bytes(chunks)]
        batch_starts = range(0, len(words) + 1, _CHUNKS_PER_CALL)
        ids = np.concatenate(
            [self._ids(words[i : i + _CHUNKS_PER_CALL]) for i in batch_starts]
        )
        # Tokens cover every byte, so a chunk and its last token end at the same byte offset.
        word_starts = lengths_to_offsets([len(word.encode()) for word in words])
        return pack(
            ids,
            np.diff(
                np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), word_starts)
            ),
        )

    def _ids(self, text: str | list[str]) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


def _encodes_chunks_independently(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
    )


def _find_chunk_boundaries(raw_bytes: bytes, text_starts: np.ndarray) -> np.ndarray:
    """Find offsets where whitespace or punctuation follows a visible character of another class."""
    byte_class = np.frombuffer(raw_bytes.translate(_BYTE_CLASS.tobytes()), np.uint8)
    is_boundary = np.zeros(len(byte_class) + 1, bool)
    is_boundary[1:-1] = (byte_class[1:] > byte_class[:-1]) & (byte_class[:-1] != _OTHER)
    # U+00C0 to U+07FF (two-byte UTF-8, lead bytes C3 to DF) contains no whitespace.
    lead_byte = np.frombuffer(raw_bytes, np.uint8)[:-2]
    is_visible = (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF) & (byte_class[1:-1] == _OTHER)
    )
    is_boundary[2:-1] |= is_visible & (byte_class[2:] == _SPACE)
    is_boundary[text_starts] = True
    return np.flatnonzero(is_boundary)
