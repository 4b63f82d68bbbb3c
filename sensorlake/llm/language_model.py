"""Text scoring with an n-gram language model backed by a log-frequency Bloom filter.

Texts are tokenized on ASCII whitespace with A-Z lowercased, and one end token is appended. A null
text is treated as empty, so it has one token. The end token also serves as the context of a text's
first word. With c denoting the quantized counts returned by the filter::

    P(w)     = (c(w) + 0.5) / (N + 0.5 * (V + 1))
    P(w | h) = (c(h w) + m * P(w | h without its first word)) / (c(h) + m)

where N is the corpus token count, V the vocabulary size, and m the weight of the lower-order model.
An n-gram can't be more frequent than its subsequences, which eliminates many of the filter's false
positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, zeroifnull
from pyspark.sql.types import StructType

from sensorlake.llm.arrays import lengths_to_offsets, ranges
from sensorlake.llm.bloom import COUNT_OF_LEVEL
from sensorlake.llm.ngram_keys import WORD_BIT
from sensorlake.llm.ngram_store import LookupFn, NgramStore
from sensorlake.llm.words import extend_phrase_hashes, word_hashes

BROADCAST_LIMIT_BYTES = 256 << 20

_END_TOKEN_HASH = np.uint64(0x5851F42D4C957F2D)
_TYPICAL_WORD_BYTES = 6
_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class BloomLanguageModel:
    """An interpolated n-gram model. ``prior_weights`` holds m for each order, from bigrams up."""

    store: NgramStore
    prior_weights: Sequence[float]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        *,
        prior_weights: Sequence[float] = (2000.0, 200.0),
        bits_per_pair: float = 8.0,
        text_column: str = "text",
    ) -> BloomLanguageModel:
        """Train on all n-grams in ``docs``. There is no pruning, so the filter grows with the corpus.

        The default is a trigram model with a false positive rate of about 1 in 40 probes.
        """
        order = len(prior_weights) + 1
        texts_df = docs.select(col(text_column).cast("string").alias("text"))
        (n_bytes,) = texts_df.agg(zeroifnull(F.sum(octet_length("text")))).first()
        estimated_n_keys = order * n_bytes // _TYPICAL_WORD_BYTES
        store = NgramStore.count(
            texts_df,
            partial(_extract_ngram_keys, order),
            estimated_n_keys,
            bits_per_pair,
        )
        return cls(store, tuple(prior_weights))

    def score(
        self,
        docs: DataFrame,
        *,
        broadcast_limit: int = BROADCAST_LIMIT_BYTES,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, base_score, score`` for each row of ``docs``.

        ``score`` is the log10 probability of the whole text. ``base_score`` is the same under the
        unigram model P(w) with exact counts, and ``n_known`` is the number of in-vocabulary tokens.
        A model trained on an empty corpus scores every text 0. IDs may be null or duplicated.

        The model is broadcast if its size is at most ``broadcast_limit`` bytes. A larger model
        stays sharded and lookups are shuffled to the shards, with the same result.
        """
        store = self.store
        order = len(self.prior_weights) + 1
        texts_df = docs.select(id_column, col(text_column).cast("string")).toDF(
            "doc_id", "text"
        )
        schema = StructType(
            [texts_df.schema["doc_id"], *StructType.fromDDL(_SCORE_SCHEMA)]
        )
        score_fn = partial(
            _score_block, self.prior_weights, store.n_tokens + 0.5 * (store.n_words + 1)
        )
        if store.n_bytes <= broadcast_limit:
            return store.map_with_copy(texts_df, score_fn, schema)
        return store.map_with_requests(
            texts_df, partial(_extract_ngram_keys, order), score_fn, schema
        )


def _extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the keys of all valid n-grams, their validity mask, and each text's token count.

    ``is_valid[n - 1, i]`` is true if an n-gram ends at token i, which requires enough preceding
    context in the same text.
    """
    words, n_words = word_hashes(texts)
    tokens = np.insert(words, np.cumsum(n_words), _END_TOKEN_HASH) | WORD_BIT
    keys_by_order = [tokens]
    for _ in range(1, order):
        # Every text is preceded by an end token, even the first in the block, as np.roll wraps.
        keys_by_order.append(
            extend_phrase_hashes(np.roll(keys_by_order[-1], 1), tokens) & ~WORD_BIT
        )
    is_valid = ranges(0, n_words + 1) >= np.arange(-1, order - 1)[:, None]
    return (
        np.concatenate([keys[mask] for keys, mask in zip(keys_by_order, is_valid)]),
        is_valid,
        n_words + 1,
    )


def _extract_ngram_keys(order: int, block: pa.RecordBatch) -> np.ndarray:
    return _extract_ngrams(block["text"], order)[0]


def _score_block(
    prior_weights: Sequence[float],
    smoothed_total: float,
    block: pa.RecordBatch,
    look_up: LookupFn,
) -> pa.RecordBatch:
    keys, is_valid, n_tokens = _extract_ngrams(block["text"], len(prior_weights) + 1)
    lookup_result = look_up(keys)
    exact_counts = lookup_result.exact[: n_tokens.sum()]
    levels = np.zeros(is_valid.shape, np.uint8)
    levels[is_valid] = lookup_result.levels

    level = levels[0]
    probability = (COUNT_OF_LEVEL[level] + 0.5) / smoothed_total
    for raw_level, has_context, weight in zip(levels[1:], is_valid[1:], prior_weights):
        context_level = np.roll(level, 1) * has_context
        level = np.minimum(raw_level, np.minimum(context_level, level))
        probability *= weight
        probability += COUNT_OF_LEVEL[level]
        probability /= COUNT_OF_LEVEL[context_level] + weight

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(n_tokens)[:-1])

    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_tokens": n_tokens,
            "n_known": sum_per_text(np.sign(exact_counts)),
            "base_score": sum_per_text(np.log10((exact_counts + 0.5) / smoothed_total)),
            "score": sum_per_text(np.log10(probability).clip(max=0)),
        }
    )
