"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A *profile* lists the most frequent character n-grams of a text, most frequent first. The distance
between a document and a language is the sum of the rank differences of the document's n-grams in
the two profiles. An n-gram missing from the language's profile incurs the maximum penalty.

N-grams have one to three characters, and are extracted from lowercased runs of letters padded with
a space on each side. Frequency ties are broken by length and then by code point.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from sensorlake.llm.arrays import find_sorted, count_by_key
from sensorlake.llm.frames import Batches, text_blocks, with_text_results
from sensorlake.llm.words import text_bytes
from sensorlake.operators.blocks import to_vector
from sensorlake.scratch import checkpoint

UNDETERMINED = "und"
MOST_LANGUAGES = 300

# Three code points fit in one 64-bit integer, so n-grams are compared without collisions.
_CODE_BITS = 21
_BLANK = ord(" ")
_CHARACTERS_PER_WINDOW = 1 << 16


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram frequency ranks for each language.

    ``ranks[i, j]`` is the rank of ``ngrams[i]`` in the profile of ``languages[j]``, or -1 if absent.
    The last row of ``ranks`` is a sentinel for out-of-vocabulary n-grams.
    """

    languages: tuple[str, ...]
    ngrams: np.ndarray
    ranks: np.ndarray
    size: int

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        *,
        size: int = 1000,
        text_column: str = "text",
        language_column: str = "lang",
    ) -> LanguageProfiles:
        """Build each language's profile from the top ``size`` n-grams across all of its texts.

        Rows with a null language or no letters are ignored. Profiles are shipped to every task, so
        more than ``MOST_LANGUAGES`` languages raises ``ValueError``.
        """
        columns = (col(name).cast("string") for name in (language_column, text_column))
        labeled_df = (
            docs.select(*columns).toDF("lang", "text").where(col("lang").isNotNull())
        )
        frequency_window = Window.partitionBy("lang").orderBy(desc("n"), "ngram")
        profiles_df = checkpoint(
            labeled_df.mapInArrow(
                _count_by_language, "lang string, ngram bigint, n bigint"
            )
            .groupBy("lang", "ngram")
            .agg(F.sum("n").alias("n"))
            .withColumn("place", row_number().over(frequency_window))
            .where(col("place") <= size)
        )
        if profiles_df.where(col("place") == 1).count() > MOST_LANGUAGES:
            raise ValueError(
                f"{language_column} holds more than {MOST_LANGUAGES} languages."
            )

        table = profiles_df.toArrow()
        languages, language_idx = np.unique(
            to_vector(table, "lang"), return_inverse=True
        )
        ngrams, ngram_idx = np.unique(to_vector(table, "ngram"), return_inverse=True)
        ranks = np.full(
            (len(ngrams) + 1, len(languages)), -1, np.min_scalar_type(-size)
        )
        ranks[ngram_idx, language_idx] = to_vector(table, "place") - 1
        return cls(tuple(languages), ngrams, ranks, size)

    def identify(
        self, docs: DataFrame, *, n_compared: int = 300, text_column: str = "text"
    ) -> DataFrame:
        """Add ``lang_pred`` and ``score`` to ``docs``, replacing any columns with those names.

        Compares the ``n_compared`` most frequent n-grams of the whole text and predicts the nearest
        language, breaking ties by name. The score ranges from 1 for identical profiles to 0 for no
        shared n-grams. A text that is null or has no letters is labeled ``und`` with score 0, as is
        every text if no languages were learned.
        """

        def predict_batch(texts: pa.Array) -> dict:
            predictions = [
                self._nearest(text, n_compared) for text in text_bytes(texts)
            ]
            return dict(zip(("lang_pred", "score"), zip(*predictions)))

        schema = "lang_pred string, score double"
        return with_text_results(docs, col(text_column), predict_batch, schema)

    def _nearest(self, text: bytes, n_compared: int) -> tuple[str, float]:
        ngrams, counts = count_ngrams(text)
        if len(ngrams) == 0 or not self.languages:
            return UNDETERMINED, 0.0
        profile = ngrams[
            np.argsort(-counts, kind="stable")[: min(n_compared, self.size)]
        ]
        ranks = self.ranks[find_sorted(self.ngrams, profile)]
        rank_diffs = np.where(
            ranks < 0, self.size, abs(ranks - np.arange(len(profile))[:, None])
        )
        distances = rank_diffs.sum(axis=0)
        return self.languages[distances.argmin()], 1 - distances.min() / (
            len(profile) * self.size
        )


def count_ngrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct integer-encoded n-grams in ascending order, and their counts."""
    padded = f" {text.decode(errors='replace').lower()} "
    characters = np.frombuffer(padded.encode("utf-32-le"), "<U1")
    code_points = np.where(
        np.strings.isalpha(characters), characters.view("<u4"), _BLANK
    )
    partials = [
        count_by_key(
            _extract_window_ngrams(
                code_points[start : start + _CHARACTERS_PER_WINDOW + 2]
            )
        )
        for start in range(0, len(code_points), _CHARACTERS_PER_WINDOW)
    ]
    return (
        partials[0]
        if len(partials) == 1
        else count_by_key(*map(np.concatenate, zip(*partials)))
    )


def _extract_window_ngrams(window: np.ndarray) -> np.ndarray:
    """Return a window's n-grams, excluding those that start in its overlap with the next window."""
    unigrams = window.astype(np.int64)
    is_letter = window != _BLANK
    bigrams = unigrams[:-1] << _CODE_BITS | unigrams[1:]
    trigrams = bigrams[:-1] << _CODE_BITS | unigrams[2:]
    in_word_masks = (is_letter, is_letter[:-1] | is_letter[1:], is_letter[1:-1])
    non_overlap = slice(_CHARACTERS_PER_WINDOW)
    return np.concatenate(
        [
            ngrams[non_overlap][mask[non_overlap]]
            for ngrams, mask in zip((unigrams, bigrams, trigrams), in_word_masks)
        ]
    )


def _count_by_language(batches: Batches) -> Batches:
    for block in text_blocks(batches, 4 << 20):
        texts_by_language = defaultdict(list)
        for language, text in zip(block["lang"].to_pylist(), text_bytes(block["text"])):
            texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            ngrams, counts = count_ngrams(b" ".join(texts))
            languages = pa.repeat(language, len(ngrams))
            yield pa.record_batch({"lang": languages, "ngram": ngrams, "n": counts})
