"""A quality classifier that compares how well two Zstandard dictionaries compress a text.

One dictionary is trained on good text and one on bad. A text's *margin* is the number of bytes
that the good one saves over the bad one, per byte of text. Texts are compressed in short passages,
because on long inputs the compressor references earlier input instead of its dictionary.
A logistic curve fitted on held-out texts converts the margin to a probability. Each half of the
labelled texts trains one dictionary pair and calibrates the other; their log odds are averaged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, first, octet_length, xxhash64

from sensorlake.llm.frames import sample_by_hash, with_text_results
from sensorlake.llm.words import text_bytes
from sensorlake.scratch import checkpoint

BAD, GOOD = 0, 1
LabelledTexts = tuple[Sequence[bytes], Sequence[bytes]]

PASSAGE_BYTES = 512
DICTIONARY_BYTES = 384 << 10
# Short texts are weak evidence, so smooth every margin with this many bytes of typical good text.
PRIOR_BYTES = 60

_COMPRESSION_LEVEL = 3
_DICTIONARY_SEGMENT_BYTES = 256


@dataclass(frozen=True)
class CompressionClassifier:
    """Dictionary pair ensemble. ``good_share`` is the fraction of good texts in the target data."""

    pairs: tuple[DictionaryPair, ...]
    good_share: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        sample_rows: int = 3000,
        sample_bytes: int = 16 << 20,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
    ) -> CompressionClassifier:
        """Train on the documents that ``labels`` marks as good (1) or bad (0).

        Whole texts are randomly sampled from each class, up to ``sample_rows`` documents and
        ``sample_bytes`` per class. Other labels, empty texts and duplicates are ignored. If either
        class has fewer than two texts, every score is the smoothed fraction of good labels.
        """
        texts = docs.select(id_column, col(text_column).cast("string")).toDF(
            "id", "text"
        )
        targets = labels.select(id_column, col(label_column).cast("int")).toDF(
            "id", "label"
        )
        targets = checkpoint(
            targets.where(col("label").isin(BAD, GOOD)).join(texts, "id", "semi")
        )
        label_counts = {BAD: 0, GOOD: 0} | dict(
            targets.groupBy("label").count().collect()
        )
        bad_ids, good_ids = (
            sample_by_hash(
                targets.where(col("label") == label), col("id"), n, sample_rows
            )
            for label, n in label_counts.items()
        )
        label_window = Window.partitionBy("label").orderBy("draw")
        sample = (
            texts.join(broadcast(bad_ids.union(good_ids)), "id")
            .where(octet_length("text").between(1, sample_bytes // 4))
            .groupBy("label", xxhash64("text").alias("draw"))
            .agg(first("text").alias("text"))
            .withColumn("bytes_so_far", F.sum(octet_length("text")).over(label_window))
            .where(col("bytes_so_far") <= sample_bytes)
            .toArrow()
            .sort_by("draw")
        )
        is_good = sample["label"].to_numpy() == GOOD
        bad, good = (
            text_bytes(sample["text"].filter(mask)) for mask in (~is_good, is_good)
        )
        return cls.of_texts(
            bad, good, (label_counts[GOOD] + 1) / (sum(label_counts.values()) + 2)
        )

    @classmethod
    def of_texts(
        cls, bad: Sequence[bytes], good: Sequence[bytes], good_share: float
    ) -> CompressionClassifier:
        if min(len(bad), len(good)) < 2:
            return cls((), good_share)
        even = (bad[::2], good[::2])
        odd = (bad[1::2], good[1::2])
        return cls(
            (DictionaryPair.fit(even, odd), DictionaryPair.fit(odd, even)), good_share
        )

    def score(self, docs: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Add ``score`` to ``docs``: the probability that the whole text is good.

        An existing ``score`` column is replaced. Null or empty texts favour neither dictionary
        and are scored with a margin of 0.
        """

        def score_batch(texts: pa.Array) -> dict:
            return {"score": self.probabilities(text_bytes(texts))}

        return with_text_results(docs, col(text_column), score_batch, "score double")

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        prior = np.full(len(texts), np.log(self.good_share / (1 - self.good_share)))
        return _logistic(
            prior + sum(pair.evidence(texts) / len(self.pairs) for pair in self.pairs)
        )


@dataclass(frozen=True)
class DictionaryPair:
    """Dictionaries for bad and good text, with a linear calibration from margin to log odds."""

    dictionaries: tuple[bytes, bytes]
    usual_margin: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, train_set: LabelledTexts, calibration_set: LabelledTexts
    ) -> DictionaryPair:
        pair, (bad, good) = (
            cls(tuple(map(_train_dictionary, train_set))),
            calibration_set,
        )
        pair = replace(pair, usual_margin=float(np.median(pair.margins(good))))
        slope, intercept = _fit_logistic(pair.margins(bad), pair.margins(good))
        return replace(
            pair, slope=slope, intercept=intercept - np.log(len(good) / len(bad))
        )

    def evidence(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the log odds that each text is good, assuming equal class priors."""
        return self.slope * self.margins(texts) + self.intercept

    def margins(self, texts: Sequence[bytes]) -> np.ndarray:
        bad_sizes, good_sizes = (
            _compressed_sizes(texts, zdict) for zdict in self.dictionaries
        )
        raw_sizes = np.array([len(text) for text in texts])
        prior = np.where(raw_sizes > 0, PRIOR_BYTES * self.usual_margin, 0)
        return (bad_sizes - good_sizes + prior) / (raw_sizes + PRIOR_BYTES)


def _split_passages(text: bytes) -> Iterator[bytes]:
    return (
        text[start : start + PASSAGE_BYTES]
        for start in range(0, len(text), PASSAGE_BYTES)
    )


def _train_dictionary(texts: Iterable[bytes]) -> bytes:
    passages = [passage for text in texts for passage in _split_passages(text)]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES,
            passages,
            k=_DICTIONARY_SEGMENT_BYTES,
            d=8,
            level=_COMPRESSION_LEVEL,
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few passages, so use them as a raw-content dictionary.
        return b"".join(passages)[:DICTIONARY_BYTES]


def _compressed_sizes(texts: Iterable[bytes], dictionary: bytes) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    ).compress
    return np.array(
        [sum(map(len, map(compress, _split_passages(text)))) for text in texts]
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic(bad: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept by Platt scaling, whose soft targets keep the slope finite."""
    design = np.column_stack([np.append(bad, good), np.ones(len(bad) + len(good))])
    targets = np.repeat(
        [1 / (len(bad) + 2), 1 - 1 / (len(good) + 2)], [len(bad), len(good)]
    )

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return np.sum(np.logaddexp(0, log_odds) - targets * log_odds)

    weights = np.zeros(2)
    for _ in range(50):
        probs = _logistic(design @ weights)
        hessian = (design.T * probs * (1 - probs)) @ design
        step = np.linalg.lstsq(hessian, design.T @ (targets - probs))[0]
        weights = min(
            (weights + step * scale for scale in (0, 1, 1 / 4, 1 / 32)), key=loss
        )
    return float(weights[0]), float(weights[1])
