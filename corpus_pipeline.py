"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns, regardless of the column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct

from sensorlake.llm import mixing, settings
from sensorlake.llm.frames import materialize
from sensorlake.llm.jaccard_join import JaccardJoin
from sensorlake.llm.language_id import LanguageProfiles
from sensorlake.llm.packing import pack_pieces
from sensorlake.llm.quality import CompressionClassifier
from sensorlake.llm.tokenizing import token_pieces
from sensorlake.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose text matches a language found in the corpus's ``lang`` column.

    Documents with null text or no letters are dropped. A document's own ``lang`` may be null or
    wrong, but if ``lang`` is null everywhere, no profiles are learned and all rows are dropped.
    """
    identified = LanguageProfiles.learn(docs).identify(
        _wrap_in_struct(docs), text_column="doc.text"
    )
    return identified.where(col("score") >= settings.MIN_LANGUAGE_SCORE).select("doc.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier fitted on ``labels``. Keeps all rows if none is labelled."""
    classifier = CompressionClassifier.fit(docs, read_table(spark, sf_dir, "labels"))
    scored = classifier.score(_wrap_in_struct(docs), text_column="doc.text")
    return scored.where(col("score") >= settings.MIN_QUALITY).select("doc.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    return JaccardJoin(threshold=0.8, width=5).deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight to the same total word count. Repeated documents keep their id."""
    size = mixing.word_count("text")
    weight = mixing.round_robin_weights(*settings.SOURCE_WEIGHTS)
    plan = mixing.plan_mixture(docs, size, weight, most_copies=settings.MAX_COPIES)
    return mixing.apply_mixture_plan(plan)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids, packed sequence id and offset."""
    pieces = token_pieces(
        docs,
        settings.tokenizer_file(),
        end_id=settings.END_OF_DOCUMENT_ID,
        most_tokens=settings.SEQUENCE_TOKENS,
    )
    packed = pack_pieces(pieces, settings.SEQUENCE_TOKENS)
    checksum = crc32("ids").alias("ids_crc32")
    position_cols = "sequence_id", "offset"
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, *position_cols, "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is materialized as Parquet under ``spark.checkpoint.dir`` and read back.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``doc`` struct so that added columns cannot overwrite input columns."""
    return docs.select(struct("*").alias("doc"))
