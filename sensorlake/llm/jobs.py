"""Jobs that run the corpus operators on a directory of input tables.

Each job takes a Spark session and a data directory, and processes its full input table. Jobs that
train a model hold out one fold of the documents, so the output also shows performance on unseen text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    greatest,
    lit,
    size,
    sort_array,
    when,
)

from sensorlake.llm import mixing, settings
from sensorlake.llm.bm25 import Bm25Index
from sensorlake.llm.frames import materialize
from sensorlake.llm.hamming_search import HashingIndex
from sensorlake.llm.jaccard_join import JaccardJoin
from sensorlake.llm.language_id import LanguageProfiles
from sensorlake.llm.language_model import BloomLanguageModel
from sensorlake.llm.license_templates import KEY_PHRASES, LICENSES
from sensorlake.llm.licenses import scan_licenses
from sensorlake.llm.packing import pack_pieces
from sensorlake.llm.quality import CompressionClassifier
from sensorlake.llm.tokenizing import token_pieces
from sensorlake.llm.url_filter import UrlFilter, url_host, url_path
from sensorlake.llm.url_rules import UNWANTED_PAGES
from sensorlake.sources.tables import read_table


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on an 80% split."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=5)
    model = BloomLanguageModel.train(docs.where(~is_held_out))
    train_tokens = lit(model.store.n_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and match count at Jaccard similarity >= 0.8."""
    return JaccardJoin(threshold=0.8, width=5).classes(
        read_table(spark, data_dir, "documents")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences and return each piece's position and checksum."""
    pieces = token_pieces(
        read_table(spark, data_dir, "documents"),
        settings.tokenizer_file(tokenizer_dir),
        end_id=settings.END_OF_DOCUMENT_ID,
        most_tokens=settings.SEQUENCE_TOKENS,
    )
    with_checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(with_checksums, settings.SEQUENCE_TOKENS)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on a 75% split."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    profiles = LanguageProfiles.learn(docs.where(~is_held_out))
    return profiles.identify(docs).select("doc_id", is_held_out, "lang_pred", "score")


def bm25_top_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches for every 50th document, allowing self-matches."""
    docs = read_table(spark, data_dir, "documents")
    return Bm25Index.build(docs).search(docs.where(col("doc_id") % 50 == 0), k=10)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's key phrase and licence matches and the fraction of words matched."""
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents"), KEY_PHRASES + LICENSES
    )
    phrase_labels = [phrase.label for phrase in KEY_PHRASES]
    phrase_matches = F.filter(
        "matches", lambda match: match["label"].isin(phrase_labels)
    )

    def format_labels(labels_column: str) -> Column:
        return array_join(sort_array(array_distinct(labels_column)), ",")

    return scanned.withColumn("phrases", phrase_matches).select(
        "doc_id",
        "n_words",
        size("phrases").cast("bigint").alias("n_base"),
        array_min("phrases.first_word").alias("first_word"),
        array_max("phrases.first_word").alias("last_word"),
        format_labels("phrases.label").alias("base_labels"),
        format_labels("matches.label").alias("labels"),
        (col("n_matched") / greatest("n_words", lit(1))).alias("score"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, weighting sources 1, 2, 3 round-robin."""
    word_count = mixing.word_count("text").alias("size")
    doc_sizes = materialize(
        read_table(spark, data_dir, "documents").select("doc_id", "source", word_count)
    )
    weight = mixing.round_robin_weights(*settings.SOURCE_WEIGHTS)
    plan = mixing.plan_mixture(
        doc_sizes, col("size"), weight, most_copies=settings.MAX_COPIES
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc.doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out)
    scored = CompressionClassifier.fit(docs, train_labels).score(docs)
    predicted = (col("score") >= settings.MIN_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out, "score", predicted)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10 approximate nearest neighbours for every 100th vector, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return HashingIndex.fit(vectors, k=10).search(
        vectors.where(col("vec_id") % 100 == 0)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to keep each page by its URL's site ``rule``, falling back to patterns."""
    pages = read_table(spark, data_dir, "pages")
    url = col("url")
    verdicts = UrlFilter.fit(settings.SITE_RULES + UNWANTED_PAGES, pages).judge(pages)
    is_site_rule = col("rule").isin([rule.name for rule in settings.SITE_RULES])
    return verdicts.select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        when(is_site_rule, col("rule")).alias("rule"),
        "verdict",
        col("rule").alias("reason"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of == fold).alias("held_out")
