"""Queries that run each corpus operator over its full table with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm import bpe
from airtally.llm.chat import format_chats
from airtally.llm.columns import text_or_empty
from airtally.llm.html_extraction import extract_main_text
from airtally.llm.language_id import declared_language, identify_languages
from airtally.llm.language_model import train_language_model
from airtally.llm.licenses import BASE_PHRASES, scan_licenses
from airtally.llm.line_dedup import remove_repeated_lines
from airtally.llm.mixing import (
    balanced_marginals,
    mix_documents,
    vocabulary_topic,
    word_count,
)
from airtally.llm.neighbours import find_nearest_neighbours
from airtally.llm.quality import assess_quality
from airtally.llm.simhash import find_near_duplicate_groups
from airtally.llm.tables import read_corpus_table

VOCABULARY_FILE = "word_bpe_49k.json"


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a balanced document sample of half the corpus's words, with sampling probabilities."""
    text = text_or_empty("text")
    docs = read_corpus_table(spark, data_dir, "documents")
    sampled = mix_documents(docs, balanced_marginals(), rate_column="probability")
    return sampled.select(
        "doc_id",
        "source",
        "lang",
        vocabulary_topic(text).alias("topic"),
        word_count(text).alias("n_tokens"),
        "probability",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line windows from each document and report the removed line spans."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = remove_repeated_lines(docs, spans_column="removed_spans")
    n_removed_lines = F.aggregate(
        "removed_spans",
        F.lit(0),
        lambda total, span: total + span["last"] - span["first"] + 1,
    )
    return cleaned.withColumn("n_removed_lines", n_removed_lines.cast("long"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each page."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "by_consensus")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics, quality probability and filter decision."""
    return assess_quality(read_corpus_table(spark, data_dir, "documents")).select(
        F.col("key.id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and the match positions of the four base phrases."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES)
    )
    base_labels = F.sort_array(F.array_distinct(F.flatten("base.labels")))
    scanned = scan_licenses(docs).withColumn("base", base_notices)
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(base_labels, ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "usage",
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 50
) -> DataFrame:
    """Find the five nearest neighbours of each row whose id is divisible by ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0)
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        F.col("key.id").alias("doc_id"),
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        F.col("original.id").alias("component_id"),
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page (``page_id``) and each document (``doc_id``).

    The text model is trained on the documents' labels, so document rows show where a label
    disagrees with the text. Documents have no markup, and their source is used in place of a host.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    pages = read_corpus_table(spark, data_dir, "pages")
    articles = extract_main_text(
        pages.withColumn("declared", declared_language(F.col("html")))
    )
    texts = articles.selectExpr(
        "page_id", "url AS origin", "declared", "text"
    ).unionByName(
        docs.selectExpr("doc_id", "source AS origin", "text"), allowMissingColumns=True
    )
    model = train_language_model(docs)
    predictions = identify_languages(
        texts, model, url_column="origin", declared_column="declared"
    )
    return predictions.select(
        "page_id",
        "doc_id",
        "origin",
        "language",
        "confidence",
        "text_language",
        "declared",
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with per-segment loss flags and its validity."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenize_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each ``doc_id`` with its packed token ``ids`` and digests for comparing runs.

    The vocabulary is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = bpe.load_vocabulary(os.path.join(vocabulary_dir, VOCABULARY_FILE))
    encoded = bpe.encode(
        docs.select("doc_id", "text"), vocabulary, packed=True, round_trip=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )
