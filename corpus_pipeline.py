"""Pipeline from raw documents to token IDs: filter, deduplicate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last preserve the input columns, including extra ones, and return no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm.columns import unique_column_name
from airtally.llm.line_dedup import remove_repeated_lines
from airtally.llm.mixing import balanced_marginals, mix_documents
from airtally.llm.quality import drop_low_quality
from airtally.llm.queries import tokenize_documents
from airtally.llm.simhash import drop_near_duplicates
from airtally.llm.tables import read_corpus_table
from airtally.workspace import materialize, scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows, update ``n_chars`` and drop documents left empty."""
    spans_column = unique_column_name(docs, "spans")
    cleaned_df = remove_repeated_lines(
        docs, drop_emptied=True, spans_column=spans_column
    )
    n_chars = F.when(F.size(spans_column) > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return cleaned_df.withColumn("n_chars", n_chars).drop(spans_column)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the row with the smallest ID in each group of exact or near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the corpus by word count, downweighting dominant sources, languages and topics.

    A null source or language forms its own group. Documents with no words are never sampled.
    """
    return mix_documents(docs, balanced_marginals())


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document to token IDs and decode it back; null or empty text yields no IDs."""
    return tokenize_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized to shared storage, so losing an executor only reruns one
    task of one stage. Intermediate copies of the corpus are deleted at the end.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (last_name, last_stage) = STAGES
    with scratch_folder(spark) as scratch_dir:
        for name, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir), name, scratch_dir)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
