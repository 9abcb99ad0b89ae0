"""Read corpus tables from a data directory using explicit schemas, never schema inference."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators.sizing import repartition_if_needed

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table in :data:`CORPUS_SCHEMAS`, repartitioning if the scan would leave cores idle."""
    df = spark.read.schema(CORPUS_SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")
    return repartition_if_needed(df, df.columns[0])
