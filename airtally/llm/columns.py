"""Column expressions and join helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
URL_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def extract_host(url: Column) -> Column:
    """Return a URL's lowercase host without ``www.``, or null if it has no host."""
    host = F.regexp_extract(F.lower(url), URL_HOST_PATTERN, 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` in ``body`` so it is evaluated once per row, not once per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def positions(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def count_covered_positions(starts: Column, width: int) -> Column:
    """Count the positions covered by fixed-width windows at ``starts``, which must be sorted."""

    def get_covered_lengths(offsets: Column) -> Column:
        return F.transform(
            offsets,
            lambda start, i: F.least(F.get(offsets, i + 1) - start, F.lit(width)),
        )

    return F.aggregate(
        let(starts, get_covered_lengths), F.lit(0), lambda acc, length: acc + length
    )


def document_key(id_column: str, text_column: str) -> Column:
    """Build a key that identifies and orders documents even when ids are null or duplicated.

    Keys sort by id (nulls last), then by a hash of the text. The key itself is never null.
    """
    doc_id = column(id_column)
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(text_or_empty(text_column)).alias("digest"),
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a narrow table that grows with the corpus.

    The table is never broadcast, so a small test run uses the same plan as a full run. It becomes
    the build side of the join, so the much larger text side is streamed without being sorted.
    """
    return df.hint("shuffle_hash")


def filter_by_key(
    df: DataFrame, key: Column, lookup_df: DataFrame, how: str
) -> DataFrame:
    """Keep rows whose key is (``left_semi``) or is not (``left_anti``) in ``lookup_df.key``."""
    key_column = unique_column_name(df, "key")
    keys = lookup_df.select(F.col("key").alias(key_column))
    return (
        df.withColumn(key_column, key)
        .join(hint_shuffle_join(keys), key_column, how)
        .drop(key_column)
    )


def look_up(df: DataFrame, key: Column, lookup_df: DataFrame) -> tuple[DataFrame, str]:
    """Left join ``lookup_df`` on ``key`` as a struct column; return the result and column name.

    ``lookup_df`` should be materialized to files and have unique keys. Spark then broadcasts it if
    the files are small, and otherwise splits hot-key partitions with its adaptive skew join.
    """
    key_column = unique_column_name(df, "key")
    match_column = unique_column_name(df, "found")
    values = F.struct(*lookup_df.drop("key").columns)
    lookup_structs = lookup_df.select(
        F.col("key").alias(key_column), values.alias(match_column)
    )
    return (
        df.withColumn(key_column, key)
        .join(lookup_structs, key_column, "left")
        .drop(key_column),
        match_column,
    )
