"""Deduplicate passages across a corpus using sliding windows of lines.

A window is three consecutive lines by default, so copied passages are removed while isolated
repeats, such as headings or closing braces, are kept. A shorter text forms a single window. Only
hashes and line numbers are aggregated; texts are shuffled once, to join with the spans to remove.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.columns import (
    WHITE_SPACE,
    column,
    count_covered_positions,
    document_key,
    let,
    look_up,
    hint_shuffle_join,
    positions,
    text_or_empty,
)
from airtally.workspace import materialize, scratch_folder


def remove_repeated_lines(
    docs_df: DataFrame,
    window_size: int = 3,
    *,
    drop_emptied: bool = False,
    spans_column: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the duplicate lines found by :func:`repeated_spans` from each document.

    Other lines and columns are unchanged, as are null and empty texts. A document with all its
    lines removed gets an empty text, or is dropped if ``drop_emptied`` is set. The removed spans
    are returned in ``spans_column``, if given.
    """
    spans_df = repeated_spans(docs_df, window_size, id_column, text_column)
    joined_df, lookup_column = look_up(
        docs_df, document_key(id_column, text_column), hint_shuffle_join(spans_df)
    )
    spans = F.col(lookup_column)["spans"]
    is_full_duplicate = F.col(lookup_column)["is_whole"]
    text = column(text_column)
    if drop_emptied:
        joined_df = joined_df.filter(~is_full_duplicate.eqNullSafe(True))
    deduped_text = (
        F.when(spans.isNull(), text)
        .when(is_full_duplicate, "")
        .otherwise(_remove_spans(text, spans))
    )
    outputs = {text_column: deduped_text}
    if spans_column:
        outputs[spans_column] = F.coalesce(spans, F.array())
    return joined_df.withColumns(outputs).drop(lookup_column)


def repeated_spans(
    docs_df: DataFrame,
    window_size: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document (``key``) with duplicate windows and the line ``spans`` they cover.

    Each span has zero-based, inclusive ``first`` and ``last`` line numbers. ``is_whole`` is true
    when the spans cover every non-blank line. Lines are split on line feeds and trimmed before
    comparison. Windows skip blank lines. A text with fewer than ``window_size`` non-blank lines
    forms one short window, which only matches texts with the same lines; a blank text has none.

    The occurrence with the smallest id (nulls last), then the earliest line, is the original. Rows
    with the same id and text count as one document, not as duplicates of each other.
    """
    if window_size < 1:
        raise ValueError("A window holds at least one line.")
    # Compute the key before exploding the windows to avoid rehashing the full text for each one.
    keyed_df = docs_df.select(
        document_key(id_column, text_column), text_or_empty(text_column)
    )
    hashed_df = keyed_df.toDF("key", "text").select(
        "key", F.inline(_hash_line_windows(F.col("text"), window_size))
    )
    location = F.struct("key", "first")
    with scratch_folder(docs_df.sparkSession) as scratch_dir:
        windows_df = materialize(hashed_df, "windows", scratch_dir)
        originals_df = (
            windows_df.groupBy("high", "low")
            .agg(F.min(location).alias("original"), F.count("*").alias("occurrences"))
            .filter("occurrences > 1")
        )
        # Both join sides are materialized, so Spark can split partitions skewed by a common window.
        duplicates_df = windows_df.join(
            materialize(originals_df, "originals", scratch_dir), ["high", "low"]
        )
        doc_windows_df = (
            duplicates_df.filter(location != F.col("original"))
            .groupBy("key", "n_lines")
            .agg(
                F.sort_array(F.collect_set(F.struct("number", "first", "last"))).alias(
                    "windows"
                )
            )
        )
        spans_df = doc_windows_df.select(
            "key",
            _merge_windows(F.col("windows"), window_size).alias("spans"),
            (
                count_covered_positions(F.col("windows.number"), window_size)
                >= F.col("n_lines")
            ).alias("is_whole"),
        )
        return materialize(spans_df, "repeated-spans")


def _hash_line_windows(text: Column, window_size: int) -> Column:
    """Return each sliding window's 128-bit hash, index, and first and last line numbers."""
    indexed_lines = F.transform(
        F.split(text, "\n"),
        lambda line, i: F.struct(i.alias("at"), _trim_line(line).alias("text")),
    )

    def build_window(lines: Column, index: Column) -> Column:
        # Lines past the end of a short text are null, which xxhash64 skips.
        texts = [F.get(lines, index + offset)["text"] for offset in range(window_size)]
        return F.struct(
            F.xxhash64(*texts).alias("high"),
            F.xxhash64(F.lit(1), *texts).alias("low"),
            index.alias("number"),
            lines[index]["at"].alias("first"),
            lines[F.least(index + window_size, F.size(lines)) - 1]["at"].alias("last"),
            F.size(lines).alias("n_lines"),
        )

    def build_windows(lines: Column) -> Column:
        n_windows = F.greatest(
            F.size(lines) - window_size + 1, F.least(F.size(lines), F.lit(1))
        )
        return F.transform(positions(n_windows), lambda i: build_window(lines, i))

    return let(F.filter(indexed_lines, lambda line: line["text"] != ""), build_windows)


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace only when present, since trimming scans the whole line."""
    is_padded = reduce(
        or_, (line.startswith(c) | line.endswith(c) for c in WHITE_SPACE)
    )
    return F.when(is_padded, F.btrim(line, F.lit(WHITE_SPACE))).otherwise(line)


def _merge_windows(windows: Column, window_size: int) -> Column:
    """Merge overlapping or adjacent windows into spans. The windows must be sorted."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(right["number"] - left["number"] > window_size, F.lit(True))

    span_starts = F.filter(
        windows, lambda window, i: has_gap(F.get(windows, i - 1), window)
    )
    span_ends = F.filter(
        windows, lambda window, i: has_gap(window, F.get(windows, i + 1))
    )
    return F.zip_with(
        span_starts,
        span_ends,
        lambda a, b: F.struct(a["first"].alias("first"), b["last"].alias("last")),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    removed_indices = F.flatten(
        F.transform(spans, lambda span: F.sequence(span["first"], span["last"]))
    )

    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(positions(F.size(lines)), removed_indices),
            lambda i: lines[i],
        )

    return F.array_join(let(F.split(text, "\n"), filter_lines), "\n")
