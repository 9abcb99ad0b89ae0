"""Per-language text likelihoods using naive Bayes over hashed byte trigrams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.batches import flatten_strings, slice_batches, with_batch_columns
from airtally.llm.columns import text_or_empty

NGRAM_BYTES = 3
BUCKET_BITS = 16
NUM_BUCKETS = 1 << BUCKET_BITS
MAX_LANGUAGES = 256
# Interpolation weight of the cross-language mean, so one foreign word cannot rule out a language.
SMOOTHING = 0.02
# Knuth's multiplicative hash: 2**32 divided by the golden ratio.
HASH_MULTIPLIER = np.uint32(2654435761)
# Lowercase ASCII letters and map other ASCII bytes to 0, so trigrams without letters hash to 0.
CASE_FOLD_TABLE = np.frombuffer(
    bytes(
        byte if byte > 127 or chr(byte).isalpha() else 0 for byte in range(256)
    ).lower(),
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """The log probability of each trigram bucket in each language (at most 64 MB)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def with_likelihoods(
        self, df: DataFrame, text_column: str, output_column: str
    ) -> DataFrame:
        """Replace each full text with its per-language log likelihoods (0 if it has no letters)."""
        log_probs_bc = df.sparkSession.sparkContext.broadcast(self.log_probabilities)

        def score_batch(texts: pa.Array) -> list[list]:
            buckets, offsets = _trigram_buckets(texts)
            sums = [
                np.add.reduceat(log_probs[buckets], offsets[:-1], dtype=float)
                for log_probs in log_probs_bc.value
            ]
            # Trigrams overlap, so rescale to avoid counting each byte three times.
            return [(np.column_stack(sums) / NGRAM_BYTES).tolist()]

        inputs = [_pad_text(text_or_empty(text_column))]
        output_schema = f"{output_column} array<double>"
        return with_batch_columns(
            df, inputs, output_schema, score_batch, drop=[text_column]
        )


def train_language_model(
    docs_df: DataFrame, *, text_column: str = "text", label_column: str = "lang"
) -> LanguageModel:
    """Train on the trigram counts of all labelled texts. With none, the only language is ``und``."""
    label = F.lower(F.trim(text_or_empty(label_column)))
    labelled_df = docs_df.select(
        _pad_text(text_or_empty(text_column)).alias("text"), label.alias("language")
    )
    labelled_df = labelled_df.filter("language <> ''")
    language_rows = labelled_df.select("language").distinct().take(MAX_LANGUAGES + 1)
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    languages = tuple(sorted(row.language for row in language_rows)) or ("und",)

    partial_counts_df = labelled_df.mapInArrow(
        _count_trigrams, "language string, bucket bigint, count bigint"
    )
    totals_df = partial_counts_df.groupBy("language", "bucket").agg(
        F.sum("count").alias("count")
    )
    bucket_counts = F.collect_list(F.struct("bucket", "count"))
    profiles_df = totals_df.groupBy("language").agg(
        bucket_counts["bucket"], bucket_counts["count"]
    )
    counts = np.zeros((len(languages), NUM_BUCKETS))
    for language, buckets, values in profiles_df.collect():
        counts[languages.index(language), buckets] = values

    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    # Counts of rare trigrams are unreliable, so add the weight of one occurrence to every bucket.
    prob_floor = len(languages) / max(counts.sum(), 1)
    log_probs = np.log(
        (1 - SMOOTHING) * probs + SMOOTHING * probs.mean(axis=0) + prob_floor
    )
    log_probs[:, 0] = 0
    return LanguageModel(languages, log_probs.astype(np.float32))


def _pad_text(text: Column) -> Column:
    """Prepend spaces to mark text boundaries and keep trigrams from spanning two texts."""
    return F.concat(F.lit(" " * (NGRAM_BYTES - 1)), text)


def _trigram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram starting at each byte, and each text's offset."""
    data, offsets = flatten_strings(texts)
    case_folded = np.pad(CASE_FOLD_TABLE[data], (0, NGRAM_BYTES - 1)).astype(np.uint32)
    trigrams = sum(
        case_folded[shift:][: len(data)] << 8 * shift for shift in range(NGRAM_BYTES)
    )
    return (trigrams * HASH_MULTIPLIER >> 32 - BUCKET_BITS).astype(np.intp), offsets


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate trigram counts per partition to bound the number of rows each task shuffles."""
    counts = defaultdict(int)
    for batch in slice_batches(batches):
        texts, labels = batch.columns
        for language in labels.unique().to_pylist():
            buckets, _ = _trigram_buckets(texts.filter(pc.equal(labels, language)))
            counts[language] += np.bincount(buckets, minlength=NUM_BUCKETS)
    for language, values in counts.items():
        buckets = np.flatnonzero(values[1:]) + 1
        columns = [pa.repeat(language, len(buckets)), buckets, values[buckets]]
        yield pa.record_batch(columns, ["language", "bucket", "count"])
