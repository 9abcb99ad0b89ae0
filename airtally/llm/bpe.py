"""BPE encoding and decoding, with a precomputed lexicon of frequent words to speed up encoding.

A few words make up most of any corpus. Spark counts all words, and the frequent ones are encoded
once and compiled into a transducer that every worker memory-maps from a single file. Only the
remaining words are encoded on demand. The lexicon affects performance only, never the token ids.
"""

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm.batches import (
    flatten_strings,
    lengths_to_offsets,
    concat_ranges,
    with_batch_columns,
)
from airtally.llm.columns import column, text_or_empty
from airtally.llm.transducer import Transducer
from airtally.llm.vocabulary import Vocabulary
from airtally.storage import write_bytes
from airtally.workspace import materialize, scratch_folder, get_shared_folder

MAX_LEXICON_WORDS = 1 << 18
MAX_LEXICON_WORD_LENGTH = 48


@dataclass(frozen=True)
class Lists:
    """Lists of token ids, stored as a flat array plus the length of each list."""

    ids: np.ndarray
    sizes: np.ndarray

    def joined(self, indices: np.ndarray, counts: np.ndarray) -> "Lists":
        """Gather the lists at ``indices`` and concatenate consecutive groups of ``counts[n]``."""
        sizes = self.sizes[indices]
        ids = self.ids[concat_ranges(lengths_to_offsets(self.sizes)[indices], sizes)]
        return Lists(
            ids, np.diff(lengths_to_offsets(sizes)[lengths_to_offsets(counts)])
        )

    def to_arrow(self, packed: bool) -> pa.Array:
        """Convert each list to an integer array, or to little-endian 32-bit bytes if ``packed``."""
        offsets = lengths_to_offsets(self.sizes).astype(np.int32)
        if not packed:
            return pa.ListArray.from_arrays(offsets, self.ids)
        buffers = [
            None,
            pa.py_buffer(4 * offsets),
            pa.py_buffer(self.ids.astype("<u4")),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.sizes), buffers)


def load_vocabulary(path: str) -> Vocabulary:
    """Read a ``tokenizers`` JSON file from the driver's local filesystem."""
    with open(path, encoding="utf-8") as file:
        return Vocabulary.from_json(file.read())


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    lexicon: Transducer | None = None,
    *,
    packed: bool = False,
    round_trip: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Tokenize the documents, replacing the text column with ``ids`` and ``n_tokens``.

    The ids match the ``tokenizers`` library with no added special tokens and no truncation. They
    are an array or, if ``packed``, little-endian 32-bit integers as stored in a training shard.
    Null and empty texts produce no ids. If ``lexicon`` is omitted, it is built from the documents.
    ``round_trip`` adds the output of :func:`decode` without a second Python process per task.
    """
    spark = docs.sparkSession
    if lexicon is None:
        lexicon = build_lexicon(docs, vocabulary, text_column=text_column)
    file_name, broadcast_vocab = _distribute_lexicon(
        spark, lexicon
    ), spark.sparkContext.broadcast(vars(vocabulary))

    def encode_batch(texts: pa.Array) -> list:
        mapped_lexicon = Transducer.mapped(SparkFiles.get(file_name))
        encoded = _encode_texts(
            texts, Vocabulary(**broadcast_vocab.value), mapped_lexicon
        )
        ids = encoded.to_arrow(packed)
        decoded = (
            [_decode_lists(ids, broadcast_vocab.value["tokens"])] if round_trip else []
        )
        return [ids, encoded.sizes, *decoded]

    output_ddl = f"ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
    output_ddl += ", decoded string" if round_trip else ""
    text = F.make_valid_utf8(text_or_empty(text_column))
    return with_batch_columns(
        docs, [text], output_ddl, encode_batch, drop=[text_column]
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, *, ids_column: str = "ids"
) -> DataFrame:
    """Decode packed or array ids into a ``decoded`` column of space-separated tokens.

    Special tokens are included. This matches the ``tokenizers`` library for a vocabulary with no
    decoder. Null and out-of-vocabulary ids are skipped, and empty input decodes to an empty string.
    """
    tokens = df.sparkSession.sparkContext.broadcast(vocabulary.tokens)
    packed = df.select(column(ids_column)).dtypes[0][1] == "binary"
    ids = F.coalesce(column(ids_column), F.lit(b"") if packed else F.array())
    return with_batch_columns(
        df,
        [ids],
        "decoded string",
        lambda id_lists: [_decode_lists(id_lists, tokens.value)],
    )


def build_lexicon(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_words: int = MAX_LEXICON_WORDS,
    *,
    text_column: str = "text",
) -> Transducer:
    """Compile a lexicon of up to ``max_words`` of the most frequent words in the documents."""
    text = F.lower(F.make_valid_utf8(text_or_empty(text_column)))
    words = F.explode(F.regexp_extract_all(text, F.lit(vocabulary.pattern), 0)).alias(
        "word"
    )
    counts = docs.select(words).filter(
        F.octet_length("word") <= MAX_LEXICON_WORD_LENGTH
    )
    counts = counts.groupBy("word").agg(F.count("*").alias("uses")).filter("uses > 1")
    with scratch_folder(docs.sparkSession) as scratch:
        counts = materialize(counts, "word-counts", scratch)
        # Find the frequency cutoff from a histogram (at most 1,008 buckets) to avoid sorting words.
        bucket = F.floor(16 * F.log2("uses"))
        remaining, cutoff = max_words, 0
        for bucket_id, size in sorted(
            counts.groupBy(bucket).count().collect(), reverse=True
        ):
            remaining -= size
            if remaining < 0:
                cutoff = bucket_id
                break
        frequent_words = [
            row.word.encode()
            for row in counts.filter(bucket > cutoff).select("word").collect()
        ]
    return Transducer.compile({word: vocabulary.merge(word) for word in frequent_words})


def _distribute_lexicon(spark: SparkSession, lexicon: Transducer) -> str:
    """Distribute the lexicon to current and future executors and return its file name."""
    file_name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = write_bytes(
        spark, f"{get_shared_folder(spark)}/{file_name}", lexicon.to_bytes()
    )
    spark.sparkContext.addFile(path)
    return file_name


def _encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, lexicon: Transducer
) -> Lists:
    """Encode texts, processing each distinct whitespace-delimited chunk and word only once.

    Chunks can be encoded independently because words never span whitespace.
    """
    chunk_lists = pc.ascii_split_whitespace(texts)
    chunks = chunk_lists.flatten().dictionary_encode()
    lines = "\n".join([*chunks.dictionary.to_pylist(), ""])
    pretokenized = pa.array(vocabulary.words(lines), pa.string())
    is_word = pc.not_equal(pretokenized, "\n").to_numpy(zero_copy_only=False)
    words = pretokenized.filter(is_word).dictionary_encode()
    return (
        _encode_words(words.dictionary, vocabulary, lexicon)
        .joined(
            words.indices.to_numpy(), np.diff(np.flatnonzero(~is_word), prepend=-1) - 1
        )
        .joined(chunks.indices.to_numpy(), chunk_lists.value_lengths().to_numpy())
    )


def _encode_words(
    words: pa.Array, vocabulary: Vocabulary, lexicon: Transducer
) -> Lists:
    ids, sizes = lexicon.look_up(*flatten_strings(words))
    miss_indices = np.flatnonzero(sizes == 0)
    special_tokens = vocabulary.specials
    encoded_misses = [
        (
            (special_tokens[word],)
            if word in special_tokens
            else vocabulary.merge(word.encode())
        )
        for word in words.take(miss_indices).to_pylist()
    ]
    insert_offsets = lengths_to_offsets(sizes)[miss_indices]
    sizes[miss_indices] = list(map(len, encoded_misses))
    tokens = [token for word in encoded_misses for token in word]
    return Lists(
        np.insert(ids, np.repeat(insert_offsets, sizes[miss_indices]), tokens), sizes
    )


def _decode_lists(id_lists: pa.Array, id_to_token: pa.Array) -> pa.Array:
    if pa.types.is_list(id_lists.type):
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
    else:
        data, byte_offsets = flatten_strings(id_lists)
        ids, offsets = data.view("<i4"), byte_offsets // 4
    tokens = id_to_token.take(pa.array(ids, mask=(ids < 0) | (ids >= len(id_to_token))))
    if tokens.null_count:
        offsets = lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            offsets
        ]
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, tokens.drop_null()), " "
    )
