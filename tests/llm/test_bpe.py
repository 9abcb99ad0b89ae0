"""Token IDs and decoded text match the ``tokenizers`` library regardless of lexicon contents."""

import hashlib
import os
import random
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airtally.llm import bpe
from airtally.llm.batches import flatten_strings
from airtally.llm.queries import VOCABULARY_FILE, token_digests
from airtally.llm.tables import read_corpus_table
from airtally.llm.transducer import Transducer
from airtally.llm.vocabulary import NEEDS_NORMALIZATION_PATTERN
from tests.llm.corpus import (
    documents,
    keeps_clashing_columns,
    prose,
    with_conflicting_columns,
)

WORDS = st.text("abé", min_size=1, max_size=5).map(str.encode)


@pytest.fixture(scope="module")
def vocabulary_path():
    return Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


@pytest.fixture(scope="module")
def vocabulary(vocabulary_path):
    return bpe.load_vocabulary(vocabulary_path)


@pytest.fixture(scope="module")
def library(vocabulary_path):
    return Tokenizer.from_file(str(vocabulary_path))


def lookup_token_ids(lexicon, words):
    ids, sizes = lexicon.look_up(*flatten_strings(pa.array(words, pa.binary())))
    return [tuple(part) for part in np.split(ids, np.cumsum(sizes))[:-1]]


def test_sample_corpus_digests_match_reference_tokenizer(spark, sample_data, library):
    expected = []
    for doc in read_corpus_table(spark, sample_data, "documents").collect():
        ids = library.encode(doc.text, add_special_tokens=False).ids
        contents = (
            np.array(ids, "<u4"),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc.doc_id, len(ids), *(hashlib.sha256(c).hexdigest() for c in contents))
        )
    assert sorted(token_digests(spark, sample_data).collect()) == sorted(expected)


def test_handles_edge_cases_and_conflicting_columns(spark, vocabulary, library):
    rng = random.Random(10)
    all_chars = [chr(n) for n in range(sys.maxunicode + 1) if not 0xD800 <= n < 0xE000]
    normalized = regex.sub(NEEDS_NORMALIZATION_PATTERN, "", "".join(all_chars))
    fragments = [
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "'S",
        "'ll",
        " ",
        "\n",
        "12",
    ]
    fragments += [
        "ΟΔΟΣ",
        "İ",
        "e\N{COMBINING ACUTE ACCENT}",
        "\x1c",
        "\x85",
        "\xa0",
        "\0",
        "</w>",
    ]
    texts = [None, "", " ", prose(1, lines=3000), "ab" * 50_000, normalized]
    texts.append(
        " ".join(f"a{character}b !{character}! {character}" for character in normalized)
    )
    for _ in range(300):
        mixed = rng.choices(fragments, k=12) + rng.choices(all_chars[:0x20000], k=12)
        texts.append("".join(rng.sample(mixed, len(mixed))))
    input_rows = [(n or None, text) for n, text in enumerate(texts)] + [(3, texts[3])]
    docs = with_conflicting_columns(documents(spark, input_rows))
    rows = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(input_rows) and keeps_clashing_columns(rows)
    for row in rows:
        ids = library.encode(texts[row.doc_id or 0] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        matches_reference = (row.ids, row.n_tokens, row.decoded) == (
            ids,
            len(ids),
            decoded,
        )
        assert matches_reference, row.doc_id


def test_lexicon_contains_most_frequent_words(spark, vocabulary):
    docs = documents(
        spark, [(1, "Often " * 9 + "sometimes " * 4 + "rarely " * 2 + "once")]
    )
    lexicon = bpe.build_lexicon(docs, vocabulary, max_words=2)
    actual = lookup_token_ids(lexicon, [b"often", b"sometimes", b"rarely", b"once"])
    assert actual == [
        vocabulary.merge(b"often"),
        vocabulary.merge(b"sometimes"),
        (),
        (),
    ]


@settings(deadline=None, database=None)
@given(
    st.dictionaries(WORDS, st.lists(st.integers(0, 2), min_size=1).map(tuple)),
    st.lists(WORDS),
)
def test_transducer_matches_dictionary_lookup(entries, extra_words):
    words = [*entries, *extra_words]
    assert lookup_token_ids(Transducer.compile(entries), words) == [
        entries.get(w, ()) for w in words
    ]


def test_common_suffixes_share_states_in_memory_mapped_lexicon(tmp_path):
    stems = {b"walk": 1, b"talk": 2, b"balk": 3}
    suffixes = {b"ing": 7, b"ed": 8}
    entries = {a + b: (stems[a], suffixes[b]) for a in stems for b in suffixes}
    (tmp_path / "lexicon").write_bytes(Transducer.compile(entries).to_bytes())
    lexicon = Transducer.mapped(tmp_path / "lexicon")
    assert lookup_token_ids(lexicon, list(entries)) == list(entries.values())
    assert len(lexicon.keys) == len("wtb" + "alk" + "ing" + "ed") + 1


def test_decode_skips_invalid_token_ids(spark, vocabulary):
    df = spark.createDataFrame(
        [([0, None, -1, 10**6, 49407],), (None,)], "ids array<int>"
    )
    decoded = bpe.decode(df.coalesce(1), vocabulary).collect()
    assert [row.decoded for row in decoded] == ["! <|endoftext|>", ""]


def test_handles_empty_input_and_null_text(spark, vocabulary):
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []
    encoded = bpe.encode(documents(spark, [(1, None)]), vocabulary, packed=True)
    assert bpe.decode(encoded, vocabulary).select("ids", "decoded").collect() == [
        (b"", "")
    ]


def test_rejects_unsupported_tokenizer(vocabulary_path):
    with pytest.raises(ValueError, match="supported"):
        bpe.load_vocabulary(vocabulary_path.with_name("byte_bpe_50k.json"))
