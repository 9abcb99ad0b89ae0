"""Detect license notices and SPDX tags with a single Aho-Corasick pass over each full text."""

import re
from collections.abc import Iterator, Mapping
from itertools import islice

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.llm.batches import vectorize, with_batch_columns
from airtally.llm.columns import text_or_empty
from airtally.llm.license_expressions import FAMILY_USAGES, UNKNOWN, USAGES, evaluate

# Notice phrases mapped to their license family.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
NOTICE_PHRASES = BASE_PHRASES | {
    "affero general public license": "agpl",
    "all rights reserved": "all-rights-reserved",
    "alle rechte vorbehalten": "all-rights-reserved",
    "apache licence": "apache",
    "attribution noderivatives": "cc-by-nd",
    "attribution noncommercial": "cc-by-nc",
    "attribution sharealike": "cc-by-sa",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "creative commons attribution": "cc-by",
    "eclipse public license": "epl",
    "gnu free documentation license": "gfdl",
    "gnu general public licence": "gpl",
    "gnu gpl": "gpl",
    "into the public domain": "public-domain",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mit licence": "mit",
    "mozilla public license": "mpl",
    "open database license": "odbl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "todos los derechos reservados": "all-rights-reserved",
    "tous droits réservés": "all-rights-reserved",
}
TAG_PHRASE = "spdx license identifier"
TAG_CONFIDENCE = 0.99

# Words are runs of ASCII letters, digits and non-ASCII bytes; any other byte is a delimiter.
WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
CASE_FOLD_TABLE = bytes(
    byte if WORD_PATTERN.match(bytes([byte])) else 32 for byte in range(256)
).lower()
EXPRESSION_PATTERN = re.compile(
    rb"[\s:=\"']*+((?:(?!spdx.license)[\w.:+() \t-])*+)", re.IGNORECASE
)

NOTICES_SCHEMA = "array<struct<word: bigint, phrase: string, expression: string, labels: array<string>, \
usage: string, confidence: double>>"


def scan_licenses(
    docs_df: DataFrame,
    phrases: Mapping[str, str] = NOTICE_PHRASES,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Scan documents for license notices and replace the text column with the results.

    - ``n_words``: the word count.
    - ``notices``: every phrase or SPDX tag match, with its zero-based word offset. Matching
      ignores case and punctuation.
    - ``labels``: the sorted license families of all notices.
    - ``usage``: the most restrictive usage of any notice, or null if there are none. A tag's usage
      comes from evaluating its expression.
    - ``score``: the probability that at least one notice is a true positive, or 0 if there are
      none. Longer phrases have higher confidence.

    Null and empty texts have no words and no notices. Each row is scanned independently.
    """
    automaton = ahocorasick.Automaton()
    for phrase, label in {**phrases, TAG_PHRASE: None}.items():
        words = phrase.encode().translate(CASE_FOLD_TABLE).split()
        if not words:
            raise ValueError(f"The phrase {phrase!r} has no word.")
        automaton.add_word(_pad_words(words), (phrase, label, len(words)))
    automaton.make_automaton()

    def scan_text(text: bytes) -> tuple[int, list[tuple]]:
        words = text.translate(CASE_FOLD_TABLE).split()
        return len(words), sorted(_find_notices(text, _pad_words(words), automaton))

    scanned_df = with_batch_columns(
        docs_df,
        [text_or_empty(text_column).cast("binary")],
        f"n_words bigint, notices {NOTICES_SCHEMA}",
        vectorize(scan_text),
        drop=[text_column],
    )
    usages = F.array_intersect(F.lit(list(USAGES)), "notices.usage")
    p_all_false = F.aggregate(
        "notices.confidence", F.lit(1.0), lambda acc, confidence: acc * (1 - confidence)
    )
    return scanned_df.withColumns(
        {
            "labels": F.sort_array(F.array_distinct(F.flatten("notices.labels"))),
            "usage": F.try_element_at(usages, F.lit(-1)),
            "score": 1 - p_all_false,
        }
    )


def _pad_words(words: list[bytes]) -> str:
    """Join and surround words with spaces so that matches align with word boundaries."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _find_notices(
    text: bytes, padded_text: str, automaton: ahocorasick.Automaton
) -> Iterator[tuple]:
    end_word, prev_end = 0, 0
    raw_words = WORD_PATTERN.finditer(text)
    raw_words_consumed = 0
    for end, (phrase, label, n_words) in automaton.iter(padded_text):
        end_word += padded_text.count(" ", prev_end, end)
        prev_end, start_word = end, end_word - n_words
        if label is not None:
            usage = FAMILY_USAGES.get(label, UNKNOWN)
            yield start_word, phrase, None, [label], usage, 1 - 0.5**n_words
            continue
        # Punctuation is significant in SPDX expressions, so parse them from the raw text.
        tag_end = next(islice(raw_words, end_word - raw_words_consumed - 1, None)).end()
        raw_words_consumed = end_word
        expression = EXPRESSION_PATTERN.match(text, tag_end)[1].decode().rstrip(" \t.-")
        usage, labels = evaluate(expression)
        yield start_word, phrase, expression, labels, usage, TAG_CONFIDENCE
