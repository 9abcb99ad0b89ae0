"""License detection matches a brute-force search, and expressions follow SPDX precedence."""

import random
import re

import pytest

from airtally.llm.license_expressions import evaluate, to_postfix
from airtally.llm.licenses import BASE_PHRASES, scan_licenses
from airtally.llm.queries import document_licenses
from tests.llm.corpus import documents, keeps_clashing_columns, with_conflicting_columns


def brute_force(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_phrase_detection_matches_brute_force(spark, tmp_path):
    rng = random.Random(5)
    words = (
        "GNU General\nPublic,License|MIT|license|licenses|cc|BY|émit|Apache|2|nc".split(
            "|"
        )
    )
    separators = [" ", " ", "-", "_", ". ", "\0", "\xa0", ""]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(n % 60))
        for n in range(300)
    ]
    texts += [None, "", "filler " * 200_000 + "cc by"]
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = document_licenses(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row[1:6] for row in rows] == list(map(brute_force, texts))
    for row in rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


@pytest.mark.parametrize(
    ("expression", "usage", "families"),
    [
        ("MIT", "permissive", "mit"),
        ("MIT OR GPL-3.0-only", "permissive", "gpl mit"),
        ("MIT AND GPL-2.0+", "copyleft", "gpl mit"),
        ("MIT OR Apache-2.0 AND CC-BY-NC-SA-4.0", "permissive", "apache cc-by-nc mit"),
        (
            "(MIT OR Apache-2.0) AND CC-BY-NC-4.0",
            "non-commercial",
            "apache cc-by-nc mit",
        ),
        ("MIT AND GPL-2.0 WITH Classpath-exception-2.0", "weak-copyleft", "gpl mit"),
        ("GPL-2.0 WITH made-up-exception", "copyleft", "gpl"),
        ("LicenseRef-own or mitigation", "unknown", "unknown"),
        ("(MIT OR ISC) WITH LLVM-exception", "unknown", "isc mit"),
        ("(MIT OR", "unknown", "mit"),
        ("MIT) OR (ISC", "unknown", "isc mit"),
        ("MIT ISC", "unknown", "isc mit"),
        ("", "unknown", "unknown"),
    ],
)
def test_evaluates_spdx_expressions(expression, usage, families):
    assert evaluate(expression) == (usage, families.split())


def test_handles_operator_precedence_and_deep_nesting_without_recursion():
    assert (
        " ".join(to_postfix("a or b and c with d or e".split()))
        == "a b c d with and or e or"
    )
    assert evaluate("(" * 10_000 + "MIT" + ")" * 10_000) == ("permissive", ["mit"])


def test_handles_spdx_tags_edge_cases_and_conflicting_columns(spark):
    tagged = "é /* SPDX-License-Identifier: (MIT OR GPL-2.0+) */\n"
    tagged += "x\n# spdx-license-identifier: MPL-2.0"
    texts = [
        (1, tagged),
        (1, tagged),
        (2, "Licensed under CC BY-NC 4.0."),
        (None, None),
    ]
    rows = (
        scan_licenses(with_conflicting_columns(documents(spark, texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.labels, row.usage) for row in rows] == [
        (None, [], None),
        *[(1, ["gpl", "mit", "mpl"], "weak-copyleft")] * 2,
        (2, ["cc-by", "cc-by-nc"], "non-commercial"),
    ]
    notices = [(notice.word, notice.expression) for notice in rows[1].notices]
    assert notices == [(1, "(MIT OR GPL-2.0+)"), (10, "MPL-2.0")]
    assert keeps_clashing_columns(rows)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
