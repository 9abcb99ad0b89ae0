"""Test signals against a Python reference, label model accuracy estimates and quality filtering."""

import random
import re
from collections import Counter

import pytest

from airtally.llm.label_model import expectation_maximisation
from airtally.llm.quality import assess_quality, drop_low_quality
from airtally.llm.queries import document_quality
from airtally.llm.text_signals import text_signals
from tests.compare import get_query_plan
from tests.llm.corpus import (
    PYTHON_OPERATOR_PATTERN,
    documents,
    keeps_clashing_columns,
    prose,
    with_conflicting_columns,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return (
        len(words),
        len("".join(words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def test_base_signals_match_brute_force(spark):
    rng = random.Random(4)
    fragments = [
        "a ",
        "a ",
        "a\n",
        "b\t",
        "\N{GRINNING FACE}#\x0b",
        "\n",
        " \r\n",
        "\xa0<",
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(3, 8)], k=n % 90))
        for n in range(400)
    ]
    texts += [None, "", "x " * 8, "x " * 9, prose(1, 3000) + prose(1, 500), prose(2)]
    docs = documents(spark, list(enumerate(texts)))
    plan = get_query_plan(text_signals(docs, docs.doc_id, docs.text), "simple")
    assert not re.search(PYTHON_OPERATOR_PATTERN, plan)
    actual = assess_quality(docs).orderBy("key").select(BASE_COLUMNS).collect()
    assert actual == list(map(brute_force, texts))


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(0)
    accuracies = (0.95, 0.85, 0.75, 0.6, 0.9)
    counts = Counter()
    for _ in range(40_000):
        label = 1 if rng.random() < 0.8 else -1
        votes = (
            (label if rng.random() < a else -label) * (rng.random() < 0.6)
            for a in accuracies
        )
        counts[tuple(votes)] += 1
    model = expectation_maximisation(counts, len(accuracies))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.8, abs=0.02)


def test_predictions_match_held_out_labels(spark, sample_data):
    labels = spark.read.parquet(f"{sample_data}/labels.parquet")
    labels = labels.selectExpr("doc_id", "quality AS good")
    predictions = (
        document_quality(spark, sample_data)
        .join(labels, "doc_id")
        .filter("n_words >= 20")
    )
    confusion_matrix = Counter((row.good, row.kept) for row in predictions.collect())
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.02 * confusion_matrix[0, False]


def test_single_failed_rule_does_not_drop_good_document(spark):
    repetitive_text = "\n".join(
        f"{prose(n, lines=1)}\nAgain.\nAgain." for n in range(8)
    )
    noisy_text = " ".join(f"{word}$$$" for word in prose(99).split())
    texts = [(n, prose(n)) for n in range(40)] + [
        (-1, repetitive_text),
        (-2, noisy_text),
    ]
    predictions = {
        row.key.id: row for row in assess_quality(documents(spark, texts)).collect()
    }
    assert -1 in predictions[-1].votes
    assert [doc_id for doc_id, row in predictions.items() if not row.kept] == [-2]


def test_handles_edge_cases_and_conflicting_columns(spark):
    texts = [
        (1, prose(1)),
        (1, prose(1)),
        (1, "short"),
        (None, prose(2)),
        (None, None),
        (2, ""),
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    filtered = drop_low_quality(docs)
    assert filtered.columns == docs.columns
    rows = filtered.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        [*texts[:2], texts[3]]
    )
    assert keeps_clashing_columns(rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(documents(spark, [])).collect() == []
