"""Sampling rates computed by raking, and the resulting sample, match all target marginals."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from airtally.llm import mixing
from airtally.llm.mixing import (
    Marginal,
    balanced_marginals,
    mix_documents,
    compute_sampling_rates,
)
from tests.compare import get_query_plan
from tests.llm.corpus import (
    PYTHON_OPERATOR_PATTERN,
    keeps_clashing_columns,
    prose,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return documents with correlated source, language and topic (stored in ``n_chars``)."""
    rng, rows = random.Random(1), []
    for doc_id in range(6000):
        source = rng.choices(["web", "books", None], [7, 2, 1])[0]
        lang = rng.choices(["en", "de"], [4, 1] if source == "web" else [1, 1])[0]
        topic = rng.choices([0, 1], [3, 1] if lang == "en" else [1, 2])[0]
        rows.append((doc_id, "word " * rng.randint(1, 9), lang, source, topic))
    return table(spark, "documents", rows)


def shares(pairs):
    totals = Counter()
    for value, tokens in pairs:
        totals[value] += tokens
    return {value: tokens / totals.total() for value, tokens in totals.items()}


def test_rates_and_sample_match_target_marginals(spark, skewed):
    targets = [
        {"web": 0.5, "books": 0.3, None: 0.2},
        {"en": 0.5, "de": 0.5},
        {"0": 0.6, "1": 0.4},
    ]
    marginals = [
        Marginal(F.col("source"), {"web": 5, "books": 3, None: 2, "absent": 9}),
        Marginal(F.col("lang"), exponent=0),
        Marginal(F.col("n_chars"), targets[2]),
    ]
    cells = compute_sampling_rates(
        skewed, marginals, F.length("text") / 5, token_share=0.4
    ).collect()
    assert max(cell.rate for cell in cells) <= 1
    sampled_share = sum(c.tokens * c.rate for c in cells) / sum(c.tokens for c in cells)
    assert sampled_share == pytest.approx(0.4, abs=1e-3)

    mixed = mix_documents(skewed, marginals, token_share=0.4)
    assert not re.search(PYTHON_OPERATOR_PATTERN, get_query_plan(mixed, "simple"))
    sampled = mixed.collect()
    for axis, name in enumerate(["source", "lang", "n_chars"]):
        planned = shares((cell.key[axis], cell.tokens * cell.rate) for cell in cells)
        assert planned == pytest.approx(targets[axis], abs=1e-3)
        actual = shares(
            (None if r[name] is None else str(r[name]), len(r.text)) for r in sampled
        )
        assert actual == pytest.approx(targets[axis], abs=0.03)


def test_upsamples_small_sources_to_max_epochs_and_drops_unlisted_sources(
    spark, skewed
):
    marginals = [Marginal(F.col("source"), {"web": 1, None: 1})]
    sampled = mix_documents(
        skewed, marginals, 1.0, max_epochs=3, rate_column="rate"
    ).collect()
    assert {row.source for row in sampled} == {"web", None}
    assert set(
        Counter(row.doc_id for row in sampled if row.source is None).values()
    ) == {3}
    resampled = mix_documents(
        skewed.repartition(5), marginals, 1.0, max_epochs=3
    ).collect()
    assert Counter(row.doc_id for row in resampled) == Counter(
        row.doc_id for row in sampled
    )


def test_distributed_raking_matches_single_task_rates(skewed, monkeypatch):
    def collect_rates():
        marginals = [Marginal(F.col(name), exponent=0.5) for name in ("source", "lang")]
        cells = compute_sampling_rates(
            skewed, marginals, F.length("text"), token_share=0.3
        )
        return dict(cells.select("key", "rate").collect())

    single_task_rates = collect_rates()
    monkeypatch.setattr(mixing, "fits_broadcast", lambda _: False)
    # A window function would shuffle all cells with the same value into a single task.
    monkeypatch.delattr(mixing, "Window")
    assert collect_rates() == pytest.approx(single_task_rates)


def test_handles_edge_cases_and_conflicting_columns(spark):
    texts = [
        (1, prose(1)),
        (1, prose(1)),
        (None, prose(2, lines=2000)),
        (2, None),
        (3, " "),
    ]
    docs = table(spark, "documents", [(n, text, None, None, None) for n, text in texts])
    sampled = mix_documents(
        with_conflicting_columns(docs), [Marginal(F.col("source"))], 1.0
    ).collect()
    assert Counter(row.doc_id for row in sampled) == {1: 2, None: 1}
    assert keeps_clashing_columns(sampled)


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_documents(table(spark, "documents", []), balanced_marginals()).collect()
        == []
    )
