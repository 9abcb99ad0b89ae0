"""Quality filtering by rule voting, so that one outlier signal does not reject a good document."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.llm.columns import document_key, filter_by_key, text_or_empty
from airtally.llm.label_model import LabelingRule, fit_label_model, rule_votes
from airtally.llm.text_signals import text_signals
from airtally.workspace import materialize

# Documents that are too short to score or highly repetitive.
BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
# By Heaps' law, the vocabulary of real prose grows as a power of its length.
LEXICAL_DIVERSITY_CONDITION = "n_distinct_words > pow(n_words, 0.8)"

PROSE_RULES = (
    LabelingRule("symbols", bad_if="n_symbols > 0.25 * n_words"),
    LabelingRule(
        "letters",
        bad_if="n_non_letters > 0.3 * word_chars",
        good_if=f"n_non_letters < 0.1 * word_chars AND {LEXICAL_DIVERSITY_CONDITION}",
    ),
    LabelingRule("letterless_words", bad_if="n_letterless_words > 0.25 * n_words"),
    LabelingRule("shouting", bad_if="n_capitals > 0.5 * (word_chars - n_non_letters)"),
    LabelingRule(
        "word_length", bad_if="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
    ),
    LabelingRule("variety", bad_if="n_distinct_words < pow(n_words, 0.75)"),
    LabelingRule("echoes", bad_if="n_echo_words > 0.2 * n_words"),
    LabelingRule("repeated_lines", bad_if="n_dup_lines > 0.4 * n_lines"),
    LabelingRule("repeated_phrases", bad_if="n_repeat_words > 0.2 * n_words"),
    LabelingRule(
        "function_words",
        bad_if="n_function_words + 1 < 0.04 * n_words",
        good_if=f"n_function_words > 0.15 * n_words AND {LEXICAL_DIVERSITY_CONDITION}",
    ),
    LabelingRule(
        "sentences",
        bad_if="n_words > 100 * (n_sentences + 0.5)",
        good_if="n_words < 30 * n_sentences",
    ),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = PROSE_RULES,
    threshold: float = 0.5,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per input row with its ``key``, :func:`text_signals` and filter decision.

    ``votes`` holds the rules' votes on the signals, and ``quality`` is the probability that the
    document is good, given rule accuracies fitted on all rows. A document is ``kept`` if its
    quality meets the threshold and it is not ``base_failed`` (null and empty texts always fail).
    Ids do not affect the result. Duplicate rows each count in the fit and get the same decision.
    """
    key = document_key(id_column, text_column)
    signals = materialize(
        text_signals(docs, key, text_or_empty(text_column)), "text-signals"
    )
    model = fit_label_model(signals, rules)
    return (
        signals.withColumns(
            {"base_failed": F.expr(BASE_FAILURE_CONDITION), "votes": rule_votes(rules)}
        )
        .withColumn("quality", model.posterior(F.col("votes")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = PROSE_RULES,
    threshold: float = 0.5,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with their columns unchanged."""
    scored = assess_quality(
        docs, rules, threshold, id_column=id_column, text_column=text_column
    )
    key = document_key(id_column, text_column)
    return filter_by_key(docs, key, scored.filter("NOT kept"), "left_anti")
