"""Sample a corpus to target token shares using iterative proportional fitting (raking).

Documents are aggregated into cells, one per combination of source, language, topic or any other
attribute with a target. Raking scales the cell weights to match each target in turn until they
converge (Deming and Stephan, 1940). A cell's weight is then the sampling rate of its documents.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.llm.columns import (
    WORD_PATTERN,
    column,
    look_up,
    text_or_empty,
    unique_column_name,
)
from airtally.operators.sizing import fits_broadcast
from airtally.workspace import materialize, scratch_folder

SWEEPS_PER_TABLE = 5
# Prevents unbounded weight growth for cells that can never reach their target.
MAX_WEIGHT = 1e12
CONTENT_WORD_PATTERN = r"\p{L}{6,}"


@dataclass(frozen=True)
class Marginal:
    """The target token share for each value of one attribute. Null is treated as a regular value.

    With ``weights``, shares are proportional to them: unlisted values get zero, and listed values
    missing from the corpus are ignored. Otherwise, a value's share is proportional to its token
    count raised to ``exponent``, so 1 preserves the current shares and 0 makes them uniform.
    """

    attribute: Column
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if any(weight < 0 for weight in (self.weights or {}).values()):
            raise ValueError("Target weights cannot be negative.")

    def claim(self, value: Column, tokens: Column) -> Column:
        """Return the unnormalized target share for a value with the given token count."""
        if self.weights is None:
            return F.pow(tokens, self.exponent)
        cases = (
            F.when(value.eqNullSafe(name), float(w)) for name, w in self.weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))


@dataclass(frozen=True)
class _Raking:
    """Raking steps for a table of cells, with intermediate tables stored under ``scratch``.

    If ``is_small``, the table is raked in one partition without shuffles. Larger tables may be
    skewed (one language can hold most cells), so totals use partial aggregation and a join back.
    """

    scratch: str
    is_small: bool

    def written(self, cells: DataFrame) -> DataFrame:
        """Materialize the cells to truncate their lineage."""
        materialized = materialize(cells, "cells", self.scratch)
        return materialized.coalesce(1) if self.is_small else materialized

    def with_total(
        self, cells: DataFrame, name: str, amount: Column, axis: int
    ) -> DataFrame:
        """Add column ``name`` with the sum of ``amount`` over cells sharing the same axis value."""
        value_column = f"value_{axis}"
        if self.is_small:
            return cells.withColumn(
                name, F.sum(amount).over(Window.partitionBy(value_column))
            )
        cells = self.written(cells)
        key = F.struct(value_column)
        totals = cells.groupBy(key.alias("key")).agg(F.sum(amount).alias(name))
        joined, lookup_column = look_up(
            cells, key, materialize(totals, "totals", self.scratch)
        )
        return joined.withColumn(name, F.col(lookup_column)[name]).drop(lookup_column)

    def with_goals(
        self, cells: DataFrame, marginals: Sequence[Marginal], token_share: float
    ) -> DataFrame:
        """Add one column per axis with the target token count for the cell's value on that axis."""
        tokens = F.col("tokens")
        cells = (cells.coalesce(1) if self.is_small else cells).select("*", "key.*")
        raw_shares, sum_exprs = [], []
        for axis, marginal in enumerate(marginals):
            cells = self.with_total(cells, f"held_{axis}", tokens, axis)
            raw_shares.append(
                marginal.claim(F.col(f"value_{axis}"), F.col(f"held_{axis}"))
            )
            sum_exprs.append(F.sum(raw_shares[-1] * tokens / F.col(f"held_{axis}")))
        budget, *share_totals = cells.agg(
            F.sum(tokens) * float(token_share), *sum_exprs
        ).first()
        return cells.withColumns(
            {
                f"goal_{axis}": raw_share * (budget / total if total else 0.0)
                for axis, (raw_share, total) in enumerate(zip(raw_shares, share_totals))
            }
        )

    def sweep(self, cells: DataFrame, num_axes: int, rate: Column) -> DataFrame:
        """Run one raking iteration, scaling the weights to each axis's targets in reverse order."""
        for axis in reversed(range(num_axes)):
            cells = self.with_total(cells, "drawn", F.col("tokens") * rate, axis)
            weight = F.coalesce(
                F.col("weight") * F.try_divide(f"goal_{axis}", "drawn"), F.lit(0.0)
            )
            cells = cells.withColumn("weight", F.least(weight, F.lit(MAX_WEIGHT))).drop(
                "drawn"
            )
        return cells


def word_count(text: Column) -> Column:
    """Count the words in a text. This is the default token count for a document."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def vocabulary_topic(text: Column, topics: int = 8) -> Column:
    """Derive a proxy topic for unlabelled corpora by bucketing the MinHash of a text's long words.

    Texts that share more long words are more likely to get the same topic. Returns null for texts
    with no long words.
    """
    content_words = F.regexp_extract_all(text, F.lit(CONTENT_WORD_PATTERN), 0)
    return F.pmod(
        F.array_min(F.transform(content_words, lambda word: F.xxhash64(word))), topics
    )


def balanced_marginals(text_column: str = "text") -> list[Marginal]:
    """Return targets that downweight dominant sources, languages and topics without equalizing."""
    return [
        Marginal(F.col("source"), exponent=0.5),
        Marginal(F.col("lang"), exponent=0.7),
        Marginal(vocabulary_topic(text_or_empty(text_column)), exponent=0.7),
    ]


def mix_documents(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    token_share: float = 0.5,
    max_epochs: float = 1.0,
    *,
    tokens: Column | None = None,
    seed: int = 0,
    rate_column: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sample about ``token_share`` of the corpus's tokens so that the sample matches all marginals.

    Returns the sampled rows unchanged, with their calibrated rate in ``rate_column`` if given.
    The rate is a probability; with ``max_epochs`` above 1 it may exceed 1, which repeats rows.
    Sampling hashes the id, text and seed, so task retries are deterministic, null ids are sampled
    normally, and duplicate rows are kept or dropped together. Rows without tokens are excluded.
    """
    text = text_or_empty(text_column)
    has_tokens = text.rlike(WORD_PATTERN) if tokens is None else tokens > 0
    tokens = word_count(text) if tokens is None else tokens
    rates = compute_sampling_rates(docs, marginals, tokens, token_share, max_epochs)
    joined, lookup_column = look_up(
        docs, _cell_key(marginals), rates.select("key", "rate")
    )

    rate = F.col(lookup_column)["rate"]
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), column(id_column), text), 11)
        / 2.0**53
    )
    num_copies = F.when(has_tokens, F.ceil(rate - uniform)).cast("int")
    copy_column = unique_column_name(joined, "copy")
    sampled = joined.withColumn(
        copy_column, F.explode(F.array_repeat(F.lit(0), num_copies))
    ).drop(copy_column)
    return (sampled.withColumn(rate_column, rate) if rate_column else sampled).drop(
        lookup_column
    )


def compute_sampling_rates(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    tokens: Column,
    token_share: float = 0.5,
    max_epochs: float = 1.0,
    tolerance: float = 1e-5,
    max_sweeps: int = 100,
) -> DataFrame:
    """Return each cell's ``key``, ``tokens`` and sampling ``rate``, capped at ``max_epochs``.

    Raking converges when an iteration reallocates less than ``tolerance`` of the tokens. A value
    with too few tokens for its target is fully sampled. If targets conflict, the first marginal
    takes precedence.
    """
    if not marginals or token_share <= 0 or max_epochs <= 0:
        raise ValueError(
            "Mixing needs a marginal, and a positive token share and epoch limit."
        )
    totals = docs.groupBy(_cell_key(marginals).alias("key")).agg(
        F.sum(tokens).alias("tokens")
    )
    rate = F.least("weight", F.lit(float(max_epochs)))
    rate_delta = F.sum(F.col("tokens") * F.abs(rate - F.col("earlier_rate"))) / F.sum(
        "tokens"
    )
    with scratch_folder(docs.sparkSession) as scratch:
        cells = materialize(totals.filter("tokens > 0"), "cells", scratch)
        raking = _Raking(scratch, fits_broadcast(cells))
        cells = raking.with_goals(cells, marginals, token_share)
        cells = cells.withColumn("weight", F.lit(float(token_share)))
        for _ in range(0, max_sweeps, SWEEPS_PER_TABLE):
            for _ in range(SWEEPS_PER_TABLE):
                cells = raking.sweep(
                    cells.withColumn("earlier_rate", rate), len(marginals), rate
                )
            cells = raking.written(cells)
            if (cells.agg(rate_delta).first()[0] or 0.0) < tolerance:
                break
        return materialize(
            cells.select("key", "tokens", rate.alias("rate")), "mixing-rates"
        )


def _cell_key(marginals: Sequence[Marginal]) -> Column:
    values = (marginal.attribute.cast("string") for marginal in marginals)
    return F.struct(
        *(value.alias(f"value_{axis}") for axis, value in enumerate(values))
    )
