"""Bayesian language identification from a page's text and metadata.

The posterior probability of a language is proportional to the product of

- the likelihood of the text;
- the likelihood of the language declared in the markup, learned from how often each declaration
  agrees with the text, since templates often declare English regardless of content;
- a hierarchical prior from the host's other pages, smoothed in turn towards the domain's other
  hosts, the top-level domain's (TLD) other domains, and the whole corpus.

The text likelihood dominates for long texts. The other signals resolve short, mixed and empty ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.columns import (
    column,
    extract_host,
    let,
    look_up,
    text_or_empty,
    unique_column_name,
)
from airtally.llm.language_model import LanguageModel
from airtally.workspace import materialize, scratch_folder

# Smoothing strength: the weight of the parent level's prior, as a pseudo-count of pages.
PRIOR_PAGES = 5.0
# Priors that corpus data can override: the accuracy of a declared language, and the odds
# multiplier for a country's primary language under its TLD.
DECLARED_ACCURACY = 0.9
SUFFIX_ODDS = 20.0

# Country-code TLDs by primary language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe", "uy", "ve"),
    "fr": ("fr", "mc", "sn"),
    "it": ("it", "sm"),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}
DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*?(?:content-language|og:locale["']))"""
    r"""[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)


def declared_language(html: Column) -> Column:
    """Extract the language code, without region, from an ``html`` or ``meta`` tag; null if none."""
    return F.lower(
        F.coalesce(
            *(
                F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
                for pattern in DECLARATION_PATTERNS
            )
        )
    )


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    *,
    text_column: str = "text",
    url_column: str = "url",
    declared_column: str | None = None,
) -> DataFrame:
    """Replace the text column with ``language``, ``confidence`` and ``text_language``.

    ``text_language`` is predicted from the text alone. It is null when all languages score equally,
    as for null and empty texts. Null URLs and unknown declared languages are ignored; a row with no
    evidence gets the most common language in the corpus. Ties are broken alphabetically. Duplicate
    rows each count towards their host's prior. Any source name can be used in place of a URL.
    """
    languages = F.lit(list(model.languages))
    evidence_column = unique_column_name(df, "evidence")
    scores_column = unique_column_name(df, "likelihoods")
    declared = F.lower(text_or_empty(declared_column)) if declared_column else F.lit("")
    has_text = F.array_max(scores_column) > F.array_min(scores_column)
    evidence = F.struct(
        F.col(scores_column).alias("likelihoods"),
        F.when(has_text, _softmax(F.col(scores_column))).alias("mass"),
        F.array_position(languages, declared).cast("int").alias("declared"),
        extract_host(text_or_empty(url_column)).alias("host"),
    )
    scored_df = model.with_likelihoods(df, text_column, scores_column).withColumn(
        evidence_column, evidence
    )
    scored_df = materialize(scored_df.drop(scores_column), "language-evidence")

    n_languages = len(model.languages)
    page_evidence = column(evidence_column)
    evidence_df = scored_df.select(f"{evidence_column}.*")
    corpus_prior, declaration_matrix = _compute_corpus_statistics(
        evidence_df, n_languages
    )
    with scratch_folder(df.sparkSession) as scratch_dir:
        host_priors_df = _compute_host_priors(
            evidence_df, model.languages, corpus_prior, scratch_dir
        )
        joined_df, lookup_column = look_up(
            scored_df,
            page_evidence["host"],
            materialize(host_priors_df, "host-languages"),
        )

    # Leave-one-out: subtract the page's own contribution to its host to avoid double counting.
    prior = F.coalesce(
        _subtract_counts(F.col(lookup_column)["belief"], page_evidence["mass"]),
        F.lit(corpus_prior),
    )
    declaration_likelihoods = F.lit(declaration_matrix)[page_evidence["declared"]]
    context_scores = F.zip_with(
        prior, declaration_likelihoods, lambda a, b: F.log(a * b)
    )
    posterior = _softmax(
        F.zip_with(page_evidence["likelihoods"], context_scores, lambda a, b: a + b)
    )

    def get_top_language(probs: Column) -> Column:
        return F.element_at(
            languages, F.array_position(probs, F.array_max(probs)).cast("int")
        )

    predictions = {
        "language": get_top_language(F.col(scores_column)),
        "confidence": F.array_max(scores_column),
        "text_language": F.when(
            page_evidence["mass"].isNotNull(), get_top_language(page_evidence["mass"])
        ),
    }
    return (
        joined_df.withColumn(scores_column, posterior)
        .withColumns(predictions)
        .drop(evidence_column, scores_column, lookup_column)
    )


def _compute_corpus_statistics(
    evidence_df: DataFrame, n_languages: int
) -> tuple[list[float], list[list[float]]]:
    """Return the corpus language prior and the likelihood of each declaration per true language.

    Declarations are 1-indexed, with 0 meaning none. Only one row per declaration is collected.
    """
    mass_by_declaration = dict(
        evidence_df.groupBy("declared")
        .agg(_sum_elementwise("mass", n_languages))
        .collect()
    )
    masses = [
        mass_by_declaration.get(declared, [0.0] * n_languages)
        for declared in range(n_languages + 1)
    ]
    totals = [sum(language_masses) + 1.0 for language_masses in zip(*masses)]
    declared_totals = [
        sum(language_masses) + PRIOR_PAGES for language_masses in zip(*masses[1:])
    ]

    def estimate_likelihood(declared: int, actual: int) -> float:
        prior = (
            DECLARED_ACCURACY
            if declared == actual
            else (1 - DECLARED_ACCURACY) / (n_languages - 1)
        )
        return (masses[declared + 1][actual] + PRIOR_PAGES * prior) / declared_totals[
            actual
        ]

    matrix = [
        [estimate_likelihood(declared, actual) for actual in range(n_languages)]
        for declared in range(n_languages)
    ]
    return [total / sum(totals) for total in totals], [[1.0] * n_languages, *matrix]


def _compute_host_priors(
    evidence_df: DataFrame,
    languages: Sequence[str],
    corpus_prior: list[float],
    scratch_dir: str,
) -> DataFrame:
    """Return each host (``key``) with its smoothed page counts per language (``belief``)."""
    n_languages, host = len(languages), F.col("host")
    hosts_df = (
        evidence_df.filter(host.isNotNull())
        .groupBy("host")
        .agg(_sum_elementwise("mass", n_languages).alias("own"))
    )
    domain = F.coalesce(
        F.nullif(F.regexp_extract(host, DOMAIN_PATTERN, 1), F.lit("")), host
    )
    suffix = F.substring_index(host, ".", -1)
    hosts_df = materialize(
        hosts_df.withColumns({"domain": domain, "suffix": suffix}), "hosts", scratch_dir
    )

    def sum_counts_by(level: str) -> DataFrame:
        totals_df = hosts_df.groupBy(level).agg(
            _sum_elementwise("own", n_languages).alias(f"of_{level}")
        )
        return materialize(totals_df, level, scratch_dir)

    suffix_matches = (
        F.col("suffix").isin(*COUNTRY_SUFFIXES.get(code, ())) for code in languages
    )
    odds = (F.when(is_match, SUFFIX_ODDS).otherwise(1.0) for is_match in suffix_matches)
    prior = F.array(*(prob * factor for prob, factor in zip(corpus_prior, odds)))
    for parent_column, child_column in (
        ("of_suffix", "of_domain"),
        ("of_domain", "own"),
    ):
        prior = _subtract_counts(
            _smooth_counts(F.col(parent_column), prior), F.col(child_column)
        )
    return (
        hosts_df.join(sum_counts_by("suffix"), "suffix")
        .join(sum_counts_by("domain"), "domain")
        .select(host.alias("key"), _smooth_counts(F.col("own"), prior).alias("belief"))
    )


def _sum_elementwise(column_name: str, size: int) -> Column:
    return F.array(
        *(F.coalesce(F.sum(F.col(column_name)[i]), F.lit(0.0)) for i in range(size))
    )


def _normalise(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return let(
            total, lambda divisor: F.transform(values, lambda value: value / divisor)
        )

    return let(weights, divide_by_sum)


def _softmax(logits: Column) -> Column:
    def exponentiate(values: Column) -> Column:
        return let(
            F.array_max(values),
            lambda max_logit: F.transform(values, lambda x: F.exp(x - max_logit)),
        )

    return _normalise(let(logits, exponentiate))


def _smooth_counts(counts: Column, prior: Column) -> Column:
    return F.zip_with(
        counts, _normalise(prior), lambda count, prob: count + PRIOR_PAGES * prob
    )


def _subtract_counts(totals: Column, counts: Column) -> Column:
    """Subtract counts element-wise, clamping so results stay positive despite rounding errors."""
    return F.transform(
        totals,
        lambda total, i: F.greatest(
            total - F.coalesce(counts[i], F.lit(0.0)), F.lit(1e-9)
        ),
    )
