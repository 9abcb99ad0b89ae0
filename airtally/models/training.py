"""Helpers for model training, persistence and evaluation."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.session import cached
from airtally.sinks.tables import write_table

SCORE_DECIMALS = 4


def fit_and_reload(
    encoder: Transformer, estimator: Estimator, examples: DataFrame, output: str
) -> PipelineModel:
    """Fit an encoder and estimator pipeline, save it to ``model``, and return the reloaded copy."""
    with cached(examples):
        model = Pipeline(stages=[encoder, estimator]).fit(examples)
    model.write().overwrite().save(f"{output}/model")
    return PipelineModel.load(f"{output}/model")


def aggregate_weighted_examples(
    examples: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Aggregate binary examples by features and ``label``, with the row count as ``weight``."""
    grouped = examples.groupBy(*features, F.expr(f"double({label}) AS label"))
    return with_prior(grouped.agg(F.expr("count(*) AS weight")), 0.0, 1.0)


def with_prior(examples: DataFrame, *labels: float) -> DataFrame:
    """Add one pseudo-example per label, with empty features and weight 1.

    This is Laplace smoothing: it keeps the fit well-defined when the training data is empty or has
    a single class, and its effect diminishes as the data grows.
    """
    prior = examples.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(labels))).alias("label"), F.lit(1).alias("weight")
    )
    return examples.unionByName(prior, allowMissingColumns=True).fillna(0)


def positive_probability() -> Column:
    """Return a binary classifier's predicted probability for the positive class."""
    return vector_to_array("probability")[1]


def write_ranking_metrics(
    scored: DataFrame, label: str, score: str, output: str
) -> None:
    """Write the row count, positive count and ROC AUC to the ``quality`` table.

    AUC is computed from a histogram of rounded scores, whose size is bounded for any input.
    """
    histogram = scored.groupBy(F.round(score, SCORE_DECIMALS).alias("score")).agg(
        F.expr(f"count_if({label}) AS positives"),
        F.expr(f"count_if(NOT {label}) AS negatives"),
    )
    negatives_below = F.expr("sum(negatives) OVER (ORDER BY score) - negatives / 2")
    num_pairs = "double(sum(positives)) * sum(negatives)"
    metrics = histogram.withColumn("outscored", negatives_below).selectExpr(
        "sum(positives + negatives) AS scored_rows",
        "sum(positives) AS positives",
        f"try_divide(sum(positives * outscored), {num_pairs}) AS area_under_roc",
    )
    write_table(metrics, f"{output}/quality")


def write_regression_metrics(
    scored: DataFrame, actual: str, predicted: str, output: str
) -> None:
    """Write the row count, MAE and approximate median absolute error to the ``quality`` table."""
    metrics = scored.selectExpr(f"abs({predicted} - {actual}) AS error").selectExpr(
        "count(*) AS scored_rows",
        "avg(error) AS mean_absolute_error",
        "percentile_approx(error, 0.5) AS median_absolute_error",
    )
    write_table(metrics, f"{output}/quality")
