"""Predict top-up failure risk and latency from features available at order time."""

from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.fields import fee, in_stage, is_success
from airtally.functions.times import bucket, is_valid_time
from airtally.models.training import (
    fit_and_reload,
    aggregate_weighted_examples,
    positive_probability,
    write_regression_metrics,
    write_ranking_metrics,
    with_prior,
)
from airtally.operators.facts import topups
from airtally.schema import Stage
from airtally.sinks.tables import write_table
from airtally.sources.archive import read_records
from airtally.workspace import materialize, new_folder_path, scratch_folder

FEATURE_COLUMNS = (
    "provincecode",
    "channelcode",
    "gateway_id",
    "part_of_day",
    "order_size",
)
NUM_HASHED_FEATURES = 2**14
TYPICAL_FEE = 3000
MIN_FEE = 100

# L2 penalty in units of examples, so it shrinks rare feature values and barely affects common ones.
SHRINKAGE = 2.0

# Cold-start prior: assume that a top-up takes between 8 and 60 seconds.
PRIOR_LOG_LATENCIES = (log(8_000), log(60_000))


def failure_risk_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    score_from: str = "20240305",
) -> DataFrame:
    """Train a failure classifier on top-ups before ``score_from`` and score the rest."""
    output = output or new_folder_path(spark, "failure-risk")
    notifications = (
        read_records(spark, data_dir)
        .filter(in_stage(Stage.NOTIFICATION) & is_valid_time("requestid"))
        .withColumn("is_failure", ~is_success())
    )
    with scratch_folder(spark) as scratch:
        train_df, test_df = _split_train_test(
            notifications, "is_failure", score_from, scratch
        )
        examples = materialize(
            aggregate_weighted_examples(train_df, FEATURE_COLUMNS, "is_failure"),
            "cells",
            scratch,
        )
        scored = _fit_and_score(LogisticRegression(), examples, test_df, output)
        risk = positive_probability().alias("failure_risk")
        scores = write_table(
            scored.select("record_id", "is_failure", risk), f"{output}/scores"
        )
    write_ranking_metrics(scores, "is_failure", "failure_risk", output)
    return scores


def latency_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    score_from: str = "20240305",
) -> DataFrame:
    """Train a latency regression on top-ups before ``score_from`` and score the rest.

    Delays are multiplicative, so the model is linear in log latency. It fits the median per feature
    combination with outliers clipped, so a few orders stuck for days do not inflate all estimates.
    """
    output = output or new_folder_path(spark, "latency-model")
    with scratch_folder(spark) as scratch:
        completed = topups(read_records(spark, data_dir))
        train_df, test_df = _split_train_test(
            completed, "latency_ms", score_from, scratch
        )
        # A negative latency indicates clock skew, not a fast top-up.
        examples = (
            train_df.filter("latency_ms > 0")
            .groupBy(*FEATURE_COLUMNS)
            .agg(
                F.expr("ln(percentile_approx(latency_ms, 0.5, 100)) AS label"),
                F.expr("count(*) AS weight"),
            )
        )
        examples = materialize(
            with_prior(examples, *PRIOR_LOG_LATENCIES), "cells", scratch
        )
        scored = _fit_and_score(
            LinearRegression(), _clip_outliers(examples), test_df, output
        )
        output_df = scored.selectExpr(
            "record_id", "latency_ms", "exp(prediction) AS predicted_ms"
        )
        predictions = write_table(output_df, f"{output}/scores")
    write_regression_metrics(predictions, "latency_ms", "predicted_ms", output)
    return predictions


def _split_train_test(
    records: DataFrame, label_column: str, score_from: str, scratch: str
) -> tuple[DataFrame, DataFrame]:
    """Extract features and labels, deduplicate, and split into train and test at ``score_from``."""
    # Order size is log2 of the fee relative to the typical fee, rounded to the nearest 0.5.
    positive_fee = F.greatest(
        F.coalesce(fee("chargefee"), F.lit(TYPICAL_FEE)), F.lit(MIN_FEE)
    )
    order_size = F.rint(2 * F.log2(positive_fee.cast("double") / TYPICAL_FEE)) / 2
    examples = records.select(
        "record_id",
        label_column,
        "provincecode",
        "channelcode",
        "gateway_id",
        F.expr("string(try_cast(substr(requestid, 9, 2) AS int) DIV 3) AS part_of_day"),
        order_size.alias("order_size"),
        (bucket("requestid", "day") < score_from).alias("is_past"),
    )
    examples = materialize(examples.distinct(), "examples", scratch)
    return examples.filter("is_past"), examples.filter("NOT is_past")


def _clip_outliers(examples: DataFrame) -> DataFrame:
    """Clip labels to Tukey's fences, 1.5 times the interquartile range beyond the quartiles."""
    q1, q3 = examples.approxQuantile("label", [0.25, 0.75], 0.001)
    margin = 1.5 * (q3 - q1)
    capped = F.least("label", F.lit(q3 + margin))
    return examples.withColumn("label", F.greatest(capped, F.lit(q1 - margin)))


def _fit_and_score(
    estimator: LogisticRegression | LinearRegression,
    examples: DataFrame,
    test_df: DataFrame,
    output: str,
) -> DataFrame:
    """Fit and score. Feature hashing fixes model size; unseen or missing values have no effect."""
    hasher = FeatureHasher(
        inputCols=list(FEATURE_COLUMNS),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    total_weight = examples.agg(F.sum("weight")).first()[0]
    estimator.setParams(
        weightCol="weight",
        regParam=SHRINKAGE / total_weight,
        standardization=False,
        tol=1e-4,
    )
    return fit_and_reload(hasher, estimator, examples, output).transform(test_df)
