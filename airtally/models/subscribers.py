"""Subscriber segmentation and repeat top-up prediction."""

from datetime import date, datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.models.training import (
    fit_and_reload,
    aggregate_weighted_examples,
    positive_probability,
    write_ranking_metrics,
)
from airtally.session import cached
from airtally.sinks.tables import write_table
from airtally.sources.archive import read_subscriber_topups
from airtally.workspace import materialize, new_folder_path

# SQL expressions for the clustering features, before standardization.
SEGMENT_FEATURES = {
    "frequency": "ln(topups)",
    "spend": "ln(mean_amount)",
    "idleness": "double(idle_days)",
}
EPSILON = 1e-12

ACTIVITY_FEATURES = ("topup_rate", "active_rate", "idle_share")


def subscriber_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster subscribers with k-means on top-up recency, frequency and monetary value (RFM).

    Each segment's size and centroid are written to ``centres``.
    """
    output = output or new_folder_path(spark, "segments")
    totals = (
        _read_topups_with_date(spark, data_dir)
        .filter("amount > 0")
        .groupBy("phoneno")
        .agg(
            F.expr("count(*) AS topups"),
            F.expr("double(sum(amount)) / count(*) AS mean_amount"),
            F.expr("max(date) AS last_date"),
        )
    )
    totals = materialize(totals, "subscriber-totals")
    idle_days = F.datediff(totals.agg(F.max("last_date")).scalar(), "last_date")
    profiles = totals.withColumn("idle_days", idle_days).drop("last_date")
    features = _standardize_features(profiles)
    members = _with_segment(
        profiles.withColumns(features), list(features), segments, seed
    )
    members = write_table(members, f"{output}/members")
    means = (
        F.avg(name).alias(name)
        for name in ("topups", "mean_amount", "idle_days", *features)
    )
    centroids = members.groupBy("segment").agg(
        F.expr("count(*) AS subscribers"), *means
    )
    write_table(centroids, f"{output}/centres")
    return members.drop(*features)


def subscriber_return_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    predict_from: str = "20240305",
    days: int = 4,
) -> DataFrame:
    """Predict each known subscriber's top-up probability within ``days`` from ``predict_from``.

    The training cutoff is ``days`` earlier, so that all labels come from before ``predict_from``.
    Later records only populate ``came_back``, which is used to evaluate the predictions.
    """
    output = output or new_folder_path(spark, "return-model")
    per_day = _read_topups_with_date(spark, data_dir).groupBy("phoneno", "date")
    activity = materialize(per_day.agg(F.expr("count(*) AS topups")), "subscriber-days")
    cutoff = datetime.strptime(predict_from, "%Y%m%d").date()

    train_df = aggregate_weighted_examples(
        _build_activity_features(activity, cutoff - timedelta(days), days),
        ACTIVITY_FEATURES,
        "came_back",
    )
    assembler = VectorAssembler(inputCols=list(ACTIVITY_FEATURES), outputCol="features")
    estimator = LogisticRegression(weightCol="weight", regParam=0.05, tol=1e-4)
    model = fit_and_reload(assembler, estimator, train_df, output)

    scored = model.transform(_build_activity_features(activity, cutoff, days))
    probability = positive_probability().alias("return_chance")
    output_df = scored.select("phoneno", "past_topups", "came_back", probability)
    scores = write_table(output_df, f"{output}/scores")
    write_ranking_metrics(scores, "came_back", "return_chance", output)
    return scores


def _read_topups_with_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_subscriber_topups(spark, data_dir).withColumn(
        "date", F.to_date("start_ts")
    )


def _standardize_features(profiles: DataFrame) -> dict[str, Column]:
    """Scale :data:`SEGMENT_FEATURES` to zero mean and unit variance, omitting constant features."""
    moments = profiles.selectExpr(
        *(
            f"struct(avg({expr}), stddev_pop({expr}))"
            for expr in SEGMENT_FEATURES.values()
        )
    ).first()
    return {
        name: (F.expr(expr) - mean) / stddev
        for (name, expr), (mean, stddev) in zip(SEGMENT_FEATURES.items(), moments)
        if stddev and stddev > EPSILON
    }


def _with_segment(
    points: DataFrame, features: list[str], segments: int, seed: int
) -> DataFrame:
    """Add each point's k-means ``segment``. With no features, assign all points to segment 0."""
    if not features:
        return points.withColumn("segment", F.lit(0))
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    k_means = KMeans(k=segments, seed=seed, maxIter=50, tol=1e-2, weightCol="count")
    with cached(
        assembler.transform(points.groupBy(*features).count())
    ) as distinct_points:
        model = k_means.fit(distinct_points).setPredictionCol("segment")
    return model.transform(assembler.transform(points)).drop("features")


def _build_activity_features(activity: DataFrame, cutoff: date, days: int) -> DataFrame:
    """Build each subscriber's features from activity before ``cutoff``, and a ``came_back`` label.

    The :data:`ACTIVITY_FEATURES` are normalized by the length of the history, so that they are
    comparable between the training and prediction cutoffs.
    """
    activity_with_age = activity.withColumn("age", F.datediff(F.lit(cutoff), "date"))
    history_days = activity_with_age.agg(F.max("age")).scalar()
    subscriber_stats = (
        activity_with_age.filter(F.col("age") > -days)
        .groupBy("phoneno")
        .agg(
            F.expr("sum(topups) FILTER (WHERE age > 0) AS past_topups"),
            F.expr("count_if(age > 0) AS active_days"),
            F.expr("min(age) FILTER (WHERE age > 0) AS idle_days"),
            F.expr("any(age <= 0) AS came_back"),
        )
        .filter("active_days > 0")
    )
    return subscriber_stats.withColumn("span", history_days).selectExpr(
        "*",
        "ln(past_topups / span) AS topup_rate",
        "ln(active_days / span) AS active_rate",
        "idle_days / span AS idle_share",
    )
