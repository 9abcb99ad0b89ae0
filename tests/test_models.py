"""Test model accuracy on the holdout period and check for data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from airtally.models.forecast import hourly_volume_forecast
from airtally.models.subscribers import subscriber_return_model, subscriber_segments
from airtally.models.topups import failure_risk_model, latency_model
from airtally.schema import Stage
from airtally.sources.archive import read_records
from tests.builders import after_noon, record
from tests.compare import expected_rows, approx_row, collect_sorted_rows

# Reference SQL for each model's deterministic columns, which precede its single prediction column.
EXACT_COLUMNS = {
    failure_risk_model: """
        SELECT DISTINCT record_id, NOT is_success FROM records
        WHERE stage_no = 5 AND day >= '20240305'""",
    latency_model: "SELECT DISTINCT record_id, latency_ms FROM topups WHERE day >= '20240305'",
    subscriber_return_model: """
        SELECT phoneno, count(*) FILTER (day < '20240305') AS past,
            bool_or(day BETWEEN '20240305' AND '20240308')
        FROM topups WHERE phoneno <> '' GROUP BY phoneno HAVING past > 0""",
    subscriber_segments: """
        SELECT phoneno, count(*), avg(fee), max(max(start_ts::DATE)) OVER () - max(start_ts::DATE)
        FROM topups WHERE phoneno <> '' AND fee > 0 GROUP BY phoneno""",
    hourly_volume_forecast: """
        SELECT hour, province, count(start_ts)
        FROM (
            SELECT DISTINCT province,
                strftime(TIMESTAMP '2024-03-07' + to_hours(unnest(range(48))), '%Y%m%d%H') AS hour
            FROM requests WHERE day < '20240307'
        )
        LEFT JOIN requests USING (hour, province) GROUP BY ALL""",
}


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    rank_sum = scores.rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def quality(spark, output_dir):
    return spark.read.parquet(str(output_dir / "quality")).first()


@pytest.mark.parametrize("model", EXACT_COLUMNS, ids=lambda model: model.__name__)
def test_every_row_has_finite_prediction(spark, awkward_data, model):
    rows = collect_sorted_rows(model(spark, awkward_data))
    expected = expected_rows(EXACT_COLUMNS[model], awkward_data)
    assert [row[:-1] for row in rows] == [approx_row(row) for row in expected] != []
    assert all(0 <= row[-1] < np.inf for row in rows)


@pytest.mark.parametrize(
    "model", [failure_risk_model, latency_model, subscriber_segments]
)
def test_scores_single_record_without_history(spark, data_folder, model):
    ((*_, prediction),) = collect_sorted_rows(
        model(spark, data_folder([record(start=after_noon(days=5))]))
    )
    assert 0 <= prediction < np.inf


@pytest.mark.parametrize("model", [failure_risk_model, subscriber_return_model])
def test_classifier_auc_and_calibration_on_holdout(spark, sample_data, tmp_path, model):
    predictions = model(spark, sample_data, str(tmp_path)).toPandas()
    labels = predictions.iloc[:, -2]
    probabilities = predictions.iloc[:, -1]
    auc = area_under_roc(labels, probabilities)
    assert auc >= 0.6 and probabilities.between(0, 1).all()
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.1)
    assert quality(spark, tmp_path).area_under_roc == pytest.approx(auc, abs=0.005)


def test_latency_model_beats_median_baseline(spark, sample_data, tmp_path):
    train_median_sql = "SELECT median(latency_ms) FROM topups WHERE day < '20240305'"
    ((median,),) = expected_rows(train_median_sql, sample_data)
    predictions = latency_model(spark, sample_data, str(tmp_path)).toPandas()
    errors = (predictions.predicted_ms - predictions.latency_ms).abs()
    assert errors.median() <= 0.75 * (predictions.latency_ms - median).abs().median()
    assert quality(spark, tmp_path).mean_absolute_error == pytest.approx(errors.mean())


@pytest.mark.parametrize(
    ("model", "field", "value"),
    [
        (failure_risk_model, "bussinessrst", "E1"),
        (latency_model, "receivenotifytime", "20250101000000000"),
        (subscriber_return_model, "bussinessrst", "E1"),
    ],
)
def test_holdout_labels_do_not_leak_into_scores(
    spark, sample_data, tmp_path, model, field, value
):
    is_holdout = F.col("requestid") >= "20240305"
    modified_df = read_records(spark, sample_data).withColumn(
        field, F.when(is_holdout, value).otherwise(F.col(field))
    )
    modified_df.write.parquet(str(tmp_path / "recharge_records.parquet"))
    original, rescored = (
        {row[0]: row[-1] for row in collect_sorted_rows(model(spark, data_dir))}
        for data_dir in (sample_data, str(tmp_path))
    )
    assert {key: rescored[key] for key in original} == pytest.approx(original, rel=1e-9)


def test_forecast_beats_best_constant_baseline(spark, sample_data, tmp_path):
    forecast = hourly_volume_forecast(spark, sample_data, str(tmp_path)).toPandas()
    hourly = forecast.groupby("hour").sum(numeric_only=True)
    baseline_mae = (hourly.actual_orders - hourly.actual_orders.median()).abs().mean()
    assert (
        hourly.forecast_orders - hourly.actual_orders
    ).abs().mean() <= 0.85 * baseline_mae
    assert quality(spark, tmp_path).scored_rows == len(forecast)


def test_forecast_follows_daily_seasonality_and_ignores_spikes(spark, data_folder):
    history = [
        record(Stage.REQUEST, after_noon(days=day)) for day in (0, 0, 1, 1, 2, 2, -400)
    ]
    spikes = 9 * [record(Stage.REQUEST, after_noon(days=day)) for day in (1, 1.25, 6)]
    rows = collect_sorted_rows(
        hourly_volume_forecast(spark, data_folder(history + spikes))
    )
    assert [row for row in rows if row[-1]] == [
        ("2024030712", "North", 9, 2.0),
        ("2024030812", "North", 0, 2.0),
    ]


def test_forecast_includes_old_history(spark, data_folder):
    old_records = [
        record(Stage.REQUEST, after_noon(days=-day), provincecode="020")
        for day in (40, 41, 42)
    ]
    rows = collect_sorted_rows(
        hourly_volume_forecast(
            spark, data_folder([*old_records, record(Stage.REQUEST)])
        )
    )
    assert [row[1::2] for row in rows if row[0] == "2024030712"] == [
        ("North", 0.25),
        ("南方", 0.75),
    ]


def test_segmentation_with_fewer_distinct_points_than_clusters(spark, data_folder):
    fees = {"a": "10", "b": "10", "c": "500"}
    data_dir = data_folder(
        [record(phoneno=phone, chargefee=fee) for phone, fee in fees.items()]
    )
    a, b, c = (
        row[-1] for row in collect_sorted_rows(subscriber_segments(spark, data_dir))
    )
    assert a == b != c


def test_segmentation_converges_to_compact_clusters(spark, sample_data, tmp_path):
    subscribers = subscriber_segments(spark, sample_data, str(tmp_path)).toPandas()
    features = [
        np.log(subscribers.topups),
        np.log(subscribers.mean_amount),
        subscribers.idle_days,
    ]
    points = np.column_stack(features)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = pd.DataFrame(points).groupby(subscribers.segment).mean()
    distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == subscribers.segment).mean() >= 0.95
    assert (
        distances[subscribers.index, subscribers.segment].sum()
        <= 0.45 * (points**2).sum()
    )
    sizes_df = spark.read.parquet(str(tmp_path / "centres")).select(
        "segment", "subscribers"
    )
    assert (
        dict(collect_sorted_rows(sizes_df))
        == subscribers.segment.value_counts().to_dict()
    )
