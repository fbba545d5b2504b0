"""Tests for model accuracy on held-out data, data leakage and edge-case rows."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import col, expr, regexp_replace

from faultline.definitions import load_sql_definition
from faultline.plans.models import missing_values, outlook
from faultline.plans.models.failure_modes import (
    cluster_failure_modes,
    fit_failure_modes,
)
from faultline.schemas import FAILURE, SENSOR_MAP
from faultline.sources.dataset import Dataset
from tests.brute_force import area_under_roc
from tests.helpers import assert_rows, at, make_df, log_line, sql_rows, write_dataset

MARCH_1 = date(2020, 3, 1)
MARCH_18 = date(2020, 3, 18)


def test_next_day_model_beats_constant_baseline_without_leakage(
    spark, sample_dir, tmp_path
):
    path = str(tmp_path / "model")
    result_df = outlook.predict_next_day_failure(spark, sample_dir, model_dir=path)
    scored_pdf = result_df.toPandas()
    assert area_under_roc(scored_pdf.failed, scored_pdf.probability) >= 0.70
    assert (
        (scored_pdf.failed - scored_pdf.probability) ** 2
    ).mean() < scored_pdf.failed.var(ddof=0)

    dataset = Dataset(spark, sample_dir)
    history_df = dataset.failures.where("log_date < TIMESTAMP_NTZ '2020-03-18'")
    features_df = outlook.build_daily_features(
        history_df, dataset.sensor_map, MARCH_1, MARCH_18
    )
    rescored_df = outlook.score_daily_features(
        features_df, LogisticRegressionModel.load(path)
    )
    is_cutoff_day = col("log_day") == MARCH_18
    assert_rows(
        rescored_df.where(is_cutoff_day).drop("failed"),
        result_df.where(is_cutoff_day).drop("failed").collect(),
    )


def test_next_day_model_covers_every_machine_and_day(spark, awkward_dir):
    query = f"""
        SELECT equipment_id, log_day, count(log_date) > 0
        FROM (SELECT DISTINCT equipment_id, DATE '2020-03-01' + unnest(range(31))::INT AS log_day
              FROM equipment_sensors WHERE equipment_id IS NOT NULL)
        LEFT JOIN ({load_sql_definition("machine_failures")}) USING (equipment_id, log_day)
        GROUP BY equipment_id, log_day
    """
    result_df = outlook.predict_next_day_failure(spark, awkward_dir)
    valid_df = result_df.where("probability BETWEEN 0 AND 1").drop("probability")
    assert_rows(valid_df, sql_rows(awkward_dir, query))


def test_long_run_feature_includes_old_failure_days(spark):
    rows = [
        (at("2017-01-01") + timedelta(days=day), "1", None, None) for day in range(578)
    ]
    sensor_map_df = make_df(spark, [("troubled", "1"), ("sound", "2")], SENSOR_MAP)
    features_df = outlook.build_daily_features(
        make_df(spark, rows, FAILURE), sensor_map_df, MARCH_1, MARCH_1
    )
    long_run_df = features_df.where(col("log_day") == MARCH_1).select(
        "equipment_id", "long_run"
    )
    assert_rows(long_run_df, [("troubled", 0.0), ("sound", -1.5)])


def group_day_counts(data_dir):
    subquery = load_sql_definition("group_failures")
    rows = sql_rows(
        data_dir, f"SELECT group_name, log_day, count(*) FROM ({subquery}) GROUP BY ALL"
    )
    return {(group, day): n for group, day, n in rows if day}


def test_forecast_beats_zero_and_seasonal_naive_baselines(spark, sample_dir):
    counts = group_day_counts(sample_dir)
    result_pdf = outlook.forecast_group_failures(spark, sample_dir).toPandas()
    baseline_days = [
        date(2020, 3, 11 + (day.day - 11) % 7) for day in result_pdf.log_day
    ]
    naive_forecast = [
        counts.get(key, 0) for key in zip(result_pdf.group_name, baseline_days)
    ]
    error = (
        ((result_pdf.forecast - result_pdf.actual) ** 2)
        .groupby(result_pdf.group_name)
        .sum()
    )
    naive_error = (
        ((naive_forecast - result_pdf.actual) ** 2).groupby(result_pdf.group_name).sum()
    )
    assert error.sum() < (result_pdf.actual**2).sum()
    assert (error <= naive_error).mean() >= 0.6


def test_forecast_reports_actuals_without_leakage(spark, awkward_dir):
    counts = group_day_counts(awkward_dir)
    tables = Dataset(spark, awkward_dir).fleet
    groups = {group for group, day in counts if day < MARCH_18}
    keys = [(group, date(2020, 3, day)) for group in groups for day in range(18, 32)]
    result_df = outlook.forecast_daily_failures(tables, MARCH_18)
    assert_rows(
        result_df.drop("forecast"), [(*key, counts.get(key, 0)) for key in keys]
    )

    history_df = tables.failures.where("log_date < TIMESTAMP_NTZ '2020-03-18'")
    reforecast_df = outlook.forecast_daily_failures(
        tables._replace(failures=history_df), MARCH_18
    )
    assert_rows(
        reforecast_df.drop("actual"),
        result_df.drop("actual").where("forecast >= 0").collect(),
    )


def test_failure_modes_are_converged_k_means_clusters_with_low_inertia(
    spark, data_dir, sample_dir
):
    result_df = cluster_failure_modes(spark, data_dir)
    in_range = "abs(temperature) < 999 AND abs(vibration) < 999"
    query = f"SELECT temperature, vibration, count(*) FROM failures WHERE {in_range} GROUP BY ALL"
    assert_rows(
        result_df.select("temperature", "vibration", "failures"),
        sql_rows(data_dir, query),
    )

    matrix = result_df.toPandas().to_numpy()
    weights = matrix[:, 2]
    labels = matrix[:, 3].astype(int) - 1
    scale = np.sqrt(np.cov(matrix[:, :2].T, aweights=weights, bias=True).diagonal())
    points = matrix[:, :2] / scale
    assigned_centroids = matrix[:, 4:] / scale
    centroids = np.unique(assigned_centroids, axis=0)
    assert len(centroids) <= 4 and (centroids[labels] == assigned_centroids).all()

    distances = np.linalg.norm(points - assigned_centroids, axis=1)
    assert np.allclose(
        distances, np.linalg.norm(points[:, None] - centroids, axis=2).min(axis=1)
    )
    for label, centroid in enumerate(centroids):
        mean = np.average(points, axis=0, weights=weights * (labels == label))
        assert np.linalg.norm(mean - centroid) <= 0.05
    if data_dir == sample_dir:
        assert np.average(distances**2, weights=weights) <= 0.1 * 2


def test_handles_fewer_distinct_readings_than_clusters(spark):
    rows = [(9.0, 1.0), (9.0, 1.0), (-3.0, 1.0), (None, 1.0), (999.0, 1.0)]
    result_df = fit_failure_modes(
        make_df(spark, rows, "temperature double, vibration double")
    )
    assert_rows(result_df, [(-3.0, 1.0, 1, 1, -3.0, 1.0), (9.0, 1.0, 2, 2, 9.0, 1.0)])


def test_level_classifier_meets_holdout_auc_threshold(spark, sample_dir):
    scored_pdf = (
        missing_values.classify_log_level(spark, sample_dir).dropna().toPandas()
    )
    assert area_under_roc(scored_pdf.is_error, scored_pdf.error_probability) >= 0.80


def test_level_classifier_scores_all_non_training_lines_without_leakage(
    spark, awkward_dir
):
    query = f"""
        SELECT file_id, line_no, if(level IN ('ERROR', 'WARNING'), level = 'ERROR', NULL) AS known
        FROM ({load_sql_definition("cleaned_lines")})
        WHERE known IS NULL OR log_date IS NULL OR log_date >= '2020-03-01'
    """
    lines_df = Dataset(spark, awkward_dir).log_lines
    result_df = missing_values.predict_error_probabilities(lines_df, MARCH_1)
    valid_df = result_df.where("error_probability BETWEEN 0 AND 1").drop(
        "error_probability"
    )
    assert_rows(valid_df, sql_rows(awkward_dir, query))

    relabelled = regexp_replace("line_text", r"^(\[2020-03.*)ERROR", "$1WARNING")
    rescored_df = missing_values.predict_error_probabilities(
        lines_df.withColumn("line_text", relabelled), MARCH_1
    )
    assert_rows(rescored_df.drop("is_error"), result_df.drop("is_error").collect())


def test_vibration_estimate_halves_mean_baseline_error(spark, sample_dir):
    train_filter = (
        "log_date < '2020-03-01' AND abs(temperature) < 999 AND abs(vibration) < 999"
    )
    [(mean,)] = sql_rows(
        sample_dir, f"SELECT avg(vibration) FROM failures WHERE {train_filter}"
    )
    result_df = missing_values.estimate_vibration(spark, sample_dir)
    labelled_pdf = result_df.where("abs(vibration) < 999").toPandas()
    mae = (labelled_pdf.vibration - labelled_pdf.estimated_vibration).abs().mean()
    assert mae <= (labelled_pdf.vibration - mean).abs().mean() / 2


def test_vibration_estimate_covers_holdout_rows_without_leakage(spark, awkward_dir):
    failures_df = Dataset(spark, awkward_dir).failures
    holdout_filter = "log_date >= '2020-03-01' AND abs(temperature) < 999"
    expected = sql_rows(
        awkward_dir,
        f"SELECT * EXCLUDE (loaded_at) FROM failures WHERE {holdout_filter}",
    )
    result_df = missing_values.estimate_vibrations(failures_df, MARCH_1)
    valid_df = result_df.where("abs(estimated_vibration) < 999")
    assert_rows(valid_df.drop("estimated_vibration"), expected)

    masked_df = failures_df.withColumn(
        "vibration", expr(f"if({holdout_filter}, 0, vibration)")
    )
    rescored_df = missing_values.estimate_vibrations(masked_df, MARCH_1)
    assert_rows(rescored_df.drop("vibration"), result_df.drop("vibration").collect())


def test_models_handle_empty_training_set(spark, tmp_path):
    day = at("2020-03-05")
    data_dir = write_dataset(
        tmp_path,
        failures=[(day, "1", 1.0, 2.0, day)],
        log_lines=[(1, 1, day, log_line(day))],
        equipment_sensors=[("m", "1")],
    )
    assert_rows(
        missing_values.estimate_vibration(spark, data_dir), [(day, "1", 1.0, 2.0, None)]
    )
    assert_rows(missing_values.classify_log_level(spark, data_dir), [(1, 1, True, 0.5)])
    probabilities_df = outlook.predict_next_day_failure(spark, data_dir).select(
        "probability"
    )
    assert_rows(probabilities_df, [(0.5,)] * 31)
