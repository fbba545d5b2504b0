"""Outlier and anomaly detection against per-sensor and per-machine baselines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from faultline.functions.readings import (
    READING_COLUMNS,
    unpivot_readings,
    is_in_sensor_range,
    is_finite,
)
from faultline.functions.times import timestamp_ntz_literal
from faultline.operators.clipping import sigma_clip
from faultline.operators.joins import skew_safe_join
from faultline.operators.quantiles import compute_medians_with_mad, value_counts
from faultline.plans.fleet import get_sensor_assignments
from faultline.plans.readings.distributions import compute_machine_statistics
from faultline.schemas import FAILURE
from faultline.sources.dataset import Dataset
from faultline.workspace import materialize

# Scales the median absolute deviation (MAD) so modified z-scores match z-scores for normal data.
_MAD_TO_SIGMA = 0.6745

# The squared Mahalanobis distance exceeded by 0.1% of bivariate normal data.
_CHI2_CRITICAL_VALUE = 13.82


def find_outliers(
    failures: DataFrame, threshold: float = 3.5, min_values: int = 20
) -> DataFrame:
    """Find readings with a modified z-score beyond ``threshold``, using each sensor's exact median and MAD."""
    keys = ["sensor_id", "reading"]
    readings = (
        failures.filter("sensor_id IS NOT NULL")
        .select("sensor_id", unpivot_readings())
        .filter(is_finite("reading_value"))
    )
    baselines = materialize(
        compute_medians_with_mad(readings, keys, "reading_value")
        .filter((col("n_values") >= min_values) & (col("mad") > 0))
        .selectExpr(*keys, "median AS median_value", "mad")
    )
    reading_value = expr("if(reading = 'temperature', temperature, vibration)")
    deviation = col("reading_value") - col("median_value")
    return (
        skew_safe_join(failures.select(*FAILURE.names), baselines, "sensor_id")
        .withColumn("reading_value", reading_value)
        .filter(is_finite("reading_value"))
        .withColumn("score", _MAD_TO_SIGMA * deviation / col("mad"))
        .filter(F.abs("score") > threshold)
        .select(
            "sensor_id", "log_date", "reading", "reading_value", "median_value", "score"
        )
    )


def compute_temperature_baselines(
    failures: DataFrame, min_values: int = 10
) -> DataFrame:
    """Compute each sensor's temperature mean and standard deviation after iterative 3-sigma clipping."""
    readings = failures.filter(col("sensor_id").isNotNull() & is_finite("temperature"))
    return (
        sigma_clip(value_counts(readings, ["sensor_id"], "temperature"), "sensor_id")
        .filter(col("n_kept") + col("n_removed") >= min_values)
        .withColumnsRenamed({"mean": "mean_temperature", "sd": "sd_temperature"})
    )


def find_anomalies(
    failures: DataFrame,
    sensor_map: DataFrame,
    learn_before: date,
    threshold: float = _CHI2_CRITICAL_VALUE,
    min_rows: int = 30,
) -> DataFrame:
    """Find anomalous failures from ``learn_before`` onwards, using per-machine models of earlier data.

    The ``score`` is the squared Mahalanobis distance. Machines whose training readings are too few,
    constant or almost perfectly correlated have no model and are excluded from the result.
    """
    in_range = failures.filter(
        is_in_sensor_range("temperature") & is_in_sensor_range("vibration")
    )
    is_training = col("log_date") < timestamp_ntz_literal(learn_before)
    models = compute_machine_statistics(
        in_range.filter(is_training), sensor_map
    ).filter((col("n_rows") >= min_rows) & (F.abs("correlation") < 0.999))
    sensor_models = materialize(
        skew_safe_join(get_sensor_assignments(sensor_map), models, "equipment_id")
    )

    z_temp, z_vib = [
        expr(f"({name} - mean_{name}) / sd_{name}") for name in READING_COLUMNS
    ]
    r = col("correlation")
    failures_to_score = in_range.filter(~is_training).select(*FAILURE.names)
    return (
        skew_safe_join(failures_to_score, sensor_models, "sensor_id", hot="both")
        .withColumn(
            "score",
            (z_temp * z_temp - 2 * r * z_temp * z_vib + z_vib * z_vib) / (1 - r * r),
        )
        .filter(col("score") > threshold)
        .select("equipment_id", *FAILURE.names, "score")
    )


def reading_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outlier readings per sensor, using the robust modified z-score."""
    return find_outliers(Dataset(spark, data_dir).failures)


def clipped_sensor_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sensor's temperature baseline after sigma clipping to convergence."""
    return compute_temperature_baselines(Dataset(spark, data_dir).failures)


def reading_anomaly_scores(
    spark: SparkSession, data_dir: str, learn_before: date = date(2020, 1, 1)
) -> DataFrame:
    """Report failures whose temperature and vibration are jointly anomalous given the machine's history."""
    dataset = Dataset(spark, data_dir)
    return find_anomalies(dataset.failures, dataset.sensor_map, learn_before)
