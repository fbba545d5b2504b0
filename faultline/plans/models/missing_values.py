"""Models for imputing missing log levels and vibration readings."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lit,
    percentile,
    rint,
    when,
)

from faultline.functions.readings import READING_COLUMNS, is_in_sensor_range
from faultline.functions.times import timestamp_ntz_literal
from faultline.plans.models.logistic import fit_logistic, probability
from faultline.schemas import FAILURE
from faultline.sources.dataset import Dataset
from faultline.sources.failure_log import clean_lines_with_level
from faultline.workspace import materialize

# Smoothing parameters: the number of one-degree cells per temperature band, and the weight (as a
# pseudo-count of rows) of the band mean in each cell's estimate.
_CELLS_PER_BAND = 10
_PRIOR_ROWS = 3


def _level_features(training_counts: DataFrame) -> list[str]:
    """Build piecewise-linear features for each reading, with knots at its quartiles.

    An interaction term gives each reading a separate slope when the other reading is null.
    """
    quartiles = [
        percentile(name, [0.25, 0.5, 0.75], col("count")) for name in READING_COLUMNS
    ]
    features = []
    for name, other, knots in zip(
        READING_COLUMNS,
        reversed(READING_COLUMNS),
        training_counts.agg(*quartiles).first(),
    ):
        q1, median, q3 = knots or (0, 0, 0)
        centred = f"zeroifnull({name} - {median}D)"
        features += [
            f"{name} IS NULL",
            centred,
            f"abs({centred})",
            f"least({name} - {q1}D, 0)",
            f"greatest({name} - {q3}D, 0)",
            f"if({other} IS NULL, {centred}, 0)",
        ]
    return features


def predict_error_probabilities(
    log_lines: DataFrame, training_cutoff: date
) -> DataFrame:
    """Train on errors and warnings before the cutoff; predict ``error_probability`` for the rest."""
    # Rounding to integers keeps the training table small and is precise enough to predict levels.
    rounded_readings = {
        name: when(is_in_sensor_range(name), rint(name)) for name in READING_COLUMNS
    }
    is_training_row = col("is_error").isNotNull() & (
        col("log_date") < timestamp_ntz_literal(training_cutoff)
    )
    lines = materialize(
        clean_lines_with_level(log_lines, ["file_id", "line_no"])
        .withColumns(
            {**rounded_readings, "is_example": coalesce(is_training_row, lit(False))}
        )
        .drop("log_date", "sensor_id")
    )
    training_counts = materialize(
        lines.filter("is_example").groupBy("is_error", *READING_COLUMNS).count()
    )
    features = _level_features(training_counts)
    error_probability = probability(
        fit_logistic(training_counts, features, "is_error"), features
    )
    return lines.filter("NOT is_example").select(
        "file_id", "line_no", "is_error", error_probability.alias("error_probability")
    )


def _temperature_cell() -> Column:
    return floor("temperature").alias("cell")


def estimate_vibrations(failures: DataFrame, training_cutoff: date) -> DataFrame:
    """Return failures on or after the cutoff with an ``estimated_vibration``.

    The estimate is the training mean for the one-degree temperature cell. Sparse cells are shrunk
    toward their band mean, and unseen temperatures fall back to the overall mean.
    """
    valid_failures = failures.filter(is_in_sensor_range("temperature")).select(
        *FAILURE.names
    )
    is_before_cutoff = col("log_date") < timestamp_ntz_literal(training_cutoff)
    # In-range temperatures fall in fewer than 2,000 cells, so this table is small at any scale.
    cell_stats = materialize(
        valid_failures.filter(is_before_cutoff & is_in_sensor_range("vibration"))
        .groupBy(_temperature_cell())
        .agg(count("*").alias("n"), F.sum("vibration").alias("total"))
    )
    band_window = Window.partitionBy(floor(col("cell") / _CELLS_PER_BAND))
    band_mean = F.sum("total").over(band_window) / F.sum("n").over(band_window)
    smoothed_mean = (col("total") + _PRIOR_ROWS * band_mean) / (col("n") + _PRIOR_ROWS)
    vibration_lookup = cell_stats.select("cell", smoothed_mean.alias("mean"))
    overall_mean = cell_stats.agg(F.sum("total") / F.sum("n")).scalar()
    return (
        valid_failures.filter(~is_before_cutoff)
        .select("*", _temperature_cell())
        .join(broadcast(vibration_lookup), "cell", "left")
        .select(
            *FAILURE.names, coalesce("mean", overall_mean).alias("estimated_vibration")
        )
    )


def classify_log_level(
    spark: SparkSession, data_dir: str, training_cutoff: date = date(2020, 3, 1)
) -> DataFrame:
    """Predict the probability that each new or unlabelled log line is an error, not a warning."""
    return predict_error_probabilities(
        Dataset(spark, data_dir).log_lines, training_cutoff
    )


def estimate_vibration(
    spark: SparkSession, data_dir: str, training_cutoff: date = date(2020, 3, 1)
) -> DataFrame:
    """Estimate vibration from temperature for recent failures, to impute missing readings."""
    return estimate_vibrations(Dataset(spark, data_dir).failures, training_cutoff)
