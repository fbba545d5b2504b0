"""Next-day machine failure predictions and multi-week failure forecasts per group.

Both jobs train on data before a cutoff date and return actuals alongside predictions, so a run
on historical dates also serves as a backtest.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count_if,
    date_diff,
    explode,
    expr,
    get,
    lag,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
    zeroifnull,
)

from faultline.functions.times import DAY, FIRST_PLAUSIBLE_DAY, is_plausible_timestamp
from faultline.plans.fleet import (
    count_daily_group_failures,
    count_daily_machine_failures,
    get_mapped_machines,
)
from faultline.plans.models.logistic import fit_logistic, probability
from faultline.sources.dataset import Dataset, FleetTables
from faultline.workspace import materialize, new_folder

_HISTORY_COLUMNS = ("weekday", "last_1", "last_7", "last_28", "long_run")
_FEATURES = (
    "last_1",
    "ln((last_7 + 1) / (8 - last_7))",
    "ln((last_28 + 1) / (29 - last_28))",
    "long_run",
    *[f"weekday = {weekday}" for weekday in range(1, 7)],
)


def build_daily_features(
    failures: DataFrame, sensor_map: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Build one row per machine and ``log_day`` with the ``failed`` label and lagged features.

    A machine's rows run through ``last_day``. They start the day after its first failure, with no
    lookback limit, or on ``first_day`` if it had no earlier failure. Timestamps from reset clocks
    are excluded because their true date is unknown.
    """
    failure_days = (
        count_daily_machine_failures(
            failures.filter(is_plausible_timestamp("log_date")), sensor_map
        )
        .groupBy("equipment_id")
        .agg(collect_list("log_day").alias("failure_days"))
    )
    start_day = least(array_min("failure_days"), lit(first_day))
    failed = expr("coalesce(array_contains(failure_days, log_day), false) AS failed")
    machine_window = Window.partitionBy("equipment_id").orderBy("log_day")
    history_window = machine_window.rowsBetween(Window.unboundedPreceding, -1)

    def count_recent_failure_days(days: int) -> Column:
        return (col("bad") - lag("bad", days, 0).over(machine_window)).alias(
            f"last_{days}"
        )

    return (
        get_mapped_machines(sensor_map)
        .join(failure_days, "equipment_id", "left")
        .withColumn("log_day", explode(sequence(start_day, lit(last_day))))
        .select("equipment_id", "log_day", failed)
        .select(
            "*",
            count_if("failed").over(history_window).alias("bad"),
            count_if(~col("failed")).over(history_window).alias("good"),
        )
        .filter((col("bad") > 0) | (col("log_day") >= first_day))
        .select(
            "equipment_id",
            "log_day",
            "failed",
            F.weekday("log_day").alias("weekday"),
            *map(count_recent_failure_days, (1, 7, 28)),
            expr("rint(4 * ln((bad + 0.5D) / (good + 2))) / 4 AS long_run"),
        )
    )


def train_failure_model(
    daily_features: DataFrame, path: str
) -> LogisticRegressionModel:
    """Fit the next-day model on :func:`build_daily_features` output; save it to a new ``path``."""
    model = fit_logistic(
        daily_features.groupBy("failed", *_HISTORY_COLUMNS).count(), _FEATURES, "failed"
    )
    model.save(path)
    return model


def score_daily_features(
    daily_features: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Predict the failure ``probability`` for each row from :func:`build_daily_features`."""
    failure_probability = probability(model, _FEATURES).alias("probability")
    return daily_features.select(
        "equipment_id", "log_day", "failed", failure_probability
    )


def forecast_daily_failures(
    tables: FleetTables,
    first_day: date,
    horizon_days: int = 14,
    half_life_days: float = 21,
) -> DataFrame:
    """Return each group's daily ``forecast`` and ``actual`` failures over ``horizon_days`` days.

    The forecast is the group's exponentially smoothed daily mean times a weekday seasonality
    factor. Factors are estimated fleet-wide because most groups have too little data of their own.
    """
    decay = 0.5 ** (1 / half_life_days)
    age, failures = col("age"), col("failures")
    daily_counts = materialize(
        count_daily_group_failures(*tables).withColumn(
            "age", date_diff(lit(first_day), "log_day")
        )
    )
    history = daily_counts.filter((age > 0) & (col("log_day") >= FIRST_PLAUSIBLE_DAY))

    # Smoothing weights sum to less than one for a short history; the factors correct this bias.
    weight_sum = coalesce(1 - F.pow(decay, F.max("age")), lit(1.0))
    weekday_shares = [
        expr(f"(1 + zeroifnull(sum(if(weekday(log_day) = {weekday}, failures, 0))))")
        / (7 + zeroifnull(F.sum("failures")))
        for weekday in range(7)
    ]
    weekday_factors = history.agg(
        array(*[7 * share / weight_sum for share in weekday_shares])
    ).scalar()

    weighted_failures = when(age > 0, failures * (1 - decay) * F.pow(decay, age - 1))
    actual_entry = when(age.between(1 - horizon_days, 0), struct("log_day", "failures"))
    return (
        daily_counts.groupBy("group_name")
        .agg(
            F.sum(weighted_failures).alias("level"),
            map_from_entries(collect_list(actual_entry)).alias("outcomes"),
        )
        .filter("level IS NOT NULL")
        .withColumn(
            "log_day", explode(lit([first_day + i * DAY for i in range(horizon_days)]))
        )
        .select(
            "group_name",
            "log_day",
            expr("zeroifnull(try_element_at(outcomes, log_day)) AS actual"),
            (col("level") * get(weekday_factors, F.weekday("log_day"))).alias(
                "forecast"
            ),
        )
    )


def predict_next_day_failure(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2020, 3, 1),
    last_day: date = date(2020, 3, 31),
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save a model of daily machine failure probability, then score the date range."""
    dataset = Dataset(spark, data_dir)
    daily_features = materialize(
        build_daily_features(dataset.failures, dataset.sensor_map, first_day, last_day)
    )
    is_training_row = col("log_day") < first_day
    path = model_dir or new_folder(spark, "next_day_model")
    model = train_failure_model(daily_features.filter(is_training_row), path)
    return score_daily_features(daily_features.filter(~is_training_row), model)


def forecast_group_failures(
    spark: SparkSession, data_dir: str, first_day: date = date(2020, 3, 18)
) -> DataFrame:
    """Forecast each group's daily failures two weeks ahead, for maintenance crew planning."""
    return forecast_daily_failures(Dataset(spark, data_dir).fleet, first_day)
