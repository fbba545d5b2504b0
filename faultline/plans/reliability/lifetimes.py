"""Time between failures and survival analysis. Timestamps from clock resets are excluded."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_diff,
    desc,
    lead,
    median,
    product,
)

from faultline.functions.times import (
    HOUR,
    SECOND,
    to_calendar_date,
    interval_to_units,
    is_plausible_timestamp,
)
from faultline.operators.timelines import compute_time_gaps
from faultline.operators.weibull import fit_weibull
from faultline.plans.fleet import (
    count_daily_machine_failures,
    get_machine_groups,
    join_machines,
)
from faultline.plans.reliability.incidents import compute_incident_gaps
from faultline.sources.dataset import Dataset, FleetTables


def compute_failure_gap_stats(failures: DataFrame, sensor_map: DataFrame) -> DataFrame:
    """Compute the count, mean, median and maximum of gaps (in seconds) between each machine's failures."""
    events = failures.filter(is_plausible_timestamp("log_date")).select(
        "sensor_id", "log_date"
    )
    machine_events = join_machines(events, sensor_map, summarised=False)
    gaps = compute_time_gaps(machine_events, "equipment_id", "log_date")
    # The exact median keeps one counter per distinct gap. Since k distinct gaps sum to at least
    # k * k / 2 clock ticks, a year at one-second resolution has fewer than 8,000 at any event volume.
    gap_seconds = interval_to_units(col("gap"), SECOND)
    return gaps.groupBy("equipment_id").agg(
        count("gap").alias("gaps"),
        avg(gap_seconds).alias("mean_gap"),
        median(gap_seconds).alias("median_gap"),
        F.max(gap_seconds).alias("max_gap"),
    )


def compute_survival_curves(tables: FleetTables) -> DataFrame:
    """Compute each group's Kaplan-Meier curve for the days between successive failure days.

    Each machine's final interval is right-censored on the last day of the log.
    """
    last_day = tables.failures.agg(to_calendar_date(F.max("log_date"))).scalar()
    next_failure_day = lead("log_day").over(
        Window.partitionBy("equipment_id").orderBy("log_day")
    )
    duration_counts = (
        count_daily_machine_failures(
            tables.failures.filter(is_plausible_timestamp("log_date")),
            tables.sensor_map,
        )
        .withColumn("next_day", next_failure_day)
        .withColumn("n_days", date_diff(coalesce("next_day", last_day), "log_day"))
        .join(get_machine_groups(tables.equipment), "equipment_id")
        .groupBy("group_name", "n_days")
        .agg(count("*").alias("spells"), count("next_day").alias("events"))
    )
    group_window = Window.partitionBy("group_name")
    survival = product(1 - col("events") / col("at_risk")).over(
        group_window.orderBy("n_days")
    )
    return (
        duration_counts.withColumn(
            "at_risk", F.sum("spells").over(group_window.orderBy(desc("n_days")))
        )
        .filter("events > 0")
        .select("group_name", "n_days", "at_risk", "events", survival.alias("survival"))
    )


def fit_incident_gap_weibull(tables: FleetTables, min_gaps: int = 10) -> DataFrame:
    """Fit a Weibull distribution to the hours between incidents in each group.

    A shape above 1 indicates an increasing hazard rate (wear-out); below 1, failures recur early.
    """
    gaps = (
        compute_incident_gaps(tables.failures, tables.sensor_map)
        .filter(is_plausible_timestamp("started_at"))
        .join(get_machine_groups(tables.equipment), "equipment_id")
        .select("group_name", interval_to_units(col("pause"), HOUR).alias("hours"))
    )
    fits = fit_weibull(gaps, "group_name", "hours", min_gaps)
    return fits.withColumnsRenamed({"n_values": "n_gaps", "scale": "scale_hours"})


def time_between_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean, median and maximum time between failures for each machine."""
    dataset = Dataset(spark, data_dir)
    return compute_failure_gap_stats(dataset.failures, dataset.sensor_map)


def failure_free_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per group, the probability that a machine stays failure-free for a given number of days."""
    return compute_survival_curves(Dataset(spark, data_dir).fleet)


def weibull_gap_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a Weibull fit of each group's incident gaps to distinguish wear-out from recurring faults."""
    return fit_incident_gap_weibull(Dataset(spark, data_dir).fleet)
